"""Tests that sketches, sampling and bootstrap estimates stay within their stated error bounds."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc

from tests.building import make_df, make_score_matrix, make_scores_df
from tests.comparing import assert_rows, collect_rows
from wardscore.plans import audits
from wardscore.schemas import SCORES
from wardscore.stats import sampling, standing


@pytest.mark.parametrize("tables", ["large_dir", "awkward_dir", "empty_dir"])
def test_approx_distinct_counts_are_within_five_percent(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    column_sets = [
        ["provider_id"],
        ["location"],
        ["provider_id", "source_measure_id", "measure_end_date"],
    ]
    raw_pdf = pd.read_parquet(
        f"{data_dir}/survey_raw.parquet", columns=["state", "location", *column_sets[2]]
    )
    groups = {
        ("state", None if pd.isna(state) else state): group_pdf
        for state, group_pdf in raw_pdf.groupby("state", dropna=False)
    }
    groups["all", None] = raw_pdf

    estimates = audits.approx_distinct_profile(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for grain, state, row_count, *distinct_counts in estimates:
        group_pdf = groups[grain, state]
        assert row_count == len(group_pdf)
        assert distinct_counts == pytest.approx(
            [
                len(group_pdf[columns].dropna().drop_duplicates())
                for columns in column_sets
            ],
            rel=0.05,
            abs=2,
        )


def test_approx_quantiles_are_within_rank_error_bound(spark):
    scores = make_score_matrix(9000, missing_share=0.05) + np.random.default_rng(
        0
    ).random((9000, 10))
    scores[2::3, 0] = np.nan
    state_masks = {"QA": np.arange(9000) % 3 < 2, None: np.arange(9000) % 3 == 2}
    summaries = standing.quantiles_by_state(
        make_scores_df(spark, scores, ["QA", "QA", None]).repartition(6)
    ).collect()

    assert len(summaries) == 19
    for state, score, n_hospitals, *quantiles in summaries:
        values = np.sort(
            pd.Series(scores[state_masks[state], SCORES.index(score)]).dropna()
        ).tolist()
        assert n_hospitals == len(values)
        for quantile, probability in zip(
            quantiles, standing.BOX_PLOT_QUANTILES.values()
        ):
            assert (
                abs(values.index(quantile) + 1 - probability * n_hospitals)
                <= 0.01 * n_hospitals + 1
            )


def test_stratified_sample_has_exact_size_and_ignores_row_order(spark):
    stratum_sizes = {"QA": 3000, "QB": 11, "QC": 10, None: 1}
    df = make_df(
        spark,
        "id long, state string",
        enumerate(state for state, size in stratum_sizes.items() for _ in range(size)),
    )
    sample_df = sampling.stratified_sample(df, "state", "id")

    sample_sizes = {
        state: math.ceil(size / 10) for state, size in stratum_sizes.items()
    }
    assert_rows(
        sample_df.groupBy("state", "weight").count(),
        [(state, stratum_sizes[state] / k, k) for state, k in sample_sizes.items()],
    )
    assert_rows(
        sampling.stratified_sample(
            df.orderBy(desc("id")).repartition(5), "state", "id"
        ),
        collect_rows(sample_df),
    )
    assert set(
        collect_rows(sampling.stratified_sample(df, "state", "id", seed=1))
    ) != set(collect_rows(sample_df))
    assert np.histogram([row.id for row in sample_df.collect()], 5, (0, 3000))[
        0
    ] == pytest.approx([60] * 5, abs=25)


def test_bootstrap_intervals_match_numpy_and_are_deterministic(spark):
    rng = np.random.default_rng(5)
    groups = {
        "normal": rng.normal(85, 4, 400),
        None: 100 - rng.exponential(5, 20).round(),
        "constant": np.full(25, 84.33),
        "too small": rng.normal(85, 4, 19),
    }
    rows = [
        (state, float(value)) for state, values in groups.items() for value in values
    ]
    df = make_df(
        spark,
        "state string, overall_score double",
        [*rows, ("too small", None), ("too small", math.nan)],
    )
    intervals = collect_rows(sampling.bootstrap_means(df))

    assert {row[0] for row in intervals} == {"normal", None, "constant"}
    for state, n_hospitals, mean, *bounds in intervals:
        values = groups[state]
        expected = np.quantile(
            rng.choice(values, (20_000, len(values))).mean(axis=1), [0.025, 0.975]
        )
        assert (n_hospitals, mean) == (
            len(values),
            pytest.approx(values.mean(), rel=1e-10),
        )
        assert bounds == pytest.approx(
            expected, abs=0.25 * values.std(ddof=1) / len(values) ** 0.5 + 1e-9
        )
    assert_rows(sampling.bootstrap_means(df.repartition(7)), intervals)
