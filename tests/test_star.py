"""Tests for the star schema build and the pipelines that depend on it."""

from pathlib import Path

import numpy as np
import pytest

from tests.building import (
    csv_line,
    make_df,
    question,
    make_raw_row,
    make_score_matrix,
    write_tables,
)
from tests.comparing import assert_rows, collect_rows
from wardscore import schemas
from wardscore.plans import modeling, reporting, runs, statistics
from wardscore.sources.csv_files import read_scores_csv
from wardscore.sources.deliveries import HEADER
from wardscore.sources.store import Store
from wardscore.sources.tables import RAW_TABLE, read_raw
from wardscore.warehouse import dimensions, facts
from wardscore.warehouse.build import InvalidStarError, StarBuild
from wardscore.warehouse.star import DIMENSIONS, TABLES, read_star


def make_raw_df(spark, *rows):
    return make_df(spark, schemas.RAW, rows)


def test_footnote_match_mode_controls_row_loss_and_fan_out(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row(),
        make_raw_row(patient_survey_star_rating_footnote="5 - none"),
    )
    star = StarBuild(Store(spark), raw_df).store_dimensions()
    assert [
        facts.fact_survey(raw_df, star, mode).count()
        for mode in ("null_safe", "strict", "ignore")
    ] == [2, 1, 4]
    with pytest.raises(ValueError, match="footnote_match"):
        facts.fact_survey(raw_df, star, "loose")


def test_dim_hospital_keeps_same_name_hospitals_and_deduplicates_zip_formats(spark):
    raw_df = make_raw_df(
        spark,
        make_raw_row(),
        make_raw_row(zip_code="1234"),
        make_raw_row(state="QB"),
        make_raw_row(provider_id="200"),
    )
    hospital_df = dimensions.dim_hospital(raw_df, dimensions.dim_geography(raw_df))
    assert_rows(
        hospital_df.select("hospital_id", "provider_id", "country_id"),
        [(1, "100", 1), (2, "100", 2), (3, "200", 1)],
    )


def test_dim_survey_preserves_existing_ids_across_loads(spark, tmp_path):
    for load_index, questions in enumerate([["b"], ["a", "b"]]):
        data_dir = write_tables(
            tmp_path / f"load{load_index}",
            survey_raw=[make_raw_row(survey_question=text) for text in questions],
        )
        survey_df = modeling.dim_survey(spark, data_dir, str(tmp_path / "out"))
    assert_rows(survey_df.select("survey_id", "survey_question"), [(1, "b"), (2, "a")])


def test_readers_see_previous_star_until_rebuild_is_published(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    StarBuild(store, make_raw_df(spark, make_raw_row())).run()
    rebuild = StarBuild(store, make_raw_df(spark, make_raw_row(state="QB")))
    rebuild.store_dimensions()
    assert collect_rows(read_star(spark, str(tmp_path)).geography, "state") == [("QA",)]
    rebuild.run()
    assert collect_rows(read_star(spark, str(tmp_path)).geography, "state") == [("QB",)]


def test_resumed_run_reuses_dimensions_and_ignores_partial_fact_write(spark, tmp_path):
    rows = [
        make_raw_row(),
        make_raw_row(
            survey_response_rate_percent="30", number_of_completed_surveys="100"
        ),
        make_raw_row(state=None),
    ]
    data_dir = write_tables(tmp_path / "in", survey_raw=rows)
    output_dir = str(tmp_path / "out")
    interrupted_build = StarBuild(Store(spark, output_dir), read_raw(spark, data_dir))
    interrupted_build.store_dimensions()
    partial_fact_dir = Path(
        interrupted_build.tables.next_version(TABLES["fact"].name).path
    )
    partial_fact_dir.mkdir(parents=True)
    (partial_fact_dir / "part-00000.parquet").write_bytes(b"PAR1")

    assert_rows(
        runs.run_state_report(spark, data_dir, output_dir),
        [("QA", 2, 2, 26.25), (None, 1, 1, 25.0)],
    )
    assert len(Store(spark, output_dir).versions("star")) == 1
    assert [
        len(interrupted_build.tables.versions(table.name))
        for table in DIMENSIONS.values()
    ] == [1, 1, 1, 1]


def test_build_from_stale_raw_table_is_not_resumed(spark, tmp_path):
    data_dir = write_tables(tmp_path, survey_raw=[make_raw_row()])
    interrupted_build = StarBuild(Store(spark, data_dir), read_raw(spark, data_dir))
    interrupted_build.store_dimensions()
    interrupted_build.store_fact()
    Store(spark, data_dir).replace(
        RAW_TABLE, make_raw_df(spark, make_raw_row(survey_response_rate_percent="40"))
    )
    assert_rows(runs.run_state_report(spark, data_dir, data_dir), [("QA", 1, 1, 40.0)])


def test_invalid_build_is_not_published_or_resumed(spark):
    store = Store(spark)
    changed_df = make_raw_df(spark, make_raw_row(), make_raw_row(state="QB"))
    StarBuild(store, make_raw_df(spark, make_raw_row())).store_dimensions()
    with pytest.raises(InvalidStarError, match="1 rows for 2 raw rows"):
        StarBuild(store, changed_df, resume=True).run()
    assert not store.exists("star")
    assert StarBuild(store, changed_df, resume=True).run().fact.count() == 2


def test_csv_pipeline_produces_labels_and_outputs_for_downstream_jobs(spark, tmp_path):
    scores = make_score_matrix(30)
    delivery_dir = tmp_path / "delivery"
    output_dir = str(tmp_path / "out")
    lines = [
        csv_line(
            make_raw_row(
                provider_id=f"{i:02d}",
                survey_question=question(score),
                linear_mean_value=str(value),
            )
        )
        for i, row in enumerate(scores)
        for score, value in zip(schemas.SCORES, row)
    ]
    delivery_dir.mkdir()
    (delivery_dir / "a.csv").write_text("\n".join([HEADER, *lines[:150]]))
    runs.run_csv_to_performance(spark, str(delivery_dir), output_dir)
    (delivery_dir / "b.csv").write_text(
        "\n".join([HEADER, "not a record", *lines[150:]])
    )
    labelled_pdf = (
        runs.run_csv_to_performance(spark, str(delivery_dir), output_dir)
        .toPandas()
        .sort_values("provider_id")
    )

    design = np.c_[np.ones(30), scores[:, :5]]
    expected = (
        design
        @ np.linalg.lstsq(design, scores[:, schemas.SCORES.index(schemas.TARGET)])[0]
    )
    np.testing.assert_allclose(labelled_pdf.expected_overall_score, expected, atol=1e-9)

    store = Store(spark, output_dir)
    row_counts = {
        "fact_survey": 300,
        "hospital_scorecard": 30,
        "score_correlations": 10,
        "hospital_performance": 30,
    }
    assert {
        name: spark.read.csv(store.location(f"exports/{name}"), header=True).count()
        for name in row_counts
    } == row_counts
    correlations_pdf = read_scores_csv(
        spark, store.location("exports/score_correlations")
    ).toPandas()
    assert tuple(correlations_pdf.pop("score")) == schemas.SCORES
    np.testing.assert_allclose(correlations_pdf, np.corrcoef(scores.T), atol=1e-12)
    assert collect_rows(reporting.top_states(spark, output_dir)) == [(1, "QA", 25.0)]
    assert statistics.hospital_ranks(spark, output_dir).count() == 30
