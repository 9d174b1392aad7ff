"""Tests for the physical plan properties needed to scale to large inputs."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, input_file_name

from tests.building import make_df, question
from wardscore import schemas
from wardscore.operators import joins, ordering, updates
from wardscore.plans import audits, maintenance, reporting, statistics
from wardscore.reports import scorecards
from wardscore.sources.tables import read_raw
from wardscore.warehouse import backfills
from wardscore.warehouse.star import Star, read_star

N_ROWS = 30_000


def get_query_plan(df, mode="simple"):
    """Return the query plan as text, using the final adaptive plan if the query has been executed."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode=mode)
    return buffer.getvalue().split("== Initial Plan ==")[0]


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame with a third of its rows on key 0, and configure AQE to treat that as skew."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        }
    )
    return spark.range(0, N_ROWS, 1, 8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key", "sqrt(id) AS value"
    )


@pytest.mark.parametrize(
    ("join", "expected_rows"),
    [
        (
            lambda df, source_df: updates.backfill_matched(
                df, source_df, ["key"], "value"
            ),
            N_ROWS,
        ),
        (
            lambda df, source_df: joins.flag_match(df, source_df, ["key"], "found"),
            N_ROWS,
        ),
        (
            lambda df, source_df: joins.semi_join(df, source_df, ["key"]),
            N_ROWS * 2 // 3,
        ),
        (
            lambda df, source_df: joins.anti_join(
                df, source_df, ["key"], null_safe=["key"]
            ),
            N_ROWS // 3,
        ),
    ],
    ids=["backfill", "flag", "semi", "anti"],
)
def test_hot_key_uses_skew_join_when_broadcast_is_disabled(
    spark, skewed, join, expected_rows
):
    joined_df = join(
        skewed, spark.range(N_ROWS // 2).selectExpr("id AS key", "1D AS value")
    )
    assert len(joined_df.collect()) == expected_rows
    assert "skew=true" in get_query_plan(joined_df)


@pytest.mark.parametrize(
    "scorecard", [scorecards.hospital_scorecard, scorecards.hospital_question_scores]
)
def test_scorecard_uses_skew_join_for_hospital_with_many_locations(
    spark, skewed, scorecard
):
    # AQE detects skew from compressed sizes, so give each location a hashed ZIP code that compresses poorly.
    geography_df = spark.range(N_ROWS).selectExpr(
        "id country_id", "sha2(string(id), 512) zip_code", "'QA' state"
    )
    metric_exprs = [f"value + 1 {schemas.LINEAR_MEAN}", f"100L {schemas.SURVEYS}"]
    star = Star.of(
        fact=skewed.selectExpr(
            "key hospital_id", "id country_id", "1L survey_id", *metric_exprs
        ),
        geography=broadcast(geography_df),
        hospital=spark.range(N_ROWS).selectExpr(
            "id hospital_id", "string(id) hospital_name"
        ),
        survey=broadcast(
            make_df(spark, schemas.SURVEY, [(1, question("nurse_score"))])
        ),
    )
    result_df = scorecard(star)
    assert len(result_df.collect()) == N_ROWS
    assert "skew=true" in get_query_plan(result_df)


def test_first_per_key_applies_partial_group_limit_before_shuffle(skewed):
    plan = get_query_plan(ordering.first_per_key(skewed, ["key"], desc("value")))
    assert re.search(
        r"Exchange hashpartitioning\(key.*\n.*WindowGroupLimit.*Partial", plan
    )


def test_add_surrogate_key_spreads_hot_leading_key_across_range_partitions(skewed):
    numbered_df = ordering.add_surrogate_key(skewed, "number", ["key", "id"])
    max_partition_rows = (
        numbered_df.groupBy(input_file_name()).count().agg(F.max("count")).first()[0]
    )
    assert max_partition_rows < N_ROWS / 10


def test_report_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_query_plan(reporting.top_states(spark, sample_dir), "formatted")
    assert (
        "ReadSchema: struct<country_id:bigint,survey_response_rate_percent:double>"
        in plan
    )
    assert re.search(
        r"PushedFilters: .*IsNotNull\(survey_response_rate_percent\)", plan
    )
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize(
    "job",
    [
        audits.distinct_hospital_rates,
        audits.star_footnote_counts,
        audits.submission_consistency,
        maintenance.fuzzy_hospital_matches,
        maintenance.hospital_history,
        maintenance.hospital_identity_groups,
        reporting.geography_score_rollup,
        reporting.reliable_hospital_scorecard,
        reporting.score_change_by_period,
        statistics.hospital_ranks,
        statistics.hospital_segments,
        statistics.ols_by_state,
        statistics.rank_correlations,
        statistics.standardized_scores,
        statistics.stratified_hospital_sample,
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_single_partition_or_python_udf(
    spark, sample_dir, configure, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|EvalPython",
        get_query_plan(job(spark, sample_dir)),
    )


def test_backfill_via_large_dimensions_shuffles_fact_table_once(
    spark, large_dir, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    plan = get_query_plan(
        backfills.fill_rates_via_dimensions(
            read_star(spark, large_dir), read_raw(spark, large_dir)
        )
    )
    # One exchange for the rows with missing rates, and one for the source rates.
    assert plan.count("Exchange hashpartitioning") == 2
