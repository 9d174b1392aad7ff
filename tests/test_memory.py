"""Tests that per-task memory, broadcast size and shuffle volume stay bounded as tables grow."""

import re
from datetime import date

import pytest

from tests.building import (
    make_fact_row,
    make_df,
    make_raw_row,
    make_update_row,
    write_tables,
)
from tests.comparing import assert_rows
from tests.test_scale import get_query_plan
from wardscore import schemas
from wardscore.operators import partitions
from wardscore.operators.sieve import split_by_candidate_keys
from wardscore.plans import audits, maintenance, modeling, runs, statistics
from wardscore.sources import csv_files
from wardscore.sources.store import Store
from wardscore.sources.tables import read_raw
from wardscore.warehouse import corrections
from wardscore.warehouse.build import StarBuild

# 300 rows at 4 rows per task are repartitioned into 76 partitions.
REPARTITION_PATTERN = r"Exchange hashpartitioning\(.*, 76\), REPARTITION_BY_NUM"


@pytest.fixture
def answers(monkeypatch):
    """Return 300 raw rows and lower ROWS_PER_TASK so they count as a large input.

    Each of 50 providers has three answers of 30 percent, and every row appears twice.
    """
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 4)
    return 2 * [
        make_raw_row(
            provider_id=str(provider),
            source_measure_id=f"PX_NURSE_P{answer}",
            answer_percent="30",
        )
        for provider in range(50)
        for answer in range(3)
    ]


def assert_repartitioned_before_grouping(plan):
    *downstream, upstream = re.split(REPARTITION_PATTERN, plan)
    assert downstream
    assert not re.search(r"Aggregate\(keys?=\[[^]]*source_measure_id", upstream)


def test_fuzzy_matching_does_not_broadcast_blocks_or_candidates(
    spark, tmp_path, written_plans
):
    stored_rows = [(7, "100", 1, "ELM HOSPITAL", "ELMTON", make_raw_row()["location"])]
    data_dir = write_tables(
        tmp_path,
        survey_raw=[make_raw_row(hospital_name="ELM HOSPITL")],
        stored_hospital=stored_rows,
    )
    matches_df = maintenance.fuzzy_hospital_matches(spark, data_dir)
    assert_rows(matches_df.select("decision", "hospital_id"), [("match", 7)])
    assert not re.search(r"BroadcastHashJoin \[block.*Inner", "".join(written_plans))
    assert "Broadcast" not in get_query_plan(matches_df)


@pytest.mark.parametrize(("max_blocks", "most_passed"), [(1000, 2200), (1, 10_000)])
def test_key_prefilter_preserves_rows_and_matches_even_when_saturated(
    spark, max_blocks, most_passed
):
    df = spark.range(10_000)
    candidate_ids, other_ids = (
        [row.id for row in split_df.collect()]
        for split_df in split_by_candidate_keys(df, df.filter("id % 5 = 0"), max_blocks)
    )
    assert sorted(candidate_ids + other_ids) == list(range(10_000))
    assert all(row_id % 5 for row_id in other_ids)
    assert len(candidate_ids) <= most_passed


def test_raw_rows_without_updates_bypass_upsert_join(spark, monkeypatch):
    upsert_targets = []
    original_upsert = corrections.upsert
    monkeypatch.setattr(
        corrections,
        "upsert",
        lambda df, *args: upsert_targets.append(df) or original_upsert(df, *args),
    )
    other_providers = [None, None, *map(str, range(100))]
    raw_df = make_df(
        spark,
        schemas.RAW,
        [
            make_raw_row(provider_id=provider)
            for provider in ["100", "100", *other_providers]
        ],
    )
    merged_df = corrections.apply_updates(
        raw_df, make_df(spark, schemas.UPDATES, [make_update_row(1, hour=1)])
    )
    assert_rows(
        merged_df.select("provider_id", "update_id"),
        [("100", 1), *((provider, None) for provider in other_providers)],
    )
    assert_rows(upsert_targets[0].select("provider_id"), [("100",), ("100",)])


def test_gzip_survey_csv_round_trip(spark, tmp_path):
    rows = [
        make_raw_row(location='1 "ELM" ROAD,\nELMTON'),
        make_raw_row(city=None),
    ] * 500
    source_df = (
        make_df(spark, schemas.RAW, rows)
        .coalesce(1)
        .toDF(*schemas.CSV_HEADER_TO_COLUMN)
    )
    csv_files.write_csv(source_df, f"{tmp_path}/files", "gzip")
    (part_file,) = (tmp_path / "files").glob("*.csv.gz")
    assert part_file.stat().st_size < 10 * len(rows)
    loaded_df = csv_files.read_survey_csv(spark, f"{tmp_path}/files", multi_line=True)
    assert_rows(loaded_df, [tuple(row.values()) for row in rows])


def test_star_rating_estimation_repartitions_before_grouping(
    spark, tmp_path, answers, written_plans
):
    answers[0] = make_raw_row(
        provider_id="0", source_measure_id="PX_ALL_STAR", patient_survey_star_rating="4"
    )
    estimates_df = statistics.estimate_missing_stars(
        spark, write_tables(tmp_path, survey_raw=answers)
    )
    assert_rows(
        estimates_df.select("actual_stars", "estimated_stars"),
        [(4, 4)] + [(None, 4)] * 49,
    )
    results_plan, measures_plan = written_plans[:2]
    assert_repartitioned_before_grouping(results_plan)
    assert "Join" not in measures_plan


def assert_fact_is_built_without_a_sort(plans):
    (fact_plan,) = (plan for plan in plans if "_lookup_location" in plan)
    assert "ShuffledHashJoin" in fact_plan
    assert "Sort" not in fact_plan


def test_hospital_lookup_does_not_sort_raw_rows(spark, tmp_path, written_plans):
    data_dir = write_tables(
        tmp_path,
        survey_raw=[
            make_raw_row(),
            make_raw_row(),
            make_raw_row(provider_id=None, state=None),
        ],
    )
    fact_df = modeling.build_star_schema(spark, data_dir)
    assert_rows(
        fact_df.select("provider_id", "state"),
        [("100", "QA"), ("100", "QA"), (None, None)],
    )
    assert_fact_is_built_without_a_sort(written_plans)


def test_coerced_fact_is_denormalized_with_one_shuffle_join_and_no_sort(
    spark, tmp_path, written_plans
):
    rows = [
        make_raw_row(),
        make_raw_row(state="QB", survey_response_rate_percent="Not Available"),
    ]
    fact_df = modeling.fact_survey_coerced(
        spark, write_tables(tmp_path, survey_raw=rows)
    )
    assert_rows(
        fact_df.select("provider_id", "state", schemas.RATE),
        [("100", "QA", 25.0), ("100", "QB", 0.0)],
    )
    assert_fact_is_built_without_a_sort(written_plans)
    assert get_query_plan(fact_df).count("ShuffledHashJoin") == 1
    assert "Sort" not in get_query_plan(fact_df)


def test_resumed_run_builds_fact_without_sort(spark, tmp_path, written_plans):
    data_dir = write_tables(tmp_path, survey_raw=[make_raw_row(), make_raw_row()])
    store = Store(spark)
    StarBuild(store, read_raw(spark, data_dir)).store_dimensions()
    assert_rows(
        runs.run_state_report(spark, data_dir, store.root.path), [("QA", 2, 2, 25.0)]
    )
    assert_fact_is_built_without_a_sort(written_plans)


def test_answer_percent_sums_repartitions_once_before_aggregation(
    spark, tmp_path, answers
):
    totals_df = audits.answer_percent_sums(
        spark, write_tables(tmp_path, survey_raw=answers)
    )
    assert_rows(totals_df.select("answers", "percent_total"), [(3, 90.0)] * 50)
    assert_repartitioned_before_grouping(get_query_plan(totals_df))
    assert get_query_plan(totals_df).count("Exchange") == 1


def test_backfill_repartitions_rates_before_grouping_and_joining(
    spark, tmp_path, answers, written_plans
):
    data_dir = write_tables(
        tmp_path,
        survey_raw=[row | {"zip_code": "12345"} for row in answers],
        stored_fact=[make_fact_row(), make_fact_row(hospital_id=None)],
        stored_geography=[{"country_id": 1, "zip_code": "12345"}],
        stored_hospital=[
            {"hospital_id": 1, "hospital_name": answers[0]["hospital_name"]}
        ],
        stored_measure=[(1, answers[0]["source_measure_id"])],
        stored_survey=[(1, answers[0]["survey_question"])],
    )
    filled_df = maintenance.backfill_via_dimensions(spark, data_dir)
    assert_rows(
        filled_df.select("hospital_id", schemas.BACKFILLED_RATE),
        [(1, 25.0), (None, None)],
    )
    assert_repartitioned_before_grouping(written_plans[1])
    assert get_query_plan(filled_df).count("REPARTITION_BY_NUM") == 2


def test_consistency_audit_shuffles_one_digest_per_row(spark, tmp_path, answers):
    audit_df = audits.submission_consistency(
        spark, write_tables(tmp_path, survey_raw=answers)
    )
    assert_rows(
        audit_df.drop("provider_id", "measure_end_date"), [(6, 3, 3, 1, 1, False)] * 50
    )
    assert_repartitioned_before_grouping(get_query_plan(audit_df))
    assert not re.search("Expand.*digest", get_query_plan(audit_df))


def test_restatement_audit_repartitions_and_groups_only_matched_submissions(
    spark, tmp_path, answers, written_plans
):
    period = date(2022, 7, 1), date(2023, 6, 30)
    data_dir = write_tables(
        tmp_path,
        survey_raw=[*answers, *[make_raw_row(provider_id="never stored")] * 100],
        stored_fact=[make_fact_row(hospital_id=n) for n in range(60)],
        stored_hospital=[(n, str(n)) for n in range(60)],
        stored_measure=[(1, "PX_NURSE_P0", *period)],
    )
    changes_df = audits.restated_results(spark, data_dir)
    assert_rows(
        changes_df.select("change_kind"), [("revised",), ("added",), ("added",)] * 50
    )
    # Submissions present in both tables have 300 raw and 50 stored rows, giving 88 partitions at 4 rows per task.
    downstream, upstream = re.split(
        r"Exchange hashpartitioning\(.*, 88\), REPARTITION_BY_NUM",
        get_query_plan(changes_df),
    )
    assert "Sort" not in downstream + upstream
    assert not re.search(
        r"Aggregate\(keys?=\[[^]]*measure_id", upstream + "".join(written_plans)
    )


def test_restatement_audit_ignores_null_keys_and_deduplicates_across_ids_and_date_formats(
    spark, tmp_path, empty_dir
):
    period = date(2022, 7, 1), date(2023, 6, 30)
    invalid_keys = [
        {column: value}
        for column in ("provider_id", "measure_end_date")
        for value in (None, "02/30/23")
    ]
    raw_rows = [
        *(
            make_raw_row(source_measure_id="A", measure_end_date=end)
            for end in ("06/30/23", "06/30/2023", "06/30/2023")
        ),
        make_raw_row(source_measure_id="B", linear_mean_value=None),
        make_raw_row(source_measure_id="NEW", linear_mean_value=None),
        make_raw_row(provider_id="200", source_measure_id=None),
        *(
            make_raw_row(source_measure_id="A", linear_mean_value="99", **overrides)
            for overrides in invalid_keys
        ),
    ]
    facts = [
        (1, 1, 70.0),
        (2, 2, 80.0),
        (2, 2, 80.0),
        (1, 3, None),
        (1, 4, 0.0),
        (1, 5, 1.0),
        (1, 6, 1.0),
    ]
    facts += [(hospital_id, 1, 99.0) for hospital_id in (3, 4, 5, 9, None)] + [
        (1, None, 99.0),
        (1, 9, 99.0),
    ]
    codes = enumerate(["A", "A", "B", "OLD", None], 1)
    data_dir = write_tables(
        tmp_path,
        survey_raw=raw_rows,
        stored_fact=[
            make_fact_row(hospital_id=h, measure_id=m, linear_mean_value=value)
            for h, m, value in facts
        ],
        stored_hospital=[
            (1, "100"),
            (1, "100"),
            (2, "100"),
            (3, "200"),
            (4, None),
            (5, "500"),
        ],
        stored_measure=[
            *((measure_id, code, *period) for measure_id, code in codes),
            (6, "A", period[0], None),
        ],
    )
    expected = [
        ("A", "revised", 80.0, 90.0),
        ("NEW", "added", None, None),
        ("OLD", "withdrawn", 0.0, None),
    ]
    assert_rows(
        audits.restated_results(spark, data_dir),
        [("100", *period, *change) for change in expected],
    )
    assert_rows(audits.restated_results(spark, empty_dir), [])


def test_reported_rate_fact_is_built_without_sort(spark, tmp_path, written_plans):
    rows = [
        make_raw_row(survey_response_rate_percent=rate)
        for rate in ("25", "9%", "Not Available", None)
    ]
    fact_df = modeling.fact_survey_reported(
        spark, write_tables(tmp_path, survey_raw=rows)
    )
    assert_rows(fact_df.select(schemas.RATE), [(25.0,), (None,)])
    assert_fact_is_built_without_a_sort(written_plans)
