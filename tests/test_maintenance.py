"""Tests for stored table maintenance and fuzzy matching of hospitals whose attributes have changed."""

import shutil

import pytest

from tests.building import (
    make_fact_row,
    make_df,
    make_raw_row,
    make_star,
    make_update_row,
    write_tables,
)
from tests.comparing import assert_rows, collect_rows
from wardscore import schemas
from wardscore.plans import maintenance
from wardscore.schemas import BACKFILLED_RATE
from wardscore.sources.store import Store
from wardscore.sources.tables import read_raw
from wardscore.warehouse import backfills, identity, matching
from wardscore.warehouse.star import read_star


@pytest.mark.parametrize(
    ("job", "read_table"),
    [
        (
            maintenance.append_new_hospitals,
            lambda spark, data_dir: read_star(spark, data_dir).hospital,
        ),
        (
            maintenance.merge_stored_fact,
            lambda spark, data_dir: read_star(spark, data_dir).fact,
        ),
        (
            maintenance.merge_duplicate_members,
            lambda spark, data_dir: read_star(spark, data_dir).fact,
        ),
        (
            maintenance.backfill_null_rates,
            lambda spark, data_dir: read_star(spark, data_dir).fact,
        ),
        (
            maintenance.measure_mean_rate,
            lambda spark, data_dir: read_star(spark, data_dir).measure,
        ),
        (maintenance.merge_survey_updates, read_raw),
    ],
)
def test_in_place_job_is_idempotent(spark, awkward_dir, tmp_path, job, read_table):
    data_dir = str(shutil.copytree(awkward_dir, tmp_path / "warehouse"))
    before = collect_rows(read_table(spark, data_dir))
    job(spark, data_dir, data_dir)
    after = collect_rows(read_table(spark, data_dir))
    job(spark, data_dir, data_dir)
    assert set(after) != set(before)
    assert_rows(read_table(spark, data_dir), after)


@pytest.mark.parametrize(
    "job",
    [
        maintenance.backfill_via_dimensions,
        maintenance.backfill_null_rates,
        maintenance.overwrite_matched_rates,
        maintenance.repair_response_rates,
    ],
)
def test_backfill_preserves_other_columns(spark, awkward_dir, tmp_path, job):
    job(spark, awkward_dir, str(tmp_path))
    original_rows = collect_rows(
        read_star(spark, awkward_dir).fact.drop(BACKFILLED_RATE)
    )
    assert_rows(
        read_star(spark, str(tmp_path)).fact.drop(BACKFILLED_RATE), original_rows
    )


@pytest.mark.parametrize(
    ("provider_key", "expected"),
    [
        (backfills.same_text, [30.0, 40.0, None]),
        (backfills.same_number, [20.0, None, None]),
        (backfills.same_number_or_text, [20.0, 40.0, None]),
    ],
)
def test_provider_id_join_key_strategies(spark, provider_key, expected):
    star = make_star(
        spark,
        hospital=[(1, "7"), (2, "7R"), (3, None)],
        fact=[make_fact_row(hospital_id=n) for n in (1, 2, 3)],
    )
    rates = {"7": "30", " 007": "20", "7R": "40", None: "1"}
    raw_df = make_df(
        spark,
        schemas.RAW,
        [
            make_raw_row(provider_id=key, survey_response_rate_percent=rate)
            for key, rate in rates.items()
        ],
    )
    filled_df = backfills.fill_missing_rates(star, raw_df, provider_key)
    assert_rows(
        filled_df.select("hospital_id", BACKFILLED_RATE), list(enumerate(expected, 1))
    )


def test_rate_repair_writes_summary_report(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        survey_raw=[make_raw_row()],
        stored_hospital=[(1, "100")],
        stored_fact=[
            make_fact_row(),
            make_fact_row(survey_response_rate_float=25.0),
            make_fact_row(hospital_id=9, survey_response_rate_float=3.0),
        ],
    )
    assert_rows(
        maintenance.repair_response_rates(spark, data_dir, data_dir),
        [(1, 2, 25.0, 1), (9, 1, None, 1)],
    )
    assert_rows(
        Store(spark, data_dir).scan("reports/response_rate_repair"),
        [(3, 2, 25.0, 25.0)],
    )


def test_unmatched_rows_are_quarantined_unchanged(spark, tmp_path):
    unknown_hospital_row = make_raw_row(provider_id="999", zip_code="1")
    unknown_measure_row = make_raw_row()
    data_dir = write_tables(
        tmp_path,
        survey_raw=[unknown_hospital_row, unknown_measure_row],
        stored_hospital=[(1, "100")],
    )
    assert maintenance.merge_stored_fact(spark, data_dir, data_dir).isEmpty()
    expected = [
        (*unknown_hospital_row.values(), "unknown_hospital"),
        (*unknown_measure_row.values(), "unknown_measure"),
    ]
    assert_rows(Store(spark, data_dir).scan("quarantine/unplaceable_rows"), expected)


def test_merge_applies_latest_update_and_quarantines_invalid_updates(spark, tmp_path):
    updates = [
        make_update_row(1, hour=5, linear_mean_value="81"),
        make_update_row(
            2, hour=5, linear_mean_value="82", measure_start_date="07/01/2022"
        ),
        make_update_row(3, hour=4, linear_mean_value="83"),
        make_update_row(4, hour=None),
        make_update_row(5, hour=9, measure_end_date="06/31/2023"),
    ]
    data_dir = write_tables(
        tmp_path,
        survey_raw=[make_raw_row(), make_raw_row(), make_raw_row(provider_id=None)],
        survey_updates=updates,
    )
    merged_df = maintenance.merge_survey_updates(spark, data_dir, data_dir)
    assert_rows(
        merged_df.select("provider_id", "linear_mean_value", "update_id"),
        [("100", "82", 2), (None, "90", None)],
    )
    assert_rows(
        Store(spark, data_dir).scan("quarantine/ignored_updates").select("update_id"),
        [(4,), (5,)],
    )


def test_geography_deduplication_cascades_to_hospitals(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        stored_geography=[(1, "USA", "QA"), (2, "USA", "QA"), (3, "USA", "QB")],
        stored_hospital=[(1, "100", 2), (2, "100", 1), (3, "100", 3)],
        stored_fact=[(2, 2), (2, 2), (3, 3), (None, 99)],
    )
    id_mapping_df = maintenance.merge_duplicate_members(spark, data_dir, data_dir)
    assert_rows(id_mapping_df, [("stored_geography", 2, 1), ("stored_hospital", 2, 1)])
    star = read_star(spark, data_dir)
    assert_rows(star.hospital.select("hospital_id", "country_id"), [(1, 1), (3, 3)])
    assert_rows(
        star.fact.select("country_id", "hospital_id"),
        [(1, 1), (1, 1), (3, 3), (None, 99)],
    )


def test_history_uses_most_frequent_name_and_adds_version_when_name_reverts(spark):
    names = {18: ["A", "A", "0 TYPO"], 20: ["A"], 21: ["B", "C"], 22: ["A"]}
    rows = [
        make_raw_row(hospital_name=name, measure_start_date=f"07/01/{year}")
        for year in names
        for name in names[year]
    ]
    history_df = identity.build_name_and_address_history(
        make_df(spark, schemas.RAW, rows)
    )
    assert_rows(
        history_df.selectExpr(
            "version", "hospital_name", "year(valid_from)", "year(valid_to)"
        ),
        [(1, "A", 2018, 2021), (2, "B", 2021, 2022), (3, "A", 2022, None)],
    )


ELM_SITE = make_raw_row()["location"]
OAK_SITE = "88 OAK LANE ELMTON, QA 01234 (40.6, -80.3)"
NEW_SITE = "530 HILL STREET ELMTON, QA 01234"


def test_fuzzy_matching_distinguishes_changed_from_new_hospitals(spark):
    star = make_star(
        spark,
        geography=[(1, "USA", "QA", "ELMTON", "01234")],
        hospital=[
            (1, "100", 1, "OLD ELM INFIRMARY", "ELMTON", "7 MILL WAY ELMTON, QA 01234"),
            (2, "100", 1, "ELM HOSPITAL", "ELMTON", ELM_SITE),
            (3, "200", 99, "OAK CLINIC", "ELMTON", OAK_SITE),
            (4, None, None, None, None, None),
        ],
    )
    # The typos are synthetic. Each case is (provider ID, name, location, expected decision, expected hospital ID).
    cases = [
        ("0100 ", "Elm Hospital", ELM_SITE, "match", 2),
        ("100", "ELM HOSPTIAL", ELM_SITE[:-4], "match", 2),
        ("100", "RIVERSIDE CAMPUS", ELM_SITE, "match", 2),
        ("200", "OAK CLINIC", NEW_SITE, "match", 3),
        ("777", "OAK CLINIK", "88 OAK LANF ELMTON, QA 01234", "match", 3),
        ("778", "RIVERSIDE CAMPUS", OAK_SITE, "match", 3),
        ("779", "OAK CLINIC", NEW_SITE, "review", 3),
        ("780", "BIRCH HOUSE", "89 OAK LANE ELMTON, QA 01234", "new", None),
        (None, None, None, "new", None),
    ]
    rows = [
        make_raw_row(provider_id=provider, hospital_name=name, location=location)
        for provider, name, location, *_ in cases
    ]
    matches_df = matching.match_unknown_hospitals(
        star, make_df(spark, schemas.RAW, [make_raw_row(), *rows, *rows])
    )
    assert_rows(
        matches_df.select(
            "provider_id", "hospital_name", "location", "decision", "hospital_id"
        ),
        cases,
    )


def test_same_name_hospitals_in_one_city_are_matched_by_address(spark):
    locations = {n: f"{n} ELM ROAD ELMTON, QA 01234" for n in range(1, 301)}
    stored_rows = [
        (n, str(n), 1, "ELM HOSPITAL", "ELMTON", location)
        for n, location in locations.items()
    ]
    renumbered_rows = [
        make_raw_row(provider_id=str(5000 + n), location=location.replace("ROAD", "RD"))
        for n, location in locations.items()
    ]
    matches_df = matching.match_unknown_hospitals(
        make_star(spark, geography=[], hospital=stored_rows),
        make_df(spark, schemas.RAW, renumbered_rows),
    )
    assert_rows(
        matches_df.select("provider_id", "decision", "hospital_id"),
        [(str(5000 + n), "match", n) for n in locations],
    )
