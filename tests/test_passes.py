"""Tests that loads avoid redundant scans of large tables. The input files and their defects are synthetic."""

import uuid

import pytest

from tests.building import (
    csv_line,
    make_fact_row,
    make_df,
    make_raw_row,
    make_star,
    write_tables,
)
from tests.comparing import assert_rows
from wardscore import schemas
from wardscore.operators.distinct import get_distinct_keys
from wardscore.plans import maintenance
from wardscore.sources.deliveries import HEADER
from wardscore.sources.scratch import Scratch
from wardscore.sources.store import Store
from wardscore.sources.tables import read_raw
from wardscore.warehouse.build import InvalidStarError, StarBuild, count_resolved
from wardscore.warehouse.star import DIMENSIONS, STAR_BUILDS, read_star

N_ROWS = 6000


def count_rows_read(spark, action):
    """Run the action and return the number of rows its tasks read from files."""
    sc = spark.sparkContext._jsc.sc()
    tag = uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc.listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForTag(tag)
        for stage_id in tracker.getJobInfo(job_id).get().stageIds()
    }
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


def write_input_csv(input_dir, rows, header=HEADER):
    input_dir.mkdir()
    (input_dir / "a.csv").write_text("\n".join([header, *map(csv_line, rows)]))
    return str(input_dir)


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(None, None, None)],
        [("x", None, 1), ("x", None, 1), (None, "", 1), (None,) * 3],
    ],
)
def test_get_distinct_keys_deduplicates_each_key_and_preserves_nulls(spark, rows):
    df = make_df(spark, "a string, b string, c int", rows)
    (a_keys_df, ba_keys_df, c_keys_df), n_rows = get_distinct_keys(
        df, [["a"], ["b", "a"], ["c"]], Scratch(spark)
    )
    assert n_rows == len(rows)
    assert_rows(a_keys_df, list({(a,) for a, _, _ in rows}))
    assert_rows(ba_keys_df, list({(b, a) for a, b, _ in rows}))
    assert_rows(c_keys_df, list({(c,) for _, _, c in rows}))


def test_null_and_orphan_foreign_keys_count_as_unresolved(spark):
    star = make_star(spark, **dict.fromkeys(DIMENSIONS, [(1,)]))
    unresolved_rows = [
        make_fact_row(**{key: value}) for key in schemas.FACT_IDS for value in (None, 7)
    ]
    assert count_resolved(
        star,
        make_df(
            spark, schemas.FACT, [make_fact_row(), make_fact_row(), *unresolved_rows]
        ),
    ) == (10, 2)
    assert count_resolved(star, make_df(spark, schemas.FACT, [])) == (0, 0)


def test_build_scans_raw_table_twice_and_fact_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        survey_raw=[make_raw_row(provider_id=str(n % 10)) for n in range(N_ROWS)],
    )
    assert (
        count_rows_read(spark, StarBuild(Store(spark), read_raw(spark, data_dir)).run)
        // N_ROWS
        == 3
    )


def test_build_preserves_null_members_and_duplicate_facts_and_normalizes_keys(spark):
    null_row = dict.fromkeys(schemas.RAW_COLUMNS)
    reformatted_row = make_raw_row(zip_code="1234", measure_end_date="06/30/23")
    star = StarBuild(
        Store(spark),
        make_df(
            spark, schemas.RAW, [null_row, null_row, make_raw_row(), reformatted_row]
        ),
    ).run()
    assert_rows(star.fact.select(*schemas.FACT_IDS), [(1, 1, 1, 1), (2, 2, 2, 2)] * 2)
    assert [star.table(role).count() for role in DIMENSIONS] == [2, 2, 2, 2]


def test_build_from_empty_input_produces_valid_empty_star(spark, empty_dir):
    star = StarBuild(Store(spark), read_raw(spark, empty_dir)).run()
    assert [star.table(role).count() for role in (*DIMENSIONS, "fact")] == [0] * 5


def test_append_scans_records_twice_and_stored_fact_once(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_fact=[make_fact_row()] * N_ROWS)
    input_dir = write_input_csv(
        tmp_path / "in", [make_raw_row(provider_id=str(n % 10)) for n in range(N_ROWS)]
    )
    rows_read = count_rows_read(
        spark, lambda: maintenance.append_delivery_to_star(spark, data_dir, input_dir)
    )
    expected_scans = {"lines": 3, "records": 2, "stored fact": 1, "added fact": 1}
    assert rows_read // N_ROWS == sum(expected_scans.values())


@pytest.mark.parametrize("output", ["data", "elsewhere"])
def test_append_preserves_nulls_and_duplicates_without_reusing_orphan_ids(
    spark, tmp_path, output
):
    data_dir = write_tables(
        tmp_path / "data",
        stored_geography=[(-5, "USA", None, None, None)],
        stored_fact=[
            make_fact_row(
                country_id=None, hospital_id=2**40, measure_id=None, survey_id=-3
            )
        ],
    )
    null_row = dict.fromkeys(schemas.RAW_COLUMNS)
    input_dir = write_input_csv(
        tmp_path / "in",
        [
            null_row,
            null_row,
            make_raw_row(),
            make_raw_row(zip_code="1234", measure_end_date="06/30/23"),
        ],
    )
    fact_df = maintenance.append_delivery_to_star(
        spark, data_dir, input_dir, str(tmp_path / output)
    )
    appended_rows = [
        (-5, 2**40 + 1, 1, -2, 3, None),
        (-4, 2**40 + 2, 2, -1, 4, "100"),
    ] * 2
    assert_rows(
        fact_df.select(*schemas.FACT_IDS, "new_members", "provider_id"),
        [(None, 2**40, None, -3, None, None), *appended_rows],
    )


@pytest.mark.parametrize(("header", "fact_rows"), [(HEADER, 1), ("not the header", 0)])
def test_append_to_empty_star_requires_valid_header(
    spark, empty_dir, tmp_path, header, fact_rows
):
    input_dir = write_input_csv(tmp_path / "in", [make_raw_row()], header)
    output_dir = str(tmp_path / "out")
    assert (
        maintenance.append_delivery_to_star(
            spark, empty_dir, input_dir, output_dir
        ).count()
        == fact_rows
    )
    assert Store(spark, output_dir).exists(STAR_BUILDS) == bool(fact_rows)


def test_append_skips_rejected_and_already_loaded_files(spark, empty_dir, tmp_path):
    input_dir = write_input_csv(tmp_path / "in", [make_raw_row()])
    output_dir = str(tmp_path / "out")
    maintenance.append_delivery_to_star(spark, empty_dir, input_dir, output_dir)
    for name, header in {
        "a": HEADER,
        "b": HEADER,
        "marked": f"\ufeff{HEADER}",
        "other": HEADER.upper(),
    }.items():
        line = csv_line(make_raw_row(provider_id=name, source_measure_id=name))
        (tmp_path / f"in/{name}.csv").write_bytes(f"{header}\n{line}\n".encode())
    fact_df = maintenance.append_delivery_to_star(
        spark, empty_dir, input_dir, output_dir
    )
    assert_rows(fact_df.select("provider_id", "new_members"), [("100", None), ("b", 2)])
    assert [
        read_star(spark, output_dir).table(role).count() for role in DIMENSIONS
    ] == [1, 2, 2, 1]


def test_append_raises_on_duplicate_dimension_id(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stored_geography=[(1, "USA", "QA", "ELMTON", "01234")] * 2
    )
    with pytest.raises(InvalidStarError):
        maintenance.append_delivery_to_star(
            spark, data_dir, write_input_csv(tmp_path / "in", [make_raw_row()])
        )
