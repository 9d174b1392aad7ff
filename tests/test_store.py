"""Tests for versioned tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.building import make_df
from tests.comparing import assert_rows
from wardscore.schemas import LONG, TEXT, schema_of
from wardscore.sources.scratch import Scratch, materialize, get_scratch_root
from wardscore.sources.store import Store


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path))


def test_replace_accepts_query_on_same_table(spark, store):
    original_df = store.replace("numbers", spark.range(2))
    store.replace("numbers", store.scan("numbers").selectExpr("id + 10 AS id"))
    assert_rows(store.scan("numbers"), [(10,), (11,)])
    assert_rows(original_df, [(0,), (1,)])


def test_failed_write_leaves_previous_version_readable(spark, store):
    store.replace("numbers", spark.range(2))
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error("lost")).alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        store.replace("numbers", failing_df)
    assert_rows(store.scan("numbers"), [(0,), (1,)])
    assert_rows(store.replace("numbers", spark.range(1)), [(0,)])


def test_create_raises_on_existing_table_and_scan_raises_on_missing_table(spark, store):
    store.create("numbers", spark.range(1))
    with pytest.raises(FileExistsError):
        store.create("numbers", spark.range(1))
    with pytest.raises(FileNotFoundError, match="others"):
        store.scan("others")


def test_insert_creates_table_then_appends_by_column_name(spark, store):
    schema = schema_of(id=LONG, name=TEXT)
    store.insert("people", make_df(spark, "name string, id int", [("a", 1)]), schema)
    assert_rows(
        store.insert("people", spark.range(2, 3), schema), [(1, "a"), (2, None)]
    )


def test_insert_does_not_modify_unversioned_input_table(spark, store, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "numbers.parquet"))
    assert_rows(
        store.insert("numbers", spark.range(1, 2), schema_of(id=LONG)), [(0,), (1,)]
    )
    assert_rows(spark.read.parquet(str(tmp_path / "numbers.parquet")), [(0,)])


def test_export_csv_overwrites_previous_export(spark, store):
    store.export_csv("numbers", spark.range(5))
    assert_rows(store.export_csv("numbers", spark.range(0, 1, 1, 1)), [(0,)])
    assert [
        part.read_text()
        for part in Path(store.location("exports/numbers")).glob("*.csv")
    ] == ["id\n0\n"]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(mock_spark)


def test_scratch_context_removes_only_its_own_directory(spark):
    existing_df = materialize(spark.range(3))
    scratch_root = Path(get_scratch_root(spark))
    initial_entries = set(scratch_root.iterdir())
    with Scratch(spark) as scratch:
        assert scratch.materialize(spark.range(2)).count() == 2
        assert len(set(scratch_root.iterdir()) - initial_entries) == 1
    assert set(scratch_root.iterdir()) == initial_entries
    assert existing_df.count() == 3


def test_shared_table_is_zero_copy_and_survives_store_relocation(spark, tmp_path):
    store_a, store_b, store_c = (
        Store(spark, f"{tmp_path}/old 100%/{name}") for name in ("a", "a/b", "c")
    )
    store_a.replace("numbers", spark.range(2))
    store_a.append("numbers", "more", spark.range(2, 3))
    store_b.share("numbers", store_a)
    store_b.append("numbers", "more", spark.range(3, 4))
    store_c.share("numbers", store_b)
    store_c.insert("numbers", spark.range(4, 5), schema_of(id=LONG))

    assert [store.scan("numbers").count() for store in (store_a, store_b, store_c)] == [
        3,
        4,
        5,
    ]
    assert (
        spark.read.parquet(f"{tmp_path}/old 100%", recursiveFileLookup=True).count()
        == 5
    )
    (tmp_path / "old 100%").rename(tmp_path / "new")
    moved_store = Store(spark, f"{tmp_path}/new/c")
    assert_rows(moved_store.scan("numbers"), [(i,) for i in range(5)])
    moved_store.replace("numbers", spark.range(1))
    assert_rows(moved_store.scan("numbers"), [(0,)])
