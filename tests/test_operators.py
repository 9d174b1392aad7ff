"""Tests for the generic DataFrame operators against hand-computed and brute-force results."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql.functions import asc, col, desc

from tests.building import make_df
from tests.comparing import assert_rows, collect_rows
from wardscore.operators import columns, graph, joins, ordering, profiles, updates
from wardscore.schemas import DOUBLE, LONG, TEXT, schema_of

KEY_VALUE_SCHEMA = "key long, value double"


@pytest.fixture
def many_ranges(configure):
    """Disable AQE partition coalescing so even tiny tables span several shuffle partitions."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "7",
        }
    )


def test_lookup_matches_nulls_only_on_null_safe_keys(spark):
    df = make_df(spark, "key long", [(1,), (None,)])
    lookup_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, 1.0), (None, 2.0)])
    assert_rows(joins.lookup(df, lookup_df, ["key"]), [(1, 1.0)])
    assert_rows(
        joins.lookup(df, lookup_df, ["key"], null_safe=["key"]), [(1, 1.0), (None, 2.0)]
    )


def test_lookup_first_respects_order_by_and_preserves_row_count(spark):
    df = make_df(spark, "key long", [(1,), (1,), (2,)])
    source_df = make_df(
        spark,
        "key long, value double, day int",
        [(1, 9.0, 2), (1, 4.0, 3), (1, None, 1)],
    )
    assert_rows(
        joins.lookup_first(df, source_df, ["key"], "value"),
        [(1, 4.0), (1, 4.0), (2, None)],
    )
    assert_rows(
        joins.lookup_first(df, source_df, ["key"], "value", order_by="day"),
        [(1, 9.0), (1, 9.0), (2, None)],
    )


def test_existence_checks_ignore_right_side_duplicates(spark):
    left_df = make_df(spark, "key long", [(1,), (1,), (2,), (2,), (None,)])
    right_df = make_df(spark, "key long", [(1,), (1,), (None,)])
    assert_rows(joins.semi_join(left_df, right_df, ["key"]), [(1,), (1,)])
    assert_rows(joins.find_unmatched_keys(left_df, right_df, ["key"]), [(2,), (None,)])
    assert_rows(joins.count_matched_rows(left_df, right_df, ["key"]), [(5, 2)])


def test_keep_if_nonempty_returns_all_rows_or_none(spark):
    assert joins.keep_if_nonempty(spark.range(3), spark.range(5)).count() == 3
    assert (
        joins.keep_if_nonempty(spark.range(3), spark.range(5).filter("id > 9")).count()
        == 0
    )


@pytest.mark.parametrize(
    ("update", "expected"),
    [
        (
            lambda target_df, source_df: updates.backfill_nulls(
                target_df, source_df, ["key"], "value"
            ),
            [9.0, 5.0, 7.0],
        ),
        (
            lambda target_df, source_df: updates.backfill_matched(
                target_df, source_df, ["key"], "value"
            ),
            [9.0, 9.0, 7.0],
        ),
        (
            lambda target_df, source_df: updates.enrich_dim_first(
                target_df, source_df, "key", "value"
            ),
            [9.0, 9.0, None],
        ),
        (
            lambda target_df, source_df: updates.enrich_dim_avg(
                target_df, source_df, "key", "value"
            ),
            [9.0, 10.0, 7.0],
        ),
    ],
    ids=["only nulls", "all matched", "first or null", "mean or old"],
)
def test_update_overwrite_semantics(spark, update, expected):
    target_df = make_df(spark, KEY_VALUE_SCHEMA, [(1, None), (2, 5.0), (3, 7.0)])
    source_df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, 9.0), (2, 11.0), (2, 9.0), (3, None)]
    )
    assert_rows(update(target_df, source_df), list(enumerate(expected, 1)))


def test_upsert_replaces_all_rows_with_matching_key(spark):
    target_df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, 1.0), (1, 2.0), (2, 3.0), (None, 4.0)]
    )
    merged_df = updates.upsert(
        target_df, make_df(spark, KEY_VALUE_SCHEMA, [(1, 8.0), (3, 9.0)]), ["key"]
    )
    assert_rows(merged_df, [(1, 8.0), (2, 3.0), (3, 9.0), (None, 4.0)])


@pytest.mark.parametrize("partitions", [1, 7])
def test_surrogate_keys_are_dense_and_in_code_point_order(
    spark, many_ranges, partitions
):
    names = [
        None,
        *sorted(["", " ", "B", "a", "é", "￮", "\U0001f3e5", *map(str, range(300))]),
    ]
    shuffled_df = make_df(
        spark,
        "name string",
        [(name,) for name in Random(partitions).sample(names, len(names))],
    )
    keyed_df = ordering.add_surrogate_key(
        shuffled_df.repartition(partitions), "id", ["name"], after=10
    )
    assert_rows(keyed_df, list(enumerate(names, 11)))


def test_running_totals_span_partitions_and_reset_per_group(spark, many_ranges):
    amounts = {"large": [n % 7 for n in range(400)], None: [5, 6, 7], "single": [3]}
    rows = [
        (name, position, amount)
        for name, group in amounts.items()
        for position, amount in enumerate(group)
    ]
    df = make_df(
        spark, "name string, place int, amount long", Random(0).sample(rows, len(rows))
    )
    expected = [
        (name, position, group[position], total, sum(group))
        for name, group in amounts.items()
        for position, total in enumerate(accumulate(group))
    ]
    assert_rows(
        ordering.add_running_total(df, col("amount"), ["place"], within=["name"]),
        expected,
    )


def test_top_rows_are_numbered_in_order(spark):
    df = make_df(
        spark, KEY_VALUE_SCHEMA, [(1, 5.0), (2, 9.0), (3, 5.0), (4, None)]
    ).repartition(3)
    assert collect_rows(ordering.get_top_rows(df, 2, desc("value"), asc("key"))) == [
        (1, 2, 9.0),
        (2, 1, 5.0),
    ]


def brute_force_components(edges):
    roots = {node: node for edge in edges for node in edge}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return [(node, root) for node, root in roots.items() if node != root]


def test_connected_components_on_chain_hub_and_random_graphs(spark, many_ranges):
    rng = Random(3)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((299, spoke) for spoke in range(200, 299)),
        *((rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)),
        (700, 700),
        (800, 801),
        (801, 800),
    ]
    assert_rows(
        graph.connected_components(make_df(spark, "a long, b long", edges), "a", "b"),
        brute_force_components(edges),
    )


def test_profile_counts_large_integers_exactly_and_handles_all_null_column(spark):
    df = make_df(
        spark,
        KEY_VALUE_SCHEMA,
        [(2**53, None), (2**53 + 1, None), (2**53, None), (None, None)],
    )
    key_profile, value_profile = (
        profiles.profile_columns(df, ["key", "value"]).orderBy("column_name").collect()
    )
    assert key_profile[:4] == ("key", 4, 3, 2)
    assert value_profile == ("value", 4, 0, 0, None, None, None)


def test_dropping_and_adding_same_column_resets_it_to_null(spark):
    altered_df = columns.alter_columns(
        make_df(spark, KEY_VALUE_SCHEMA, [(1, 2.0)]),
        drop=["value"],
        add={"value": DOUBLE, "note": TEXT},
    )
    assert altered_df.dtypes == [
        ("key", "bigint"),
        ("value", "double"),
        ("note", "string"),
    ]
    assert_rows(altered_df, [(1, None, None)])


def test_conform_to_schema_matches_by_name_and_rejects_extra_columns(spark):
    df = make_df(spark, KEY_VALUE_SCHEMA, [(1, 2.0)])
    assert_rows(
        columns.conform_to_schema(df, schema_of(note=TEXT, value=DOUBLE, key=LONG)),
        [(None, 2.0, 1)],
    )
    with pytest.raises(ValueError, match="value"):
        columns.conform_to_schema(df, schema_of(key=LONG))
