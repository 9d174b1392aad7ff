"""Tests for star schema incremental loads, repairs and releases, and for nearest-neighbour search."""

import numpy as np
import pytest

from tests.building import csv_line, make_fact_row, make_df, make_raw_row, write_tables
from tests.comparing import assert_rows, collect_rows, run_sql
from tests.test_outputs import get_current_version_dir, read_parts
from wardscore.operators.nearest import find_candidate_pairs, find_nearest_neighbours
from wardscore.plans import maintenance, modeling, runs
from wardscore.plans.sql import load_sql
from wardscore.reports import releases
from wardscore.schemas import FACT_IDS
from wardscore.sources.deliveries import HEADER, QUARANTINE_TABLE
from wardscore.sources.store import Store
from wardscore.stats.regression import NoCompleteRowsError
from wardscore.warehouse import loading
from wardscore.warehouse.build import InvalidStarError
from wardscore.warehouse.star import TABLES, read_star


def test_append_delivery_is_idempotent_and_atomic_and_assigns_ids_above_max(
    spark, tmp_path, monkeypatch
):
    known_row = make_raw_row(number_of_completed_surveys_footnote="6 - few")
    new_row = make_raw_row(provider_id="200", state=None)
    data_dir = write_tables(
        tmp_path,
        stored_geography=[
            (5, "USA", "QA", "ELMTON", "01234"),
            (3, "USA", "QA", "ELMTON", "01234"),
        ],
        stored_hospital=[
            (1, "100", 3, "ELM HOSPITAL", "ELMTON", known_row["location"]),
            (2, "101", 8),
        ],
        stored_fact=[make_fact_row(hospital_id=40)],
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\n".join(
            [HEADER, csv_line(known_row), csv_line(new_row), csv_line(new_row), "cut"]
        )
    )

    with monkeypatch.context() as patched, pytest.raises(InvalidStarError):
        patched.setattr(loading, "count_resolved", lambda *_: 0)
        maintenance.append_delivery_to_star(spark, data_dir, f"{data_dir}/in", data_dir)
    assert (
        read_star(spark, data_dir).fact.count(),
        read_star(spark, data_dir).hospital.count(),
    ) == (1, 2)

    fact_df = maintenance.append_delivery_to_star(
        spark, data_dir, f"{data_dir}/in", data_dir
    )
    expected = [
        (1, 40, 1, 1, None, None),
        (3, 1, 2, 2, 2, "100"),
        *[(9, 41, 2, 2, 4, "200")] * 2,
    ]
    assert_rows(fact_df.select(*FACT_IDS, "new_members", "provider_id"), expected)
    assert (
        maintenance.append_delivery_to_star(
            spark, data_dir, f"{data_dir}/in", data_dir
        ).count()
        == 4
    )
    assert (
        read_star(spark, data_dir)
        .fact.where("number_of_completed_surveys_footnote = '6 - few'")
        .count()
        == 1
    )
    assert collect_rows(Store(spark, data_dir).scan(QUARANTINE_TABLE), "line_text") == [
        ("cut",)
    ]


def test_incremental_loads_write_only_new_fact_rows(spark, tmp_path):
    data_dir = write_tables(tmp_path, stored_fact=[make_fact_row()])
    output_dir = tmp_path / "out"
    for i in range(2):
        delivery_dir = tmp_path / f"in{i}"
        delivery_dir.mkdir()
        (delivery_dir / f"{i}.csv").write_text(
            "\n".join([HEADER, csv_line(make_raw_row(provider_id=str(i)))])
        )
        fact_df = maintenance.append_delivery_to_star(
            spark, data_dir, str(delivery_dir), str(output_dir)
        )
    assert_rows(
        fact_df.select("provider_id", "new_members"),
        [(None, None), ("0", None), ("1", 1)],
    )
    assert (
        spark.read.parquet(
            *map(str, output_dir.glob("star/*/stored_fact/**/*.parquet"))
        ).count()
        == 3
    )


def test_repair_fact_grain_reconciles_row_counts_and_is_idempotent(spark, tmp_path):
    fact_rows = [
        make_fact_row(answer_percent=0.0, number_of_completed_surveys=9),
        make_fact_row(linear_mean_value=0.0),
    ]
    dimensions = dict.fromkeys(
        ["stored_geography", "stored_hospital", "stored_measure", "stored_survey"],
        [(1,)],
    )
    data_dir = write_tables(
        tmp_path, stored_fact=[*fact_rows, make_fact_row(survey_id=7)], **dimensions
    )
    store = Store(spark, data_dir)

    maintenance.repair_fact_grain(spark, data_dir, data_dir)
    assert_rows(store.scan("reports/fact_grain_repair"), [(3, 1, 1, 1)])
    assert_rows(
        store.scan("quarantine/orphan_facts").select("survey_id", "reason"),
        [(7, "orphan_survey_id")],
    )
    maintenance.repair_fact_grain(spark, data_dir, data_dir)
    assert_rows(
        store.scan("stored_fact"),
        [tuple(map(fact_rows[0].get, TABLES["fact"].schema.names))],
    )


def test_release_matches_manifest_and_survives_later_failed_publish(
    spark, sample_dir, tmp_path, monkeypatch
):
    manifest = runs.publish_warehouse_release(
        spark, sample_dir, str(tmp_path)
    ).collect()
    with monkeypatch.context() as patched, pytest.raises(ZeroDivisionError):
        patched.setattr(releases, "_control_totals", lambda *_: 1 / 0)
        runs.publish_warehouse_release(spark, sample_dir, str(tmp_path))

    release_dir = get_current_version_dir(tmp_path / "releases")
    assert len(manifest) == len(read_parts(release_dir / "manifest", [])) == 36
    exports = {
        name: read_parts(release_dir / name, ["zip_code"])
        for name in {row.export_name for row in manifest}
    }
    for export_name, column, *control_totals in manifest:
        values = exports[export_name][column]
        assert control_totals == pytest.approx(
            [len(values), values.count(), values.abs().sum()]
        )
    scorecard_pdf = run_sql(
        load_sql("export_hospital_scorecard"), sample_dir
    ).to_pandas()
    assert exports["scorecard"].overall_score.sum() == pytest.approx(
        scorecard_pdf.overall_score.sum()
    )


def test_release_writes_nothing_when_model_fit_fails(spark, empty_dir, tmp_path):
    with pytest.raises(NoCompleteRowsError):
        runs.publish_warehouse_release(spark, empty_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_measure_catalogue_strips_longest_matching_suffix(spark, tmp_path):
    rows = [
        make_raw_row(
            source_measure_id="H_CLEAN_A_P", answer_percent="70", linear_mean_value=None
        )
    ]
    data_dir = write_tables(tmp_path, survey_raw=rows)
    modeling.measure_catalogue(
        spark, data_dir, data_dir, answer_endings="_P,_A_P", summary_codes="H_CLEAN_A_P"
    )
    catalogue_df = Store(spark, data_dir).scan("measure_catalogue")
    assert collect_rows(catalogue_df, "kind", "question_code", "is_summary") == [
        ("answer", "H_CLEAN", True)
    ]


def make_points_df(spark, points, owners):
    rows = [
        (point_id, owner or None, *point)
        for point_id, (owner, point) in enumerate(zip(owners.tolist(), points))
    ]
    return make_df(spark, "id long, owner int, latitude double, longitude double", rows)


def assert_five_nearest(spark, points, owners):
    neighbours_df = find_nearest_neighbours(
        make_points_df(spark, points, owners), "id", "owner", 5
    )
    lat, lon = np.radians(points).T[..., None]
    haversine = (
        np.sin((lat - lat.T) / 2) ** 2
        + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    )
    haversine[
        (owners[:, None] == owners) & (owners > 0) | np.eye(len(points), dtype=bool)
    ] = np.inf
    nearest = np.ndenumerate(np.argsort(haversine, axis=1, kind="stable")[:, :5])
    expected = [
        (i, rank + 1, neighbour)
        for (i, rank), neighbour in nearest
        if haversine[i, neighbour] < np.inf
    ]
    assert_rows(neighbours_df.drop("distance_km"), expected)


def test_nearest_neighbours_match_brute_force_in_dense_clusters_and_across_antimeridian(
    spark,
):
    rng = np.random.default_rng(0)
    uniform_points = rng.uniform([-90, -180], [90, 180], (200, 2))
    antimeridian_points = rng.uniform([0, 179.9], [0.1, 180], (40, 2)) * np.tile(
        [[1, 1], [1, -1]], (20, 1)
    )
    points = np.vstack(
        [
            uniform_points,
            antimeridian_points,
            np.full((150, 2), 40.0),
            rng.normal(40, 0.01, (100, 2)),
        ]
    )
    owners = rng.choice([0, 0, 0, *range(1, 8)], len(points))
    assert_five_nearest(spark, points, owners)


def test_dense_single_owner_cluster_avoids_all_pairs_comparison(spark):
    rng = np.random.default_rng(1)
    points = np.vstack(
        [
            rng.normal([40, -100], 0.01, (1000, 2)),
            rng.uniform([25, -125], [49, -67], (2000, 2)),
        ]
    )
    owners = np.concatenate([np.ones(1000, int), np.arange(2, 2002)])
    assert_five_nearest(spark, points, owners)
    pairs_df = find_candidate_pairs(
        make_points_df(spark, points, owners), "id", "owner", 5
    ).where("point.id < 1000")
    assert pairs_df.count() < 1000 * len(points) / 10


def test_nearest_neighbours_returns_all_eligible_points_when_fewer_than_k(spark):
    points = np.random.default_rng(2).uniform([-90, -180], [90, 180], (50, 2))
    assert_five_nearest(spark, points, np.array([1] * 47 + [2, 2, 0]))
