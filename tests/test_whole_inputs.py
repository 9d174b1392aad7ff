"""Check that optimizations do not drop measures, match candidates, ID precision or input bytes."""

from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.building import csv_line, make_df, make_raw_row, make_star
from tests.comparing import assert_rows, collect_rows
from wardscore import schemas
from wardscore.plans import ingest
from wardscore.sources.csv_files import read_scores_csv
from wardscore.sources.deliveries import HEADER, QUARANTINE_TABLE
from wardscore.sources.store import Store
from wardscore.stats.sampling import bootstrap_means
from wardscore.stats.stars import estimate_stars, held_out_accuracy
from wardscore.warehouse.matching import match_unknown_hospitals

SITE = "1 ELM ROAD ELMTON, QA 01234"
OTHER_SITE = "88 OAK LANE ELMTON, QA 01234"


def get_match_decisions(spark, existing, incoming):
    """Return (decision, stored provider ID) for each incoming provider ID.

    Hospitals are (provider ID, name, location) tuples. Existing hospitals get surrogate keys starting at 0.
    """
    hospitals = [
        (key, provider_id, 1, name, "ELMTON", site)
        for key, (provider_id, name, site) in enumerate(existing)
    ]
    star = make_star(
        spark, geography=[(1, "USA", "QA", "ELMTON", "01234")], hospital=hospitals
    )
    raw_rows = [
        make_raw_row(provider_id=provider_id, hospital_name=name, location=site)
        for provider_id, name, site in incoming
    ]
    matches = match_unknown_hospitals(
        star, make_df(spark, schemas.RAW, raw_rows)
    ).collect()
    return {row.provider_id: (row.decision, row.stored_provider_id) for row in matches}


def test_star_estimates_handle_many_measures_and_ignore_noisy_provider(spark):
    provider_measures_df = spark.range(400 * 301).selectExpr(
        "id div 301 AS provider", "id % 301 AS measure"
    )
    raw_df = provider_measures_df.withColumn(
        "stars", expr("pmod(hash(provider), 5) + 1")
    ).selectExpr(
        "string(provider) AS provider_id",
        "'06/30/2023' AS measure_end_date",
        "if(measure = 0, 'SUMMARY', string(measure)) AS source_measure_id",
        "if(measure = 0, string(stars), NULL) AS patient_survey_star_rating",
        "if(measure = 0, NULL, string(20 + 5 * stars + pmod(hash(provider, measure), 40))) AS answer_percent",
    )
    noise_df = spark.range(400_000).selectExpr(
        "'noisy'", "'06/30/2023'", "'7'", "string(NULL)", "'50'"
    )
    clean_estimates_df, noisy_estimates_df = (
        estimate_stars(df, col("provider_id").endswith("1"), ["SUMMARY"])
        for df in (
            raw_df,
            raw_df.union(noise_df).union(raw_df.filter("provider_id = '2'")),
        )
    )
    assert held_out_accuracy(clean_estimates_df).first().accuracy > 0.95
    assert_rows(
        noisy_estimates_df.filter("provider_id != 'noisy'"),
        collect_rows(clean_estimates_df),
    )


@pytest.mark.parametrize("direction", [1, -1])
def test_matching_is_independent_of_stored_ids(spark, direction):
    # The hospitals and their misspellings are synthetic.
    existing = [
        ("1", "ELM EYE INSTITUTE", SITE),
        ("2", "RIVERSIDE CHILDRENS HOSPITAL", SITE),
    ]
    existing += [
        ("45A001", "OAK CLINIC", OTHER_SITE),
        ("4", "WARD A", "5 MILL WAY"),
        ("5", "WARD B", "5 MILL WAY"),
    ]
    incoming = [
        ("9", "RIVERSIDE CHILDRENS HOSPITL", SITE),
        ("45B777", "BIRCH HOUSE", "7 ASH WAY"),
    ]
    decisions = get_match_decisions(
        spark, existing[::direction], [*incoming, ("8", "WARD C", "5 MILL WAY")]
    )
    assert (decisions["9"], decisions["45B777"], decisions["8"][0]) == (
        ("match", "2"),
        ("new", None),
        "review",
    )


def test_matches_misspelled_hospitals_with_skewed_names_and_locations(spark):
    rng = Random(0)

    def random_word():
        return "".join(rng.choices("ABCDEFGHIKLMNOPRSTU", k=9))

    def add_typo(text):
        pos = rng.randrange(5, len(text))
        return text[:pos] + rng.choice(["", "X", text[pos] * 2]) + text[pos + 1 :]

    existing = [
        (
            str(n),
            "GENERAL HOSPITAL" if n % 3 == 1 else f"{random_word()} CLINIC",
            SITE if n % 3 == 2 else f"{n} {random_word()} WAY",
        )
        for n in range(2, 602)
    ]
    misspelled = [
        (f"N{provider_id}", add_typo(name), site)
        for provider_id, name, site in existing
    ]
    new_hospitals = [
        (
            f"S{n}",
            f"{random_word()} HOUSE",
            SITE if n % 2 else f"{n} {random_word()} LANE",
        )
        for n in range(40)
    ]
    decisions = get_match_decisions(spark, existing, [*misspelled, *new_hospitals])
    matched = {
        provider_id: stored_id
        for provider_id, (decision, stored_id) in decisions.items()
        if decision == "match"
    }
    assert matched == {f"N{provider_id}": provider_id for provider_id, _, _ in existing}


@pytest.mark.parametrize("scores_per_task", [7, 20_000])
def test_bootstrap_preserves_score_precision(spark, scores_per_task):
    values = np.append(50 + np.arange(59) ** 2 * 1e-9, 0.0)
    scores_df = make_df(
        spark, "state string, overall_score double", [("QA", value) for value in values]
    )
    means = np.random.default_rng(1).choice(values, (40_000, 60)).mean(axis=1)
    upper_bound = (
        bootstrap_means(scores_df, scores_per_task=scores_per_task).first().upper_bound
    )
    assert upper_bound == pytest.approx(np.quantile(means, 0.975), abs=4e-8, rel=0)


def test_score_file_ids_are_parsed_exactly_or_rejected(spark, tmp_path):
    def read_with_ids(*ids):
        path = tmp_path / f"{len(ids)}.csv"
        path.write_text(
            "\n".join(
                [
                    "hospital_id,overall_score",
                    *(f"{hospital_id},80" for hospital_id in ids),
                ]
            )
        )
        return read_scores_csv(spark, str(path), ["overall_score"])

    assert_rows(
        read_with_ids("1.0", "9007199254740993"), [(1, 80.0), (9007199254740993, 80.0)]
    )
    with pytest.raises(ValueError, match="01014F"):
        read_with_ids("1.0", "2.0", "01014F")


def test_large_score_file_is_split_across_partitions(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "2k"})
    (tmp_path / "a.csv").write_text(
        "hospital_id,overall_score\n" + "".join(f"{n},80.5\n" for n in range(2000))
    )
    scores_df = read_scores_csv(spark, str(tmp_path), ["overall_score"])
    assert (
        scores_df.count() == 2000
        and scores_df.select(spark_partition_id()).distinct().count() > 5
    )


@pytest.mark.parametrize("ending", ["", "\n", "\r\n"])
def test_header_with_byte_order_mark_is_quarantined(spark, tmp_path, configure, ending):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    (tmp_path / "in").mkdir()
    for name, bom in (("plain.csv", ""), ("marked.csv", "\ufeff")):
        text = bom + "\n".join([HEADER, *[csv_line(make_raw_row())] * 20]) + ending
        (tmp_path / "in" / name).write_bytes(text.encode())
    assert (
        ingest.load_survey_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 20
    )
    rejected_df = Store(spark, f"{tmp_path}/out").scan(QUARANTINE_TABLE)
    assert_rows(
        rejected_df.filter("line_no = 1"),
        [("marked.csv", 1, "bad_header", "\ufeff" + HEADER)],
    )
