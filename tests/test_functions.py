"""Tests for string parsing, topic matching and exact rounding. The malformed inputs are synthetic."""

from datetime import date
from fractions import Fraction
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from tests.building import make_df, question
from wardscore.functions import exact, parsing, topics
from wardscore.schemas import LONG


def assert_parses(spark, parse_fn, cases):
    df = make_df(spark, "text string", [(text,) for text in cases])
    assert dict(df.select("text", parse_fn(col("text"))).collect()) == cases


def test_to_number_accepts_only_plain_decimals(spark):
    malformed = [
        "27%",
        "1,204",
        "NaN",
        "1e2",
        "+5",
        ".5",
        "5.",
        "5\n",
        "\t5",
        "١٢",
        "1234567890",
    ]
    invalid_inputs = [None, "", "Not Available", *malformed]
    valid_cases = {
        "80": 80.0,
        " 24.5 ": 24.5,
        "-1": -1.0,
        "007": 7.0,
        "999999999.25": 999999999.25,
    }
    assert_parses(spark, parsing.to_number, valid_cases | dict.fromkeys(invalid_inputs))


def test_integer_parsing_rejects_decimal_points(spark):
    assert_parses(
        spark,
        lambda text: parsing.to_number(text, LONG),
        {" 12 ": 12, "-3": -3, "3.0": None, "21.7": None},
    )


def test_lenient_parsing_returns_numeric_prefix_or_zero(spark):
    cases = {
        "300 or more": 300.0,
        " -2.5%": -2.5,
        "1,204": 1.0,
        "7.": 7.0,
        "Not Available": 0.0,
        "": 0.0,
        None: None,
    }
    assert_parses(spark, lambda text: parsing.to_number(text, on_invalid="zero"), cases)
    assert_parses(
        spark, lambda text: parsing.to_number(text, LONG, "zero"), {"21.7": 21, "x1": 0}
    )


def test_to_number_rejects_unknown_on_invalid_mode(spark):
    with pytest.raises(ValueError, match="on_invalid"):
        parsing.to_number(lit("1"), on_invalid="skip")


def test_to_date_accepts_two_and_four_digit_years(spark):
    invalid_inputs = [
        None,
        "",
        "02/29/23",
        "13/01/22",
        "7/1/22",
        "07/01/022",
        "2022-07-01",
        "07/01/22\n",
        "01/01/0000",
    ]
    valid_cases = {
        "07/01/17": date(2017, 7, 1),
        " 06/30/1998 ": date(1998, 6, 30),
        "02/29/96": date(2096, 2, 29),
    }
    assert_parses(spark, parsing.to_date, valid_cases | dict.fromkeys(invalid_inputs))


def test_pad_zip_pads_only_short_digit_strings(spark):
    unchanged = [None, "", " 123", "12a", "12345", "012345", "12\n"]
    assert_parses(
        spark,
        parsing.pad_zip,
        {"6076": "06076", "1": "00001"} | {text: text for text in unchanged},
    )


def test_sentinels_require_exact_match(spark):
    cases = {
        "Not Available": None,
        "Not Applicable": None,
        "not available": "not available",
        None: None,
    }
    assert_parses(spark, parsing.sentinel_to_null, cases)
    assert_parses(
        spark,
        parsing.is_available,
        {"Not Available": False, None: False, "Not Applicable": True, "": True},
    )


def test_coordinates_must_be_trailing_and_in_range(spark):
    invalid_inputs = [
        None,
        "A",
        "A (1, 2",
        "A (1, 2) B",
        "A (90.1, 2)",
        "A (1, -180.5)",
    ]
    valid_cases = {
        "A (B) ( -90 ,180.0 ) ": (-90.0, 180.0),
        "(3, 4) (1.5, 2)": (1.5, 2.0),
    }
    assert_parses(
        spark, parsing.coordinates, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_topics_of_returns_all_matching_topics(spark):
    cases = {
        "OLD: " + question("nurse_score").upper() + " (0 TO 100)": ["nurse_score"],
        question("overall_score")
        + ", "
        + question("quiet_score"): ["quiet_score", "overall_score"],
        "Quietness - star rating": [],
        "QUİETNESS - linear mean score": [],
        "Quietneſs - linear mean score": [],
        None: [],
    }
    assert_parses(spark, topics.topics_of, cases)


def test_phrase_matching_is_literal_and_ignores_only_ascii_case(spark):
    cases = {
        "ST. É": True,
        "st. É": True,
        "st. é": False,
        "STX É": False,
        " ST. É": False,
    }
    assert_parses(spark, lambda text: topics.equals_ignoring_case(text, "St. É"), cases)


def round_half_away_from_zero(value: Fraction) -> float:
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return (hundredths if value >= 0 else -hundredths) / 100


def test_rounded_means_match_rational_arithmetic(spark):
    rng = Random(1)
    groups = [
        [
            (Fraction(rng.randrange(-2000, 10000), 100), rng.choice([1, 1, 3, 10**9]))
            for _ in range(rng.choice([2, 4]))
        ]
        for _ in range(2000)
    ]
    rows = [
        (group_id, float(value), weight)
        for group_id, group in enumerate(groups)
        for value, weight in group
    ]
    value, weight = col("value"), col("weight")
    means_df = (
        make_df(spark, "number int, value double, weight long", rows)
        .groupBy("number")
        .agg(exact.rounded_mean(value), exact.rounded_weighted_mean(value, weight))
    )
    for group_id, mean, weighted_mean in means_df.collect():
        group = groups[group_id]
        assert mean == round_half_away_from_zero(sum(v for v, _ in group) / len(group))
        assert weighted_mean == round_half_away_from_zero(
            sum(v * w for v, w in group) / sum(w for _, w in group)
        )


def test_weighted_mean_skips_nulls_and_returns_null_for_zero_total_weight(spark):
    rows = [
        ("a", 80.0, 100),
        ("a", 91.0, 300),
        ("a", None, 900),
        ("a", 5.0, None),
        ("b", 70.0, 0),
    ]
    grouped = make_df(spark, "name string, value double, weight long", rows).groupBy(
        "name"
    )
    means_df = grouped.agg(exact.rounded_weighted_mean(col("value"), col("weight")))
    assert dict(means_df.collect()) == {"a": 88.25, "b": None}


def test_large_values_and_weights_do_not_overflow(spark):
    value, weight = col("value"), col("weight")
    df = make_df(spark, "value double, weight long", [(1e12, 10**17), (0.01, 10**17)])
    means_df = df.agg(
        exact.rounded_mean(value), exact.rounded_weighted_mean(value, weight)
    )
    assert means_df.first() == (500_000_000_000.01, 500_000_000_000.01)


def test_means_avoid_double_rounding_and_handle_extreme_values(spark):
    expected = {
        26.1649996: 26.16,
        26.164999999999996: 26.16,
        -26.1649996: -26.16,
        -26.165: -26.17,
        12345.675: 12345.68,
    }
    expected |= {value: value for value in (1e15, -1e25, 2.0**1000, float("inf"))}
    value, weight = col("value"), col("weight")
    grouped = make_df(
        spark, "value double, weight long", [(number, 4) for number in expected]
    ).groupBy("value")
    assert (
        dict(grouped.agg(exact.rounded_weighted_mean(value, weight)).collect())
        == expected
    )
    assert dict(grouped.agg(exact.rounded_mean(value)).collect()) == expected
