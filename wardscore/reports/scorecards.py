"""Scorecards: the mean linear score of each topic, as one column per topic.

A group is included only if it has at least ``min_surveys`` completed surveys. The fact table repeats a submission's
survey count on each of its rows, so ``threshold_basis`` controls how counts are aggregated: ``"rows"`` sums over all
scored rows in the group, and the stricter ``"hospital"`` counts each hospital and period once.

Topics are matched on the small survey dimension, and the fact table is pre-aggregated by hospital and geography
before it is joined to the two dimensions that grow with the data.
"""

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull, struct, transform, when

from wardscore.functions.exact import Sums
from wardscore.functions.topics import LINEAR_SCORE_PHRASE, contains_any, is_topic
from wardscore.schemas import LINEAR_MEAN, PERIOD, SCORES, SURVEYS
from wardscore.warehouse.cleaning import MIN_SURVEYS
from wardscore.warehouse.star import DIMENSIONS, Star, star_join

ThresholdBasis = Literal["rows", "hospital"]

STATE_SCORES = (
    "nurse_score",
    "clean_score",
    "doctor_score",
    "staff_score",
    "quiet_score",
    "overall_score",
)


def state_scorecard(
    star: Star,
    by_surveys: bool = False,
    min_surveys: int = MIN_SURVEYS,
    threshold_basis: ThresholdBasis = "rows",
) -> DataFrame:
    """Compute six topic scores per state, weighted by completed surveys if ``by_surveys``. Zeros are included."""
    terms_df = _with_topic_sum_terms(
        star, star.fact.filter(isnotnull(LINEAR_MEAN)), STATE_SCORES, by_surveys
    )
    attributes = {"hospital": [], "geography": ["state"]}
    return _group_means(
        star,
        terms_df,
        attributes,
        ["state"],
        STATE_SCORES,
        min_surveys,
        threshold_basis,
    )


def hospital_scorecard(
    star: Star, min_surveys: int = MIN_SURVEYS, threshold_basis: ThresholdBasis = "rows"
) -> DataFrame:
    """Compute ten topic scores per hospital, ZIP code and state. Zeros denote unreported scores and are excluded."""
    terms_df = _with_topic_sum_terms(
        star, star.fact.filter(col(LINEAR_MEAN) > 0), SCORES
    )
    geo_cols = ["zip_code", "state"]
    group_cols = ["hospital_id", *geo_cols]
    means = _group_means(
        star,
        terms_df,
        {"geography": geo_cols},
        group_cols,
        SCORES,
        min_surveys,
        threshold_basis,
    )
    return star_join(star, means, hospital=["hospital_name"]).select(
        "hospital_id", "hospital_name", *geo_cols, *SCORES
    )


def hospital_question_scores(
    star: Star, min_surveys: int = MIN_SURVEYS, threshold_basis: ThresholdBasis = "rows"
) -> DataFrame:
    """Return one row per hospital, ZIP code and linear question, with the mean in the question's topic column."""
    question = col("survey_question")
    scored_df = star.fact.filter(isnotnull(LINEAR_MEAN))
    terms_df = scored_df.withColumns(Sums.of(col(LINEAR_MEAN)).named("mean"))

    attributes = {"geography": ["zip_code"], "survey": ["survey_question"]}
    group_cols = ["hospital_id", "zip_code", "survey_question"]
    means = _group_means(
        star, terms_df, attributes, group_cols, ["mean"], min_surveys, threshold_basis
    )
    score_exprs = (
        when(is_topic(question, score), col("mean")).alias(score) for score in SCORES
    )
    joined_df = star_join(
        star,
        means.filter(contains_any(question, LINEAR_SCORE_PHRASE)),
        hospital=["hospital_name"],
    )
    return joined_df.select(
        "hospital_id", "hospital_name", "zip_code", question, *score_exprs
    )


def _with_topic_sum_terms(
    star: Star, df: DataFrame, scores: Sequence[str], by_surveys: bool = False
) -> DataFrame:
    """Add columns holding each row's contribution to the ``Sums`` of its question's topics."""
    row_terms = Sums.of(col(LINEAR_MEAN), col(SURVEYS) if by_surveys else 1).named(
        "row"
    )
    topic_terms = {
        name: when(col(score), col(term))
        for score in scores
        for name, term in zip(Sums.types(score), row_terms)
    }
    topic_flags = [
        is_topic(col("survey_question"), score).alias(score) for score in scores
    ]
    return (
        star_join(star, df, survey=topic_flags)
        .withColumns(row_terms)
        .withColumns(topic_terms)
    )


def _group_means(
    star: Star,
    terms_df: DataFrame,
    attributes: Mapping[str, Sequence[str]],
    group_cols: Sequence[str],
    mean_cols: Sequence[str],
    min_surveys: int,
    threshold_basis: ThresholdBasis,
) -> DataFrame:
    """Compute means from their ``Sums`` for groups meeting ``min_surveys``. ``group_cols`` may include attributes."""
    sum_exprs = [
        F.sum(term).alias(term) for name in mean_cols for term in Sums.types(name)
    ]

    def aggregate_sums(
        df: DataFrame, keys: Sequence[str], surveys_agg: Column
    ) -> DataFrame:
        return df.groupBy(*dict.fromkeys(keys)).agg(
            surveys_agg.alias(SURVEYS), *sum_exprs
        )

    id_cols = ["hospital_id", *(DIMENSIONS[role].key for role in attributes)]
    if threshold_basis == "rows":
        partials = star_join(
            star, aggregate_sums(terms_df, id_cols, F.sum(SURVEYS)), **attributes
        )
    elif threshold_basis == "hospital":
        with_period_df = star_join(
            star, terms_df, "left", measure=[struct(*PERIOD).alias("period")]
        )
        max_surveys = F.max(when(isnotnull("period"), col(SURVEYS)))
        enriched_df = star_join(
            star,
            aggregate_sums(with_period_df, [*id_cols, "period"], max_surveys),
            **attributes,
        )
        partials = aggregate_sums(
            enriched_df, [*group_cols, "hospital_id", "period"], max_surveys
        )
    else:
        raise ValueError(
            f"threshold_basis must be 'rows' or 'hospital', not {threshold_basis!r}"
        )

    # Share one rounding expression across all means to keep query planning fast for wide scorecards.
    totals = array(
        *(
            struct(*map(Column.alias, Sums.read(name), Sums._fields))
            for name in mean_cols
        )
    )
    means = transform(
        totals,
        lambda total: Sums(*(total[field] for field in Sums._fields)).rounded_mean(),
    )
    groups = (
        aggregate_sums(partials, group_cols, F.sum(SURVEYS))
        .filter(col(SURVEYS) >= min_surveys)
        .withColumn("means", means)
    )
    return groups.select(
        *group_cols,
        *(col("means")[index].alias(name) for index, name in enumerate(mean_cols)),
    )
