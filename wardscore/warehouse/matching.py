"""Fuzzy-match incoming hospitals to stored rows despite differences in spelling, name, address or provider id.

Hospitals that share a blocking key form a block, and every stored row in a block is scored. Oversized blocks are
split by single-character deletion variants of the name and address, so values that differ by a typo still share a
sub-block. The cost therefore stays linear even if a third of all hospitals share a name, a site or a city. Matches
that remain ambiguous are flagged for manual review.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    col,
    concat,
    concat_ws,
    count,
    desc,
    explode,
    ifnull,
    lead,
    length,
    levenshtein,
    lit,
    ltrim,
    min_by,
    monotonically_increasing_id,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    replace,
    row_number,
    sequence,
    struct,
    transform,
    trim,
    upper,
    when,
    xxhash64,
)

from wardscore.functions.parsing import coordinates
from wardscore.operators.joins import lookup, hint_shuffle_join
from wardscore.sources.scratch import Scratch, materialize
from wardscore.warehouse.dimensions import HOSPITAL_KEY
from wardscore.warehouse.merges import find_unknown_hospitals
from wardscore.warehouse.star import Star, star_join

BLOCKING_KEYS = (
    ("provider", "name", "address"),
    ("provider", "address"),
    ("provider", "name"),
    ("provider", "point"),
    ("provider", "city"),
    ("provider",),
    ("name", "address"),
    ("name", "house_number"),
    ("name", "zip_code"),
    ("name", "city"),
    ("address",),
    ("point",),
    ("house_number", "zip_code"),
    ("house_number", "city"),
    ("city",),
)
MAX_BLOCK_ROWS = 16

# Weight of each match rule. A match requires the provider id or site plus at least one other rule. Name and city
# alone only reach the review threshold, because different hospitals in one city can have the same name.
MATCH_WEIGHTS = {"provider": 4, "site": 4, "name": 3, "city": 1}
MATCH_THRESHOLD = 5
REVIEW_THRESHOLD = 4

# Two strings fuzzy-match if their edit distance is at most this value and at most 20% of their mean length.
MAX_EDIT_DISTANCE = 2


def match_unknown_hospitals(star: Star, raw: DataFrame) -> DataFrame:
    """Return one row per raw hospital that has no exact match, with its best stored candidate.

    ``decision`` is ``match``, ``review`` (plausible or tied with another candidate, so it needs manual review) or
    ``new`` (no candidate is returned). ``match_score`` is the fraction of the total weight matched, and ``evidence``
    lists the matching rules. Stored rows with identical match attributes are deduplicated, keeping the minimum id.
    """
    incoming = materialize(
        find_unknown_hospitals(star, raw).select(
            struct(*HOSPITAL_KEY).alias("hospital"), _match_attributes()
        )
    )
    display_columns = {
        f"stored_{name}": col(name)
        for name in ("provider_id", "hospital_name", "location")
    }
    with_geography = star_join(
        star, star.hospital, "left", geography=["zip_code"]
    ).withColumns(display_columns)
    deduplicated = with_geography.groupBy(_match_attributes()).agg(
        F.min(struct("hospital_id", *display_columns)).alias("first")
    )
    stored = materialize(deduplicated.select("first.*", "traits"))

    candidate_pairs = incoming.join(
        hint_shuffle_join(
            _generate_candidates(incoming.select("traits").distinct(), stored)
        ),
        "traits",
        "left",
    )
    stored_lookup = hint_shuffle_join(stored.withColumnRenamed("traits", "stored"))
    candidates = _score_candidates(
        lookup(candidate_pairs, stored_lookup, ["hospital_id"], "left")
    )
    rank_window = Window.partitionBy("hospital").orderBy(
        desc("points"), "edits", "hospital_id"
    )
    rank_key = struct("points", "edits")
    rank_columns = {
        "place": row_number().over(rank_window),
        "is_tied": rank_key.eqNullSafe(lead(rank_key).over(rank_window)),
    }
    best_candidates = candidates.withColumns(rank_columns).filter(col("place") == 1)

    is_plausible = col("points") >= REVIEW_THRESHOLD
    is_confident_match = (
        (col("points") >= MATCH_THRESHOLD) & ~col("is_tied") & ~col("one_of_many")
    )
    decision = (
        when(is_confident_match, "match").when(is_plausible, "review").otherwise("new")
    )
    candidate_columns = ["hospital_id", *display_columns, "match_score", "evidence"]
    return best_candidates.withColumn(
        "match_score", col("points") / sum(MATCH_WEIGHTS.values())
    ).select(
        "hospital.*",
        decision.alias("decision"),
        *(when(is_plausible, col(name)).alias(name) for name in candidate_columns),
    )


def _match_attributes() -> Column:
    """Build a struct of match attributes, normalized for case, punctuation and padding.

    Empty values become null so they do not count as matches.
    """
    location = col("location")
    attributes = {
        "provider": _normalize_code(col("provider_id")),
        "name": _normalize_text(col("hospital_name")),
        "address": _normalize_text(
            regexp_replace(location, r"\([-0-9., ]*\)? *\z", "")
        ),
        "house_number": regexp_extract(location, r"\A *([0-9]+)", 1),
        "point": coordinates(location).cast("string"),
        "city": _normalize_text(col("city")),
        "zip_code": _normalize_code(regexp_replace("zip_code", r"-[0-9]{4} *\z", "")),
    }
    return struct(
        *(nullif(value, lit("")).alias(name) for name, value in attributes.items())
    ).alias("traits")


def _normalize_text(text: Column) -> Column:
    return trim(regexp_replace(upper(text), r"[^\p{L}\p{N}]+", " "))


def _normalize_code(code: Column) -> Column:
    return ltrim(replace(_normalize_text(code), lit(" ")), lit("0"))


def _generate_candidates(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the candidate hospital ids for each incoming ``traits`` struct.

    ``one_of_many`` flags candidates found only as the representative of an oversized block.
    """
    with Scratch(incoming.sparkSession) as scratch:
        # A hospital can be in hundreds of blocks, so reference it by a numeric id instead of its attributes.
        incoming_with_id = scratch.materialize(
            incoming.withColumn("seeker", monotonically_increasing_id())
        )
        incoming_blocks = _explode_blocking_keys(incoming_with_id)
        stored_blocks = _explode_blocking_keys(
            stored.select(
                "hospital_id", "traits", xxhash64("traits").alias("traits_hash")
            )
        )
        oversized_blocks = scratch.materialize(_find_oversized_blocks(stored_blocks))
        rows_to_split = (
            lookup(df, oversized_blocks, ["block"], "left_semi")
            for df in (incoming_blocks, stored_blocks)
        )
        incoming_subblocks, stored_subblocks = (
            scratch.materialize(_split_blocks(df).drop("traits"))
            for df in rows_to_split
        )
        pairs = _pairs(incoming_blocks, stored_blocks, oversized_blocks)
        pairs = pairs.union(
            _pairs(
                incoming_subblocks,
                stored_subblocks,
                scratch.materialize(_find_oversized_blocks(stored_subblocks)),
            )
        )
        distinct_pairs = pairs.groupBy("seeker", "hospital_id").agg(
            F.min("one_of_many").alias("one_of_many")
        )
        return materialize(
            lookup(
                distinct_pairs, hint_shuffle_join(incoming_with_id), ["seeker"]
            ).drop("seeker")
        )


def _find_oversized_blocks(stored_blocks: DataFrame) -> DataFrame:
    """Return the blocks too large to score, each with a representative chosen by attribute hash rather than by id."""
    representative_id = min_by("hospital_id", "traits_hash").alias("hospital_id")
    block_sizes = stored_blocks.groupBy("block").agg(
        count("*").alias("rows"), representative_id
    )
    return block_sizes.filter(col("rows") > MAX_BLOCK_ROWS).drop("rows")


def _pairs(
    incoming_blocks: DataFrame, stored_blocks: DataFrame, oversized_blocks: DataFrame
) -> DataFrame:
    small_blocks = lookup(
        stored_blocks.select("block", "hospital_id"),
        hint_shuffle_join(oversized_blocks),
        ["block"],
        "left_anti",
    )
    candidates = small_blocks.withColumn("one_of_many", lit(False)).union(
        oversized_blocks.withColumn("one_of_many", lit(True))
    )
    return incoming_blocks.join(hint_shuffle_join(candidates), "block").select(
        "seeker", "hospital_id", "one_of_many"
    )


def _explode_blocking_keys(hospitals: DataFrame) -> DataFrame:
    """Return one row per hospital and hashed blocking key, skipping keys with a null attribute."""
    blocks = []
    for key in BLOCKING_KEYS:
        attributes = [_incoming_attribute(name) for name in key]
        blocks.append(
            when(
                concat(*attributes).isNotNull(),
                xxhash64(lit("+".join(key)), *attributes),
            )
        )
    return hospitals.withColumn("block", explode(array_compact(array(*blocks))))


def _split_blocks(df: DataFrame) -> DataFrame:
    """Explode each row into sub-blocks keyed by its name, its address and their single-character deletion variants."""

    def build_subblock_keys(attribute: str) -> Column:
        text = ifnull(_incoming_attribute(attribute), lit(""))

        def hash_deletion_variant(position: Column) -> Column:
            return xxhash64(
                "block", lit(attribute), overlay(text, lit(""), position, 1)
            )

        return transform(sequence(lit(1), length(text) + 1), hash_deletion_variant)

    return df.withColumn(
        "block",
        explode(
            array_union(build_subblock_keys("name"), build_subblock_keys("address"))
        ),
    )


def _score_candidates(candidates: DataFrame) -> DataFrame:
    match_rules = {
        "provider": _is_exact_match("provider"),
        "site": _is_exact_match("point")
        | (
            _is_fuzzy_match("address")
            & _incoming_attribute("house_number").eqNullSafe(
                _stored_attribute("house_number")
            )
        ),
        "name": _is_fuzzy_match("name"),
        "city": _is_fuzzy_match("city"),
    }
    return candidates.withColumns(
        {
            "points": sum(
                when(is_match, MATCH_WEIGHTS[rule]).otherwise(0)
                for rule, is_match in match_rules.items()
            ),
            "evidence": concat_ws(
                "+", *(when(is_match, rule) for rule, is_match in match_rules.items())
            ),
            "edits": _edit_distance("name") + _edit_distance("address"),
        }
    )


def _incoming_attribute(attribute: str) -> Column:
    return col(f"traits.{attribute}")


def _stored_attribute(attribute: str) -> Column:
    return col(f"stored.{attribute}")


def _is_exact_match(attribute: str) -> Column:
    return _incoming_attribute(attribute) == _stored_attribute(attribute)


def _edit_distance(attribute: str) -> Column:
    return levenshtein(
        ifnull(_incoming_attribute(attribute), lit("")),
        ifnull(_stored_attribute(attribute), lit("")),
    )


def _is_fuzzy_match(attribute: str) -> Column:
    mean_length = (
        length(_incoming_attribute(attribute)) + length(_stored_attribute(attribute))
    ) / 2
    return (_edit_distance(attribute) <= MAX_EDIT_DISTANCE) & (
        _edit_distance(attribute) * 5 <= mean_length
    )
