"""Track hospital identity across name, address and provider id changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lag,
    lead,
    row_number,
    struct,
    zeroifnull,
)

from wardscore.functions.parsing import to_date
from wardscore.operators.graph import connected_components
from wardscore.operators.joins import lookup, lookup_first, aggregate_by_key
from wardscore.operators.ordering import first_per_key
from wardscore.operators.profiles import count_values
from wardscore.sources.scratch import materialize

# Two providers are linked if they match on all columns in any one of these sets.
LINKING_COLUMNS = (("phone_number",), ("hospital_name", "city", "state"))


def build_name_and_address_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with a new ``version`` each time a provider's name or address changes.

    Each period uses its most frequent name and address pair, which filters out typos. The history window
    functions process only one row per provider and period.
    """
    valid_from = to_date(col("measure_start_date")).alias("valid_from")
    counts = count_values(raw, "provider_id", valid_from, "hospital_name", "address")
    variants = counts.dropna(subset=["provider_id", "valid_from"])
    periods = first_per_key(
        variants,
        ["provider_id", "valid_from"],
        desc("row_count"),
        asc("hospital_name"),
        asc("address"),
    )
    history_window = Window.partitionBy("provider_id").orderBy("valid_from")
    name_address = struct("hospital_name", "address")
    changes = periods.withColumn(
        "is_change", ~name_address.eqNullSafe(lag(name_address).over(history_window))
    ).filter("is_change")
    return changes.select(
        "provider_id",
        row_number().over(history_window).alias("version"),
        "hospital_name",
        "address",
        "valid_from",
        lead("valid_from").over(history_window).alias("valid_to"),
    )


def resolve_provider_identities(raw: DataFrame) -> DataFrame:
    """Return each provider with the minimum provider id and the size of its connected component."""
    link_columns = [name for names in LINKING_COLUMNS for name in names]
    provider_attributes = materialize(
        raw.filter(isnotnull("provider_id"))
        .select("provider_id", *link_columns)
        .distinct()
    )
    roots = connected_components(
        _links(provider_attributes), "provider_id", "first_holder"
    )

    providers = provider_attributes.select("provider_id").distinct()
    provider_groups = lookup(
        providers,
        roots.withColumnRenamed("node", "provider_id"),
        ["provider_id"],
        "left",
    ).select("provider_id", coalesce("root", "provider_id").alias("group_id"))
    non_root_counts = aggregate_by_key(
        roots.withColumnRenamed("root", "group_id"),
        ["group_id"],
        count("*").alias("followers"),
    )
    return lookup(provider_groups, non_root_counts, ["group_id"], "left").select(
        "provider_id", "group_id", (zeroifnull("followers") + 1).alias("group_size")
    )


def _links(provider_attributes: DataFrame) -> DataFrame:
    """Build edges from each provider to the minimum provider id with the same link key.

    These n - 1 edges per key give the same connected components as linking all pairs.
    """
    link_key = explode(array(*(array(*names) for names in LINKING_COLUMNS))).alias(
        "shared"
    )
    provider_keys = provider_attributes.select("provider_id", link_key).filter(
        forall("shared", lambda value: value != "")
    )
    return lookup_first(
        provider_keys,
        provider_keys.withColumnRenamed("provider_id", "first_holder"),
        ["shared"],
        "first_holder",
    )
