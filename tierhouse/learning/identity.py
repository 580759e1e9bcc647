"""Entity resolution: find customer ids that belong to the same person."""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from math import exp

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    left,
    length,
    lit,
    log,
    lower,
    max_by,
    nullif,
    regexp_replace,
    sequence,
    struct,
    substr,
    substring_index,
    transform,
    translate,
    upper,
    when,
)

from tierhouse.functions.text import UNKNOWN, decode, is_blank
from tierhouse.operators.components import connected_components
from tierhouse.operators.joins import join_on
from tierhouse.operators.partitions import repartition_for_fanout
from tierhouse.operators.versions import get_latest_per_key
from tierhouse.plans.cleaning import ERP_ID_PREFIX
from tierhouse.plans.star import CUSTOMER_COLUMN_MAP, select_and_rename
from tierhouse.session import run_in_parallel
from tierhouse.sources.frames import union_all
from tierhouse.sources.layers import Layer
from tierhouse.sources.scratch import materialize

MASTER_ATTRIBUTES = [
    "customer_number",
    "first_name",
    "last_name",
    "birth_date",
    "gender",
    "marital_status",
    "country",
]

_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
# Accented Latin letters and their unaccented equivalents.
_ACCENTED = "".join(
    char
    for char in map(chr, range(0xC0, 0x250))
    if len(unicodedata.normalize("NFD", char)) > 1
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", char)[0] for char in _ACCENTED)
_EM_STEPS = 100


def cluster_exact_matches(customers: DataFrame) -> DataFrame:
    """Cluster dimension rows that match exactly on customer number, or on first name, last name and birth date."""

    def build_match_keys(*columns: str) -> DataFrame:
        values = [col(name).cast("string") for name in columns]
        is_complete = ~greatest(
            lit(False), *(value.isNull() | is_blank(value) for value in values)
        )
        return customers.where(is_complete).select(
            col("customer_id").alias("node"), array(*values).alias("link")
        )

    memberships = build_match_keys("customer_number").union(
        build_match_keys("first_name", "last_name", "birth_date")
    )
    clusters = connected_components(
        customers.select("customer_id").distinct(), memberships
    )
    return clusters.toDF("customer_id", "cluster_id", "cluster_size")


def match_customers(silver: Layer, min_probability: float = 0.9) -> DataFrame:
    """Return each customer id with its `master_id`, the number of merged ids and the master record's attributes.

    Ids match if they share a normalized customer number, if they share a birth date and their names differ by
    at most one typo, or if they share a rare name and a birth date is missing. Match probabilities are estimated
    from the data: a common name with a common birth date is weak evidence. Records are grouped by blocking key
    and never compared pairwise.
    """
    profiles = materialize(_build_customer_profiles(silver), "people")
    by_number = profiles.dropna(subset="customer_number").select(
        "customer_id", array("customer_number").alias("link")
    )
    by_name = run_in_parallel(
        profiles.sparkSession,
        [
            lambda: _match_by_name_and_birth_date(
                profiles.dropna(subset=["name", "birth_date"]), min_probability
            ),
            lambda: _match_by_name_only(
                profiles.dropna(subset="name"), min_probability
            ),
        ],
    )
    memberships = union_all([by_number, *by_name]).toDF("node", "link")
    clusters = connected_components(profiles.select("customer_id"), memberships)
    id_columns = ["customer_id", "master_id", "merged_ids"]
    members = profiles.join(clusters.toDF(*id_columns), "customer_id")
    singletons = members.where(col("merged_ids") == 1)
    merged = members.where(col("merged_ids") > 1)
    return singletons.select(*id_columns, *MASTER_ATTRIBUTES).union(
        join_on(
            merged.select(*id_columns), _build_master_records(merged), ["master_id"]
        )
    )


def normalize_customer_number(number: Column) -> Column:
    """Uppercase a customer number and strip separators, ERP prefixes and any migration suffix; return null if empty."""
    cleaned = regexp_replace(
        upper(substring_index(number, "/", 1)), r"[^\p{L}\p{N}]", ""
    )
    return nullif(regexp_replace(cleaned, f"^({ERP_ID_PREFIX})+", ""), lit(""))


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents, spaces and punctuation; return null if empty."""
    return nullif(
        regexp_replace(
            lower(translate(name, _ACCENTED, _UNACCENTED)), r"[^\p{L}\p{N}]", ""
        ),
        lit(""),
    )


def _build_customer_profiles(silver: Layer) -> DataFrame:
    """Build one row per customer id, with ERP attributes joined on the normalized customer number."""

    def null_if_unknown(value: Column) -> Column:
        return nullif(value, lit(UNKNOWN))

    def get_most_frequent(erp: DataFrame, name: str, value: Column) -> DataFrame:
        values = erp.select(
            normalize_customer_number(col("cid")).alias("customer_number"),
            value.alias(name),
        ).dropna()
        value_counts = values.groupBy("customer_number", name).count()
        return get_latest_per_key(
            value_counts, ["customer_number"], [desc("count"), col(name)]
        ).drop("count")

    profiles = select_and_rename(
        silver.customers.withColumn(
            "cst_key", normalize_customer_number(col("cst_key"))
        ),
        CUSTOMER_COLUMN_MAP,
    )
    for attribute_df in (
        get_most_frequent(silver.erp_customers, "birth_date", col("bdate")),
        get_most_frequent(
            silver.erp_customers,
            "erp_gender",
            null_if_unknown(decode(col("gen"), _GENDERS)),
        ),
        get_most_frequent(
            silver.erp_locations, "country", null_if_unknown(col("cntry"))
        ),
    ):
        profiles = join_on(profiles, attribute_df, ["customer_number"])
    given_name = normalize_name(col("first_name"))
    family_name = normalize_name(col("last_name"))
    return profiles.withColumns(
        {
            "given": given_name,
            "family": family_name,
            "name": concat(given_name, lit(" "), family_name),
            "first_name": when(given_name.isNotNull(), col("first_name")),
            "last_name": when(family_name.isNotNull(), col("last_name")),
            "gender": coalesce(null_if_unknown(col("crm_gender")), "erp_gender"),
            "marital_status": null_if_unknown(col("marital_status")),
        }
    )


def _match_by_name_and_birth_date(
    profiles: DataFrame, min_probability: float
) -> DataFrame:
    """Match on birth date and fuzzy name: names one typo apart share a variant with at most one character deleted."""
    name = col("name")
    positions = sequence(lit(0), length(name))
    variants = transform(
        positions, lambda pos: concat(left(name, pos), substr(name, pos + 2))
    )
    names_df = repartition_for_fanout(
        profiles.select("customer_id", "birth_date", name), "customer_id"
    )
    # Materialize: this is read three times, and Spark would estimate it as small as `profiles` and might broadcast it.
    variants_df = materialize(
        names_df.withColumn("spelling", explode(array_distinct(variants))).drop(name),
        "spellings",
    )
    blocking_keys = ["spelling", "birth_date"]
    blocks = (
        variants_df.groupBy(*blocking_keys)
        .agg(F.count("*").alias("size"))
        .where(col("size") > 1)
    )
    population = profiles.count()
    blocks = _with_log_expected_collisions(
        blocks,
        population,
        variants_df.groupBy("spelling").count(),
        profiles.groupBy("birth_date").count(),
    )
    candidates = materialize(
        join_on(variants_df, blocks, blocking_keys, "inner"), "name-and-birth"
    )

    strongest_matches = candidates.groupBy("customer_id").agg(
        F.min("log_chance").alias("log_chance")
    )
    duplicate_rate = _estimate_duplicate_rate(
        strongest_matches.groupBy("log_chance").count().collect(), population
    )
    matches = candidates.where(
        duplicate_rate / (duplicate_rate + F.exp("log_chance")) >= min_probability
    )
    return matches.select(
        "customer_id", array("spelling", col("birth_date").cast("string")).alias("link")
    )


def _match_by_name_only(profiles: DataFrame, min_probability: float) -> DataFrame:
    """Match on name and country when a birth date is missing.

    The match probability is estimated from blocks with equally rare names and no missing birth dates.
    """
    blocking_keys = ["given", "family", "country"]
    blocks = (
        profiles.dropna(subset="country")
        .groupBy(*blocking_keys)
        .agg(
            F.count("*").alias("size"),
            F.count("birth_date").alias("dated"),
            coalesce(F.min("birth_date") == F.max("birth_date"), lit(True)).alias(
                "one_birth"
            ),
        )
    )
    frequencies = (profiles.groupBy(name).count() for name in ("given", "family"))
    blocks = materialize(
        _with_log_expected_collisions(
            blocks.where(col("size") > 1), profiles.count(), *frequencies
        ),
        "namesakes",
    )

    has_all_birth_dates = col("dated") == col("size")
    rarity = floor("log_chance").alias("rarity")
    match_rate = (count_if("one_birth") + 1) / (F.count("*") + 2)
    match_rates = (
        blocks.where(has_all_birth_dates).groupBy(rarity).agg(match_rate.alias("share"))
    )
    reliable_buckets = match_rates.where(col("share") >= min_probability)
    matched_blocks = (
        blocks.where(~has_all_birth_dates & col("one_birth"))
        .select(*blocking_keys, rarity)
        .join(reliable_buckets, "rarity", "left_semi")
    )
    return join_on(profiles, matched_blocks, blocking_keys, "left_semi").select(
        "customer_id", array(*blocking_keys).alias("link")
    )


def _with_log_expected_collisions(
    blocks: DataFrame, population: int, *frequencies: DataFrame
) -> DataFrame:
    """Add `log_chance`: the rounded log of the expected chance collisions per block, assuming independent fields."""
    blocks = blocks.withColumn("log_chance", log(lit(max(population, 1))))
    for frequency_df in frequencies:
        background_rate = (col("count") - col("size") + 1) / max(population, 1)
        blocks = join_on(blocks, frequency_df, frequency_df.columns[:1])
        blocks = blocks.withColumn(
            "log_chance", col("log_chance") + log(background_rate)
        ).drop("count")
    return blocks.withColumn("log_chance", F.round("log_chance", 1))


def _estimate_duplicate_rate(
    histogram: Sequence[tuple[float, int]], population: int
) -> float:
    """Estimate the share of records with a true duplicate by expectation-maximization over (log chance, count)."""
    rate = 0.5
    for _ in range(_EM_STEPS):
        expected_duplicates = sum(
            count * rate / (rate + exp(log_chance))
            for log_chance, count in sorted(histogram)
        )
        rate = expected_duplicates / max(population, 1)
    return rate


def _build_master_records(members: DataFrame) -> DataFrame:
    """Build one master record per cluster from the latest non-null value of each attribute."""
    recency = struct("create_date", "customer_id")
    latest_values = (
        max_by(name, when(col(name).isNotNull(), recency)).alias(name)
        for name in MASTER_ATTRIBUTES
    )
    return members.groupBy("master_id").agg(*latest_values)
