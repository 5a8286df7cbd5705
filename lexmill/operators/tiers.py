"""Build nested input tiers of increasing size for scaling experiments.

`tier_members` is a (`tier`, `collection`) table that maps each raw-text tier to its collections.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numbers import exact_product, integer_divide
from lexmill.functions.paths import flatten_path, is_file, rebase_path, tier_folder
from lexmill.layout import DEFAULT_LAYOUT, TIER_PERCENTS, StoreLayout
from lexmill.plans.joins import join_by_prefix, lookup_join
from lexmill.plans.ordered import with_row_number, with_running_aggregates
from lexmill.plans.scratch import materialize


def join_collections(
    files: DataFrame, collections: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Join files to the deduplicated `collections` rows whose folder contains their `path`."""
    prefix = F.concat(F.lit(layout.corpus), "collection", F.lit("/"))
    return join_by_prefix(
        files.filter(is_file(F.col("path"))),
        collections.distinct().withColumn("prefix", prefix),
    ).drop("prefix")


def assign_collection_tiers(
    files: DataFrame, tier_members: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Emit each row once per `tier` that contains its `collection`, adding `target_path`."""
    folder = tier_folder(layout.raw_tiers, F.col("tier"))
    return join_collections(files, tier_members, layout).withColumn(
        "target_path", rebase_path(F.col("path"), layout.corpus, folder)
    )


def select_tier_shards(
    df: DataFrame, shard_col: str = "shard", percents: Sequence[int] = TIER_PERCENTS
) -> DataFrame:
    """For each tier, select the first `tier` percent of shards by name (rounded down, min 1)."""
    shards = with_row_number(
        df.select(shard_col).distinct(), [], [shard_col], "position"
    )
    shard_limit = integer_divide(
        shards.agg(F.max("position")).scalar() * F.col("tier"), 100
    )
    return (
        shards.withColumn("tier", _explode_tiers(percents))
        .filter(F.col("position") <= F.greatest(shard_limit, F.lit(1)))
        .select("tier", shard_col)
    )


def assign_shard_tiers(
    df: DataFrame, shard_col: str = "shard", percents: Sequence[int] = TIER_PERCENTS
) -> DataFrame:
    """Emit each row once per `tier` that contains its shard. Only shard names are sorted."""
    tier_shards = materialize(select_tier_shards(df, shard_col, percents))
    return lookup_join(df, tier_shards, shard_col)


def plan_shard_copies(
    files: DataFrame,
    percents: Sequence[int] = TIER_PERCENTS,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return (`tier`, `path`, `target_path`) for each CSV shard to copy into a tier."""
    tier_shards = select_tier_shards(
        files.filter(F.col("path").startswith(layout.shards)), "path", percents
    )
    folder = tier_folder(layout.csv_tiers, F.col("tier"))
    return tier_shards.withColumn("target_path", flatten_path(F.col("path"), folder))


def assign_byte_share_tiers(
    listing: DataFrame,
    percents: Sequence[int] = TIER_PERCENTS,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Assign shards (at least one) to each tier in path order until it reaches its byte share."""
    shards = listing.filter(F.col("path").startswith(layout.shards)).select(
        "path", "size_bytes"
    )
    total = shards.agg(F.sum("size_bytes")).scalar()
    tier, size = F.col("tier"), F.col("size_bytes")
    below_target = exact_product(F.col("cumulative_bytes") - size, 100) < exact_product(
        total, tier
    )
    return (
        with_running_aggregates(
            shards, [], ["path"], sums={"position": F.lit(1), "cumulative_bytes": size}
        )
        .withColumn("tier", _explode_tiers(percents))
        .filter(below_target | (F.col("position") == 1) | (tier == 100))
        .select("tier", "path", "size_bytes", "cumulative_bytes")
    )


def assign_sampled_tiers(
    records: DataFrame, percents: Sequence[int] = TIER_PERCENTS, seed: int = 0
) -> DataFrame:
    """Sample whole documents into nested tiers, returning `lowest_tier` and `n_records` per ID.

    Sampling hashes `doc_id` with the seed, so a document's tier is stable as the corpus grows.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(100))
    lowest_tier = F.coalesce(
        *(F.when(bucket < percent, percent) for percent in _validate_percents(percents))
    )
    return (
        records.filter(F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(lowest_tier.alias("lowest_tier"), F.count("*").alias("n_records"))
    )


def _explode_tiers(percents: Sequence[int]) -> Column:
    return F.explode(F.lit(_validate_percents(percents)))


def _validate_percents(percents: Sequence[int]) -> list[int]:
    if not percents or not all(percent in range(1, 101) for percent in percents):
        raise ValueError(
            f"Tiers must be whole percentages from 1 to 100, not {percents}"
        )
    return sorted(set(percents))
