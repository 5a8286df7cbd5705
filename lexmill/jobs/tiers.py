"""Write each tier to its own directory under a root path.

Tiers built from line DataFrames are Parquet tables (`target_path`, `line_no` and the line), and
tiers built from files are copies of those files. All jobs are idempotent: rerunning one, even
after a partial failure, creates no duplicates.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.text import line_bytes
from lexmill.layout import DEFAULT_LAYOUT, TIER_PERCENTS, StoreLayout
from lexmill.operators.listings import tier_copy_manifest
from lexmill.operators.tiers import assign_collection_tiers, plan_shard_copies
from lexmill.plans.joins import lookup_join
from lexmill.plans.ordered import top_k
from lexmill.plans.scratch import materialize
from lexmill.plans.sizes import collect_distinct_values
from lexmill.sources.files import copy_files, walk, aggregate_file_pieces
from lexmill.sources.tables import empty_table


def store_collection_tiers(
    lines: DataFrame,
    tier_members: DataFrame,
    root: str,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write lines (`path`, `line_no`, `text`) to every tier that includes their collection.

    Each tier is partitioned by collection, published only when complete, and never overwritten.
    Returns the stored lines of all tiers.
    """
    tiered_lines = assign_collection_tiers(
        lines.select("path", "line_no", "text"), tier_members, layout
    ).drop("path")
    tier_paths = _tier_folders(
        root, layout.raw_tiers, collect_distinct_values(tier_members, "tier")
    )
    return _store_tiers(tiered_lines, tier_paths, "collection").fillna("", "collection")


def store_shard_tiers(
    lines: DataFrame,
    root: str,
    percents: Sequence[int] = TIER_PERCENTS,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Write unparsed shard lines (`path`, `line_no`, `raw_line`) to their assigned tiers.

    Each tier is published only when complete and never overwritten. Returns the stored lines of
    all tiers, each with its `source_path`.
    """
    manifest = plan_shard_copies(lines, percents, layout).withColumnRenamed(
        "path", "source_path"
    )
    lines = lines.select(F.col("path").alias("source_path"), "line_no", "raw_line")
    tiered_lines = lookup_join(
        lines, materialize(_deduplicate_targets(manifest)), "source_path"
    )
    return _store_tiers(tiered_lines, _tier_folders(root, layout.csv_tiers, percents))


def file_totals(lines: DataFrame, text_col: str, *extra_group_cols: str) -> DataFrame:
    """Aggregate `n_lines` and `n_bytes` for each `target_path` in the stored tiers."""
    return lines.groupBy("tier", "target_path", *extra_group_cols).agg(
        F.count("*").alias("n_lines"), F.sum(line_bytes(text_col)).alias("n_bytes")
    )


def copy_tiers(
    tier_members: DataFrame,
    root: str,
    percents: Sequence[int] = TIER_PERCENTS,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Build the raw and CSV tiers by copying the files under `root` byte for byte.

    Returns the manifest of copied files.
    """
    file_pieces = materialize(
        walk(tier_members.sparkSession, root, [layout.corpus, layout.shards])
    )
    manifest = tier_copy_manifest(
        aggregate_file_pieces(file_pieces), tier_members, percents, layout
    )
    manifest = materialize(_deduplicate_targets(manifest))
    copy_files(manifest, file_pieces, root)
    return manifest


def union_tiers(
    spark: SparkSession, schema: str, tier_dfs: dict[int, DataFrame]
) -> DataFrame:
    """Union per-tier DataFrames that share `schema`, adding a `tier` column."""
    labelled_dfs = (df.withColumn("tier", F.lit(tier)) for tier, df in tier_dfs.items())
    return reduce(
        DataFrame.unionByName, labelled_dfs, empty_table(spark, f"tier int, {schema}")
    )


def _tier_folders(root: str, prefix: str, tiers: Sequence[int]) -> dict[int, str]:
    return {tier: storage.join(root, f"{prefix}{tier}") for tier in tiers}


def _store_tiers(
    tiered_lines: DataFrame, tier_paths: dict[int, str], *partition_cols: str
) -> DataFrame:
    spark = tiered_lines.sparkSession
    schema = tiered_lines.drop("tier").schema.toDDL()
    storage.publish_partitions(tiered_lines, "tier", tier_paths, partition_cols)
    reader = spark.read.schema(schema)
    tier_dfs = {
        tier: reader.parquet(storage.escape_glob(path))
        for tier, path in tier_paths.items()
    }
    return union_tiers(spark, schema, tier_dfs)


def _deduplicate_targets(manifest: DataFrame) -> DataFrame:
    """Keep the greatest `source_path` per target, as shard base names can repeat across folders."""
    return top_k(manifest, ["target_path"], [F.desc("source_path")], 1, "_nth").drop(
        "_nth"
    )
