"""Plans and reports from an object store listing (`path`, `size_bytes`, `modified_at`, `etag`)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.paths import (
    ensure_trailing_slash,
    below,
    depth,
    flatten_path,
    is_file,
    parent_folder,
    rebase_path,
)
from lexmill.functions.runs import duration_s, is_completed, run_start
from lexmill.layout import DEFAULT_LAYOUT, TIER_PERCENTS, StoreLayout
from lexmill.operators.tiers import assign_collection_tiers, plan_shard_copies
from lexmill.plans.joins import join_by_prefix
from lexmill.plans.ordered import with_running_aggregates
from lexmill.storage import SUCCESS_MARKER


def select_files(listing: DataFrame, prefix: str) -> DataFrame:
    """Return the objects whose path starts with `prefix`, excluding folder markers."""
    return listing.filter(F.col("path").startswith(prefix) & is_file(F.col("path")))


def relocate(listing: DataFrame, old_prefix: str, new_prefix: str) -> DataFrame:
    """Map file paths from `old_prefix` to `new_prefix`: `rebased` keeps folders, `flattened` does not."""
    path = F.col("path")
    return select_files(listing, old_prefix).select(
        path,
        rebase_path(path, old_prefix, new_prefix).alias("rebased"),
        flatten_path(path, new_prefix).alias("flattened"),
    )


def tier_copy_manifest(
    listing: DataFrame,
    members: DataFrame,
    percents: Sequence[int] = TIER_PERCENTS,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """List the `source_path` to `target_path` copies needed to build the "raw" and "csv" tiers."""
    objects = listing.select("path", "size_bytes")
    shards = objects.filter(F.col("path").startswith(layout.shards))
    columns = ["tier", F.col("path").alias("source_path"), "target_path", "size_bytes"]
    raw_copies = assign_collection_tiers(objects, members, layout)
    csv_copies = plan_shard_copies(shards, percents, layout).join(shards, "path")
    return raw_copies.select(F.lit("raw").alias("kind"), *columns).union(
        csv_copies.select(F.lit("csv").alias("kind"), *columns)
    )


def tier_sync_plan(
    listing: DataFrame, members: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Assign each raw tier file a sync action: "copy", "refresh", "keep" or "orphan"."""
    path = F.col("path")
    fingerprint = F.struct("size_bytes", "etag")
    planned = assign_collection_tiers(listing, members, layout).select(
        "target_path", path.alias("source_path"), fingerprint.alias("wanted")
    )
    existing = select_files(listing, layout.raw_tiers).select(
        path.alias("target_path"), fingerprint.alias("found")
    )
    expected, actual = F.col("wanted"), F.col("found")
    action = (
        F.when(expected.isNull(), "orphan")
        .when(actual.isNull(), "copy")
        .when(expected == actual, "keep")
        .otherwise("refresh")
    )
    bytes_to_copy = F.when(
        action.isin("copy", "refresh"), expected["size_bytes"]
    ).otherwise(0)
    return planned.join(existing, "target_path", "full").select(
        "target_path",
        "source_path",
        action.alias("action"),
        bytes_to_copy.alias("bytes_to_copy"),
    )


def storage_rollup(listing: DataFrame) -> DataFrame:
    """Compute recursive file and byte totals for every folder.

    Files are pre-aggregated by parent folder, so only folder rows are exploded to their ancestors.
    """
    path = F.col("path")
    aggregates = [
        F.sum("n_files").alias("n_files"),
        F.sum("n_bytes").alias("n_bytes"),
        F.max("last_modified").alias("last_modified"),
    ]
    ancestor = F.array_join(F.slice(F.split("folder", "/"), 1, F.col("depth")), "/")
    return (
        listing.filter(is_file(path) & path.contains("/"))
        .select(
            parent_folder(path).alias("folder"),
            F.lit(1).alias("n_files"),
            F.col("size_bytes").alias("n_bytes"),
            F.col("modified_at").alias("last_modified"),
        )
        .groupBy("folder")
        .agg(*aggregates)
        .withColumn("depth", F.explode(F.sequence(F.lit(1), depth(F.col("folder")))))
        .groupBy(F.concat(ancestor, F.lit("/")).alias("folder"), "depth")
        .agg(*aggregates)
    )


def run_output_audit(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Mark each `output_path` "complete", "partial" or "absent", and check it against run status."""
    outputs = (
        runs.filter(F.col("output_path").isNotNull())
        .groupBy("output_path")
        .agg(
            F.count("*").alias("n_runs"),
            F.count_if(is_completed()).alias("n_completed"),
        )
        .withColumn("prefix", ensure_trailing_slash(F.col("output_path")))
    )
    relative_path = below(F.col("path"), F.col("prefix"))
    is_part_file = relative_path.startswith("part-")
    output_stats = (
        join_by_prefix(listing, outputs.select("prefix").distinct())
        .groupBy("prefix")
        .agg(
            F.count_if(is_part_file).alias("n_parts"),
            F.sum(F.when(is_part_file, F.col("size_bytes"))).alias("n_bytes"),
            F.when(F.bool_or(relative_path == SUCCESS_MARKER), "complete")
            .otherwise("partial")
            .alias("verdict"),
        )
    )
    return (
        outputs.join(output_stats, "prefix", "left")
        .fillna({"n_parts": 0, "n_bytes": 0, "verdict": "absent"})
        .withColumn(
            "consistent", (F.col("verdict") == "complete") == (F.col("n_completed") > 0)
        )
        .drop("prefix")
    )


def run_throughput(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Compute each completed run's input files and bytes as of its start time, and its throughput.

    Most runs read the same few folders, so joining runs to files would be skewed. Instead, runs are
    unioned with file arrivals and sorted by time, and each run takes its prefix's running totals.
    """
    run_starts = runs.filter(
        is_completed() & F.col("ended_at").isNotNull() & F.col("input_path").isNotNull()
    ).select(
        "run_id",
        duration_s().alias("duration_s"),
        F.substring_index("input_path", "*", 1).alias("prefix"),
        run_start().alias("ts"),
    )
    file_arrivals = (
        join_by_prefix(
            listing.filter(is_file(F.col("path"))),
            run_starts.select("prefix").distinct(),
        )
        .groupBy("prefix", F.col("modified_at").alias("ts"))
        .agg(F.count("*").alias("new_files"), F.sum("size_bytes").alias("new_bytes"))
    )
    running_totals = with_running_aggregates(
        run_starts.unionByName(file_arrivals, allowMissingColumns=True),
        ["prefix"],
        ["ts", F.asc_nulls_first("run_id")],
        sums={"n_files": F.col("new_files"), "input_bytes": F.col("new_bytes")},
    )
    has_throughput = (F.col("n_files") > 0) & (F.col("duration_s") > 0)
    return (
        running_totals.filter(F.col("run_id").isNotNull())
        .select("run_id", "duration_s", "n_files", "input_bytes")
        .fillna(0)
        .withColumn(
            "bytes_per_s",
            F.when(has_throughput, F.col("input_bytes") / F.col("duration_s")),
        )
    )
