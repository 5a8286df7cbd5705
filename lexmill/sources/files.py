"""Write, list and copy trees of named files. All file I/O runs on the executors."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.paths import parent_folder
from lexmill.plans.ordered import with_running_aggregates
from lexmill.plans.scratch import materialize, short_lived_scratch
from lexmill.plans.sizes import get_shuffle_partitions
from lexmill.sources.file_tasks import get_file_tree
from lexmill.sources.manifest import (
    MANIFEST,
    MANIFEST_SCHEMA,
    add_to_manifest,
    piece_name,
    piece_prefix,
    with_paths,
)

# Approximate overhead of a copy request, expressed as an equivalent number of bytes transferred.
_BYTES_PER_REQUEST = 1 << 20


def write_files(lines: DataFrame, root: str, visible: bool = False) -> None:
    """Write rows (`path`, `line_no`, `text`) as UTF-8 text files in the new directory `root`.

    Lines are range-partitioned evenly and sorted, and each task writes its rows for a path as one
    numbered part file. Every path has this layout regardless of size, and the manifest records it.
    If `visible` is set, hidden paths are stored under names that readers do not skip.
    """
    spark = lines.sparkSession
    storage.require_absent(spark, root)
    storage.make_folder(spark, root)
    parts = (
        lines.repartitionByRange("path", "line_no")
        .sortWithinPartitions("path", "line_no")
        .withColumn("piece", F.spark_partition_id())
        .select(
            piece_name(F.col("path"), F.col("piece"), visible).alias("name"),
            "path",
            "piece",
            F.concat("text", F.lit("\n")).alias("content"),
        )
    )
    add_to_manifest(
        parts.mapInArrow(get_file_tree(spark, root).write, MANIFEST_SCHEMA), root
    )


def write_fragments(fragments: DataFrame, root: str, order_col: str) -> None:
    """Stream each row's `content` to the file `name` under `root`, sorted by `order_col`."""
    spark = fragments.sparkSession
    storage.make_folder(spark, root)
    sorted_fragments = fragments.repartition("name").sortWithinPartitions(
        "name", order_col
    )
    write_batches = get_file_tree(spark, root).write
    sorted_fragments.select("name", "content").mapInArrow(
        write_batches, "name string"
    ).count()


def walk(spark: SparkSession, root: str, prefixes: Sequence[str]) -> DataFrame:
    """Recursively list physical files under `root`, once per `prefix` that matches their `path`.

    Also returns their `name`, `piece` and `size_bytes`. The traversal is breadth-first: each level
    is listed once, with its directories repartitioned across the executors.
    """
    prefix_variants = sorted({*prefixes, *map(piece_prefix, prefixes)})
    covering_prefixes = [
        p
        for i, p in enumerate(prefix_variants)
        if not p.startswith(tuple(prefix_variants[:i]))
    ]
    directories = (
        spark.range(1, numPartitions=1)
        .select(
            F.explode(F.lit(covering_prefixes).cast("array<string>")).alias("prefix")
        )
        .withColumn("name", parent_folder(F.col("prefix")))
    )
    list_entries = get_file_tree(spark, root).expand
    size = F.col("size_bytes")
    levels = []
    while True:
        entries = directories.mapInArrow(
            list_entries, "prefix string, name string, size_bytes bigint"
        )
        levels.append(materialize(entries))
        directories = levels[-1].filter(
            size.isNull() & (F.col("name") != f"{MANIFEST}/")
        )
        if not (n_directories := directories.count()):
            break
        directories = directories.repartition(
            min(n_directories, get_shuffle_partitions(spark))
        )
    files = reduce(DataFrame.union, levels).filter(size.isNotNull()).drop("prefix")
    prefix = F.explode(F.lit(sorted(set(prefixes))).cast("array<string>"))
    candidates = with_paths(files, root).withColumn("prefix", prefix)
    return candidates.filter(F.col("path").startswith(F.col("prefix")))


def aggregate_file_pieces(listing: DataFrame) -> DataFrame:
    """Sum `size_bytes` over the part files in a `walk` listing, grouped by `path` and `prefix`."""
    return listing.groupBy("path", "prefix").agg(
        F.sum("size_bytes").alias("size_bytes")
    )


def list_files(spark: SparkSession, root: str, prefixes: Sequence[str]) -> DataFrame:
    """Return the `path`, `prefix` and `size_bytes` of the files under `root` that match a prefix.

    Prefixes are literal and need not end with a slash. Hidden and empty files are included;
    directories, checksum files, the manifest and uncommitted writes are excluded.
    """
    return aggregate_file_pieces(walk(spark, root, prefixes))


def copy_files(copy_plan: DataFrame, listing: DataFrame, root: str) -> None:
    """Copy each `source_path` in the `walk` listing of `root` to `target_path`, byte for byte.

    Each target must have one source. Copies are filesystem-native; no data passes through Python.
    """
    spark = copy_plan.sparkSession
    target = F.col("target_path")
    part_id = F.col("piece")
    sources = listing.drop("prefix").distinct().withColumnRenamed("path", "source_path")
    copy_requests = sources.join(
        copy_plan.select("source_path", target), "source_path"
    ).select(
        F.col("name").alias("source"),
        F.coalesce(piece_name(target, part_id), target).alias("name"),
        target.alias("path"),
        part_id,
        "size_bytes",
    )
    with short_lived_scratch(spark):
        copy_requests = materialize(copy_requests)
        repartition_by_bytes(copy_requests).mapInArrow(
            get_file_tree(spark, root).copy, "name string"
        ).count()
        if not (parts := copy_requests.filter(part_id.isNotNull())).isEmpty():
            add_to_manifest(parts, root)


def repartition_by_bytes(files: DataFrame) -> DataFrame:
    """Balance files (`name`, `size_bytes`) so no partition exceeds its share by more than one file."""
    n_partitions = get_shuffle_partitions(files.sparkSession)
    cost = F.col("size_bytes") + _BYTES_PER_REQUEST
    cumulative_costs = with_running_aggregates(
        files, [], [F.desc("size_bytes"), "name"], sums={"_end": cost}
    )
    partition_id = F.floor(
        (F.col("_end") - cost) / files.agg(F.sum(cost)).scalar() * n_partitions
    ).cast("int")
    return (
        cumulative_costs.withColumn("_task", partition_id)
        .repartitionById(n_partitions, "_task")
        .drop("_end", "_task")
    )
