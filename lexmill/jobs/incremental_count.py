"""Incremental word count that ingests new files load by load without reprocessing old ones."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.operators.counts import word_count
from lexmill.plans.joins import lookup_join, force_shuffle_join
from lexmill.plans.scratch import materialize
from lexmill.plans.sizes import collect_distinct_values, get_shuffle_partitions
from lexmill.sources.keyed_table import KeyedTable

UNLISTED = "unlisted"
LINES_PER_TASK = 50_000

_SCHEMA = "term string, n bigint, n_files bigint, first_load string, last_load string"
_MAX_LOADS = 12_000
# Counting repartitioned lines takes three hash tables instead of one, so it only saves memory when
# a task would otherwise process more than three times as many lines.
_MOVE_ABOVE = 3
# File pieces are hash-partitioned, so each task needs several to avoid skew.
_PIECES_PER_TASK = 4


def with_load_month(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Add a `load` column: the modification month (YYYY-MM) of the line's file, or "unlisted"."""
    month = F.substring(F.col("modified_at").cast("string"), 1, len("YYYY-MM"))
    file_loads = materialize(
        lines.select("path")
        .distinct()
        .join(listing, "path", "left")
        .select("path", F.coalesce(month, F.lit(UNLISTED)).alias("load"))
    )
    return lookup_join(lines, file_loads, "path")


class IncrementalCount:
    """Word counts stored in `folder`. Each load's name is committed together with its counts."""

    def __init__(
        self, spark: SparkSession, folder: str, rules: TermRules = DEFAULT_RULES
    ) -> None:
        self._table = KeyedTable(spark, folder, _SCHEMA, ["term"])
        self._rules = rules

    def read(self) -> DataFrame:
        """Return each term with its count `n`, `n_files`, `first_load` and `last_load`."""
        return self._table.read()

    def applied_loads(self) -> set[str]:
        """Return the loads already merged into the counts."""
        return self._table.labels()

    def apply(self, lines: DataFrame, lines_per_task: int = LINES_PER_TASK) -> None:
        """Merge each unapplied `load` in `lines` into the counts, in ascending order.

        All lines of a `path` must be in one load. Large inputs are repartitioned to about
        `lines_per_task` lines per task; lower it if lines are whole documents.
        """
        new_lines = lines.filter(~F.col("load").isin(self.applied_loads()))
        partition_id = F.spark_partition_id().alias("task")
        sizes = materialize(new_lines.groupBy("load", "path", partition_id).count())
        counts = materialize(
            self._subtotals(new_lines, sizes, lines_per_task)
            .groupBy("load", "term")
            .agg(F.sum("n").alias("n"), F.sum("n_files").alias("n_files"))
            .sortWithinPartitions("load")
        )
        for load in collect_distinct_values(sizes, "load", _MAX_LOADS):
            self._merge(counts.filter(F.col("load") == load), load)

    def _subtotals(
        self, lines: DataFrame, sizes: DataFrame, lines_per_task: int
    ) -> DataFrame:
        """Compute partial aggregates of `n` and `n_files`, to be summed by `load` and `term`."""
        partition_sizes = sizes.groupBy("task").agg(F.sum("count").alias("count"))
        n_lines, max_partition_lines = partition_sizes.agg(
            F.sum("count"), F.max("count")
        ).first()
        if not n_lines or max_partition_lines <= _MOVE_ABOVE * lines_per_task:
            counts_by_file = word_count(lines, rules=self._rules, by=["load", "path"])
            return counts_by_file.withColumn("n_files", F.lit(1))

        n_tasks = max(
            get_shuffle_partitions(lines.sparkSession),
            math.ceil(n_lines / lines_per_task),
        )
        salted = _split_large_files(
            lines, sizes, math.ceil(n_lines / n_tasks / _PIECES_PER_TASK)
        )
        repartitioned = salted.repartition(n_tasks, "path", "piece")
        # Unsplit files are aggregated map-side. A split file keeps its path in the shuffle key,
        # so it is counted once regardless of how many of its pieces contain a term.
        split_path = F.when(F.col("piece").isNotNull(), F.col("path")).alias("cut_file")
        n_files = F.when(F.col("cut_file").isNull(), F.col("n_holders")).otherwise(1)
        return (
            word_count(repartitioned, rules=self._rules, by=["load", "path", "piece"])
            .groupBy("load", "term", split_path)
            .agg(F.sum("n").alias("n"), F.count("*").alias("n_holders"))
            .withColumn("n_files", n_files)
        )

    def _merge(self, counts: DataFrame, load: str) -> None:
        existing = self.read().select("term", F.struct("*").alias("old"))
        merged = counts.join(force_shuffle_join(existing), "term", "left").withColumns(
            {
                "n": F.col("n") + F.coalesce("old.n", F.lit(0)),
                "n_files": F.col("n_files") + F.coalesce("old.n_files", F.lit(0)),
                "first_load": F.least("load", "old.first_load"),
                "last_load": F.greatest("load", "old.last_load"),
            }
        )
        self._table.commit(merged, label=load)


def _split_large_files(
    lines: DataFrame, sizes: DataFrame, lines_per_piece: int
) -> DataFrame:
    """Add a salt column `piece` for files over `lines_per_piece` lines; it is null for others."""
    n_pieces = F.ceil(F.sum("count") / lines_per_piece).alias("_n_pieces")
    large_files = (
        sizes.groupBy("load", "path").agg(n_pieces).filter(F.col("_n_pieces") > 1)
    )
    # Hash the input partition id too, so duplicates of a frequent line are spread across pieces.
    salt = F.pmod(F.xxhash64("text", F.spark_partition_id()), F.col("_n_pieces")).alias(
        "piece"
    )
    return lookup_join(lines, large_files, ["load", "path"], "left").select(
        "load", "path", salt, "text"
    )
