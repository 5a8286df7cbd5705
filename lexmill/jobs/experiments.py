"""Scaling experiments that run the same job on every tier, each with its own stored input.

A tier's output is published only when complete. Rerunning an experiment keeps existing outputs and
computes only the missing ones.
"""

import logging
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.paths import below
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.jobs.tiers import union_tiers, store_collection_tiers
from lexmill.layout import DEFAULT_LAYOUT, TIER_PERCENTS, StoreLayout
from lexmill.operators.counts import word_count
from lexmill.operators.index import (
    BLOCK_SCHEMA,
    build_blocked_index,
    merge_posting_blocks,
)
from lexmill.operators.tiers import assign_shard_tiers
from lexmill.plans.sizes import collect_distinct_values
from lexmill.sources.results import COUNT_SCHEMA, read_counts, write_counts, write_index

_SHARD_PREFIX = "part-"
_TIERS_AT_ONCE = 4
# Matches what the glob <tier>/*/* reads: non-hidden files in a collection folder or one level deeper.
_COUNTED_FILE = r"\A(?:[^/]+/){2,3}[^_./][^/]*\z"


@dataclass(frozen=True)
class TierCounts:
    """Saved word counts: one folder of `term<TAB>count` lines per tier, under `folder`."""

    spark: SparkSession
    folder: str
    tiers: Sequence[int]

    def path(self, tier: int) -> str:
        """Return the output path for a tier's counts."""
        return storage.join(self.folder, f"word_count_{tier}")

    def missing(self) -> list[int]:
        """Return the tiers whose counts have not been saved."""
        return [
            tier
            for tier in self.tiers
            if not storage.is_complete(self.spark, self.path(tier))
        ]

    def complete(self, count_fn: Callable[[int], DataFrame]) -> None:
        """Compute and save the counts (`term`, `n`) for each missing tier using `count_fn`."""

        def save_tier(tier: int) -> None:
            storage.publish_once(
                self.spark, self.path(tier), partial(write_counts, count_fn(tier))
            )

        for_each_tier(self.spark, self.missing(), save_tier)

    def read(self) -> DataFrame:
        """Read all saved counts as (`tier`, `term`, `n`)."""
        counts_by_tier = {
            tier: read_counts(self.spark, self.path(tier)) for tier in self.tiers
        }
        return union_tiers(self.spark, COUNT_SCHEMA, counts_by_tier)


def word_count_experiment(
    lines: DataFrame,
    members: DataFrame,
    root: str,
    rules: TermRules = DEFAULT_RULES,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> TierCounts:
    """Write the raw tiers under `root`, and each tier's counts to `output/word_count_<tier>`."""
    spark = lines.sparkSession
    outputs = TierCounts(
        spark, storage.join(root, "output"), collect_distinct_values(members, "tier")
    )
    if missing_tiers := outputs.missing():
        pending_members = members.filter(F.col("tier").isin(missing_tiers))
        stored = store_collection_tiers(lines, pending_members, root, layout)
        matched = stored.filter(
            below(F.col("target_path"), layout.raw_tiers).rlike(_COUNTED_FILE)
        )
        outputs.complete(
            lambda tier: word_count(matched.filter(F.col("tier") == tier), rules=rules)
        )
    return outputs


def run_inverted_index_experiment(
    records: DataFrame,
    root: str,
    percents: Sequence[int] = TIER_PERCENTS,
    rules: TermRules = DEFAULT_RULES,
) -> DataFrame:
    """Write the shard tiers under `root`, and each tier's inverted index to `output/index_<tier>`.

    The text output does not escape ids, so each index is also saved as the table `index_<tier>`.
    Returns the union of these tables as (`tier`, `term`, `doc_ids`).
    """
    spark = records.sparkSession
    tiered = assign_shard_tiers(
        records.filter(F.col("shard").startswith(_SHARD_PREFIX)), "shard", percents
    )
    tier_paths = {
        tier: storage.join(root, f"records_{tier}") for tier in sorted(set(percents))
    }
    _bulk_store_tiers(tiered, tier_paths)

    def get_or_create_table(
        path: str, schema: str, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        storage.publish_once(
            spark, path, lambda staging_path: build_fn().write.parquet(staging_path)
        )
        return spark.read.schema(schema).parquet(storage.escape_glob(path))

    def index_tier(tier: int) -> DataFrame:
        tier_records = tiered.filter(F.col("tier") == tier).drop("tier")
        stored = get_or_create_table(
            tier_paths[tier], tier_records.schema.toDDL(), lambda: tier_records
        )
        table_path = storage.join(root, f"index_{tier}")
        blocks = get_or_create_table(
            table_path, BLOCK_SCHEMA, lambda: build_blocked_index(stored, rules=rules)
        )
        output_path = storage.join(root, "output", f"index_{tier}")
        storage.publish_once(spark, output_path, partial(write_index, blocks))
        return merge_posting_blocks(blocks)

    indexes = for_each_tier(spark, list(tier_paths), index_tier)
    return union_tiers(spark, "term string, doc_ids array<string>", indexes)


def for_each_tier(
    spark: SparkSession, tiers: Sequence[int], tier_fn: Callable[[int], object]
) -> dict:
    """Run `tier_fn` on the tiers concurrently and return the results keyed by tier.

    One tier's failure does not stop the others. All failures are raised together at the end.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_TIERS_AT_ONCE) as pool:
        futures = {
            tier: pool.submit(inherit_job_group(tier_fn), tier) for tier in tiers
        }
    failures = {
        tier: error for tier, future in futures.items() if (error := future.exception())
    }
    if failures:
        raise ExceptionGroup(f"Tiers {list(failures)} failed", list(failures.values()))
    return {tier: future.result() for tier, future in futures.items()}


def _bulk_store_tiers(tiered: DataFrame, tier_paths: dict[int, str]) -> None:
    """Write all missing tiers in a single pass over the rows.

    Write failures are logged, not raised. The caller then writes each remaining tier separately,
    so tiers fail independently.
    """
    spark = tiered.sparkSession
    missing_paths = {
        tier: path
        for tier, path in tier_paths.items()
        if not storage.exists(spark, path)
    }
    if len(missing_paths) < 2:
        return
    records = storage.with_concurrent_writers(tiered, len(missing_paths))
    try:
        storage.publish_partitions(records, "tier", missing_paths)
    except Exception:
        logging.getLogger(__name__).exception(
            "Could not store tiers %s together", list(missing_paths)
        )
