"""Streaming jobs that compute counts, postings and alerts from text lines and document changes.

Late data is always accepted, so no job sets a watermark. The word count keeps its vocabulary as
state; run it with the RocksDB state store. The other jobs are stateless and read only the day
partitions affected by each micro-batch.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.functions.times import epoch_day
from lexmill.jobs.stored_index import UPSERT, StoredIndex
from lexmill.operators.counts import word_and_line_count
from lexmill.operators.search import boolean_search
from lexmill.plans.joins import force_shuffle_join
from lexmill.plans.scratch import materialize
from lexmill.sources.keyed_table import KeyedTable
from lexmill.streaming.job import StreamJob, days_of
from lexmill.streaming.windows import SlidingWindows


def live_word_count(
    lines: DataFrame, folder: str, rules: TermRules = DEFAULT_RULES
) -> StreamJob:
    """Count occurrences (`n`) and lines (`n_lines`) per term. Batches write only changed terms."""
    counts = word_and_line_count(lines, rules)
    path = storage.join(folder, "counts")
    table = KeyedTable(lines.sparkSession, path, counts.schema.toDDL(), ["term"])
    return StreamJob(
        counts, folder, lambda updates, _: table.commit(updates), table.read
    )


def live_term_windows(
    changes: DataFrame,
    folder: str,
    length: str = "24 hours",
    slide: str = "6 hours",
    rules: TermRules = DEFAULT_RULES,
) -> StreamJob:
    """Count occurrences (`n`) and changes (`n_changes`) per sliding window and term in upserts.

    Each stored row records the ID of the batch that wrote it, so replaying a batch is idempotent.
    """
    windows = SlidingWindows.of(changes.sparkSession, length, slide)
    seen_changes = KeyedTable(
        changes.sparkSession,
        storage.join(folder, "changes"),
        "change_id bigint, changed_at timestamp_ntz, batch bigint",
        ["change_id"],
        part=epoch_day(F.col("changed_at")),
    )
    counts = KeyedTable(
        changes.sparkSession,
        storage.join(folder, "counts"),
        "window_start timestamp_ntz, term string, n bigint, n_changes bigint, batch bigint",
        ["window_start", "term"],
        part=epoch_day(F.col("window_start")),
        disjoint_parts=True,
    )

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        processed = seen_changes.read(days_of(batch, "changed_at")).filter(
            F.col("batch") < batch_id
        )
        deduplicated = batch.dropDuplicates(["change_id"])
        new_changes = materialize(
            deduplicated.join(force_shuffle_join(processed), "change_id", "anti")
        )
        windowed = new_changes.select(
            F.window("changed_at", length, slide)["start"].alias("window_start")
        )
        existing = counts.history(days_of(windowed, "window_start"))
        bounds = windows.holding(F.col("changed_at"))
        deltas = word_and_line_count(
            new_changes.withColumns(bounds), rules, by=list(bounds)
        )
        counts.commit(_compute_window_updates(existing, deltas, windows, batch_id))
        seen_changes.commit(new_changes.withColumn("batch", F.lit(batch_id)))

    upserts = changes.filter(F.col("change_type") == UPSERT)
    return StreamJob(upserts, folder, merge_batch, lambda: counts.read().drop("batch"))


def live_index(
    changes: DataFrame, folder: str, rules: TermRules = DEFAULT_RULES
) -> StreamJob:
    """Maintain postings for each document's latest version in the `StoredIndex` at `folder`."""
    index = StoredIndex(changes.sparkSession, folder, rules)
    return StreamJob(
        changes, folder, lambda batch, _: index.apply(batch), index.postings
    )


def live_search_alerts(
    changes: DataFrame,
    searches: DataFrame,
    folder: str,
    rules: TermRules = DEFAULT_RULES,
) -> StreamJob:
    """Emit one alert per search and matching document version, ignoring duplicate deliveries."""
    alerts = KeyedTable(
        changes.sparkSession,
        storage.join(folder, "alerts"),
        "search_id bigint, change_id bigint, doc_id string, changed_at timestamp_ntz",
        ["change_id"],
        part=epoch_day(F.col("changed_at")),
    )

    def emit_alerts(versions: DataFrame, _: int) -> None:
        # Search each version as a separate document.
        postings = versions.select(
            F.struct("change_id", "doc_id", "changed_at").alias("doc_id"),
            F.explode(rules.distinct_terms("text")).alias("term"),
        )
        matches = boolean_search(postings, searches, rules).select(
            "search_id", "doc_id.*"
        )
        existing = alerts.read(days_of(versions, "changed_at"))
        alerts.commit(
            matches.join(force_shuffle_join(existing), "change_id", "left_anti")
        )

    is_valid_upsert = (F.col("change_type") == UPSERT) & F.col("doc_id").isNotNull()
    return StreamJob(changes.filter(is_valid_upsert), folder, emit_alerts, alerts.read)


def _compute_window_updates(
    existing: DataFrame, deltas: DataFrame, windows: SlidingWindows, batch_id: int
) -> DataFrame:
    """Add each count delta to its windows `first` through `last` and return the changed rows.

    The aggregation, merge and day-partitioned write share a single shuffle. Range partitioning by
    day and term spreads a skewed day across many tasks. Counts are exploded to one row per window
    only after that shuffle.
    """
    count_cols = ["n", "n_changes"]
    is_delta = F.col("batch").isNull()
    first_day, last_day = (
        epoch_day(windows.start(F.col(bound))) for bound in ("first", "last")
    )
    window_index = windows.latest(F.col("window_start"))
    existing = existing.withColumns({"first": window_index, "last": window_index}).drop(
        "window_start"
    )
    totals = {
        name: F.col(name) + F.coalesce(f"old.{name}", F.lit(0)) for name in count_cols
    }
    return (
        deltas.withColumnRenamed("n_lines", "n_changes")
        .unionByName(existing, allowMissingColumns=True)
        .withColumn("part", F.explode(F.sequence(first_day, last_day)))
        .repartitionByRange("part", "term")
        .withColumn("window", F.explode(F.sequence("first", "last")))
        .filter(epoch_day(windows.start(F.col("window"))) == F.col("part"))
        .groupBy("part", "window", "term")
        .agg(
            *(F.sum(F.when(is_delta, F.col(name))).alias(name) for name in count_cols),
            F.max(F.when(~is_delta, F.struct("batch", *count_cols))).alias("old"),
        )
        .filter(F.col("n").isNotNull() & ~F.col("old.batch").eqNullSafe(batch_id))
        .withColumns(totals | {"batch": F.lit(batch_id)})
        .withColumn("window_start", windows.start(F.col("window")))
    )
