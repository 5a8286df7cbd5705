"""Streaming jobs that compute maxima and busy periods from gauge samples.

Arbitrarily late samples can update a result, so a watermark could never evict state. These jobs
are therefore stateless: each micro-batch is merged with the stored rows for its time range.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.times import HOUR_S, bucket_start, epoch_day, interval_seconds
from lexmill.operators.gauges import CONTAINERS, PERIOD_S, finite_samples
from lexmill.plans.joins import force_shuffle_join
from lexmill.plans.scratch import materialize
from lexmill.sources.keyed_table import KeyedTable
from lexmill.streaming.job import StreamJob, TimeExtent, days_of


def live_bucket_maxima(
    samples: DataFrame,
    folder: str,
    period_s: int = PERIOD_S,
    late_after_s: int = HOUR_S,
) -> StreamJob:
    """Maintain per-bucket maxima: `peak` for on-time samples and `late_peak` for late ones.

    Late samples are also written to the `late_samples` Parquet table under `folder`.
    """
    key_cols = ["cluster_id", "metric", "bucket_start"]
    maxima = KeyedTable(
        samples.sparkSession,
        storage.join(folder, "maxima"),
        "cluster_id string, metric string, bucket_start timestamp_ntz, peak double, "
        "late_peak double",
        key_cols,
        part=epoch_day(F.col("bucket_start")),
    )
    is_late = F.col("received_at") > F.col("ts") + interval_seconds(late_after_s)
    value = F.col("value")

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        side_output = storage.join(folder, "late_samples", f"batch={batch_id}")
        storage.publish_once(
            samples.sparkSession, side_output, batch.filter(is_late).write.parquet
        )
        batch = batch.withColumn("bucket_start", bucket_start(F.col("ts"), period_s))
        affected_rows = maxima.read(days_of(batch, "bucket_start"))
        existing = affected_rows.select(*key_cols, F.struct("*").alias("old"))
        maxima.commit(
            batch.groupBy(*key_cols)
            .agg(
                F.max(F.when(~is_late, value)).alias("peak"),
                F.max(F.when(is_late, value)).alias("late_peak"),
            )
            .join(force_shuffle_join(existing), key_cols, "left")
            .withColumns(
                {
                    name: F.greatest(name, f"old.{name}")
                    for name in ("peak", "late_peak")
                }
            )
        )

    return StreamJob(finite_samples(samples), folder, merge_batch, maxima.read)


def live_busy_periods(
    samples: DataFrame, folder: str, max_gap_s: int = 600
) -> StreamJob:
    """Sessionize each cluster's samples with containers in use into busy periods.

    Consecutive samples in a period are at most `max_gap_s` seconds apart. A late sample can extend
    an existing period or merge two periods.
    """
    key_cols = ["cluster_id", "first_ts"]
    periods = KeyedTable(
        samples.sparkSession,
        storage.join(folder, "periods"),
        "cluster_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, peak_containers double",
        key_cols,
    )
    max_gap = interval_seconds(max_gap_s)

    def merge_batch(batch: DataFrame, _: int) -> None:
        time_range = TimeExtent.of(batch, F.col("ts") - max_gap, F.col("ts") + max_gap)
        existing = periods.read().filter(time_range.overlaps("first_ts", "last_ts"))
        # Samples in one gap-sized bucket always share a period. Pre-aggregating by bucket makes the
        # row count per cluster depend on the time span rather than the sampling rate.
        batch_periods = (
            batch.groupBy(
                "cluster_id", bucket_start(F.col("ts"), max_gap_s).alias("bucket")
            )
            .agg(F.min("ts"), F.max("ts"), F.max("value"))
            .drop("bucket")
        )
        merged = materialize(_merge_periods(existing.union(batch_periods), max_gap_s))
        periods.commit(
            merged.subtract(existing),
            removed=existing.join(merged, key_cols, "left_anti"),
        )

    busy = finite_samples(samples).filter(
        (F.col("metric") == CONTAINERS) & (F.col("value") > 0)
    )
    return StreamJob(busy, folder, merge_batch, periods.read)


def _merge_periods(periods: DataFrame, max_gap_s: int) -> DataFrame:
    window_spec = Window.partitionBy("cluster_id").orderBy("first_ts")
    prev_max_ts = F.max("last_ts").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        periods.withColumn(
            "opens", F.col("first_ts") > prev_max_ts + interval_seconds(max_gap_s)
        )
        .withColumn("period", F.count_if("opens").over(window_spec))
        .groupBy("cluster_id", "period")
        .agg(
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.max("peak_containers").alias("peak_containers"),
        )
        .drop("period")
    )
