"""Schemas and readers for the Parquet tables in a data folder. All timestamps are UTC."""

from pyspark.sql import DataFrame, SparkSession

from lexmill import storage
from lexmill.plans.sizes import get_stored_bytes

_TIMELINE = "created_at timestamp_ntz, started_at timestamp_ntz, ended_at timestamp_ntz"

SCHEMAS = {
    "documents": "doc_id bigint, text string",
    "corpus_lines": "path string, line_no bigint, text string",
    "csv_lines": "path string, line_no bigint, raw_line string",
    "doc_records": "shard string, line_no bigint, doc_id string, text string",
    "doc_changes": (
        "change_id bigint, doc_id string, change_type string, changed_at timestamp_ntz, text string"
    ),
    "saved_searches": "search_id bigint, query_text string, exclude_text string",
    "tier_members": "tier int, collection string",
    "object_listing": "path string, size_bytes bigint, modified_at timestamp_ntz, etag string",
    "cluster_specs": (
        "cluster_id string, cluster_name string, release_label string, core_type string, "
        "core_count int"
    ),
    "job_runs": (
        f"run_id bigint, cluster_id string, name string, state string, {_TIMELINE}, "
        "input_path string, output_path string"
    ),
    "run_polls": (
        "poll_id bigint, run_id bigint, cluster_id string, polled_at timestamp_ntz, name string, "
        f"status struct<state string, timeline struct<{_TIMELINE}>>"
    ),
    "metric_samples": (
        "cluster_id string, metric string, ts timestamp_ntz, value double, "
        "received_at timestamp_ntz"
    ),
    "taxi_trips": (
        "trip_id bigint, pickup_at timestamp_ntz, dropoff_at timestamp_ntz, pickup_zone int, "
        "dropoff_zone int, passengers int, distance_km double, payment_type string, "
        "fare_cents bigint, tip_cents bigint"
    ),
}

# Snapshot of a run from a single poll, with the nested status flattened.
POLLED_RUN_SCHEMA = (
    "run_id bigint, poll_id bigint, polled_at timestamp_ntz, cluster_id string, name string, "
    f"state string, {_TIMELINE}"
)

_MIN_BYTES_PER_TASK = 128 << 10
_MAX_SPREAD_BYTES_PER_CORE = 64 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a folder."""
    return storage.join(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.escape_glob(table_path(data_dir, name))
    )


def load_text(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for tokenization, repartitioning it if it is small.

    Each Parquet row group is read by a single task, so a small table would otherwise leave most
    cores idle during the expensive tokenization step. Large tables are never shuffled.
    """
    df = load(spark, data_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = get_stored_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes > num_cores * _MAX_SPREAD_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
