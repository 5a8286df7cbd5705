"""Size estimates and limits to check before broadcasting or collecting data."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType

BROADCAST_SETTING = "spark.lexmill.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum number of bytes that a single join may broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the larger of the configured shuffle partition count and the default parallelism."""
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, spark.sparkContext.defaultParallelism)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate each row's in-memory size: eight bytes per field, plus variable-length data."""
    size = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, StringType) or not isinstance(
            field.dataType, AtomicType
        ):
            size += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return size


def get_stored_bytes(table: DataFrame) -> int:
    """Return a table's size on disk from the plan statistics gathered during file listing."""
    return table._jdf.queryExecution().analyzed().stats().sizeInBytes()


def collect_distinct_values(df: DataFrame, column: str, at_most: int = 1000) -> list:
    """Collect the sorted, distinct, non-null values of a low-cardinality column, such as tiers.

    Raises ValueError rather than truncating if there are more than `at_most` values.
    """
    rows = df.select(column).dropna().distinct().take(at_most + 1)
    if len(rows) > at_most:
        raise ValueError(f"Expected at most {at_most} different values of {column}")
    return sorted(row[0] for row in rows)
