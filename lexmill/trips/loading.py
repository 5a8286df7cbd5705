"""Load raw taxi meter records into a table partitioned by pickup month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.numbers import is_finite

STATUS_OK = "ok"
TABLE, QUARANTINE = "trips", "quarantine"


def trip_status() -> Column:
    """Return a trip's first validation error, or "ok". Null values fail validation."""
    distance = F.col("distance_km")
    checks = {
        "bad_time": F.col("dropoff_at") > F.col("pickup_at"),
        "bad_distance": is_finite(distance) & (distance >= 0),
        "bad_fare": F.col("fare_cents") >= 0,
    }
    errors = (
        F.when(~is_valid.eqNullSafe(True), error) for error, is_valid in checks.items()
    )
    return F.coalesce(*errors, F.lit(STATUS_OK))


def pickup_month() -> Column:
    """Return the pickup month, such as "2025-03", or "unknown" if `pickup_at` is null."""
    date_str = F.col("pickup_at").cast("date").cast("string")
    return F.coalesce(
        F.left(date_str, F.length(date_str) - len("-DD")), F.lit("unknown")
    )


def load_trips(records: DataFrame, root: str) -> DataFrame:
    """Deduplicate trips and write valid ones to `trips` and the rest to `quarantine` under `root`.

    Both tables are written in one pass and published only when complete. A rerun writes only the
    missing tables. Returns the union of both stored tables, including `status` and `pickup_month`.
    """
    trips = records.dropDuplicates(["trip_id"]).withColumns(
        {"status": trip_status(), "pickup_month": pickup_month()}
    )
    target_table = F.when(F.col("status") == STATUS_OK, TABLE).otherwise(QUARANTINE)
    # Rebalance to split large months and avoid writing one small file per task for sparse months.
    routed = trips.withColumn("table", target_table).hint(
        "rebalance", "table", "pickup_month"
    )
    folders = {name: storage.join(root, name) for name in (TABLE, QUARANTINE)}
    storage.publish_partitions(routed, "table", folders, ["pickup_month"])
    reader = records.sparkSession.read.schema(trips.schema)
    valid, invalid = (
        reader.parquet(storage.escape_glob(folder)) for folder in folders.values()
    )
    return valid.union(invalid)
