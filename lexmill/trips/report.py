"""Aggregate demand, revenue and tip metrics by several dimensions in a single scan of the trips."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.text import lowercase
from lexmill.functions.times import seconds_between
from lexmill.sources.tables import SCHEMAS
from lexmill.trips.loading import STATUS_OK, pickup_month, trip_status

_REPORT_SCHEMA = (
    "label string, n_trips bigint, n_unusable bigint, n_passengers bigint, revenue double, "
    "mean_km double, mean_minutes double, tip_rate double, breakdown string"
)
_DISTANCE_BANDS_KM = (2, 5, 10, 20)


def summarize_trips(trips: DataFrame) -> DataFrame:
    """Compute totals and means per `breakdown` dimension (e.g. "hour") and `label` (e.g. "17").

    Records are deduplicated by `trip_id`. Invalid trips are counted in `n_unusable` and excluded
    from all other metrics. Payment types are trimmed and lowercased.
    """
    distance = F.col("distance_km")
    pickup_at = F.col("pickup_at")
    duration_s = seconds_between(pickup_at, F.col("dropoff_at"))
    distance_bands = [
        F.when(distance < km, f"under {km} km") for km in _DISTANCE_BANDS_KM
    ]
    breakdowns = {
        "overall": F.lit("all"),
        "month": pickup_month(),
        "weekday": F.dayname(pickup_at.cast("date")),
        "hour": F.hour(pickup_at),
        "pickup_zone": F.col("pickup_zone"),
        "payment_type": F.nullif(lowercase(F.trim("payment_type")), F.lit("")),
        "distance": F.coalesce(*distance_bands, F.when(distance.isNotNull(), "longer")),
    }
    labels = (
        F.coalesce(label.cast("string"), F.lit("unknown"))
        for label in breakdowns.values()
    )
    label_map = F.map_from_arrays(F.lit(list(breakdowns)), F.array(*labels))

    def null_if_invalid(value: Column) -> Column:
        return F.when(F.col("usable"), value)

    amounts_cents = (F.coalesce(name, F.lit(0)) for name in ("fare_cents", "tip_cents"))
    fare, tip = (
        null_if_invalid(amount.cast("decimal(19,0)")) for amount in amounts_cents
    )
    return (
        trips.dropDuplicates(["trip_id"])
        .withColumns({"usable": trip_status() == STATUS_OK, "minutes": duration_s / 60})
        .select("*", F.explode(label_map).alias("breakdown", "label"))
        .groupBy("breakdown", "label")
        .agg(
            F.count_if("usable").alias("n_trips"),
            (F.count("*") - F.count_if("usable")).alias("n_unusable"),
            F.sum(null_if_invalid(F.col("passengers"))).alias("n_passengers"),
            (F.sum(fare + tip).cast("double") / 100).alias("revenue"),
            F.avg(null_if_invalid(distance)).alias("mean_km"),
            F.avg(null_if_invalid(F.col("minutes"))).alias("mean_minutes"),
            F.try_divide(F.sum(tip).cast("double"), F.sum(fare).cast("double")).alias(
                "tip_rate"
            ),
        )
    )


def write_trip_report(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Summarize the Parquet files under `folder` into `output_path`, partitioned by `breakdown`.

    Returns the stored report. Raises FileExistsError, without writing, if `output_path` exists.
    """
    trips = spark.read.schema(SCHEMAS["taxi_trips"]).parquet(
        folder, recursiveFileLookup=True
    )
    summaries = summarize_trips(trips)
    storage.require_absent(spark, output_path)
    summaries.write.partitionBy("breakdown").parquet(output_path)
    report = spark.read.schema(_REPORT_SCHEMA).parquet(storage.escape_glob(output_path))
    return report.select(*summaries.columns)
