"""Ingestion and reporting queries for taxi trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.plans.scratch import scratch_path
from lexmill.sources.tables import load, table_path
from lexmill.storage import escape_glob
from lexmill.trips.loading import load_trips
from lexmill.trips.report import write_trip_report

_TRIPS = """(
    SELECT DISTINCT *, coalesce(strftime(pickup_at, '%Y-%m'), 'unknown') AS pickup_month,
           CASE WHEN (dropoff_at > pickup_at) IS NOT TRUE THEN 'bad_time'
                WHEN (isfinite(distance_km) AND distance_km >= 0) IS NOT TRUE THEN 'bad_distance'
                WHEN (fare_cents >= 0) IS NOT TRUE THEN 'bad_fare' ELSE 'ok' END AS status
    FROM taxi_trips)"""


def taxi_partition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trip and quarantine tables, then total their trips and fares by month and status."""
    stored_trips = load_trips(
        load(spark, data_dir, "taxi_trips"), scratch_path(spark, "trips")
    )
    total_fare = F.coalesce(F.sum("fare_cents"), F.lit(0)).alias("total_fare_cents")
    return stored_trips.groupBy("pickup_month", "status").agg(
        F.count("*").alias("n_trips"), total_fare
    )


TAXI_PARTITION_JOB_SQL = f"""
    SELECT pickup_month, status, count(*) AS n_trips,
           coalesce(sum(fare_cents), 0)::BIGINT AS total_fare_cents
    FROM {_TRIPS} GROUP BY ALL"""


def taxi_trip_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of demand, revenue and tips by time, zone, payment and distance."""
    trips_path = escape_glob(table_path(data_dir, "taxi_trips"))
    return write_trip_report(spark, trips_path, scratch_path(spark, "trip-report"))


TAXI_TRIP_QUERIES_SQL = f"""
    WITH labelled AS (
        SELECT *, status = 'ok' AS ok, coalesce(tip_cents, 0) AS tip,
               unnest(['overall', 'month', 'weekday', 'hour', 'pickup_zone', 'payment_type',
                       'distance']) AS breakdown,
               unnest(['all', pickup_month, strftime(pickup_at, '%a'), hour(pickup_at)::VARCHAR,
                       pickup_zone::VARCHAR, nullif(lower(trim(payment_type, ' ')), ''),
                       CASE WHEN distance_km < 2 THEN 'under 2 km'
                            WHEN distance_km < 5 THEN 'under 5 km'
                            WHEN distance_km < 10 THEN 'under 10 km'
                            WHEN distance_km < 20 THEN 'under 20 km'
                            WHEN distance_km >= 20 THEN 'longer' END]) AS known
        FROM {_TRIPS})
    SELECT breakdown, coalesce(known, 'unknown') AS label, count(*) FILTER (ok) AS n_trips,
           count(*) FILTER (NOT ok) AS n_unusable,
           (sum(passengers) FILTER (ok))::BIGINT AS n_passengers,
           sum(fare_cents + tip) FILTER (ok) / 100 AS revenue,
           avg(distance_km) FILTER (ok) AS mean_km,
           avg(date_sub('second', pickup_at, dropoff_at) / 60) FILTER (ok) AS mean_minutes,
           sum(tip) FILTER (ok) / nullif(sum(fare_cents) FILTER (ok), 0) AS tip_rate
    FROM labelled GROUP BY ALL"""
