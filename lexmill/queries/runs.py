"""Reporting queries for job runs and cluster metrics."""

from pyspark.sql import DataFrame, SparkSession

from lexmill.jobs.reports import write_resource_report
from lexmill.jobs.run_history import RunHistory
from lexmill.operators import gauges, listings, resources, runs, scaling
from lexmill.plans.scratch import scratch_path
from lexmill.queries import sql
from lexmill.sources.tables import load

_USAGE = "['ContainerAllocated', 'MemoryAllocatedMB']"
_READINGS = """(
    SELECT cluster_id, metric, ts, max(value) AS value
    FROM metric_samples WHERE isfinite(value) AND value >= 0 GROUP BY ALL)"""
_OCCUPYING = f"(SELECT * FROM {sql.TIMED_RUNS} WHERE ended_at > start)"
_SUCCESSES = f"""(
    SELECT * FROM {sql.TIMED_RUNS} LEFT JOIN cluster_specs USING (cluster_id)
    WHERE state = 'COMPLETED' AND seconds > 0)"""


def run_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's duration, excluding queue time."""
    return runs.run_durations(load(spark, data_dir, "job_runs")).select(
        "run_id", "duration_s"
    )


RUN_DURATIONS_SQL = (
    f"SELECT run_id, if(measured, seconds, NULL) AS duration_s FROM {sql.TIMED_RUNS}"
)


def job_resource_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's duration, vcore-seconds and MB-seconds."""
    return resources.resource_report(
        *_load_runs_and_table(spark, data_dir, "metric_samples")
    ).select(
        "run_id",
        "cluster_id",
        "name",
        "state",
        "duration_s",
        "vcore_seconds",
        "mb_seconds",
    )


JOB_RESOURCE_REPORT_SQL = sql.resource_report_sql("job_runs")


def job_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the resource report as fixed-width text and return its lines."""
    job_runs, samples = _load_runs_and_table(spark, data_dir, "metric_samples")
    return write_resource_report(job_runs, samples, scratch_path(spark, "report"))


JOB_REPORT_LINES_SQL = f"""
    SELECT run_id, array_to_string(list_transform(
               [name, state, coalesce(duration_s || ' s', 'N/A'),
                coalesce(vcore_seconds::VARCHAR, 'N/A'), coalesce(mb_seconds::VARCHAR, 'N/A')],
               lambda field, i: field || repeat(' ', [42, 10, 15, 15, 0][i] - length(field))),
           ' | ') AS line
    FROM ({JOB_RESOURCE_REPORT_SQL})"""


def run_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's peak container count and peak memory, with their timestamps."""
    return resources.run_peaks(
        *_load_runs_and_table(spark, data_dir, "metric_samples")
    ).select(
        "run_id", "peak_containers", "containers_at", "peak_memory_mb", "memory_at"
    )


RUN_PEAKS_SQL = f"""
    SELECT run_id, max(value) FILTER (metric = 'ContainerAllocated') AS peak_containers,
           max(ts) FILTER (metric = 'ContainerAllocated') AS containers_at,
           max(value) FILTER (metric = 'MemoryAllocatedMB') AS peak_memory_mb,
           max(ts) FILTER (metric = 'MemoryAllocatedMB') AS memory_at
    FROM (SELECT run_id, metric, ts, value
          FROM {sql.TIMED_RUNS} r LEFT JOIN metric_samples s ON {sql.IN_PADDED_RUN_WINDOW}
          QUALIFY row_number() OVER (PARTITION BY run_id, metric ORDER BY value DESC, ts) = 1)
    GROUP BY run_id"""


def run_resource_integral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate the gauges over each measured run to get container-seconds and MB-seconds."""
    return resources.resource_integral(
        *_load_runs_and_table(spark, data_dir, "metric_samples")
    )


RUN_RESOURCE_INTEGRAL_SQL = f"""
    WITH steps AS (
        SELECT *, least(ts + INTERVAL 300 SECOND,
                        lead(ts) OVER (PARTITION BY cluster_id, metric ORDER BY ts)) AS until
        FROM {_READINGS})
    SELECT run_id, metric, coalesce(sum(held) FILTER (value IS NOT NULL), 0) AS covered_s,
           coalesce(sum(held * value), 0) AS value_seconds
    FROM (SELECT run_id, r.metric, value,
                 (epoch_us(least(until, ended_at)) - epoch_us(greatest(ts, start))) / 1e6 AS held
          FROM (SELECT *, unnest({_USAGE}) AS metric FROM {sql.TIMED_RUNS} WHERE measured) r
          LEFT JOIN steps s ON s.cluster_id = r.cluster_id AND s.metric = r.metric
                           AND ts < ended_at AND until > start AND ended_at > start)
    GROUP BY ALL"""


def run_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the other runs whose load may be included in each measured run's estimates."""
    return runs.overlap_counts(load(spark, data_dir, "job_runs"))


RUN_OVERLAP_COUNTS_SQL = f"""
    SELECT r.run_id,
           count(*) FILTER (o.start < r.ended_at AND o.ended_at > r.start) AS n_concurrent,
           count(o.run_id) AS n_nearby, n_nearby = 0 AS isolated
    FROM {_OCCUPYING} r LEFT JOIN {_OCCUPYING} o
      ON o.cluster_id = r.cluster_id AND o.run_id <> r.run_id
     AND o.start < r.ended_at + INTERVAL 300 SECOND AND o.ended_at > r.start - INTERVAL 300 SECOND
    WHERE r.measured GROUP BY r.run_id"""


def daily_run_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate run outcomes, durations and queue times by day and job."""
    return runs.daily_outcomes(load(spark, data_dir, "job_runs"))


DAILY_RUN_OUTCOMES_SQL = f"""
    SELECT created_at::DATE AS run_date, name, count(*) AS n_runs,
           count(*) FILTER (state = 'COMPLETED') AS n_completed,
           count(*) FILTER (state = 'FAILED') AS n_failed,
           n_failed / nullif(n_completed + n_failed, 0) AS failure_rate,
           coalesce(sum(seconds) FILTER (measured), 0)::BIGINT AS run_s,
           coalesce(sum(seconds) FILTER (state = 'FAILED'), 0)::BIGINT AS failed_s,
           avg(wait) AS mean_wait_s, max(wait) AS max_wait_s
    FROM (SELECT *, (epoch_us(started_at) - epoch_us(created_at)) // 1000000 AS wait
          FROM {sql.TIMED_RUNS})
    GROUP BY run_date, name"""


def slow_run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag slow completed runs relative to recent runs of the same job, input and cluster size."""
    return runs.slow_runs(*_load_runs_and_table(spark, data_dir, "cluster_specs"))


SLOW_RUN_ALERTS_SQL = f"""
    SELECT run_id, seconds AS duration_s, (count(*) OVER recent)::INT AS n_baseline,
           median(seconds::DOUBLE) OVER recent AS baseline_s,
           n_baseline >= 5 AND seconds > 2 * baseline_s AS slow
    FROM {_SUCCESSES}
    WINDOW recent AS (PARTITION BY name, input_path, core_count ORDER BY ended_at, run_id
                      ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)"""


def cluster_idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's idle periods between runs."""
    return runs.idle_periods(*_load_runs_and_table(spark, data_dir, "cluster_specs"))


CLUSTER_IDLE_PERIODS_SQL = f"""
    SELECT cluster_id, idle_from, idle_until,
           (epoch_us(idle_until) - epoch_us(idle_from)) / 1e6 AS idle_s,
           idle_s * core_count AS node_seconds
    FROM (SELECT r.cluster_id, r.ended_at AS idle_from, min(o.start) AS idle_until
          FROM {_OCCUPYING} r JOIN {_OCCUPYING} o
            ON o.cluster_id = r.cluster_id AND o.ended_at > r.ended_at
          GROUP BY ALL HAVING idle_until > idle_from)
    LEFT JOIN cluster_specs USING (cluster_id)"""


def scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each job's duration scales with input tier and cluster size."""
    experiments = scaling.get_experiment_runs(
        *_load_runs_and_table(spark, data_dir, "cluster_specs")
    )
    return scaling.build_scaling_report(experiments)


SCALING_REPORT_SQL = f"""
    SELECT *, median_s / arg_min(median_s, tier) OVER (PARTITION BY name, core_count)
              AS tier_slowdown,
           arg_min(median_s, core_count) OVER (PARTITION BY name, tier) / median_s AS speedup,
           speedup * min(core_count) OVER (PARTITION BY name, tier) / core_count AS efficiency
    FROM (SELECT name, try_cast(regexp_extract(
                     input_path, '^input_escala/(?:crudos|csv)_(25|75|100)/', 1) AS INT) AS tier,
                 core_count, count(*) AS n_runs, median(seconds::DOUBLE) AS median_s
          FROM {_SUCCESSES} WHERE tier IS NOT NULL AND core_count > 0 GROUP BY ALL)"""


def duration_scaling_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power law per job to predict durations for untested configurations."""
    experiments = scaling.get_experiment_runs(
        *_load_runs_and_table(spark, data_dir, "cluster_specs")
    )
    return scaling.fit_duration_model(experiments)


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each completed run's throughput from its duration and input size at start time."""
    return listings.run_throughput(
        *_load_runs_and_table(spark, data_dir, "object_listing")
    )


RUN_THROUGHPUT_SQL = f"""
    SELECT run_id, seconds AS duration_s, count(path) AS n_files,
           coalesce(sum(size_bytes), 0)::BIGINT AS input_bytes,
           CASE WHEN n_files > 0 AND seconds > 0 THEN input_bytes / seconds END AS bytes_per_s
    FROM {sql.TIMED_RUNS} LEFT JOIN object_listing
      ON starts_with(path, split_part(input_path, '*', 1)) AND NOT ends_with(path, '/')
     AND modified_at <= start
    WHERE state = 'COMPLETED' AND ended_at IS NOT NULL AND input_path IS NOT NULL
    GROUP BY run_id, seconds"""


def run_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each output directory for missing results and leftover files that block a rerun."""
    return listings.run_output_audit(
        *_load_runs_and_table(spark, data_dir, "object_listing")
    )


RUN_OUTPUT_AUDIT_SQL = """
    SELECT output_path, n_runs, n_completed,
           count(*) FILTER (starts_with(path, folder || 'part-')) AS n_parts,
           coalesce(sum(size_bytes) FILTER (starts_with(path, folder || 'part-')), 0)::BIGINT
           AS n_bytes,
           CASE WHEN bool_or(path = folder || '_SUCCESS') THEN 'complete'
                WHEN count(path) > 0 THEN 'partial' ELSE 'absent' END AS verdict,
           (verdict = 'complete') = (n_completed > 0) AS consistent
    FROM (SELECT output_path, output_path || if(ends_with(output_path, '/'), '', '/') AS folder,
                 count(*) AS n_runs, count(*) FILTER (state = 'COMPLETED') AS n_completed
          FROM job_runs WHERE output_path IS NOT NULL GROUP BY output_path)
    LEFT JOIN object_listing ON starts_with(path, folder)
    GROUP BY output_path, n_runs, n_completed"""


def run_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the status polls into the stored run history and return the result."""
    history = RunHistory(spark, scratch_path(spark, "run-history"))
    history.initialize(load(spark, data_dir, "job_runs"))
    history.apply(load(spark, data_dir, "run_polls"))
    return history.read()


RUN_HISTORY_UPSERT_SQL = f"""
    SELECT run_id, poll_id, cluster_id, name, state, created_at, started_at, ended_at
    FROM (SELECT *, state IN ('COMPLETED', 'FAILED', 'CANCELLED', 'INTERRUPTED') AS final
          FROM (SELECT * FROM job_runs
                UNION ALL BY NAME SELECT * FROM {sql.FLAT_POLLS} WHERE state IS NOT NULL))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY run_id
        ORDER BY if(poll_id IS NULL, if(final, 1, 4), if(final, 2, 3)),
                 polled_at DESC, poll_id DESC)"""


def metric_bucket_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum value per cluster, metric and five-minute bucket."""
    return gauges.bucket_maxima(load(spark, data_dir, "metric_samples"))


METRIC_BUCKET_MAX_SQL = """
    SELECT cluster_id, metric, time_bucket(INTERVAL 300 SECOND, ts) AS bucket_start,
           max(value) AS peak
    FROM metric_samples WHERE isfinite(value) GROUP BY ALL"""


def cluster_memory_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's hourly ratio of allocated to total memory."""
    return gauges.memory_utilization(load(spark, data_dir, "metric_samples"))


CLUSTER_MEMORY_UTILIZATION_SQL = f"""
    SELECT cluster_id, date_trunc('hour', ts) AS hour_start, count(*) AS n_readings,
           count(*) - count(ratio) AS n_unrated, avg(ratio) AS mean_ratio, max(ratio) AS max_ratio
    FROM (SELECT used.cluster_id, used.ts, used.value / nullif(total.value, 0) AS ratio
          FROM (SELECT * FROM {_READINGS} WHERE metric = 'MemoryAllocatedMB') used
          ASOF LEFT JOIN (SELECT * FROM {_READINGS} WHERE metric = 'MemoryTotalMB') total
            ON used.cluster_id = total.cluster_id AND used.ts >= total.ts)
    GROUP BY ALL"""


def gauge_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the container and memory gauges and count runs with affected estimates."""
    job_runs, samples = _load_runs_and_table(spark, data_dir, "metric_samples")
    return gauges.gauge_gaps(samples, job_runs)


GAUGE_GAPS_SQL = f"""
    SELECT g.cluster_id, metric, gap_from, gap_until, count(run_id) AS n_runs
    FROM (SELECT cluster_id, metric, ts AS gap_from,
                 lead(ts) OVER (PARTITION BY cluster_id, metric ORDER BY ts) AS gap_until
          FROM {_READINGS} WHERE metric IN {_USAGE}
          QUALIFY gap_until > gap_from + INTERVAL 300 SECOND) g
    LEFT JOIN {_OCCUPYING} r
      ON r.cluster_id = g.cluster_id AND measured AND start < gap_until AND ended_at > gap_from
    GROUP BY ALL"""


def _load_runs_and_table(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, "job_runs"), load(spark, data_dir, table_name)
