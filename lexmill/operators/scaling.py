"""Analyze scaling experiments: run duration by input tier and cluster size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.layout import DEFAULT_LAYOUT, TIER_PERCENTS, StoreLayout
from lexmill.operators.runs import timed_successes

# Baseline configuration; `base_s` is the fitted model's predicted duration for it.
BASE_TIER = 100
BASE_NODES = 4

_COLLINEARITY_TOLERANCE = 1e-12


def get_experiment_runs(
    runs: DataFrame,
    specs: DataFrame,
    tiers: Sequence[int] = TIER_PERCENTS,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return (`name`, `tier`, `core_count`, `duration_s`) for successful runs that read a tier."""
    tier_cases = (
        F.when(F.col("input_path").startswith(f"{prefix}{tier}/"), tier)
        for tier in tiers
        for prefix in (layout.raw_tiers, layout.csv_tiers)
    )
    tier_runs = runs.withColumn("tier", F.coalesce(*tier_cases)).filter(
        F.col("tier").isNotNull()
    )
    return (
        timed_successes(tier_runs, specs)
        .filter(F.col("core_count") > 0)
        .select("name", "tier", "core_count", "duration_s")
    )


def build_scaling_report(experiments: DataFrame) -> DataFrame:
    """Compare each experiment's median duration with the job's smallest tier and cluster."""
    # Compute the exact median from a histogram of whole seconds instead of individual runs.
    histogram = experiments.groupBy("name", "tier", "core_count", "duration_s").count()
    experiment_stats = histogram.groupBy("name", "tier", "core_count").agg(
        F.sum("count").alias("n_runs"),
        F.percentile("duration_s", 0.5, F.col("count")).alias("median_s"),
    )
    tier_window = Window.partitionBy("name", "core_count").orderBy("tier")
    cluster_size_window = Window.partitionBy("name", "tier").orderBy("core_count")
    median = F.col("median_s")
    nodes = F.col("core_count")
    speedup = F.first(median).over(cluster_size_window) / median
    return experiment_stats.withColumns(
        {
            "tier_slowdown": median / F.first(median).over(tier_window),
            "speedup": speedup,
            "efficiency": speedup * F.first(nodes).over(cluster_size_window) / nodes,
        }
    )


def fit_duration_model(experiments: DataFrame) -> DataFrame:
    """Fit duration = base_s * (tier / 100) ^ tier_exponent * (nodes / 4) ^ node_exponent per job.

    Uses log-log least squares regression. All three coefficients are null if the job's tier or
    cluster size is constant, or if the two are collinear in log space.
    """
    experiment_stats = (
        experiments.groupBy("name", "tier", "core_count")
        .agg(F.count("*").alias("n"), F.avg(F.log("duration_s")).alias("z"))
        .withColumn("x", F.log(F.col("tier") / BASE_TIER))
        .withColumn("y", F.log(F.col("core_count") / BASE_NODES))
    )
    n, by_job = F.col("n"), Window.partitionBy("name")
    means = {
        f"mean_{v}": F.sum(n * F.col(v)).over(by_job) / F.sum(n).over(by_job)
        for v in "xyz"
    }

    def comoment(u: str, v: str) -> Column:
        return F.sum(
            n * (F.col(u) - F.col(f"mean_{u}")) * (F.col(v) - F.col(f"mean_{v}"))
        )

    xx, xy, yy, xz, yz = (comoment(*pair) for pair in ("xx", "xy", "yy", "xz", "yz"))
    tier_exponent = F.try_divide(xz * yy - yz * xy, xx * yy - xy * xy)
    node_exponent = F.try_divide(yz * xx - xz * xy, xx * yy - xy * xy)
    log_base = (
        F.max("mean_z")
        - tier_exponent * F.max("mean_x")
        - node_exponent * F.max("mean_y")
    )
    # Check distinct experiments, unweighted, so skewed run counts are not mistaken for collinearity.
    var_product = F.var_pop("x") * F.var_pop("y")
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    is_full_rank = both_vary & (
        var_product - F.covar_pop("x", "y") ** 2 > _COLLINEARITY_TOLERANCE * var_product
    )
    return (
        experiment_stats.withColumns(means)
        .groupBy("name")
        .agg(
            F.sum(n).alias("n_runs"),
            F.when(is_full_rank, F.exp(log_base)).alias("base_s"),
            F.when(is_full_rank, tier_exponent).alias("tier_exponent"),
            F.when(is_full_rank, node_exponent).alias("node_exponent"),
        )
    )
