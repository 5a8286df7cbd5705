"""SparkSession setup for the CLI."""

from pyspark.sql import SparkSession

# Defaults, applied only to keys not already set by the cluster or spark-submit.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_or_create_session(app_name: str) -> SparkSession:
    """Return the active session, or create one with the recommended settings."""
    active_session = SparkSession.getActiveSession()
    if active_session:
        return active_session
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    existing_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark
