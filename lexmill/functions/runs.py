"""Expressions over a run's `state`, `created_at`, `started_at` and `ended_at`."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmill.functions.times import seconds_between

# States for which run duration is measured, and terminal states.
MEASURED_STATES = ("COMPLETED", "FAILED")
FINAL_STATES = ("COMPLETED", "FAILED", "CANCELLED", "INTERRUPTED")


def run_start() -> Column:
    """Return the run's start time, falling back to its submission time."""
    return F.coalesce("started_at", "created_at")


def duration_s() -> Column:
    """Return the run's duration in whole seconds. Clock skew can make it negative."""
    return seconds_between(run_start(), F.col("ended_at"))


def is_completed() -> Column:
    """Return whether the run succeeded."""
    return F.col("state") == "COMPLETED"


def is_failed() -> Column:
    """Return whether the run failed."""
    return F.col("state") == "FAILED"


def is_measured() -> Column:
    """Return whether the run completed or failed and has an end time. Excludes cancelled runs."""
    return F.col("state").isin(*MEASURED_STATES) & F.col("ended_at").isNotNull()


def has_positive_duration() -> Column:
    """Return whether the run ended after it started, regardless of state."""
    return F.col("ended_at") > run_start()
