"""Persistent run history, updated from cluster status polls."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.runs import FINAL_STATES
from lexmill.operators.runs import flatten_polls
from lexmill.plans.joins import force_shuffle_join
from lexmill.plans.ordered import top_k
from lexmill.sources.keyed_table import KeyedTable
from lexmill.sources.tables import POLLED_RUN_SCHEMA, SCHEMAS


class RunHistory:
    """Run history in `folder`: one current row per run, with its source `poll_id`, if any."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._table = KeyedTable(
            spark, storage.join(folder, "runs"), POLLED_RUN_SCHEMA, ["run_id"]
        )
        self._unusable = KeyedTable(
            spark,
            storage.join(folder, "unusable_polls"),
            SCHEMAS["run_polls"],
            ["poll_id"],
        )

    def read(self) -> DataFrame:
        """Return the current row for each run."""
        return self._table.read().drop("polled_at")

    def unusable_polls(self) -> DataFrame:
        """Return the deduplicated polls that were quarantined for a missing state."""
        return self._unusable.read()

    def initialize(self, runs: DataFrame) -> None:
        """Seed the table from an exported history, unless it has already been written to."""
        if self._table.is_new():
            self._table.commit(
                runs.withColumns({"poll_id": F.lit(None), "polled_at": F.lit(None)})
            )

    def apply(self, polls: DataFrame) -> None:
        """Upsert each run's highest-priority poll, if it outranks the stored row.

        The operation is idempotent and independent of how the polls are batched or ordered.
        """
        has_state = F.col("status.state").isNotNull()
        invalid = polls.filter(~has_state)
        if not invalid.isEmpty():
            self._unusable.commit(invalid.distinct())

        existing = self._table.read().select(
            "run_id", _merge_priority().alias("stored")
        )
        updates = flatten_polls(polls.filter(has_state))
        self._table.commit(
            top_k(updates, ["run_id"], [_merge_priority().desc()], 1, "_nth")
            .join(force_shuffle_join(existing), "run_id", "left")
            .filter(F.col("stored").isNull() | (_merge_priority() > F.col("stored")))
        )


def _merge_priority() -> Column:
    """Build a sort key that prioritizes final states (exported over polled), then the latest poll."""
    is_final = F.col("state").isin(*FINAL_STATES)
    is_exported_final = is_final & F.col("poll_id").isNull()
    return F.struct(
        is_final.alias("final"),
        is_exported_final.alias("settled"),
        "polled_at",
        "poll_id",
    )
