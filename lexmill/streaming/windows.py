"""Integer-indexed sliding windows, so one row can represent all windows containing a timestamp."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.numbers import integer_divide
from lexmill.functions.times import EPOCH, timestamp_literal, microseconds_between


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows with the same boundaries as `F.window`. Window 0 starts on 1970-01-01.

    `F.window` discards Spark's partitioning information; exploding an index range preserves it.
    """

    length_us: int
    slide_us: int

    @classmethod
    def of(cls, spark: SparkSession, length: str, slide: str) -> "SlidingWindows":
        """Create windows from `length` and `slide` duration strings, such as "6 hours"."""
        epoch = timestamp_literal(EPOCH)
        end_times = (
            epoch + F.lit(duration).cast("interval") for duration in (length, slide)
        )
        durations_us = (microseconds_between(epoch, end_time) for end_time in end_times)
        return cls(*spark.range(1, numPartitions=1).select(*durations_us).first())

    def holding(self, ts: Column) -> dict[str, Column]:
        """Return the indices of the `first` and `last` windows containing `ts`."""
        length = F.lit(timedelta(microseconds=self.length_us))
        return {"first": self.latest(ts - length) + 1, "last": self.latest(ts)}

    def latest(self, ts: Column) -> Column:
        """Return the index of the latest window starting at or before `ts`."""
        elapsed_us = microseconds_between(timestamp_literal(EPOCH), ts)
        return integer_divide(
            elapsed_us - F.pmod(elapsed_us, self.slide_us), self.slide_us
        )

    def start(self, index: Column) -> Column:
        """Return the start timestamp of the window at `index`."""
        return timestamp_literal(EPOCH) + index * F.lit(
            timedelta(microseconds=self.slide_us)
        )
