"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

All arithmetic uses intervals. `timestampdiff` and `date_trunc` convert to the session time zone
first, which shifts timestamps that fall in one of its daylight-saving gaps.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexmill.functions.numbers import integer_divide

EPOCH = datetime(1970, 1, 1)
HOUR_S = 3600
MICROS_PER_SECOND = 1_000_000


def timestamp_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal of the given number of seconds."""
    return F.make_dt_interval(secs=F.lit(seconds))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated toward zero."""
    return (end - start).cast("long")


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("long")


def epoch_day(ts: Column) -> Column:
    """Return the date of `ts` as days since 1970-01-01."""
    return F.unix_date(ts.cast("date"))


def bucket_number(ts: Column, width_s: int) -> Column:
    """Return the number of the bucket containing `ts`. Buckets are aligned to 1970-01-01."""
    return integer_divide(seconds_between(_min_bucket_start(width_s), ts), width_s)


def bucket_start_from_number(number: Column, width_s: int) -> Column:
    """Return the start time of the bucket with the given number."""
    return _min_bucket_start(width_s) + number * interval_seconds(width_s)


def bucket_start(ts: Column, width_s: int) -> Column:
    """Return the start time of the bucket containing `ts`."""
    return bucket_start_from_number(bucket_number(ts, width_s), width_s)


def bucket_starts(first: Column, last: Column, width_s: int) -> Column:
    """Return the start times of all buckets overlapping [`first`, `last`], or null if reversed."""
    start = bucket_start(first, width_s)
    steps = F.sequence(F.lit(0), integer_divide(seconds_between(start, last), width_s))
    return F.when(
        first <= last,
        F.transform(steps, lambda step: start + step * interval_seconds(width_s)),
    )


def _min_bucket_start(width_s: int) -> Column:
    # Count from the calendar's earliest bucket so that truncation also floors pre-1970 timestamps.
    width = timedelta(seconds=width_s)
    return timestamp_literal(EPOCH - (EPOCH - datetime.min) // width * width)
