"""Verify that streaming results are unaffected by arrival order and crash recovery."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lexmill.operators.counts import word_and_line_count
from lexmill.sources.tables import load
from lexmill.streaming import text
from tests.support import (
    get_executed_plan_nodes,
    generate_corpus_lines,
    get_metric_values,
    rows_of,
    steps_of_writes,
    table,
)


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "job")


def crash_and_resume(job):
    """Fail the job between writing and committing its second micro-batch, then restart it."""
    batch_ids = []

    def store_and_fail_once(batch, batch_id):
        job.store(batch, batch_id)
        batch_ids.append(batch_id)
        if batch_ids == [0, 1]:
            raise RuntimeError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, store=store_and_fail_once).catch_up()
    result = replace(job, store=store_and_fail_once).catch_up().toArrow()
    assert batch_ids == [0, 1, 1]
    return result


def test_term_windows_shuffle_fewer_rows_than_they_store(spark, folder):
    changes = [
        (n, "doc", "upsert", datetime(2025, 1, 1) + timedelta(hours=6 * n), words)
        for _, n, words in generate_corpus_lines(40, n_words=50, vocabulary=50_000)
    ]
    batches = [
        table(spark, "doc_changes", rows) for rows in (changes[:16], changes[24:])
    ]
    job = text.live_term_windows(batches[0], folder)
    with steps_of_writes() as plan_nodes:
        for batch_id, batch in enumerate(batches):
            job.store(batch, batch_id)
    assert (
        sum(get_metric_values(plan_nodes, "Exchange", "shuffleRecordsWritten"))
        < job.read().count()
    )
    assert (
        get_metric_values(
            get_executed_plan_nodes(job.read()), "Exchange", "shuffleRecordsWritten"
        )
        == []
    )


@pytest.mark.parametrize(
    ("length", "slide"),
    [("24 hours", "6 hours"), ("3 days", "7 hours"), ("1 week", "1 week")],
)
def test_term_windows_match_spark_windows_on_edge_cases(
    scattered, folder, length, slide
):
    # Synthetic rows covering window boundaries, the New York DST gap, nulls and duplicates.
    timestamps = [
        datetime(2025, 3, 9),
        datetime(2025, 3, 9, 2, 30),
        datetime(1969, 12, 31, 18),
    ]
    timestamps += [ts - timedelta(microseconds=1) for ts in timestamps] + [None]
    rows = [
        (n, None, "upsert", ts, f"word word own{n}") for n, ts in enumerate(timestamps)
    ]
    rows += [
        (20, "a", "upsert", timestamps[0], None),
        (21, "a", "upsert", timestamps[0], ""),
    ]
    rows += [(None, "a", "upsert", timestamps[0], "word nameless")] * 2
    changes = table(scattered, "doc_changes", rows)
    job = text.live_term_windows(changes, folder, length, slide)
    for batch_id, batch in [
        (0, rows[:1]),
        (1, rows[:2]),
        (1, rows[:2]),
        (2, rows),
        (3, []),
    ]:
        job.store(table(scattered, "doc_changes", batch), batch_id)
    start = F.window("changed_at", length, slide)["start"]
    expected = word_and_line_count(
        changes.distinct().withColumn("start", start), by=["start"]
    )
    assert rows_of(job.read()) == rows_of(expected)
