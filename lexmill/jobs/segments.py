"""Inverted index stored as one segment per shard, so that an interrupted build can resume."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.operators.index import build_posting_blocks, postings, merge_posting_blocks
from lexmill.plans.joins import lookup_join, skew_join
from lexmill.plans.ordered import with_row_number
from lexmill.plans.scratch import materialize
from lexmill.sources.tables import empty_table


class SegmentedIndex:
    """Index segments in `folder`. Each is a subfolder of one shard's postings, sorted by term.

    One Spark job builds a batch (wave) of segments, and a completed wave is never rebuilt.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: TermRules = DEFAULT_RULES
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._rules = rules

    def finished_shards(self) -> DataFrame:
        """Return the shards that have a segment, even an empty one."""
        return self._read("shards", "shard string")

    def build(self, records: DataFrame, shards_per_wave: int = 1000) -> None:
        """Write a segment for each `shard` in `records` that does not have one yet."""
        missing_shards = records.select("shard").subtract(self.finished_shards())
        pending = materialize(with_row_number(missing_shards, [], ["shard"], "segment"))
        for offset in range(0, pending.count(), shards_per_wave):
            wave_shards = pending.filter(
                F.col("segment").between(offset + 1, offset + shards_per_wave)
            )
            self._build_wave(records, wave_shards)

    def merge(self, output_path: str) -> DataFrame:
        """Merge the segments into a new table of posting blocks and `n_segments` at `output_path`.

        Returns each stored `term` with its `n_segments` and all its `doc_ids`.
        """
        segments = self._read("segments", "shard string, term string, doc_id string")
        segment_counts = segments.groupBy("term").agg(
            F.count_distinct("shard").alias("n_segments")
        )
        blocks = storage.write_table(
            skew_join(build_posting_blocks(segments), segment_counts, "term"),
            output_path,
        )
        return merge_posting_blocks(blocks, "n_segments")

    def _build_wave(self, records: DataFrame, shards: DataFrame) -> None:
        # A wave covers a range of shard names, so a range filter lets the scan skip other waves' files.
        min_shard, max_shard = shards.agg(F.min("shard"), F.max("shard")).first()
        in_range = records.filter(F.col("shard").between(min_shard, max_shard))
        wave_records = lookup_join(in_range, shards, "shard").hint(
            "rebalance", "segment"
        )
        wave_postings = postings(
            wave_records, rules=self._rules, by=["segment", "shard"]
        )
        segments = wave_postings.sortWithinPartitions("segment", "term")
        wave_path = storage.join(self._folder, f"wave-{uuid.uuid4().hex}")
        segments.write.partitionBy("segment").parquet(
            storage.join(wave_path, "segments")
        )
        # The shard list is written last and serves as the wave's commit marker.
        shards.write.parquet(storage.join(wave_path, "shards"))

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [
            storage.escape_glob(storage.join(self._folder, wave, table))
            for wave in storage.list_visible_names(self._spark, self._folder)
            if storage.is_complete(
                self._spark, storage.join(self._folder, wave, "shards")
            )
        ]
        if not paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
