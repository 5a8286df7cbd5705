"""Phrase (n-gram) counts, term associations and term centrality."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lexmill.functions.text import DEFAULT_RULES, TermRules, line_bytes
from lexmill.operators import meetings
from lexmill.plans import packing
from lexmill.plans.graphs import symmetrize_edges
from lexmill.plans.joins import lookup_join
from lexmill.plans.ordered import with_lagged_values
from lexmill.plans.page_rank import page_rank
from lexmill.plans.scratch import materialize

_TOKENS_PER_STRETCH = 1 << 19
_TEXT_BYTES_PER_TASK = 32 << 20
_BUCKETS_PER_TASK = 4
_MIN_BUCKETS = 128

# Each phrase in a block occurs `n` times, either in the file `path` or across `n_files` files whose
# paths are not tracked.
_BLOCK_KEY_FIELDS = {
    "bucket": pa.int32(),
    "path": pa.string(),
    "n": pa.int64(),
    "n_files": pa.int64(),
}
_BLOCK_SCHEMA = pa.schema({**_BLOCK_KEY_FIELDS, "phrases": pa.binary()})
_TOKEN_LIST_TYPE = pa.list_(pa.string())
_BOUNDARY_SCHEMA = pa.schema(
    {"path": pa.string(), "head": _TOKEN_LIST_TYPE, "tail": _TOKEN_LIST_TYPE}
)
_BLOCK_AND_BOUNDARY_SCHEMA = pa.unify_schemas([_BLOCK_SCHEMA, _BOUNDARY_SCHEMA])


def phrase_counts(
    lines: DataFrame, min_count: int = 2, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Count the bigrams and trigrams that begin and end with a term.

    The lines of a `path`, in `line_no` order, form one text, so a phrase may span line breaks.
    Tasks count bounded chunks of the sorted lines and shuffle the counts by phrase bucket in
    compressed blocks. Phrases that span chunks are reconstructed from the boundary tokens.
    """
    text_bytes = lines.agg(F.sum(line_bytes("text"))).first()[0] or 0
    n_cores = lines.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(math.ceil(text_bytes / _TEXT_BYTES_PER_TASK), n_cores)
    n_buckets = max(_BUCKETS_PER_TASK * n_tasks, _MIN_BUCKETS)
    chunk_size = _TOKENS_PER_STRETCH

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in packing.coalesce_batches(batches, "tokens", chunk_size):
            tables = [
                _pack_phrases(_count_phrases(chunk), n_buckets),
                _boundary_tokens(chunk),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _pack_phrases(pa.table(batch), n_buckets).to_batches()

    chunk_results = materialize(
        lines.repartitionByRange(n_tasks, "path", "line_no")
        .sortWithinPartitions("path", "line_no")
        .select(F.col("path").cast("string"), rules.tokens("text").alias("tokens"))
        .withColumn("is_term", F.transform("tokens", lambda token: rules.keeps(token)))
        .mapInArrow(count_partition, from_arrow_schema(_BLOCK_AND_BOUNDARY_SCHEMA))
        .withColumn("place", F.monotonically_increasing_id())
    )
    boundaries = chunk_results.select(*_BOUNDARY_SCHEMA.names, "place").where(
        F.size("head") > 0
    )
    spanning = _cross_boundary_phrases(boundaries, rules).mapInArrow(
        pack_partition, from_arrow_schema(_BLOCK_SCHEMA)
    )
    schema = "phrase string, n bigint, n_files bigint"
    return (
        chunk_results.where(F.col("bucket").isNotNull())
        .select(_BLOCK_SCHEMA.names)
        .unionByName(spanning)
        .repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(lambda blocks: _merge_phrase_counts(blocks, min_count), schema)
        .select(
            "phrase", F.size(F.split("phrase", " ")).alias("n_words"), "n", "n_files"
        )
    )


def _count_phrases(lines: pa.RecordBatch) -> pa.Table:
    """Count the phrases in a chunk of sorted lines, returning at most three rows per phrase.

    Only the first and last file can extend into other chunks, so only their paths are tracked.
    """
    tokens = lines["tokens"].flatten()
    paths = lines["path"].dictionary_encode("encode")
    is_term = lines["is_term"].flatten().to_numpy(zero_copy_only=False)
    file_ids = paths.indices.take(lines["tokens"].value_parent_indices()).to_numpy()
    ngram_tables = []
    for span in (1, 2):
        starts = np.flatnonzero(
            is_term[:-span] & is_term[span:] & (file_ids[:-span] == file_ids[span:])
        )
        words = [tokens.take(starts + offset) for offset in range(span + 1)]
        phrases = pc.binary_join_element_wise(*words, " ")
        ngram_tables.append(pa.table({"phrase": phrases, "file": file_ids[starts]}))
    by_file = _aggregate_by_keys(
        pa.concat_tables(ngram_tables), ["phrase", "file"], n=([], "count_all")
    )
    file_ids = by_file["file"].to_numpy()
    is_interior = (file_ids > 0) & (file_ids < len(paths.dictionary) - 1)
    flagged = by_file.append_column("named", pa.array(file_ids, mask=is_interior))
    flagged = flagged.append_column("whole", pa.array(is_interior.astype(np.int64)))
    counts = _aggregate_by_keys(
        flagged, ["phrase", "named"], n=("n", "sum"), n_files=("whole", "sum")
    )
    return counts.append_column("path", paths.dictionary.take(counts["named"]))


def _boundary_tokens(lines: pa.RecordBatch) -> pa.Table:
    """Return the first two and last two tokens in a sorted chunk for its first and last files."""
    paths = lines["path"].dictionary_encode("encode")
    boundaries = []
    for file_id in sorted({0, len(paths.dictionary) - 1}):
        tokens = lines["tokens"].filter(pc.equal(paths.indices, file_id)).flatten()
        head = tokens[:2].to_pylist()
        tail = tokens[-2:].to_pylist()
        boundaries.append(
            {"path": paths.dictionary[file_id].as_py(), "head": head, "tail": tail}
        )
    return pa.Table.from_pylist(boundaries, _BOUNDARY_SCHEMA)


def _cross_boundary_phrases(boundaries: DataFrame, rules: TermRules) -> DataFrame:
    """Return one row per phrase occurrence that spans a chunk boundary."""
    before = [F.try_element_at(F.flatten("tails"), F.lit(index)) for index in (-2, -1)]
    after = [F.get("head", index) for index in (0, 1)]
    ngrams = [(before[1], after[0]), (*before, after[0]), (before[1], *after)]
    phrases = [
        F.when(rules.keeps(ngram[0]) & rules.keeps(ngram[-1]), F.concat_ws(" ", *ngram))
        for ngram in ngrams
    ]
    return (
        with_lagged_values(boundaries, ["path"], ["place"], "tail", 2, "tails")
        .select("path", F.explode(F.array_compact(F.array(*phrases))).alias("phrase"))
        .withColumns({"n": F.lit(1), "n_files": F.lit(0)})
    )


def _pack_phrases(counts: pa.Table, n_buckets: int) -> pa.Table:
    hashes = pd.util.hash_array(counts["phrase"].to_numpy(), categorize=False)
    bucketed = counts.append_column("bucket", pa.array(hashes % n_buckets))
    blocks = _aggregate_by_keys(
        bucketed, list(_BLOCK_KEY_FIELDS), words=("phrase", "list")
    )
    packed = blocks.append_column("phrases", packing.compress_words(blocks["words"]))
    return packed.select(_BLOCK_SCHEMA.names).cast(_BLOCK_SCHEMA)


def _merge_phrase_counts(blocks: pa.Table, min_count: int) -> pa.Table:
    phrase_lists = packing.decompress_words(blocks["phrases"])
    file_ids = blocks["path"].combine_chunks().dictionary_encode().indices
    counts = blocks.select(["n", "n_files"]).append_column("file", file_ids)
    totals = _aggregate_by_keys(
        counts.take(phrase_lists.value_parent_indices()).append_column(
            "phrase", phrase_lists.flatten()
        ),
        ["phrase"],
        n=("n", "sum"),
        unnamed=("n_files", "sum"),
        named=("file", "count_distinct"),
    )
    frequent = totals.filter(pc.greater_equal(totals["n"], min_count))
    n_files = pc.add(frequent["named"], frequent["unnamed"])
    return pa.table(
        {"phrase": frequent["phrase"], "n": frequent["n"], "n_files": n_files}
    )


def _aggregate_by_keys(
    table: pa.Table, keys: list[str], **aggregates: tuple
) -> pa.Table:
    aggregated = table.group_by(keys, use_threads=False).aggregate(
        list(aggregates.values())
    )
    return aggregated.rename_columns([*keys, *aggregates])


def cooccurrences(
    df: DataFrame, max_distance: int, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Count, as `weight`, how often terms `a` < `b` occur within `max_distance` terms in a text."""

    def merge_tile(blocks: pa.Table) -> pa.Table:
        terms, a, b, weight = meetings.merge_cooccurrence_blocks(blocks)
        return pa.table({"a": terms.take(a), "b": terms.take(b), "weight": weight})

    tokenized = materialize(df.select(rules.terms("text").alias("terms")))
    blocks = meetings.build_cooccurrence_blocks(
        tokenized,
        max_distance,
        F.xxhash64,
        meetings.estimate_bucket_count(tokenized, max_distance),
    )
    return blocks.groupBy(*meetings.TILE_KEYS).applyInArrow(
        merge_tile, "a string, b string, weight bigint"
    )


def term_associations(
    df: DataFrame,
    max_distance: int = 4,
    min_count: int = 5,
    rules: TermRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the term pairs that co-occur at least `min_count` times, with their `lift`."""
    pairs = materialize(cooccurrences(df, max_distance, rules))
    is_frequent = F.col("weight") >= min_count
    marginals = materialize(
        symmetrize_edges(pairs)
        .groupBy("node")
        .agg(F.sum("weight").alias("weight"))
        .where(is_frequent)
    )
    joined = lookup_join(
        pairs.where(is_frequent), marginals.toDF("a", "margin_a"), "a", load="margin_a"
    )
    joined = lookup_join(joined, marginals.toDF("b", "margin_b"), "b", load="margin_b")
    total = pairs.agg(F.sum("weight")).scalar()
    lift = 2.0 * total * F.col("weight") / F.col("margin_a") / F.col("margin_b")
    return joined.select("a", "b", "weight", lift).toDF("term_a", "term_b", "n", "lift")


def term_centrality(df: DataFrame, rules: TermRules = DEFAULT_RULES) -> DataFrame:
    """Compute TextRank (Mihalcea and Tarau, 2004): PageRank on the graph of adjacent terms."""
    return page_rank(cooccurrences(df, 1, rules)).toDF("term", "n_neighbours", "score")
