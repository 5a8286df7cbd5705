"""Inverted indexes over records (`doc_id`, `text`). Records that share an id are one document."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numbers import integer_divide
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.operators.term_statistics import documents
from lexmill.plans.joins import lookup_join
from lexmill.plans.ordered import with_row_number, with_running_aggregates
from lexmill.plans.scratch import materialize, materialize_split

SPLIT_THRESHOLD = 1_000_000
BLOCK_SIZE = 4096
BLOCK_SCHEMA = "term string, doc_ids array<string>, block_no bigint, is_split boolean"

# Expected sample count for a term at the split threshold, giving a sampling error of about 3%.
_SAMPLES_AT_THRESHOLD = 1000


def postings(
    records: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: TermRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row (`by`, `term`, `doc_id`) per distinct term in each record."""
    return records.select(
        *by,
        F.explode(rules.distinct_terms(text_col)).alias("term"),
        F.col(id_col).cast("string").alias("doc_id"),
    )


def inverted_index(
    records: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: TermRules = DEFAULT_RULES,
) -> DataFrame:
    """Build each `term`'s posting list: its sorted, non-null `doc_ids` as strings.

    Posting lists of frequent terms are deduplicated and sorted in parallel, and only concatenated
    at the end. Each must still fit in one row. If it might not, use `build_blocked_index`.
    """
    return merge_posting_blocks(build_blocked_index(records, id_col, text_col, rules))


def build_blocked_index(
    records: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rules: TermRules = DEFAULT_RULES,
    split_above: int = SPLIT_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build the full index in `build_posting_blocks` format, reading and tokenizing the text once.

    Sampled records are materialized separately, so detecting frequent terms scans only the sample.
    """
    doc_id = F.col(id_col).cast("string").alias("doc_id")
    tokenized = records.select(doc_id, rules.distinct_terms(text_col).alias("terms"))
    sample, remainder = (
        df.select(F.explode("terms").alias("term"), "doc_id")
        for df in materialize_split(
            tokenized, F.rand(seed=0) < _sample_fraction(split_above)
        )
    )
    return build_posting_blocks(
        remainder.union(sample), split_above, block_size, sample
    )


def build_posting_blocks(
    pairs: DataFrame,
    split_above: int = SPLIT_THRESHOLD,
    block_size: int = BLOCK_SIZE,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Group materialized (`term`, `doc_id`) postings into (`term`, `block_no`, `doc_ids`, `is_split`).

    A term with more than about `split_above` postings is split into consecutive blocks of
    `block_size` ids. Every other term gets a single block 0 and skips the sort that splitting
    requires. Sampling only decides which terms to split; posting lists are always complete. If
    provided, `sample` must hold the `_sample_fraction` of the postings; otherwise one is drawn here.
    """
    pairs = pairs.select("term", "doc_id")
    fraction = _sample_fraction(split_above)
    counts = (
        (pairs.sample(fraction, seed=0) if sample is None else sample)
        .groupBy("term")
        .count()
    )
    hot_terms = materialize(
        counts.filter(F.col("count") > split_above * fraction).select("term")
    )
    unsplit = _collect_doc_ids(
        lookup_join(pairs, hot_terms, "term", "left_anti"), "term"
    ).withColumns({"block_no": F.lit(0).cast("long"), "is_split": F.lit(False)})
    if hot_terms.isEmpty():
        return unsplit
    split = materialize(
        _split_into_blocks(
            lookup_join(pairs, hot_terms, "term", "left_semi"), block_size
        )
    )
    return unsplit.unionByName(split.withColumn("is_split", F.lit(True)))


def merge_posting_blocks(blocks: DataFrame, *metadata_cols: str) -> DataFrame:
    """Concatenate each term's blocks from `build_posting_blocks`, keeping per-term `metadata_cols`."""
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block_no", "doc_ids")))
    merged = (
        blocks.filter("is_split")
        .groupBy("term", *metadata_cols)
        .agg(F.flatten(sorted_blocks["doc_ids"]))
    )
    return (
        blocks.filter(~F.col("is_split"))
        .select("term", *metadata_cols, "doc_ids")
        .union(merged)
    )


def posting_blocks(
    records: DataFrame,
    block_size: int = 128,
    rules: TermRules = DEFAULT_RULES,
    split_above: int = SPLIT_THRESHOLD,
) -> DataFrame:
    """Split sorted posting lists into blocks of `block_size`, with first and last ids for skipping."""
    index_df = build_blocked_index(
        documents(records), rules=rules, split_above=split_above, block_size=block_size
    )
    starts = F.sequence(F.lit(1), F.size("doc_ids"), F.lit(block_size))
    blocks = F.transform(starts, lambda start: F.slice("doc_ids", start, block_size))
    return index_df.select(
        "term", "block_no", F.posexplode(blocks).alias("nth", "doc_ids")
    ).select(
        "term",
        (F.col("block_no") + F.col("nth")).alias("block_no"),
        F.element_at("doc_ids", 1).alias("first_doc"),
        F.element_at("doc_ids", -1).alias("last_doc"),
        "doc_ids",
    )


def positional_index(records: DataFrame, rules: TermRules = DEFAULT_RULES) -> DataFrame:
    """Return each term's `positions` among all the tokens of each record (`shard`, `line_no`).

    Tokens are sorted and grouped into runs of equal values within each record, avoiding a shuffle.
    """
    record_cols = ["shard", "line_no", "doc_id"]
    entries = F.col("entries")
    starts = F.col("starts")
    sorted_entries = F.sort_array(
        F.arrays_zip("token", _array_indices(F.col("token")).alias("pos"))
    )

    def is_run_start(index: Column) -> Column:
        return ~F.get(entries, index)["token"].eqNullSafe(
            F.get(entries, index - 1)["token"]
        )

    def build_posting(start: Column, run_index: Column) -> Column:
        end = F.coalesce(F.get(starts, run_index + 1), F.size(entries))
        return F.struct(
            entries[start]["token"], F.slice(entries, start + 1, end - start)["pos"]
        )

    return (
        records.select(*record_cols, rules.tokens("text").alias("token"))
        .select(*record_cols, sorted_entries.alias("entries"))
        .withColumn("starts", F.filter(_array_indices(entries), is_run_start))
        .select(
            *record_cols,
            F.inline(F.transform(starts, build_posting)).alias("term", "positions"),
        )
        .filter(rules.keeps(F.col("term")))
        .select("term", *record_cols, F.size("positions").alias("tf"), "positions")
    )


def vocabulary_growth(
    records: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Count the new terms and postings in each `shard`, with running totals in shard order."""
    shards = materialize(
        with_row_number(records.select("shard").distinct(), [], ["shard"], "shard_pos")
    )
    with_shard_pos = lookup_join(records, shards, "shard")
    first_seen = F.min("shard_pos").alias("shard_pos")
    pairs = materialize(
        postings(with_shard_pos, rules=rules, by=["shard_pos"])
        .groupBy("term", "doc_id")
        .agg(first_seen)
    )

    def count_per_shard(df: DataFrame, output_col: str) -> DataFrame:
        return df.groupBy("shard_pos").agg(F.count("*").alias(output_col))

    new_terms = count_per_shard(pairs.groupBy("term").agg(first_seen), "new_terms")
    new_postings = count_per_shard(
        pairs.filter(F.col("doc_id").isNotNull()), "new_postings"
    )
    increments = shards.join(new_terms, "shard_pos", "left").join(
        new_postings, "shard_pos", "left"
    )
    return with_running_aggregates(
        increments.select("shard", "shard_pos", "new_terms", "new_postings").fillna(0),
        [],
        ["shard_pos"],
        sums={
            "total_terms": F.col("new_terms"),
            "total_postings": F.col("new_postings"),
        },
    )


def _sample_fraction(split_above: int) -> float:
    return min(1.0, _SAMPLES_AT_THRESHOLD / split_above)


def _array_indices(array: Column) -> Column:
    return F.transform(array, lambda _, index: index)


def _split_into_blocks(pairs: DataFrame, block_size: int) -> DataFrame:
    numbered = with_row_number(
        pairs.distinct(), ["term"], [F.asc_nulls_last("doc_id")], "position"
    )
    # Posting lists exclude null ids. Assign them to block 0 so a term with only null ids still appears.
    position = F.when(F.col("doc_id").isNotNull(), F.col("position") - 1).otherwise(0)
    return _collect_doc_ids(
        numbered.withColumn("block_no", integer_divide(position, block_size)),
        "term",
        "block_no",
    )


def _collect_doc_ids(pairs: DataFrame, *keys: str) -> DataFrame:
    """Collect the sorted, distinct ids of each group. Groups must be small."""
    return pairs.groupBy(*keys).agg(
        F.sort_array(F.collect_set("doc_id")).alias("doc_ids")
    )
