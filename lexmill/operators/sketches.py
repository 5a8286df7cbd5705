"""Approximate term statistics using compact, mergeable sketches."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.operators.search import explode_required_terms
from lexmill.operators.term_statistics import documents
from lexmill.operators.tokens import explode_terms
from lexmill.plans.joins import lookup_join
from lexmill.plans.scratch import materialize

# 2**14 hashes: 128 KiB per sketch, exact up to that many terms, 0.8% standard error beyond.
_THETA_PRECISION = 14
# 2**12 registers: 1.6% standard error. Sketches of rare terms stay sparse (a short hash list).
_HLL_PRECISION = 12
_MERGE_GROUPS = 256
# These settings give each shard's Bloom filter a false positive rate of about 0.1%.
_BLOOM_BITS_PER_TERM = 24
_BLOOM_NUM_HASHES = 7


def build_vocabulary_sketches(
    lines: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Build a Theta `sketch` of the terms in each `collection`, including those with no terms."""
    terms = lines.select(
        "collection", F.explode_outer(rules.distinct_terms("text")).alias("term")
    )
    return terms.groupBy("collection").agg(
        F.theta_sketch_agg("term", _THETA_PRECISION).alias("sketch")
    )


def estimate_vocabulary_sizes(
    sketches: DataFrame, tier_members: DataFrame
) -> DataFrame:
    """Estimate the distinct term count of each collection and tier using only the sketches."""
    collections = sketches.select(
        F.lit("collection").alias("scope"), F.col("collection").alias("label"), "sketch"
    )
    tiers = tier_members.join(sketches, "collection", "left").select(
        F.lit("tier").alias("scope"),
        F.col("tier").cast("string").alias("label"),
        "sketch",
    )
    # A union retains only the smallest hashes, making even a single sketch independent of row order.
    estimate = F.theta_sketch_estimate(F.theta_union_agg("sketch", _THETA_PRECISION))
    return (
        collections.union(tiers)
        .groupBy("scope", "label")
        .agg(estimate.alias("n_terms"))
    )


def find_frequent_terms(
    lines: DataFrame, inverse_support: int = 1000, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Find heavy hitters: all terms with a relative frequency of at least 1 / `inverse_support`.

    Terms below half that threshold are never returned. Tasks build Misra-Gries summaries, which
    are merged in two stages. With `m` counters, an estimate never undercounts, and overcounts by
    at most 3.5 / `m` of all occurrences.
    """
    n_counters = F.lit(8 * inverse_support)
    summaries = (
        explode_terms(lines.select("text"), rules=rules)
        .groupBy(F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)))
        .agg(
            F.call_function("approx_top_k_accumulate", F.col("term"), n_counters).alias(
                "summary"
            ),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail.
    merged = summaries.groupBy(F.lit("corpus")).agg(
        F.call_function("approx_top_k_combine", F.col("summary"), n_counters).alias(
            "summary"
        ),
        F.sum("n").alias("n_total"),
    )
    top_terms = F.call_function(
        "approx_top_k_estimate", F.col("summary"), F.lit(2 * inverse_support)
    )
    return merged.select(
        F.inline(top_terms).alias("term", "n_estimate"), "n_total"
    ).filter(F.col("n_estimate") * inverse_support >= F.col("n_total"))


def estimate_document_frequencies(
    records: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Return each term's exact count `n` and HyperLogLog document frequency estimate `n_docs`."""
    hashed = documents(records).select(F.xxhash64("doc_id").alias("document"), "text")
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("document", _HLL_PRECISION))
    return (
        explode_terms(hashed, rules=rules)
        .groupBy("term")
        .agg(F.count("*").alias("n"), F.least(estimate, F.count("*")).alias("n_docs"))
    )


def shard_filters(records: DataFrame, rules: TermRules = DEFAULT_RULES) -> DataFrame:
    """Build a blocked Bloom filter of each shard's terms: (`shard`, `n_words`, `word_no`, `bits`).

    Each filter has a power-of-two number of 64-bit words, sized for the shard's vocabulary. A term
    sets bits in only one word and each word is a row, so no task holds a large filter in full.
    """
    terms = explode_terms(records.select("shard", "text"), rules=rules)
    hashes = materialize(
        terms.select("shard", F.xxhash64("term").alias("hash")).distinct()
    )
    exponent = F.ceil(F.log2(F.count("*") * _BLOOM_BITS_PER_TERM) - math.log2(64))
    n_words = F.pow(2, F.greatest(exponent, F.lit(0))).cast("long")
    filter_sizes = materialize(hashes.groupBy("shard").agg(n_words.alias("n_words")))
    return (
        _with_bloom_position(lookup_join(hashes, filter_sizes, "shard"))
        .groupBy("shard", "n_words", "word_no")
        .agg(F.bit_or("mask").alias("bits"))
    )


def find_candidate_shards(
    bloom_filters: DataFrame, searches: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Find every shard containing all of a search's required terms, with rare false positives."""
    filter_sizes = bloom_filters.agg(F.collect_set("n_words")).scalar()
    probes = _with_bloom_position(
        explode_required_terms(searches, rules)
        .withColumns({"hash": F.xxhash64("term"), "sizes": filter_sizes})
        .select("search_id", "n_wanted", "hash", F.explode("sizes").alias("n_words"))
    )
    return (
        lookup_join(bloom_filters, probes, ["n_words", "word_no"])
        .filter(F.col("bits").bitwiseAND(F.col("mask")) == F.col("mask"))
        .groupBy("search_id", "shard")
        .agg((F.count("*") == F.max("n_wanted")).alias("passes"))
        .filter("passes")
        .drop("passes")
    )


def _with_bloom_position(hashes: DataFrame) -> DataFrame:
    one = F.lit(1).cast("long")
    bits = [
        F.call_function(
            "shiftleft", one, F.pmod(F.hash(F.lit(seed), "hash"), F.lit(64))
        )
        for seed in range(_BLOOM_NUM_HASHES)
    ]
    return hashes.withColumns(
        {
            "word_no": F.pmod("hash", "n_words"),
            "mask": reduce(lambda a, b: a.bitwiseOR(b), bits),
        }
    )
