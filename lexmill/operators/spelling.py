"""Exact edit distance matching without an all-pairs comparison."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmill.functions.numbers import integer_divide
from lexmill.plans.graphs import connected_components
from lexmill.plans.joins import lookup_join
from lexmill.plans.ordered import top_k
from lexmill.plans.scratch import materialize
from lexmill.plans.sizes import get_shuffle_partitions

_MAX_EDIT_DISTANCE = 2
_N_SEGMENTS = _MAX_EDIT_DISTANCE + 1
# At this length or above, segments have at least two characters and make selective join keys.
_MIN_SEGMENTED_LENGTH = 2 * _N_SEGMENTS
# Above this length, generating all of a word's wildcard patterns is expensive enough to avoid.
_LONG_WORD_LENGTH = 64


def suggest_spellings(vocabulary: DataFrame, words: DataFrame, k: int = 3) -> DataFrame:
    """Return the top `k` suggestions within 2 edits of each out-of-vocabulary `term` in `words`.

    Suggestions come from `vocabulary` (`term`, `n_docs`) and are ranked by edit distance, then by
    descending document frequency. Only words that share a signature are compared, which covers
    every pair within the maximum distance.
    """
    vocabulary = materialize(
        vocabulary.select(F.col("term").alias("suggestion"), "n_docs")
    )
    query_terms = words.select(F.col("term").alias("query_term")).distinct()
    unknown_terms = materialize(
        query_terms.join(
            vocabulary, F.col("query_term") == F.col("suggestion"), "left_anti"
        )
    )
    is_short = F.length("query_term") < _MIN_SEGMENTED_LENGTH
    suggestions = (
        _find_candidates_by_deletion(unknown_terms.filter(is_short), vocabulary)
        .unionByName(
            _find_candidates_by_segment(unknown_terms.filter(~is_short), vocabulary)
        )
        .withColumn(
            "distance", F.levenshtein("query_term", "suggestion", _MAX_EDIT_DISTANCE)
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )
    order_by = ["distance", F.desc("n_docs"), "suggestion"]
    ranked = top_k(suggestions, ["query_term"], order_by, k, "suggestion_rank")
    return ranked.select(
        "query_term", "suggestion_rank", "suggestion", "distance", "n_docs"
    )


def _find_candidates_by_deletion(
    unknown_terms: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Find pairs that match after deleting up to two characters from each (symmetric delete)."""

    def generate_deletes(word: Column) -> Column:
        positions = F.sequence(F.lit(0), F.length(word))
        return F.transform(
            positions, lambda i: F.concat(F.left(word, i), F.substr(word, i + 2))
        )

    def explode_deletes(words: DataFrame, word_col: str) -> DataFrame:
        deletes = F.array_distinct(
            F.flatten(F.transform(generate_deletes(F.col(word_col)), generate_deletes))
        )
        return words.withColumn("remainder", F.explode(deletes))

    short_terms = vocabulary.filter(
        F.length("suggestion") < _MIN_SEGMENTED_LENGTH + _MAX_EDIT_DISTANCE
    )
    vocab_deletes = explode_deletes(short_terms, "suggestion")
    matched = lookup_join(
        vocab_deletes, explode_deletes(unknown_terms, "query_term"), "remainder"
    )
    return matched.select("query_term", "suggestion", "n_docs")


def _find_candidates_by_segment(
    unknown_terms: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Find candidate pairs that share a segment (Pass-Join; Li et al., 2011).

    Two edits leave at least one of a word's three segments intact. It suffices to match the first
    as a prefix, the last as a suffix, and the middle one within one position of its offset.
    """
    query_length = F.col("size")
    segment_index = F.col("part")
    start = integer_divide(query_length * segment_index, _N_SEGMENTS)
    width = integer_divide(query_length * (segment_index + 1), _N_SEGMENTS) - start
    query_segments = (
        unknown_terms.withColumn("size", F.length("query_term"))
        .withColumn("part", F.explode(F.lit(list(range(_N_SEGMENTS)))))
        .withColumn("segment", F.substr("query_term", start + 1, width))
    )
    length = F.length("suggestion")
    segment_shifts = [(0, 0), (1, -1), (1, 0), (1, 1), (2, length - query_length)]
    shifts = F.array(*(F.struct(*map(F.lit, pair)) for pair in segment_shifts))
    vocab_segments = (
        vocabulary.withColumn(
            "size",
            F.explode(
                F.sequence(length - _MAX_EDIT_DISTANCE, length + _MAX_EDIT_DISTANCE)
            ),
        )
        .filter(query_length >= _MIN_SEGMENTED_LENGTH)
        .select("*", F.inline(shifts).alias("part", "shift"))
        .withColumn(
            "segment", F.substr("suggestion", start + F.col("shift") + 1, width)
        )
    )
    matched = lookup_join(vocab_segments, query_segments, ["size", "part", "segment"])
    return matched.select("query_term", "suggestion", "n_docs")


def group_spelling_variants(counts: DataFrame, min_length: int = 8) -> DataFrame:
    """Group the digit-free words in (`term`, `n`) into components connected by single edits.

    Each linked `word` gets `head` (its group's most frequent word), `group_size` and `group_n`.
    """
    words = materialize(
        counts.filter(
            (F.length("term") >= min_length) & ~F.col("term").rlike("[0-9]")
        ).select(
            F.monotonically_increasing_id().alias("node"),
            F.col("term").alias("word"),
            "n",
        )
    )
    members = materialize(
        words.join(connected_components(_build_one_edit_edges(words)), "node")
    )
    groups = materialize(
        members.groupBy("component").agg(
            F.min(F.struct(-F.col("n"), "word"))["word"].alias("head"),
            F.count("*").alias("group_size"),
            F.sum("n").alias("group_n"),
        )
    )
    labelled = lookup_join(members, groups, "component")
    return labelled.select("word", "n", "head", "group_size", "group_n")


def _build_one_edit_edges(words: DataFrame) -> DataFrame:
    """Build edges (`a`, `b`) with the same connected components as the full single-edit graph.

    A pattern is a word with one wildcard substituted or inserted. Words are one edit apart if and
    only if they share a pattern, and a pattern matches at most one word per letter of the
    alphabet, plus one. Each matching word is linked only to the one with the smallest node ID.
    """
    word, pos = F.col("word"), F.col("at")
    masked = F.concat(
        F.left(word, pos), F.lit("*"), F.substr(word, pos + F.col("replaces") + 1)
    )
    pattern = F.when(
        F.length(masked) > _LONG_WORD_LENGTH, F.sha2(masked, 256)
    ).otherwise(masked)
    return (
        _drop_isolated_long_words(words)
        .repartition(get_shuffle_partitions(words.sparkSession), "node")
        .withColumn("replaces", F.explode(F.lit([0, 1])))
        .withColumn(
            "at", F.explode(F.sequence(F.lit(0), F.length(word) - F.col("replaces")))
        )
        .select("node", F.min("node").over(Window.partitionBy(pattern)))
        .toDF("a", "b")
        .filter(F.col("a") != F.col("b"))
        .distinct()
    )


def _drop_isolated_long_words(words: DataFrame) -> DataFrame:
    """Drop long words that cannot have an edge, as pattern generation is quadratic in length.

    A single edit leaves either the first or the last half of a word unchanged.
    """
    length = F.length("word")
    half_len = integer_divide(F.col("pattern_length") - 1, 2)
    half_hashes = (
        words.filter(length >= _LONG_WORD_LENGTH)
        .withColumn("pattern_length", F.explode(F.array(length, length + 1)))
        .select(
            "*",
            F.posexplode(F.array(F.left("word", half_len), F.right("word", half_len))),
        )
        .select("node", F.xxhash64("pattern_length", "pos", "col").alias("half"))
    )
    shared_hashes = half_hashes.groupBy("half").count().filter(F.col("count") > 1)
    candidates = half_hashes.join(shared_hashes, "half", "left_semi")
    long_words = words.filter(length > _LONG_WORD_LENGTH).join(
        candidates, "node", "left_semi"
    )
    return words.filter(length <= _LONG_WORD_LENGTH).unionByName(long_words)
