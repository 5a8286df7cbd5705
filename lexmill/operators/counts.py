"""Word counts and term frequency statistics for a corpus and its collections."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numbers import exact_product
from lexmill.functions.paths import first_folder
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.layout import DEFAULT_LAYOUT, StoreLayout
from lexmill.operators.tokens import explode_marked_terms, explode_terms
from lexmill.plans.joins import lookup_join
from lexmill.plans.ordered import with_running_aggregates, top_k
from lexmill.plans.scratch import materialize


def word_count(
    df: DataFrame,
    text_col: str = "text",
    rules: TermRules = DEFAULT_RULES,
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the occurrences `n` of each `term`, grouped by the `by` columns.

    Map-side aggregation precedes the single shuffle, so a task emits one row per key however
    frequent the term is.
    """
    terms = explode_terms(df.select(*by, text_col), text_col, rules)
    return terms.groupBy(*by, "term").agg(F.count("*").alias("n"))


def word_and_line_count(
    lines: DataFrame, rules: TermRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Like `word_count`, but also count lines containing the term (`n_lines`). Supports streaming."""
    return (
        explode_marked_terms(lines.select(*by, "text"), rules=rules)
        .groupBy(*by, "term")
        .agg(F.count("*").alias("n"), F.count_if("is_first").alias("n_lines"))
    )


def with_collection(
    lines: DataFrame, layout: StoreLayout = DEFAULT_LAYOUT
) -> DataFrame:
    """Add each line's top-level corpus folder as `collection`, dropping lines that have none."""
    labeled = lines.withColumn("collection", first_folder(F.col("path"), layout.corpus))
    return labeled.filter(F.col("collection").isNotNull())


def rank_coverage(counts: DataFrame) -> DataFrame:
    """Rank all (`term`, `n`) rows by frequency and add their cumulative corpus coverage."""
    counts = materialize(counts)
    ranked = with_running_aggregates(
        counts,
        [],
        [F.desc("n"), "term"],
        sums={"term_rank": F.lit(1), "cumulative_n": F.col("n")},
    )
    return ranked.withColumn(
        "coverage", F.col("cumulative_n") / counts.agg(F.sum("n")).scalar()
    )


def top_terms(counts: DataFrame, k: int = 100) -> DataFrame:
    """Return the `k` most frequent terms per collection from (`collection`, `term`, `n`)."""
    counts = materialize(counts)
    return (
        top_k(counts, ["collection"], [F.desc("n"), "term"], k, "term_rank")
        .join(_collection_sizes(counts), "collection")
        .select(
            "collection",
            "term_rank",
            "term",
            "n",
            (F.col("n") / F.col("size")).alias("share"),
        )
    )


def distinctive_terms(counts: DataFrame, k: int = 50) -> DataFrame:
    """Return the `k` most over-represented terms per collection from (`collection`, `term`, `n`).

    The score is the log-likelihood of Rayson and Garside (2000), against all other collections.
    """
    counts = materialize(counts)
    sizes = materialize(_collection_sizes(counts))
    term_totals = counts.groupBy("term").agg(F.sum("n").alias("n_overall"))
    n, n_other, size, size_other = map(F.col, ("n", "n_other", "size", "size_other"))
    pooled_rate = (n + n_other) / (size + size_other)

    def log_likelihood(observed: Column, total: Column) -> Column:
        return F.when(
            observed > 0, observed * F.log(observed / (total * pooled_rate))
        ).otherwise(0.0)

    scored = (
        lookup_join(counts, sizes, "collection")
        .join(term_totals, "term")
        .withColumn("n_other", F.col("n_overall") - n)
        .withColumn("size_other", sizes.agg(F.sum("size")).scalar() - size)
        .filter(exact_product(n, size_other) > exact_product(n_other, size))
        .withColumn(
            "score", 2 * (log_likelihood(n, size) + log_likelihood(n_other, size_other))
        )
    )
    top_ranked = top_k(
        scored, ["collection"], [F.desc("score"), "term"], k, "term_rank"
    )
    return top_ranked.select("collection", "term", "n", "n_other", "score")


def stop_word_candidates(
    lines: DataFrame, max_lines_per_match: int = 100, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Find terms that occur on at least 1 in `max_lines_per_match` lines of every `collection`."""
    sizes = materialize(lines.groupBy("collection").agg(F.count("*").alias("size")))
    return (
        lookup_join(
            word_and_line_count(lines, rules, ["collection"]), sizes, "collection"
        )
        .filter(F.col("n_lines") * max_lines_per_match >= F.col("size"))
        .groupBy("term")
        .agg(
            F.sum("n").alias("n"),
            F.min(F.col("n_lines") / F.col("size")).alias("min_line_share"),
            F.count("*").alias("n_collections"),
        )
        .filter(F.col("n_collections") == sizes.agg(F.count("*")).scalar())
        .drop("n_collections")
    )


def _collection_sizes(counts: DataFrame) -> DataFrame:
    return counts.groupBy("collection").agg(F.sum("n").alias("size"))
