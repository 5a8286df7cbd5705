"""Profile the raw-text tiers and measure how representative smaller tiers are of larger ones."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import DEFAULT_RULES, TermRules, line_bytes
from lexmill.layout import DEFAULT_LAYOUT, StoreLayout
from lexmill.operators.counts import word_count
from lexmill.operators.tiers import join_collections
from lexmill.plans.joins import lookup_join
from lexmill.plans.scratch import materialize


def count_words_by_tier(
    lines: DataFrame,
    tier_members: DataFrame,
    rules: TermRules = DEFAULT_RULES,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Return (`tier`, `term`, `n`), counting each collection once even if tiers share it."""
    member_lines = join_collections(lines, tier_members.select("collection"), layout)
    return (
        lookup_join(
            word_count(member_lines, rules=rules, by=["collection"]),
            tier_members.distinct(),
            "collection",
        )
        .groupBy("tier", "term")
        .agg(F.sum("n").alias("n"))
    )


def profile_tiers(
    lines: DataFrame,
    tier_members: DataFrame,
    rules: TermRules = DEFAULT_RULES,
    layout: StoreLayout = DEFAULT_LAYOUT,
) -> DataFrame:
    """Compute each tier's file, line, byte and term counts, and its share of the total bytes."""
    file_stats = materialize(
        lines.groupBy("path").agg(
            F.count("*").alias("n_lines"), F.sum(line_bytes("text")).alias("n_bytes")
        )
    )
    size_stats = (
        join_collections(file_stats, tier_members, layout)
        .groupBy("tier")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.sum("n_bytes").alias("n_bytes"),
        )
    )
    term_stats = (
        count_words_by_tier(lines, tier_members, rules, layout)
        .groupBy("tier")
        .agg(
            F.sum("n").alias("n_occurrences"),
            F.count("*").alias("n_terms"),
            F.count_if(F.col("n") == 1).alias("n_singletons"),
        )
    )
    return (
        tier_members.select("tier")
        .distinct()
        .join(size_stats, "tier", "left")
        .join(term_stats, "tier", "left")
        .fillna(0)
        .withColumn(
            "byte_share", F.col("n_bytes") / file_stats.agg(F.sum("n_bytes")).scalar()
        )
    )


def compare_tiers(counts: DataFrame, tiers: Sequence[int]) -> DataFrame:
    """Compare `tiers` pairwise using the counts (`tier`, `term`, `n`), in one aggregation.

    `distance` is the total variation distance between the two term distributions, or null if
    either tier has no terms.
    """
    tier_counts = [
        F.coalesce(F.sum(F.when(F.col("tier") == tier, F.col("n"))), F.lit(0))
        for tier in tiers
    ]
    pivoted_counts = F.array(*tier_counts).cast("array<bigint>").alias("n")
    totals = counts.agg(pivoted_counts).first()["n"]

    def compare_pair(i: int, j: int) -> Column:
        a, b = F.col("n")[i], F.col("n")[j]
        abs_diff = F.abs(
            F.try_divide(a, F.lit(totals[i])) - F.try_divide(b, F.lit(totals[j]))
        )
        return F.struct(
            F.lit(tiers[i]),
            F.lit(tiers[j]),
            F.count_if((a > 0) & (b > 0)),
            F.count_if((a > 0) & (b == 0)),
            F.count_if((a == 0) & (b > 0)),
            F.count_if((a > 0) & (a == b)),
            F.when(F.sum(abs_diff) > 2, 1.0).otherwise(F.sum(abs_diff) / 2),
        )

    sorted_indices = sorted(range(len(tiers)), key=tiers.__getitem__)
    comparisons = F.array(
        *(compare_pair(i, j) for i, j in combinations(sorted_indices, 2))
    ).cast(
        "array<struct<tier_a int, tier_b int, n_shared bigint, n_only_a bigint, n_only_b bigint, "
        "n_same_count bigint, distance double>>"
    )
    pair_stats = (
        counts.groupBy("term").agg(pivoted_counts).agg(comparisons.alias("comparisons"))
    )
    return pair_stats.select(F.inline("comparisons"))
