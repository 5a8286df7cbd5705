"""Test tier assignment and the duration scaling model fitted to runs on those tiers."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmill.functions.paths import flatten_path, rebase_path
from lexmill.operators.scaling import fit_duration_model
from lexmill.operators.tiers import (
    assign_byte_share_tiers,
    select_tier_shards,
    assign_sampled_tiers,
)
from lexmill.queries import runs, tiers
from tests import brute_force
from tests.support import rows_of, run_sql, table


@pytest.mark.parametrize(
    ("n_shards", "sizes"),
    [(1, {25: 1, 75: 1}), (10, {25: 2, 75: 7, 100: 10}), (100, {29: 29})],
)
def test_tier_selects_percentage_of_shards_with_minimum_of_one(spark, n_shards, sizes):
    selected = select_tier_shards(spark.range(n_shards), "id", list(sizes))
    assert rows_of(selected) == [
        (tier, n) for tier, size in sizes.items() for n in range(size)
    ]


@pytest.mark.parametrize("percents", [[], [0], [101], [0.25]])
def test_invalid_tier_percentages_are_rejected(spark, percents):
    with pytest.raises(ValueError, match="percentages"):
        assign_sampled_tiers(table(spark, "doc_records", []), percents)


@pytest.mark.parametrize(
    ("sizes", "taken"), [([0, 25, 0, 50, 25, 0], [2, 4, 6]), ([0, 0, 0], [1, 1, 3])]
)
def test_byte_share_tiers_select_fewest_shards(spark, sizes, taken):
    shards = [(f"output/csv_limpios/part-{n}", size) for n, size in enumerate(sizes)]
    selected = assign_byte_share_tiers(
        table(spark, "path string, size_bytes bigint", shards)
    )
    assert rows_of(selected.groupBy("tier").count()) == list(zip([25, 75, 100], taken))


def test_paths_are_rebased_once_or_flattened(spark):
    path = F.lit("in/a/in/a/x.txt")
    targets = [
        *(rebase_path(path, prefix, "t/") for prefix in ("in/a/", "b/")),
        flatten_path(path, "t/"),
    ]
    assert tuple(spark.range(1).select(*targets).first()) == (
        "t/in/a/x.txt",
        None,
        "t/x.txt",
    )


def test_sample_sizes_are_within_tolerance_overall_and_per_shard(spark, medium_dir):
    records = [
        row for row in brute_force.read(medium_dir, "doc_records") if row["doc_id"]
    ]
    sampled = tiers.sampled_tiers(spark, medium_dir).collect()
    lowest_tiers = {row.doc_id: row.lowest_tier for row in sampled}
    assert {row.doc_id: row.n_records for row in sampled} == Counter(
        r["doc_id"] for r in records
    )
    shards = {record["shard"] for record in records}
    for ids in [
        set(lowest_tiers),
        *({r["doc_id"] for r in records if r["shard"] == s} for s in shards),
    ]:
        for p in (0.25, 0.75, 1.0):
            sample_size = sum(lowest_tiers[doc_id] <= 100 * p for doc_id in ids)
            assert (
                abs(sample_size - len(ids) * p)
                <= 5 * math.sqrt(len(ids) * p * (1 - p)) + 1
            )


def test_tier_assignment_is_stable_when_documents_are_added(spark):
    def assign_tiers(n_docs):
        ids = spark.range(n_docs).select(F.col("id").cast("string").alias("doc_id"))
        return set(rows_of(assign_sampled_tiers(ids)))

    assert assign_tiers(50) < assign_tiers(500)


def test_duration_model_matches_least_squares_or_is_null_when_rank_deficient(spark):
    rng = random.Random(2)
    designs = {
        "varied": [(25, 2), (25, 8), (75, 4), (100, 4), (100, 16)],
        "one tier": [(75, 2), (75, 3), (75, 7)],
        "one size": [(25, 3), (75, 3), (100, 3)],
        "two points": [(25, 2), (100, 16)],
        "in proportion": [(25, 1), (75, 3), (100, 4)],
    }
    rows = [
        (name, tier, nodes, rng.randrange(1, 900))
        for name, design in designs.items()
        for tier, nodes in design
        for _ in range(rng.randrange(1, 9))
    ]
    experiments = table(
        spark, "name string, tier int, core_count int, duration_s bigint", rows
    )
    fits = {name: fit for name, _, *fit in fit_duration_model(experiments).collect()}

    tier, nodes, duration = np.array([row[1:] for row in rows if row[0] == "varied"]).T
    design_matrix = np.column_stack(
        [np.ones(len(tier)), np.log(tier / 100), np.log(nodes / 4)]
    )
    intercept, *exponents = np.linalg.lstsq(
        design_matrix, np.log(duration), rcond=None
    )[0]
    assert fits.pop("varied") == pytest.approx(
        [math.exp(intercept), *exponents], rel=1e-9
    )
    assert list(fits.values()) == [[None] * 3] * 4


def test_duration_model_run_counts_match_scaling_report(spark, medium_dir):
    expected_sql = f"SELECT name, sum(n_runs)::BIGINT FROM ({runs.SCALING_REPORT_SQL}) GROUP BY name"
    fitted = runs.duration_scaling_model(spark, medium_dir).select("name", "n_runs")
    assert rows_of(fitted) == rows_of(run_sql(medium_dir, expected_sql))
