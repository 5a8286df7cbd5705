"""Compare the skew-safe building blocks with their standard Spark equivalents."""

import random
import re
from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.operators.counts import word_count
from lexmill.plans import scratch
from lexmill.plans.graphs import connected_components
from lexmill.plans.joins import join_by_prefix, lookup_join, skew_join
from lexmill.plans.ordered import (
    with_row_number,
    with_running_aggregates,
    top_k,
    with_lagged_values,
)
from lexmill.plans.page_rank import page_rank
from lexmill.plans.sizes import collect_distinct_values
from lexmill.sources.tables import load
from tests import brute_force
from tests.support import rows_of, table


def explain_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(scattered):
    rng = random.Random(1)
    keys = ["hot"] * 6 + ["a", "z", None, None]
    values = [None, -4, 1, 2, 30]
    rows = [(rng.choice(keys), n, n // 7, rng.choice(values)) for n in range(120)]
    return table(scattered, "key string, place int, week int, value int", rows)


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize(
    ("inclusive", "sliced_by"), [(True, None), (False, None), (True, "week")]
)
def test_running_aggregates_match_window_functions(skewed, keys, inclusive, sliced_by):
    value = F.col("value")
    window = Window.partitionBy(*keys).orderBy("place")
    window = window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    expected = skewed.select("*", F.sum(value).over(window), F.max(value).over(window))
    options = {"inclusive": inclusive, "sliced_by": sliced_by}
    actual = with_running_aggregates(
        skewed, keys, ["place"], sums={"s": value}, maxima={"m": value}, **options
    )
    assert rows_of(actual) == rows_of(expected)


@pytest.mark.parametrize("keys", [["key"], []])
def test_with_row_number_matches_window_function(skewed, keys):
    df = skewed.fillna("none")
    order = [F.desc("week"), "place"]
    expected = df.select(
        "*", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    assert rows_of(with_row_number(df, keys, order, "number")) == rows_of(expected)


@pytest.mark.parametrize("count", [1, 60])
def test_lagged_values_cross_partition_boundaries(skewed, count):
    window = Window.partitionBy("key").orderBy("place").rowsBetween(-count, -1)
    expected = skewed.select("*", F.collect_list("week").over(window))
    actual = with_lagged_values(skewed, ["key"], ["place"], "week", count, "previous")
    assert rows_of(actual) == rows_of(expected)


def test_word_count_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, small_dir, capsys
):
    plan = explain_plan(word_count(load(spark, small_dir, "corpus_lines")), capsys)
    assert "ReadSchema: struct<text:string>" in plan
    assert plan.count("Exchange") == 1 and re.search(
        r"Exchange.*\n.*partial_count", plan
    )


def test_top_k_applies_partial_limit_before_shuffle(skewed, capsys):
    plan = explain_plan(top_k(skewed, ["key"], ["place"], 3, "rank"), capsys)
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.fixture
def skew_aware(scattered):
    """Yield a session whose AQE skew thresholds are low enough for kilobyte-sized partitions."""
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    for key, value in settings.items():
        scattered.conf.set(key, value)
    yield scattered
    for key in settings:
        scattered.conf.unset(key)


def skewed_facts(session):
    """Build a fact table in which hot keys 0 and -1 each account for a third of the rows."""
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, 0)
        .when(row_id % 3 == 1, -1)
        .when(row_id > 9, row_id % 70)
    )
    return session.range(3000, numPartitions=10).select(
        key.alias("key"), F.sha1(F.hex(row_id))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_matches_plain_join_and_distributes_hot_keys(
    skew_aware, how, capsys
):
    facts = skewed_facts(skew_aware)
    lookup = table(
        skew_aware, "key int, size int", [(n, n) for n in range(60)] + [(5, 0)]
    )
    joined = lookup_join(facts, lookup, "key", how)
    assert explain_plan(joined, capsys).count("Range") == 1
    assert rows_of(joined) == rows_of(facts.join(lookup, "key", how))
    partition_sizes = Counter(
        row[-1] for row in joined.select("*", F.spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 500


def test_skew_join_splits_partitions_even_before_group_by_on_join_key(
    skew_aware, capsys
):
    facts = skewed_facts(skew_aware).toDF("key", "value")
    joined = skew_join(facts, facts.groupBy("key").count(), "key")
    grouped = joined.groupBy("key").agg(F.max("value"), F.max("count"))
    grouped.collect()
    assert "skew=true" in explain_plan(grouped, capsys)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_keys_using_known_row_counts(scattered, how, capsys):
    facts = skewed_facts(scattered)
    key_counts = [(0, 1000), (-1, 1000), (5, None), *((n, 14) for n in range(1, 60))]
    key_counts = table(scattered, "key bigint, load bigint", key_counts)
    joined = lookup_join(facts, key_counts, "key", how, load="load")
    assert explain_plan(joined, capsys).count("Range") == 1
    assert rows_of(joined) == rows_of(facts.join(key_counts, "key", how))
    partition_ids = {
        n
        for key, n in joined.select("key", F.spark_partition_id()).collect()
        if key == 0
    }
    assert len(partition_ids) > 1 or how == "left_anti"


@pytest.mark.parametrize(("length", "is_shuffled"), [(10, False), (1000, True)])
def test_lookup_join_selects_strategy_by_byte_size(
    scattered, skewed, capsys, length, is_shuffled
):
    joined = lookup_join(
        skewed, table(scattered, "key string", [("k" * length,)]), "key"
    )
    assert ("SortMergeJoin" in explain_plan(joined, capsys)) == is_shuffled


def test_prefix_join_matches_prefixes_literally(spark):
    paths = ["a/b", "a/bc", "A/b", "a", "ñ/%"]
    prefixes = ["", "a/", "a/b", "a/bcd", "_/", "ñ/%"]
    joined = join_by_prefix(
        table(spark, "path string", zip(paths)),
        table(spark, "prefix string", zip(prefixes)),
    )
    assert rows_of(joined) == sorted(
        (p, x) for p in prefixes for x in paths if x.startswith(p)
    )


def test_collect_distinct_values_enforces_limit(spark):
    df = spark.range(5)
    assert collect_distinct_values(df, "id", at_most=5) == [0, 1, 2, 3, 4]
    with pytest.raises(ValueError, match="at most 4"):
        collect_distinct_values(df, "id", at_most=4)


def test_connected_components_of_chain_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(1000, 1001 + n) for n in range(150)]
        + [(-2, -1)]
    )
    labelled = connected_components(
        table(spark, "a bigint, b bigint", edges).repartition(8)
    )
    components = labelled.groupBy("component").agg(F.collect_list("node")).collect()
    assert {frozenset(nodes) for _, nodes in components} == brute_force.components(
        edges
    )


def list_scratch_tables(spark):
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("lexmill-*/*"))


def test_page_rank_splits_high_degree_node_and_drops_intermediate_tables(spark):
    rng = random.Random(3)
    weights = {(0, n): rng.randrange(1, 9) for n in range(1, 40)}
    weights |= {(n, n + 1): rng.randrange(1, 9) for n in range(30, 60)} | {
        (100, 101): 5
    }
    edges = table(
        spark, "a int, b int, weight int", [(*edge, w) for edge, w in weights.items()]
    )
    tables_before = list_scratch_tables(spark)
    scores = {
        node: score for node, _, score in page_rank(edges, links_per_row=5).collect()
    }
    assert scores == pytest.approx(brute_force.page_rank(weights), rel=1e-8)
    assert len(list_scratch_tables(spark) - tables_before) == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_short_lived_scratch_drops_only_tables_created_in_scope(spark):
    outer_df = scratch.materialize(spark.range(3))
    with scratch.short_lived_scratch(spark):
        files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and not any(storage.exists(spark, path) for path in files)
    assert outer_df.count() == 3


def test_only_materialized_tables_can_be_dropped(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3))
    external_df = storage.write_table(spark.range(3), str(tmp_path / "table"))
    scratch.drop_materialized(scratch_df)
    with pytest.raises(KeyError):
        scratch.drop_materialized(external_df)
    assert not any(storage.exists(spark, path) for path in scratch_df.inputFiles())
    assert external_df.count() == 3


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "table")
