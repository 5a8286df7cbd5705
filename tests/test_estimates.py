"""Tests that sketch- and sample-based estimates stay within error bounds of the exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lexmill.operators import sketches
from lexmill.queries import estimates
from tests import brute_force
from tests.support import rows_of, table


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_vocabulary_size(spark, data_dir):
    exact = defaultdict(set)
    for line in brute_force.read(data_dir, "corpus_lines"):
        if collection := brute_force.collection_of(line["path"]):
            exact["collection", collection].update(brute_force.terms(line["text"]))
    for member in brute_force.read(data_dir, "tier_members"):
        exact["tier", str(member["tier"])] |= exact.get(
            ("collection", member["collection"]), set()
        )
    rows = estimates.approx_vocabulary_size(spark, data_dir).collect()
    expected = {key: len(terms) for key, terms in exact.items()}
    assert {(scope, label): n for scope, label, n in rows} == pytest.approx(
        expected, rel=0.05
    )


@pytest.mark.parametrize("size", [20_000, 150_000])
def test_saturated_sketch_is_accurate_and_ignores_duplicates_and_order(spark, size):
    lines_df = spark.range(size, numPartitions=1).select(
        F.lit("c").alias("collection"), F.concat(F.lit("term"), "id").alias("text")
    )

    def estimate_size(df):
        members_df = table(spark, "tier_members", [])
        return sketches.estimate_vocabulary_sizes(
            sketches.build_vocabulary_sketches(df), members_df
        ).first()[2]

    assert estimate_size(lines_df.union(lines_df).repartition(7)) == estimate_size(
        lines_df
    )
    assert estimate_size(lines_df) == pytest.approx(size, rel=0.05)


def test_frequent_terms(spark, data_dir):
    lines = brute_force.read(data_dir, "corpus_lines")
    exact = Counter(term for line in lines for term in brute_force.terms(line["text"]))
    total = exact.total()
    rows = estimates.approx_frequent_terms(spark, data_dir).collect()
    assert {row.term for row in rows} >= {
        term for term, n in exact.items() if n >= total / 1000
    }
    for term, n_estimate, n_total in rows:
        assert n_total == total and exact[term] >= total / 2000
        assert abs(n_estimate - exact[term]) <= total / 2000


def test_document_frequency(spark, data_dir):
    documents = brute_force.documents(data_dir)
    exact = brute_force.document_frequencies(documents)
    occurrences = Counter()
    for counts in documents.values():
        occurrences.update(counts)
    rows = estimates.approx_document_frequency(spark, data_dir).collect()
    assert {term: n for term, n, _ in rows} == occurrences
    assert all(1 <= n_docs <= n for _, n, n_docs in rows)
    assert all(
        abs(n_docs - exact[term]) <= max(1, 0.1 * exact[term])
        for term, _, n_docs in rows
    )


def test_gauge_quantiles(spark, data_dir):
    specs = brute_force.read(data_dir, "cluster_specs")
    cores = {spec["cluster_id"]: spec["core_count"] for spec in specs}
    groups = defaultdict(list)
    for sample in brute_force.read(data_dir, "metric_samples"):
        core_count = cores.get(sample["cluster_id"])
        value = sample["value"]
        if core_count is not None and value is not None and 0 <= value < math.inf:
            groups[core_count, sample["metric"]].append(value)
    rows = estimates.approx_gauge_quantiles(spark, data_dir).collect()
    assert {row[:2]: row.n for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for core_count, metric, n, *quantiles in rows:
        sorted_values = sorted(groups[core_count, metric])
        for q, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = math.ceil((q + 0.005) * n)
            assert quantile in sorted_values[min_rank - 1 : max_rank]


def test_shard_filter_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    terms_by_shard = defaultdict(set)
    for record in brute_force.read(data_dir, "doc_records"):
        terms_by_shard[record["shard"]].update(brute_force.terms(record["text"]))
    is_match = {
        (search["search_id"], shard): query_terms <= terms_by_shard[shard]
        for search in brute_force.read(data_dir, "saved_searches")
        if (query_terms := set(brute_force.terms(search["query_text"])))
        for shard in terms_by_shard
    }
    expected = {pair for pair, matched in is_match.items() if matched}
    actual = rows_of(estimates.shard_term_filter(spark, data_dir))
    assert expected <= set(actual) <= is_match.keys()
    assert len(actual) - len(expected) <= max(3, 0.02 * (len(is_match) - len(expected)))
