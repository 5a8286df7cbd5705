"""Validate models against brute-force references, held-out lines and synthetic data."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmill.models.classifier import label_lines
from lexmill.models.clusters import document_clusters
from lexmill.models.term_vectors import EmbeddingConfig, related_terms, term_vectors
from lexmill.operators.phrases import cooccurrences
from lexmill.queries import corpus, models
from lexmill.sources.tables import load
from tests import brute_force
from tests.support import generate_corpus_lines, measure_io_bytes, rows_of, table


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def informative_term_counts(data_dir):
    """Return per-document counts and IDF for terms found in multiple, but not all, documents."""
    documents = brute_force.documents(data_dir)
    doc_freqs = brute_force.document_frequencies(documents)
    n_docs = len(documents)
    idf = {
        term: math.log(n_docs / n) for term, n in doc_freqs.items() if 1 < n < n_docs
    }
    filtered = {
        d: {t: n for t, n in counts.items() if t in idf}
        for d, counts in documents.items()
    }
    return {doc_id: counts for doc_id, counts in filtered.items() if counts}, idf


def test_term_centrality_matches_reference_page_rank(spark, data_dir):
    weights = Counter(
        (min(pair), max(pair))
        for record in brute_force.read(data_dir, "doc_records")
        for pair in pairwise(brute_force.terms(record["text"]))
        if pair[0] != pair[1]
    )
    rows = corpus.term_centrality(spark, data_dir).collect()
    assert {term: n for term, n, _ in rows} == Counter(
        term for pair in weights for term in pair
    )
    scores = {term: score for term, _, score in rows}
    assert scores == pytest.approx(brute_force.page_rank(weights), rel=1e-8)


def test_classifier_matches_reference_naive_bayes(spark, data_dir):
    known_labels = {
        member["collection"] for member in brute_force.read(data_dir, "tier_members")
    }
    priors = Counter()
    counts = defaultdict(Counter)
    unseen = {}
    for line in brute_force.read(data_dir, "corpus_lines"):
        terms, label = brute_force.terms(line["text"]), brute_force.collection_of(
            line["path"]
        )
        label = label if label in known_labels else None
        if terms and label and line["line_no"] % 5:
            priors[label] += 1
            counts[label].update(terms)
        elif terms:
            unseen[line["path"], line["line_no"], label] = terms
    vocabulary = set().union(*counts.values())
    totals = {label: counts[label].total() + len(vocabulary) for label in priors}

    def score(label, terms):
        probs = [
            (counts[label][term] + 1) / totals[label]
            for term in terms
            if term in vocabulary
        ]
        return math.log(priors[label]) + sum(map(math.log, probs))

    rows = models.collection_classifier(spark, data_dir).collect()
    assert Counter(row[:3] for row in rows) == Counter(unseen.keys())
    for row in rows:
        best_score = max(score(label, unseen[row[:3]]) for label in priors)
        assert score(row.predicted, unseen[row[:3]]) == pytest.approx(
            best_score, abs=1e-6
        )


def test_classifier_predicts_null_without_training_data(spark):
    lines = table(
        spark,
        "corpus_lines",
        [("input/a/x", 5, "held back"), ("input/a/x", 1, "to be")],
    )
    labelled = label_lines(lines, table(spark, "tier_members", [(25, "a")]))
    assert rows_of(labelled) == [("input/a/x", 5, "a", None)]


def test_clusters_are_more_cohesive_than_round_robin_baseline(spark, data_dir):
    documents, idf = informative_term_counts(data_dir)

    def compute_cohesion(clusters):
        sums = defaultdict(Counter)
        for doc_id, counts in documents.items():
            norm = math.hypot(*(n * idf[term] for term, n in counts.items()))
            sums[clusters[doc_id]].update(
                {t: n * idf[t] / norm for t, n in counts.items()}
            )
        return sum(math.hypot(*vector.values()) for vector in sums.values())

    clusters = dict(models.document_clusters(spark, data_dir).collect())
    assert clusters.keys() == documents.keys() and set(clusters.values()) <= set(
        range(10)
    )
    baseline = {doc_id: i % 10 for i, doc_id in enumerate(sorted(documents))}
    assert compute_cohesion(clusters) >= 1.05 * compute_cohesion(baseline)


def test_documents_with_equal_vectors_share_a_cluster(spark):
    rng = random.Random(6)
    texts = [
        " ".join(f"term{rng.randrange(40)}" for _ in range(5)) + " " for _ in range(60)
    ]
    rows = [
        (f"{n}x{times}", text * times)
        for n, text in enumerate(texts)
        for times in (1, 3)
    ]
    clusters = dict(
        document_clusters(table(spark, "doc_id string, text string", rows)).collect()
    )
    assert all(clusters[f"{n}x1"] == clusters[f"{n}x3"] for n in range(60))


def test_topics_fit_better_than_unigram_baseline(spark, medium_dir):
    documents, idf = informative_term_counts(medium_dir)
    topics = defaultdict(dict)
    corpus_counts = Counter()
    for topic, term, weight in rows_of(models.corpus_topics(spark, medium_dir)):
        topics[topic][term] = weight
    assert sorted(topics) == list(range(10))
    for weights in topics.values():
        assert weights.keys() == idf.keys() and min(weights.values()) > 0
        assert sum(weights.values()) == pytest.approx(1, abs=1e-9)

    def log_likelihood(counts, weights):
        return sum(n * math.log(weights[term]) for term, n in counts.items())

    for counts in documents.values():
        corpus_counts.update(counts)
    total = corpus_counts.total()
    best = sum(
        max(log_likelihood(doc, topic) for topic in topics.values())
        for doc in documents.values()
    )
    assert (
        best
        - log_likelihood(
            corpus_counts, {term: n / total for term, n in corpus_counts.items()}
        )
        >= 0.2 * total
    )


def test_topic_weights_sum_to_one_on_edge_case_documents(spark, awkward_dir):
    sums = (
        models.corpus_topics(spark, awkward_dir)
        .groupBy("topic")
        .sum("weight")
        .collect()
    )
    assert dict(sums) == pytest.approx(dict.fromkeys(range(10), 1.0))


def test_synonyms_that_never_cooccur_are_nearest_neighbours(spark):
    rng = random.Random(8)

    def generate_line():
        sense = rng.randrange(12)
        context = [f"context{sense}x{rng.randrange(30)}" for _ in range(2)]
        return f"{context[0]} {rng.choice(['left', 'right'])}{sense} the {context[1]}"

    rows = [(generate_line(),) for _ in range(6000)] + [
        ("",),
        (None,),
        ("hapax",),
        *[("alone",)] * 20,
    ]
    small_bucket_config = EmbeddingConfig(bucket_terms=64)
    related = related_terms(table(spark, "text string", rows), 1, small_bucket_config)
    nearest = {row.term: row.related_term for row in related.collect()}
    assert all(nearest[f"left{sense}"] == f"right{sense}" for sense in range(12))
    assert "hapax" not in nearest


def test_every_frequent_term_of_a_large_corpus_gets_neighbours(spark):
    common_df = spark.range(300_000).selectExpr("'one two three four five' AS text")
    # Each rare term occurs exactly ten times in 1.5 million and co-occurs only with unique terms.
    rare_df = spark.range(30_000).selectExpr(
        "concat('scarce', id % 3000, ' unique', id) AS text"
    )
    neighbour_counts = dict(
        related_terms(common_df.union(rare_df), k=3).groupBy("term").count().collect()
    )
    frequent = [
        "one",
        "two",
        "three",
        "four",
        "five",
        *(f"scarce{n}" for n in range(3000)),
    ]
    assert neighbour_counts == dict.fromkeys(frequent, 3)


def test_nearest_neighbour_recall_exceeds_90_percent(spark, medium_dir):
    lines = load(spark, medium_dir, "corpus_lines")
    config = EmbeddingConfig(bucket_terms=400)
    terms, packed = zip(*term_vectors(lines, config).collect())
    vectors = np.stack([np.frombuffer(vector, np.float16) for vector in packed]).astype(
        float
    )
    nearest = (vectors @ vectors.T - 2 * np.eye(len(terms))).argmax(axis=1)
    actual = set(
        rows_of(related_terms(lines, 2, config).select("term", "related_term"))
    )
    assert len(terms) > 3 * config.bucket_terms
    assert (
        np.mean([(term, terms[n]) in actual for term, n in zip(terms, nearest)]) > 0.9
    )


@pytest.mark.parametrize("bucket_terms", [11, 1024])
def test_top_ten_neighbours_match_brute_force(spark, medium_dir, bucket_terms):
    # Synthetic terms share an identical context, so their similarities tie across buckets.
    tied_df = spark.range(900).selectExpr("concat('twin', id % 90, ' cradle') AS text")
    lines = load(spark, medium_dir, "corpus_lines").select("text").union(tied_df)
    terms, packed = zip(*sorted(term_vectors(lines).select("term", "vector").collect()))
    vectors = np.stack([np.frombuffer(vector, np.float16) for vector in packed]).astype(
        float
    )
    norms = np.linalg.norm(vectors, axis=1)
    cosines = (vectors @ vectors.T / np.outer(norms, norms)).clip(-1, 1) - 3 * np.eye(
        len(terms)
    )
    expected = {
        (term, rank, terms[n])
        for term, nearest in zip(terms, np.argsort(-cosines, kind="stable"))
        for rank, n in enumerate(nearest[:10], 1)
    }
    related = related_terms(lines, 10, EmbeddingConfig(bucket_terms=bucket_terms))
    assert set(rows_of(related.drop("similarity"))) == expected


def test_related_terms_are_ranked_without_gaps(spark, awkward_dir):
    neighbours_by_term = defaultdict(list)
    for term, *neighbour in rows_of(models.related_terms(spark, awkward_dir)):
        neighbours_by_term[term].append(neighbour)
    assert "alpha" in neighbours_by_term
    for term, neighbours in neighbours_by_term.items():
        ranks, related, similarities = zip(*neighbours)
        assert (
            list(ranks) == list(range(1, min(11, len(neighbours_by_term))))
            and term not in related
        )
        assert list(similarities) == sorted(similarities, reverse=True)


def count_cooccurrences(texts, window_size):
    tokenized = [text.split() for text in texts if text]
    pair_iters = [
        zip(words, words[offset:])
        for words in tokenized
        for offset in range(1, window_size + 1)
    ]
    return Counter(
        (min(a, b), max(a, b)) for pairs in pair_iters for a, b in pairs if a != b
    )


@pytest.mark.parametrize(
    "operator",
    [related_terms, lambda lines: cooccurrences(lines, 4)],
    ids=["related", "pairs"],
)
def test_cooccurrence_io_amplification_is_bounded(spark, operator):
    rows = generate_corpus_lines(10_000, 30, vocabulary=1000)
    io_bytes = measure_io_bytes(operator, table(spark, "corpus_lines", rows))
    assert io_bytes < 10 * sum(len(text) for *_, text in rows)


def test_cooccurrences_aggregate_across_chunks_and_tiles(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    monkeypatch.setattr("lexmill.operators.meetings._TERMS_PER_STRETCH", 100)
    monkeypatch.setattr("lexmill.operators.meetings._MEETINGS_PER_TILE", 300)
    texts = [text for *_, text in generate_corpus_lines(300, 9, vocabulary=40)] + [
        None,
        "",
        "one one",
    ]
    lines = table(session, "text string", [(text,) for text in texts])
    actual = {(a, b): weight for a, b, weight in rows_of(cooccurrences(lines, 3))}
    assert actual == count_cooccurrences(texts, 3)


@pytest.mark.parametrize("dimensions", [2, 64])
def test_term_vectors_match_feature_hashed_positive_pmi(spark, dimensions):
    texts = [text for *_, text in generate_corpus_lines(200, 6, vocabulary=120)]
    weights = count_cooccurrences(texts, 4)
    marginals = Counter()
    weights.update({(b, a): weight for (a, b), weight in weights.items()})
    for (term, _), weight in weights.items():
        marginals[term] += weight
    terms = table(spark, "term string", [(term,) for term in marginals])
    hashes = dict(terms.select("term", F.xxhash64(F.lit(0), "term")).collect())
    counts = Counter(" ".join(texts).split())
    total = sum(n**0.75 for n in marginals.values())
    expected = defaultdict(lambda: np.zeros(dimensions))
    for (term, context), weight in weights.items():
        pmi = math.log(weight / marginals[term] * total / marginals[context] ** 0.75)
        if counts[term] >= 10 and pmi > 0:
            value = math.copysign(pmi * math.log1p(weight), hashes[context])
            expected[term][hashes[context] % dimensions] += value

    lines = table(spark, "text string", [(text,) for text in texts])
    actual = dict(term_vectors(lines, EmbeddingConfig(dimensions=dimensions)).collect())
    assert actual.keys() == expected.keys() < marginals.keys()
    for term, vector in expected.items():
        unit_vector = vector / np.linalg.norm(vector)
        assert np.frombuffer(actual[term], np.float16) == pytest.approx(
            unit_vector, abs=1e-3
        )


def test_ties_break_lexicographically_across_matrix_products_in_a_bucket(spark):
    # Synthetic terms share an identical context, so all their similarities tie.
    tied_df = spark.range(10_000, 22_000).selectExpr(
        "concat('twin', id, ' cradle') AS text"
    )
    related = related_terms(tied_df, 2, EmbeddingConfig(min_count=1, bucket_terms=4000))
    rank_counts = (
        related.filter("term > 'twin10001'")
        .groupBy("related_rank", "related_term")
        .count()
    )
    assert rows_of(rank_counts) == [(1, "twin10000", 11_998), (2, "twin10001", 11_998)]
