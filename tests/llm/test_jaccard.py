"""Test the Jaccard join against brute force, and the LSH forest against its target recall."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm import jaccard
from lexmill.llm.arrays import mix64, lengths_to_offsets, run_start_mask
from lexmill.llm.forest import LSHForest
from lexmill.llm.jaccard import drop_near_duplicates, jaccard_join
from lexmill.llm.tiles import Tiles
from tests.llm import made_up


def expected_classes(rows, threshold=0.8):
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        for words in (made_up.lowercase_words(text) for _, text in rows)
    ]
    pairs = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and len(a & b) / len(a | b) >= threshold
    ]
    return made_up.compute_equivalence_classes([doc_id for doc_id, _ in rows], pairs)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(4)
    texts = [made_up.generate_text(rng, rng.randint(1, 80)) for _ in range(40)]
    template = made_up.generate_text(rng, 110)
    passage = made_up.generate_text(rng, 60)
    texts += [
        made_up.insert_words(rng, template, ["edit"] * rng.randint(0, 3))
        for _ in range(90)
    ]
    texts += [
        f"{passage} {made_up.generate_text(rng, rng.randint(3, 40))}" for _ in range(40)
    ]
    chain = [f"link{n}" for n in range(300)]
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 160, 8)]
    # One pair exactly at the similarity threshold and one just below it.
    texts += [" ".join(f"at{n}" for n in range(length)) for length in (84, 104)]
    texts += [" ".join(f"below{n}" for n in range(length)) for length in (83, 104)]
    texts += ["Two  Words", "two words\n", *[texts[0]] * 70]
    ids = rng.sample(range(-50, 2000), len(texts))
    edge_cases = made_up.edge_case_texts()
    return [
        *zip(ids, texts),
        *edge_cases,
        (9100, edge_cases[7][1] + " more"),
        (9101, None),
        (ids[1], "other"),
    ]


def test_classes_and_link_counts_match_brute_force(scattered, corpus):
    docs = made_up.with_conflicting_columns(
        made_up.create_texts_df(scattered, corpus), "fingerprint", "kept"
    )
    actual = jaccard_join(docs, block_rows=16).collect()
    assert Counter(row[:3] for row in actual) == Counter(expected_classes(corpus))
    assert all(row.kept == (row.doc_id == row.class_id) for row in actual)


def test_deduplication_keeps_one_row_per_class_and_preserves_columns(spark, corpus):
    docs = made_up.with_conflicting_columns(
        made_up.create_texts_df(spark, corpus), "fingerprint", "component"
    )
    deduplicated_df = drop_near_duplicates(docs, LSHForest(threshold=0.6))
    classes = expected_classes(corpus, threshold=0.6)
    expected = {
        row for row, (doc_id, class_id, _) in zip(corpus, classes) if doc_id == class_id
    }
    rows = deduplicated_df.collect()
    assert Counter(row[:2] for row in rows) == Counter(expected)
    assert deduplicated_df.dtypes == docs.dtypes and {
        row.fingerprint for row in rows
    } == {"my fingerprint"}


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    tiled_row_counts = []
    map_tiles = jaccard.map_tiles

    def map_tiles_spy(df, *args):
        tiled_row_counts.append(df.filter("blocks > 0").count())
        return map_tiles(df, *args)

    monkeypatch.setattr(jaccard, "map_tiles", map_tiles_spy)
    template = made_up.generate_text(random.Random(1), 100)
    docs = made_up.create_texts_df(
        spark, [(n, f"{template} visitor{n}") for n in range(5000)]
    )
    counts_df = jaccard_join(docs, block_rows=64).groupBy("class_id", "n_links").count()
    assert counts_df.collect() == [(0, 4999, 5000)] and sum(tiled_row_counts) < 100


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(made_up.create_texts_df(spark, [])).collect() == []


def find_candidate_pairs(forest, n_pairs):
    """Return the forest's candidate recall on pairs of sets with Jaccard similarity exactly 0.8."""
    elements = np.arange(n_pairs)[:, None] * 100 + np.r_[0:90, 10:100]
    signatures = forest.sign(
        mix64(elements.ravel()), lengths_to_offsets([90] * 2 * n_pairs)
    )
    keys = np.arange(2 * n_pairs).repeat(forest.trees)
    columns = [
        keys,
        signatures["subtrees"].flatten(),
        signatures["signature"].take(keys),
    ]
    leaves = pa.record_batch(columns, ["key", "group", "signature"]).sort_by("group")
    starts = np.flatnonzero(run_start_mask(leaves["group"].to_numpy()))
    edges = forest.walk(Tiles(leaves, np.append(starts, len(leaves))))
    assert (edges["a"].to_numpy() // 2 == edges["b"].to_numpy() // 2).all()
    return len(set(edges["a"].to_numpy() // 2)) / n_pairs


def test_uses_longest_prefixes_that_meet_target_recall():
    forest = LSHForest(recall=0.9, trees=6, neighbours=0)
    expected_recall = forest.chance_to_meet(forest.prefixes)
    assert forest.chance_to_meet(forest.prefixes + 1) < 0.9 <= expected_recall
    assert find_candidate_pairs(forest, 4000) == pytest.approx(
        expected_recall, rel=0.02
    )
    assert LSHForest(recall=0.99, trees=6).prefixes.sum() < forest.prefixes.sum()


def test_shorter_prefixes_for_isolated_leaves_increase_recall():
    assert find_candidate_pairs(LSHForest(recall=0.9, trees=6), 4000) > 0.94
    assert find_candidate_pairs(LSHForest(), 4000) == 1


def test_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        LSHForest(threshold=0.1, trees=2)
