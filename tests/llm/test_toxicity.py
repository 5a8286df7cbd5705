"""Test weak supervision with simulated voters (labeling functions) and synthetic toxic texts."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm.label_model import VoteCounts, fit_label_model
from lexmill.llm.toxicity import fit_toxicity_model
from lexmill.llm.voters import DEFAULT_VOTERS, compute_vote_masks
from tests.llm import made_up
from tests.support import table

SCHEMA = f"{made_up.TEXTS_SCHEMA}, label int"
SLANG = [f"grubnik{suffix}" for suffix in ("", "s", "ov", "ish", "ette")]


def examples(seed, count, sample_toxic_words):
    rng = random.Random(seed)
    for doc_id in range(count):
        text = made_up.generate_text(rng, rng.randint(10, 120))
        is_toxic = doc_id % 5 == 0
        yield doc_id, made_up.insert_words(
            rng, text, sample_toxic_words(rng) if is_toxic else []
        ), int(is_toxic)


def accuracy(model, spark, rows):
    scored = model.score(table(spark, SCHEMA, rows)).collect()
    return np.mean([(row.score >= 0.5) == row.label for row in scored])


def test_label_model_recovers_accuracies_and_correlated_voter_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.array(
        [[0.01, 0.02, 0.05, 0.02, 0.2, 0], [0.7, 0.5, 0.6, 0.4, 0.5, 0]]
    )
    votes = rng.random((len(true_labels), 6)) < vote_rates[true_labels.astype(int)]
    votes[:, 5] = votes[:, 4] ^ (rng.random(len(true_labels)) < 0.02)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    vote_counts = VoteCounts(patterns, counts, np.zeros((2, len(patterns))))
    model = fit_label_model(vote_counts, np.ones(6))

    assert model.priors[1] == pytest.approx(0.2, abs=0.01)
    assert model.accuracies(vote_counts) == pytest.approx(
        [true_labels[v].mean() for v in votes.T], abs=0.02
    )
    assert model.parents.tolist() == [0, 1, 2, 3, 4, 4]
    assert (
        model.correlations(vote_counts)[4, 5] > 0.9
        and abs(model.correlations(vote_counts)[0, 1]) < 0.03
    )
    two_vote_patterns = np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]], bool)
    correlated_posterior, independent_posterior = model.posterior(two_vote_patterns)
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_voters_match_whole_words_and_phrases():
    expected_voters = {
        "You're such an IDIOT!": {"stupidity", "name_calling"},
        "“Scum”, he said. Shut up.": {"disgust", "dismissal"},
        "sh!t happens": {"masked_swearing"},
        "A foolproof dumbbell, thanks.": {"courtesy"},
        "": set(),
    }
    for text, mask in zip(
        expected_voters,
        compute_vote_masks(DEFAULT_VOTERS, pa.array(list(expected_voters))),
    ):
        assert {
            v.name for bit, v in enumerate(DEFAULT_VOTERS) if mask >> bit & 1
        } == expected_voters[text]


def test_classifier_generalizes_beyond_voters_without_labels(spark):
    rows = examples(1, 1500, lambda rng: rng.choices(made_up.INSULTS + SLANG, k=6))
    model = fit_toxicity_model(table(spark, SCHEMA, rows).repartition(3))
    assert (
        accuracy(model, spark, examples(2, 200, lambda r: r.sample(made_up.INSULTS, 4)))
        > 0.97
    )
    assert accuracy(model, spark, examples(3, 200, lambda r: r.sample(SLANG, 3))) > 0.97


def test_labels_add_voters_for_out_of_lexicon_toxic_terms(scattered):
    rows = list(examples(4, 600, lambda rng: rng.choices(SLANG[:4], k=3)))
    edge_cases = made_up.edge_case_texts()
    docs = made_up.create_texts_df(scattered, [row[:2] for row in rows] + edge_cases)
    docs = made_up.with_conflicting_columns(docs, "votes", "label", "score")
    labels = [(n, label) for n, _, label in rows[:150]] + [
        (9000, 0),
        (9001, None),
        (None, 1),
    ]
    model = fit_toxicity_model(docs, table(scattered, made_up.LABELS_SCHEMA, labels))
    assert accuracy(model, scattered, examples(5, 200, lambda _: SLANG[3:])) == 1

    scored = model.score(docs.filter("doc_id >= 9000 OR doc_id IS NULL")).collect()
    assert len(scored) == len(edge_cases) and all(
        0 <= row.score < 0.1 for row in scored
    )
    text_with_toxic_suffix = f"{edge_cases[7][1]} {' '.join(SLANG * 12)}"
    assert accuracy(model, scattered, [(1, text_with_toxic_suffix, 1)]) == 1


def test_model_fit_on_empty_input_predicts_non_toxic(spark):
    empty_df = table(spark, SCHEMA, [])
    model = fit_toxicity_model(empty_df, empty_df)
    assert (
        model.score(empty_df).collect() == []
        and accuracy(model, spark, [(1, "kalo", 0)]) == 1
    )
