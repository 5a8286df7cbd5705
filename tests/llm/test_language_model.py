"""Test language model scoring: exact counts, normalized probabilities and the gain from context."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm.bilinear import LogBilinear
from lexmill.llm.language_model import (
    END_TOKEN,
    TrainingConfig,
    fit_language_model,
    tokenize,
)
from tests.llm import made_up
from tests.support import rows_of

# Keep held_tokens low so that most token counts must be looked up through the join.
TRAINING_CONFIG = TrainingConfig(fan_out=8, batch_tokens=256, epochs=2, held_tokens=40)


def generate_sentences(seed, count):
    """Yield (doc_id, text) rows in which each subject is followed by its matching verb."""
    rng = random.Random(seed)
    for doc_id in range(count):
        parts = (
            f"Subject{n} verb{n} {made_up.generate_text(rng, 1)}"
            for n in rng.choices(range(6), k=30)
        )
        yield doc_id, " ".join(parts)


def tokenize_text(text):
    return [*made_up.lowercase_words(text), END_TOKEN]


@pytest.fixture(scope="module")
def training_rows():
    return [*generate_sentences(1, 500), *made_up.edge_case_texts()]


@pytest.fixture(scope="module")
def model(scattered, training_rows):
    return fit_language_model(
        made_up.create_texts_df(scattered, training_rows), TRAINING_CONFIG
    )


def test_scores_use_exact_token_counts(scattered, model, training_rows):
    counts = Counter(
        token for _, text in training_rows for token in tokenize_text(text)
    )
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))

    rows = [
        *generate_sentences(2, 20),
        *made_up.edge_case_texts(),
        (30, "never seen É é"),
    ]
    docs = made_up.with_conflicting_columns(
        made_up.create_texts_df(scattered, rows), "row", "rare", "score"
    )
    actual = rows_of(model.score(docs))
    texts = dict(rows)
    assert Counter(row[0] for row in actual) == Counter(doc_id for doc_id, _ in rows)
    for doc_id, n_tokens, n_known, base_score, score in actual:
        token_counts = [counts[token] for token in tokenize_text(texts[doc_id])]
        log_count_sum = sum(math.log10(n + 1) for n in token_counts)
        base_mass = counts.total() + len(counts) + 1
        assert (n_tokens, n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert base_score == pytest.approx(
            log_count_sum - len(token_counts) * math.log10(base_mass), rel=1e-10
        )
        tokens = tokenize(pa.array([texts[doc_id] or ""]))
        contexts, targets = model.symbols.examples(tokens, model.context)
        prob_per_count = (
            np.exp(model.network.log_probabilities(contexts, targets))
            / model.masses[targets]
        )
        assert score == pytest.approx(
            log_count_sum + np.log10(prob_per_count).sum(), rel=1e-5
        )


def test_token_probabilities_sum_to_one(model):
    counts = model.counts.toArrow()
    symbols = np.arange(len(model.masses))
    token_symbols = model.symbols.of(counts["token"].combine_chunks())
    unseen_symbols = model.symbols.numbering[model.symbols.n_own :]
    for context in ([0, 0, 0], [5, 60, 3]):
        log_probs = model.network.log_probabilities(
            np.tile(context, (len(symbols), 1)), symbols
        )
        prob_per_count = np.exp(log_probs) / model.masses
        total = (
            prob_per_count[token_symbols] @ (counts["n"].to_numpy() + 1)
            + prob_per_count[unseen_symbols].sum()
        )
        assert total == pytest.approx(1, abs=1e-5)


def test_word_order_affects_held_out_scores(scattered, model):
    rows = list(generate_sentences(3, 20))
    reversed_rows = [
        (-1 - doc_id, " ".join(text.split()[::-1])) for doc_id, text in rows
    ]
    scored = model.score(
        made_up.create_texts_df(scattered, rows + reversed_rows)
    ).collect()
    for row in scored:
        gain = (row.score - row.base_score) / row.n_tokens
        assert gain > 0.3 if row.doc_id >= 0 else gain < 0


def test_noise_contrastive_training_recovers_known_probabilities():
    rng = np.random.default_rng(0)
    true_probs = rng.dirichlet(np.ones(9), size=9)
    network = LogBilinear.untrained(
        np.arange(1.0, 10), context=1, dimensions=12, seed=0
    )
    for step in range(1500):
        contexts = rng.integers(0, 9, (256, 1))
        targets = (
            rng.random((256, 1)) > true_probs.cumsum(axis=1)[contexts[:, 0]]
        ).sum(axis=1)
        network.weights[:] += (
            0.01 * (1 - step / 1500) * network.gradient(contexts, targets, 3, rng)
        )
    contexts, targets = np.divmod(np.arange(81), 9)
    learned_probs = np.exp(network.log_probabilities(contexts[:, None], targets))
    assert learned_probs == pytest.approx(true_probs.ravel(), abs=0.03)


def test_model_fit_on_empty_input_has_no_known_tokens(spark):
    empty_df = made_up.create_texts_df(spark, [])
    model = fit_language_model(empty_df)
    assert model.score(empty_df).collect() == []
    [row] = model.score(made_up.create_texts_df(spark, [(1, "a b")])).collect()
    assert row == (1, 3, 0, 0, pytest.approx(-3 * math.log10(64**2)))
