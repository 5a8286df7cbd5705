"""Test the subword quality classifier on held-out texts and against its scoring formula."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm.quality_model import fit_quality_model
from tests.llm import made_up
from tests.support import rows_of, table


def examples(seed, count):
    """Yield (doc_id, text, label) rows, with every fourth text corrupted in one of three ways."""
    rng = random.Random(seed)
    corruptions = [
        lambda w: f"{w.upper()}!!",
        lambda w: f"{w} |",
        lambda w: " ".join([w] * 6),
    ]
    for doc_id in range(count):
        words = made_up.words(rng, rng.randint(20, 90))
        is_clean = doc_id % 4 > 0
        yield doc_id, " ".join(
            words if is_clean else map(corruptions[doc_id % 3], words)
        ), int(is_clean)


def fit(spark, rows, **options):
    docs = made_up.create_texts_df(
        spark, [row[:2] for row in rows] + made_up.edge_case_texts()
    )
    labels = [(n, label) for n, _, label in rows] + [
        (9000, 0),
        (9001, None),
        (None, 1),
        (-1, 1),
    ]
    return fit_quality_model(
        docs, table(spark, made_up.LABELS_SCHEMA, labels), steps=2000, **options
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, list(examples(1, 200)))


def test_classifies_held_out_texts(spark, model):
    scored = model.score(
        table(spark, f"{made_up.TEXTS_SCHEMA}, label int", examples(2, 120))
    ).collect()
    assert all((row.score >= 0.5) == row.label for row in scored)


def test_score_matches_softmax_of_projected_mean_embedding(spark, model):
    rows = [row[:2] for row in examples(3, 8)] + made_up.edge_case_texts()
    scored = model.score(
        made_up.with_conflicting_columns(made_up.create_texts_df(spark, rows), "score")
    ).collect()
    assert len(scored) == len(rows)
    for row in scored:
        [(buckets, weights)] = model.subwords.bags(pa.array([row.text or ""]))
        exp_logits = np.exp(
            model.output @ (weights @ model.embeddings[buckets]) + model.bias
        )
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), abs=1e-4)


def test_low_quality_suffix_lowers_score_of_long_text(spark, model):
    rng = random.Random(4)
    text = made_up.generate_text(rng, 5000) + " | ".join(made_up.words(rng, 40_000))
    assert model.score(made_up.create_texts_df(spark, [(1, text)])).first().score < 0.3


@pytest.mark.parametrize("bound", [{"max_documents": 0}, {"max_bytes": -1}])
def test_score_is_one_half_without_training_data(spark, bound):
    model = fit(spark, list(examples(1, 5)), **bound)
    assert rows_of(model.score(made_up.create_texts_df(spark, [(1, "a")]))) == [
        (1, "a", 0.5)
    ]
    assert model.score(made_up.create_texts_df(spark, [])).collect() == []
