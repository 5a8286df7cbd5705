"""Test the language identification Bloom filters on held-out texts and against exact n-gram sets."""

import random

import numpy as np
import pyarrow as pa
import pytest

from lexmill.llm.languages import BloomFilterConfig, fit_language_filters
from tests.llm import made_up
from tests.support import rows_of, table

SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def filters(spark):
    rng = random.Random(3)
    rows = [
        (lang, made_up.generate_text(rng, 80, lang))
        for lang in ["aa", *made_up.SYLLABLES] * 20
    ]
    mislabelled = [
        ("bb", made_up.generate_text(rng, 80, "aa")),
        (None, "qqq qqq"),
        ("cc", None),
    ]
    return fit_language_filters(table(spark, SCHEMA, rows + mislabelled).repartition(3))


def test_identifies_language_of_held_out_texts(spark, filters):
    rng = random.Random(4)
    rows = [
        (lang, made_up.generate_text(rng, 3, lang).title())
        for lang in [*made_up.SYLLABLES] * 30
    ]
    mixed_language_text = (
        made_up.generate_text(rng, 3000, "aa")
        + " "
        + made_up.generate_text(rng, 9000, "cc")
    )
    predictions = filters.identify(
        table(spark, SCHEMA, [*rows, ("cc", mixed_language_text)])
    ).collect()
    assert all(
        row.lang_pred == row.lang and 0.5 < row.score <= 1 for row in predictions
    )


def test_handles_edge_case_texts(spark, filters):
    rows = made_up.edge_case_texts()
    docs = made_up.with_conflicting_columns(
        made_up.create_texts_df(spark, rows), "score", "lang_pred"
    )
    predictions = filters.identify(docs).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (made_up.SYLLABLES if has_letter else ["und"])
        assert 0 <= row.score <= has_letter and row.key == "my key"


def test_corrects_for_false_positives_with_more_than_eight_languages(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    lexicons = [
        ["".join(rng.choices(letters, k=6)) for _ in range(300)] for _ in range(11)
    ]
    rows = [(f"l{index:02}", " ".join(words)) for index, words in enumerate(lexicons)]
    undersized_filters = fit_language_filters(
        table(spark, SCHEMA, rows), BloomFilterConfig((5,), slot_bits=11)
    )
    assert undersized_filters.false_positive_rates.min() > 0.4
    coverage = undersized_filters.coverage(
        pa.array([" ".join(lexicons[9] + lexicons[2][:100])])
    )[:, 0]
    expected = 0.75 * (np.arange(11) == 9) + 0.25 * (np.arange(11) == 2)
    assert coverage == pytest.approx(expected, abs=0.08)


def test_retains_rare_ngrams_of_high_resource_language(spark):
    # Synthetic text: one word occurs once among more than a million n-grams.
    rows = [("aa", "banana " * 1000)] * 80 + [("aa", "quixotry"), ("bb", "mellow")]
    filters = fit_language_filters(table(spark, SCHEMA, rows))
    assert filters.coverage(pa.array(["quixotry"]))[:, 0] == pytest.approx([1, 0])


def test_filter_size_scales_with_ngram_count(spark):
    # Synthetic words of random letters, with enough n-grams to saturate the smallest filters.
    rng = random.Random(6)
    words = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(30_000)
    ]
    filters = fit_language_filters(table(spark, SCHEMA, [("aa", " ".join(words))]))
    assert filters.coverage(pa.array(words)).min() == pytest.approx(1)
    assert filters.false_positive_rates.max() < 0.05


def test_language_is_undetermined_without_training_data(spark):
    empty_df = table(spark, SCHEMA, [])
    filters = fit_language_filters(empty_df)
    assert filters.identify(empty_df).collect() == []
    assert rows_of(filters.identify(table(spark, "text string", [("a",)]))) == [
        ("a", "und", 0)
    ]
