"""Tests for the vectorized text kernels against pure Python reference implementations."""

from collections import Counter
from itertools import pairwise

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmill.llm.batches import CHUNK_BYTES, iter_chunks
from lexmill.llm.selections import sample_labelled_texts, split_by_bitmap_filter
from lexmill.llm.words import split_letter_words, split_words
from tests.llm import made_up
from tests.support import rows_of, table

TEXTS_STRATEGY = st.lists(
    st.text("abÉ漢\U0001f642. \t\n\x0b\x0c\r\x1c\x00 ", max_size=30), max_size=6
)


def decode_words(words):
    vocabulary = words.vocabulary.to_pylist()
    return [
        [vocabulary[i] for i in words.ids[start:end]]
        for start, end in pairwise(words.offsets)
    ]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_splits_words_on_ascii_whitespace(texts):
    words = split_words(pa.array(["skipped", *texts])[1:])
    assert decode_words(words) == list(map(made_up.split, texts))
    assert len(set(words.hashes())) == len(words.vocabulary)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_ngram_hashes_are_consistent_and_collision_free(texts):
    words = split_words(pa.array(texts, pa.string()))
    seen = set()
    for order, (hashes, offsets) in zip((2, 4), words.character_ngrams((2, 4))):
        for word, (start, end) in zip(words.vocabulary.to_pylist(), pairwise(offsets)):
            ngrams = [f" {word} "[i : i + order] for i in range(len(word) + 3 - order)]
            seen.update(zip(ngrams, hashes[start:end], strict=True))
    assert (
        len(seen)
        == len({ngram for ngram, _ in seen})
        == len({digest for _, digest in seen})
    )


def test_split_letter_words_lowercases_and_drops_digits_and_punctuation():
    words = split_letter_words(pa.array(["“Éa”—B2c, ДА!", "12", ""]))
    assert decode_words(words) == [["éa", "b", "c", "да"], [], []]


def test_iter_chunks_preserves_rows_and_limits_chunk_size():
    texts = ["a" * (CHUNK_BYTES // 3)] * 7 + ["b" * 2 * CHUNK_BYTES, ""]
    chunks = list(iter_chunks(pa.array(texts)))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(len(chunk) == 1 or chunk.nbytes <= CHUNK_BYTES for chunk in chunks)


def test_bitmap_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = table(spark, "key bigint", [(None,), *zip(range(5000))])
    candidates, unmatched = map(
        rows_of, split_by_bitmap_filter(df, df.filter("key < 50 OR key IS NULL"), "key")
    )
    assert Counter(candidates + unmatched) == Counter(rows_of(df))
    assert set(candidates) >= {(None,), *zip(range(50))} and len(candidates) < 55


def test_labelled_sample_is_bounded_and_independent_of_partitioning(spark):
    docs_df = made_up.create_texts_df(spark, [(n // 2, f"text {n}") for n in range(60)])
    labels_df = table(
        spark,
        made_up.LABELS_SCHEMA,
        [(n // 2, n % 2) for n in range(200)] + [(1, None)],
    )
    sample = rows_of(sample_labelled_texts(docs_df, labels_df, 10))
    assert len(sample) == 10 and all(
        row[1:] == (0.5, f"text {2 * row[0]}") for row in sample
    )
    assert sample == rows_of(
        sample_labelled_texts(docs_df.coalesce(1), labels_df.repartition(5), 10)
    )
