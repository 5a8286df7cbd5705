"""Test n-best segmentation against exhaustive search and SentencePiece, and check round trips."""

import random
from collections import Counter

import pytest
import sentencepiece
from pyspark.sql import functions as F

from lexmill.llm.lattice import COST_UNIT, Vocabulary
from lexmill.llm.pieces import decode, encode, nth_best
from lexmill.llm.tables import piece_model_path, read_vocabulary
from tests.llm import made_up
from tests.support import rows_of, table


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary()


def segmentations(spark, texts, vocabulary, n):
    """Map each text to its n best segmentations as ranked (log probability, token IDs) pairs."""
    encoded_df = encode(table(spark, "text string", zip(texts)), vocabulary, n)
    scores = F.concat(F.array("log_prob"), F.col("alternatives.log_prob"))
    rows = encoded_df.select(
        "text", scores, F.array(*map(nth_best, range(n)))
    ).collect()
    return {text: list(zip(scores, paths)) for text, scores, paths in rows}


def test_n_best_matches_exhaustive_search(spark, vocabulary):
    byte_ids = vocabulary.byte_ids.tolist()
    vocab_entries = enumerate(vocabulary.spellings.to_pylist())
    piece_to_id = {
        piece.decode(): piece_id
        for piece_id, piece in vocab_entries
        if piece_id > max(byte_ids)
    }

    def enumerate_paths(text):
        if not text:
            return [[]]
        edges = [
            ([piece_to_id[text[:n]]], n)
            for n in range(1, len(text) + 1)
            if text[:n] in piece_to_id
        ]
        if text[0] not in piece_to_id:
            edges.append(([byte_ids[byte] for byte in text[0].encode()], 1))
        return [
            [*first, *rest] for first, n in edges for rest in enumerate_paths(text[n:])
        ]

    texts = [
        "a",
        "7",
        "in in in",
        "the rain\nin",
        "größe ꙮ it",
        "a" * 10,
        "  x  ",
        "\U0001f9ed",
    ]
    for text, ranked in segmentations(spark, texts, vocabulary, 6).items():
        scores = {
            tuple(p): -vocabulary.costs[p].sum() * COST_UNIT
            for p in enumerate_paths(f" {text}")
        }
        assert [score for score, _ in ranked] == pytest.approx(
            sorted(scores.values())[:-7:-1]
        )
        assert all(scores[tuple(ids)] == pytest.approx(score) for score, ids in ranked)
        assert len({tuple(ids) for _, ids in ranked}) == len(ranked)


def test_unigram_ranking_matches_sentencepiece(spark, vocabulary, tmp_path):
    model = pytest.importorskip("sentencepiece.sentencepiece_model_pb2").ModelProto()
    with open(piece_model_path(), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece, cost in zip(model.pieces, vocabulary.costs):
        piece.score = -cost * COST_UNIT
    path = tmp_path / "unigram.model"
    path.write_bytes(model.SerializeToString())
    unigram = Vocabulary.load(str(path))
    processor = sentencepiece.SentencePieceProcessor(str(path))

    rng = random.Random(1)
    texts = [
        made_up.generate_text(rng, 12, language) + ", the end."
        for language in made_up.SYLLABLES
    ]
    for text, ranked in segmentations(spark, texts, unigram, 8).items():
        paths = processor.nbest_encode(text, nbest_size=8)
        expected = [-unigram.costs[ids].sum() * COST_UNIT for ids in paths]
        assert [score for score, _ in ranked] == pytest.approx(expected, abs=1e-3)
        assert ranked[0][1] == processor.encode(text)


def test_segmentations_decode_to_original_text(spark, vocabulary):
    rows = [
        *made_up.edge_case_texts(),
        (1, " <s> leading  and trailing "),
        (2, "a" * 20_000),
    ]
    docs = made_up.with_conflicting_columns(
        made_up.create_texts_df(spark, rows), "ids", "round_trip"
    )
    encoded_df = encode(docs, vocabulary, 3).cache()
    expected = Counter((doc_id, text or "", True, "my key") for doc_id, text in rows)
    for rank in (0, 2):
        nth_best_df = encoded_df.withColumn(
            "ids", F.coalesce(nth_best(rank), "ids")
        ).drop("text")
        decoded_df = decode(nth_best_df, vocabulary).select(
            "doc_id", "text", "round_trip", "key"
        )
        assert Counter(rows_of(decoded_df)) == expected
    empty_text_df = encoded_df.filter("coalesce(text, '') = ''").select(
        "ids", "log_prob", "alternatives"
    )
    assert empty_text_df.collect() == [([], 0, [])] * 2
    processor = sentencepiece.SentencePieceProcessor(piece_model_path())
    assert processor.decode(encoded_df.filter("doc_id = 1").first().ids) == rows[-2][1]
    encoded_df.unpersist()


def test_decode_skips_null_control_and_out_of_range_ids(spark, vocabulary):
    word_id = vocabulary.spellings.to_pylist().index(b" the")
    invalid_utf8_id = int(vocabulary.byte_ids[200])
    rows = [
        (0, None),
        (1, [1, word_id, None, -5, 99_999, word_id, 2]),
        (2, [invalid_utf8_id]),
    ]
    decoded_df = decode(table(spark, "n int, ids array<bigint>", rows), vocabulary)
    assert rows_of(decoded_df.select("n", "text")) == [
        (0, ""),
        (1, "the the"),
        (2, "�"),
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        decode(
            encode(made_up.create_texts_df(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )
