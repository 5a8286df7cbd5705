"""Test the built-in queries on full tables, against reference SQL or on their held-out folds."""

import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lexmill.llm import queries
from tests import brute_force
from tests.llm import made_up
from tests.support import assert_same_table, rows_of, run_sql


def in_fold(doc_id, fold, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds == fold


def read_rows_by_id(data_dir, name):
    return {row["doc_id"]: row for row in brute_force.read(data_dir, name)}


def rewritten(source_dir, target_dir, name, transform):
    original = pq.read_table(f"{source_dir}/{name}.parquet")
    transformed = pa.Table.from_pylist(transform(original.to_pylist()), original.schema)
    pq.write_table(transformed, target_dir / f"{name}.parquet")
    return str(target_dir)


def make_row_duplicator(key):
    return lambda rows: rows + [row | {key: -1 - row[key]} for row in rows[:20]]


@pytest.mark.parametrize(
    ("query", "name", "key"),
    [
        (queries.near_duplicate_texts, "documents", "doc_id"),
        (queries.near_duplicate_vectors, "embeddings", "vec_id"),
        (queries.archived_pages, "pages", "page_id"),
    ],
)
def test_query_matches_reference_sql(spark, medium_dir, tmp_path, query, name, key):
    data_dir = rewritten(medium_dir, tmp_path, name, make_row_duplicator(key))
    reference_sql = getattr(queries, f"{query.__name__.upper()}_SQL")
    assert_same_table(
        query(spark, data_dir).toArrow(), run_sql(data_dir, reference_sql)
    )


def test_empty_pages_table_returns_no_rows(spark, small_dir, tmp_path):
    data_dir = rewritten(small_dir, tmp_path, "pages", lambda _: [])
    assert queries.archived_pages(spark, data_dir).collect() == []


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    docs = read_rows_by_id(medium_dir, "documents")
    rows = queries.document_languages(spark, medium_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: in_fold(n, 2, 4) for n in docs
    }
    correct = [
        row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out
    ]
    assert np.mean(correct) > 0.98


@pytest.mark.parametrize(
    ("query", "kind"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, kind
):
    labels = read_rows_by_id(medium_dir, "labels")
    rows = rows_of(query(spark, medium_dir))
    assert [row[:2] for row in rows] == [
        (n, in_fold(n, 0, 5)) for n in range(len(rows))
    ]
    predictions = [
        (n, predicted) for n, held_out, _, predicted in rows if held_out and n in labels
    ]
    assert (
        np.mean([labels[n][kind] == predicted for n, predicted in predictions]) > 0.95
    )

    def flip_held_out_labels(label_rows):
        return [
            row | {kind: row[kind] ^ in_fold(row["doc_id"], 0, 5)} for row in label_rows
        ]

    rewritten(medium_dir, tmp_path, "documents", list)
    rerun_rows = rows_of(
        query(spark, rewritten(medium_dir, tmp_path, "labels", flip_held_out_labels))
    )
    assert [row[2] for row in rerun_rows] == pytest.approx([row[2] for row in rows])


def test_language_model_outperforms_baseline_on_held_out_texts(spark, small_dir):
    docs = read_rows_by_id(small_dir, "documents")
    lengths = {n: len(made_up.split(doc["text"])) + 1 for n, doc in docs.items()}
    rows = queries.language_model_scores(spark, small_dir).collect()
    train_tokens = sum(length for n, length in lengths.items() if not in_fold(n, 2, 7))
    assert {row.doc_id: row.n_tokens for row in rows} == lengths
    assert {row.train_tokens for row in rows} == {train_tokens}
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0


def test_rules_reject_low_quality_and_keep_high_quality_texts(spark, medium_dir):
    labels = read_rows_by_id(medium_dir, "labels")
    for row in queries.rule_verdicts(spark, medium_dir).collect():
        assert row.base_failed == (
            row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words
        )
        if row.doc_id in labels:
            assert row.kept == (
                labels[row.doc_id]["quality"] == 1 and not row.base_failed
            )


def test_every_document_is_encoded_and_scheduled(spark, small_dir):
    ids = sorted(read_rows_by_id(small_dir, "documents"))
    encoded_df = queries.piece_encodings(spark, small_dir).select(
        "doc_id", "round_trip"
    )
    assert rows_of(encoded_df) == [(doc_id, True) for doc_id in ids]
    id_by_position = {
        r.position: r.doc_id for r in queries.source_mixture(spark, small_dir).collect()
    }
    assert sorted(id_by_position.values()) == ids
