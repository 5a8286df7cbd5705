"""Test the pipeline end to end on a synthetic corpus with records targeting each stage."""

import random
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from lexmill.llm.pieces import decode
from lexmill.llm.tables import read_table, read_vocabulary
from lexmill.plans.scratch import materialize
from tests.llm import made_up
from tests.support import arrow_table, rows_of

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
TOXIC = range(300, 360)
FOREIGN = range(400, 403)
COPIES = range(500, 540)


def write_corpus(output_dir, docs, labels):
    pq.write_table(
        arrow_table(DOCUMENTS_SCHEMA, docs), output_dir / "documents.parquet"
    )
    pq.write_table(
        arrow_table("doc_id bigint, toxic int", labels), output_dir / "labels.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    rng = random.Random(7)
    languages = list(made_up.SYLLABLES)
    texts = {
        n: made_up.generate_text(rng, 120, languages[n % 3]) for n in range(TOXIC.stop)
    }
    texts |= {
        n: made_up.insert_words(rng, texts[n], rng.sample(made_up.INSULTS, 3))
        for n in TOXIC
    }
    texts |= {
        n: made_up.insert_words(rng, texts[n % 6], ["edit"] * (n % 2)) for n in COPIES
    }
    sources = ["hot"] * 7 + ["b", "c", None]
    docs = [(n, text, languages[n % 3], sources[n % 10]) for n, text in texts.items()]
    docs += [(n, f"qqxw wxqq jjq{n}", None, "b") for n in FOREIGN]
    docs += [(*row, None, None) for row in made_up.edge_case_texts()]
    labels = [(n, int(n in TOXIC)) for n in range(0, TOXIC.stop, 2)] + [(1, None)]
    return write_corpus(tmp_path_factory.mktemp("corpus"), docs, labels)


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    docs = read_table(spark, data_dir, "documents")
    stage_dfs = [
        made_up.with_conflicting_columns(
            docs, "score", "lang_pred", "selected", "position", "ids"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    return stage_dfs


def test_each_stage_drops_expected_rows(outputs):
    ids = [
        Counter(row.doc_id for row in docs.select("doc_id").collect())
        for docs in outputs
    ]
    assert ids[0] - ids[1] == Counter(TOXIC)
    assert ids[1] - ids[2] == Counter([*FOREIGN, 9000, 9001, 9002, 9003, 9005, 9006])
    assert ids[2] - ids[3] == Counter([*COPIES, 9050])
    assert ids[4] < ids[3] and ids[4] == ids[5]


def test_filter_stages_preserve_schema_and_row_values(outputs):
    originals = {row.doc_id: row for row in outputs[0].collect()}
    for docs in outputs[1:-1]:
        assert docs.dtypes == outputs[0].dtypes
        assert all(row == originals[row.doc_id] for row in docs.collect())


def test_mixing_downsamples_dominant_source_and_interleaves(outputs):
    before, after = (
        dict(docs.groupBy("source").count().collect()) for docs in outputs[3:5]
    )
    assert after["hot"] < 0.7 * before["hot"] and after | {"hot": 0} == before | {
        "hot": 0
    }
    files = sorted(outputs[4].inputFiles())
    source_order = [
        source for file in files for source in pq.read_table(file)["source"].to_pylist()
    ]
    first_half_counts = Counter(source_order[: len(source_order) // 2])
    assert all(
        abs(first_half_counts[source] - n / 2) < 8 for source, n in after.items()
    )


def test_run_encodes_retained_documents(spark, data_dir, outputs):
    decoded_df = decode(corpus_pipeline.run(spark, data_dir), read_vocabulary())
    assert rows_of(decoded_df.select("doc_id", "text")) == rows_of(
        outputs[4].select("doc_id", "text")
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [])).collect() == []
