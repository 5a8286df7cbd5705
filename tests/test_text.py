"""Test tokenization rules, word count and the inverted index against hand-computed results."""

import pytest
from pyspark.sql import functions as F

from lexmill.functions.text import DEFAULT_RULES, UNICODE_RULES, TermRules
from lexmill.operators.counts import word_count
from lexmill.operators.index import (
    build_blocked_index,
    inverted_index,
    posting_blocks,
    merge_posting_blocks,
)
from lexmill.operators.phrases import phrase_counts
from lexmill.queries.corpus import PHRASE_COUNTS_SQL
from lexmill.sources.tables import load
from tests.support import (
    assert_same_table,
    generate_corpus_lines,
    measure_io_bytes,
    get_metric_values,
    rows_of,
    run_sql,
    steps_of_writes,
    table,
)


def evaluate(spark, column_fn, text):
    return spark.range(1).select(column_fn(F.lit(text).cast("string"))).first()[0]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("The QUICK, quick fox!", "quick quick fox"),
        ("don't e-mail foo_bar", "don mail foo bar"),
        ("canción niño straße über", "canci stra ber"),
        ("2024 3.14 abc123", "2024 abc123"),
        ("they were not there", "were there"),
        ("İSTANBUL \N{KELVIN SIGN}elvin", "stanbul kelvin"),
        ("", ""),
    ],
)
def test_default_rules_extract_terms(spark, text, expected):
    assert evaluate(spark, DEFAULT_RULES.terms, text) == expected.split()


def test_unicode_terms_are_not_split_or_normalized(spark):
    decomposed = "cancio\N{COMBINING ACUTE ACCENT}n"
    text = f"Canción {decomposed} ΟΔΟΣ zero\N{ZERO WIDTH SPACE}width 日本語 añ the"
    expected = ["canción", decomposed, "οδος", "zero", "width", "日本語"]
    assert evaluate(spark, UNICODE_RULES.terms, text) == expected


@pytest.mark.parametrize("language", ["tr", "lt"])
def test_lowercasing_ignores_jvm_locale(spark, language):
    locale_cls = spark._jvm.java.util.Locale
    original_locale = locale_cls.getDefault()
    df = table(spark, "text string", [("TITLE é Ì",)]).repartition(2)
    normalized = df.select(
        DEFAULT_RULES.normalize("text"), UNICODE_RULES.tokens("text")
    )
    locale_cls.setDefault(locale_cls.forLanguageTag(language))
    try:
        assert normalized.first() == ("title    ", ["title", "é", "ì"])
    finally:
        locale_cls.setDefault(original_locale)


def test_normalize_replaces_each_separator_code_point_with_a_space_and_is_idempotent(
    spark,
):
    normalized = evaluate(
        spark, DEFAULT_RULES.normalize, " A\N{GRINNING FACE}\N{KELVIN SIGN}İ,\t9 "
    )
    assert normalized == " a ki   9 "
    assert evaluate(spark, DEFAULT_RULES.normalize, normalized) == normalized


def test_invalid_term_rules_are_rejected():
    with pytest.raises(ValueError, match="min_length"):
        TermRules(min_length=0)
    with pytest.raises(TypeError, match="stop_words"):
        TermRules(stop_words="the")
    with pytest.raises(ValueError, match="lower case"):
        TermRules(stop_words=["The"])


def test_word_count_accepts_custom_column_and_rules(spark):
    posts = table(spark, "body string", [("To be or not to be",), (None,), ("be",)])
    assert rows_of(word_count(posts, "body")) == []
    assert rows_of(word_count(posts, "body", TermRules({"or"}, min_length=2))) == [
        ("be", 3),
        ("not", 1),
        ("to", 2),
    ]
    assert rows_of(word_count(posts, "body", TermRules(stop_words=()))) == [("not", 1)]


def test_inverted_index_accepts_custom_columns_and_rules(spark):
    posts = table(
        spark, "number int, body string", [(2, "ox ox"), (10, "ox cow"), (None, "hen")]
    )
    index = inverted_index(posts, "number", "body", TermRules(["cow"], min_length=2))
    assert rows_of(index) == [("hen", []), ("ox", ["10", "2"])]


def test_splitting_common_terms_bounds_row_size_and_preserves_postings(
    scattered, awkward_dir
):
    null_id_records = table(
        scattered, "doc_records", [("s", n, None, "stray") for n in range(30)]
    )
    records = load(scattered, awkward_dir, "doc_records").union(null_id_records)
    blocks = build_blocked_index(records, split_above=20, block_size=20)
    assert blocks.agg(F.max(F.size("doc_ids"))).first()[0] == 20
    assert {row.is_split for row in blocks.collect()} == {True, False}
    assert rows_of(merge_posting_blocks(blocks)) == rows_of(inverted_index(records))


@pytest.mark.parametrize("split_above", [20, 3000, 1_000_000])
def test_index_scans_input_once_for_any_split_threshold(scattered, split_above):
    rows_read = scattered.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    records = scattered.range(5000).selectExpr(
        "id AS doc_id", "'common rare' || id % 500 AS text"
    )
    blocks = build_blocked_index(
        records.mapInArrow(count_rows, records.schema), split_above=split_above
    )
    postings = dict(merge_posting_blocks(blocks).collect())
    assert (
        postings.pop("common") == sorted(map(str, range(5000))) and len(postings) == 500
    )
    assert blocks.filter("is_split").count() == (2 if split_above < 5000 else 0)
    assert rows_read.value == 5000


def test_common_term_detection_scans_only_sampled_records(spark):
    records = spark.range(20_000).selectExpr("id AS doc_id", "'common' AS text")
    with steps_of_writes() as plan_nodes:
        blocks = build_blocked_index(records)
    assert (
        0 < sum(get_metric_values(plan_nodes, "Scan parquet ", "numOutputRows")) < 200
    )
    assert rows_of(merge_posting_blocks(blocks)) == [
        ("common", sorted(map(str, range(20_000))))
    ]


def test_splitting_common_terms_preserves_posting_blocks(scattered, awkward_dir):
    records = load(scattered, awkward_dir, "doc_records")
    split_blocks = posting_blocks(records, 7, split_above=30)
    assert rows_of(split_blocks) == rows_of(posting_blocks(records, 7))


def test_word_count_and_index_share_a_vocabulary(spark, small_dir):
    records = load(spark, small_dir, "doc_records")
    counts = dict(rows_of(word_count(records)))
    index = dict(rows_of(inverted_index(records)))
    assert counts.keys() == index.keys()
    assert all(len(index[term]) <= n for term, n in counts.items())


def test_phrase_counts_are_independent_of_line_wrapping(scattered):
    words = "red fox of red fox and red hen on red hen".split()

    def count_phrases_at_width(width):
        lines = [
            " ".join(words[start : start + width])
            for start in range(0, len(words), width)
        ]
        rows = [
            ("f", 5 * n + gap, "" if gap else x)
            for n, x in enumerate(lines)
            for gap in (0, 1)
        ]
        return rows_of(
            phrase_counts(table(scattered, "corpus_lines", rows), min_count=1)
        )

    assert (
        count_phrases_at_width(1)
        == count_phrases_at_width(3)
        == count_phrases_at_width(99)
    )
    assert count_phrases_at_width(2) == [
        ("fox and red", 3, 1, 1),
        ("fox of red", 3, 1, 1),
        ("hen on red", 3, 1, 1),
        ("red fox", 2, 2, 1),
        ("red hen", 2, 2, 1),
    ]


def test_phrase_count_io_amplification_is_bounded(spark):
    rows = generate_corpus_lines(20_000, 10, vocabulary=5000)
    io_bytes = measure_io_bytes(phrase_counts, table(spark, "corpus_lines", rows))
    assert io_bytes < 8 * sum(len(text) for *_, text in rows)


def test_phrase_counts_are_independent_of_chunk_size(spark, awkward_dir, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1")
    monkeypatch.setattr("lexmill.operators.phrases._TOKENS_PER_STRETCH", 2)
    actual = phrase_counts(load(session, awkward_dir, "corpus_lines"))
    assert_same_table(actual.toArrow(), run_sql(awkward_dir, PHRASE_COUNTS_SQL))


def test_phrase_file_count_includes_each_file_once_regardless_of_length(spark):
    short_files = [(f"file{n}", 1, "red fox, red fox") for n in range(200)]
    long_file = [("file5x", n, ["red", None, "fox"][n % 3]) for n in range(900)]
    actual = phrase_counts(
        table(spark, "corpus_lines", [*short_files, *long_file, (None, 1, "red fox")])
    )
    assert rows_of(actual.filter("n_words = 2")) == [
        ("fox red", 2, 499, 201),
        ("red fox", 2, 701, 201),
    ]
