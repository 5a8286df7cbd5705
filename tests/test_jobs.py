"""Tests for persisted job output, idempotent reruns and recovery from interruptions."""

from collections import Counter
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.jobs import experiments, incremental_count
from lexmill.jobs.incremental_count import IncrementalCount
from lexmill.jobs.run_history import RunHistory
from lexmill.jobs.segments import SegmentedIndex
from lexmill.jobs.stored_index import StoredIndex
from lexmill.jobs.text import audit_shards, clean_corpus
from lexmill.jobs.tiers import store_collection_tiers, store_shard_tiers
from lexmill.operators.audits import classify_csv_lines
from lexmill.queries import files, index, runs
from lexmill.sources.tables import load
from tests import brute_force
from tests.support import (
    assert_same_table,
    read_output_lines,
    read_tree,
    get_metric_values,
    rows_of,
    run_sql,
    steps_of_writes,
    stop_at_call,
    table,
    write_tree,
)

LINES = [
    ("input/a/x", 1, "one two"),
    ("input/a/_y", 1, "hidden"),
    ("input/b/z", 1, "two three"),
]
MEMBERS = [(25, "a"), (100, "a"), (100, "b")]
RECORDS = [(f"part-{n}", 1, str(n), f"shared own{n}") for n in range(4)]


def test_store_collection_tiers_resumes_interrupted_copy(spark, tmp_path):
    lines_df = table(spark, "corpus_lines", LINES)
    members_df = table(spark, "tier_members", MEMBERS)
    root = write_tree(tmp_path, {"input/a/x": "source"})
    with stop_at_call(storage, "_rename", 2):
        store_collection_tiers(lines_df, members_df, root)
    assert not (tmp_path / "input_escala/crudos_100").exists()
    for _ in range(2):
        stored_df = store_collection_tiers(lines_df, members_df, root)
        assert rows_of(
            stored_df.select("tier", "collection", "target_path", "text")
        ) == [
            (25, "a", "input_escala/crudos_25/a/_y", "hidden"),
            (25, "a", "input_escala/crudos_25/a/x", "one two"),
            (100, "a", "input_escala/crudos_100/a/_y", "hidden"),
            (100, "a", "input_escala/crudos_100/a/x", "one two"),
            (100, "b", "input_escala/crudos_100/b/z", "two three"),
        ]
    assert (
        spark.read.parquet(f"{root}/input_escala/crudos_100/collection=b").count() == 1
    )
    assert read_tree(tmp_path / "input") == {"a/x": b"source"}


def test_store_shard_tiers_is_idempotent(spark, tmp_path):
    special_name = "part-1:\uf02e.piece-000001"
    shards = [
        (f"output/csv_limpios/{name}", 1, name)
        for name in (special_name, f"part-r/{special_name}")
    ]
    for _ in range(2):
        stored_df = store_shard_tiers(table(spark, "csv_lines", shards), str(tmp_path))
        assert rows_of(stored_df.select("tier", "target_path", "raw_line")) == [
            (25, f"input_escala/csv_25/{special_name}", special_name),
            (75, f"input_escala/csv_75/{special_name}", special_name),
            (100, f"input_escala/csv_100/{special_name}", f"part-r/{special_name}"),
        ]
    assert {path.name for path in tmp_path.glob("*/*")} == {
        "csv_25",
        "csv_75",
        "csv_100",
    }


def test_word_count_experiment_isolates_tier_failure_and_resumes(
    spark, tmp_path, monkeypatch
):
    lines_df = table(spark, "corpus_lines", LINES)
    members_df = table(spark, "tier_members", MEMBERS)
    original_word_count = experiments.word_count

    def fail_count_for_tier_25(df, rules):
        text = F.when(F.col("tier") == 25, F.raise_error("unreadable")).otherwise(
            F.col("text")
        )
        return original_word_count(df.withColumn("text", text), rules=rules)

    with monkeypatch.context() as patch, pytest.raises(ExceptionGroup, match=r"\[25\]"):
        patch.setattr(experiments, "word_count", fail_count_for_tier_25)
        experiments.word_count_experiment(lines_df, members_df, str(tmp_path))
    assert not (tmp_path / "output/word_count_25").exists()
    files_before = read_tree(tmp_path / "output/word_count_100")

    outputs = experiments.word_count_experiment(lines_df, members_df, str(tmp_path))
    assert read_tree(tmp_path / "output/word_count_100") == files_before
    assert sorted(read_output_lines(outputs.path(25))) == ["one\t1", "two\t1"]
    assert sorted(read_output_lines(outputs.path(100))) == [
        "one\t1",
        "three\t1",
        "two\t2",
    ]


def test_index_experiment_preserves_unmanaged_directory_and_completed_tiers(
    spark, tmp_path
):
    records_df = table(spark, "doc_records", RECORDS)
    root = write_tree(tmp_path, {"output/index_75/notes": "not ours"})
    with pytest.raises(ExceptionGroup, match=r"\[75\]"):
        experiments.run_inverted_index_experiment(records_df, root)
    files_before = read_tree(root)
    assert files_before["output/index_75/notes"] == b"not ours"
    assert sorted(read_output_lines(tmp_path / "output/index_25")) == [
        "own0\t[0]",
        "shared\t[0]",
    ]
    assert "shared\t[0, 1, 2, 3]" in read_output_lines(tmp_path / "output/index_100")

    experiments.run_inverted_index_experiment(records_df, root, percents=[25, 50, 100])
    assert files_before.items() < read_tree(root).items()
    assert "shared\t[0, 1]" in read_output_lines(tmp_path / "output/index_50")


def test_index_experiment_scans_input_once_for_shard_names_and_once_for_all_tiers(
    spark, tmp_path
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    records_df = table(spark, "doc_records", RECORDS)
    conf_before = spark.conf.getAll
    experiments.run_inverted_index_experiment(
        records_df.mapInArrow(count_rows, records_df.schema), tmp_path
    )
    assert rows_read.value == 2 * len(RECORDS)
    for tier, n_records in [(25, 1), (75, 3), (100, 4)]:
        assert (
            rows_of(spark.read.parquet(f"{tmp_path}/records_{tier}"))
            == RECORDS[:n_records]
        )
    assert spark.conf.getAll == conf_before


@pytest.mark.parametrize("fault", ["foreign folder", "failed rename"])
def test_tier_write_failure_does_not_block_other_tiers(
    spark, tmp_path, monkeypatch, fault
):
    original_rename = storage._rename

    def fail_rename_for_tier_25(session, staging_dir, target_dir):
        if target_dir.endswith("records_25"):
            raise OSError("no permission")
        original_rename(session, staging_dir, target_dir)

    if fault == "foreign folder":
        write_tree(tmp_path, {"records_25/notes": "not ours"})
    else:
        monkeypatch.setattr(storage, "_rename", fail_rename_for_tier_25)
    with pytest.raises(ExceptionGroup, match=r"\[25\]"):
        experiments.run_inverted_index_experiment(
            table(spark, "doc_records", RECORDS), str(tmp_path)
        )
    assert "shared\t[0, 1, 2]" in read_output_lines(tmp_path / "output/index_75")
    assert "shared\t[0, 1, 2, 3]" in read_output_lines(tmp_path / "output/index_100")


def test_index_experiment_handles_null_empty_and_duplicate_records(spark, tmp_path):
    rows = [
        ("part-0", 1, None, "stray word"),
        ("part-0", 2, "a", None),
        ("part-0", 3, "b", ""),
    ]
    rows += [
        ("part-1", 1, "x, y", "word"),
        ("part-1", 2, "", "word"),
        (None, 1, "c", "word"),
    ] * 2
    records_df = table(spark, "doc_records", rows)
    assert rows_of(
        experiments.run_inverted_index_experiment(records_df, str(tmp_path), [50, 100])
    ) == [
        (50, "stray", []),
        (50, "word", []),
        (100, "stray", []),
        (100, "word", ["", "x, y"]),
    ]


def test_incremental_count_preaggregates_small_files_before_shuffle(spark, tmp_path):
    words = "one two three four five six seven eight"
    lines_df = spark.range(320_000, numPartitions=2).selectExpr(
        "'file' || id AS path", f"'{words}' AS text", "'2025-01' AS load"
    )
    counts = IncrementalCount(spark, str(tmp_path))
    with steps_of_writes() as plan_nodes:
        counts.apply(lines_df)
    n_pairs = counts.read().agg(F.sum("n_files")).first()[0]
    assert (
        max(get_metric_values(plan_nodes, "Exchange", "shuffleRecordsWritten"))
        < n_pairs / 4
    )


@pytest.mark.parametrize("n_lines", [2000, 8000])
def test_incremental_count_bounds_partition_size_under_skew(
    spark, tmp_path, monkeypatch, n_lines
):
    partition_sizes = []
    original_word_count = incremental_count.word_count

    def record_sizes_and_count(df, **kwargs):
        partition_sizes.extend(
            n for _, n in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return original_word_count(df, **kwargs)

    monkeypatch.setattr(incremental_count, "word_count", record_sizes_and_count)
    lines_df = spark.range(n_lines, numPartitions=1).selectExpr(
        "if(id % 2 = 0, 'large', 'small' || id) AS path",
        "'word own' || id AS text",
        "'a' AS load",
    )
    counts = IncrementalCount(spark, str(tmp_path))
    counts.apply(lines_df, lines_per_task=250)
    assert sum(partition_sizes) == n_lines and max(partition_sizes) < 3 * 250
    assert ("word", n_lines, n_lines // 2 + 1, "a", "a") in rows_of(counts.read())


@pytest.mark.parametrize("lines_per_task", [10, 1000], ids=["dealt out", "in place"])
def test_incremental_count_with_null_empty_and_duplicate_lines(
    scattered, tmp_path, lines_per_task
):
    rows = [("large", f"word {n}", "a") for n in range(100)] * 2
    rows += [
        ("large", None, "a"),
        ("small", "word rare", "a"),
        ("no load", "word lost", None),
    ]
    rows += [
        (None, "word", "b"),
        (None, "word rare", "b"),
        ("", "rare", "b"),
        ("blank", "", "c"),
    ]
    counts = IncrementalCount(scattered, str(tmp_path))
    lines_df = table(scattered, "path string, text string, load string", rows)
    counts.apply(lines_df.coalesce(1), lines_per_task)
    assert rows_of(counts.read()) == [
        ("rare", 3, 3, "a", "b"),
        ("word", 203, 3, "a", "b"),
    ]
    assert counts.applied_loads() == {"a", "b", "c"}


def test_resumed_build_skips_completed_segments(spark, tmp_path):
    records_df = table(spark, "doc_records", RECORDS)
    segments = SegmentedIndex(spark, str(tmp_path / "segments"))
    with stop_at_call(SegmentedIndex, "_build_wave", 2):
        segments.build(records_df, shards_per_wave=3)
    assert rows_of(segments.finished_shards()) == [
        ("part-0",),
        ("part-1",),
        ("part-2",),
    ]

    segments.build(records_df.withColumn("text", F.lit("shared rewritten")))
    assert len(list(tmp_path.glob("segments/*/segments/segment=*"))) == 4
    assert rows_of(segments.merge(str(tmp_path / "merged"))) == [
        *[(f"own{n}", 1, [str(n)]) for n in range(3)],
        ("rewritten", 1, ["3"]),
        ("shared", 4, ["0", "1", "2", "3"]),
    ]


def test_stored_index_handles_out_of_order_and_duplicate_changes(
    spark, awkward_dir, tmp_path
):
    stored_index = StoredIndex(spark, str(tmp_path))
    changes_df = load(spark, awkward_dir, "doc_changes")
    for predicate in ("change_id >= 70", "change_id < 70", "change_id >= 40"):
        stored_index.initialize(load(spark, awkward_dir, "doc_records"))
        stored_index.apply(changes_df.filter(predicate))
    assert_same_table(
        stored_index.lists().toArrow(),
        run_sql(awkward_dir, index.INDEX_APPLY_CHANGES_SQL),
    )
    invalid_sql = """SELECT DISTINCT * FROM doc_changes
        WHERE doc_id IS NULL OR coalesce(change_type, '') NOT IN ('upsert', 'delete')"""
    assert_same_table(
        stored_index.invalid_changes().toArrow(), run_sql(awkward_dir, invalid_sql)
    )


def test_run_history_handles_out_of_order_and_duplicate_polls(
    spark, awkward_dir, tmp_path
):
    history = RunHistory(spark, str(tmp_path))
    polls_df = load(spark, awkward_dir, "run_polls")
    for predicate in ("poll_id >= 120", "poll_id < 120", "poll_id >= 60"):
        history.initialize(load(spark, awkward_dir, "job_runs"))
        history.apply(polls_df.filter(predicate))
    assert_same_table(
        history.read().toArrow(), run_sql(awkward_dir, runs.RUN_HISTORY_UPSERT_SQL)
    )
    invalid_sql = "SELECT DISTINCT poll_id FROM run_polls WHERE status.state IS NULL"
    quarantine_df = history.unusable_polls().select("poll_id")
    assert rows_of(quarantine_df) == rows_of(run_sql(awkward_dir, invalid_sql))


def test_malformed_csv_lines_are_quarantined(spark, tmp_path):
    line_classes = {
        " ": "blank",
        'a,"b': "bad_quotes",
        "a,b,c": "extra_fields",
        '"",b': "no_id",
    }
    lines = [
        ("f", line_no, line) for line_no, line in enumerate([*line_classes, 'a,"b, c"'])
    ]
    audit_shards(table(spark, "csv_lines", lines), str(tmp_path / "quarantine"))
    assert rows_of(spark.read.parquet(str(tmp_path / "quarantine"))) == [
        (*line, line_classes[line[2]]) for line in lines[:-1]
    ]


def test_cleaned_records_preserve_tokens_and_source_lineage(spark, awkward_dir):
    expected = Counter(
        (
            f"{line['path']}:{line['line_no']}",
            " ".join(brute_force.tokens(line["text"])),
        )
        for line in brute_force.read(awkward_dir, "corpus_lines")
        if brute_force.terms(line["text"])
    )
    records = files.csv_cleaning_job(spark, awkward_dir).collect()
    assert (
        Counter((unquote_plus(record.doc_id), record.text) for record in records)
        == expected
    )
    assert all(record.shard.startswith("part-") for record in records)


def test_cleaned_shards_pass_audit(spark, awkward_dir, tmp_path):
    clean_corpus(
        load(spark, awkward_dir, "corpus_lines"), str(tmp_path / "clean"), n_shards=4
    )
    assert len(list(tmp_path.glob("clean/part-*"))) == 4
    lines_df = table(
        spark, "raw_line string", zip(read_output_lines(tmp_path / "clean"))
    )
    assert rows_of(classify_csv_lines(lines_df).select("line_class").distinct()) == [
        ("ok",)
    ]
