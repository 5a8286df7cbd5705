"""Test readers and writers against real files."""

import gzip
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql import functions as F

from lexmill.operators.index import build_blocked_index
from lexmill.sources.file_tasks import FileTree
from lexmill.sources.files import (
    repartition_by_bytes,
    copy_files,
    list_files,
    walk,
    write_files,
)
from lexmill.sources.results import read_counts, write_counts, write_index
from lexmill.sources.text import read_documents_csv, read_text
from tests.support import read_output_lines, read_tree, rows_of, table, write_tree


def test_glob_reads_two_levels_and_skips_hidden_files(spark, tmp_path):
    included = ["n/a.txt", "n/sub/b.txt", "n/_sub/c.txt", "n/k=v/d +%41.txt"]
    skipped = [
        "top.txt",
        "n/_h.txt",
        "n/.d.txt",
        "n/sub/_k=v",
        "n/sub/deep/e.gz",
        "n/sub/k=v/f",
    ]
    root = write_tree(
        tmp_path / "a [root]", {name: name for name in included + skipped}
    )
    assert rows_of(read_text(spark, "*/*", root)) == sorted(
        (name, name) for name in included
    )


def test_read_text_handles_gzip_and_mixed_line_endings(spark, tmp_path):
    root = write_tree(tmp_path, {"a.txt.gz": gzip.compress(b"one\r\n\n two")})
    assert rows_of(read_text(spark, f"file://{root}")) == [
        (f"{root}/a.txt.gz", text) for text in ("", " two", "one")
    ]


def test_unmatched_glob_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_text(spark, f"{tmp_path}/*/*")


def test_csv_reader_handles_quoting_and_malformed_records(spark, tmp_path):
    records = {
        "only": ("only", None),
        'd2,"beta, gamma"': ("d2", "beta, gamma"),
        "d3,delta, lost": ("d3", "delta"),
        ",orphan": (None, "orphan"),
        '007,""': ("007", None),
        r' 7,"say \"hi\""': (" 7", 'say "hi"'),
        'd4,"never, closed': ("d4", "never, closed"),
        'd5,"': ("d5", None),
        'd6,a "b"': ("d6", 'a "b"'),
        '"d,7",wide' + ",x" * 30_000: ("d,7", "wide"),
    }
    root = write_tree(
        tmp_path, {"nested/part-0": "\n \t\n".join(records), "_SUCCESS": "x,y"}
    )
    assert set(rows_of(read_documents_csv(spark, "", root))) == {
        ("nested/part-0", *fields) for fields in records.values()
    }


EDGE_CASE_PATHS = [
    "a/_b +%20",
    "a/p\uf02eq",
    "a/p.q",
    "a/b:c",
    "a/b%3Ac",
    "a/log",
    "a/log.piece-000001",
]


def test_write_files_preserves_exact_paths_and_bytes(spark, tmp_path):
    lines = [
        (path, n, text)
        for path in EDGE_CASE_PATHS
        for n, text in ((9, " last ñ"), (-3, path))
    ]
    root = str(tmp_path / "root")
    write_files(table(spark, "corpus_lines", lines), root, visible=True)
    assert rows_of(read_text(spark, "*", root)) == sorted(
        (path, text) for path, _, text in lines
    )
    sizes = sorted(
        (path, "", len(f"{path}\n last ñ\n".encode())) for path in EDGE_CASE_PATHS
    )
    assert rows_of(list_files(spark, root, [""])) == sizes
    assert rows_of(list_files(spark, root, ["a/b:"])) == [("a/b:c", "a/b:", 15)]
    with pytest.raises(FileExistsError):
        write_files(table(spark, "corpus_lines", lines), root)


def test_external_file_names_are_not_decoded(spark, tmp_path):
    names = [
        "b\uf03ac",
        "p\uf02eq",
        "b%3Ac",
        "log",
        "log.piece-000001",
        "log.piece-00000001",
    ]
    root = write_tree(tmp_path, {name: name for name in names})
    assert rows_of(read_text(spark, "*", root)) == sorted(zip(names, names))
    assert rows_of(list_files(spark, root, [""])) == sorted(
        (x, "", len(x.encode())) for x in names
    )


def test_large_file_is_written_in_parts_and_read_as_one_file(scattered, tmp_path):
    lines = [("in/big", n * n, f"line {n:04d}") for n in range(100)] + [
        ("in/small", 1, "x")
    ]
    root = str(tmp_path / "root")
    write_files(table(scattered, "corpus_lines", lines), root)

    stored = dict(sorted(read_tree(f"{root}/in").items()))
    assert [name.partition(".piece-")[0] for name in stored] == ["big"] * 5 + ["small"]
    assert b"".join(stored.values()).decode().splitlines() == [
        text for _, _, text in lines
    ]
    assert rows_of(read_text(scattered, "in", root)) == [
        (path, text) for path, _, text in lines
    ]

    copies = table(
        scattered, "source_path string, target_path string", [("in/big", "out/copy")]
    )
    for _ in range(2):
        copy_files(copies, walk(scattered, root, ["in/"]), root)
        assert rows_of(list_files(scattered, root, ["out/"])) == [
            ("out/copy", "out/", 1000)
        ]


def test_deep_skewed_directory_tree_is_listed_in_parallel(spark, tmp_path):
    files = {f"in/a/b/c/d/{n}/e/file": "x" * n for n in range(40)} | {"in/top": ""}
    listing = walk(spark, write_tree(tmp_path, files), ["in/", "in/t"])
    expected = [(name, "in/", len(content)) for name, content in files.items()]
    assert rows_of(listing.select("path", "prefix", "size_bytes")) == sorted(
        [*expected, ("in/top", "in/t", 0)]
    )
    files_per_task = (
        listing.select(F.input_file_name().alias("task")).groupBy("task").count()
    )
    assert max(n for _, n in files_per_task.collect()) <= 10


def test_repartition_by_bytes_balances_partitions(spark):
    sizes = [7 << 30] + [100 << 20] * 200 + [0] * 500
    df = repartition_by_bytes(
        table(spark, "name int, size_bytes bigint", enumerate(sizes))
    )
    partitions = (
        df.groupBy(F.spark_partition_id())
        .agg(F.sum("size_bytes"), F.count("*"))
        .collect()
    )
    *others, largest = sorted(partition[1:] for partition in partitions)
    assert largest == (7 << 30, 1) and sum(n for _, n in others) == 700
    assert others[-1][0] < sum(sizes) / 7


def test_failed_task_exposes_no_partial_file(spark, tmp_path):
    def failing_batches():
        yield pa.record_batch(
            {"name": ["in/whole", "in/half"], "content": ["a\n", "b\n"]}
        )
        raise ConnectionError

    with pytest.raises(ConnectionError):
        list(FileTree("file:///", str(tmp_path)).write(failing_batches()))
    assert rows_of(list_files(spark, str(tmp_path), ["in/"])) == [
        ("in/whole", "in/", 2)
    ]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="does not lie below"):
        write_files(
            table(spark, "corpus_lines", [("../escape", 1, "x")]),
            str(tmp_path / "root"),
        )
    assert not [name for name in read_tree(tmp_path) if "escape" in name]


def test_listing_includes_hidden_and_empty_files_but_not_checksum_or_temp_files(
    spark, tmp_path
):
    included = {
        "in/_a": "12",
        "in/.b.crc": "1",
        "in/w/x/y/z/empty": "",
        "out/part-1/c": "123",
    }
    skipped = {
        "in/._a.crc": "sum",
        "in/.9.lexmill-unfinished": "x",
        "out/Part-2": "",
        "inner": "",
    }
    root = write_tree(tmp_path, included | skipped)
    listing = list_files(spark, root, ["in/", "out/part-", "nothing/", "inner/"])
    assert rows_of(listing.drop("prefix")) == sorted(
        (name, len(x)) for name, x in included.items()
    )


def test_counts_round_trip(spark, tmp_path):
    counts = [("007", 1), ("nan", 2), ("null", 2**40)]
    write_counts(table(spark, "term string, n bigint", counts), str(tmp_path / "out"))
    assert sorted(read_output_lines(tmp_path / "out")) == [
        f"{term}\t{n}" for term, n in counts
    ]
    assert rows_of(read_counts(spark, str(tmp_path / "out"))) == counts


def test_write_index_writes_split_posting_list_as_one_line(scattered, tmp_path):
    ids = [f"{n:02d}" for n in range(25)]
    rows = (
        [(doc_id, "common") for doc_id in ids]
        + [("x", "rare")]
        + [(None, "stray common")] * 9
    )
    records = table(scattered, "doc_id string, text string", rows)
    write_index(
        build_blocked_index(records, split_above=4, block_size=3), str(tmp_path / "out")
    )
    assert sorted(read_output_lines(tmp_path / "out")) == [
        f"common\t[{', '.join(ids)}]",
        "rare\t[x]",
        "stray\t[]",
    ]
    assert (tmp_path / "out" / "_SUCCESS").exists()
