"""End-to-end tests for the CLI commands, from input files to output files."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from lexmill import storage
from lexmill.cli import main
from tests.support import (
    arrow_table,
    read_output_lines,
    read_tree,
    rows_of,
    stop_at_call,
    write_tables,
    write_tree,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_word_count(tmp_path):
    root = write_tree(
        tmp_path, {"in/a/1.txt": "The fox, the OX\n", "in/b/2.txt": "fox"}
    )
    main(["word-count", f"{root}/in/*/*", f"{root}/usual"])
    assert read_output_lines(tmp_path / "usual") == ["fox\t2"]
    main(
        [
            "word-count",
            f"{root}/in/*",
            f"{root}/own",
            "--min-length",
            "2",
            "--stop-words",
            "fox",
        ]
    )
    assert sorted(read_output_lines(tmp_path / "own")) == ["ox\t1", "the\t2"]


def test_inverted_index(tmp_path):
    shard = 'd4\nd1,alpha beta alpha\nd2,"beta, gamma"\nd3,delta, lost\n,orphan beta\n\nd1,gamma\n'
    root = write_tree(
        tmp_path, {"in/part-0": shard, "in/part-1": "007,alpha\n7,alpha\n"}
    )
    main(["inverted-index", f"{root}/in", f"{root}/out"])
    assert sorted(read_output_lines(tmp_path / "out")) == [
        "alpha\t[007, 7, d1]",
        "beta\t[d1, d2]",
        "delta\t[d3]",
        "gamma\t[d1, d2]",
        "orphan\t[]",
    ]


@pytest.mark.parametrize("command", ["word-count", "inverted-index", "trip-report"])
def test_job_fails_without_overwriting_existing_output(tmp_path, command):
    root = write_tree(tmp_path, {"in/part-0": "1,words\n", "out/precious": "keep"})
    files_before = read_tree(root)
    with pytest.raises(FileExistsError):
        main([command, f"{root}/in", f"{root}/out"])
    assert read_tree(root) == files_before


def test_prepare_tiers_copies_bytes(tmp_path):
    sources = {
        "input/a/x.gz": b"\x00\xff",
        "input/b/empty": b"",
        "output/csv_limpios/part-0": b"1",
    }
    root = write_tree(tmp_path, sources)
    main(["prepare-tiers", root, "--tier", "1=a", "--tier", "2=a,b"])
    assert read_tree(root) == {
        **sources,
        **{f"input_escala/crudos_{tier}/a/x.gz": b"\x00\xff" for tier in (1, 2)},
        **{f"input_escala/csv_{tier}/part-0": b"1" for tier in (25, 75, 100)},
        "input_escala/crudos_2/b/empty": b"",
    }


@pytest.mark.parametrize(
    ("command", "folder", "line"),
    [
        ("clean-corpus", "", "input/a/x:7,the fox"),
        ("word-count-experiment", "output/word_count_25", "fox\t1"),
        ("index-experiment", "output/index_75", "hen\t[d1]"),
    ],
)
def test_jobs_with_table_inputs(tmp_path, command, folder, line):
    tables = {
        "corpus_lines": [("input/a/x", 7, "The fox!")],
        "tier_members": [(25, "a")],
        "doc_records": [("part-0", 1, "d1", "A hen")],
    }
    main([command, write_tables(tmp_path, tables), str(tmp_path / "out")])
    assert read_output_lines(tmp_path / "out" / folder) == [line]


@pytest.fixture
def telemetry_dir(tmp_path):
    def to_ts(time):
        return time and datetime.fromisoformat(f"2024-01-01 {time}")

    runs = [
        ("c1", "COMPLETED", "09:50:00", "10:00:00.9", "10:10:00.1"),
        ("c1", "FAILED", "12:00:00", None, "12:01:00"),
        ("c1", "CANCELLED", "10:00:00", "10:00:00", "10:05:00"),
        ("c2", "COMPLETED", "10:00:00", "10:00:00", "10:00:30"),
        ("c1", "COMPLETED", "10:13:00", "10:13:00", "10:13:00.4"),
    ]
    samples = [
        ("ContainerAllocated", "09:55:00", 99),
        ("ContainerAllocated", "09:56:00", 3),
        ("ContainerAllocated", "10:14:00", 5),
        ("ContainerAllocated", "10:15:00.1", 77),
        ("ContainerAllocated", "12:00:00", 0),
        ("MemoryAllocatedMB", "10:05:00", 1024.5),
        ("MemoryAllocatedMB", "12:00:00", 512),
    ]
    tables = {
        "job_runs": [
            (run_id, cluster_id, "job", state, *map(to_ts, times), None, None)
            for run_id, (cluster_id, state, *times) in enumerate(runs)
        ],
        "metric_samples": [
            ("c1", name, to_ts(ts), value, to_ts(ts)) for name, ts, value in samples
        ],
    }
    return write_tables(tmp_path, tables)


def test_resource_report(telemetry_dir):
    main(["resource-report", telemetry_dir, f"{telemetry_dir}/report"])
    header, separator, *lines = read_output_lines(f"{telemetry_dir}/report")
    assert header.startswith("Job ") and set(separator) == {"-"}
    assert [line.removeprefix("job".ljust(42)) for line in lines] == [
        " | COMPLETED  | 599 s           | 2995            | 613675",
        " | FAILED     | 60 s            | N/A             | 30720",
        " | CANCELLED  | N/A             | N/A             | N/A",
        " | COMPLETED  | 30 s            | N/A             | N/A",
        " | COMPLETED  | 0 s             | 0               | N/A",
    ]


def test_query(spark, telemetry_dir):
    main(["query", "run_durations", telemetry_dir, f"{telemetry_dir}/out"])
    result_df = spark.read.parquet(f"{telemetry_dir}/out")
    assert rows_of(result_df) == [(0, 599), (1, 60), (2, None), (3, 30), (4, 0)]


@pytest.fixture
def trips():
    def make_trip(trip_id, hour, duration_minutes, *other_fields):
        times = (datetime(2024, 1, 1, hour, minute) for minute in (0, duration_minutes))
        return trip_id, *times, 7, 8, 2, *other_fields

    return [
        *[make_trip(1, 8, 10, 1.0, "card", 1000, 300)] * 2,
        make_trip(2, 8, 30, 7.0, "cash", 2000, None),
        make_trip(3, 9, 0, 1.0, "cash", 9900, None),
    ]


def test_load_trips_is_resumable_and_idempotent(spark, tmp_path, trips):
    command = [
        "load-trips",
        write_tables(tmp_path, {"taxi_trips": trips}),
        str(tmp_path / "out"),
    ]
    with stop_at_call(storage, "_rename", 2):
        main(command)
    assert not (tmp_path / "out/quarantine").exists()
    for _ in range(2):
        main(command)
        partition_df = spark.read.parquet(
            str(tmp_path / "out/trips/pickup_month=2024-01")
        )
        assert rows_of(partition_df) == [(*trip, "ok") for trip in trips[1:3]]
        quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))
        assert rows_of(quarantine_df) == [(*trips[3], "bad_time", "2024-01")]


def test_trip_report(spark, tmp_path, trips):
    (tmp_path / "trips/month-01").mkdir(parents=True)
    pq.write_table(
        arrow_table("taxi_trips", trips), tmp_path / "trips/month-01/rides.parquet"
    )
    main(["trip-report", str(tmp_path / "trips"), str(tmp_path / "out")])
    assert rows_of(spark.read.parquet(str(tmp_path / "out/breakdown=hour"))) == [
        ("8", 2, 0, 4, 33.0, 4.0, 20.0, 0.1),
        ("9", 0, 1, None, None, None, None, None),
    ]
