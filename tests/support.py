"""Test helpers for building small tables and comparing results."""

import math
import random
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from lexmill import storage
from lexmill.plans.sizes import get_stored_bytes
from lexmill.sources.tables import SCHEMAS


def arrow_table(schema, rows):
    """Build an Arrow table from rows. `schema` is a table name in `SCHEMAS` or a DDL string."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def write_tables(data_dir, tables):
    for name, rows in tables.items():
        pq.write_table(arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def write_tree(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(root)


def read_tree(root):
    files = (path for path in Path(root).rglob("*") if path.is_file())
    return {str(path.relative_to(root)): path.read_bytes() for path in files}


def read_output_lines(output_dir):
    """Read all lines from a Spark output directory, in part-file order."""
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text().split("\n")[:-1]
    ]


def run_sql(data_dir, query):
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(query).to_arrow_table()


def rows_of(result):
    """Return the rows of a DataFrame or Arrow table as tuples, sorted by the non-float columns."""
    pa_table = result.toArrow() if isinstance(result, DataFrame) else result
    rows = zip(*(column.to_pylist() for column in pa_table.columns), strict=True)
    key_mask = [not pa.types.is_floating(dtype) for dtype in pa_table.schema.types]
    return sorted(
        rows,
        key=lambda row: [(x is None, x) for x, is_key in zip(row, key_mask) if is_key],
    )


def assert_same_table(actual, expected):
    """Assert two Arrow tables have equal schemas and rows, comparing floats to nine digits."""
    assert _spark_schema_string(actual) == _spark_schema_string(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(rows_of(actual), rows_of(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def stop_at_call(target, method_name, call_number):
    """Interrupt the code under test just before call `call_number` (1-based) to a method."""
    original = getattr(target, method_name)
    call_counter = count(1)

    def call_or_interrupt(*args, **kwargs):
        if next(call_counter) == call_number:
            raise InterruptedError
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(target, method_name, call_or_interrupt)
        yield


def get_executed_plan_nodes(df):
    """Execute the DataFrame and return the nodes of its final physical plan."""
    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    nodes = [execution.executedPlan()]
    for node in nodes:
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        else:
            nodes.extend(map(node.children().apply, range(node.children().size())))
    return nodes


@contextmanager
def steps_of_writes():
    """Capture the executed plan nodes of every DataFrame written to Parquet within the block."""
    nodes = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        nodes.extend(get_executed_plan_nodes(writer._df))
        original_parquet(writer, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
        yield nodes


def get_metric_values(nodes, node_name, metric):
    """Return the value of `metric` for each executed plan node named `node_name`."""
    return [
        node.metrics().apply(metric).value()
        for node in nodes
        if node.nodeName() == node_name
    ]


def measure_io_bytes(operator, *args):
    """Return the total bytes an operator shuffles and writes while computing its result."""
    byte_counts = []
    original_write_table = storage.write_table

    def record_shuffle_bytes(df):
        exchanges = [
            node
            for node in get_executed_plan_nodes(df)
            if node.nodeName() == "Exchange"
        ]
        byte_counts.extend(
            node.metrics().apply("shuffleBytesWritten").value() for node in exchanges
        )

    def write_and_record_bytes(df, path):
        record_shuffle_bytes(df)
        stored_df = original_write_table(df, path)
        byte_counts.append(get_stored_bytes(stored_df))
        return stored_df

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "write_table", write_and_record_bytes)
        record_shuffle_bytes(operator(*args))
    return sum(byte_counts)


def generate_corpus_lines(n_lines, n_words, vocabulary):
    """Generate `corpus_lines` rows by randomly sampling from `vocabulary` synthetic words."""
    rng = random.Random(3)
    words = ["".join(rng.choices(ascii_lowercase, k=7)) for _ in range(vocabulary)]
    texts = (" ".join(rng.choices(words, k=n_words)) for _ in range(n_lines))
    return [
        (f"input/books/volume-{n // 500}.txt", n, text) for n, text in enumerate(texts)
    ]


def _spark_schema_string(pa_table):
    return from_arrow_schema(pa_table.schema, prefer_timestamp_ntz=True).simpleString()


def _values_match(actual, wanted):
    if isinstance(actual, float) and isinstance(wanted, float):
        return math.isclose(actual, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return actual == wanted
