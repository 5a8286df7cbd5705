"""Run NumPy and Arrow code in Spark tasks, on chunks of a few megabytes.

Spark's default Arrow batch holds tens of megabytes of text, copied several times in both the JVM
and Python. These helpers therefore set a small `BATCH_BYTES_CONFIG_KEY` unless the session sets it.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
CHUNK_BYTES = 3 << 20

_BATCH_BYTES = 2 << 20
_MAX_PENDING_BYTES = 32 << 20


def sanitize_text(column: str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def iter_chunks[Rows: (pa.Array, pa.RecordBatch)](rows: Rows) -> Iterator[Rows]:
    """Split rows into chunks of at most `CHUNK_BYTES`. An oversized row gets its own chunk."""
    if len(rows) > 1 and rows.nbytes > CHUNK_BYTES:
        yield from iter_chunks(rows[: len(rows) // 2])
        yield from iter_chunks(rows[len(rows) // 2 :])
    elif len(rows):
        yield rows


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, evaluating the struct once."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def with_arrow_columns(
    df: DataFrame,
    input_col: Column,
    compute_fn: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array | list]],
    schema: str,
) -> DataFrame:
    """Add the columns in `schema` by applying `compute_fn` to each chunk of `input_col`.

    Only `input_col` is sent to Python; the other columns stay in the JVM.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for result in map(compute_fn, iter_chunks(batch)):
                columns = [pa.array(result[field.name], field.type) for field in fields]
                yield pa.StructArray.from_arrays(columns, fields=fields)
        pa.default_memory_pool().release_unused()

    _set_default_batch_size(df)
    # Mark the UDF nondeterministic so the optimizer does not duplicate it in filters on its result.
    return with_struct_fields(
        df, F.arrow_udf(process_batches, return_type).asNondeterministic()(input_col)
    )


def sum_by_key(
    df: DataFrame,
    map_fn: Callable[[pa.RecordBatch], Iterable[pa.Table]],
    schema: str,
    keys: Sequence[str],
) -> DataFrame:
    """Apply `map_fn` to each batch of `df`, group the output by `keys` and sum the other columns.

    Each task performs a map-side partial aggregation in bounded memory before the shuffle.
    """
    arrow_schema = pa.schema(to_arrow_type(StructType.fromDDL(schema)))
    value_cols = [name for name in arrow_schema.names if name not in keys]

    def aggregate_tables(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(tables).group_by(keys, use_threads=False)
        sums = grouped.aggregate([(name, "sum") for name in value_cols])
        sums = sums.rename_columns({f"{name}_sum": name for name in value_cols})
        return sums.select(arrow_schema.names).cast(arrow_schema).to_batches()

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending, pending_bytes = [], 0
        for batch in batches:
            for table in map_fn(batch):
                pending.append(table)
                pending_bytes += table.nbytes
                if pending_bytes > _MAX_PENDING_BYTES:
                    yield from aggregate_tables(pending)
                    pending, pending_bytes = [], 0
        if pending:
            yield from aggregate_tables(pending)
        pending.clear()
        pa.default_memory_pool().release_unused()

    _set_default_batch_size(df)
    partial_sums = df.mapInArrow(aggregate_partition, schema)
    return partial_sums.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def _set_default_batch_size(df: DataFrame) -> None:
    conf = df.sparkSession.conf
    if conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        conf.set(BATCH_BYTES_CONFIG_KEY, _BATCH_BYTES)
