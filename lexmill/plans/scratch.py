"""Scratch storage for intermediate results in the cluster's shared checkpoint directory."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from lexmill import storage

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_PROCESS_FOLDER = f"lexmill-{uuid.uuid4().hex}"
_SETUP_LOCK = threading.Lock()
_SCOPED_PATHS: ContextVar[list[str]] = ContextVar("short_lived_scratch")
_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path accessible to all executors.

    The path is inside a per-process directory that is deleted when the process exits.
    """
    with _SETUP_LOCK:
        process_dir = storage.join(_get_scratch_root(spark), _PROCESS_FOLDER)
        fs, hadoop_path = storage.get_filesystem_and_path(spark, process_dir)
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
    path = storage.join(process_dir, f"{prefix}-{uuid.uuid4().hex}")
    _SCOPED_PATHS.get([]).append(path)
    return path


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created within this context on exit."""
    created_paths = []
    token = _SCOPED_PATHS.set(created_paths)
    try:
        yield
    finally:
        _SCOPED_PATHS.reset(token)
        for path in created_paths:
            _delete_scratch_path(spark, path)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, so it is computed only once.

    Unlike caching, this survives executor loss, truncates the lineage and gives the optimizer
    accurate size statistics.
    """
    return _write_and_reload(df, scratch_path(df.sparkSession, "table"))


def materialize_split(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Materialize `df` in one pass as two tables: rows matching `condition`, and all others."""
    spark = df.sparkSession
    flagged_df = df.withColumn("_meets", condition.eqNullSafe(True))
    path = scratch_path(spark, "table")
    storage.with_concurrent_writers(flagged_df, 2).write.partitionBy("_meets").parquet(
        path
    )
    table = spark.read.schema(flagged_df.schema).parquet(storage.escape_glob(path))
    return table.filter("_meets").drop("_meets"), table.filter("NOT _meets").drop(
        "_meets"
    )


def drop_materialized(*tables: DataFrame) -> None:
    """Delete the files of tables returned by `materialize`. The tables must not be read again."""
    for table in tables:
        _delete_scratch_path(table.sparkSession, _MATERIALIZED_FOLDERS.pop(table))


def frees_scratch[**P](operator: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a DataFrame operator to materialize its result and drop its intermediate tables."""

    @wraps(operator)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        all_args = (*args, *kwargs.values())
        spark = next(arg.sparkSession for arg in all_args if isinstance(arg, DataFrame))
        result_path = scratch_path(spark, "table")
        with short_lived_scratch(spark):
            return _write_and_reload(operator(*args, **kwargs), result_path)

    return wrapper


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    table = storage.write_table(df, path)
    _MATERIALIZED_FOLDERS[table] = path
    return table


def _delete_scratch_path(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = storage.get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()
