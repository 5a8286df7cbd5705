"""Folder-level operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Callable, Mapping, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"

_ROW_GROUP_SETTING = "parquet.block.size"
_DEFAULT_ROW_GROUP_BYTES = 128 << 20


def join(folder: str, *segments: object) -> str:
    """Join path segments onto `folder`."""
    return "/".join([str(folder).rstrip("/"), *map(str, segments)])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_filesystem_and_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def split_filesystem_uri(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into the URI of its file system and the absolute path within it."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.getUri().toString(), fs.makeQualified(hadoop_path).toUri().getPath()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Resolve `path` through any mount table, or return it unchanged if it does not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.resolvePath(hadoop_path).toString() if fs.exists(hadoop_path) else path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at `path`."""
    fs, hadoop_path = get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def matches(spark: SparkSession, pattern: str) -> bool:
    """Return whether any file or folder matches the glob."""
    fs, hadoop_path = get_filesystem_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether `folder` contains the `_SUCCESS` marker of a completed write."""
    return exists(spark, join(folder, SUCCESS_MARKER))


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, excluding those that start with `_` or a dot."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def require_absent(spark: SparkSession, path: str) -> None:
    """Raise FileExistsError if `path` already exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")


def publish_once(
    spark: SparkSession, folder: str, write_fn: Callable[[str], object]
) -> None:
    """Publish `folder` idempotently by calling `write_fn` on a staging path and renaming it.

    Does nothing if an earlier run completed `folder`. A failed attempt leaves only a hidden staging
    folder, so it does not block retries. Raises FileExistsError, without making changes, if
    `folder` exists but is not marked complete.
    """
    if is_complete(spark, folder):
        return
    require_absent(spark, folder)
    staging = _new_staging_path(spark, folder)
    write_fn(staging)
    _rename(spark, staging, folder)


def publish_partitions(
    df: DataFrame,
    column: str,
    folders: Mapping[int | str, str],
    partition_by: Sequence[str] = (),
) -> None:
    """Publish one Parquet table per `column` value in one pass, with `publish_once` semantics."""
    spark = df.sparkSession
    pending = {
        value: path for value, path in folders.items() if not is_complete(spark, path)
    }
    for folder in pending.values():
        require_absent(spark, folder)
    if not pending:
        return
    staging = _new_staging_path(spark, min(pending.values()))
    df.filter(df[column].isin(*pending)).write.partitionBy(
        column, *partition_by
    ).parquet(staging)
    fs, staging_hadoop_path = get_filesystem_and_path(spark, staging)
    for value, folder in pending.items():
        partition_path = join(staging, f"{column}={value}")
        fs.create(
            get_filesystem_and_path(spark, join(partition_path, SUCCESS_MARKER))[1]
        ).close()
        _rename(spark, partition_path, folder)
    fs.delete(staging_hadoop_path, True)


def with_concurrent_writers(df: DataFrame, num_writers: int) -> DataFrame:
    """Return `df` configured to write `num_writers` Parquet partitions without sorting first.

    Each task keeps one file open per partition, and these share one row group's memory budget.
    Spark only exposes this as a session setting, so the session is cloned to isolate other jobs.
    """
    spark = df.sparkSession
    cloned_session = spark._jsparkSession.cloneSession()
    hadoop_conf = cloned_session.sessionState().newHadoopConf()
    row_group_bytes = hadoop_conf.getLong(_ROW_GROUP_SETTING, _DEFAULT_ROW_GROUP_BYTES)
    cloned_session.conf().set(_ROW_GROUP_SETTING, str(row_group_bytes // num_writers))
    cloned_session.conf().set(
        "spark.sql.maxConcurrentOutputFileWriters", str(num_writers)
    )
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_cls.ofRows(cloned_session, df._jdf.logicalPlan()), spark)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write `df` as Parquet to a new folder and return the stored table."""
    require_absent(df.sparkSession, folder)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(folder))


def _new_staging_path(spark: SparkSession, folder: str) -> str:
    fs, hadoop_path = get_filesystem_and_path(spark, folder)
    return join(
        fs.makeQualified(hadoop_path).getParent().toString(),
        f"_draft-{uuid.uuid4().hex}",
    )


def _rename(spark: SparkSession, staging: str, folder: str) -> None:
    require_absent(spark, folder)
    fs, target_path = get_filesystem_and_path(spark, folder)
    if not fs.rename(get_filesystem_and_path(spark, staging)[1], target_path):
        raise OSError(f"Could not rename {staging} to {folder}")
