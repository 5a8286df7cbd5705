"""Manifest mapping file pieces to their logical paths in a directory tree written by `write_files`.

Stored file names are never decoded. A name maps to a different path only if it is listed in the
manifest at the root of its tree. Any other file uses its name as its logical path.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.plans.joins import lookup_join
from lexmill.sources.tables import empty_table

MANIFEST = "_lexmill_manifest"
MANIFEST_SCHEMA = "name string, path string, piece int"

# Hadoop cannot read file names containing a colon. Escape "%" too, so distinct paths never collide.
_ESCAPES = {"%": "%25", ":": "%3A"}


def piece_name(path: Column, piece: Column, visible: bool = False) -> Column:
    """Build the file name for a piece of `path`. If `visible`, escape hidden-file prefixes."""
    for char, escaped in _ESCAPES.items():
        path = F.replace(path, F.lit(char), F.lit(escaped))
    if visible:
        path = F.regexp_replace(
            F.regexp_replace(path, "(?<![^/])_", "%5F"), r"(?<![^/])\.", "%2E"
        )
    return F.concat(path, F.lit(".piece-"), F.lpad(piece.cast("string"), 8, "0"))


def piece_prefix(prefix: str) -> str:
    """Convert a logical path prefix to the corresponding piece file name prefix."""
    return "".join(_ESCAPES.get(char, char) for char in prefix)


def with_paths(files: DataFrame, root: str) -> DataFrame:
    """Add the logical `path` and `piece` number (if any) for each file `name` under `root`."""
    joined = lookup_join(files, _read(files.sparkSession, root), "name", "left")
    return joined.withColumn("path", F.coalesce("path", "name"))


def add_to_manifest(pieces: DataFrame, root: str) -> None:
    """Append `MANIFEST_SCHEMA` rows to the manifest, skipping names it already contains."""
    new_rows = pieces.join(_read(pieces.sparkSession, root), "name", "left_anti")
    new_rows.select("name", "path", "piece").write.mode("append").parquet(
        _manifest_path(root)
    )


def _read(spark: SparkSession, root: str) -> DataFrame:
    if not storage.is_complete(spark, _manifest_path(root)):
        return empty_table(spark, MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).parquet(
        storage.escape_glob(_manifest_path(root))
    )


def _manifest_path(root: str) -> str:
    return storage.join(root, MANIFEST, "pieces")
