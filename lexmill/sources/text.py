"""Readers for raw text corpora and headerless `id,text` CSV documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.evaluation import evaluate_once
from lexmill.functions.paths import percent_decode
from lexmill.sources.manifest import with_paths

_FILE_URI = "_metadata.file_path"
_MAX_CSV_FIELDS = 20_480
_RECORD_END_SENTINEL = chr(0xFFFF)
_CSV_FIELD = r'(?:"(?:[^"\\]++|\\.)*+"?)?+[^,]*+'


def read_text(spark: SparkSession, pattern: str, root: str | None = None) -> DataFrame:
    """Read text files as rows (`path`, `text`), one per line.

    `pattern` is a file, folder or glob. Reads matching files and files directly inside matching
    folders, skipping names that start with `_` or a dot. Raises an error if nothing matches. If
    `root` is given, both `pattern` and `path` are relative to it, and pieces listed in its manifest
    are mapped to their logical paths.
    """
    if root:
        pattern = storage.join(storage.escape_glob(root), pattern)
    depth = storage.split_filesystem_uri(spark, pattern)[1].count("/")
    file_filter = F.col(_FILE_URI).rlike(
        _uri_prefix_pattern(depth - 1, depth) + r"/[^_./][^/]*+\z"
    )
    lines = _scan_text(spark, _get_base_globs(spark, pattern))
    # Metadata filters are pushed down to the file listing, so pruned files are never opened. They
    # are also re-evaluated on every row, so only apply the filter if there are files to prune.
    if lines.filter(~file_filter).rdd.getNumPartitions() > 0:
        lines = lines.filter(file_filter)
    return _with_source_path(lines, root).select("path", F.col("value").alias("text"))


def read_documents_csv(
    spark: SparkSession, folder: str, root: str | None = None
) -> DataFrame:
    """Recursively read CSV files under a folder or glob as rows (`path`, `doc_id`, `text`).

    Every non-blank line is a record, including headers. The first two fields are kept as untrimmed
    strings; empty or missing fields become null. In a quoted field, `\\"` is an escaped quote. If
    `root` is given, both `folder` and `path` are relative to it, as in `read_text`.
    """
    if root:
        folder = storage.join(storage.escape_glob(root), folder)
    line = F.col("value")
    record = F.from_csv(_sanitize_csv_line(line), "doc_id string, text string")
    fields = (
        F.replace(f"record.{name}", F.lit("\n"), F.lit(_RECORD_END_SENTINEL)).alias(
            name
        )
        for name in ("doc_id", "text")
    )
    return (
        _with_source_path(_scan_text(spark, folder), root)
        .filter(line.rlike(r"[^ \t]"))
        .select("path", evaluate_once(record).alias("record"))
        .select("path", *fields)
    )


def _scan_text(spark: SparkSession, patterns: str | list[str]) -> DataFrame:
    # Recursive lookup also disables partition discovery, so `key=value` folders add no columns.
    return spark.read.text(patterns, recursiveFileLookup=True)


def _get_base_globs(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base globs to scan in order to cover every match of `pattern`.

    Spark looks up each glob match individually. Dropping a trailing `/*` makes it list whole
    folders instead, but that listing skips hidden subfolders, so they need a separate glob.
    """
    if not pattern.endswith("/*") or not storage.matches(spark, pattern):
        return [pattern]
    parent_glob = pattern.removesuffix("*")
    hidden_glob = f"{parent_glob}[_.]*"
    return (
        [parent_glob, hidden_glob]
        if storage.matches(spark, hidden_glob)
        else [parent_glob]
    )


def _sanitize_csv_line(line: Column) -> Column:
    """Work around three Spark CSV parser issues while preserving the line's first two fields.

    The parser fails on records with too many fields, regardless of mode. It treats an opening quote
    at the end of a line as literal text. It also stops at U+FFFF, so that character is temporarily
    replaced with a line feed.
    """
    ends_with_open_quote = line.endswith('"') & line.rlike(
        rf'(?s)\A(?:{_CSV_FIELD},)?"\z'
    )
    first_two_fields = F.regexp_extract(
        line, rf"(?s)\A{_CSV_FIELD}(?:,{_CSV_FIELD})?", 0
    )
    sanitized = (
        F.when(ends_with_open_quote, F.concat(line, F.lit('"')))
        .when(F.octet_length(line) >= _MAX_CSV_FIELDS, first_two_fields)
        .otherwise(line)
    )
    return F.replace(sanitized, F.lit(_RECORD_END_SENTINEL), F.lit("\n"))


def _uri_prefix_pattern(min_depth: int, max_depth: int) -> str:
    """Build a regex for a URI scheme, optional authority and `min_depth` to `max_depth` folders."""
    return rf"\A[^/]*+(?://[^/]*+)?+(?:/[^/]*+){{{min_depth},{max_depth}}}"


def _with_source_path(lines: DataFrame, root: str | None) -> DataFrame:
    """Add each line's source file `path`, relative to `root` if given and absolute otherwise."""
    depth = (
        storage.split_filesystem_uri(lines.sparkSession, root)[1].rstrip("/").count("/")
        if root
        else 0
    )
    prefix_pattern = _uri_prefix_pattern(depth, depth) + ("/" if root else "")
    file_path = percent_decode(F.regexp_replace(_FILE_URI, prefix_pattern, ""))
    if root:
        return with_paths(lines.withColumn("name", file_path), root)
    return lines.withColumn("path", file_path)
