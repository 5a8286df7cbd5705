"""Data quality checks for input that indexing would silently truncate, skip, merge or fail to merge."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Possessive quantifiers keep the matcher from recursing once per character on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"\\]++|\\.)*+"|[^,"]*+)'
# Order matters: a line is classified by the first pattern that matches at its start.
_ERROR_PATTERNS = {
    "blank": r"[ \t]*+\z",
    "bad_quotes": rf"(?!{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z)",
    "extra_fields": rf"{_FIELD_PATTERN},{_FIELD_PATTERN},",
    "no_id": r'(?:"")?(?:,|\z)',
    "no_text": rf'{_FIELD_PATTERN}(?:,(?:"")?)?\z',
}
VALID_LINE_CLASS = "ok"


def classify_csv_lines(lines: DataFrame) -> DataFrame:
    """Validate `raw_line` as an `id,text` record and add `line_class`: the error type, or "ok"."""
    error_cases = (
        F.when(F.col("raw_line").rlike(rf"(?s)\A{pattern}"), error_type)
        for error_type, pattern in _ERROR_PATTERNS.items()
    )
    return lines.withColumn(
        "line_class", F.coalesce(*error_cases, F.lit(VALID_LINE_CLASS))
    )


def count_line_classes(classified: DataFrame) -> DataFrame:
    """Count the lines of each `path`, in total (`n_lines`) and per class."""
    class_counts = (
        F.count_if(F.col("line_class") == name).alias(f"n_{name}")
        for name in [*_ERROR_PATTERNS, VALID_LINE_CLASS]
    )
    return classified.groupBy("path").agg(F.count("*").alias("n_lines"), *class_counts)


def doc_id_conflicts(records: DataFrame) -> DataFrame:
    """Find ids that appear in multiple shards, or differ only in padding, case or leading zeros."""
    lowercase_id = F.translate(
        F.trim("doc_id"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    )
    return (
        records.filter(F.col("doc_id").isNotNull())
        .select(
            F.regexp_replace(lowercase_id, r"(?s)\A0+(?=.)", "").alias("plain_id"),
            "doc_id",
            "shard",
            F.unhex(F.sha2("text", 256)).alias("digest"),
        )
        .groupBy("plain_id")
        .agg(
            F.count("*").alias("n_records"),
            F.count_distinct("doc_id").alias("n_spellings"),
            F.count_distinct("shard").alias("n_shards"),
            F.count_distinct("digest").alias("n_texts"),
        )
        .filter((F.col("n_spellings") > 1) | (F.col("n_shards") > 1))
    )
