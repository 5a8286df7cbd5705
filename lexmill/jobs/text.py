"""Word count, cleaning, audit and indexing jobs for text and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.evaluation import evaluate_once
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.operators.audits import (
    VALID_LINE_CLASS,
    classify_csv_lines,
    count_line_classes,
)
from lexmill.operators.counts import word_count
from lexmill.operators.index import build_blocked_index
from lexmill.plans.scratch import short_lived_scratch
from lexmill.plans.sizes import get_shuffle_partitions
from lexmill.sources.results import write_counts, write_index
from lexmill.sources.text import read_documents_csv, read_text

# Enough shards that 25% and 75% of them are whole numbers greater than one.
_MIN_SHARDS = 8


def count_words(
    spark: SparkSession,
    pattern: str,
    output_path: str,
    rules: TermRules = DEFAULT_RULES,
) -> None:
    """Count the terms in the text files matching `pattern` and write `term<TAB>count` lines.

    Fails without side effects if no files match or `output_path` already exists.
    """
    write_counts(word_count(read_text(spark, pattern), rules=rules), output_path)


def build_index(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: TermRules = DEFAULT_RULES,
) -> None:
    """Index the `id,text` CSV files under `input_path` and write `term<TAB>[id, id]` lines.

    Fails without side effects if `input_path` is missing or `output_path` already exists.
    """
    storage.require_absent(spark, output_path)
    with short_lived_scratch(spark):
        write_index(
            build_blocked_index(read_documents_csv(spark, input_path), rules=rules),
            output_path,
        )


def clean_corpus(
    lines: DataFrame,
    output_path: str,
    n_shards: int | None = None,
    rules: TermRules = DEFAULT_RULES,
) -> None:
    """Convert lines (`path`, `line_no`, `text`) to `id,text` shards for indexing, in a new folder.

    Each line containing a term becomes a record of its tokens, which the indexer reads losslessly.
    Its id is `<path>:<line_no>` with the path URL-encoded, so search hits trace back to source lines.
    Records are hash-partitioned by id, so any subset of the shards is an unbiased sample.
    """
    n_shards = n_shards or max(_MIN_SHARDS, get_shuffle_partitions(lines.sparkSession))
    encoded_path = F.replace(F.url_encode("path"), F.lit("%2F"), F.lit("/"))
    tokens = F.col("tokens")
    records = (
        lines.select(F.concat_ws(":", encoded_path, "line_no").alias("doc_id"), "text")
        .repartition(n_shards, "doc_id")
        .select("doc_id", evaluate_once(rules.tokens("text")).alias("tokens"))
        .filter(F.exists(tokens, rules.keeps))
        .select("doc_id", F.array_join(tokens, " "))
    )
    storage.require_absent(lines.sparkSession, output_path)
    records.write.csv(output_path)


def audit_shards(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write invalid CSV lines to a new table at `quarantine_path`; return class counts per file."""
    classified = classify_csv_lines(lines)
    storage.write_table(
        classified.filter(F.col("line_class") != VALID_LINE_CLASS), quarantine_path
    )
    return count_line_classes(classified)
