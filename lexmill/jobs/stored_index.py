"""Persistent inverted index, updated incrementally from document changes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.operators.index import build_posting_blocks, merge_posting_blocks
from lexmill.operators.term_statistics import compute_term_frequencies
from lexmill.plans.ordered import top_k
from lexmill.plans.scratch import materialize
from lexmill.sources.keyed_table import KeyedTable
from lexmill.sources.tables import SCHEMAS

UPSERT, DELETE = "upsert", "delete"

_SCHEMA = (
    "doc_id string, term string, tf bigint, changed_at timestamp_ntz, change_id bigint"
)
_VERSION_COLUMNS = ("changed_at", "change_id")


def is_valid_change() -> Column:
    """Return whether a change has a `doc_id` and is an upsert or a delete. Never null."""
    is_valid = F.col("doc_id").isNotNull() & F.col("change_type").isin(UPSERT, DELETE)
    return F.coalesce(is_valid, F.lit(False))


class StoredIndex:
    """Inverted index in `folder`, with one row per posting so no posting list has to fit in a task.

    Each changed document also has a row with a null term. It records the document's version and acts
    as a tombstone after a delete, so late or replayed changes cannot overwrite newer ones.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: TermRules = DEFAULT_RULES
    ) -> None:
        self._rules = rules
        self._table = KeyedTable(
            spark,
            storage.join(folder, "postings"),
            _SCHEMA,
            ["doc_id"],
            _VERSION_COLUMNS,
        )
        self._invalid = KeyedTable(
            spark,
            storage.join(folder, "invalid_changes"),
            SCHEMAS["doc_changes"],
            ["change_id"],
        )

    def postings(self) -> DataFrame:
        """Return (`term`, `doc_id`, `tf`, `change_id`). Unchanged documents have a null `change_id`."""
        rows = self._table.read().filter(F.col("term").isNotNull())
        return rows.select("term", "doc_id", "tf", "change_id")

    def lists(self) -> DataFrame:
        """Return the posting list (sorted `doc_ids`) for each `term`."""
        return merge_posting_blocks(build_posting_blocks(materialize(self.postings())))

    def invalid_changes(self) -> DataFrame:
        """Return the quarantined changes, deduplicated."""
        return self._invalid.read()

    def initialize(self, records: DataFrame) -> None:
        """Index the records, unless the index has already been written to."""
        if self._table.is_new():
            null_version = {"changed_at": F.lit(None), "change_id": F.lit(None)}
            self._table.commit(
                compute_term_frequencies(records, self._rules).withColumns(null_version)
            )

    def apply(self, changes: DataFrame) -> None:
        """Append each document's latest change without reading existing rows (merge-on-read)."""
        invalid = changes.filter(~is_valid_change())
        if not invalid.isEmpty():
            self._invalid.commit(invalid.distinct())

        latest_first = [F.desc(column) for column in _VERSION_COLUMNS]
        text = F.coalesce(
            F.when(F.col("change_type") == UPSERT, F.col("text")), F.lit("")
        )
        self._table.commit(
            top_k(
                changes.filter(is_valid_change()), ["doc_id"], latest_first, 1, "_nth"
            )
            .withColumn(
                "term", F.explode(F.array_append(self._rules.terms(text), None))
            )
            .groupBy("doc_id", "term", *_VERSION_COLUMNS)
            .agg(F.count("term").alias("tf"))
        )
