"""Term frequencies, document frequencies and derived tables.

A document consists of all records with the same `doc_id`; records with a null one are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numbers import round_score
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.operators.tokens import explode_terms
from lexmill.plans.joins import lookup_join
from lexmill.plans.ordered import with_row_number, top_k
from lexmill.plans.scratch import materialize


def documents(records: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` from the records with a non-null `doc_id`."""
    return records.filter(F.col("doc_id").isNotNull()).select("doc_id", "text")


def document_count(records: DataFrame) -> Column:
    """Return the number of documents, including those with no terms, as a scalar subquery."""
    return records.agg(F.count_distinct("doc_id")).scalar()


def compute_term_frequencies(
    records: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the term frequency `tf` for each (`doc_id`, `term`)."""
    terms = explode_terms(documents(records), rules=rules)
    return terms.groupBy("doc_id", "term").agg(F.count("*").alias("tf"))


def aggregate_term_totals(frequencies: DataFrame) -> DataFrame:
    """Compute each term's total count `n`, document frequency `n_docs` and `max_tf`."""
    return frequencies.groupBy("term").agg(
        F.sum("tf").alias("n"),
        F.count("*").alias("n_docs"),
        F.max("tf").alias("max_tf"),
    )


def compute_document_frequencies(
    records: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Compute `n_docs`, the number of documents that contain each `term`."""
    return aggregate_term_totals(compute_term_frequencies(records, rules)).select(
        "term", "n_docs"
    )


def build_term_dictionary(
    records: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Return all terms with their totals, `idf` and a 1-based `term_id` in code point order."""
    idf = F.log(document_count(records) / F.col("n_docs")).alias("idf")
    terms = with_row_number(
        aggregate_term_totals(compute_term_frequencies(records, rules)),
        [],
        ["term"],
        "term_id",
    )
    return terms.select("term", "term_id", "n", "n_docs", "max_tf", idf)


def extract_document_keywords(
    records: DataFrame, k: int = 5, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Return the top `k` terms of each document by TF-IDF."""
    frequencies = materialize(compute_term_frequencies(records, rules))
    doc_frequencies = materialize(
        aggregate_term_totals(frequencies).select("term", "n_docs")
    )
    scored = lookup_join(
        frequencies, doc_frequencies, "term", load="n_docs"
    ).withColumn(
        "score", F.col("tf") * F.log(document_count(records) / F.col("n_docs"))
    )
    order_by = [round_score(F.col("score")).desc(), "term"]
    top_terms = top_k(scored, ["doc_id"], order_by, k, "term_rank")
    return top_terms.select("doc_id", "term_rank", "term", "tf", "score")


def build_term_completions(
    vocabulary: DataFrame, k: int = 5, min_prefix: int = 2, max_prefix: int = 5
) -> DataFrame:
    """Return the top `k` completions per `prefix` from (`term`, `n_docs`), ranked by `n_docs`."""
    completions = (
        vocabulary.withColumn(
            "typed", F.explode(F.sequence(F.lit(min_prefix), F.lit(max_prefix)))
        )
        .filter(F.col("typed") <= F.length("term"))
        .withColumn("prefix", F.left("term", "typed"))
    )
    top_terms = top_k(
        completions, ["prefix"], [F.desc("n_docs"), "term"], k, "term_rank"
    )
    return top_terms.select("prefix", "term_rank", "term", "n_docs")
