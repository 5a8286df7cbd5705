"""Evaluate a table of searches (`search_id`, `query_text`, `exclude_text`) in one pass."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.functions.numbers import round_score
from lexmill.functions.text import DEFAULT_RULES, TermRules
from lexmill.operators.term_statistics import documents
from lexmill.plans.joins import lookup_join
from lexmill.plans.ordered import top_k
from lexmill.plans.scratch import materialize


def parse_searches(searches: DataFrame, rules: TermRules = DEFAULT_RULES) -> DataFrame:
    """Parse each search into distinct required (`wanted`) and `excluded` terms.

    Searches with no required terms are dropped.
    """
    return searches.select(
        "search_id",
        rules.distinct_terms("query_text").alias("wanted"),
        rules.distinct_terms(F.coalesce("exclude_text", F.lit(""))).alias("excluded"),
    ).filter(F.size("wanted") > 0)


def explode_required_terms(
    searches: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per search and required `term`, with the required term count `n_wanted`."""
    return parse_searches(searches, rules).select(
        "search_id",
        F.size("wanted").alias("n_wanted"),
        F.explode("wanted").alias("term"),
    )


def boolean_search(
    postings: DataFrame, searches: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Find documents in postings (`term`, `doc_id`) with all required and no excluded terms."""
    query_terms = parse_searches(searches, rules).select(
        "search_id",
        F.size("wanted").alias("n_wanted"),
        F.posexplode(F.concat("wanted", "excluded")).alias("place", "term"),
    )
    matched = lookup_join(
        postings.filter("doc_id IS NOT NULL"), query_terms, "term", "left_semi"
    )
    is_required = F.col("place") < F.col("n_wanted")
    return (
        lookup_join(matched.select("term", "doc_id").distinct(), query_terms, "term")
        .groupBy("search_id", "doc_id")
        .agg(
            (F.every(is_required) & (F.count("*") == F.max("n_wanted"))).alias(
                "matches"
            )
        )
        .filter("matches")
        .drop("matches")
    )


def phrase_search(
    records: DataFrame, searches: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Count exact phrase matches per search and document, stop words included.

    Phrases are joined on bigrams, which are far more selective than single tokens. A match is a
    start position in a record (`shard`, `line_no`) at which all of the phrase's bigrams align.
    """
    tokens = F.col("tokens")
    bigrams = F.zip_with(
        tokens,
        F.slice(tokens, 2, F.size(tokens)),
        lambda a, b: F.concat(a, F.lit(" "), b),
    )
    ngrams = F.when(F.size(tokens) == 1, tokens).otherwise(F.array_compact(bigrams))
    query_ngrams = searches.select(
        "search_id", rules.tokens("query_text").alias("tokens")
    ).select(
        "search_id",
        F.size(ngrams).alias("n_pieces"),
        F.posexplode(ngrams).alias("offset", "piece"),
    )
    record_keys = ["shard", "line_no", "doc_id"]
    record_ngrams = (
        records.filter(F.col("doc_id").isNotNull())
        .select(*record_keys, rules.tokens("text").alias("tokens"))
        .select(*record_keys, F.explode(F.array(tokens, bigrams)).alias("pieces"))
        .select(*record_keys, F.posexplode("pieces").alias("pos", "piece"))
    )
    return (
        lookup_join(record_ngrams, query_ngrams, "piece")
        .groupBy(
            "search_id", *record_keys, (F.col("pos") - F.col("offset")).alias("start")
        )
        .agg((F.count("*") == F.max("n_pieces")).alias("lines_up"))
        .filter("lines_up")
        .groupBy("search_id", "doc_id")
        .agg(F.count("*").alias("n_matches"))
    )


def ranked_search(
    records: DataFrame,
    searches: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    rules: TermRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the top `k` documents per search, ranked by Okapi BM25 with parameters `k1`, `b`."""
    query_terms = explode_required_terms(searches, rules).select("search_id", "term")
    tokens = documents(records).select(
        "doc_id", F.explode_outer(rules.long_tokens("text")).alias("token")
    )
    term_lookup = query_terms.select("term", F.col("term").alias("token")).distinct()
    # Non-query terms only affect document length, so they collapse into one row with a null term.
    frequencies = materialize(
        lookup_join(tokens, term_lookup, "token", "left")
        .groupBy("doc_id", "term")
        .agg(F.count_if(rules.keeps(F.col("token"))).alias("tf"))
    )
    doc_lengths = materialize(
        frequencies.groupBy("doc_id").agg(F.sum("tf").alias("length"))
    )
    n_documents, mean_length = doc_lengths.agg(F.count("*"), F.avg("length")).first()

    hits = frequencies.filter(F.col("term").isNotNull())
    idf = F.log(1 + (n_documents - F.count("*") + 0.5) / (F.count("*") + 0.5))
    weights = materialize(
        hits.groupBy("term").agg(idf.alias("idf")).join(query_terms, "term")
    )
    tf = F.col("tf")
    saturation = (
        tf * (k1 + 1) / (tf + k1 * (1 - b + b * F.col("length") / F.lit(mean_length)))
    )
    scores = (
        lookup_join(lookup_join(hits, doc_lengths, "doc_id"), weights, "term")
        .groupBy("search_id", "doc_id")
        .agg(F.sum(F.col("idf") * saturation).alias("score"))
    )
    order_by = [round_score(F.col("score")).desc(), "doc_id"]
    top_hits = top_k(scores, ["search_id"], order_by, k, "hit_rank")
    return top_hits.select("search_id", "hit_rank", "doc_id", "score")
