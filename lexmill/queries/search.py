"""Queries that run saved searches against the document records."""

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators import index, search, spelling, term_statistics
from lexmill.queries import sql
from lexmill.sources.tables import load, load_text

_WANTED = f"(SELECT DISTINCT search_id, unnest(wanted) AS term FROM {sql.SEARCHES})"
_VOCABULARY = f"(SELECT DISTINCT term, df AS n_docs FROM {sql.TERM_FREQUENCIES})"


def boolean_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return the documents with all required terms and no excluded terms."""
    postings = index.postings(load_text(spark, data_dir, "doc_records"))
    return search.boolean_search(postings, load(spark, data_dir, "saved_searches"))


BOOLEAN_SEARCH_SQL = f"""
    SELECT search_id, doc_id
    FROM (SELECT doc_id, list(term) AS held FROM {sql.TERM_FREQUENCIES} GROUP BY doc_id)
    JOIN {sql.SEARCHES} ON {sql.MATCHES_SEARCH}"""


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return the documents that contain the query as an exact phrase."""
    records = load_text(spark, data_dir, "doc_records")
    return search.phrase_search(records, load(spark, data_dir, "saved_searches"))


PHRASE_SEARCH_SQL = f"""
    WITH texts AS (
        SELECT shard, line_no, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS pos
        FROM (SELECT *, {sql.tokens()} AS words FROM doc_records WHERE doc_id IS NOT NULL)),
    phrases AS (
        SELECT search_id, len(words) AS size, unnest(words) AS word,
               generate_subscripts(words, 1) AS place
        FROM (SELECT *, {sql.tokens("query_text")} AS words FROM saved_searches))
    SELECT search_id, doc_id, count(*) AS n_matches
    FROM (SELECT search_id, doc_id FROM texts JOIN phrases USING (word)
          GROUP BY search_id, size, shard, line_no, doc_id, pos - place HAVING count(*) = size)
    GROUP BY ALL"""


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each search, return the top ten documents by BM25 score."""
    records = load_text(spark, data_dir, "doc_records")
    return search.ranked_search(records, load(spark, data_dir, "saved_searches"))


RANKED_SEARCH_SQL = f"""
    WITH sized AS (
        SELECT *, sum(tf) OVER (PARTITION BY doc_id) AS l, sum(tf) OVER () / {sql.N_DOCUMENTS} AS m
        FROM {sql.TERM_FREQUENCIES}),
    scores AS (
        SELECT search_id, doc_id,
               sum(ln(1 + ({sql.N_DOCUMENTS} - df + 0.5) / (df + 0.5))
                   * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * l / m))) AS score
        FROM sized JOIN {_WANTED} USING (term) GROUP BY search_id, doc_id)
    SELECT search_id,
           (row_number() OVER (PARTITION BY search_id ORDER BY round(score, 9) DESC, doc_id))::INT
           AS hit_rank, doc_id, score
    FROM scores QUALIFY hit_rank <= 10"""


def term_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five autocomplete terms by document frequency per 2-5 character prefix."""
    return term_statistics.build_term_completions(_load_vocabulary(spark, data_dir))


TERM_COMPLETION_SQL = f"""
    SELECT left(term, typed) AS prefix,
           (row_number() OVER (PARTITION BY prefix ORDER BY n_docs DESC, term))::INT AS term_rank,
           term, n_docs
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS typed FROM {_VOCABULARY})
    WHERE typed <= length(term) QUALIFY term_rank <= 5"""


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three indexed terms for each out-of-vocabulary query term."""
    query_terms = search.explode_required_terms(load(spark, data_dir, "saved_searches"))
    return spelling.suggest_spellings(_load_vocabulary(spark, data_dir), query_terms)


SPELLING_SUGGESTIONS_SQL = f"""
    WITH vocabulary AS {_VOCABULARY},
    missing AS (SELECT term AS query_term FROM {_WANTED} EXCEPT SELECT term FROM vocabulary)
    SELECT query_term,
           (row_number() OVER (PARTITION BY query_term ORDER BY distance, n_docs DESC, term))::INT
           AS suggestion_rank, term AS suggestion, distance, n_docs
    FROM (SELECT *, levenshtein(query_term, term)::INT AS distance
          FROM missing JOIN vocabulary ON abs(length(query_term) - length(term)) <= 2)
    WHERE distance <= 2 QUALIFY suggestion_rank <= 3"""


def _load_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_statistics.compute_document_frequencies(
        load_text(spark, data_dir, "doc_records")
    )
