"""Tokenization, word count and phrase queries over the corpus."""

from pyspark.sql import DataFrame, SparkSession

from lexmill.functions.text import UNICODE_RULES
from lexmill.jobs.incremental_count import IncrementalCount, with_load_month
from lexmill.operators import counts, phrases, spelling, tokens
from lexmill.operators.tiers import join_collections
from lexmill.plans.scratch import scratch_path
from lexmill.queries import sql
from lexmill.sources.tables import load, load_text

_COLLECTION_COUNTS = f"""(
    SELECT {sql.COLLECTION} AS collection, term, count(*) AS n
    FROM {sql.explode_terms_sql("corpus_lines")} WHERE collection IS NOT NULL GROUP BY ALL)"""


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each term in the documents."""
    return counts.word_count(load_text(spark, data_dir, "documents"))


WORD_COUNT_SQL = f"SELECT term, count(*) AS n FROM {sql.explode_terms_sql('documents')} GROUP BY term"


def word_count_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corpus words with Unicode tokenization, preserving accented and non-Latin words."""
    return counts.word_count(
        load_text(spark, data_dir, "corpus_lines"), rules=UNICODE_RULES
    )


WORD_COUNT_UNICODE_SQL = rf"""
    SELECT term, count(*) AS n
    FROM (SELECT unnest(regexp_extract_all({sql.lowercase_sql("text")}, '[\pL\pM\pN]+')) AS term
          FROM corpus_lines)
    WHERE length(term) >= 3 AND term NOT IN {sql.STOP_LIST} GROUP BY term"""


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the corpus and replace everything except ASCII letters and digits with spaces."""
    return tokens.normalize_text(load_text(spark, data_dir, "corpus_lines"))


NORMALIZE_TEXT_SQL = f"""
    SELECT path, line_no, regexp_replace({sql.lowercase_sql("text")}, '[^a-z0-9]', ' ', 'g') AS clean_text
    FROM corpus_lines"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the records, flagging stop words and tokens that pass the filters."""
    return tokens.tokenize(load_text(spark, data_dir, "doc_records")).select(
        "shard", "line_no", "pos", "doc_id", "token", "is_stop", "kept"
    )


TOKENIZE_SQL = f"""
    SELECT *, token IN {sql.STOP_LIST} AS is_stop, NOT is_stop AND length(token) >= 3 AS kept
    FROM (SELECT shard, line_no, (generate_subscripts(words, 1) - 1)::INT AS pos, doc_id,
                 unnest(words) AS token
          FROM (SELECT *, {sql.tokens()} AS words FROM doc_records))"""


def filter_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the record tokens that pass the stop word and minimum length filters."""
    return tokens.explode_terms(load_text(spark, data_dir, "doc_records"))


FILTER_TERMS_SQL = (
    f"SELECT shard, line_no, doc_id, term FROM {sql.explode_terms_sql('doc_records')}"
)


def token_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much normalization and the length and stop word filters drop per corpus file."""
    return tokens.audit_token_filters(load_text(spark, data_dir, "corpus_lines"))


TOKEN_FILTER_AUDIT_SQL = f"""
    SELECT path, count(*) AS n_lines, count(*) FILTER (kept = 0) AS n_termless_lines,
           count(*) FILTER (regexp_matches(text, '[^[:ascii:]]')) AS n_non_ascii_lines,
           sum(len(lengths))::BIGINT AS n_tokens, sum(short)::BIGINT AS n_short,
           sum(len(lengths) - short - kept)::BIGINT AS n_stop, sum(kept)::BIGINT AS n_kept,
           coalesce(max(list_max(lengths)), 0)::INT AS longest_token
    FROM (SELECT path, text, list_transform({sql.tokens()}, lambda t: length(t)) AS lengths,
                 len(list_filter(lengths, lambda n: n < 3)) AS short, len({sql.terms()}) AS kept
          FROM corpus_lines)
    GROUP BY path"""


def top_terms_per_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent terms in each collection."""
    return counts.top_terms(_count_words_by_collection(spark, data_dir))


TOP_TERMS_PER_COLLECTION_SQL = f"""
    SELECT collection,
           (row_number() OVER (PARTITION BY collection ORDER BY n DESC, term))::INT AS term_rank,
           term, n, n / sum(n) OVER (PARTITION BY collection) AS share
    FROM {_COLLECTION_COUNTS} QUALIFY term_rank <= 100"""


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most overrepresented terms in each collection by log-likelihood ratio."""
    return counts.distinctive_terms(_count_words_by_collection(spark, data_dir))


DISTINCTIVE_TERMS_SQL = f"""
    SELECT collection, term, n, n_other,
           2 * (n * ln(n / (a * p)) + if(n_other = 0, 0, n_other * ln(n_other / (b * p)))) AS score
    FROM (SELECT *, (sum(n) OVER (PARTITION BY term) - n)::BIGINT AS n_other,
                 sum(n) OVER (PARTITION BY collection) AS a, sum(n) OVER () - a AS b,
                 (n + n_other) / (a + b) AS p
          FROM {_COLLECTION_COUNTS})
    WHERE n * b > n_other * a
    QUALIFY row_number() OVER (PARTITION BY collection ORDER BY score DESC, term) <= 50"""


def term_rank_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all terms by frequency and compute the cumulative corpus coverage at each rank."""
    return counts.rank_coverage(
        counts.word_count(load_text(spark, data_dir, "corpus_lines"))
    )


TERM_RANK_COVERAGE_SQL = f"""
    SELECT term, n, row_number() OVER ranking AS term_rank,
           (sum(n) OVER ranking)::BIGINT AS cumulative_n, cumulative_n / sum(n) OVER () AS coverage
    FROM (SELECT term, count(*) AS n FROM {sql.explode_terms_sql("corpus_lines")} GROUP BY term)
    WINDOW ranking AS (ORDER BY n DESC, term)"""


def stop_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terms that occur on at least 1% of the lines of every collection assigned to a tier."""
    collections = load(spark, data_dir, "tier_members").select("collection")
    lines = join_collections(load_text(spark, data_dir, "corpus_lines"), collections)
    return counts.stop_word_candidates(lines)


STOP_WORD_CANDIDATES_SQL = f"""
    WITH filed AS (
        SELECT *, count(*) OVER (PARTITION BY collection) AS size
        FROM (SELECT *, {sql.COLLECTION} AS collection FROM corpus_lines)
        WHERE collection IN (SELECT collection FROM tier_members))
    SELECT term, sum(n)::BIGINT AS n, min(n_lines / size) AS min_line_share
    FROM (SELECT collection, size, term, count(*) AS n, count(DISTINCT (path, line_no)) AS n_lines
          FROM {sql.explode_terms_sql("filed")} GROUP BY ALL)
    GROUP BY term
    HAVING count(*) FILTER (100 * n_lines >= size)
         = (SELECT count(DISTINCT collection) FROM filed)"""


def phrase_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recurring bigrams and trigrams in the corpus, including those spanning line breaks."""
    return phrases.phrase_counts(load(spark, data_dir, "corpus_lines"))


PHRASE_COUNTS_SQL = f"""
    WITH words AS (
        SELECT *, row_number() OVER (PARTITION BY path ORDER BY line_no, pos) AS place,
               length(word) >= 3 AND word NOT IN {sql.STOP_LIST} AS kept
        FROM (SELECT path, line_no, unnest(words) AS word, generate_subscripts(words, 1) AS pos
              FROM (SELECT *, {sql.tokens()} AS words FROM corpus_lines))),
    phrases AS (
        SELECT path, 2 AS n_words, word || ' ' || lead(word) OVER file AS phrase
        FROM words WINDOW file AS (PARTITION BY path ORDER BY place)
        QUALIFY kept AND lead(kept) OVER file
        UNION ALL
        SELECT path, 3, word || ' ' || lead(word) OVER file || ' ' || lead(word, 2) OVER file
        FROM words WINDOW file AS (PARTITION BY path ORDER BY place)
        QUALIFY kept AND lead(kept, 2) OVER file)
    SELECT phrase, n_words, count(*) AS n, count(DISTINCT path) AS n_files
    FROM phrases GROUP BY ALL HAVING n >= 2"""


def term_associations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of nearby terms in the records."""
    return phrases.term_associations(load_text(spark, data_dir, "doc_records"))


TERM_ASSOCIATIONS_SQL = f"""
    WITH words AS {sql.explode_terms_sql("doc_records")},
    pairs AS (
        SELECT least(x.term, y.term) AS term_a, greatest(x.term, y.term) AS term_b, count(*) AS n
        FROM (SELECT *, "at" + unnest([1, 2, 3, 4]) AS near FROM words) x
        JOIN words y ON x.shard = y.shard AND x.line_no = y.line_no AND x.near = y."at"
        WHERE x.term <> y.term GROUP BY ALL),
    margins AS (
        SELECT term, sum(n) AS m FROM (SELECT unnest([term_a, term_b]) AS term, n FROM pairs)
        GROUP BY term)
    SELECT term_a, term_b, n, 2 * (SELECT sum(n) FROM pairs) * n / (a.m * b.m) AS lift
    FROM pairs JOIN margins a ON a.term = term_a JOIN margins b ON b.term = term_b WHERE n >= 5"""


def term_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the terms in the records by their centrality in the term adjacency graph."""
    return phrases.term_centrality(load_text(spark, data_dir, "doc_records"))


def term_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group long corpus words into spelling variants connected by single-character edits."""
    return spelling.group_spelling_variants(
        counts.word_count(load_text(spark, data_dir, "corpus_lines"))
    )


def word_count_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a persisted word count incrementally from monthly batches of corpus files."""
    lines = load_text(spark, data_dir, "corpus_lines")
    incremental_count = IncrementalCount(spark, scratch_path(spark, "word-count"))
    incremental_count.apply(
        with_load_month(lines, load(spark, data_dir, "object_listing"))
    )
    return incremental_count.read()


WORD_COUNT_INCREMENTAL_SQL = f"""
    SELECT term, count(*) AS n, count(DISTINCT path) AS n_files,
           min(month) AS first_load, max(month) AS last_load
    FROM (SELECT path, term, coalesce(strftime(modified_at, '%Y-%m'), 'unlisted') AS month
          FROM {sql.explode_terms_sql("corpus_lines")} LEFT JOIN object_listing USING (path))
    GROUP BY term"""


def _count_words_by_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = counts.with_collection(load_text(spark, data_dir, "corpus_lines"))
    return counts.word_count(lines, by=["collection"])
