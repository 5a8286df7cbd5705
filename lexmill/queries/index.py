"""Queries that build and analyze indexes of the document records."""

from pyspark.sql import DataFrame, SparkSession

from lexmill.jobs.segments import SegmentedIndex
from lexmill.jobs.stored_index import StoredIndex
from lexmill.operators import audits, index, term_statistics
from lexmill.plans.scratch import scratch_path
from lexmill.queries import sql
from lexmill.queries.corpus import TOKENIZE_SQL
from lexmill.sources.tables import load, load_text
from lexmill.storage import write_table

_OCCURRENCES = sql.explode_terms_sql("doc_records")


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index mapping each term to the documents that contain it."""
    return index.inverted_index(load_text(spark, data_dir, "doc_records"))


INVERTED_INDEX_SQL = (
    f"SELECT term, {sql.SORTED_IDS} AS doc_ids FROM {_OCCURRENCES} GROUP BY term"
)


def positional_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store an index of term frequencies and positions per record."""
    postings = index.positional_index(load_text(spark, data_dir, "doc_records"))
    return write_table(
        postings.sortWithinPartitions("term"), scratch_path(spark, "positions")
    )


POSITIONAL_INDEX_SQL = f"""
    SELECT token AS term, shard, line_no, doc_id, count(*)::INT AS tf,
           list(pos ORDER BY pos) AS positions
    FROM ({TOKENIZE_SQL}) WHERE kept GROUP BY ALL"""


def posting_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store posting lists as sorted blocks of at most 128 documents."""
    blocks = index.posting_blocks(load_text(spark, data_dir, "doc_records"))
    return write_table(blocks, scratch_path(spark, "posting-blocks"))


POSTING_BLOCKS_SQL = f"""
    SELECT term, (place - 1) // 128 AS block_no, min(doc_id) AS first_doc, max(doc_id) AS last_doc,
           list(doc_id ORDER BY doc_id) AS doc_ids
    FROM (SELECT term, doc_id, row_number() OVER (PARTITION BY term ORDER BY doc_id) AS place
          FROM {sql.TERM_FREQUENCIES})
    GROUP BY ALL"""


def index_segment_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one index segment per shard and merge the segments into a single index."""
    segmented_index = SegmentedIndex(spark, scratch_path(spark, "segments"))
    segmented_index.build(load(spark, data_dir, "doc_records"))
    return segmented_index.merge(scratch_path(spark, "merged-index"))


INDEX_SEGMENT_MERGE_SQL = f"""
    SELECT term, count(DISTINCT shard) AS n_segments, {sql.SORTED_IDS} AS doc_ids
    FROM {_OCCURRENCES} GROUP BY term"""


def index_apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a stored index, apply document upserts and deletes, and return its posting lists."""
    stored_index = StoredIndex(spark, scratch_path(spark, "index"))
    stored_index.initialize(load_text(spark, data_dir, "doc_records"))
    stored_index.apply(load(spark, data_dir, "doc_changes"))
    return stored_index.lists()


INDEX_APPLY_CHANGES_SQL = f"""
    WITH latest AS {sql.LATEST_CHANGES},
    edited AS (
        SELECT doc_id, text FROM doc_records ANTI JOIN latest USING (doc_id)
        WHERE doc_id IS NOT NULL
        UNION ALL SELECT doc_id, text FROM latest WHERE change_type = 'upsert')
    SELECT term, {sql.SORTED_IDS} AS doc_ids FROM {sql.explode_terms_sql("edited")} GROUP BY term"""


def term_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the term dictionary with term IDs, counts and index statistics."""
    return term_statistics.build_term_dictionary(
        load_text(spark, data_dir, "doc_records")
    )


TERM_DICTIONARY_SQL = f"""
    SELECT term, row_number() OVER (ORDER BY term) AS term_id, sum(tf)::BIGINT AS n,
           count(*) AS n_docs, max(tf) AS max_tf, ln({sql.N_DOCUMENTS} / count(*)) AS idf
    FROM {sql.TERM_FREQUENCIES} GROUP BY term"""


def document_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top five terms by TF-IDF."""
    return term_statistics.extract_document_keywords(
        load_text(spark, data_dir, "doc_records")
    )


DOCUMENT_KEYWORDS_SQL = f"""
    SELECT doc_id,
           (row_number() OVER (PARTITION BY doc_id ORDER BY round(score, 9) DESC, term))::INT
           AS term_rank, term, tf, score
    FROM (SELECT *, tf * ln({sql.N_DOCUMENTS} / df) AS score FROM {sql.TERM_FREQUENCIES})
    QUALIFY term_rank <= 5"""


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and cumulative terms and postings by shard, to predict any tier's index size."""
    return index.vocabulary_growth(load_text(spark, data_dir, "doc_records"))


VOCABULARY_GROWTH_SQL = f"""
    WITH words AS {_OCCURRENCES},
    firsts AS (
        SELECT min(shard) AS shard, 'term' AS kind FROM words GROUP BY term
        UNION ALL
        SELECT min(shard), 'posting' FROM words WHERE doc_id IS NOT NULL GROUP BY term, doc_id
        UNION ALL SELECT shard, 'record' FROM doc_records)
    SELECT shard, row_number() OVER (ORDER BY shard) AS shard_pos,
           count(*) FILTER (kind = 'term') AS new_terms,
           count(*) FILTER (kind = 'posting') AS new_postings,
           (sum(new_terms) OVER (ORDER BY shard))::BIGINT AS total_terms,
           (sum(new_postings) OVER (ORDER BY shard))::BIGINT AS total_postings
    FROM firsts GROUP BY shard"""


def doc_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find document IDs that collide across shards or differ only in case or padding."""
    return audits.doc_id_conflicts(load(spark, data_dir, "doc_records"))


DOC_ID_CONFLICTS_SQL = """
    SELECT coalesce(nullif(ltrim(folded, '0'), ''), right(folded, 1)) AS plain_id,
           count(*) AS n_records, count(DISTINCT doc_id) AS n_spellings,
           count(DISTINCT shard) AS n_shards, count(DISTINCT text) AS n_texts
    FROM (SELECT *, translate(trim(doc_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                              'abcdefghijklmnopqrstuvwxyz') AS folded
          FROM doc_records WHERE doc_id IS NOT NULL)
    GROUP BY plain_id HAVING n_spellings > 1 OR n_shards > 1"""
