"""Queries for file-based readers, writers and jobs. Line tables are first written out as files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.functions.paths import first_folder
from lexmill.jobs.text import audit_shards, build_index, clean_corpus, count_words
from lexmill.jobs.tiers import copy_tiers
from lexmill.layout import DEFAULT_LAYOUT
from lexmill.operators.counts import word_count
from lexmill.operators.index import build_blocked_index
from lexmill.plans.scratch import scratch_path
from lexmill.queries import sql
from lexmill.sources.files import list_files, write_files
from lexmill.sources.results import read_result_lines, write_counts, write_index
from lexmill.sources.tables import load, load_text
from lexmill.sources.text import read_documents_csv, read_text

_CORPUS_PATTERN = f"{DEFAULT_LAYOUT.corpus}*/*"

_INDEX_LINE = (
    "concat(term, chr(9), '[', string_agg(DISTINCT doc_id, ', ' ORDER BY doc_id), ']')"
)
_CSV_FIELD = r'(?:"((?:[^"\\]|\\.)*)"?|([^,]*))'
_CSV_RECORDS = rf"""(
    SELECT path, nullif(replace(f.quoted_id, '\"', '"') || f.id, '') AS doc_id,
           nullif(replace(f.quoted_text, '\"', '"') || f.text, '') AS text
    FROM (SELECT path, regexp_extract(raw_line, '^{_CSV_FIELD}(?:,{_CSV_FIELD})?',
                                      ['quoted_id', 'id', 'quoted_text', 'text']) AS f
          FROM csv_lines WHERE regexp_matches(raw_line, '[^ \t]')))"""


def text_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to gzipped text files and read back their lines."""
    text_dir = scratch_path(spark, "text")
    load_text(spark, data_dir, "documents").select("text").dropna().write.text(
        text_dir, "gzip"
    )
    return read_text(spark, storage.escape_glob(text_dir)).select("text")


TEXT_SCAN_SQL = r"""
    SELECT unnest(regexp_split_to_array(text || chr(10), '\r\n|\r|\n')[:-2]) AS text
    FROM documents"""


def corpus_glob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines in all collection directories, with their collection and source path."""
    lines = read_text(spark, _CORPUS_PATTERN, root=_write_corpus_files(spark, data_dir))
    return lines.select(
        first_folder(F.col("path"), DEFAULT_LAYOUT.corpus).alias("collection"), "*"
    )


CORPUS_GLOB_SCAN_SQL = f"""
    SELECT {sql.COLLECTION} AS collection, path, text FROM corpus_lines WHERE {sql.MATCHES_GLOB}"""


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the word count job on the collection directories and return its output lines."""
    root = _write_corpus_files(spark, data_dir)
    output_path = scratch_path(spark, "word-count")
    count_words(
        spark, storage.join(storage.escape_glob(root), _CORPUS_PATTERN), output_path
    )
    return read_result_lines(spark, output_path)


WORD_COUNT_JOB_SQL = f"""
    SELECT term, term || chr(9) || count(*) AS line
    FROM {sql.explode_terms_sql(f"({CORPUS_GLOB_SCAN_SQL})")} GROUP BY term"""


def csv_document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV records using the same parsing as the index job."""
    return read_documents_csv(spark, "", root=_write_csv_files(spark, data_dir))


CSV_DOCUMENT_SCAN_SQL = f"SELECT * FROM {_CSV_RECORDS}"


def inverted_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the index job on the CSV files and return its output lines."""
    output_path = scratch_path(spark, "index")
    build_index(
        spark, storage.escape_glob(_write_csv_files(spark, data_dir)), output_path
    )
    return read_result_lines(spark, output_path)


INVERTED_INDEX_JOB_SQL = f"""
    SELECT term, {_INDEX_LINE} AS line FROM {sql.explode_terms_sql(_CSV_RECORDS)} GROUP BY term"""


def word_count_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table's word counts in the job's TSV format and read them back."""
    output_path = scratch_path(spark, "word-count")
    write_counts(word_count(load_text(spark, data_dir, "documents")), output_path)
    return read_result_lines(spark, output_path).select("line")


WORD_COUNT_TSV_SQL = f"""
    SELECT term || chr(9) || count(*) AS line FROM {sql.explode_terms_sql("documents")} GROUP BY term"""


def inverted_index_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents table's inverted index in the job's TSV format and read it back."""
    output_path = scratch_path(spark, "index")
    write_index(
        build_blocked_index(load_text(spark, data_dir, "documents")), output_path
    )
    return read_result_lines(spark, output_path).select("line")


INVERTED_INDEX_TSV_SQL = f"""
    SELECT {_INDEX_LINE} AS line
    FROM (SELECT term, doc_id::VARCHAR AS doc_id FROM {sql.explode_terms_sql("documents")})
    GROUP BY term"""


def csv_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned corpus as `id,text` shards and load them with the index job's reader."""
    output_path = scratch_path(spark, "shards")
    clean_corpus(load(spark, data_dir, "corpus_lines"), output_path)
    shard = F.substring_index("path", "-", 2).alias("shard")
    return read_documents_csv(spark, "", root=output_path).select(
        shard, "doc_id", "text"
    )


def csv_shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid and invalid lines per CSV file and quarantine the invalid ones."""
    return audit_shards(
        load(spark, data_dir, "csv_lines"), scratch_path(spark, "quarantine")
    )


_STRICT_FIELD = r'("([^"\\]|\\.)*"|[^,"]*)'
CSV_SHARD_AUDIT_SQL = rf"""
    SELECT path, count(*) AS n_lines,
           count(*) FILTER (class = 'blank') AS n_blank,
           count(*) FILTER (class = 'bad_quotes') AS n_bad_quotes,
           count(*) FILTER (class = 'extra_fields') AS n_extra_fields,
           count(*) FILTER (class = 'no_id') AS n_no_id,
           count(*) FILTER (class = 'no_text') AS n_no_text,
           count(*) FILTER (class = 'ok') AS n_ok
    FROM (SELECT path, regexp_extract_all(raw_line || ',', '{_STRICT_FIELD},', 1) AS fields,
                 CASE WHEN trim(raw_line, ' ' || chr(9)) = '' THEN 'blank'
                      WHEN NOT regexp_full_match(raw_line || ',', '({_STRICT_FIELD},)+')
                           THEN 'bad_quotes'
                      WHEN len(fields) > 2 THEN 'extra_fields'
                      WHEN fields[1] IN ('', '""') THEN 'no_id'
                      WHEN coalesce(fields[2], '') IN ('', '""') THEN 'no_text'
                      ELSE 'ok' END AS class
          FROM csv_lines)
    GROUP BY path"""


def file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored corpus files and CSV shards with their sizes."""
    prefixes = [DEFAULT_LAYOUT.corpus, DEFAULT_LAYOUT.shards]
    return list_files(spark, _write_corpus_and_csv_files(spark, data_dir), prefixes)


FILE_LISTING_SQL = """
    SELECT path, prefix, sum(strlen(text) + 1)::BIGINT AS size_bytes
    FROM (SELECT path, text, 'input/' AS prefix FROM corpus_lines
          UNION ALL SELECT path, raw_line, 'output/csv_limpios/part-' FROM csv_lines)
    WHERE starts_with(path, prefix) GROUP BY ALL"""


def tier_copy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the stored files byte for byte into the tier directories and list the copies."""
    root = _write_corpus_and_csv_files(spark, data_dir)
    copy_tiers(load(spark, data_dir, "tier_members"), root)
    prefixes = [DEFAULT_LAYOUT.raw_tiers, DEFAULT_LAYOUT.csv_tiers]
    return list_files(spark, root, prefixes).drop("prefix")


TIER_COPY_JOB_SQL = f"""
    SELECT target_path AS path, arg_max(size_bytes, source_path) AS size_bytes
    FROM ({sql.copy_manifest_sql(f"({FILE_LISTING_SQL})")}) GROUP BY target_path"""


def _write_corpus_files(spark: SparkSession, data_dir: str) -> str:
    return _write_scratch_files(load(spark, data_dir, "corpus_lines"))


def _write_csv_files(spark: SparkSession, data_dir: str) -> str:
    # Every file in this table contains documents, even if it is named like a metadata file.
    return _write_scratch_files(load(spark, data_dir, "csv_lines"), visible=True)


def _write_corpus_and_csv_files(spark: SparkSession, data_dir: str) -> str:
    return _write_scratch_files(
        load(spark, data_dir, "corpus_lines").union(load(spark, data_dir, "csv_lines"))
    )


def _write_scratch_files(lines: DataFrame, visible: bool = False) -> str:
    root = scratch_path(lines.sparkSession, "files")
    write_files(lines.toDF("path", "line_no", "text"), root, visible)
    return root
