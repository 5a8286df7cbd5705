"""Queries that prepare the input tiers and run experiments on them."""

from pyspark.sql import DataFrame, SparkSession

from lexmill.jobs import experiments
from lexmill.jobs.tiers import file_totals, store_collection_tiers, store_shard_tiers
from lexmill.operators import listings, tier_statistics, tiers
from lexmill.plans.scratch import materialize, scratch_path
from lexmill.plans.sizes import collect_distinct_values
from lexmill.queries import sql
from lexmill.sources.results import write_tiers
from lexmill.sources.tables import load, load_text
from lexmill.storage import escape_glob

_TIER_LINES = f"(SELECT * FROM corpus_lines JOIN {sql.MEMBERS} ON {sql.IN_COLLECTION})"
_TIER_COUNTS = f"""(
    SELECT tier, term, count(*) AS n FROM {sql.explode_terms_sql(_TIER_LINES)} GROUP BY ALL)"""
_LINE_TOTALS = "count(*) AS n_lines, sum(strlen(text) + 1)::BIGINT AS n_bytes"


def collection_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each corpus line once per tier that includes its collection."""
    lines = load(spark, data_dir, "corpus_lines")
    members = load(spark, data_dir, "tier_members")
    return tiers.assign_collection_tiers(lines, members).select(
        "tier", "collection", *lines.columns
    )


COLLECTION_TIERS_SQL = (
    f"SELECT tier, collection, path, line_no, text FROM {_TIER_LINES}"
)


def shard_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document record once per tier that includes its shard."""
    records = load(spark, data_dir, "doc_records")
    return tiers.assign_shard_tiers(records).select("tier", *records.columns)


SHARD_TIERS_SQL = f"""
    SELECT * FROM {sql.tier_shards_sql("SELECT shard FROM doc_records")}
    JOIN doc_records USING (shard)"""


def tier_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the raw-text tiers as a table partitioned by tier, for table-based jobs."""
    tier_lines = collection_tiers(spark, data_dir)
    output_dir = scratch_path(spark, "tiers")
    write_tiers(tier_lines, output_dir)
    return (
        spark.read.schema(tier_lines.schema)
        .parquet(escape_glob(output_dir))
        .select(*tier_lines.columns)
    )


TIER_MATERIALIZE_SQL = COLLECTION_TIERS_SQL


def collection_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw-text tiers, read them back and return line and byte counts per file."""
    members = load(spark, data_dir, "tier_members")
    root = scratch_path(spark, "tiers")
    stored_lines = store_collection_tiers(
        load(spark, data_dir, "corpus_lines"), members, root
    )
    return file_totals(stored_lines, "text", "collection")


COLLECTION_TIERS_JOB_SQL = f"""
    SELECT tier, {sql.RAW_TARGET} AS target_path, collection, {_LINE_TOTALS}
    FROM {_TIER_LINES} GROUP BY ALL"""


def shard_tiers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the CSV tiers, read them back and return line and byte counts per file."""
    stored_lines = store_shard_tiers(
        load(spark, data_dir, "csv_lines"), scratch_path(spark, "tiers")
    )
    return file_totals(stored_lines, "raw_line", "source_path")


SHARD_TIERS_JOB_SQL = f"""
    SELECT tier, {sql.CSV_TARGET} AS target_path, path AS source_path, n_lines, n_bytes
    FROM (SELECT path, {_LINE_TOTALS} FROM csv_lines AS lines(path, line_no, text) GROUP BY path)
    JOIN {sql.tier_shards_sql(f"SELECT path FROM csv_lines WHERE {sql.IS_SHARD}")} ON shard = path
    QUALIFY path = max(path) OVER (PARTITION BY target_path)"""


def word_count_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run word count on each stored raw-text tier and read back the output."""
    lines = load(spark, data_dir, "corpus_lines")
    members = load(spark, data_dir, "tier_members")
    root = scratch_path(spark, "experiment")
    return experiments.word_count_experiment(lines, members, root).read()


WORD_COUNT_EXPERIMENT_SQL = f"""
    WITH counted AS (SELECT * FROM {_TIER_LINES} WHERE {sql.MATCHES_GLOB})
    SELECT tier, term, count(*) AS n FROM {sql.explode_terms_sql("counted")} GROUP BY ALL"""


def inverted_index_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index for each stored shard tier."""
    records = load_text(spark, data_dir, "doc_records")
    root = scratch_path(spark, "experiment")
    return experiments.run_inverted_index_experiment(records, root)


INVERTED_INDEX_EXPERIMENT_SQL = f"""
    SELECT tier, term, {sql.SORTED_IDS} AS doc_ids
    FROM {sql.explode_terms_sql("doc_records")}
    JOIN {sql.tier_shards_sql("SELECT shard FROM doc_records WHERE starts_with(shard, 'part-')")}
    USING (shard)
    GROUP BY ALL"""


def tier_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw-text tier, since its label is not its actual share of the data."""
    lines = load_text(spark, data_dir, "corpus_lines")
    return tier_statistics.profile_tiers(lines, load(spark, data_dir, "tier_members"))


TIER_PROFILE_SQL = f"""
    SELECT tier, coalesce(COLUMNS('^n_'), 0),
           coalesce(n_bytes, 0) / (SELECT sum(strlen(text) + 1) FROM corpus_lines) AS byte_share
    FROM (SELECT DISTINCT tier FROM tier_members)
    LEFT JOIN (SELECT tier, count(DISTINCT path) AS n_files, {_LINE_TOTALS}
               FROM {_TIER_LINES} GROUP BY tier) USING (tier)
    LEFT JOIN (SELECT tier, sum(n)::BIGINT AS n_occurrences, count(*) AS n_terms,
                      count(*) FILTER (n = 1) AS n_singletons
               FROM {_TIER_COUNTS} GROUP BY tier) USING (tier)"""


def tier_count_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the stored word counts for each pair of raw-text tiers."""
    lines = load_text(spark, data_dir, "corpus_lines")
    members = load(spark, data_dir, "tier_members")
    counts = materialize(tier_statistics.count_words_by_tier(lines, members))
    stored_counts = experiments.TierCounts(
        spark, scratch_path(spark, "tiers"), collect_distinct_values(members, "tier")
    )
    stored_counts.complete(lambda tier: counts.filter(counts["tier"] == tier))
    return tier_statistics.compare_tiers(stored_counts.read(), stored_counts.tiers)


TIER_COUNT_COMPARISON_SQL = f"""
    WITH shares AS (SELECT *, n / sum(n) OVER (PARTITION BY tier) AS share FROM {_TIER_COUNTS}),
    pairs AS (SELECT DISTINCT a.tier AS tier_a, b.tier AS tier_b
              FROM tier_members a JOIN tier_members b ON a.tier < b.tier)
    SELECT tier_a, tier_b, count(a + b) AS n_shared, count(a) - n_shared AS n_only_a,
           count(b) - n_shared AS n_only_b, count(*) FILTER (a = b) AS n_same_count,
           CASE WHEN count(a) > 0 AND count(b) > 0 THEN sum(abs(gap)) / 2 END AS distance
    FROM (SELECT tier_a, tier_b, term, max(n) FILTER (tier = tier_a) AS a,
                 max(n) FILTER (tier = tier_b) AS b, sum(if(tier = tier_a, share, -share)) AS gap
          FROM pairs LEFT JOIN shares ON tier IN (tier_a, tier_b) GROUP BY ALL)
    GROUP BY tier_a, tier_b"""


def byte_share_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shards to nested tiers by cumulative byte share, to handle uneven shard sizes."""
    return tiers.assign_byte_share_tiers(load(spark, data_dir, "object_listing"))


BYTE_SHARE_TIERS_SQL = f"""
    SELECT tier, path, size_bytes, cumulative_bytes::BIGINT AS cumulative_bytes
    FROM (SELECT *, unnest([25, 75, 100]) AS tier
          FROM (SELECT *, sum(size_bytes) OVER (ORDER BY path) AS cumulative_bytes,
                       sum(size_bytes) OVER () AS total
                FROM object_listing WHERE {sql.IS_SHARD}))
    QUALIFY tier = 100 OR path <= min(path) FILTER (100 * cumulative_bytes >= tier * total)
                                  OVER (PARTITION BY tier)"""


def sampled_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested random samples of whole documents, avoiding shard-order bias."""
    return tiers.assign_sampled_tiers(load(spark, data_dir, "doc_records"))


def rebase_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each listed job output file to its rebased and flattened archive paths."""
    return listings.relocate(
        load(spark, data_dir, "object_listing"), "output/", "archive/"
    )


REBASE_PATHS_SQL = """
    SELECT path, 'archive' || substr(path, length('output/')) AS rebased,
           'archive/' || split_part(path, '/', -1) AS flattened
    FROM object_listing WHERE starts_with(path, 'output/') AND NOT ends_with(path, '/')"""


def tier_copy_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the copy manifest for the raw and CSV tiers from the object listing."""
    listing = load(spark, data_dir, "object_listing")
    return listings.tier_copy_manifest(listing, load(spark, data_dir, "tier_members"))


TIER_COPY_MANIFEST_SQL = sql.copy_manifest_sql("object_listing")


def tier_sync_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the copies needed to resume an interrupted raw tier sync, and flag orphaned files."""
    listing = load(spark, data_dir, "object_listing")
    return listings.tier_sync_plan(listing, load(spark, data_dir, "tier_members"))


TIER_SYNC_PLAN_SQL = f"""
    WITH files AS (SELECT * FROM object_listing WHERE NOT ends_with(path, '/'))
    SELECT coalesce(s.target, t.path) AS target_path, s.path AS source_path,
           CASE WHEN s.path IS NULL THEN 'orphan' WHEN t.path IS NULL THEN 'copy'
                WHEN s.size_bytes = t.size_bytes AND s.etag = t.etag THEN 'keep'
                ELSE 'refresh' END AS action,
           if(action IN ('copy', 'refresh'), s.size_bytes, 0) AS bytes_to_copy
    FROM (SELECT *, {sql.RAW_TARGET} AS target
          FROM files JOIN {sql.MEMBERS} ON {sql.IN_COLLECTION}) s
    FULL JOIN (SELECT * FROM files WHERE starts_with(path, 'input_escala/crudos_')) t
      ON s.target = t.path"""


def storage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up file counts and bytes for every directory in the object listing."""
    return listings.storage_rollup(load(spark, data_dir, "object_listing"))


STORAGE_ROLLUP_SQL = """
    SELECT left(path, cut) AS folder, (len(string_split(folder, '/')) - 1)::INT AS depth,
           count(*) AS n_files, sum(size_bytes)::BIGINT AS n_bytes,
           max(modified_at) AS last_modified
    FROM (SELECT *, unnest(generate_series(1, length(path))) AS cut
          FROM object_listing WHERE NOT ends_with(path, '/'))
    WHERE substr(path, cut, 1) = '/' GROUP BY folder"""
