"""SQL fragments shared by the DuckDB versions of the queries."""

from lexmill.functions.text import STOP_WORDS

STOP_LIST = "(" + ", ".join(f"'{word}'" for word in STOP_WORDS) + ")"
COLLECTION = "nullif(regexp_extract(path, '^input/([^/]+)/', 1), '')"
MATCHES_GLOB = "regexp_full_match(path, 'input/[^/]+/([^/]+/)?[^/_.][^/]*')"
MEMBERS = "(SELECT DISTINCT tier, collection FROM tier_members)"
IN_COLLECTION = "starts_with(path, 'input/' || collection || '/')"
IS_SHARD = "starts_with(path, 'output/csv_limpios/part-')"
RAW_TARGET = "'input_escala/crudos_' || tier || substr(path, length('input/'))"
CSV_TARGET = "'input_escala/csv_' || tier || '/' || split_part(path, '/', -1)"
SORTED_IDS = (
    "coalesce(list_sort(list(DISTINCT doc_id) FILTER (doc_id IS NOT NULL)), [])"
)


def lowercase_sql(text_expr: str) -> str:
    """Build SQL for full Unicode lowercasing; DuckDB's `lower` alone drops the dot of U+0130."""
    return f"lower(replace({text_expr}, chr(304), 'i' || chr(775)))"


def tokens(text_expr: str = "text") -> str:
    """Build SQL that splits text into a list of lowercase alphanumeric tokens."""
    return f"regexp_extract_all({lowercase_sql(text_expr)}, '[a-z0-9]+')"


def terms(text_expr: str = "text") -> str:
    """Build SQL that tokenizes text and removes stop words and tokens under three characters."""
    return f"list_filter({tokens(text_expr)}, lambda t: length(t) >= 3 AND t NOT IN {STOP_LIST})"


def explode_terms_sql(table: str) -> str:
    """Build SQL that explodes `text` into one row per `term`, with its 1-based position in `at`."""
    return f"""(
        SELECT * EXCLUDE (words), unnest(words) AS term, generate_subscripts(words, 1) AS "at"
        FROM (SELECT * EXCLUDE (text), {terms()} AS words FROM {table}))"""


def tier_shards_sql(shards_query: str) -> str:
    """Build SQL that returns (`tier`, `shard`) assignments, given a query for the shard names."""
    return f"""(
        SELECT tier, shard
        FROM (SELECT shard, row_number() OVER (ORDER BY shard) AS place, count(*) OVER () AS total
              FROM (SELECT DISTINCT * FROM ({shards_query}) AS names(shard)))
        JOIN (VALUES (25), (75), (100)) AS tiers(tier)
          ON place <= greatest(1, total * tier // 100))"""


def copy_manifest_sql(listing_table: str) -> str:
    """Build SQL for the copy manifest that populates the tiers from a file listing."""
    return f"""
        SELECT 'raw' AS kind, tier, path AS source_path, {RAW_TARGET} AS target_path, size_bytes
        FROM {listing_table} JOIN {MEMBERS} ON {IN_COLLECTION} WHERE NOT ends_with(path, '/')
        UNION ALL
        SELECT 'csv', tier, path, {CSV_TARGET}, size_bytes
        FROM {listing_table}
        JOIN {tier_shards_sql(f"SELECT path FROM {listing_table} WHERE {IS_SHARD}")} ON shard = path"""


def run_timings_sql(runs_table: str) -> str:
    """Build SQL that adds the `start`, `seconds` and `measured` columns to each run."""
    return f"""(
        SELECT *, coalesce(started_at, created_at) AS start,
               (epoch_us(ended_at) - epoch_us(start)) // 1000000 AS seconds,
               state IN ('COMPLETED', 'FAILED') AND ended_at IS NOT NULL AS measured
        FROM {runs_table})"""


def resource_report_sql(runs_table: str) -> str:
    """Build SQL that reports each run's duration and estimated resource usage."""

    def usage_estimate_sql(metric: str) -> str:
        peak = f"max(value) FILTER (metric = '{metric}')"
        return f"CASE WHEN {peak} > 0 THEN trunc({peak} * max(seconds))::BIGINT END"

    return f"""
        SELECT run_id, r.cluster_id, name, state, max(seconds) FILTER (measured) AS duration_s,
               {usage_estimate_sql("ContainerAllocated")} AS vcore_seconds,
               {usage_estimate_sql("MemoryAllocatedMB")} AS mb_seconds
        FROM {run_timings_sql(runs_table)} r LEFT JOIN metric_samples s ON {IN_PADDED_RUN_WINDOW}
        GROUP BY ALL"""


IN_PADDED_RUN_WINDOW = """s.cluster_id = r.cluster_id AND measured AND isfinite(value)
    AND ts >= start - INTERVAL 300 SECOND AND ts < ended_at + INTERVAL 300 SECOND"""
TIMED_RUNS = run_timings_sql("job_runs")
FLAT_POLLS = """(
    SELECT run_id, poll_id, polled_at, cluster_id, name, status.state AS state,
           status.timeline.created_at AS created_at, status.timeline.started_at AS started_at,
           status.timeline.ended_at AS ended_at
    FROM run_polls)"""
LATEST_CHANGES = """(
    SELECT * FROM doc_changes WHERE doc_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY changed_at DESC, change_id DESC) = 1)"""
N_DOCUMENTS = "(SELECT count(DISTINCT doc_id) FROM doc_records)"
TERM_FREQUENCIES = f"""(
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM {explode_terms_sql("doc_records")} WHERE doc_id IS NOT NULL GROUP BY doc_id, term)"""
SEARCHES = f"""(
    SELECT search_id, {terms("query_text")} AS wanted,
           coalesce({terms("exclude_text")}, []) AS unwanted
    FROM saved_searches)"""
MATCHES_SEARCH = """len(wanted) > 0 AND list_has_all(held, wanted)
    AND NOT list_has_any(held, unwanted)"""
