"""Queries that run each operator with its default settings on a full table in a data directory.

Queries that train a model hold out one fold of the documents for evaluation, flagged as
`held_out`. The `_SQL` constants are DuckDB reference queries that the tests compare against.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.llm import warc
from lexmill.llm.jaccard import jaccard_join
from lexmill.llm.language_model import fit_language_model
from lexmill.llm.languages import fit_language_filters
from lexmill.llm.mixing import mix_sources, tempered_quotas
from lexmill.llm.pieces import encode
from lexmill.llm.quality_model import fit_quality_model
from lexmill.llm.quality_rules import COUNT_METRICS, RATIO_METRICS, apply_rules
from lexmill.llm.tables import read_labels, read_table, read_vocabulary
from lexmill.llm.toxicity import fit_toxicity_model
from lexmill.llm.vectors import cosine_join
from lexmill.plans.scratch import scratch_path, short_lived_scratch

TOXIC_FROM = 0.5
GOOD_FROM = 0.3


def near_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with Jaccard similarity >= 0.8 on five-word shingles."""
    return jaccard_join(_read_texts(spark, data_dir))


def piece_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's four best segmentations and whether the best one round-trips."""
    encoded = encode(_read_texts(spark, data_dir), read_vocabulary())
    return encoded.drop("text").withColumn("n_tokens", F.size("ids").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using filters trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    predictions = fit_language_filters(docs.filter(~held_out)).identify(docs)
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count, component and `kept` flag at cosine similarity >= 0.9."""
    return cosine_join(read_table(spark, data_dir, "embeddings"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture that downweights the largest sources."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    quotas = tempered_quotas(docs)
    return mix_sources(docs, quotas, slots=sum(quotas.values()))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on four of five folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = fit_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return model.score(docs).select(
        "doc_id", held_out, "score", _predicted_label(GOOD_FROM)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on six of seven folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, of=7)
    model = fit_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id", held_out, "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and failed rules. `base_failed` flags short or repetitive text."""
    base_rules = F.lit(["n_words", "repeat_word_share"])
    base_failed = F.arrays_overlap("failed_rules", base_rules).alias("base_failed")
    results = apply_rules(_read_texts(spark, data_dir))
    return results.select(
        "doc_id", *COUNT_METRICS, base_failed, "kept", "failed_rules", *RATIO_METRICS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives, make them seekable, and read back each record's metadata."""
    seekable_dir = scratch_path(spark, "archives")
    with short_lived_scratch(spark):
        monolithic_dir = scratch_path(spark, "monolithic-archives")
        warc.write_archives(read_table(spark, data_dir, "pages"), monolithic_dir)
        report = warc.normalize_archives(spark, monolithic_dir, seekable_dir)
        if failure := report.filter(F.col("error").isNotNull()).first():
            raise OSError(f"{failure['archive']}: {failure['error']}")

    headers = F.col("headers")
    payload = F.col("payload")
    is_revisit = headers["warc-type"] == "revisit"
    declared_bytes = F.col("http_headers")["content-length"].cast("long")
    declared_digest = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return warc.read_records(warc.read_index(spark, seekable_dir), seekable_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        F.when(is_revisit, declared_bytes)
        .otherwise(F.length(payload))
        .alias("payload_bytes"),
        F.when(is_revisit, declared_digest)
        .otherwise(F.sha2(payload, 256))
        .alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["refers-to-page-id"].cast("long").alias("refers_to"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on four of five folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(0, of=5)
    labels = read_labels(spark, data_dir, "toxic").filter(~held_out)
    model = fit_toxicity_model(docs.filter(~held_out), labels)
    return model.score(docs).select(
        "doc_id", held_out, "score", _predicted_label(TOXIC_FROM)
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, of: int) -> Column:
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % of).eqNullSafe(fold).alias("held_out")


def _predicted_label(threshold: float) -> Column:
    return (F.col("score") >= threshold).cast("int").alias("predicted")


NEAR_DUPLICATE_TEXTS_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') AS words
        FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            range(1, greatest(len(words) - 4, 1) + 1),
            lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
        FROM worded WHERE len(words) > 0),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT x.doc_id AS a, y.doc_id AS b
        FROM sized x JOIN sized y ON x.shingle = y.shingle AND x.doc_id <> y.doc_id
        GROUP BY a, b, x.size, y.size HAVING 5 * count(*) >= 4 * (x.size + y.size - count(*))),
    reach(a, b) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
    SELECT a AS doc_id, min(b) AS class_id,
           (SELECT count(*) FROM links WHERE links.a = reach.a) AS n_links, a = min(b) AS kept
    FROM reach GROUP BY a"""

NEAR_DUPLICATE_VECTORS_SQL = """
    WITH RECURSIVE sound AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b FROM sound x JOIN sound y ON x.vec_id <> y.vec_id
        WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.9 END),
    reach(a, b) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a)
    SELECT a AS vec_id, (SELECT count(*) FROM links WHERE links.a = reach.a) AS n_links,
           min(b) AS component_id, a = min(b) AS kept
    FROM reach GROUP BY a"""

ARCHIVED_PAGES_SQL = """
    WITH payloads AS (
        SELECT page_id, coalesce(html, '') AS payload,
               min(page_id) OVER (PARTITION BY html) AS original
        FROM pages)
    SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
           if(page_id > original AND payload_bytes >= 100, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', original, NULL) AS refers_to
    FROM payloads"""
