"""Sketch-based approximate queries for results that are too expensive to compute exactly."""

from pyspark.sql import DataFrame, SparkSession

from lexmill.operators import counts, gauges, sketches
from lexmill.plans.scratch import scratch_path
from lexmill.sources.tables import load, load_text
from lexmill.storage import write_table


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct term counts by collection and tier from stored per-collection sketches."""
    lines = counts.with_collection(load_text(spark, data_dir, "corpus_lines"))
    stored_sketches = write_table(
        sketches.build_vocabulary_sketches(lines), scratch_path(spark, "sketches")
    )
    return sketches.estimate_vocabulary_sizes(
        stored_sketches, load(spark, data_dir, "tier_members")
    )


def approx_frequent_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters at a 0.1% corpus frequency threshold without counting every term."""
    return sketches.find_frequent_terms(load_text(spark, data_dir, "corpus_lines"))


def approx_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each term's document frequency (posting list length) without building the index."""
    return sketches.estimate_document_frequencies(
        load_text(spark, data_dir, "doc_records")
    )


def approx_gauge_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of gauge metrics for each cluster size."""
    samples = load(spark, data_dir, "metric_samples")
    return gauges.gauge_quantiles(samples, load(spark, data_dir, "cluster_specs"))


def shard_term_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the candidate shards for each saved search using stored per-shard term filters."""
    filters = sketches.shard_filters(load_text(spark, data_dir, "doc_records"))
    stored_filters = write_table(filters, scratch_path(spark, "shard-filters"))
    return sketches.find_candidate_shards(
        stored_filters, load(spark, data_dir, "saved_searches")
    )
