"""Machine learning queries based on term counts."""

from pyspark.sql import DataFrame, SparkSession

from lexmill.models import classifier, clusters, term_vectors
from lexmill.sources.tables import load, load_text


def collection_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the collection of held-out and unlabeled corpus lines."""
    lines = load_text(spark, data_dir, "corpus_lines")
    return classifier.label_lines(lines, load(spark, data_dir, "tier_members"))


def corpus_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-topic model to the documents and return each topic's term distribution."""
    return clusters.corpus_topics(load_text(spark, data_dir, "doc_records"))


def document_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to ten clusters by vocabulary, for partitioning the index by topic."""
    return clusters.document_clusters(load_text(spark, data_dir, "doc_records"))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten most similar terms for each frequent corpus term, for query expansion."""
    return term_vectors.related_terms(load_text(spark, data_dir, "corpus_lines"))
