"""Preprocessing pipeline that converts raw documents to token ids in training order.

Each stage takes the session, the previous stage's output, and the data directory. All stages but
the last return a subset of their input rows with the same schema. Empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.llm.batches import temp_column_name
from lexmill.llm.jaccard import drop_near_duplicates
from lexmill.llm.languages import UNDETERMINED, fit_language_filters
from lexmill.llm.mixing import mix_sources, tempered_quotas
from lexmill.llm.pieces import encode
from lexmill.llm.queries import TOXIC_FROM
from lexmill.llm.tables import read_labels, read_table, read_vocabulary
from lexmill.llm.toxicity import fit_toxicity_model
from lexmill.plans.scratch import drop_materialized, materialize

MIN_LANGUAGE_SCORE = 0.2

_DOCUMENT = temp_column_name()


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Documents with null or empty text are kept."""
    model = fit_toxicity_model(docs, read_labels(spark, sf_dir, "toxic"))
    return _unpack_documents(
        model.score(_pack_documents(docs, "text")).filter(F.col("score") < TOXIC_FROM)
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus languages, including texts with no letters.

    The language is detected from the text, even if the document's `lang` is null or wrong. If no
    document has a `lang`, there are no labels to train on and all documents are kept.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return _unpack_documents(
        filters.identify(_pack_documents(docs, "text")).filter(is_known)
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping each group's lowest id."""
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample the largest sources and interleave all sources evenly. Null is its own source."""
    quotas = tempered_quotas(docs)
    mixed = mix_sources(
        _pack_documents(docs, "doc_id", "source"), quotas, slots=sum(quotas.values())
    )
    return _unpack_documents(mixed.filter("selected").orderBy("position"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its best segmentations. Null or empty text yields no token ids."""
    return encode(docs, read_vocabulary()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unknown_languages),
    ("near_duplicates", keep_one_of_each),
    ("source_mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the checkpoint directory."""
    docs = read_table(spark, sf_dir, "documents")
    previous = []
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(*previous)
        previous = [docs]
    return docs


def _pack_documents(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the required columns, plus the full row in a struct that operators cannot overwrite."""
    return docs.select(*required_columns, F.struct("*").alias(_DOCUMENT))


def _unpack_documents(packed: DataFrame) -> DataFrame:
    return packed.select(f"{_DOCUMENT}.*")
