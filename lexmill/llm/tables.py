"""Load the input tables and tokenizer used by the built-in queries and the pipeline."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill import storage
from lexmill.llm.lattice import Vocabulary
from lexmill.sources.tables import table_path

PIECE_MODEL_FILENAME = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table in the data directory."""
    return spark.read.parquet(storage.escape_glob(table_path(data_dir, name)))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read one column of the `labels` table as (`doc_id`, `label`)."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def piece_model_path(tokenizer_dir: str | None = None) -> str:
    """Return the SentencePiece model path in `tokenizer_dir`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILENAME
    )


def read_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from the model at `piece_model_path`."""
    return Vocabulary.load(piece_model_path(tokenizer_dir))
