"""Sample and filter a corpus without shuffling the text of unselected documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.llm.batches import temp_column_name, sanitize_text
from lexmill.plans.scratch import materialize

_BITMAP_WORDS = 1 << 20


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return a materialized random sample (`doc_id`, `text`, `label`) of labelled documents.

    Sampling depends only on the ids. If an id has multiple texts, the one that sorts first is used.
    """
    matched_labels = mean_labels(labels).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    return materialize(
        docs.select("doc_id", sanitize_text("text").alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
    )


def mean_labels(labels: DataFrame) -> DataFrame:
    """Return the mean `label` per `doc_id`, ignoring nulls and labels outside [0, 1]."""
    label = F.col("label").cast("double")
    valid_labels = labels.filter(F.col("doc_id").isNotNull() & label.between(0, 1))
    return valid_labels.groupBy("doc_id").agg(F.avg(label).alias("label"))


def split_by_bitmap_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into candidates, whose key may be in `keys_df`, and definite non-matches.

    Keys are hashed into a 2^26-bit bitmap to bound the broadcast size. The false positive rate
    grows with the number of keys, so candidates must be verified with an exact join.
    """
    word_col = temp_column_name()
    bits_col = temp_column_name()
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(key_hash, F.lit(64)).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(bit_mask).alias(bits_col)
    )
    joined = df.join(F.broadcast(bitmap), word_index == F.col(word_col), "left")
    is_candidate = F.coalesce(F.col(bits_col).bitwiseAND(bit_mask) != 0, F.lit(False))
    return joined.filter(is_candidate).drop(word_col, bits_col), joined.filter(
        ~is_candidate
    ).drop(word_col, bits_col)
