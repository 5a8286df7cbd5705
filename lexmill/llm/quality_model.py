"""fastText-style classifier using subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Words, word bigrams and character n-grams are hashed into a shared embedding table. Each text is
represented by its mean embedding, which a softmax layer maps to probabilities for labels 0 and 1.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, row_sums
from lexmill.llm.batches import iter_chunks, sanitize_text, with_arrow_columns
from lexmill.llm.selections import sample_labelled_texts
from lexmill.llm.words import TokenizedTexts, split_words
from lexmill.plans.scratch import short_lived_scratch


@dataclass(frozen=True)
class SubwordFeatures:
    """Extractor for hashed text features. Words retain their case and punctuation."""

    orders: tuple[int, ...] = (3, 4)
    bucket_bits: int = 18

    def of_vocabulary(
        self, words: TokenizedTexts
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (buckets, offsets) over the distinct words: whole words, then each n-gram order."""
        word_features = (words.hashes(), np.arange(len(words.vocabulary) + 1))
        feature_groups = (word_features, *words.character_ngrams(self.orders))
        return [(self._buckets(hashes), offsets) for hashes, offsets in feature_groups]

    def of_pairs(self, words: TokenizedTexts) -> np.ndarray:
        """Return the bucket of the bigram ending at each word. All immediate repeats share one."""
        hashes = words.hashes()[words.ids]
        prev_hashes = np.roll(hashes, 1)
        prev_hashes[words.offsets[:-1][words.lengths() > 0]] = 0
        return self._buckets(
            mix64(
                np.where(hashes == prev_hashes, 0, prev_hashes * GOLDEN_GAMMA + hashes)
            )
        )

    def bags(self, texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each text's distinct feature buckets and their relative frequencies."""
        words = split_words(texts)
        feature_groups = self.of_vocabulary(words)
        bigrams = self.of_pairs(words)
        bags = []
        for start, stop in pairwise(words.offsets):
            ids = words.ids[start:stop]
            rows = [
                values[concat_ranges(offsets[ids], offsets[ids + 1] - offsets[ids])]
                for values, offsets in feature_groups
            ]
            features = np.concatenate([bigrams[start:stop], *rows])
            buckets, counts = np.unique(features, return_counts=True)
            bags.append((buckets, (counts / len(features)).astype(np.float32)))
        return bags

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> (64 - self.bucket_bits)).astype(np.int32)


@dataclass(frozen=True)
class QualityModel:
    """Classifier with one `embeddings` row per bucket and a softmax layer (`output`, `bias`)."""

    subwords: SubwordFeatures
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add `score`, the probability of label 1. Null or empty texts use only the bias."""
        # The linear output layer commutes with mean pooling, so tasks need only two logits per bucket.
        subwords = self.subwords
        bias = self.bias
        bucket_logits = self.output @ self.embeddings.T

        def score_batch(texts: pa.Array) -> dict:
            words = split_words(texts)
            feature_groups = subwords.of_vocabulary(words)
            bigrams = subwords.of_pairs(words)
            counts = words.lengths() + words.totals(
                sum(np.diff(offsets) for _, offsets in feature_groups)
            )
            logit_sums = [
                words.totals(
                    sum(
                        row_sums(logits[buckets], offsets)
                        for buckets, offsets in feature_groups
                    )
                )
                + row_sums(logits[bigrams], words.offsets)
                for logits in bucket_logits.astype(np.float64)
            ]
            return {
                "score": _softmax(logit_sums / np.maximum(counts, 1) + bias[:, None])[1]
            }

        return with_arrow_columns(
            docs, sanitize_text(text_col), score_batch, "score double"
        )

    def learn(
        self,
        buckets: np.ndarray,
        frequencies: np.ndarray,
        label: float,
        learning_rate: float,
    ) -> None:
        """Apply one SGD step to the cross-entropy loss of a single text."""
        vectors = self.embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        target = np.array([1 - label, label], np.float32)
        error = learning_rate * (target - _softmax(self.output @ mean + self.bias))
        # Normalize so the update to the mean embedding is independent of the number of features.
        step_sizes = frequencies / max(frequencies @ frequencies, 1e-12)
        self.embeddings[buckets] = vectors + np.outer(step_sizes, error @ self.output)
        self.output[:] += np.outer(error, mean)
        self.bias[:] += error


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    subwords: SubwordFeatures = SubwordFeatures(),
    dimensions: int = 8,
    steps: int = 8000,
    learning_rate: float = 0.2,
    max_documents: int = 4000,
    max_bytes: int = 16 << 20,
    seed: int = 0,
) -> QualityModel:
    """Train on documents (`doc_id`, `text`) and their labels (`doc_id`, `label`).

    Runs `steps` SGD updates, rounded up to whole epochs (at least one), on a random sample of
    untruncated texts capped at `max_documents` documents and `max_bytes` in total. Only the sample
    is collected to the driver. Null ids and labels are ignored, and labels for duplicate ids are
    averaged. If there are no labelled documents, every score is 0.5.
    """
    with short_lived_scratch(docs.sparkSession):
        sample = _collect_within_byte_limit(
            sample_labelled_texts(docs, labels, max_documents), max_bytes
        )
    texts = sample["text"].combine_chunks()
    targets = sample["label"].to_pylist()
    bags = [bag for chunk in iter_chunks(texts) for bag in subwords.bags(chunk)]

    rng = np.random.default_rng(seed)
    model = QualityModel(
        subwords,
        embeddings=np.zeros((1 << subwords.bucket_bits, dimensions), np.float32),
        output=rng.normal(0, dimensions**-0.5, (2, dimensions)).astype(np.float32),
        bias=np.zeros(2, np.float32),
    )
    epochs = max(1, -(-steps // len(bags))) if bags else 0
    order = [idx for _ in range(epochs) for idx in rng.permutation(len(bags))]
    for step, idx in enumerate(order):
        model.learn(*bags[idx], targets[idx], learning_rate * (1 - step / len(order)))
    return model


def _collect_within_byte_limit(sample: DataFrame, max_bytes: int) -> pa.Table:
    """Collect a materialized sample, picking texts in hash order and skipping any that don't fit."""
    text_sizes = sample.select("doc_id", F.octet_length("text")).orderBy(
        F.xxhash64("doc_id")
    )
    skipped_ids = []
    for doc_id, size in text_sizes.collect():
        if size <= max_bytes:
            max_bytes -= size
        else:
            skipped_ids.append(doc_id)
    return sample.filter(~F.col("doc_id").isin(skipped_ids)).toArrow().sort_by("doc_id")


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)
