"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share hash functions and are
interleaved so that each slot holds one bit per language. ANDing an n-gram's slots gives a bitmask
of the languages that contain it. The predicted language is the one with the most n-gram hits.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmill.llm.arrays import row_sums
from lexmill.llm.batches import (
    iter_chunks,
    sum_by_key,
    sanitize_text,
    with_arrow_columns,
)
from lexmill.llm.words import split_letter_words
from lexmill.plans.scratch import materialize, short_lived_scratch

UNDETERMINED = "und"
MAX_LANGUAGES = 512

_SLOTS_PER_NGRAM = 8
_MAX_FILTER_BYTES = 32 << 20


@dataclass(frozen=True)
class BloomFilterConfig:
    """N-gram `orders`, filter size (`2 ** slot_bits` slots) and hash `probes` per n-gram."""

    orders: tuple[int, ...] = (2, 3, 4, 5)
    slot_bits: int = 19
    probes: int = 2

    def __post_init__(self) -> None:
        if not 0 < self.slot_bits * self.probes <= 64:
            raise ValueError("The slots of an n-gram must fit into its 64-bit hash")

    def slots(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the slot indices of the n-gram hashes, one array per probe."""
        for probe in range(self.probes):
            yield (hashes.view(np.int64) >> probe * self.slot_bits) & (
                (1 << self.slot_bits) - 1
            )


@dataclass(frozen=True)
class LanguageFilters:
    """Per-language Bloom filters, in descending order of training data size.

    Language i is stored in bit `i % 8` of `masks[i // 8, slot]`.
    """

    languages: tuple[str, ...]
    shape: BloomFilterConfig
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the predicted language as `lang_pred` and its estimated n-gram coverage as `score`.

        Texts that are null or have no letters get "und" with score 0, as do all texts if no
        language was learned. Ties go to the language with more training data.
        """
        schema = "lang_pred string, score double"
        return with_arrow_columns(docs, sanitize_text(text_col), self._identify, schema)

    def coverage(self, texts: pa.Array) -> np.ndarray:
        """Return the n-gram hit rate per language and text, corrected for false positives."""
        words = split_letter_words(texts)
        hits = np.zeros((len(self.languages), len(texts)))
        totals = np.zeros(len(texts))
        for hashes, offsets in words.character_ngrams(self.shape.orders):
            totals += words.totals(np.diff(offsets))
            slots = list(self.shape.slots(hashes))
            for start, masks in zip(range(0, len(hits), 8), self.masks):
                match_masks = np.bitwise_and.reduce([masks[probe] for probe in slots])
                for bit, language_hits in enumerate(hits[start : start + 8]):
                    language_hits += words.totals(
                        row_sums(match_masks >> bit & 1, offsets)
                    )
        # Correct for absent n-grams, which still match at the filter's false positive rate.
        fp_rates = self.false_positive_rates[:, None]
        hit_rates = (hits / np.maximum(totals, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        return hit_rates.clip(0, 1)

    def _identify(self, texts: pa.Array) -> dict:
        labels = pa.array([*self.languages, UNDETERMINED])
        scores = np.vstack([self.coverage(texts), np.zeros(len(texts))])
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, scores.argmax(axis=0), len(self.languages))
        return {
            "lang_pred": labels.take(best_idx),
            "score": scores[best_idx, np.arange(len(texts))],
        }


def fit_language_filters(
    docs: DataFrame,
    config: BloomFilterConfig | None = None,
    *,
    min_relative_rate: float = 0.25,
) -> LanguageFilters:
    """Fit language filters on the `text` of all documents with a non-null `lang`.

    An n-gram is added to a language's filter, however rare, if its relative frequency there is at
    least `min_relative_rate` times its maximum across languages. This excludes foreign passages and
    mislabelled documents. Raises ValueError for more than `MAX_LANGUAGES` languages.

    Without a `config`, the filters are sized by n-gram count, up to 32 MiB in total. Beyond that
    limit all n-grams are still inserted, and the `false_positive_rates` rise.
    """
    orders = (config or BloomFilterConfig()).orders
    labelled_df = docs.select(
        F.col("lang").cast("string"), sanitize_text("text").alias("text")
    ).dropna()
    count_batch = partial(_count_ngrams, orders=orders)
    schema = "lang string, gram bigint, n bigint"
    with short_lived_scratch(docs.sparkSession):
        counts_df = materialize(
            sum_by_key(labelled_df, count_batch, schema, ["lang", "gram"])
        )
        totals_df = counts_df.groupBy("lang").agg(F.sum("n").alias("total"))
        top_languages = totals_df.orderBy(F.desc("total"), "lang").take(
            MAX_LANGUAGES + 1
        )
        if len(top_languages) > MAX_LANGUAGES:
            raise ValueError(
                f"Expected at most {MAX_LANGUAGES} different values of lang"
            )
        languages = tuple(row["lang"] for row in top_languages)
        lang_idx = (
            F.array_position(
                F.lit(list(languages)).cast("array<string>"), F.col("lang")
            )
            - 1
        )
        ngrams_df = materialize(
            counts_df.join(
                F.broadcast(totals_df.withColumn("number", lang_idx)), "lang"
            )
            .withColumn("rate", F.col("n") / F.col("total"))
            .withColumn("highest", F.max("rate").over(Window.partitionBy("gram")))
            .filter(F.col("rate") >= min_relative_rate * F.col("highest"))
            .select("number", "gram")
        )
        n_mask_rows = -(-len(languages) // 8)
        config = config or _choose_filter_config(ngrams_df, n_mask_rows)
        masks = _build_masks(ngrams_df, config, n_mask_rows)

    fill_ratios = np.array(
        [np.mean(masks[i // 8] >> i % 8 & 1) for i in range(len(languages))]
    )
    return LanguageFilters(languages, config, masks, fill_ratios**config.probes)


def _choose_filter_config(ngrams_df: DataFrame, n_mask_rows: int) -> BloomFilterConfig:
    max_ngrams = ngrams_df.groupBy("number").count().agg(F.max("count")).first()[0] or 1
    target_bits = (_SLOTS_PER_NGRAM * max_ngrams - 1).bit_length()
    max_bits = (_MAX_FILTER_BYTES // max(n_mask_rows, 1)).bit_length() - 1
    return BloomFilterConfig(
        slot_bits=max(BloomFilterConfig.slot_bits, min(target_bits, max_bits))
    )


def _build_masks(
    ngrams_df: DataFrame, config: BloomFilterConfig, n_mask_rows: int
) -> np.ndarray:
    """Build the bitmasks in Spark, eight slots per word, so the driver collects only the filters."""
    n_slots = 1 << config.slot_bits
    lang_idx = F.col("number")
    probes = [
        F.shiftright("gram", probe * config.slot_bits) for probe in range(config.probes)
    ]
    byte_idx = F.shiftright(lang_idx, 3) * n_slots + F.col("probe").bitwiseAND(
        n_slots - 1
    )
    bit_idx = (byte_idx % 8 * 8 + lang_idx % 8).cast("int")
    words = (
        ngrams_df.withColumn("probe", F.explode(F.array(*probes)))
        .groupBy(F.shiftright(byte_idx, 3).alias("word"))
        .agg(
            F.bit_or(
                F.call_function("shiftleft", F.lit(1).cast("long"), bit_idx)
            ).alias("bits")
        )
        .toArrow()
    )
    packed = np.zeros(-(-n_mask_rows * n_slots // 8), "<i8")
    packed[words["word"].to_numpy()] = words["bits"].to_numpy()
    return packed.view(np.uint8)[: n_mask_rows * n_slots].reshape(n_mask_rows, n_slots)


def _count_ngrams(batch: pa.RecordBatch, orders: tuple[int, ...]) -> Iterator[pa.Table]:
    for language in batch["lang"].unique():
        for texts in iter_chunks(
            batch["text"].filter(pc.equal(batch["lang"], language))
        ):
            words = split_letter_words(texts)
            frequencies = words.frequencies()
            for hashes, offsets in words.character_ngrams(orders):
                ngrams = pa.array(hashes.view(np.int64)).dictionary_encode()
                counts = np.bincount(
                    ngrams.indices, np.repeat(frequencies, np.diff(offsets))
                )
                columns = [
                    pa.repeat(language, len(counts)),
                    ngrams.dictionary,
                    counts.astype(np.int64),
                ]
                yield pa.table(columns, ["lang", "gram", "n"])
