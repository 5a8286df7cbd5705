"""Text scoring with a neural language model over the full vocabulary of a corpus.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending `END_TOKEN`.
A log-bilinear network predicts symbols (token classes). The most frequent tokens each have a
dedicated symbol; the rest are hashed by spelling into shared symbols, whose probability is split
by exact token counts with add-one smoothing. Each shared symbol reserves a count of one for
unseen tokens.

Token counts stay in a distributed table of any size. Tasks cache only the counts of the most
frequent tokens, which would be skewed join keys; the remaining counts are looked up with a join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_bytes,
    to_lists,
)
from lexmill.llm.batches import (
    iter_chunks,
    sum_by_key,
    sanitize_text,
    with_arrow_columns,
)
from lexmill.llm.bilinear import LogBilinear
from lexmill.llm.words import TokenizedTexts, split_words
from lexmill.plans.joins import skew_join
from lexmill.plans.scratch import materialize

END_TOKEN = "\n"

_MAX_CACHED_TOKEN_LENGTH = 64
# Round boundaries, in sixteenths of the data. Replicas diverge most early on, so average sooner.
_AVERAGING_POINTS = (0, 1, 4, 16)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters. The network has `fan_out ** 2` symbols; tasks cache `held_tokens` counts."""

    fan_out: int = 64
    context: int = 3
    dimensions: int = 16
    noise: int = 2
    rate: float = 0.15
    batch_tokens: int = 2048
    epochs: int = 1
    held_tokens: int = 1 << 19
    seed: int = 0


@dataclass(frozen=True)
class SymbolTable:
    """Token-to-symbol mapping that also caches the most frequent `tokens` and their `counts`.

    Up to half of the symbols are dedicated to one token. `numbering` ranks symbols by frequency.
    """

    tokens: pa.Array
    counts: np.ndarray
    numbering: np.ndarray

    @property
    def n_own(self) -> int:
        """Number of tokens with a dedicated symbol."""
        return min(len(self.tokens), len(self.numbering) // 2)

    def of(self, tokens: pa.Array) -> np.ndarray:
        """Map tokens to symbols, hashing rare ones by three-byte prefix and trailing period."""
        content, offsets = to_bytes(tokens)
        last_byte_idx = offsets[1:] - 1
        spelling_keys = (content[last_byte_idx] == ord(".")).astype(np.int64)
        for i in range(3):
            spelling_keys = (
                spelling_keys << 8
                | content[np.minimum(offsets[:-1] + i, last_byte_idx)]
            )
        buckets = (mix64(spelling_keys) % (len(self.numbering) - self.n_own)).astype(
            np.int64
        )
        dedicated_ids = (
            pc.index_in(tokens, self.tokens[: self.n_own]).fill_null(-1).to_numpy()
        )
        return self.numbering[
            np.where(dedicated_ids >= 0, dedicated_ids, self.n_own + buckets)
        ]

    def examples(
        self, tokens: TokenizedTexts, context: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's context and target symbols, left-padding texts with `END_TOKEN`."""
        symbols = self.of(tokens.vocabulary)
        targets = symbols[tokens.ids]
        positions = np.arange(len(targets)) + context * offsets_to_row_indices(
            tokens.offsets
        )
        padded = np.full(positions[-1] + context + 1, symbols[-1])
        padded[positions + context] = targets
        return (
            np.column_stack([padded[positions + lag] for lag in range(context)]),
            targets,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its training `counts` (`token`, `n`), corpus and vocabulary sizes."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    symbols: SymbolTable
    masses: np.ndarray
    network: LogBilinear
    context: int

    def score(self, docs: DataFrame) -> DataFrame:
        """Score each row (`doc_id`, `text`), even if ids repeat. Null text is treated as empty.

        Returns `doc_id`, `n_tokens`, `n_known` (tokens seen in training), and the log10 probability
        of the text: `score` under this model, and `base_score` under an add-one unigram baseline.
        """
        score_batch = partial(
            _score, self.symbols, self.masses, self.network, self.context
        )
        schema = (
            "n_tokens bigint, by_symbols double, by_counts double, rare array<string>"
        )
        scored_df = with_arrow_columns(
            docs.select("doc_id", "text"), sanitize_text("text"), score_batch, schema
        )
        scored_df = materialize(
            scored_df.drop("text").withColumn("row", F.monotonically_increasing_id())
        )
        rare_tokens_df = scored_df.select("row", F.explode("rare").alias("token"))
        rare_scores_df = (
            skew_join(rare_tokens_df, self.counts, "token")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_rare"),
                F.sum(F.log10(F.col("n") + 1)).alias("by_rare"),
            )
        )
        n_tokens = F.col("n_tokens")
        log_count_sum = F.col("by_counts") + F.coalesce("by_rare", F.lit(0))
        smoothed_total = F.lit(self.n_tokens + self.n_distinct + 1)
        return (
            scored_df.withColumn("rare", F.size("rare"))
            .join(rare_scores_df, "row", "left")
            .select(
                "doc_id",
                n_tokens,
                (n_tokens - F.col("rare") + F.coalesce("n_rare", F.lit(0))).alias(
                    "n_known"
                ),
                (log_count_sum - n_tokens * F.log10(smoothed_total)).alias(
                    "base_score"
                ),
                (log_count_sum + F.col("by_symbols")).alias("score"),
            )
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Count the tokens in the `text` column and train a language model on all of them.

    Each task trains a replica on its partition, and the replicas are averaged. The network thus
    depends slightly on the partitioning; the counts do not. Empty input leaves it uniform.
    """
    texts_df = docs.select(sanitize_text("text").alias("text"))
    counts_df = materialize(
        sum_by_key(texts_df, _count_tokens, "token string, n bigint", ["token"])
    )
    top_tokens = _most_frequent_tokens(counts_df, config.held_tokens)
    symbol_ids = np.arange(config.fan_out**2)
    symbols = SymbolTable(
        top_tokens["token"].combine_chunks(), top_tokens["n"].to_numpy(), symbol_ids
    )

    mapped_df = with_arrow_columns(
        counts_df,
        F.col("token"),
        partial(_map_tokens_to_symbols, symbols),
        "symbol bigint",
    )
    totals = mapped_df.groupBy("symbol").agg(F.sum("n"), F.count("*")).toArrow()
    observed_ids, n_tokens, n_distinct = (
        column.to_numpy() for column in totals.columns
    )
    masses = (symbol_ids >= symbols.n_own).astype(np.float64)
    masses[observed_ids] += n_tokens + n_distinct
    mass_order = np.argsort(-masses, kind="stable")
    symbols = replace(symbols, numbering=np.argsort(mass_order))
    masses = masses[mass_order]

    network = LogBilinear.untrained(
        masses, config.context, config.dimensions, config.seed
    )
    network = _train_network(network, texts_df, symbols, config)
    corpus_stats = int(n_tokens.sum()), int(n_distinct.sum())
    return LanguageModel(
        counts_df, *corpus_stats, symbols, masses, network, config.context
    )


def tokenize(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts and append `END_TOKEN`, the last vocabulary entry, to each."""
    words = split_words(pc.ascii_lower(texts))
    return TokenizedTexts(
        pa.concat_arrays([words.vocabulary, pa.array([END_TOKEN])]),
        np.insert(words.ids, words.offsets[1:], len(words.vocabulary)),
        words.offsets + np.arange(len(words.offsets)),
    )


def _count_tokens(batch: pa.RecordBatch) -> Iterator[pa.Table]:
    for tokens in map(tokenize, iter_chunks(batch["text"])):
        yield pa.table({"token": tokens.vocabulary, "n": tokens.frequencies()})


def _most_frequent_tokens(counts_df: DataFrame, max_tokens: int) -> pa.Table:
    """Return up to `max_tokens` short tokens by descending count, in whole log-count buckets."""
    short_tokens_df = counts_df.filter(
        F.octet_length("token") <= _MAX_CACHED_TOKEN_LENGTH
    )
    bucket_col = F.floor(16 * F.log2("n")).alias("level")
    min_bucket, running_total = float("inf"), 0
    for bucket, size in sorted(
        short_tokens_df.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if (running_total := running_total + size) <= max_tokens:
            min_bucket = bucket
    top_tokens = short_tokens_df.filter(bucket_col >= min_bucket).toArrow()
    return top_tokens.sort_by([("n", "descending"), ("token", "ascending")])


def _map_tokens_to_symbols(symbols: SymbolTable, tokens: pa.Array) -> dict:
    return {"symbol": symbols.of(tokens)}


def _train_network(
    network: LogBilinear,
    texts_df: DataFrame,
    symbols: SymbolTable,
    config: TrainingConfig,
) -> LogBilinear:
    # Replica state is the weights plus one column for AdaGrad's squared-gradient accumulator.
    state = np.column_stack(
        [network.weights, np.full(len(network.weights), 0.01, np.float32)]
    )
    state_cols = [f"c{i}" for i in range(state.shape[1])]
    schema = ", ".join(
        ["row bigint", "tokens bigint", *(f"{name} float" for name in state_cols)]
    )
    weighted_means = [
        (F.sum(F.col(name) * F.col("tokens")) / F.sum("tokens")).alias(name)
        for name in state_cols
    ]
    bucket_col = F.pmod(F.xxhash64("text"), F.lit(_AVERAGING_POINTS[-1]))
    for start, stop in list(pairwise(_AVERAGING_POINTS)) * config.epochs:
        train_partition = partial(_train_replica, network, state, symbols, config)
        replicas_df = texts_df.filter(bucket_col.isin(*range(start, stop))).mapInArrow(
            train_partition, schema
        )
        averaged = (
            replicas_df.groupBy("row").agg(*weighted_means).toArrow().sort_by("row")
        )
        if len(averaged):
            state = np.column_stack([averaged[name] for name in state_cols]).astype(
                np.float32
            )
    return replace(network, weights=np.ascontiguousarray(state[:, :-1]))


def _train_replica(
    network: LogBilinear,
    state: np.ndarray,
    symbols: SymbolTable,
    config: TrainingConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    weights, grad_sq_sums, n_tokens = state[:, :-1].copy(), state[:, -1].copy(), 0
    network = replace(network, weights=weights)
    rng = np.random.default_rng([config.seed, TaskContext.get().partitionId()])
    for texts in (chunk for batch in batches for chunk in iter_chunks(batch["text"])):
        contexts, targets = symbols.examples(tokenize(texts), config.context)
        n_tokens += len(targets)
        # Use strided slices so that each minibatch samples from all texts in the chunk.
        stride = -(-len(targets) // config.batch_tokens)
        for start in range(stride):
            rows = slice(start, None, stride)
            gradient = network.gradient(
                contexts[rows], targets[rows], config.noise, rng
            )
            grad_sq_sums += np.square(gradient).mean(axis=1)
            weights += gradient * (config.rate / np.sqrt(grad_sq_sums))[:, None]
    if n_tokens:
        columns = {
            f"c{i}": values for i, values in enumerate([*weights.T, grad_sq_sums])
        }
        rows = np.arange(len(weights))
        yield pa.record_batch(
            {"row": rows, "tokens": np.full_like(rows, n_tokens), **columns}
        )


def _score(
    symbols: SymbolTable,
    masses: np.ndarray,
    network: LogBilinear,
    context: int,
    texts: pa.Array,
) -> dict:
    """Compute partial scores and list the uncached `rare` tokens whose counts must be joined."""
    tokens = tokenize(texts)
    contexts, targets = symbols.examples(tokens, context)
    symbol_scores = (
        network.log_probabilities(contexts, targets) - np.log(masses)[targets]
    )
    # `index_in` rehashes its second argument on every call, so pass the smaller array there.
    vocab_indices = (
        pc.index_in(symbols.tokens, tokens.vocabulary).fill_null(-1).to_numpy()
    )
    counts = np.bincount(vocab_indices + 1, symbols.counts, len(tokens.vocabulary) + 1)[
        1:
    ]
    is_rare = (counts == 0)[tokens.ids]
    rare_tokens = tokens.vocabulary.take(tokens.ids[is_rare])
    return {
        "n_tokens": tokens.lengths(),
        "by_symbols": row_sums(symbol_scores, tokens.offsets) / np.log(10),
        "by_counts": tokens.totals(np.log10(counts + 1)),
        "rare": to_lists(
            rare_tokens, lengths_to_offsets(row_sums(is_rare, tokens.offsets))
        ),
    }
