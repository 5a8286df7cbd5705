"""Tokenize and dictionary-encode batches of text, so each distinct word is processed only once."""

import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lexmill.llm.arrays import (
    GOLDEN_GAMMA,
    from_bytes,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    to_bytes,
)

_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b) in string.ascii_letters else 32 for b in range(256)
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text i has the words `vocabulary[ids[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(self.offsets)

    def frequencies(self) -> np.ndarray:
        """Count the occurrences of each vocabulary word."""
        return np.bincount(self.ids, minlength=len(self.vocabulary))

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum `word_values`, indexed by vocabulary ID, over the words in each text."""
        return row_sums(word_values[self.ids], self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary word."""
        content, offsets = to_bytes(self.vocabulary)
        positions = np.arange(len(content)) - np.repeat(offsets[:-1], np.diff(offsets))
        return mix64(row_sums(mix64(positions << 8 | content), offsets))

    def character_ngrams(
        self, orders: Collection[int]
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each order, yield n-gram hashes and offsets for the space-padded vocabulary words."""
        padded_lengths = pc.utf8_length(self.vocabulary).to_numpy() + 2
        padded = pc.binary_join_element_wise("", self.vocabulary, "", " ")
        code_points = np.frombuffer(
            to_bytes(padded)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        offsets = lengths_to_offsets(padded_lengths)
        remaining = offsets[1:][offsets_to_row_indices(offsets)] - np.arange(
            len(code_points)
        )
        rolling_hash = np.ones(len(code_points), np.uint64)
        for order in range(1, max(orders) + 1):
            next_chars = code_points[order - 1 :]
            rolling_hash *= GOLDEN_GAMMA
            rolling_hash[: len(next_chars)] += next_chars
            if order in orders:
                yield mix64(rolling_hash[remaining >= order]), lengths_to_offsets(
                    np.maximum(padded_lengths - order + 1, 0)
                )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace. The input must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(row_sums(is_word, token_lists.offsets.to_numpy()))
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_letter_words(texts: pa.Array) -> TokenizedTexts:
    """Lowercase texts and tokenize them into runs of Unicode letters and combining marks."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]+", " ")
    )
    content, offsets = to_bytes(lowered)
    letters = np.frombuffer(
        content.tobytes().translate(_LETTER_TRANSLATION_TABLE), np.uint8
    )
    return split_words(from_bytes(letters, offsets).view(pa.string()))
