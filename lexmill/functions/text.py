"""Tokenization and term filtering rules shared by all jobs."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# English function words that are neither counted nor indexed.
STOP_WORDS = tuple("""
    a an and are as at be but by for from have i if in is it not of on or out so
    that the they this to was we with you
    """.split())

# Characters allowed in tokens, after lowercasing.
ASCII_ALPHABET = "a-z0-9"
UNICODE_ALPHABET = r"\p{L}\p{M}\p{N}"


def lowercase(text: Column | str) -> Column:
    """Apply full Unicode lowercasing. Without a collation, Spark would use the JVM's locale."""
    return F.collate(F.lower(F.collate(text, "UNICODE")), "UTF8_BINARY")


@dataclass(frozen=True)
class TermRules:
    """Tokenization rules. A token is a maximal run of `alphabet` characters in the lowercased text.

    A term is a token of at least `min_length` characters that is not one of `stop_words`.
    With the default alphabet an accented letter separates tokens: "canción" gives "canci", "n".
    """

    stop_words: Collection[str] = STOP_WORDS
    min_length: int = 3
    alphabet: str = ASCII_ALPHABET

    def __post_init__(self) -> None:
        if self.min_length < 1:
            raise ValueError(f"min_length must be at least 1, not {self.min_length}")
        if isinstance(self.stop_words, str):
            raise TypeError("stop_words must be a collection of words, not one string")
        if any(word != word.lower() for word in self.stop_words):
            raise ValueError("stop_words must be in lower case, as tokens are")

    def normalize(self, text: Column | str) -> Column:
        """Lowercase the text and replace each code point outside the alphabet with one space."""
        return F.regexp_replace(lowercase(text), f"[^{self.alphabet}]", " ")

    def tokens(self, text: Column | str) -> Column:
        """Return all tokens in the text, in order."""
        return self._runs(text, "+")

    def long_tokens(self, text: Column | str) -> Column:
        """Return the tokens of at least `min_length` characters, including stop words."""
        return self._runs(text, f"{{{self.min_length},}}")

    def terms(self, text: Column | str) -> Column:
        """Return the terms in the text, in order and including duplicates."""
        return F.filter(self.long_tokens(text), lambda token: ~self.is_stop(token))

    def distinct_terms(self, text: Column | str) -> Column:
        """Return the distinct terms in the text."""
        long_stop_words = [
            word for word in sorted(self.stop_words) if len(word) >= self.min_length
        ]
        return F.array_except(
            self.long_tokens(text), F.lit(long_stop_words).cast("array<string>")
        )

    def is_stop(self, token: Column) -> Column:
        """Return whether the token is a stop word."""
        return token.isin(sorted(self.stop_words))

    def is_short(self, token: Column) -> Column:
        """Return whether the token is too short to be a term."""
        return F.length(token) < self.min_length

    def keeps(self, token: Column) -> Column:
        """Return whether the token qualifies as a term."""
        return ~self.is_short(token) & ~self.is_stop(token)

    def _runs(self, text: Column | str, quantifier: str) -> Column:
        return F.regexp_extract_all(
            lowercase(text), F.lit(f"[{self.alphabet}]{quantifier}"), 0
        )


DEFAULT_RULES = TermRules()
UNICODE_RULES = TermRules(alphabet=UNICODE_ALPHABET)


def line_bytes(text: Column | str) -> Column:
    """Return the size of a line in UTF-8 bytes, including its line feed."""
    return F.octet_length(text).cast("long") + 1


def explode_sliding_windows(array_column: str, *aliases: str) -> Column:
    """Explode an array column into sliding windows, one row starting at each element.

    Each row has one column per alias. Positions past the end of the array are null.
    """
    shifted = [
        F.slice(array_column, offset + 1, F.size(array_column))
        for offset in range(len(aliases))
    ]
    return F.inline(F.arrays_zip(*shifted)).alias(*aliases)
