"""Heuristic quality filtering with threshold rules compiled into a single projection.

All rules use row-level built-in Spark expressions, so they run in the JVM without a shuffle.
"""

from collections.abc import Callable, Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.llm.batches import with_struct_fields

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with as be
    der die und den von zu das mit sich auf ist
    de la le et les des en un du une que est
    el y los se del las por con
    """.split())
COUNT_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Maps each ratio to its (numerator, denominator) counts. The ratio is 0 if the denominator is 0.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}

_WHITESPACE = " \t\n\x0b\x0c\r"
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = "[#*$%&|<>]"
_REPEAT_NGRAM_SIZE = 3


class Rule(NamedTuple):
    """Inclusive bounds that a metric from `COUNT_METRICS` or `RATIO_METRICS` must satisfy."""

    measure: str
    least: float | None = None
    most: float | None = None


DEFAULT_RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_share", most=0.5),
    Rule("mean_word_length", least=3, most=12),
    Rule("symbols_per_word", most=0.1),
    Rule("stop_word_share", least=0.06),
    Rule("dup_line_share", most=0.5),
    Rule("bullet_line_share", most=0.9),
    Rule("ellipsis_line_share", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
    text_col: str = "text",
) -> DataFrame:
    """Add the `COUNT_METRICS` and `RATIO_METRICS` columns, plus `failed_rules` and `kept`.

    `failed_rules` lists the metric name of each violated rule, and `kept` is true if it is empty.

    Words are split on ASCII whitespace, and null text is treated as empty. Lines are split on line
    feeds and blank lines are ignored; a line is a duplicate if it equals an earlier one. A word
    counts as repeated if it is part of a trigram that occurs more than once. Stop words match in
    lowercase or capitalized form.
    """
    if unknown := {rule.measure for rule in rules} - {*COUNT_METRICS, *RATIO_METRICS}:
        raise ValueError(f"Unknown measures: {sorted(unknown)}")

    def evaluate_rules(counts: Column) -> Column:
        metrics = {name: counts[name] for name in COUNT_METRICS} | {
            name: F.coalesce(
                F.try_divide(counts[numerator], counts[denominator]), F.lit(0.0)
            )
            for name, (numerator, denominator) in RATIO_METRICS.items()
        }
        violations = [
            F.when(_violates_rule(rule, metrics[rule.measure]), rule.measure)
            for rule in rules
        ]
        failed_rules = F.array_compact(F.array(*violations).cast("array<string>"))
        return _struct(
            **metrics, failed_rules=failed_rules, kept=F.size(failed_rules) == 0
        )

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    return with_struct_fields(
        docs, _let(_compute_counts(text, stop_words), evaluate_rules)
    )


def _violates_rule(rule: Rule, value: Column) -> Column:
    below_min = F.lit(False) if rule.least is None else value < rule.least
    return below_min if rule.most is None else below_min | (value > rule.most)


def _compute_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})

    def build_counts(tokenized: Column) -> Column:
        words = tokenized["words"]
        lines = tokenized["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": F.when(
                F.size(words) > _REPEAT_NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, _is_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return _struct(**{name: value.cast("long") for name, value in counts.items()})

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    return _let(_struct(words=words, lines=lines), build_counts)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent: O(n log n), not O(n^2)."""
    n_ngrams = F.size(words) - (_REPEAT_NGRAM_SIZE - 1)
    shifted_words = [
        F.slice(words, i + 1, n_ngrams).alias(f"word_{i}")
        for i in range(_REPEAT_NGRAM_SIZE)
    ]
    ngrams = F.sort_array(
        F.arrays_zip(*shifted_words, F.sequence(F.lit(1), n_ngrams).alias("start"))
    )

    def get_positions_if_equal(left: Column, right: Column) -> Column:
        is_equal = left["word_0"] == right["word_0"]
        for i in range(1, _REPEAT_NGRAM_SIZE):
            is_equal = (left[f"word_{i}"] == right[f"word_{i}"]) & is_equal
        positions = (
            ngram["start"] + i
            for ngram in (left, right)
            for i in range(_REPEAT_NGRAM_SIZE)
        )
        return F.when(is_equal, F.array(*positions))

    def count_repeated_positions(sorted_ngrams: Column) -> Column:
        next_ngrams = F.slice(sorted_ngrams, 2, F.size(sorted_ngrams))
        positions = F.array_compact(
            F.zip_with(sorted_ngrams, next_ngrams, get_positions_if_equal)
        )
        return F.size(F.array_distinct(F.flatten(positions)))

    return _let(ngrams, count_repeated_positions)


def _is_bullet(line: Column) -> Column:
    return F.left(F.ltrim(line, F.lit(_WHITESPACE)), F.lit(1)).isin(
        "-", "*", "\N{BULLET}"
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = F.rtrim(line, F.lit(_WHITESPACE))
    return trimmed.endswith("...") | trimmed.endswith("\N{HORIZONTAL ELLIPSIS}")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if the optimizer rewrites the plan."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
