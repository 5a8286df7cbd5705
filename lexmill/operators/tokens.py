"""Normalize and tokenize text into rows of tokens and terms."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions.text import DEFAULT_RULES, TermRules


def normalize_text(
    df: DataFrame, text_col: str = "text", rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Replace the text column with `clean_text`: lowercased, with spaces for non-alphanumerics."""
    return df.select(
        *_non_text_columns(df, text_col), rules.normalize(text_col).alias("clean_text")
    )


def tokenize(
    df: DataFrame, text_col: str = "text", rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per `token`, with its 0-based `pos` and the `is_stop` and `kept` flags."""
    token = F.col("token")
    return df.select(
        *_non_text_columns(df, text_col),
        F.posexplode(rules.tokens(text_col)).alias("pos", "token"),
    ).withColumns({"is_stop": rules.is_stop(token), "kept": rules.keeps(token)})


def explode_terms(
    df: DataFrame, text_col: str = "text", rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per `term` occurrence, dropping the text column."""
    return df.select(
        *_non_text_columns(df, text_col),
        F.explode(rules.long_tokens(text_col)).alias("term"),
    ).filter(~rules.is_stop(F.col("term")))


def explode_marked_terms(
    df: DataFrame, text_col: str = "text", rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Like `explode_terms`, with `is_first` flagging one occurrence of each term per input row.

    Counting the flags gives the number of rows containing a term, without a distinct aggregation.
    """
    other_cols = _non_text_columns(df, text_col)
    with_predecessors = F.arrays_zip("_sorted", F.array_prepend("_sorted", ""))
    return (
        df.select(
            *other_cols, F.sort_array(rules.long_tokens(text_col)).alias("_sorted")
        )
        .select(*other_cols, F.inline(with_predecessors).alias("term", "_previous"))
        .filter(F.col("term").isNotNull() & ~rules.is_stop(F.col("term")))
        .select(
            *other_cols, "term", (F.col("term") != F.col("_previous")).alias("is_first")
        )
    )


def audit_token_filters(
    lines: DataFrame, rules: TermRules = DEFAULT_RULES
) -> DataFrame:
    """Count the tokens dropped by the length and stop word filters for each `path`."""
    line_stats = lines.select(
        "path",
        (F.octet_length("text") > F.length("text")).alias("is_non_ascii"),
        rules.tokens("text").alias("tokens"),
    ).select(
        "path",
        "is_non_ascii",
        F.size("tokens").alias("n_tokens"),
        F.size(F.filter("tokens", rules.is_short)).alias("n_short"),
        F.size(F.filter("tokens", rules.keeps)).alias("n_kept"),
        F.array_max(F.transform("tokens", lambda token: F.length(token))).alias(
            "longest"
        ),
    )
    return line_stats.groupBy("path").agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("n_kept") == 0).alias("n_termless_lines"),
        F.count_if("is_non_ascii").alias("n_non_ascii_lines"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_short").alias("n_short"),
        (F.sum("n_tokens") - F.sum("n_short") - F.sum("n_kept")).alias("n_stop"),
        F.sum("n_kept").alias("n_kept"),
        F.coalesce(F.max("longest"), F.lit(0)).alias("longest_token"),
    )


def _non_text_columns(df: DataFrame, text_col: str) -> list[Column]:
    return [F.col(f"`{name}`") for name in df.columns if name != text_col]
