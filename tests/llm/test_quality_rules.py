"""Test the compiled quality rules against a Python reference and hand-computed results."""

import random
from collections import Counter

import pytest

from lexmill.llm.quality_rules import COUNT_METRICS, Rule, apply_rules
from tests.llm import made_up
from tests.support import rows_of, table


def expected_quality_counts(text):
    words, text = made_up.split(text), text or ""
    lines = [line for line in text.split("\n") if made_up.split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    alphabet = [
        "a",
        "b",
        "A",
        "é#",
        "\U0001f642",
        "<|>",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        " ",
    ]
    rows = [
        (n, "".join(rng.choices(alphabet, k=rng.randrange(120)))) for n in range(300)
    ]
    rows += [
        *made_up.edge_case_texts(),
        (-1, "a a a"),
        (-2, "a a a a"),
        (-3, "ab c d a bc d " * 20_000),
    ]
    result_df = apply_rules(
        made_up.with_conflicting_columns(
            made_up.create_texts_df(spark, rows), "n_words", "kept"
        )
    )
    actual = Counter(rows_of(result_df.select("doc_id", "key", *COUNT_METRICS)))
    assert actual == Counter(
        (doc_id, "my key", *expected_quality_counts(text)) for doc_id, text in rows
    )


def test_each_rule_rejects_matching_violations(spark):
    lines = [f"The word{n} follows another{n} closely{n}" for n in range(12)]
    clean_text = "\n".join(lines)
    # Deliberately corrupted variants of the synthetic text.
    expected_failures = {
        clean_text: [],
        "\n".join(lines[:10]): [],
        "\n".join(lines[:9]): ["n_words"],
        f"{clean_text} {' '.join(lines)}": ["repeat_word_share"],
        clean_text.replace("closely", "x" * 60): ["mean_word_length"],
        clean_text.replace("follows", "###"): ["symbols_per_word"],
        clean_text.replace("The", "One"): ["stop_word_share"],
        clean_text
        + "".join(f"\nmenu{n}" for n in [0, 1, 2, 3, 0, 2, 1, 3, 2, 0, 3, 1] * 2): [
            "dup_line_share"
        ],
        clean_text.replace("The", " - The"): ["bullet_line_share"],
        clean_text.replace("\n", "... \n"): ["ellipsis_line_share"],
        None: ["n_words", "mean_word_length", "stop_word_share"],
    }
    for row in apply_rules(
        table(spark, "text string", zip(expected_failures))
    ).collect():
        assert (row.failed_rules, row.kept) == (
            expected_failures[row.text],
            not expected_failures[row.text],
        )


def test_supports_custom_rules(spark):
    docs = table(spark, "body string", [("Och nej",), ("nej nej",)])
    result_df = apply_rules(docs, [Rule("stop_word_share", 0.5, 0.5)], ["och"], "body")
    assert rows_of(result_df.select("body", "kept")) == [
        ("Och nej", True),
        ("nej nej", False),
    ]
    assert apply_rules(docs, [], text_col="body").filter("kept").count() == 2
    with pytest.raises(ValueError, match="typo"):
        apply_rules(docs, [Rule("typo", least=1)])


def test_rules_compile_to_jvm_projection(spark, capsys):
    result_df = apply_rules(spark.range(0).selectExpr("cast(id AS string) AS text"))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Python", "Exchange", "Generate", "Aggregate")
    )
    assert result_df.collect() == []
