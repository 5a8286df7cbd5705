"""Small test corpora. All words, insults and pages here are synthetic test data."""

import random
import re
import string

from pyspark.sql import functions as F

from tests import brute_force
from tests.support import table

TEXTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, label int"
SYLLABLES = {
    "aa": "ka lo mi nu ta re po su".split(),
    "bb": "sch ung ver ein ßö äch tzi pfa".split(),
    "cc": "да не ко ши ру вы ле жо".split(),
}
INSULTS = ["idiot", "loser", "scum", "clown", "stupid", "pathetic"]

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(rng, count, language="aa"):
    syllables = SYLLABLES[language]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(rng, count, language="aa"):
    return " ".join(words(rng, count, language))


def insert_words(rng, text, new_words):
    tokens = text.split()
    for word in new_words:
        tokens.insert(rng.randrange(len(tokens) + 1), word)
    return " ".join(tokens)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text):
    return split((text or "").translate(_ASCII_LOWERCASE_MAP))


def edge_case_texts(first_id=9000):
    """Return rows with null, empty, blank, unusual and very long texts, a null ID and a duplicate."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "123 !?",
        "a",
        "\x00 é ñ▁ \U0001f642 漢字\x1f",
    ]
    rows = list(
        enumerate(
            [*texts, "x" * 5000, generate_text(random.Random(0), 40_000)], first_id
        )
    )
    return [
        *rows,
        (None, "kalo minu tare"),
        (first_id + 50, "posu ta"),
        (first_id + 50, "posu ta"),
    ]


def create_texts_df(spark, rows):
    return table(spark, TEXTS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(docs, *names):
    """Add columns that may collide with an operator's own, plus a dotted name and a map column."""
    extra_cols = {
        name: F.lit(f"my {name}")
        for name in (*names, "id", "key", "group", "count", "a.b")
    }
    return docs.withColumns(extra_cols | {"tags": F.create_map(F.lit("k"), F.lit("v"))})


def compute_equivalence_classes(ids, pairs):
    """Return (ID, minimum ID in its component, degree) per row, given edges as row index pairs."""
    component_by_index = {
        index: component
        for component in brute_force.components(pairs)
        for index in component
    }
    result = []
    for index, row_id in enumerate(ids):
        member_ids = [
            ids[member]
            for member in component_by_index.get(index, [index])
            if ids[member] is not None
        ]
        result.append(
            (
                row_id,
                min(member_ids, default=None),
                sum(index in pair for pair in pairs),
            )
        )
    return result
