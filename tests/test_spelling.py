"""Verify that fuzzy matching returns the same results as a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

from lexmill.operators.spelling import suggest_spellings, group_spelling_variants
from lexmill.queries import corpus
from tests import brute_force
from tests.support import rows_of, table


def random_words(rng, count, lengths):
    return {"".join(rng.choices("abc", k=rng.choice(lengths))) for _ in range(count)}


def expected_groups(counts):
    words = [word for word in counts if len(word) >= 8 and word.isalpha()]
    edges = [
        pair for pair in combinations(words, 2) if brute_force.one_edit_apart(*pair)
    ]
    rows = []
    for group in brute_force.components(edges):
        canonical = min(group, key=lambda word: (-counts[word], word))
        total = sum(counts[word] for word in group)
        rows += [(word, counts[word], canonical, len(group), total) for word in group]
    return sorted(rows)


def test_every_term_within_two_edits_is_a_candidate(spark):
    rng = random.Random(4)
    vocabulary = random_words(rng, 900, range(2, 12))
    query_terms = random_words(rng, 150, range(1, 11))
    suggestions = suggest_spellings(
        table(spark, "term string, n_docs bigint", [(term, 1) for term in vocabulary]),
        table(spark, "term string", zip(query_terms)),
        k=len(vocabulary),
    )
    assert rows_of(
        suggestions.select("query_term", "suggestion", "distance")
    ) == sorted(
        (query_term, term, distance)
        for query_term in query_terms - vocabulary
        for term in vocabulary
        if (distance := brute_force.edit_distance(query_term, term)) <= 2
    )


def test_variant_groups_match_brute_force_on_dense_vocabulary_and_long_words(spark):
    rng = random.Random(5)
    words = random_words(rng, 500, [7, 8, 9])
    for length in (62, 63, 64, 65, 66, 300):
        for position in (0, length // 2 - 1, length // 2, length - 1):
            for n_removed in (0, 1):
                word = "".join(rng.choices("abc", k=length))
                words |= {word, word[:position] + "x" + word[position + n_removed :]}
    counts = {
        word: rng.randrange(1, 4)
        for word in sorted(words | {"z" * 100_000, "abcabcab1"})
    }
    grouped = group_spelling_variants(
        table(spark, "term string, n bigint", counts.items())
    )
    assert rows_of(grouped) == expected_groups(counts)


def test_variant_groups_match_brute_force_on_corpus(scattered, awkward_dir):
    lines = brute_force.read(awkward_dir, "corpus_lines")
    counts = Counter(
        token for line in lines for token in brute_force.tokens(line["text"])
    )
    assert rows_of(
        corpus.term_variant_groups(scattered, awkward_dir)
    ) == expected_groups(counts)
