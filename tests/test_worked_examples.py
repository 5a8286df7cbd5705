"""Query tests on small inputs, with hand-computed expected results."""

from datetime import datetime, timedelta
from math import log

import pytest
from pytest import approx
from lexmill.queries.catalog import QUERIES
from tests.support import rows_of, table, write_tables

CONTAINERS = "ContainerAllocated"
MEMORY = "MemoryAllocatedMB"


@pytest.fixture
def answer(spark, tmp_path):
    return lambda name, **tables: rows_of(
        QUERIES[name](spark, write_tables(tmp_path, tables))
    )


def at(time):
    """Convert seconds since 2025-01-01 to a datetime, or return a datetime unchanged."""
    return (
        time
        if isinstance(time, datetime)
        else datetime(2025, 1, 1) + timedelta(seconds=time)
    )


def make_records(*documents):
    return [("s", index, *document) for index, document in enumerate(documents)]


def run(run_id, start, end, state="COMPLETED", cluster="c"):
    return run_id, cluster, "job", state, at(start), None, at(end), None, None


def sample(time, value, metric=CONTAINERS, cluster="c"):
    return cluster, metric, at(time), value, at(time)


def test_boolean_search_matches_across_records_of_a_document(answer):
    documents = make_records(
        ("a", "red"), ("a", "FOX"), ("b", "red fox hen"), (None, "red fox")
    )
    searches = [
        (1, "the red fox", None),
        (2, "fox red", "hen"),
        (3, "the", None),
        (4, None, "x"),
    ]
    actual = answer("boolean_search", doc_records=documents, saved_searches=searches)
    assert actual == [(1, "a"), (1, "b"), (2, "a")]


def test_phrase_matches_may_overlap_but_not_span_records(answer):
    documents = make_records(
        ("a", "Ha, ha\nha"), ("a", "ha ha to"), ("a", "be"), ("b", "to be")
    )
    searches = [(1, "ha ha", None), (2, "TO BE", "be"), (3, "be to", None)]
    actual = answer("phrase_search", doc_records=documents, saved_searches=searches)
    assert actual == [(1, "a", 3), (2, "b", 1)]


def test_ranked_search_scores_by_bm25(answer):
    # Four documents of mean length 1.5, three of them with "fox".
    documents = make_records(
        ("9", "fox"), ("10", "fox"), ("x", "fox fox hen hen"), ("y", None)
    )
    actual = answer(
        "ranked_search", doc_records=documents, saved_searches=[(1, "fox fox", None)]
    )
    idf = log(1 + 1.5 / 3.5)
    short_score = approx(idf * 2.2 / 1.9)
    long_score = approx(idf * 4.4 / 4.7)
    assert actual == [
        (1, 1, "10", short_score),
        (1, 2, "9", short_score),
        (1, 3, "x", long_score),
    ]


def test_term_positions_account_for_stop_words(answer):
    documents = make_records(("a", "Fox of the fox"), (None, "a hen"))
    actual = answer("positional_index", doc_records=documents)
    assert actual == [("fox", "s", 0, "a", 2, [0, 3]), ("hen", "s", 1, None, 1, [1])]


def test_lift_totals_include_infrequent_pairs(answer):
    # Eight co-occurrences in total: seven include "fox" and five include "red".
    documents = make_records(
        *[("a", "red of the fox")] * 5, ("b", "fox hen fox"), (None, "cat dog")
    )
    actual = answer("term_associations", doc_records=documents)
    assert actual == [("fox", "red", 5, approx(80 / 35))]


def test_distinctive_terms_exceed_expected_frequency(answer):
    texts = {
        "input/a/x": "fox fox fox hen",
        "input/b/x": "fox hen cat cat",
        "loose": "cat",
    }
    actual = answer(
        "distinctive_terms", corpus_lines=[(p, 1, text) for p, text in texts.items()]
    )
    assert actual == [
        ("a", "fox", 3, 1, approx(2 * (3 * log(3 / 2) + log(1 / 2)))),
        ("b", "cat", 2, 0, approx(4 * log(2))),
    ]


def test_samples_are_forward_filled_for_at_most_five_minutes(answer):
    samples = [
        sample(0, 2),
        sample(200, 3),
        sample(200, 4),
        sample(300, -1),
        sample(900.5, 10),
    ]
    actual = answer(
        "run_resource_integral", job_runs=[run(1, 100, 1000)], metric_samples=samples
    )
    assert actual == [
        (1, CONTAINERS, 499.5, 2 * 100 + 4 * 300 + 10 * 99.5),
        (1, MEMORY, 0, 0),
    ]


def test_adjacent_runs_are_nearby_but_not_concurrent(answer):
    runs = [
        run(1, 0, 100),
        run(2, 100, 200),
        run(3, 150, 160, "CANCELLED"),
        run(4, 500, 600),
    ]
    runs += [run(5, 50, 50), run(6, 0, 9, cluster="d")]
    actual = answer("run_overlap_counts", job_runs=runs)
    assert actual == [
        (1, 0, 2, False),
        (2, 1, 2, False),
        (4, 0, 0, True),
        (6, 0, 0, True),
    ]


def test_invalid_sample_does_not_close_gap(answer):
    samples = [
        sample(0, 1),
        sample(300, 0),
        sample(500, -1),
        sample(700, 1),
        sample(0, 1, MEMORY),
    ]
    runs = [
        run(1, 0, 300),
        run(2, 0, 301),
        run(3, 699, 800, "FAILED"),
        run(4, 700, 800),
    ]
    actual = answer("gauge_gaps", metric_samples=samples, job_runs=runs)
    assert actual == [("c", CONTAINERS, at(300), at(700), 2)]


def test_slow_run_alert_requires_five_prior_runs(answer):
    durations = [10, 20, 10, 20, 90, 41, 40]
    runs = [
        run(n, 1000 * n, 1000 * n + duration) for n, duration in enumerate(durations)
    ]
    assert answer("slow_run_alerts", job_runs=runs, cluster_specs=[]) == [
        (0, 10, 0, None, False),
        (1, 20, 1, 10, False),
        (2, 10, 2, 15, False),
        (3, 20, 3, 10, False),
        (4, 90, 4, 15, False),
        (5, 41, 5, 20, True),
        (6, 40, 6, 20, False),
    ]


def test_nested_run_does_not_start_idle_period(answer):
    runs = [
        run(1, 0, 100),
        run(2, 10, 20),
        run(3, 100, 150, "CANCELLED"),
        run(4, 160.5, 170),
    ]
    actual = answer(
        "cluster_idle_periods", job_runs=runs, cluster_specs=[("c", *[None] * 3, 4)]
    )
    assert actual == [("c", at(150), at(160.5), 10.5, 42)]


def test_bucket_includes_start_and_excludes_end(answer):
    samples = [
        sample(0, 1),
        sample(299.999, 2),
        sample(300, -1),
        sample(600, float("inf")),
    ]
    actual = answer("metric_bucket_max", metric_samples=samples)
    assert actual == [("c", CONTAINERS, at(0), 2), ("c", CONTAINERS, at(300), -1)]


def test_sync_plan_assigns_all_four_action_types(answer):
    prefix = "input_escala/crudos_25/a/"
    objects = {f"input/a/{name}": "tag" for name in ("", "missing", "same", "stale")}
    objects |= {
        f"{prefix}same": "tag",
        f"{prefix}stale": "other",
        f"{prefix}extra": "tag",
    }
    listing = [(path, 5, at(0), etag) for path, etag in objects.items()]
    assert answer(
        "tier_sync_plan", object_listing=listing, tier_members=[(25, "a")]
    ) == [
        (f"{prefix}extra", None, "orphan", 0),
        (f"{prefix}missing", "input/a/missing", "copy", 5),
        (f"{prefix}same", "input/a/same", "keep", 0),
        (f"{prefix}stale", "input/a/stale", "refresh", 5),
    ]
