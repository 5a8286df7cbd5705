"""Test that source mixing stays within one block of the target proportions at every slot."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lexmill.llm import mixing
from tests.llm import made_up
from tests.support import rows_of, table

SCHEMA = "doc_id bigint, source string"
SOURCE_SIZES = {"hot": 600, "b": 90, "c": 61, None: 40, "unlisted": 9}
SOURCE_WEIGHTS = {"hot": 0.5, "b": 0.2, "c": 0.2, None: 0.1, "unlisted": 0}


def assert_proportional_mix(source_order, weights):
    total, counts = sum(weights.values()), Counter()
    for n_slots, source in enumerate(source_order, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - Fraction(n_slots * w, total)) < 1
            for s, w in weights.items()
        )


@pytest.fixture
def docs(scattered):
    rows = list(
        enumerate(source for source, size in SOURCE_SIZES.items() for _ in range(size))
    )
    rows[1], rows[2] = rows[0], (None, "hot")
    return table(scattered, SCHEMA, rows).repartition(4)


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
@settings(deadline=None, database=None)
def test_pfair_lag_stays_below_one_block(weights):
    schedule = mixing.pfair_schedule(weights)
    source_by_slot = dict(
        sorted(
            (slot, source) for source, slots in enumerate(schedule) for slot in slots
        )
    )
    assert list(source_by_slot) == list(range(sum(weights)))
    assert_proportional_mix([*source_by_slot.values()] * 2, dict(enumerate(weights)))


def test_integer_weights_are_exact_regardless_of_period():
    assert mixing.to_integer_weights([0.1, 0.2, 0.7]) == [1, 2, 7]
    assert mixing.to_integer_weights([1 / 3, 2 / 3]) == [1, 2]
    assert mixing.to_integer_weights([10**12 + 7, 3 * 10**12, 1]) == [
        10**12 + 7,
        3 * 10**12,
        1,
    ]


def test_large_mixture_meets_source_quotas_exactly(spark):
    quotas = {"0": 100_003, "1": 90_001, "2": 60_006, "3": 1}
    docs = spark.range(440_000).selectExpr("id AS doc_id", "string(id % 4) AS source")
    mixed = mixing.mix_sources(docs, quotas, sum(quotas.values()), block_rows=1)
    selected = (
        mixed.filter("selected")
        .select("slot", "source")
        .toArrow()
        .sort_by("slot")
        .to_pydict()
    )
    assert Counter(selected["source"]) == quotas
    assert selected["slot"] == list(range(sum(quotas.values())))
    assert_proportional_mix(selected["source"], quotas)


@pytest.mark.parametrize("turns", [[311, 1, 2, 97, 3, 40, 40, 5], [1] * 30 + [7, 200]])
def test_range_partitioned_schedule_matches_serial_schedule(
    scattered, monkeypatch, turns
):
    monkeypatch.setattr(mixing, "_RANGE_SLOTS", 7)
    weights = {f"s{index:02}": n for index, n in enumerate(turns)}
    period = sum(turns)
    docs = table(scattered, SCHEMA, list(enumerate([*Counter(weights).elements()] * 2)))
    expected = [
        (source, block, block * period // n, -(-(block + 1) * period // n), slot, True)
        for (source, n), slots in zip(weights.items(), mixing.pfair_schedule(turns))
        for block, slot in enumerate(slots + [period + slot for slot in slots])
    ]
    mixed = mixing.mix_sources(docs, weights, block_rows=1)
    assert rows_of(mixed.drop("doc_id", "target_weight", "position")) == expected


def test_mixture_matches_weights_with_very_long_period(docs):
    weights = {source: size**0.5 for source, size in SOURCE_SIZES.items()}
    mixed = mixing.mix_sources(docs, weights).collect()
    assert len({row.position for row in mixed}) == len(mixed)
    assert all(row.release <= row.slot < row.deadline for row in mixed)
    source_by_slot = dict(
        sorted({(row.slot, row.source) for row in mixed if row.selected})
    )
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert len(source_by_slot) not in {row.slot for row in mixed}
    assert_proportional_mix(
        source_by_slot.values(), {source: Fraction(w) for source, w in weights.items()}
    )


def test_mixture_is_proportional_until_a_source_is_exhausted(docs):
    mixed = mixing.mix_sources(
        made_up.with_conflicting_columns(docs, "slot"), SOURCE_WEIGHTS, block_rows=3
    ).collect()
    assert (
        Counter(row.source for row in mixed) == SOURCE_SIZES
        and mixed[0]["count"] == "my count"
    )
    scheduled = [row for row in mixed if row.source != "unlisted"]
    assert len({row.position for row in scheduled}) == len(scheduled)
    assert all(row.release <= row.slot < row.deadline for row in scheduled)
    assert all(row.target_weight == SOURCE_WEIGHTS[row.source] for row in scheduled)
    assert {(r.slot, r.selected) for r in mixed if r.source == "unlisted"} == {
        (None, False)
    }

    source_by_slot = dict(
        sorted({(row.slot, row.source) for row in mixed if row.selected})
    )
    assert list(source_by_slot) == list(range(len(source_by_slot)))
    assert_proportional_mix(
        source_by_slot.values(),
        {source: round(10 * w) for source, w in SOURCE_WEIGHTS.items()},
    )
    assert all(row.selected for row in mixed if row.source == "c")
    assert len(source_by_slot) in range(105, 110)


def test_order_depends_on_seed_but_not_partitioning(spark, docs):
    def get_positions(df, seed):
        return rows_of(
            mixing.mix_sources(df, SOURCE_WEIGHTS, seed=seed).select(
                "doc_id", "position"
            )
        )

    repartitioned_df = table(spark, SCHEMA, rows_of(docs))
    assert (
        get_positions(docs, 0)
        == get_positions(repartitioned_df, 0)
        != get_positions(repartitioned_df, 1)
    )


def test_temperature_sampling_downsamples_only_the_large_source(docs):
    quotas = mixing.tempered_quotas(docs, block_rows=1)
    assert quotas == SOURCE_SIZES | {"hot": round((600 * 160) ** 0.5)}
    mixed = mixing.mix_sources(docs, quotas, sum(quotas.values()), block_rows=1)
    assert dict(mixed.filter("selected").groupBy("source").count().collect()) == quotas


def test_selects_nothing_for_empty_input_empty_weights_or_missing_source(spark, docs):
    empty_df = table(spark, SCHEMA, [])
    assert (
        mixing.mix_sources(empty_df, mixing.tempered_quotas(empty_df)).collect() == []
    )
    for weights in ({}, {"hot": 1, "absent": 1}):
        mixed = mixing.mix_sources(docs, weights)
        assert rows_of(mixed.groupBy("selected").count()) == [(False, 800)]
    with pytest.raises(ValueError, match="not negative"):
        mixing.mix_sources(docs, {"hot": float("nan")})
