"""Interleave sources in target proportions using proportionate-fair (Pfair) scheduling.

Block j of a source with weight w is released at slot floor(j / w) and due by slot
ceil((j + 1) / w). Scheduling released blocks earliest deadline first meets all deadlines
(Baruah, Cohen, Plaxton and Varvel, 1996). After any t slots, every source is therefore less
than one block away from its target share w * t.

With rational weights the schedule is periodic. Tasks compute one period from the weights alone,
one slot range each, and documents are joined to their slots by their rank within the source.
"""

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmill.functions.numbers import integer_divide
from lexmill.llm.batches import temp_column_name
from lexmill.plans.scratch import materialize
from lexmill.plans.sizes import get_shuffle_partitions

MAX_SOURCES = 10_000

_MAX_SLICES = 200_000
_RANGE_SLOTS = 1 << 15


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    slots: int | None = None,
    block_rows: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Schedule documents (`doc_id`, `source`) in blocks of `block_rows`, shuffled within sources.

    Adds `target_weight`, `block`, `release`, `deadline`, `slot`, the sort key `position`, and
    `selected`, which is true for the first `slots` slots. By default, selection stops once any
    source is exhausted. An exhausted source's remaining slots stay empty, as do the unused
    positions in its final block.

    Null is treated as a regular source. Documents whose source has no positive weight are not
    selected and get nulls. Rows with duplicate ids each get a position. Weights need not sum to
    one and are never rounded. The cost is linear in the number of slots, including empty ones, in
    one period or up to the last document, whichever is smaller.
    """
    if block_rows < 1 or not all(0 <= weight < math.inf for weight in weights.values()):
        raise ValueError(
            "block_rows must be positive, and weights finite and not negative"
        )
    sources = _sort_sources(
        [source for source, weight in weights.items() if weight > 0]
    )
    turns = to_integer_weights([weights[source] for source in sources])
    source_filter = (
        F.col("source").cast("string").isin(sources) | F.col("source").isNull()
    )
    source_counts = source_sizes(docs.filter(source_filter))
    sizes = [source_counts.get(source, 0) for source in sources]
    period = sum(turns)
    block_counts = [-(-size // block_rows) for size in sizes]
    n_slots = min(
        period,
        max(
            (-(-n_blocks * period // n) for n_blocks, n in zip(block_counts, turns)),
            default=0,
        )
        + 1,
    )

    plan_col = temp_column_name()
    rank_col = temp_column_name()
    entry_col = temp_column_name()
    plans_df = _build_source_plans(docs, sources, turns, sizes, n_slots, plan_col)
    schedule_df = _build_schedule(docs.sparkSession, turns, n_slots).select(
        F.struct("*").alias(entry_col)
    )

    def join_schedule(df: DataFrame, block: Column) -> DataFrame:
        n_turns = F.col(plan_col)["turns"]
        # Rows without a plan never match. Use their block as the join key to avoid null-key skew.
        turn = F.coalesce(block % n_turns, block)
        period_start = integer_divide(block, n_turns) * n_slots
        join_condition = [
            F.col(entry_col)["number"] == F.col(plan_col)["number"],
            F.col(entry_col)["turn"] == turn,
        ]
        block_cols = {
            "target_weight": F.col(plan_col)["share"],
            "block": F.when(n_turns.isNotNull(), block),
        }
        slot_cols = {
            name: period_start + F.col(entry_col)[name]
            for name in ("release", "deadline", "slot")
        }
        return df.join(schedule_df, join_condition, "left").withColumns(
            block_cols | slot_cols
        )

    if slots is None:
        first_missing_block = integer_divide(
            F.col(plan_col)["size"] + block_rows - 1, block_rows
        )
        slots = (
            join_schedule(plans_df, first_missing_block).agg(F.min("slot")).first()[0]
            or 0
        )
    mixed_df = join_schedule(
        _rank_within_source(docs, plans_df, plan_col, rank_col, seed),
        integer_divide(F.col(rank_col), block_rows),
    )
    output_cols = {
        "position": F.col("slot") * block_rows + F.col(rank_col) % block_rows,
        "selected": F.coalesce(F.col("slot") < slots, F.lit(False)),
    }
    return mixed_df.withColumns(output_cols).drop(plan_col, rank_col, entry_col)


def tempered_quotas(
    docs: DataFrame, exponent: float = 0.5, block_rows: int = 4
) -> dict[str | None, int]:
    """Compute per-source block quotas, using temperature scaling to downsample large sources.

    A source x times the mean size gets `x ** exponent` times the mean, capped at its own size.
    Using the quotas as weights and their sum as `slots` ensures no source is exhausted early.
    """
    block_counts = {
        source: -(-size // block_rows) for source, size in source_sizes(docs).items()
    }
    mean = sum(block_counts.values()) / max(len(block_counts), 1)
    return {
        source: min(n, round(mean * (n / mean) ** exponent))
        for source, n in block_counts.items()
    }


def source_sizes(docs: DataFrame) -> dict[str | None, int]:
    """Count documents per source. Raises ValueError for more than `MAX_SOURCES` sources."""
    counts_df = docs.groupBy(F.col("source").cast("string")).count()
    sizes = dict(counts_df.take(MAX_SOURCES + 1))
    return {source: sizes[source] for source in _sort_sources(list(sizes))}


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Convert positive weights to each source's number of slots (turns) per period."""
    ratios = [_as_fraction(weight) for weight in weights]
    total = sum(ratios)
    shares = [ratio / total for ratio in ratios]
    period = math.lcm(*(share.denominator for share in shares))
    return [int(share * period) for share in shares]


def pfair_schedule(
    turns: Sequence[int],
    slots: range | None = None,
    served: Sequence[int] | None = None,
) -> list[list[int]]:
    """Return each source's slots within one period, breaking deadline ties by source order.

    To schedule a subrange of `slots`, pass each source's block count before that range as `served`.
    """
    period = sum(turns)
    schedule = [[] for _ in turns]
    ready_queue = []
    slots = range(period) if slots is None else slots
    served = list(served or [0] * len(turns))
    releases = defaultdict(list)
    for source, n in enumerate(turns):
        releases[max(served[source] * period // n, slots.start)].append(source)
    for slot in slots:
        for source in releases.pop(slot, ()):
            deadline = -(-(served[source] + 1) * period // turns[source])
            heapq.heappush(ready_queue, (deadline, source))
        _, source = heapq.heappop(ready_queue)
        schedule[source].append(slot)
        served[source] += 1
        releases[max(served[source] * period // turns[source], slot + 1)].append(source)
    return schedule


def _as_fraction(weight: float) -> Fraction:
    """Convert a weight to a fraction. Floats use a simple one that round-trips, e.g. 0.1 -> 1/10."""
    exact, max_denominator = Fraction(weight), 1
    if not isinstance(weight, float):
        return exact
    while float(candidate := exact.limit_denominator(max_denominator)) != weight:
        max_denominator *= 10
    return candidate


def _build_schedule(spark: SparkSession, turns: list[int], n_slots: int) -> DataFrame:
    """Build a row per `slot` below `n_slots`: source `number`, `turn`, `release` and `deadline`.

    The backlog at a slot is the number of blocks released before it that are still pending. A first
    pass finds the backlog's suffix minima, from which each slot range derives its initial state.
    """
    period = sum(turns)
    n_ranges = -(-n_slots // _RANGE_SLOTS)
    starts = range(0, n_slots, _RANGE_SLOTS)
    columns = ["number", "turn", "release", "deadline", "slot"]

    def get_slot_range(range_id: int) -> range:
        return range(starts[range_id], min(starts[range_id] + starts.step, n_slots))

    def find_backlog_minima(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for range_id in (
            range_id for batch in batches for range_id in batch["id"].to_pylist()
        ):
            backlog, minima_slots = (
                _backlog_suffix_minima(turns, get_slot_range(range_id - 1))
                if range_id
                else ([0], [0])
            )
            yield pa.record_batch(
                {
                    "part": [range_id] * len(minima_slots),
                    "backlog": backlog,
                    "at": minima_slots,
                }
            )

    def schedule_range(minima: pa.Table) -> pa.Table:
        slots = get_slot_range(minima["part"][0].as_py())
        served = _count_served_blocks(
            turns, slots.start, minima["backlog"].to_numpy(), minima["at"].to_numpy()
        )
        rows = [
            (source_idx, turn, turn * period // n, -(-(turn + 1) * period // n), slot)
            for source_idx, (n, source_slots) in enumerate(
                zip(turns, pfair_schedule(turns, slots, served))
            )
            for turn, slot in enumerate(source_slots, served[source_idx])
        ]
        return pa.table(
            [pa.array(column, pa.int64()) for column in zip(*rows)], columns
        )

    n_partitions = max(min(n_ranges, get_shuffle_partitions(spark)), 1)
    next_range_id = F.lead("part", 1, n_ranges).over(
        Window.partitionBy("backlog").orderBy("part")
    )
    return materialize(
        spark.range(n_ranges, numPartitions=n_partitions)
        .mapInArrow(find_backlog_minima, "part bigint, backlog bigint, at bigint")
        .withColumn("last", next_range_id - 1)
        .select(F.explode(F.sequence("part", "last")).alias("part"), "backlog", "at")
        .repartition(n_partitions, "part")
        .groupBy("part")
        .applyInArrow(schedule_range, ", ".join(f"{name} bigint" for name in columns))
    )


def _backlog_suffix_minima(
    turns: Sequence[int], slots: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the strict suffix minima of the backlog after each of `slots`, and where they occur."""
    period = sum(turns)
    released = np.zeros(len(slots), np.int64)
    prior_releases = 0
    for n in turns:
        start_turn, stop_turn = (
            -(-slot * n // period) for slot in (slots.start, slots.stop)
        )
        released[
            [turn * period // n - slots.start for turn in range(start_turn, stop_turn)]
        ] += 1
        prior_releases += start_turn
    backlog = prior_releases - slots.start + np.cumsum(released - 1)
    minima, reverse_idx = np.unique(
        np.minimum.accumulate(backlog[::-1]), return_index=True
    )
    return minima, slots.stop - reverse_idx


def _count_served_blocks(
    turns: Sequence[int], slot: int, backlog: np.ndarray, at: np.ndarray
) -> list[int]:
    """Count each source's blocks served before `slot`, given the backlog's suffix minima so far.

    All blocks that are due have been served, and each source has at most one more released. Among
    these, the blocks with the latest deadlines are only served when no other block is ready. The
    number served therefore equals the maximum by which their count has exceeded the backlog.
    """
    period = sum(turns)
    served = [slot * n // period for n in turns]
    candidates = [
        (-(-(turn + 1) * period // n), source, turn * period // n)
        for source, (n, turn) in enumerate(zip(turns, served))
        if slot * n % period
    ]
    excess, n_assigned = -backlog, 0
    for _, source, release in sorted(candidates, reverse=True):
        excess += at > release
        if excess.max() > n_assigned:
            served[source] += 1
            n_assigned += 1
    return served


def _sort_sources(sources: list[str | None]) -> list[str | None]:
    if len(sources) > MAX_SOURCES:
        raise ValueError(f"Expected at most {MAX_SOURCES} sources")
    return sorted(sources, key=lambda source: (source is None, source))


def _slice_count(docs: DataFrame) -> int:
    return min(4 * get_shuffle_partitions(docs.sparkSession), _MAX_SLICES)


def _build_source_plans(
    docs: DataFrame, sources: list, turns: list, sizes: list, n_slots: int, name: str
) -> DataFrame:
    """Build a lookup table of each source's number, share, size, turns in `n_slots` and slice count.

    The slice count is proportional to the source's size, which keeps each slice small.
    """
    period = sum(turns)
    rows_per_slice = max(sum(sizes), 1) / _slice_count(docs)
    rows = [
        {
            "source": source,
            "number": source_idx,
            "share": n / period,
            "size": size,
            "turns": -(-n_slots * n // period),
            "slices": math.ceil(size / rows_per_slice),
        }
        for source_idx, (source, n, size) in enumerate(zip(sources, turns, sizes))
    ]
    int_fields = dict.fromkeys(("number", "size", "turns", "slices"), "int64")
    return _create_lookup_table(
        docs, name, rows, source="string", share="double", **int_fields
    )


def _rank_within_source(
    docs: DataFrame, plans_df: DataFrame, plan_col: str, rank_col: str, seed: int
) -> DataFrame:
    """Assign zero-based ranks in hash order within each source, shuffling the documents once.

    Each source is partitioned into hash ranges (slices). Every slice is ranked independently, then
    offset by the cumulative row count of the preceding slices.
    """
    slice_col = temp_column_name()
    offset_col = temp_column_name()
    uniform_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / float(
        1 << 53
    )
    n_slices = F.coalesce(F.col(plan_col)["slices"], F.lit(_slice_count(docs)))
    source_idx = F.coalesce(F.col(plan_col)["number"], F.lit(-1)).alias("number")
    source_condition = (
        F.col("source").cast("string").eqNullSafe(F.col(plan_col)["source"])
    )
    sliced_df = docs.join(plans_df, source_condition, "left").withColumn(
        slice_col, F.struct(source_idx, F.floor(uniform_hash * n_slices).alias("slice"))
    )
    offsets, running_totals = [], Counter()
    # Collects one row per slice, bounded by the number of sources plus twice `_MAX_SLICES`.
    for (source, slice_idx), size in sorted(
        sliced_df.groupBy(slice_col).count().collect()
    ):
        offsets.append(
            {"number": source, "slice": slice_idx, "before": running_totals[source]}
        )
        running_totals[source] += size
    offsets = _create_lookup_table(
        docs, offset_col, offsets, number="int64", slice="int64", before="int64"
    )
    slice_condition = [
        F.col(slice_col)[name] == F.col(offset_col)[name]
        for name in ("number", "slice")
    ]
    local_rank = (
        F.row_number().over(
            Window.partitionBy(slice_col).orderBy(uniform_hash, "doc_id")
        )
        - 1
    )
    ranked_df = sliced_df.join(offsets, slice_condition).withColumn(
        rank_col, F.col(offset_col)["before"] + local_rank
    )
    return ranked_df.drop(slice_col, offset_col)


def _create_lookup_table(
    docs: DataFrame, name: str, rows: list[dict], **field_types: str
) -> DataFrame:
    """Create a broadcast table from driver rows, in one struct column to avoid name collisions."""
    struct_type = pa.struct(
        {field: pa.type_for_alias(alias) for field, alias in field_types.items()}
    )
    return F.broadcast(
        docs.sparkSession.createDataFrame(pa.table({name: pa.array(rows, struct_type)}))
    )
