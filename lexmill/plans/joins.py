"""Joins on skewed keys and path prefixes, both implemented as equi-joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmill.plans.sizes import (
    get_broadcast_threshold,
    estimate_row_bytes,
    get_shuffle_partitions,
)

_KEY_HASH = "_key_hash"
_SALT = "_salt"
_SALTS = "_salts"


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    load: str | None = None,
) -> DataFrame:
    """Use a broadcast join if `lookup` is within the broadcast threshold, otherwise `skew_join`.

    `facts` is scanned once. `lookup` is scanned an extra time to estimate its size, so it should be
    a materialized table or a cheap view of one.
    """
    lookup_bytes = lookup.agg(F.sum(estimate_row_bytes(lookup))).first()[0] or 0
    if lookup_bytes <= get_broadcast_threshold(lookup.sparkSession):
        return facts.join(F.broadcast(lookup), _normalize_join_keys(on), how)
    return skew_join(facts, lookup, on, how, load)


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    load: str | None = None,
) -> DataFrame:
    """Perform `facts.join(lookup, on, how)`, handling skewed join keys in `facts`.

    `how` is "inner", "left", "left_semi" or "left_anti". `facts` is scanned once.

    Adaptive query execution splits a skewed join partition only if no other operator reuses the
    join's shuffle. Adding a hash of the key as an extra join column prevents that reuse.

    `load` optionally names a `lookup` column holding each row's number of matching fact rows. Keys
    that exceed one partition's share are then salted to avoid skewed partitions altogether.
    """
    keys = _normalize_join_keys(on)
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    facts, lookup = (side.withColumn(_KEY_HASH, key_hash) for side in (facts, lookup))
    if load is None:
        return facts.join(lookup, [*keys, _KEY_HASH], how).drop(_KEY_HASH)

    load_share = F.try_divide(F.col(load), lookup.agg(F.sum(load)).scalar())
    # Safe to broadcast: there are fewer hot keys than shuffle partitions.
    hot_keys = F.broadcast(
        lookup.select(
            _KEY_HASH,
            F.ceil(load_share * get_shuffle_partitions(lookup.sparkSession)).alias(
                _SALTS
            ),
        )
        .filter(F.col(_SALTS) > 1)
        .groupBy(_KEY_HASH)
        .agg(F.max(_SALTS).alias(_SALTS))
    )
    n_salts = F.coalesce(_SALTS, F.lit(1))
    fact_salt = F.pmod(F.xxhash64(*facts.columns), n_salts)
    lookup_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
    facts, lookup = (
        side.join(hot_keys, _KEY_HASH, "left").withColumn(_SALT, salt).drop(_SALTS)
        for side, salt in ((facts, fact_salt), (lookup, lookup_salts))
    )
    return facts.join(lookup, [*keys, _KEY_HASH, _SALT], how).drop(_KEY_HASH, _SALT)


def force_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint that the next join of `df` be a sort-merge join. Use when both sides grow with the data.

    Spark estimates a side's size from its files. Keys and counts compress so well that it would
    otherwise collect and broadcast millions of rows.
    """
    return df.hint("merge")


def join_by_prefix(files: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join `files` to `prefixes` on every pair of rows where `path` starts with `prefix`.

    A `startswith` condition would require a nested loop join. Instead, each path is truncated to
    each of the few distinct prefix lengths, and the results are equi-joined.
    """
    lengths = prefixes.agg(F.collect_set(F.length("prefix"))).first()[0]
    path_prefixes = (
        files.withColumn(
            "_length", F.explode(F.lit(sorted(lengths)).cast("array<int>"))
        )
        .filter(F.length("path") >= F.col("_length"))
        .withColumn("prefix", F.left("path", "_length"))
        .drop("_length")
    )
    return lookup_join(path_prefixes, prefixes, "prefix")


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)
