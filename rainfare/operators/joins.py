"""Skew-tolerant joins between a large fact table and a lookup table."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rainfare.functions.times import UTC, epoch_minute, to_local_time
from rainfare.operators.ranges import sample_splits
from rainfare.operators.rows import last_per_key
from rainfare.sizing import (
    get_plan_size_bytes,
    fits_broadcast,
    estimate_size_bytes,
    choose_task_count,
)
from rainfare.sources.scratch import materialize_for_size_estimate

# Replicating the lookup is considered cheap if it adds at most this fraction to the shuffle.
_MAX_REPLICATION_RATIO = 0.125
_SHARES_PER_TASK = 4


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that has a bounded number of rows per key.

    The lookup is broadcast only if its estimated or, failing that, measured size is within the
    session's broadcast threshold; the facts are then not shuffled. A larger lookup is joined on
    a salted key, which distributes hot keys across tasks. If replicating the whole lookup for
    each salt would be costly, only the keys that are frequent in a sample of the facts are salted.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. ``where`` is an additional
    join condition. Apart from ``keys``, the two sides must not share column names.
    """
    lookup = materialize_for_size_estimate(lookup)
    if fits_broadcast(lookup):
        return _join(facts, F.broadcast(lookup), keys, how, where)

    num_salts = choose_task_count(facts)
    is_salted = F.lit(True)
    if facts.isStreaming:
        # A stream cannot be sampled in advance, so salt every key, with at most one salt per core.
        num_salts = min(num_salts, facts.sparkSession.sparkContext.defaultParallelism)
    elif num_salts * get_plan_size_bytes(lookup) > _MAX_REPLICATION_RATIO * (
        estimate_size_bytes(facts) or 0
    ):
        is_salted = _is_hot_key(facts, keys, _SHARES_PER_TASK * num_salts)
    salt = F.when(is_salted, F.spark_partition_id() % num_salts).otherwise(0)
    salt_values = F.sequence(F.lit(0), F.when(is_salted, num_salts - 1).otherwise(0))
    salted_lookup = lookup.withColumn("_salt", F.explode(salt_values))
    joined = _join(
        facts.withColumn("_salt", salt), salted_lookup, [*keys, "_salt"], how, where
    )
    return joined.drop("_salt")


def _is_hot_key(facts: DataFrame, keys: Sequence[str], num_ranges: int) -> Column:
    """Build a predicate for keys that fill more than one of ``num_ranges`` equal sample ranges."""
    # Equal keys must have the same hash on both sides of a join, even if their types differ.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(facts.schema[key].dataType) for key in keys)
    )
    splits = sample_splits(
        facts.select(key_hash.alias("digest")), ["digest"], num_ranges
    )
    return key_hash.isin(
        [value for (value,), count in Counter(splits).items() if count > 1]
    )


def _join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key) == F.col(alias) for key, alias in aliases.items()]
    if where is not None:
        conditions.append(where)
    return facts.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def last_per_minute(
    readings: DataFrame, time_col: str, order: Sequence[str], zone: str = UTC
) -> DataFrame:
    """Return the last reading per minute, replacing the UTC ``time_col`` with ``minute``.

    Readings with a null timestamp are dropped. ``minute`` counts minutes since 1970 in the local
    time of ``zone``. When clocks go back, two UTC minutes are deduplicated as one local minute.
    """
    keyed = readings.filter(F.col(time_col).isNotNull()).withColumn(
        time_col, to_local_time(time_col, zone)
    )
    keyed = keyed.withColumn("minute", epoch_minute(time_col)).drop(time_col)
    return last_per_key(keyed, ["minute"], order)


def join_on_minute(facts: DataFrame, time_col: str, per_minute: DataFrame) -> DataFrame:
    """Add ``minute`` to ``facts`` and left join ``per_minute`` on it.

    Seconds are truncated, never rounded. Unmatched facts get nulls; readings are never
    forward-filled.
    """
    return lookup_join(
        facts.withColumn("minute", epoch_minute(time_col)), per_minute, ["minute"]
    )
