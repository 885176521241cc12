"""Gaps-and-islands analysis of the rain series: gauge outages and continuous wet spells."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions.times import epoch_minute, from_epoch_minute
from rainfare.operators.intervals import split_into_blocks
from rainfare.operators.ordered import OrderedRows
from rainfare.plans.enrichment.pickups import count_pickups, count_trips_per_minute
from rainfare.plans.rain.series import build_rain_series
from rainfare.sources.scratch import materialize

READING_INTERVAL = 60
"""Maximum number of minutes between consecutive readings from a working gauge."""

_BLOCK_MINUTES = 720
_DRY_MINUTES = 60
_QUARTER_MINUTES = 15
_QUARTERS_PER_DAY = 96


def find_outages(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Find gaps longer than ``READING_INTERVAL`` and count the pickups strictly inside each."""
    prev_minute = F.col("previous.minute")
    minute = F.col("minute")
    gaps = _with_previous_reading(readings).filter(
        minute - prev_minute > READING_INTERVAL
    )
    intervals = gaps.select(
        from_epoch_minute(prev_minute).alias("gap_start"),
        from_epoch_minute(minute).alias("gap_end"),
        (minute - prev_minute).alias("gap_minutes"),
        (prev_minute + 1).alias("start"),
        minute.alias("end"),
    )
    return _count_trips(intervals, trips)


def find_wet_spells(readings: DataFrame) -> DataFrame:
    """Sessionize consecutive wet readings into spells, as ``[start, end)`` minute intervals.

    A dry reading or an outage ends a spell.
    """
    minute = F.col("minute")
    is_contiguous = minute - F.col("previous.minute") <= READING_INTERVAL
    spell_start = (
        F.when(is_contiguous & (F.col("previous.rain") > 0), None)
        .otherwise(minute)
        .alias("opens")
    )
    wet_readings = (
        _with_previous_reading(readings)
        .filter(F.col("rain") > 0)
        .select(minute, "rain", spell_start)
    )
    return (
        OrderedRows.by_minute(materialize(wet_readings))
        .with_neighbours(before={"opened": F.col("opens")})
        .groupBy(F.coalesce("opens", "opened").alias("start"))
        .agg(
            (F.max(minute) + 1).alias("end"),
            F.count("*").alias("n_readings"),
            F.max("rain").alias("peak_rain"),
        )
    )


def summarize_wet_spells(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each wet spell's first and last reading times, peak rainfall and pickup count."""
    intervals = find_wet_spells(readings).select(
        from_epoch_minute("start").alias("first_minute"),
        from_epoch_minute(F.col("end") - 1).alias("last_minute"),
        "*",
    )
    return _count_trips(intervals, trips)


def compute_onset_response(
    trips: DataFrame,
    readings: DataFrame,
    quarters_before: int = 4,
    quarters_after: int = 8,
) -> DataFrame:
    """Compare pickups in the quarter hours around wet spell onsets with a baseline.

    Offsets cover ``[-quarters_before, quarters_after)``, where 0 is the quarter hour of the onset.
    The baseline is the mean pickup count for the same quarter hour of the week. Days with no
    pickups are treated as missing data and excluded from both the observed and baseline counts.
    Spells starting over an hour after the last wet reading are grouped separately, flagged by
    ``after_dry_hour``.
    """
    quarter = F.col("quarter")
    pickup_quarter = F.floor(epoch_minute("pickup_datetime") / _QUARTER_MINUTES).alias(
        "quarter"
    )
    counts = materialize(count_pickups(trips, pickup_quarter))
    day_starts = counts.select(
        (quarter - F.pmod(quarter, _QUARTERS_PER_DAY)).alias("quarter")
    )
    day_quarters = F.explode(
        F.sequence(quarter, quarter + _QUARTERS_PER_DAY - 1)
    ).alias("quarter")
    time_of_week_window = Window.partitionBy(F.pmod(quarter, 7 * _QUARTERS_PER_DAY))
    demand = (
        day_starts.distinct()
        .select(day_quarters)
        .join(counts, "quarter", "left")
        .fillna(0, "n_trips")
        .withColumn("usual_trips", F.avg("n_trips").over(time_of_week_window))
    )
    offsets = F.explode(
        F.sequence(F.lit(-quarters_before), F.lit(quarters_after - 1))
    ).alias("offset")
    onset_quarter = F.floor(F.col("start") / _QUARTER_MINUTES)
    spells = materialize(find_wet_spells(readings).withColumn("minute", F.col("start")))
    is_after_dry_hour = F.coalesce(
        F.col("start") - F.col("last_wet") > _DRY_MINUTES, F.lit(True)
    )
    return (
        OrderedRows.by_minute(spells)
        .with_neighbours(before={"last_wet": F.col("end") - 1})
        .select("start", is_after_dry_hour.alias("after_dry_hour"), offsets)
        .join(demand, onset_quarter + F.col("offset") == quarter)
        .groupBy(
            "after_dry_hour",
            (F.col("offset") * _QUARTER_MINUTES).alias("offset_minutes"),
        )
        .agg(
            F.count("*").alias("n_spells"),
            F.sum("n_trips").alias("n_trips"),
            F.sum("usual_trips").alias("usual_trips"),
        )
        .withColumn("lift", F.try_divide("n_trips", "usual_trips"))
    )


def _with_previous_reading(readings: DataFrame) -> DataFrame:
    series = OrderedRows.by_minute(build_rain_series(readings).select("minute", "rain"))
    return series.with_neighbours(before={"previous": F.struct("minute", "rain")})


def _count_trips(intervals: DataFrame, trips: DataFrame) -> DataFrame:
    """Replace each interval's ``[start, end)`` minute bounds with its pickup count, ``n_trips``.

    The intervals must not overlap.
    """
    minute = F.col("minute")
    same_block = F.floor(minute / _BLOCK_MINUTES) == F.col("block")
    join_condition = same_block & (minute >= F.col("start")) & (minute < F.col("end"))
    return (
        split_into_blocks(intervals, _BLOCK_MINUTES)
        .join(count_trips_per_minute(trips), join_condition, "left")
        .groupBy(intervals.drop("start", "end").columns)
        .agg(F.coalesce(F.sum("n_trips"), F.lit(0)).alias("n_trips"))
    )
