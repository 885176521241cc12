"""Find trips that could have shared a cab.

This is a nearest-neighbour join on time and four coordinates. Trips are partitioned by time period
before being replicated to neighbouring grid cells, so the replicated rows are never shuffled.

A hot time slot, such as one caused by reset clocks at an airport, is too large for one task and has
too many compatible pairs to enumerate, so it is partitioned by cell instead. In a hot slot the best
partner usually has the same pickup second and one of the lowest ids, so those candidates are tried
first. Only unmatched trips are retried with wider time windows, and these are inherently sparse.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rainfare.functions.geo import in_service_area
from rainfare.functions.times import epoch_seconds
from rainfare.operators.joins import lookup_join
from rainfare.plans.rain.series import with_wet_flag
from rainfare.sizing import choose_task_count
from rainfare.sources.scratch import materialize

MAX_GAP_SECONDS = 300
MAX_DEGREES = 0.005

_AXES = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
_COMPARED = ("hack_license", "second", *_AXES)
# Cell width as a multiple of the match tolerance. Wider cells mean fewer replicated rows to
# shuffle; narrower cells mean fewer pairs to compare.
_SHUFFLED_CELL_WIDTHS = 4
_LOCAL_CELL_WIDTHS = 2
_LEADERS = 256
# A slot spans the maximum gap. It is hot if its trip count exceeds this multiple of _LEADERS, the
# number of lowest-id candidates tried first in each cell.
_CROWD_PER_LEADER = 40
_SLOTS_PER_PERIOD = 16
# Each task's trips must fit in memory.
_TRIPS_PER_TASK = 250_000


def find_pooling_partners(
    trips: DataFrame,
    readings: DataFrame,
    max_gap: int = MAX_GAP_SECONDS,
    max_degrees: float = MAX_DEGREES,
) -> DataFrame:
    """Return each trip's ``wet`` flag, ``partner_trip_id`` and ``gap_secs`` (null if unmatched).

    A partner has a different driver, a pickup within ``max_gap`` seconds and all four coordinates
    within ``max_degrees``. The nearest in time is chosen, with ties broken by lowest id. Trips are
    excluded unless they have a licence, a pickup time and both positions in the service area.
    """
    valid_trips = trips.dropna(subset=["hack_license", "pickup_datetime"])
    is_in_area = in_service_area("pickup") & in_service_area("dropoff")
    in_area_trips = with_wet_flag(valid_trips.filter(is_in_area), readings)
    pickup_secs = epoch_seconds("pickup_datetime").alias("second")
    row_id = F.monotonically_increasing_id().alias("row")
    eligible = materialize(
        in_area_trips.select(
            row_id, "trip_id", "wet", "hack_license", pickup_secs, *_AXES
        )
    )
    eligible = eligible.withColumn("slot", F.floor(F.col("second") / (max_gap or 1)))
    near_hot_slots = materialize(_find_slots_near_hot_slots(eligible))
    tasks = max(choose_task_count(eligible), 1 + eligible.count() // _TRIPS_PER_TASK)
    if near_hot_slots.isEmpty():
        return _match_partners_by_period(
            eligible, eligible, max_gap, max_degrees, tasks
        )

    # A partner is at most one slot away, so candidates must extend one slot beyond the trips.
    tagged = lookup_join(eligible, near_hot_slots, ["slot"])
    hot_slot_within = [
        F.coalesce(F.col("from_crowd") <= distance, F.lit(False))
        for distance in range(3)
    ]
    unskewed_inputs = tagged.filter(~hot_slot_within[1]), tagged.filter(
        ~hot_slot_within[0]
    )
    skewed = materialize(tagged.filter(hot_slot_within[2]))
    return _match_partners_by_period(
        *unskewed_inputs, max_gap, max_degrees, tasks
    ).union(
        _match_partners_in_hot_slots(
            skewed.filter(hot_slot_within[1]), skewed, max_gap, max_degrees
        )
    )


def _find_slots_near_hot_slots(trips: DataFrame) -> DataFrame:
    """Return each ``slot`` within two slots of a hot slot, with the distance as ``from_crowd``."""
    hot_slots = (
        trips.groupBy("slot")
        .count()
        .filter(F.col("count") > _CROWD_PER_LEADER * _LEADERS)
    )
    return (
        hot_slots.withColumn("step", F.explode(F.sequence(F.lit(-2), F.lit(2))))
        .groupBy((F.col("slot") + F.col("step")).alias("slot"))
        .agg(F.min(F.abs("step")).alias("from_crowd"))
    )


def _match_partners_by_period(
    trips: DataFrame,
    candidates: DataFrame,
    max_gap: int,
    max_degrees: float,
    tasks: int,
) -> DataFrame:
    """Find each trip's best partner in a single shuffle. ``candidates`` must include ``trips``."""

    def get_partition_id(slot_offset: int) -> Column:
        period = F.floor((F.col("slot") + slot_offset) / _SLOTS_PER_PERIOD)
        return F.pmod(F.hash(period), F.lit(tasks))

    def repartition_by_task(df: DataFrame, partition_id: Column) -> DataFrame:
        # Unlike hash partitioning, this is preserved by a join on the task plus another key.
        return df.withColumn("task", partition_id).repartitionById(tasks, "task")

    candidates = repartition_by_task(
        candidates,
        F.explode(F.array_distinct(F.array(get_partition_id(-1), get_partition_id(1)))),
    )
    id_rank = F.row_number().over(Window.partitionBy("task").orderBy("trip_id"))
    candidates = candidates.select(
        "task", F.col("trip_id").alias("id"), id_rank.alias("place"), *_COMPARED
    )
    probes, candidates = _assign_grid_cells(
        repartition_by_task(trips, get_partition_id(0)),
        candidates,
        max_gap,
        max_degrees,
        _LOCAL_CELL_WIDTHS,
    )
    candidates = candidates.select(
        "task", "cell", F.struct("id", "place", *_COMPARED).alias("offer")
    )

    # Every trip joins to at least itself, so trips without a partner survive the inner join.
    gap_secs = F.when(_has_different_driver(), _abs_diff("second"))
    # Pack the rank into a number rather than a struct to avoid a sort-based aggregation.
    rank = F.shiftleft(gap_secs, 31) + F.col("offer.place")
    return (
        probes.join(candidates.hint("shuffle_hash"), ["task", "cell"])
        .filter(_is_near(max_gap, max_degrees))
        .groupBy("task", "row", "trip_id", "wet")
        .agg(
            F.min_by("offer.id", rank).alias("partner_trip_id"),
            F.min(gap_secs).cast("int").alias("gap_secs"),
        )
        .drop("task", "row")
    )


def _match_partners_in_hot_slots(
    trips: DataFrame, candidates: DataFrame, max_gap: int, max_degrees: float
) -> DataFrame:
    """Find each trip's best partner among ``candidates`` using progressively wider time windows."""
    pending = trips.select("trip_id", "wet", *_COMPARED)
    # Deduplicate candidates, since only the lowest id among duplicates can be chosen.
    deduplicated = candidates.groupBy(*_COMPARED).agg(F.min("trip_id").alias("id"))
    candidates = materialize(deduplicated)
    matched_dfs = []
    for gap, top_k in ((0, _LEADERS), (max_gap // 16, None), (max_gap, None)):
        best_matches = _select_best_candidates(
            pending, candidates, gap, max_degrees, top_k
        )
        joined = materialize(pending.join(best_matches, "trip_id", "left"))
        matched_dfs.append(joined.filter(F.isnotnull("partner_trip_id")))
        unmatched = joined.filter(F.isnull("partner_trip_id"))
        pending = unmatched.select(pending.columns)
    result = reduce(DataFrame.union, [*matched_dfs, unmatched])
    return result.select("trip_id", "wet", "partner_trip_id", "gap_secs")


def _select_best_candidates(
    trips: DataFrame,
    candidates: DataFrame,
    max_gap: int,
    max_degrees: float,
    top_k: int | None,
) -> DataFrame:
    """Return each trip's best partner within ``max_gap``, omitting unmatched trips.

    If ``top_k`` is set, only that many lowest-id candidates per cell are compared, and a trip is
    also omitted if a pruned candidate could be a better match.
    """
    probes, candidates = _assign_grid_cells(
        trips, candidates, max_gap, max_degrees, _SHUFFLED_CELL_WIDTHS
    )
    candidates = candidates.withColumn("is_cut", F.lit(False))
    if top_k:
        # Keep one extra candidate as a sentinel for the pruned rows: it outranks any higher id.
        id_rank = F.row_number().over(Window.partitionBy("cell").orderBy("id"))
        candidates = candidates.withColumn("place", id_rank).filter(
            F.col("place") <= top_k + 1
        )
        candidates = candidates.withColumn("is_cut", F.col("place") > top_k)

    rank = F.struct(_abs_diff("second").alias("gap"), "offer.id", "offer.is_cut")
    return (
        probes.join(candidates.select("cell", F.struct("*").alias("offer")), "cell")
        .filter(
            (_is_near(max_gap, max_degrees) & _has_different_driver())
            | F.col("offer.is_cut")
        )
        .groupBy("trip_id")
        .agg(F.min(rank).alias("best"))
        .filter(~F.col("best.is_cut"))
        .select("trip_id", "best.id", F.col("best.gap").cast("int"))
        .toDF("trip_id", "partner_trip_id", "gap_secs")
    )


def _assign_grid_cells(
    trips: DataFrame,
    candidates: DataFrame,
    max_gap: int,
    max_degrees: float,
    width_factor: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate trips to every ``cell`` within tolerance and assign each candidate its own cell."""
    # The epsilon allows for floating-point rounding in the coordinates.
    tolerances = dict.fromkeys(_AXES, max_degrees + 1e-9) | {"second": max_gap}
    widths = {
        name: width_factor * tolerance or 1 for name, tolerance in tolerances.items()
    }

    def get_bin(name: str, offset: float = 0) -> Column:
        return F.floor((F.col(name) + offset) / widths[name])

    for name, tolerance in tolerances.items():
        bins = F.sequence(get_bin(name, -tolerance), get_bin(name, tolerance))
        trips = trips.withColumn(f"{name}_bin", F.explode(bins))
    probes = trips.withColumn(
        "cell", F.xxhash64(*(f"{name}_bin" for name in tolerances))
    )
    return probes, candidates.withColumn("cell", F.xxhash64(*map(get_bin, tolerances)))


def _abs_diff(name: str) -> Column:
    return F.abs(F.col(name) - F.col(f"offer.{name}"))


def _is_near(max_gap: int, max_degrees: float) -> Column:
    return (_abs_diff("second") <= max_gap) & (
        F.greatest(*map(_abs_diff, _AXES)) <= max_degrees
    )


def _has_different_driver() -> Column:
    return F.col("hack_license") != F.col("offer.hack_license")
