"""A persisted table of enriched trips, updated with late-arriving and corrected readings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.functions.times import DAY, MINUTE
from rainfare.operators.joins import lookup_join
from rainfare.operators.pruning import build_proximity_filter
from rainfare.operators.upsert import KeyedTable
from rainfare.plans.enrichment.matching import (
    rain_x10,
    get_latest_reading_per_minute,
    with_rain_x10,
)
from rainfare.sources.scratch import materialize_for_size_estimate

_IDS_PER_RANGE = 1 << 28
_READING_SCHEMA = "minute bigint, reading_id bigint, rain double"
_TRIP_SCHEMA = (
    "trip_id bigint, minute bigint, reading_id bigint, first_rain_x10 double, rain_x10 double, "
    "is_revision boolean"
)


class EnrichedTrips:
    """Trips joined to the latest reading for their pickup minute, regardless of load order.

    ``readings`` holds the highest ``reading_id`` seen for each minute. ``trips`` holds each trip's
    matched reading, its current ``rain_x10`` and its originally stored value, ``first_rain_x10``.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.readings = KeyedTable(
            spark, f"{path}/readings", _READING_SCHEMA, ["minute"], "reading_id"
        )
        self.trips = KeyedTable(spark, f"{path}/trips", _TRIP_SCHEMA, ["trip_id"])

    def load(
        self,
        change_name: str,
        trips: DataFrame | None = None,
        readings: DataFrame | None = None,
    ) -> None:
        """Insert new trips and update existing trips whose reading has been superseded.

        A ``trip_id`` from an earlier load is not inserted again.
        To resume an interrupted load, retry with the same arguments; committed steps are skipped.
        """
        changes = []
        if readings is not None:
            changes.append(
                self._revised(
                    self.readings.upsert(
                        get_latest_reading_per_minute(readings), change_name
                    )
                )
            )
        if trips is not None:
            changes.append(self._first_versions(trips))
        if changes:
            self.trips.upsert(reduce(DataFrame.unionByName, changes), change_name)

    def read(self) -> DataFrame:
        """Return the current row for each trip. Only trips in revised minutes are shuffled."""
        stored_df = self.trips.versions()
        revised_minutes = materialize_for_size_estimate(
            stored_df.filter("is_revision").select("minute").distinct()
        )
        latest_df = self.trips.read(
            lambda df: lookup_join(df, revised_minutes, ["minute"], "left_semi")
        )
        return lookup_join(
            stored_df, revised_minutes, ["minute"], "left_anti"
        ).unionByName(latest_df)

    def _first_versions(self, trips: DataFrame) -> DataFrame:
        pickups = trips.select("trip_id", "pickup_datetime").dropna()
        # IDs increase over time, so this filter prunes nearly all files from earlier loads.
        in_id_range = build_proximity_filter(
            pickups.select("trip_id"), _IDS_PER_RANGE, "trip_id", "trip_id"
        )
        existing_ids = self.trips.versions().filter(in_id_range).select("trip_id")
        # Force a sort-merge join: IDs compress so well that millions of them would fall under
        # the broadcast threshold.
        new_trips = pickups.join(existing_ids.hint("merge"), "trip_id", "left_anti")
        enriched_df = with_rain_x10(new_trips, self.readings.read()).drop(
            "pickup_datetime"
        )
        initial_cols = {
            "first_rain_x10": F.col("rain_x10"),
            "is_revision": F.lit(False),
        }
        return enriched_df.withColumns(initial_cols)

    def _revised(self, latest_readings: DataFrame) -> DataFrame:
        """Return updated rows for trips whose reading is missing or superseded.

        Only a higher ``reading_id`` supersedes a reading, so replaying the same readings is a no-op.
        """
        minutes = latest_readings.select("minute")

        def filter_to_affected_minutes(stored_df: DataFrame) -> DataFrame:
            # Trips are stored roughly in time order, so this filter prunes most files.
            pruned_df = stored_df.filter(
                build_proximity_filter(minutes, DAY // MINUTE, "minute", "minute")
            )
            return lookup_join(pruned_df, minutes, ["minute"], "left_semi")

        affected_df = self.trips.read(filter_to_affected_minutes).withColumnRenamed(
            "reading_id", "held_id"
        )
        needs_update = F.col("held_id").isNull() | (
            F.col("held_id") < F.col("reading_id")
        )
        revised_df = lookup_join(
            affected_df, latest_readings, ["minute"], "inner", where=needs_update
        )
        updated_cols = {"rain_x10": rain_x10(), "is_revision": F.lit(True)}
        return revised_df.withColumns(updated_cols).drop("held_id", "rain")
