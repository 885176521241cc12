"""Upserts into a folder of plain Parquet files."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.operators.joins import lookup_join
from rainfare.operators.pruning import build_proximity_filter
from rainfare.operators.rows import create_empty_table, last_per_key
from rainfare.sizing import fits_broadcast
from rainfare.sources import filesystem
from rainfare.sources.scratch import materialize

_VERSION = "_version"
_COMMITTED = "_COMMITTED"
_CHANGE_NAME_PATTERN = r"[\w.-]+"
_FOLDER_NAME_PATTERN = re.compile(rf"(\d+)-(\d+)-[0-9a-f]+-({_CHANGE_NAME_PATTERN})")


class _VersionFolder(NamedTuple):
    """A folder holding one upsert, or the compacted rows of versions ``first`` to ``last``."""

    last: int
    first: int
    name: str
    path: str

    @property
    def is_compacted(self) -> bool:
        return self.first < self.last


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table with one current row per ``keys``.

    Each upsert writes only its own rows to a new folder, which becomes visible once it has a
    commit marker. Write cost therefore scales with the change rather than the table, an
    interrupted upsert leaves the table unchanged, and a previously read DataFrame remains a
    consistent snapshot. Superseded rows are filtered out by :meth:`read` and dropped permanently
    by compaction, which runs when the table reaches ``max_folders`` or on :meth:`compact`.

    The current row for a key is the last one written or, if ``order`` names a non-null column,
    the one with the highest value in that column. When ``order`` is set, ``totals`` can define
    columns that are instead aggregated over all rows for the key.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    order: str | None = None
    totals: Mapping[str, Column] = field(default_factory=dict)
    max_folders: int = 16

    def read(
        self, scan_filter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows, optionally restricted by a filter or semi-join.

        ``scan_filter`` runs before deduplication, so it also sees superseded rows. If it keeps a
        superseded row, it must keep that row's replacement too. Any predicate on columns that
        are immutable for a key satisfies this.
        """
        live_folders = self._live_folders()
        if scan_filter is None and self._is_mostly_settled(live_folders):
            return self._patched(live_folders[0], live_folders[1:]).drop(_VERSION)
        df = (
            scan_filter(self._scan(live_folders))
            if scan_filter and live_folders
            else self._scan(live_folders)
        )
        return (self._current(df) if self._may_repeat_keys(live_folders) else df).drop(
            _VERSION
        )

    def versions(self) -> DataFrame:
        """Return all stored rows, including superseded ones not yet removed by compaction."""
        return self._scan(self._live_folders()).drop(_VERSION)

    def upsert(self, df: DataFrame, change_name: str) -> DataFrame:
        """Insert or replace rows under ``change_name`` and return them as stored.

        Idempotent: a change that is already committed is not applied again. Keys in ``df`` must
        be unique unless the table has an ``order`` column to deduplicate by.
        """
        if not re.fullmatch(_CHANGE_NAME_PATTERN, change_name):
            raise ValueError(f"{change_name!r} cannot be part of a folder name")
        folder = self._change(change_name)
        if folder is None:
            live_folders = self._live_folders()
            if len(live_folders) >= self.max_folders:
                live_folders = [self._compact(self._light_folders(live_folders))]
            version = live_folders[-1].last + 1 if live_folders else 0
            versioned_df = df.withColumn(_VERSION, F.lit(version).cast("long"))
            folder = self._commit(
                versioned_df.select(self._scan([]).columns),
                version,
                version,
                change_name,
            )
        return self._scan([folder]).drop(_VERSION)

    def has_change(self, change_name: str) -> bool:
        """Return whether ``change_name`` has been committed."""
        return self._change(change_name) is not None

    def compact(self) -> None:
        """Rewrite the current rows into a single folder that can be read without a shuffle."""
        live_folders = self._live_folders()
        if self._may_repeat_keys(live_folders):
            self._compact(live_folders)

    def obsolete_folders(self) -> list[str]:
        """List folders that new readers no longer use. Deleting them is up to the table's owner."""
        live_folders = self._live_folders()
        candidates = [
            folder
            for folder in self._folders()
            if live_folders and folder.last <= live_folders[-1].last
        ]
        return [folder.path for folder in candidates if folder not in live_folders]

    def _current(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, [self.order or _VERSION], **self.totals)

    def _may_repeat_keys(self, folders: Sequence[_VersionFolder]) -> bool:
        return len(folders) > 1 or any(
            self.order and not f.is_compacted for f in folders
        )

    def _is_mostly_settled(self, live_folders: Sequence[_VersionFolder]) -> bool:
        """Return whether the table is a large base folder with unique keys plus small deltas."""
        if len(live_folders) < 2 or self._may_repeat_keys(live_folders[:1]):
            return False
        base_size, *delta_sizes = (
            filesystem.size_in_bytes(self.spark, folder.path) for folder in live_folders
        )
        return 10 * sum(delta_sizes) <= base_size and fits_broadcast(
            self._scan(live_folders[1:]).select(*self.keys)
        )

    def _patched(
        self, base: _VersionFolder, deltas: Sequence[_VersionFolder]
    ) -> DataFrame:
        """Return the current rows by merging in ``deltas`` without shuffling unchanged base rows."""
        base_df = self._scan([base])
        changed_df = self._scan(deltas)
        changed_keys = F.broadcast(changed_df.select(*self.keys))
        join_condition = [
            base_df[key].eqNullSafe(changed_keys[key]) for key in self.keys
        ]
        if self.order:
            changed_df = changed_df.unionByName(
                base_df.join(changed_keys, join_condition, "left_semi")
            )
        return base_df.join(changed_keys, join_condition, "left_anti").unionByName(
            self._current(changed_df)
        )

    def _light_folders(
        self, live_folders: list[_VersionFolder]
    ) -> list[_VersionFolder]:
        """Select the folders to compact.

        Starts with the newer half and adds older folders, stopping before the first one that is
        larger than all newer folders combined.
        """
        sizes = [
            filesystem.size_in_bytes(self.spark, folder.path) for folder in live_folders
        ]
        start = (len(live_folders) - 1) // 2
        while start and sizes[start - 1] <= sum(sizes[start:]):
            start -= 1
        return live_folders[start:]

    def _compact(self, newest_folders: Sequence[_VersionFolder]) -> _VersionFolder:
        df = self._current(self._scan(newest_folders))
        return self._commit(
            df, newest_folders[0].first, newest_folders[-1].last + 1, "compacted"
        )

    def _commit(
        self, df: DataFrame, first_version: int, last_version: int, change_name: str
    ) -> _VersionFolder:
        path = f"{self.path}/{last_version:08d}-{first_version:08d}-{uuid.uuid4().hex[:8]}-{change_name}"
        df.write.parquet(path)
        filesystem.touch(self.spark, f"{path}/{_COMMITTED}")
        return _VersionFolder(last_version, first_version, change_name, path)

    def _scan(self, folders: Sequence[_VersionFolder]) -> DataFrame:
        schema = f"{self.schema}, {_VERSION} bigint"
        if not folders:
            return create_empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(
            *(folder.path for folder in folders)
        )

    def _change(self, change_name: str) -> _VersionFolder | None:
        matching_folders = (
            f for f in self._folders() if f.name == change_name and not f.is_compacted
        )
        return next(filter(self._is_committed, matching_folders), None)

    def _live_folders(self) -> list[_VersionFolder]:
        """List the committed folders not superseded by a compaction, oldest first."""
        live_folders: list[_VersionFolder] = []
        for folder in reversed(self._folders()):
            if (
                not live_folders or folder.last < live_folders[0].first
            ) and self._is_committed(folder):
                live_folders.insert(0, folder)
        return live_folders

    def _folders(self) -> list[_VersionFolder]:
        matches = map(
            _FOLDER_NAME_PATTERN.fullmatch,
            filesystem.list_child_names(self.spark, self.path),
        )
        return sorted(
            _VersionFolder(
                int(match[1]), int(match[2]), match[3], f"{self.path}/{match[0]}"
            )
            for match in matches
            if match
        )

    def _is_committed(self, folder: _VersionFolder) -> bool:
        return filesystem.exists(self.spark, f"{folder.path}/{_COMMITTED}")


class DailyTable(KeyedTable):
    """A copy-on-write table with an ``order`` column, whose rows are read without a shuffle.

    The ``day`` column must be determined by the keys. An upsert rewrites each affected day in
    full as a new version, and reads return the latest version of each day.
    """

    def upsert(self, df: DataFrame, change_name: str) -> DataFrame:
        """Merge ``df`` under ``change_name`` and return all rows for the affected days."""
        if not self.has_change(change_name):
            days = materialize(df.select("day").distinct())
            pruned_df = self.read(
                lambda stored_df: stored_df.filter(
                    build_proximity_filter(days, 1, "day", "day")
                )
            )
            affected_df = lookup_join(pruned_df, days, ["day"], "left_semi")
            merged_df = super()._current(
                affected_df.unionByName(df.select(affected_df.columns))
            )
            # Cluster by day so that later upserts can skip unrelated files.
            df = merged_df.hint("rebalance", "day").sortWithinPartitions("day")
        return super().upsert(df, change_name)

    def _current(self, df: DataFrame) -> DataFrame:
        latest_versions = df.groupBy("day").agg(F.max(_VERSION).alias(_VERSION))
        return lookup_join(
            df, materialize(latest_versions), ["day", _VERSION], "left_semi"
        )

    def _may_repeat_keys(self, folders: Sequence[_VersionFolder]) -> bool:
        return len(folders) > 1

    def _is_mostly_settled(self, live_folders: Sequence[_VersionFolder]) -> bool:
        return False
