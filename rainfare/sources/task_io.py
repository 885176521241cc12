"""Executor-side file I/O for formats that Spark's built-in readers and writers do not support.

This module is pickled by value with each task, so executors do not need the package installed.
It must therefore not import the rest of the package.
"""

from __future__ import annotations

import sys
import uuid
from codecs import BOM_UTF8
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HIDDEN_PREFIXES = ("_", ".")
_BUFFER_BYTES = 8 * 1024 * 1024


def resolve_arrow_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path."""
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def starts_with_mark(uri: str) -> bool:
    """Return whether a file starts with a UTF-8 BOM; false on filesystems unsupported by Arrow."""
    try:
        filesystem, path = resolve_arrow_filesystem(uri)
    except pa.ArrowInvalid:
        return False
    with filesystem.open_input_stream(path) as source:
        return source.read(len(BOM_UTF8)) == BOM_UTF8


def lost_marks(uris: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Given each line's file URI, flag the first line of each file that starts with a BOM."""
    previous_uri = None
    for batch in uris:
        runs = pc.run_end_encode(batch)
        bom_stripped = np.zeros(len(batch), bool)
        for uri, start in zip(runs.values.to_pylist(), [0, *runs.run_ends.to_pylist()]):
            bom_stripped[start] = uri not in (None, previous_uri) and starts_with_mark(
                uri
            )
            previous_uri = uri
        yield pa.array(bom_stripped)


def part_name(number: int) -> str:
    """Return a part file name, zero-padded so that names sort in numeric order."""
    return f"part-{number:07d}"


@dataclass(frozen=True)
class StagedFileWriter:
    """Assembles files in ``target`` from fragments in ``staging``, both given as URIs.

    Each task attempt writes to unique paths and each file is committed with a single move, so
    tasks can fail and be retried at any point.
    """

    staging: str
    target: str

    def write_pieces(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Stage one fragment per run of rows with the same ``file_name`` and yield a manifest."""
        filesystem, staging_dir = resolve_arrow_filesystem(self.staging)
        partition_id = TaskContext.get().partitionId()
        manifest = []
        for name, runs in groupby(
            _split_batches_by_file(batches, part_name(partition_id)),
            key=lambda run: run[0],
        ):
            if not name or "/" in name or name.startswith(_HIDDEN_PREFIXES):
                raise ValueError(f"{name!r} is not the name of a plain, visible file")
            fragment_path = self._write(
                filesystem,
                staging_dir,
                (_get_binary_buffer(batch) for _, batch in runs),
            )
            manifest.append(
                {"file_name": name, "task": partition_id, "piece": fragment_path}
            )
        if manifest:
            yield pa.RecordBatch.from_pylist(manifest)

    def finish_files(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Commit each ``file_name``, first concatenating its ``pieces`` if there are several."""
        (filesystem, staging_dir), (_, target_dir) = resolve_arrow_filesystem(
            self.staging
        ), resolve_arrow_filesystem(self.target)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            target_path = f"{target_dir}/{entry['file_name']}"
            fragment_paths = entry["pieces"]
            if filesystem.get_file_info(target_path).is_file:
                continue
            if len(fragment_paths) > 1:
                fragment_paths = [
                    self._write(
                        filesystem, staging_dir, self._read(filesystem, fragment_paths)
                    )
                ]
            filesystem.move(fragment_paths[0], target_path)
        return iter(())

    def _write(
        self, filesystem: fs.FileSystem, staging_dir: str, chunks: Iterable[pa.Buffer]
    ) -> str:
        fragment_path = f"{staging_dir}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(fragment_path) as output:
            for chunk in chunks:
                output.write(chunk)
        return fragment_path

    def _read(
        self, filesystem: fs.FileSystem, fragment_paths: Sequence[str]
    ) -> Iterator[pa.Buffer]:
        for fragment_path in fragment_paths:
            with filesystem.open_input_stream(fragment_path) as source:
                while chunk := source.read_buffer(_BUFFER_BYTES):
                    yield chunk


def _get_binary_buffer(batch: pa.RecordBatch) -> pa.Buffer:
    """Return the values of the batch's single binary column as a contiguous buffer."""
    values = batch.column(0).cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return data[bounds[0] : bounds[-1]]


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], default_name: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        if "file_name" not in batch.column_names:
            yield default_name, batch
            continue
        runs = pc.run_end_encode(batch["file_name"])
        content = batch.drop_columns("file_name")
        ends = runs.run_ends.to_pylist()
        for name, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield name, content[start:end]


@dataclass
class RecordRange:
    """A contiguous range of records in one file, plus the location of the preceding record."""

    path: str
    file_no: int
    records: range
    rows_in_earlier_files: int
    previous: tuple[str, int] | None


_FetchedRecords = tuple[np.ndarray, bytes]
"""Record indexes within a file, paired with the raw bytes of those records."""


class FixedWidthSource(DataSource):
    """Reads a file or directory of fixed-width records; see ``fixed_width.read_records``."""

    @classmethod
    def name(cls) -> str:
        return "fixed_width"

    def reader(self, schema: StructType) -> FixedWidthReader:
        lengths = (
            int(self.options[name])
            for name in ("keyLength", "valueLength", "splitBytes")
        )
        sample_fraction = float(self.options["share"])
        return FixedWidthReader(
            self.options["path"], schema.fieldNames(), *lengths, sample_fraction
        )


@dataclass
class FixedWidthReader(DataSourceReader):
    """Reads record-aligned partitions of about ``split_bytes`` as Arrow batches.

    ``share`` is the sampling fraction. Below 1, the reader seeks to randomly sampled records and
    skips the rest.
    """

    uri: str
    columns: list[str]
    key_length: int
    value_length: int
    split_bytes: int
    share: float

    @property
    def width(self) -> int:
        return self.key_length + self.value_length

    def partitions(self) -> list[InputPartition]:
        records_per_partition = max(1, self.split_bytes // self.width)
        splits_by_partition: dict[int, list[RecordRange]] = {0: []}
        row_offset, previous_record = 0, None
        for file_no, (path, count) in enumerate(self._record_counts()):
            start = 0
            while start < count:
                partition_id, assigned_count = divmod(
                    row_offset + start, records_per_partition
                )
                records = range(
                    start, min(count, start + records_per_partition - assigned_count)
                )
                split = RecordRange(path, file_no, records, row_offset, previous_record)
                splits_by_partition.setdefault(partition_id, []).append(split)
                start = records.stop
                previous_record = (path, records[-1])
            row_offset += count
        return [InputPartition(splits) for splits in splits_by_partition.values()]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        filesystem, _ = resolve_arrow_filesystem(self.uri)
        fetch = self._fetch_all if self.share >= 1 else self._fetch_sample
        for split in partition.value:
            previous_key = self._key_before(filesystem, split)
            with filesystem.open_input_file(split.path) as source:
                for indexes, data in fetch(source, split):
                    records = np.frombuffer(data, np.uint8).reshape(
                        len(indexes), self.width
                    )
                    yield self._batch(split, indexes + 1, records, previous_key)
                    previous_key = records[-1, : self.key_length].tobytes()

    def _fetch_all(
        self, source: pa.NativeFile, split: RecordRange
    ) -> Iterator[_FetchedRecords]:
        batch_size = max(1, _BUFFER_BYTES // self.width)
        for start in split.records[::batch_size]:
            indexes = np.arange(start, min(start + batch_size, split.records.stop))
            yield indexes, source.read_at(len(indexes) * self.width, start * self.width)

    def _fetch_sample(
        self, source: pa.NativeFile, split: RecordRange
    ) -> Iterator[_FetchedRecords]:
        rng = np.random.default_rng([split.file_no, split.records.start])
        count = len(split.records)
        if sample_size := rng.binomial(count, self.share):
            indexes = split.records.start + np.sort(
                rng.choice(count, sample_size, replace=False)
            )
            offsets = (indexes * self.width).tolist()
            yield indexes, b"".join(
                source.read_at(self.width, offset) for offset in offsets
            )

    def _record_counts(self) -> Iterator[tuple[str, int]]:
        filesystem, path = resolve_arrow_filesystem(self.uri)
        files = [filesystem.get_file_info(path)]
        if not files[0].is_file:
            entries = filesystem.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in entries
                if file.is_file
                and not any(
                    name.startswith(_HIDDEN_PREFIXES)
                    for name in file.path[len(path) :].split("/")
                )
            ]
        for file in sorted(files, key=lambda file: file.path):
            if file.size % self.width:
                raise ValueError(
                    f"{file.path} does not hold whole {self.width}-byte records"
                )
            yield file.path, file.size // self.width

    def _key_before(
        self, filesystem: fs.FileSystem, split: RecordRange
    ) -> bytes | None:
        if split.previous is None or "previous_key" not in self.columns:
            return None
        path, record_index = split.previous
        with filesystem.open_input_file(path) as source:
            return source.read_at(self.key_length, record_index * self.width)

    def _batch(
        self,
        split: RecordRange,
        record_numbers: np.ndarray,
        records: np.ndarray,
        previous_key: bytes | None,
    ) -> pa.RecordBatch:
        keys = _to_binary_array(records[:, : self.key_length])
        relative_path = split.path[len(resolve_arrow_filesystem(self.uri)[1]) :].lstrip(
            "/"
        )
        column_builders = {
            "rec_key": lambda: keys,
            "rec_value": lambda: _to_binary_array(records[:, self.key_length :]),
            "previous_key": lambda: pa.concat_arrays(
                [pa.array([previous_key], keys.type), keys[:-1]]
            ),
            "file_name": lambda: pa.repeat(
                relative_path or split.path.rpartition("/")[2], len(records)
            ),
            "file_no": lambda: np.full(len(records), split.file_no, np.int32),
            "record_no": lambda: record_numbers,
            "row_no": lambda: record_numbers + split.rows_in_earlier_files,
        }
        return pa.record_batch({name: column_builders[name]() for name in self.columns})


def _to_binary_array(byte_matrix: np.ndarray) -> pa.Array:
    count, length = byte_matrix.shape
    offsets = np.arange(count + 1, dtype=np.int32) * length
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(byte_matrix).reshape(-1)),
    ]
    return pa.Array.from_buffers(pa.binary(), count, buffers)
