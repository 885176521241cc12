"""Store a corpus as a flat array of token ids with Elias-Fano encoded document boundaries.

A store is a folder of shards ordered by ``doc_id``:

* ``<shard>.ids`` contains only token ids, as little-endian unsigned integers of 2 bytes, or 4 if
  the vocabulary requires it. A trainer can memory-map it directly.
* ``<shard>.index`` contains a header and two Elias-Fano sequences: the documents' token offsets,
  and each ``doc_id`` minus the shard's minimum. Together they take about two bytes per document,
  compared with sixteen for two 64-bit arrays.
* ``manifest`` is a Parquet table of the shards and their starting token offsets. It is written
  last, so a store without it is incomplete.

Null and empty texts are stored as just the end token. Rows with a duplicate ``doc_id`` are all
stored, ordered by text hash, and null ids sort last. Other columns are not stored, and an empty
table produces a store with no shards.
"""

from __future__ import annotations

import struct
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rainfare.llm.arrays import lengths_to_bounds, lists, packed
from rainfare.llm.bpe import Codec, Vocabulary
from rainfare.llm.elias_fano import EliasFano
from rainfare.llm.tasks import (
    arrow_schema,
    to_record_batch,
    cache_per_worker,
    valid_text,
)
from rainfare.llm.texts import iter_slices
from rainfare.sizing import choose_task_count
from rainfare.sources import filesystem
from rainfare.sources.task_io import resolve_arrow_filesystem, part_name

_MAGIC = b"TOKENEF1"
# Magic number, bytes per token id and minimum document id.
_HEADER = "<8sBq"
_MANIFEST_SCHEMA = "shard string, n_docs long, n_tokens long, index_bytes long"
_TOKENS_PER_READ = 1 << 21


def write_token_store(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, end_id: int
) -> None:
    """Tokenize each text, append ``end_id``, and write a store to ``folder``, which must not exist.

    The texts are shuffled once to range-partition by id. Each task streams its partition to a shard.
    """
    if not 0 <= end_id < 2**31:
        raise ValueError(f"{end_id} cannot be a token id")
    spark = docs.sparkSession
    filesystem.require_path_absent(spark, folder)
    sorted_df = _sort_into_shards(docs)
    get_codec = cache_per_worker(spark, partial(Codec, vocabulary.definition))
    with filesystem.ManagedFolder(spark, folder, "_attempts") as staging:
        uris = (filesystem.to_uri(spark, path) for path in (staging, folder))
        shards = sorted_df.mapInArrow(
            _ShardWriter(*uris, get_codec, end_id).write, _MANIFEST_SCHEMA
        )
        # The unpartitioned window is safe because there is only one row per shard.
        start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col(
            "n_tokens"
        )
        shards.withColumn("start", start_offset).write.parquet(f"{folder}/manifest")


def _sort_into_shards(docs: DataFrame) -> DataFrame:
    """Sort into balanced range partitions, even if duplicates of one row span several."""
    df = docs.select(F.col("doc_id").cast("long"), valid_text().alias("text"))
    df = df.withColumn("text_hash", F.xxhash64("text"))
    n_shards = choose_task_count(docs)
    sort_keys = [F.asc_nulls_last("doc_id"), "text_hash"]
    is_skewed = F.max("count") > F.ceil(F.sum("count") / n_shards)
    if df.groupBy("doc_id").count().agg(is_skewed).first()[0]:
        # Sort first so that a retried task assigns the same tiebreakers regardless of input order.
        df = df.sortWithinPartitions(*sort_keys).withColumn(
            "tie", F.monotonically_increasing_id()
        )
        sort_keys.append("tie")
    return df.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(*sort_keys)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per ``shard`` with ``n_docs``, ``n_tokens``, ``index_bytes`` and ``start``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_store(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    If ``as_bytes`` is set, ``ids`` is a single binary value of little-endian 32-bit integers.
    """
    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, ids {ids_type}"
    output_schema = arrow_schema(schema)
    uri = filesystem.to_uri(spark, folder)

    def read_shard(entry: dict) -> Iterator[pa.RecordBatch]:
        shard, start = ShardReader(uri, entry["shard"]), 0
        while start < len(shard):
            target_offset = shard.boundaries[start] + _TOKENS_PER_READ
            stop = bisect_left(shard.boundaries, target_offset, start + 1, len(shard))
            ids, bounds = shard.read(start, stop)
            ids_by_doc = (packed if as_bytes else lists)(
                ids.astype("<i4"), bounds - bounds[0]
            )
            columns = {
                "doc_id": shard.doc_ids(start, stop),
                "start": entry["start"] + bounds[:-1],
                "n_tokens": np.diff(bounds),
                "ids": ids_by_doc,
            }
            yield to_record_batch(columns, output_schema)
            start = stop

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from read_shard(entry)

    manifest = read_manifest(spark, folder)
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition, schema
    )


class ShardReader:
    """Random-access reader for the documents in one shard, suitable for a training data loader."""

    def __init__(self, folder_uri: str, name: str) -> None:
        self._system, folder = resolve_arrow_filesystem(folder_uri)
        self._ids_path = f"{folder}/{name}.ids"
        with self._system.open_input_stream(f"{folder}/{name}.index") as source:
            index = source.read()
        magic, self._id_bytes, self._smallest = struct.unpack_from(_HEADER, index)
        if magic != _MAGIC:
            raise ValueError(f"{name}.index is not the index of a token shard")
        self.boundaries, offset = EliasFano.read(index, struct.calcsize(_HEADER))
        self._doc_ids, _ = EliasFano.read(index, offset)

    def __len__(self) -> int:
        return len(self.boundaries) - 1

    def read(self, start: int, stop: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of documents ``[start, stop)`` and their offsets in the shard."""
        bounds = self.boundaries.select(start, stop + 1).astype(np.int64)
        width = self._id_bytes
        size = int(bounds[-1] - bounds[0]) * width
        with self._system.open_input_file(self._ids_path) as source:
            content = source.read_at(size, int(bounds[0]) * width)
        if len(content) != size:
            raise ValueError(f"{self._ids_path} is shorter than its index says")
        return np.frombuffer(content, f"<u{width}"), bounds

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` values of documents ``[start, stop)``."""
        deltas = self._doc_ids.select(
            min(start, len(self._doc_ids)), min(stop, len(self._doc_ids))
        )
        null_ids = pa.nulls(stop - start - len(deltas), pa.int64())
        return pa.concat_arrays(
            [pa.array(deltas.view(np.int64) + self._smallest), null_ids]
        )

    def find(self, doc_id: int) -> np.ndarray | None:
        """Return the token ids of the first document with ``doc_id``, or ``None`` if not found."""
        index = bisect_left(self._doc_ids, doc_id - self._smallest)
        found = (
            index < len(self._doc_ids)
            and self._doc_ids[index] == doc_id - self._smallest
        )
        return self.read(index, index + 1)[0] if found else None


@dataclass(frozen=True)
class _ShardWriter:
    """Writes a shard to a unique path in ``staging``, then moves it to ``target``.

    Writes are idempotent: all task attempts produce the same files, so any of them may commit last.
    """

    staging: str
    target: str
    codec: Callable[[], Codec]
    end_id: int

    def write(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (fs, staging), (_, target) = resolve_arrow_filesystem(
            self.staging
        ), resolve_arrow_filesystem(self.target)
        attempt_path = f"{staging}/{uuid.uuid4().hex}"
        codec = self.codec()
        dtype = np.dtype("<u2" if max(len(codec) - 1, self.end_id) < 2**16 else "<u4")
        lengths, doc_id_batches = [], []
        with fs.open_output_stream(f"{attempt_path}.ids") as output:
            for batch in batches:
                doc_id_batches.append(batch["doc_id"].drop_null().to_numpy().copy())
                for chunk in iter_slices(batch["text"]):
                    ids, bounds = codec.encode(batch["text"][chunk])
                    output.write(np.insert(ids.astype(dtype), bounds[1:], self.end_id))
                    lengths.append(np.diff(bounds) + 1)
        if not lengths:
            return

        bounds = lengths_to_bounds(np.concatenate(lengths))
        doc_ids = np.concatenate(doc_id_batches)
        min_doc_id = int(doc_ids[0]) if len(doc_ids) else 0
        index = struct.pack(_HEADER, _MAGIC, dtype.itemsize, min_doc_id)
        index += bytes(EliasFano.of(bounds)) + bytes(EliasFano.of(doc_ids - min_doc_id))
        with fs.open_output_stream(f"{attempt_path}.index") as output:
            output.write(index)
        name = part_name(TaskContext.get().partitionId())
        for suffix in (".ids", ".index"):
            fs.move(f"{attempt_path}{suffix}", f"{target}/{name}{suffix}")
        stats = {
            "n_docs": len(bounds) - 1,
            "n_tokens": bounds[-1],
            "index_bytes": len(index),
        }
        yield pa.RecordBatch.from_pylist([{"shard": name} | stats])
