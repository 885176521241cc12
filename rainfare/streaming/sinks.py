"""Idempotent streaming sinks: replaying a batch after a restart leaves the output unchanged."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rainfare.operators.upsert import KeyedTable
from rainfare.sources.scratch import scratch_scope
from rainfare.streaming.runtime import StreamJob


def append_to_folder(df: DataFrame, folder: str, *partition_by: str) -> StreamJob:
    """Append to the Parquet table ``<folder>/rows``, whose metadata log tracks committed files."""
    spark, path = df.sparkSession, f"{folder}/rows"
    writer = (
        df.writeStream.format("parquet").option("path", path).partitionBy(*partition_by)
    )
    return StreamJob(
        spark, folder, writer, lambda: spark.read.schema(df.schema).parquet(path)
    )


def apply_batches(
    df: DataFrame,
    folder: str,
    batch_handler: Callable[[DataFrame, str], None],
    read_result: Callable[[], DataFrame],
) -> StreamJob:
    """Call ``batch_handler`` with each batch of a stateless stream and a name for its upserts.

    A replayed batch gets the same name, so its completed upserts are skipped. The batch is not
    cached because rereading a few columns from its files is cheaper.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_handler(batch_df, _format_batch_name(batch_id))

    return StreamJob(
        df.sparkSession, folder, df.writeStream.foreachBatch(process_batch), read_result
    )


def upsert_to_table(
    df: DataFrame, folder: str, key_columns: Sequence[str], each_key_once: bool = False
) -> StreamJob:
    """Upsert the changed rows of a streaming aggregation into ``<folder>/table``.

    Set ``each_key_once`` if keys never repeat: the table is append-only and read without a shuffle.
    """
    table = KeyedTable(
        df.sparkSession, f"{folder}/table", df.schema.toDDL(), key_columns
    )

    def upsert_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.has_change(_format_batch_name(batch_id)):
            # Consume the replayed batch anyway: Spark only rebuilds its state when it is read.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, _format_batch_name(batch_id))

    writer = df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    read_result = table.versions if each_key_once else table.read
    return StreamJob(df.sparkSession, folder, writer, read_result)


def _format_batch_name(batch_id: int) -> str:
    return f"batch-{batch_id}"
