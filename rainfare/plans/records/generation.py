"""Synthetic record generation for the sort jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.sources.fixed_width import DEFAULT_LAYOUT

DEFAULT_SEED = 42
_ROW_ID_DIGITS = 16


def generate(
    spark: SparkSession, n_records: int, n_partitions: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate records in ``row_id`` order, each determined only by ``seed`` and its id.

    The key is a prefix of the MD5 digest of the seed and id. The value is the id in hexadecimal,
    which makes it unique, right-padded with the digest's hex digits.
    """
    digest = F.md5(F.concat_ws(":", F.lit(seed), "id")).alias("digest")
    id_hex = F.lpad(F.hex("id").cast("binary"), _ROW_ID_DIGITS, F.lit(b"0"))
    hashed_ids = spark.range(0, n_records, 1, n_partitions).select("id", digest)
    return hashed_ids.select(
        F.col("id").alias("row_id"),
        F.unhex(F.substring("digest", 1, 2 * DEFAULT_LAYOUT.key_length)).alias(
            "rec_key"
        ),
        F.rpad(
            id_hex, DEFAULT_LAYOUT.value_length, F.col("digest").cast("binary")
        ).alias("rec_value"),
    )
