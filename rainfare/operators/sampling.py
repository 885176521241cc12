"""Deterministic sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rainfare.operators.joins import lookup_join


def stratified_sample(
    df: DataFrame, strata: Sequence[str], identity: str, size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows from each stratum without replacement, or all rows if it has fewer.

    Adds ``stratum_rows`` and ``weight``, the number of rows that each sampled row represents. The
    ``strata`` columns must not contain nulls.

    Selects the rows with the lowest hashes of the unique ``identity`` column, so the sample is
    independent of input order. A first pass builds a log2 histogram of the hashes to find an
    exact cutoff bucket; only about twice ``size`` rows per stratum are then ranked.
    """
    row_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), identity), 1)
    hashed = df.withColumn("_ticket", row_hash).withColumn(
        "_magnitude", F.floor(F.log2(F.col("_ticket") + 1.0))
    )
    bucket_window = Window.partitionBy(*strata).orderBy("_magnitude")
    cutoffs = (
        hashed.groupBy(*strata, "_magnitude")
        .agg(F.count("*").alias("_n"))
        .withColumn("_needed", F.sum("_n").over(bucket_window) - F.col("_n") < size)
        .groupBy(*strata)
        .agg(
            F.sum("_n").alias("stratum_rows"),
            F.max(F.when(F.col("_needed"), F.col("_magnitude"))).alias("_limit"),
        )
    )
    candidates = lookup_join(
        hashed, cutoffs, strata, "inner", where=F.col("_magnitude") <= F.col("_limit")
    )
    row_number = F.row_number().over(
        Window.partitionBy(*strata).orderBy("_ticket", identity)
    )
    weight = F.col("stratum_rows") / F.least("stratum_rows", F.lit(size))
    return (
        candidates.withColumn("_place", row_number)
        .filter(F.col("_place") <= size)
        .select(*df.columns, "stratum_rows", weight.alias("weight"))
    )
