"""Quarantine of invalid rows. Validated rows have a ``reason``, which is null for valid rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS = "status"
ACCEPTED = "accepted"
REJECTED = "rejected"


def with_reject_reason(df: DataFrame, **reject_rules: Column) -> DataFrame:
    """Add ``reason``: the name of the first matching reject rule."""
    reasons = [F.when(condition, name) for name, condition in reject_rules.items()]
    return df.withColumn("reason", F.coalesce(*reasons))


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated_df.filter(F.col("reason").isNull()).drop("reason")


def rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rows that failed validation."""
    return validated_df.filter(F.col("reason").isNotNull())


def with_status(validated_df: DataFrame) -> DataFrame:
    """Add the ``status`` partition column, which marks each row as accepted or rejected."""
    status = F.when(F.col("reason").isNull(), ACCEPTED).otherwise(REJECTED)
    return validated_df.withColumn(STATUS, status)


def write_by_status(validated_df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write ``status=accepted`` and ``status=rejected`` in one pass, and return both as stored."""
    df = with_status(validated_df)
    df.write.partitionBy(STATUS).parquet(path)
    return split_by_status(df.sparkSession.read.schema(df.schema).parquet(path))


def split_by_status(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a table partitioned by status into accepted and rejected rows via partition pruning."""
    status = F.col(STATUS)
    return (
        df.filter(status == ACCEPTED).drop(STATUS, "reason"),
        df.filter(status == REJECTED).drop(STATUS),
    )
