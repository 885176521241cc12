"""Read and write relational database tables over JDBC."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rainfare.session import runs_in_one_process

SCRATCH_URL = "spark.rainfare.scratchDatabaseUrl"
"""Config key for the JDBC URL of a database where jobs may create temporary tables."""

CONNECTIONS = "spark.rainfare.databaseConnections"
"""Config key for a job's maximum concurrent connections; defaults to one per core."""

ROW_ID = "row_id"
"""Surrogate key added to written tables so that they can be read back in parallel."""

_WRITE_ATTEMPTS = 3
# Derby writes are three times faster with table locks, which avoid contention on the last page.
_DERBY_SETTINGS = {"derby.storage.rowLocking": "false", "derby.locks.waitTimeout": "-1"}
# Derby signals a successful shutdown or drop by raising an exception with this SQLSTATE.
_DERBY_CLOSED = "08006"


@dataclass(frozen=True)
class Database:
    """A JDBC database."""

    spark: SparkSession
    url: str = field(repr=False)

    @property
    def connections(self) -> int:
        """The maximum number of concurrent connections per job."""
        cores = self.spark.sparkContext.defaultParallelism
        return int(self.spark.conf.get(CONNECTIONS, str(cores)))

    def read(self, table: str, partition_column: str = ROW_ID) -> DataFrame:
        """Read a table in parallel, range-partitioned on the integer ``partition_column``."""
        column = self._quoted(partition_column)
        low, high = self._totals(table, f"MIN({column}) AS low, MAX({column}) AS high")
        if low is None:
            return self.spark.read.jdbc(self.url, table)
        return self.spark.read.jdbc(
            self.url, table, partition_column, low, high + 1, self.connections
        )

    def write(self, df: DataFrame, table: str, mode: str = "errorifexists") -> None:
        """Write a new table, or replace one with ``mode="overwrite"``. Evaluates ``df`` twice.

        Each task is one transaction. If an executor is lost after committing but before reporting
        success, the retried task inserts duplicates. A row count mismatch triggers a full rewrite.
        """
        if mode not in ("errorifexists", "overwrite"):
            raise ValueError(f"a table cannot be written exactly once in mode {mode!r}")
        options = {"numPartitions": str(self.connections), "batchsize": "10000"}
        keyed_df = df.withColumn(ROW_ID, F.monotonically_increasing_id())
        expected_count = df.count()
        for attempt in range(_WRITE_ATTEMPTS):
            keyed_df.write.jdbc(
                self.url, table, "overwrite" if attempt else mode, options
            )
            if self._totals(table, "COUNT(*) AS n") == (expected_count,):
                return
        raise RuntimeError(
            f"{table} does not hold the {expected_count} rows written to it"
        )

    @contextmanager
    def temporary_table(self, label: str) -> Iterator[str]:
        """Create a uniquely named placeholder table, yield its name and drop it on exit."""
        table = f"{label}_{uuid.uuid4().hex[:12]}"
        self.execute(f"CREATE TABLE {table} (unused INTEGER)")
        try:
            yield table
        finally:
            self.execute(f"DROP TABLE {table}")

    def execute(self, statement: str) -> None:
        """Execute a SQL statement that returns no rows."""
        with closing(
            self.spark._jvm.java.sql.DriverManager.getConnection(self.url)
        ) as connection:
            connection.createStatement().executeUpdate(statement)

    def _totals(self, table: str, aggregates: str) -> tuple:
        query = f"(SELECT {aggregates} FROM {table}) totals"
        return tuple(self.spark.read.jdbc(self.url, query).first())

    def _quoted(self, column: str) -> str:
        dialects = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects
        return dialects.get(self.url).quoteIdentifier(column)


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[Database]:
    """Yield the database configured by ``SCRATCH_URL``, or an in-memory one dropped on exit.

    The fallback uses the embedded Derby bundled with Spark. It opens no port and is only visible
    within its own process, so it only supports local sessions.
    """
    configured_url = spark.conf.get(SCRATCH_URL, None)
    if configured_url:
        yield Database(spark, configured_url)
        return
    if not runs_in_one_process(spark):
        raise RuntimeError(
            f"set {SCRATCH_URL} to a database that every executor can reach"
        )

    url = _create_derby_database(spark)
    try:
        yield Database(spark, url)
    finally:
        _shutdown_derby_database(spark, f"{url};drop=true")


def _create_derby_database(spark: SparkSession) -> str:
    properties = spark._jvm.java.lang.System.getProperties()
    properties.putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:rainfare{uuid.uuid4().hex}"
    database = Database(spark, f"{url};create=true")
    for name, value in _DERBY_SETTINGS.items():
        database.execute(
            f"CALL SYSCS_UTIL.SYSCS_SET_DATABASE_PROPERTY('{name}', '{value}')"
        )
    # The settings take effect when the next connection restarts the database.
    _shutdown_derby_database(spark, f"{url};shutdown=true")
    return url


def _shutdown_derby_database(spark: SparkSession, url: str) -> None:
    try:
        spark._jvm.java.sql.DriverManager.getConnection(url)
    except Py4JJavaError as error:
        if error.java_exception.getSQLState() != _DERBY_CLOSED:
            raise
