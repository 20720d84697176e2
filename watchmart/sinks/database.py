"""Export tables to a relational database over JDBC."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from watchmart.workspace import is_local, materialize, create_scratch_folder

logger = logging.getLogger(__name__)

SERVING_URL_SETTING = "spark.watchmart.serving.url"
SHARD_COLUMN = "shard"
MAX_WRITE_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """A serving database.

    Attributes:
        url: JDBC connection URL.
        options: Additional Spark JDBC options, such as `user`, `password` or `batchsize`.
        connections: Number of concurrent connections used for reads and writes.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def configured(cls, spark: SparkSession) -> Database:
        """Return the database set in the session config. Local sessions fall back to an embedded one for testing."""
        url = spark.conf.get(SERVING_URL_SETTING, None)
        if url:
            return cls(url)
        if not is_local(spark):
            raise RuntimeError(
                f"set {SERVING_URL_SETTING} to a database that all executors can reach"
            )
        return cls.embedded(spark, create_scratch_folder(spark, "serving"))

    @classmethod
    def embedded(cls, spark: SparkSession, folder: str) -> Database:
        """Return an in-process database backed by Derby, which ships with Spark.

        It opens no port, so other processes cannot connect to it.
        """
        spark._jvm.System.setProperty(
            "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
        )
        return cls(
            f"jdbc:derby:{folder.removeprefix('file:')}/database;create=true",
            connections=2,
        )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a table written by `deliver`, using parallel connections."""
        num_shards = self.connections
        df = spark.read.jdbc(
            self.url,
            table,
            SHARD_COLUMN,
            0,
            num_shards,
            num_shards,
            properties=dict(self.options),
        )
        return df.drop(SHARD_COLUMN)

    def deliver(self, df: DataFrame, table: str, key_columns: Sequence[str]) -> int:
        """Atomically replace a table's rows, creating the table if needed, and return the row count.

        Executors write to a staging table, and a single transaction copies its rows to the target, so dashboards
        never see a partial load. A task lost just after committing is retried and writes duplicates; a row count
        check detects this and the load is retried with a new staging table. A `shard` column, hashed from
        `key_columns`, enables parallel reads.
        """
        spark = df.sparkSession
        shard = pmod(F.hash(*key_columns), lit(self.connections))
        sharded_df = materialize(df.withColumn(SHARD_COLUMN, shard), "delivery")
        expected_count = sharded_df.count()
        self._write(sharded_df.limit(0), table, "ignore")
        for _attempt in range(MAX_WRITE_ATTEMPTS):
            staging_table = f"{table}_{uuid4().hex[:12]}"
            self._write(sharded_df.limit(0), staging_table, "errorifexists")
            try:
                self._write(
                    sharded_df.repartition(self.connections, *key_columns),
                    staging_table,
                    "append",
                )
                if self._move_in(
                    spark, staging_table, table, sharded_df.columns, expected_count
                ):
                    return expected_count
                logger.warning(
                    "%s does not hold the %d rows that were sent",
                    staging_table,
                    expected_count,
                )
            finally:
                with self._transaction(spark) as statement:
                    statement.executeUpdate(f"DROP TABLE {staging_table}")
        raise RuntimeError(
            f"{table} is unchanged: no attempt delivered exactly {expected_count} rows"
        )

    def _write(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.jdbc(self.url, table, mode, {"batchsize": "10000", **self.options})

    def _move_in(
        self,
        spark: SparkSession,
        staging_table: str,
        table: str,
        columns: Sequence[str],
        expected_count: int,
    ) -> bool:
        with self._transaction(spark) as statement:
            result_set = statement.executeQuery(f"SELECT COUNT(*) FROM {staging_table}")
            if not result_set.next() or result_set.getLong(1) != expected_count:
                return False
            quote = statement.getConnection().getMetaData().getIdentifierQuoteString()
            column_list = ", ".join(f"{quote}{column}{quote}" for column in columns)
            statement.executeUpdate(f"DELETE FROM {table}")
            statement.executeUpdate(
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {staging_table}"
            )
            return True

    @contextmanager
    def _transaction(self, spark: SparkSession) -> Iterator[JavaObject]:
        properties = spark._jvm.java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()
