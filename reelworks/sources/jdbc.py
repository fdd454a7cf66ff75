"""Read and write relational database tables over JDBC."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import IntegralType

from reelworks.scratch import is_single_process, materialize_and_count, new_scratch_path

log = logging.getLogger(__name__)

PUBLISH_ATTEMPTS = 3
BATCH_ROWS = "10000"
# A prime modulus spreads values across partitions even when they are all round numbers.
PARTITION_HASH_PRIME = 1009


@dataclass(frozen=True)
class Database:
    """A JDBC database that accepts up to ``connections`` concurrent readers or writers."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def publish(self, table: str, df: DataFrame) -> None:
        """Overwrite ``table`` with ``df``.

        Each task commits independently, so a task retried after its commit inserts duplicate rows.
        The row count is therefore validated, and the write is retried on a mismatch.
        """
        partitioned_df, expected_count = materialize_and_count(
            df.repartition(self.connections)
        )
        for _ in range(PUBLISH_ATTEMPTS):
            partitioned_df.write.jdbc(
                self.url,
                table,
                "overwrite",
                {"batchsize": BATCH_ROWS, **self.properties},
            )
            if (actual_count := self.count(table)) == expected_count:
                return
            log.warning(
                "table %s holds %d rows instead of %d",
                table,
                actual_count,
                expected_count,
            )
        raise RuntimeError(
            f"could not publish {table} intact in {PUBLISH_ATTEMPTS} attempts"
        )

    def count(self, table: str) -> int:
        """Return the table's row count, computed in the database."""
        return int(
            self.query(f"SELECT COUNT(*) AS row_count FROM {table}").collect()[0][0]
        )

    def query(self, statement: str) -> DataFrame:
        """Push a query down to the database and read it over a single connection. Intended for small results."""
        return self.spark.read.jdbc(
            self.url, f"({statement}) answer", properties=self._reading
        )

    def read(self, table: str, columns: Sequence[str], condition: Column) -> DataFrame:
        """Read any table in parallel, pushing ``columns`` and ``condition`` down to the database."""
        return (
            self.read_in_parts(table, self.even_parts(table))
            .where(condition)
            .select(*columns)
        )

    def even_parts(self, table: str) -> list[str]:
        """Build one partition predicate per connection from a modulo hash of all the table's integer columns.

        Range partitioning on film id would be skewed: one film may hold a third of the rows.
        """
        quote = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self.url
        ).quoteIdentifier
        schema = self.spark.read.jdbc(self.url, table, properties=self._reading).schema
        integer_cols = [
            quote(field.name)
            for field in schema
            if isinstance(field.dataType, IntegralType)
        ]
        if not integer_cols:
            return ["1 = 1"]
        hash_expr = " + ".join(
            f"COALESCE(ABS(MOD({name}, {PARTITION_HASH_PRIME})), 0)"
            for name in integer_cols
        )
        return [
            f"MOD({hash_expr}, {self.connections}) = {partition_id}"
            for partition_id in range(self.connections)
        ]

    def read_in_parts(self, table: str, predicates: Sequence[str]) -> DataFrame:
        """Read a table with one partition per SQL predicate. Each row must match exactly one predicate."""
        return self.spark.read.jdbc(
            self.url, table, predicates=list(predicates), properties=self._reading
        )

    @property
    def _reading(self) -> dict[str, str]:
        return {"fetchsize": BATCH_ROWS, **self.properties}


def embedded_database_url(spark: SparkSession) -> str:
    """Return the JDBC URL of a new embedded Derby database, for trying the connector without a server."""
    if not is_single_process(spark):
        raise RuntimeError(
            "executors cannot reach an embedded database: pass a connection string"
        )
    db_path = new_scratch_path(spark, "database").removeprefix("file:")
    java_system = spark._jvm.java.lang.System
    if java_system.getProperty("derby.stream.error.file") is None:
        java_system.setProperty("derby.stream.error.file", f"{db_path}.log")
    return f"jdbc:derby:{db_path};create=true"
