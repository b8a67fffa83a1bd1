"""Publish several tables at once: readers see all of a new version or none of it.

Every table is stored with all its versions, as partitions. A published name
is a view that shows the latest version in the publication log, so one row
appended to the log switches all names together. A run that fails before that
leaves partitions that nobody sees, and the earlier version stays readable.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Publication:
    """A new version of a group of tables in ``database``, invisible until ``publish``."""

    def __init__(self, spark: SparkSession, database: str, group: str):
        self.spark, self.database = spark, database
        self.version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"
        self.columns: dict[str, list[str]] = {}
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        # Stored tables share a suffix that the catalog knows by the log's name. A new
        # catalog takes a new one, so files of an older catalog are never in the way.
        log = f"{group}__published_"
        logs = spark.sql(f"SHOW TABLES IN `{database}` LIKE '{log}*'").orderBy("tableName").first()
        self.suffix = logs.tableName.removeprefix(log) if logs else uuid.uuid4().hex[:8]
        self.log = f"`{database}`.`{log}{self.suffix}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.log} (version STRING) USING parquet")

    def _stored(self, table: str) -> str:
        return f"`{self.database}`.`{table}__{self.suffix}`"

    def declare(self, table: str, schema: T.StructType) -> None:
        """Create the stored table with declared types, unless it exists."""
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self._stored(table)} ({columns}, version STRING) "
            "USING parquet PARTITIONED BY (version)"
        )

    def save(self, table: str, rows: DataFrame) -> DataFrame:
        """Store the new version of one table and return it as read back."""
        self.columns[table] = rows.columns
        rows.withColumn("version", F.lit(self.version)).write.format("parquet").mode("append").partitionBy(
            "version"
        ).saveAsTable(self._stored(table))
        return self.spark.table(self._stored(table)).where(F.col("version") == self.version).drop("version")

    def publish(self) -> None:
        """Let the names of all saved tables show this version from now on."""
        for table, columns in self.columns.items():
            names = ", ".join(f"`{c}`" for c in columns)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{self.database}`.`{table}` AS SELECT {names} FROM {self._stored(table)} "
                f"WHERE version = (SELECT max(version) FROM {self.log})"
            )
        line = self.spark.createDataFrame([(self.version,)], "version string").coalesce(1)
        line.write.format("parquet").mode("append").saveAsTable(self.log)
