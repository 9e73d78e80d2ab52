"""Tables that grow by whole batches, each of which counts exactly once.

Every attempt at a batch writes into folders of its own, and an empty commit
file, created last, makes them part of the tables.  A batch that stopped part
way leaves folders that nobody reads, nothing written before is ever changed,
and a batch that is run again after its commit is recognised by its id.  One
writer at a time is assumed, as a streaming query is.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class BatchLog:
    """Tables under one folder, with the commits of their batches."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _open(self, name: str):
        jvm, context = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc
        path = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        return path.getFileSystem(context.hadoopConfiguration()), path

    def committed(self) -> dict[int, str]:
        """The attempt that completed each batch, by batch id."""
        store, folder = self._open("commits")
        if not store.exists(folder):
            return {}
        names = [status.getPath().getName() for status in store.listStatus(folder)]
        return {int(name.partition("-")[0]): name for name in names}

    def attempt(self, batch_id: int) -> str:
        """A new name for an attempt at a batch."""
        return f"{batch_id}-{uuid.uuid4().hex}"

    def commit(self, attempt: str) -> None:
        """Make all that ``attempt`` wrote part of the tables."""
        store, path = self._open(f"commits/{attempt}")
        store.createNewFile(path)

    def write(self, rows: DataFrame, table: str, attempt: str, *partitions: str) -> None:
        rows.write.partitionBy(*partitions).parquet(f"{self.path}/{table}/attempt={attempt}")

    def read(self, table: str, schema: str, attempts: list[str]) -> DataFrame:
        """The rows that ``attempts`` wrote, with an ``attempt`` column."""
        schema = f"{schema}, attempt string"
        if not attempts:
            return self.spark.createDataFrame([], schema)
        root = f"{self.path}/{table}"
        return (self.spark.read.schema(schema).option("basePath", root)
                .parquet(*[f"{root}/attempt={a}" for a in attempts]))
