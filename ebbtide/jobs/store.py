"""Per-snapshot store of derived tables.

A derived table (panel, model table, edges, ...) is written as Parquet under
``<work dir>/snapshots/<application id>/<snapshot id>/<name>`` the first time
a job in this session needs it and read back afterwards.  Reading it back cuts the lineage,
so later jobs neither recompute the post scan nor carry its plan.
"""

from __future__ import annotations

import atexit
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.session import work_dir
from ebbtide.sources.tables import CrawlTables

_written: dict[tuple[str, str, str], str] = {}


def _fingerprint(spark: SparkSession, root: str) -> str:
    """Hash of the path, size and last change of every file under ``root``, so
    that tables derived from older files are not taken for current ones.

    Spark lists the files, many folders at a time; their content is not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
             .select(F.xxhash64("path", "length", "modificationTime").alias("file")))
    return str(tuple(files.agg(F.count("*"), F.bit_xor("file")).first()))


def _drop(spark: SparkSession, table: str) -> None:
    if spark.sparkContext._jsc is not None:
        spark.sql(f"DROP TABLE IF EXISTS {table}")


class Snapshot:
    """One input folder and the tables derived from it in this session."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.version = f"{self.root} {_fingerprint(spark, self.root)}"
        self._tables: CrawlTables | None = None

    @property
    def tables(self) -> CrawlTables:
        if self._tables is None:
            self._tables = CrawlTables.load(self.spark, self.root)
        return self._tables

    def path(self, name: str) -> str:
        """Folder of derived table ``name``, private to this application, so
        concurrent or later sessions over the same input never read or
        overwrite each other's tables."""
        digest = hashlib.sha1(self.version.encode()).hexdigest()[:12]
        app = self.spark.sparkContext.applicationId
        return f"{work_dir(self.spark)}/snapshots/{app}/{digest}/{name}"

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Write ``build()`` once per session as table ``name`` and read it back."""
        key = (self.spark.sparkContext.applicationId, self.version, name)
        path = self.path(name)
        if key not in _written:
            build().write.mode("overwrite").parquet(path)
            _written[key] = path
        return self.spark.read.parquet(path)

    def bucketed(self, name: str, column: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Like ``stored``, with equal values of ``column`` in the same bucket, so
        that such tables join on it without a shuffle.

        Only catalog tables have buckets; the entry goes when the program ends.
        """
        key = (self.spark.sparkContext.applicationId, self.version, name)
        if key not in _written:
            table = f"{name}_{uuid.uuid4().hex}"
            buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            (build().repartition(buckets, column).write.bucketBy(buckets, column)
             .option("path", f"{self.path(name)}/{table}").saveAsTable(table))
            atexit.register(_drop, self.spark, table)
            _written[key] = table
        return self.spark.table(_written[key])

    def model(self, name: str, fit: Callable[[], object], loader) -> object:
        """Fit a model once per session, save it under ``models/<name>`` and
        return the reloaded model."""
        key = (self.spark.sparkContext.applicationId, self.version, "models/" + name)
        path = self.path("models/" + name)
        if key not in _written:
            fit().write().overwrite().save(path)
            _written[key] = path
        return loader.load(path)

    def forget(self, name: str) -> None:
        _written.pop((self.spark.sparkContext.applicationId, self.version, name), None)
