"""Tables that a job writes for its own later steps."""

from __future__ import annotations

import atexit
import uuid

from pyspark.sql import DataFrame, SparkSession

from ebbtide.session import work_dir

#: White-space separated words, as the jobs of this package count them.
WORD = r"[^\x20\x09-\x0D]+"

#: Folder of each table that ``written`` returned.
_folders: dict[int, str] = {}


def _remove(spark: SparkSession, path: str) -> None:
    context = spark.sparkContext
    if context._jsc is not None:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


def written(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a new folder all executors share and read it back.

    This ends the plan that leads to ``frame``, so that later steps neither
    repeat its work nor depend on executors that may be lost.  The folder goes
    when the program ends.
    """
    spark = frame.sparkSession
    path = f"{work_dir(spark)}/tables/{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"
    frame.write.parquet(path)
    atexit.register(_remove, spark, path)
    stored = spark.read.schema(frame.schema).parquet(path)
    _folders[id(stored)] = path
    return stored


def discard(stored: DataFrame) -> None:
    """Remove a table that ``written`` returned and that no later step reads."""
    _remove(stored.sparkSession, _folders.pop(id(stored)))


def unused(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name
