"""Incremental ingestion of crawl files as they land.

A landed copy is one entry of the landing folder: a Parquet file, or a folder
whose files may arrive one by one.  Its rows have the posts schema and may
come from many crawl files.  The first copy that brings rows of a crawl path
is that path's copy: all its parts enter, in whichever batch they arrive, and
rows of the path in any other copy are repeats that add nothing.

Landed rows are stored as they are.  What depends on a whole crawl file (its
header, or whether it names any community) is decided when the table is read,
so neither parts nor headers that arrive later lose or change a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ebbtide.schema import POST_COLUMNS, POST_SCHEMA
from ebbtide.sources.crawl import conformed_posts, ingest_report
from ebbtide.streaming.batches import BatchLog

# Column of landed rows: the entry of the landing folder that they came in.
COPY = "landed_copy"


def landed_posts(spark: SparkSession, landing: str, files_per_batch: int = 8) -> DataFrame:
    """Streaming DataFrame of landed post rows, oldest landed files first, with
    the landed copy of each in ``landed_copy``."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(landing.rstrip("/"))
    store = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    depth = store.makeQualified(folder).depth()
    path = F.regexp_replace("_metadata.file_path", r"^[A-Za-z0-9+.-]+:(//[^/]*)?", "")
    # Copied crawl files may keep old modification times, so no file is
    # skipped for its age.
    return (spark.readStream.schema(POST_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .option("latestFirst", "false")
            .option("maxFileAge", "36500d")
            .option("recursiveFileLookup", "true")
            .parquet(landing)
            .select("*", F.split(path, "/")[depth + 1].alias(COPY)))


class PostTable:
    """The posts of all landed crawl files."""

    _ROWS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in POST_SCHEMA) \
        + f", {COPY} string"
    _COPIES = f"source_file string, {COPY} string, batch bigint"

    def __init__(self, spark: SparkSession, path: str):
        self.log = BatchLog(spark, path)

    def append_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add landed rows; a batch id that was added before changes nothing."""
        if batch_id in self.log.committed():
            return
        attempt = self.log.attempt(batch_id)
        self.log.write(batch.select(*POST_COLUMNS, COPY), "rows", attempt)
        copies = self.log.read("rows", self._ROWS, [attempt]).select("source_file", COPY).distinct()
        self.log.write(copies.withColumn("batch", F.lit(batch_id).cast("long")), "copies", attempt)
        self.log.commit(attempt)

    def landed(self) -> DataFrame:
        """Landed rows as they came, without those of repeated copies."""
        attempts = list(self.log.committed().values())
        first = (self.log.read("copies", self._COPIES, attempts).groupBy("source_file")
                 .agg(F.min(F.struct("batch", COPY))[COPY].alias(COPY)))
        return (self.log.read("rows", self._ROWS, attempts)
                .join(first, ["source_file", COPY], "left_semi").select(*POST_COLUMNS))

    def rows(self, source_files: DataFrame) -> DataFrame:
        """Conformed posts of all accepted files whose headers are known."""
        return conformed_posts(self.landed(), source_files)

    def rejected(self, source_files: DataFrame) -> DataFrame:
        """Report of the landed files that lack a required column."""
        return (ingest_report(self.landed(), source_files)
                .where((F.col("status") == "rejected") & (F.col("row_count") > 0)))


def start_incremental_ingest(spark: SparkSession, landing: str, table: str, checkpoint: str,
                             files_per_batch: int = 8) -> StreamingQuery:
    """Ingest every landed file not yet ingested, then stop (available-now)."""
    target = PostTable(spark, table)
    return (landed_posts(spark, landing, files_per_batch).writeStream
            .foreachBatch(target.append_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
