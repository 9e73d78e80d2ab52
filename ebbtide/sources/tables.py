"""Loading the input tables of a crawl snapshot."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class CrawlTables:
    """The raw inputs: post rows, crawl-file headers, tracked names, text-model
    outputs.  Each is opened at its first use, so a snapshot need only hold the
    tables that a job reads."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "CrawlTables":
        return cls(spark, root)

    @cached_property
    def posts(self) -> DataFrame:
        return read_table(self.spark, self.root, "posts")

    @cached_property
    def source_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "source_files")

    @cached_property
    def community_list(self) -> DataFrame:
        return read_table(self.spark, self.root, "community_list")

    @cached_property
    def post_scores(self) -> DataFrame:
        return read_table(self.spark, self.root, "post_scores")

    @cached_property
    def post_vectors(self) -> DataFrame:
        return read_table(self.spark, self.root, "post_vectors")
