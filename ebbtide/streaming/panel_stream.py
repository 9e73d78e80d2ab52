"""Continuous weekly panel and collapse alerts over landing crawl files.

Each micro-batch is merged into a :class:`PanelStore` with the batch id as the
merge id: the stream checkpoint replays an unfinished batch with the same id
and files, and the store counts each id once.  Late posts need no watermark: a
post merged months after its week adds to that week's state, and its
community's alerts are recomputed.  Headers that arrive after their posts
enter with the next batch, or through ``PanelStore.merge`` with no posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ebbtide.streaming.ingest import landed_posts
from ebbtide.streaming.panel_store import PanelStore


def start_panel_stream(spark: SparkSession, landing: str, source_files: DataFrame,
                       store_path: str, checkpoint: str, with_alerts: bool = False,
                       files_per_batch: int = 8) -> StreamingQuery:
    """Merge every landed file into the stored panel, then stop (available-now)."""
    store = PanelStore(spark, store_path)
    return (landed_posts(spark, landing, files_per_batch).writeStream
            .foreachBatch(lambda df, bid: store.merge(df, source_files, bid, with_alerts))
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start())
