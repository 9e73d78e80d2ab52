"""A stored weekly panel that new crawl files are merged into.

The store keeps partial sums of each crawl file (counts and sums per raw
community and week) in buckets of the community that they may belong to, a
ledger of files, and the panel state of each bucket.  A merge reads posts only
to add their partial sums.  It then works out anew the state of the buckets
that its files touch, from the partial sums of those buckets alone, and leaves
all other buckets as they are.

The ledger makes the result independent of how files arrive: parts of a file
add up over merges, a second copy of a file adds nothing, and a file whose
header is not known yet waits and enters with the merge that brings it.  A new
state never overwrites an old one, it only replaces it once its merge is
complete, so a merge can stop at any point and run again with the same id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbtide.operators import collapse
from ebbtide.operators.panels import file_partials, panel_from_state, state_of_partials
from ebbtide.sources.crawl import post_files, stem_of
from ebbtide.streaming.batches import BatchLog
from ebbtide.streaming.ingest import COPY

BUCKETS = 64

_SUMS = ", ".join(f"s_{name} {kind}, c_{name} bigint" for name, kind in [
    ("num_comments", "bigint"), ("score", "bigint"), ("upvote_ratio", "double"),
    ("num_awards", "bigint"), ("num_crossposts", "bigint"), ("subscribers", "bigint")])
_PARTS = (f"source_file string, {COPY} string, community string, period date, "
          f"bot_unknown boolean, n_rows bigint, n_ids bigint, n_nsfw bigint, {_SUMS}, bucket int")
_FILES = (f"source_file string, {COPY} string, header array<string>, named_flagged boolean, "
          "named_unflagged boolean, buckets array<int>, merge_id bigint")
_STATE = f"community string, period date, n_ids bigint, n_nsfw bigint, {_SUMS}, bucket int"
_ALERTS = ("community string, year_week date, engagement bigint, historical_peak bigint, "
           "rolling_avg double, bucket int")


def bucket_of(community) -> "F.Column":
    return F.pmod(F.xxhash64(community), F.lit(BUCKETS)).cast("int")


class PanelStore:
    """Panel state, file ledger and collapse alerts under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.log = BatchLog(spark, path)

    # ---------------------------------------------------------------- reads
    def files(self, attempts: list[str] | None = None) -> DataFrame:
        """The latest ledger entry of each crawl file seen so far."""
        attempts = list(self.log.committed().values()) if attempts is None else attempts
        entries = self.log.read("files", _FILES, attempts).drop("attempt")
        return (entries.groupBy("source_file")
                .agg(F.max_by(F.struct(*entries.columns), "merge_id").alias("entry"))
                .select("entry.*"))

    def _current(self, table: str, schema: str) -> DataFrame:
        """Rows of each bucket from the last merge that touched it."""
        done = self.log.committed()
        entries = self.log.read("files", _FILES, list(done.values())).where("header IS NOT NULL")
        latest = (entries.select(F.explode("buckets").alias("bucket"), "merge_id")
                  .groupBy("bucket").agg(F.max("merge_id").alias("merge_id"))).collect()
        buckets: dict[str, list[int]] = {}
        for bucket, merge_id in latest:  # at most BUCKETS rows
            buckets.setdefault(done[merge_id], []).append(bucket)
        wanted = [(F.col("attempt") == a) & F.col("bucket").isin(b) for a, b in buckets.items()]
        return (self.log.read(table, schema, list(buckets))
                .where(reduce(lambda a, b: a | b, wanted, F.lit(False))).drop("attempt"))

    def state(self) -> DataFrame:
        return self._current("state", _STATE)

    def panel(self) -> DataFrame:
        """The weekly panel of everything merged so far."""
        return panel_from_state(self.state())

    def alerts(self) -> DataFrame:
        """Current collapse onsets, if all merges were made ``with_alerts``."""
        return self._current("alerts", _ALERTS).drop("bucket")

    # ---------------------------------------------------------------- writes
    def merge(self, posts: DataFrame, source_files: DataFrame, merge_id: int,
              with_alerts: bool = False) -> list[int]:
        """Add post rows and file headers; returns the buckets worked out anew.

        ``posts`` are rows of any crawl files.  If they have no column
        ``landed_copy``, each merge counts as one copy of its files, so files
        of an earlier merge add nothing.  ``source_files`` may hold headers of
        these or of earlier rows.  Merge ids must increase from one merge to
        the next, and a merge id that is complete does nothing again.
        """
        done = self.log.committed()
        if merge_id in done:
            return []
        attempt = self.log.attempt(merge_id)
        before, now = list(done.values()), [*done.values(), attempt]
        if COPY not in posts.columns:
            posts = posts.withColumn(COPY, F.lit(f"merge {merge_id}"))
        target = F.coalesce("community", stem_of(F.col("source_file")))
        parts = file_partials(posts, by=(COPY,)).withColumn("bucket", bucket_of(target))
        # Partial sums are per file and week, not per post, so one task can
        # gather a bucket, which keeps the store from filling with small files.
        self.log.write(parts.repartition("bucket"), "parts", attempt, "bucket")

        entries = self._changed_files(attempt, before, source_files)
        self.log.write(entries.withColumn("merge_id", F.lit(merge_id).cast("long")),
                       "files", attempt)
        touched = sorted(r[0] for r in self.log.read("files", _FILES, [attempt])
                         .where("header IS NOT NULL")
                         .select(F.explode("buckets")).distinct().collect())
        if touched:
            self._write_state(touched, now, attempt)
            if with_alerts:
                self._write_alerts(attempt)
        self.log.commit(attempt)
        return touched

    def _changed_files(self, attempt: str, before: list[str], source_files: DataFrame) -> DataFrame:
        """New ledger entries: files with new rows, and files that waited for
        their header.  The first copy of a file stays its copy."""
        named = F.col("community").isNotNull()
        known = self.files(before).drop("merge_id")
        first = F.coalesce("known_copy", F.min(COPY).over(Window.partitionBy("source_file")))
        landed = (self.log.read("parts", _PARTS, [attempt]).groupBy("source_file", COPY)
                  .agg(F.max(named & ~F.col("bot_unknown")).alias("named_flagged"),
                       F.max(named & F.col("bot_unknown")).alias("named_unflagged"),
                       F.collect_set("bucket").alias("buckets"))
                  .join(known.select("source_file", F.col(COPY).alias("known_copy")),
                        "source_file", "left")
                  .withColumn("first", first).where(F.col(COPY) == F.col("first"))
                  .drop("first", "known_copy")
                  .withColumns({"header": F.lit(None).cast("array<string>"), "new": F.lit(True)}))
        headers = (post_files(source_files).groupBy(F.col("file_path").alias("source_file"))
                   .agg(F.min("header").alias("new_header")))
        return (landed.unionByName(known.withColumn("new", F.lit(False)))
                .groupBy("source_file", COPY)
                .agg(F.max("header").alias("header"), F.max("new").alias("new"),
                     F.max("named_flagged").alias("named_flagged"),
                     F.max("named_unflagged").alias("named_unflagged"),
                     F.array_distinct(F.flatten(F.collect_list("buckets"))).alias("buckets"))
                .join(headers, "source_file", "left")
                .where(F.col("new") | (F.col("header").isNull() & F.col("new_header").isNotNull()))
                .withColumn("header", F.coalesce("header", "new_header"))
                .drop("new", "new_header"))

    def _write_state(self, buckets: list[int], attempts: list[str], attempt: str) -> None:
        files = self.files(attempts).where("header IS NOT NULL")
        parts = (self.log.read("parts", _PARTS, attempts).where(F.col("bucket").isin(buckets))
                 .join(files.select("source_file", COPY, "named_flagged", "named_unflagged"),
                       ["source_file", COPY]))
        headers = files.select(F.col("source_file").alias("file_path"), "header")
        state = state_of_partials(parts, headers).withColumn("bucket", bucket_of(F.col("community")))
        self.log.write(state.repartition("bucket"), "state", attempt, "bucket")

    def _write_alerts(self, attempt: str) -> None:
        """Collapse onsets of every community in the buckets of ``attempt``.

        A late post can change any later flag of its community, so its whole
        history is labelled again, which retracts or moves revised alerts.
        """
        panel = panel_from_state(self.log.read("state", _STATE, [attempt]))
        onsets = collapse_onsets(collapse.collapse_labels(panel))
        self.log.write(onsets.withColumn("bucket", bucket_of(F.col("community")))
                       .repartition("bucket"), "alerts", attempt, "bucket")


def collapse_onsets(flags: DataFrame) -> DataFrame:
    """Rows that enter a collapsed state: flagged, with the previous row of the
    community unflagged or absent."""
    prev = F.lag("is_collapsed").over(collapse.by_community())
    return (flags.withColumn("_prev", prev)
            .filter((F.col("is_collapsed") == 1) & F.coalesce(F.col("_prev") == 0, F.lit(True)))
            .select("community", "year_week", "engagement", "historical_peak", "rolling_avg"))


def _onsets_sql() -> str:
    from ebbtide.operators.collapse import FLAGS_CTES
    return f"""WITH {FLAGS_CTES},
prev AS (
    SELECT *, lag(is_collapsed) OVER (PARTITION BY community ORDER BY year_week) AS p
    FROM flags
)
SELECT community, year_week, engagement, historical_peak, rolling_avg
FROM prev WHERE is_collapsed = 1 AND (p IS NULL OR p = 0)"""


# DuckDB reference SQL: collapse onsets over the whole weekly panel.
COLLAPSE_ONSETS_SQL = _onsets_sql()
