"""Crawl-file layouts, file acceptance and the conformed post table.

Every crawl file has its own header.  A column missing from a header is null
in all rows of that file, so the header (in ``source_files``), not the null,
decides whether a value is absent.  All per-file decisions here are computed
on the small ``source_files`` table or on per-file aggregates, and joined back
to post rows only through size-checked broadcasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.plans.joins import broadcast_if_bounded
from ebbtide.schema import HEADER_COLUMNS, LIST_FILE_MARKER, POST_COLUMNS, REQUIRED_COLUMNS


def stem_of(path: Column) -> Column:
    """Base name of a path without a final ``.csv``, case and spaces kept."""
    base = F.regexp_extract(path, r"([^/]*)$", 1)
    return F.regexp_replace(base, r"\.csv$", "")


def has_column(name: str) -> Column:
    return F.array_contains(F.col("header"), F.lit(name))


def post_files(source_files: DataFrame) -> DataFrame:
    """Crawl files that hold posts (the tracked-community list is not one)."""
    return source_files.filter(~F.col("file_path").contains(LIST_FILE_MARKER))


def file_layouts(source_files: DataFrame) -> DataFrame:
    """One row per post file: its stem, a ``has_<col>`` flag per column, and
    which jobs may use it."""
    flags = {f"has_{c}": has_column(c) for c in HEADER_COLUMNS}
    missing = F.filter(
        F.array(*[F.lit(c) for c in REQUIRED_COLUMNS]),
        lambda c: ~F.array_contains(F.col("header"), c))
    out = (post_files(source_files)
           .select("file_path", "header", stem_of(F.col("file_path")).alias("stem"))
           .withColumns(flags)
           .withColumn("missing", missing))
    accepted = F.size("missing") == 0
    return out.withColumns({
        "accepted": accepted,
        "monthly_usable": accepted & F.col("has_num_comments") & F.col("has_score")
        & F.col("has_upvote_ratio") & F.col("has_is_nsfw"),
        "text_column": F.when(F.col("has_body"), F.lit("body"))
        .when(F.col("has_title"), F.lit("title")),
    })


def ingest_report(posts: DataFrame, source_files: DataFrame) -> DataFrame:
    """Per post file: rows, missing required columns, status and usability.

    Row counts are a partial aggregate over ``source_file`` (one small row per
    file leaves each map task), so the post table is never joined.
    """
    counts = posts.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count"))
    layouts = file_layouts(source_files)
    return (layouts.join(counts, layouts.file_path == counts.source_file, "left")
            .select(
                "file_path", "stem",
                F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
                F.when(F.col("accepted"), F.lit("accepted"))
                .otherwise(F.lit("rejected")).alias("status"),
                "missing", "monthly_usable", "text_column"))


def community_fallback(posts: DataFrame, layouts: DataFrame, rows: DataFrame | None = None
                       ) -> DataFrame:
    """Per file: ``use_stem`` is true when the header lacks ``community`` or
    every considered row of the file has a null community.

    ``rows`` are the post rows the decision is taken over (all rows of the
    file by default; the panels pass the rows left after the bot filter).
    """
    rows = posts if rows is None else rows
    named = rows.groupBy("source_file").agg(F.count("community").alias("named_rows"))
    return (layouts.join(named, layouts.file_path == named.source_file, "left")
            .select("file_path", "stem", *[c for c in layouts.columns
                                           if c.startswith("has_") or c in (
                                               "accepted", "monthly_usable", "text_column")],
                    (~F.col("has_community")
                     | (F.coalesce("named_rows", F.lit(0)) == 0)).alias("use_stem")))


def conformed_posts(posts: DataFrame, source_files: DataFrame) -> DataFrame:
    """Post rows of accepted files with the community resolved per file.

    Rows of rejected files and of the list file are dropped; repeated rows
    all stay; nothing is trimmed or case-folded.
    """
    layouts = file_layouts(source_files).filter("accepted")
    per_file = community_fallback(posts, layouts).select("file_path", "stem", "use_stem")
    per_file = broadcast_if_bounded(per_file, source_files.count())
    joined = posts.join(per_file, posts.source_file == per_file.file_path, "inner")
    return joined.select(*[
        F.when(F.col("use_stem"), F.col("stem")).otherwise(F.col("community")).alias(c)
        if c == "community" else posts[c]
        for c in POST_COLUMNS])


def text_files(source_files: DataFrame) -> DataFrame:
    """Post files usable by the text path: a ``created_utc`` column and a body
    or title column."""
    return (file_layouts(source_files)
            .filter(F.col("has_created_utc") & F.col("text_column").isNotNull()))



# DuckDB reference SQL over the raw tables (posts, source_files).
_LAYOUT_CTE = """layouts AS (
    SELECT file_path, header,
           regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS stem,
           list_filter(['id', 'created_utc'], lambda c: NOT list_contains(header, c)) AS missing
    FROM source_files
    WHERE NOT contains(file_path, 'tracked_communities_list')
)"""

INGEST_REPORT_SQL = f"""WITH {_LAYOUT_CTE},
counts AS (SELECT source_file, count(*) AS n FROM posts GROUP BY source_file)
SELECT l.file_path, l.stem, CAST(coalesce(c.n, 0) AS BIGINT) AS row_count,
       CASE WHEN len(l.missing) = 0 THEN 'accepted' ELSE 'rejected' END AS status,
       l.missing,
       len(l.missing) = 0 AND list_contains(l.header, 'num_comments')
           AND list_contains(l.header, 'score') AND list_contains(l.header, 'upvote_ratio')
           AND list_contains(l.header, 'is_nsfw') AS monthly_usable,
       CASE WHEN list_contains(l.header, 'body') THEN 'body'
            WHEN list_contains(l.header, 'title') THEN 'title' END AS text_column
FROM layouts l LEFT JOIN counts c ON l.file_path = c.source_file"""

INGEST_POSTS_SQL = f"""WITH {_LAYOUT_CTE},
named AS (SELECT source_file, count(community) AS n FROM posts GROUP BY source_file)
SELECT p.id, p.created_utc,
       CASE WHEN NOT list_contains(l.header, 'community') OR n.n = 0 THEN l.stem
            ELSE p.community END AS community,
       p.is_bot, p.title, p.body, p.num_comments, p.score, p.upvote_ratio, p.is_nsfw,
       p.num_awards, p.num_crossposts, p.subscribers, p.retrieved_utc, p.source_file
FROM posts p JOIN layouts l ON p.source_file = l.file_path
JOIN named n ON p.source_file = n.source_file
WHERE len(l.missing) = 0"""
