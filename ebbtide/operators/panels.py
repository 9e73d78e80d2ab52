"""Weekly and monthly engagement panels from raw post rows.

The post table is reduced before anything is joined to it: every map task
aggregates its rows per (file, community, period, bot-flag state), so the
shuffle and every later join carry partial sums, never posts.  Per-file rules
(bot filter, absent-column defaults, community fallback to the file stem) are
applied on those partials, which are additive, and a second aggregation
merges files into one row per community and period.  A community with a
tenth of all rows is split over hundreds of periods and files, and partial
aggregation flattens it before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.plans.joins import broadcast_if_bounded
from ebbtide.schema import MONTHLY_PANEL_COLUMNS, WEEKLY_PANEL_COLUMNS
from ebbtide.sources.crawl import file_layouts

# Summed metrics: (output name, source column).  Means use the same sums.
_SUMMED = ["num_comments", "score", "upvote_ratio", "num_awards", "num_crossposts",
           "subscribers"]


def period_start(ts, grain: str):
    """First day (UTC) of the Monday-based week or calendar month of ``ts``,
    whatever the session's time zone."""
    day = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.trunc(F.date_from_unix_date(day), grain)


def file_partials(posts: DataFrame, grain: str = "week", metrics: list[str] = _SUMMED,
                  by: tuple[str, ...] = ()) -> DataFrame:
    """Sums and counts of post rows per file, raw community, period and whether
    the bot flag is missing (and per ``by``).  No header is needed yet."""
    # Known bots are dropped at the scan; rows with an unknown flag are kept
    # until the header says whether the column exists.
    rows = posts.filter(F.col("is_bot").isNull() | ~F.col("is_bot"))
    aggs = [F.count(F.lit(1)).alias("n_rows"), F.count("id").alias("n_ids"),
            F.count_if(F.col("is_nsfw")).alias("n_nsfw")]
    for m in metrics:
        aggs += [F.sum(m).alias(f"s_{m}"), F.count(m).alias(f"c_{m}")]
    return rows.groupBy(
        "source_file", *by, "community",
        period_start(F.col("created_utc"), grain).alias("period"),
        F.col("is_bot").isNull().alias("bot_unknown"),
    ).agg(*aggs)


def panel_state(posts: DataFrame, source_files: DataFrame, grain: str = "week",
                monthly_rules: bool = False) -> DataFrame:
    """Additive per-(community, period) state: id counts, metric sums and
    non-null counts, nsfw counts, after all per-file rules.

    Every rule is decided within one file, so incremental jobs keep the partial
    sums of each file and work out the state of some communities from them.
    """
    partial = file_partials(posts, grain, _metrics(monthly_rules))
    return state_of_partials(partial, source_files, monthly_rules)


def state_of_partials(partial: DataFrame, source_files: DataFrame, monthly_rules: bool = False
                      ) -> DataFrame:
    """Panel state from the rows of ``file_partials``, by the headers of their files.

    A file without any community name belongs to the community of its file
    name.  If ``partial`` does not hold all rows of its files, it must say so
    for the whole file: ``named_flagged`` and ``named_unflagged`` are true if a
    row with, or without, a bot flag names a community.
    """
    metrics = _metrics(monthly_rules)
    layouts = file_layouts(source_files).filter(
        "monthly_usable" if monthly_rules else "accepted")
    layouts = broadcast_if_bounded(
        layouts.select("file_path", "stem", "has_is_bot", "has_community",
                       *[f"has_{m}" for m in metrics]),
        source_files.count())
    kept = (partial.join(layouts, partial.source_file == layouts.file_path, "inner")
            .filter(~F.col("bot_unknown") | ~F.col("has_is_bot")))
    if "named_flagged" in partial.columns:
        named = F.col("named_flagged") | (F.col("named_unflagged") & ~F.col("has_is_bot"))
    else:
        named = F.max(F.col("community").isNotNull()).over(Window.partitionBy("source_file"))
    resolved = kept.withColumn(
        "community",
        F.when(~F.col("has_community") | ~named, F.col("stem"))
        .otherwise(F.col("community")))
    resolved = resolved.filter(F.col("community").isNotNull() & F.col("period").isNotNull())
    # An absent column is 0 in every row of its file: the sum stays 0 and every
    # row counts towards the mean.
    eff = {}
    for m in metrics:
        eff[f"s_{m}"] = F.when(F.col(f"has_{m}"), F.coalesce(F.col(f"s_{m}"), F.lit(0))) \
            .otherwise(F.lit(0))
        eff[f"c_{m}"] = F.when(F.col(f"has_{m}"), F.col(f"c_{m}")).otherwise(F.col("n_rows"))
    resolved = resolved.withColumns(eff)
    return resolved.groupBy("community", "period").agg(
        *[F.sum(c).alias(c) for c in _state_columns(metrics)])


def _metrics(monthly_rules: bool) -> list[str]:
    return _SUMMED if not monthly_rules else ["num_comments", "score", "upvote_ratio"]


def _state_columns(metrics: list[str]) -> list[str]:
    return ["n_ids", "n_nsfw"] + [f"{k}_{m}" for m in metrics for k in ("s", "c")]


def panel_from_state(state: DataFrame, grain: str = "week", monthly_rules: bool = False
                     ) -> DataFrame:
    """Panel metrics from a state: totals are sums, means are sum / count."""
    def mean(m):
        return F.try_divide(F.col(f"s_{m}").cast("double"), F.col(f"c_{m}"))

    period_col = "year_month" if grain == "month" else "year_week"
    out = state.select(
        "community", F.col("period").alias(period_col),
        F.col("n_ids").alias("post_count"),
        F.col("s_num_comments").alias("total_comments"),
        mean("num_comments").alias("avg_comments_per_post"),
        F.col("s_score").alias("total_score"),
        mean("score").alias("avg_score"),
        mean("upvote_ratio").alias("avg_upvote_ratio"),
        *([F.col("s_num_awards").alias("total_awards"),
           F.col("s_num_crossposts").alias("total_crossposts"),
           mean("subscribers").alias("avg_subscribers")] if not monthly_rules else []),
        F.col("n_nsfw").alias("nsfw_count"),
    )
    cols = MONTHLY_PANEL_COLUMNS if monthly_rules else WEEKLY_PANEL_COLUMNS
    return out.select(*cols)


def period_panel(posts: DataFrame, source_files: DataFrame, grain: str = "week",
                 monthly_rules: bool = False) -> DataFrame:
    """Engagement metrics per community and period.

    ``grain`` is ``"week"`` (Monday-based) or ``"month"``.  With
    ``monthly_rules`` a file must also carry the four monthly metric columns;
    otherwise an absent metric column counts as 0 (false) in its rows.
    """
    return panel_from_state(panel_state(posts, source_files, grain, monthly_rules),
                            grain, monthly_rules)


def weekly_panel(posts: DataFrame, source_files: DataFrame) -> DataFrame:
    """Ten engagement metrics per community and Monday-based week, bots dropped."""
    return period_panel(posts, source_files, "week")


def monthly_panel(posts: DataFrame, source_files: DataFrame) -> DataFrame:
    """Seven engagement metrics per community and calendar month."""
    return period_panel(posts, source_files, "month", monthly_rules=True)


def _panel_ctes(grain: str, monthly: bool) -> str:
    metrics = ["num_comments", "score", "upvote_ratio"] + (
        [] if monthly else ["num_awards", "num_crossposts", "subscribers"])
    accept = ("list_contains(header, 'id') AND list_contains(header, 'created_utc')"
              + ("".join(f" AND list_contains(header, '{m}')"
                         for m in ["num_comments", "score", "upvote_ratio", "is_nsfw"])
                 if monthly else ""))
    flags = ",\n           ".join(f"list_contains(header, '{m}') AS has_{m}"
                                   for m in metrics + ["is_bot", "community", "is_nsfw"])
    vals = ",\n           ".join(f"CASE WHEN k.has_{m} THEN k.{m} ELSE 0 END AS {m}"
                                  for m in metrics)
    period = "year_month" if monthly else "year_week"
    extra = ("" if monthly else """
         CAST(coalesce(sum(num_awards), 0) AS BIGINT) AS total_awards,
         CAST(coalesce(sum(num_crossposts), 0) AS BIGINT) AS total_crossposts,
         avg(subscribers) AS avg_subscribers,""")
    return f"""
files AS (
    SELECT file_path,
           regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS stem,
           {flags}
    FROM source_files
    WHERE NOT contains(file_path, 'tracked_communities_list') AND {accept}
),
kept AS (
    SELECT p.*, f.* EXCLUDE (file_path)
    FROM posts p JOIN files f ON p.source_file = f.file_path
    WHERE NOT f.has_is_bot OR p.is_bot = false
),
named AS (SELECT source_file, count(community) AS n FROM kept GROUP BY source_file),
resolved AS (
    SELECT CASE WHEN NOT k.has_community OR n.n = 0 THEN k.stem ELSE k.community END
               AS community,
           CAST(date_trunc('{grain}', k.created_utc AT TIME ZONE 'UTC') AS DATE) AS {period},
           k.id,
           CASE WHEN k.has_is_nsfw THEN k.is_nsfw ELSE false END AS is_nsfw,
           {vals}
    FROM kept k JOIN named n ON k.source_file = n.source_file
    WHERE k.created_utc IS NOT NULL
),
panel AS (
    SELECT community, {period},
           count(id) AS post_count,
           CAST(coalesce(sum(num_comments), 0) AS BIGINT) AS total_comments,
           avg(num_comments) AS avg_comments_per_post,
           CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score,
           avg(score) AS avg_score,
           avg(upvote_ratio) AS avg_upvote_ratio,{extra}
           count(*) FILTER (WHERE is_nsfw) AS nsfw_count
    FROM resolved WHERE community IS NOT NULL
    GROUP BY community, {period}
)"""


# DuckDB reference SQL over the raw tables (posts, source_files).
WEEKLY_PANEL_CTES = _panel_ctes("week", monthly=False)
WEEKLY_PANEL_SQL = f"WITH {WEEKLY_PANEL_CTES}\nSELECT * FROM panel"
MONTHLY_PANEL_SQL = f"WITH {_panel_ctes('month', monthly=True)}\nSELECT * FROM panel"
