"""Text signals per community-week: eligible texts, samples, toxicity and
topic drift.

Post texts, label scores and embeddings are all post-sized and linked only by
post id, so the lookups are shuffle joins on id.  Rows without an id cannot
match and are routed around the join (``lookup_by_id``) instead of piling up
in one null-key partition.  Weekly means are partial aggregates; vector means
use MLlib's ``Summarizer`` so a hot community-week is reduced map-side.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ebbtide.functions.scores import (MULTI_LABEL_MODEL, SENTIMENT_MODEL, multi_label_toxicity,
                                      sentiment_toxicity)
from ebbtide.functions.text import WORD_PATTERN, first_words, word_count
from ebbtide.functions.vectors import cosine_drift
from ebbtide.operators.collapse import FLAGS_CTES, by_community, state_name
from ebbtide.operators.panels import period_start
from ebbtide.plans.joins import broadcast_if_bounded, join_weeks
from ebbtide.schema import KEYS
from ebbtide.sources.crawl import community_fallback, text_files


def eligible_texts(posts: DataFrame, source_files: DataFrame, longer_than: int = 10
                   ) -> DataFrame:
    """Each post's text (body, else title when the file has no body column)
    when it is longer than ``longer_than`` characters.  Bots are kept and the
    community is resolved per file over all its rows."""
    layouts = text_files(source_files)
    per_file = community_fallback(posts, layouts).select(
        "file_path", "stem", "use_stem", "text_column")
    per_file = broadcast_if_bounded(per_file, source_files.count())
    df = posts.select("id", "created_utc", "community", "title", "body", "source_file") \
        .join(per_file, F.col("source_file") == F.col("file_path"))
    text = F.when(F.col("text_column") == "body", F.col("body")).otherwise(F.col("title"))
    community = F.when(F.col("use_stem"), F.col("stem")).otherwise(F.col("community"))
    df = df.select("source_file", "id", community.alias("community"),
                   period_start(F.col("created_utc"), "week").alias("year_week"),
                   text.alias("text"))
    return df.filter(F.col("year_week").isNotNull() & F.col("community").isNotNull()
                     & F.col("text").isNotNull() & (F.length("text") > longer_than))


def truncated_texts(eligible: DataFrame, max_words: int = 400) -> DataFrame:
    """Word count and the first ``max_words`` words joined by single spaces."""
    return eligible.select("id", "community", "year_week",
                           word_count(F.col("text")).cast("int").alias("word_count"),
                           first_words(F.col("text"), max_words).alias("text"))


def sample_per_week(eligible: DataFrame, n: int = 100, seed: int = 42) -> DataFrame:
    """At most ``n`` rows per community-week, chosen by a seeded hash.

    The order key depends only on row values, so the choice does not depend
    on partitioning; identical rows are interchangeable.  ``row_number <= n``
    plans as a per-partition group limit before the shuffle, so a hot
    community-week sends at most ``n`` rows per map task.  Texts are hashed
    before it, so a caller that drops them shuffles none.
    """
    order = {name: F.xxhash64(F.lit(start), "id", "text", "source_file")
             for name, start in (("_key", seed), ("_tie", ~seed))}
    w = Window.partitionBy(*KEYS).orderBy(*order)
    return (eligible.withColumns(order).withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= n).drop("_rn", *order))


def text_keys(eligible: DataFrame) -> DataFrame:
    """Id and week of each text, with the number of rows that share both
    (``copies``).  Texts without an id become one row per community-week."""
    return eligible.groupBy("id", *KEYS).agg(F.count(F.lit(1)).alias("copies"))


def _keys_of(texts: DataFrame) -> DataFrame:
    """``texts`` as they are if they come from ``text_keys``, else one copy each."""
    copies = F.col("copies") if "copies" in texts.columns else F.lit(1)
    return texts.select("id", *KEYS, copies.alias("copies"))


def post_toxicity(post_scores: DataFrame) -> DataFrame:
    """Multi-label toxicity per distinct post id (copies are equal)."""
    return (post_scores.filter(F.col("model") == MULTI_LABEL_MODEL)
            .groupBy("id").agg(F.max(multi_label_toxicity(F.col("scores"))).alias("toxicity")))


def post_toxicity_sentiment(post_scores: DataFrame) -> DataFrame:
    """Sentiment-model fallback: the NEGATIVE probability, else 0."""
    return (post_scores.filter(F.col("model") == SENTIMENT_MODEL)
            .groupBy("id").agg(F.max(sentiment_toxicity(F.col("scores"))).alias("toxicity")))


def post_vectors_by_id(post_vectors: DataFrame) -> DataFrame:
    """One non-null embedding per id (copies are equal)."""
    return (post_vectors.filter(F.col("embedding").isNotNull())
            .dropDuplicates(["id"]).select("id", "embedding"))


def lookup_by_id(rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
    """Join ``table`` on ``id``; rows with a null id skip the shuffle join."""
    keyed = rows.filter(F.col("id").isNotNull()).join(table, "id", how)
    if how == "inner":
        return keyed
    extra = [c for c in table.columns if c != "id"]
    unkeyed = rows.filter(F.col("id").isNull()).select(
        *rows.columns, *[F.lit(None).cast(table.schema[c].dataType).alias(c) for c in extra])
    return keyed.unionByName(unkeyed)


def weekly_toxicity(texts: DataFrame, toxicity: DataFrame) -> DataFrame:
    """Mean toxicity of the texts of each community-week (0 for unscored ones).

    ``texts`` are eligible texts or their ``text_keys``.
    """
    scored = lookup_by_id(_keys_of(texts), toxicity)
    total = F.sum(F.coalesce("toxicity", F.lit(0.0)) * F.col("copies"))
    return scored.groupBy(*KEYS).agg(
        (total / F.sum("copies")).alias("avg_toxicity"), F.sum("copies").alias("text_count"))


def weekly_centroids(texts: DataFrame, vectors: DataFrame) -> DataFrame:
    """Element-wise mean embedding of each community-week's texts with a vector.

    ``texts`` are eligible texts or their ``text_keys``.
    """
    joined = lookup_by_id(_keys_of(texts), vectors, "inner")
    return (joined.groupBy(*KEYS)
            .agg(Summarizer.mean(array_to_vector("embedding"), F.col("copies").cast("double")).alias("_c"),
                 F.sum("copies").alias("vector_count"))
            .select(*KEYS, vector_to_array("_c").alias("centroid"), "vector_count"))


def topic_drift(weeks: DataFrame, centroids: DataFrame) -> DataFrame:
    """Drift of each week's centroid from the latest earlier week with one.

    ``weeks`` holds the (community, year_week) keys to report.  A week without
    a centroid gets 0 and does not replace the reference centroid.
    """
    df = join_weeks(weeks.select(*KEYS).distinct(), centroids.select(*KEYS, "centroid"), "left")
    prev = F.last("centroid", ignorenulls=True).over(
        by_community().rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("_prev", prev)
    drift = F.when(F.col("centroid").isNull() | F.col("_prev").isNull(), F.lit(0.0)) \
        .otherwise(cosine_drift(F.col("centroid"), F.col("_prev")))
    return df.select(*KEYS, drift.alias("topic_drift"))


def weekly_text_features(sampled: DataFrame, toxicity: DataFrame, vectors: DataFrame
                         ) -> DataFrame:
    """Mean toxicity and topic drift over the sampled rows of each week."""
    tox = weekly_toxicity(sampled, toxicity)
    drift = topic_drift(tox, weekly_centroids(sampled, vectors))
    return join_weeks(tox, drift).select(*KEYS, "avg_toxicity", "topic_drift")


def enrich_panel(panel: DataFrame, text: DataFrame | None = None) -> DataFrame:
    """Left-join the weekly text signals onto the panel; 0.0 where missing."""
    if text is None:
        return panel
    cols = ["avg_toxicity", "topic_drift"]
    return (join_weeks(panel, text.select(*KEYS, *cols), "left")
            .fillna(0.0, subset=cols)
            .select(*panel.columns, *cols))


def state_text_profile(flags: DataFrame, toxicity: DataFrame, drift: DataFrame) -> DataFrame:
    """Rows, mean toxicity and mean drift per collapse state over all texts."""
    df = join_weeks(flags.select(*KEYS, "is_collapsed"), toxicity.select(*KEYS, "avg_toxicity"), "left")
    df = join_weeks(df, drift.select(*KEYS, "topic_drift"), "left")
    return df.groupBy("is_collapsed").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.avg(F.coalesce("avg_toxicity", F.lit(0.0))).alias("mean_toxicity"),
        F.avg(F.coalesce("topic_drift", F.lit(0.0))).alias("mean_drift"),
    ).select(state_name(F.col("is_collapsed")).alias("state"), "row_count",
             "mean_toxicity", "mean_drift")


# DuckDB reference SQL over the raw tables.
ELIGIBLE_CTES = """text_layouts AS (
    SELECT file_path,
           regexp_replace(regexp_extract(file_path, '([^/]*)$', 1), '\\.csv$', '') AS stem,
           list_contains(header, 'community') AS has_community,
           CASE WHEN list_contains(header, 'body') THEN 'body'
                WHEN list_contains(header, 'title') THEN 'title' END AS text_column
    FROM source_files
    WHERE NOT contains(file_path, 'tracked_communities_list')
      AND list_contains(header, 'created_utc')
      AND (list_contains(header, 'body') OR list_contains(header, 'title'))
),
text_named AS (SELECT source_file, count(community) AS n FROM posts GROUP BY source_file),
eligible AS (
    SELECT * FROM (
        SELECT p.source_file, p.id,
               CASE WHEN NOT l.has_community OR n.n = 0 THEN l.stem ELSE p.community END
                   AS community,
               CAST(date_trunc('week', p.created_utc AT TIME ZONE 'UTC') AS DATE) AS year_week,
               CASE WHEN l.text_column = 'body' THEN p.body ELSE p.title END AS text
        FROM posts p JOIN text_layouts l ON p.source_file = l.file_path
        JOIN text_named n ON p.source_file = n.source_file)
    WHERE year_week IS NOT NULL AND community IS NOT NULL AND text IS NOT NULL
      AND length(text) > 10
),
tox AS (
    SELECT id, max(coalesce(list_sum(list_transform(
               list_filter(scores, lambda x: x.label IN ('toxic', 'severe_toxic', 'insult')
                                              AND x.score IS NOT NULL),
               lambda x: x.score)), 0.0)) AS toxicity
    FROM post_scores WHERE model = 'tox-multi-6' GROUP BY id
),
sentiment AS (
    SELECT id, max(coalesce(list_filter(scores, lambda x: x.label = 'NEGATIVE')[1].score, 0.0))
               AS toxicity
    FROM post_scores WHERE model = 'sentiment-2' GROUP BY id
),
weekly_tox AS (
    SELECT e.community, e.year_week, avg(coalesce(t.toxicity, 0.0)) AS avg_toxicity,
           count(*) AS text_count
    FROM eligible e LEFT JOIN tox t ON e.id = t.id
    GROUP BY e.community, e.year_week
),
vecs AS (
    SELECT id, any_value(embedding) AS embedding FROM post_vectors
    WHERE embedding IS NOT NULL GROUP BY id
),
vec_rows AS (
    SELECT row_number() OVER () AS rid, e.community, e.year_week, v.embedding
    FROM eligible e JOIN vecs v ON e.id = v.id
),
vec_items AS (
    SELECT rid, community, year_week, unnest(embedding) AS v,
           generate_subscripts(embedding, 1) AS i
    FROM vec_rows
),
centroid_parts AS (
    SELECT community, year_week, i, avg(CAST(v AS DOUBLE)) AS m
    FROM vec_items GROUP BY community, year_week, i
),
centroids AS (
    SELECT c.community, c.year_week, list(c.m ORDER BY c.i) AS centroid, v.n AS vector_count
    FROM centroid_parts c JOIN (
        SELECT community, year_week, count(*) AS n FROM vec_rows GROUP BY community, year_week) v
    ON c.community = v.community AND c.year_week = v.year_week
    GROUP BY c.community, c.year_week, v.n
),
drift_base AS (
    SELECT w.community, w.year_week, c.centroid,
           last_value(c.centroid IGNORE NULLS) OVER (PARTITION BY w.community
               ORDER BY w.year_week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
    FROM weekly_tox w LEFT JOIN centroids c
      ON w.community = c.community AND w.year_week = c.year_week
),
drift AS (
    SELECT community, year_week,
           CASE WHEN centroid IS NULL OR prev IS NULL THEN 0.0
                ELSE 1 - list_inner_product(centroid, prev)
                     / (sqrt(list_inner_product(centroid, centroid))
                        * sqrt(list_inner_product(prev, prev)) + 1e-10) END AS topic_drift
    FROM drift_base
)"""

ELIGIBLE_TEXTS_SQL = f"WITH {ELIGIBLE_CTES}\nSELECT source_file, id, community, year_week, text FROM eligible"

TRUNCATED_TEXTS_SQL = f"""WITH {ELIGIBLE_CTES}
SELECT id, community, year_week,
       CAST(len(regexp_extract_all(text, '{WORD_PATTERN}')) AS INTEGER) AS word_count,
       array_to_string(regexp_extract_all(text, '{WORD_PATTERN}')[1:400], ' ') AS text
FROM eligible"""

POST_TOXICITY_SQL = f"WITH {ELIGIBLE_CTES}\nSELECT id, toxicity FROM tox"
POST_TOXICITY_SENTIMENT_SQL = f"WITH {ELIGIBLE_CTES}\nSELECT id, toxicity FROM sentiment"
WEEKLY_TOXICITY_SQL = f"WITH {ELIGIBLE_CTES}\nSELECT * FROM weekly_tox"
WEEKLY_CENTROIDS_SQL = f"WITH {ELIGIBLE_CTES}\nSELECT * FROM centroids"
TOPIC_DRIFT_SQL = f"WITH {ELIGIBLE_CTES}\nSELECT * FROM drift"

STATE_TEXT_PROFILE_SQL = f"""WITH {FLAGS_CTES}, {ELIGIBLE_CTES}
SELECT CASE WHEN f.is_collapsed = 0 THEN 'Healthy' ELSE 'Collapsed' END AS state,
       count(*) AS row_count,
       avg(coalesce(t.avg_toxicity, 0.0)) AS mean_toxicity,
       avg(coalesce(d.topic_drift, 0.0)) AS mean_drift
FROM flags f
LEFT JOIN weekly_tox t ON f.community = t.community AND f.year_week = t.year_week
LEFT JOIN drift d ON f.community = d.community AND f.year_week = d.year_week
GROUP BY f.is_collapsed"""
