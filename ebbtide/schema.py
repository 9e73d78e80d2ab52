"""Column names and schemas shared by the jobs."""

from pyspark.sql import types as T

POST_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("community", T.StringType()),
    T.StructField("is_bot", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("num_comments", T.LongType()),
    T.StructField("score", T.LongType()),
    T.StructField("upvote_ratio", T.DoubleType()),
    T.StructField("is_nsfw", T.BooleanType()),
    T.StructField("num_awards", T.LongType()),
    T.StructField("num_crossposts", T.LongType()),
    T.StructField("subscribers", T.LongType()),
    T.StructField("retrieved_utc", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

POST_COLUMNS = [f.name for f in POST_SCHEMA.fields]
# Columns a crawl file may carry in its header (everything but source_file).
HEADER_COLUMNS = POST_COLUMNS[:-1]

SOURCE_FILE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_utc", T.TimestampType()),
])

# Substring that marks the tracked-community list file inside a crawl batch.
LIST_FILE_MARKER = "tracked_communities_list"
# A post file must name both of these in its header.
REQUIRED_COLUMNS = ["id", "created_utc"]
# The monthly panel also needs these, with no defaults.
MONTHLY_REQUIRED = ["num_comments", "score", "upvote_ratio", "is_nsfw"]

KEYS = ["community", "year_week"]

WEEKLY_PANEL_COLUMNS = [
    "community", "year_week", "post_count", "total_comments",
    "avg_comments_per_post", "total_score", "avg_score", "avg_upvote_ratio",
    "total_awards", "total_crossposts", "avg_subscribers", "nsfw_count",
]
MONTHLY_PANEL_COLUMNS = [
    "community", "year_month", "post_count", "total_comments",
    "avg_comments_per_post", "total_score", "avg_score", "avg_upvote_ratio",
    "nsfw_count",
]
TEXT_COLUMNS = ["avg_toxicity", "topic_drift"]

# Behaviour metrics lagged for the forecasting table, in predictor order.
LAG_BASE = [
    "post_count", "total_comments", "avg_score", "avg_upvote_ratio",
    "total_awards", "total_crossposts", "avg_subscribers",
]
LAGS = (1, 2, 3, 4)


def lag_names(bases=LAG_BASE, lags=LAGS):
    """Predictor names: each metric with lags 1..4, metric-major."""
    return [f"{c}_lag{k}" for c in bases for k in lags]


FEATURES_28 = lag_names()
FEATURES_36 = lag_names(LAG_BASE + TEXT_COLUMNS)
