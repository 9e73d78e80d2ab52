"""ebbtide: community-health analytics on Spark.

Forum posts from per-community crawl files become weekly and monthly
engagement panels; collapse labels, lagged features, text signals,
correlation graphs, tabular and graph models are all built as DataFrame
jobs that partition and shuffle on Spark.
"""

__version__ = "0.1.0"
