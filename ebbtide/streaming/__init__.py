"""Incremental and streaming maintenance of the posts table, panel and alerts."""
