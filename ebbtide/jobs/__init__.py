"""Runnable jobs over one crawl snapshot folder.

Each job takes ``(spark, root)`` where ``root`` holds the input tables as
Parquet (``posts``, ``source_files``, ``community_list``, ``post_scores``,
``post_vectors``) and returns a DataFrame.  Tables that later jobs reuse are
written once per session under the shared work folder and read back.
"""
