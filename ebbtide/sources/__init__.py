"""Readers for the crawl tables and the conformed post table."""
