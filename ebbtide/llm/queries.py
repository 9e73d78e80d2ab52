"""Reports of the corpus jobs over the tables of one snapshot folder.

Each function takes ``(spark, root)``, runs one job over the whole table and
returns a digest of its result: counts, and hashes in place of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import (
    bpe,
    byte_strings,
    infilling,
    minhash,
    mixing,
    near_vectors,
    nearest,
    passages,
    quality,
    resampling,
    secrets,
    suffix_tree,
    top_scores,
)


def _documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def _embeddings(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/embeddings.parquet")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How often each document enters a mixture of 1.5 times the corpus, with
    sources weighing 5, 2 and 1 in turn and repeated at most twice."""
    docs = _documents(spark, root)
    return mixing.mixture_counts(docs, mixing.cyclic_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "times")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words left in each document without passages seen before."""
    cleaned = passages.remove_repeated_passages(_documents(spark, root))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts by plain pattern, a hash of the plain
    spans, and all spans."""
    found = secrets.find_secrets(_documents(spark, root))

    def of(*kinds: str):
        return F.filter("secrets", lambda s: s.kind.isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in secrets.PLAIN_KINDS],
        F.sha2(secrets.listed(of(*secrets.PLAIN_KINDS)), 256).alias("base_sha256"),
        secrets.listed(F.col("secrets")).alias("spans"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of each document and the text that they decode to."""
    coded = bpe.round_trip(_documents(spark, root).select("doc_id", "text"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, with every fifth held out of the fit."""
    docs = _documents(spark, root).select("doc_id", "text")
    labels = spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.select(
        "doc_id", quality.held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def document_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one of each that stays."""
    return minhash.near_duplicates(_documents(spark, root)).drop("text_key")


def vector_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return near_vectors.near_vectors(_embeddings(spark, root))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth."""
    vectors = _embeddings(spark, root)
    return nearest.nearest(vectors.where("vec_id % 50 = 0"), vectors, k=5)


def text_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a suffix tree of the corpus."""
    return suffix_tree.score_texts(_documents(spark, root))


def repeated_strings(spark: SparkSession, root: str) -> DataFrame:
    """Bytes left in each document without strings of 100 bytes seen before."""
    cleaned = byte_strings.remove_repeated_strings(_documents(spark, root))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))


def infilling_texts(spark: SparkSession, root: str) -> DataFrame:
    """Each document rearranged for filling in its middle, and put back."""
    moved = infilling.fill_in_middle(_documents(spark, root))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(infilling.restored("output", "form"), 256).alias("restored_sha256"))


def benchmark_resample(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark texts."""
    target = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    return resampling.resample(_documents(spark, root), target)


def vector_scores(spark: SparkSession, root: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding."""
    vectors = _embeddings(spark, root)
    return top_scores.top_scores(vectors.where("vec_id % 50 = 0"), vectors)
