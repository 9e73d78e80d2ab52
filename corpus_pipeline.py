"""From raw documents to token ids for training.

Five stages, each of which reads the Parquet table that the one before wrote:
low-quality documents go, one document of each group of near-duplicates stays,
secrets are masked, sources are mixed to their weights, and the texts are
encoded and decoded again.  All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.llm import bpe, minhash, mixing, quality, secrets
from ebbtide.llm.tables import unused, written


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on ``labels``, accepts."""
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    score = unused(docs, "quality_score")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels), score_col=score)
    return scored.where(F.col(score) >= quality.THRESHOLD).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash.drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mask in place of each secret."""
    return secrets.redact_secrets(docs, length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A mixture of 1.5 times the words, with sources weighing 5, 2 and 1 in turn."""
    return mixing.mix_documents(docs, mixing.cyclic_weights(docs))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    return bpe.round_trip(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("mixture", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The result of all stages over the ``documents`` in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir))
    return docs
