"""Toxicity from text-model label scores (``array<struct<label, score>>``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels of the multi-label toxicity model that add up to a post's toxicity.
TOXIC_LABELS = ["toxic", "severe_toxic", "insult"]
MULTI_LABEL_MODEL = "tox-multi-6"
SENTIMENT_MODEL = "sentiment-2"


def multi_label_toxicity(scores: Column, labels=TOXIC_LABELS) -> Column:
    """Sum of the non-null scores of ``labels``; 0 for a null or empty list."""
    picked = F.filter(scores, lambda x: x["label"].isin(labels) & x["score"].isNotNull())
    total = F.aggregate(picked, F.lit(0.0), lambda acc, x: acc + x["score"])
    return F.coalesce(total, F.lit(0.0))


def sentiment_toxicity(scores: Column, label: str = "NEGATIVE") -> Column:
    """Score of the first ``label`` pair, else 0."""
    first = F.try_element_at(F.filter(scores, lambda x: x["label"] == label), F.lit(1))
    return F.coalesce(first["score"], F.lit(0.0))
