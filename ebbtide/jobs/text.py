"""Jobs for the text signals and the enriched panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbtide.functions.scores import MULTI_LABEL_MODEL
from ebbtide.jobs.panel import flags_table, snap, weekly_panel_table
from ebbtide.jobs.store import Snapshot
from ebbtide.operators import collapse, inference, text, word_models
from ebbtide.schema import KEYS
from ebbtide.sources.tables import read_table

SAMPLE_SIZE = 100
SAMPLE_SEED = 42


def eligible_of(s: Snapshot) -> DataFrame:
    t = s.tables
    return s.stored("eligible_texts", lambda: text.eligible_texts(t.posts, t.source_files))


def keys_of(s: Snapshot) -> DataFrame:
    """Ids and weeks of all eligible texts, in the buckets of the two tables below."""
    t = s.tables
    return s.bucketed("text_keys", "id", lambda: text.text_keys(text.eligible_texts(t.posts, t.source_files)))


def toxicity_of(s: Snapshot) -> DataFrame:
    return s.bucketed("post_toxicity", "id", lambda: text.post_toxicity(s.tables.post_scores))


def vectors_of(s: Snapshot) -> DataFrame:
    return s.bucketed("post_vectors_by_id", "id", lambda: text.post_vectors_by_id(s.tables.post_vectors))


def eligible_texts(spark: SparkSession, root: str) -> DataFrame:
    """Post texts longer than 10 characters, with community and week."""
    return eligible_of(snap(spark, root))


def truncated_texts(spark: SparkSession, root: str) -> DataFrame:
    """Eligible texts cut to their first 400 words."""
    return text.truncated_texts(eligible_of(snap(spark, root)))


def sampled_of(s: Snapshot) -> DataFrame:
    return s.stored("sample_texts_per_week", lambda: text.sample_per_week(
        eligible_of(s), SAMPLE_SIZE, SAMPLE_SEED))


def sample_texts_per_week(spark: SparkSession, root: str) -> DataFrame:
    """At most 100 eligible texts per community-week, seed 42."""
    return sampled_of(snap(spark, root)).select(*KEYS, "id", "text")


def post_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Multi-label toxicity per scored post."""
    return toxicity_of(snap(spark, root))


def post_toxicity_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Sentiment-model toxicity per scored post."""
    return text.post_toxicity_sentiment(snap(spark, root).tables.post_scores)


def weekly_toxicity_of(s: Snapshot) -> DataFrame:
    return text.weekly_toxicity(keys_of(s), toxicity_of(s))


def weekly_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Mean toxicity of all eligible texts per community-week."""
    return weekly_toxicity_of(snap(spark, root))


def weekly_centroids(spark: SparkSession, root: str) -> DataFrame:
    """Mean embedding of all eligible texts per community-week."""
    s = snap(spark, root)
    return text.weekly_centroids(keys_of(s), vectors_of(s))


def drift_of(s: Snapshot) -> DataFrame:
    return text.topic_drift(keys_of(s), text.weekly_centroids(keys_of(s), vectors_of(s)))


def topic_drift(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week centroid drift over all eligible texts."""
    return drift_of(snap(spark, root))


def sampled_keys_of(s: Snapshot) -> DataFrame:
    """Ids and weeks of the texts that ``sample_texts_per_week`` returns."""
    t = s.tables
    return s.bucketed("sampled_text_keys", "id", lambda: text.text_keys(text.sample_per_week(
        text.eligible_texts(t.posts, t.source_files), SAMPLE_SIZE, SAMPLE_SEED)))


def text_features_of(s: Snapshot) -> DataFrame:
    return s.stored("weekly_text_features", lambda: text.weekly_text_features(
        sampled_keys_of(s), toxicity_of(s), vectors_of(s)))


def weekly_text_features(spark: SparkSession, root: str) -> DataFrame:
    """Sampled weekly toxicity and drift; stored for the enriched panel."""
    return text_features_of(snap(spark, root))


def enriched_of(s: Snapshot) -> DataFrame:
    return s.stored("weekly_enriched_panel", lambda: text.enrich_panel(
        weekly_panel_table(s), text_features_of(s)))


def weekly_enriched_panel(spark: SparkSession, root: str) -> DataFrame:
    """Weekly panel plus toxicity and drift; stored and reloaded."""
    return enriched_of(snap(spark, root))


def model_text_of(s: Snapshot) -> DataFrame:
    return s.stored("model_table_with_text",
                    lambda: collapse.model_table(enriched_of(s), with_text=True))


def model_table_with_text(spark: SparkSession, root: str) -> DataFrame:
    """Model table with the two text signals lagged as well (36 predictors)."""
    return model_text_of(snap(spark, root))


def state_text_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean toxicity and drift of healthy against collapsed weeks."""
    s = snap(spark, root)
    return text.state_text_profile(flags_table(s), weekly_toxicity_of(s), drift_of(s))


def score_text_batch(spark: SparkSession, root: str) -> DataFrame:
    """Label probabilities of every eligible text by the word weights of table
    ``toxicity_words``; stored table."""
    s = snap(spark, root)
    return s.stored("text_scores", lambda: word_models.word_scores(
        eligible_of(s), read_table(spark, s.root, "toxicity_words")))


def embed_text_batch(spark: SparkSession, root: str) -> DataFrame:
    """A vector for every eligible text by the word vectors of table
    ``encoder_words``; stored table."""
    s = snap(spark, root)
    return s.stored("text_vectors", lambda: word_models.word_embeddings(
        eligible_of(s), read_table(spark, s.root, "encoder_words")))


def score_post_texts(spark: SparkSession, root: str, load_classifier,
                     model: str = MULTI_LABEL_MODEL, on_error: str = "raise") -> DataFrame:
    """Run a pretrained toxicity classifier over every eligible text, cut to
    its first 400 words; the result has the layout of ``post_scores``.

    ``load_classifier`` is a loader such as ``inference.onnx_classifier(...)``.
    """
    texts = text.truncated_texts(eligible_of(snap(spark, root)))
    return inference.score_texts(texts, load_classifier, model, on_error=on_error)


def embed_post_texts(spark: SparkSession, root: str, load_encoder,
                     model: str = "sentence-encoder") -> DataFrame:
    """Encode every eligible text, cut to its first 400 words, with a
    pretrained sentence encoder; the result has the layout of ``post_vectors``."""
    texts = text.truncated_texts(eligible_of(snap(spark, root)))
    return inference.embed_texts(texts, load_encoder, model)
