"""Pretrained text models run over post texts as Spark jobs.

Texts are scored inside tasks with ``mapInPandas``: each Python worker loads
the model once (kept per model name for the worker's lifetime) and feeds it
``batch_size`` texts at a time from the partition's Arrow batches, so neither
the driver nor any single task ever holds the whole text table.  Work is per
row, so a community holding a third of all posts is spread over every
partition its posts fall in.

The outputs have the layout of the stored model tables, ``(id, model,
scores)`` like ``post_scores`` and ``(id, embedding)`` like
``post_vectors``, so the toxicity and drift jobs read either.  Feed the jobs
the truncated texts (first 400 words); the model's tokenizer cuts each text
to its token limit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.session import ship_package

SCORES_SCHEMA = "id string, model string, scores array<struct<label:string,score:double>>"
VECTORS_SCHEMA = "id string, embedding array<float>"

# Label names of the multi-label toxicity classifier, in output order.
TOXICITY_LABELS = ["toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate"]
# Label names of the two-class sentiment fallback, in output order.
SENTIMENT_LABELS = ["NEGATIVE", "POSITIVE"]

Classifier = Callable[[list[str]], Sequence[Sequence[tuple[str, float]]]]
Encoder = Callable[[list[str]], np.ndarray]

# Models loaded in this worker, by model name; a name must stand for one model.
_loaded: dict[str, object] = {}


def _model(key: str, load: Callable[[], object]) -> object:
    """The model under ``key`` in this worker, loading it on first use."""
    model = _loaded.get(key)
    if model is None:
        model = _loaded[key] = load()
    return model


def _chunks(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        for start in range(0, len(pdf), size):
            yield pdf.iloc[start:start + size]


def _linkable(texts: DataFrame) -> DataFrame:
    """Rows that can be linked back to a post: a text without an id is not
    sent to the model."""
    return texts.select("id", "text").filter(F.col("id").isNotNull())


def score_texts(texts: DataFrame, load_classifier: Callable[[], Classifier], model: str,
                batch_size: int = 32, on_error: str = "raise") -> DataFrame:
    """Label probabilities for every row of ``texts`` (``id``, ``text``) with an id.

    ``load_classifier()`` returns a callable mapping a list of texts to one
    list of ``(label, probability)`` pairs per text.  A failing batch raises,
    unless ``on_error="zero"``, when its texts get no scores (toxicity 0
    downstream).
    """
    if on_error not in ("raise", "zero"):
        raise ValueError("on_error must be 'raise' or 'zero'")
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        classify = _model(model, load_classifier)
        for chunk in _chunks(batches, batch_size):
            body = [t if isinstance(t, str) else "" for t in chunk["text"]]
            try:
                pairs = classify(body)
            except Exception:
                if on_error == "raise":
                    raise
                pairs = [[] for _ in body]
            scores = [[{"label": str(label), "score": float(p)} for label, p in row]
                      for row in pairs]
            yield pd.DataFrame({"id": chunk["id"].to_numpy(), "model": model,
                                "scores": scores})

    return _linkable(texts).mapInPandas(run, SCORES_SCHEMA)


def embed_texts(texts: DataFrame, load_encoder: Callable[[], Encoder], model: str,
                batch_size: int = 64) -> DataFrame:
    """One embedding per row of ``texts`` (``id``, ``text``) with an id.

    ``load_encoder()`` returns a callable mapping a list of texts to an
    ``(n, d)`` array.
    """
    ship_package(texts.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = _model(model, load_encoder)
        for chunk in _chunks(batches, batch_size):
            body = [t if isinstance(t, str) else "" for t in chunk["text"]]
            vecs = np.asarray(encode(body), dtype=np.float32)
            yield pd.DataFrame({"id": chunk["id"].to_numpy(), "embedding": list(vecs)})

    return _linkable(texts).mapInPandas(run, VECTORS_SCHEMA)


# ---------------------------------------------------------------- ONNX models

def _tokenized(tokenizer, texts: list[str]) -> dict[str, np.ndarray]:
    enc = tokenizer.encode_batch(texts)
    return {"input_ids": np.asarray([e.ids for e in enc], dtype=np.int64),
            "attention_mask": np.asarray([e.attention_mask for e in enc], dtype=np.int64),
            "token_type_ids": np.asarray([e.type_ids for e in enc], dtype=np.int64)}


def _run(sess, names: set[str], feed: dict[str, np.ndarray]) -> np.ndarray:
    """First output of the session, fed only the inputs it declares."""
    return np.asarray(sess.run(None, {k: v for k, v in feed.items() if k in names})[0],
                      dtype=np.float64)


def _session(model_path: str, session_factory):
    if session_factory is not None:
        return session_factory(model_path)
    import onnxruntime as ort
    return ort.InferenceSession(model_path, providers=["CPUExecutionProvider"])


def _tokenizer(tokenizer_path: str, max_tokens: int):
    from tokenizers import Tokenizer
    tok = Tokenizer.from_file(tokenizer_path)
    tok.enable_truncation(max_tokens)
    tok.enable_padding()
    return tok


def onnx_classifier(model_path: str, tokenizer_path: str, labels: Sequence[str],
                    multi_label: bool = True, max_tokens: int = 512,
                    session_factory=None) -> Callable[[], Classifier]:
    """Loader of a transformer classifier exported to ONNX.

    Texts are cut to ``max_tokens`` tokens.  A multi-label model reports
    every label with its independent sigmoid probability; a single-label
    model reports only its most likely label with its softmax probability,
    the layout of the stored sentiment scores.
    """
    labels = list(labels)

    def load() -> Classifier:
        tok = _tokenizer(tokenizer_path, max_tokens)
        sess = _session(model_path, session_factory)
        names = {i.name for i in sess.get_inputs()}

        def classify(texts: list[str]):
            logits = _run(sess, names, _tokenized(tok, texts))
            if multi_label:
                probs = 1.0 / (1.0 + np.exp(-logits))
                return [list(zip(labels, row)) for row in probs]
            z = np.exp(logits - logits.max(axis=1, keepdims=True))
            probs = z / z.sum(axis=1, keepdims=True)
            top = probs.argmax(axis=1)
            return [[(labels[k], row[k])] for k, row in zip(top, probs)]

        return classify

    return load


def onnx_encoder(model_path: str, tokenizer_path: str, max_tokens: int = 256,
                 session_factory=None) -> Callable[[], Encoder]:
    """Loader of a sentence encoder exported to ONNX: token states are
    mean-pooled over the attention mask and scaled to unit length."""

    def load() -> Encoder:
        tok = _tokenizer(tokenizer_path, max_tokens)
        sess = _session(model_path, session_factory)
        names = {i.name for i in sess.get_inputs()}

        def encode(texts: list[str]) -> np.ndarray:
            feed = _tokenized(tok, texts)
            states = _run(sess, names, feed)
            mask = feed["attention_mask"][:, :, None].astype(np.float64)
            pooled = (states * mask).sum(axis=1) / np.maximum(mask.sum(axis=1), 1e-9)
            norms = np.linalg.norm(pooled, axis=1, keepdims=True)
            return pooled / np.maximum(norms, 1e-12)

        return encode

    return load
