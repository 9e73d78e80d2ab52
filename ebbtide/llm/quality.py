"""Document quality scored by a factorisation machine.

A document becomes a short vector: shares of character and word classes, its
lengths, and its words hashed into buckets.  The machine adds to a linear
score the interactions of all pairs of these features, with a low-rank matrix
of weights.  By the identity ``sum_{i<j} <v_i, v_j> x_i x_j = 1/2 sum_f
((sum_i v_if x_i)^2 - sum_i v_if^2 x_i^2)`` a score costs linear time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ebbtide.llm.blocks import word_hashes
from ebbtide.session import ship_package

#: Most labelled documents that a model is fitted on, chosen by a hash of the id.
SAMPLE = 20_000
WORD_BUCKETS = 512
FACTORS = 4
#: Passes over the sample, documents in a step, and step size of the fit.
PASSES, BATCH, RATE = 15, 256, 0.02
#: Documents with at least this score pass.
THRESHOLD = 0.3

_CLASSES = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digit": b"0123456789", "line": b"\n", "stop": b".,;:",
    "loud": b"!?", "table": b"|\t", "symbol": b"#$%&*+<=>@^_~\\{}[]", "mark": b"\"'()-/`",
    "other": bytes(range(0x80, 0x100)),
}
_CLASS_OF = np.zeros(256, np.uint8)
for _i, _members in enumerate(_CLASSES.values(), 1):
    _CLASS_OF[list(_members)] = _i
STRUCTURE = (*_CLASSES, "word_length", "distinct", "repeated", "line_length", "size", "empty")
WIDTH = len(STRUCTURE) + WORD_BUCKETS


def features(texts: pa.Array) -> np.ndarray:
    """One row for each text; null counts as empty."""
    texts = texts.fill_null("")
    out = np.zeros((len(texts), WIDTH), np.float32)
    n = len(_CLASSES)
    for row, text, words in zip(out, texts.cast(pa.binary()), word_hashes(texts, lower=True)):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        if not len(words):
            row[n + 5] = 1
            continue
        count = np.bincount(_CLASS_OF[data], minlength=n + 1)[1:]
        row[:n] = np.minimum(10 * count / len(data), 3)
        row[n] = len(data) / len(words) / 10
        row[n + 1] = len(np.unique(words)) / len(words)
        row[n + 2] = np.count_nonzero(words[1:] == words[:-1]) / len(words)
        row[n + 3] = np.log10(len(data) / (count[2] + 1) + 1) / 4
        row[n + 4] = np.log10(len(words)) / 5
        bucket = np.bincount((words % np.uint64(WORD_BUCKETS)).astype(np.int64), minlength=WORD_BUCKETS)
        row[n + 6:] = bucket / np.sqrt(np.square(bucket).sum())
    return out


@dataclass
class Machine:
    """Weights of a fitted factorisation machine."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, label: np.ndarray, seed: int = 7) -> Machine:
        """Minimise the logistic loss with Adam in steps of ``BATCH`` rows."""
        rng = np.random.default_rng(seed)
        width = x.shape[1]
        # One row per feature: its linear weight, then its factors.
        weights = np.c_[np.zeros(width), rng.normal(0, 0.05, (width, FACTORS))].astype(np.float32)
        machine = cls(0.0, weights[:, 0], weights[:, 1:])
        mean, square, bias_mean, bias_square, step = np.zeros_like(weights), np.zeros_like(weights), 0.0, 0.0, 0
        for _ in range(PASSES):
            order = rng.permutation(len(x))
            for at in range(0, len(x), BATCH):
                rows = x[order[at:at + BATCH]]
                error = (machine.score(rows) - label[order[at:at + BATCH]]).astype(np.float32) / len(rows)
                slope = np.c_[error @ rows,
                              rows.T @ (error[:, None] * (rows @ machine.factors))
                              - (error @ np.square(rows))[:, None] * machine.factors]
                step += 1
                mean += 0.1 * (slope - mean)
                square += 0.01 * (np.square(slope) - square)
                bias_mean += 0.1 * (error.sum() - bias_mean)
                bias_square += 0.01 * (error.sum() ** 2 - bias_square)
                first, second = 1 - 0.9 ** step, 1 - 0.99 ** step
                weights -= RATE * (mean / first) / (np.sqrt(square / second) + 1e-6)
                machine.bias -= RATE * (bias_mean / first) / (np.sqrt(bias_square / second) + 1e-6)
        return machine

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        pairs = np.square(x @ self.factors) - np.square(x) @ np.square(self.factors)
        return 1 / (1 + np.exp(-(self.bias + x @ self.linear + pairs.sum(axis=1) / 2)))


def held_out(id_col: str | Column, folds: int = 5, fold: int = 0) -> Column:
    """Whether a document is kept for evaluation."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % folds == fold, F.lit(False))


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample: int = SAMPLE) -> Machine:
    """Fit on at most ``sample`` labelled documents that are not held out.

    Labels other than 0 and 1 are ignored; of several labels of a document the
    smallest counts.  Without examples of both labels every document gets the
    same score, the share of label 1 (one half if there is none).
    """
    spark = docs.sparkSession
    ship_package(spark)
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & ~held_out(id_col))
              .groupBy(F.col(id_col).alias("labelled")).agg(F.min(label_col).cast("double").alias("label"))
              .orderBy(F.xxhash64("labelled")).limit(sample))

    @F.arrow_udf("array<float>")
    def vector(texts: pa.Array) -> pa.Array:
        rows = features(texts)
        return pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), WIDTH).cast(pa.list_(pa.float32()))

    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), F.col("id") == F.col("labelled"))
            .select("labelled", "label", vector("text").alias("values"))
            .orderBy("labelled").limit(sample).toArrow())
    label = rows["label"].to_numpy()
    if not 0 < label.sum() < len(label):
        share = (label.sum() + 1) / (len(label) + 2)
        return Machine(float(np.log(share / (1 - share))), np.zeros(WIDTH), np.zeros((WIDTH, 1)))
    values = rows["values"].combine_chunks().flatten().to_numpy()
    return Machine.fit(values.reshape(-1, WIDTH), label)


def score_quality(docs: DataFrame, machine: Machine, text_col: str = "text",
                  score_col: str = "score") -> DataFrame:
    """Add ``score_col``, from 0 to 1, to all rows and columns; a column of
    that name is replaced.  Null and empty texts get a score of their own."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [machine.score(features(texts[i:i + 512])) for i in range(0, len(texts), 512)]
            yield pa.array(np.concatenate(parts) if parts else np.zeros(0))

    return docs.withColumn(score_col, score(F.col(text_col)))
