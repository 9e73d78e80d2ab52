"""Text models run as Spark jobs, with small stand-in models built here.

The classifiers, encoders, vocabularies and ONNX sessions below are made up
for the tests; they only have to be deterministic so that the Spark job can
be compared with calling the same model directly.
"""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ebbtide.jobs import text as tj
from ebbtide.operators import inference, text

# Made-up "toxic" words of the stand-in classifier.
RUDE = {"bad", "awful", "worst", "hate"}


def rude_classifier():
    def classify(texts):
        out = []
        for t in texts:
            words = t.lower().split()
            share = sum(w in RUDE for w in words) / max(len(words), 1)
            out.append([("toxic", share), ("insult", share / 2), ("threat", 0.0)])
        return out
    return classify


def broken_classifier():
    def classify(texts):
        raise RuntimeError("model call failed")
    return classify


def hashed_encoder(dim=8):
    def load():
        def encode(texts):
            vecs = np.zeros((len(texts), dim))
            for i, t in enumerate(texts):
                for w in t.split():
                    h = int(hashlib.md5(w.encode()).hexdigest(), 16)
                    vecs[i, h % dim] += 1.0
            return vecs
        return encode
    return load


def texts_of(spark, sf01):
    return text.truncated_texts(tj.eligible_texts(spark, sf01))


def test_scores_equal_direct_model_calls(spark, sf01):
    texts = texts_of(spark, sf01)
    scored = inference.score_texts(texts, rude_classifier, "stand-in-rude", batch_size=7)
    direct = rude_classifier()

    def key(item):
        return item

    got = sorted(((r.id, tuple((s.label, round(s.score, 12)) for s in r.scores))
                  for r in scored.collect()), key=key)
    want = sorted(((r.id, tuple((label, round(p, 12)) for label, p in direct([r.text])[0]))
                   for r in texts.filter(F.col("id").isNotNull()).collect()), key=key)
    assert len(got) == len(want) > 0
    assert got == want


def test_scores_feed_the_toxicity_jobs(spark, sf01):
    texts = texts_of(spark, sf01)
    scored = inference.score_texts(texts, rude_classifier, "tox-multi-6")
    tox = text.post_toxicity(scored)
    direct = rude_classifier()
    want = {}
    for r in texts.select("id", "text").collect():
        if r.id is not None:
            pairs = dict(direct([r.text])[0])
            want[r.id] = max(want.get(r.id, 0.0), pairs["toxic"] + pairs["insult"])
    got = {r.id: r.toxicity for r in tox.collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-12) for k in want)
    weekly = text.weekly_toxicity(tj.eligible_texts(spark, sf01), tox)
    assert weekly.filter((F.col("avg_toxicity") < 0) | (F.col("avg_toxicity") > 1.5)).count() == 0


def test_failed_model_call_raises_or_gives_zero(spark, sf01):
    texts = texts_of(spark, sf01).filter(F.col("id").isNotNull()).limit(20)
    with pytest.raises(Exception, match="model call failed"):
        inference.score_texts(texts, broken_classifier, "stand-in-broken").collect()
    zero = inference.score_texts(texts, broken_classifier, "stand-in-broken-zero",
                                 on_error="zero")
    assert zero.count() == texts.count()
    assert zero.filter(F.size("scores") > 0).count() == 0
    tox = text.post_toxicity(zero.withColumn("model", F.lit("tox-multi-6")))
    assert tox.filter(F.col("toxicity") != 0).count() == 0


def test_embeddings_equal_direct_model_calls(spark, sf01):
    texts = texts_of(spark, sf01)
    emb = inference.embed_texts(texts, hashed_encoder(), "stand-in-hash", batch_size=5)
    assert emb.count() == texts.filter(F.col("id").isNotNull()).count()
    direct = hashed_encoder()()
    got = sorted((r.id, tuple(round(x, 6) for x in r.embedding)) for r in emb.collect())
    want = sorted((r.id, tuple(round(float(x), 6) for x in direct([r.text])[0]))
                  for r in texts.filter(F.col("id").isNotNull()).collect())
    assert got == want
    centroids = text.weekly_centroids(tj.eligible_texts(spark, sf01),
                                      text.post_vectors_by_id(emb))
    assert centroids.filter(F.size("centroid") != 8).count() == 0


# ---------------------------------------------------------------- ONNX loaders

class Input:
    def __init__(self, name):
        self.name = name


class LinearSession:
    """Stand-in for an ONNX session: logits or token states from a fixed
    random table indexed by token id."""

    def __init__(self, out_dim, per_token):
        self.table = np.random.default_rng(5).normal(size=(64, out_dim))
        self.per_token = per_token
        self.fed = None

    def get_inputs(self):
        return [Input("input_ids"), Input("attention_mask")]

    def run(self, _outputs, feed):
        self.fed = feed
        states = self.table[feed["input_ids"]]
        if self.per_token:
            return [states]
        mask = feed["attention_mask"][:, :, None]
        return [(states * mask).sum(axis=1)]


def word_tokenizer(tmp_path):
    from tokenizers import Tokenizer
    from tokenizers.models import WordLevel
    from tokenizers.pre_tokenizers import WhitespaceSplit
    vocab = {"[PAD]": 0, "[UNK]": 1, **{f"w{i}": i + 2 for i in range(20)}}
    tok = Tokenizer(WordLevel(vocab, unk_token="[UNK]"))
    tok.pre_tokenizer = WhitespaceSplit()
    path = tmp_path / "tokenizer.json"
    path.write_text(tok.to_str())
    return str(path)


def test_onnx_classifier_probabilities(tmp_path):
    tok = word_tokenizer(tmp_path)
    sessions = []

    def factory(_path):
        sessions.append(LinearSession(3, per_token=False))
        return sessions[-1]

    labels = ["a", "b", "c"]
    multi = inference.onnx_classifier("unused.onnx", tok, labels, multi_label=True,
                                      max_tokens=4, session_factory=factory)()
    texts = ["w1 w2 w3 w4 w5 w6", "w7", "zz w2"]
    out = multi(texts)
    fed = sessions[-1].fed
    assert fed["input_ids"].shape == (3, 4)
    assert fed["attention_mask"].tolist() == [[1, 1, 1, 1], [1, 0, 0, 0], [1, 1, 0, 0]]
    logits = sessions[-1].run(None, fed)[0]
    assert [[l for l, _ in row] for row in out] == [labels] * 3
    assert np.allclose([[p for _, p in row] for row in out], 1 / (1 + np.exp(-logits)))
    single = inference.onnx_classifier("unused.onnx", tok, labels, multi_label=False,
                                       session_factory=factory)()
    out = single(texts)
    logits = sessions[-1].run(None, sessions[-1].fed)[0]
    soft = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    assert [row[0][0] for row in out] == [labels[k] for k in soft.argmax(axis=1)]
    assert np.allclose([row[0][1] for row in out], soft.max(axis=1))
    assert all(len(row) == 1 for row in out)


def test_onnx_encoder_mean_pools_real_tokens(tmp_path):
    tok = word_tokenizer(tmp_path)
    sess = LinearSession(6, per_token=True)
    encode = inference.onnx_encoder("unused.onnx", tok, session_factory=lambda _p: sess)()
    vecs = encode(["w1 w2 w3", "w4"])
    ids = [[3, 4, 5], [6]]
    for v, row in zip(vecs, ids):
        want = sess.table[row].mean(axis=0)
        assert np.allclose(v, want / np.linalg.norm(want))
