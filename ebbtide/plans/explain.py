"""Exact path-dependent tree SHAP values for MLlib boosted trees.

A saved MLlib tree ensemble stores every node (split feature, threshold,
children, prediction and training row count) as Parquet under ``data``.  The
nodes are read with Spark, packed per tree (the ensemble is model-sized, a
few thousand nodes) and broadcast; ``mapInPandas`` then computes the SHAP
values of each row with the polynomial-time algorithm of Lundberg et al.
(2018, Algorithm 2), using node row counts as the cover.  The values of an
ensemble are the sums of those of its trees, so each task takes one row with one
group of trees, and few rows keep all cores busy too.

MLlib's boosted classifier predicts ``p = sigmoid(2 * margin)`` with
``margin = sum_t weight_t * tree_t(x)``, so attributions and the base value in
log-odds are twice the weighted per-tree values.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbtide.schema import KEYS
from ebbtide.session import ship_package

#: Trees that a task applies to one row at a time.
TREES_PER_GROUP = 10


class Tree:
    """One regression tree as arrays indexed by node id (root 0)."""

    def __init__(self, left, right, feature, threshold, value, cover):
        self.left = np.asarray(left, dtype=np.int64)
        self.right = np.asarray(right, dtype=np.int64)
        self.feature = np.asarray(feature, dtype=np.int64)
        self.threshold = np.asarray(threshold, dtype=np.float64)
        self.value = np.asarray(value, dtype=np.float64)
        self.cover = np.asarray(cover, dtype=np.float64)

    def predict(self, x) -> float:
        j = 0
        while self.left[j] >= 0:
            j = self.left[j] if x[self.feature[j]] <= self.threshold[j] else self.right[j]
        return float(self.value[j])

    def expected_value(self) -> float:
        leaves = self.left < 0
        return float((self.value[leaves] * self.cover[leaves]).sum() / self.cover[0])


def _extend(d, z, o, w, pz, po, pi):
    n = len(d)
    d, z, o = d + [pi], z + [pz], o + [po]
    w = w + [1.0 if n == 0 else 0.0]
    for i in range(n - 1, -1, -1):
        w[i + 1] += po * w[i] * (i + 1) / (n + 1)
        w[i] = pz * w[i] * (n - i) / (n + 1)
    return d, z, o, w


def _unwind(d, z, o, w, k):
    n = len(w)
    w = list(w)
    last = w[n - 1]
    for j in range(n - 2, -1, -1):
        if o[k] != 0:
            t = w[j]
            w[j] = last * n / ((j + 1) * o[k])
            last = t - w[j] * z[k] * (n - (j + 1)) / n
        else:
            w[j] = w[j] * n / (z[k] * (n - (j + 1)))
    return d[:k] + d[k + 1:], z[:k] + z[k + 1:], o[:k] + o[k + 1:], w[:n - 1]


def _unwound_sum(z, o, w, k):
    n = len(w)
    total = 0.0
    if o[k] != 0:
        last = w[n - 1]
        for j in range(n - 2, -1, -1):
            t = last * n / ((j + 1) * o[k])
            total += t
            last = w[j] - t * z[k] * (n - (j + 1)) / n
    else:
        for j in range(n - 2, -1, -1):
            total += w[j] * n / (z[k] * (n - (j + 1)))
    return total


def tree_shap(tree: Tree, x, phi: np.ndarray, scale: float = 1.0) -> None:
    """Add ``scale`` times the SHAP values of ``tree`` at ``x`` to ``phi``."""

    def recurse(j, d, z, o, w, pz, po, pi):
        d, z, o, w = _extend(d, z, o, w, pz, po, pi)
        if tree.left[j] < 0:
            for i in range(1, len(d)):
                phi[d[i]] += scale * _unwound_sum(z, o, w, i) * (o[i] - z[i]) * tree.value[j]
            return
        f = int(tree.feature[j])
        hot, cold = ((tree.left[j], tree.right[j]) if x[f] <= tree.threshold[j]
                     else (tree.right[j], tree.left[j]))
        iz = io = 1.0
        k = next((i for i in range(1, len(d)) if d[i] == f), None)
        if k is not None:
            iz, io = z[k], o[k]
            d, z, o, w = _unwind(d, z, o, w, k)
        cj = tree.cover[j]
        recurse(hot, d, z, o, w, iz * tree.cover[hot] / cj, io, f)
        recurse(cold, d, z, o, w, iz * tree.cover[cold] / cj, 0.0, f)

    recurse(0, [], [], [], [], 1.0, 1.0, -1)


def read_trees(spark: SparkSession, model_path: str) -> list[Tree]:
    """Trees of a saved MLlib ensemble, from its Parquet ``data`` folder."""
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex",
        F.try_element_at("nodeData.split.leftCategoriesOrThreshold", F.lit(1)).alias("thr"),
        "nodeData.prediction", "nodeData.rawCount")
    rows = nodes.orderBy("treeID", "id").collect()
    trees: dict[int, list] = {}
    for r in rows:
        trees.setdefault(r.treeID, []).append(r)
    out = []
    for tid in sorted(trees):
        rs = trees[tid]
        out.append(Tree([r.leftChild for r in rs], [r.rightChild for r in rs],
                        [max(r.featureIndex, 0) for r in rs],
                        [r.thr if r.thr is not None else 0.0 for r in rs],
                        [r.prediction for r in rs], [r.rawCount for r in rs]))
    return out


def explain_rows(rows: DataFrame, trees: list[Tree], tree_weights: list[float],
                 names: list[str], log_odds_scale: float = 2.0) -> DataFrame:
    """Per row and feature: SHAP value in log-odds and the base value.

    ``rows`` has (community, year_week, features), one row for each community
    and week.  The law ``base_value + sum(values) = log-odds`` holds per row.
    """
    spark = rows.sparkSession
    ship_package(spark)
    weights = [float(w) * log_odds_scale for w in tree_weights]
    base = float(sum(w * t.expected_value() for w, t in zip(weights, trees)))
    packed = spark.sparkContext.broadcast((trees, weights))
    groups = max(1, -(-len(trees) // TREES_PER_GROUP))

    def run(batches):
        ts, ws = packed.value
        for pdf in batches:
            values = np.zeros((len(pdf), len(names)))
            for phi, x, group in zip(values, pdf["features"], pdf["tree_group"]):
                for t, w in zip(ts[group::groups], ws[group::groups]):
                    tree_shap(t, np.asarray(x, dtype=np.float64), phi, w)
            yield pdf[KEYS].assign(phi=list(values))

    parts = rows.select(*KEYS, "features", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("tree_group"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (parts.repartition(tasks, *KEYS, "tree_group")
            .mapInPandas(run, "community string, year_week date, phi array<double>")
            .select(*KEYS, F.posexplode("phi").alias("place", "part"))
            .groupBy(*KEYS, "place").agg(F.sum("part").alias("value"))
            .select(*KEYS, F.element_at(F.array(*map(F.lit, names)), F.col("place") + 1).alias("feature"),
                    "value", F.lit(base).alias("base_value")))


def sample_rows(df: DataFrame, n: int = 200, seed: int = 42) -> DataFrame:
    """Up to ``n`` distinct rows chosen by a seeded hash of their keys."""
    key = F.xxhash64(F.lit(seed), "community", "year_week")
    return df.orderBy(key, "community", "year_week").limit(n)


def explanation_summary(attributions: DataFrame) -> DataFrame:
    """Mean absolute attribution per feature, ranked (ties by name)."""
    from pyspark.sql import Window
    per = attributions.groupBy("feature").agg(F.avg(F.abs("value")).alias("mean_abs"))
    # One row per feature, so the ranking window is small.
    return per.select("feature", "mean_abs", F.row_number().over(
        Window.orderBy(F.desc("mean_abs"), "feature")).cast("int").alias("rank"))
