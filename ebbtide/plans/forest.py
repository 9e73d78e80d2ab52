"""Random forest that is grown where its training rows are.

Trees have no depth limit, so a forest has about as many nodes as its trees have
rows.  Their upper parts are grown level by level: tasks count their rows by
node, feature and bin, and the sums of these counts give the splits.  A node with
few rows goes to a task with them, which grows its branch to the end.  So the
driver holds the upper nodes alone, and a task holds one branch at a time.

Draws follow from the keys of rows and the numbers of nodes, so the same rows
and bins give the same forest however the rows are dealt to tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ebbtide.session import ship_package

TREES = 100
SEED = 42
#: Values of a feature are told apart by this many bins of about equal size.
BINS = 64
#: Most drawn rows of a node whose branch is grown by one task.
BRANCH_ROWS = 20_000
#: Training rows that a task deals to the nodes of all trees.
TASK_ROWS = 10_000

_STEP = np.uint64(0x9E3779B97F4A7C15)
# How often a row is drawn into a tree's sample: chances of up to 0, 1, 2... times.
_TIMES = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(15)])

_DEALT = "node int, keys binary, x binary, label binary"
_TOPS = "node int, tree int, feature int, cut int, left int, share double, gain double"
_BRANCHES = "node int, tree int, feature binary, cut binary, left binary, share binary, gains array<double>"


def _hashed(x: np.ndarray) -> np.ndarray:
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def drawn(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in the bootstrap sample of a tree."""
    chance = _hashed(keys + np.array([SEED * TREES + tree + 1], np.uint64) * _STEP) >> np.uint64(11)
    return np.searchsorted(_TIMES, chance / 2.0**53, side="right")


def _candidates(ids: np.ndarray, n_features: int) -> np.ndarray:
    """All features for each node, in the order in which they are tried."""
    return np.argsort(_hashed(ids[:, None] + np.arange(1, n_features + 1, dtype=np.uint64) * _STEP), axis=1)


def _ids(nodes) -> np.ndarray:
    return _hashed((np.atleast_1d(nodes).astype(np.uint64) + np.uint64(1)) * _STEP)


def gains(left: np.ndarray, total: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Decrease of weighted Gini impurity by splits with these counts of both
    classes, or -1 for a split that leaves one side empty."""
    def impurity(counts):
        w = counts * weights
        size = w.sum(axis=-1)
        return size - np.divide((w * w).sum(axis=-1), size, out=np.zeros(size.shape), where=size > 0)

    right = total - left
    gain = impurity(total) - impurity(left) - impurity(right)
    return np.where((left.sum(axis=-1) > 0) & (right.sum(axis=-1) > 0), np.maximum(gain, 0.0), -1.0)


def _share(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    w = counts * weights
    return np.divide(w[..., 1], w.sum(axis=-1), out=np.full(w.shape[:-1], 0.5), where=w.sum(axis=-1) > 0)


@dataclass
class Nodes:
    """Nodes of one tree or more.  ``feature`` is -1 where a node has no split;
    otherwise rows with a bin up to ``cut`` go to ``left``, others to the next."""

    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    share: np.ndarray

    def leaves(self, x: np.ndarray, start: int) -> np.ndarray:
        """The node without a split that each row comes to from ``start``."""
        at = np.full(len(x), start)
        rows = np.arange(len(x))
        while len(rows):
            rows = rows[self.feature[at[rows]] >= 0]
            node = at[rows]
            at[rows] = self.left[node] + (x[rows, self.feature[node]] > self.cut[node])
        return at


# ---------------------------------------------------------------- rows

def feature_cuts(train: DataFrame) -> DataFrame:
    """``feature, cuts``: the upper ends of all bins but the last."""
    n = len(train.select("features").first()[0])
    found = train.select(*[F.col("features")[i].alias(f"f{i}") for i in range(n)]).approxQuantile(
        [f"f{i}" for i in range(n)], [i / BINS for i in range(1, BINS)], 0.001)
    return train.sparkSession.createDataFrame(
        [(i, sorted(set(cuts))) for i, cuts in enumerate(found)], "feature int, cuts array<double>")


def _keyed(df: DataFrame) -> DataFrame:
    return df.withColumn("key", F.xxhash64("community", "year_week"))


def _rows(df: DataFrame, most_tasks: int | None = None) -> DataFrame:
    rows = _keyed(df).select("key", F.col("label").cast("tinyint").alias("label"), "features")
    tasks = max(1, df.count() // TASK_ROWS)
    return rows.repartition(min(tasks, most_tasks or tasks), "key")


def _read(batch: pa.RecordBatch, cuts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, bins of all features, and labels."""
    values = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, len(cuts))
    x = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, values.T)], axis=1).astype(np.uint8)
    return batch["key"].to_numpy().view(np.uint64), x, batch["label"].to_numpy()


def _dealt(df: DataFrame, cuts: list[np.ndarray], tops: Nodes, training: bool) -> DataFrame:
    """Rows by the upper node that they come to in each tree, packed; for
    training, only those in the tree's sample."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, x, label = _read(batch, cuts)
            for tree in range(TREES):
                node = tops.leaves(x, tree)
                rows = np.flatnonzero(np.isnan(tops.share[node]) & ((drawn(keys, tree) > 0) | (not training)))
                rows = rows[np.argsort(node[rows], kind="stable")]
                found, first = np.unique(node[rows], return_index=True)
                parts = np.split(rows, first[1:]) if len(found) else []
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.int32()), *(pa.array([a[p].tobytes() for p in parts], pa.binary())
                                                    for a in (keys, x, label))], ["node", "keys", "x", "label"])

    # Rows that are few may stand for much work, so the number of tasks is set.
    tasks = max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), len(tops.feature) // 20)
    return _rows(df).mapInArrow(run, _DEALT).repartition(tasks, "node")


def _unpacked(dealt: pa.Table, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, x, label = (np.frombuffer(b"".join(dealt[c].to_pylist()), kind)
                      for c, kind in (("keys", np.uint64), ("x", np.uint8), ("label", np.int8)))
    return keys, x.reshape(-1, n_features), label


# ---------------------------------------------------------------- upper nodes

def grow_tops(train: DataFrame, cuts: list[np.ndarray], weights: dict[int, float]) -> DataFrame:
    """The upper nodes of all trees; the first ones are the roots.  Nodes
    without ``feature`` and ``share`` have branches below them."""
    ship_package(train.sparkSession)
    costs, n_features = np.array([weights[0], weights[1]]), len(cuts)
    tried = max(1, int(n_features ** 0.5))
    nodes = [[tree, -1, 0, 0, math.nan, 0.0] for tree in range(TREES)]
    # Nodes that need a split, with the first of the candidates to try.
    todo = dict.fromkeys(range(TREES), 0) if train.count() > BRANCH_ROWS else {}
    # Each task counts for all nodes, so more tasks than cores would only add
    # counts to shuffle.  All levels read the same rows, which are dealt once.
    rows = _rows(train, train.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.DISK_ONLY)
    try:
        while todo:
            splits = _best_splits(rows, cuts, nodes, todo, tried, costs)
            after: dict[int, int] = {}
            for node, feature, cut, gain, left, total in sorted(splits):
                left, total = np.array(left), np.array(total)
                if gain >= 0 and total.min() > 0:
                    nodes[node][1:4], nodes[node][5] = [feature, cut, len(nodes)], gain
                    for counts in (left, total - left):
                        large = counts.sum() > BRANCH_ROWS
                        if large and counts.min() > 0:
                            after[len(nodes)] = 0
                        nodes.append([nodes[node][0], -1, 0, 0,
                                      float(_share(counts, costs)) if large and not counts.min() else math.nan, 0.0])
                elif total.min() > 0 and todo[node] + tried < n_features:
                    after[node] = todo[node] + tried
                else:
                    nodes[node][4] = float(_share(total, costs))
            todo = after
    finally:
        rows.unpersist()
    return train.sparkSession.createDataFrame([(i, *n) for i, n in enumerate(nodes)], _TOPS)


def _best_splits(rows: DataFrame, cuts: list[np.ndarray], nodes: list[list], todo: dict[int, int],
                 tried: int, costs: np.ndarray) -> list[tuple]:
    """The best split of each node in ``todo`` among some of its candidates."""
    tops = _nodes(nodes)
    order = sorted(todo, key=lambda n: (nodes[n][0], n))
    place = np.full(len(nodes), -1)
    place[order] = np.arange(len(order))
    trees, first = np.unique([nodes[n][0] for n in order], return_index=True)
    spans = list(zip(trees.tolist(), first.tolist(), [*first[1:].tolist(), len(order)]))
    candidates = _candidates(_ids(order), len(cuts))
    chosen = np.stack([np.take(c, np.arange(todo[n], todo[n] + tried), mode="wrap") for n, c in zip(order, candidates)])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(order), tried, BINS, 2), np.int64)
        for batch in batches:
            keys, x, label = _read(batch, cuts)
            for tree, a, b in spans:
                times, at = drawn(keys, tree), place[tops.leaves(x, tree)]
                used = np.flatnonzero((at >= 0) & (times > 0))
                at = at[used]
                for i in range(tried):
                    cell = ((at - a) * BINS + x[used, chosen[at, i]]) * 2 + label[used]
                    counts[a:b, i] += np.bincount(cell, times[used], (b - a) * BINS * 2).astype(np.int64).reshape(
                        b - a, BINS, 2)
        yield pa.RecordBatch.from_arrays([pa.array(order, pa.int32()), pa.array([c.tobytes() for c in counts])],
                                         ["node", "counts"])

    def best(parts: pa.Table) -> pa.Table:
        node = parts["node"][0].as_py()
        counts = sum(np.frombuffer(c.as_py(), np.int64) for c in parts["counts"]).reshape(tried, BINS, 2)
        total, left = counts[0].sum(axis=0), np.cumsum(counts, axis=1)
        gain = gains(left, total, costs)
        i, cut = np.unravel_index(np.argmax(gain), gain.shape)
        return pa.table({"node": pa.array([node], pa.int32()), "feature": pa.array([chosen[place[node], i]], pa.int32()),
                         "cut": pa.array([cut], pa.int32()), "gain": [gain[i, cut]],
                         "left": [left[i, cut]], "total": [total]})

    return [tuple(r) for r in rows.mapInArrow(count, "node int, counts binary").groupBy("node").applyInArrow(
        best, "node int, feature int, cut int, gain double, left array<long>, total array<long>").collect()]


def _nodes(rows: list) -> Nodes:
    """From lists of tree, feature, cut, left and share."""
    columns = list(zip(*rows))
    return Nodes(*(np.array(columns[i]) for i in (1, 2, 3)), np.array(columns[4], float))


# ---------------------------------------------------------------- branches

def grow_branches(train: DataFrame, cuts: list[np.ndarray], tops: DataFrame, weights: dict[int, float]) -> DataFrame:
    """The branch below each upper node that has one, grown until all leaves
    hold one class or rows that no feature tells apart."""
    ship_package(train.sparkSession)
    costs, n_features = np.array([weights[0], weights[1]]), len(cuts)
    upper = _upper(tops)
    tree_of = np.array([r[0] for r in upper])

    def grow(dealt: pa.Table) -> pa.Table:
        node = dealt["node"][0].as_py()
        tree = int(tree_of[node])
        keys, x, label = _unpacked(dealt, n_features)
        branch, gained = grown(x, label, drawn(keys, tree), _ids(node), costs)
        return pa.table({
            "node": pa.array([node], pa.int32()), "tree": pa.array([tree], pa.int32()),
            **{name: pa.array([getattr(branch, name).astype(kind).tobytes()], pa.binary())
               for name, kind in _KINDS.items()}, "gains": [gained]})

    return _dealt(train, cuts, _nodes(upper), True).groupBy("node").applyInArrow(grow, _BRANCHES)


_KINDS = {"feature": np.int16, "cut": np.uint8, "left": np.int32, "share": np.float64}


def grown(x: np.ndarray, label: np.ndarray, times: np.ndarray, ids: np.ndarray, weights: np.ndarray
          ) -> tuple[Nodes, np.ndarray]:
    """A branch over rows that count ``times`` each, and the gain by feature."""
    gained = np.zeros(x.shape[1])
    levels, size = [], 0
    at = np.zeros(len(x), np.int64)
    while len(ids):
        n = len(ids)
        total = np.bincount(at * 2 + label, times, 2 * n).reshape(n, 2)
        feature, cut, left = np.full(n, -1), np.zeros(n, np.int64), np.zeros(n, np.int64)
        mixed = total.min(axis=1) > 0
        kept = mixed[at]
        x, label, times, at = x[kept], label[kept], times[kept], at[kept]
        gain = _split(x, label, times, at, total, _candidates(ids, x.shape[1]), weights, mixed, feature, cut)
        split = np.flatnonzero(feature >= 0)
        np.add.at(gained, feature[split], gain[split])
        size += n
        left[split] = size + 2 * np.arange(len(split))
        levels.append((feature, cut, left, _share(total, weights)))
        kept = feature[at] >= 0
        x, label, times, at = x[kept], label[kept], times[kept], at[kept]
        at = left[at] - size + (x[np.arange(len(x)), feature[at]] > cut[at])
        ids = _hashed(np.repeat(ids[split], 2) + np.tile(np.array([1, 2], np.uint64), len(split)) * _STEP)
    return Nodes(*(np.concatenate(c) for c in zip(*levels))), gained


def _split(x, label, times, at, total, candidates, weights, mixed, feature, cut) -> np.ndarray:
    """Set the best split of each ``mixed`` node and return the gains.  Further
    candidates are tried only where none of the first can split the node."""
    n_features = x.shape[1]
    tried = max(1, int(n_features ** 0.5))
    best = np.full(len(total), -1.0)
    for i in range(n_features):
        if i % tried == 0:
            rows = np.flatnonzero((mixed & (best < 0))[at])
        if not len(rows):
            break
        value = at[rows] * BINS + x[rows, candidates[at[rows], i]]
        order = np.argsort(value, kind="stable")
        value, used = value[order], rows[order]
        # Counts of both classes up to the end of each bin of each node.
        ends = np.flatnonzero(np.append(value[1:] != value[:-1], True))
        counts = np.cumsum(np.stack([times[used] * (label[used] == c) for c in (0, 1)], axis=1), axis=0)[ends]
        node = value[ends] // BINS
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        before = np.concatenate([np.zeros((1, 2), counts.dtype), counts])[first]
        width = np.diff(np.append(first, len(node)))
        gain = gains(counts - np.repeat(before, width, axis=0), total[node], weights)
        top = np.maximum.reduceat(gain, first)
        at_top = np.flatnonzero(gain == np.repeat(top, width))
        nodes, where = np.unique(node[at_top], return_index=True)
        better = top > best[nodes]
        nodes, where = nodes[better], at_top[where[better]]
        best[nodes], feature[nodes] = gain[where], candidates[nodes, i]
        cut[nodes] = value[ends[where]] % BINS
    return best


# ---------------------------------------------------------------- use

def _upper(tops: DataFrame) -> list:
    return [tuple(r)[1:] for r in sorted(tops.collect())]


def score(df: DataFrame, cuts: list[np.ndarray], tops: DataFrame, branches: DataFrame) -> DataFrame:
    """(community, year_week, label, prediction, probability): the mean over all
    trees of the share of class 1 in the leaf that a row comes to."""
    ship_package(df.sparkSession)
    upper, n_features = _nodes(_upper(tops)), len(cuts)

    def in_tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, x, _ = _read(batch, cuts)
            share = sum(np.nan_to_num(upper.share[upper.leaves(x, tree)]) for tree in range(TREES))
            yield pa.RecordBatch.from_arrays([keys.view(np.int64), share], ["key", "share"])

    def in_branch(dealt: pa.Table, branch: pa.Table) -> pa.Table:
        if not dealt.num_rows:
            return pa.table({"key": pa.array([], pa.int64()), "share": pa.array([], pa.float64())})
        keys, x, _ = _unpacked(dealt, n_features)
        share = np.full(len(keys), 0.5)  # of a tree whose sample is empty
        if branch.num_rows:
            nodes = Nodes(*(np.frombuffer(branch[c][0].as_py(), kind) for c, kind in _KINDS.items()))
            share = nodes.share[nodes.leaves(x, 0)]
        return pa.table({"key": keys.view(np.int64), "share": share})

    shares = (_dealt(df, cuts, upper, False).groupBy("node").cogroup(branches.groupBy("node"))
              .applyInArrow(in_branch, "key long, share double")
              .unionAll(_rows(df).mapInArrow(in_tops, "key long, share double")))
    chance = shares.groupBy("key").agg((F.sum("share") / TREES).alias("probability"))
    return _keyed(df).join(chance.hint("merge"), "key").select(
        "community", "year_week", F.col("label").cast("int").alias("label"),
        (F.col("probability") > 0.5).cast("int").alias("prediction"), "probability")


def importance(tops: DataFrame, branches: DataFrame, names: list[str]) -> DataFrame:
    """Impurity importance per predictor (normalised per tree, averaged)."""
    found = (branches.select("tree", F.posexplode("gains").alias("feature", "gain"))
             .unionAll(tops.where("feature >= 0").select("tree", "feature", "gain"))
             .groupBy("tree", "feature").agg(F.sum("gain").alias("gain")).collect())
    gained = np.zeros((TREES, len(names)))
    for tree, feature, gain in found:
        gained[tree, feature] = gain
    gained = gained[gained.sum(axis=1) > 0]
    mean = (gained / gained.sum(axis=1, keepdims=True)).sum(axis=0) / max(len(gained), 1)
    return tops.sparkSession.createDataFrame([(n, float(v)) for n, v in zip(names, mean)],
                                             "feature string, importance double")
