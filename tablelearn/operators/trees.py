"""Exact decision trees and forests, grown level by level.

A split may lie at any value that occurs. The rows are sorted once by the values of every feature. For each level, tasks
then walk through their ranges of values, keep the class counts of all open nodes of all trees up to date, and note the
best split of every node. The driver gets the counts and the best splits of each range; neither grows with the rows in it.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.random import hash_uniform
from tablelearn.operators.sums import sum_over_rows
from tablelearn.operators.vectors import batch_matrix
from tablelearn.session import ensure_checkpoint_dir

#: Gains that differ by less count as equal.
TIE = 1e-12
#: Values that a task walks through, and most such ranges; with more rows, ranges are longer.
RANGE_ROWS, MOST_RANGES = 1 << 16, 400
#: Rows that are placed in all trees at once.
ROWS_AT_ONCE = 4096


@dataclass
class Trees:
    """Trees by tree and node. The root is node 1, the children of node i are 2i (left) and 2i + 1; a leaf has feature -1."""
    classes: list[int]
    feature: np.ndarray
    threshold: np.ndarray
    counts: np.ndarray

    def leaves(self, x: np.ndarray) -> np.ndarray:
        """The node that each row (first axis) reaches in each tree (second axis)."""
        tree = np.arange(len(self.feature))
        node = np.ones((len(x), len(tree)), np.int64)
        while True:
            feature = self.feature[tree, node]
            inner = feature >= 0
            if not inner.any():
                return node
            right = np.take_along_axis(x, np.maximum(feature, 0), axis=1) > self.threshold[tree, node]
            node = np.where(inner, 2 * node + right, node)

    def votes(self, x: np.ndarray) -> np.ndarray:
        """The class that each tree gives each row, as its place among the classes."""
        return self.counts.argmax(axis=2)[np.arange(len(self.feature)), self.leaves(x)]


def poisson_weights(key: str, trees: int, seed: int) -> Column:
    """How often each tree's sample holds the row: draws with replacement, as many as there are rows on average.

    Each weight hashes the row's key and the tree, so that a sample is the same however the rows are partitioned.
    """
    below = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)]).tolist()

    def weight(u: Column) -> Column:
        return sum([(u >= b).cast("int") for b in below[1:]], (u >= below[0]).cast("int")).cast("byte")

    draws = F.transform(F.sequence(F.lit(0), F.lit(trees - 1)), lambda tree: hash_uniform(key, tree, seed=seed))
    return F.transform(draws, weight)


def entropy(counts: np.ndarray) -> np.ndarray:
    """Base-2 entropy of the classes (last axis), times the number of rows."""
    total = counts.sum(axis=-1, keepdims=True)
    return (counts * np.log2(np.maximum(total, 1) / np.maximum(counts, 1))).sum(axis=-1)


class BestSplits:
    """Best split so far of every node: its gain (below zero: none), value and class counts on the left.

    Values have to come in rising order. Of equal gains the lowest value wins.
    """

    def __init__(self, totals: np.ndarray):
        self.totals, self.whole, self.n = totals, entropy(totals), totals.sum(axis=1)
        self.gain, self.value = np.full(len(totals), -1.0), np.zeros(len(totals))
        self.left = np.zeros_like(totals)

    def offer(self, node: np.ndarray, value: np.ndarray, left: np.ndarray) -> None:
        """Splits of some nodes (sorted, each with rising values); those with nothing on one side are passed over."""
        n_left = left.sum(axis=1)
        real = np.flatnonzero((n_left > 0) & (n_left < self.n[node]))
        if not len(real):
            return
        node, value, left = node[real], value[real], left[real]
        gain = np.maximum((self.whole[node] - entropy(left) - entropy(self.totals[node] - left)) / self.n[node], 0)
        starts = np.flatnonzero(np.diff(node, prepend=-1))
        top = np.repeat(np.maximum.reduceat(gain, starts), np.diff(starts, append=len(node)))
        good = np.flatnonzero((gain >= top - TIE) & (top > self.gain[node] + TIE))
        good = good[np.diff(node[good], prepend=-1) > 0]
        self.gain[node[good]], self.value[node[good]], self.left[node[good]] = top[good], value[good], left[good]


def sorted_values(base: DataFrame, n_values: int) -> DataFrame:
    """The rows once per feature (feature, value), sorted by both over all partitions, in the shared checkpoint folder."""
    ensure_checkpoint_dir(base.sparkSession)
    ranges = max(1, min(MOST_RANGES, -(-n_values // RANGE_ROWS)))
    return (base.select("x", "class", "weights", F.posexplode("x").alias("feature", "value"))
            .repartitionByRange(ranges, "feature", "value").sortWithinPartitions("feature", "value").checkpoint())


@dataclass
class Level:
    """The open nodes of one level of all trees, numbered tree by tree; `is_open` has an entry for each of them."""
    model: Trees
    first: int
    is_open: np.ndarray

    def placed(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """For rows of one feature at a time: feature, values, and the node, row, class and weight of all that are in open nodes.

        These are sorted by node, then by row.
        """
        width = len(self.is_open) // len(self.model.feature)
        for batch in batches:
            features = batch.column(3).to_numpy()
            edges = np.flatnonzero(np.diff(features)) + 1
            for start, end in zip([0, *edges], [*edges, batch.num_rows]):
                for at in range(start, end, ROWS_AT_ONCE):
                    part = batch.slice(at, min(end - at, ROWS_AT_ONCE))
                    weights = part.column(2).flatten().to_numpy().reshape(part.num_rows, -1)
                    reached = self.model.leaves(batch_matrix(part, "x", part.column(0).value_lengths()[0].as_py()))
                    here = np.where(reached >= self.first, reached - self.first, 0) + np.arange(weights.shape[1]) * width
                    row, tree = np.nonzero((weights > 0) & (reached >= self.first) & self.is_open[here])
                    node = here[row, tree]
                    order = np.argsort(node.astype(np.uint16) if len(self.is_open) < 1 << 16 else node, kind="stable")
                    row, tree = row[order], tree[order]
                    yield (int(features[start]), part.column(4).to_numpy(), node[order], row, part.column(1).to_numpy()[row],
                           weights[row, tree].astype(np.int64))


def count_classes(node: np.ndarray, of: np.ndarray, weight: np.ndarray, shape: tuple[int, int]) -> np.ndarray:
    return np.bincount(node * shape[1] + of, weight, shape[0] * shape[1]).astype(np.int64).reshape(shape)


def range_counts(level: Level, classes: int) -> Callable:
    """Task that counts the classes of every open node in each feature's part of a range."""
    shape = len(level.is_open), classes

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for feature, _, node, _, of, weight in level.placed(batches):
            found[feature] = found.get(feature, 0) + count_classes(node, of, weight, shape)
        for feature, counts in found.items():
            yield pa.RecordBatch.from_pydict({"feature": pa.array([feature], pa.int32()), "counts": [counts.tobytes()],
                                              "range": pa.array([TaskContext.get().partitionId()], pa.int32())})

    return run


def range_splits(level: Level, before: dict[tuple[int, int], np.ndarray], totals: np.ndarray) -> Callable:
    """Task that finds the best split of every open node in each feature's part of a range.

    `before` has the class counts of all lower values by feature and range, `totals` those of all values.
    """
    every = np.arange(len(totals))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = TaskContext.get().partitionId()
        found: dict[int, tuple[BestSplits, np.ndarray]] = {}
        last = None
        for feature, values, node, row, of, weight in level.placed(batches):
            if feature not in found:
                if last is not None:
                    best.offer(every, np.full(len(every), last), seen)
                best, seen, last = BestSplits(totals), before[feature, place].copy(), values[0]
                found[feature] = best
            value = values[row]
            # Rows with a batch's last value may go on in the next one, so it is offered as soon as a greater value follows.
            if values[-1] != last:
                ended = np.setdiff1d(every, node[value == last])
                best.offer(ended, np.full(len(ended), last), seen[ended])
            last = values[-1]
            if len(node):
                own = np.zeros((len(node), totals.shape[1]), np.int64)
                own[np.arange(len(node)), of] = weight
                upto = np.cumsum(own, axis=0)
                starts = np.flatnonzero(np.diff(node, prepend=-1))
                lower = np.repeat((upto - own)[starts], np.diff(starts, append=len(node)), axis=0)
                ends = np.append((node[1:] != node[:-1]) | (value[1:] != value[:-1]), True) & (value != last)
                best.offer(node[ends], value[ends], (upto - lower + seen[node])[ends])
                seen += count_classes(node, of, weight, totals.shape)
        if last is not None:
            best.offer(every, np.full(len(every), last), seen)
        for feature, best in found.items():
            yield pa.RecordBatch.from_pydict({
                "feature": pa.array([feature], pa.int32()), "range": pa.array([place], pa.int32()), "gain": [best.gain.tobytes()],
                "value": [best.value.tobytes()], "left": [best.left.tobytes()]})

    return run


def fit_trees(rows: DataFrame, features: list[str], label: str, depth: int, weights: Column | None = None,
              trees: int = 1) -> Trees:
    """Trees that choose their splits by the gain in base-2 entropy.

    A node is split on `feature <= value` against `feature > value` at any value that occurs in it, also without a gain. The
    best gain wins; of equal gains the first feature, then the lowest value. A node stays a leaf if it has one class, if all
    its rows are equal, or at `depth`. `weights` has for each tree how often the row counts (once if it isn't given). Rows
    with a null in a feature or the label are left out.
    """
    rows = rows.where(F.forall(F.array(*[F.col(c).isNotNull() for c in (*features, label)]), lambda known: known))
    sizes = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    classes = sorted(sizes)
    shape = trees, 2 ** (depth + 1)
    model = Trees(classes, np.full(shape, -1), np.zeros(shape), np.zeros((*shape, max(1, len(classes))), np.int64))
    if not classes:
        return model
    place = F.array_position(F.lit(classes), F.col(label)).cast("int") - 1
    # Adding zero makes -0.0 and 0.0 the same value.
    base = rows.select(F.array(*[F.col(f).cast("double") + F.lit(0.0) for f in features]).alias("x"), place.alias("class"),
                       (F.array(F.lit(1)) if weights is None else weights).alias("weights"))
    values = sorted_values(base, sum(sizes.values()) * len(features))

    def root(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros((len(classes), trees))
        np.add.at(counts, batch.column(0).to_numpy(), batch.column(1).flatten().to_numpy().reshape(-1, trees))
        return counts.T.ravel()

    once = values.where("feature = 0").select("class", "weights")
    model.counts[:, 1] = sum_over_rows(once, root, trees * len(classes)).reshape(trees, -1)
    for depth_now in range(depth):
        first = 2 ** depth_now
        totals = model.counts[:, first:2 * first].reshape(-1, len(classes))
        level = Level(model, first, (totals > 0).sum(axis=1) > 1)
        if not level.is_open.any():
            break
        totals = np.where(level.is_open[:, None], totals, 0)
        before, sums = {}, {}
        for r in sorted(values.mapInArrow(range_counts(level, len(classes)), "feature int, counts binary, range int").collect(),
                        key=lambda r: (r.feature, r.range)):
            before[r.feature, r.range] = sums.get(r.feature, np.zeros_like(totals))
            sums[r.feature] = before[r.feature, r.range] + np.frombuffer(r.counts, np.int64).reshape(totals.shape)
        found = sorted(values.mapInArrow(range_splits(level, before, totals),
                                         "feature int, range int, gain binary, value binary, left binary").collect(),
                       key=lambda r: (r.feature, r.range))
        gains = np.stack([np.frombuffer(r.gain) for r in found])
        chosen = (gains >= gains.max(axis=0) - TIE).argmax(axis=0)
        for i in np.flatnonzero(gains.max(axis=0) >= 0):
            tree, node, r = i // first, first + i % first, found[chosen[i]]
            left = np.frombuffer(r.left, np.int64).reshape(totals.shape)[i]
            model.feature[tree, node], model.threshold[tree, node] = r.feature, np.frombuffer(r.value)[i]
            model.counts[tree, 2 * node], model.counts[tree, 2 * node + 1] = left, totals[i] - left
    return model
