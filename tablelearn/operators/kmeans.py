"""K-means for many numbers of clusters at once: all fits share every pass over the rows."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.sums import sum_over_rows
from tablelearn.operators.vectors import batch_matrix, slices

PASSES = 300
#: Rows whose distances to the centres, or to as many other rows, are held at once.
BLOCK = 512


def nearest(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the nearest centre (the first of equally near ones) and the squared distance to it."""
    apart = ((x[:, None] - centres) ** 2).sum(axis=2)
    return apart.argmin(axis=1), apart.min(axis=1)


@dataclass
class Fit:
    """Centres of one start, the rows that may still replace an empty cluster, and the last pass's sizes and inertia."""
    wanted: int
    centres: np.ndarray
    spare: list[np.ndarray] = field(repr=False)
    sizes: np.ndarray | None = None
    inertia: float = np.inf
    done: bool = False

    def move(self, sizes: np.ndarray, sums: np.ndarray, inertia: float) -> None:
        """Centres become the means of their rows; the fit is done when none moves."""
        self.sizes, self.inertia = sizes, inertia
        moved = []
        for size, total in zip(sizes, sums):
            if size:
                moved.append(total / size)
            elif self.spare:
                moved.append(self.spare.pop(0))
        moved = np.array(moved)
        self.done = moved.shape == self.centres.shape and bool(np.abs(moved - self.centres).max(initial=0) < 1e-9)
        if not self.done:
            self.centres = moved


def fit_many(rows: DataFrame, key: str, vector: str, length: int, ks: list[int], starts: int = 5, seed: int = 42) -> dict[int, Fit]:
    """The best of several starts for every number of clusters, by inertia (sum of squared distances to the centres).

    A start takes rows drawn by a hash of their key; smaller numbers of clusters take the first ones of the same draw. A
    cluster that loses its last row takes the next drawn row, or ends when none is left, as happens with fewer different
    rows than clusters. There are as many passes as the slowest fit needs. `rows` should be stored; without rows, a ValueError
    is raised.
    """
    fits = []
    for start in range(starts):
        drawn = rows.orderBy(F.xxhash64(F.lit(seed + start), key), key).limit(2 * max(ks)).select(vector).collect()
        if not drawn:
            raise ValueError("no rows to cluster")
        drawn = [np.array(r[0]) for r in drawn]
        fits += [Fit(k, np.array(drawn[:k]), drawn[k:]) for k in ks]
    rows = rows.select(vector)
    for _ in range(PASSES):
        open_fits = [f for f in fits if not f.done]
        if not open_fits:
            break
        centres = [f.centres for f in open_fits]

        def moments(batch: pa.RecordBatch, centres: list[np.ndarray] = centres) -> np.ndarray:
            parts = [np.zeros((len(c), 2 + length)) for c in centres]
            for start in range(0, batch.num_rows, BLOCK):
                x = batch_matrix(batch.slice(start, BLOCK), vector, length)
                for part, c in zip(parts, centres):
                    place, apart = nearest(x, c)
                    np.add.at(part, place, np.column_stack([np.ones(len(x)), apart, x]))
            return np.concatenate([p.ravel() for p in parts])

        ends = np.cumsum([len(c) for c in centres])
        sums = sum_over_rows(rows, moments, int(ends[-1]) * (2 + length)).reshape(-1, 2 + length)
        for fit, part in zip(open_fits, np.split(sums, ends[:-1])):
            fit.move(part[:, 0], part[:, 2:], float(part[:, 1].sum()))
    # A start that ended with fewer clusters than others counts only if all did.
    return {k: min((f for f in fits if f.wanted == k), key=lambda f: (-len(f.centres), f.inertia)) for k in ks}


def assign(rows: DataFrame, key: str, vector: str, length: int, fit: Fit) -> DataFrame:
    """Nearest centre of every row (the first of equally near ones) as `cluster`, and the squared distance to it as `dist2`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, length * len(fit.centres)):
            place, apart = nearest(batch_matrix(batch, vector, length), fit.centres)
            yield pa.RecordBatch.from_pydict({key: batch.column(0), "cluster": pa.array(place, pa.int32()), "dist2": apart})

    return rows.select(key, vector).mapInArrow(run, f"{key} {rows.schema[key].dataType.simpleString()}, cluster int, dist2 double")


def mean_silhouettes(rows: DataFrame, key: str, vector: str, length: int, fits: dict[int, Fit]) -> dict[int, float]:
    """Mean silhouette of the rows for every fit; distances of zero inside the own cluster are left out.

    Rows without another one at a distance in their cluster don't count; a fit with such rows only has none. All rows meet all
    rows once for all fits, in blocks that return a sum per row and cluster.
    """
    ks = list(fits)
    sizes = np.concatenate([fits[k].sizes for k in ks])
    starts = np.cumsum([0] + [len(fits[k].sizes) for k in ks])
    blocks = max(1, -(-rows.count() // BLOCK))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    kept = rows.select(F.col(key).alias("id"), F.col(vector).alias("x"))

    def members(x: np.ndarray) -> np.ndarray:
        """Whether each row is in each cluster of each fit."""
        found = np.zeros((len(x), len(sizes)))
        for k, start in zip(ks, starts):
            found[np.arange(len(x)), start + nearest(x, fits[k].centres)[0]] = 1
        return found

    def sums(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({"id": [], "found": []})
        y = np.stack(others.x.to_numpy())
        of = members(y)
        parts = []
        for start in range(0, len(own), BLOCK):
            x = np.stack(own.x.iloc[start:start + BLOCK].to_numpy())
            apart = np.sqrt(sum((x[:, i, None] - y[:, i]) ** 2 for i in range(length)))
            parts.append(np.stack([apart @ of, (apart == 0) @ of, members(x)], axis=2))
        return pd.DataFrame({"id": own.id, "found": [r.tolist() for part in parts for r in part]})

    grid = ["block", "with"]
    left = kept.withColumn("block", block).withColumn("with", every).groupBy(*grid)
    right = kept.withColumn("with", block).withColumn("block", every).groupBy(*grid)
    clusters = rows.sparkSession.createDataFrame(
        [(int(start) + i, k, float(n)) for k, start in zip(ks, starts) for i, n in enumerate(fits[k].sizes)],
        "place int, k int, size double")
    total, zeros, own = (F.col("found")[i] for i in range(3))
    per_cluster = (left.cogroup(right).applyInPandas(sums, "id long, found array<array<double>>")
                   .select("id", F.posexplode("found").alias("place", "found"))
                   .groupBy("id", "place").agg(F.sum(total).alias("total"), F.sum(zeros).alias("zeros"), F.max(own).alias("own"))
                   .join(F.broadcast(clusters), "place"))
    inside = F.when((F.col("own") == 1) & (F.col("size") > F.col("zeros")), F.col("total") / (F.col("size") - F.col("zeros")))
    outside = F.when((F.col("own") == 0) & (F.col("size") > 0), F.col("total") / F.when(F.col("size") > 0, F.col("size")))
    each = per_cluster.groupBy("k", "id").agg(F.max(inside).alias("a"), F.min(outside).alias("b"))
    score = F.when(F.col("a").isNotNull() & F.col("b").isNotNull(), (F.col("b") - F.col("a")) / F.greatest("a", "b"))
    return {r.k: r.s for r in each.groupBy("k").agg(F.avg(score).alias("s")).collect()}


def choose_k(inertia: pd.Series) -> pd.DataFrame:
    """How much each further cluster gains, and the number of clusters chosen from it; `inertia` has its number as index.

    One candidate is the first number whose relative gain is below five percent (else that of the largest one), the other the
    number after which the gain drops most. The smaller one is chosen. Gains after an inertia of zero are undefined.
    """
    gain = -inertia.diff()
    relative = gain / inertia.shift().where(inertia.shift() > 0)
    drop = gain.shift() - gain
    small = relative.index[relative < 0.05]
    candidates = [small[0]] if len(small) else [relative.idxmax()] if relative.notna().any() else []
    candidates += [drop.idxmax()] if drop.notna().any() else []
    chosen = min(candidates, default=inertia.index[0])
    return pd.DataFrame({"inertia": inertia, "gain": gain, "rel_gain": relative, "gain_drop": drop, "chosen": inertia.index == chosen})
