"""Mining hard negatives: vectors of another label that are nearly as similar to an anchor as its positives."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablelearn.llm.exact_topk import scores
from tablelearn.llm.storage import stored
from tablelearn.session import work_dir

#: Anchors whose directions place the clusters, anchors that share a cluster on average, and most clusters.
SAMPLE, CLUSTER_SIZE, MOST_CLUSTERS = 4096, 256, 64
#: Steps into which the range of upper bounds is cut, and rows of a list's first part; each further part is as many times longer.
LEVELS, FIRST_PART, LONGER = 256, 1 << 16, 8
#: Rows of a list and searches that meet in one task, and rows that are scored between two checks for the end.
ROWS_AT_ONCE, SEARCHES_AT_ONCE, STEP = 8192, 2048, 1024
#: Room for rounding in angles.
SLACK = 1e-6
NOTHING = np.iinfo(np.int64).min
NEGATIVES = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Cluster:
    """A cone that holds the anchors of a cluster: its axis, and the widest angle of an anchor to it."""
    axis: np.ndarray
    angle: float = 0.0


def directions(vectors: np.ndarray) -> np.ndarray:
    x = vectors.astype(np.float64)
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def angles(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(directions(vectors) @ axes.T, -1, 1))


def place_axes(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Axes of spherical k-means, from evenly spaced first ones."""
    unit = directions(vectors)
    axes = unit[np.linspace(0, len(unit) - 1, clusters).astype(int)]
    for _ in range(10):
        nearest = np.argmax(unit @ axes.T, axis=1)
        sums = np.zeros_like(axes)
        np.add.at(sums, nearest, unit)
        used = np.linalg.norm(sums, axis=1) > 0
        axes[used] = directions(sums[used])
    return axes


def by_length(vectors: pd.Series):
    """Positions and matrices of the vectors of each length."""
    lengths = vectors.map(len).to_numpy()
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield int(length), at, np.stack(vectors.iloc[at].to_numpy())


def clustered(anchors: DataFrame) -> tuple[DataFrame, list[Cluster]]:
    """The anchors with the number of their cluster, and the clusters. Only vectors of equal length share one."""
    drawn = anchors.select("vector", F.xxhash64("vec_id").alias("h")).orderBy("h").limit(SAMPLE).toPandas()
    sizes = {r.length: r["count"] for r in anchors.groupBy(F.size("vector").alias("length")).count().collect()}
    clusters: list[Cluster] = []
    first = {}
    samples = {length: matrix for length, _, matrix in by_length(drawn.vector)} if sizes else {}
    for length, size in sizes.items():
        sample = samples.get(length, np.eye(1, length))  # any axis will do for a rare length that wasn't drawn
        first[length] = len(clusters), place_axes(sample, min(MOST_CLUSTERS, len(sample), -(-size // CLUSTER_SIZE)))
        clusters += [Cluster(axis) for axis in first[length][1]]

    @F.pandas_udf("cluster int, angle double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        cluster, angle = np.zeros(len(vectors), np.int32), np.zeros(len(vectors))
        for length, at, matrix in by_length(vectors):
            start, axes = first[length]
            apart = angles(matrix, axes)
            cluster[at], angle[at] = start + apart.argmin(axis=1), apart.min(axis=1)
        return pd.DataFrame({"cluster": cluster, "angle": angle})

    placed = anchors.select("*", nearest("vector").alias("found")).select("*", "found.*").drop("found")
    return placed, clusters


def bounds(vectors: np.ndarray, clusters: list[Cluster]) -> np.ndarray:
    """Per vector and cluster: largest inner product with a unit vector inside the cluster's cone."""
    apart = angles(vectors, np.stack([c.axis for c in clusters])) - np.array([c.angle for c in clusters]) - SLACK
    return np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True) * np.cos(np.maximum(apart, 0))


def listed(rows: DataFrame, clusters: list[Cluster], longest: float) -> DataFrame:
    """The rows once for each cluster of their length, with their upper bound and its level, 0 being the highest."""
    lengths = {len(c.axis) for c in clusters}
    own = {length: [i for i, c in enumerate(clusters) if len(c.axis) == length] for length in lengths}

    @F.pandas_udf("array<struct<cluster:int,bound:double>>")
    def bound(vectors: pd.Series) -> pd.Series:
        found = pd.Series([[]] * len(vectors), dtype=object)
        for length, at, matrix in by_length(vectors):
            if length in own:
                values = bounds(matrix, [clusters[i] for i in own[length]]).tolist()
                for i, row in zip(at, values):
                    found.iat[i] = [{"cluster": c, "bound": b} for c, b in zip(own[length], row)]
        return found

    level = F.floor((1 - F.col("bound") / F.lit(longest * (1 + SLACK))) / 2 * LEVELS).cast("int")
    return rows.select("vec_id", "vector", "label", F.inline(bound("vector"))).withColumn("level", level)


def every(blocks: Column) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), blocks.cast("long") - 1))


def best_rows(found: pd.DataFrame, k: int) -> pd.DataFrame:
    found = found.sort_values(["search", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("search").head(k)


def walk(k: int, same_label: bool):
    """All searches of a cluster go down the same list until no later row can be among their first k."""
    def run(searches: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        best = pd.DataFrame({"search": [], "vec_id": [], "score": []}, dtype="int64")
        if searches.empty or rows.empty:
            return pd.DataFrame({"anchor_id": [], "part": [], "vec_id": [], "score": []}, dtype="int64")
        rows = rows.sort_values("bound", ascending=False)
        vectors, bound = np.stack(rows.vector.to_numpy()), rows.bound.to_numpy()
        ids, labels = rows.vec_id.to_numpy(), rows.label.to_numpy()
        _, one, own = np.unique(searches.anchor_id.to_numpy(), return_index=True, return_inverse=True)
        anchors = np.stack(searches.anchor.iloc[one].to_numpy())
        length = np.linalg.norm(anchors.astype(np.float64), axis=1)[own] * (1 + SLACK)
        low, high, least = (searches[c].to_numpy() for c in ("low", "high", "least"))
        least = np.maximum(least, low)
        anchor_id, anchor_label = searches.anchor_id.to_numpy(), searches.anchor_label.to_numpy()
        going = np.arange(len(searches))
        for start in range(0, len(rows), STEP):
            going = going[length[going] * bound[start] + SLACK >= least[going]]
            if not len(going):
                break
            part = slice(start, start + STEP)
            used, at = np.unique(own[going], return_inverse=True)
            score = scores(anchors[used], vectors[part])[at]
            fits = (labels[part] == anchor_label[going, None]) == same_label
            fits &= (ids[part] != anchor_id[going, None]) & (score >= least[going, None]) & (score <= high[going, None])
            score = np.where(fits, score, NOTHING)
            if score.shape[1] > k:
                fits &= score >= np.partition(score, -k, axis=1)[:, -k, None]
            search, row = np.nonzero(fits)
            more = pd.DataFrame({"search": going[search], "vec_id": ids[part][row], "score": score[search, row]})
            best = best_rows(pd.concat([best, more]), k)
            full = best.groupby("search").score.agg(["size", "min"])
            full = full[full["size"] == k]
            least[full.index] = np.maximum(least[full.index], full["min"])
        return pd.DataFrame({"anchor_id": anchor_id[best.search], "part": searches.part.to_numpy()[best.search],
                             "vec_id": best.vec_id, "score": best.score})
    return run


@dataclass
class Lists:
    """Candidates in one list per cluster, each in the order of their upper bounds and cut into parts.

    `parts` has for each part the lowest level of every cluster in it and the number of its rows.
    """
    rows: DataFrame
    parts: list[dict[int, tuple[int, int]]]
    longest: float

    def search(self, searches: DataFrame, k: int, same_label: bool, folder: str) -> DataFrame:
        """The first k rows by score and vec_id whose score lies from `low` to `high`, for every search: (anchor_id, part,
        vec_id, score, rank). An anchor may have several searches, told apart by `part`.

        A search goes on to the next part of its list only while rows there could still get in.
        """
        best = None
        first = dict.fromkeys(self.parts[0], -1) if self.parts else {}
        length = F.sqrt(F.aggregate("anchor", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
        going = searches.withColumns({"least": F.col("low"), "length": length})
        for i, stretch in enumerate(self.parts):
            def of_cluster(values: dict[int, int], cluster: Column = F.col("cluster")) -> Column:
                pairs = [F.lit(x) for pair in values.items() for x in pair]
                return F.element_at(F.create_map(*pairs), cluster)

            last = {c: level for c, (level, _) in stretch.items()}
            blocks = of_cluster({c: max(1, -(-n // ROWS_AT_ONCE)) for c, (_, n) in stretch.items()})
            groups = going.groupBy("cluster").count().collect()  # one row per cluster
            if not groups:
                break
            shares = of_cluster({c: 1 for c in stretch} | {r.cluster: -(-r["count"] // SEARCHES_AT_ONCE) for r in groups})
            active = [r.cluster for r in groups]
            rows = (self.rows.where(F.col("cluster").isin(active) & (F.col("level") > of_cluster(first))
                                    & (F.col("level") <= of_cluster(last)))
                    .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks))
                    .withColumn("share", every(shares)))
            spread = (going.withColumn("share", F.pmod(F.xxhash64("anchor_id"), shares))
                      .withColumn("block", every(blocks)))
            keys = ["cluster", "block", "share"]
            found = (spread.groupBy(*keys).cogroup(rows.groupBy(*keys))
                     .applyInPandas(walk(k, same_label), "anchor_id long, part int, vec_id long, score long"))
            if best is not None:
                found = found.union(best.drop("rank"))
            rank = F.row_number().over(Window.partitionBy("anchor_id", "part").orderBy(F.desc("score"), "vec_id"))
            best = stored(found.withColumn("rank", rank).where(F.col("rank") <= k), f"{folder}/best-{i}")
            if i + 1 < len(self.parts):
                # The highest bound of what follows: the lower edge of this part's last level.
                ahead = (1 - of_cluster(last) * (2.0 / LEVELS) - 2.0 / LEVELS) * self.longest * (1 + SLACK)
                reached = best.where(F.col("rank") == k).select("anchor_id", "part", F.col("score").alias("reached"))
                going = (going.join(reached, ["anchor_id", "part"], "left")
                         .withColumn("least", F.greatest("least", "reached")).drop("reached")
                         .where(F.col("length") * ahead * (1 + SLACK) + SLACK >= F.col("least")))
                going = stored(going, f"{folder}/going-{i}")
            first = last
        return best


def build_lists(rows: DataFrame, clusters: list[Cluster], folder: str) -> Lists:
    squares = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x)
    longest = max(1.0, (rows.agg(F.max(squares)).first()[0] or 0.0) ** 0.5)
    lists = stored(listed(rows, clusters, longest), f"{folder}/lists")
    left: dict[int, list[tuple[int, int]]] = {i: [] for i in range(len(clusters))}
    # At most LEVELS rows per cluster.
    for cluster, level, n in sorted(map(tuple, lists.groupBy("cluster", "level").count().collect())):
        left[cluster].append((level, n))
    parts, size = [], FIRST_PART
    while any(left.values()):
        part = {}
        for cluster, levels in left.items():
            n = 0
            last = parts[-1][cluster][0] if parts else -1
            while levels and n < size:
                last, more = levels.pop(0)
                n += more
            part[cluster] = last, n
        parts.append(part)
        size *= LONGER
    return Lists(lists, parts, longest)


def mine_hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                        least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """Hard negatives for every pair of an anchor and one of its positives.

    `rows` are (vec_id, vector, label) with whole numbers in the vectors; `anchors` is a condition that selects the anchors.
    The score of a row is its inner product with the anchor; higher ones come first, equal ones by vec_id. An anchor's
    positives are its first `positives` other rows of the same label. The negatives of each positive are the first
    `negatives` rows of other labels with a score from `least_percent` to `most_percent` of the positive's. Where there
    are fewer, all are returned.

    Anchors are clustered by direction. Each cluster has one list of all rows, ordered by the highest inner product that any
    of its anchors could reach with them; every anchor goes down that list until no later row can change its result. The
    order only saves time: results are exact for any vectors.

    Returns (anchor_id, positive_id, rank, negative_id, positive_score, negative_score). Rows with a null id, label or
    vector, an empty vector or a null inside it take no part; rows only meet others of the same vector length. Of rows with
    the same id, one with the smallest vector and label counts. Other columns are ignored. No anchors, or none with
    positives and negatives, give an empty table.
    """
    folder = work_dir(rows.sparkSession, "hard-negatives")
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull()))
    rows = (rows.where(usable).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row"))
            .select("vec_id", "row.vector", "row.label"))
    chosen, clusters = clustered(rows.where(anchors).select("vec_id", "vector", "label"))
    if not clusters:
        return rows.sparkSession.createDataFrame([], NEGATIVES)
    chosen = stored(chosen, f"{folder}/anchors")
    for cluster, angle in chosen.groupBy("cluster").agg(F.max("angle")).collect():
        clusters[cluster].angle = angle
    lists = build_lists(rows, clusters, folder)
    searches = chosen.select(
        F.col("vec_id").alias("anchor_id"), F.lit(0).alias("part"), F.col("vector").alias("anchor"),
        F.col("label").alias("anchor_label"), "cluster", F.lit(-2**62).alias("low"), F.lit(2**62).alias("high"))
    near = lists.search(searches, positives, True, f"{folder}/positives").select(
        "anchor_id", F.col("rank").alias("part"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    low = F.ceil(F.col("positive_score") * F.lit(least_percent).cast("decimal(3,0)") / 100).cast("long")
    high = F.floor(F.col("positive_score") * F.lit(most_percent).cast("decimal(3,0)") / 100).cast("long")
    searches = searches.drop("part", "low", "high").join(
        near.select("anchor_id", "part", low.alias("low"), high.alias("high")), "anchor_id").where("low <= high")
    hard = lists.search(searches, negatives, False, f"{folder}/negatives")
    return near.join(hard, ["anchor_id", "part"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
