"""Trees against an exhaustive search for every split."""

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablelearn.operators import trees
from tablelearn.plans import players


def entropy(labels):
    return sum(n / len(labels) * math.log2(len(labels) / n) for n in Counter(labels).values())


def grow(x, y, depth, path=""):
    """Leaf of every row and its class, by trying each value of each feature."""
    best = None
    if depth and len(set(y)) > 1:
        for f in range(x.shape[1]):
            for t in sorted(set(x[:, f])):
                left = x[:, f] <= t
                if left.all():
                    continue
                gain = entropy(y) - sum(m.mean() * entropy(y[m]) for m in (left, ~left))
                if best is None or gain > best[0] + 1e-12:
                    best = gain, left
    if best is None:
        return [(path, min(set(y), key=lambda c: (-list(y).count(c), c)))] * len(y)
    out = [None] * len(y)
    for mask, turn in ((best[1], "L"), (~best[1], "R")):
        for i, leaf in zip(np.flatnonzero(mask), grow(x[mask], y[mask], depth - 1, path + turn)):
            out[i] = leaf
    return out


@pytest.mark.parametrize("range_rows", [1 << 16, 40])
def test_tree_equals_exhaustive_search(spark, monkeypatch, range_rows):
    monkeypatch.setattr(trees, "RANGE_ROWS", range_rows)
    rng = np.random.default_rng(3)
    x = rng.integers(0, 9, (300, 3)).astype(float)  # few values: ties between splits and features
    x[:, 2] = x[:, 0]
    x[:100, 1] = 4.0
    y = np.where(x[:, 0] + x[:, 1] > 9, 3, np.where(rng.random(300) < 0.3, 2, 1))
    df = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b", "c"]).assign(y=y)).repartition(5)
    model = trees.fit_trees(df.union(df.limit(1).withColumn("a", F.lit(None))), ["a", "b", "c"], "y", 4)
    found = [(f"{node:b}"[1:].replace("0", "L").replace("1", "R"), model.classes[vote])
             for node, vote in zip(model.leaves(x)[:, 0], model.votes(x)[:, 0])]
    assert found == grow(x, y, 4)


def test_odd_tables(spark):
    df = spark.createDataFrame([(1.0, 2), (1.0, 1), (1.0, 2)], "a double, y int")
    assert trees.fit_trees(df, ["a"], "y", 3).votes(np.array([[5.0]])).tolist() == [[1]]
    assert trees.fit_trees(df.where("y = 2"), ["a"], "y", 3).leaves(np.array([[5.0]])).tolist() == [[1]]
    assert trees.fit_trees(df.limit(0), ["a"], "y", 3).classes == []


def test_player_tree(spark, sf001):
    rows = pd.read_parquet(f"{sf001}/players.parquet")
    leaves = grow(rows[players.FEATURES].to_numpy(float), rows.war_class.to_numpy(), 3)
    found = {r.player_season_id: (r.leaf, r.y_pred) for r in players.player_decision_tree(spark, sf001).collect()}
    assert found == dict(zip(rows.player_season_id, leaves))


def test_forest_is_the_same_under_any_partitioning(spark, sf001, tmp_path):
    first = players.player_random_forest(spark, sf001).toPandas().set_index("player_season_id").sort_index()
    shares = first[["p1", "p2", "p3"]].to_numpy()
    assert np.allclose(shares * 50, np.round(shares * 50)) and np.allclose(shares.sum(axis=1), 1)
    assert (first.y_pred == shares.argmax(axis=1) + 1).all()
    labels = pd.read_parquet(f"{sf001}/players.parquet").set_index("player_season_id").war_class
    assert len(first) == len(labels) - math.floor(0.8 * len(labels))
    assert (first.y_pred == labels[first.index]).mean() > 0.6
    df = players.stored_players(spark, sf001, str(tmp_path))
    again = players.vote_shares(df.where("not is_train"), players.fit_forest(df.where("is_train").repartition(7)))
    assert first.equals(again.drop("war_class").toPandas().set_index("player_season_id").sort_index())


def test_samples_draw_each_row_once_on_average(spark):
    drawn = spark.range(4000).select(trees.poisson_weights("id", 5, 1).alias("w")).toPandas().w
    counts = np.stack(drawn.to_numpy())
    assert np.allclose(counts.mean(axis=0), 1, atol=0.06) and np.allclose((counts == 0).mean(axis=0), math.exp(-1), atol=0.03)
    assert abs(np.corrcoef(counts.T)[0, 1]) < 0.06


def test_values_may_go_on_in_later_batches(spark):
    rng = np.random.default_rng(4)
    x = np.column_stack([np.repeat([1.0, 2.0, 3.0], 40), rng.integers(0, 5, 120)])
    df = spark.createDataFrame(pd.DataFrame(x, columns=["a", "b"]).assign(y=rng.integers(0, 3, 120))).cache()
    whole = trees.fit_trees(df, ["a", "b"], "y", 3)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        parts = trees.fit_trees(df, ["a", "b"], "y", 3)
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert (whole.feature == parts.feature).all() and (whole.threshold == parts.threshold).all()
    assert (whole.counts == parts.counts).all() and (whole.feature[0, 1:4] >= 0).all()


def test_of_equal_gains_the_lowest_value_wins():
    best = trees.BestSplits(np.array([[2, 2], [4, 0]]))
    best.offer(np.array([0, 0, 0]), np.array([1.0, 2.0, 3.0]), np.array([[1, 0], [1, 1], [1, 2]]))
    best.offer(np.array([0]), np.array([4.0]), np.array([[2, 2]]))
    assert best.value[0] == 1 and best.left[0].tolist() == [1, 0] and best.gain[1] < 0
