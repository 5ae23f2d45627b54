"""Hard negatives against sorting all scores."""

import random

from pyspark.sql import functions as F

from tablelearn.llm import hard_negatives
from tablelearn.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, vector array<long>, label int, score string"


def expected(rows, is_anchor):
    found = set()
    for anchor, a, label in filter(lambda r: is_anchor(r[0]), rows):
        others = sorted((-sum(x * y for x, y in zip(a, v)), i, other) for i, v, other in rows if i != anchor and len(v) == len(a))
        for minus, positive, _ in [o for o in others if o[2] == label][:5]:
            fits = [(i, -s) for s, i, other in others if other != label and 50 * -minus <= 100 * -s <= 95 * -minus]
            found |= {(anchor, positive, rank + 1, i, -minus, s) for rank, (i, s) in enumerate(fits[:3])}
    return found


def made_up(rng, n, clusters):
    centres = [[rng.randint(-90, 90) for _ in range(6)] for _ in range(clusters)]
    return [(i, [x + rng.randint(-30, 30) for x in rng.choice(centres)], rng.randint(0, 3)) for i in range(n)]


def test_negatives_equal_those_of_all_scores(spark):
    rows = made_up(random.Random(6), 900, 5)
    rows += [(i, rows[0][1], i % 3) for i in range(900, 1000)]  # many equal vectors
    rows += [(1000, [0] * 6, 1), (1010, [5, -3], 1), (1011, [4, 0], 1), (1012, [3, 1], 2), (1013, [2, 0], 2)]
    odd = [(None, rows[0][1], 1), (2000, None, 1), (2010, [], 1), (2020, [1, None, 3, 4, 5, 6], 1), (2030, rows[0][1], None)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd + rows[:20]], SCHEMA).repartition(3)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    result = expected(rows, lambda i: i % 10 == 0)
    assert len(found) == len(result) > 500 and {tuple(r) for r in found} == result
    assert mine_hard_negatives(table, F.col("vec_id") == -1).count() == 0
    assert mine_hard_negatives(table.where("label = 1"), F.col("vec_id") % 10 == 0).count() == 0


def test_lists_are_walked_part_by_part(spark, monkeypatch):
    for name, value in {"FIRST_PART": 40, "LONGER": 3, "CLUSTER_SIZE": 8, "ROWS_AT_ONCE": 50, "SEARCHES_AT_ONCE": 10}.items():
        monkeypatch.setattr(hard_negatives, name, value)
    rows = made_up(random.Random(7), 400, 8)
    table = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected(rows, lambda i: i % 10 == 0)
