"""Synthetic samples lie between true neighbours, and CSV files keep empty strings apart from nulls."""

import numpy as np

from tablelearn.plans.cells import smote
from tablelearn.sources.csv import csv_round_trip


def test_synthetic_rows_lie_on_segments_to_the_nearest_rows(spark):
    rng = np.random.default_rng(2)
    minority = [(i, *map(float, rng.integers(0, 50, 2)), 1.0) for i in range(12)]
    minority += [minority[0]] * 3  # repeated rows are neighbours of each other
    rows = minority + [(100 + i, 0.0, 0.0, 0.0) for i in range(90)]
    table = spark.createDataFrame(rows, "id long, a double, b double, label double")
    made = [r for r in smote(table, "label", "id", ["a", "b"], k=3).collect() if r.is_synthetic]
    assert len(made) == 90 - len(minority)
    for row in made:
        base = next(i for i, m in enumerate(minority) if m[0] == row.id)
        at = np.array(minority[base][1:3])
        others = [np.array(m[1:3]) for i, m in sorted(enumerate(minority), key=lambda x: x[1][0]) if i != base]
        near = sorted(others, key=lambda x: float(((x - at) ** 2).sum()))[:3]
        reach = ((near[-1] - at) ** 2).sum()
        allowed = [x for x in others if ((x - at) ** 2).sum() <= reach]
        point = np.array([row.a, row.b])
        assert any(abs(np.linalg.norm(x - at) - np.linalg.norm(point - at) - np.linalg.norm(x - point)) < 1e-6 for x in allowed)


def test_csv_keeps_empty_strings_and_nulls(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, '""'), (4, ' a "b"\nc, ')]
    table = spark.createDataFrame(rows, "id int, text string")
    assert sorted(map(tuple, csv_round_trip(table, str(tmp_path / "csv")).collect())) == rows
