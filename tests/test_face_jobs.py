"""Face jobs against plain NumPy calculations on small made-up images."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tablelearn.operators import kmeans, vectors


@pytest.fixture(scope="module")
def small(tmp_path_factory):
    """Images of 30 pixels of nine persons, one with a single image and one with two equal ones."""
    rng = np.random.default_rng(5)
    persons = np.array([p for p in range(8) for _ in range(8)] + [8, 9, 9])
    pixels = rng.integers(20, 200, (10, 30))[persons] + rng.integers(0, 50, (len(persons), 30)).astype(float)
    pixels[-1] = pixels[-2]
    table = pd.DataFrame(pixels.astype(np.float32), columns=[f"p{i:04d}" for i in range(30)])
    table.insert(0, "face_id", np.arange(100, 100 + len(persons)))
    table["person_id"] = persons.astype(np.int32)
    folder = tmp_path_factory.mktemp("faces")
    table.to_parquet(folder / "faces.parquet", index=False)
    return str(folder), pixels.astype(np.float32) / 255, persons


@pytest.mark.parametrize("block", [512, 20])
def test_cluster_numbers_share_their_passes(spark, small, monkeypatch, block):
    monkeypatch.setattr(kmeans, "BLOCK", block)
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.normal(m, 1, (25, 2)) for m in (0, 8, -8)] + [np.zeros((2, 2))])
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>").repartition(3).cache()
    fits = kmeans.fit_many(rows, "id", "v", 2, [2, 3, 5])
    found = kmeans.mean_silhouettes(rows, "id", "v", 2, fits)
    pairs = np.sqrt(((x[:, None] - x) ** 2).sum(axis=2))
    for k, fit in fits.items():
        apart = ((x[:, None] - fit.centres) ** 2).sum(axis=2)
        own = apart.argmin(axis=1)
        assert len(fit.centres) == k and np.isclose(fit.inertia, apart.min(axis=1).sum())
        assert np.allclose(fit.centres, [x[own == c].mean(axis=0) for c in range(k)], atol=1e-6)
        scores = []
        for i in range(len(x)):
            near = pairs[i, (own == own[i]) & (pairs[i] > 0)]
            if len(near):
                a, b = near.mean(), min(pairs[i, own == c].mean() for c in range(k) if c != own[i])
                scores.append((b - a) / max(a, b))
        assert np.isclose(found[k], np.mean(scores))
    assert fits[3].inertia < 200 and max(found, key=found.get) == 3


def test_more_clusters_than_different_rows(spark):
    rows = spark.createDataFrame([(i, [float(i % 3)]) for i in range(9)], "id long, v array<double>")
    fits = kmeans.fit_many(rows, "id", "v", 1, [2, 5])
    assert len(fits[5].centres) == 3 and fits[5].inertia == 0 and fits[2].inertia == 1.5
    assert kmeans.mean_silhouettes(rows, "id", "v", 1, fits)[5] is None
    with pytest.raises(ValueError):
        kmeans.fit_many(rows.where("id < 0"), "id", "v", 1, [2])


def test_large_batches_are_taken_in_slices():
    batch = pa.RecordBatch.from_pydict({"v": pa.array(np.zeros((3000, 4)).tolist())})
    assert [b.num_rows for b in vectors.slices([batch], 2048)] == [1024, 1024, 952]


def test_python_workers_get_few_vectors_at_a_time(spark, tmp_path):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows]})

    before = spark.conf.get(vectors.BATCH_ROWS)
    rows = spark.range(3000, numPartitions=1).mapInArrow(sizes, "n long")
    found = [r.n for r in vectors.stored(rows, f"{tmp_path}/sizes", 4096).collect()]
    assert sum(found) == 3000 and max(found) <= 512 and spark.conf.get(vectors.BATCH_ROWS) == before
