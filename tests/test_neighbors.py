"""The search for nearest rows against all distances, on made-up points."""

import numpy as np
import pytest

from tablelearn.operators import neighbors


@pytest.mark.parametrize("most_pairs", [1 << 20, 50])
@pytest.mark.parametrize("columns, step, k", [(6, 0.0, 5), (2, 0.5, 5), (2, 0.5, 300)])
def test_nearest_donors(monkeypatch, most_pairs, columns, step, k):
    monkeypatch.setattr(neighbors, "MOST_PAIRS", most_pairs)
    rng = np.random.default_rng(1)
    queries, donors = rng.standard_normal((60, columns)), rng.standard_normal((1500, columns))
    if step:
        queries, donors = np.round(queries / step), np.round(donors / step)
    place, own = rng.permutation(len(donors)), (np.arange(60), np.arange(1500) % 100)
    groups = neighbors.boxes(donors)
    assert np.array_equal(np.sort(np.concatenate(groups)), np.arange(1500)) and len(groups) > 4
    query, donor, apart = neighbors.nearest_donors(queries, donors, k, place, groups, own)
    every = ((queries[:, None] - donors) ** 2).sum(axis=2)
    every[own[0][:, None] == own[1]] = np.inf
    expected = np.stack([np.lexsort([place, row])[:k] for row in every])
    assert np.array_equal(query, np.repeat(np.arange(60), k)) and np.array_equal(donor.reshape(60, k), expected)
    assert np.allclose(apart.reshape(60, k), np.take_along_axis(every, expected, axis=1))
