"""Linear models against plain NumPy calculations on the same rows."""

import hashlib

import numpy as np
import pandas as pd
import pytest
from tablelearn.plans import houses, players

BASE = ["area_m2", "ambientes", "edad", "pileta"]


def u(key):
    return int(hashlib.md5(f"42:{key}".encode()).hexdigest()[:13], 16) / 2**52


@pytest.fixture(scope="module")
def listings(sf001):
    rows = pd.read_parquet(f"{sf001}/houses.parquet").sort_values("scraped_at").drop_duplicates("listing_id", keep="last")
    rows = rows[rows.precio.notna() & (rows.precio != 0)].copy()
    rows["area_m2"] = rows.area * np.where(rows.unidades == "sqft", 0.092903, 1.0)
    rows["u"] = rows.listing_id.map(u)
    return rows.sort_values(["u", "listing_id"]).reset_index(drop=True)


def prepared(listings):
    x = listings[BASE].astype(float)
    return x.fillna({"edad": x.edad.median()}).to_numpy(), listings.precio.to_numpy()


def standardized(x):
    return (x - x.mean(axis=0)) / x.std(axis=0)


def coefficients(df):
    found = {r.term: r.coef for r in df.collect()}
    return np.array([found["intercept"], *[found[c] for c in BASE]])


def ridge(x, y, penalty):
    centred = x - x.mean(axis=0)
    w = np.linalg.solve(centred.T @ centred + penalty * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    return np.array([y.mean() - x.mean(axis=0) @ w, *w])


def test_house_models(spark, sf001, listings):
    x, y = prepared(listings)
    z = standardized(x)
    ones = np.column_stack([np.ones(len(x)), x])
    assert np.allclose(coefficients(houses.house_ols_fit(spark, sf001)), np.linalg.lstsq(ones, y, rcond=None)[0], rtol=1e-6)
    assert np.allclose(coefficients(houses.house_ridge_fit(spark, sf001)), ridge(z, y, houses.RIDGE_LAMBDA), rtol=1e-7)
    w, zs = np.zeros(5), np.column_stack([np.ones(len(z)), z])
    for _ in range(1000):
        w = w - 0.01 * zs.T @ (zs @ w - y) / len(y)
    assert np.allclose(coefficients(houses.house_gd_fit(spark, sf001)), w, rtol=1e-7)
    scores = houses.score_house_prices(spark, sf001).toPandas().set_index("listing_id").y_pred
    best = ridge(z, y, houses.RIDGE_LAMBDA)
    assert np.allclose(scores[listings.listing_id], best[0] + z @ best[1:], rtol=1e-7)


def test_chosen_penalty(spark, sf001, listings):
    x, y = prepared(listings)
    n = int(0.8 * len(x))
    folds = np.array_split(np.arange(n), 5)
    found = houses.cv_select_lambda(spark, sf001).toPandas()
    expected = []
    for penalty in found["lambda"]:
        errors = []
        for held in folds:
            learned = np.setdiff1d(np.arange(n), held)
            mean, sd = x[learned].mean(axis=0), x[learned].std(axis=0)
            w = ridge((x[learned] - mean) / sd, y[learned], penalty)
            errors.append(np.mean((y[held] - w[0] - (x[held] - mean) / sd @ w[1:]) ** 2))
        expected.append(np.mean(errors))
    assert np.allclose(found.cv_mse, expected, rtol=1e-7)
    assert found.chosen.tolist() == [i == int(np.argmin(expected)) for i in range(len(expected))]


def test_lasso_paths_are_optimal(spark, sf001, listings):
    """No fit of the path beats the one made for a penalty, and a dual bound confirms those that double precision can tell."""
    found = houses.house_price_paths(spark, sf001).toPandas()
    train = listings.iloc[:int(0.8 * len(listings))]
    base = train.assign(area=train.area_m2)[["area", "metros_cubiertos", "ambientes", "edad", "pisos"]].astype(float)
    base = base.fillna(base.median())
    powers = [(f"{c}^{p}", base[c] ** p) for c in base for p in range(1, 13)][:50]
    x = standardized(np.column_stack([v for _, v in powers])).astype(np.longdouble)
    y = train.precio.to_numpy().astype(np.longdouble)
    lasso = found[found.method == "lasso"].pivot(index="lambda", columns="term", values="coef")
    weights = lasso[[c for c, _ in powers]].to_numpy().astype(np.longdouble)
    rests = y[:, None] - lasso.intercept.to_numpy() - x @ weights.T
    errors, sizes = (rests**2).mean(axis=0), abs(weights).sum(axis=1)
    assert len(lasso) == 30
    for i, penalty in enumerate(lasso.index):
        values = errors + penalty * sizes
        assert values[i] <= values.min() * (1 + 1e-7)
        if penalty > 0.1:
            rest, centred = rests[:, i] - rests[:, i].mean(), y - y.mean()
            feasible = rest * min(1.0, penalty * len(y) / 2 / abs(x.T @ rest).max())
            assert values[i] <= (centred @ centred - (centred - feasible) @ (centred - feasible)) / len(y) * (1 + 1e-6)


def test_player_discriminant(spark, sf001):
    rows = pd.read_parquet(f"{sf001}/players.parquet").set_index("player_season_id")
    x, label = rows[players.FEATURES].astype(float), rows.war_class
    means = x.groupby(label).mean()
    within = x - means.loc[label].to_numpy()
    inverse = np.linalg.pinv(within.T @ within / (len(x) - len(means)))
    scores = x.to_numpy() @ inverse @ means.T.to_numpy() - 0.5 * np.einsum("ki,ij,kj->k", means, inverse, means) \
        + np.log(label.value_counts(normalize=True).sort_index().to_numpy())
    p = np.exp(scores - scores.max(axis=1, keepdims=True))
    found = players.player_lda_fit(spark, sf001).toPandas().set_index("player_season_id").loc[x.index]
    assert np.allclose(found[["p1", "p2", "p3"]], p / p.sum(axis=1, keepdims=True), atol=1e-8)
    assert (found.y_pred == p.argmax(axis=1) + 1).all()


def logistic(z, positive, penalty):
    zs, w = np.column_stack([np.ones(len(z)), z]), np.zeros(z.shape[1] + 1)
    ridge_part = penalty * np.diag([0.0] + [1.0] * z.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-zs @ w))
        w -= np.linalg.solve(zs.T @ (zs * (p * (1 - p))[:, None]) / len(z) + ridge_part,
                             zs.T @ (p - positive) / len(z) + ridge_part @ w)
    return w


def test_player_logistic_models(spark, sf001):
    rows = pd.read_parquet(f"{sf001}/players.parquet")
    z = standardized(rows[players.FEATURES].to_numpy(float))
    s = np.column_stack([1 / (1 + np.exp(-np.column_stack([np.ones(len(z)), z]) @ logistic(z, rows.war_class == c, 0.01)))
                         for c in (1, 2, 3)])
    found = players.player_logistic_ovr(spark, sf001).toPandas().set_index("player_season_id").loc[rows.player_season_id]
    assert np.allclose(found[["p1", "p2", "p3"]], s / s.sum(axis=1, keepdims=True), atol=1e-4)
    sweep = players.player_logistic_lambda_sweep(spark, sf001).toPandas()
    assert len(sweep) == 15 and sweep.chosen.sum() == 1
    assert sweep.chosen.idxmax() == int(np.argmax(sweep.weighted_f1))
