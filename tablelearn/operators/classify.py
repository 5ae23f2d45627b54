"""Linear classifiers: L2 logistic regression (binary and one-vs-rest) and linear
discriminant analysis.

Logistic fits take Newton steps; all classes and penalties that are fitted together
share each pass over the rows. Discriminant analysis
needs only per-class moments, one aggregation. Scoring is a column expression with
literal weights, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.moments import grouped_moments, merge_all
from tablelearn.operators.sums import sum_over_rows

#: Most Newton steps, and the expected fall of the loss at which a last step is taken; the step after it would be far smaller.
STEPS, ENOUGH = 100, 1e-10


@dataclass
class BinaryLogistic:
    features: list[str]
    intercept: float
    coef: np.ndarray

    def logit(self) -> Column:
        z = F.lit(float(self.intercept))
        for c, w in zip(self.features, self.coef):
            z = z + F.col(c).cast("double") * F.lit(float(w))
        return z

    def proba(self) -> Column:
        z = F.least(F.greatest(self.logit(), F.lit(-35.0)), F.lit(35.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def fit_logistics(df: DataFrame, features: list[str], positives: list[Column], penalties: list[float],
                  weight_col: str | None = None) -> list[list[BinaryLogistic]]:
    """For each penalty, one model per condition in `positives`.

    Each minimises the weighted mean log-loss + penalty / 2 * ||w||^2, with a free constant. Rows with a null feature take
    no part. Every Newton step of all models is one pass; a model whose loss would rise takes half the step.
    """
    d, models = len(features) + 1, len(positives) * len(penalties)
    weight = F.lit(1.0) if weight_col is None else F.col(weight_col).cast("double")
    values = [F.col(f).cast("double") for f in features]
    rows = df.where(F.forall(F.array(*[F.isnotnull(v) for v in values]), lambda known: known)).select(
        F.array(*values, F.lit(1.0)).alias("x"), F.array(*[p.cast("double") for p in positives]).alias("y"),
        weight.alias("weight"))
    of = np.tile(np.arange(len(positives)), len(penalties))
    penalty = np.repeat(penalties, len(positives))[:, None] * np.append(np.ones(d - 1), 0.0)

    def passed(w: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Loss, slope and curvature of every model at the weights `w`."""
        def batch_sum(batch: pa.RecordBatch) -> np.ndarray:
            x, y = (batch.column(i).flatten().to_numpy().reshape(batch.num_rows, -1) for i in (0, 1))
            each = batch.column(2).to_numpy()[:, None]
            z, y = x @ w.T, y[:, of]
            p = 1 / (1 + np.exp(-np.clip(z, -700, 700)))
            loss = (each * (np.logaddexp(0, z) - y * z)).sum(axis=0)
            pairs = (x[:, :, None] * x[:, None, :]).reshape(len(x), -1)
            slope, curve = (each * (p - y)).T @ x, (each * p * (1 - p)).T @ pairs
            return np.concatenate([[each.sum()], loss, slope.ravel(), curve.ravel()])

        total = sum_over_rows(rows, batch_sum, 1 + models * (1 + d + d * d))
        n, loss, slope, curve = np.split(total, np.cumsum([1, models, models * d]))
        n = max(n[0], 1e-300)
        return (loss / n + (penalty * w * w).sum(axis=1) / 2, slope.reshape(models, d) / n + penalty * w,
                curve.reshape(models, d, d) / n + penalty[:, :, None] * np.eye(d))

    w = np.zeros((models, d))
    loss, slope, curve = passed(w)
    step = np.stack([np.linalg.lstsq(c, s, rcond=None)[0] for c, s in zip(curve, slope)])
    for _ in range(STEPS):
        expected = (step * slope).sum(axis=1)
        going = expected > ENOUGH
        if not going.any():
            break
        further = np.where(going[:, None], w - step, w)
        new = passed(further)
        better = going & (new[0] <= loss - 1e-4 * expected + 1e-14)
        step[going & ~better] /= 2
        w[better] = further[better]
        for old, found in zip((loss, slope, curve), new):
            old[better] = found[better]
        for i in np.flatnonzero(better):
            step[i] = np.linalg.lstsq(curve[i], slope[i], rcond=None)[0]
    fitted = [BinaryLogistic(list(features), float(v[-1]), v[:-1].copy()) for v in w - step]
    return [fitted[i:i + len(positives)] for i in range(0, models, len(positives))]


def fit_logistic(df: DataFrame, features: list[str], positive: Column, lam: float,
                 weight_col: str | None = None) -> BinaryLogistic:
    """Minimise weighted mean log-loss + lam/2 ||w||^2 with a free, unpenalised bias."""
    return fit_logistics(df, features, [positive], [lam], weight_col)[0][0]


@dataclass
class OneVsRest:
    classes: list
    models: list[BinaryLogistic]

    def proba_cols(self) -> list[Column]:
        """Sigmoid of each class model divided by their sum (not a softmax)."""
        sig = [m.proba() for m in self.models]
        total = sig[0]
        for s in sig[1:]:
            total = total + s
        return [s / total for s in sig]


def fit_one_vs_rest(df: DataFrame, features: list[str], label: str, classes: list, lam: float,
                    weight_col: str | None = None) -> OneVsRest:
    return fit_one_vs_rest_path(df, features, label, classes, [lam], weight_col)[0]


def fit_one_vs_rest_path(df: DataFrame, features: list[str], label: str, classes: list, penalties: list[float],
                         weight_col: str | None = None) -> list[OneVsRest]:
    """The models for every penalty, fitted in the same passes."""
    found = fit_logistics(df, features, [F.col(label) == F.lit(c) for c in classes], penalties, weight_col)
    return [OneVsRest(list(classes), models) for models in found]


@dataclass
class LinearDiscriminant:
    features: list[str]
    classes: list
    coef: np.ndarray       # (K, d): Sigma^+ mu_k
    offset: np.ndarray     # (K,): -1/2 mu_k^T Sigma^+ mu_k + ln pi_k

    def score_cols(self) -> list[Column]:
        out = []
        for k in range(len(self.classes)):
            z = F.lit(float(self.offset[k]))
            for c, w in zip(self.features, self.coef[k]):
                z = z + F.col(c).cast("double") * F.lit(float(w))
            out.append(z)
        return out

    def proba_cols(self) -> list[Column]:
        """Softmax of the discriminant scores, shifted by their maximum for stability."""
        scores = self.score_cols()
        top = F.greatest(*scores) if len(scores) > 1 else scores[0]
        exps = [F.exp(s - top) for s in scores]
        total = exps[0]
        for e in exps[1:]:
            total = total + e
        return [e / total for e in exps]


def fit_lda(df: DataFrame, features: list[str], label: str) -> LinearDiscriminant:
    """Class means and priors, pooled covariance over n - K, pseudo-inverse."""
    per = grouped_moments(df.where(F.col(label).isNotNull()), features, by=[label])
    classes = sorted(k[0] for k in per)
    n = sum(per[(c,)].n for c in classes)
    kcount = len(classes)
    pooled = sum(per[(c,)].m2 for c in classes) / (n - kcount)
    inv = np.linalg.pinv(pooled)
    coef = np.array([inv @ per[(c,)].mean for c in classes])
    offset = np.array([-0.5 * per[(c,)].mean @ inv @ per[(c,)].mean + np.log(per[(c,)].n / n) for c in classes])
    return LinearDiscriminant(list(features), classes, coef, offset)


def argmax_label(probas: list[Column], classes: list) -> Column:
    """First class with the largest probability (smallest class on ties)."""
    best = F.greatest(*probas) if len(probas) > 1 else probas[0]
    out = None
    for p, c in zip(probas, classes):
        out = F.when(p == best, F.lit(c)) if out is None else out.when(p == best, F.lit(c))
    return out
