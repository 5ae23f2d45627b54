"""Cleaning: outlier bounds and their treatment, and imputation.

Bounds are fitted in one aggregation over all measures and come back as a small
(feature, lb, ub) table; applying them is a projection with literal bounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.operators.stats import quantile


def _narrow(lb: Column, ub: Column, lo: Column, hi: Column) -> tuple[Column, Column]:
    """Intersect [lb, ub] with [lo, hi]; an empty or undefined result keeps [lb, ub]."""
    nlb = F.when(lo.isNull(), lb).otherwise(F.greatest(lb, lo))
    nub = F.when(hi.isNull(), ub).otherwise(F.least(ub, hi))
    empty = nlb > nub
    return (F.when(empty | lb.isNull(), lb).otherwise(nlb), F.when(empty | ub.isNull(), ub).otherwise(nub))


def outlier_bounds(df: DataFrame, cols: list[str], method: str = "iqr", iqr_k: float = 1.5, z: float = 3.0,
                   p_lo: float = 1.0, p_hi: float = 99.0, ranges: DataFrame | None = None,
                   intersect_observed: bool = True) -> DataFrame:
    """(feature, lb, ub) per column.

    method 'iqr': [q1 - k IQR, q3 + k IQR]; 'zscore': mean -/+ z population sd ((mean,
    mean) when constant); 'percentile': the p_lo-th and p_hi-th percentiles (0-100
    scale). Quantiles interpolate linearly. The rule's bounds are intersected with the
    observed [min, max] and then with documented (feature, lo, hi) `ranges`; an
    intersection that would be empty keeps the bounds before it.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"mn{i}"), F.max(x).alias(f"mx{i}")]
        if method == "iqr":
            aggs.append(quantile(x, [0.25, 0.75]).alias(f"q{i}"))
        elif method == "zscore":
            aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
        elif method == "percentile":
            aggs.append(quantile(x, [p_lo / 100.0, p_hi / 100.0]).alias(f"q{i}"))
        else:
            raise ValueError(f"unknown method {method!r}")
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        if method == "iqr":
            q1, q3 = F.col(f"q{i}")[0], F.col(f"q{i}")[1]
            lb, ub = q1 - F.lit(iqr_k) * (q3 - q1), q3 + F.lit(iqr_k) * (q3 - q1)
        elif method == "zscore":
            lb = F.col(f"m{i}") - F.lit(z) * F.col(f"s{i}")
            ub = F.col(f"m{i}") + F.lit(z) * F.col(f"s{i}")
        else:
            lb, ub = F.col(f"q{i}")[0], F.col(f"q{i}")[1]
        rows.append(F.struct(F.lit(i).alias("pos"), F.lit(c).alias("feature"), lb.alias("lb"), ub.alias("ub"),
                             F.col(f"mn{i}").alias("mn"), F.col(f"mx{i}").alias("mx")))
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    lb, ub = F.col("lb"), F.col("ub")
    if intersect_observed:
        lb, ub = _narrow(lb, ub, F.col("mn"), F.col("mx"))
    long = long.select("pos", "feature", lb.alias("lb"), ub.alias("ub"))
    if ranges is not None:
        rng = ranges.select(F.col("feature").alias("_f"), F.col("lo").cast("double").alias("_lo"),
                            F.col("hi").cast("double").alias("_hi"))
        long = long.join(rng, long["feature"] == rng["_f"], "left")
        lb2, ub2 = _narrow(F.col("lb"), F.col("ub"), F.col("_lo"), F.col("_hi"))
        long = long.select("pos", "feature", lb2.alias("lb"), ub2.alias("ub"))
    return long.orderBy("pos").drop("pos")


def collect_bounds(bounds: DataFrame) -> dict[str, tuple[float | None, float | None]]:
    """Bounds to the driver: one pair per column, a model-sized result."""
    return {r["feature"]: (r["lb"], r["ub"]) for r in bounds.collect()}


def _lit(v):
    return F.lit(None).cast("double") if v is None else F.lit(float(v))


def violation(c: str, lb, ub) -> Column:
    """True when a present value lies strictly outside [lb, ub]; null values never violate."""
    x = F.col(c)
    return F.coalesce((x < _lit(lb)) | (x > _lit(ub)), F.lit(False))


def clip_expr(c: str, lb, ub) -> Column:
    """Clip to [lb, ub] with `when`, so a null stays null (greatest/least would fill it)."""
    x = F.col(c)
    return F.when(x < _lit(lb), _lit(lb)).when(x > _lit(ub), _lit(ub)).otherwise(x).alias(c)


def null_expr(c: str, lb, ub) -> Column:
    return F.when(violation(c, lb, ub), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)


def treat_outliers(df: DataFrame, bounds: dict, action: str = "clip") -> DataFrame:
    """'clip' to the bounds, set to 'nan' (null), or 'remove' rows with any violation."""
    if action == "remove":
        any_bad = reduce(lambda a, b: a | b, [violation(c, lb, ub) for c, (lb, ub) in bounds.items()])
        return df.where(~any_bad)
    fn = clip_expr if action == "clip" else null_expr
    return df.select(*[fn(c, *bounds[c]) if c in bounds else F.col(f"`{c}`") for c in df.columns])


def outlier_report(df: DataFrame, bounds: dict) -> DataFrame:
    """Per column lb, ub, n_low, n_high, n_total and the rows a removal would drop."""
    cols = list(bounds)
    aggs = []
    for i, c in enumerate(cols):
        lb, ub = bounds[c]
        aggs += [F.count_if(F.col(c) < _lit(lb)).alias(f"lo{i}"), F.count_if(F.col(c) > _lit(ub)).alias(f"hi{i}")]
    any_bad = reduce(lambda a, b: a | b, [violation(c, *bounds[c]) for c in cols])
    aggs.append(F.count_if(any_bad).alias("_removed"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), _lit(bounds[c][0]).alias("lb"), _lit(bounds[c][1]).alias("ub"),
                     F.col(f"lo{i}").cast("bigint").alias("n_low"), F.col(f"hi{i}").cast("bigint").alias("n_high"),
                     (F.col(f"lo{i}") + F.col(f"hi{i}")).cast("bigint").alias("n_total"),
                     F.col("_removed").cast("bigint").alias("rows_removed")) for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, object]:
    """Most frequent non-null value per column, the smallest on ties; None if all missing."""
    row = df.agg(*[F.mode(F.col(c), True).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(cols)}


def impute_constants(df: DataFrame, values: dict) -> DataFrame:
    """coalesce(column, value) for every column with a fitted value."""
    return df.select(*[F.coalesce(F.col(c), F.lit(values[c])).alias(c) if values.get(c) is not None
                       else F.col(f"`{c}`") for c in df.columns])
