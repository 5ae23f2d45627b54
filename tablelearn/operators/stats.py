"""Exact order statistics and simple aggregate helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile(c, p) -> Column:
    """Exact quantile(s) interpolated linearly at position p * (n - 1); nulls ignored.

    `percentile` keeps a value -> count map per group, so its memory grows with the
    number of distinct values in a group rather than with rows.
    """
    col = F.col(c) if isinstance(c, str) else c
    if isinstance(p, (list, tuple)):
        return F.percentile(col.cast("double"), F.array(*[F.lit(float(x)) for x in p]))
    return F.percentile(col.cast("double"), F.lit(float(p)))


def medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact medians of several columns in one aggregation."""
    row = df.agg(*[quantile(c, 0.5).alias(f"q_{i}") for i, c in enumerate(cols)]).first()
    return {c: row[f"q_{i}"] for i, c in enumerate(cols)}


def unpivot(df: DataFrame, ids: list[str], cols: list[str], name_col: str, value_col: str) -> DataFrame:
    """Wide to long: one row per id combination and column."""
    return df.unpivot(ids, cols, name_col, value_col)
