"""Feature engineering as column expressions: units, text normalisation, encodings,
scaling, arithmetic features, one-hot vectors and pixel rescaling.

Everything here is a projection, so Catalyst fuses it into the scan's
whole-stage-codegen stage; fitted state (vocabularies, means, scales) is a handful of
literals.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SQFT_TO_M2 = 0.092903


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def convert_units(value, unit, factor: float = SQFT_TO_M2, from_unit: str = "sqft") -> Column:
    """value * factor where unit equals `from_unit` exactly, else value unchanged."""
    return F.when(col(unit) == F.lit(from_unit), col(value) * F.lit(factor)).otherwise(col(value))


def normalize_text(c) -> Column:
    """Trim surrounding white space and lower-case; null stays null."""
    return F.lower(F.regexp_replace(col(c), r"^\s+|\s+$", ""))


def set_where(cond: Column, value, c) -> Column:
    """`value` where `cond` holds (present values overwritten too), else the column."""
    return F.when(cond, F.lit(value) if not isinstance(value, Column) else value).otherwise(col(c))


def bool_to_int(c) -> Column:
    return col(c).cast("int")


def fit_vocabulary(df: DataFrame, c) -> list[str]:
    """Sorted distinct non-null values of an expression (a small result by construction)."""
    rows = df.select(col(c).alias("_v")).where(F.col("_v").isNotNull()).distinct().collect()
    return sorted(r["_v"] for r in rows)


def dummy_columns(c, categories: list[str], prefix: str, drop_first: bool = True) -> list[Column]:
    """One 0/1 int column per category (the first dropped); null gives 0 everywhere."""
    cats = categories[1:] if drop_first else categories
    return [F.coalesce((col(c) == F.lit(v)).cast("int"), F.lit(0)).alias(f"{prefix}{v}") for v in cats]


def zscore(c, mean: float, sd: float) -> Column:
    sd = 1.0 if sd == 0 or not np.isfinite(sd) else sd
    return (col(c).cast("double") - F.lit(float(mean))) / F.lit(float(sd))


def fit_scaler(df: DataFrame, cols: list[str], ddof: int = 0) -> dict[str, tuple[float, float]]:
    """Per-column (mean, sd) in one aggregation; sd 0 becomes 1, missing statistics raise."""
    sd_fn = F.stddev_pop if ddof == 0 else F.stddev_samp
    row = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{i}") for i, c in enumerate(cols)],
                 *[sd_fn(F.col(c).cast("double")).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
    out = {}
    for i, c in enumerate(cols):
        m, s = row[f"m_{i}"], row[f"s_{i}"]
        if m is None or s is None:
            raise ValueError(f"no statistics for column {c!r}")
        out[c] = (float(m), 1.0 if s == 0 else float(s))
    return out


def apply_scaler(scaler: dict[str, tuple[float, float]]) -> dict[str, Column]:
    return {c: zscore(c, m, s) for c, (m, s) in scaler.items()}


def safe_ratio(a, b, eps: float = 1e-6) -> Column:
    """a / (b + eps), null instead of an error on a zero denominator."""
    return F.try_divide(col(a).cast("double"), col(b).cast("double") + F.lit(eps))


def flag(cond: Column) -> Column:
    """1 where the condition holds, 0 otherwise (a null condition gives 0)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def power_features(cols: list[str], max_power: int = 12, limit: int = 50) -> list[tuple[str, Column]]:
    """Powers 1..max_power of each column in turn, no cross terms, first `limit` kept."""
    out = []
    for c in cols:
        for p in range(1, max_power + 1):
            out.append((f"{c}^{p}", F.pow(F.col(c).cast("double"), F.lit(float(p)))))
    return out[:limit]
