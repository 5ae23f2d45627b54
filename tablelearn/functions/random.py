"""Deterministic pseudo-random column expressions.

Spark has no row order, so every draw is a hash of a stable key rather than a
position in a random stream. The same key gives the same draw under any
partitioning, retry or executor loss.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_52 = float(2 ** 52)
TWO_POW_53 = float(2 ** 53)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def md5_uniform(key, seed: int = 42) -> Column:
    """u(key) in [0, 1): the first 13 hex digits of md5('<seed>:<key>') over 2^52.

    This is the split and sampling key of every job: splits by it are exact in size,
    independent of partitioning and reproducible in any SQL engine with md5.
    """
    text = F.concat(F.lit(f"{seed}:"), _as_col(key).cast("string"))
    digits = F.substring(F.md5(text), 1, 13)
    return F.conv(digits, 16, 10).cast("bigint") / F.lit(TWO_POW_52)


def hash_uniform(*parts, seed: int = 42) -> Column:
    """Uniform in [0, 1) from xxhash64 of the parts; cheaper than md5 for bulk draws.

    Usable inside higher-order-function lambdas, so one draw per array element costs
    no Python round trip.
    """
    h = F.xxhash64(F.lit(seed), *[_as_col(p) if not isinstance(p, (int, float)) else F.lit(p) for p in parts])
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(TWO_POW_53)


def hash_normal(*parts, seed: int = 42) -> Column:
    """Standard normal draw by Box-Muller from two independent hash uniforms."""
    u1 = hash_uniform(*parts, F.lit(1), seed=seed)
    u2 = hash_uniform(*parts, F.lit(2), seed=seed)
    # 1 - u1 lies in (0, 1], so the logarithm is finite.
    radius = F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1))
    return radius * F.cos(F.lit(2.0 * math.pi) * u2)
