"""Splitting, sampling and rebalancing with exact sizes and hash-seeded draws.

Class sizes are a small table (one row per class) and come to the driver; every
row-level choice is a rank by a hash uniform, so the same seed picks the same rows
under any partitioning or retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.functions.random import hash_uniform, md5_uniform
from tablelearn.operators.ranking import exact_rank


def class_counts(df: DataFrame, label: str) -> dict:
    """{label: rows} over non-null labels; a small result (one entry per class)."""
    return {r[0]: r[1] for r in df.where(F.col(label).isNotNull()).groupBy(label).count().collect()}


def minority_majority(counts: dict):
    """Minority: fewest rows, ties to the smaller label; majority: most rows, ties to the larger."""
    minority = min(counts, key=lambda k: (counts[k], k))
    majority = max(counts, key=lambda k: (counts[k], k))
    return minority, majority


def rank_rows(df: DataFrame, id_col: str, by: list[str] = (), seed: int = 42, salt: str = "") -> DataFrame:
    """Adds u, a 0-based `rank` by (u(id), id) within `by`, and the group size `group_n`."""
    key = F.concat(F.col(id_col).cast("string"), F.lit(salt)) if salt else F.col(id_col)
    return exact_rank(df.withColumn("_u", md5_uniform(key, seed)), "_u", id_col, by=list(by)).drop("_u")


def split_by_rank(df: DataFrame, id_col: str, fractions: list[tuple[str, float]], rest: str,
                  seed: int = 42) -> DataFrame:
    """Ordered by (u(id), id): the first floor(f1 n) rows get the first name, the next
    floor(f2 n) the second, ...; the remainder gets `rest`."""
    ranked = rank_rows(df, id_col, seed=seed)
    cond = None
    cum = F.lit(0)
    for name, frac in fractions:
        cum = cum + F.floor(F.col("group_n") * frac)
        cond = F.when(F.col("rank") < cum, F.lit(name)) if cond is None else cond.when(F.col("rank") < cum, F.lit(name))
    return ranked.withColumn("split", cond.otherwise(F.lit(rest)))


def stratified_split(df: DataFrame, id_col: str, label: str, test_frac: float, seed: int = 42) -> DataFrame:
    """Per class max(1, round-half-even(n * test_frac)) test rows with the smallest (u, id)."""
    ranked = rank_rows(df, id_col, by=[label], seed=seed)
    n_test = F.greatest(F.lit(1), F.bround(F.col("group_n") * F.lit(test_frac), 0))
    return ranked.withColumn("split", F.when(F.col("rank") < n_test, "test").otherwise("train"))


def undersample_majority(df: DataFrame, label: str, id_col: str, seed: int = 42) -> DataFrame:
    """Every minority row plus n_minor majority rows drawn without replacement;
    other classes are dropped. Adds is_minority."""
    counts = class_counts(df, label)
    minority, majority = minority_majority(counts)
    n_min = counts[minority]
    maj = rank_rows(df.where(F.col(label) == majority), id_col, seed=seed, salt=":under")
    maj = maj.where(F.col("rank") < n_min).drop("rank", "group_n")
    mino = df.where(F.col(label) == minority)
    return mino.withColumn("is_minority", F.lit(True)).unionByName(maj.withColumn("is_minority", F.lit(minority == majority)))


def oversample_duplicate(df: DataFrame, label: str, id_col: str, seed: int = 42) -> DataFrame:
    """Minority and majority rows once (is_copy false), plus n_major - n_minor minority
    rows drawn with replacement (is_copy true); other classes dropped."""
    spark = df.sparkSession
    counts = class_counts(df, label)
    minority, majority = minority_majority(counts)
    n_min, n_maj = counts[minority], counts[majority]
    keep = df.where(F.col(label).isin(minority, majority)).withColumn("is_copy", F.lit(False))
    need = n_maj - n_min
    if need <= 0:
        return keep
    mino = rank_rows(df.where(F.col(label) == minority), id_col, seed=seed, salt=":over").drop("group_n")
    draws = spark.range(need).select(F.floor(hash_uniform(F.col("id"), F.lit("over"), seed=seed) * n_min)
                                     .cast("bigint").alias("rank"))
    copies = draws.join(mino, "rank").drop("rank").withColumn("is_copy", F.lit(True))
    return keep.unionByName(copies.select(*keep.columns))


def cost_weights(df: DataFrame, label: str) -> tuple[DataFrame, float]:
    """weight = n_major / n_minor on minority rows and 1 elsewhere; also returns the ratio."""
    counts = class_counts(df, label)
    minority, majority = minority_majority(counts)
    c = counts[majority] / counts[minority]
    out = df.withColumn("weight", F.when(F.col(label) == minority, F.lit(float(c))).otherwise(F.lit(1.0))) \
            .withColumn("c_ratio", F.lit(float(c)))
    return out, c


def undersample_partial(df: DataFrame, label: str, id_col: str, factor: float = 0.5, seed: int = 42) -> DataFrame:
    """Caps every class at floor(n_min + factor (n_max - n_min)) rows, drawn without replacement."""
    counts = class_counts(df, label)
    n_min, n_max = min(counts.values()), max(counts.values())
    cap = int(n_min + factor * (n_max - n_min))
    ranked = rank_rows(df, id_col, by=[label], seed=seed, salt=":cap")
    return ranked.where(F.col("rank") < cap).drop("rank", "group_n")


def sample_rows(df: DataFrame, id_col: str, n: int, seed: int = 42) -> DataFrame:
    """n rows uniformly without replacement (all if fewer): the n smallest hash keys."""
    ranked = rank_rows(df, id_col, seed=seed, salt=":sample")
    return ranked.where(F.col("rank") < n).drop("rank", "group_n")
