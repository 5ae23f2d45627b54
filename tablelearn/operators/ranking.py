"""Exact ranks without a global sort.

A window with no PARTITION BY runs in a single task, so a plain
`row_number() over (order by u)` does not scale. Instead rows are hashed into
buckets on their uniform key, bucket sizes are counted (a small table), each
bucket's starting offset is a running sum over that small table, and the rank is
the offset plus a row number inside the bucket. Buckets are balanced because the
key is uniform, and a grouping column with one huge class still splits into many
buckets.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def default_buckets(df: DataFrame) -> int:
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(4, 4 * parts)


def exact_rank(df: DataFrame, u_col: str, id_col: str, by: list[str] | tuple = (),
               rank_col: str = "rank", size_col: str = "group_n",
               buckets: int | None = None) -> DataFrame:
    """Add the 0-based position of each row when ordered by (u_col, id_col), within `by` groups.

    `u_col` must be uniform in [0, 1). Also adds `size_col`, the size of the row's group.
    """
    by = list(by)
    nb = buckets or default_buckets(df)
    bucketed = df.withColumn("_bucket", F.least(F.floor(F.col(u_col) * nb).cast("int"), F.lit(nb - 1)))
    counts = bucketed.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = (counts
               .withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
               .withColumn(size_col, F.sum("_cnt").over(whole))
               .drop("_cnt"))
    keys = by + ["_bucket"]
    renamed = offsets.select(*[F.col(k).alias(f"_k_{i}") for i, k in enumerate(keys)], "_offset", size_col)
    cond = reduce(lambda a, b: a & b,
                  [bucketed[k].eqNullSafe(renamed[f"_k_{i}"]) for i, k in enumerate(keys)])
    joined = bucketed.join(renamed, cond, "inner").drop(*[f"_k_{i}" for i in range(len(keys))])
    inner = Window.partitionBy(*by, "_bucket").orderBy(F.col(u_col), F.col(id_col))
    return (joined
            .withColumn(rank_col, (F.col("_offset") + F.row_number().over(inner) - 1).cast("bigint"))
            .drop("_bucket", "_offset"))


def contiguous_fold(rank: F.Column, size: F.Column, k: int) -> F.Column:
    """Fold of a 0-based rank when `size` ordered rows are cut into k contiguous folds.

    The first size % k folds hold one extra row, as numpy.array_split does.
    """
    q = F.floor(size / k)
    r = size - q * k
    big = r * (q + 1)
    return F.when(rank < big, F.floor(rank / (q + 1))).otherwise(r + F.floor((rank - big) / F.greatest(q, F.lit(1)))).cast("int")
