"""Exact k-nearest neighbours by a blocked join, and kNN imputation.

Queries and donors are hashed into blocks; every (query block, donor block) cell is
one cogrouped task that finds its distances with NumPy and emits only each
query's k best donors in that cell. Donors that lie together share a box, and a query
passes over all boxes that are farther away than k donors it has met. A final window per
query (at most k x blocks rows) keeps the overall k best. Memory per task is bounded by the
block sizes. Every query block still meets every donor block, but no pair is ever
materialised as a row.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

QUERIES_PER_BLOCK = 4000
DONORS_PER_BLOCK = 100000
#: Most donors in a box, and queries whose distances to them a task holds at once.
BOX, QUERIES_AT_ONCE = 256, 4096
#: Pairs that a task collects before it drops all but the nearest.
MOST_PAIRS = 1 << 20


def boxes(x: np.ndarray) -> list[np.ndarray]:
    """The places of all rows, in groups of rows that lie together: halves of halves, cut where the rows spread most."""
    parts, small = [np.arange(len(x))], []
    while parts:
        at = parts.pop()
        if len(at) <= BOX:
            small.append(at)
            continue
        # A few rows show where to cut; every row goes into one half.
        spread = np.subtract(*np.percentile(x[at[::len(at) // BOX]], [90, 10], axis=0))
        at = at[np.argpartition(x[at, spread.argmax()], len(at) // 2)]
        parts += [at[:len(at) // 2], at[len(at) // 2:]]
    return small


def nearest_donors(qx: np.ndarray, dx: np.ndarray, k: int, place: np.ndarray, groups: list[np.ndarray],
                   barred: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, donor and squared distance of each query's `k` nearest donors; of equally near ones, those with the lowest `place`.

    `groups` are the `boxes` of the donors. With `barred`, a query passes over donors whose entry equals its own.
    """
    qn, dn = (qx * qx).sum(axis=1), (dx * dx).sum(axis=1)
    # Products of rows lose some digits, so they only choose the pairs whose distances are then taken from the differences.
    slack = 1e-12 * (qn + dn.max())

    def about(some: np.ndarray, at: np.ndarray) -> np.ndarray:
        squares = qn[some, None] + dn[at] - 2.0 * qx[some] @ dx[at].T
        if barred is not None:
            squares[barred[0][some, None] == barred[1][at]] = np.inf
        return squares

    gaps = np.empty((len(groups), len(qx)))
    for gap, at in zip(gaps, groups):
        low, high = dx[at].min(axis=0), dx[at].max(axis=0)
        gap[:] = (np.maximum(np.maximum(low - qx, qx - high), 0) ** 2).sum(axis=1)
    limit, home = np.full(len(qx), np.inf), gaps.argmin(axis=0)
    for i, at in enumerate(groups):
        some = np.flatnonzero(home == i)
        if len(some) and len(at) >= k:
            limit[some] = np.partition(about(some, at), k - 1, axis=1)[:, k - 1] + 2 * slack[some]

    def best(pairs: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        query, donor, apart = (np.concatenate(c) for c in zip(*pairs))
        order = np.lexsort([place[donor], apart, query])
        query, donor, apart = query[order], donor[order], apart[order]
        starts = np.flatnonzero(np.diff(query, prepend=-1))
        rank = np.arange(len(query)) - np.repeat(starts, np.diff(starts, append=len(query)))
        last = rank == k - 1
        limit[query[last]] = np.minimum(limit[query[last]], apart[last] + 2 * slack[query[last]])
        return query[rank < k], donor[rank < k], apart[rank < k]

    pairs, held = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))], 0
    for gap, at in zip(gaps, groups):
        some = np.flatnonzero(gap <= limit)
        squares = about(some, at)
        row, col = np.nonzero((squares <= limit[some, None]) & (squares < np.inf))
        query, donor = some[row], at[col]
        pairs.append((query, donor, ((qx[query] - dx[donor]) ** 2).sum(axis=1)))
        held += len(query)
        if held > MOST_PAIRS:
            pairs, held = [best(pairs)], 0
    return best(pairs)


def knn_topk(queries: DataFrame, donors: DataFrame, qkey: str, features: list[str], k: int,
             donor_order: list[str], carry: list[str] = (), exclude_same_key: str | None = None,
             n_queries: int | None = None, n_donors: int | None = None) -> DataFrame:
    """For each query row (unique `qkey`), its k nearest donors by Euclidean distance
    over `features`, ties broken by `donor_order` ascending.

    Returns qkey, nn_rank (1..k), dist, and the donor's `donor_order` and `carry`
    columns prefixed with 'nn_'. With `exclude_same_key`, donors whose that column equals the query's
    qkey are skipped.
    """
    carry = list(carry)
    nq = n_queries if n_queries is not None else queries.count()
    nd = n_donors if n_donors is not None else donors.count()
    bq = max(1, math.ceil(nq / QUERIES_PER_BLOCK))
    bd = max(1, math.ceil(nd / DONORS_PER_BLOCK))
    q = queries.select(F.col(qkey).alias("_qk"), *[F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(features)])
    q = q.withColumn("_qb", F.pmod(F.xxhash64("_qk"), F.lit(bq)).cast("int")) \
         .withColumn("_db", F.explode(F.sequence(F.lit(0), F.lit(bd - 1))))
    d_cols = [F.col(c).alias(f"_o{i}") for i, c in enumerate(donor_order)]
    d_cols += [F.col(c).alias(f"_c{i}") for i, c in enumerate(carry)]
    d_cols += [F.col(c).cast("double").alias(f"_f{i}") for i, c in enumerate(features)]
    if exclude_same_key:
        d_cols.append(F.col(exclude_same_key).alias("_xk"))
    d = donors.select(*d_cols)
    d = d.withColumn("_db", F.pmod(F.xxhash64(*[F.col(f"_o{i}") for i in range(len(donor_order))]), F.lit(bd)).cast("int")) \
         .withColumn("_qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1))))

    fcols = [f"_f{i}" for i in range(len(features))]
    ocols = [f"_o{i}" for i in range(len(donor_order))]
    ccols = [f"_c{i}" for i in range(len(carry))]
    qkey_type = queries.schema[qkey].dataType
    out_fields = [T.StructField("_qk", qkey_type), T.StructField("dist", T.DoubleType())]
    out_fields += [T.StructField(f"_o{i}", donors.schema[c].dataType) for i, c in enumerate(donor_order)]
    out_fields += [T.StructField(f"_c{i}", donors.schema[c].dataType) for i, c in enumerate(carry)]
    out_schema = T.StructType(out_fields)
    out_names = [f.name for f in out_fields]

    def cell(qdf: pd.DataFrame, ddf: pd.DataFrame) -> pd.DataFrame:
        # Rows with an unknown or infinite feature are near to none.
        qdf, ddf = (df[np.isfinite(df[fcols].to_numpy(float)).all(axis=1)] for df in (qdf, ddf))
        if len(qdf) == 0 or len(ddf) == 0:
            return pd.DataFrame({c: [] for c in out_names})
        qx = qdf[fcols].to_numpy(float)
        dx = ddf[fcols].to_numpy(float)
        place = np.empty(len(dx), np.int64)
        place[np.lexsort([ddf[c].to_numpy() for c in reversed(ocols)])] = np.arange(len(dx))
        groups, qk, picks = boxes(dx), qdf["_qk"].to_numpy(), []
        for start in range(0, len(qx), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            barred = (qk[part], ddf["_xk"].to_numpy()) if exclude_same_key else None
            query, donor, apart = nearest_donors(qx[part], dx, k, place, groups, barred)
            picks.append((query + start, donor, np.sqrt(apart)))
        picks_q, picks_d, dist = (np.concatenate(c) for c in zip(*picks))
        res = {"_qk": qk[picks_q], "dist": dist}
        for c in ocols + ccols:
            res[c] = ddf[c].to_numpy()[picks_d]
        return pd.DataFrame(res)[out_names]

    local = q.groupBy("_qb", "_db").cogroup(d.groupBy("_qb", "_db")).applyInPandas(cell, out_schema)
    w = Window.partitionBy("_qk").orderBy(F.col("dist"), *[F.col(c) for c in ocols])
    best = local.withColumn("nn_rank", F.row_number().over(w)).where(F.col("nn_rank") <= k)
    return best.select(F.col("_qk").alias(qkey), "nn_rank", "dist",
                       *[F.col(f"_o{i}").alias(f"nn_{c}") for i, c in enumerate(donor_order)],
                       *[F.col(f"_c{i}").alias(f"nn_{c}") for i, c in enumerate(carry)])


def impute_knn(df: DataFrame, key: str, cols: list[str], k: int = 5) -> DataFrame:
    """Fill a column missing alone in its row with the mean of that column over the k
    nearest complete rows, by unscaled Euclidean distance on the other columns.

    Columns are processed in order; rows filled for an earlier column are donors for
    later ones. Every row is a donor (copies count separately), ties go to the
    smaller `key`. Rows missing two or more of `cols` stay as they are. Rows equal in
    `key` must be copies.
    """
    spark = df.sparkSession
    null_count = sum(F.col(c).isNull().cast("int") for c in cols)
    copy_w = Window.partitionBy(key).orderBy(*[F.col(c) for c in cols])
    base = df.select(key, *cols).withColumn("_copy", F.row_number().over(copy_w)) \
             .withColumn("_nulls", null_count).cache()
    complete = base.where(F.col("_nulls") == 0).select(key, "_copy", *cols)
    n_complete = complete.count()
    filled_rows = None
    fills = []
    for j, c in enumerate(cols):
        others = [o for o in cols if o != c]
        recipients = base.where((F.col("_nulls") == 1) & F.col(c).isNull()).select(key, *others).dropDuplicates([key])
        n_rec = recipients.count()
        if n_rec == 0:
            continue
        donors = complete if filled_rows is None else complete.unionByName(filled_rows)
        n_don = n_complete + (0 if filled_rows is None else filled_rows.count())
        if n_don == 0:
            continue
        nn = knn_topk(recipients, donors, key, others, k, [key, "_copy"], carry=[c],
                      n_queries=n_rec, n_donors=n_don)
        value = nn.groupBy(key).agg(F.avg(f"nn_{c}").alias("_fill"))
        newly = (base.where((F.col("_nulls") == 1) & F.col(c).isNull())
                 .join(value, key).withColumn(c, F.col("_fill")).select(key, "_copy", *cols))
        newly = newly.checkpoint()
        fills.append(newly.select(key, F.lit(c).alias("_col"), F.col(c).alias("_val")).dropDuplicates([key]))
        filled_rows = newly if filled_rows is None else filled_rows.unionByName(newly)
    if not fills:
        return df
    allfills = fills[0]
    for f in fills[1:]:
        allfills = allfills.unionByName(f)
    pivot = allfills.groupBy(key).pivot("_col", [c for c in cols]).agg(F.first("_val"))
    pivot = pivot.select(F.col(key).alias("_k"), *[F.col(c).alias(f"_fill_{c}") for c in cols])
    joined = df.join(pivot, df[key] == pivot["_k"], "left")
    return joined.select(*[F.coalesce(F.col(c), F.col(f"_fill_{c}")).alias(c) if c in cols else df[c]
                           for c in df.columns])
