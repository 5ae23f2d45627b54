"""Exact search for the vectors with the largest inner products."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablelearn.session import ensure_checkpoint_dir

#: Vectors and queries that meet in one task.
CANDIDATES_AT_ONCE, QUERIES_AT_ONCE = 8192, 2048
#: Queries scored together inside a task.
SCORED_AT_ONCE = 64
#: Equal parts into which each round splits what is left of a query's score range.
BINS = 1024


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Integer inner products; in floating point where every sum stays exact."""
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if largest < 2**53:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    return queries @ vectors.T


def one_per_id(vectors: pd.DataFrame) -> pd.DataFrame:
    """Of vectors with the same id, the smallest one."""
    if vectors.vec_id.is_unique:
        return vectors
    return vectors.assign(numbers=vectors.vector.map(tuple)).sort_values(["vec_id", "numbers"]).drop_duplicates("vec_id")


def scored_parts(queries: pd.DataFrame, vectors: pd.DataFrame):
    """For some queries at a time: these queries, and their scores by vector with a mark on their own vector."""
    if len(queries) and len(vectors):
        q, v = np.stack(queries.wanted.to_numpy()), np.stack(vectors.vector.to_numpy())
        ids = vectors.vec_id.to_numpy()
        for start in range(0, len(queries), SCORED_AT_ONCE):
            part = queries.iloc[start:start + SCORED_AT_ONCE]
            yield part, scores(q[start:start + SCORED_AT_ONCE], v), part.query_id.to_numpy()[:, None] == ids


def count_scores(k: int):
    """Histogram of each query's scores inside its range, from the top down to the bin in which k are reached."""
    def count(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "bin": [], "n": []}, dtype="int64")]
        vectors = one_per_id(vectors)
        for part, score, own in scored_parts(queries, vectors):
            low, high, step = (part[c].to_numpy()[:, None] for c in ("low", "high", "step"))
            bins = (score - low) // step
            inside = (score >= low) & (score < high) & ~own
            flat = (bins + np.arange(len(part))[:, None] * BINS)[inside]
            counts = np.bincount(flat, minlength=len(part) * BINS).reshape(len(part), BINS)
            above = counts[:, ::-1].cumsum(axis=1)[:, ::-1] - counts
            query, at = np.nonzero((counts > 0) & (above < k))
            out.append(pd.DataFrame({"query_id": part.query_id.to_numpy()[query], "bin": at, "n": counts[query, at]}))
        return pd.concat(out)
    return count


def pick_scores(k: int):
    """Vectors that reach the query's kth score; of those in one task, the first k by score and id are enough."""
    def pick(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")]
        vectors = one_per_id(vectors)
        for part, score, own in scored_parts(queries, vectors):
            query, at = np.nonzero((score >= part.low.to_numpy()[:, None]) & ~own)
            found = pd.DataFrame({"query_id": part.query_id.to_numpy()[query],
                                  "vec_id": vectors.vec_id.to_numpy()[at], "score": score[query, at]})
            found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
            out.append(found.groupby("query_id").head(k))
        return pd.concat(out)
    return pick


def top_inner_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k vectors with the largest inner product for each query: (query_id, rank, vec_id, score).

    Both inputs are (vec_id, vector) with whole numbers in the vectors. A query's own id is no candidate; equal scores go
    to the smaller vec_id. Only vectors of equal length meet; null and empty vectors, null ids and nulls inside a vector
    take no part. With fewer than k candidates all are returned. Of rows with the same id
    and length, the smallest vector counts, and of queries with the same id the smallest one.

    Every score is counted in a histogram of the query's range, the range shrinks to the bin that holds the kth
    score, and so on until the kth score itself is known; only then are vectors picked. Queries and vectors meet in blocks of bounded
    size, so neither side has to fit into one task.
    """
    ensure_checkpoint_dir(vectors.sparkSession)

    def usable(rows: DataFrame) -> DataFrame:
        return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0)
                          & F.forall("vector", lambda x: x.isNotNull()))

    vectors = usable(vectors)
    queries = usable(queries).groupBy(F.col("vec_id").alias("query_id")).agg(F.min("vector").alias("wanted"))

    def extent(rows: DataFrame, column: str) -> tuple[int, float]:
        squares = F.aggregate(column, F.lit(0.0), lambda a, x: a + x.cast("double") * x)
        return rows.agg(F.count("*"), F.coalesce(F.max(squares), F.lit(0.0))).first()

    (n, longest), (m, longest_query) = extent(vectors, "vector"), extent(queries, "wanted")
    across, down = max(1, -(-n // CANDIDATES_AT_ONCE)), max(1, -(-m // QUERIES_AT_ONCE))
    reach = min(int((longest * longest_query) ** 0.5) + 1, 2**61)
    keys = ["across", "down", "length"]

    def block(name: str, blocks: int):
        return F.pmod(F.xxhash64(name), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    laid_out = (vectors.select("vec_id", "vector", F.size("vector").alias("length"), block("vec_id", across).alias("across"))
                .withColumn("down", every(down)).groupBy(*keys))

    def meet(ranges: DataFrame, function, schema: str) -> DataFrame:
        spread = (queries.join(ranges, "query_id").withColumn("length", F.size("wanted"))
                  .withColumn("down", block("query_id", down)).withColumn("across", every(across)))
        return spread.groupBy(*keys).cogroup(laid_out).applyInPandas(function, schema)

    step = -(-(2 * reach + 1) // BINS)
    ranges = queries.select("query_id", F.lit(-reach).cast("long").alias("low"),
                            F.lit(reach + 1).cast("long").alias("high"), F.lit(step).cast("long").alias("step"),
                            F.lit(0).cast("long").alias("above"))
    while True:
        counts = (meet(ranges, count_scores(k), "query_id long, bin long, n long")
                  .groupBy("query_id", "bin").agg(F.sum("n").alias("n")))
        down_to = F.sum("n").over(Window.partitionBy("query_id").orderBy(F.desc("bin")))
        reached = (counts.withColumn("down_to", down_to).join(ranges, "query_id")
                   .where(F.col("above") + F.col("down_to") >= k).groupBy("query_id")
                   .agg(F.max("bin").alias("bin"), F.min(F.col("down_to") - F.col("n")).alias("more")))
        finer = -(-step // BINS)
        #: A query with fewer than k candidates reaches no bin and keeps its whole range.
        low = F.coalesce(F.col("low") + F.col("bin") * F.col("step"), "low")
        ranges = ranges.join(reached, "query_id", "left").select(
            "query_id", low.alias("low"), F.least("high", low + F.col("step")).alias("high"),
            F.lit(finer).cast("long").alias("step"), (F.col("above") + F.coalesce("more", F.lit(0))).alias("above")
        ).checkpoint()
        if step == 1:
            break
        step = finer
    picked = meet(ranges, pick_scores(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return picked.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
