"""Moments, Gram matrices and linear maps over fixed-length array columns.

Image and embedding tables carry one vector per row. Per-dimension moments and the
d x d Gram matrix are sums over rows, so each partition reduces its Arrow batches to
partial sums with NumPy and only those partials move: the upper triangle of the Gram
matrix is cut into row chunks, and a grouped shuffle on the chunk number adds the
partials of every partition in parallel. The driver receives one d x d matrix whose size depends on d,
never on the row count.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GRAM_CHUNK_ROWS = 64
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
#: Numbers of an array column that are held as a matrix at once.
NUMBERS_AT_ONCE = 1 << 21


def batch_matrix(batch: pa.RecordBatch, col: str, dim: int) -> np.ndarray:
    """The array column of an Arrow batch as an (rows, dim) float64 matrix."""
    arr = batch.column(batch.schema.get_field_index(col))
    if len(arr) == 0:
        return np.zeros((0, dim))
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(len(arr), dim)


def slices(batches: Iterator[pa.RecordBatch], dim: int) -> Iterator[pa.RecordBatch]:
    """The same rows in slices whose vectors of length `dim` fit in memory as matrices, however large the batches are."""
    rows = max(1, NUMBERS_AT_ONCE // max(dim, 1))
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


@contextmanager
def short_batches(spark: SparkSession, dim: int) -> Iterator[None]:
    """Queries that run inside the block hand Python workers few vectors of length `dim` at a time, however many rows a task has."""
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(int(before) if int(before) > 0 else NUMBERS_AT_ONCE, max(1, NUMBERS_AT_ONCE // max(dim, 1))))
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def stored(rows: DataFrame, path: str, dim: int) -> DataFrame:
    """Writes what was made of vectors of length `dim` to `path`, a new place in shared storage, and returns it as read from there."""
    with short_batches(rows.sparkSession, dim):
        rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def list_array(mat: np.ndarray) -> pa.Array:
    """An (rows, dim) matrix as an Arrow list<double> column."""
    rows, dim = mat.shape
    offsets = pa.array(np.arange(rows + 1, dtype=np.int32) * dim)
    return pa.ListArray.from_arrays(offsets, pa.array(mat.reshape(-1).astype(np.float64)))


@dataclass
class VectorMoments:
    n: int
    mean: np.ndarray
    m2: np.ndarray

    def var(self, ddof: int = 1) -> np.ndarray:
        return self.m2 / max(self.n - ddof, 1)

    def sd(self, ddof: int = 1) -> np.ndarray:
        return np.sqrt(self.var(ddof))


def vector_moments(df: DataFrame, col: str, dim: int) -> VectorMoments:
    """Count, per-dimension mean and sum of squared deviations, merged by Chan's formula."""
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("mean", T.ArrayType(T.DoubleType())),
                           T.StructField("m2", T.ArrayType(T.DoubleType()))])
    out_schema = pa.schema([("n", pa.int64()), ("mean", pa.list_(pa.float64())), ("m2", pa.list_(pa.float64()))])

    def partial(batches):
        n, mean, m2 = 0, np.zeros(dim), np.zeros(dim)
        for b in slices(batches, dim):
            x = batch_matrix(b, col, dim)
            bn, bmean = len(x), x.mean(axis=0)
            bm2 = ((x - bmean) ** 2).sum(axis=0)
            delta = bmean - mean
            tot = n + bn
            mean = mean + delta * bn / tot
            m2 = m2 + bm2 + delta ** 2 * n * bn / tot
            n = tot
        if n:
            yield pa.RecordBatch.from_pydict({"n": [n], "mean": [mean.tolist()], "m2": [m2.tolist()]},
                                             schema=out_schema)

    n, mean, m2 = 0, np.zeros(dim), np.zeros(dim)
    with short_batches(df.sparkSession, dim):
        # One small record per partition.
        found = df.select(col).mapInArrow(partial, schema).collect()
    for r in found:
        bn, bmean, bm2 = r["n"], np.array(r["mean"]), np.array(r["m2"])
        delta = bmean - mean
        tot = n + bn
        mean = mean + delta * bn / tot
        m2 = m2 + bm2 + delta ** 2 * n * bn / tot
        n = tot
    return VectorMoments(n, mean, m2)


def centered_gram(df: DataFrame, col: str, dim: int, shift: np.ndarray, scale: np.ndarray) -> tuple[int, np.ndarray]:
    """(n, G) with G = sum over rows of y y^T, y = (x - shift) / scale."""
    shift = np.asarray(shift, dtype=np.float64)
    scale = np.asarray(scale, dtype=np.float64)
    starts = range(0, dim, GRAM_CHUNK_ROWS)

    def partial(batches):
        # Upper triangle only: rows of a chunk from its first column on.
        blocks = [np.zeros((min(GRAM_CHUNK_ROWS, dim - lo), dim - lo)) for lo in starts]
        n = 0
        for b in slices(batches, dim):
            y = batch_matrix(b, col, dim) - shift
            y /= scale
            for lo, block in zip(starts, blocks):
                block += y[:, lo:lo + GRAM_CHUNK_ROWS].T @ y[:, lo:]
            n += len(y)
        if n:
            for c, block in enumerate(blocks):
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([c], pa.int32()), "n": [n], "block": [block.tobytes()]})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(block) for block in pdf["block"])
        return pd.DataFrame({"chunk": [int(pdf["chunk"].iloc[0])], "n": [int(pdf["n"].sum())], "block": [total.tobytes()]})

    schema = "chunk int, n long, block binary"
    # Each task sends a whole triangle, so there are no more of them than can run at once.
    few = df.select(col).coalesce(max(1, df.sparkSession.sparkContext.defaultParallelism))
    summed = few.mapInArrow(partial, schema).groupBy("chunk").applyInPandas(add, schema)
    with short_batches(df.sparkSession, dim):
        found = summed.collect()
    g = np.zeros((dim, dim))
    n = 0
    for r in found:
        lo = r["chunk"] * GRAM_CHUNK_ROWS
        block = np.frombuffer(r["block"]).reshape(-1, dim - lo)
        square = np.triu(block[:, :len(block)])
        g[lo:lo + len(block), lo:] = block
        g[lo:, lo:lo + len(block)] = block.T
        g[lo:lo + len(block), lo:lo + len(block)] = square + np.triu(square, 1).T
        n = r["n"]
    return n, g


def map_vectors(df: DataFrame, col: str, dim: int, fn, out_col: str, keep: list[str]) -> DataFrame:
    """Applies a row-wise matrix function fn: (rows, dim) -> (rows, k) to the array column,
    keeping the `keep` columns; runs batch-wise on the executors."""
    fields = [df.schema[c] for c in keep]
    schema = T.StructType(fields + [T.StructField(out_col, T.ArrayType(T.DoubleType()))])

    def run(batches):
        for b in slices(batches, dim):
            out = fn(batch_matrix(b, col, dim))
            cols = [b.column(b.schema.get_field_index(c)) for c in keep]
            yield pa.RecordBatch.from_arrays(cols + [list_array(np.atleast_2d(out).reshape(b.num_rows, -1))],
                                             names=keep + [out_col])

    return df.select(*keep, col).mapInArrow(run, schema)

