"""Keeping intermediate results of long jobs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

#: Shuffle files go as soon as their query has ended, and Python workers get few documents at a time.
FRUGAL = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
          "spark.sql.execution.arrow.maxRecordsPerBatch": "1000"}


@contextmanager
def frugal(spark: SparkSession):
    """Lets queries inside the block use less disk and memory; the session's own settings return afterwards."""
    before = {name: spark.conf.get(name, None) for name in FRUGAL}
    for name, value in FRUGAL.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def stored(rows: DataFrame, path: str) -> DataFrame:
    """Writes the rows to `path`, a new place in shared storage, and returns them as read from there.

    A lost executor then costs only its own part of later steps, and the shuffles before this point take no more disk.
    """
    with frugal(rows.sparkSession):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
