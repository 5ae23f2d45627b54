"""Reading the named Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, nan_to_null: bool = True) -> DataFrame:
    """Lazy Parquet scan of `<data_dir>/<name>.parquet`.

    Floating NaN becomes null on entry (Spark orders NaN above every number and lets
    it poison averages, whereas the jobs treat it as missing). The projection keeps
    column names and order, so column pruning and filter pushdown still reach the scan.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    if not nan_to_null:
        return df
    cols = []
    changed = False
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(f.name), F.lit(None).cast(f.dataType)).alias(f.name))
            changed = True
        else:
            cols.append(F.col(f.name))
    return df.select(*cols) if changed else df
