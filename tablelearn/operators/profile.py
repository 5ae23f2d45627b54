"""Data profiling: missing values, summaries, duplicates, class balance, correlation,
histograms and box statistics. Each profile is a single aggregation (partial
aggregates on the map side), followed by an unpivot of one small row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.operators.stats import quantile


def null_profile(df: DataFrame) -> DataFrame:
    """column, data_type, present, missing for every column, in table order."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            present = F.count(F.when(c.isNotNull() & ~F.isnan(c), F.lit(1)))
        else:
            present = F.count(c)
        aggs.append(present.alias(f"_p{i}"))
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(i).alias("pos"), F.lit(f.name).alias("column"),
                      F.lit(f.dataType.simpleString()).alias("data_type"),
                      F.col(f"_p{i}").alias("present")) for i, f in enumerate(fields)]
    return (wide.select(F.col("_rows"), F.explode(F.array(*pairs)).alias("s"))
            .select(F.col("s.column").alias("column"), F.col("s.data_type").alias("data_type"),
                    F.col("s.present").cast("bigint").alias("present"),
                    (F.col("_rows") - F.col("s.present")).cast("bigint").alias("missing")))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample sd, min, exact quartiles and max per column, one aggregation."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), quantile(x, [0.25, 0.5, 0.75]).alias(f"q{i}"), F.max(x).alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column"), F.col(f"n{i}").cast("bigint").alias("count"),
                     F.col(f"m{i}").alias("mean"),
                     F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("sd"),
                     F.col(f"lo{i}").alias("min"),
                     F.col(f"q{i}")[0].alias("q25"), F.col(f"q{i}")[1].alias("q50"),
                     F.col(f"q{i}")[2].alias("q75"), F.col(f"hi{i}").alias("max"))
            for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def feature_ranges(df: DataFrame, cols: list[str]) -> DataFrame:
    """n, min, max, mean and sample sd (null below two values) per column."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("feature"), F.col(f"n{i}").cast("bigint").alias("n"),
                     F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"), F.col(f"m{i}").alias("mean"),
                     F.when(F.col(f"n{i}") >= 2, F.col(f"s{i}")).alias("sd")) for i, c in enumerate(cols)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def duplicate_groups(df: DataFrame, report_cols: list[str]) -> DataFrame:
    """Groups of fully identical rows (nulls equal) with more than one member.

    Returns `report_cols` of the group, copies and surplus = copies - 1.
    """
    all_cols = [F.col(f"`{c}`") for c in df.columns]
    grouped = df.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return grouped.select(*[F.col(f"`{c}`") for c in report_cols], F.col("copies").cast("bigint"),
                          (F.col("copies") - 1).cast("bigint").alias("surplus"))


def unit_histogram(df: DataFrame, c: str) -> DataFrame:
    """Counts in unit-width bins [b, b + 1) from 0 to floor(max) + 1, the last bin closed.

    Empty bins appear with count 0. The bin grid is generated from the maximum, so it
    is as long as the value range, not the row count.
    """
    x = F.col(c).cast("double")
    vals = df.select(x.alias("_v")).where(F.col("_v").isNotNull())
    top = vals.agg(F.floor(F.max("_v")).alias("_top"))
    counts = vals.select(F.floor("_v").cast("bigint").alias("_b")).groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
    grid = top.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_top").cast("bigint"))).alias("_b"))
    return (grid.join(counts, "_b", "left")
            .select(F.col("_b").cast("double").alias("bin_lo"), (F.col("_b") + 1).cast("double").alias("bin_hi"),
                    F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("count")))


def box_stats(df: DataFrame, value_col: str, by: list[str]) -> DataFrame:
    """n, quartiles, 1.5 IQR whiskers (most extreme values inside the fences) and outlier
    counts per group. Two aggregations: quartiles, then fence-conditional extremes."""
    x = F.col(value_col).cast("double")
    vals = df.select(*by, x.alias("_v")).where(F.col("_v").isNotNull())
    q = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), quantile("_v", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(*by, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))) \
         .withColumn("_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    joined = vals.join(q.select(*by, "_lo", "_hi"), by)
    ext = joined.groupBy(*by).agg(
        F.min(F.when(F.col("_v") >= F.col("_lo"), F.col("_v"))).alias("whisker_lo"),
        F.max(F.when(F.col("_v") <= F.col("_hi"), F.col("_v"))).alias("whisker_hi"),
        F.count(F.when((F.col("_v") < F.col("_lo")) | (F.col("_v") > F.col("_hi")), F.lit(1))).alias("n_outliers"))
    return q.join(ext, by).select(*by, F.col("n").cast("bigint"), "q1", "median", "q3", "whisker_lo", "whisker_hi",
                                  F.col("n_outliers").cast("bigint"))
