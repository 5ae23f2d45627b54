"""Model evaluation as grouped aggregations.

Every evaluator takes `by` columns (task, model, split, fold, ...), so comparing
many models is one job with one shuffle, not a loop of jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablelearn.operators.stats import quantile


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def regression_metrics(df: DataFrame, y: str, pred: str, by: list[str]) -> DataFrame:
    """n, mse, mae, rmse and r2 per group; r2 is 0 when the target is constant.

    r2 = 1 - SSE / SST with SST = n * var_pop(y), which is not squared correlation.
    """
    rows = df.where(_c(y).isNotNull() & _c(pred).isNotNull())
    e = _c(y).cast("double") - _c(pred).cast("double")
    agg = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
        F.var_pop(_c(y).cast("double")).alias("_vy"))
    return agg.select(*by, F.col("n").cast("bigint"), "mse", "mae", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("_vy") > 0, F.lit(1.0) - F.col("mse") / F.col("_vy")).otherwise(F.lit(0.0)).alias("r2"))


def label_space(df: DataFrame, by_task: list[str], y_true: str, y_pred: str) -> DataFrame:
    """Sorted distinct labels of y_true and y_pred per task, with their 0-based position."""
    labels = (df.select(*by_task, _c(y_true).alias("label"))
              .union(df.select(*by_task, _c(y_pred).alias("label")))
              .where(F.col("label").isNotNull()).distinct())
    w = Window.partitionBy(*by_task).orderBy("label")
    return labels.withColumn("pos", (F.row_number().over(w) - 1).cast("int"))


def confusion_counts(df: DataFrame, by: list[str], y_true: str, y_pred: str) -> DataFrame:
    """Sparse (true, pred) counts per group."""
    return df.groupBy(*by, _c(y_true).alias("true_label"), _c(y_pred).alias("pred_label")).agg(
        F.count(F.lit(1)).alias("count"))


def dense_confusion(counts: DataFrame, groups: DataFrame, labels: DataFrame, task_cols: list[str],
                    by: list[str]) -> DataFrame:
    """Every group x true label x predicted label of its task, zero counts included.

    `groups` holds the distinct groups, `labels` (task_cols, label) the label space;
    the grid is groups x labels^2, which is small; counts outside the grid drop out.
    """
    lt = labels.select(*task_cols, F.col("label").alias("true_label"))
    lp = labels.select(*task_cols, F.col("label").alias("pred_label"))
    grid = groups.join(lt, task_cols).join(lp, task_cols)
    return (grid.join(counts, by + ["true_label", "pred_label"], "left")
            .withColumn("count", F.coalesce("count", F.lit(0)).cast("bigint")))


def per_class_from_confusion(dense: DataFrame, by: list[str]) -> DataFrame:
    """tp, fp, fn, support, precision, recall, f1 per group and label from a dense matrix."""
    tp = dense.where(F.col("true_label") == F.col("pred_label")).select(*by, F.col("true_label").alias("label"),
                                                                       F.col("count").alias("tp"))
    row_tot = dense.groupBy(*by, F.col("true_label").alias("label")).agg(F.sum("count").alias("_rt"))
    col_tot = dense.groupBy(*by, F.col("pred_label").alias("label")).agg(F.sum("count").alias("_ct"))
    out = tp.join(row_tot, by + ["label"]).join(col_tot, by + ["label"])
    out = out.select(*by, "label", F.col("tp").cast("bigint"),
                     (F.col("_ct") - F.col("tp")).cast("bigint").alias("fp"),
                     (F.col("_rt") - F.col("tp")).cast("bigint").alias("fn"),
                     F.col("_rt").cast("bigint").alias("support"))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")), F.lit(0.0))
    out = out.withColumn("precision", prec).withColumn("recall", rec)
    f1 = F.coalesce(F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
                    F.lit(0.0))
    return out.withColumn("f1", f1)


def averaged_f1(per_class: DataFrame, by: list[str]) -> DataFrame:
    """Macro mean (absent labels count 0) and support-weighted mean of F1 per group."""
    return per_class.groupBy(*by).agg(
        F.avg("f1").alias("macro_f1"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support").cast("double")),
                   F.lit(0.0)).alias("weighted_f1"))


def accuracy(df: DataFrame, by: list[str], y_true: str, y_pred: str) -> DataFrame:
    return df.groupBy(*by).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                               F.coalesce(F.avg((_c(y_true) == _c(y_pred)).cast("double")), F.lit(0.0)).alias("accuracy"))


SCORE_BUCKETS = 1024


def curve_counts(scored: DataFrame, keys: list[str], score: str, positive: str,
                 buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Per curve (`keys`) and distinct score t, highest first: own positive/negative
    counts, cumulative counts of rows scoring >= t, and the 0-based position of t.

    Scores are probabilities in [0, 1]. A two-level prefix sum keeps every window
    small: distinct scores fall into fixed score buckets, bucket totals get running
    sums over at most `buckets` rows per curve, and a window per (curve, bucket)
    adds the within-bucket part. No window spans a whole curve.
    """
    per = scored.groupBy(*keys, F.col(score).alias("threshold")).agg(
        F.sum(F.col(positive).cast("long")).alias("own_pos"),
        F.sum((~F.col(positive)).cast("long")).alias("own_neg"))
    per = per.withColumn("_b", F.least(F.greatest(F.floor(F.col("threshold") * buckets), F.lit(0)),
                                       F.lit(buckets - 1)).cast("int"))
    tot = per.groupBy(*keys, "_b").agg(F.sum("own_pos").alias("_bp"), F.sum("own_neg").alias("_bn"),
                                       F.count(F.lit(1)).alias("_bc"))
    higher = Window.partitionBy(*keys).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    tot = (tot.withColumn("_op", F.coalesce(F.sum("_bp").over(higher), F.lit(0)))
              .withColumn("_on", F.coalesce(F.sum("_bn").over(higher), F.lit(0)))
              .withColumn("_oc", F.coalesce(F.sum("_bc").over(higher), F.lit(0)))
              .drop("_bp", "_bn", "_bc"))
    inner = Window.partitionBy(*keys, "_b").orderBy(F.col("threshold").desc()).rowsBetween(
        Window.unboundedPreceding, 0)
    per = (per.join(tot, keys + ["_b"])
              .withColumn("cum_pos", F.col("_op") + F.sum("own_pos").over(inner))
              .withColumn("cum_neg", F.col("_on") + F.sum("own_neg").over(inner))
              .withColumn("pos_index", (F.col("_oc") + F.count(F.lit(1)).over(inner) - 1).cast("int"))
              .drop("_b", "_op", "_on", "_oc"))
    return per


def abs_error_box(df: DataFrame, by: list[str], err: Column) -> DataFrame:
    """n, mean, quartiles, whiskers and outlier count of an error expression per group."""
    vals = df.select(*by, err.alias("_e"))
    q = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), F.avg("_e").alias("mean"),
                              quantile("_e", [0.25, 0.5, 0.75]).alias("_q"))
    q = q.select(*by, "n", "mean", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                 F.col("_q")[2].alias("q3"))
    fences = q.select(*by, (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                      (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    ext = vals.join(fences, by).groupBy(*by).agg(
        F.min(F.when(F.col("_e") >= F.col("_lo"), F.col("_e"))).alias("whisker_lo"),
        F.max(F.when(F.col("_e") <= F.col("_hi"), F.col("_e"))).alias("whisker_hi"),
        F.count(F.when((F.col("_e") < F.col("_lo")) | (F.col("_e") > F.col("_hi")), F.lit(1))).alias("n_outliers"))
    return q.join(ext, by).select(*by, F.col("n").cast("bigint"), "mean", "q1", "median", "q3", "whisker_lo",
                                  "whisker_hi", F.col("n_outliers").cast("bigint"))
