"""Evaluation jobs over scored predictions of models fitted elsewhere.

`class_scores` holds class predictions with probability vectors for several tasks,
models and splits; `price_preds` holds price predictions of four regression models;
`glyph_preds` holds four prediction columns of glyph classifiers. Every metric is a
grouped aggregation keyed by (task, model, split) or (model, split), so all models are
evaluated in one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.operators import metrics as mx
from tablelearn.operators.stats import quantile
from tablelearn.sources.tables import read_table

GROUP = ["task", "model", "split"]
CURVE = GROUP + ["label"]
GLYPH_MODELS = ["m0", "m1", "m2", "m3"]


def class_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores")


def _labels(df: DataFrame) -> DataFrame:
    """(task, label, pos): a task's sorted distinct labels of y_true and y_pred."""
    return mx.label_space(df, ["task"], "y_true", "y_pred")


def _per_label_scores(df: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """One row per input row and label of its task: the label's probability and whether
    it is the true class."""
    labels = _labels(df) if labels is None else labels
    # A few rows per task: without the hint, all rows of a task could be sorted in one place.
    joined = df.join(F.broadcast(labels), "task")
    return joined.select(*GROUP, "label", F.element_at("proba", F.col("pos") + 1).alias("score"),
                         (F.col("y_true") == F.col("label")).alias("positive"))


def _dense_confusion(df: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    labels = _labels(df) if labels is None else labels
    groups = df.select(*GROUP).distinct()
    counts = mx.confusion_counts(df, GROUP, "y_true", "y_pred")
    return mx.dense_confusion(counts, groups, labels.select("task", "label"), ["task"], GROUP)


def confusion_matrix_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense true-by-predicted counts per task, model and split, zero cells included."""
    dense = _dense_confusion(class_scores(spark, data_dir))
    return dense.select(*GROUP, F.col("true_label").cast("int"), F.col("pred_label").cast("int"), "count")


def accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows predicted correctly per task, model and split."""
    return mx.accuracy(class_scores(spark, data_dir), GROUP, "y_true", "y_pred")


def _per_class(df: DataFrame) -> DataFrame:
    return mx.per_class_from_confusion(_dense_confusion(df), GROUP)


def per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """tp, fp, fn, support, precision, recall and F1 per class, task, model and split."""
    pc = _per_class(class_scores(spark, data_dir))
    return pc.select(*GROUP, F.col("label").cast("int"), "tp", "fp", "fn", "support", "precision", "recall", "f1")


def averaged_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro and support-weighted mean F1 per task, model and split."""
    return mx.averaged_f1(_per_class(class_scores(spark, data_dir)), GROUP)


def cross_entropy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean -ln(p_true + 1e-9) per task, model and split."""
    df = class_scores(spark, data_dir)
    labels = _labels(df).select("task", F.col("label").alias("y_true"), "pos")
    joined = df.join(F.broadcast(labels), ["task", "y_true"])
    p_true = F.element_at("proba", F.col("pos") + 1)
    return joined.groupBy(*GROUP).agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                      F.avg(-F.log(p_true + F.lit(1e-9))).alias("cross_entropy"))


def _curves(df: DataFrame, labels: DataFrame | None = None):
    """Distinct-score curve table with P and N per curve."""
    per = mx.curve_counts(_per_label_scores(df, labels), CURVE, "score", "positive")
    totals = per.groupBy(*CURVE).agg(F.sum("own_pos").alias("P"), F.sum("own_neg").alias("N"))
    return per.join(F.broadcast(totals), CURVE)


def roc_points(df: DataFrame) -> DataFrame:
    curves = _curves(df)
    inner = curves.where((F.col("P") > 0) & (F.col("N") > 0)).select(
        *CURVE, (F.col("pos_index") + 1).alias("point"), "threshold",
        (F.col("cum_neg") / F.col("N")).alias("fpr"), (F.col("cum_pos") / F.col("P")).alias("tpr"))
    keys = curves.groupBy(*CURVE).agg(F.count(F.lit(1)).alias("_m"), F.first("P").alias("P"),
                                      F.first("N").alias("N"))
    last = F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_m") + 1).otherwise(F.lit(1))
    first = keys.select(*CURVE, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    end = keys.select(*CURVE, last.cast("int").alias("point"), F.lit(None).cast("double").alias("threshold"),
                      F.lit(1.0).alias("fpr"), F.lit(1.0).alias("tpr"))
    return first.unionByName(inner.select(*first.columns)).unionByName(end)


def roc_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest ROC points per class, task, model and split, with (0,0) and (1,1) anchors."""
    pts = roc_points(class_scores(spark, data_dir))
    return pts.select(*GROUP, F.col("label").cast("int"), F.col("point").cast("int"), "threshold", "fpr", "tpr")


def pr_points(df: DataFrame) -> DataFrame:
    curves = _curves(df)
    inner = curves.where(F.col("P") > 0).select(
        *CURVE, F.col("pos_index").alias("point"), "threshold",
        (F.col("cum_pos") / F.col("P")).alias("recall"),
        (F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))).alias("precision"))
    empty = curves.where(F.col("P") == 0).select(*CURVE).distinct().select(
        *CURVE, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
        F.lit(0.0).alias("recall"), F.lit(1.0).alias("precision"))
    return inner.unionByName(empty)


def pr_curve_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest precision-recall points per class, without an anchor point."""
    pts = pr_points(class_scores(spark, data_dir))
    return pts.select(*GROUP, F.col("label").cast("int"), F.col("point").cast("int"), "threshold", "recall",
                      "precision")


def auc_table(df: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Trapezoid areas under each ROC and PR curve.

    The previous point of a curve is its cumulative counts minus its own counts, so
    every segment is computed row-locally and the areas are plain sums; no window
    over a whole curve is needed.
    """
    curves = _curves(df, labels)
    both = (F.col("P") > 0) & (F.col("N") > 0)
    tpr, fpr = F.col("cum_pos") / F.col("P"), F.col("cum_neg") / F.col("N")
    tpr0 = (F.col("cum_pos") - F.col("own_pos")) / F.col("P")
    fpr0 = (F.col("cum_neg") - F.col("own_neg")) / F.col("N")
    roc_seg = F.when(both, (fpr - fpr0) * (tpr + tpr0) / 2.0).otherwise(F.lit(0.0))
    prev_all = F.col("cum_pos") - F.col("own_pos") + F.col("cum_neg") - F.col("own_neg")
    rec = F.col("cum_pos") / F.col("P")
    prec = F.col("cum_pos") / (F.col("cum_pos") + F.col("cum_neg"))
    rec0 = (F.col("cum_pos") - F.col("own_pos")) / F.col("P")
    prec0 = (F.col("cum_pos") - F.col("own_pos")) / prev_all
    pr_seg = F.when((F.col("P") > 0) & (prev_all > 0), (rec - rec0) * (prec + prec0) / 2.0).otherwise(F.lit(0.0))
    areas = curves.groupBy(*CURVE).agg(F.sum(roc_seg).alias("_roc"), F.sum(pr_seg).alias("auc_pr"),
                                       F.first(both).alias("_both"))
    return areas.select(*CURVE, F.when(F.col("_both"), F.col("_roc")).otherwise(F.lit(0.5)).alias("auc_roc"),
                        "auc_pr")


def auc_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC and PR areas per class, task, model and split."""
    return auc_table(class_scores(spark, data_dir)).select(*GROUP, F.col("label").cast("int"), "auc_roc", "auc_pr")


def report(df: DataFrame, group: list[str], rank_within: list[str], labels: DataFrame) -> DataFrame:
    """Per-class and macro precision, recall, F1 and AUCs with accuracy and a rank by macro F1."""
    pc = mx.per_class_from_confusion(_dense_confusion(df, labels), group)
    auc = auc_table(df, labels)
    per = pc.join(auc, group + ["label"], "left").select(
        *group, F.col("label").cast("int").cast("string").alias("class"), "precision", "recall", "f1",
        F.coalesce("auc_roc", F.lit(0.5)).alias("auc_roc"), F.coalesce("auc_pr", F.lit(0.0)).alias("auc_pr"))
    macro = per.groupBy(*group).agg(F.lit("macro").alias("class"), *[F.avg(c).alias(c) for c in
                                                                     ["precision", "recall", "f1", "auc_roc", "auc_pr"]])
    acc = mx.accuracy(df, group, "y_true", "y_pred").drop("n")
    rows = per.unionByName(macro).join(acc, group)
    w = Window.partitionBy(*rank_within).orderBy(F.col("_mf1").desc(), F.col("model"))
    ranks = macro.select(*group, F.col("f1").alias("_mf1")).withColumn("model_rank", F.rank().over(w).cast("int"))
    return rows.join(ranks.drop("_mf1"), group)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-split report per task, model and class, with models ranked by macro F1."""
    full = class_scores(spark, data_dir)
    out = report(full.where(F.col("split") == "test"), GROUP, ["task", "split"], _labels(full))
    return out.select("task", "model", "class", "precision", "recall", "f1", "auc_roc", "auc_pr", "accuracy",
                      "model_rank")


# ---------------------------------------------------------------- price predictions

def price_preds(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "price_preds")


def price_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """MSE, MAE, RMSE and R^2 per model and split."""
    return mx.regression_metrics(price_preds(spark, data_dir), "y_true", "y_pred", ["model", "split"])


def price_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation MSE per model, and the common range of actual and predicted
    validation values."""
    df = price_preds(spark, data_dir)
    e2 = (F.col("y_true") - F.col("y_pred")) ** 2
    val = F.col("split") == "val"
    return df.groupBy("model").agg(
        F.avg(F.when(F.col("split") == "train", e2)).alias("train_mse"),
        F.avg(F.when(val, e2)).alias("val_mse"),
        F.least(F.min(F.when(val, F.col("y_true"))), F.min(F.when(val, F.col("y_pred")))).alias("range_lo"),
        F.greatest(F.max(F.when(val, F.col("y_true"))), F.max(F.when(val, F.col("y_pred")))).alias("range_hi"))


def price_residual_histogram(spark: SparkSession, data_dir: str, bins: int = 30) -> DataFrame:
    """Density histogram of validation residuals per model in equal-width bins."""
    df = price_preds(spark, data_dir).where(F.col("split") == "val").select(
        "model", (F.col("y_true") - F.col("y_pred")).alias("r"))
    rng = df.groupBy("model").agg(F.min("r").alias("_mn"), F.max("r").alias("_mx"), F.count(F.lit(1)).alias("_n"))
    rng = rng.select("model", "_n",
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
                     F.when(F.col("_mn") == F.col("_mx"), F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    idx = F.least(F.floor((F.col("r") - F.col("_lo")) * bins / (F.col("_hi") - F.col("_lo"))), F.lit(bins - 1))
    counts = df.join(rng, "model").groupBy("model", idx.cast("int").alias("bin")).agg(
        F.count(F.lit(1)).alias("_c"))
    grid = rng.select("model", "_n", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["model", "bin"], "left")
    lo = F.col("_lo") + F.col("bin") * width
    hi = F.col("_lo") + (F.col("bin") + 1) * width
    cnt = F.coalesce(F.col("_c"), F.lit(0)).cast("bigint")
    return out.select("model", F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"), cnt.alias("count"),
                      (cnt / (F.col("_n") * width)).alias("density"))


def price_abs_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box statistics and mean of absolute validation error per model."""
    df = price_preds(spark, data_dir).where(F.col("split") == "val")
    return mx.abs_error_box(df, ["model"], F.abs(F.col("y_true") - F.col("y_pred")))


def price_mse_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation MSE per model within each decile of the actual price; edges pooled
    over all models, bins closed at both ends."""
    df = price_preds(spark, data_dir).where(F.col("split") == "val")
    edges = df.agg(quantile("y_true", [i / 10 for i in range(11)]).alias("e")).first()["e"]
    e = [float(x) for x in edges]
    bins = F.filter(F.sequence(F.lit(0), F.lit(9)),
                    lambda i: (F.col("y_true") >= F.element_at(F.array(*[F.lit(x) for x in e]), i + 1))
                    & (F.col("y_true") <= F.element_at(F.array(*[F.lit(x) for x in e]), i + 2)))
    exploded = df.select("model", F.explode(bins).alias("bin"), ((F.col("y_true") - F.col("y_pred")) ** 2).alias("_e2"))
    agg = exploded.groupBy("model", "bin").agg(F.count(F.lit(1)).alias("_n"), F.avg("_e2").alias("mse"))
    grid = df.select("model").distinct().select("model", F.explode(F.sequence(F.lit(0), F.lit(9))).alias("bin"))
    lo = F.element_at(F.array(*[F.lit(x) for x in e]), F.col("bin") + 1)
    hi = F.element_at(F.array(*[F.lit(x) for x in e]), F.col("bin") + 2)
    return grid.join(agg, ["model", "bin"], "left").select(
        "model", F.col("bin").cast("int"), lo.alias("lo"), hi.alias("hi"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("n"), "mse")


# ---------------------------------------------------------------- glyph predictions

def _glyph_long(spark, data_dir) -> DataFrame:
    df = read_table(spark, data_dir, "glyph_preds")
    return df.unpivot(["image_id", "y_true"], [f"pred_{m}" for m in GLYPH_MODELS], "model", "pred") \
             .withColumn("model", F.regexp_replace("model", "^pred_", ""))


def _glyph_labels(spark, data_dir) -> list[int]:
    """The 47 class labels (a small fixed lookup table)."""
    return sorted(r[0] for r in read_table(spark, data_dir, "glyph_classes").select("label").collect())


def glyph_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 over all 47 glyph classes for each prediction column."""
    long = _glyph_long(spark, data_dir)
    labels = _glyph_labels(spark, data_dir)
    acc = long.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("n"),
                                    F.avg((F.col("pred") == F.col("y_true")).cast("double")).alias("accuracy"))
    tp = long.where(F.col("pred") == F.col("y_true")).groupBy("model", F.col("y_true").alias("label")).agg(
        F.count(F.lit(1)).alias("tp"))
    pred_n = long.groupBy("model", F.col("pred").alias("label")).agg(F.count(F.lit(1)).alias("np"))
    true_n = long.groupBy("model", F.col("y_true").alias("label")).agg(F.count(F.lit(1)).alias("nt"))
    grid = acc.select("model", F.explode(F.array(*[F.lit(v) for v in labels])).alias("label"))
    per = (grid.join(tp, ["model", "label"], "left").join(pred_n, ["model", "label"], "left")
           .join(true_n, ["model", "label"], "left").na.fill(0, ["tp", "np", "nt"]))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("np").cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("nt").cast("double")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    macro = per.groupBy("model").agg(F.avg(f1).alias("macro_f1"))
    return acc.join(macro, "model").select("model", "n", "accuracy", "macro_f1")


def glyph_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense 47 x 47 true-by-predicted counts per prediction column, with class symbols."""
    long = _glyph_long(spark, data_dir)
    classes = read_table(spark, data_dir, "glyph_classes").select("label", "symbol")
    labels = F.array(*[F.lit(v) for v in _glyph_labels(spark, data_dir)])
    counts = long.groupBy("model", F.col("y_true").alias("true_label"), F.col("pred").alias("pred_label")).agg(
        F.count(F.lit(1)).alias("_c"))
    grid = (long.select("model").distinct()
            .select("model", F.explode(labels).alias("true_label"))
            .select("model", "true_label", F.explode(labels).alias("pred_label")))
    lt = classes.select(F.col("label").alias("true_label"), F.col("symbol").alias("true_symbol"))
    lp = classes.select(F.col("label").alias("pred_label"), F.col("symbol").alias("pred_symbol"))
    return (grid.join(lt, "true_label").join(lp, "pred_label")
            .join(counts, ["model", "true_label", "pred_label"], "left")
            .select("model", "true_label", "pred_label", "true_symbol", "pred_symbol",
                    F.coalesce("_c", F.lit(0)).cast("bigint").alias("count")))
