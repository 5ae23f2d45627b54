"""House-listing jobs: cleaning, features, splits, linear price models and reports.

Every function takes (spark, data_dir) and returns a DataFrame; `data_dir` holds
`houses.parquet`. Model fits collect only d x d statistics to the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.random import md5_uniform
from tablelearn.operators import features as fe
from tablelearn.operators import linear as lin
from tablelearn.operators import profile
from tablelearn.operators.moments import grouped_moments, merge_all
from tablelearn.operators.ranking import contiguous_fold, exact_rank
from tablelearn.operators.stats import medians
from tablelearn.session import work_dir
from tablelearn.sources.csv import csv_round_trip
from tablelearn.sources.tables import read_table

MEASURES = ["precio", "area", "metros_cubiertos", "ambientes", "pisos", "lat", "lon", "edad"]
#: What the jobs on current listings use; the free text and the agency stay unread.
LISTING_COLUMNS = ["listing_id", "scraped_at", "precio", "tipo", "area", "unidades", "metros_cubiertos", "ambientes",
                   "pisos", "edad", "pileta", "lat", "lon"]
BASE_FEATURES = ["area_m2", "ambientes", "edad", "pileta"]
RIDGE_LAMBDA = 0.0161026
SPLIT_SEED = 42


def houses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "houses")


def latest_scrapes(df: DataFrame) -> DataFrame:
    """One row per listing: the scrape with the largest scraped_at.

    An aggregation (`max_by` over a struct), so it combines map-side before the
    shuffle on listing_id; rows equal in (listing_id, scraped_at) are copies, so the
    pick is deterministic.
    """
    others = [c for c in df.columns if c != "listing_id"]
    picked = df.groupBy("listing_id").agg(F.max_by(F.struct(*others), F.col("scraped_at")).alias("_r"))
    return picked.select("listing_id", *[F.col(f"_r.{c}").alias(c) for c in others])


def valid_price(df: DataFrame) -> DataFrame:
    return df.where(F.col("precio").isNotNull() & (F.col("precio") != 0))


def valid_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest scrape per listing with a present, non-zero price, area in m2 and pileta 0/1."""
    df = valid_price(latest_scrapes(houses(spark, data_dir).select(*LISTING_COLUMNS)))
    return df.withColumn("area_m2", fe.convert_units("area", "unidades")).withColumn("pileta_i", fe.bool_to_int("pileta"))


def base_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """listing_id, area_m2, ambientes, edad (null -> median of these rows), pileta 0/1, precio, u."""
    df = valid_listings(spark, data_dir).cache()
    med = medians(df, ["edad"])["edad"]
    return df.select("listing_id", "area_m2", F.col("ambientes").cast("double").alias("ambientes"),
                     F.coalesce(F.col("edad"), F.lit(med)).alias("edad"),
                     F.col("pileta_i").alias("pileta"), "precio",
                     md5_uniform("listing_id", SPLIT_SEED).alias("u"))


def with_split(df: DataFrame, frac: float = 0.8) -> DataFrame:
    """Exact-size train/val split: the floor(frac * n) rows with smallest (u, id) train."""
    ranked = exact_rank(df, "u", "listing_id")
    return ranked.withColumn("split", F.when(F.col("rank") < F.floor(F.col("group_n") * frac), "train").otherwise("val"))


# ---------------------------------------------------------------- row-wise jobs

def valid_price_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose price is present and non-zero, all columns unchanged."""
    return valid_price(houses(spark, data_dir))


def area_in_square_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plot area in m2 (sqft rows converted), unit column dropped."""
    df = houses(spark, data_dir)
    return df.select("listing_id", "scraped_at", fe.convert_units("area", "unidades").alias("area_m2"))


def fill_depto_floors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Floors set to 1 for every apartment, whatever the spelling of its type."""
    df = houses(spark, data_dir)
    is_depto = fe.normalize_text("tipo") == F.lit("depto")
    return df.select("listing_id", "scraped_at", "tipo",
                     fe.set_where(F.coalesce(is_depto, F.lit(False)), 1.0, "pisos").alias("pisos"))


def impute_age_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages filled with the table's exact median age."""
    df = houses(spark, data_dir)
    med = medians(df, ["edad"])["edad"]
    return df.select("listing_id", "scraped_at", F.coalesce(F.col("edad"), F.lit(med)).alias("edad_filled"),
                     F.col("edad").isNull().alias("edad_was_null"))


def encode_house_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy columns for the normalised type, first category in sort order dropped."""
    df = houses(spark, data_dir)
    t = fe.normalize_text("tipo")
    vocab = fe.fit_vocabulary(df, t)
    return df.select("listing_id", "scraped_at", *fe.dummy_columns(t, vocab, "tipo_"))


def engineered_columns(area_m2, m, edad, ambientes, pisos, lat) -> list:
    a = F.col(area_m2) if isinstance(area_m2, str) else area_m2
    mc = F.col(m)
    zona = fe.flag(F.col(lat) > 0)
    return [
        F.log1p(a).alias("log_area"),
        F.log1p(mc).alias("log_metros_cubiertos"),
        (a * a).alias("area_squared"),
        (F.col(edad) * F.col(edad)).alias("edad_squared"),
        (F.col(ambientes) * F.col(ambientes)).cast("double").alias("ambientes_squared"),
        F.sqrt(a).alias("sqrt_area"),
        F.sqrt(mc).alias("sqrt_metros_cubiertos"),
        (F.col(pisos) * F.col(ambientes)).alias("pisos_x_ambientes"),
        (F.col(edad) * mc).alias("edad_x_metros"),
        fe.safe_ratio(mc, a).alias("relacion_cubiertos"),
        fe.safe_ratio(mc, F.col(ambientes)).alias("m2_por_ambiente"),
        fe.safe_ratio(F.col(pisos), a).alias("densidad_construccion"),
        zona.alias("zona"),
        (zona * mc).alias("zona_x_metros"),
    ]


def house_engineered_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log, square, root, interaction, ratio and zone features for every row."""
    df = houses(spark, data_dir)
    area = fe.convert_units("area", "unidades")
    return df.select("listing_id", "scraped_at",
                     *engineered_columns(area, "metros_cubiertos", "edad", "ambientes", "pisos", "lat"))


def house_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present and missing count of every column."""
    return profile.null_profile(houses(spark, data_dir))


def house_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, extremes and exact quartiles of each numeric measure."""
    return profile.describe(houses(spark, data_dir), MEASURES)


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of ages in unit bins from 0 to the oldest age, empty bins included."""
    return profile.unit_histogram(houses(spark, data_dir), "edad")


def duplicate_listing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of fully identical rows with their size and surplus."""
    return profile.duplicate_groups(houses(spark, data_dir), ["listing_id", "scraped_at"])


def house_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the table as CSV with a header and reads it back under the declared schema."""
    df = houses(spark, data_dir)
    return csv_round_trip(df, work_dir(spark, "house_csv"))


# ---------------------------------------------------------------- feature table

FEATURE_TABLE_COLUMNS = ["listing_id", "precio", "area_m2", "metros_cubiertos", "ambientes", "pisos", "edad",
                         "pileta", "tipo_depto", "tipo_ph", "zona"]


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-ready row per valid listing; medians over the valid listings."""
    df = valid_listings(spark, data_dir)
    t = fe.normalize_text("tipo")
    df = df.withColumn("_t", t).withColumn(
        "pisos", fe.set_where(F.coalesce(F.col("_t") == "depto", F.lit(False)), 1.0, "pisos")).cache()
    med = medians(df, ["pisos", "edad", "metros_cubiertos"])
    return df.select(
        "listing_id", "precio", "area_m2",
        F.coalesce("metros_cubiertos", F.lit(med["metros_cubiertos"])).alias("metros_cubiertos"),
        "ambientes",
        F.coalesce("pisos", F.lit(med["pisos"])).alias("pisos"),
        F.coalesce("edad", F.lit(med["edad"])).alias("edad"),
        F.col("pileta_i").alias("pileta"),
        *fe.dummy_columns("_t", ["casa", "depto", "ph"], "tipo_"),
        fe.flag(F.col("lat") > 0).alias("zona"))


def build_house_feature_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Writes the feature table as Parquet and returns it read back from storage."""
    path = out_dir or work_dir(spark, "house_features")
    feature_table(spark, data_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- splits and scaling

def split_houses_train_val(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 split of valid listings with exactly floor(0.8 n) train rows."""
    return with_split(base_feature_rows(spark, data_dir)).select("listing_id", "split")


def assign_house_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five contiguous folds of the shuffled training listings."""
    train = with_split(base_feature_rows(spark, data_dir)).where(F.col("split") == "train").drop("rank", "group_n")
    ranked = exact_rank(train, "u", "listing_id")
    return ranked.select("listing_id", contiguous_fold(F.col("rank"), F.col("group_n"), 5).alias("fold"))


def standardize_house_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores with train-only mean and population sd; pileta stays 0/1."""
    df = with_split(base_feature_rows(spark, data_dir)).cache()
    scaler = fe.fit_scaler(df.where(F.col("split") == "train"), ["area_m2", "ambientes", "edad"])
    scaled = fe.apply_scaler(scaler)
    return df.select("listing_id", "split", *[scaled[c].alias(c) for c in ["area_m2", "ambientes", "edad"]],
                     F.col("pileta").cast("int").alias("pileta"))


# ---------------------------------------------------------------- linear models

def _standardized_all_rows(spark, data_dir):
    """Moments over all valid listings of (features, precio) and their z-scored version."""
    df = base_feature_rows(spark, data_dir)
    m = grouped_moments(df, BASE_FEATURES + ["precio"])[()]
    mean, sd = lin.standardize_stats(Moments_x(m), 0)
    return df, m, mean, sd, lin.standardized_moments(m, mean, sd)


def Moments_x(m):
    """Moments of the features only (drops the trailing target)."""
    from tablelearn.operators.moments import Moments
    return Moments(m.n, m.mean[:-1], m.m2[:-1, :-1])


def _coef_frame(spark, model: lin.LinearModel) -> DataFrame:
    return spark.createDataFrame(model.rows(), "term string, coef double")


def house_ols_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm least squares with intercept on raw features (tall-skinny QR)."""
    df = base_feature_rows(spark, data_dir)
    model, _ = lin.min_norm_lstsq(df, BASE_FEATURES, "precio")
    return _coef_frame(spark, model)


def house_gd_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """1000 full-batch gradient steps of rate 0.01 from zero on standardized features."""
    _, _, _, _, zm = _standardized_all_rows(spark, data_dir)
    return _coef_frame(spark, lin.gradient_descent_fit(zm, 0.01, 1000, BASE_FEATURES))


def house_ridge_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (SSE + lambda ||w||^2) on standardized features, intercept unpenalised."""
    _, _, _, _, zm = _standardized_all_rows(spark, data_dir)
    return _coef_frame(spark, lin.ridge_fit(zm, RIDGE_LAMBDA, BASE_FEATURES))


def house_lasso_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (MSE + lambda ||w||_1, lambda = 0.001) on standardized features."""
    df = base_feature_rows(spark, data_dir)
    z = fe.apply_scaler(fe.fit_scaler(df, BASE_FEATURES))
    factor = lin.triangular_factor(df.select(*[z[c].alias(c) for c in BASE_FEATURES], "precio"), BASE_FEATURES, "precio")
    return _coef_frame(spark, lin.lasso_fit(factor, 1e-3, BASE_FEATURES))


def score_house_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge predictions next to the actual price for every valid listing."""
    df, _, mean, sd, zm = _standardized_all_rows(spark, data_dir)
    model = lin.ridge_fit(zm, RIDGE_LAMBDA, BASE_FEATURES)
    zcols = {c: fe.zscore(c, mean[i], sd[i]) for i, c in enumerate(BASE_FEATURES)}
    pred = F.lit(model.intercept)
    for i, c in enumerate(BASE_FEATURES):
        pred = pred + zcols[c] * F.lit(float(model.coef[i]))
    return df.select("listing_id", "precio", pred.alias("y_pred"))


# ---------------------------------------------------------------- model selection

def _fold_rows(spark, data_dir):
    train = with_split(base_feature_rows(spark, data_dir)).where(F.col("split") == "train").drop("rank", "group_n")
    ranked = exact_rank(train, "u", "listing_id")
    return ranked.withColumn("fold", contiguous_fold(F.col("rank"), F.col("group_n"), 5))


def cross_validate_ridge(fold_moments: dict, lambdas: list[float], terms: list[str]) -> list[float]:
    """Mean held-out MSE per lambda; the scaler is refitted on the training folds each time."""
    folds = sorted(fold_moments)
    out = []
    for lam in lambdas:
        errs = []
        for f in folds:
            train_m = merge_all([fold_moments[g] for g in folds if g != f])
            mean, sd = lin.standardize_stats(Moments_x(train_m), 0)
            model_z = lin.ridge_fit(lin.standardized_moments(train_m, mean, sd), lam, terms)
            held = lin.standardized_moments(fold_moments[f], mean, sd)
            errs.append(lin.sse(held, model_z) / fold_moments[f].n)
        out.append(float(np.mean(errs)))
    return out


def cv_select_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold CV error of ridge over 30 log-spaced lambdas in 1e-4..1e4."""
    rows = _fold_rows(spark, data_dir)
    fm = grouped_moments(rows, BASE_FEATURES + ["precio"], by=["fold"])
    lambdas = lin.log_grid(-4, 4, 30)
    errs = cross_validate_ridge(fm, lambdas, BASE_FEATURES)
    best = int(np.argmin(errs))
    return spark.createDataFrame([(lam, e, i == best) for i, (lam, e) in enumerate(zip(lambdas, errs))],
                                 "lambda double, cv_mse double, chosen boolean")


def house_learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation MSE of least squares on growing prefixes of the training order.

    Prefix statistics come from one grouped aggregation over prefix segments, merged
    cumulatively on the driver.
    """
    df = valid_listings(spark, data_dir).select(
        "listing_id", F.col("area_m2").alias("area"), F.col("ambientes").cast("double").alias("ambientes"),
        "edad", F.col("pileta_i").cast("double").alias("pileta"), "precio",
        md5_uniform("listing_id", SPLIT_SEED).alias("u"))
    split = with_split(df).cache()
    train = split.where(F.col("split") == "train")
    med = medians(train, ["edad"])["edad"]
    split = split.withColumn("edad", F.coalesce("edad", F.lit(med)))
    feats = ["area", "ambientes", "edad", "pileta"]
    tr = split.where(F.col("split") == "train")
    scaler = fe.fit_scaler(tr, ["area", "ambientes", "edad"])
    z = fe.apply_scaler(scaler)
    n_train = tr.count()
    fracs = [round(0.1 * i, 1) for i in range(1, 11)]
    sizes = [min(n_train, max(20, int(np.floor(f * n_train + 1e-9)))) for f in fracs]
    cuts = sorted(set(sizes))
    seg = F.lit(len(cuts))
    for i in reversed(range(len(cuts))):
        seg = F.when(F.col("rank") < cuts[i], F.lit(i)).otherwise(seg)
    scored = split.select(*[z[c].alias(c) if c in z else F.col(c) for c in feats], "precio", "split", "rank") \
        .withColumn("_seg", F.when(F.col("split") == "train", seg).otherwise(F.lit(-1)))
    seg_m = grouped_moments(scored, feats + ["precio"], by=["_seg"])
    val_m = seg_m.get((-1,))
    out = []
    for f, size in zip(fracs, sizes):
        k = cuts.index(size)
        m = merge_all([seg_m[(i,)] for i in range(k + 1) if (i,) in seg_m])
        model = lin.ridge_fit(m, 0.0, feats)
        out.append((f, int(m.n), lin.sse(m, model) / m.n, lin.sse(val_m, model) / val_m.n if val_m else None))
    return spark.createDataFrame(out, "frac double, n_rows bigint, train_mse double, val_mse double")


def house_price_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge and lasso coefficient paths on 50 power features, with importance ranks."""
    base = ["area", "metros_cubiertos", "ambientes", "edad", "pisos"]
    df = valid_listings(spark, data_dir).select(
        "listing_id", F.col("area_m2").alias("area"), "metros_cubiertos", F.col("ambientes").cast("double").alias("ambientes"),
        "edad", "pisos", "precio", md5_uniform("listing_id", SPLIT_SEED).alias("u"))
    train = with_split(df).where(F.col("split") == "train").cache()
    med = medians(train, base)
    train = train.select(*[F.coalesce(F.col(c), F.lit(med[c])).alias(c) for c in base], "precio")
    powers = fe.power_features(base, 12, 50)
    names = [n for n, _ in powers]
    wide = train.select(*[e.alias(f"_f{i}") for i, (_, e) in enumerate(powers)], "precio")
    fcols = [f"_f{i}" for i in range(len(powers))]
    scaler = fe.fit_scaler(wide, fcols)
    zs = fe.apply_scaler(scaler)
    zwide = wide.select(*[zs[c].alias(c) for c in fcols], "precio")
    m = grouped_moments(zwide, fcols + ["precio"])[()]
    rows = []
    ridge_l = lin.log_grid(-5, 2, 30)
    lasso_l = lin.log_grid(-4, 2, 30)
    for lam in ridge_l:
        rows += [("ridge", lam, t, c) for t, c in lin.ridge_fit(m, lam, names).rows()]
    factor = lin.triangular_factor(zwide, fcols, "precio")
    for lam in lasso_l:
        rows += [("lasso", lam, t, c) for t, c in lin.lasso_fit(factor, lam, names).rows()]
    path = spark.createDataFrame(rows, "method string, lambda double, term string, coef double")
    imp = path.groupBy("method", "term").agg(F.max(F.abs("coef")).alias("_imp"))
    w = Window.partitionBy("method").orderBy(F.col("_imp").desc(), F.col("term"))
    imp = imp.withColumn("importance_rank", F.row_number().over(w).cast("int")).drop("_imp")
    return path.join(imp, ["method", "term"]).select("method", "lambda", "term", "coef", "importance_rank")


def house_price_regression(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole price job: clean, derive, split, impute and scale on train, pick ridge lambda
    by 5-fold CV, refit, and report errors per split. Writes the feature table,
    coefficients and per-listing predictions under `out_dir`."""
    out = out_dir or work_dir(spark, "house_price_regression")
    df = valid_listings(spark, data_dir)
    t = fe.normalize_text("tipo")
    df = df.withColumn("_t", t).withColumn(
        "pisos", fe.set_where(F.coalesce(F.col("_t") == "depto", F.lit(False)), 1.0, "pisos"))
    df = df.select("listing_id", "precio", "area_m2", "metros_cubiertos", F.col("ambientes").cast("double").alias("ambientes"),
                   "pisos", "edad", F.col("pileta_i").cast("double").alias("pileta"),
                   *[c.cast("double") for c in fe.dummy_columns("_t", ["casa", "depto", "ph"], "tipo_")],
                   fe.flag(F.col("lat") > 0).cast("double").alias("zona"),
                   md5_uniform("listing_id", SPLIT_SEED).alias("u"))
    split = with_split(df).drop("group_n").persist()
    numeric = ["area_m2", "metros_cubiertos", "ambientes", "pisos", "edad"]
    train = split.where(F.col("split") == "train")
    med = medians(train, numeric)
    split = split.select("listing_id", "split", "rank", "precio",
                         *[F.coalesce(F.col(c), F.lit(med[c])).alias(c) for c in numeric],
                         "pileta", "tipo_depto", "tipo_ph", "zona")
    split = split.withColumn("m2_por_ambiente", fe.safe_ratio("metros_cubiertos", "ambientes")) \
                 .withColumn("zona_x_metros", F.col("zona") * F.col("metros_cubiertos"))
    split.write.parquet(f"{out}/features")
    split = spark.read.parquet(f"{out}/features")
    feats = numeric + ["pileta", "tipo_depto", "tipo_ph", "zona", "m2_por_ambiente", "zona_x_metros"]
    n_train_rows = split.where(F.col("split") == "train").count()
    q = n_train_rows // 5
    r = n_train_rows - 5 * q
    big = r * (q + 1)
    fold = F.when(F.col("rank") < big, F.floor(F.col("rank") / (q + 1))).otherwise(
        r + F.floor((F.col("rank") - big) / max(q, 1))).cast("int")
    keyed = split.withColumn("_g", F.when(F.col("split") == "train", fold).otherwise(F.lit(-1)))
    gm = grouped_moments(keyed, feats + ["precio"], by=["_g"])
    fold_m = {k: v for k, v in gm.items() if k != (-1,)}
    lambdas = lin.log_grid(-4, 4, 30)
    errs = cross_validate_ridge(fold_m, lambdas, feats)
    lam = lambdas[int(np.argmin(errs))]
    train_m = merge_all(fold_m.values())
    mean, sd = lin.standardize_stats(Moments_x(train_m), 0)
    model = lin.ridge_fit(lin.standardized_moments(train_m, mean, sd), lam, feats)
    coef_rows = [(t_, c_, lam) for t_, c_ in model.rows()]
    spark.createDataFrame(coef_rows, "term string, coef double, lambda double").write.mode("overwrite").parquet(f"{out}/coefficients")
    pred = F.lit(model.intercept)
    for i, c in enumerate(feats):
        pred = pred + fe.zscore(c, mean[i], sd[i]) * F.lit(float(model.coef[i]))
    preds = split.select("listing_id", "split", "precio", pred.alias("y_pred"))
    preds.write.mode("overwrite").parquet(f"{out}/predictions")
    preds = spark.read.parquet(f"{out}/predictions")
    from tablelearn.operators.metrics import regression_metrics
    rep = regression_metrics(preds, "precio", "y_pred", ["split"])
    return rep.select("split", "n", "mse", "mae", "rmse", "r2")


def listing_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listing and period of unchanged price, with the change from the price before.

    Scrapes without a price don't interrupt a period; the last period of a listing is open.
    """
    scrapes = valid_price(houses(spark, data_dir).select("listing_id", "scraped_at", "precio")).dropDuplicates(
        ["listing_id", "scraped_at"])
    in_time = Window.partitionBy("listing_id").orderBy("scraped_at")
    starts = F.coalesce(F.lag("precio").over(in_time) != F.col("precio"), F.lit(True))
    periods = (scrapes.withColumn("starts", starts.cast("int")).withColumn("period", F.sum("starts").over(in_time))
               .groupBy("listing_id", "period").agg(F.min("scraped_at").alias("valid_from"),
                                                    F.first("precio").alias("precio"), F.count("*").alias("n_scrapes")))
    in_order = Window.partitionBy("listing_id").orderBy("period")
    return periods.select("listing_id", "valid_from", F.lead("valid_from").over(in_order).alias("valid_to"), "precio",
                          "n_scrapes", (F.col("precio") / F.lag("precio").over(in_order) - 1).alias("change"))
