"""Lab cell-sample jobs: profiling, outlier bounds and treatment, imputation,
statistical tests, rebalancing, logistic fit and the whole cleaning job.

Every function takes (spark, data_dir); `data_dir` holds `cells.parquet` and
`cell_ranges.parquet` (documented valid ranges, a small fixed lookup).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelearn.functions.distributions import chi2_sf_col, t_two_sided_col
from tablelearn.operators import clean, profile
from tablelearn.operators import features as fe
from tablelearn.operators import sampling
from tablelearn.operators.classify import fit_logistic
from tablelearn.operators.neighbors import impute_knn, knn_topk
from tablelearn.functions.random import hash_uniform
from tablelearn.operators.stats import medians
from tablelearn.session import work_dir
from tablelearn.sources.tables import read_table

MEASURES = ["CellSize", "CellShape", "NucleusDensity", "ChromatinTexture", "CytoplasmSize", "CellAdhesion",
            "MitosisRate", "NuclearMembrane", "GrowthFactor", "OxygenSaturation", "Vascularization",
            "InflammationMarkers"]
CATEGORIES = ["CellType", "GeneticMutation"]
LABEL = "Diagnosis"
POSITIVE = 1.0

# Spelling repairs of the categorical columns, after trimming and lower-casing;
# anything not listed becomes 'Unknown'.
CATEGORY_REPAIRS = {
    "CellType": {"mesenchimal": "Mesenchymal", "mesenchymal": "Mesenchymal",
                 "epithelal": "Epithelial", "epithelial": "Epithelial"},
    "GeneticMutation": {"prsent": "Present", "present": "Present",
                        "absant": "Absent", "absent": "Absent"},
}


def cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cells")


def cell_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cell_ranges")


def iqr_bounds(spark, data_dir, df=None) -> DataFrame:
    df = cells(spark, data_dir) if df is None else df
    return clean.outlier_bounds(df, MEASURES, "iqr", ranges=cell_ranges(spark, data_dir))


# ---------------------------------------------------------------- bounds and treatment

def cell_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile-rule bounds narrowed by observed and documented ranges."""
    return iqr_bounds(spark, data_dir)


def cell_zscore_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean -/+ 3 population standard deviations per measure."""
    return clean.outlier_bounds(cells(spark, data_dir), MEASURES, "zscore", z=3.0, intersect_observed=False)


def cell_percentile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """1st and 99th percentiles per measure."""
    return clean.outlier_bounds(cells(spark, data_dir), MEASURES, "percentile", p_lo=1.0, p_hi=99.0,
                                intersect_observed=False)


def _treated(spark, data_dir, action):
    df = cells(spark, data_dir)
    bounds = clean.collect_bounds(iqr_bounds(spark, data_dir, df))
    return clean.treat_outliers(df, bounds, action)


def clip_cell_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures clipped to their bounds; missing values stay missing."""
    return _treated(spark, data_dir, "clip").select("sample_id", *MEASURES)


def null_cell_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures outside their bounds replaced by missing values."""
    return _treated(spark, data_dir, "nan").select("sample_id", *MEASURES)


def remove_cell_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with any measure outside its bounds dropped; all columns kept."""
    return _treated(spark, data_dir, "remove")


def cell_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds with counts below and above, and the rows a removal would drop."""
    df = cells(spark, data_dir)
    bounds = clean.collect_bounds(iqr_bounds(spark, data_dir, df))
    return clean.outlier_report(df, bounds)


# ---------------------------------------------------------------- imputation

def impute_cell_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing categories filled with each column's mode (smallest on ties)."""
    df = cells(spark, data_dir)
    modes = clean.fit_modes(df, CATEGORIES)
    return clean.impute_constants(df.select("sample_id", *CATEGORIES), modes)


def impute_cell_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """A measure missing alone in its row takes the mean of its 5 nearest complete rows."""
    df = cells(spark, data_dir).select("sample_id", *MEASURES)
    return impute_knn(df, "sample_id", MEASURES, k=5)


# ---------------------------------------------------------------- profiles

def cell_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, present and missing count of every column."""
    return profile.null_profile(cells(spark, data_dir))


def cell_feature_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, min, max, mean and sample sd of each measure."""
    return profile.feature_ranges(cells(spark, data_dir), MEASURES)


def diagnosis_class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per class; the positive class is listed even when absent."""
    df = cells(spark, data_dir).where(F.col(LABEL).isNotNull())
    counts = df.groupBy(F.col(LABEL).alias("label")).agg(F.count(F.lit(1)).alias("count"))
    pos = df.sparkSession.createDataFrame([(POSITIVE, 0)], "label double, count bigint")
    counts = counts.unionByName(pos.join(counts, "label", "left_anti"))
    total = Window.partitionBy()
    return counts.select("label", F.col("count").cast("bigint"),
                         (F.col("count") / F.sum("count").over(total)).alias("share"))


def diagnosis_imbalance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minority and majority class, class count and class size extremes and mean."""
    counts = sampling.class_counts(cells(spark, data_dir), LABEL)
    minority, majority = sampling.minority_majority(counts)
    sizes = list(counts.values())
    return spark.createDataFrame(
        [(float(minority), float(majority), len(sizes), min(sizes), sum(sizes) / len(sizes), max(sizes))],
        "minority_label double, majority_label double, n_classes bigint, min_size bigint, mean_size double, "
        "max_size bigint")


def cell_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of identical rows with their size and surplus."""
    return profile.duplicate_groups(cells(spark, data_dir), ["sample_id"])


def label_conflicts(df: DataFrame, keys: list[str], label: str, id_col: str) -> DataFrame:
    """Rows whose key columns (all present) match a group holding more than one label."""
    complete = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))
    groups = (complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_rows"),
                                          F.countDistinct(label).alias("n_labels"))
              .where(F.col("n_labels") > 1))
    return complete.join(groups, keys).select(id_col, label, F.col("group_rows").cast("bigint"),
                                              F.col("n_labels").cast("bigint"))


def cell_label_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples equal in measures and categories to a sample with another diagnosis."""
    return label_conflicts(cells(spark, data_dir), MEASURES + CATEGORIES, LABEL, "sample_id").distinct()


def cell_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of measures over pairwise-complete rows, one aggregation."""
    df = cells(spark, data_dir)
    aggs = []
    pairs = [(i, j) for i in range(len(MEASURES)) for j in range(i, len(MEASURES))]
    for i, j in pairs:
        a, b = F.col(MEASURES[i]), F.col(MEASURES[j])
        both = a.isNotNull() & b.isNotNull()
        aggs += [F.count_if(both).alias(f"n_{i}_{j}"),
                 F.covar_pop(F.when(both, a), F.when(both, b)).alias(f"c_{i}_{j}"),
                 F.var_pop(F.when(both, a)).alias(f"va_{i}_{j}"),
                 F.var_pop(F.when(both, b)).alias(f"vb_{i}_{j}")]
    wide = df.agg(*aggs)
    rows = []
    for i, j in pairs:
        n = F.col(f"n_{i}_{j}")
        va, vb = F.col(f"va_{i}_{j}"), F.col(f"vb_{i}_{j}")
        ok = (n >= 2) & (va > 0) & (vb > 0)
        r = F.when(ok, F.lit(1.0) if i == j else
                   F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"c_{i}_{j}") / F.sqrt(va * vb))))
        rows.append(F.struct(F.lit(MEASURES[i]).alias("col_a"), F.lit(MEASURES[j]).alias("col_b"),
                             n.cast("bigint").alias("n_pairs"), r.alias("r")))
        if i != j:
            rows.append(F.struct(F.lit(MEASURES[j]).alias("col_a"), F.lit(MEASURES[i]).alias("col_b"),
                                 n.cast("bigint").alias("n_pairs"), r.alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")


def cell_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Point-biserial r of each measure with the diagnosis, and its two-sided t-test p-value."""
    df = cells(spark, data_dir)
    y = F.col(LABEL)
    aggs = []
    for i, c in enumerate(MEASURES):
        both = F.col(c).isNotNull() & y.isNotNull()
        aggs += [F.count_if(both).alias(f"n{i}"),
                 F.covar_pop(F.when(both, F.col(c)), F.when(both, y)).alias(f"c{i}"),
                 F.var_pop(F.when(both, F.col(c))).alias(f"vx{i}"),
                 F.var_pop(F.when(both, y)).alias(f"vy{i}")]
    wide = df.agg(*aggs)
    rows = []
    for i, c in enumerate(MEASURES):
        n, vx, vy = F.col(f"n{i}"), F.col(f"vx{i}"), F.col(f"vy{i}")
        ok = (n >= 3) & (vx > 0) & (vy > 0)
        r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"c{i}") / F.sqrt(vx * vy))))
        rows.append(F.struct(F.lit(c).alias("feature"), n.cast("bigint").alias("n"), r.alias("r")))
    long = wide.select(F.explode(F.array(*rows)).alias("x")).select("x.*")
    t = F.col("r") * F.sqrt((F.col("n") - 2) / (F.lit(1.0) - F.col("r") * F.col("r")))
    p = F.when(F.col("r").isNull(), F.lit(None).cast("double")) \
         .when(F.abs(F.col("r")) >= 1.0, F.lit(0.0)) \
         .otherwise(t_two_sided_col(t, F.col("n") - 2))
    return long.select("feature", "n", "r", p.alias("p_value"))


def _category_grid(df: DataFrame, c: str) -> tuple[DataFrame, list]:
    """Per category, counts for every seen class (zeros included) via a pivot; no cross join."""
    rows = df.where(F.col(c).isNotNull() & F.col(LABEL).isNotNull())
    classes = sorted(r[0] for r in rows.select(LABEL).distinct().collect())
    wide = rows.groupBy(F.col(c).alias("category")).pivot(LABEL, classes).count().na.fill(0)
    renamed = wide.select("category", *[F.col(f"`{wide.columns[i + 1]}`").cast("bigint").alias(f"k{i}")
                                        for i in range(len(classes))])
    return renamed, classes


def cell_target_chi_square(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square test of independence of each category column and the diagnosis
    (Yates' correction at one degree of freedom)."""
    df = cells(spark, data_dir)
    out = None
    for c in CATEGORIES:
        grid, classes = _category_grid(df, c)
        kk = len(classes)
        kcols = [f"k{i}" for i in range(kk)]
        tot = grid.agg(*[F.sum(k).alias(k) for k in kcols], F.count(F.lit(1)).alias("_cats")).first()
        col_tot = [float(tot[k]) for k in kcols]
        n = sum(col_tot)
        cats = int(tot["_cats"])
        dof = (cats - 1) * (kk - 1)
        row_tot = reduce(lambda a, b: a + b, [F.col(k) for k in kcols])
        contrib = F.lit(0.0)
        for i, k in enumerate(kcols):
            e = row_tot * F.lit(col_tot[i] / n) if n > 0 else F.lit(0.0)
            dev = F.abs(F.col(k) - e)
            corr = F.least(F.lit(0.5), dev) if dof == 1 else F.lit(0.0)
            contrib = contrib + F.try_divide((dev - corr) * (dev - corr), e)
        chi = grid.agg(F.sum(contrib).alias("chi2"))
        part = chi.select(F.lit(c).alias("feature"), F.lit(int(n)).cast("bigint").alias("n"),
                          F.lit(cats).cast("bigint").alias("n_categories"), F.lit(dof).cast("bigint").alias("dof"),
                          "chi2")
        out = part if out is None else out.unionByName(part)
    return out.withColumn("p_value", F.when(F.col("dof") > 0, chi2_sf_col(F.col("chi2"), F.col("dof"))))


def cell_box_stats_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts per measure and diagnosis, one grouped job."""
    df = cells(spark, data_dir).where(F.col(LABEL).isNotNull())
    long = df.select(LABEL, *MEASURES).unpivot([LABEL], MEASURES, "feature", "value")
    out = profile.box_stats(long, "value", ["feature", LABEL])
    return out.select("feature", LABEL, "n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers")


def cell_category_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per category and diagnosis for each categorical column, zero cells included."""
    df = cells(spark, data_dir)
    out = None
    for c in CATEGORIES:
        grid, classes = _category_grid(df, c)
        long = grid.select("category", F.explode(F.array(*[
            F.struct(F.lit(float(v)).alias(LABEL), F.col(f"k{i}").alias("count")) for i, v in enumerate(classes)
        ])).alias("x")).select(F.lit(c).alias("feature"), "category", F.col(f"x.{LABEL}").alias(LABEL),
                               F.col("x.count").cast("bigint").alias("count"))
        out = long if out is None else out.unionByName(long)
    return out


# ---------------------------------------------------------------- models and rebalancing

def cell_logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Converged L2 logistic model (lambda 0.01) on median-imputed, standardized measures."""
    df = cells(spark, data_dir)
    med = medians(df, MEASURES)
    filled = df.select(*[F.coalesce(F.col(c), F.lit(med[c])).alias(c) for c in MEASURES], LABEL).cache()
    scaler = fe.fit_scaler(filled, MEASURES)
    z = fe.apply_scaler(scaler)
    scaled = filled.select(*[z[c].alias(c) for c in MEASURES], LABEL)
    model = fit_logistic(scaled, MEASURES, F.col(LABEL) == F.lit(POSITIVE), 0.01)
    rows = [("intercept", model.intercept)] + [(c, float(w)) for c, w in zip(MEASURES, model.coef)]
    return spark.createDataFrame(rows, "term string, coef double")


def undersample_majority_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Majority class cut to the minority size without replacement."""
    out = sampling.undersample_majority(cells(spark, data_dir), LABEL, "sample_id")
    return out.select("sample_id", LABEL, "is_minority")


def oversample_minority_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minority rows drawn with replacement until both classes have the majority size."""
    df = cells(spark, data_dir)
    return sampling.oversample_duplicate(df, LABEL, "sample_id").select(*df.columns, "is_copy")


def cell_cost_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight n_major / n_minor on minority rows, 1 elsewhere."""
    out, _ = sampling.cost_weights(cells(spark, data_dir), LABEL)
    return out.select("sample_id", LABEL, "weight", "c_ratio")


def smote(df: DataFrame, label: str, id_col: str, features: list[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Adds n_major - n_minor synthetic minority rows b + alpha (m - b), m among the
    min(k, n_minor - 1) nearest minority rows of base b; other columns copy b."""
    counts = sampling.class_counts(df, label)
    minority, majority = sampling.minority_majority(counts)
    n_min, n_maj = counts[minority], counts[majority]
    base = df.withColumn("is_synthetic", F.lit(False))
    need = n_maj - n_min
    if need <= 0:
        return base
    mino = df.where(F.col(label) == minority)
    kk = min(k, n_min - 1)
    ranked = sampling.rank_rows(mino, id_col, seed=seed, salt=":smote").drop("group_n")
    spark = df.sparkSession
    draws = spark.range(need).select(
        F.col("id").alias("_draw"),
        F.floor(hash_uniform(F.col("id"), F.lit("base"), seed=seed) * n_min).cast("bigint").alias("rank"),
        (F.floor(hash_uniform(F.col("id"), F.lit("nb"), seed=seed) * max(kk, 1)) + 1).cast("int").alias("nn_rank"),
        hash_uniform(F.col("id"), F.lit("alpha"), seed=seed).alias("_alpha"))
    based = draws.join(ranked, "rank")
    if kk >= 1:
        copy_w = Window.partitionBy(id_col).orderBy(*[F.col(c) for c in features])
        donors = mino.withColumn("_copy", F.row_number().over(copy_w))
        donors = donors.withColumn("_row", F.concat_ws(":", id_col, "_copy"))
        # Copies have the same neighbours, so the first one stands for all; only that row itself is excluded.
        queries = donors.where("_copy = 1").select("_row", *features)
        nn = knn_topk(queries, donors, "_row", features, kk, [id_col, "_copy"], exclude_same_key="_row")
        nn_feats = nn.withColumnRenamed("_row", "_of").join(donors.select(F.col(id_col).alias("_nid"), F.col("_copy").alias("_ncopy"),
                                         *[F.col(c).alias(f"_n_{c}") for c in features]),
                           (F.col(f"nn_{id_col}") == F.col("_nid")) & (F.col("nn__copy") == F.col("_ncopy")))
        nn_feats = nn_feats.select(F.col("_of").alias("_bid"), F.col("nn_rank").alias("_nr"),
                                   *[F.col(f"_n_{c}") for c in features])
        based = based.join(nn_feats, (F.concat_ws(":", based[id_col], F.lit(1)) == nn_feats["_bid"]) & (based["nn_rank"] == nn_feats["_nr"]),
                           "left")
        synth = [F.when(F.col(f"_n_{c}").isNull(), F.col(c))
                 .otherwise(F.col(c) + F.col("_alpha") * (F.col(f"_n_{c}") - F.col(c))).alias(c) for c in features]
    else:
        synth = [F.col(c) for c in features]
    new = based.select(*[s for s in synth], *[F.col(c) for c in df.columns if c not in features])
    return base.unionByName(new.select(*df.columns).withColumn("is_synthetic", F.lit(True)))


def smote_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes balanced with synthetic minority samples on neighbour segments."""
    df = cells(spark, data_dir)
    complete = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in MEASURES]))
    return smote(complete, LABEL, "sample_id", MEASURES).select(*df.columns, "is_synthetic")


# ---------------------------------------------------------------- whole cleaning job

def repair_category(c: str) -> F.Column:
    t = fe.normalize_text(c)
    out = None
    for raw, fixed in CATEGORY_REPAIRS[c].items():
        out = F.when(t == raw, F.lit(fixed)) if out is None else out.when(t == raw, F.lit(fixed))
    return out.otherwise(F.lit("Unknown"))


def clean_cells(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Deduplicate, repair categories, drop conflicting groups, clip to bounds and impute.

    Writes `quarantine` (removed conflicting rows), `outlier_report` and `clean`
    under out_dir, and returns the clean table read back.
    """
    df = cells(spark, data_dir).dropDuplicates()
    df = df.select(*[repair_category(c).alias(c) if c in CATEGORIES else F.col(c) for c in df.columns])
    keys = MEASURES + CATEGORIES
    conflicts = label_conflicts(df, keys, LABEL, "sample_id").select("sample_id").distinct()
    df.join(conflicts, "sample_id", "left_semi").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    kept = df.join(conflicts, "sample_id", "left_anti")
    kept.write.mode("overwrite").parquet(f"{out_dir}/kept")
    kept = spark.read.parquet(f"{out_dir}/kept")
    bounds = clean.collect_bounds(clean.outlier_bounds(kept, MEASURES, "iqr", ranges=cell_ranges(spark, data_dir)))
    clean.outlier_report(kept, bounds).write.mode("overwrite").parquet(f"{out_dir}/outlier_report")
    clipped = clean.treat_outliers(kept, bounds, "clip")
    med = medians(clipped, MEASURES)
    filled = clean.impute_constants(clipped, med)
    filled.write.mode("overwrite").parquet(f"{out_dir}/clean")
    return spark.read.parquet(f"{out_dir}/clean")


def clean_cell_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole cleaning job; side outputs go to a fresh folder under the checkpoint directory."""
    return clean_cells(spark, data_dir, work_dir(spark, "clean_cell_samples"))
