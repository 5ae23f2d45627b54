"""Player seasons: linear classifiers for the three-class value rating."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.functions.random import md5_uniform
from tablelearn.operators import features as fe
from tablelearn.operators.classify import OneVsRest, argmax_label, fit_lda, fit_one_vs_rest, fit_one_vs_rest_path
from tablelearn.operators.linear import log_grid
from tablelearn.operators.ranking import exact_rank
from tablelearn.operators.sums import sum_over_rows
from tablelearn.operators.trees import Trees, fit_trees, poisson_weights
from tablelearn.plans.scores import report
from tablelearn.session import work_dir
from tablelearn.sources.tables import read_table

FEATURES = ["poss", "mp", "raptor_total", "pace_impact"]
LABEL, KEY, CLASSES = "war_class", "player_season_id", [1, 2, 3]
SPLIT_SEED = 42
TREES, FOREST_DEPTH, TREE_DEPTH = 50, 5, 3


def players(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "players").select(KEY, *[F.col(c).cast("double").alias(c) for c in FEATURES], LABEL)


def with_probabilities(df: DataFrame, probas: list[Column], classes: list[int], keep: list[str] = []) -> DataFrame:
    """One row per season: p1, p2, p3 (0 for a class the model has never seen) and the likeliest class."""
    known = dict(zip(classes, probas))
    scored = df.select(KEY, *keep, *[known.get(c, F.lit(0.0)).alias(f"p{c}") for c in CLASSES])
    return scored.withColumn("y_pred", argmax_label([F.col(f"p{c}") for c in CLASSES], CLASSES))


def player_lda_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities from a linear discriminant on the raw features."""
    df = players(spark, data_dir)
    model = fit_lda(df, FEATURES, LABEL)
    return with_probabilities(df, model.proba_cols(), model.classes)


def player_logistic_ovr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class probabilities from one logistic model per class on standardized features, normalized by their sum."""
    df = players(spark, data_dir)
    z = fe.apply_scaler(fe.fit_scaler(df, FEATURES))
    scaled = df.select(KEY, *[z[c].alias(c) for c in FEATURES], LABEL)
    return with_probabilities(scaled, fit_one_vs_rest(scaled, FEATURES, LABEL, CLASSES, 0.01).proba_cols(), CLASSES)


def split_and_scaled(df: DataFrame) -> DataFrame:
    """The rows with a mark on the training rows, and the features standardized as these are."""
    df = exact_rank(df.withColumn("u", md5_uniform(KEY, SPLIT_SEED)), "u", KEY)
    is_train = F.col("rank") < F.floor(F.col("group_n") * 0.8)
    z = fe.apply_scaler(fe.fit_scaler(df.where(is_train), FEATURES))
    return df.select(KEY, *[z[c].alias(c) for c in FEATURES], LABEL, is_train.alias("is_train"))


def sweep_penalties(scaled: DataFrame) -> tuple[DataFrame, OneVsRest, float]:
    """Validation metrics of fifteen penalties, and the first model with the best weighted F1, with its penalty."""
    train, val = scaled.where("is_train"), scaled.where("not is_train")
    penalties = log_grid(-4, 2, 15)
    models = fit_one_vs_rest_path(train, FEATURES, LABEL, CLASSES, penalties)
    weights = np.array([[[*m.coef, m.intercept] for m in of.models] for of in models])
    shape = len(penalties), len(CLASSES), len(CLASSES)

    def confusion(batch: pa.RecordBatch) -> np.ndarray:
        """Rows by penalty, class and predicted class; the likeliest class has the largest weighted sum."""
        x = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
        chosen = np.einsum("nd,pcd->npc", x, weights).argmax(axis=2)
        own = np.searchsorted(CLASSES, batch.column(1).to_numpy())[:, None]
        cells = np.ravel_multi_index(np.broadcast_arrays(np.arange(shape[0]), own, chosen), shape)
        return np.bincount(cells.ravel(), minlength=np.prod(shape))

    rows = val.select(F.array(*FEATURES, F.lit(1.0)).alias("x"), LABEL)
    counts = sum_over_rows(rows, confusion, int(np.prod(shape))).reshape(shape)
    hits, support = np.diagonal(counts, axis1=1, axis2=2), counts.sum(axis=2)
    f1 = 2 * hits / np.maximum(support + counts.sum(axis=1), 1)
    total = np.maximum(support.sum(axis=1), 1)
    accuracy, weighted = hits.sum(axis=1) / total, (f1 * support).sum(axis=1) / total
    best = int(np.argmax(weighted))
    found = zip(penalties, accuracy.tolist(), f1.mean(axis=1).tolist(), weighted.tolist())
    table = scaled.sparkSession.createDataFrame(
        [(*r, i == best) for i, r in enumerate(found)],
        "lambda double, accuracy double, macro_f1 double, weighted_f1 double, chosen boolean")
    return table, models[best], penalties[best]


def player_logistic_lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation accuracy and F1 of the one-vs-rest models for fifteen penalties; the first best weighted F1 is chosen."""
    scaled = split_and_scaled(players(spark, data_dir)).cache()
    table, _, _ = sweep_penalties(scaled)
    scaled.unpersist()
    return table


def stored_players(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """The standardized features in shared storage, with a mark on the training rows: four fifths by their key's hash."""
    split_and_scaled(players(spark, data_dir)).write.parquet(f"{folder}/players")
    return spark.read.parquet(f"{folder}/players")


def player_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaf and class of every player season in an exact entropy tree. A leaf is named by its turns from the root."""
    df = players(spark, data_dir)
    model = fit_trees(df, FEATURES, LABEL, TREE_DEPTH)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = batch[FEATURES].to_numpy()
            turns = [f"{node:b}"[1:].replace("0", "L").replace("1", "R") for node in model.leaves(x)[:, 0].tolist()]
            yield pd.DataFrame({KEY: batch[KEY], "leaf": turns, "y_pred": np.array(model.classes)[model.votes(x)[:, 0]]})

    return df.select(KEY, *FEATURES).mapInPandas(place, f"{KEY} long, leaf string, y_pred int")


def fit_forest(train: DataFrame) -> Trees:
    return fit_trees(train, FEATURES, LABEL, FOREST_DEPTH, poisson_weights(KEY, TREES, SPLIT_SEED), TREES)


def vote_shares(df: DataFrame, model: Trees) -> DataFrame:
    """Adds p1, p2 and p3, each class's share of the trees, and y_pred, the first class with the most votes."""
    schema = f"{KEY} long, {LABEL} int, p1 double, p2 double, p3 double, y_pred int"

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            votes = np.array(model.classes)[model.votes(batch[FEATURES].to_numpy())]
            counts = np.stack([(votes == c).sum(axis=1) for c in CLASSES], axis=1)
            shares = {f"p{c}": n / votes.shape[1] for c, n in zip(CLASSES, counts.T)}
            yield batch[[KEY, LABEL]].assign(**shares, y_pred=np.array(CLASSES)[counts.argmax(axis=1)])

    return df.select(KEY, *FEATURES, LABEL).mapInPandas(vote, schema)


def player_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and vote shares of the held-out player seasons from fifty trees on samples of the others."""
    df = stored_players(spark, data_dir, work_dir(spark, "player-forest"))
    return vote_shares(df.where("not is_train"), fit_forest(df.where("is_train"))).drop(LABEL)


def player_war_classifiers(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Compares a logistic model, a linear discriminant and a forest on held-out player seasons, per class and overall.

    The metrics (best macro F1 first), the predictions and the sweep over the logistic penalty are written to `folder`, or
    to a new one in the shared work folder.
    """
    folder = folder or work_dir(spark, "player-classifiers")
    df = stored_players(spark, data_dir, folder)
    train, val = df.where("is_train"), df.where("not is_train")
    sweep, logistic, penalty = sweep_penalties(df)
    sweep.write.parquet(f"{folder}/penalties")
    lda = fit_lda(train, FEATURES, LABEL)
    linear = (("logistic", logistic.proba_cols(), CLASSES), ("lda", lda.proba_cols(), lda.classes))
    labelled = [with_probabilities(val, probas, classes, keep=[LABEL]).withColumn("model", F.lit(name))
                for name, probas, classes in linear]
    forest = vote_shares(val, fit_forest(train)).withColumn("model", F.lit("forest"))
    scored = labelled[0].unionByName(labelled[1]).unionByName(forest).select(
        F.lit("players").alias("task"), "model", F.lit("val").alias("split"), F.col(LABEL).alias("y_true"), "y_pred",
        F.array(*[F.col(f"p{c}") for c in CLASSES]).alias("proba"))
    scored.write.parquet(f"{folder}/predictions")
    scored = spark.read.parquet(f"{folder}/predictions")
    labels = spark.createDataFrame([("players", c, i) for i, c in enumerate(CLASSES)], "task string, label int, pos int")
    found = report(scored, ["task", "model", "split"], ["task", "split"], labels)
    metrics = found.orderBy("model_rank", "model", "class").select(
        "model", "class", "precision", "recall", "f1", "auc_roc", "auc_pr", "accuracy",
        F.when(F.col("model") == "logistic", F.lit(penalty)).alias("lambda"))
    metrics.write.parquet(f"{folder}/metrics")
    return spark.read.parquet(f"{folder}/metrics")
