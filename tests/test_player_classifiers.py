"""The comparison of player classifiers against metrics from its own predictions."""

import numpy as np

from tablelearn.plans import players


def test_reported_metrics_follow_from_the_predictions(spark, sf001, tmp_path):
    found = players.player_war_classifiers(spark, sf001, str(tmp_path)).toPandas().set_index(["model", "class"])
    assert len(found) == 12 and set(found.index.levels[0]) == {"logistic", "lda", "forest"}
    scored = spark.read.parquet(f"{tmp_path}/predictions").toPandas()
    for model, rows in scored.groupby("model"):
        per_class = []
        for i, c in enumerate(players.CLASSES):
            true, chosen = rows.y_true == c, rows.y_pred == c
            precision, recall = (true & chosen).sum() / chosen.sum(), (true & chosen).sum() / true.sum()
            score = np.array([p[i] for p in rows.proba])
            above = score[true][:, None] - score[~true]
            auc = (above > 0).mean() + (above == 0).mean() / 2
            f1 = 2 * precision * recall / (precision + recall)
            per_class.append([precision, recall, f1, auc])
            assert np.allclose(found.loc[(model, str(c)), ["precision", "recall", "f1", "auc_roc"]].astype(float), per_class[-1])
        macro = found.loc[(model, "macro"), ["precision", "recall", "f1", "auc_roc"]].astype(float)
        assert np.allclose(macro, np.mean(per_class, axis=0))
        assert np.allclose(found.loc[model].accuracy, (rows.y_true == rows.y_pred).mean())
    assert found.accuracy.min() > 0.6
    chosen = spark.read.parquet(f"{tmp_path}/penalties").where("chosen").first()
    assert (found.loc["logistic"]["lambda"] == chosen["lambda"]).all() and found.loc["forest"]["lambda"].isna().all()
    assert np.isclose(found.loc[("logistic", "macro"), "f1"], chosen.macro_f1)
