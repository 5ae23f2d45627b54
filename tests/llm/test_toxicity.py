"""Scoring texts for toxicity."""

import numpy as np

from tablelearn.llm import toxic_spans


def test_a_worker_takes_few_texts_at_once(spark, monkeypatch):
    """Every text's score is the number of texts that were scored with it."""
    monkeypatch.setattr(toxic_spans, "score_texts", lambda texts, model: (np.full(len(texts), float(len(texts))), ["0:1"] * len(texts)))
    rows = spark.range(1200, numPartitions=1).selectExpr("id", "if(id = 7, null, 'a b') as text")
    found = toxic_spans.score_toxicity(rows, None).toPandas()
    assert len(found) == 1200 and (found.toxic_spans == "0:1").all() and found.score.max() <= toxic_spans.TEXTS_AT_ONCE
