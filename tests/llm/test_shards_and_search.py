"""Uniform shards, exact search and toxicity scores."""

import random

import numpy as np
from pyspark.sql import functions as F

from tablelearn.llm.exact_topk import top_inner_products
from tablelearn.llm.shard_shuffle import hypergeometric, shuffle_into_shards, uniform
from tablelearn.llm.toxic_spans import chances, fit_toxicity, marginals, messages, score_toxicity


def test_shards_are_even_gapless_and_lose_nothing(spark):
    rows = spark.range(1003).select((F.col("id") % 5).alias("id"), F.lit(None).cast("string").alias("text"),
                                    F.lit(9).alias("shard"), F.lit("x").alias("place")).repartition(7)
    found = shuffle_into_shards(rows, shards=8).toPandas()
    assert list(found.columns) == ["id", "text", "place", "shard", "slot"]
    assert found.id.value_counts().sort_index().tolist() == [201, 201, 201, 200, 200]
    sizes = found.groupby("shard").slot.agg(["size", "max", "nunique"])
    assert sorted(sizes["size"]) == [125] * 5 + [126] * 3
    assert (sizes["max"] + 1 == sizes["size"]).all() and (sizes["nunique"] == sizes["size"]).all()
    assert shuffle_into_shards(rows.limit(0)).count() == 0


def test_drawn_counts_follow_the_hypergeometric_distribution(spark):
    draw = hypergeometric(F.lit(60), F.lit(25), F.lit(20), uniform(F.lit(1), F.col("id")))
    drawn = spark.range(20000).select(draw.alias("x")).toPandas().x
    expected = np.random.default_rng(0).hypergeometric(25, 35, 20, 200000)
    shares = [np.bincount(x, minlength=21) / len(x) for x in (drawn, expected)]
    assert abs(shares[0] - shares[1]).max() < 0.015


def test_search_equals_sorting_all_scores(spark):
    rng = random.Random(4)
    vectors = [(i, [rng.randint(-3, 3) for _ in range(4)]) for i in range(300)]
    vectors += [(i, vectors[0][1]) for i in range(300, 340)] + [(900, None), (901, []), (902, [1, None, 2, 3]), (903, [1, 2])]
    table = spark.createDataFrame(vectors, "vec_id long, vector array<long>")
    found = top_inner_products(table, table.where("vec_id % 50 = 0 or vec_id = 903"), k=5).collect()
    whole = {i: v for i, v in vectors if v and len(v) == 4 and None not in v}
    expected = []
    for q in (i for i in whole if i % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_chances_equal_those_of_all_taggings():
    odds, bond = np.array([0.5, 3.0, 0.2, 1.5]), 0.7
    weight, toxic = 0.0, np.zeros(4)
    for tags in np.ndindex(2, 2, 2, 2):
        w = np.prod(odds ** np.array(tags)) * np.exp(bond * sum(a * b for a, b in zip(tags, tags[1:])))
        weight, toxic = weight + w, toxic + w * np.array(tags)
    found, _ = chances(np.concatenate([odds, odds[:1]]), np.array([0, 4, 4, 5]), bond)
    assert np.allclose(found, [*(toxic / weight), 1 / 3])


def test_toxic_words_are_learned_and_placed(spark):
    rng = random.Random(8)
    syllables = ["ka", "lo", "mi", "ne", "ru", "ta", "vo"]
    texts = []
    for i in range(600):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(rng.randint(5, 60))]
        if i % 4 == 0:  # "grobian" and "schuft" stand for insults in these made-up texts
            words.insert(rng.randrange(len(words)), rng.choice(["grobian", "Schuft,"]))
        texts.append((i, " ".join(words), int(i % 4 == 0)))
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    documents = table.select("doc_id", "text")
    model = fit_toxicity(documents, table.where("doc_id < 400").select("doc_id", "toxic"))
    odd = spark.createDataFrame([(1000, None), (1001, ""), (1002, "é Schuft!")], "doc_id long, text string")
    found = {r.doc_id: r for r in score_toxicity(documents.union(odd), model).collect()}
    held_out = [(found[i].score >= 0.5) == bool(toxic) for i, _, toxic in texts[400:]]
    assert np.mean(held_out) > 0.97
    assert found[1002].toxic_spans == "2:8" and found[1000].toxic_spans == "" and found[1000].score == found[1001].score < 0.5
    unlabelled = fit_toxicity(documents, table.limit(0).select("doc_id", "toxic"))
    assert score_toxicity(odd, unlabelled).select("score").distinct().count() == 1


def test_stretches_of_a_text_learn_from_each_other():
    rng = np.random.default_rng(4)
    odds, first, cuts = np.exp(rng.normal(-1, 2, 12)), np.array([0, 12]), np.array([0, 4, 8, 12])
    before, after = np.zeros(3), np.zeros(3)
    for _ in range(3):
        forward, backward = messages(odds, cuts, 1.3, before, after)
        before[1:], after[:-1] = forward[[3, 7]], (odds * backward)[[4, 8]]
    for found, whole in zip(marginals(odds, first, 1.3, forward, backward), chances(odds, first, 1.3)):
        assert np.allclose(found, whole)


def test_repeated_ids_count_once(spark):
    rows = [(0, [1, 2]), (0, [1, 2]), (1, [3, 3]), (1, [3, 3]), (1, [4, 0]), (2, [1, 1]), (3, [0, 1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = top_inner_products(vectors, vectors.where("vec_id = 0"), 5).orderBy("rank").collect()
    assert [(r.vec_id, r.score) for r in found] == [(1, 9), (2, 3), (3, 2)]
