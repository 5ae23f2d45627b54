"""Language identification on held-out made-up texts."""

import random

import numpy as np

from tablelearn.llm.language_id import UNDETERMINED, fit_languages, identify_languages, profile, separate

SYLLABLES = {"de": "sch ein ver gen ung lich", "nl": "sch een ver gen ing lijk", "fr": "eau tion aire que re le",
             "es": "ción os ar que re la", "xx": "uku zizi 東京 оно wawa"}


def made_up(rng, language, words):
    syllables = SYLLABLES[language].split()
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    languages = list(SYLLABLES)
    rows = [(i, made_up(rng, languages[i % 5], rng.choice([3, 10, 80])), languages[i % 5], "x") for i in range(500)]
    table = spark.createDataFrame(rows + rows[:5] + [(900, None, "de", "x"), (901, "abc", None, "x")],
                                  "doc_id long, text string, lang string, lang_pred string").repartition(4)
    model = fit_languages(table.where("doc_id < 300 or doc_id >= 900"), most_documents=40)
    odd = spark.createDataFrame([(1000, None, "de", "x"), (1001, "", None, "x"), (1002, "12 !?", None, "x")], table.schema)
    found = {r.doc_id: r for r in identify_languages(table.union(odd), model).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang, _ in rows[300:]]) > 0.95
    assert all(0 <= r.score <= 1 for r in found.values())
    assert {found[i].lang_pred for i in (900, 1000, 1001, 1002)} == {UNDETERMINED}
    assert identify_languages(odd, fit_languages(table.limit(0))).select("lang_pred").distinct().collect() == [(UNDETERMINED,)]
    alone = identify_languages(table, fit_languages(table.where("lang = 'fr'"))).where("doc_id < 500")
    assert alone.select("lang_pred", "score").distinct().collect() == [("fr", 1.0)]


def test_plane_has_the_widest_margin():
    points = np.array([[0.0, 2.0], [1.0, 3.0], [0.0, 0.0], [3.0, -1.0]], np.float32)
    weights = separate(points, np.array([1.0, 1.0, -1.0, -1.0]))
    margins = (points @ weights[:-1] + weights[-1]) * [1, 1, -1, -1]
    assert np.allclose(margins[[0, 2]], 1, atol=0.05) and (margins > 0.95).all()


def test_profiles_ignore_case_and_other_characters():
    assert np.array_equal(profile("Eine, ZEILE!"), profile(" eine  12 zeile"))
    assert not profile("12 !").any() and abs(np.linalg.norm(profile("a")) - 1) < 1e-6
