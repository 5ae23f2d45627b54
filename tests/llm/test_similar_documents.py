"""Similar documents and fingerprints against plain calculations."""

import itertools
import random

from corpus_pipeline import drop_near_copies
from tablelearn.llm.components import connected_components
from tablelearn.llm.ngram_join import similar_groups
from tablelearn.llm.order_minhash import ENTRIES, compare_with, fingerprint, likeness


def sets_of(text):
    words = (text or "").encode().lower().split()  # of bytes, only A-Z change
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts):
    group = {i: i for i in texts}
    sets = {i: sets_of(t) for i, t in texts.items()}
    for a, b in itertools.combinations(sorted(texts), 2):
        common = len(sets[a] & sets[b])
        if common and 100 * common >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    return group, sets


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [rng.choice(words) for _ in range(120)]
    texts = {0: None, 1: "", 2: " \n", 3: "One two", 4: "one  TWO", 5: "one two three", 6: "É a b c d e", 7: "é a b c d e"}
    for i in range(10, 70):  # copies of one text with one to six changed words
        own = base.copy()
        for _ in range(rng.randint(1, 6)):
            own[rng.randrange(len(own))] = rng.choice(words)
        texts[i] = " ".join(own)
    for i in range(70, 90):  # texts around a shared passage
        texts[i] = " ".join([*(rng.choice(words) for _ in range(rng.randint(2, 40))), *base[:40]])
    texts |= {90: texts[10], 91: texts[10].upper()}
    group, sets = expected_groups(texts)
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, size int")
    found = {r.doc_id: r for r in similar_groups(rows).collect()}
    assert {i: r.component_id for i, r in found.items()} == group
    assert {i: r.n_shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert similar_groups(rows.limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7), (200, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 120)}


def test_comparison_with_other_columns(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choice("abcdefgh ") for _ in range(rng.randint(0, 900))) for _ in range(30)] + [None, "", "abc"]
    rows = [(i, a, b, "old") for i, (a, b) in enumerate(zip(texts, [*texts[1:], None]))]
    rows += [rows[0], (None, "same", "same", "old")]
    table = spark.createDataFrame(rows, "key long, text string, after string, near_after string")
    found = compare_with(table, ["after"])
    assert found.columns == ["key", "fingerprint", "after_fingerprint", "near_after"]
    expected = [(str(i), fingerprint(a or ""), fingerprint(b or "")) for i, a, b, _ in rows]
    expected = [(i, a.astype(">u4").tobytes().hex(), b.astype(">u4").tobytes().hex(), (a == b).mean()) for i, a, b in expected]
    assert sorted((str(r.key), *r[1:]) for r in found.collect()) == sorted(expected)
    assert compare_with(table.limit(0), ["after"]).count() == 0


def test_moved_halves_lower_the_likeness():
    rng = random.Random(1)
    a, b = ("".join(rng.choice("abcdefghij ") for _ in range(2000)) for _ in range(2))
    assert len(fingerprint(a)) == ENTRIES
    assert likeness(fingerprint(a + b), fingerprint(b + a)) < 0.8 < likeness(fingerprint(a + b), fingerprint(a + b + "end"))


def test_one_row_stays_of_copies_with_equal_or_missing_ids(spark):
    rows = [(1, "a b c d e f", "x"), (1, "a b c d e f", "x"), (1, "a b c d e f", "y"), (1, "another text of the same id", "x"),
            (2, "A b c d e f", "x"), (None, "a b c d e f", "x"), (None, "only here and without id", "x"),
            (None, "only here and without id", "y"), (3, None, "x"), (4, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = drop_near_copies(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept.collect()) == [
        (0, "only here and without id"), (1, "a b c d e f"), (1, "another text of the same id"), (3, ""), (4, "")]
