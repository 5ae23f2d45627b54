"""Spelling variants against a comparison of all pairs of words."""

import random
from collections import Counter

from tablelearn.llm import word_variants
from tablelearn.llm.word_variants import group_variants


def one_edit(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, times=10):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[word] = best if best and counts[best] >= times * counts[word] else None
    rows = set()
    for word, form in forms.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.add((word, form, root, counts[word], len(near[word]), counts.get(form)))
    return rows


def test_variants_equal_those_of_all_pairs(spark):
    rng = random.Random(2)
    letters = "abé"  # few letters give many near words, ties and repeated bigrams
    words = Counter()
    for length in (7, 8, 9, 12, 40):
        for _ in range(60):
            word = "".join(rng.choice(letters) for _ in range(length))
            for _ in range(4):
                words[word] += rng.choice([1, 2, 2, 30, 400])
                at = rng.randrange(len(word))
                word = rng.choice([word[:at] + rng.choice(letters) + word[at + rng.randint(0, 1):], word[:at] + word[at + 1:]])
    texts = [" ".join([word] * n) for word, n in words.items()]
    texts += [None, "", "short 1234567", "Straßen,STRAßEN", "ÉCOLIERE écoliere", "aaaaaaa-aaaaaaa_aaaaaaaa aaaaaaaa"]
    counts = words + Counter({"straßen": 2, "aaaaaaa": 2, "aaaaaaaa": 2})
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(5)
    found = group_variants(table).collect()
    assert len(found) == len(counts) > 350
    rows = expected(counts)
    assert {tuple(r) for r in found} == rows
    assert any(form and root != form for _, form, root, *_ in rows)
    assert group_variants(table.limit(0)).count() == 0


def test_rows_of_keys_are_narrow(spark):
    """A word, its count, one number for both filters and the key; the filters' numbers can be told apart."""
    order = word_variants.GramOrder({"ab": 3, "bc": 1, "cd": 2, "da": 5})
    words = spark.createDataFrame([("abcda", 7)], "word string, n long")
    rows = word_variants.keyed(words, order, pivots=False)
    assert rows.columns == ["word", "n", "mark", "key"]
    marks = {r.mark for r in rows.collect()}
    assert marks == {2 << 16 | word_variants.odd_letters("abcda")}
