"""Grouping the spelling variants of a corpus: words that differ by one letter, and the common word each belongs to."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import count as count_up
from operator import methodcaller

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.storage import stored
from tablelearn.session import work_dir

#: Letters of words; of these, only A-Z are lower-cased.
LETTERS = "A-Za-zÀ-ÿ"
#: Different words that a task counts before it hands its counts on.
COUNTED_AT_ONCE = 1 << 17
#: Letters around an edit that may differ before two words are compared letter by letter; for a long word, an eighth.
STRETCH, SHARE = 3, 8


def count_words(texts: DataFrame, text_col: str = "text", least_length: int = 7) -> DataFrame:
    """Rows (word, n): how often each run of letters with at least `least_length` letters occurs, A-Z taken as a-z."""
    pattern = re.compile(f"[{LETTERS}]{{{least_length},}}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for text in batch.text:
                lowered = text.encode().lower().decode()  # bytes lower-case A-Z only
                counts.update(map(methodcaller("group"), pattern.finditer(lowered)))
                if len(counts) >= COUNTED_AT_ONCE:
                    yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})
                    counts.clear()
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())}).astype({"word": object, "n": "int64"})

    whole = texts.where(F.col(text_col).isNotNull()).select(F.col(text_col).alias("text"))
    return whole.mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class GramOrder:
    """Bigrams of a vocabulary from the rarest to the most frequent."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        self.place = {gram: i for i, gram in enumerate(sorted(counts, key=lambda g: (counts[g], g)))}

    def prefix(self, word: str) -> list[int]:
        """Places of the word's three rarest bigrams, and of all others equal to the third; the rarest first.

        One edit changes two bigrams at most, so what is left of a near word's prefix appears in this one.
        """
        places = sorted((self.place[word[i:i + 2]], i) for i in range(len(word) - 1))
        last = places[2][0]
        return [i for place, i in places if place <= last]

    def last(self, word: str, prefix: list[int]) -> int:
        return self.place[word[prefix[-1]:prefix[-1] + 2]]

    def pivots(self, word: str, prefix: list[int]) -> tuple[int, int]:
        """Places of the two bigrams of the prefix that share no letter and occur least often together.

        Goes through the prefix from left to right and keeps the rarest bigram that ends before the current one.
        """
        ordered = sorted(prefix)
        best = None
        rarest, passed = None, 0
        for at in ordered:
            while ordered[passed] <= at - 2:
                cost = self.counts[word[ordered[passed]:ordered[passed] + 2]]
                rarest = min(rarest or (cost, ordered[passed]), (cost, ordered[passed]))
                passed += 1
            if rarest:
                total = (rarest[0] + self.counts[word[at:at + 2]], rarest[1], at)
                best = min(best or total, total)
        return best[1:]


def contexts(word: str, at: int, right: bool, begin: int = 0) -> list[str]:
    """What stays of a word with a kept bigram `at` if one edit hits the letters right (or left) of it.

    The edit lies in one of several stretches; everything outside the stretch is in the key, after the side, the length of
    the shorter word, the place of the bigram and that of the stretch. Stretches that end before letter `begin` are left out.
    """
    keys = []
    start, end, place = (at + 2, len(word), at) if right else (0, at, len(word) - at)
    for other in (-1, 0, 1):  # the other word is so much longer
        shorter = end - start + min(other, 0)
        if shorter < 0 or shorter == 0 == other:
            continue
        length = len(word) + min(other, 0)
        head, stretch = f"{right:d}{other != 0:d} {length} {place} ", max(STRETCH, length // SHARE)
        for a in range(0, shorter or 1, stretch):
            z = min(a + stretch, shorter)
            if start + z >= begin:
                keys.append(f"{head}{a}{word[:start + a]} {word[end - shorter + z:]}")
    return keys


def pivot_keys(word: str, pivots: tuple[int, int]) -> list[str]:
    """Keys for every possible edit, each with a pivot that the edit leaves alone."""
    first, second = pivots
    return [*contexts(word, first, right=False), *contexts(word, second, right=False, begin=first),
            *contexts(word, first, right=True, begin=second)]


def prefix_keys(word: str, prefix: list[int]) -> list[str]:
    """Keys under which other words' pivots find a bigram of this word's prefix."""
    return [key for at in prefix for right in (False, True) for key in contexts(word, at, right)]


def odd_letters(word: str) -> int:
    """Marks in sixteen bits which letters occur an odd number of times; one edit changes two bits at most."""
    found = 0
    for letter in word:
        found ^= 1 << (ord(letter) & 15)
    return found


def keyed(words: DataFrame, order: GramOrder, pivots: bool) -> DataFrame:
    """The words once per key. `mark` has the place of the prefix's last bigram above sixteen bits of odd letters.

    Every word has dozens of keys and all of these rows are shuffled, so both numbers share a column.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, counts, marks = [], [], []
            for word in batch.word:
                prefix = order.prefix(word)
                found = pivot_keys(word, order.pivots(word, prefix)) if pivots else prefix_keys(word, prefix)
                keys += map(xxhash.xxh3_64_intdigest, found)
                counts.append(len(found))
                marks.append(order.last(word, prefix) << 16 | odd_letters(word))
            rows = batch.assign(mark=marks).iloc[np.repeat(np.arange(len(batch)), counts)]
            yield rows.assign(key=np.array(keys, np.uint64).view(np.int64))

    return words.select("word", "n").mapInPandas(run, "word string, n long, mark long, key long")


def near_words(words: DataFrame) -> DataFrame:
    """Rows (word, n, other, other_n) for all pairs of words that differ by one inserted, deleted or replaced letter.

    `words` has distinct words of at least four letters and their counts `n`; it is read several times. Every pair comes
    in both directions, and may come more than once.

    Two disjoint bigrams of a word, its pivots, can't both be hit by one edit. The one that is left lies among the rarest
    bigrams (the prefix) of the other word, if that word's prefix reaches at least as far in the order of all bigrams; if
    not, both change roles. As it also keeps its place, and the letters beyond it on the side without the edit, few
    candidates meet.
    """
    grams = F.explode(F.transform(F.sequence(F.lit(1), F.char_length("word") - 1), lambda i: F.substring("word", i, 2)))
    # One row for each pair of letters: bounded by the square of the alphabet.
    order = GramOrder(dict(words.select(grams.alias("gram")).groupBy("gram").count().collect()))
    pivots = keyed(words, order, pivots=True)
    prefixes = keyed(words, order, pivots=False).select(
        "key", F.col("word").alias("other"), F.col("n").alias("other_n"), F.col("mark").alias("other_mark"))
    may_be_near = "mark >> 16 <= other_mark >> 16 and bit_count((mark ^ other_mark) & 65535) <= 2 and word != other"
    one_way = (pivots.join(prefixes, "key").where(may_be_near)
               .where(F.levenshtein("word", "other", 1) == 1))
    sides = F.array(F.struct("word", "n", "other", "other_n"),
                    F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"),
                             F.col("word").alias("other"), F.col("n").alias("other_n")))
    return one_way.select(F.inline(sides))


def group_variants(texts: DataFrame, text_col: str = "text", least_length: int = 7, least_count: int = 2,
                   times: int = 10) -> DataFrame:
    """Every word of the texts with the common word that it is probably a misspelling of.

    Words are runs of at least `least_length` letters (A-Z, a-z, U+00C0 to U+00FF; A-Z count as a-z) that occur
    `least_count` times or more. Two are near if one inserted, deleted or replaced letter makes them equal. A word's
    `form` is its most frequent near word (of equally frequent ones the first in code-point order) if that occurs at least
    `times` times as often; null otherwise. `root` is the last word that one gets to from form to form, or the word itself.

    Returns (word, form, root, n, n_near, form_n): n is the word's count, n_near that of its near words, form_n that of
    its form. Null and empty texts have no words, other columns are ignored, and repeated rows count each time. Texts
    without such words give an empty table. `times` must be 2 or more, so that no two words name each other.
    """
    if least_length < 4 or times < 2:
        raise ValueError("least_length must be 4 or more, and times 2 or more")
    folder = work_dir(texts.sparkSession, "word-variants")
    words = stored(count_words(texts, text_col, least_length).where(F.col("n") >= least_count), f"{folder}/words")
    # A word has few possible neighbours (its letters times the alphabet), which bounds each set.
    other = F.struct((-F.col("other_n")).alias("order"), "other")
    near = near_words(words).groupBy("word").agg(F.collect_set(other).alias("near"))
    best = F.array_min("near")
    near = near.select("word", F.size("near").cast("long").alias("n_near"), best["other"].alias("best"),
                       (-best["order"]).alias("best_n"))
    is_form = F.col("best_n") >= F.col("n") * times
    found = words.join(near, "word", "left").select(
        "word", F.when(is_form, F.col("best")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(is_form, F.col("best_n")).alias("form_n"))
    found = stored(found, f"{folder}/forms")
    steps = found.where("form is not null").select("word", F.col("form").alias("root"), F.lit(True).alias("moved"))
    for i in count_up():
        # Each round doubles the distance that is covered; it ends, as counts grow from form to form.
        beyond = steps.select(F.col("word").alias("root"), F.col("root").alias("further"))
        steps = stored(steps.join(beyond, "root", "left").select(
            "word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")),
            f"{folder}/roots-{i}")
        if steps.where("moved").isEmpty():
            break
    return found.join(steps, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
