"""Tagging toxic words in texts with a conditional random field, and scoring documents by them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.words import Words, in_parts, mixed, words_of

#: Weights of the features of words, which share them by hash.
SLOTS = 1 << 21
#: A word is seen as itself and by its first bytes.
PREFIXES = (3, 4, 5, 6)
#: Words of a text that training goes through in a row, beside the text's other stretches, and steps of the training.
STRETCH, STEPS = 128, 25
#: How much more often than elsewhere a feature must occur in toxic texts to mark a word, and how many of all
#: features may do so by accident.
LEAST_RATIO, ACCIDENTS = 20.0, 5.0
STRENGTH_LIMIT = 30.0
#: Smaller chances are left out of a text's score; a long text would gather many of them.
LEAST_CHANCE = 0.1
#: Bytes of text that are scored side by side, and texts that are taken out of a batch at once.
SCORED_AT_ONCE, TEXTS_AT_ONCE = 1 << 20, 500


@dataclass
class ToxicityModel:
    weights: np.ndarray
    bias: float
    together: float  # log of how much likelier two toxic words are side by side
    document: np.ndarray  # weights of the document's features, the constant first


def letters(texts: list[bytes]) -> Words:
    """Words of letters; all other ASCII characters separate them."""
    return words_of([t.translate(ONLY_LETTERS) for t in texts])


ONLY_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def features(words: Words) -> np.ndarray:
    """Slots of each word's features. A word shorter than a prefix has the word itself again, in another slot."""
    columns = [words.hashes(words.starts, words.ends)]
    for length in PREFIXES:
        columns.append(words.hashes(words.starts, np.minimum(words.ends, words.starts + length)) + np.uint64(length))
    return np.stack([(mixed(c) % np.uint64(SLOTS)).astype(np.int32) for c in columns]).T


def messages(odds: np.ndarray, first: np.ndarray, together: float, before: np.ndarray | None = None,
             after: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """What all words before and with each word, and all words after it, say about its being toxic, as ratios.

    Chains start at `first`. Both passes go through all chains side by side, the longest first. `before` and `after` are the
    ratios of the words next to each chain's ends, 0 where there is none.
    """
    n, lengths = len(odds), np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, ends = first[:-1][order], first[1:][order] - 1
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left").tolist()
    bond = np.exp(together)
    forward, backward = np.empty(n), np.ones(n)
    ratio = np.zeros(len(lengths)) if before is None else before[order]
    for step, active in enumerate(running):
        at, ratio = starts[:active] + step, ratio[:active]
        ratio = odds[at] * (1 + bond * ratio) / (1 + ratio)
        forward[at] = ratio
    ahead = np.zeros(len(lengths)) if after is None else after[order]
    for step, active in enumerate(running):
        at, ahead = ends[:active] - step, ahead[:active]
        behind = (1 + bond * ahead) / (1 + ahead)
        backward[at] = behind
        ahead = odds[at] * behind
    return forward, backward


def marginals(odds: np.ndarray, first: np.ndarray, together: float, forward: np.ndarray,
              backward: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each word to be toxic, and of each word and the next of the same text to be so both."""
    both = forward * backward
    pairs = np.zeros(len(odds))
    ahead = odds[1:] * backward[1:]
    joint = forward[:-1] * ahead * np.exp(together)
    pairs[:-1] = joint / (1 + forward[:-1] + ahead + joint)
    pairs[first[1:][np.diff(first) > 0] - 1] = 0
    return both / (1 + both), pairs


def chances(odds: np.ndarray, first: np.ndarray, together: float) -> tuple[np.ndarray, np.ndarray]:
    """`marginals` given all words of the text; `odds` are those of the single words, and texts start at `first`."""
    return marginals(odds, first, together, *messages(odds, first, together))


def word_odds(slots: np.ndarray, weights: np.ndarray, bias: float) -> np.ndarray:
    total = np.full(len(slots), bias)
    for column in slots.T:
        total += weights[column]
    return np.exp(np.clip(total, -STRENGTH_LIMIT, STRENGTH_LIMIT))


def document_features(chance: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A constant, the chance of any toxic word, and the logarithm of their expected number, by text."""
    chance = np.where(chance >= LEAST_CHANCE, chance, 0.0)
    sums = np.concatenate([[0.0], np.cumsum(chance)])
    nones = np.concatenate([[0.0], np.cumsum(np.log1p(-np.minimum(chance, 1 - 1e-9)))])
    expected = np.maximum(sums[first[1:]] - sums[first[:-1]], 0)
    some = -np.expm1(np.minimum(nones[first[1:]] - nones[first[:-1]], 0))
    return np.stack([np.ones(len(expected)), some, np.log1p(expected)], axis=1)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -STRENGTH_LIMIT, STRENGTH_LIMIT)))


def distinct_partners(slots: np.ndarray, partners: np.ndarray) -> np.ndarray:
    """With how many different partners each slot occurs."""
    pairs = np.unique(slots.astype(np.int64) << 32 | partners.astype(np.int64))
    return np.bincount(pairs >> 32, minlength=SLOTS)


def labelled_words(slots: np.ndarray, toxic_word_text: np.ndarray) -> np.ndarray:
    """Labels for words from labels of texts: in a toxic text, words with a feature that hardly occurs elsewhere.

    A feature counts once for every different word before it, so that copies of a text count once.
    """
    before = np.concatenate([[0], slots[:-1, 0]])
    marked = np.zeros(len(slots), bool)
    totals = []
    counts = []
    for of in (toxic_word_text, ~toxic_word_text):
        count = np.zeros(SLOTS)
        for column in slots.T:
            count += distinct_partners(column[of], before[of])
        counts.append(count)
        totals.append(of.sum() + 1)
    both, share = counts[0] + counts[1], totals[0] / (totals[0] + totals[1])
    surprise = sum(c * np.log(np.maximum(c, 1) / np.maximum(both * s, 1e-9)) for c, s in zip(counts, (share, 1 - share)))
    ratio = (counts[0] + 0.5) / totals[0] / ((counts[1] + 0.5) / totals[1])
    telling = (ratio >= LEAST_RATIO) & (surprise >= np.log((both > 0).sum() / ACCIDENTS + 1))
    marked[toxic_word_text] = telling[slots[toxic_word_text]].any(axis=1)
    return marked


def fit(texts: list[bytes], toxic: np.ndarray) -> ToxicityModel:
    """Trains the field on words labelled by their texts' labels, and the document weights on its chances."""
    parts = [letters(texts[part]) for part in in_parts(texts)]
    slots = np.concatenate([features(w).T for w in parts] or [np.zeros((1 + len(PREFIXES), 0), np.int32)], axis=1).T
    lengths = np.concatenate([np.diff(w.first) for w in parts] or [np.zeros(0, np.int64)])
    first = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    weights, bias, together = np.zeros(SLOTS), -8.0, 0.0
    if toxic.any() and not toxic.all() and len(slots):
        label = labelled_words(slots, np.repeat(toxic, lengths)).astype(float)
        cuts = np.union1d(first, np.arange(0, len(slots), STRETCH))
        inner = cuts[1:-1][~np.isin(cuts[1:-1], first)]
        # Stretches of a text are joined by what the step before found on the other side of each cut.
        before, after = np.zeros(len(cuts) - 1), np.zeros(len(cuts) - 1)
        follows = np.searchsorted(cuts, inner)
        label_pairs = np.append(label[:-1] * label[1:], 0)
        label_pairs[first[1:][lengths > 0] - 1] = 0
        squares, bond_squares = np.full(SLOTS, 1e-3), 1e-3
        for _ in range(STEPS):
            odds = word_odds(slots, weights, bias)
            forward, backward = messages(odds, cuts, together, before, after)
            chance, pairs = marginals(odds, first, together, forward, backward)
            before[follows], after[follows - 1] = forward[inner - 1], odds[inner] * backward[inner]
            missing = label - chance
            slope = sum(np.bincount(column, missing, minlength=SLOTS) for column in slots.T) - 1e-3 * weights
            squares += slope**2
            weights += slope / np.sqrt(squares)
            bond = float((label_pairs - pairs).sum()) - 1e-3 * together
            bond_squares += bond**2
            together = float(np.clip(together + 0.2 * bond / np.sqrt(bond_squares), -5, 5))
    model = ToxicityModel(weights.astype(np.float32), bias, together, np.array([np.log(share / (1 - share)), 0.0, 0.0]))
    if weights.any():
        x = document_features(chances(word_odds(slots, model.weights, bias), first, together)[0], first)
        for _ in range(30):  # Newton steps of a logistic regression with a light penalty
            p = sigmoid(x @ model.document)
            curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1])
            model.document = model.document + np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * model.document)
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame, text_col: str = "text", label_col: str = "toxic",
                 key_col: str = "doc_id", most_documents: int = 3000) -> ToxicityModel:
    """Fits on at most `most_documents` labels (1: toxic), drawn by a hash of `key_col`, and the documents they belong to.

    Null labels and null keys are left out, and copies of a text with the same label count once. With labels of one kind
    only, or none, every text gets the same score.
    """
    drawn = (labels.where(F.col(label_col).isNotNull() & F.col(key_col).isNotNull())
             .select(key_col, (F.col(label_col) == 1).alias("toxic_label"))
             .orderBy(F.xxhash64(key_col), "toxic_label").limit(most_documents))
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    sample = sorted({(bytes(r.text), r.toxic_label) for r in documents.select(key_col, text.alias("text"))
                     .join(F.broadcast(drawn), key_col).select("text", "toxic_label").toLocalIterator()})
    return fit([text for text, _ in sample], np.array([toxic for _, toxic in sample], bool))


def score_texts(texts: list[bytes], model: ToxicityModel) -> tuple[np.ndarray, list[str]]:
    """Score of each text, and its toxic stretches as start:end in code points, joined by commas."""
    odds, lengths, places = [], [], []
    for part in in_parts(texts):
        words = letters(texts[part])
        odds.append(word_odds(features(words), model.weights, model.bias))
        lengths.append(np.diff(words.first))
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[part]])[:-1]
        offset = np.repeat(begins, lengths[-1])
        places.append(np.stack([words.starts - offset, words.ends - offset], axis=1))
    if not odds:
        return np.zeros(0), []
    first = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int64)
    chance, _ = chances(np.concatenate(odds), first, model.together)
    place = np.concatenate(places)
    spans: list[list[list[int]]] = [[] for _ in texts]
    last = -2
    toxic = np.flatnonzero(chance >= 0.5)
    for word, text in zip(toxic.tolist(), (np.searchsorted(first, toxic, side="right") - 1).tolist()):
        start, end = place[word].tolist()
        if word == last + 1 and spans[text]:
            spans[text][-1][1] = end
        else:
            spans[text].append([start, end])
        last = word
    joined = [",".join(f"{len(t[:a].decode('utf-8'))}:{len(t[:b].decode('utf-8'))}" for a, b in own)
              for t, own in zip(texts, spans)]
    return sigmoid(document_features(chance, first) @ model.document), joined


def score_toxicity(rows: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Adds `score` (0 to 1, higher: likelier toxic) and `toxic_spans` (start:end in code points) to the rows.

    Only the text decides. Null and empty texts get the score of a text without words, and no spans. Columns with these
    names are replaced, all others and all rows stay.
    """
    @F.arrow_udf("score double, toxic_spans string")
    def scored(texts: pa.Array) -> pa.Array:
        scores, spans = [np.zeros(0)], []
        for start in range(0, len(texts), TEXTS_AT_ONCE):
            some = texts.slice(start, TEXTS_AT_ONCE).to_pylist()
            for part in in_parts(some, SCORED_AT_ONCE):
                found = score_texts(some[part], model)
                scores.append(found[0])
                spans += found[1]
        return pa.StructArray.from_arrays([pa.array(np.concatenate(scores)), pa.array(spans, pa.string())], ["score", "toxic_spans"])

    kept = [F.col(f"`{c}`") for c in rows.columns if c not in ("score", "toxic_spans")]
    found = scored(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).cast("binary"))
    return rows.select(F.struct(*kept).alias("row"), found.alias("found")).select("row.*", "found.*")
