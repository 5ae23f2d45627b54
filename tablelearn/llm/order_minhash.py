"""Fingerprints of texts whose likeness follows the edit distance, not only the shared vocabulary."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tablelearn.llm.words import mixed

#: Characters of a k-mer, entries of a fingerprint, and k-mers kept for each entry.
KMER, ENTRIES, KEPT = 12, 40, 2
FACTORS = mixed(np.arange(1, ENTRIES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
#: In longer texts, the smallest values are looked for among the values of which about so many are expected.
LONG_TEXT, PROMISING = 256, 14
#: Values that are compared at once.
VALUES_AT_ONCE = 1 << 17


def numbered_kmers(text: str) -> np.ndarray:
    """A hash of every k-mer and its occurrence number, in text order. A shorter text is one k-mer, an empty one none."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if not len(codes):
        return codes
    hashes, width, base, size = codes + np.uint64(1), 1, 0x9E3779B97F4A7C15, min(KMER, len(codes))
    while width * 2 <= size:
        hashes = hashes[:-width] * np.uint64(base) + hashes[width:]
        base, width = base * base % (1 << 64), width * 2
    if width < size:  # two overlapping windows cover the k-mer
        hashes = hashes[:len(hashes) - (size - width)] * np.uint64(0xD6E8FEB86659FD93) + hashes[size - width:]
    hashes = mixed(hashes)
    places = np.uint64((1 << len(hashes).bit_length()) - 1)
    ordered = np.sort(hashes & ~places | np.arange(len(hashes), dtype=np.uint64))
    new = np.ones(len(ordered), bool)
    np.not_equal(ordered[1:] & ~places, ordered[:-1] & ~places, out=new[1:])
    repeated = np.flatnonzero(~new)
    if len(repeated):
        number = repeated - np.flatnonzero(new)[np.cumsum(new)[repeated] - 1]
        at = (ordered[repeated] & places).astype(np.int64)
        hashes[at] = mixed(hashes[at] + number.astype(np.uint64))
    return hashes


def smallest(kmers: np.ndarray, factors: np.ndarray, kept: int) -> np.ndarray:
    """Places of the `kept` smallest k-mers under the order of each factor, as they follow in the text."""
    ranks = (kmers >> np.uint64(32)).astype(np.uint32) * factors[:, None]
    if len(kmers) > LONG_TEXT:
        entry, at = np.divmod(np.flatnonzero(ranks < np.uint32(PROMISING * 2**32 // len(kmers))), len(kmers))
        counts = np.bincount(entry, minlength=len(factors))
        if counts.min() >= kept:
            order = np.lexsort((ranks[entry, at], entry))
            first = np.cumsum(counts) - counts
            return np.sort(at[order[first[:, None] + np.arange(kept)]], axis=1)
    return np.sort(np.argsort(ranks, axis=1, kind="stable")[:, :kept], axis=1)


def fingerprint(text: str) -> np.ndarray:
    """Order MinHash: per entry the smallest numbered k-mers under an order of its own, hashed as they follow in the text.

    Likeness is the share of equal entries. An entry is equal if both texts have the same smallest k-mers in the same
    order, so moved passages lower it too. An empty text has the entries 0.
    """
    kmers = numbered_kmers(text)
    if not len(kmers):
        return np.zeros(ENTRIES, np.uint32)
    together = max(1, VALUES_AT_ONCE // len(kmers))
    chosen = np.concatenate([smallest(kmers, FACTORS[i:i + together], min(KEPT, len(kmers)))
                             for i in range(0, ENTRIES, together)])
    entries = np.zeros(ENTRIES, np.uint64)
    for column in kmers[chosen].T:
        entries = mixed(entries * np.uint64(31) + column)
    return (entries >> np.uint64(32)).astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    return float((a == b).mean())


def compare_with(rows: DataFrame, others: list[str], text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of the texts in other columns of its row, and how much they are alike.

    Adds `fingerprint`, and for every other column X `X_fingerprint` (both hexadecimal) and `near_X`, from 0 to 1. Null texts
    count as empty; no row is lost. The text columns are left out, all others stay. Columns with the new names are replaced.
    A text that comes again soon after, as when rows are compared with the next one, is fingerprinted once.
    """
    texts = [text_col, *others]
    new = ["fingerprint", *(name for other in others for name in (f"{other}_fingerprint", f"near_{other}"))]
    kept = [c for c in rows.columns if c not in (*texts, *new)]

    def compare(batches):
        known = lru_cache(len(texts) + 1)(fingerprint)
        for batch in batches:
            found = []
            for own, *rest in zip(*(batch[f"text{i}"] for i in range(len(texts)))):
                own = known(own)
                row = [shown(own)]
                for other in map(known, rest):
                    row += [shown(other), likeness(own, other)]
                found.append(row)
            yield pd.concat([batch[["row"]], pd.DataFrame(found, columns=new, index=batch.index)], axis=1)

    source = rows.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
                         *[F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(f"text{i}") for i, c in enumerate(texts)])
    schema = StructType([source.schema["row"], *(StructField(n, DoubleType() if n.startswith("near_") else StringType()) for n in new)])
    return source.mapInPandas(compare, schema).select("row.*", *[f"`{n}`" for n in new])


def shown(entries: np.ndarray) -> str:
    return entries.astype(">u4").tobytes().hex()
