"""Packing tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import functools
import os

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from tablelearn.llm.storage import frugal
from tablelearn.session import ensure_checkpoint_dir

#: Pieces that one task packs, and words remembered by a worker.
PIECES_AT_ONCE = 40_000
REMEMBERED_WORDS = 600_000
DOCUMENTS_AT_ONCE = 1000
#: New words that are encoded together; the tokenizer takes many times their size, which its process then keeps.
NEW_WORDS_AT_ONCE = 16_000
#: Words of letters that make up one text for the tokenizer; longer texts take it more time per word.
WORDS_OF_A_TEXT = 60


def default_tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordTokenizer:
    """Ids of texts from a tokenizer that ends tokens at white space; ids of frequent words are remembered."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        # Lower-case ASCII letters need no normalizing, which takes a good part of the time. Both share the vocabulary.
        self.plain = Tokenizer(self.tokenizer.model)
        self.plain.pre_tokenizer = WhitespaceSplit()
        self.special = [token.content.lower() for token in self.tokenizer.get_added_tokens_decoder().values()]
        ends = [token.endswith("</w>") for token, _ in sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])]
        self.ends = np.array(ends)
        self.known: dict[str, bytes] = {}

    def _learn_letters(self, words: list[str], tokenizer: Tokenizer) -> None:
        """Remember the ids of words of letters. Each is one closed run of tokens, so many can be encoded as one text."""
        texts = [" ".join(words[i:i + WORDS_OF_A_TEXT]) for i in range(0, len(words), WORDS_OF_A_TEXT)]
        found = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.array([i for text in found for i in text.ids], "<u4")
        cuts = (np.flatnonzero(self.ends[ids]) + 1) * 4
        if len(cuts) == len(words):
            packed, start = ids.tobytes(), 0
            for word, end in zip(words, cuts.tolist()):
                self.known[word] = packed[start:end]
                start = end

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new words."""
        stems = {w: w[:-1] for w in new if w[-1:] in (".", ",") and only_letters(w[:-1])}
        words = [w for w in new.union(stems.values()) if only_letters(w) and w not in self.known]
        self._learn_letters([w for w in words if w.isascii()], self.plain)
        self._learn_letters([w for w in words if not w.isascii()], self.tokenizer)
        others = [w for w in {*new, *stems.values(), ".", ","} if w not in self.known and w not in stems]
        for word, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[word] = np.array(found.ids, "<u4").tobytes()
        for word, stem in stems.items():
            self.known[word] = self.known[stem] + self.known[word[-1]]

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        lowered = [lower_ascii(t) for t in texts]
        # Special tokens are told by their case and their surroundings, so texts that may hold one are encoded whole.
        whole = {i for i, t in enumerate(lowered) if any(token in t for token in self.special)}
        split = [[] if i in whole else t.replace("\n", " ").split(" ") for i, t in enumerate(lowered)]
        new = list(set().union(*split).difference(self.known))
        for start in range(0, len(new), NEW_WORDS_AT_ONCE):
            self._learn(set(new[start:start + NEW_WORDS_AT_ONCE]))
        known = self.known.__getitem__
        found = [b"".join(map(known, words)) for words in split]
        for i in whole:
            found[i] = np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, "<u4").tobytes()
        return found


def only_letters(word: str) -> bool:
    """Whether a word is one run of letters, also in lower case: some letters then get a combining mark."""
    return word.isalpha() and (word.isascii() or word.lower().isalpha())


def lower_ascii(text: str) -> str:
    return text.lower() if text.isascii() else text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


@functools.lru_cache(maxsize=2)
def word_tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


def token_pieces(rows: DataFrame, capacity: int = 4096, end_id: int = 1, text_col: str = "text",
                 key_col: str = "doc_id", tokenizer_path: str | None = None) -> DataFrame:
    """Token ids of every text, followed by `end_id` and cut into pieces of `capacity` tokens; the last may be shorter.

    Returns `key_col`, `piece` (from 0), `start` (tokens before the piece), `length` and `ids` (binary: little-endian
    unsigned 32-bit). A null or empty text has one piece that holds the end id only. Other columns are ignored.
    """
    with open(tokenizer_path or default_tokenizer_path(), encoding="utf-8") as f:
        definition = f.read()
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches):
        # A task has one core; the tokenizer's own threads would wait for work on those of other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        own = word_tokenizer(definition)
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                encoded = [ids + end for ids in own.encode(part.column(1).to_pylist())]
                cut = [(i, start) for i, ids in enumerate(encoded) for start in range(0, len(ids), width)]
                starts = np.array([start for _, start in cut]) // 4
                ids = [encoded[i][start:start + width] for i, start in cut]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array([i for i, _ in cut])), pa.array(starts // capacity, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array([len(x) // 4 for x in ids], pa.int64()),
                     pa.array(ids, pa.binary())], names=["key", "piece", "start", "length", "ids"])
        # Workers outlive their tasks, and later steps need the room.
        own.known.clear()
        pa.default_memory_pool().release_unused()

    source = rows.select(F.col(key_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return (source.mapInArrow(run, f"key {kind}, piece int, start long, length long, ids binary")
            .withColumnRenamed("key", key_col))


def sum_of_squares_places(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Number of the sequence for each length, in the given order.

    open_by_gap[g] counts sequences with g tokens to spare. A piece goes where the sum of the squared counts becomes
    smallest: into an open sequence, or a new one. Of equal choices it takes the tightest, and a new one last.
    """
    open_by_gap = np.zeros(capacity + 1, np.int64)
    members: list[list[int]] = [[] for _ in range(capacity + 1)]
    places = np.empty(len(lengths), np.int64)
    sequences = 0
    for i, length in enumerate(lengths.tolist()):
        gap = capacity
        if length < capacity:
            #: Change of the sum for gaps length..capacity-1; a full sequence is no longer open.
            change = 2 * (open_by_gap[:capacity - length] - open_by_gap[length:capacity] + 1)
            change[0] = 1 - 2 * open_by_gap[length]
            usable = np.flatnonzero(open_by_gap[length:capacity])
            if len(usable):
                best = usable[np.argmin(change[usable])]
                if change[best] <= 2 * open_by_gap[capacity - length] + 1:
                    gap = length + int(best)
        if gap < capacity:
            place = members[gap].pop()
            open_by_gap[gap] -= 1
        else:
            place = sequences
            sequences += 1
        places[i] = place
        if gap > length:
            members[gap - length].append(place)
            open_by_gap[gap - length] += 1
    return places


def pack_pieces(pieces: DataFrame, capacity: int = 4096) -> DataFrame:
    """Adds `sequence_id` and `offset` to pieces with a `length` from 1 to `capacity`.

    Pieces are dealt at random into groups that one task can pack, longest first; a sequence never mixes groups. Rows may
    repeat and hold nulls in other columns. Columns named sequence_id or offset are replaced, and an empty table stays
    empty. Pass only the columns that have to travel: the rows are checkpointed once.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    rows = pieces.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col("length").alias("length"),
                         F.monotonically_increasing_id().alias("place"))
    with frugal(pieces.sparkSession):
        rows = rows.checkpoint()
    groups = max(1, -(-rows.count() // PIECES_AT_ONCE))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "place"], ascending=[False, True])
        sequence = sum_of_squares_places(group.length.to_numpy(), capacity)
        offset = group.length.groupby(sequence).cumsum() - group.length
        return pd.DataFrame({"place": group.place, "sequence": sequence, "offset": offset, "group": group.group})

    grouped = rows.select("place", "length", F.pmod(F.xxhash64("place"), F.lit(groups)).alias("group"))
    packed = grouped.groupBy("group").applyInPandas(pack, "place long, sequence long, offset long, group long")
    return rows.join(packed, "place").select(
        "row.*", (F.col("sequence") * groups + F.col("group")).alias("sequence_id"), "offset")
