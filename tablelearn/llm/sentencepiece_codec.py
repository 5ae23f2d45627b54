"""Encoding texts with a merge-type SentencePiece vocabulary, and decoding them again."""

from __future__ import annotations

import functools
import heapq
import os
import re
import struct

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "\u2581"
#: Segments remembered by a worker; beyond it the memory starts afresh, which costs time and changes no result.
REMEMBERED_SEGMENTS = 1_000_000
#: Documents whose segments are looked up together.
DOCUMENTS_AT_ONCE = 200
#: Symbols up to which looking through all pairs for the best one is quicker than keeping an agenda.
SHORT = 50
NEVER = float("inf")
OUTPUT_SCHEMA = "ids binary, decoded string"


def default_model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceEncoder:
    """Merges symbols of a text into pieces of a vocabulary, best score first.

    A text is cut where no piece of the vocabulary could reach across, so every segment is merged alone and the result
    of a frequent segment can be kept. New segments are compared with the sentencepiece library, whose answer counts.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        special = [self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i)
                   or self.library.is_unused(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.costs = {p: -self.library.get_score(i) for p, i in self.ids.items()}
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.begin, self.end = self.library.bos_id(), self.library.eos_id()
        self.segment = re.compile(self._segment_pattern())
        self.known: dict[str, bytes] = {}
        self.differing = 0

    def _segment_pattern(self) -> str:
        """Segments end before white space and, if no piece joins letters to them, before full stops and commas."""
        if any("\n" in p for p in self.ids) or any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.ids):
            return "(?s).+"
        plain = " *+[^ \n]++| ++|\n"
        if any(re.search(r"[^\W\d_][.,]", p) for p in self.ids):
            return plain
        return rf" *+[^\W\d_]++(?=[.,\n ]|$)|{plain}"

    def merge(self, segment: str) -> list[int]:
        """Ids of one segment: adjacent pairs are merged by score and then from the left, until no pair is a piece."""
        symbols = list(segment.replace(" ", SPACE))
        out: list[int] = []
        for symbol in self._merge_short(symbols) if len(symbols) <= SHORT else self._merge_long(symbols):
            known = self.ids.get(symbol)
            out += [known] if known is not None else [self.byte_ids[b] for b in symbol.encode("utf-8", "replace")]
        return out

    def _merge_short(self, symbols: list[str]) -> list[str]:
        cost = self.costs.get
        pairs = [cost(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while pairs and (least := min(pairs)) < NEVER:
            at = pairs.index(least)
            del pairs[at]
            merged = symbols[at] = symbols[at] + symbols.pop(at + 1)
            if at:
                pairs[at - 1] = cost(symbols[at - 1] + merged, NEVER)
            if at < len(pairs):
                pairs[at] = cost(merged + symbols[at + 1], NEVER)
        return symbols

    def _merge_long(self, symbols: list[str]) -> list[str]:
        """The same with an agenda of pairs, so that the time hardly grows faster than the number of symbols."""
        last = len(symbols)
        after, before = list(range(1, last + 1)), list(range(-1, last - 1))
        costs, agenda = self.costs, []
        for i in range(last - 1):
            pair = symbols[i] + symbols[i + 1]
            if pair in costs:
                agenda.append((costs[pair], i, i + 1, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != merged:
                continue
            symbols[left], symbols[right] = merged, ""
            following, previous = after[right], before[left]
            after[left] = following
            if following < last:
                before[following] = left
                pair = merged + symbols[following]
                if pair in costs:
                    heapq.heappush(agenda, (costs[pair], left, following, pair))
            if previous >= 0:
                pair = symbols[previous] + merged
                if pair in costs:
                    heapq.heappush(agenda, (costs[pair], previous, left, pair))
        return [symbol for symbol in symbols if symbol]

    def _learn(self, segments: set[str]) -> None:
        """Remember the ids of new segments, which have to be those of the library. It sees each behind a line break, which keeps it apart."""
        new = list(segments)
        checked = self.library.encode(["\n" + s for s in new], num_threads=1)
        for segment, ids in zip(new, checked):
            merged = self.merge(segment)
            if merged != ids[2:]:
                self.differing += 1
                raise ValueError(f"merging gives other ids than the library for {segment[:80]!r}")
            self.known[segment] = struct.pack(f"<{len(merged)}I", *merged)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of every text with begin and end id, as little-endian unsigned 32-bit integers."""
        if len(self.known) > REMEMBERED_SEGMENTS:
            self.known.clear()
        split = [self.segment.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        if new:
            self._learn(new)
        known, begin, end = self.known.__getitem__, struct.pack("<I", self.begin), struct.pack("<I", self.end)
        return [begin + b"".join(map(known, segments)) + end for segments in split]

    def decode(self, packed: list[bytes]) -> list[str]:
        return self.library.decode([list(memoryview(ids).cast("I")) for ids in packed])


@functools.lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def encode_texts(rows: DataFrame, text_col: str = "text", key_col: str = "doc_id",
                 model_path: str | None = None) -> DataFrame:
    """Token ids of every text, and the text that these ids decode to.

    Returns `key_col`, `ids` (binary: little-endian unsigned 32-bit ids, begin and end id included) and `decoded`.
    A null text counts as empty: it has the begin and the end id only. Repeated rows are encoded one by one, other
    columns are ignored, and an empty table gives an empty result. The model file is read once on the driver.
    """
    with open(model_path or default_model_path(), "rb") as f:
        model = f.read()

    def run(batches):
        own = encoder(model)
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(start, DOCUMENTS_AT_ONCE)
                ids = own.encode(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(ids, pa.binary()), pa.array(own.decode(ids), pa.string())],
                    names=["key", "ids", "decoded"])

    source = rows.select(F.col(key_col).alias("key"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kind = source.schema["key"].dataType.simpleString()
    return source.mapInArrow(run, f"key {kind}, {OUTPUT_SCHEMA}").withColumnRenamed("key", key_col)
