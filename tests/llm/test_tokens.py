"""SentencePiece codec and sequence packing against the tokenizer libraries."""

import os
import random
import time
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tablelearn.llm.sentencepiece_codec import PieceEncoder, default_model_path, encode_texts, encoder
from tablelearn.llm.sequence_packing import WordTokenizer, default_tokenizer_path, pack_pieces, sum_of_squares_places, token_pieces, word_tokenizer

TEXTS = [None, "", " ", "a", "The end.", "  two  spaces ", "line\nbreak\r\n\ttab", "naïve café, 東京 😀", "▁mark", "a\x00b",
         "<s> </s> <unk>", "don't stop... now.", "word " * 3000, "x" * 5000, "é combining", "Same", "Same"]
SCHEMA = "doc_id long, text string, key string, ids string"


def rows(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, "k", "extra") for i, t in enumerate(texts)], SCHEMA)


def test_ids_and_text_equal_those_of_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model_path())
    found = {r.doc_id: r for r in encode_texts(rows(spark)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(found[i].ids, "<u4").tolist() == ids
        assert found[i].decoded == library.decode(ids)


def test_merging_agrees_with_the_library_without_its_help():
    own = encoder(open(default_model_path(), "rb").read())
    own.known.clear()
    own.differing = 0
    own.encode([t or "" for t in TEXTS])
    assert own.differing == 0


def test_short_and_long_segments_are_merged_alike():
    own, rng = encoder(open(default_model_path(), "rb").read()), random.Random(5)
    for _ in range(300):
        symbols = rng.choices("\u2581thenaiosr.,", k=rng.randint(0, 60))
        assert own._merge_short(symbols[:]) == own._merge_long(symbols[:])


@pytest.mark.parametrize("make", [lambda: PieceEncoder(open(default_model_path(), "rb").read()),
                                  lambda: WordTokenizer(open(default_tokenizer_path(), encoding="utf-8").read())])
def test_looking_up_few_words_takes_no_longer_when_many_are_known(make):
    own = make()
    own.encode(["The end."])
    own.known.update((f"{i} made up", b"") for i in range(500_000))
    start = time.process_time()
    for _ in range(200):
        own.encode(["The end."])
    assert time.process_time() - start < 0.5


def test_other_ids_than_the_library_are_an_error():
    own = PieceEncoder(open(default_model_path(), "rb").read())
    own.merge = lambda segment: [0]
    with pytest.raises(ValueError, match="other ids"):
        own.encode(["The end."])


def test_pieces_hold_the_tokenizer_ids_and_sequences_are_gapless(spark):
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    capacity = 64
    pieces = token_pieces(rows(spark), capacity=capacity)
    packed = pack_pieces(pieces, capacity=capacity).toPandas()
    for i, text in enumerate(TEXTS):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        own = packed[packed.doc_id == i].sort_values("piece")
        assert np.concatenate([np.frombuffer(x, "<u4") for x in own.ids]).tolist() == ids
        assert own.start.tolist() == list(range(0, len(ids), capacity))
        assert (own.length.iloc[:-1] == capacity).all()
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own.length.sum() <= capacity
        assert own.offset.tolist() == (own.length.cumsum() - own.length).tolist()


def test_ids_of_random_texts_are_those_of_the_tokenizer():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    own = WordTokenizer(open(default_tokenizer_path(), encoding="utf-8").read())
    rng = random.Random(9)
    parts = ["<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|>", "BİLGİSİ", "İ", "e\u0301", "\u0307", "ǅ", "ß", "word", "Don't", "'s", "1", "٣",
             ".", ",", "!", " ", " ", "  ", "\n", "\t", "\u00a0", "\u200b", "東", "😀", "<|", "</w>", "ª", "ﬁ", "\u0345", "Σ"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 9))) for _ in range(20000)]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for start in range(0, len(texts), 1000):
        for text, ids, right in zip(texts[start:], own.encode(texts[start:start + 1000]), expected[start:]):
            assert np.frombuffer(ids, "<u4").tolist() == right, repr(text)


def test_many_new_words_are_encoded_in_parts(monkeypatch):
    definition = open(default_tokenizer_path(), encoding="utf-8").read()
    own, library = WordTokenizer(definition), Tokenizer.from_str(definition)
    learn, sizes = own._learn, []
    monkeypatch.setattr(own, "_learn", lambda new: (sizes.append(len(new)), learn(new)))
    # Words made up for the test; many are another one with a full stop.
    letters = "abcdefghijklmnopqrst"
    text = " ".join(f"{a}{b}{c}{d}{end}" for a in letters for b in letters for c in letters for d in "xyz" for end in ("", "."))
    assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert sum(sizes) == 48_000 and max(sizes) <= 16_000


def test_workers_forget_the_words_of_a_finished_task(spark):
    definition = open(default_tokenizer_path(), encoding="utf-8").read()
    token_pieces(rows(spark)).collect()

    def known(batches):
        for _ in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(word_tokenizer(definition).known)]})

    assert {r.n for r in spark.range(8, numPartitions=8).mapInArrow(known, "n long").collect()} == {0}


def test_packing_takes_few_documents_at_a_time(spark):
    def lengths(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"length": [1] * batch.num_rows, "together": [batch.num_rows] * batch.num_rows})

    pieces = spark.range(3000, numPartitions=1).mapInArrow(lengths, "length long, together long")
    assert pack_pieces(pieces).agg({"together": "max"}).first()[0] <= 1000


def test_each_piece_goes_where_the_squares_become_smallest():
    rng = np.random.default_rng(3)
    lengths, capacity = rng.integers(1, 13, 300), 12
    places = sum_of_squares_places(lengths, capacity)
    room, count = {}, np.zeros(capacity + 1, int)
    for length, place in zip(lengths.tolist(), places.tolist()):
        def squares(gap, length=length):
            after = count.copy()
            after[gap] -= gap < capacity
            after[gap - length] += gap > length
            return int((after[1:capacity] ** 2).sum())
        choices = [g for g in range(length, capacity) if count[g]] + [capacity]
        gap = room.get(place, capacity)
        assert squares(gap) == min(map(squares, choices))
        count[gap] -= gap < capacity
        count[gap - length] += gap > length
        room[place] = gap - length


def test_empty_tables(spark):
    empty = rows(spark, [])
    assert encode_texts(empty).count() == 0
    assert pack_pieces(token_pieces(empty)).count() == 0
    assert zlib.crc32(b"") == 0 and os.path.exists(default_model_path())
