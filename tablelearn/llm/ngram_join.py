"""Joining documents that share most of their word n-grams, without comparing all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelearn.llm.components import connected_components
from tablelearn.llm.storage import frugal, stored
from tablelearn.llm.words import in_parts, mixed, small_batches, words_of
from tablelearn.session import work_dir

#: Buckets in which all n-grams of the corpus are counted, to tell frequent ones.
BUCKETS = 1 << 16
#: Bits of a token that hold the hash of its n-gram; those above hold its frequency class.
HASH_BITS = 57
#: Extra tokens considered for a prefix, cost of checking a pair in tokens, and partners expected of an unremarkable token.
MOST_MATCHES, CHECK_COST, USUAL_PARTNERS = 32, 50.0, 0.05
#: Bits that tell which documents' n-grams are needed for checks. More documents than bits only save less.
MARKS = 1 << 23


def ngram_hashes(texts: list[bytes], n: int):
    """Hashes of each text's word n-grams in text order; a text of fewer words is one n-gram, one without words none."""
    for part in in_parts(texts):
        words = words_of(texts[part])
        hashes = words.hashes(words.starts, words.ends)
        together = np.zeros(max(0, len(hashes) - n + 1), np.uint64)
        for i in range(n if len(together) else 0):
            together = mixed(together + np.uint64(i + 1)) + hashes[i:len(hashes) - n + 1 + i]
        together = mixed(together)
        for first, end in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if end - first >= n:
                yield together[first:end - n + 1]
            elif end > first:
                short = np.array([end - first], np.uint64)
                for i in range(first, end):
                    short = mixed(short) + hashes[i]
                yield mixed(short)
            else:
                yield hashes[:0]


def frequency_classes(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per bucket: 0, or the size class of what it holds beyond chance; and the partners to expect of its n-grams."""
    mean = counts.mean()
    excess = np.where(counts > mean + 6 * np.sqrt(mean) + 6, counts - mean, 0)
    return np.ceil(np.log2(excess + 1)).astype(np.uint64), np.maximum(excess, USUAL_PARTNERS)


def tokens_of(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Distinct n-grams as whole numbers that sort rare ones first, the same way for every document."""
    short = hashes >> np.uint64(64 - HASH_BITS)
    return np.unique(short | classes[short % np.uint64(BUCKETS)] << np.uint64(HASH_BITS)).astype(np.int64)


def least_overlap(n: int, percent: int) -> int:
    """N-grams that a set of n must share with any set that is similar enough."""
    return -(-n * percent // 100)


def matches_to_ask(tokens: np.ndarray, partners: np.ndarray, percent: int) -> int:
    """How many shared prefix tokens to ask for: each one more lengthens the prefix by a token and thins the candidates."""
    least = least_overlap(len(tokens), percent)
    shortest = len(tokens) - least + 1
    more = np.arange(1, min(MOST_MATCHES, least) + 1)
    met = np.cumsum(partners[tokens[:shortest + len(more) - 1] % BUCKETS])[shortest - 1:]
    return int(more[np.argmin(more + CHECK_COST * met / more)])


def count_ngrams(rows: DataFrame, n: int) -> np.ndarray:
    """Number of documents with an n-gram in each bucket, summed over n-grams; all documents count."""
    def run(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in small_batches(batches):
            for hashes in ngram_hashes(batch.column(1).to_pylist(), n):
                short = np.unique(hashes) >> np.uint64(64 - HASH_BITS)
                np.add.at(counts, (short % np.uint64(BUCKETS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    with frugal(rows.sparkSession):
        for bucket, total in rows.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
            counts[bucket] = total
    return counts


def similar_groups(rows: DataFrame, percent: int = 80, n: int = 5, text_col: str = "text",
                   key_col: str = "doc_id") -> DataFrame:
    """Documents linked by similar texts: (key_col, n_shingles, component_id), one row for each row.

    Words are separated by ASCII white space, A-Z count as a-z. Two documents are linked if their sets of distinct word
    n-grams have a Jaccard similarity of at least `percent` / 100; `component_id` is the smallest key that links lead
    to. A text of fewer than n words is one n-gram; null texts and texts without words are linked with nothing. Keys
    are whole numbers; rows with a null key get a null component. Other columns are ignored.

    Equal sets are joined first. Every other document offers a prefix of its rarest n-grams, the longer the more
    candidates it is expected to meet, and a pair is only checked if it shares as many of them as the prefix was
    lengthened by. Documents that share many form families, inside which only differences to the head are compared, so
    large groups of copies aren't paired out; candidates from different families are compared in full.
    """
    folder = work_dir(rows.sparkSession, "similar-groups")
    source = rows.select(F.col(key_col).cast("long").alias("doc"),
                         F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    classes, partners = frequency_classes(count_ngrams(source, n))

    def describe(batches):
        for batch in small_batches(batches):
            out = []
            for hashes in ngram_hashes(batch.column(1).to_pylist(), n):
                tokens = tokens_of(hashes, classes)
                if not len(tokens):
                    out.append((0, 0, 0, 0, None))
                    continue
                asked = matches_to_ask(tokens, partners, percent)
                length = len(tokens) - least_overlap(len(tokens), percent) + asked
                out.append((len(tokens), asked, int(tokens.sum()), int(mixed(tokens.view(np.uint64)).sum().view(np.int64)),
                            tokens[:length]))
            size, asked, one, two, prefix = zip(*out) if out else [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(size, pa.int64()), pa.array(asked, pa.int32()), pa.array(one, pa.int64()),
                 pa.array(two, pa.int64()), pa.array(prefix, pa.list_(pa.int64()))],
                names=["doc", "size", "asked", "one", "two", "prefix"])

    described = stored(source.mapInArrow(
        describe, "doc long, size long, asked int, one long, two long, prefix array<long>"), f"{folder}/described")
    sets = described.where("size > 0 and doc is not null").groupBy("size", "one", "two").agg(
        F.min("doc").alias("doc"), F.first("asked").alias("asked"), F.first("prefix").alias("prefix"))
    offers = sets.select("doc", F.explode("prefix").alias("token"))
    shared = offers.groupBy("token").agg(F.count("*").alias("n"), F.min("doc").alias("hub")).where("n > 1")
    meetings = stored(offers.join(shared.select("token", "hub"), "token"), f"{folder}/meetings")

    size_and_asked = sets.select("doc", "size", "asked")
    nearest = (meetings.where("doc != hub").groupBy("doc", "hub").agg(F.count("*").alias("n"))
               .groupBy("doc").agg(F.max(F.struct("n", F.negative("hub").alias("hub"))).alias("best"))
               .join(size_and_asked, "doc").where("2 * best.n >= asked")
               .select(F.col("doc").alias("a"), F.negative("best.hub").alias("b")))
    families = connected_components(nearest).withColumnRenamed("component", "family")
    members = stored(family_members(source, families, classes, percent, n), f"{folder}/members")
    links = stored(links_in_families(members, percent), f"{folder}/family-links")

    met = meetings.select("token", "doc").join(size_and_asked, "doc").join(
        members.select(F.col("node").alias("doc"), "family"), "doc", "left").withColumn("family", F.coalesce("family", "doc"))
    across = (met.groupBy("token").agg(F.min("family").alias("low"), F.max("family").alias("high"))
              .where("low < high").select("token"))
    offered = stored(met.join(across, "token"), f"{folder}/offered")
    other = offered.select("token", *[F.col(c).alias(f"{c}_b") for c in ("doc", "size", "asked", "family")])
    candidates = (offered.join(other, "token")
                  .where((F.col("family") != F.col("family_b"))
                         & ((F.col("size") < F.col("size_b"))
                            | (F.col("size") == F.col("size_b")) & (F.col("doc") < F.col("doc_b")))
                         & (F.col("size") * 100 >= F.col("size_b") * percent))
                  .groupBy("doc", "doc_b").agg(F.count("*").alias("n"), F.first(F.least("asked", "asked_b")).alias("asked"))
                  .where("n >= asked").select(F.col("doc").alias("a"), F.col("doc_b").alias("b")))
    candidates = stored(candidates, f"{folder}/candidates")
    across_links = stored(links_of_pairs(source, candidates, classes, percent, n), f"{folder}/across-links")
    group = connected_components(links.union(across_links))

    same = ["size", "one", "two"]
    first = sets.select(*same, F.col("doc").alias("node")).join(group, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component"))
    return described.join(first, same, "left").select(
        F.col("doc").alias(key_col), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.when(F.col("doc").isNotNull(), F.col("component"))).otherwise(F.col("doc"))
        .alias("component_id"))


def token_sets(source: DataFrame, needed: DataFrame, classes: np.ndarray, n: int) -> DataFrame:
    """All n-grams of the documents in `needed` (doc): (doc, tokens). A bit per document spares most others the work."""
    bit = F.pmod(F.xxhash64("doc"), F.lit(MARKS))
    marks = np.zeros(MARKS // 8, np.uint8)
    width = 4096
    for bucket, bits in (needed.groupBy(F.bitmap_bucket_number(bit + 1)).agg(F.bitmap_construct_agg(
            F.bitmap_bit_position(bit + 1))).collect()):
        marks[(bucket - 1) * width:bucket * width] = np.frombuffer(bits, np.uint8)

    def collect_sets(batches):
        for batch in small_batches(batches):
            at = batch.column(2).to_numpy()
            wanted = np.flatnonzero(marks[at >> 3] >> (at & 7).astype(np.uint8) & 1)
            batch = batch.take(pa.array(wanted))
            sets = [tokens_of(h, classes) for h in ngram_hashes(batch.column(1).to_pylist(), n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.list_(pa.int64()))],
                                             names=["doc", "tokens"])

    return (source.where("doc is not null").withColumn("bit", bit)
            .mapInArrow(collect_sets, "doc long, tokens array<long>").join(needed, "doc", "left_semi"))


def links_of_pairs(source: DataFrame, pairs: DataFrame, classes: np.ndarray, percent: int, n: int) -> DataFrame:
    """Those of the pairs (a, b) whose sets of n-grams are similar enough, compared in full."""
    tokens = token_sets(source, pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), classes, n)
    both = (pairs.join(tokens.select(F.col("doc").alias("a"), F.col("tokens").alias("tokens_a")), "a")
            .join(tokens.select(F.col("doc").alias("b"), F.col("tokens").alias("tokens_b")), "b"))
    common = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(common * 100 >= (F.size("tokens_a") + F.size("tokens_b") - common) * percent).select("a", "b")


def family_members(source: DataFrame, families: DataFrame, classes: np.ndarray, percent: int, n: int) -> DataFrame:
    """Members of families (node, family) by their difference to the document that names the family, its head.

    `difference` holds the n-grams that only one of both has, and `excess` is high * |difference| - low * |member|, with
    low = 100 - percent and high = 100 + percent. Documents that have less than about a third in common with the head are left out.
    """
    needed = families.select(F.explode(F.array("node", "family")).alias("doc")).distinct()
    tokens = token_sets(source, needed, classes, n)
    both = (families.join(tokens.withColumnRenamed("doc", "node"), "node")
            .join(tokens.select(F.col("doc").alias("family"), F.col("tokens").alias("head")), "family"))
    return both.select(
        "node", "family", F.size("tokens").alias("size"), F.size("head").alias("head_size"),
        F.array_sort(F.concat(F.array_except("tokens", "head"), F.array_except("head", "tokens"))).alias("difference")
    ).where(F.size("difference") < F.greatest("size", "head_size")).withColumn(
        "excess", F.size("difference") * (100 + percent) - F.col("size") * (100 - percent))


def links_in_families(members: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect all similar documents of each family, without pairing it out.

    Two sets x and y of a family with the head h are similar if their differences to it share at least
    (excess(x) + excess(y)) / (2 * high) n-grams. Members similar to the head have an excess of low * |h| at most and are
    linked through it. Any other link has an end with a greater excess, so the differences must share much, and a
    short prefix of their rarest n-grams tells which pairs can.
    """
    low, high = 100 - percent, 100 + percent
    room = F.col("head_size") * low
    near_head = F.col("excess") <= room

    def prefix(least_shared) -> Column:
        length = F.size("difference") - F.greatest(F.lit(1), F.ceil(least_shared / (2 * high))).cast("int") + 1
        return F.explode(F.slice("difference", 1, F.greatest(F.lit(0), length)))

    far = members.where(~near_head).select("family", F.col("node").alias("a"), prefix(F.col("excess") - room).alias("token"))
    every = members.select("family", F.col("node").alias("b"), prefix(F.col("excess") + room + 1).alias("token"))
    pairs = far.join(every, ["family", "token"]).where("a != b").select("a", "b").distinct()
    facts = members.select("node", "difference", "excess")
    shared = F.size(F.array_intersect("difference_a", "difference_b"))
    close = (pairs.join(facts.toDF("a", "difference_a", "excess_a"), "a")
             .join(facts.toDF("b", "difference_b", "excess_b"), "b")
             .where(shared * (2 * high) >= F.col("excess_a") + F.col("excess_b")))
    return members.where(near_head).select(F.col("node").alias("a"), F.col("family").alias("b")).union(close.select("a", "b"))
