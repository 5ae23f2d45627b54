"""Text jobs over the tables of a folder. Each returns a digest of what its operator makes of every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.exact_topk import top_inner_products
from tablelearn.llm.html_text import extract_main_text
from tablelearn.llm.language_id import fit_languages, identify_languages
from tablelearn.llm.ngram_join import similar_groups
from tablelearn.llm.secret_scan import scan_secrets
from tablelearn.llm.sentencepiece_codec import encode_texts
from tablelearn.llm.sequence_packing import pack_pieces, token_pieces
from tablelearn.llm.shard_shuffle import shuffle_into_shards
from tablelearn.llm.toxic_spans import fit_toxicity, score_toxicity
from tablelearn.llm.warc_archive import archive_pages, read_records


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def sentencepiece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and hash of each document's SentencePiece ids, and hash of the text they decode to."""
    return encode_texts(table(spark, sf_dir, "documents")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("*", F.char_length("text").cast("long").alias("n_chars"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document by kind, and where they stand."""
    found = scan_secrets(table(spark, sf_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.regexp_count("base_spans", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2("base_spans", 256).alias("base_sha256"), "spans")


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Shard and place of every document after a uniform shuffle into eight shards with equal numbers of rows."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rows = table(spark, sf_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(rows, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors with the largest inner product for every fiftieth embedding, in steps of 1/256."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    vectors = table(spark, sf_dir, "embeddings").where(finite).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return top_inner_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def document_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sequence and place of every piece of every document, packed into sequences of 4096 tokens."""
    pieces = token_pieces(table(spark, sf_dir, "documents"), capacity=4096).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(pieces, capacity=4096)


def linked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return similar_groups(table(spark, sf_dir, "documents"), percent=80, n=5)


def held_out(doc_id: str = "doc_id") -> Column:
    """Marks a fifth of the documents, whose labels no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(documents: DataFrame, labels: DataFrame):
    """Toxicity model from the labelled documents that aren't held out."""
    return fit_toxicity(documents, labels.where(~held_out()))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document, with the stretches of text that it comes from."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, toxicity_model(documents, table(spark, sf_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "toxic_spans")


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages as WARC records and describes the records as they are read back."""
    return read_records(archive_pages(table(spark, sf_dir, "pages"))).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    documents = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(documents.where(~is_held_out))
    return identify_languages(documents.select("doc_id", "text", is_held_out.alias("held_out")), model).drop("text")
