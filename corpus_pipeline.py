"""Prepares a corpus for training: drops toxic and repeated documents, blanks secrets, and packs what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.ngram_join import similar_groups
from tablelearn.llm.queries import table, toxicity_model
from tablelearn.llm.secret_scan import blank_secrets
from tablelearn.llm.sequence_packing import pack_pieces, token_pieces
from tablelearn.llm.storage import stored
from tablelearn.llm.toxic_spans import score_toxicity
from tablelearn.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents with a toxicity score under 0.5."""
    model = toxicity_model(docs, table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).where("score < 0.5").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of similar ones.

    Rows that share a doc_id are compared like other documents; of similar ones, that with the smallest hash stays. Rows
    without a doc_id come after all others. Rows that are equal in every column become one.
    """
    row_hash = F.xxhash64(*docs.columns)
    shared = docs.groupBy(F.col("doc_id").alias("shared_id")).agg(
        F.count("*").alias("n_rows"), F.min(row_hash).alias("first_hash")).where("n_rows > 1 or shared_id is null")
    shared = stored(shared, f"{work_dir(spark, 'shared-ids')}/rows")
    late_key = F.shiftrightunsigned(row_hash, 2).bitwiseOR(F.lit(1 << 62))
    is_first = F.col("n_rows").isNull() | F.col("shared_id").isNotNull() & (row_hash == F.col("first_hash"))
    keyed = docs.join(shared, F.col("doc_id").eqNullSafe(F.col("shared_id")), "left").withColumn(
        "row_key", F.when(is_first, F.col("doc_id").cast("long")).otherwise(late_key))
    groups = similar_groups(keyed, percent=80, n=5, key_col="row_key")
    copies = groups.where("component_id != row_key").select("row_key")
    once = keyed.where("n_rows is null").union(keyed.where("n_rows is not null").dropDuplicates(["row_key"]))
    return once.join(copies, "row_key", "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blanks passwords, keys and tokens in the texts."""
    return blank_secrets(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into sequences of 4096 tokens.

    Returns the pieces with their `ids` (little-endian unsigned 32-bit numbers); those of a sequence, joined by offset, are
    ready for training. Null and empty texts are a piece with the end id alone.
    """
    return pack_pieces(token_pieces(docs, capacity=4096), capacity=4096)


STAGES = [("toxicity", drop_toxic), ("near copies", drop_near_copies), ("secrets", remove_secrets), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents; each stage's result is written to the shared folder and read again."""
    folder = work_dir(spark, "corpus")
    docs = table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        path = f"{folder}/{i}-{name.replace(' ', '-')}"
        docs = stored(stage(spark, docs, sf_dir), path)
    return docs
