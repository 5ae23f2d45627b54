"""Streaming intake jobs: listings, lab samples and glyph images read as streams.

Each job reads a Parquet folder as a stream with the schema declared up front, keeps
its state (seen keys, running counts) in the checkpoint, and writes to sinks that are
exactly-once under restarts: file sinks commit through their metadata log, and the
counts sink is rewritten whole by each micro-batch, so a replayed batch writes the same
table again. Nothing is dropped for lateness: there is no watermark, so deduplication
state keeps every key it has seen (spread over the state-store partitions; a cluster
should use the RocksDB provider so it can outgrow memory).

`run_*` functions process everything available (`Trigger.AvailableNow`) and return
when done; calling them again with the same folders resumes from the checkpoint and
only processes new files.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablelearn.operators import features as fe
from tablelearn.plans.glyphs import with_status
from tablelearn.session import work_dir
from tablelearn.sources.tables import table_path


@dataclass(frozen=True)
class StreamFolders:
    """Sink, quarantine and checkpoint folders of one streaming job."""

    root: str

    @property
    def sink(self) -> str:
        return os.path.join(self.root, "sink")

    @property
    def quarantine(self) -> str:
        return os.path.join(self.root, "quarantine")

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


def read_stream(spark: SparkSession, source: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files as a stream with a declared schema; `files_per_batch` bounds a micro-batch.

    `source` is a folder whose files arrive over time, or one Parquet file, which is
    then read as the only matching file of its folder.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if os.path.isfile(source):
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    return reader.parquet(source)


def _run_append(df: DataFrame, path: str, checkpoint: str, name: str) -> None:
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("path", path).option("checkpointLocation", checkpoint)
             .queryName(name).trigger(availableNow=True).start())
    query.awaitTermination()


def _folders(spark: SparkSession, job: str, root: str | None) -> StreamFolders:
    return StreamFolders(root or work_dir(spark, job))


# Listings ---------------------------------------------------------------------------

LISTING_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("agency_id", T.LongType()),
    T.StructField("listed_at", T.TimestampNTZType()),
    T.StructField("scraped_at", T.TimestampNTZType()),
    T.StructField("precio", T.DoubleType()),
    T.StructField("tipo", T.StringType()),
    T.StructField("area", T.DoubleType()),
    T.StructField("metros_cubiertos", T.DoubleType()),
    T.StructField("unidades", T.StringType()),
    T.StructField("ambientes", T.IntegerType()),
    T.StructField("pisos", T.DoubleType()),
    T.StructField("pileta", T.BooleanType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("edad", T.DoubleType()),
    T.StructField("descripcion", T.StringType()),
])


def price_problem(precio: F.Column) -> F.Column:
    """'missing_price' (null or NaN), 'non_positive_price' (<= 0), else null."""
    return (F.when(precio.isNull() | F.isnan(precio), F.lit("missing_price"))
            .when(precio <= 0, F.lit("non_positive_price")))


def run_listing_intake(spark: SparkSession, source: str, root: str) -> StreamFolders:
    """Stream listing scrapes from `source` into clean and quarantine sinks under `root`.

    Rows sharing (listing_id, scraped_at) are copies of one scrape, so deduplicating on
    that key drops exact repeats, also across micro-batches. Clean rows carry the area
    in m2 and the trimmed lower-case type; rejected rows keep all columns plus `reason`.
    """
    folders = StreamFolders(root)
    stream = read_stream(spark, source, LISTING_SCHEMA).dropDuplicates(["listing_id", "scraped_at"])
    checked = stream.withColumn("reason", price_problem(F.col("precio")))
    clean = checked.where(F.col("reason").isNull()).select(
        "listing_id", "scraped_at",
        fe.normalize_text("tipo").alias("tipo"),
        fe.convert_units("area", "unidades").alias("area_m2"),
        "precio", "ambientes", "pisos", "edad", "pileta")
    _run_append(clean, folders.sink, folders.checkpoint("clean"), "listing_intake_clean")
    _run_append(checked.where(F.col("reason").isNotNull()), folders.quarantine,
                folders.checkpoint("quarantine"), "listing_intake_quarantine")
    return folders


def stream_listing_intake(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Clean listings appended by the streaming intake over the houses table."""
    folders = run_listing_intake(spark, table_path(data_dir, "houses"), _folders(spark, "listing_intake", root).root)
    return spark.read.parquet(folders.sink)


# Lab samples ------------------------------------------------------------------------

CELL_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("collected_at", T.TimestampNTZType()),
    T.StructField("Diagnosis", T.DoubleType()),
])


def run_cell_daily_counts(spark: SparkSession, source: str, root: str) -> StreamFolders:
    """Distinct samples per collection day and diagnosis, kept current by a stream.

    Rows sharing sample_id are copies, so the stream deduplicates on sample_id and
    then counts per (day, Diagnosis). The aggregation runs in complete mode and each
    micro-batch rewrites the whole counts table (its size is days x classes, not rows),
    so late rows update their own day and a replayed batch writes the same table.
    """
    folders = StreamFolders(root)
    counts = (read_stream(spark, source, CELL_SCHEMA).dropDuplicates(["sample_id"])
              .groupBy(F.to_date("collected_at").alias("day"), "Diagnosis")
              .agg(F.count(F.lit(1)).alias("n_samples")))

    def write_counts(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(folders.sink)

    query = (counts.writeStream.outputMode("complete").foreachBatch(write_counts)
             .option("checkpointLocation", folders.checkpoint("counts"))
             .queryName("cell_daily_counts").trigger(availableNow=True).start())
    query.awaitTermination()
    return folders


def stream_cell_daily_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Distinct lab samples per collection day and diagnosis, from the streaming count."""
    folders = run_cell_daily_counts(spark, table_path(data_dir, "cells"), _folders(spark, "cell_daily_counts", root).root)
    return spark.read.parquet(folders.sink).select("day", "Diagnosis", F.col("n_samples").cast("bigint"))


# Glyph images -----------------------------------------------------------------------

GLYPH_SCHEMA = T.StructType([
    T.StructField("image_id", T.LongType()),
    T.StructField("writer_id", T.LongType()),
    T.StructField("captured_at", T.TimestampNTZType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.FloatType())),
])


def run_glyph_validation(spark: SparkSession, source: str, root: str) -> StreamFolders:
    """Stream glyph images into a sink of valid images and a quarantine of malformed ones.

    Rows sharing image_id are copies, so deduplicating on image_id (state kept across
    micro-batches, no watermark) means a repeat never yields a second row, however late.
    The quarantine keeps the image columns plus the validation `status` and `n_values`.
    """
    folders = StreamFolders(root)
    checked = with_status(read_stream(spark, source, GLYPH_SCHEMA).dropDuplicates(["image_id"]))
    _run_append(checked.where(F.col("status") == "valid").select(*GLYPH_SCHEMA.names),
                folders.sink, folders.checkpoint("valid"), "glyph_validation_valid")
    _run_append(checked.where(F.col("status") != "valid"), folders.quarantine,
                folders.checkpoint("quarantine"), "glyph_validation_quarantine")
    return folders


def stream_glyph_validation(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Valid glyph images appended by the streaming validation over the glyphs table."""
    folders = run_glyph_validation(spark, table_path(data_dir, "glyphs"), _folders(spark, "glyph_validation", root).root)
    return spark.read.parquet(folders.sink)
