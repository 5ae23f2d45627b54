"""Streaming intake: exact results over files that arrive in several runs.

Each test writes a first file, runs the job, adds a later file (with repeats of earlier
rows and late rows), runs the job again on the same folders, and compares the sinks with
what a batch computation over all rows gives. The rows are made up for the tests.
"""

from datetime import date, datetime

from tablelearn.streaming import intake

GLYPH_OK = [0.0] * 783 + [255.0]


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def _listing(listing_id, day, precio, tipo="Casa ", area=100.0, unidades="m2"):
    ts = datetime(2024, 1, day, 12, 0, 0)
    return (listing_id, 7, ts, ts, precio, tipo, area, None, unidades, 3, 1.0, False, 0.0, 0.0, 5.0, "x")


def test_listing_intake_resumes_without_repeats(spark, tmp_path):
    source, root = tmp_path / "in", str(tmp_path / "job")
    first = [_listing(1, 5, 100.0), _listing(2, 5, None), _listing(3, 6, 50.0, "  DEPTO", 1000.0, "sqft")]
    _write(spark, first, intake.LISTING_SCHEMA, source)
    intake.run_listing_intake(spark, str(source), root)
    # a repeat of listing 1, a late scrape of listing 4, and a negative price
    second = [_listing(1, 5, 100.0), _listing(4, 1, 70.0, None), _listing(5, 9, -3.0)]
    _write(spark, second, intake.LISTING_SCHEMA, source)
    folders = intake.run_listing_intake(spark, str(source), root)

    clean = {r.listing_id: r for r in spark.read.parquet(folders.sink).collect()}
    assert sorted(clean) == [1, 3, 4]
    assert clean[3].tipo == "depto" and abs(clean[3].area_m2 - 92.903) < 1e-9
    assert clean[1].tipo == "casa" and clean[4].tipo is None
    reasons = {r.listing_id: r.reason for r in spark.read.parquet(folders.quarantine).collect()}
    assert reasons == {2: "missing_price", 5: "non_positive_price"}


def test_cell_daily_counts_take_late_rows(spark, tmp_path):
    schema = "sample_id bigint, collected_at timestamp_ntz, Diagnosis double"
    source, root = tmp_path / "in", str(tmp_path / "job")
    _write(spark, [(1, datetime(2024, 3, 2, 8), 1.0), (2, datetime(2024, 3, 2, 23, 59), 1.0),
                   (3, datetime(2024, 3, 3, 0, 1), 0.0)], schema, source)
    intake.run_cell_daily_counts(spark, str(source), root)
    # repeat of sample 2, and a late sample for the first day
    _write(spark, [(2, datetime(2024, 3, 2, 23, 59), 1.0), (4, datetime(2024, 3, 2, 1), 0.0)], schema, source)
    folders = intake.run_cell_daily_counts(spark, str(source), root)

    got = {(r.day, r.Diagnosis): r.n_samples for r in spark.read.parquet(folders.sink).collect()}
    assert got == {(date(2024, 3, 2), 1.0): 2, (date(2024, 3, 2), 0.0): 1, (date(2024, 3, 3), 0.0): 1}


def test_glyph_validation_keeps_one_row_per_image(spark, tmp_path):
    source, root = tmp_path / "in", str(tmp_path / "job")
    ts = datetime(2024, 2, 1)
    _write(spark, [(1, 9, ts, 3, GLYPH_OK), (2, 9, ts, 4, [1.0, 2.0]), (3, 9, ts, 5, None)],
           intake.GLYPH_SCHEMA, source)
    intake.run_glyph_validation(spark, str(source), root)
    bad = GLYPH_OK[:-1] + [256.0]
    _write(spark, [(1, 9, ts, 3, GLYPH_OK), (4, 9, datetime(2023, 1, 1), 6, GLYPH_OK), (5, 9, ts, 7, bad)],
           intake.GLYPH_SCHEMA, source)
    folders = intake.run_glyph_validation(spark, str(source), root)

    valid = sorted(r.image_id for r in spark.read.parquet(folders.sink).collect())
    assert valid == [1, 4]
    status = {r.image_id: r.status for r in spark.read.parquet(folders.quarantine).collect()}
    assert status == {2: "wrong_length", 3: "null_pixels", 5: "out_of_range"}
