"""Streams stopped half way and resumed with more input must equal the batch jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import odd_dir, sf_dir
from oracle import normalise, spark_rows
from tallyframe.plans import drones, students
from tallyframe.streaming import drone_totals, student_table


def parts(spark, folder, name, count):
    """The table's rows in file order, cut into ``count`` parts."""
    rows = spark.read.parquet(f"{folder}/{name}.parquet").coalesce(1).withColumn("_i", F.monotonically_increasing_id())
    total = rows.count()
    return [rows.where((F.col("_i") >= k * total // count) & (F.col("_i") < (k + 1) * total // count)).drop("_i").coalesce(1)
            for k in range(count)]


def write(part, path):
    part.write.mode("append").parquet(path)


@pytest.mark.parametrize("folder", [odd_dir(), sf_dir("0.01")], ids=["odd", "sf0.01"])
def test_drone_totals_count_every_report_once(spark, tmp_path, folder):
    source, out = str(tmp_path / "source"), str(tmp_path / "out")
    for k, part in enumerate(parts(spark, folder, "drone_reports", 4)):
        write(part, source)
        if k in (1, 3):
            drone_totals.start_drone_totals(spark, source, out, max_files_per_trigger=1).awaitTermination()
    found = drone_totals.current_totals(spark, out)
    batch = drones.drone_period_totals(spark, folder).where("grain = 'quarter'")
    columns = ["series", "period_start", "total"]
    assert normalise(spark_rows(found.select(columns))) == normalise(spark_rows(batch.select(columns)))
    reports = spark.read.parquet(f"{folder}/drone_reports.parquet").select("report_id").distinct().count()
    assert found.agg(F.sum("reports")).first()[0] == reports


def test_student_stream_equals_the_batch_job(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(student_table, "BUCKET_KEYS", 300)
    folder, source, out = sf_dir("0.01"), str(tmp_path / "source"), str(tmp_path / "out")
    for k, part in enumerate(parts(spark, folder, "student_requests", 4)):
        write(part, source)
        if k in (1, 3):
            student_table.start_student_stream(spark, source, folder, out, max_files_per_trigger=1).awaitTermination()
    found = student_table.current_students(spark, out, folder)
    assert normalise(spark_rows(found)) == normalise(spark_rows(students.student_requests_apply(spark, folder)))


def test_requests_later_than_promised_are_set_aside(spark, tmp_path):
    """The requests are made up for this test."""
    source, out, start = str(tmp_path / "source"), str(tmp_path / "out"), dt.datetime(2025, 3, 10)
    body = '{"name": "a", "enrollment_date": "2024-09-01"}'
    for k, days in enumerate([0, -3, -4]):
        row = (k, start + dt.timedelta(days=days), "POST", "/api/students", body)
        write(spark.createDataFrame([row], student_table.REQUEST_SCHEMA).coalesce(1), source)
        student_table.start_student_stream(spark, source, sf_dir("0.001"), out).awaitTermination()
    added = (student_table.current_students(spark, out, sf_dir("0.001")).count()
             - spark.read.parquet(f"{sf_dir('0.001')}/students.parquet").count())
    quarantined = spark.read.parquet(f"{out}/state/snap_*/quarantine").collect()
    assert added == 2 and [(r["request_id"], r["reason"]) for r in quarantined] == [(2, "arrived after its time was applied")]
