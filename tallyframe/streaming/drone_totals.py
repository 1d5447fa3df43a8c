"""Quarterly drone totals per series, kept current from reports read as a stream.

A report or a re-sent copy of one may come at any time, however late. De-duplication
keys on report_id with no watermark, so that lateness never drops a report; the ids seen
are kept in RocksDB state, on disk rather than in executor memory. Late observations
update their past quarter.

The running totals live in Spark's state store (checkpointed); each micro-batch emits
the quarters it changed (update mode), and the sink upserts them into a snapshot of the
totals table. The totals table has one row per series and quarter, so rewriting it per
batch is cheap at any input size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.periods import quarter_label, quarter_start
from tallyframe.session import work_dir
from tallyframe.streaming.snapshots import latest_snapshot, read_latest, snapshot_path, start_with_disk_state

DRONE_SCHEMA = ("report_id bigint, series string, observed_on date, reported_at timestamp, "
                "sector string, value bigint, source string")
TOTALS_SCHEMA = "series string, period_start date, total bigint, reports bigint"
KEYS = ["series", "period_start"]


def quarter_totals_stream(reports: DataFrame) -> DataFrame:
    """Streaming per-(series, quarter) totals over de-duplicated reports."""
    deduped = reports.dropDuplicates(["report_id"])
    return (deduped.groupBy(F.col("series"), quarter_start(F.col("observed_on")).alias("period_start"))
            .agg(F.sum("value").cast("bigint").alias("total"),
                 F.count(F.lit(1)).alias("reports")))


def _upsert_sink(root: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_path = latest_snapshot(spark, root, before=batch_id)
        changed = batch.select("series", "period_start", "total", "reports")
        if prev_path is None:
            merged = changed
        else:
            prev = spark.read.schema(TOTALS_SCHEMA).parquet(prev_path)
            merged = prev.join(changed.select(*KEYS), KEYS, "left_anti").unionByName(changed)
        merged.coalesce(1).write.mode("overwrite").parquet(snapshot_path(root, batch_id))
    return sink


def start_drone_totals(spark: SparkSession, source: str, out_dir: str, glob: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (or resume) the stream from Parquet files under ``source``; returns the
    StreamingQuery. ``out_dir`` holds the checkpoint and the totals snapshots."""
    reader = spark.readStream.schema(DRONE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    totals = quarter_totals_stream(reader.parquet(source))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(_upsert_sink(f"{out_dir}/totals")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_disk_state(writer)


def current_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest published totals, labelled by quarter."""
    snap = read_latest(spark, f"{out_dir}/totals", TOTALS_SCHEMA)
    return snap.select("series", quarter_label(F.col("period_start")).alias("period"),
                       "period_start", "total", "reports")


def drone_reports_stream_totals(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Consume the whole report log as a stream and return the final quarter totals."""
    out_dir = out_dir or work_dir(spark, "drone_reports_stream_totals")
    query = start_drone_totals(spark, folder, out_dir, glob="drone_reports.parquet")
    query.awaitTermination()
    return current_totals(spark, out_dir)
