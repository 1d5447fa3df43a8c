"""The student table kept current from the request log read as a stream.

Requests must take effect in (received_at, request_id) order, but a request may arrive
up to ``lateness`` after later-stamped ones, and copies of a request may arrive again.
Each micro-batch therefore:

1. drops copies by request_id, however late they come (the ids seen are RocksDB state);
2. adds the batch to the pending requests, except those that come later than promised,
   after their time was applied: these go to the quarantine with that reason;
3. applies, in order, the pending requests stamped before (latest stamp seen -
   lateness): nothing that can still arrive sorts before them, so their keys and
   delete outcomes are final;
4. publishes a snapshot (the table's changed buckets, pending requests, quarantined
   requests, the highest key assigned and the latest stamp seen) as ``snap_<batch id>``.

The table is kept in buckets of consecutive keys. New students fall into the last ones,
so a batch rewrites these and the buckets its deletes name.

A replayed batch rebuilds the same snapshot from the same predecessor, so a restart
neither loses nor repeats a request. Reading the table applies the still-pending
requests on top of the latest snapshot, which is the table once the whole log is in.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.students import STUDENT_COLS, apply_requests, delete_targets, max_key, rejected_requests, students
from tallyframe.session import read_text, work_dir, write_text
from tallyframe.streaming.snapshots import latest_snapshot, read_buckets, snapshot_path, start_with_disk_state, write_buckets

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, method string, path string, body string"
TABLE_SCHEMA = "student_id bigint, name string, enrollment_date date"
QUARANTINE_SCHEMA = REQUEST_SCHEMA + ", reason string"


#: Consecutive keys per bucket; a stream's snapshots must all have the same.
BUCKET_KEYS = 100_000


def _bucket(key: str) -> Column:
    return F.floor(F.col(key) / BUCKET_KEYS).cast("int")


def _read_state(spark: SparkSession, snap: str | None, initial: DataFrame) -> tuple[DataFrame, int, dt.datetime | None]:
    """(pending requests, highest key, latest stamp)."""
    if snap is None:
        return spark.createDataFrame([], REQUEST_SCHEMA), max_key(initial), None
    meta = json.loads(read_text(spark, f"{snap}/meta.json"))
    seen = dt.datetime.fromisoformat(meta["max_seen"]) if meta["max_seen"] else None
    return spark.read.schema(REQUEST_SCHEMA).parquet(f"{snap}/pending"), meta["high_water_mark"], seen


def _changed_buckets(release: DataFrame, high: int) -> set[int]:
    """Buckets of the existing keys that the requests delete and of those they may add."""
    adds = release.where("method = 'POST'").count()
    named = delete_targets(release).where(F.col("target") <= high + adds).select(_bucket("target")).distinct().collect()
    return {row[0] for row in named} | set(range((high + 1) // BUCKET_KEYS, (high + adds) // BUCKET_KEYS + 1))


def _sink(root: str, initial_folder: str, lateness: dt.timedelta):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_snapshot(spark, root, before=batch_id)
        initial = students(spark, initial_folder)
        pending, hwm, seen = _read_state(spark, previous, initial)
        applied = None if seen is None else F.lit(seen - lateness).cast("timestamp")
        batch = batch.select("request_id", "received_at", "method", "path", "body").persist()
        overdue = batch.where(F.lit(False) if applied is None else F.col("received_at") < applied)
        batch_max = batch.agg(F.max("received_at")).first()[0]
        if batch_max is not None and (seen is None or batch_max > seen):
            seen = batch_max
        in_time = batch if applied is None else batch.where(F.col("received_at") >= applied)
        everything = pending.unionByName(in_time)
        if seen is None:
            release, keep = everything.limit(0), everything
        else:
            cutoff = F.lit(seen - lateness).cast("timestamp")
            release = everything.where(F.col("received_at") < cutoff)
            keep = everything.where(F.col("received_at") >= cutoff)
        changed = _changed_buckets(release, hwm)
        table = read_buckets(spark, previous, TABLE_SCHEMA, changed) if previous else initial
        new_table, added = apply_requests(table, release, hwm)
        out = snapshot_path(root, batch_id)
        write_buckets(new_table.withColumn("bucket", _bucket("student_id")), out, previous, changed)
        keep.write.mode("overwrite").parquet(f"{out}/pending")
        late = overdue.withColumn("reason", F.lit("arrived after its time was applied"))
        rejected_requests(release).unionByName(late).write.mode("overwrite").parquet(f"{out}/quarantine")
        high = added.agg(F.max("student_id")).first()[0]
        meta = {"high_water_mark": max(hwm, high or 0), "max_seen": seen.isoformat() if seen else None}
        write_text(spark, f"{out}/meta.json", json.dumps(meta))
        write_text(spark, f"{out}/_SUCCESS", "")
        batch.unpersist()
    return sink


def start_student_stream(spark: SparkSession, source: str, initial_folder: str, out_dir: str,
                         glob: str | None = None, max_files_per_trigger: int | None = None,
                         lateness: dt.timedelta = dt.timedelta(days=3), available_now: bool = True):
    """Start or resume the stream over Parquet request files under ``source``; the
    initial table is ``students`` in ``initial_folder``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deduped = reader.parquet(source).dropDuplicates(["request_id"])
    writer = (deduped.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(_sink(f"{out_dir}/state", initial_folder, lateness)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return start_with_disk_state(writer)


def current_students(spark: SparkSession, out_dir: str, initial_folder: str) -> DataFrame:
    """The table with every consumed request applied (pending ones included)."""
    snap = latest_snapshot(spark, f"{out_dir}/state")
    initial = students(spark, initial_folder)
    pending, hwm, _ = _read_state(spark, snap, initial)
    table = read_buckets(spark, snap, TABLE_SCHEMA) if snap else initial
    final, _ = apply_requests(table, pending, hwm)
    return final.select(*STUDENT_COLS)


def student_requests_stream(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Consume the whole request log as a stream and return the resulting table."""
    out_dir = out_dir or work_dir(spark, "student_requests_stream")
    query = start_student_stream(spark, folder, folder, out_dir, glob="student_requests.parquet")
    query.awaitTermination()
    return current_students(spark, out_dir, folder)
