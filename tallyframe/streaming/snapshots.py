"""Snapshot folders written by streaming sinks.

A sink writes the table it maintains as a new folder ``snap_<batch id>`` per
micro-batch, built from the latest earlier snapshot. Re-running a batch after a restart
rebuilds the same folder from the same predecessor, so a replay neither loses nor
repeats input, and readers only ever open complete snapshots (marked by _SUCCESS).

A table that grows with the input is kept in buckets. A batch writes only the buckets it
changes; ``buckets.json`` says for every bucket which snapshot holds its newest rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyframe.session import list_names, path_exists, read_text, write_text

PREFIX = "snap_"
STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_with_disk_state(writer: DataStreamWriter) -> StreamingQuery:
    """Start a stream whose state lives in RocksDB; the session's own setting is put back."""
    conf = SparkSession.active().conf
    before = conf.get(STATE_PROVIDER)
    conf.set(STATE_PROVIDER, ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.set(STATE_PROVIDER, before)


def snapshot_path(root: str, batch_id: int) -> str:
    return f"{root}/{PREFIX}{batch_id:012d}"


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> str | None:
    """Path of the newest complete snapshot (optionally older than batch ``before``)."""
    ids = []
    for name in list_names(spark, root):
        if name.startswith(PREFIX):
            bid = int(name[len(PREFIX):])
            if before is None or bid < before:
                ids.append(bid)
    for bid in sorted(ids, reverse=True):
        path = snapshot_path(root, bid)
        if path_exists(spark, f"{path}/_SUCCESS"):
            return path
    return None


def read_latest(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The newest complete snapshot, or an empty table of ``schema``."""
    path = latest_snapshot(spark, root)
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _bucket_places(spark: SparkSession, snap: str | None) -> dict[int, str]:
    places = json.loads(read_text(spark, f"{snap}/buckets.json")) if snap else {}
    return {int(bucket): name for bucket, name in places.items()}


def read_buckets(spark: SparkSession, snap: str | None, schema: str, only: set[int] | None = None) -> DataFrame:
    """The bucketed table as of snapshot ``snap`` (none: empty), or ``only`` some of its buckets."""
    root = snap.rsplit("/", 1)[0] if snap else ""
    paths = [f"{root}/{name}/table/bucket={bucket}" for bucket, name in _bucket_places(spark, snap).items()
             if only is None or bucket in only]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def write_buckets(rows: DataFrame, snap: str, previous: str | None, changed: set[int]) -> None:
    """Write ``rows``, all rows of the ``changed`` buckets with their number in the column
    bucket, to snapshot ``snap``; the other buckets stay where ``previous`` has them."""
    spark = rows.sparkSession
    # Small buckets share a task and large ones are split.
    rows.hint("rebalance", F.col("bucket")).write.mode("overwrite").partitionBy("bucket").parquet(f"{snap}/table")
    places = {bucket: name for bucket, name in _bucket_places(spark, previous).items() if bucket not in changed}
    for name in list_names(spark, f"{snap}/table"):
        if name.startswith("bucket="):
            places[int(name.removeprefix("bucket="))] = snap.rsplit("/", 1)[1]
    write_text(spark, f"{snap}/buckets.json", json.dumps(places))
