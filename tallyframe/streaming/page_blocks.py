"""Headline blocks of each url's latest good fetch, kept current from pages read as a
stream.

Each micro-batch parses its good fetches (status 200, html present), picks per url the
greatest (fetched_at, page_id), and replaces a url's blocks only when that fetch is
newer than the one already held, so a fetch arriving late but stamped earlier changes
nothing. The table has one row per url, its latest fetch with the blocks, in hashed buckets;
``snap_<batch id>`` holds the buckets that the batch changed. A replayed batch rebuilds
the same snapshot from the same predecessor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import pages as PG
from tallyframe.session import work_dir, write_text
from tallyframe.streaming.snapshots import latest_snapshot, read_buckets, snapshot_path, write_buckets

PAGE_SCHEMA = "page_id bigint, url string, status int, fetched_at timestamp, html string"
URL_SCHEMA = ("url string, latest struct<fetched_at: timestamp, page_id: bigint, "
              "blocks: array<struct<position: int, title: string, link: string>>>")
#: A stream's snapshots must all have the same number of buckets.
BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64("url"), F.lit(BUCKETS)).cast("int")


def _sink(root: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        previous = latest_snapshot(spark, root, before=batch_id)
        good = PG.good_pages(batch)
        # Combined before the shuffle, so a url fetched very often is no large group.
        newest = (good.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("newest"))
                  .select("url", "newest.*").persist())
        changed = {row["bucket"] for row in newest.select(_bucket().alias("bucket")).distinct().collect()}
        parsed = PG.page_blocks(PG.parse_pages(good.join(newest.select("page_id"), "page_id", "left_semi")))
        blocks = parsed.groupBy("page_id").agg(F.array_sort(F.collect_list(F.struct("position", "title", "link"))).alias("blocks"))
        fetched = (newest.join(blocks, "page_id", "left")
                   .select("url", F.struct("fetched_at", "page_id", "blocks").alias("latest")))
        held = read_buckets(spark, previous, URL_SCHEMA, changed)
        stamp = F.struct("latest.fetched_at", "latest.page_id")
        table = held.unionByName(fetched).groupBy("url").agg(F.max_by("latest", stamp).alias("latest"))
        out = snapshot_path(root, batch_id)
        write_buckets(table.withColumn("bucket", _bucket()), out, previous, changed)
        write_text(spark, f"{out}/_SUCCESS", "")
        newest.unpersist()
    return sink


def start_page_stream(spark: SparkSession, source: str, out_dir: str, glob: str | None = None,
                      max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start or resume the stream over Parquet page files under ``source``."""
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
              .foreachBatch(_sink(f"{out_dir}/state")))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_blocks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The blocks of each url's latest good fetch so far: url, page_id, position, title, link."""
    table = read_buckets(spark, latest_snapshot(spark, f"{out_dir}/state"), URL_SCHEMA)
    return table.select("url", "latest.page_id", F.inline("latest.blocks"))


def news_pages_stream_extract(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Consume all stored pages as a stream; the blocks of each url's latest good fetch."""
    out_dir = out_dir or work_dir(spark, "news_pages_stream_extract")
    query = start_page_stream(spark, folder, out_dir, glob="news_pages.parquet")
    query.awaitTermination()
    return current_blocks(spark, out_dir)
