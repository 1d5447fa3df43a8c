"""News listing pages: page heads, headline blocks and their counts, the whole scraper
job writing both CSV outputs, and per-url fetch history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators import pages as PG
from tallyframe.session import work_dir
from tallyframe.sources.csv_io import write_csv
from tallyframe.sources.tables import read_table


def news_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "news_pages")


def page_head_extract(spark: SparkSession, folder: str) -> DataFrame:
    """First title and og:title content of every good fetch."""
    return PG.page_heads(PG.parse_pages(news_pages(spark, folder))).select("page_id", "title", "og_title")


def page_blocks_extract(spark: SparkSession, folder: str) -> DataFrame:
    """One row per headline block, in document order, with text and link."""
    return PG.page_blocks(PG.parse_pages(news_pages(spark, folder)))


def page_block_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Headline blocks per good fetch, zeros included."""
    return PG.page_heads(PG.parse_pages(news_pages(spark, folder))).select("page_id", "blocks")


def news_pages_extract(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The scraper job over stored pages: parse each good fetch once, write the heads
    (page_id, Title, OG Title) and the blocks (page_id, position, Title, Link) as CSV,
    record skipped fetches with their status, and return one row per parsed page."""
    out_dir = out_dir or work_dir(spark, "news_pages_extract")
    pages = news_pages(spark, folder)
    PG.parse_pages(pages).write.mode("overwrite").parquet(f"{out_dir}/parsed")
    parsed = spark.read.parquet(f"{out_dir}/parsed")
    heads = PG.page_heads(parsed)
    write_csv(heads.select("page_id", F.col("title").alias("Title"), F.col("og_title").alias("OG Title")),
              f"{out_dir}/page_heads")
    write_csv(PG.page_blocks(parsed).select("page_id", "position", F.col("title").alias("Title"),
                                            F.col("link").alias("Link")), f"{out_dir}/headline_blocks")
    skipped = pages.join(PG.good_pages(pages).select("page_id"), "page_id", "left_anti")
    skipped.select("page_id", "url", "status", (F.col("html").isNull()).alias("html_missing")).write.mode(
        "overwrite").parquet(f"{out_dir}/skipped")
    return (heads.join(pages.select("page_id", "url"), "page_id")
            .select("page_id", "url", "title", "og_title", "blocks"))


def latest_page_per_url(spark: SparkSession, folder: str) -> DataFrame:
    """Per url: fetches, good fetches, the latest good fetch and the last status."""
    pages = news_pages(spark, folder).select("page_id", "url", "status", "fetched_at",
                                             F.col("html").isNotNull().alias("_has_html"))
    ok = (F.col("status") == 200) & F.col("_has_html")
    return PG.latest_per_key(pages, "url", ["fetched_at", "page_id"], ok).select(
        "url", "fetches", "ok_fetches", "latest_ok_page_id", "latest_ok_at", "last_status")


def news_headlines_archive(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every headline (title and link) once, with when and where it was seen and whether the
    latest good fetch of any url still lists it; written as the archive and returned.

    Sightings are summed per url first, so a headline on very many pages stays small.
    """
    out_dir = out_dir or work_dir(spark, "news_headlines_archive")
    pages = news_pages(spark, folder)
    latest = latest_page_per_url(spark, folder).select(F.col("latest_ok_page_id").alias("page_id"), F.lit(True).alias("latest"))
    fetched = pages.select("page_id", "url", "fetched_at").join(latest, "page_id", "left")
    seen = PG.page_blocks(PG.parse_pages(pages)).select("page_id", "title", "link").distinct().join(fetched, "page_id")
    by_url = seen.groupBy("title", "link", "url").agg(
        F.min("fetched_at").alias("first_seen"), F.max("fetched_at").alias("last_seen"), F.count("*").alias("pages"),
        F.max(F.coalesce("latest", F.lit(False))).alias("listed"))
    archive = by_url.groupBy("title", "link").agg(
        F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"), F.sum("pages").alias("pages"),
        F.count("*").alias("urls"), F.max("listed").alias("listed"))
    archive.write.mode("overwrite").parquet(f"{out_dir}/archive")
    return spark.read.parquet(f"{out_dir}/archive")
