import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from conftest import sf_dir
from oracle import assert_same
from tallyframe.functions.html_extract import NO_LINK, NO_OG_TITLE, NO_TITLE, extract_page
from tallyframe.operators import pages as PG
from tallyframe.plans import news_pages, news_pages_sql
from tallyframe.streaming import page_blocks


def test_head_defaults_and_entities():
    p = extract_page("<html><head><TITLE>A &amp; B</TITLE><meta name='og:title' content='no'>"
                     "<meta property='og:title'><meta property='og:title' content='late'></head></html>")
    assert p.title == "A & B" and p.og_title == NO_OG_TITLE
    p = extract_page("<p>no head</p>")
    assert p.title == NO_TITLE and p.og_title == NO_OG_TITLE and p.blocks == []
    assert extract_page("<title></title>").title is None
    assert extract_page('<meta PROPERTY="og:title" CONTENT="x &lt; y">').og_title == "x < y"


def test_blocks_nesting_links_and_decoys():
    html = ("<script>var t = '<div class=\"post__title\">fake</div>';</script>"
            "<DIV class='a post__title'><a>no href</a><a href='/2'>second</a></DIV>"
            "<div class='post__titles'>decoy</div><div class='ad'>ad</div>"
            "<a href='/wrap'><div class='post__title'> wrapped <b>bold</b> </div></a>"
            "<div class='post__title'>outer <div class='post__title'><a href='/in'>inner</a></div> tail"
            "<div class='post__title'>cut off <a href='/c'>")
    blocks = extract_page(html).blocks
    got = [(b.title, b.link if b.link is not None else NO_LINK) for b in blocks]
    assert got == [("no hrefsecond", NO_LINK), ("wrappedbold", NO_LINK), ("outerinnertailcut off", "/in"),
                   ("inner", "/in"), ("cut off", "/c")]


def test_pages_are_parsed_a_few_at_a_time():
    # Made-up pages of 20 KB each, with two headlines.
    html = "<title>т</title>" + "<div class='post__title'><a href='/1'>a</a></div>" * 2 + "<p>" + "текст " * 2000
    batch = pa.record_batch({"page_id": list(range(2000)), "html": pa.array([html] * 2000)})
    tracemalloc.start()
    rows = sum(out.num_rows for out in PG._parse("div", "post__title", "og:title")(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows == 3 * 2000 and peak < batch.nbytes / 10


def test_counts_of_many_pages_in_one_task(spark):
    """More pages than are returned at once; every third has no headline."""
    block = "<div class='post__title'>a</div>"
    pages = spark.range(3000).coalesce(1).select(F.col("id").alias("page_id"), F.lit(200).alias("status"),
                                                 F.repeat(F.lit(block), (F.col("id") % 3).cast("int")).alias("html"))
    counts = PG.page_heads(PG.parse_pages(pages)).select("page_id", "blocks").collect()
    assert sorted(map(tuple, counts)) == [(i, i % 3) for i in range(3000)]


def test_counts_equal_block_rows(spark):
    folder = sf_dir("0.01")
    counts = {r.page_id: r.blocks for r in news_pages.page_block_counts(spark, folder).collect()}
    rows = news_pages.page_blocks_extract(spark, folder).groupBy("page_id").count().collect()
    assert all(counts[r.page_id] == r["count"] for r in rows)
    assert sum(counts.values()) == sum(r["count"] for r in rows)
    pages = spark.read.parquet(f"{folder}/news_pages.parquet")
    assert len(counts) == PG.good_pages(pages).count()


def test_latest_page_per_url_matches_sql(spark):
    folder = sf_dir("0.01")
    assert_same(news_pages.latest_page_per_url(spark, folder), folder, news_pages_sql.LATEST_PAGE_PER_URL_SQL)


def test_stream_keeps_latest_good_fetch(spark, tmp_path):
    folder = sf_dir("0.01")
    pages = spark.read.parquet(f"{folder}/news_pages.parquet")
    n = pages.count()
    # Files in a shuffled order, so some older fetches arrive after newer ones.
    indexed = pages.orderBy(F.desc("page_id")).coalesce(1)
    parts = indexed.randomSplit([1.0, 1.0, 1.0], seed=5)
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / "src" / f"part={i}"))
    out = str(tmp_path / "out")
    page_blocks.start_page_stream(spark, str(tmp_path / "src"), out, max_files_per_trigger=1).awaitTermination()
    got = sorted(map(tuple, page_blocks.current_blocks(spark, out).collect()))
    good = PG.good_pages(pages)
    latest = (PG.latest_per_key(pages.withColumn("_ok", F.col("html").isNotNull() & (F.col("status") == 200)),
                                "url", ["fetched_at", "page_id"], F.col("_ok"))
              .select("url", F.col("latest_ok_page_id").alias("page_id")).where(F.col("page_id").isNotNull()))
    want = (PG.page_blocks(PG.parse_pages(good)).join(latest, "page_id")
            .select("url", "page_id", "position", "title", "link"))
    assert got == sorted(map(tuple, want.collect())) and n > 0
