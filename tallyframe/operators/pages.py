"""Page extraction as a Spark job: fetched pages in, head fields and headline blocks
out. Pages are parsed in Arrow batches inside tasks (one parse per page yields both the
head and the blocks); the output is flat rows, so everything after the parse (counts,
joins, writes) is ordinary Spark."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.html_extract import NO_LINK, extract_page

PARSED_SCHEMA = ("page_id bigint, position int, title string, link string, og_title string, blocks bigint")
ARROW_SCHEMA = pa.schema([("page_id", pa.int64()), ("position", pa.int32()), ("title", pa.string()), ("link", pa.string()),
                          ("og_title", pa.string()), ("blocks", pa.int64())])
#: Pages whose rows are returned at once.
PAGES_AT_ONCE = 256


def good_pages(pages: DataFrame) -> DataFrame:
    """Fetches worth parsing: status 200 (when a status column exists) and some html."""
    ok = F.col("html").isNotNull()
    if "status" in pages.columns:
        ok = ok & (F.col("status") == 200)
    return pages.where(ok)


def _parse(block_tag: str, block_class: str, meta_property: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PAGES_AT_ONCE):
                some, rows = batch.slice(start, PAGES_AT_ONCE), []
                # Pages stay in the batch; only the one being parsed becomes a Python string.
                for key, html in zip(some["page_id"], some["html"]):
                    pid, page = key.as_py(), extract_page(html.as_py(), block_tag, block_class, meta_property)
                    rows.append((pid, None, page.title, None, page.og_title, len(page.blocks)))
                    for pos, b in enumerate(page.blocks):
                        rows.append((pid, pos, b.title, b.link if b.link is not None else NO_LINK, None, None))
                columns = [pa.array(values, field.type) for values, field in zip(zip(*rows), ARROW_SCHEMA)]
                yield pa.RecordBatch.from_arrays(columns, schema=ARROW_SCHEMA)
    return run


def parse_pages(pages: DataFrame, block_tag: str = "div", block_class: str = "post__title",
                meta_property: str = "og:title") -> DataFrame:
    """One head row per page (position null: title, og_title, blocks) and one row per
    block (position, title, link)."""
    return (good_pages(pages).select("page_id", "html")
            .mapInArrow(_parse(block_tag, block_class, meta_property), PARSED_SCHEMA))


def page_heads(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("position").isNull()).select("page_id", "title", "og_title", "blocks")


def page_blocks(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("position").isNotNull()).select("page_id", "position", "title", "link")


def latest_per_key(pages: DataFrame, key: str, order: list[str], ok: F.Column) -> DataFrame:
    """Per key: fetch counts and the latest (by ``order``) ok and overall fetch, in one
    aggregation with max_by over the ordering struct."""
    o = F.struct(*[F.col(c) for c in order])
    return pages.groupBy(key).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(ok).alias("ok_fetches"),
        F.max_by(F.when(ok, F.col("page_id")), F.when(ok, o)).alias("latest_ok_page_id"),
        F.max_by(F.when(ok, F.col("fetched_at")), F.when(ok, o)).alias("latest_ok_at"),
        F.max_by(F.col("status"), o).alias("last_status"))
