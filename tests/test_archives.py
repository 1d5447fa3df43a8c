"""The rule-enforcing load and the headline archive against plain Python."""

from collections import Counter

import pytest

from conftest import odd_dir, sf_dir
from tallyframe.functions.html_extract import NO_LINK, extract_page
from tallyframe.plans import logistics_jobs, news_pages

FOLDERS = pytest.mark.parametrize("folder", [odd_dir(), sf_dir("0.01")], ids=["odd", "sf0.01"])


@FOLDERS
def test_every_row_is_loaded_or_quarantined(spark, tmp_path, folder):
    out = str(tmp_path)
    found = Counter(map(tuple, logistics_jobs.enforce_logistics_rules(spark, folder, out).collect()))
    units = spark.read.parquet(f"{folder}/logistics_units.parquet").collect()
    people = [tuple(r) for r in spark.read.parquet(f"{folder}/logistics_personnel.parquet").collect()]
    keys = {u["Logistics_Unit_ID"] for u in units if u["Logistics_Unit_Name"] is not None}
    sound = {p for p in people if p[0] is not None and p[1] is not None and (p[3] is None or p[3] in keys)}
    assert found == Counter(sound)
    rejected = spark.read.parquet(f"{out}/rejected_personnel").collect()
    assert found + Counter(tuple(r)[:-1] for r in rejected) == Counter(people) and all(r["broken_rules"] for r in rejected)
    assert spark.read.parquet(f"{out}/rejected_units").count() + spark.read.parquet(f"{out}/units").count() == len(units)


@FOLDERS
def test_headline_archive(spark, tmp_path, folder):
    pages = [p for p in spark.read.parquet(f"{folder}/news_pages.parquet").collect() if p["status"] == 200 and p["html"] is not None]
    latest = {}
    for page in sorted(pages, key=lambda p: (p["fetched_at"], p["page_id"])):
        latest[page["url"]] = page["page_id"]
    seen = {}
    for page in pages:
        for title, link in {(b.title, b.link if b.link is not None else NO_LINK) for b in extract_page(page["html"]).blocks}:
            seen.setdefault((title, link), []).append(page)
    expected = {(*key, min(p["fetched_at"] for p in on), max(p["fetched_at"] for p in on), len({p["page_id"] for p in on}),
                 len({p["url"] for p in on}), any(latest[p["url"]] == p["page_id"] for p in on)) for key, on in seen.items()}
    assert {tuple(r) for r in news_pages.news_headlines_archive(spark, folder, str(tmp_path)).collect()} == expected
