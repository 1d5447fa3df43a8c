"""Daily drone-use reports for two series: de-duplication of re-sent reports, totals
per series by year and quarter, the wide per-period table behind the dashboard chart,
and the dashboard feed job that writes it.

Re-sent reports are exact copies sharing a report_id, so one row per id is kept before
anything is summed. That is the one full shuffle (by report_id); everything after it
works on per-quarter totals, a table whose size does not grow with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.operators.periods import pivot_series, quarter_label, quarter_start, quarter_totals, with_grains
from tallyframe.session import work_dir
from tallyframe.sources.tables import read_table

SERIES = ["ukraine", "russia"]
DRONE_COLS = ["report_id", "series", "observed_on", "reported_at", "sector", "value", "source"]


def dedupe_reports(reports: DataFrame) -> DataFrame:
    """One row per report_id. Re-sent copies are exact, so de-duplicating whole rows
    is the same thing; grouping on the row itself runs as a hash aggregation with
    map-side combining (a copy sent many times collapses before the shuffle)."""
    return reports.distinct()


def drone_reports_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """Every report once, all seven columns unchanged."""
    return dedupe_reports(read_table(spark, folder, "drone_reports").select(*DRONE_COLS))


def _quarters(spark: SparkSession, folder: str) -> DataFrame:
    """Quarter totals per series; the year rows are rolled up from this small table."""
    rows = read_table(spark, folder, "drone_reports").select("report_id", "series", "observed_on", "value")
    return quarter_totals(dedupe_reports(rows), "observed_on", "series", "value")


def drone_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, grain (year or quarter) and period: total of values and reports."""
    return with_grains(_quarters(spark, folder)).select(
        "series", "grain", "period", "period_start", "total", "reports")


def drone_series_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per quarter with a total column per series, in time order."""
    q = with_grains(_quarters(spark, folder)).where(F.col("grain") == "quarter")
    return (pivot_series(q, ["period", "period_start"], "series", "total", SERIES)
            .select("period", "period_start", *SERIES).orderBy("period_start"))


def dashboard_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Both grains, wide: one row per grain and period with a column per series."""
    both = with_grains(_quarters(spark, folder))
    return (pivot_series(both, ["grain", "period", "period_start"], "series", "total", SERIES)
            .select("grain", "period", "period_start", *SERIES))


def drone_dashboard_feed(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The dashboard job: de-duplicate, total both grains, and write each grain as JSON
    records in time order (``out_dir/year`` and ``out_dir/quarter``)."""
    out_dir = out_dir or work_dir(spark, "drone_dashboard_feed")
    rows = dashboard_rows(spark, folder)
    rows.write.mode("overwrite").parquet(f"{out_dir}/table")
    table = spark.read.parquet(f"{out_dir}/table")
    for grain in ("year", "quarter"):
        (table.where(F.col("grain") == grain).orderBy("period_start").coalesce(1)
         .write.mode("overwrite").option("ignoreNullFields", "false").json(f"{out_dir}/{grain}"))
    return table


def drone_sector_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per series, quarter and sector (null a group): total of values, reports, and
    the sector's share of its series' quarter total. The hot sector is just a larger
    partial sum; the per-quarter denominators are a table of series x quarters."""
    rows = dedupe_reports(read_table(spark, folder, "drone_reports")
                          .select("report_id", "series", "observed_on", "sector", "value"))
    per_sector = (rows.groupBy("series", quarter_start(F.col("observed_on")).alias("period_start"), "sector")
                  .agg(F.sum("value").cast("bigint").alias("total"), F.count(F.lit(1)).alias("reports")))
    per_quarter = per_sector.groupBy("series", "period_start").agg(F.sum("total").alias("_q"))
    return (per_sector.join(per_quarter, ["series", "period_start"])
            .select("series", quarter_label(F.col("period_start")).alias("period"), "period_start", "sector",
                    "total", "reports",
                    F.try_divide(F.col("total").cast("double"), F.nullif(F.col("_q"), F.lit(0)).cast("double"))
                    .alias("share")))


def drone_totals_as_known(spark: SparkSession, folder: str) -> DataFrame:
    """Per series and quarter, for every month (UTC) in which reports came in: how many, what
    they added, and the total known at that month's end."""
    rows = dedupe_reports(read_table(spark, folder, "drone_reports").select("report_id", "series", "observed_on", "reported_at", "value"))
    month = F.trunc(F.to_utc_timestamp("reported_at", F.current_timezone()), "month")
    monthly = (rows.groupBy("series", quarter_start(F.col("observed_on")).alias("period_start"), month.alias("reported_month"))
               .agg(F.count("*").alias("new_reports"), F.sum("value").alias("added")))
    known = F.sum("added").over(Window.partitionBy("series", "period_start").orderBy("reported_month"))
    return monthly.select("series", quarter_label(F.col("period_start")).alias("period"), "period_start", "reported_month",
                          "new_reports", "added", known.alias("known_total"))
