"""Period series: totals per series by quarter and year, and a wide pivot per period.

Quarter totals are computed once from the rows; year totals are rolled up from the
quarter totals, so each year equals the sum of its quarters by construction and the
second grain costs no further pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quarter_start(day: Column) -> Column:
    return F.make_date(F.year(day), (F.quarter(day) - 1) * 3 + 1, F.lit(1))


def quarter_label(start: Column) -> Column:
    return F.format_string("Q%d %d", F.quarter(start), F.year(start))


def quarter_totals(df: DataFrame, date_col: str, series_col: str, value_col: str,
                   id_col: str | None = None) -> DataFrame:
    """Per series and quarter: total (sum of non-null values, null if none) and reports
    (rows, or distinct ids when ``id_col`` is given and rows are already one per id)."""
    return (df.groupBy(F.col(series_col).alias("series"),
                       quarter_start(F.col(date_col)).alias("period_start"))
            .agg(F.sum(value_col).cast("bigint").alias("total"),
                 F.count(F.lit(1) if id_col is None else F.col(id_col)).alias("reports")))


def with_grains(quarters: DataFrame) -> DataFrame:
    """Quarter rows plus year rows rolled up from them, labelled by grain and period."""
    q = quarters.select("series", F.lit("quarter").alias("grain"),
                        quarter_label(F.col("period_start")).alias("period"),
                        "period_start", "total", "reports")
    y = (quarters.groupBy("series", F.year("period_start").alias("_y"))
         .agg(F.sum("total").cast("bigint").alias("total"),
              F.sum("reports").cast("bigint").alias("reports"))
         .select("series", F.lit("year").alias("grain"), F.col("_y").cast("string").alias("period"),
                 F.make_date(F.col("_y"), F.lit(1), F.lit(1)).alias("period_start"),
                 "total", "reports"))
    return q.unionByName(y)


def pivot_series(df: DataFrame, period_cols: Sequence[str], series_col: str, value_col: str,
                 series: Sequence[str]) -> DataFrame:
    """One row per period, one column per listed series (sum of values; null if none)."""
    return (df.groupBy(*period_cols).pivot(series_col, list(series))
            .agg(F.sum(value_col).cast("bigint")))
