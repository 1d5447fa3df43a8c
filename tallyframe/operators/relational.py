"""Relational operators for parent/child tables: filters, joins, counts and top-k.

Every function takes DataFrames and column names and returns a DataFrame. Counts per
parent are pre-aggregated on the child side before any join, so a parent that owns a
large share of the children (a hot key) collapses to one row per map task before the
shuffle instead of being shipped row by row.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.dates import strict_iso_date

ASCII_UPPER = string.ascii_uppercase
ASCII_LOWER = string.ascii_lowercase


def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    return df.select(*exprs)


def filter_equals(df: DataFrame, col: str, value) -> DataFrame:
    """Rows whose column equals value exactly (case, spaces and Unicode matter)."""
    return df.where(F.col(col) == F.lit(value))


def filter_greater(df: DataFrame, col: str, value) -> DataFrame:
    """Rows strictly above a threshold; nulls never qualify."""
    return df.where(F.col(col) > F.lit(value))


def filter_in(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Rows whose column is one of a literal list."""
    return df.where(F.col(col).isin(list(values)))


def ascii_fold(c: Column) -> Column:
    """Lower-case A-Z only; every other character, Cyrillic included, is unchanged."""
    return F.translate(c, ASCII_UPPER, ASCII_LOWER)


def filter_like(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """SQL LIKE with % and _, ignoring case for ASCII letters only."""
    folded = pattern.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))
    return df.where(ascii_fold(F.col(col)).like(folded))


def filter_date_after(df: DataFrame, col: str, day: str) -> DataFrame:
    """Rows whose yyyy-MM-dd text names a date strictly later than ``day``; other text and
    null never qualify. Such text sorts like its dates, so the scan can skip by it."""
    return df.where((F.col(col) > day) & (strict_iso_date(col) > F.lit(day).cast("date")))


def filter_date_between(df: DataFrame, col: str, lo: str, hi: str) -> DataFrame:
    """Rows whose yyyy-MM-dd text names a date in [lo, hi], both ends included (see
    :func:`filter_date_after`)."""
    in_range = strict_iso_date(col).between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))
    return df.where(F.col(col).between(lo, hi) & in_range)


def join_lookup(child: DataFrame, parent: DataFrame, on: str, parent_cols: Sequence[str]) -> DataFrame:
    """Each child row with attributes of its parent; children without a parent drop out.

    The parent side is projected to the key and the wanted columns first so that a
    size-checked broadcast (Catalyst's threshold) or a skew-split sort-merge join (AQE)
    moves as few bytes as possible.
    """
    return child.join(parent.select(on, *parent_cols), on, "inner")


def child_counts(child: DataFrame, on: str, count_col: str = "n") -> DataFrame:
    """Number of child rows per non-null parent key (partial aggregation map-side)."""
    return child.where(F.col(on).isNotNull()).groupBy(on).agg(F.count(F.lit(1)).alias(count_col))


def with_child_count(parent: DataFrame, child: DataFrame, on: str, count_col: str) -> DataFrame:
    """Every parent row with its number of children; 0 for a parent with none."""
    counts = child_counts(child, on, count_col)
    return (parent.join(counts, on, "left")
            .withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0).cast("bigint"))))


def parents_without_children(parent: DataFrame, child: DataFrame, on: str) -> DataFrame:
    """Parents that no child refers to. Child keys are de-duplicated before the anti
    join so the shuffle carries one row per referenced key, not one per child."""
    referenced = child.select(on).where(F.col(on).isNotNull()).distinct()
    return parent.join(referenced, on, "left_anti")


def children_of_below_average(child: DataFrame, parent: DataFrame, on: str, measure: str,
                              parent_cols: Sequence[str]) -> DataFrame:
    """Children whose parent's measure is strictly below the mean over parents.

    The mean is an uncorrelated scalar subquery over the parent table (each parent once,
    not weighted by its children); Spark evaluates it once and filters the parents
    before the join.
    """
    mean = parent.agg(F.avg(measure))
    low = parent.where(F.col(measure) < mean.scalar())
    return child.join(low.select(on, *parent_cols), on, "inner")


def count_by(df: DataFrame, cols: Sequence[str], count_col: str = "count") -> DataFrame:
    """COUNT(*) per value combination; null is a group of its own."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def average(df: DataFrame, col: str, alias: str) -> DataFrame:
    """Global mean of the non-null values as a double, null when there are none."""
    return df.agg(F.avg(F.col(col).cast("double")).alias(alias))


def top_k(df: DataFrame, col: str, k: int, tiebreak: str, largest: bool = True) -> DataFrame:
    """The k largest (or smallest) rows; nulls rank after every value; ties by the
    smaller tiebreak. Runs as a distributed take-ordered (per-partition top-k, then a
    merge of k rows per partition)."""
    order = F.col(col).desc_nulls_last() if largest else F.col(col).asc_nulls_last()
    return df.orderBy(order, F.col(tiebreak).asc()).limit(k)


def concat_per_parent(parent: DataFrame, child: DataFrame, on: str, value: str, order_by: str,
                      count_col: str, list_col: str, sep: str = ", ",
                      bucket_width: int = 4096) -> DataFrame:
    """Every parent with its child count and the child values joined in ``order_by``
    order (nulls skipped; null when there is no value).

    Two-level aggregation keeps a hot parent from landing whole in one task's buffer:
    children are first joined per (parent, order_by range of ``bucket_width``), which
    spreads a large parent over many tasks, then the partial strings are joined per
    parent in range order.
    """
    keyed = child.where(F.col(on).isNotNull()).select(
        on, F.col(order_by).alias("_o"), F.col(value).alias("_v"),
        F.floor(F.col(order_by) / bucket_width).alias("_b"))
    parts = (keyed.groupBy(on, "_b")
             .agg(F.count(F.lit(1)).alias("_n"),
                  F.expr(f"listagg(_v, '{sep}') WITHIN GROUP (ORDER BY _o)").alias("_part")))
    per_parent = (parts.groupBy(on)
                  .agg(F.sum("_n").alias(count_col),
                       F.expr(f"listagg(_part, '{sep}') WITHIN GROUP (ORDER BY _b)").alias(list_col)))
    return (parent.join(per_parent, on, "left")
            .withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0).cast("bigint"))))
