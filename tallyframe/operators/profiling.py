"""Profiling operators: schema and null profiles, duplicates, numeric summaries,
correlations, and the tables behind histograms, density curves, box plots and
scatter charts.

Each summary is one distributed aggregation over all the columns at once. Exact
quantiles collapse each column to (value, count) pairs and rank these over range
partitions, so no task holds a whole column; the approximate variant needs no ranking.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpoint_dir

QUARTILES = [0.25, 0.5, 0.75]
ROUNDING = 1e-12


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: 0-based position, Spark SQL type name, non-null count, row count."""
    cols = df.columns
    stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                   *[F.count(F.col(f"`{c}`")).alias(f"_nn{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("position"),
                        F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null")) for i, c in enumerate(cols)]
    return (stats.select(F.col("_rows"), F.explode(F.array(*entries)).alias("e"))
            .select("e.column_name", "e.position", "e.data_type", "e.non_null",
                    F.col("_rows").alias("rows")))


def null_counts(df: DataFrame) -> DataFrame:
    """Null cells per column (empty text is not null)."""
    cols = df.columns
    stats = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(f"_n{i}")
                     for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"))
               for i, c in enumerate(cols)]
    return stats.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.nulls")


def duplicate_count(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """rows, distinct_rows (groups of equal content, nulls equal) and duplicates."""
    content = [c for c in df.columns if c not in exclude]
    groups = df.groupBy(*content).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
                      F.count(F.lit(1)).alias("distinct_rows"),
                      F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def to_long(df: DataFrame, cols: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., column_name, value) with one row per input row and column."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in cols]
    return df.select(*keep, F.explode(F.array(*entries)).alias("_e")).select(*keep, "_e.column_name", "_e.value")


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(column_name, value, n) over the non-null values of each column."""
    return (to_long(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n")))


def ranked_values(counts: DataFrame) -> DataFrame:
    """``counts`` (item, value, n; one row per item and value) with each value's places
    ``first`` to ``last`` (0-based, last excluded) in its item's sorted values.

    Rows are range-partitioned by item and value, so an item with many distinct values is
    spread over tasks. The partitioned rows are checkpointed, which keeps the places right
    when a task is retried and lets every later step reuse them.
    """
    spark = counts.sparkSession
    checkpoint_dir(spark)
    placed = (counts.select("item", "value", "n")
              .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "item", "value")
              .withColumn("part", F.spark_partition_id()).checkpoint())
    earlier = Window.partitionBy("item").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = (placed.groupBy("item", "part").agg(F.sum("n").alias("size"))
              .select("item", "part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before")))
    running = F.sum("n").over(Window.partitionBy("item", "part").orderBy("value"))
    return (placed.withColumn("running", running).join(before, ["item", "part"])
            .select("item", "value", "n", (F.col("before") + F.col("running") - F.col("n")).alias("first"),
                    (F.col("before") + F.col("running")).alias("last")))


def exact_summary(ranked: DataFrame) -> DataFrame:
    """Per item of :func:`ranked_values`: count, mean, sample std, min, max and the
    quartiles q25, q50, q75, interpolated linearly at position (count - 1)p."""
    totals = ranked.groupBy("item").agg(F.sum("n").alias("count"), (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean"),
                                        F.min("value").alias("min"), F.max("value").alias("max"))

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("first") <= place) & (place < F.col("last")), F.col("value")))

    quartiles = []
    for p in QUARTILES:
        place = (F.col("count") - 1) * F.lit(p)
        share = F.max(place - F.floor(place))
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        quartiles.append((low + (high - low) * share).alias(f"q{round(100 * p)}"))
    squares = F.sum(F.pow(F.col("value") - F.col("mean"), 2) * F.col("n"))
    keys = ["item", "count", "mean", "min", "max"]
    return (ranked.join(totals, "item").groupBy(*keys).agg(squares.alias("squares"), *quartiles)
            .withColumn("std", F.when(F.col("count") >= 2, F.sqrt(F.col("squares") / F.greatest(F.col("count") - 1, F.lit(1)))))
            .drop("squares"))


def describe_numeric(df: DataFrame, cols: Sequence[str], exact: bool = True,
                     accuracy: int = 10000) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column.

    exact=True interpolates quartiles linearly at position (n - 1)p of the sorted
    values; exact=False uses percentile_approx, whose rank error is at most n/accuracy.
    """
    if exact:
        counts = value_counts(df, cols).withColumnRenamed("column_name", "item")
        base = exact_summary(ranked_values(counts)).withColumnRenamed("item", "column_name")
    else:
        base = (to_long(df, cols).where(F.col("value").isNotNull())
                .groupBy("column_name")
                .agg(F.count(F.lit(1)).alias("count"), F.avg("value").alias("mean"),
                     F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
                     F.max("value").alias("max"), F.percentile_approx("value", QUARTILES, accuracy).alias("_q"))
                .withColumns({"q25": F.col("_q")[0], "q50": F.col("_q")[1], "q75": F.col("_q")[2]}))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(base, "column_name", "left").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max")


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair over pairwise-complete rows; null for
    fewer than two rows or a zero-variance column.

    One pass finds the means. In the next, every task adds up the centred products of all
    pairs as matrix products, and Spark sums one small table per task.
    """
    k = len(cols)
    rows = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    means = np.array([m or 0.0 for m in rows.agg(*[F.avg(c) for c in rows.columns]).first()])

    def pair_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((6, k, k))
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64) - means
            there = (~np.isnan(x)).astype(np.float64)
            x = np.nan_to_num(x)
            sx, sxx = x.T @ there, (x * x).T @ there
            sums += np.stack([there.T @ there, sx, sx.T, sxx, sxx.T, x.T @ x])
        i, j = np.indices((k, k)).astype(np.int32)
        yield pd.DataFrame({"i": i.ravel(), "j": j.ravel(),
                            **{name: part.ravel() for name, part in zip(("n", "sx", "sy", "sxx", "syy", "sxy"), sums)}})

    schema = "i int, j int, n double, sx double, sy double, sxx double, syy double, sxy double"
    sums = (rows.mapInPandas(pair_sums, schema).groupBy("i", "j")
            .agg(*[F.sum(c).alias(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy")]))
    n, sx, sy, sxx, syy, sxy = (F.col(c) for c in ("n", "sx", "sy", "sxx", "syy", "sxy"))
    vx, vy = sxx - sx * sx / n, syy - sy * sy / n
    # Rounding leaves a constant column a trace of variance.
    varies = (vx > sxx * ROUNDING) & (vy > syy * ROUNDING)
    r = F.when(F.col("i") == F.col("j"), 1.0).otherwise(
        F.greatest(F.lit(-1.0), F.least(F.lit(1.0), (sxy - sx * sy / n) / F.sqrt(vx * vy))))
    corr = sums.where(n >= 2).select("i", "j", F.when(varies, r).alias("corr"))
    pairs = df.sparkSession.createDataFrame([(i, j, a, b) for i, a in enumerate(cols) for j, b in enumerate(cols)],
                                            "i int, j int, col_x string, col_y string")
    return pairs.join(corr, ["i", "j"], "left").select("col_x", "col_y", "corr")


def _range_stats(values: DataFrame, col: str) -> tuple[int, float | None, float | None, float | None]:
    row = values.agg(F.count(col).alias("n"), F.min(col).alias("lo"), F.max(col).alias("hi"),
                     F.stddev_samp(col).alias("s")).first()
    return row["n"], row["lo"], row["hi"], row["s"]


def histogram(df: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width bins from min to max (lower end included, last bin closed), empty
    bins kept; a constant column is widened by 0.5 on each side."""
    spark = df.sparkSession
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    n, lo, hi, _ = _range_stats(vals, "x")
    if n == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    if hi == lo:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins

    def lower_of(i: Column) -> Column:
        return F.lit(lo) + i.cast("double") * F.lit(width)

    guess = F.least(F.greatest(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(bins - 1))
    # Correct the guess by comparing with the bin edges themselves, so a value that sits
    # exactly on an edge falls in the bin the edges define, not where rounding puts it.
    fixed = (F.when((F.col("_g") > 0) & (F.col("x") < lower_of(F.col("_g"))), F.col("_g") - 1)
             .when((F.col("_g") < bins - 1) & (F.col("x") >= lower_of(F.col("_g") + 1)), F.col("_g") + 1)
             .otherwise(F.col("_g")))
    counts = (vals.withColumn("_g", guess.cast("int")).withColumn("bin", fixed.cast("int"))
              .groupBy("bin").agg(F.count(F.lit(1)).alias("count")))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", lower_of(F.col("bin")).alias("lower"), lower_of(F.col("bin") + 1).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def density_curve(df: DataFrame, col: str, grid: int = 200, bins: int = 20) -> DataFrame:
    """Gaussian kernel density on ``grid`` points from min to max, bandwidth
    s * n^(-1/5), plus the density scaled to ``bins`` histogram counts.

    Values are first collapsed to (value, count) pairs; each task adds up its values'
    share of every grid point, so one row per task and grid point is shuffled.
    """
    spark = df.sparkSession
    schema = "grid int, x double, density double, count_scaled double"
    vals = df.select(F.col(col).cast("double").alias("x")).where(F.col("x").isNotNull())
    n, lo, hi, s = _range_stats(vals, "x")
    if n < 2 or not s:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    step = (hi - lo) / (grid - 1)
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    pairs = vals.groupBy("x").agg(F.count(F.lit(1)).alias("w"))
    places = lo + step * np.arange(grid)

    def grid_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(grid)
        for pdf in batches:
            x, w = pdf["x"].to_numpy(), pdf["w"].to_numpy(dtype=np.float64)
            total += w @ np.exp(-((places - x[:, None]) ** 2) / (2 * h * h))
        yield pd.DataFrame({"grid": np.arange(grid, dtype=np.int32), "s": total})

    sums = pairs.mapInPandas(grid_sums, "grid int, s double").groupBy("grid").agg(F.sum("s").alias("_s"))
    at = F.lit(lo) + F.col("grid").cast("double") * F.lit(step)
    density = F.col("_s") * F.lit(norm)
    return sums.select("grid", at.alias("x"), density.alias("density"),
                       (density * F.lit(n * (hi - lo) / bins)).alias("count_scaled"))


def box_stats(df: DataFrame, col: str, by: str | None = None) -> DataFrame:
    """Quartiles, whiskers (furthest values within 1.5 IQR) and outlier counts, over all
    rows (scope all) and per exact value of ``by`` (scope by its name; null a group)."""
    group = F.col(by) if by else F.lit(None).cast("string")
    per_value = (df.select(group.alias("grp"), F.col(col).cast("double").alias("value")).where(F.col("value").isNotNull())
                 .groupBy("grp", "value").agg(F.count(F.lit(1)).alias("n")))
    # Equal structs may hold nulls, so the group without a name joins like any other.
    scopes = [F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("grp"))]
    if by:
        scopes.append(F.struct(F.lit(by).alias("scope"), F.col("grp").alias("grp")))
    ranked = ranked_values(per_value.select(F.explode(F.array(*scopes)).alias("item"), "value", "n")
                           .groupBy("item", "value").agg(F.sum("n").alias("n")))
    boxes = exact_summary(ranked).select(
        "item", F.col("count").alias("total"), F.col("q25").alias("q1"), F.col("q50").alias("median"), F.col("q75").alias("q3"),
        (F.col("q75") - F.col("q25")).alias("iqr"))
    above = F.col("value") >= F.col("q1") - 1.5 * F.col("iqr")
    below = F.col("value") <= F.col("q3") + 1.5 * F.col("iqr")
    return (ranked.join(boxes, "item").groupBy("item", "total", "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(above, F.col("value"))).alias("lower_whisker"),
                 F.max(F.when(below, F.col("value"))).alias("upper_whisker"),
                 F.sum(F.when(above & below, 0).otherwise(F.col("n"))).cast("bigint").alias("outliers"))
            .select("item.scope", "item.grp", F.col("total").cast("bigint").alias("n"), "q1", "median", "q3", "iqr",
                    "lower_whisker", "upper_whisker", "outliers"))


def scatter_points(df: DataFrame, key: str, x: str, y: str, hue: str | None = None, max_points: int | None = None) -> DataFrame:
    """Every row with both coordinates present, with an optional group column.

    With ``max_points``, a chart's worth of them: the row of the smallest key in every occupied
    cell of a square grid of that many cells at most, so that outliers stay."""
    points = (df.where(F.col(x).isNotNull() & F.col(y).isNotNull())
              .select(key, F.col(x).alias("x"), F.col(y).alias("y"),
                      (F.col(hue) if hue else F.lit(None).cast("string")).alias("hue")))
    if max_points is None:
        return points
    side = max(1, math.isqrt(max_points))
    ends = points.agg(*[f(c).alias(f"{n}_{c}") for c in "xy" for n, f in (("lo", F.min), ("hi", F.max))]).first()
    if ends["lo_x"] is None:
        return points
    cell = [F.least(F.floor(F.coalesce(F.try_divide((F.col(c) - ends[f"lo_{c}"]) * side, F.lit(ends[f"hi_{c}"] - ends[f"lo_{c}"])), F.lit(0.0))),
                    F.lit(side - 1)) for c in "xy"]
    return points.groupBy(*cell).agg(F.min(F.struct(*points.columns)).alias("p")).select("p.*")


def first_rows(df: DataFrame, key: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key, in its order, to look at."""
    return df.orderBy(key).limit(n)
