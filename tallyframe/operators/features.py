"""Feature preparation: min-max scaling, one-hot indicators and a seeded exact split.

Scaling bounds (two numbers per column) are computed by a distributed aggregation, brought
to the driver and applied as literals in one projection; category levels stay in Spark.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.maintenance import sequential_ids


def min_max_scale(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """(x - min) / (max - min) per column over all rows; a constant column gives 0,
    null stays null."""
    aggs = []
    for c in cols:
        aggs += [F.min(F.col(c).cast("double")).alias(f"lo_{c}"), F.max(F.col(c).cast("double")).alias(f"hi_{c}")]
    row = df.agg(*aggs).first()
    out = []
    for c in cols:
        lo, hi = row[f"lo_{c}"], row[f"hi_{c}"]
        x = F.col(c).cast("double")
        if lo is None:
            scaled = F.lit(None).cast("double")
        elif hi == lo:
            scaled = F.when(x.isNotNull(), F.lit(0.0))
        else:
            scaled = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (x - F.lit(lo)) / F.lit(hi - lo)))
        out.append(scaled.alias(c))
    return df.select(key, *out)


def one_hot_long(df: DataFrame, cols: Sequence[str], key: str) -> DataFrame:
    """Long-form indicators: one row per input row and level of each column, feature
    ``<col>_<level>``, value 1 for the row's level and 0 otherwise (all 0 for null).

    Levels are the distinct non-null values. They are gathered in a table of one row, which
    every task gets; the result has a row for each of them anyway."""
    levels = df.agg(*[F.array_sort(F.collect_set(c)).alias(f"_levels{k}") for k, c in enumerate(cols)])

    def indicator(column: str) -> Callable[[Column], Column]:
        return lambda level: F.struct(F.concat(F.lit(f"{column}_"), level).alias("feature"),
                                      F.coalesce((F.col(column) == level).cast("int"), F.lit(0)).alias("value"))

    entries = [F.transform(f"_levels{k}", indicator(c)) for k, c in enumerate(cols)]
    return df.select(key, *cols).crossJoin(levels).select(key, F.inline(F.concat(*entries)))


def encode_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``df`` with ``cols`` replaced by ``indicators``: the names of the row's indicators
    that are 1. All others are 0, so a row's size does not grow with the number of levels."""
    names = [F.concat(F.lit(f"{c}_"), F.col(c)) for c in cols]
    return df.withColumn("indicators", F.array_compact(F.array(*names))).drop(*cols)


def choose_target(columns: Sequence[str], preferred: str, prefix: str) -> str:
    """``preferred`` if it is there, else the first column whose name starts with ``prefix``."""
    candidates = [c for c in columns if c.startswith(prefix)]
    if not candidates:
        raise ValueError(f"no column starts with {prefix}, so there is no target to predict")
    return preferred if preferred in candidates else candidates[0]


def split_digest(key: str, seed: int) -> F.Column:
    """Lower-case hex MD5 of '<seed>:<key>' used to order rows for the split."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def train_test_split(df: DataFrame, key: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """(key, split): rows in digest order, the first ceil(test_size * n) are test.

    The order depends only on the key and seed, so the split does not depend on
    partitioning; the rank comes from a distributed gap-free numbering.
    """
    keyed = df.select(key, split_digest(key, seed).alias("_d"))
    n = keyed.count()
    n_test = math.ceil(test_size * n)
    ranked = sequential_ids(keyed, ["_d", key], 0, "_rank")
    return ranked.select(key, F.when(F.col("_rank") <= n_test, "test").otherwise("train").alias("split"))
