"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tallyframe.session import checkpoint_dir


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links (u, v) with ``m``, the smallest of u and all its neighbours v.

    The minimum is combined before its shuffle, and a node with very many links is a
    skewed join key that adaptive execution splits.
    """
    smallest = links.groupBy(F.col("u").alias("k")).agg(F.min("v").alias("low"))
    return links.join(smallest, F.col("u") == F.col("k")).select(
        "u", "v", F.least("u", "low").alias("m"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns u, v, of one ordered type).

    ``component`` is the smallest node reachable. Nulls and self-links are ignored, and
    an empty table gives an empty result. Each round links every node straight to the
    smallest neighbour it knows, so long chains shrink by halves; the links are
    checkpointed to shared storage between rounds.
    """
    checkpoint_dir(links.sparkSession)
    edges = (links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .where("u > v").distinct().checkpoint())
    mark = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        down = _with_smallest(large.where("u > v").distinct())
        edges = (down.select(F.explode(F.array(
            F.struct(F.col("u"), F.col("m").alias("v")),
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.u", "e.v").where("u > v").distinct().checkpoint())
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == mark:
            break
        mark = seen
    roots = edges.select(F.col("v").alias("node")).distinct().withColumn("component", F.col("node"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
