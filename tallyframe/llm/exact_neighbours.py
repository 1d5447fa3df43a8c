"""Exact top-k search by inner product, with a table of distances to pivots.

By the triangle inequality, the distances of a query and of a vector to one pivot differ by
at most their own distance; the largest difference over many pivots bounds that distance
from below, and so their inner product from above. A query compares vectors in the order of
these bounds and stops at the first that can't reach the ``k`` best scores it already has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Vectors, chosen by hash, among which pivots are picked and every query finds its first bar.
SAMPLE = 2_000
PIVOTS = 64
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 8_192
#: Vectors compared before the first look at the bounds; twice as many before each further one.
_COMPARED_AT_ONCE = 128


def whole_vectors(lists: pa.ChunkedArray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row a vector."""
    values = lists.combine_chunks()
    return np.floor(values.flatten().to_numpy() * scale).reshape(len(values), -1)


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products, kept within the range of a long."""
    if np.abs(vectors).max(initial=0) * np.abs(query).max(initial=0) * len(query) < 2 ** 53:
        return (vectors @ query).astype(np.int64)
    exact = np.array([[int(x) for x in row] for row in vectors], object) @ np.array([int(x) for x in query], object)
    return np.array([min(max(x, -2 ** 63), 2 ** 63 - 1) for x in exact], np.int64)


def far_apart(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` distinct vectors, each the furthest from those before it."""
    picked, nearest = [], np.full(len(sample), np.inf)
    while len(picked) < count and len(sample) and nearest.max() > 0:
        picked.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, np.linalg.norm(sample - sample[picked[-1]], axis=1))
    return sample[picked]


def pivot_table(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Distances of all vectors to each pivot, one row a pivot."""
    return np.array([np.linalg.norm(vectors - p, axis=1) for p in pivots]).reshape(len(pivots), len(vectors))


def best_scores(ids: np.ndarray, vectors: np.ndarray, lengths: np.ndarray, table: np.ndarray, own: int, query: np.ndarray,
                distances: np.ndarray, bar: int, k: int) -> tuple[np.ndarray, np.ndarray, int]:
    """(ids, scores) of the ``k`` best among ``vectors`` that reach ``bar``, and how many were
    compared. ``lengths`` are the vectors' squared ones."""
    # Margins for rounding, here and for distances, are far above the errors of double precision.
    squares = (lengths + query @ query) * (1 + 1e-9) + 1
    apart, gap = np.zeros(len(ids)), np.empty(len(ids))
    for far, own_far in zip(table, distances, strict=True):
        np.maximum(apart, np.abs(np.subtract(far, own_far, out=gap), out=gap), out=apart)
    apart -= 2e-12 * max(table.max(initial=0), distances.max(initial=0))
    bound = np.nan_to_num((squares - np.maximum(apart, 0) ** 2) / 2, nan=np.inf)
    left = np.flatnonzero((bound >= bar) & (ids != own))
    bound = bound[left]
    order = np.argsort(-bound, kind="stable")
    left, bound = left[order], bound[order]
    top, score, compared, at_once = left[:0], np.zeros(0, np.int64), 0, _COMPARED_AT_ONCE
    while compared < len(left) and bound[compared] >= bar:
        some = left[compared:compared + at_once]
        compared, at_once = compared + len(some), at_once * 2
        found = inner_products(vectors[some], query)
        top, score = np.append(top, some[found >= bar]), np.append(score, found[found >= bar])
        # ~score is -score - 1, which every long has.
        keep = np.lexsort((ids[top], ~score))[:k]
        top, score = top[keep], score[keep]
        bar = score[-1] if len(score) == k else bar
    return ids[top], score, compared


def exact_neighbours(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the ``k`` other rows
    of the largest inner product, ties to the smaller vec_id; all of them if they are fewer.

    Products are those of whole numbers, floor(``scale`` * x) of every component x, and exact;
    one beyond a long is given as the nearest long. ``vectors`` has vec_id, unique, and
    embedding; nothing else is read. Vectors that are null or empty or hold a null or non-finite
    component take no part, nor does a null vec_id. Only vectors of equal length are compared. Vectors and
    queries are packed in blocks of bounded size, and every block of queries meets every other.
    """
    schema = "query_id bigint, vec_id bigint, score bigint"
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x * scale) == float("inf"))
    usable = (vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"), is_query.alias("asks"))
              .where("vec_id is not null and size(v) > 0").where(~F.exists("v", odd)).withColumn("length", F.size("v")))
    sizes = usable.agg(F.count("*"), F.count_if("asks")).first()
    blocks, batches = 1 + sizes[0] // BLOCK_VECTORS, 1 + sizes[1] // BLOCK_QUERIES
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vec_id", "v", "length").toArrow()
    known: dict[int, tuple[np.ndarray, ...]] = {}
    for length in sample["length"].unique().to_pylist():
        some = sample.filter(pc.equal(sample["length"], length))
        whole = whole_vectors(some["v"], scale)
        known[length] = some["vec_id"].to_numpy(), whole, far_apart(whole, PIVOTS)

    def bars(ids: np.ndarray, queries: np.ndarray, length: int) -> np.ndarray:
        """Scores that ``k`` vectors of the sample reach for each query, itself left out."""
        out = np.full(len(ids), -2 ** 63)
        if length in known:
            others, whole, _ = known[length]
            for q, (own, query) in enumerate(zip(ids, queries, strict=True)):
                score = inner_products(whole, query)[others != own]
                if len(score) >= k:
                    out[q] = np.partition(score, -k)[-k]
        return out

    def pack(table: pa.Table) -> pa.Table:
        ids, whole, length = table["vec_id"].to_numpy(), whole_vectors(table["v"], scale), table["length"][0].as_py()
        pivots = known[length][2] if length in known else whole[:0]
        bar = bars(ids, whole, length) if table["queries"][0].as_py() else ids[:0]
        packed = {name: pa.array([x.tobytes()], pa.binary()) for name, x in
                  (("ids", ids), ("whole", whole), ("far", pivot_table(whole, pivots)), ("bars", bar))}
        return pa.table({"length": table["length"][:1], "part": table["part"][:1], **packed})

    def packed(rows: DataFrame, parts: int, queries: bool) -> DataFrame:
        return (rows.select("vec_id", "v", "length", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"), F.lit(queries).alias("queries"))
                .groupBy("length", "part").applyInArrow(pack, "length int, part bigint, ids binary, whole binary, far binary, bars binary"))

    def unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
        ids, bar = (np.frombuffer(table[name][0].as_py(), np.int64) for name in ("ids", "bars"))
        return ids, *(np.frombuffer(table[name][0].as_py()).reshape(*shape) for name, shape in
                      (("whole", (len(ids), -1)), ("far", (-1, len(ids))))), bar

    def search(index: pa.Table, asked: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        if len(index) and len(asked):
            ids, whole, table, _ = unpack(index)
            lengths = (whole * whole).sum(axis=1)
            for own, query, far, bar in zip(*(x if n != 2 else x.T for n, x in enumerate(unpack(asked))), strict=True):
                near, score, _ = best_scores(ids, whole, lengths, table, own, query, far, bar, k)
                found.append((np.full(len(near), own), near, score))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(np.concatenate(x)) for x in zip(*found, strict=True)), strict=True)))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    index = packed(usable, blocks, False).withColumnRenamed("part", "a").withColumn("b", every(batches))
    queries = packed(usable.where("asks"), batches, True).withColumnRenamed("part", "b").withColumn("a", every(blocks))
    found = index.groupBy("length", "a", "b").cogroup(queries.groupBy("length", "a", "b")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
