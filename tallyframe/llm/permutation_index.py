"""Approximate nearest neighbours by the order in which vectors see a set of pivots.

Vectors that point the same way rank the pivots alike. Every vector is posted in each
pivot's inverted file with the rank it gives that pivot. A query adds up, file by file, how
far its own rank is from the posted ones (the footrule distance), and the vectors with the
smallest sums for their length are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

#: Pivots are picked from a sample of this many vectors.
PIVOT_SAMPLE = 2_000
PIVOTS = 256
BLOCK_VECTORS = 4_096
BLOCK_QUERIES = 1_024
#: Exactly compared in each block: this share of its vectors at least, and this many.
RERANK_SHARE = 0.08
RERANK_LEAST = 400
#: Share of the true neighbours that should be among them, and queries by which that is judged.
RECALL = 0.97
TRIALS = 200


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, v): vectors as doubles, without those that are null, zero, hold a null or
    non-finite component, or differ from the commonest length."""
    v = F.col("embedding").cast("array<double>")
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    clean = (vectors.select(F.col("vec_id"), v.alias("v")).where("vec_id is not null and v is not null")
             .where(~odd & F.exists("v", lambda x: x != 0)))
    length = clean.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return clean.where(F.size("v") == (length["n"] if length else 0))


def _matrix(table: pa.Table) -> np.ndarray:
    values = table.column("v").combine_chunks()
    return values.flatten().to_numpy().reshape(len(values), -1)


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The rank that each vector gives each pivot, nearest first; one row for each pivot."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty(order.shape, np.int16)
    np.put_along_axis(ranks, order, np.arange(len(pivots), dtype=np.int16)[None], axis=1)
    return np.ascontiguousarray(ranks.T)


def likely_products(files: np.ndarray, length: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """How large the inner products with one query should be, by its ``ranks`` of the pivots."""
    footrule = np.abs(files - ranks[:, None]).sum(axis=0, dtype=np.int32)
    # From 1 for equal ranks to about 0 for unrelated ones, as a cosine; long vectors score higher.
    return length * (1 - footrule / max((len(files) ** 2 - 1) / 3, 1))


def needed_share(sample: np.ndarray, pivots: np.ndarray, total: int, k: int) -> float:
    """The share of vectors to compare for RECALL of the ``k`` nearest of ``total``, judged by the
    nearest of a sample: as large a part of it as ``k`` is of the total."""
    files, length = pivot_ranks(sample, pivots), np.linalg.norm(sample, axis=1)
    near, depths = min(max(1, round(k * len(sample) / total)), len(sample) - 1), []
    for own in range(min(TRIALS, len(sample)) if near else 0):
        others = np.delete(np.arange(len(sample)), own)
        best = others[np.argpartition(-(sample[others] @ sample[own]), near - 1)[:near]]
        likely = likely_products(files, length, files[:, own])
        depths += [np.count_nonzero(likely[others] >= likely[v]) / len(sample) for v in best]
    return float(np.quantile(depths, RECALL)) if depths else 1.0


def search_block(ids: np.ndarray, vectors: np.ndarray, files: np.ndarray, query_ids: np.ndarray,
                 queries: np.ndarray, query_ranks: np.ndarray, k: int, share: float) -> tuple[np.ndarray, ...]:
    """(query id, vector id, score) of each query's ``k`` best in one block of the index.

    Equal vectors are compared once, so that a very common one can't crowd out the rest.
    ``ids`` ascend.
    """
    _, lead, group = np.unique(vectors, axis=0, return_index=True, return_inverse=True)
    members = np.argsort(group.ravel(), kind="stable")
    first = np.searchsorted(group.ravel()[members], np.arange(len(lead) + 1))
    posted, distinct = np.ascontiguousarray(files[:, lead]), vectors[lead]
    length = np.linalg.norm(distinct, axis=1)
    depth = min(len(lead), max(RERANK_LEAST, int(np.ceil(share * len(lead)))))
    out = []
    for query, vector, ranks in zip(query_ids, queries, query_ranks.T, strict=True):
        near = np.argpartition(-likely_products(posted, length, ranks), depth - 1)[:depth]
        # Summed row by row, as a matrix product rounds equal vectors differently by position.
        scores = (distinct[near] * vector).sum(axis=1)
        best = np.flatnonzero(scores >= np.partition(scores, -min(k + 1, depth))[-min(k + 1, depth)])
        found = [(members[first[g]:first[g + 1]][:k + 1], s) for g, s in zip(near[best], scores[best], strict=True)]
        rows = np.concatenate([m for m, _ in found])
        score = np.repeat([s for _, s in found], [len(m) for m, _ in found])
        other = ids[rows] != query
        rows, score = rows[other], score[other]
        top = np.lexsort((ids[rows], -score))[:k]
        out.append((np.full(len(top), query), ids[rows[top]], score[top]))
    return tuple(np.concatenate(x) for x in zip(*out, strict=True))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, compared: float | None = None) -> DataFrame:
    """(query_id, rank, vec_id, score): for each row where ``is_query`` holds, the ``k`` other
    rows with the largest inner product that the index finds, ties to the smaller vec_id.

    ``vectors`` has vec_id, unique, and embedding; nothing else is read. Every usable vector
    is indexed (see :func:`usable_vectors`); the pivots come from a hashed sample of
    PIVOT_SAMPLE. Vectors and queries are packed in blocks of bounded size, and every block
    of queries meets every block of the index. ``compared`` is the share of each block that is
    compared exactly; 1 finds all true neighbours. Unless given, the sample decides.
    """
    usable = usable_vectors(vectors)
    total = usable.count()
    schema = "query_id bigint, vec_id bigint, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).select("v").collect()
    sample = np.array([r["v"] for r in sample])
    pivots = np.unique(sample, axis=0)
    pivots /= np.linalg.norm(pivots, axis=1, keepdims=True)
    pivots = pivots[np.random.default_rng(7).permutation(len(pivots))[:PIVOTS]]
    share = max(RERANK_SHARE, needed_share(sample, pivots, total, k)) if compared is None else compared
    asked = usable.where(is_query)
    blocks, batches = 1 + total // BLOCK_VECTORS, 1 + asked.count() // BLOCK_QUERIES

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by("vec_id")
        own = _matrix(table)
        files = pivot_ranks(own, pivots)
        return pa.table({"part": table.column("part")[:1], "ids": pa.array([table.column("vec_id").to_numpy().tobytes()], pa.binary()),
                         "vectors": pa.array([own.tobytes()], pa.binary()), "files": pa.array([files.tobytes()], pa.binary())})

    def packed(rows: DataFrame, parts: int) -> DataFrame:
        return (rows.select(F.col("vec_id").cast("bigint").alias("vec_id"), "v", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
                .groupBy("part").applyInArrow(pack, "part bigint, ids binary, vectors binary, files binary"))

    def unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
        ids = np.frombuffer(table.column("ids")[0].as_py(), np.int64)
        return (ids, np.frombuffer(table.column("vectors")[0].as_py()).reshape(len(ids), -1),
                np.frombuffer(table.column("files")[0].as_py(), np.int16).reshape(-1, len(ids)))

    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        if len(index) and len(queries):
            found = search_block(*unpack(index), *unpack(queries), k, share)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found), strict=True)))

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)).cast("array<bigint>"))
    index = packed(usable, blocks).withColumnRenamed("part", "a").withColumn("b", every(batches))
    queries = packed(asked, batches).withColumnRenamed("part", "b").withColumn("a", every(blocks))
    found = index.groupBy("a", "b").cogroup(queries.groupBy("a", "b")).applyInArrow(search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
