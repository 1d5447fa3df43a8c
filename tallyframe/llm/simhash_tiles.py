"""SimHash near-duplicates by exact comparison of fingerprint tiles.

Distinct fingerprints are sorted into tiles of one population count each. Two
fingerprints within r bits of each other have population counts at most r apart, so only
such tile pairs meet; each is compared whole, with exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F
from xxhash import xxh64_digest

from tallyframe.llm.components import connected_components
from tallyframe.session import checkpoint_dir

HASH_SEED = 42
TILE_PRINTS = 16_384
_FLUSH = 1 << 15
_BLOCK = 1 << 17
_LANES = np.uint64(0x0101010101010101)


class _Votes:
    """Adds up, for each row of a batch, how many of its shingle hashes set each bit."""

    def __init__(self, rows: int) -> None:
        self.ones = np.zeros((rows, 64), np.int64)
        self.count = np.zeros(rows, np.int64)
        self.rows: list[int] = []
        self.starts: list[int] = []
        self.hashes: list[bytes] = []

    def add(self, row: int, hashes: list[bytes]) -> None:
        parts = range(len(self.hashes), len(self.hashes) + len(hashes), 255)
        self.rows += [row] * len(parts)
        self.starts += parts
        self.hashes += hashes
        if len(self.hashes) >= _FLUSH:
            self.flush()

    def flush(self) -> None:
        if self.hashes:
            values = np.frombuffer(b"".join(self.hashes), ">u8").astype(np.uint64)
            # Each byte of a word counts one bit of up to 255 hashes; eight such words hold all.
            for bit in range(8):
                lanes = np.add.reduceat((values >> np.uint64(bit)) & _LANES, self.starts)
                np.add.at(self.ones[:, bit::8], self.rows, lanes.view(np.uint8).reshape(-1, 8))
            np.add.at(self.count, self.rows, np.diff([*self.starts, len(values)]))
        self.rows, self.starts, self.hashes = [], [], []

    def fingerprints(self) -> np.ndarray:
        self.flush()
        bits = self.ones * 2 > self.count[:, None]
        return np.packbits(bits, axis=1, bitorder="little").view(np.int64).ravel()


def text_shingle_spans(text: bytes, size: int) -> tuple[bytes, list[int], list[int]]:
    """The text with case folded and single spaces, and the bounds of its word shingles."""
    plain = b" ".join(text.lower().split())
    gaps = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32).tolist()
    starts = [0, *(g + 1 for g in gaps)]
    ends = [*gaps, len(plain)]
    if len(starts) <= size:
        return plain, [0][:len(plain)], [len(plain)][:len(plain)]
    return plain, starts[:len(starts) - size + 1], ends[size - 1:]


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, print): the 64-bit SimHash of each whole text as a signed integer.

    Words are runs without ASCII white space, with A-Z in lower case; every shingle counts
    as often as it occurs. Texts without words, nulls included, have fingerprint zero.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            votes = _Votes(len(batch))
            for row, text in enumerate(pc.fill_null(batch.column(1), "").cast(pa.large_binary())):
                plain, starts, ends = text_shingle_spans(text.as_py(), shingle_words)
                for at in range(0, len(starts), _FLUSH):
                    votes.add(row, [xxh64_digest(plain[s:e], HASH_SEED) for s, e in
                                    zip(starts[at:at + _FLUSH], ends[at:at + _FLUSH], strict=True)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(votes.fingerprints())], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, print bigint")


def tile_links(one: np.ndarray, two: np.ndarray | None, radius: int) -> np.ndarray:
    """Links (value, smaller value) that join what lies within ``radius`` in two tiles.

    ``two`` is None to compare a tile with itself. Of a dense group only a spanning star is
    returned, not its pairs: its members reach each other through it.
    """
    values = one if two is None else np.concatenate([one, two])
    other, shift = (one, 0) if two is None else (two, len(one))
    parent = np.arange(len(values))

    def root(i: int) -> int:
        while parent[i] != i:
            i = parent[i]
        return int(i)

    step = max(1, _BLOCK // max(1, len(other)))
    for at in range(0, len(one), step):
        near = np.bitwise_count(one[at:at + step, None] ^ other[None, :]) <= radius
        if two is None:
            near[np.arange(len(near)), at + np.arange(len(near))] = False
        for row in np.flatnonzero(near.any(axis=1)):
            mates = np.append(np.flatnonzero(near[row]) + shift, at + row)
            roots = {root(i) for i in np.unique(parent[mates])}
            parent[list(roots)] = parent[mates] = min(roots)
    while (parent != parent[parent]).any():
        parent = parent[parent]
    linked = np.flatnonzero(parent != np.arange(len(values)))
    return np.stack([values[linked], values[parent[linked]]], axis=1).view(np.int64)


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (u, v) that connect all distinct fingerprints (column print) within ``radius``
    bits of each other, directly or through others that are."""
    sized = prints.withColumn("ones", F.bit_count("print"))
    # At most 65 rows: one for each population count.
    counts = {r["ones"]: r["n"] for r in sized.groupBy("ones").agg(F.count("*").alias("n")).collect()}
    first, total = [], 0
    for ones in range(65):
        first.append(total)
        total += -(-counts.get(ones, 0) // TILE_PRINTS)
    first.append(total)
    at = lambda ones: F.element_at(F.array(*map(F.lit, first)), (ones + 1).cast("int"))
    own = F.col("ones")
    tiles = (sized.withColumn("tile", (at(own) + F.pmod(F.xxhash64("print"), at(own + 1) - at(own))).cast("int"))
             .groupBy("ones", "tile").agg(F.collect_list("print").alias("prints")))
    meets = F.sequence(at(F.greatest(own - radius, F.lit(0))), at(F.least(own + radius, F.lit(64)) + 1) - 1)
    pairs = (tiles.select("tile", "prints", F.explode(meets).alias("mate"))
             .select(F.least("tile", "mate").alias("a"), F.greatest("tile", "mate").alias("b"), "prints"))

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        parts = [np.asarray(p, np.int64).view(np.uint64) for p in pair["prints"]]
        found = tile_links(parts[0], parts[1] if len(parts) > 1 else None, radius)
        return pd.DataFrame({"u": found[:, 0], "v": found[:, 1]})

    return pairs.groupBy("a", "b").applyInPandas(compare, "u bigint, v bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Per document: doc_id, print (SimHash) and component_id, the smallest doc_id that it
    reaches through fingerprints at most ``radius`` bits apart, itself included.

    Reads doc_id and text only. Copies share one fingerprint and are compared once. A null
    doc_id stays in its group but is never its smallest id unless all are null.
    """
    checkpoint_dir(docs.sparkSession)
    marked = simhash_fingerprints(docs, shingle_words).checkpoint()
    prints = marked.groupBy("print").agg(F.min("doc_id").alias("least_id"))
    groups = connected_components(fingerprint_links(prints, radius))
    reach = prints.join(groups, F.col("print") == F.col("node"), "left").select(
        F.col("print"), "least_id", F.coalesce("component", "print").alias("component"))
    least = reach.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = reach.join(least, "component").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", "print", "component_id")
