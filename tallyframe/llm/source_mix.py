"""Mix sources to target weights by drawing fixed-length blocks of words.

Each source's texts are laid end to end and cut into blocks. The output is a row of
numbered slots in shards. One pseudorandom permutation of all slots gives every source
exactly its share of slots, the last of which takes only the words still owed, so the counts per shard are a multinomial draw conditioned on
the totals; within a source, slots walk through a pseudorandom permutation of its blocks,
a new one for each pass. Permutations are computed from a slot's number alone, so any
slot can be drawn, or drawn again after a failure, without the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tallyframe.llm.text_arrays import mix

WORD = r"[^ \t\n\x0B\f\r]+"
MAX_REPEATS = 3
_BUCKET_DOCS = 512


def permuted(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of range(size), chosen by ``key``, puts each index.

    Four Feistel rounds permute the smallest even number of bits that holds ``size``;
    results outside the range are permuted again until they fall inside.
    """
    size = np.broadcast_to(np.asarray(size, np.uint64), index.shape)
    key = np.broadcast_to(np.asarray(key, np.uint64), index.shape)
    half = np.ceil(np.log2(size.astype(float) + 2) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, left = index.astype(np.uint64), np.arange(len(index))
    while len(left):
        high, low, m = out[left] >> half[left], out[left] & mask[left], mask[left]
        for turn in range(4):
            high, low = low, high ^ (mix(low + (key[left] << np.uint64(3)) + np.uint64(turn + 1)) & m)
        out[left] = (high << half[left]) | low
        left = left[out[left] >= size[left]]
    return out.astype(np.int64)


def source_targets(sizes: dict[str | None, int]) -> dict[str | None, float]:
    """Words that each source should give, from its size in words.

    Sources in code point order, null last, weigh 1, 2, 3, 1, 2, 3 and so on and share
    the corpus size. None gives more than 3 times its size: what exceeds that is shared
    again by weight among the others until nothing does.
    """
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weights = {name: 1 + k % 3 for k, name in enumerate(names)}
    targets, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        unit = left / sum(weights[n] for n in free)
        over = {n for n in free if unit * weights[n] > MAX_REPEATS * sizes[n]}
        for name in over or free:
            targets[name] = float(MAX_REPEATS * sizes[name]) if over else unit * weights[name]
        left -= sum(targets[n] for n in over)
        free = free - over if over else set()
    return targets


def _word_offsets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``at``: the words of its source that come before the document.

    Documents are dealt to hashed buckets within their source, so that no source, however
    large, is summed in one task: first over bucket totals, then inside each bucket.
    """
    rows = docs.groupBy("part").agg(F.count("*").alias("docs"))
    buckets = F.ceil(F.col("docs") / F.greatest(F.lit(float(_BUCKET_DOCS)), F.sqrt("docs")))
    dealt = (docs.join(F.broadcast(rows), "part")
             .withColumn("bucket", F.pmod(F.xxhash64("doc_id", "size"), buckets)))
    before = Window.partitionBy("part").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("part", "bucket").agg(F.sum("size").alias("words"))
              .select("part", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start")))
    within = (Window.partitionBy("part", "bucket").orderBy("doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    return (dealt.withColumn("inner", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, ["part", "bucket"])
            .withColumn("at", F.col("start") + F.col("inner")).drop("bucket", "docs", "start", "inner"))


class Draw(NamedTuple):
    """What the mix takes of a source: its number, its blocks, how often all of them, then how
    many whole blocks more and how many words of one block after those."""

    part: int
    blocks: int
    passes: int
    more: int
    cut: int


def _draw(part: int, size: int, target: float, block_words: int) -> Draw:
    passes, rest = divmod(round(target), size) if size else (0, 0)
    return Draw(part, -(-size // block_words), passes, *divmod(rest, block_words))


def _slots(spark: SparkSession, plan: list[Draw], block_words: int, shard_blocks: int, seed: int) -> DataFrame:
    """(shard, slot, part, block, most) for every output slot; most: words taken of the block."""
    parts, blocks, passes, more, cut = np.array(plan, np.int64).reshape(-1, 5).T
    slots = passes * blocks + more + (cut > 0)
    ends = np.cumsum(slots)
    total = int(slots.sum())

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slot = batch["id"].to_numpy()
            place = permuted(slot, total, seed)
            k = np.searchsorted(ends, place, side="right")
            turn = place - (ends[k] - slots[k])
            key = seed + 1 + parts[k] * (MAX_REPEATS + 1) + turn // blocks[k]
            # In an unfinished pass a source's last block, which may be short, has the last turn.
            unfinished, at = turn // blocks[k] == passes[k], turn % blocks[k]
            last = unfinished & (at == blocks[k] - 1)
            block = permuted(np.where(last, 0, at), np.maximum(blocks[k] - unfinished, 1), key)
            most = np.where((cut[k] > 0) & (turn == slots[k] - 1), cut[k], block_words)
            yield pd.DataFrame({"shard": slot // shard_blocks, "slot": slot, "part": parts[k],
                                "block": np.where(last, blocks[k] - 1, block), "most": most})

    return spark.range(total).mapInPandas(draw, "shard bigint, slot bigint, part int, block bigint, most bigint")


class Mix(NamedTuple):
    """documents: doc_id, size in words, source_size and target (both of the source).
    pieces: part, block, source, doc_id, at (place in the source), words, text.
    slots: shard, slot, part, block, most (words taken of it). Slots and pieces join on part and block."""

    documents: DataFrame
    pieces: DataFrame
    slots: DataFrame
    block_words: int


def mix_sources(docs: DataFrame, block_words: int = 256, shard_blocks: int = 65_536, seed: int = 17) -> Mix:
    """Draw a mix of all sources to their target weights (see :func:`source_targets`).

    ``docs`` has doc_id, text and source; nothing else is read. A source gives its target
    to the nearest word and no block more than 3 times; its last block is cut for that. Documents without
    words, nulls included, have no pieces. The list of sources with their sizes is held in
    memory; null is a source of its own. ``doc_id`` should be unique.
    """
    count = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), "text", count.alias("size"))
    sizes = {r["source"]: r["size"] for r in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    rows, plan = [], []
    for part, (source, target) in enumerate(source_targets(sizes).items()):
        size = sizes[source]
        rows.append((part, source, size, target))
        if size:
            plan.append(_draw(part, size, target, block_words))
    known = docs.sparkSession.createDataFrame(rows, "part int, name string, source_size bigint, target double")
    named = sized.join(F.broadcast(known), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    placed = _word_offsets(named)

    first, last = F.col("at"), F.col("at") + F.col("size")

    def piece(block: Column) -> Column:
        begin, end = F.greatest(first, block * block_words), F.least(last, (block + 1) * block_words)
        text = F.array_join(F.slice("split", (begin - first + 1).cast("int"), (end - begin).cast("int")), " ")
        return F.struct(block.alias("block"), begin.alias("at"), (end - begin).alias("words"), text.alias("text"))

    full = placed.where("size > 0").withColumn("split", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    met = F.sequence(F.floor(first / block_words), F.floor((last - 1) / block_words))
    return Mix(named.select("doc_id", "size", "source_size", "target"),
               full.select("part", "source", "doc_id", F.inline(F.transform(met, piece))),
               _slots(docs.sparkSession, plan, block_words, shard_blocks, seed), block_words)


def _filled_slots(mix: Mix) -> DataFrame:
    """(shard, slot, source, parts): every slot with the pieces of its block in order, up to
    the words it takes."""
    parts = F.array_sort(F.collect_list(F.struct("at", "doc_id", "words", "text")))
    blocks = mix.pieces.groupBy("part", "block").agg(F.first("source").alias("source"), parts.alias("parts"))
    most = F.col("most") + F.col("block") * mix.block_words

    def cut(piece: Column) -> Column:
        words = F.least(piece["words"], most - piece["at"])
        return F.struct(piece["at"].alias("at"), piece["doc_id"].alias("doc_id"), words.alias("words"),
                        F.array_join(F.slice(F.split(piece["text"], " "), F.lit(1), words.cast("int")), " ").alias("text"))

    kept = F.transform(F.filter("parts", lambda piece: piece["at"] < most), cut)
    return (mix.slots.join(blocks, ["part", "block"])
            .select("shard", "slot", "source", F.when(F.col("most") < mix.block_words, kept).otherwise(F.col("parts")).alias("parts")))


def taken_words(docs: DataFrame, **options: int) -> DataFrame:
    """Per document: doc_id, size, source_size, target and taken, the words of it in the text
    that :func:`packed_blocks` gives with the same options, repeats counted."""
    mix = mix_sources(docs, **options)
    taken = (_filled_slots(mix).select(F.inline("parts")).groupBy("doc_id")
             .agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("taken")))
    return (mix.documents.join(taken, "doc_id", "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken")))


def packed_blocks(docs: DataFrame, **options: int) -> DataFrame:
    """The mix itself, one row per slot: shard, slot, source, doc_ids, n_words and text
    (the words of consecutive documents of the source, with single spaces)."""
    return (_filled_slots(mix_sources(docs, **options))
            .select("shard", "slot", "source", F.col("parts.doc_id").alias("doc_ids"),
                    F.aggregate("parts.words", F.lit(0).cast("bigint"), lambda a, b: a + b).alias("n_words"),
                    F.array_join("parts.text", " ").alias("text")))
