"""Find benchmark items inside training documents by winnowed word fingerprints.

Both sides keep the smallest hash of 5 consecutive words in every stretch of 9 such
hashes. Any 13 words that occur in an item and in a document lie in equal stretches, so
they are certain to share a fingerprint; the fingerprints are joined, and each document is
then compared word for word with the items it met to find every word that a shared window
covers. Items shorter than a window use a shorter stretch that just fits them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tallyframe.llm.text_arrays import Chunk, gram_hashes, hashed_words, text_chunks, winnow

WINDOW_WORDS = 13
GRAM_WORDS = 5
#: Fingerprints of benchmark items up to this number (16 bytes each) are broadcast; more
#: are joined by a shuffle.
BROADCAST_PRINTS = 1_000_000


def word_table() -> np.ndarray:
    """Digits, lower-cased letters and all non-ASCII bytes make words; the rest separates."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    table[:48] = table[58:65] = table[91:97] = table[123:128] = 0
    return table


def _prints(chunk: Chunk, lengths: list[int], own_length: bool) -> list[tuple[np.ndarray, ...]]:
    """(row, window length, fingerprint) arrays of a chunk.

    ``own_length`` takes each row only at the window length that its word count calls for.
    """
    words = hashed_words(chunk, word_table())
    counts = np.bincount(words.row, minlength=len(chunk.bounds) - 1)
    found = []
    for length in lengths:
        gram = min(GRAM_WORDS, length)
        width = length - gram + 1
        if len(words.row) < length:
            continue
        whole = words.row[:len(words.row) - length + 1] == words.row[length - 1:]
        if own_length:
            whole &= np.minimum(counts, WINDOW_WORDS)[words.row[:len(whole)]] == length
        grams = gram_hashes(words.hash, gram)
        at = winnow(grams, whole, width)
        found.append((words.row[at], np.full(len(at), length), grams[at].view(np.int64)))
    return found


def fingerprints(texts: DataFrame, id_col: str, lengths: list[int], own_length: bool = False) -> DataFrame:
    """Winnowed fingerprints of every text: (``id_col``, window, print)."""
    kind = texts.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                for row, length, value in _prints(chunk, lengths, own_length):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(row + chunk.first)),
                         pa.array(length, pa.int32()), pa.array(value, pa.int64())],
                        [id_col, "window", "print"])

    return texts.select(id_col, "text").mapInArrow(run, f"`{id_col}` {kind}, window int, print bigint")


def _covered(doc: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Which document words lie in an occurrence of a window of the item (word hashes)."""
    length = min(len(item), WINDOW_WORDS)
    hit = np.zeros(len(doc) + 1, np.int64)
    if 0 < length <= len(doc):
        at = np.flatnonzero(np.isin(gram_hashes(doc, length), gram_hashes(item, length)))
        np.add.at(hit, at, 1)
        np.add.at(hit, at + length, -1)
    return np.cumsum(hit[:-1]) > 0


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    table, known = word_table(), {}

    def item_words(text: str) -> np.ndarray:
        if text not in known:
            if len(known) > 10_000:
                known.clear()
            chunk = next(text_chunks(pa.array([text])))
            known[text] = hashed_words(chunk, table).hash
        return known[text]

    for batch in batches:
        counts = np.zeros(len(batch), np.int64)
        hits = np.zeros(len(batch), np.int64)
        matched: list[list] = [[] for _ in range(len(batch))]
        for chunk in text_chunks(batch.column(1)):
            words = hashed_words(chunk, table)
            rows = len(chunk.bounds) - 1
            edges = np.searchsorted(words.row, np.arange(rows + 1))
            counts[chunk.first:chunk.first + rows] = np.diff(edges)
            met = batch.column(2).slice(chunk.first, rows)
            for row in np.flatnonzero(met.is_valid().to_numpy(zero_copy_only=False)):
                doc = words.hash[edges[row]:edges[row + 1]]
                covered = np.zeros(len(doc), bool)
                for item in met[int(row)].as_py():
                    part = _covered(doc, item_words(item["text"]))
                    if part.any():
                        covered |= part
                        matched[chunk.first + row].append(item["item_id"])
                hits[chunk.first + row] = covered.sum()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(counts), pa.array(hits), pa.array(matched, pa.list_(pa.string()))],
            ["doc_id", "n_words", "n_hit", "items"])


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, items (ids as sorted strings), contaminated.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are not
    read. ``n_hit`` counts the words inside any occurrence of 13 consecutive item words (of
    the whole item, if shorter); a document is contaminated when they are at least 5 % of
    its words. Null and empty texts have no words and are clean; items without words or id
    match nothing; repeated items each count. Rows with a null doc_id are counted but not
    compared.
    """
    items = benchmark.select("item_id", "text").where("item_id is not null")
    item_prints = fingerprints(items, "item_id", list(range(1, WINDOW_WORDS + 1)), own_length=True)
    found = {r["window"]: r["n"] for r in item_prints.groupBy("window").agg(F.count("*").alias("n")).collect()}
    small = sum(found.values()) <= BROADCAST_PRINTS
    doc_prints = fingerprints(docs.where("doc_id is not null"), "doc_id", sorted(found))
    met = (doc_prints.join(F.broadcast(item_prints) if small else item_prints, ["window", "print"])
           .select("doc_id", "item_id").distinct())
    texts = items.select(F.col("item_id"), F.col("text").alias("item_text")).distinct()
    wanted = (met.join(texts, "item_id")
              .groupBy("doc_id")
              .agg(F.collect_list(F.struct(F.col("item_id").cast("string").alias("item_id"),
                                           F.col("item_text").alias("text"))).alias("met")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text").join(wanted, "doc_id", "left")
            .select("doc_id", "text", "met")
            .mapInArrow(_measure, f"doc_id {kind}, n_words bigint, n_hit bigint, items array<string>")
            .withColumn("items", F.array_sort("items"))
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))
