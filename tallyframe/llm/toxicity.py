"""Toxicity scores from a learned lexicon, matched with misspellings and read in context.

The lexicon is a trie of words and word stems that are far commoner in labelled toxic
texts. A Levenshtein automaton is intersected with the trie once, which gives one table of
states that accepts every word of the lexicon and every word one edit away from a long
one; texts then run through the table as arrays. Hits count differently by their context
window: inside quotation marks, among other hits, or alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallyframe.llm.text_arrays import Chunk, runs, text_chunks

#: About this many labelled texts at most are used to learn from.
TRAINING_TEXTS = 20_000
#: The lexicon's size and the share of toxic texts that each term must occur in, unless given.
LEXICON_TERMS = 400
LEAST_SHARE = 0.01
STEM_LETTERS = (4, 5, 6)
FUZZY_LETTERS = 5
WINDOW_WORDS = 8
QUOTES = "\"“”„«»"
THRESHOLD = 0.7
NONE, EXACT, FUZZY = 0, 1, 2


class Automaton(NamedTuple):
    """States of the lexicon's trie crossed with a Levenshtein automaton for one edit.

    ``steps[state, letter]`` is the next state; state 0 is dead and 1 the start.
    ``accepts[state]`` says what a word that ends there is. ``letters`` numbers the
    characters of the lexicon from 2; 1 stands for any other word character.
    """

    steps: np.ndarray
    accepts: np.ndarray
    letters: dict[str, int]


def build_automaton(words: list[str], stems: list[str]) -> Automaton:
    """Accept ``words``, anything that starts with one of ``stems``, and whatever is one
    inserted, missing or wrong letter away from a word of at least FUZZY_LETTERS."""
    trie: list[dict[str, int]] = [{}]
    ends: dict[int, str] = {}
    for term, kind in [*((w, "word") for w in words), *((s, "stem") for s in stems)]:
        node = 0
        for letter in term:
            if letter not in trie[node]:
                trie.append({})
                trie[node][letter] = len(trie) - 1
            node = trie[node][letter]
        ends[node] = "stem" if kind == "stem" else ends.get(node, "long" if len(term) >= FUZZY_LETTERS else "word")
    letters = {c: k + 2 for k, c in enumerate(sorted({c for n in trie for c in n}))}

    def closed(places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        missing = {(child, 1) for node, edits in places if not edits for child in trie[node].values()}
        return frozenset(p for p in places | missing if p[1] == 0 or (p[0], 0) not in places)

    def after(places: frozenset[tuple[int, int]], letter: str | None) -> frozenset[tuple[int, int]]:
        out = {(trie[node][letter], edits) for node, edits in places if letter in trie[node]}
        for node, edits in places:
            if not edits:
                out |= {(node, 1)} | {(child, 1) for child in trie[node].values()}
        return closed(out)

    start = closed({(0, 0)})
    known: dict[frozenset, int] = {frozenset(): 0, start: 1}
    queue, steps, accepts = [start], [np.zeros(len(letters) + 2, np.int32)], [NONE]
    for places in queue:
        here = {ends.get(node) for node, edits in places if not edits}
        near = {ends.get(node) for node, edits in places if edits}
        accepts.append(EXACT if here - {None} else FUZZY if "long" in near else NONE)
        row = np.zeros(len(letters) + 2, np.int32)
        if "stem" in here:
            row[1:] = known[places]
        else:
            for letter in [None, *{c for node, _ in places for c in trie[node]}]:
                then = after(places, letter)
                if then not in known:
                    known[then] = len(known)
                    queue.append(then)
                if letter is None:
                    row[1:] = known[then]
                else:
                    row[letters[letter]] = known[then]
        steps.append(row)
    return Automaton(np.stack(steps), np.array(accepts, np.int8), letters)


def letter_table(letters: dict[str, int]) -> np.ndarray:
    """Letter number of every code point, upper case as lower; 0 separates words."""
    table = np.ones(0x110000, np.uint8 if len(letters) < 250 else np.uint16)
    table[:0xC0] = 0
    table[0x2000:0x2070] = 0
    for code in [*range(48, 58), *range(65, 91), *range(97, 123)]:
        table[code] = 1
    for letter, number in letters.items():
        for form in {letter, letter.upper()}:
            if len(form) == 1:
                table[ord(form)] = number
    return table


def match_words(codes: np.ndarray, start: np.ndarray, length: np.ndarray, machine: Automaton) -> np.ndarray:
    """EXACT, FUZZY or NONE for every word (its first index in ``codes`` and its length)."""
    result = np.zeros(len(start), np.int8)
    active = np.flatnonzero(length >= min(*STEM_LETTERS, FUZZY_LETTERS - 1))
    state, at = np.ones(len(active), np.int32), 0
    while len(active):
        state = machine.steps[state, codes[start[active] + at]]
        at += 1
        over = length[active] == at
        result[active[over]] = machine.accepts[state[over]]
        alive = (state != 0) & ~over
        active, state = active[alive], state[alive]
    return result


def _features(chunk: Chunk, table: np.ndarray, machine: Automaton) -> np.ndarray:
    """Hit counts of each row by context: open, misspelled, quoted, crowded, and their density."""
    rows = len(chunk.bounds) - 1
    points = np.frombuffer(chunk.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    codes = table[points]
    heads = np.concatenate([[0], np.cumsum((chunk.data & 0xC0) != 0x80)])
    bounds = heads[chunk.bounds]
    start, end = runs(codes != 0, bounds)
    edges = np.searchsorted(start, bounds)
    kind = match_words(codes, start, end - start, machine)
    hit = np.flatnonzero(kind)
    row = np.searchsorted(edges, hit, side="right") - 1
    out = np.zeros((rows, 5))
    if len(hit):
        left = np.maximum(hit - WINDOW_WORDS, edges[row])
        right = np.minimum(hit + WINDOW_WORDS, edges[row + 1] - 1)
        quotes = np.concatenate([[0], np.cumsum(np.isin(points, [ord(q) for q in QUOTES]))])
        before = quotes[start[hit]] - quotes[np.maximum(start[left] - 1, bounds[row])]
        behind = quotes[np.minimum(end[right] + 1, bounds[row + 1])] - quotes[end[hit]]
        quoted = (before % 2 == 1) & (behind > 0)
        crowd = np.searchsorted(hit, right, side="right") - np.searchsorted(hit, left) > 1
        for k, which in enumerate((~quoted & (kind[hit] == EXACT), ~quoted & (kind[hit] == FUZZY), quoted, crowd & ~quoted)):
            np.add.at(out[:, k], row[which], 1)
        out[:, 4] = out[:, :2].sum(axis=1) * 100 / np.maximum(np.diff(edges), 20)
    return np.log1p(out)


def context_features(docs: DataFrame, machine: Automaton) -> DataFrame:
    """(doc_id, features) for every text."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        table = letter_table(own.letters)
        for batch in batches:
            parts = [_features(chunk, table, own) for chunk in text_chunks(batch.column(1))]
            rows = np.concatenate([np.zeros((0, 5)), *parts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(list(rows), pa.list_(pa.float64()))], ["doc_id", "features"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, features array<double>")


def learn_lexicon(texts: DataFrame, most_terms: int | None = LEXICON_TERMS,
                  least_share: float = LEAST_SHARE) -> tuple[list[str], list[str]]:
    """(words, stems) that mark the toxic ones of ``texts`` (text, toxic).

    A term must occur in 3 toxic texts and ``least_share`` of them, and be at least 20 times
    commoner there than in the others. Of nested stems the shortest that qualifies is kept, then
    the ``most_terms`` that are in most toxic texts; None keeps them all.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}{4,}"), F.lit(0)))
    terms = F.array_distinct(F.concat(words, *(
        F.transform(F.filter(words, lambda w, n=n: F.length(w) > n), lambda w, n=n: F.concat(F.substring(w, 1, n), F.lit("*")))
        for n in STEM_LETTERS)))
    total = texts.agg(F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*")).first()
    toxic, clean = total[0], total[1] - total[0]
    seen = (texts.select("toxic", F.explode(terms).alias("term")).groupBy("term")
            .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n")))
    lift = ((F.col("bad") + 0.5) / (toxic + 1)) / ((F.col("n") - F.col("bad") + 0.5) / (clean + 1))
    # Their number is bounded by the texts that are learned from.
    best = seen.where((F.col("bad") >= max(3, least_share * toxic)) & (lift >= 20)).orderBy(F.desc("bad"), "term").collect()
    found = {r["term"] for r in best}
    covered = lambda t: any(t[:n] + "*" in found for n in STEM_LETTERS if n < len(t.rstrip("*")))
    kept = sorted([r["term"] for r in best if not covered(r["term"])][:most_terms])
    return [t for t in kept if t[-1] != "*"], [t[:-1] for t in kept if t[-1] == "*"]


def fit_weights(features: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a slight penalty, by Newton's method; the last is the intercept."""
    x = np.column_stack([features, np.ones(len(features))])
    weights, penalty = np.zeros(x.shape[1]), np.diag([0.05] * features.shape[1] + [1e-3])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (chance - toxic) + penalty @ weights
        step = np.linalg.solve((x * (chance * (1 - chance))[:, None]).T @ x + penalty, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, train: Column | None = None,
                   most_terms: int | None = LEXICON_TERMS, least_share: float = LEAST_SHARE) -> DataFrame:
    """Per document: doc_id, score from 0 to 1, predicted (1 from a score of 0.7).

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0, 1 or null); other columns
    are not read. Learns from the labelled texts where ``train`` (a condition on doc_id)
    holds, at most about TRAINING_TEXTS of them, picked by a hash of their id; the last two
    arguments are those of :func:`learn_lexicon`. Null and
    empty texts get the score of a text without hits. Without toxic labels to learn from
    every score is that of the smoothed share of toxic texts.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null")
    if train is not None:
        usable = usable.where(train)
    usable = usable.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = TRAINING_TEXTS / max(1, usable.count())
    sample = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's size is bounded above, so that it can go to every executor.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    machine = build_automaton(*learn_lexicon(texts, most_terms, least_share))
    known = (context_features(texts, machine).join(F.broadcast(sample), "doc_id").select("features", "toxic").collect())
    weights = fit_weights(np.array([r["features"] for r in known]).reshape(-1, 5), np.array([r["toxic"] for r in known], float))
    total = F.lit(float(weights[-1]))
    for k, weight in enumerate(weights[:-1]):
        total = total + F.col("features")[k] * float(weight)
    return (context_features(docs, machine).select("doc_id", (1 / (1 + F.exp(-total))).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
