"""Spelling variants against comparing every pair, on words made up here."""

import random
from collections import Counter

import numpy as np
import pytest

from tallyframe.llm import spelling_variants
from tallyframe.llm.fm_index import LEFT, RIGHT, WordIndex


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    a, b = sorted((a, b), key=len)
    k = next((k for k in range(len(a)) if a[k] != b[k]), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def grouped(words, ratio=10):
    """word: (form, root, n, n_near, form_n), by comparing all pairs."""
    counts = {w: n for w, n in Counter(words).items() if w and len(w) >= 7 and n >= 2}
    forms, near = {}, {}
    for w, n in counts.items():
        near[w] = [v for v in counts if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= ratio * n else None
    out = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out[w] = (forms[w], root, n, len(near[w]), counts.get(forms[w]))
    return out


def test_index_finds_every_word_one_edit_away():
    rng = random.Random(1)
    for size in (1, 2, 70, 70, 70):
        words = sorted({bytes(rng.choice(b"ab\xe9") for _ in range(rng.randint(3, 8))) for _ in range(size)})
        half, every = np.array([len(w) // 2 for w in words]), np.ones(len(words), bool)
        for way in (LEFT, RIGHT):
            found = WordIndex(words).one_edit_away(words, half, way, every, every)
            shared = lambda a, b, h: a[:h] == b[:h] if way == RIGHT else a[len(a) - h:] == b[-h:]
            assert sorted(zip(*found, strict=True)) == [(i, j) for i, a in enumerate(words) for j, b in enumerate(words)
                                                        if one_edit(a, b) and shared(a, b, len(a) // 2)]


@pytest.mark.parametrize("shard", [65_536, 40, 7])
def test_groups_match_comparing_every_pair(spark, monkeypatch, shard):
    """Small shards split the words that share a half, too."""
    monkeypatch.setattr(spelling_variants, "SHARD_WORDS", shard)
    rng = random.Random(shard)
    stems = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 10))) for _ in range(60)] + ["aaaaaaa", "aaaaaaaa", "a" * 900]
    words = [w for s in stems for w in [s] * rng.choice([1, 2, 3, 40])]
    words += [w[:k] + w[k + 1:] for w in words for k in [rng.randrange(len(w))] if rng.random() < 0.3]
    words += ["variants"] * 250 + ["varjants"] * 25 + ["varjant"] * 2 + [None, "", "x"]
    frame = spark.createDataFrame([(w, 1, "z") for w in words], "word string, n int, form string")
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in spelling_variants.group_spellings(frame).collect()}
    assert found == grouped(words)
    assert found["varjant"][:2] == ("varjants", "variants")


def test_words_are_whole_runs_of_letters(spark):
    docs = spark.createDataFrame([(1, "Überfahrt und STRASSENBAHN, kurz\nstraßenbahn2x Straßen-Bahn"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling_variants.long_words(docs).collect()] == [
        (1, "Überfahrt".replace("U", "u")), (1, "strassenbahn"), (1, "straßenbahn"), (1, "straßen")]


def test_no_words_give_no_groups(spark):
    assert spelling_variants.group_spellings(spark.createDataFrame([], "word string")).collect() == []
