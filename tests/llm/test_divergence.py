"""The source audit against whole-number arithmetic over every pair, on texts made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyframe.llm import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def audited(rows, top):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spread, groups = defaultdict(Counter), defaultdict(lambda: defaultdict(Counter))
    for text, lang, source in rows:
        words = [w.translate(fold) for w in TERM.findall(text or "")]
        spread[lang or ""].update(set(words))
        groups[lang or ""][source or ""].update(words)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in spread[lang].items() if n >= 3]
        whole = sum(sources.values(), Counter())
        total = lambda c: sum(c[t] for t in kept) + len(kept)
        share = lambda c: {t: 1 + 10 ** 9 * (c[t] + 1) // n for n in [total(c)] for t in kept}
        usual, shares = share(whole), {s: share(c) for s, c in sources.items()}
        apart = lambda p, q: (p - q) ** 2 // q
        for s, p in shares.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), o) for o, q in shares.items() if o != s]
            terms = [(-apart(p[t], usual[t]), t) for t in kept if sources[s][t] and p[t] > usual[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out |= {(lang, s, part, item, -value, k + 1) for k, (value, item) in enumerate(found)}
    return out


@pytest.mark.parametrize("slice_counts, count_bytes, top", [(400_000, 4 << 20, 200), (20, 100, 5)])
def test_audit_matches_exact_arithmetic(spark, monkeypatch, slice_counts, count_bytes, top):
    monkeypatch.setattr(source_divergence, "SLICE_COUNTS", slice_counts)
    monkeypatch.setattr(source_divergence, "COUNT_BYTES", count_bytes)
    rng = random.Random(top)
    words = ["Alpha", "beta", "gamma,", "dé-lta", "Éa", "éa", "x1y", "слово", "zeta.", "eta", "theta", "日本"]
    text = lambda: " ".join(rng.choice(words) for _ in range(rng.randint(0, 30)))
    rows = [(text(), rng.choice(["de", "en", None, ""]), rng.choice(["a", "b", "c", "ä", None])) for _ in range(150)]
    rows += [("only here", "fr", "a"), (None, "fr", "b"), ("alone " * 3000, "it", "a"), ("", "en", "silent"), ("beta " * 5000, "en", "a")]
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, source string, term string, n int")
    found = {tuple(r) for r in source_divergence.audit_sources(frame, top_terms=top).collect()}
    assert found == audited(rows, top)


def test_no_documents_give_no_rows(spark):
    assert source_divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_shares_are_exact_for_counts_of_any_size():
    rng = random.Random(3)
    for total in (1, 7, 10 ** 9 + 7, 10 ** 15):
        count = rng.randrange(total)
        assert source_divergence.smoothed_share(np.array([count]), np.array([total]))[0] == 1 + 10 ** 9 * (count + 1) // total
