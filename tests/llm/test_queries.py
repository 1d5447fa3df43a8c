"""The jobs over a folder of tables, with their digests and counts, against plain Python."""

import hashlib
import os
import re

import numpy as np
import pytest

from conftest import odd_dir
from tallyframe.llm import queries
from test_dedup import fingerprint, lost_bytes
from test_divergence import audited
from test_exact_search import searched

DIGITS = re.compile(r"[^0-9]")


def luhn(number):
    doubled = [int(d) * (1 + k % 2) for k, d in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(?:\.[0-9]+){3}", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9](?:[\x20-]?[0-9])+", lambda m: 14 <= len(DIGITS.sub("", m[0])) <= 19 and luhn(DIGITS.sub("", m[0]))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(DIGITS.sub("", m[0])) <= 15),
}
SECRETS = {
    "assign": (r"(?ia:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[1]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(spark):
    return [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{odd_dir()}/documents.parquet").select("doc_id", "text").collect()]


@pytest.mark.parametrize("job, kinds", [(queries.personal_data, PERSONAL), (queries.leaked_secrets, SECRETS)], ids=["personal", "secrets"])
def test_spans_found_by_pattern(spark, texts, job, kinds):
    if kinds is SECRETS and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("no tokenizer files")
    found = {r["doc_id"]: r for r in job(spark, odd_dir()).collect()}
    assert len(found) == len(texts)
    for doc, text in texts:
        spans = sorted((m.start(), rank, kind, m.end()) for rank, (kind, (form, holds)) in enumerate(kinds.items())
                       for m in re.finditer(form, text or "") if holds(m))
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert found[doc]["base_sha256"] == sha(",".join(listed)), doc
        assert [found[doc][f"n_{kind}"] for kind in kinds] == [sum(s[2] == kind for s in spans) for kind in kinds]
        assert set(listed) <= set(found[doc]["spans"].split(","))


def test_contamination_report(spark, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    split = lambda text: word.findall((text or "").translate(fold))
    windows = {}
    for item in spark.read.parquet(f"{odd_dir()}/benchmark.parquet").collect():
        words = split(item["text"])
        for k in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[k:k + 13]), set()).add(item["item_id"])
    sizes = {len(w) for w in windows}
    found = {r["doc_id"]: r for r in queries.benchmark_contamination(spark, odd_dir()).collect()}
    for doc, text in texts:
        words, items = split(text), set()
        hit = np.zeros(len(words), bool)
        for size in sizes:
            for k in range(len(words) - size + 1):
                if own := windows.get(tuple(words[k:k + size])):
                    hit[k:k + size] = True
                    items |= own
        r, n = found[doc], int(hit.sum())
        assert (r["n_words"], r["n_hit"], r["n_items"], r["contaminated"]) == (len(words), n, len(items), n > 0 and 20 * n >= len(words))
        assert r["items_sha256"] == sha(",".join(sorted(map(str, items))))


def test_fingerprints_and_groups(spark, texts):
    found = {r["doc_id"]: r for r in queries.simhash_groups(spark, odd_dir()).collect()}
    prints = {doc: fingerprint(text) for doc, text in texts}
    assert {doc: r["fingerprint"] for doc, r in found.items()} == {doc: f"{p:016x}" for doc, p in prints.items()}
    assert all(found[r["component_id"]]["component_id"] == r["component_id"] <= doc for doc, r in found.items())


def test_repeated_bytes_report(spark, texts):
    lost, by_id = lost_bytes(texts), dict(texts)
    for r in queries.repeated_bytes(spark, odd_dir()).collect():
        data, gone = np.frombuffer((by_id[r["doc_id"]] or "").encode(), np.uint8), lost[r["doc_id"]]
        runs = np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1)
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (len(data), gone.sum(), runs, sha(data[~gone].tobytes()))


def test_mixture_meets_every_target(spark, texts):
    found = queries.source_mixture(spark, odd_dir()).toPandas()
    sizes = {doc: len(re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in texts}
    assert dict(zip(found["doc_id"], found["size"], strict=True)) == sizes and (found["taken"] <= 3 * found["size"]).all()
    for _, source in found.groupby(["source_size", "target"]):
        assert abs(source["taken"].sum() - source["target"].iloc[0]) <= 0.5


def test_vector_searches(spark):
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{odd_dir()}/embeddings.parquet").collect()]
    assert {tuple(r) for r in queries.highest_products(spark, odd_dir()).collect()} == searched(rows, lambda i: i % 100 == 0, 10)
    found = {(r["query_id"], r["vec_id"]) for r in queries.similar_vectors(spark, odd_dir()).collect()}
    usable = [(i, v) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and any(v)]
    ids, vectors = np.array([i for i, _ in usable]), np.array([v for _, v in usable], float)
    true = {(q, int(i)) for q, v in usable if q % 20 == 0 for i in [i for i in ids[np.argsort(-(vectors @ np.array(v, float)))] if i != q][:20]}
    assert len(found) == len(true) and len(found & true) >= 0.9 * len(true)


def test_source_audit_report(spark):
    rows = spark.read.parquet(f"{odd_dir()}/documents.parquet").select("text", "lang", "source").collect()
    assert {tuple(r) for r in queries.source_audit(spark, odd_dir()).collect()} == audited(rows, 200)
