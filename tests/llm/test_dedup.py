"""De-duplication operators against brute force, on small rows made up here."""

import hashlib
import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tallyframe.llm import line_dedup, simhash_tiles, suffix_dedup
from tallyframe.llm.components import connected_components

COLUMNS = "doc_id bigint, text string, lang string, print string, block string, at string"


def frame(spark, rows):
    """Documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, None, "x", "y", "z") for i, t in rows], COLUMNS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    words = ["alpha", "be", "gamma", "délta", "epsilon", "zeta", "eta", "Theta", "io", "kappa"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(words) for _ in range(n))
    shared = prose(30)
    rows = [(k, prose(rng.randint(1, 60))) for k in range(40)]
    rows += [(40 + k, prose(5) + " " + shared[k:] + " " + prose(5)) for k in range(8)]
    copies = [(50 + k, rows[k % 3 + 30][1]) for k in range(12)]
    odd = [(70, None), (71, ""), (72, " \n\t"), (73, "a" * 4000), (74, "a" * 90 + "b"), (75, "é" * 60), (76, "é" * 70), (77, "x"), (None, shared)]
    rows += copies + odd + [(80, shared.upper()), (81, "\n".join([shared] * 4))]
    rng.shuffle(rows)
    return rows


def lost_bytes(rows):
    """Bytes of each text covered by 50-byte strings of a document with a smaller id."""
    out, seen = {}, set()
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        lost = np.zeros(len(data), bool)
        for k, string in enumerate(strings):
            if string in seen:
                lost[k:k + 50] = True
        seen.update(strings)
        out[doc] = lost
    return out


@pytest.mark.parametrize(("block_bytes", "hot"), [(8 << 20, 50_000), (2000, 50_000), (300, 50_000), (2000, 1), (300, 8)])
def test_repeated_bytes_match_brute_force(spark, texts, monkeypatch, block_bytes, hot):
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(suffix_dedup, "HOT_STRINGS", hot)
    expected = lost_bytes(texts)
    found = suffix_dedup.remove_repeated_bytes(frame(spark, texts)).collect()
    assert len(found) == len(texts)
    by_id = dict(texts)
    for row in found:
        data = (by_id[row["doc_id"]] or "").encode()
        lost = expected.get(row["doc_id"], np.zeros(len(data), bool))
        assert bytes(row["kept"]) == bytes(np.frombuffer(data, np.uint8)[~lost])
        marked = np.zeros(len(data), bool)
        for span in row["spans"]:
            marked[span["from"]:span["to"]] = True
        assert (marked == lost).all() and row["n_bytes"] == len(data)
        assert len(row["spans"]) == np.count_nonzero(np.diff(np.append(0, lost.astype(int))) == 1)


def test_long_text_is_cut_into_pieces_without_loss(spark, monkeypatch):
    rng = random.Random(2)
    long = "".join(rng.choice("abcdefgh") for _ in range(3000))
    monkeypatch.setattr(suffix_dedup, "_PIECE", 256)
    monkeypatch.setattr(suffix_dedup, "text_chunks", lambda column: suffix_dedup_chunks(column))
    table = suffix_dedup.pa.table({"text": [long]})
    windows = {at + k for _, _, ats, _, counts, *_ in suffix_dedup._strings(table)
               for at, n in zip(ats, counts, strict=True) for k in range(n)}
    assert windows == set(range(len(long) - 49))


def bucket_bytes(tables, hot, buckets=16):
    """Bytes of strings that each bucket receives from all blocks."""
    pa = suffix_dedup.pa
    lists = pa.concat_tables([suffix_dedup._anchor_lists(t, buckets) for t in tables])
    shared = pa.concat_tables([suffix_dedup._shared_anchors(lists.filter(suffix_dedup.pc.equal(lists["bucket"], b)), hot)
                               for b in range(buckets)])
    sizes = np.zeros(buckets, int)
    for k, table in enumerate(tables):
        own = shared.filter(suffix_dedup.pc.equal(shared["block"], k))
        for row in suffix_dedup._block_strings(table, own, buckets).to_pylist():
            if row["bucket"] >= 0:
                sizes[row["bucket"]] += len(row["strings"])
    return sizes


def test_a_separator_in_every_text_loads_no_bucket():
    rng = random.Random(8)
    noise = lambda n: "".join(rng.choice("abcdefghij klmnop") for _ in range(n))
    texts = [f"{noise(150)}\n{'*' * 40}\n{noise(150)}" for _ in range(4000)]
    tables = [suffix_dedup.pa.table({"doc_id": list(range(k, 4000, 4)), "text": texts[k::4], "block": [k] * 1000}) for k in range(4)]
    whole, cut = bucket_bytes(tables, 10**9), bucket_bytes(tables, 500)
    assert whole.max() > 10 * np.median(whole) and cut.max() < 2 * np.median(cut)


def suffix_dedup_chunks(column):
    from tallyframe.llm.text_arrays import text_chunks
    return text_chunks(column, 200)


def test_digest_is_the_hash_of_what_is_kept(spark, texts):
    kept = {r["doc_id"]: r["kept"] for r in suffix_dedup.remove_repeated_bytes(frame(spark, texts)).collect()}
    for row in suffix_dedup.remove_repeated_bytes(frame(spark, texts), digest=True).collect():
        assert bytes(row["kept"]) == hashlib.sha256(bytes(kept[row["doc_id"]])).digest()


def fingerprint(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    grams = [" ".join(words[k:k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("tile", [16_384, 7])
def test_simhash_groups_match_brute_force(spark, texts, monkeypatch, tile):
    monkeypatch.setattr(simhash_tiles, "TILE_PRINTS", tile)
    rows = [r for r in texts if r[0] is not None]
    prints = np.array([fingerprint(t) for _, t in rows], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None]) <= 3
    group = np.array([i for i, _ in rows])
    for _ in rows:
        group = np.array([group[n].min() for n in near])
    found = {r["doc_id"]: r for r in simhash_tiles.near_duplicate_groups(frame(spark, rows)).collect()}
    for (doc, _), value, least in zip(rows, prints, group, strict=True):
        assert found[doc]["print"] % (1 << 64) == value and found[doc]["component_id"] == least


def test_tile_links_join_dense_and_chained_groups():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 40).astype(np.uint64)
    values = np.unique(np.concatenate([base, *(base ^ np.uint64(1 << b) for b in range(12)), base ^ np.uint64(7), base ^ np.uint64(63)]))
    links = simhash_tiles.tile_links(values, None, 3)
    assert len(links) == len(values) - 40
    split = np.concatenate([simhash_tiles.tile_links(values[::2], None, 3), simhash_tiles.tile_links(values[1::2], None, 3),
                            simhash_tiles.tile_links(values[::2], values[1::2], 3)])
    parent = {int(v): int(v) for v in values.view(np.int64)}
    for _ in range(20):
        for a, b in split.tolist():
            parent[a] = parent[b] = min(parent[a], parent[b])
    assert len(set(parent.values())) == 40


def test_components_of_chains_stars_and_nothing(spark):
    chain = [(k, k + 1) for k in range(0, 30)] + [(100, k) for k in range(101, 120)] + [(7, 7), (None, 3), (200, 199)]
    found = connected_components(spark.createDataFrame(chain, "u bigint, v bigint")).collect()
    assert {tuple(r) for r in found} == ({(k, 0) for k in range(31)} | {(k, 100) for k in range(100, 120)} | {(200, 199), (199, 199)})
    assert connected_components(spark.createDataFrame([], "u bigint, v bigint")).count() == 0


def kept_lines(rows):
    seen, out = set(), {}
    for doc, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        lines = (text or "").split("\n")
        solid = [k for k, line in enumerate(lines) if line.strip(" ")]
        gone = set()
        for k in range(len(solid) - 2):
            run = tuple(lines[i] for i in solid[k:k + 3])
            if run in seen:
                gone.update(range(k, k + 3))
            seen.add(run)
        gone = {solid[k] for k in gone} | {j for k in gone if k + 1 in gone for j in range(solid[k], solid[k + 1])}
        out[doc] = None if text is None else "\n".join(line for k, line in enumerate(lines) if k not in gone)
    return out


def test_line_dedup_matches_brute_force(spark):
    rng = random.Random(9)
    lines = ["one", "two", "three", "four", "five", "", "  ", "six six"]
    rows = [(k, "\n".join(rng.choice(lines) for _ in range(rng.randint(1, 14)))) for k in range(60)]
    rows += [(90, None), (91, ""), (92, "\n\n\n\n"), (93, "a\na\na\na\na"), (94, rows[3][1]), (95, "only\ntwo")]
    found = {r["doc_id"]: r for r in line_dedup.drop_repeated_lines(frame(spark, rows)).collect()}
    for doc, text in kept_lines(rows).items():
        before = dict(rows)[doc]
        assert found[doc]["text"] == text or (not text and not found[doc]["text"]), (doc, before)
        assert found[doc]["n_lines"] == (0 if before is None else len(before.split("\n")))


def test_empty_tables(spark):
    none = frame(spark, [])
    assert suffix_dedup.remove_repeated_bytes(none).count() == 0
    assert simhash_tiles.near_duplicate_groups(none).count() == 0
    assert line_dedup.drop_repeated_lines(none).count() == 0
