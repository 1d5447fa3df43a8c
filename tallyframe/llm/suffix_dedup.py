"""Remove byte passages that an earlier document has, by column-wise suffix sorting.

Sorting every suffix of a corpus at once needs all of it in one place, and inserting one
symbol of every whole document per round takes as many rounds as the longest document has
bytes. Only the first 50 bytes of a suffix matter here, so the corpus is first cut into
short strings that can be sorted apart:

1. Every 50-byte window names an anchor, the smallest hash of 20 bytes in it. Equal windows
   name equal anchors. Neighbouring windows with the same anchor form one string.
2. Anchors that only one document has are set aside; their windows cannot repeat.
3. The strings of the other anchors meet by anchor, aligned on it, and are sorted column by
   column from the right: each round puts one more symbol in front of every string and
   updates the order by that symbol alone. After each column, neighbours that share their
   first 50 symbols are equal windows, and the smallest doc_id among them is kept.

Documents are dealt to blocks of about 8 MB. What a block sends about a passage is one
string, however many of its documents hold it. A separator line in every document names one
anchor with ever new text around it. The strings of such anchors are cut into pairs of
neighbouring windows, which meet by the bytes that both have in common instead.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

from tallyframe.llm.text_arrays import prefix_hashes, sliding, span_hashes, text_chunks

SPAN = 50
GRAM = 20
WIDTH = SPAN - GRAM + 1
BLOCK_BYTES = 8 << 20
#: Strings with one anchor, over all blocks, from which on they are cut into pairs of windows.
#: A bucket holds about twice as many.
HOT_STRINGS = 50_000
_PIECE = 1 << 19
_POSITION = np.uint64(20)
_LOW = np.uint64((1 << 20) - 1)


def _strings(table: pa.Table) -> Iterator[tuple[np.ndarray, ...]]:
    """Strings of a block's documents, some at a time: the bytes they are cut from, and for
    each string its row in the table, its place in the text, its first window, how many
    windows it has, its anchor's place (all three in the bytes), its anchor's hash and its own."""
    for chunk in text_chunks(table.column("text")):
        size = len(chunk.data)
        for at in range(0, max(size, 1), _PIECE):
            # Only a chunk of a single long text has more than one piece.
            data = chunk.data[at:at + _PIECE + SPAN - 1]
            if len(data) < SPAN:
                continue
            starts = np.arange(len(data) - GRAM + 1)
            prefixes = prefix_hashes(data)
            hashes = span_hashes(prefixes, starts, starts + GRAM)
            best = sliding(np.minimum, (hashes & ~_LOW) | starts.astype(np.uint64), WIDTH)
            row = np.searchsorted(chunk.bounds - at, np.arange(len(best)), side="right") - 1
            whole = np.arange(len(best)) + SPAN <= (chunk.bounds - at)[row + 1]
            change = np.ones(len(best), bool)
            change[1:] = (best[1:] != best[:-1]) | (row[1:] != row[:-1]) | (whole[1:] != whole[:-1])
            first = np.flatnonzero(change)
            count = np.diff(np.append(first, len(best)))
            first, count = first[whole[first]], count[whole[first]]
            own = row[first]
            yield (data, own + chunk.first, first + at - chunk.bounds[own], first, count,
                   (best[first] & _LOW).astype(np.int64), best[first] >> _POSITION,
                   span_hashes(prefixes, first, first + count + SPAN - 1))


def _parts(prints: np.ndarray, buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """(bucket, indices) of anchors dealt to buckets by their hash."""
    bucket = (prints % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    cuts = np.flatnonzero(np.diff(bucket[order])) + 1
    for part in np.split(order, cuts) if len(order) else []:
        yield int(bucket[part[0]]), part


def _anchor_lists(table: pa.Table, buckets: int) -> pa.Table:
    """A block's distinct anchors by bucket, 6 bytes each: the hash, three bits for the number of
    distinct strings it has here (as a power of 4), and one that is set if two documents share it."""
    found = [(s[6] << _POSITION | s[7] >> np.uint64(44), s[1]) for s in _strings(table)]
    out = []
    if found:
        strings, rows = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.argsort(strings)
        strings, rows = strings[order], rows[order]
        prints = strings >> _POSITION
        heads = np.flatnonzero(np.append(True, prints[1:] != prints[:-1])[:len(prints)])
        if len(heads):
            shared = np.minimum.reduceat(rows, heads) != np.maximum.reduceat(rows, heads)
            distinct = np.add.reduceat(np.append(True, strings[1:] != strings[:-1]).astype(np.int64), heads)
            power = np.searchsorted(4 ** np.arange(1, 8), distinct, side="right").astype(np.uint64)
            values = prints[heads] << np.uint64(4) | power << np.uint64(1) | shared
            for bucket, part in _parts(prints[heads], buckets):
                out.append((bucket, values[part].view(np.uint8).reshape(-1, 8)[:, :6].tobytes()))
    block = table.column("block")[0].as_py()
    return pa.table({"bucket": pa.array([b for b, _ in out], pa.int64()), "block": pa.array([block] * len(out), pa.int64()),
                     "prints": pa.array([p for _, p in out], pa.binary())})


def _shared_anchors(table: pa.Table, hot: int) -> pa.Table:
    """For each block, those of its anchors that more than one document has; the lowest bit is
    set if about ``hot`` strings or more have the anchor."""
    lists = []
    for packed in table.column("prints"):
        raw = np.frombuffer(packed.as_py(), np.uint8).reshape(-1, 6)
        lists.append(np.pad(raw, ((0, 0), (0, 2))).view(np.uint64).ravel())
    values = np.concatenate(lists)
    origin = np.repeat(np.arange(len(lists)), [len(x) for x in lists])
    order = np.argsort(values, kind="stable")
    values = values[order]
    prints = values >> np.uint64(4)
    heads = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    size = np.diff(np.append(heads, len(prints)))
    many = (size > 1) | (np.maximum.reduceat(values & np.uint64(1), heads) > 0)
    strings = np.add.reduceat(4 ** (values >> np.uint64(1) & np.uint64(7)).astype(np.int64), heads)
    marked = prints << np.uint64(1) | np.repeat(strings >= hot, size)
    keep = np.repeat(many, size)
    origin, marked = origin[order[keep]], marked[keep]
    blocks, out = table.column("block").to_pylist(), []
    for k in np.unique(origin):
        out.append((blocks[k], marked[origin == k].tobytes()))
    return pa.table({"block": pa.array([b for b, _ in out], pa.int64()), "prints": pa.array([p for _, p in out], pa.binary())})


def _aligned(data: np.ndarray, first: np.ndarray, count: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """The strings as rows of bytes, their anchors all at column WIDTH - 1; zero outside."""
    column = np.arange(WIDTH - 1 + SPAN)
    place = (anchor - WIDTH + 1)[:, None] + column
    inside = (place >= first[:, None]) & (place < (first + count + SPAN - 1)[:, None])
    return np.where(inside, data[np.clip(place, 0, len(data) - 1)], 0).astype(np.uint8)


_STRING = np.dtype([("begin", np.uint8), ("count", np.uint8), ("text", np.uint8, WIDTH - 1 + SPAN)])
_OWNER = np.dtype([("doc", np.int64), ("at", np.int64)])
_RUN = np.dtype([("doc", np.int64), ("from", np.int64), ("to", np.int64)])


def _first_owners(part: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which strings belong to the smallest document that has them, and the runs the others lose."""
    order = np.lexsort((owner["at"], owner["doc"]))
    doc = owner["doc"][order]
    _, lead, group = np.unique(part[order].view(f"V{_STRING.itemsize}"), return_index=True, return_inverse=True)
    lost = doc != doc[lead][group]
    gone = order[lost]
    runs = np.zeros(len(gone), _RUN)
    runs["doc"], runs["from"] = owner["doc"][gone], owner["at"][gone]
    runs["to"] = runs["from"] + part["count"][gone] + SPAN - 1
    return order[~lost], runs


def _window_pairs(part: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Strings cut into pairs of neighbouring windows, the first at an even column, and for each
    the hash of the bytes that both windows of such a pair have in common."""
    begin = part["begin"].astype(np.int64)
    end = begin + part["count"]
    pairs = (end + 1) // 2 - begin // 2
    of = np.repeat(np.arange(len(part)), pairs)
    column = 2 * (begin[of] // 2 + np.arange(len(of)) - np.repeat(np.cumsum(pairs) - pairs, pairs))
    first, last = np.maximum(begin[of], column), np.minimum(end[of], column + 2)
    out, owners = part[of], owner[of]
    out["begin"], out["count"] = first, last - first
    owners["at"] += first - begin[of]
    place = np.arange(WIDTH - 1 + SPAN)
    out["text"][(place < first[:, None]) | (place >= (last + SPAN - 1)[:, None])] = 0
    common = of * (WIDTH - 1 + SPAN) + column + 1
    return out, owners, span_hashes(prefix_hashes(part["text"].ravel()), common, common + SPAN - 1)


def _block_strings(table: pa.Table, shared: pa.Table, buckets: int) -> pa.Table:
    """A block's strings with shared anchors, by bucket, each distinct one once with its
    smallest document. Its other documents lose the string whatever other blocks hold:
    those runs go along under a negative bucket."""
    out: list[tuple[int, bytes, bytes]] = []
    block = table.column("block")[0].as_py()
    if len(shared):
        marked = np.sort(np.concatenate([np.frombuffer(p.as_py(), np.uint64) for p in shared.column("prints")]))
        prints, hot = marked >> np.uint64(1), (marked & np.uint64(1)).astype(bool)
        strings, owners, anchors, ids = [], [], [], pc.fill_null(table["doc_id"], -1).to_numpy()
        for data, row, at, first, count, anchor, value, _ in _strings(table):
            spot = np.minimum(np.searchsorted(prints, value), len(prints) - 1)
            use = np.flatnonzero(prints[spot] == value)
            part = np.zeros(len(use), _STRING)
            part["text"] = _aligned(data, first[use], count[use], anchor[use])
            part["begin"] = first[use] - anchor[use] + WIDTH - 1
            part["count"] = count[use]
            owner = np.zeros(len(use), _OWNER)
            owner["doc"], owner["at"] = ids[row[use]], at[use]
            strings.append(part), owners.append(owner), anchors.append(spot[use])
        if strings:
            part, owner, spot = (np.concatenate(x) for x in (strings, owners, anchors))
            kept, runs = _first_owners(part, owner)
            part, owner, spot = part[kept], owner[kept], spot[kept]
            cut = hot[spot]
            sent = [(part[~cut], owner[~cut], prints[spot[~cut]])]
            if cut.any():
                pairs, pair_owners, common = _window_pairs(part[cut], owner[cut])
                kept, more = _first_owners(pairs, pair_owners)
                sent.append((pairs[kept], pair_owners[kept], common[kept]))
                runs = np.concatenate([runs, more])
            out.append((-1 - block, b"", _merged(runs).tobytes()))
            for part, owner, value in sent:
                for bucket, some in _parts(value, buckets):
                    out.append((bucket, part[some].tobytes(), owner[some].tobytes()))
    return pa.table({"bucket": pa.array([b for b, _, _ in out], pa.int64()), "block": pa.array([block] * len(out), pa.int64()),
                     "strings": pa.array([s for _, s, _ in out], pa.binary()), "owners": pa.array([o for _, _, o in out], pa.binary())})


def _merged(runs: np.ndarray) -> np.ndarray:
    """Runs of bytes with overlapping and touching ones of a document joined."""
    if not len(runs):
        return runs
    runs = runs[np.lexsort((runs["from"], runs["doc"]))]
    # Documents are laid on one line, far enough apart that one running maximum serves all.
    _, rank = np.unique(runs["doc"], return_inverse=True)
    shift = rank * (int(runs["to"].max()) + 2)
    reach = np.maximum.accumulate(runs["to"] + shift)
    heads = np.append(0, np.flatnonzero(runs["from"][1:] + shift[1:] > reach[:-1]) + 1)
    out = runs[heads]
    out["to"] = np.maximum.reduceat(runs["to"] + shift, heads) - shift[heads]
    return out


def earliest_owners(text: np.ndarray, begin: np.ndarray, count: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each string and each of the first WIDTH columns, the smallest ``doc`` with an equal
    50-byte window from that column on; a string has windows from ``begin``, ``count`` of them."""
    low = np.full((len(text), WIDTH), np.iinfo(np.int64).max)
    columns, order = np.ascontiguousarray(text.T), np.arange(len(text))
    for column in range(WIDTH + SPAN - 2, -1, -1):
        order = order[np.argsort(columns[column][order], kind="stable")]
        if column < WIDTH:
            here = order[(begin[order] <= column) & (column < begin[order] + count[order])]
            if len(here):
                windows = text[here, column:column + SPAN]
                heads = np.append(0, np.flatnonzero((windows[1:] != windows[:-1]).any(axis=1)) + 1)
                least = np.minimum.reduceat(doc[here], heads)
                low[here, column] = np.repeat(least, np.diff(np.append(heads, len(here))))
    return low


def _lost_runs(table: pa.Table) -> pa.Table:
    """(block, runs): the byte runs that documents lose, from one bucket's strings."""
    blocks = table.column("block").to_pylist()
    if table.column("bucket")[0].as_py() < 0:
        return pa.table({"block": table.column("block"), "runs": table.column("owners")})
    parts = [np.frombuffer(s.as_py(), _STRING) for s in table.column("strings")]
    string = np.concatenate(parts)
    owner = np.concatenate([np.frombuffer(o.as_py(), _OWNER) for o in table.column("owners")])
    begin = string["begin"].astype(np.int64)
    low = earliest_owners(string["text"], begin, string["count"].astype(np.int64), owner["doc"])
    lost = np.pad(low < owner["doc"][:, None], ((0, 0), (1, 1))).astype(np.int8)
    which, start = np.nonzero(np.diff(lost, axis=1) == 1)
    stop = np.nonzero(np.diff(lost, axis=1) == -1)[1]
    runs = np.zeros(len(which), _RUN)
    runs["doc"] = owner["doc"][which]
    runs["from"] = owner["at"][which] + start - begin[which]
    runs["to"] = runs["from"] + stop - start + SPAN - 1
    edges = np.searchsorted(which, np.cumsum([0, *(len(p) for p in parts)]))
    return pa.table({"block": pa.array(blocks, pa.int64()),
                     "runs": pa.array([_merged(runs[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)], pa.binary())})


def _without_runs(table: pa.Table, lost: pa.Table) -> pa.Table:
    """Each document's bytes without its lost runs, and where those were."""
    runs = _merged(np.concatenate([np.zeros(0, _RUN), *(np.frombuffer(r.as_py(), _RUN) for r in lost.column("runs"))]))
    kept, spans = [], []
    for doc, text in zip(table.column("doc_id"), table.column("text").cast(pa.large_binary()), strict=True):
        data, own = text.as_py() or b"", runs[:0]
        if doc.is_valid:
            a, b = np.searchsorted(runs["doc"], [doc.as_py(), doc.as_py() + 1])
            own = runs[a:b]
        cuts = [0, *(int(x) for r in own for x in (r["from"], r["to"])), len(data)]
        kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2], strict=True)))
        spans.append([{"from": int(r["from"]), "to": int(r["to"])} for r in own])
    return pa.table({"doc_id": table.column("doc_id"), "n_bytes": pc.binary_length(table["text"]).cast(pa.int64()), "kept": pa.array(kept, pa.binary()), "spans": pa.array(
        spans, pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())])))})


def remove_repeated_bytes(docs: DataFrame, digest: bool = False) -> DataFrame:
    """Per document: doc_id, n_bytes, kept (its remaining UTF-8 bytes) and spans (the byte runs removed).

    A byte goes when a 50-byte string over it also starts in a document with a smaller
    doc_id. Strings are those of the texts as given. ``docs`` has an integer doc_id, which
    must be unique, and text; nothing else is read. Null texts are empty; texts under 50 bytes and
    rows without a doc_id stay whole. With ``digest``, kept is its SHA-256 instead.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    dealt = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))
    by_block = dealt.groupBy("block")
    # Rows without a doc_id take no part, but their block still has its number.
    known = lambda table: table.set_column(1, "text", pc.if_else(pc.is_valid(table["doc_id"]), table["text"], ""))

    def finish(table: pa.Table, lost: pa.Table) -> pa.Table:
        out = _without_runs(table, lost)
        if digest:
            out = out.set_column(2, "kept", pa.array([sha256(k.as_py()).digest() for k in out.column("kept")], pa.binary()))
        return out

    anchors = by_block.applyInArrow(lambda t: _anchor_lists(known(t), blocks), "bucket bigint, block bigint, prints binary")
    hot = HOT_STRINGS
    shared = anchors.groupBy("bucket").applyInArrow(lambda t: _shared_anchors(t, hot), "block bigint, prints binary")
    strings = by_block.cogroup(shared.groupBy("block")).applyInArrow(
        lambda t, s: _block_strings(known(t), s, blocks), "bucket bigint, block bigint, strings binary, owners binary")
    lost = strings.groupBy("bucket").applyInArrow(_lost_runs, "block bigint, runs binary")
    return by_block.cogroup(lost.groupBy("block")).applyInArrow(
        finish, "doc_id bigint, n_bytes bigint, kept binary, spans array<struct<from: bigint, to: bigint>>")
