"""Audit how far the vocabularies of a language's sources diverge, by sparse row accumulation.

The terms' counts form a sparse matrix of groups by terms for each language, kept term by
term with the groups that have each. To compare a group with all its peers, its terms are
looked up in that index and what each posting contributes is added to one dense accumulator
with a place per peer, so that pairs of postings are never written out. A smoothed share is
above zero even where a term is absent; those baselines are added from the distinct shares
of each group. The index is cut into slices of terms, whose accumulators add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window, functions as F

from tallyframe.llm.text_arrays import hashed_words, text_chunks
from tallyframe.session import work_dir

#: Text counted at once, and counts of a term in a group that one task compares.
COUNT_BYTES = 4 << 20
SLICE_COUNTS = 400_000
UNIT = 1_000_000_000

#: Letters and all that isn't ASCII form terms; A to Z become small letters.
_TERM = np.array([c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 0 for c in range(256)], np.uint8)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs): counts of some megabytes of text at a time."""
    for batch in batches:
        lang, source = (batch.column(k).dictionary_encode() for k in (0, 1))
        group = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
        for chunk in text_chunks(batch.column(2), COUNT_BYTES):
            words = hashed_words(chunk, _TERM)
            own = group[words.row + chunk.first]
            order = np.lexsort((words.hash, own))
            own, key, row = own[order], words.hash[order], words.row[order]
            new = np.append(True, (own[1:] != own[:-1]) | (key[1:] != key[:-1]))[:len(own)]
            heads = np.flatnonzero(new)
            if not len(heads):
                continue
            document = new | np.append(True, row[1:] != row[:-1])
            start, size = words.start[order[heads]], (words.end - words.start)[order[heads]]
            ends = np.cumsum(size)
            letters = _TERM[chunk.data[np.repeat(start - ends + size, size) + np.arange(ends[-1])]]
            term = pa.StringArray.from_buffers(len(heads), pa.py_buffer(np.append(0, ends).astype(np.int32)), pa.py_buffer(letters))
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(own[heads] // len(source.dictionary))),
                 source.dictionary.take(pa.array(own[heads] % len(source.dictionary))), term,
                 pa.array(np.diff(np.append(heads, len(own)))), pa.array(np.add.reduceat(document.astype(np.int64), heads))],
                ["lang", "source", "term", "n", "docs"])


def smoothed_share(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(UNIT * (count + 1) / total), by long division so that nothing overflows."""
    whole, rest = np.divmod(count + 1, total)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, total)
        whole = whole * 1000 + digit
    return whole + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) * (p - q) // q


def _compare_slice(terms: pa.Table, groups: pa.Table, top_terms: int) -> pa.Table:
    """(lang, source, part, item, value) of one slice of a language's terms: what it adds to
    each pair of sources, and each source's ``top_terms`` most overrepresented terms."""
    groups, terms = groups.sort_by("source"), terms.sort_by("term")
    names, own_total, kept = groups["source"].combine_chunks(), groups["own"].to_numpy(), groups["kept"].to_numpy()
    total = np.maximum(own_total + kept, 1)
    none = smoothed_share(np.zeros(len(names), np.int64), total)
    postings = terms["postings"].combine_chunks()
    many = np.diff(postings.offsets.to_numpy()).astype(np.int64)
    first, term = np.cumsum(many) - many, np.repeat(np.arange(len(terms)), many)
    count = postings.flatten().field("n").to_numpy()
    group = pc.index_in(postings.flatten().field("source"), names).to_numpy().astype(np.int64)
    share = smoothed_share(count, total[group])
    in_language = np.add.reduceat(count, first) if len(count) else count
    usual = smoothed_share(in_language, np.maximum(groups["spoken"].to_numpy()[:1] + kept[:1], 1))[term]
    # Distinct shares of every group, as their number is far below that of its terms.
    order = np.lexsort((share, group))
    heads = np.flatnonzero(np.append(True, (np.diff(group[order]) != 0) | (np.diff(share[order]) != 0))[:len(order)])
    peer, level, times = group[order[heads]], share[order[heads]], np.diff(np.append(heads, len(order)))
    by_group = np.argsort(group, kind="stable")
    edges = np.searchsorted(group[by_group], np.arange(len(names) + 1))
    sources, parts, items, values = [], [], [], []
    for g in range(len(names)):
        mine = by_group[edges[g]:edges[g + 1]]
        absent = divergence(none[g], none)
        sums = len(terms) * absent
        levels = peer == g
        sums += ((divergence(level[levels][:, None], none) - absent) * times[levels][:, None]).sum(axis=0)
        np.add.at(sums, peer, (divergence(none[g], level) - absent[peer]) * times)
        # Every posting of the group's terms, found through the index.
        size = many[term[mine]]
        met = np.repeat(first[term[mine]] - np.cumsum(size) + size, size) + np.arange(size.sum())
        p, q, other = np.repeat(share[mine], size), share[met], group[met]
        np.add.at(sums, other, divergence(p, q) - divergence(p, none[other]) - divergence(none[g], q) + absent[other])
        over = mine[share[mine] > usual[mine]]
        value = divergence(share[over], usual[over])
        best = np.lexsort((term[over], -value))[:top_terms]
        others = np.flatnonzero(np.arange(len(names)) != g)
        sources += [g] * (len(others) + len(best))
        parts += ["pair"] * len(others) + ["term"] * len(best)
        items += [names.take(pa.array(others)), terms["term"].combine_chunks().take(pa.array(term[over[best]]))]
        values += [sums[others], value[best]]
    sources = names.take(pa.array(sources, pa.int64()))
    return pa.table({"lang": pa.array([groups["lang"][0].as_py()] * len(sources), pa.string()), "source": sources, "part": pa.array(parts, pa.string()),
                     "item": pa.concat_arrays(items), "value": pa.array(np.concatenate(values))})


def audit_sources(docs: DataFrame, min_documents: int = 3, top_terms: int = 200) -> DataFrame:
    """How each (lang, source) group differs from its peers and its language: lang, source,
    part, item, value and rank.

    A language keeps the terms that ``min_documents`` of its documents have. A group's share of a
    term is 1 + floor(10**9 * (n + 1) / (N + V)), n its occurrences, N those of all kept terms and
    V their number. The divergence of p from q is floor((p - q)**2 / q). Part ``pair`` has every
    other source of the language, with the divergence from it summed over all kept terms; part
    ``term`` the ``top_terms`` terms that the group has and uses more than its language. Ranks are
    by value, largest first, then item.

    ``docs`` has text, lang and source, nulls meaning ''; nothing else is read. A language
    without kept terms has pairs of value 0. The sources of one language are held in memory.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "source-divergence")
    text = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = (text.mapInArrow(_count_terms, "lang string, source string, term string, n bigint, docs bigint")
              .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    (counts.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "n")).alias("postings"), F.sum("docs").alias("docs"))
     .where(F.col("docs") >= min_documents).drop("docs").write.parquet(f"{folder}/terms"))
    terms = spark.read.parquet(f"{folder}/terms")
    totals = terms.select("lang", F.inline("postings")).groupBy("lang", "source").agg(F.sum("n").alias("own"))
    languages = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum(F.size("postings")).alias("counts"))
    slices = 1 + (languages.agg(F.max("counts")).first()[0] or 0) // SLICE_COUNTS
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    groups = (text.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
              .select("lang", "source", zero("own"), zero("kept"))
              .withColumn("spoken", F.sum("own").over(Window.partitionBy("lang")))
              .withColumn("slice", F.explode(F.sequence(F.lit(0), F.lit(slices - 1)))))
    sliced = terms.withColumn("slice", F.pmod(F.xxhash64("term"), F.lit(slices)).cast("int"))
    compared = (sliced.groupBy("lang", "slice").cogroup(groups.groupBy("lang", "slice"))
                .applyInArrow(lambda t, g: _compare_slice(t, g, top_terms), "lang string, source string, part string, item string, value bigint"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    return (compared.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
            .withColumn("rank", F.row_number().over(best)).where((F.col("part") == "pair") | (F.col("rank") <= top_terms)))
