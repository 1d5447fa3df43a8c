"""Source mixing, vector search and preference formatting on small rows made up here."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.llm import permutation_index, preference_format, source_mix


def test_permutations_are_permutations():
    for size in (1, 2, 3, 7, 64, 1000):
        for key in (0, 5):
            assert sorted(source_mix.permuted(np.arange(size), size, key)) == list(range(size))
    assert (source_mix.permuted(np.arange(1000), 1000, 1) != np.arange(1000)).mean() > 0.9


def test_targets_share_what_small_sources_cannot_give():
    assert source_mix.source_targets({"a": 60, "b": 60, "c": 60, None: 60}) == pytest.approx({"a": 240 / 7, "b": 480 / 7, "c": 720 / 7, None: 240 / 7})
    assert source_mix.source_targets({"a": 100, "b": 1, "c": 0}) == pytest.approx({"a": 98, "b": 3, "c": 0})
    assert source_mix.source_targets({}) == {}


@pytest.fixture
def sourced(spark):
    rng = np.random.default_rng(1)
    rows = [(k, " ".join(f"w{k}_{i}" for i in range(rng.integers(0, 200))), ["a", "b", "c", None][k % 4], "x") for k in range(200)]
    return spark.createDataFrame(rows + [(300, None, "a", "x"), (301, " \n", "tiny", "x")], "doc_id bigint, text string, source string, part string")


def test_mix_reaches_its_targets(spark, sourced):
    found = source_mix.taken_words(sourced, block_words=32).toPandas()
    again = source_mix.taken_words(sourced.repartition(5), block_words=32).toPandas()
    assert found.sort_values("doc_id").reset_index(drop=True).equals(again.sort_values("doc_id").reset_index(drop=True))
    assert len(found) == 202 and (found["taken"] <= 3 * found["size"]).all()
    for (target, _), group in found.groupby(["target", "source_size"]):
        assert abs(group["taken"].sum() - target) <= 0.5
    assert source_mix.taken_words(sourced.limit(0)).count() == 0
    assert source_mix.taken_words(sourced.where("doc_id >= 300")).agg(F.sum("taken")).first()[0] == 0


@pytest.mark.parametrize("words", [3, 32, 256])
def test_small_sources_are_not_lost(spark, words):
    """Three sources of 100 words weigh 1, 2 and 3."""
    rows = [(k, " ".join("xyz"[k // 5] * 20), "abc"[k // 5]) for k in range(15)]
    docs = spark.createDataFrame([(i, " ".join(t.split()[:20]), s) for i, t, s in rows], "doc_id long, text string, source string")
    found = source_mix.taken_words(docs, block_words=words).toPandas()
    assert found.groupby(found["doc_id"] // 5)["taken"].sum().tolist() == [50, 100, 150] and (found["taken"] <= 60).all()


def test_taken_words_are_those_of_the_packed_text(spark, sourced):
    packed = Counter(int(w[1:].split("_")[0]) for r in source_mix.packed_blocks(sourced).collect() for w in r["text"].split(" "))
    taken = {r["doc_id"]: r["taken"] for r in source_mix.taken_words(sourced).collect()}
    assert len(taken) == 202 and {doc: n for doc, n in taken.items() if n} == packed


def test_packed_blocks_hold_the_words_in_order(spark, sourced):
    blocks = source_mix.packed_blocks(sourced, block_words=50).toPandas()
    assert blocks["slot"].is_unique and (blocks["n_words"] <= 50).all()
    texts = {r["doc_id"]: r["text"].split() for r in sourced.where("text is not null").collect()}
    for row in blocks.itertuples():
        words = row.text.split(" ")
        assert len(words) == row.n_words and {int(w[1:].split("_")[0]) for w in words} == set(row.doc_ids)
        own = [w for w in words if w.startswith(f"w{row.doc_ids[0]}_")]
        at = texts[row.doc_ids[0]].index(own[0])
        assert texts[row.doc_ids[0]][at:at + len(own)] == own


def test_vector_search_recall_and_ties(spark, monkeypatch):
    monkeypatch.setattr(permutation_index, "BLOCK_VECTORS", 700)
    monkeypatch.setattr(permutation_index, "BLOCK_QUERIES", 40)
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(2000, 16)) * rng.uniform(0.5, 2, size=(2000, 1))
    vectors[600:900] = vectors[600]
    odd = [(9000, None), (9001, [0.0] * 16), (9002, [1.0, None] * 8), (9003, [float("nan")] * 16), (9004, [float("inf")] * 16), (9005, [1.0])]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + odd
    table = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id bigint, embedding array<double>, part int")
    found = permutation_index.nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=20).toPandas()
    assert found.groupby("query_id").size().eq(20).all() and found["query_id"].nunique() == 100
    recall = []
    for query, group in found.groupby("query_id"):
        group = group.sort_values("rank")
        scores = vectors @ vectors[query]
        assert np.allclose(group["score"], scores[group["vec_id"]]) and query not in set(group["vec_id"])
        order = [v for v in np.lexsort((np.arange(2000), -np.round(scores, 9))) if v != query][:20]
        recall.append(len(set(order) & set(group["vec_id"])) / 20)
    assert np.mean(recall) >= 0.9
    every = permutation_index.nearest_neighbours(table, F.col("vec_id") % 500 == 0, k=20, compared=1.0).toPandas()
    for query, group in every.groupby("query_id"):
        assert np.isclose(np.sort(group["score"]), np.sort(np.delete(vectors @ vectors[query], query))[-20:]).all()
    few = permutation_index.nearest_neighbours(table.where("vec_id < 3"), F.col("vec_id") == 0, k=20)
    assert few.count() == 2
    assert permutation_index.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


@pytest.mark.parametrize("length", [64, 256])
def test_vector_search_compares_as_many_as_it_needs(spark, length):
    """Vectors without clusters are the hardest; the longer they are, the more are compared."""
    vectors = np.random.default_rng(length).normal(size=(4096, length))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id bigint, embedding array<double>")
    found = permutation_index.nearest_neighbours(table, F.col("vec_id") % 80 == 0, k=20).toPandas()
    hits = []
    for query, group in found.groupby("query_id"):
        order = np.argsort(-(vectors @ vectors[query]))
        hits.append(np.isin(order[order != query][:20], group["vec_id"]).sum())
    assert np.mean(hits) / 20 >= 0.9


def test_preferences_share_their_prompt(spark):
    """The conversations are made up for this test."""
    schema = "pair_id bigint, turn bigint, role string, text string, prompt string"
    one = [(1, 0, "user", "Hi", ""), (1, 1, "assistant", "Hello.", ""), (1, 2, "user", "Why?", ""), (1, 3, "assistant", "Because é.", ""),
           (2, 0, "user", "Same", ""), (3, 0, "user", None, ""), (4, 0, "user", "lonely", ""), (None, 0, "user", "x", "")]
    two = [(1, 0, "user", "Hi", ""), (1, 1, "assistant", "Hello.", ""), (1, 2, "user", "Why?", ""), (1, 3, "assistant", "No", ""), (1, 4, "user", "Oh", ""),
           (2, 0, "user", "Same", ""), (2, 0, "user", "Same", ""), (3, 0, "assistant", "A", "")]
    found = {r["pair_id"]: r for r in preference_format.format_preferences(
        spark.createDataFrame(one, schema), spark.createDataFrame(two, schema)).collect()}
    assert set(found) == {1, 2, 3}
    row = found[1]
    assert row["prompt"] == "<|user|>\nHi\n<|assistant|>\nHello.\n<|user|>\nWhy?\n" and row["shared_turns"] == 3
    assert [row["chosen"][s["from"]:s["to"]] for s in row["chosen_spans"]] == ["Because é.\n"]
    assert [row["rejected"][s["from"]:s["to"]] for s in row["rejected_spans"]] == ["No\n"]
    assert row["rejected"].endswith("<|user|>\nOh\n")
    assert (found[2]["chosen"], found[2]["rejected"], found[2]["chosen_spans"]) == ("", "", [])
    assert found[3]["prompt"] == "" and found[3]["chosen"] == "<|user|>\n\n"
    assert preference_format.format_preferences(spark.createDataFrame([], schema), spark.createDataFrame(two, schema)).count() == 0
