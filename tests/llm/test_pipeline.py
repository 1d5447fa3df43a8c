"""The whole preparation of a corpus, and each stage alone, on documents made up here."""

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, clean string, score double, block int, part string"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng, folder = random.Random(3), str(tmp_path_factory.mktemp("corpus"))
    words = [a + b + c for a in ("mor", "lin", "tes") for b in ("an", "eth", "ilu") for c in ("do", "ra", "st")]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    texts = {k: prose(rng.randint(30, 90)) for k in range(200)}
    item, passage = prose(40), "\n".join(prose(12) for _ in range(4))
    toxic = set(range(0, 200, 4))
    for k in toxic:
        texts[k] += " grumpfer snarkle blorbus" * 3
    texts |= {201: texts[1], 203: texts[3] + " end", 205: item, 207: prose(20) + "\n" + passage, 209: prose(20) + "\n" + passage, 211: None, 213: "", 215: "word"}
    rows = [(k, t, None, ["a", "b", None][k % 3], len(t or ""), "x", 1.0, 2, "y") for k, t in texts.items()]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(k in toxic)) for k in range(200)] + [(None, 1, 1), (5, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("i1", item), ("i2", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts, toxic


def test_stages_keep_clean_documents(spark, corpus):
    folder, texts, toxic = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gone = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.schema == docs.schema, name
        gone[name] = set(texts) - {r["doc_id"] for r in out.select("doc_id").collect()}
        assert stage(spark, docs.limit(0), folder).count() == 0
    assert gone["toxicity"] == toxic
    assert gone["near-duplicates"] == {201, 203, 213} or gone["near-duplicates"] == {201, 213}
    assert gone["benchmark decontamination"] == {205}
    assert gone["line dedup"] <= {201}


def test_run_packs_what_is_left(spark, corpus):
    folder, texts, toxic = corpus
    blocks = corpus_pipeline.run(spark, folder).collect()
    taken = {doc for r in blocks for doc in r["doc_ids"]}
    assert not taken & (toxic | {201, 205, 211, 213}) and taken < set(texts) and len(taken) > 80
    words = {name: sum(r["n_words"] for r in blocks if r["source"] == name) for name in ("a", "b", None)}
    assert abs(words["b"] - 2 * words["a"]) <= 2 and abs(words[None] - 3 * words["a"]) <= 3
