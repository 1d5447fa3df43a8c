"""Group spelling variants: every word leads to a much commoner word one edit away.

If two words differ by one edit, their first or their last halves are equal. Words are
therefore dealt to shards by both halves; each shard indexes its words in a bidirectional
FM-index and searches them all, matching one half exactly and allowing one error in the
other. A shard passes on one row for each word, however many neighbours it has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tallyframe.llm.fm_index import LEFT, RIGHT, WordIndex
from tallyframe.session import work_dir

#: Words of a text: letters that Latin-1 has, one byte each there.
RUN = r"[A-Za-zÀ-ÿ]"
SHARD_WORDS = 65_536


def lower_ascii(word: Column) -> Column:
    """``word`` with A to Z in lower case and all else as it is."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def long_words(docs: DataFrame, least_letters: int = 7) -> DataFrame:
    """(doc_id, word): every occurrence of a run of at least ``least_letters`` letters in the
    whole texts, A to Z in lower case. Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{RUN}{{{least_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower_ascii(F.col("run")).alias("word"))


def _posts(counted: DataFrame) -> DataFrame:
    """Each word in every shard where it is searched for or found.

    A word of L letters shares L // 2 letters at one end with neighbours as long or longer,
    and (L - 1) // 2 with shorter ones. The words with one half are split into ``parts`` if they
    are very many, and each part searches every other.
    """
    length = F.length("word")
    posts = (counted.withColumn("half", F.explode(F.array_distinct(F.array(F.floor(length / 2), F.floor((length - 1) / 2)))))
             .withColumn("way", F.explode(F.array(F.lit(LEFT), F.lit(RIGHT))))
             .withColumn("ends", F.when(F.col("way") == RIGHT, F.expr("left(word, half)")).otherwise(F.expr("right(word, half)"))))
    full = (posts.groupBy("way", "ends").count().where(F.col("count") > SHARD_WORDS)
            .select("way", "ends", F.ceil(F.col("count") / SHARD_WORDS).alias("parts")))
    own, every = F.pmod(F.crc32(F.col("word").cast("binary")), F.col("parts")), F.sequence(F.lit(0), F.col("parts") - 1)
    cell = lambda found, asks: F.struct(found.alias("found_part"), asks.alias("asking_part"))
    cells = F.array_union(F.transform(every, lambda part: cell(own, part)), F.transform(every, lambda part: cell(part, own)))
    return (posts.join(full, ["way", "ends"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)).cast("bigint"))
            .select("*", own.alias("own"), F.inline(cells)))


def _best_neighbours(table: pa.Table) -> pa.Table:
    """Per word of a shard that asks: how many neighbours it has there, and the commonest."""
    text = np.array([w.encode("latin-1") for w in table["word"].to_pylist()], object)
    count, half, way, own, found, asking, parts = (
        table[c].to_numpy() for c in ("n", "half", "way", "own", "found_part", "asking_part", "parts"))
    words = sorted(set(text[own == found]))
    index, place = WordIndex(words), {w: k for k, w in enumerate(words)}
    size, spread = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    here = np.flatnonzero(own == found)
    at = np.array([place[w] for w in text[here]], np.int64)
    size[at], spread[at] = count[here], table["spread"].to_numpy()[here]
    out = []
    for side in (LEFT, RIGHT):
        asks = np.flatnonzero((own == asking) & (way == side))
        length = np.array([len(w) for w in text[asks]], np.int64)
        query, near = index.one_edit_away(list(text[asks]), half[asks], side, half[asks] == length // 2, half[asks] == (length - 1) // 2)
        row = asks[query]
        keep = spread[near] % parts[row] == found[row]
        if side == LEFT:
            # Words whose first halves are equal too are found by those.
            keep &= np.array([words[w][:half[r]] != text[r][:half[r]] for w, r in zip(near, row, strict=True)], bool)
        row, near = row[keep], near[keep]
        order = np.lexsort((near, -size[near], row))
        row, near = row[order], near[order]
        heads = np.flatnonzero(np.append(True, row[1:] != row[:-1])[:len(row)])
        out.append((row[heads], near[heads], np.diff(np.append(heads, len(row)))))
    row, near, many = (np.concatenate(x) for x in zip(*out, strict=True))
    return pa.table({"word": table["word"].take(pa.array(row)), "n": pa.array(count[row]), "near": pa.array(many.astype(np.int64)),
                     "form": pa.array([words[k].decode("latin-1") for k in near], pa.string()), "form_n": pa.array(size[near])})


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """(word, root): where each word's forms lead in the end. Every step at least doubles its reach."""
    spark, step = forms.sparkSession, 0
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        links.write.parquet(f"{folder}/roots-{step}")
        links, step = spark.read.parquet(f"{folder}/roots-{step}"), step + 1
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if links.join(further, "root", "left_semi").isEmpty():
            return links
        links = links.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))


def group_spellings(words: DataFrame, least_letters: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """Per distinct word: word, form, root, n, n_near and form_n.

    ``words`` has one row for each occurrence, in ``word``; nothing else is read. Nulls,
    words under ``least_letters`` (2 at least) and words under ``least_count`` occurrences take
    no part. Words may hold any Latin-1 characters but line ends. n_near counts the words one
    inserted, deleted or replaced letter away; form is the commonest of them, the first in code
    point order on a tie, if it occurs at least ``ratio`` (2 at least) times as often, and form_n
    its count. root is where forms lead in the end, the word itself if it has none.
    """
    spark, folder = words.sparkSession, work_dir(words.sparkSession, "spelling-variants")
    counted = (words.where(F.length("word") >= max(least_letters, 2)).groupBy("word").agg(F.count("*").alias("n"))
               .where(F.col("n") >= least_count))
    counted.write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    shards = 1 + 3 * counted.count() // SHARD_WORDS
    posts = (_posts(counted).withColumn("spread", F.crc32(F.col("word").cast("binary")))
             .withColumn("shard", F.pmod(F.xxhash64("way", "ends", "found_part", "asking_part"), F.lit(shards))))
    near = (posts.drop("ends").groupBy("shard").applyInArrow(_best_neighbours, "word string, n bigint, near bigint, form string, form_n bigint")
            .unionByName(counted.withColumn("near", F.lit(0).cast("bigint")), allowMissingColumns=True))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))).alias("best")
    much = -F.col("best.less") >= ratio * F.col("n")
    forms = (near.groupBy("word", "n").agg(F.sum("near").alias("n_near"), best)
             .select("word", F.when(much, F.col("best.form")).alias("form"), "n", "n_near",
                     F.when(much, -F.col("best.less")).alias("form_n")))
    forms.write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    return (forms.join(_roots(forms, folder), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
