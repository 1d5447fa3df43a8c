"""Remove lines that repeat in runs of three, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

WINDOW_LINES = 3


def repeated_windows(docs: DataFrame) -> DataFrame:
    """(doc_id, at): windows of three lines that also occur earlier in the corpus.

    ``at`` is the window's first line among the document's non-blank lines. Earlier means
    in a document with a smaller doc_id, or higher up in the same one. Equal windows are
    found by 128 bits of hash; their first place comes from an aggregate that combines
    before its shuffle, so a line run that fills much of the corpus stays balanced.
    """
    line = F.filter(F.split("text", "\n"), lambda x: F.trim(x) != "")
    lines = docs.select("doc_id", line.alias("lines")).where(F.size("lines") >= WINDOW_LINES)

    def window(at: Column) -> Column:
        parts = [F.get(F.col("lines"), at + k) for k in range(WINDOW_LINES)]
        return F.struct(at.alias("at"), F.xxhash64(*parts).alias("h1"), F.xxhash64(F.lit(1), *parts).alias("h2"))

    # Windows are hashed inside the array, so that exploding them copies no text.
    hashed = F.transform(F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES), window)
    places = lines.select("doc_id", F.inline(hashed))
    firsts = (places.groupBy("h1", "h2")
              .agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("h1", "h2", "first"))
    return places.join(firsts, ["h1", "h2"]).where(F.struct("doc_id", "at") > F.col("first")).select("doc_id", "at")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """(doc_id, text, n_lines, n_removed): every text without its repeated passages.

    A line goes when it lies in any run of three lines that occurred earlier (see
    :func:`repeated_windows`); overlapping runs merge. The first occurrence always stays, so
    no line is lost from the corpus. Blank lines neither count nor go, except those inside
    a removed run. Null, empty and shorter texts come back unchanged, as do texts whose
    doc_id is null. ``doc_id`` must be unique; other columns are not read.
    """
    covered = (repeated_windows(docs.where("doc_id is not null"))
               .groupBy("doc_id").agg(F.array_sort(F.collect_set("at")).alias("starts")))
    # Starts less than a window apart merge to one run [from, to) of non-blank lines.
    starts = F.col("starts")
    edge = lambda i, step: F.coalesce(F.abs(F.get(starts, i + step) - F.get(starts, i)) > WINDOW_LINES, F.lit(True))
    at = F.sequence(F.lit(0), F.size(starts) - 1)
    heads = F.transform(F.filter(at, lambda i: (i == 0) | edge(i, -1)), lambda i: F.get(starts, i))
    tails = F.transform(F.filter(at, lambda i: edge(i, 1)), lambda i: F.get(starts, i) + WINDOW_LINES)
    runs = covered.select("doc_id", heads.alias("heads"), tails.alias("tails"))
    joined = (docs.select("doc_id", "text").join(runs, "doc_id", "left")
              .withColumn("lines", F.split("text", "\n")))
    # Places of the non-blank lines in the text turn runs of these into runs of all lines.
    solid = joined.withColumn("solid", F.when(F.col("heads").isNotNull(), F.filter(
        F.sequence(F.lit(0), F.size("lines") - 1), lambda i: F.trim(F.get(F.col("lines"), i)) != "")))
    places, lines = F.col("solid"), F.col("lines")
    n_runs = F.size("heads")
    begin = lambda i: F.when(i == 0, 0).otherwise(F.get(places, F.get(F.col("tails"), i - 1) - 1) + 1)
    end = lambda i: F.when(i == n_runs, F.size(lines)).otherwise(F.get(places, F.get(F.col("heads"), i)))
    kept = F.flatten(F.transform(F.sequence(F.lit(0), n_runs),
                                 lambda i: F.slice(lines, begin(i) + 1, end(i) - begin(i))))
    clean = solid.withColumn("kept", F.when(F.col("heads").isNotNull(), kept).otherwise(lines))
    return clean.select(
        "doc_id",
        F.when(F.col("heads").isNotNull(), F.array_join("kept", "\n")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
        F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("n_removed"))
