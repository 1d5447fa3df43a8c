"""Format pairs of conversations for preference training, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

LEARNED_ROLE = "assistant"


def _turns(turns: DataFrame, name: str) -> DataFrame:
    """One row for each pair_id with its turns in order; equal rows count once."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.where("pair_id is not null").groupBy("pair_id").agg(F.array_sort(F.collect_set(turn)).alias(name)))


def _rendered(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("\n"))


def _joined(turns: Column) -> Column:
    return F.array_join(F.transform(turns, _rendered), "")


def _completion(turns: Column) -> Column:
    """The rendered turns with the spans, in code points, that a model should learn."""
    none = F.struct(F.lit(0).alias("length"), F.array().cast("array<struct<from:int,to:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        # Training starts after the role line and includes the line end that closes the turn.
        begin = done["length"] + F.length(turn["role"]) + 5
        end = begin + F.length(turn["text"]) + 1
        span = F.array(F.struct(begin.alias("from"), end.alias("to")))
        return F.struct(end.alias("length"), F.when(turn["role"] == LEARNED_ROLE, F.concat(done["spans"], span))
                        .otherwise(done["spans"]).alias("spans"))

    # The text is joined once; growing it turn by turn would copy long conversations over and over.
    return F.struct(_joined(turns).alias("text"), F.aggregate(turns, none, add)["spans"].alias("spans"))


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """Per pair: pair_id, shared_turns, prompt, chosen, rejected and the spans to learn of both.

    Both inputs have pair_id, turn, role and text; other columns are not read. The longest run of
    opening turns that both conversations share, by role and text, is rendered once as the
    prompt; the remaining turns of each are its completion, in which all but the assistant's
    turns are masked. Null roles and texts are empty. Rows without a pair_id and pairs that lack
    one side are left out; equal conversations have empty completions. Turns with one number
    are ordered by role and text.
    """
    pairs = _turns(chosen, "one").join(_turns(rejected, "two"), "pair_id")
    same = F.zip_with("one", "two", lambda a, b: F.coalesce((a["role"] == b["role"]) & (a["text"] == b["text"]), F.lit(False)))
    parting = F.array_position(same, False)
    shared = F.when(parting == 0, F.size("one")).otherwise(parting - 1).cast("int")
    rest = lambda side: F.slice(side, F.col("shared_turns") + 1, F.greatest(F.size(side) - F.col("shared_turns"), F.lit(0)))
    made = (pairs.withColumn("shared_turns", shared)
            .withColumn("chosen", _completion(rest("one"))).withColumn("rejected", _completion(rest("two"))))
    prompt = _joined(F.slice("one", F.lit(1), F.col("shared_turns")))
    return made.select("pair_id", "shared_turns", prompt.alias("prompt"),
                       F.col("chosen.text").alias("chosen"), F.col("chosen.spans").alias("chosen_spans"),
                       F.col("rejected.text").alias("rejected"), F.col("rejected.spans").alias("rejected_spans"))
