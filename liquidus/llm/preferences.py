"""Chat formatting of preference pairs.

A pair is a chosen and a rejected conversation. The turns that both begin with
are written once, as the prompt; what follows is written for each side, and
only the assistant's words there are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from liquidus.llm.tables import stored

HEADER = "<|{role}|>\n"
END = "<|end|>\n"


def _header(role: Column) -> Column:
    before, after = HEADER.split("{role}")
    return F.concat(F.lit(before), F.coalesce(role, F.lit("unknown")), F.lit(after))


def format_turns(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """pair_id, part ("prompt", "chosen" or "rejected"), turn, role, header, body and trained.

    Both inputs have pair_id, turn, role and text. One row per turn keeps even
    the longest conversation out of a single task. The prompt ends before the
    first turn number whose rows differ between the sides or are on one side
    only. Headers are never trained on, bodies are if trained is true. A null
    text is written as an empty one, a null role as "unknown"; repeated turns
    are all kept. A pair with one side only has no prompt.
    """
    columns = ["pair_id", "turn", "role", "text"]
    sides = chosen.select(*columns, F.lit("chosen").alias("part")).union(rejected.select(*columns, F.lit("rejected").alias("part")))
    sides = stored(sides, "turns")
    # Equal sets of rows at a turn have equal counts and equal sums of hashes on both sides.
    sign = F.when(F.col("part") == "chosen", 1).otherwise(-1)
    digests = [F.xxhash64("role", "text", F.isnull("role"), F.isnull("text"), F.lit(seed)).cast("decimal(38,0)") for seed in (1, 2)]
    turns = sides.groupBy("pair_id", "turn").agg(F.sum(sign).alias("n"), *[F.sum(sign * d).alias(f"d{i}") for i, d in enumerate(digests)])
    splits = turns.where("n != 0 or d0 != 0 or d1 != 0").groupBy("pair_id").agg(F.min("turn").alias("split"))
    rows = sides.join(splits, "pair_id", "left")
    common = F.col("split").isNull() | (F.col("turn") < F.col("split"))
    rows = rows.withColumn("common", common).where("not common or part = 'chosen'")
    trained = ~F.col("common") & F.coalesce(F.col("role") == "assistant", F.lit(False))
    part = F.when(F.col("common"), "prompt").otherwise(F.col("part"))
    body = F.concat(F.coalesce("text", F.lit("")), F.lit(END))
    return rows.select("pair_id", part.alias("part"), "turn", "role", _header(F.col("role")).alias("header"), body.alias("body"), trained.alias("trained"))


def as_examples(turns: DataFrame) -> DataFrame:
    """One row per pair: prompt, and text and trained character spans [start, end) of chosen and rejected.

    For conversations that fit in a row each. Turns come in order of number, then role and text.
    """
    row = F.struct("turn", "role", "header", "body", "trained")

    def written(rows: Column) -> Column:
        return F.array_join(F.transform(rows, lambda x: F.concat(x["header"], x["body"])), "")

    def spans(rows: Column) -> Column:
        def add(a: Column, x: Column) -> Column:
            start = a["at"] + F.length(x["header"])
            end = start + F.length(x["body"])
            new = F.when(x["trained"], F.array(F.struct(start.alias("start"), end.alias("end")))).otherwise(F.array().cast("array<struct<start:int,end:int>>"))
            return F.struct(end.alias("at"), F.concat(a["spans"], new).alias("spans"))

        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
        return F.aggregate(rows, first, add, lambda a: a["spans"])

    sides = {p: F.array_sort(F.collect_list(F.when(F.col("part") == p, row))) for p in ("prompt", "chosen", "rejected")}
    rows = turns.groupBy("pair_id").agg(*[x.alias(p) for p, x in sides.items()])
    return rows.select(
        "pair_id",
        written(F.col("prompt")).alias("prompt"),
        written(F.col("chosen")).alias("chosen"),
        spans(F.col("chosen")).alias("chosen_spans"),
        written(F.col("rejected")).alias("rejected"),
        spans(F.col("rejected")).alias("rejected_spans"),
    )
