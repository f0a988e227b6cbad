"""Spelling variants among the words of a corpus, found through variable-length grams.

Every position of a word, with a mark before and one behind it, starts one
gram. It is read letter by letter for as long as the gram so far is frequent in
the vocabulary, so common beginnings give longer and rarer grams. What stands in
a gram alone decides where it ends. So one changed letter can touch only grams
that contain it, and all others stand in both words. If at most m of a word's
grams contain any one letter, a near word shares one of its m + 1 rarest grams:
only those are listed, and words that meet in a list are compared.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.llm.tables import stored

SHORTEST_GRAM, LONGEST_GRAM = 2, 5
_FREQUENT_SHARE = 0.0005
_BLOCK = 500


def corpus_words(documents: DataFrame) -> DataFrame:
    """doc_id and word for each run of Latin letters in the whole texts, with A-Z lower-cased."""
    runs = F.regexp_extract_all("text", F.lit("([A-Za-zÀ-ÿ]+)"))
    lower = F.translate(F.col("word"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return documents.select("doc_id", F.explode(runs).alias("word")).withColumn("word", lower)


def frequent_grams(words: DataFrame, share: float = _FREQUENT_SHARE) -> set[str]:
    """Grams that stand in more than ``share`` of the words and are therefore read on.

    Words have a few positions, so the number of such grams is bounded by a
    few times 1 / share, however many words there are.
    """
    marked = words.select(F.concat(F.lit("<"), "word", F.lit(">")).alias("m"))
    grams = F.flatten(F.array(*[
        F.transform(F.sequence(F.lit(1), F.length("m") - (q - 1)), lambda p, q=q: F.substring(F.col("m"), p, F.lit(q)))
        for q in range(SHORTEST_GRAM, LONGEST_GRAM)
    ]))
    least = share * words.count()
    counted = marked.select(F.explode(F.array_distinct(grams)).alias("gram")).groupBy("gram").count()
    return {row["gram"] for row in counted.where(F.col("count") > least).select("gram").collect()}


def decompose(word: str, frequent: set[str]) -> tuple[list[str], int]:
    """The word's grams, one for each position, and the most of them that contain one letter."""
    marked = f"<{word}>"
    grams, touched = [], [0] * len(marked)
    for start in range(len(marked) - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        while end < len(marked) and end - start < LONGEST_GRAM and marked[start:end] in frequent:
            end += 1
        grams.append(marked[start:end])
        for at in range(start, end):
            touched[at] += 1
    return grams, max(touched[1:-1])


def near_words(words: DataFrame) -> DataFrame:
    """word, n, other and other_n for every two words that one inserted, deleted or replaced letter tells apart, both ways round.

    ``words`` (word, n) must be unique, at least ``LONGEST_GRAM`` letters long
    and a stored table, as it is read several times.
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words))

    @F.pandas_udf("grams array<string>, affected int")
    def decomposed(column: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([decompose(w, frequent.value) for w in column], columns=["grams", "affected"])

    each = words.withColumn("d", decomposed("word")).select("word", "n", "d.affected", F.explode("d.grams").alias("gram"))
    each = stored(each, "grams")
    lists = stored(each.groupBy("gram").agg(F.count("*").alias("size")), "gram_sizes")
    rarest = Window.partitionBy("word").orderBy("size", "gram")
    listed = each.join(lists, "gram").withColumn("place", F.row_number().over(rarest)).where("place <= affected + 1")
    listed = stored(listed.select("gram", "word", "n", "size").distinct(), "gram_lists")

    # A long list is cut into blocks, so that no task has to compare all of it.
    blocks = F.ceil(F.col("size") / _BLOCK).cast("int")
    left = listed.select("gram", F.pmod(F.xxhash64("word"), blocks).cast("int").alias("block"), "word", "n")
    right = listed.select("gram", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    near = left.join(right, ["gram", "block"]).where(
        "word < other and abs(length(word) - length(other)) <= 1 and levenshtein(word, other, 1) = 1"
    )
    near = stored(near.select("word", "n", "other", "other_n").distinct(), "near_words")
    return near.union(near.select("other", "other_n", "word", "n"))


def spelling_variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, ratio: int = 5) -> DataFrame:
    """word, form, root, n, n_near and form_n of every frequent word.

    ``words`` has one row for each occurrence in its column ``word``; nulls,
    words of fewer than ``least_letters`` letters and those that occur less than
    ``least_count`` times are left out, and other columns ignored. A word's form
    is the most frequent word one letter away (of equals, the first in code-point
    order) if that is at least ``ratio`` times as frequent, else null. ``root``
    follows forms to the last one. An empty table gives an empty result.
    """
    if least_letters < LONGEST_GRAM:
        raise ValueError(f"words of fewer than {LONGEST_GRAM} letters need not share a gram with their variants")
    counted = words.where(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= least_count), "words")
    best = F.min_by(F.struct("other", "other_n"), F.struct(-F.col("other_n"), "other"))
    near = near_words(counted).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    near = stored(near.withColumn("best", F.when(F.col("best.other_n") >= ratio * F.col("n"), F.col("best"))), "nearest")

    # Each form is more frequent than its word, so chains are short; every turn doubles the steps taken.
    roots = stored(near.where("best is not null").select("word", F.col("best.other").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("top"))
        turn = stored(roots.join(further, "root", "left").select("word", F.coalesce("top", "root").alias("root"), F.col("top").isNotNull().alias("moved")), "roots")
        roots = turn.select("word", "root")
        if turn.where("moved").isEmpty():
            break
    out = counted.join(near.drop("n"), "word", "left").join(roots, "word", "left")
    return out.select(
        "word", F.col("best.other").alias("form"), F.coalesce("root", "word").alias("root"),
        "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.col("best.other_n").alias("form_n"),
    )
