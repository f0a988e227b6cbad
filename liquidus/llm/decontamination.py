"""Finding benchmark passages in documents by winnowed fingerprints.

Of every few neighbouring word k-grams, the one with the smallest hash is a
fingerprint, so any passage of at least ``span`` common words leaves a common
fingerprint. Documents that share one are looked at again: matching k-grams in
a row are extended to whole common runs, and runs of a full window count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liquidus.llm.tables import stored

_BROADCAST_ROWS = 200_000  # about 5 MB of fingerprints


def words_of(text: Column) -> Column:
    """The runs of digits, letters a-z and characters beyond ASCII; A-Z are lower-cased, other capitals kept."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    lowered = F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    return F.array_remove(F.split(F.coalesce(lowered, F.lit("")), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _grams(words: str, k: int) -> str:
    """SQL for the hashes of all runs of ``k`` words, in order."""
    return f"if(size({words}) < {k}, array(), transform(sequence(1, greatest(size({words}) - {k - 1}, 1)), i -> xxhash64(slice({words}, i, {k}))))"


def _winnowed(grams: str, window: int) -> str:
    """SQL for the distinct smallest hashes of all runs of ``window`` hashes."""
    return (
        f"array_distinct(if(size({grams}) < {window}, array(), "
        f"transform(sequence(1, greatest(size({grams}) - {window - 1}, 1)), i -> array_min(slice({grams}, i, {window})))))"
    )


def _small(rows: DataFrame) -> DataFrame:
    """Broadcast ``rows`` if they are few; else Spark joins them by shuffling."""
    return F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def find_passages(documents: DataFrame, benchmark: DataFrame, span: int = 13) -> tuple[DataFrame, DataFrame]:
    """(documents with n_words, passages).

    The first table has doc_id and n_words for every row of ``documents``; null
    texts have no words. The second has doc_id, item_id, start and length (in
    words) of every run that a document shares with an item and that holds
    ``span`` consecutive words of it, or the whole item if it is shorter. Items
    without words or id are left out, and repeated rows don't repeat passages.
    """
    items = benchmark.where("item_id is not null").select("item_id", words_of(F.col("text")).alias("words")).where("size(words) > 0")
    items = stored(items.distinct().withColumn("needed", F.least(F.size("words"), F.lit(span))), "items")
    # Items of fewer words than the span need shorter fingerprints; each such size, if any, has its own.
    sizes = sorted(r["needed"] for r in items.select("needed").distinct().collect()) or [span]
    grams = {n: min(5, n) for n in sizes}

    prints = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    prints = prints.select("doc_id", F.size("words").cast("long").alias("n_words"), *[F.expr(_grams("words", k)).alias(f"grams{n}") for n, k in grams.items()])
    prints = stored(prints.select("doc_id", "n_words", *[F.expr(_winnowed(f"grams{n}", n - k + 1)).alias(f"prints{n}") for n, k in grams.items()]), "fingerprints")

    passages = [_passages(documents, prints.select("doc_id", F.explode(f"prints{n}").alias("print")), items.where(F.col("needed") == n), n, k) for n, k in grams.items()]
    return prints.select("doc_id", "n_words"), reduce(DataFrame.union, passages).distinct()


def _passages(documents: DataFrame, prints: DataFrame, items: DataFrame, needed: int, k: int) -> DataFrame:
    """doc_id, item_id, start and length of common runs of at least ``needed`` words, found by k-grams."""
    item_grams = items.select("item_id", F.xxhash64("words").alias("item_text"), F.expr(_grams("words", k)).alias("grams"))
    item_prints = item_grams.select(F.explode(F.expr(_winnowed("grams", needed - k + 1))).alias("print")).distinct()
    suspects = stored(prints.join(_small(item_prints), "print", "left_semi").select("doc_id").distinct(), "suspects")

    again = documents.select("doc_id", "text").join(suspects, "doc_id", "left_semi").distinct()
    again = again.select("doc_id", F.xxhash64("text").alias("doc_text"), words_of(F.col("text")).alias("words")).select("doc_id", "doc_text", F.posexplode(F.expr(_grams("words", k))).alias("at", "gram"))
    hits = again.join(_small(item_grams.select("item_id", "item_text", F.posexplode("grams").alias("item_at", "gram"))), "gram")
    # On one alignment of document and item, neighbouring hits form a common run. An id can stand for several texts.
    hits = hits.withColumn("shift", F.col("at") - F.col("item_at"))
    alignment = ["doc_id", "doc_text", "item_id", "item_text", "shift"]
    aligned = Window.partitionBy(*alignment).orderBy("at")
    runs = hits.withColumn("run", F.col("at") - F.row_number().over(aligned)).groupBy(*alignment, "run")
    runs = runs.agg(F.min("at").alias("start"), (F.count("*") + (k - 1)).alias("length")).where(F.col("length") >= needed)
    return runs.select("doc_id", "item_id", "start", "length")


def contamination(documents: DataFrame, benchmark: DataFrame, span: int = 13, percent: int = 5) -> DataFrame:
    """doc_id, n_words, n_hit, n_items, item_ids and contaminated for every document.

    n_hit counts the document's words inside any shared passage, item_ids are
    the items as text, sorted. A document is contaminated when at least
    ``percent`` per cent of its words, and at least one, are hit. Without
    benchmark items nothing is.
    """
    sizes, passages = find_passages(documents, benchmark, span)
    passages = stored(passages, "passages")
    places = passages.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("at")).distinct()
    hit = places.groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    found = passages.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    out = sizes.join(hit, "doc_id", "left").join(found, "doc_id", "left")
    out = out.withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("long"))).withColumn("item_ids", F.coalesce("item_ids", F.array().cast("array<string>")))
    contaminated = (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))
    return out.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), "item_ids", contaminated.alias("contaminated"))
