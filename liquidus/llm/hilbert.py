"""Sharding along a Hilbert curve through several metadata columns.

Rows that are close in all the columns get close positions on the curve, so
each shard, a run of positions, covers narrow ranges of every column and
readers can skip whole shards whichever column they filter on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from liquidus.llm.tables import stored


def hilbert_index(levels: list[Column], bits: int) -> Column:
    """Position on the Hilbert curve of a cell given by one level (0 to 2**bits - 1) per dimension."""
    n = len(levels)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("q"), F.lit(i).alias("i")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def undo(x: Column, step: Column) -> Column:
        # Turn back the rotation and reflection of one level of the curve in one dimension.
        q, i = step["q"], step["i"]
        first, own = F.get(x, F.lit(0)), F.get(x, i)
        flip = own.bitwiseAND(q) != 0
        swap = first.bitwiseXOR(own).bitwiseAND(q - 1)
        return F.transform(
            x,
            lambda v, j: v.bitwiseXOR(F.when(j == 0, F.when(flip, q - 1).otherwise(swap)).otherwise(0)).bitwiseXOR(
                F.when((j == i) & (i > 0) & ~flip, swap).otherwise(0)
            ),
        )

    cell = F.array(*[level.cast("int") for level in levels])
    turned = F.aggregate(steps, cell, undo) if bits > 1 else cell
    # Gray code: each dimension takes in the ones before it, then all take in the last one's higher bits.
    gray = F.transform(turned, lambda v, j: F.aggregate(F.slice(turned, F.lit(1), j + 1), F.lit(0), lambda a, b: a.bitwiseXOR(b)))
    last = F.element_at(gray, -1)
    masks = F.array(*[F.lit((1 << b) - 1) for b in range(bits)])
    carry = F.aggregate(masks, F.lit(0), lambda a, m: a.bitwiseXOR(F.when(last.bitwiseAND(m + 1) != 0, m).otherwise(0)))
    places = F.array(*[F.struct(F.lit(b).alias("b"), F.lit(i).alias("i")) for b in range(bits - 1, -1, -1) for i in range(n)])
    return F.aggregate(
        places,
        F.struct(F.lit(0).cast("long").alias("index"), gray.alias("x"), carry.alias("carry")),
        lambda a, p: F.struct(
            (a["index"] * 2 + F.call_function("getbit", F.get(a["x"], p["i"]).bitwiseXOR(a["carry"]), p["b"])).alias("index"),
            a["x"].alias("x"),
            a["carry"].alias("carry"),
        ),
        lambda a: a["index"],
    )


def _text_cuts(rows: DataFrame, name: str, levels: int) -> list[str]:
    """Values that cut a text column into up to ``levels`` runs of about equal row counts.

    The distinct values are sorted and stored in runs, one a task; counts within
    the runs and a total for each run give every value its place. Only the cuts
    come to the driver.
    """
    text = F.col(f"`{name}`")
    values = rows.where(text.isNotNull()).groupBy(text.alias("value")).count().orderBy("value")
    values = stored(values.select("value", "count", F.spark_partition_id().alias("run")), "values")
    runs = values.groupBy("run").agg(F.sum("count").alias("in_run"))
    total = runs.agg(F.sum("in_run")).first()[0]
    if not total:
        return []
    earlier = F.sum("in_run").over(Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1))
    runs = F.broadcast(runs.select("run", F.coalesce(earlier, F.lit(0)).alias("earlier")))  # one row a task of the sort
    within = F.sum("count").over(Window.partitionBy("run").orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    placed = values.withColumn("end", within).join(runs, "run").withColumn("end", F.col("end") + F.col("earlier"))
    cuts = placed.where(f"(end * {levels}) div {total} > ((end - count) * {levels}) div {total} and end < {total}")
    return [r["value"] for r in cuts.select("value").collect()]


def curve_position(rows: DataFrame, dimensions: list[str], bits: int = 4) -> Column:
    """Each row's position on the curve; every dimension is cut into up to 2**bits levels of about equal numbers of rows.

    Equal values share a level. Nulls and not-a-numbers are on the lowest one.
    """
    levels = 1 << bits
    text = [name for name in dimensions if rows.schema[name].dataType.simpleString() == "string"]
    numbers = {name: F.nanvl(F.col(f"`{name}`").cast("double"), F.lit(None).cast("double")) for name in dimensions if name not in text}
    parts = [k / levels for k in range(1, levels)]
    cuts = {name: _text_cuts(rows, name, levels) for name in text}
    if numbers:
        found = rows.agg(*[F.percentile_approx(x, parts, 1000).alias(str(i)) for i, x in enumerate(numbers.values())]).first()
        cuts |= dict(zip(numbers, found))
    places = []
    for name in dimensions:
        above = [F.when(numbers.get(name, F.col(f"`{name}`")) > cut, 1).otherwise(0) for cut in sorted(set(cuts[name] or []))]
        places.append(sum(above, F.lit(0)))
    return hilbert_index(places, bits)


def shard_along_curve(rows: DataFrame, key: str, dimensions: list[str], shards: int, bits: int = 4) -> DataFrame:
    """``rows`` with columns ``shard`` (0 to ``shards`` - 1) and ``slot`` (from 0, without gaps).

    Shards follow the curve and their row counts differ by one at most. Rows of
    one cell are ordered by the hash of ``key``, so a cell with many rows is
    numbered by many tasks. Give a stored table: it is read several times.
    Repeated rows each get a slot. Columns of ``rows`` named ``shard`` or
    ``slot`` are replaced, all others are kept.
    """
    whole = F.struct(*[F.col(f"`{name}`") for name in rows.columns]).alias("row")
    placed = stored(rows.select(whole, curve_position(rows, dimensions, bits).alias("curve")), "curve")
    own_key = F.col("row")[key]
    cells = placed.groupBy("curve").agg(F.count("*").alias("in_cell"))
    total = placed.count()
    # At most 2**(bits * dimensions) cells and about a thousand more parts.
    cells = F.broadcast(cells.select("curve", F.ceil(F.col("in_cell") * 1000 / max(total, 1)).alias("parts")))
    placed = placed.join(cells, "curve").withColumn("part", F.pmod(F.xxhash64(own_key), "parts")).drop("parts")
    before = Window.orderBy("curve", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("curve", "part").count().select("curve", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    rank = F.row_number().over(Window.partitionBy("curve", "part").orderBy(own_key)) - 1
    numbered = placed.withColumn("at", rank).join(F.broadcast(starts), ["curve", "part"]).withColumn("at", F.col("at") + F.col("before"))
    numbered = numbered.withColumn("shard", F.expr(f"(at * {shards}L) div {max(total, 1)}").cast("int"))
    # The shard's first row is the least whole number from shard * total / shards on.
    slot = F.col("at") - F.expr(f"(shard * {total}L + {shards - 1}) div {shards}")
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name.lower() not in ("shard", "slot")]
    return numbered.select(*kept, "shard", slot.cast("long").alias("slot"))
