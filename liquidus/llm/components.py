"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liquidus.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """node and root, the smallest node that it reaches, for every end of a link (a, b).

    Each turn takes the smallest root among a node's neighbours and then that
    root's own root, so the number of turns grows with the logarithm of a
    chain's length. Only aggregates and joins are used; nothing is collected.
    ``links`` is read in every turn, so give a stored table.
    """
    links = links.where("a != b")
    both = links.select("a", "b").union(links.select("b", "a"))
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("root")), "roots")
    changed = not roots.isEmpty()
    while changed:
        nearby = both.join(roots, both["b"] == roots["node"]).select(F.col("a").alias("node"), "root", F.lit(None).cast(roots.schema["root"].dataType).alias("was"))
        lower = nearby.union(roots.select("node", "root", F.col("root").alias("was"))).groupBy("node").agg(F.min("root").alias("root"), F.min("was").alias("was"))
        above = roots.select(F.col("node").alias("root"), F.col("root").alias("top"))
        turn = stored(lower.join(above, "root", "left").select("node", "was", F.least("root", "top").alias("root")), "roots")
        roots = turn.select("node", "root")
        changed = not turn.where("root != was").isEmpty()
    return roots
