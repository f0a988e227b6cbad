"""Industry classification of panel rows, and factors relative to their industry.

A stock's link to an industry class holds from its ``effective`` date until a
later link replaces it. The class in effect for a panel month is the link
with the greatest effective date on or before the month's last day (ties go
to the greatest code). This is an as-of join: a stock's few links are brought
to its panel rows as one list, and each row takes the last link in effect. Panel
rows that already lie together by stock stay where they are.
The classification itself is a fixed table of 90 classes and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from liquidus.functions import month_end, strip

# Section letters of the industry classification, in order.
SECTIONS = tuple("ABCDEFGHIJKLMNOPQRS")

FACTORS = ("dolvol", "turn", "zero", "std_dolvol", "std_turn")


def clean_links(links: DataFrame, classes: DataFrame) -> DataFrame:
    """Links whose code, trimmed and upper-cased, is a known class: (stock, effective, indcd)."""
    code = F.upper(strip(F.col("indcd")))
    known = F.broadcast(classes.select(F.col("indcd").alias("code")))
    return (
        links.select("stkcd", "effective", code.alias("code"))
        .join(known, "code", "left_semi")
        .select(F.col("stkcd").alias("stock"), "effective", F.col("code").alias("indcd"))
    )


def with_class(panel: DataFrame, links: DataFrame, classes: DataFrame) -> DataFrame:
    """The panel with each row's ``indcd`` and ``section``, NULL where no link is in effect."""
    history = clean_links(links, classes).groupBy("stock").agg(F.collect_set(F.struct("effective", "indcd")).alias("history"))
    begun = F.filter("history", lambda link: link["effective"].isNull() | (link["effective"] <= month_end(F.col("yearmon"))))
    found = panel.join(history, "stock", "left").withColumn("indcd", F.array_max(begun)["indcd"]).drop("history")
    return found.join(F.broadcast(classes.select("indcd", "section")), "indcd", "left").select(*panel.columns, "indcd", "section")


def industry_as_of(panel: DataFrame, links: DataFrame, classes: DataFrame) -> DataFrame:
    """(stock, yearmon, indcd, section) for every panel row, NULL where no link is in effect."""
    return with_class(panel.select("stock", "yearmon"), links, classes)


def dummies(classified: DataFrame) -> DataFrame:
    """Add one 0/1 indicator column per section letter (all 0 without a section)."""
    return classified.select(
        "stock", "yearmon", "indcd", "section",
        *[F.coalesce((F.col("section") == s).cast("int"), F.lit(0)).alias(f"ind_{s.lower()}") for s in SECTIONS],
    )


def with_section(panel: DataFrame, classified: DataFrame) -> DataFrame:
    """The panel with each row's section (NULL when none)."""
    return panel.join(classified.select("stock", "yearmon", "section"), ["stock", "yearmon"], "left")


def industry_neutral(panel_sections: DataFrame) -> DataFrame:
    """Each factor minus its mean over the same month and section (rows with a section only)."""
    p = panel_sections.where(F.col("section").isNotNull())
    w = Window.partitionBy("yearmon", "section")
    return p.select(
        "stock", "yearmon", "section",
        *[(F.col(f) - F.avg(f).over(w)).alias(f"{f}_neutral") for f in FACTORS],
    )


def industry_summary(panel_sections: DataFrame) -> DataFrame:
    """Per (yearmon, section), sections missing counted as NULL: rows and mean factors."""
    return panel_sections.groupBy("yearmon", "section").agg(
        F.count(F.lit(1)).alias("n_stocks"),
        F.avg("dolvol").alias("mean_dolvol"),
        F.avg("turn").alias("mean_turn"),
        F.avg("zero").alias("mean_zero"),
        F.count("turn").alias("n_turn"),
    )
