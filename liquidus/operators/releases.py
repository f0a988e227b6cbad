"""Differences between two releases of the factor panel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from liquidus.operators.factors import FACTORS

TOLERANCE = 1e-6


def panel_changes(old: DataFrame, new: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(stock, yearmon, change, old_..., new_...) of cells that were added, removed or changed.

    A factor changed when it is NULL on one side only, or when its values are
    further apart than ``tolerance`` times the greater absolute value.
    """
    sides = [
        panel.select("stock", "yearmon", F.lit(True).alias(f"in_{side}"), *[F.col(f).alias(f"{side}_{f}") for f in FACTORS])
        for side, panel in (("old", old), ("new", new))
    ]
    both = sides[0].join(sides[1], ["stock", "yearmon"], "full_outer")
    changed = F.lit(False)
    for f in FACTORS:
        a, b = F.col(f"old_{f}"), F.col(f"new_{f}")
        apart = F.abs(a - b) > tolerance * F.greatest(F.abs(a), F.abs(b))
        changed = changed | (a.isNull() != b.isNull()) | F.coalesce(apart, F.lit(False))
    change = F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed").when(changed, "changed")
    return both.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "stock", "yearmon", "change", *[f"{side}_{f}" for side in ("old", "new") for f in FACTORS]
    )
