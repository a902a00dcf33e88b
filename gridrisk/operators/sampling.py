"""Distance-aware case-control sampling of a cell-day panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridrisk.operators.grid import CORE_BOX, GridSpec
from gridrisk.operators.neighbours import exclude_near
from gridrisk.operators.ranking import seeded_hash

DAY_KEY = ["date", "latitude", "longitude"]


def negative_candidate_rows(panel: DataFrame, radius_km: float = 30.0, label: str = "fire",
                            grid: GridSpec = CORE_BOX) -> DataFrame:
    """Rows with label 0 whose cell lies at least ``radius_km`` from every positive
    cell of the same date (all label-0 rows on a day without positives)."""
    positives = panel.where(F.col(label) == 1).select(*DAY_KEY)
    negatives = panel.where(F.col(label) == 0)
    return exclude_near(negatives, positives, ["date"], radius_km, grid)


def draw_negatives(panel: DataFrame, candidates: DataFrame, seed: int = 42, factor: float = 3.0,
                   quiet_quota: int = 15, label: str = "fire") -> DataFrame:
    """Per date, a uniform draw without replacement of ``min(candidates, int(factor * p))``
    candidates on a date with p positives, else ``min(candidates, quiet_quota)``.

    Candidates are ranked per date on a seeded hash of their key (repeatable, and the
    same under any partitioning). A date has at most one row per grid cell.
    """
    pos = panel.where(F.col(label) == 1).groupBy("date").agg(F.count(F.lit(1)).alias("_p"))
    quota = F.when(F.col("_p") > 0, F.floor(F.lit(float(factor)) * F.col("_p"))).otherwise(F.lit(quiet_quota))
    rank = F.row_number().over(Window.partitionBy("date").orderBy("_h", *DAY_KEY))
    ranked = candidates.withColumn("_h", seeded_hash(seed, DAY_KEY)).withColumn("_rank", rank)
    return ranked.join(pos, "date", "left").where(F.col("_rank") <= quota).drop("_h", "_rank", "_p")


def case_control_sample(panel: DataFrame, radius_km: float = 30.0, seed: int = 42, factor: float = 3.0,
                        quiet_quota: int = 15, label: str = "fire") -> DataFrame:
    """Every positive row plus the per-date draw of distant negatives, all columns kept.

    Negatives are chosen by their keys alone. The whole rows move once, to meet the drawn keys,
    and are not sorted for it. ``panel`` has one row per date and cell."""
    candidates = negative_candidate_rows(panel.select(*DAY_KEY, label), radius_km, label)
    drawn = draw_negatives(panel, candidates, seed, factor, quiet_quota, label).select(*DAY_KEY)
    negatives = panel.where(F.col(label) == 0).join(drawn.hint("shuffle_hash"), DAY_KEY, "left_semi")
    return panel.where(F.col(label) == 1).unionByName(negatives.select(*panel.columns))
