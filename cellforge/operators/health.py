"""State of health per cycle and per sample, measured against a baseline.

The baseline of a cell is the mean capacity of its lowest-numbered cycle that
has capacity readings. It is computed from the per-cycle table (one row per
cycle, tiny next to the samples) with window aggregates partitioned by cell,
so the sample table itself is scanned once and aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.sources.samples import CURATED_CTE_SQL

EOL_SOH = 0.8

def _by_cell():
    return Window.partitionBy("cell_id")


def cycle_capacity(curated: DataFrame) -> DataFrame:
    """(cell_id, cycle, capacity_mean, capacity_n) for cycles with any capacity reading."""
    return (curated.where(F.col("cycle").isNotNull() & F.col("capacity").isNotNull())
            .groupBy("cell_id", "cycle")
            .agg(F.avg("capacity").alias("capacity_mean"), F.count("capacity").alias("capacity_n")))


def with_baseline(cycles: DataFrame) -> DataFrame:
    """Adds baseline_cycle and baseline (capacity_mean of the lowest cycle) to per-cycle rows."""
    return cycles.select(
        "*",
        F.min("cycle").over(_by_cell()).alias("baseline_cycle"),
        F.min_by("capacity_mean", "cycle").over(_by_cell()).alias("baseline"),
    )


def baseline_capacity(curated: DataFrame) -> DataFrame:
    """One row per cell with capacity: baseline_cycle, baseline and its sample count."""
    return (cycle_capacity(curated).groupBy("cell_id").agg(
        F.min("cycle").alias("baseline_cycle"),
        F.min_by("capacity_mean", "cycle").alias("baseline"),
        F.min_by("capacity_n", "cycle").alias("samples")))


def health_report(curated: DataFrame, eol: float = EOL_SOH) -> DataFrame:
    """Per (cell, cycle): capacity_mean, unclipped soh, below_eol and the cell's first EOL cycle."""
    h = with_baseline(cycle_capacity(curated))
    soh = F.try_divide("capacity_mean", "baseline")
    h = h.select("cell_id", "cycle", "capacity_mean", soh.alias("soh"))
    return h.select(
        "cell_id", "cycle", "capacity_mean", "soh",
        (F.col("soh") < eol).alias("below_eol"),
        F.min(F.when(F.col("soh") < eol, F.col("cycle"))).over(_by_cell()).alias("first_eol_cycle"),
    )


def soh_features(curated: DataFrame) -> DataFrame:
    """Per-cycle label family: SOH, capacity_fade, capacity_fade_rate, capacity_retention."""
    h = with_baseline(cycle_capacity(curated))
    soh = F.try_divide("capacity_mean", "baseline")
    fade = F.col("baseline") - F.col("capacity_mean")
    return h.select(
        "cell_id", "cycle",
        soh.alias("SOH"),
        fade.alias("capacity_fade"),
        F.when(F.col("cycle") > 0, fade / F.col("cycle")).otherwise(F.lit(0.0)).alias("capacity_fade_rate"),
        (soh * 100.0).alias("capacity_retention"),
    )


def row_soh(curated: DataFrame) -> DataFrame:
    """Per-sample SOH = capacity / baseline clipped to [0, 1]; NULL stays NULL.

    The per-cell baseline table is tiny; adaptive execution broadcasts it once
    its size is known, so the samples are not shuffled for the join.
    """
    samples = curated.where(F.col("cycle").isNotNull())
    base = baseline_capacity(samples).select("cell_id", "baseline")
    ratio = F.try_divide("capacity", "baseline")
    clipped = F.when(ratio < 0, F.lit(0.0)).when(ratio > 1, F.lit(1.0)).otherwise(ratio)
    return (samples.join(base, "cell_id", "left")
            .select("sample_id", "cell_id", "cycle", clipped.alias("soh")))


def soh_curve(curated: DataFrame, cells: DataFrame, default_eol: float = EOL_SOH) -> DataFrame:
    """Mean unclipped SOH per cycle against each cell's end-of-life threshold."""
    h = with_baseline(cycle_capacity(curated))
    eol = cells.select("cell_id", F.col("eol_soh"))
    threshold = F.coalesce(F.col("eol_soh"), F.lit(default_eol))
    return (h.join(eol, "cell_id", "left")
            .select("cell_id", "cycle", (F.try_divide("capacity_mean", "baseline")).alias("soh"),
                    threshold.alias("eol_threshold"))
            .withColumn("below_eol", F.col("soh") < F.col("eol_threshold")))


def capacity_fade_trend(curated: DataFrame) -> DataFrame:
    """Mean capacity per cycle with the cell's least-squares line through those means."""
    c = cycle_capacity(curated)
    slope = F.regr_slope("capacity_mean", "cycle").over(_by_cell())
    intercept = F.regr_intercept("capacity_mean", "cycle").over(_by_cell())
    return (c.select("cell_id", "cycle", "capacity_mean", slope.alias("slope"), intercept.alias("intercept"))
            .withColumn("fitted", F.col("intercept") + F.col("slope") * F.col("cycle")))


def fleet_health_by_chemistry(report: DataFrame, cells: DataFrame) -> DataFrame:
    """Fleet ageing per chemistry from health_report rows and the cell registry."""
    per_cell = report.groupBy("cell_id").agg(
        F.max_by("soh", "cycle").alias("latest_soh"),
        F.min("first_eol_cycle").alias("eol"))
    return (per_cell.join(cells.select("cell_id", "chemistry"), "cell_id", "left")
            .groupBy("chemistry")
            .agg(F.count(F.lit(1)).alias("cells"),
                 F.count("eol").alias("cells_past_eol"),
                 F.avg("latest_soh").alias("mean_latest_soh"),
                 F.avg("eol").alias("mean_first_eol_cycle")))


_CYCLES_SQL = f"""WITH {CURATED_CTE_SQL},
cyc AS (
  SELECT cell_id, cycle, avg(capacity) AS capacity_mean, count(capacity) AS capacity_n
  FROM curated WHERE cycle IS NOT NULL AND capacity IS NOT NULL GROUP BY cell_id, cycle),
base AS (
  SELECT cell_id, min(cycle) AS baseline_cycle, arg_min(capacity_mean, cycle) AS baseline,
         arg_min(capacity_n, cycle) AS samples
  FROM cyc GROUP BY cell_id),
h AS (
  SELECT c.cell_id, c.cycle, c.capacity_mean, c.capacity_mean / b.baseline AS soh, b.baseline
  FROM cyc c JOIN base b USING (cell_id))"""

BASELINE_CAPACITY_SQL = f"{_CYCLES_SQL} SELECT cell_id, baseline_cycle, baseline, samples FROM base"

HEALTH_REPORT_SQL = f"""{_CYCLES_SQL}
SELECT cell_id, cycle, capacity_mean, soh, soh < 0.8 AS below_eol,
       min(CASE WHEN soh < 0.8 THEN cycle END) OVER (PARTITION BY cell_id) AS first_eol_cycle
FROM h"""

SOH_FEATURES_SQL = f"""{_CYCLES_SQL}
SELECT cell_id, cycle, soh AS "SOH", baseline - capacity_mean AS capacity_fade,
       CASE WHEN cycle > 0 THEN (baseline - capacity_mean) / cycle ELSE 0.0 END AS capacity_fade_rate,
       soh * 100.0 AS capacity_retention
FROM h"""

ROW_SOH_SQL = f"""{_CYCLES_SQL}
SELECT s.sample_id, s.cell_id, s.cycle,
       CASE WHEN s.capacity / b.baseline < 0 THEN 0.0 WHEN s.capacity / b.baseline > 1 THEN 1.0
            ELSE s.capacity / b.baseline END AS soh
FROM curated s LEFT JOIN base b USING (cell_id)
WHERE s.cycle IS NOT NULL"""

SOH_CURVE_SQL = f"""{_CYCLES_SQL}
SELECT h.cell_id, h.cycle, h.soh, coalesce(c.eol_soh, 0.8) AS eol_threshold,
       h.soh < coalesce(c.eol_soh, 0.8) AS below_eol
FROM h LEFT JOIN cells c USING (cell_id)"""

CAPACITY_FADE_TREND_SQL = f"""{_CYCLES_SQL}
SELECT cell_id, cycle, capacity_mean, slope, intercept, intercept + slope * cycle AS fitted
FROM (SELECT cell_id, cycle, capacity_mean,
             regr_slope(capacity_mean, cycle) OVER (PARTITION BY cell_id) AS slope,
             regr_intercept(capacity_mean, cycle) OVER (PARTITION BY cell_id) AS intercept
      FROM cyc)"""

FLEET_HEALTH_BY_CHEMISTRY_SQL = f"""{_CYCLES_SQL},
rep AS (
  SELECT cell_id, cycle, soh,
         min(CASE WHEN soh < 0.8 THEN cycle END) OVER (PARTITION BY cell_id) AS first_eol_cycle
  FROM h),
pc AS (SELECT cell_id, arg_max(soh, cycle) AS latest_soh, min(first_eol_cycle) AS eol FROM rep GROUP BY cell_id)
SELECT c.chemistry, count(*) AS cells, count(pc.eol) AS cells_past_eol,
       avg(pc.latest_soh) AS mean_latest_soh, avg(pc.eol) AS mean_first_eol_cycle
FROM pc LEFT JOIN cells c USING (cell_id)
GROUP BY c.chemistry"""
