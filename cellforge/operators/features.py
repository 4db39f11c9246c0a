"""Per-cycle feature families.

A cycle is the curated samples of one (cell_id, cycle) with a non-null cycle
number; ``n`` is its row count. The in-cycle windows (successive differences
in ``seq`` order, incremental capacity in voltage order) are partitioned by
(cell_id, cycle), so the exchange that feeds them also feeds the aggregate
that follows: one shuffle of the samples for all time-domain families. A
cycle is the unit a tester logs (tens to a few hundred samples), so window
partitions stay small even when one cell holds a large share of the fleet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.stats import pop_kurtosis, pop_skewness

K = ["cell_id", "cycle"]
SIGNALS = ["voltage", "current"]

MOMENT_STATS = ["mean", "std", "min", "max", "range", "skewness", "kurtosis", "rms", "peak_to_peak"]
MOMENT_FEATURES = [f"{x}_{s}" for x in SIGNALS for s in MOMENT_STATS]
POWER_FEATURES = [f"power_{s}" for s in ("mean", "std", "min", "max", "range")]
TIME_STEP_FEATURES = ["cycle_duration", "avg_time_step", "time_step_std"]
CAPACITY_FEATURES = ["capacity_mean", "capacity_std", "capacity_min", "capacity_max", "capacity_range"]
CHANGE_RATE_FEATURES = [f"{x}_change_rate_{s}" for x in SIGNALS for s in ("mean", "std")]
IC_STAT_FEATURES = [f"ic_{s}" for s in ("mean", "std", "min", "max", "range", "skewness", "kurtosis")]
IC_PEAK_FEATURES = ["ic_peak_count", "ic_peak_height_mean", "ic_peak_height_max"]

IC_MIN_DV = 1e-6


def cycle_samples(curated: DataFrame) -> DataFrame:
    return curated.where(F.col("cycle").isNotNull())


def _in_cycle():
    return Window.partitionBy(*K).orderBy("seq", "sample_id")


def with_steps(samples: DataFrame) -> DataFrame:
    """Adds sample-to-sample differences in seq order: dv, di (raw) and gap (whole seconds)."""
    w = _in_cycle()
    micros = F.timestamp_diff("MICROSECOND", F.lag("time").over(w), F.col("time"))
    return samples.select(
        "*",
        (F.col("voltage") - F.lag("voltage").over(w)).alias("dv"),
        (F.col("current") - F.lag("current").over(w)).alias("di"),
        F.floor(micros / F.lit(1_000_000)).cast("double").alias("gap"),
    )


def _moments(x: str) -> list[str]:
    q = f"`{x}`"
    return [
        f"avg({q}) AS {x}_mean",
        f"stddev_pop({q}) AS {x}_std",
        f"min({q}) AS {x}_min",
        f"max({q}) AS {x}_max",
        f"max({q}) - min({q}) AS {x}_range",
        f"CASE WHEN var_pop({q}) > 0 THEN skewness({q}) END AS {x}_skewness",
        f"CASE WHEN var_pop({q}) > 0 THEN kurtosis({q}) END AS {x}_kurtosis",
        f"sqrt(avg({q} * {q})) AS {x}_rms",
        f"max({q}) - min({q}) AS {x}_peak_to_peak",
    ]


def _spread(expr: str, name: str, stats=("mean", "std", "min", "max", "range")) -> list[str]:
    out = {"mean": f"avg({expr})", "std": f"stddev_pop({expr})", "min": f"min({expr})", "max": f"max({expr})",
           "range": f"max({expr}) - min({expr})"}
    return [f"{out[s]} AS {name}_{s}" for s in stats]


def time_domain_aggs(families: tuple[str, ...]) -> list[Column]:
    """Aggregate expressions of the chosen time-domain families over ``with_steps`` rows.

    Built as SQL text: one JVM call per expression keeps the construction of
    wide aggregates cheap.
    """
    aggs: list[str] = []
    if "moments" in families:
        aggs += _moments("voltage") + _moments("current")
    if "power" in families:
        aggs += _spread("voltage * `current`", "power")
    if "time_steps" in families:
        aggs += ["sum(gap) AS cycle_duration", "avg(gap) AS avg_time_step", "stddev_pop(gap) AS time_step_std"]
    if "capacity" in families:
        aggs += _spread("capacity", "capacity")
    if "change_rate" in families:
        aggs += ["avg(dv) AS voltage_change_rate_mean", "stddev_pop(dv) AS voltage_change_rate_std",
                 "avg(di) AS current_change_rate_mean", "stddev_pop(di) AS current_change_rate_std"]
    return [F.expr(a) for a in aggs]


def time_domain_features(curated: DataFrame, families=("moments",), min_samples: int = 2) -> DataFrame:
    """One row per cycle with n >= min_samples holding the chosen families."""
    rows = cycle_samples(curated)
    if any(f in families for f in ("time_steps", "change_rate")):
        rows = with_steps(rows)
    return (rows.groupBy(*K)
            .agg(F.count(F.lit(1)).alias("_n"), *time_domain_aggs(tuple(families)))
            .where(F.col("_n") >= min_samples).drop("_n"))


def signal_moments(curated: DataFrame) -> DataFrame:
    return time_domain_features(curated, ("moments",))


def power_stats(curated: DataFrame) -> DataFrame:
    return time_domain_features(curated, ("power",))


def time_step_stats(curated: DataFrame) -> DataFrame:
    return time_domain_features(curated, ("time_steps",))


def capacity_stats(curated: DataFrame) -> DataFrame:
    return time_domain_features(curated, ("capacity",))


def change_rate_stats(curated: DataFrame) -> DataFrame:
    return time_domain_features(curated, ("change_rate",))


def ic_values(curated: DataFrame) -> DataFrame:
    """Incremental capacity dQ/dV per sample, in voltage order with ties broken by seq.

    Keeps every cycle sample with a voltage; ``ic`` is NULL where no value exists.
    Also carries the cycle's row count ``n`` (all samples, voltage or not).
    """
    rows = cycle_samples(curated).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy(*K)))
    w = Window.partitionBy(*K).orderBy("voltage", "seq", "sample_id")
    rows = rows.where(F.col("voltage").isNotNull())
    dv = F.col("voltage") - F.lag("voltage").over(w)
    dq = F.col("capacity") - F.lag("capacity").over(w)
    return rows.select(*K, "n", "voltage", "seq", "sample_id",
                       F.when(F.abs(dv) > IC_MIN_DV, dq / dv).alias("ic"))


def _all_cycles(curated: DataFrame, min_samples: int) -> DataFrame:
    return (cycle_samples(curated).groupBy(*K).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= min_samples).select(*K))


def ic_stats(curated: DataFrame) -> DataFrame:
    """Incremental capacity statistics; cycles with n >= 3 (all-null row when no IC value)."""
    ic = ic_values(curated)
    stats = ic.groupBy(*K).agg(*[F.expr(a) for a in _spread("ic", "ic")],
                               pop_skewness("ic").alias("ic_skewness"),
                               pop_kurtosis("ic").alias("ic_kurtosis"))
    return _all_cycles(curated, 3).join(stats, K, "left")


def peak_stats(ic_rows: DataFrame) -> DataFrame:
    """Per cycle from IC rows (K, voltage, seq, sample_id, ic): value count and peak statistics.

    Runs of equal consecutive values are merged first; the first and last
    values are never peaks; a peak must reach the cycle's mean IC value.
    """
    order = ["voltage", "seq", "sample_id"]
    ic = ic_rows.where(F.col("ic").isNotNull())
    whole = Window.partitionBy(*K)
    ordered = Window.partitionBy(*K).orderBy(*order)
    ic = ic.select(*K, *order, "ic",
                   F.avg("ic").over(whole).alias("ic_avg"),
                   F.count(F.lit(1)).over(whole).alias("ic_n"),
                   F.lag("ic").over(ordered).alias("prev_raw"))
    merged = ic.where(F.col("prev_raw").isNull() | (F.col("ic") != F.col("prev_raw")))
    peaks = merged.select(
        *K, "ic", "ic_avg", "ic_n",
        F.lag("ic").over(ordered).alias("prev"), F.lead("ic").over(ordered).alias("next"))
    is_peak = ((F.col("ic") > F.col("prev")) & (F.col("ic") > F.col("next"))
               & (F.col("ic") >= F.col("ic_avg")))
    return peaks.groupBy(*K).agg(
        F.max("ic_n").alias("_ic_n"),
        F.count_if(is_peak).alias("_cnt"),
        F.avg(F.when(is_peak, F.col("ic"))).alias("_hmean"),
        F.max(F.when(is_peak, F.col("ic"))).alias("_hmax"))


def peak_columns() -> list[Column]:
    enough = F.col("_ic_n") >= 3
    return [F.when(enough, F.col("_cnt")).alias("ic_peak_count"),
            F.when(enough, F.coalesce(F.col("_hmean"), F.lit(0.0))).alias("ic_peak_height_mean"),
            F.when(enough, F.coalesce(F.col("_hmax"), F.lit(0.0))).alias("ic_peak_height_max")]


def ic_peaks(curated: DataFrame) -> DataFrame:
    """Count and height of local IC maxima at or above the cycle's mean IC value (cycles with n >= 3).

    Fewer than three IC values give NULLs; no peak gives 0, 0, 0.
    """
    return _all_cycles(curated, 3).join(peak_stats(ic_values(curated)), K, "left").select(*K, *peak_columns())


def voltage_current_profile(curated: DataFrame) -> DataFrame:
    """Per (cell, cycle): points with both signals, and the mean of each signal."""
    both = F.col("voltage").isNotNull() & F.col("current").isNotNull()
    return (cycle_samples(curated).groupBy(*K)
            .agg(F.count_if(both).alias("points"), F.avg("voltage").alias("voltage_mean"),
                 F.avg("current").alias("current_mean")))


# ---------------------------------------------------------------------------
# DuckDB cross-checks over the raw views (see cellforge.sources.samples).

def _sql_moments(x: str, mean: str) -> str:
    q = f'"{x}"'
    d = f"({q} - {mean})"
    return f"""avg({q}) AS {x}_mean, stddev_pop({q}) AS {x}_std, min({q}) AS {x}_min, max({q}) AS {x}_max,
  max({q}) - min({q}) AS {x}_range,
  CASE WHEN var_pop({q}) > 0 THEN avg({d}*{d}*{d}) / pow(avg({d}*{d}), 1.5) END AS {x}_skewness,
  CASE WHEN var_pop({q}) > 0 THEN avg({d}*{d}*{d}*{d}) / pow(avg({d}*{d}), 2) - 3 END AS {x}_kurtosis,
  sqrt(avg({q} * {q})) AS {x}_rms, max({q}) - min({q}) AS {x}_peak_to_peak"""


_SQL_CYCLES = f"""WITH {{curated}},
s AS (SELECT * FROM curated WHERE cycle IS NOT NULL),
cyc AS (SELECT cell_id, cycle, count(*) AS n, avg(voltage) AS vm_, avg("current") AS cm_ FROM s GROUP BY cell_id, cycle),
st AS (SELECT s.*, n, vm_, cm_,
              voltage - lag(voltage) OVER w AS dv,
              "current" - lag("current") OVER w AS di,
              CAST(floor(date_diff('microsecond', lag("time") OVER w, "time") / 1000000.0) AS DOUBLE) AS gap
       FROM s JOIN cyc USING (cell_id, cycle)
       WINDOW w AS (PARTITION BY cell_id, cycle ORDER BY seq, sample_id))"""


def _with_curated(sql: str) -> str:
    from cellforge.sources.samples import CURATED_CTE_SQL
    return sql.replace("{curated}", CURATED_CTE_SQL)


SIGNAL_MOMENTS_SQL = _with_curated(f"""{_SQL_CYCLES}
SELECT cell_id, cycle, {_sql_moments('voltage', 'vm_')}, {_sql_moments('current', 'cm_')}
FROM st WHERE n >= 2 GROUP BY cell_id, cycle""")

POWER_STATS_SQL = _with_curated(f"""{_SQL_CYCLES}
SELECT cell_id, cycle, avg(voltage * "current") AS power_mean, stddev_pop(voltage * "current") AS power_std,
       min(voltage * "current") AS power_min, max(voltage * "current") AS power_max,
       max(voltage * "current") - min(voltage * "current") AS power_range
FROM st WHERE n >= 2 GROUP BY cell_id, cycle""")

TIME_STEP_STATS_SQL = _with_curated(f"""{_SQL_CYCLES}
SELECT cell_id, cycle, sum(gap) AS cycle_duration, avg(gap) AS avg_time_step, stddev_pop(gap) AS time_step_std
FROM st WHERE n >= 2 GROUP BY cell_id, cycle""")

CAPACITY_STATS_SQL = _with_curated(f"""{_SQL_CYCLES}
SELECT cell_id, cycle, avg(capacity) AS capacity_mean, stddev_pop(capacity) AS capacity_std,
       min(capacity) AS capacity_min, max(capacity) AS capacity_max, max(capacity) - min(capacity) AS capacity_range
FROM st WHERE n >= 2 GROUP BY cell_id, cycle""")

CHANGE_RATE_STATS_SQL = _with_curated(f"""{_SQL_CYCLES}
SELECT cell_id, cycle, avg(dv) AS voltage_change_rate_mean, stddev_pop(dv) AS voltage_change_rate_std,
       avg(di) AS current_change_rate_mean, stddev_pop(di) AS current_change_rate_std
FROM st WHERE n >= 2 GROUP BY cell_id, cycle""")

_SQL_IC = f"""{_SQL_CYCLES},
icv AS (SELECT cell_id, cycle, n, voltage, seq, sample_id,
               CASE WHEN abs(voltage - lag(voltage) OVER w) > {IC_MIN_DV}
                    THEN (capacity - lag(capacity) OVER w) / (voltage - lag(voltage) OVER w) END AS ic
        FROM st WHERE voltage IS NOT NULL AND n >= 3
        WINDOW w AS (PARTITION BY cell_id, cycle ORDER BY voltage, seq, sample_id)),
icm AS (SELECT cell_id, cycle, avg(ic) AS icm_ FROM icv GROUP BY cell_id, cycle),
allc AS (SELECT DISTINCT cell_id, cycle FROM cyc WHERE n >= 3)"""

IC_STATS_SQL = _with_curated(f"""{_SQL_IC},
agg AS (
  SELECT cell_id, cycle, avg(ic) AS ic_mean, stddev_pop(ic) AS ic_std, min(ic) AS ic_min, max(ic) AS ic_max,
         max(ic) - min(ic) AS ic_range,
         CASE WHEN var_pop(ic) > 0 THEN avg((ic - icm_)*(ic - icm_)*(ic - icm_)) / pow(avg((ic - icm_)*(ic - icm_)), 1.5) END AS ic_skewness,
         CASE WHEN var_pop(ic) > 0 THEN avg(pow(ic - icm_, 4)) / pow(avg((ic - icm_)*(ic - icm_)), 2) - 3 END AS ic_kurtosis
  FROM icv JOIN icm USING (cell_id, cycle) GROUP BY cell_id, cycle)
SELECT allc.cell_id, allc.cycle, ic_mean, ic_std, ic_min, ic_max, ic_range, ic_skewness, ic_kurtosis
FROM allc LEFT JOIN agg USING (cell_id, cycle)""")

IC_PEAKS_SQL = _with_curated(f"""{_SQL_IC},
nn AS (SELECT *, lag(ic) OVER w AS prev_raw, count(*) OVER (PARTITION BY cell_id, cycle) AS ic_n
       FROM icv JOIN icm USING (cell_id, cycle) WHERE ic IS NOT NULL
       WINDOW w AS (PARTITION BY cell_id, cycle ORDER BY voltage, seq, sample_id)),
mg AS (SELECT *, lag(ic) OVER w AS prv, lead(ic) OVER w AS nxt FROM nn
       WHERE prev_raw IS NULL OR ic <> prev_raw
       WINDOW w AS (PARTITION BY cell_id, cycle ORDER BY voltage, seq, sample_id)),
pk AS (SELECT cell_id, cycle, max(ic_n) AS ic_n,
              count(*) FILTER (WHERE ic > prv AND ic > nxt AND ic >= icm_) AS cnt,
              avg(ic) FILTER (WHERE ic > prv AND ic > nxt AND ic >= icm_) AS hmean,
              max(ic) FILTER (WHERE ic > prv AND ic > nxt AND ic >= icm_) AS hmax
       FROM mg GROUP BY cell_id, cycle)
SELECT allc.cell_id, allc.cycle,
       CASE WHEN ic_n >= 3 THEN cnt END AS ic_peak_count,
       CASE WHEN ic_n >= 3 THEN coalesce(hmean, 0.0) END AS ic_peak_height_mean,
       CASE WHEN ic_n >= 3 THEN coalesce(hmax, 0.0) END AS ic_peak_height_max
FROM allc LEFT JOIN pk USING (cell_id, cycle)""")

VOLTAGE_CURRENT_PROFILE_SQL = _with_curated(f"""{_SQL_CYCLES}
SELECT cell_id, cycle, count(*) FILTER (WHERE voltage IS NOT NULL AND "current" IS NOT NULL) AS points,
       avg(voltage) AS voltage_mean, avg("current") AS current_mean
FROM s GROUP BY cell_id, cycle""")


def feature_coverage(curated: DataFrame) -> DataFrame:
    """Per (cell, cycle): sample count, signal gaps and which feature families the cycle feeds.

    Time-domain families need 2 samples, incremental capacity 3, spectral and
    wavelet families 4 with no gap in the signal, the SOH family a capacity
    reading. One aggregate over the cycle samples.
    """
    n = F.count(F.lit(1))
    agg = cycle_samples(curated).groupBy(*K).agg(
        n.alias("n_samples"),
        F.count_if(F.col("voltage").isNull()).alias("voltage_gaps"),
        F.count_if(F.col("current").isNull()).alias("current_gaps"),
        F.count("capacity").alias("capacity_readings"))
    return agg.select(
        "*",
        (F.col("n_samples") >= 2).alias("time_domain"),
        (F.col("n_samples") >= 3).alias("incremental_capacity"),
        ((F.col("n_samples") >= 4) & (F.col("voltage_gaps") == 0)).alias("voltage_spectrum"),
        ((F.col("n_samples") >= 4) & (F.col("current_gaps") == 0)).alias("current_spectrum"),
        (F.col("capacity_readings") > 0).alias("soh_label"))


FEATURE_COVERAGE_SQL = _with_curated(f"""{_SQL_CYCLES},
a AS (SELECT cell_id, cycle, count(*) AS n_samples, count(*) FILTER (WHERE voltage IS NULL) AS voltage_gaps,
             count(*) FILTER (WHERE "current" IS NULL) AS current_gaps, count(capacity) AS capacity_readings
      FROM s GROUP BY cell_id, cycle)
SELECT *, n_samples >= 2 AS time_domain, n_samples >= 3 AS incremental_capacity,
       n_samples >= 4 AND voltage_gaps = 0 AS voltage_spectrum, n_samples >= 4 AND current_gaps = 0 AS current_spectrum,
       capacity_readings > 0 AS soh_label
FROM a""")
