"""Profiling: column profiles, summary statistics, histograms, correlations, anomalies.

Pooled statistics are one aggregate over an unpivoted (column, value) view:
each task combines its rows map-side, so only a handful of partial rows per
column cross the network. Exact quartiles select ranks over stored value
counts (``quantiles``); the ``approx_*`` variants keep fixed-size sketches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.functions.stats import corrected_kurtosis, corrected_skewness, safe_corr
from cellforge.operators.quantiles import quantiles, value_counts
from cellforge.session import work_path, write_and_read
from cellforge.sources.samples import CURATED_CTE_SQL, MEASUREMENTS

STAT_COLUMNS = ["cycle"] + MEASUREMENTS
BINS = 50


def _stack(cols, value_type="double") -> str:
    return "stack({}, {}) AS (`column`, value)".format(
        len(cols), ", ".join(f"'{c}', CAST(`{c}` AS {value_type})" for c in cols))


def unpivot(df: DataFrame, cols, keep=()) -> DataFrame:
    """Long (keep..., column, value) rows, one per input row and column."""
    return df.selectExpr(*[f"`{k}`" for k in keep], _stack(cols))


def column_profile(raw: DataFrame) -> DataFrame:
    """Per column of ``raw``: Spark type, rows, non-null, null and exact distinct counts."""
    cols = raw.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_nn{i}"), F.count_distinct(c).alias(f"_d{i}")]
    row = raw.agg(*aggs)
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    stack = "stack({}, {}) AS (`column`, type, non_null, `distinct`)".format(
        len(cols), ", ".join(f"'{c}', '{types[c]}', _nn{i}, _d{i}" for i, c in enumerate(cols)))
    return row.selectExpr(stack, "_rows AS rows").selectExpr(
        "`column`", "type", "rows", "non_null", "rows - non_null AS nulls", "`distinct`")


def approx_column_profile(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """As column_profile with HyperLogLog++ distinct counts (relative std. error ``rsd``)."""
    cols = raw.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count(c).alias(f"_nn{i}"), F.approx_count_distinct(c, rsd).alias(f"_d{i}")]
    stack = "stack({}, {}) AS (`column`, non_null, approx_distinct)".format(
        len(cols), ", ".join(f"'{c}', _nn{i}, _d{i}" for i, c in enumerate(cols)))
    return raw.agg(*aggs).selectExpr(stack, "_rows AS rows").selectExpr(
        "`column`", "rows", "non_null", "rows - non_null AS nulls", "approx_distinct")


def summary_statistics(curated: DataFrame, cols=STAT_COLUMNS) -> DataFrame:
    """count, mean, sample std, quartiles, corrected skewness/kurtosis and missing share per column."""
    numeric = {f.name for f in curated.schema.fields if f.dataType.typeName() in ("double", "float", "long", "integer")}
    cols = [c for c in cols if c in numeric]
    if not cols:
        raise ValueError("summary statistics need at least one numeric column")
    counts = value_counts(unpivot(curated, cols), ["column"])
    v, n = F.col("value"), F.col("n")
    means = counts.groupBy("column").agg(
        F.sum("n").alias("_rows"), F.coalesce(F.sum(F.when(v.isNotNull(), n)), F.lit(0)).alias("count"),
        F.min(v).alias("min"), F.max(v).alias("max"), F.try_divide(F.sum(v * n), F.sum(F.when(v.isNotNull(), n))).alias("mean"))
    # The stored counts are read again for the central moments, which are exact around a known mean.
    off = v - F.col("mean")
    moments = (counts.join(F.broadcast(means.select("column", "mean")), "column")  # one row per column
               .groupBy("column").agg(*[F.sum(n * off ** k).alias(f"_s{k}") for k in (2, 3, 4)]))
    agg = means.join(moments, "column").join(quantiles(counts, ["column"], (0.25, 0.5, 0.75)), "column", "left")
    n = F.col("count").cast("double")
    const = F.col("min") == F.col("max")
    m2 = F.col("_s2") / n
    skew = F.when(n >= 3, F.when(const, F.lit(0.0)).otherwise(corrected_skewness(F.col("_s3") / n / m2 ** 1.5, n)))
    kurt = F.when(n >= 4, F.when(const, F.lit(0.0)).otherwise(corrected_kurtosis(F.col("_s4") / n / (m2 * m2) - 3, n)))
    std = F.when(n >= 2, F.when(const, F.lit(0.0)).otherwise(F.sqrt(F.col("_s2") / (n - 1))))
    missing = F.col("_rows") - F.col("count")
    return agg.select(
        "column", "count", "mean", std.alias("std"), "min",
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"), "max",
        skew.alias("skewness"), kurt.alias("kurtosis"), missing.alias("missing"),
        (missing * 100.0 / F.col("_rows")).alias("missing_pct"))


def approx_summary_statistics(curated: DataFrame, cols=MEASUREMENTS, accuracy: int = 10000,
                              rsd: float = 0.01) -> DataFrame:
    """Exact count/mean/min/max; quartiles within 1/accuracy of rank; approximate distinct."""
    v = F.col("value")
    q = F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy)
    return (unpivot(curated, cols).groupBy("column").agg(
        F.count(v).alias("count"), F.avg(v).alias("mean"), F.min(v).alias("min"), F.max(v).alias("max"),
        q.alias("_q"), F.approx_count_distinct(v, rsd).alias("distinct"))
        .select("column", "count", "mean", "min", "max", F.col("_q")[0].alias("q25"),
                F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q75"), "distinct"))


def _bins(curated: DataFrame, cols, bins: int) -> DataFrame:
    long = unpivot(curated, cols).where(F.col("value").isNotNull())
    stats = long.groupBy("column").agg(F.min("value").alias("_min"), F.max("value").alias("_max"),
                                       F.avg("value").alias("column_mean"), F.count("value").alias("_total"))
    const = F.col("_min") == F.col("_max")
    stats = stats.select("column", "column_mean", "_total",
                         F.when(const, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("_lo"),
                         F.when(const, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("_hi"))
    stats = stats.withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins)
    binned = (long.join(F.broadcast(stats.select("column", "_lo", "_w")), "column")  # one row per column
              .select("column", F.least(F.floor((F.col("value") - F.col("_lo")) / F.col("_w")),
                                        F.lit(bins - 1)).cast("int").alias("bin"))
              .groupBy("column", "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select("*", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return (grid.join(binned, ["column", "bin"], "left")
            .select("column", "bin", (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
                    (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
                    "column_mean", "_total", "_w"))


def histogram(curated: DataFrame, cols=MEASUREMENTS, bins: int = BINS) -> DataFrame:
    """Equal-width bins from min to max per column, empty bins included, with the column mean.

    A constant column spans value +/- 0.5; the last bin also holds the maximum.
    """
    return _bins(curated, cols, bins).drop("_total", "_w")


def density_histogram(curated: DataFrame, cols=("voltage", "current"), bins: int = BINS) -> DataFrame:
    """count / (non-null total * bin width) over the histogram's bins."""
    h = _bins(curated, cols, bins)
    return h.select("column", "bin", "lower", "upper", "count",
                    (F.col("count") / (F.col("_total") * F.col("_w"))).alias("density"))


def correlation_matrix(curated: DataFrame, cols=STAT_COLUMNS) -> DataFrame:
    """Pairwise-complete Pearson correlation, strict lower triangle, long form (a, b, n, r)."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        aggs += [F.regr_count(a, b).alias(f"_n{i}"), safe_corr(a, b).alias(f"_r{i}")]
    stack = "stack({}, {}) AS (a, b, n, r)".format(
        len(pairs), ", ".join(f"'{a}', '{b}', _n{i}, _r{i}" for i, (a, b) in enumerate(pairs)))
    return curated.agg(*aggs).selectExpr(stack).select(
        "a", "b", "n", F.when(F.col("n") >= 2, F.col("r")).alias("r"))


def anomalies_zscore(curated: DataFrame, cols=MEASUREMENTS, threshold: float = 3.0) -> DataFrame:
    """Values with |z| > threshold against their cell's column mean and population deviation."""
    long = unpivot(curated, cols, keep=("sample_id", "cell_id")).where(F.col("value").isNotNull())
    stats = long.groupBy("cell_id", "column").agg(F.avg("value").alias("_m"), F.stddev_pop("value").alias("_s"))
    z = (F.col("value") - F.col("_m")) / F.col("_s")
    return (long.join(stats, ["cell_id", "column"])
            .where(F.col("_s") > 0).select("sample_id", "cell_id", "column", "value", z.alias("score"))
            .where(F.abs(F.col("score")) > threshold)
            .select("sample_id", "cell_id", "column", "value", F.lit("zscore").alias("method"),
                    F.lit(float(threshold)).alias("threshold"), "score"))


def anomalies_iqr(curated: DataFrame, cols=MEASUREMENTS, threshold: float = 3.0) -> DataFrame:
    """Values more than threshold * IQR below q1 or above q3 of their cell's column."""
    rows = write_and_read(curated.select("sample_id", "cell_id", *cols), work_path(curated.sparkSession, "measurements"))
    long = unpivot(rows, cols, keep=("sample_id", "cell_id")).where(F.col("value").isNotNull())
    keys = ["cell_id", "column"]
    q = quantiles(value_counts(long, keys), keys, (0.25, 0.75))
    q = q.select("cell_id", "column", F.col("q")[0].alias("_q1"), F.col("q")[1].alias("_q3"))
    iqr = F.col("_q3") - F.col("_q1")
    out = (F.col("value") < F.col("_q1") - threshold * iqr) | (F.col("value") > F.col("_q3") + threshold * iqr)
    return (long.join(q, ["cell_id", "column"]).where(out)
            .select("sample_id", "cell_id", "column", "value", F.lit("iqr").alias("method"),
                    F.lit(float(threshold)).alias("threshold")))


def preview(curated: DataFrame, n: int = 5) -> DataFrame:
    """The n rows with the smallest (cell_id, seq); a top-k, not a full sort."""
    return curated.orderBy("cell_id", "seq", "sample_id").limit(n)


# ---------------------------------------------------------------------------
# DuckDB cross-checks.

def _long_sql(cols, keep=()) -> str:
    keep_sql = "".join(f"{k}, " for k in keep)
    return " UNION ALL ".join(
        f"SELECT {keep_sql}'{c}' AS \"column\", CAST(\"{c}\" AS DOUBLE) AS value FROM curated" for c in cols)


SUMMARY_STATISTICS_SQL = f"""WITH {CURATED_CTE_SQL},
l AS ({_long_sql(STAT_COLUMNS)}),
a AS (SELECT "column", count(value) AS "count", avg(value) AS mean, stddev_samp(value) AS std, min(value) AS "min",
             quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS q50, quantile_cont(value, 0.75) AS q75,
             max(value) AS "max", var_pop(value) AS m2, count(*) AS rows_,
             skewness(value) AS sk, kurtosis(value) AS ku
      FROM l GROUP BY "column")
SELECT "column", "count", mean, std, "min", q25, q50, q75, "max",
       CASE WHEN "count" >= 3 THEN CASE WHEN m2 = 0 THEN 0.0 ELSE sk END END AS skewness,
       CASE WHEN "count" >= 4 THEN CASE WHEN m2 = 0 THEN 0.0 ELSE ku END END AS kurtosis,
       rows_ - "count" AS missing, 100.0 * (rows_ - "count") / rows_ AS missing_pct
FROM a"""

_HIST_SQL = """WITH {curated},
l AS ({long}),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
s AS (SELECT "column", avg(value) AS column_mean, count(*) AS total_,
             CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
             CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
      FROM v GROUP BY "column"),
b AS (SELECT v."column", CAST(least(floor((value - lo) / ((hi - lo) / {bins})), {last}) AS INTEGER) AS bin, count(*) AS cnt
      FROM v JOIN s USING ("column") GROUP BY ALL),
g AS (SELECT s.*, (hi - lo) / {bins} AS w, CAST(i AS INTEGER) AS bin FROM s, range({bins}) t(i))"""

HISTOGRAM_SQL = _HIST_SQL.format(curated=CURATED_CTE_SQL, long=_long_sql(MEASUREMENTS), bins=BINS, last=BINS - 1) + """
SELECT g."column", g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       CAST(coalesce(cnt, 0) AS BIGINT) AS "count", column_mean
FROM g LEFT JOIN b USING ("column", bin)"""

DENSITY_HISTOGRAM_SQL = _HIST_SQL.format(curated=CURATED_CTE_SQL, long=_long_sql(["voltage", "current"]),
                                         bins=BINS, last=BINS - 1) + """
SELECT g."column", g.bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper,
       CAST(coalesce(cnt, 0) AS BIGINT) AS "count", coalesce(cnt, 0) / (total_ * w) AS density
FROM g LEFT JOIN b USING ("column", bin)"""

_PAIRS = [(a, b) for i, a in enumerate(STAT_COLUMNS) for b in STAT_COLUMNS[:i]]

CORRELATION_MATRIX_SQL = f"WITH {CURATED_CTE_SQL} " + " UNION ALL ".join(
    f"""SELECT '{a}' AS a, '{b}' AS b, regr_count("{a}", "{b}") AS n,
        CASE WHEN regr_count("{a}", "{b}") >= 2 AND regr_sxx("{a}", "{b}") > 0 AND regr_syy("{a}", "{b}") > 0
             THEN regr_sxy("{a}", "{b}") / sqrt(regr_sxx("{a}", "{b}") * regr_syy("{a}", "{b}")) END AS r
        FROM curated""" for a, b in _PAIRS)

ANOMALIES_ZSCORE_SQL = f"""WITH {CURATED_CTE_SQL},
l AS ({_long_sql(MEASUREMENTS, keep=("sample_id", "cell_id"))}),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
s AS (SELECT cell_id, "column", avg(value) AS m, stddev_pop(value) AS sd FROM v GROUP BY ALL),
z AS (SELECT v.*, (value - m) / sd AS score FROM v JOIN s USING (cell_id, "column") WHERE sd > 0)
SELECT sample_id, cell_id, "column", value, 'zscore' AS method, 3.0::DOUBLE AS threshold, score
FROM z WHERE abs(score) > 3.0"""

ANOMALIES_IQR_SQL = f"""WITH {CURATED_CTE_SQL},
l AS ({_long_sql(MEASUREMENTS, keep=("sample_id", "cell_id"))}),
v AS (SELECT * FROM l WHERE value IS NOT NULL),
s AS (SELECT cell_id, "column", quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM v GROUP BY ALL)
SELECT sample_id, cell_id, "column", value, 'iqr' AS method, 3.0::DOUBLE AS threshold
FROM v JOIN s USING (cell_id, "column")
WHERE value < q1 - 3.0 * (q3 - q1) OR value > q3 + 3.0 * (q3 - q1)"""

PREVIEW_SQL = f"WITH {CURATED_CTE_SQL} SELECT * FROM curated ORDER BY cell_id, seq, sample_id LIMIT 5"

_RAW_COLS = ["sample_id", "cell_id", "file_id", "cycle", "seq", "time", "voltage", "current", "capacity",
             "temperature", "step", "loaded_at"]
_RAW_TYPES = {"sample_id": "bigint", "cell_id": "string", "file_id": "bigint", "cycle": "bigint", "seq": "bigint",
              "time": "timestamp_ntz", "voltage": "string", "current": "double", "capacity": "double",
              "temperature": "double", "step": "string", "loaded_at": "timestamp_ntz"}

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", '{_RAW_TYPES[c]}' AS type, count(*) AS rows, count("{c}") AS non_null,
        count(*) - count("{c}") AS nulls, count(DISTINCT "{c}") AS "distinct" FROM cell_samples""" for c in _RAW_COLS)
