"""Feature rankings over the pooled design rows.

Every score is an aggregate over an unpivoted (feature, value, label) view
grouped by feature, so the work is one map-side-combined aggregate however
many rows there are; the ranking itself touches one row per feature.
Rankings put missing scores last and break ties by feature name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.stats import safe_corr
from cellforge.models.design import FEATURES, LABEL, design_sql

MI_BINS = 10


def _long(rows: DataFrame, candidates, label: str = LABEL) -> DataFrame:
    """(y, feature, value) rows; empty when the target or every candidate is absent."""
    candidates = [c for c in candidates if c in rows.columns]
    if label not in rows.columns or not candidates:
        return rows.sparkSession.createDataFrame([], "y double, feature string, value double")
    stack = "stack({}, {}) AS (feature, value)".format(
        len(candidates), ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in candidates))
    return rows.selectExpr(f"CAST(`{label}` AS DOUBLE) AS y", stack)


def rank_key(score):
    """The score rounded to 12 significant digits, so equal features tie whatever the summation order; NULL stays NULL."""
    return F.when(score.isNotNull(), F.format_string("%.11e", score).cast("double"))


def rank_scores(scores: DataFrame, k: int) -> DataFrame:
    """(feature, score) -> rank by score descending, NULLs last, ties by name; rank <= k."""
    w = Window.orderBy(rank_key(F.col("score")).desc_nulls_last(), F.asc("feature"))
    return scores.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def top_by_correlation(rows: DataFrame, candidates=FEATURES, label: str = LABEL, k: int = 20) -> DataFrame:
    s = _long(rows, candidates, label).groupBy("feature").agg(F.abs(safe_corr("y", "value")).alias("score"))
    return rank_scores(s, k)


def top_signed_correlation(rows: DataFrame, candidates=tuple(FEATURES) + ("cycle",), label: str = LABEL,
                           k: int = 10) -> DataFrame:
    s = _long(rows, list(candidates), label).groupBy("feature").agg(safe_corr("y", "value").alias("score"))
    return rank_scores(s, k)


def top_by_variance(rows: DataFrame, candidates=FEATURES, k: int = 20) -> DataFrame:
    s = _long(rows, candidates).groupBy("feature").agg(F.var_samp("value").alias("score"))
    return rank_scores(s, k)


def f_scores(rows: DataFrame, candidates=FEATURES, label: str = LABEL) -> DataFrame:
    """Univariate regression F = r^2 / (1 - r^2) * (N - 2); r^2 = 1 gives +infinity."""
    s = _long(rows, candidates, label).groupBy("feature").agg(
        safe_corr("y", "value").alias("r"), F.count(F.lit(1)).alias("n"))
    r2 = F.col("r") * F.col("r")
    f = F.when(r2 >= 1, F.lit(float("inf"))).otherwise(r2 / (F.lit(1.0) - r2) * (F.col("n") - 2))
    return s.select("feature", f.alias("score"))


def top_by_f_score(rows: DataFrame, candidates=FEATURES, label: str = LABEL, k: int = 10) -> DataFrame:
    return rank_scores(f_scores(rows, candidates, label), k)


def _bin(value, lo, hi, bins: int):
    width = hi - lo
    return F.when(width == 0, F.lit(0)).otherwise(
        F.least(F.floor(F.lit(float(bins)) * (value - lo) / width), F.lit(bins - 1))).cast("int")


def top_by_mutual_info(rows: DataFrame, candidates=FEATURES, label: str = LABEL, k: int = 20,
                       bins: int = MI_BINS) -> DataFrame:
    """Mutual information of equal-width binned feature and label, natural logarithm."""
    long = _long(rows, candidates, label)
    fr = long.groupBy("feature").agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"),
                                     F.min("y").alias("_ylo"), F.max("y").alias("_yhi"))
    cells = (long.join(F.broadcast(fr), "feature")  # one row per feature
             .select("feature", _bin(F.col("value"), F.col("_lo"), F.col("_hi"), bins).alias("xb"),
                     _bin(F.col("y"), F.col("_ylo"), F.col("_yhi"), bins).alias("yb"))
             .groupBy("feature", "xb", "yb").agg(F.count(F.lit(1)).alias("c")))
    by_f = Window.partitionBy("feature")
    cells = cells.select(
        "feature", "c",
        F.sum("c").over(by_f).alias("n"),
        F.sum("c").over(Window.partitionBy("feature", "xb")).alias("cx"),
        F.sum("c").over(Window.partitionBy("feature", "yb")).alias("cy"))
    p = F.col("c") / F.col("n")
    term = p * F.log(F.col("c") * F.col("n") / (F.col("cx") * F.col("cy")))
    s = cells.groupBy("feature").agg(F.sum(term).alias("score"))
    s = s.select("feature", F.greatest(F.col("score"), F.lit(0.0)).alias("score"))
    return rank_scores(s, k)


def _rank_sql(score_sql: str, k: int, candidates=FEATURES, label: str = LABEL) -> str:
    long = " UNION ALL ".join(f"SELECT '{c}' AS feature, CAST({c} AS DOUBLE) AS value, {label} AS y FROM design"
                              for c in candidates)
    return design_sql(f""", lng AS ({long}),
sc AS (SELECT feature, {score_sql} AS score FROM lng GROUP BY feature)
SELECT feature, score, CAST(rk AS INTEGER) AS rank FROM (
  SELECT feature, score, row_number() OVER (ORDER BY CAST(printf('%.11e', score) AS DOUBLE) DESC NULLS LAST, feature) AS rk
  FROM sc)
WHERE rk <= {k}""")


_CORR = ("CASE WHEN regr_sxx(y, value) > 0 AND regr_syy(y, value) > 0 "
         "THEN regr_sxy(y, value) / sqrt(regr_sxx(y, value) * regr_syy(y, value)) END")

TOP_BY_CORRELATION_SQL = _rank_sql(f"abs({_CORR})", 20)
TOP_SIGNED_CORRELATION_SQL = _rank_sql(_CORR, 10, tuple(FEATURES) + ("cycle",))
TOP_BY_VARIANCE_SQL = _rank_sql("var_samp(value)", 20)
TOP_BY_F_SCORE_SQL = _rank_sql(
    f"CASE WHEN ({_CORR}) * ({_CORR}) >= 1 THEN 'Infinity'::DOUBLE "
    f"ELSE ({_CORR}) * ({_CORR}) / (1 - ({_CORR}) * ({_CORR})) * (count(*) - 2) END", 10)
