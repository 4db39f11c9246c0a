"""Data-quality and run-outcome reports over the lab's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellforge.functions.parsing import is_bad_decimal, norm_id
from cellforge.models.estimators import ALGORITHMS
from cellforge.sources.samples import latest_versions


def canonical_algorithm_column(c) -> F.Column:
    key = F.lower(F.trim(c))
    expr = F.upper(F.trim(c))
    for low, name in ALGORITHMS.items():
        expr = F.when(key == low, F.lit(name)).otherwise(expr)
    return expr


def sample_quality_report(raw: DataFrame, cells: DataFrame, files: DataFrame) -> DataFrame:
    """Per normalised cell id: sample count and counts of each kind of problem."""
    s = latest_versions(raw).select("*", norm_id(F.col("cell_id")).alias("_cell"))
    f = files.select("file_id", norm_id(F.col("cell_id")).alias("_file_cell"), F.lit(True).alias("_known"))
    reg = cells.select(norm_id(F.col("cell_id")).alias("_cell"), F.lit(True).alias("_reg")).distinct()
    j = s.join(f, "file_id", "left").join(reg, "_cell", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    return j.groupBy(F.col("_cell").alias("cell_id")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.coalesce(F.max("_reg"), F.lit(False)).alias("registered"),
        F.count_if(~known).alias("unknown_file"),
        F.count_if(known & (F.col("_file_cell") != F.col("_cell"))).alias("file_cell_mismatch"),
        F.count_if(F.col("cycle").isNull()).alias("null_cycle"),
        F.count_if(F.col("time").isNull()).alias("null_time"),
        F.count_if(is_bad_decimal(F.col("voltage"))).alias("bad_voltage"),
        F.count_if(F.col("cell_id") != F.col("_cell")).alias("odd_cell_id"))


def run_leaderboard(reports: DataFrame, jobs: DataFrame) -> DataFrame:
    """Per algorithm: runs, best run by R² (latest report per job) and mean R²."""
    ok = reports.where("well_formed").join(jobs.select("job_id"), "job_id", "left_semi")
    latest = (ok.groupBy("job_id")
              .agg(F.max_by(F.struct("algorithm", "r2", "mse"),
                            F.struct(F.col("fetched_at"), -F.col("report_id"))).alias("r"))
              .select("job_id", canonical_algorithm_column(F.col("r.algorithm")).alias("algorithm"),
                      "r.r2", "r.mse"))
    return latest.groupBy("algorithm").agg(
        F.count(F.lit(1)).alias("runs"),
        F.max_by(F.struct("job_id", "r2", "mse"), F.struct(F.col("r2"), -F.col("job_id"))).alias("b"),
        F.avg("r2").alias("mean_r2")).select(
        "algorithm", "runs", F.col("b.job_id").alias("best_job_id"), F.col("b.r2").alias("best_r2"),
        F.col("b.mse").alias("best_mse"), "mean_r2")


SAMPLE_QUALITY_REPORT_SQL = """WITH s AS (
  SELECT *, upper(regexp_replace(cell_id, '^\\s+|\\s+$', '', 'g')) AS cell_n
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) AS rn_ FROM cell_samples)
  WHERE rn_ = 1),
f AS (SELECT file_id, upper(regexp_replace(cell_id, '^\\s+|\\s+$', '', 'g')) AS file_cell FROM upload_files),
r AS (SELECT DISTINCT upper(regexp_replace(cell_id, '^\\s+|\\s+$', '', 'g')) AS cell_n FROM cells)
SELECT s.cell_n AS cell_id, count(*) AS n_samples, bool_or(r.cell_n IS NOT NULL) AS registered,
       count(*) FILTER (WHERE f.file_id IS NULL) AS unknown_file,
       count(*) FILTER (WHERE f.file_id IS NOT NULL AND f.file_cell <> s.cell_n) AS file_cell_mismatch,
       count(*) FILTER (WHERE s.cycle IS NULL) AS null_cycle,
       count(*) FILTER (WHERE s."time" IS NULL) AS null_time,
       count(*) FILTER (WHERE s.voltage IS NOT NULL AND NOT coalesce(regexp_matches(
           regexp_replace(s.voltage, '^\\s+|\\s+$', '', 'g'), '{decimal}'), false)) AS bad_voltage,
       count(*) FILTER (WHERE s.cell_id <> s.cell_n) AS odd_cell_id
FROM s LEFT JOIN f USING (file_id) LEFT JOIN r ON r.cell_n = s.cell_n
GROUP BY s.cell_n"""


def _sql():
    from cellforge.functions.parsing import PLAIN_DECIMAL
    return SAMPLE_QUALITY_REPORT_SQL.replace("{decimal}", PLAIN_DECIMAL)


SAMPLE_QUALITY_REPORT_SQL = _sql()


RUN_LEADERBOARD_SQL = """WITH p AS (SELECT report_id, job_id, fetched_at, replace(body, 'NaN', 'null') AS b FROM run_reports),
v AS (SELECT * FROM p WHERE json_valid(b) AND starts_with(ltrim(b), '{')),
r AS (SELECT report_id, job_id, fetched_at, trim(json_extract_string(b, '$.algorithm')) AS algorithm,
             CAST(json_extract(b, '$.mse') AS DOUBLE) AS mse, CAST(json_extract(b, '$.r2') AS DOUBLE) AS r2
      FROM v),
w AS (SELECT * FROM r WHERE algorithm IS NOT NULL AND mse IS NOT NULL AND r2 IS NOT NULL
        AND job_id IN (SELECT job_id FROM training_jobs)),
l AS (SELECT job_id, arg_max(algorithm, (fetched_at, -report_id)) AS algorithm,
             arg_max(r2, (fetched_at, -report_id)) AS r2, arg_max(mse, (fetched_at, -report_id)) AS mse
      FROM w GROUP BY job_id),
c AS (SELECT job_id, r2, mse, CASE lower(trim(algorithm)) WHEN 'xgboost' THEN 'XGBoost'
        WHEN 'randomforest' THEN 'RandomForest' WHEN 'svr' THEN 'SVR' WHEN 'lightgbm' THEN 'LightGBM'
        WHEN 'lstm' THEN 'LSTM' ELSE upper(trim(algorithm)) END AS algorithm FROM l)
SELECT algorithm, count(*) AS runs, arg_max(job_id, (r2, -job_id)) AS best_job_id, max(r2) AS best_r2,
       arg_max(mse, (r2, -job_id)) AS best_mse, avg(r2) AS mean_r2
FROM c GROUP BY algorithm"""
