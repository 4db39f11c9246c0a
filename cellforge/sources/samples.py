"""Landing raw tester samples as the curated sample table.

Raw rows arrive in load order with exact duplicate deliveries and corrected
versions (same ``sample_id``, later ``loaded_at``). The curated table keeps one
row per ``sample_id`` - its latest version - with normalised ids and parsed
numbers. Deduplication is a hash aggregate keyed by ``sample_id`` with
``max_by``, so it combines map-side and never gathers one cell in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.functions.parsing import PLAIN_DECIMAL, is_bad_decimal, nan_to_null, norm_id, parse_decimal
from cellforge.sources.tables import read_table

CURATED_COLUMNS = ["sample_id", "cell_id", "file_id", "cycle", "seq", "time", "voltage", "current",
                   "capacity", "temperature", "step", "loaded_at"]

MEASUREMENTS = ["voltage", "current", "capacity", "temperature"]


def latest_versions(raw: DataFrame) -> DataFrame:
    """One raw row per ``sample_id``: the version with the greatest ``loaded_at``.

    Rows equal in (sample_id, loaded_at) are copies, so taking each column's
    value at the greatest loaded_at picks one consistent row. One ``max_by``
    per column (rather than one over a struct of all columns) lets the
    optimizer drop the columns a query never uses, down to the parquet scan.
    """
    cols = [c for c in raw.columns if c not in ("sample_id", "loaded_at")]
    return (raw.groupBy("sample_id")
            .agg(*[F.max_by(c, "loaded_at").alias(c) for c in cols], F.max("loaded_at").alias("loaded_at"))
            .select("sample_id", *[c for c in raw.columns if c != "sample_id"]))


def normalize(raw: DataFrame, extra=()) -> DataFrame:
    """Row-wise normalisation of a raw sample row (no deduplication), plus ``extra`` expressions."""
    return raw.select(
        "sample_id",
        norm_id(F.col("cell_id")).alias("cell_id"),
        "file_id", "cycle", "seq", "time",
        parse_decimal(F.col("voltage")).alias("voltage"),
        nan_to_null(F.col("current")).alias("current"),
        nan_to_null(F.col("capacity")).alias("capacity"),
        nan_to_null(F.col("temperature")).alias("temperature"),
        norm_id(F.col("step")).alias("step"),
        "loaded_at",
        *extra,
    )


def curate(raw: DataFrame) -> DataFrame:
    """Curated samples: latest version per sample, normalised."""
    return normalize(latest_versions(raw))


def curated_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Curated samples of ``{folder}/cell_samples.parquet``."""
    return curate(read_table(spark, folder, "cell_samples"))


def quarantine(raw_latest: DataFrame) -> DataFrame:
    """Latest-version rows whose non-null voltage text is not a plain number."""
    return (raw_latest.where(is_bad_decimal(F.col("voltage")))
            .select("sample_id", norm_id(F.col("cell_id")).alias("cell_id"), "file_id", "loaded_at",
                    F.col("voltage").alias("voltage_text")))


@dataclass(frozen=True)
class IngestResult:
    curated_path: str
    quarantine_path: str
    input_rows: int
    duplicates: int
    superseded: int
    quarantined: int


def ingest(spark: SparkSession, raw: DataFrame, out_path: str, overwrite: bool = False) -> IngestResult:
    """Write the curated table (partitioned by cell) and the voltage quarantine.

    ``duplicates`` counts repeated deliveries of one (sample_id, loaded_at);
    ``superseded`` counts older versions replaced by a later ``loaded_at``.
    Both counts come from one aggregate over the raw table. Existing output
    under ``out_path`` is replaced only when ``overwrite`` is set.
    """
    versions = raw.groupBy("sample_id", "loaded_at").agg(F.count(F.lit(1)).alias("copies"))
    per_sample = versions.groupBy("sample_id").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
    counts = per_sample.agg(
        F.sum("rows").alias("input_rows"),
        F.sum(F.col("rows") - F.col("versions")).alias("duplicates"),
        F.sum(F.col("versions") - 1).alias("superseded"),
    ).first()
    latest = latest_versions(raw).persist()
    curated_path = f"{out_path}/curated"
    quarantine_path = f"{out_path}/quarantine"
    # Rebalance by cell so one file set is written per cell without sending a
    # hot cell's rows to a single task (adaptive execution splits skew).
    mode = "overwrite" if overwrite else "errorifexists"
    (normalize(latest).hint("rebalance", "cell_id")
     .write.mode(mode).partitionBy("cell_id").parquet(curated_path))
    bad = quarantine(latest)
    bad.write.mode(mode).parquet(quarantine_path)
    quarantined = spark.read.parquet(quarantine_path).count()
    latest.unpersist()
    return IngestResult(curated_path, quarantine_path, int(counts["input_rows"] or 0),
                        int(counts["duplicates"] or 0), int(counts["superseded"] or 0), quarantined)


def read_curated(spark: SparkSession, curated_path: str) -> DataFrame:
    """Read a curated table written by :func:`ingest`, columns in canonical order."""
    from cellforge.sources.tables import CELL_SAMPLES
    schema = normalize(spark.createDataFrame([], CELL_SAMPLES)).schema
    return spark.read.schema(schema).parquet(curated_path).select(*CURATED_COLUMNS)


def ingest_samples(spark: SparkSession, folder: str, out_path: str) -> DataFrame:
    """Run the ingest job over ``{folder}/cell_samples.parquet`` and return the curated table."""
    result = ingest(spark, read_table(spark, folder, "cell_samples"), out_path)
    return read_curated(spark, result.curated_path)


# DuckDB form of the curated sample table, as a CTE named ``curated`` over the
# raw ``cell_samples`` view; the cross-check queries build on it.
CURATED_CTE_SQL = f"""curated AS (
  SELECT sample_id,
         upper(regexp_replace(cell_id, '^\\s+|\\s+$', '', 'g')) AS cell_id,
         file_id, cycle, seq, "time",
         CASE WHEN regexp_matches(regexp_replace(voltage, '^\\s+|\\s+$', '', 'g'), '{PLAIN_DECIMAL}')
              THEN TRY_CAST(regexp_replace(voltage, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS voltage,
         CASE WHEN NOT isnan("current") THEN "current" END AS "current",
         CASE WHEN NOT isnan(capacity) THEN capacity END AS capacity,
         CASE WHEN NOT isnan(temperature) THEN temperature END AS temperature,
         upper(regexp_replace(step, '^\\s+|\\s+$', '', 'g')) AS step,
         loaded_at
  FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY loaded_at DESC) AS rn_
        FROM cell_samples)
  WHERE rn_ = 1)"""

INGEST_SAMPLES_SQL = f"WITH {CURATED_CTE_SQL} SELECT * FROM curated"
