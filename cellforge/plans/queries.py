"""Named jobs over a folder of the lab's parquet tables.

Each function takes ``(spark, folder)``, reads what it needs from the folder
and returns a DataFrame; jobs that persist results write under the session's
checkpoint root (``spark.checkpoint.dir``), which is shared storage on a
cluster.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.operators import  features, health, profiling, quality
from cellforge.session import work_path, write_and_read
from cellforge.sources import samples
from cellforge.sources.tables import read_table


def _curated(spark: SparkSession, folder: str) -> DataFrame:
    return samples.curated_samples(spark, folder)


def ingest_samples(spark: SparkSession, folder: str) -> DataFrame:
    return samples.ingest_samples(spark, folder, work_path(spark, "ingest"))


def baseline_capacity(spark: SparkSession, folder: str) -> DataFrame:
    return health.baseline_capacity(_curated(spark, folder))


def run_health_report(spark: SparkSession, samples_path: str, out_path: str, overwrite: bool = False) -> DataFrame:
    """The health job: raw sample table path in, per-cycle health report written and returned."""
    from cellforge.sources.tables import CELL_SAMPLES
    raw = spark.read.schema(CELL_SAMPLES).parquet(samples_path)
    return write_and_read(health.health_report(samples.curate(raw)), out_path, overwrite=overwrite)


def health_report(spark: SparkSession, folder: str) -> DataFrame:
    return run_health_report(spark, f"{folder.rstrip('/')}/cell_samples.parquet", work_path(spark, "health"))


def soh_features(spark: SparkSession, folder: str) -> DataFrame:
    return health.soh_features(_curated(spark, folder))


def row_soh(spark: SparkSession, folder: str) -> DataFrame:
    return health.row_soh(_curated(spark, folder))


def soh_curve(spark: SparkSession, folder: str) -> DataFrame:
    return health.soh_curve(_curated(spark, folder), read_table(spark, folder, "cells"))


def capacity_fade_trend(spark: SparkSession, folder: str) -> DataFrame:
    return health.capacity_fade_trend(_curated(spark, folder))


def fleet_health_by_chemistry(spark: SparkSession, folder: str) -> DataFrame:
    return health.fleet_health_by_chemistry(health.health_report(_curated(spark, folder)),
                                            read_table(spark, folder, "cells"))


def signal_moments(spark: SparkSession, folder: str) -> DataFrame:
    return features.signal_moments(_curated(spark, folder))


def power_stats(spark: SparkSession, folder: str) -> DataFrame:
    return features.power_stats(_curated(spark, folder))


def time_step_stats(spark: SparkSession, folder: str) -> DataFrame:
    return features.time_step_stats(_curated(spark, folder))


def capacity_stats(spark: SparkSession, folder: str) -> DataFrame:
    return features.capacity_stats(_curated(spark, folder))


def change_rate_stats(spark: SparkSession, folder: str) -> DataFrame:
    return features.change_rate_stats(_curated(spark, folder))


def ic_stats(spark: SparkSession, folder: str) -> DataFrame:
    return features.ic_stats(_curated(spark, folder))


def ic_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return features.ic_peaks(_curated(spark, folder))


def voltage_current_profile(spark: SparkSession, folder: str) -> DataFrame:
    return features.voltage_current_profile(_curated(spark, folder))


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    return features.voltage_current_profile(_curated(spark, folder))


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(read_table(spark, folder, "cell_samples"))


def approx_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_column_profile(read_table(spark, folder, "cell_samples"))


def summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.summary_statistics(_curated(spark, folder))


def approx_summary_statistics(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_summary_statistics(_curated(spark, folder))


def histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.histogram(_curated(spark, folder))


def density_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.density_histogram(_curated(spark, folder))


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.correlation_matrix(_curated(spark, folder))


def anomalies_zscore(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.anomalies_zscore(_curated(spark, folder))


def anomalies_iqr(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.anomalies_iqr(_curated(spark, folder))


def preview(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.preview(_curated(spark, folder))


def sample_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.sample_quality_report(read_table(spark, folder, "cell_samples"), read_table(spark, folder, "cells"),
                                         read_table(spark, folder, "upload_files"))


def feature_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_coverage(_curated(spark, folder))
