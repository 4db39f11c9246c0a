"""Declared schemas of the lab's tables and a reader that applies them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CELL_SAMPLES = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("file_id", T.LongType()),
    T.StructField("cycle", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("time", T.TimestampNTZType()),
    T.StructField("voltage", T.StringType()),
    T.StructField("current", T.DoubleType()),
    T.StructField("capacity", T.DoubleType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("step", T.StringType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
])

CELLS = T.StructType([
    T.StructField("cell_id", T.StringType()),
    T.StructField("chemistry", T.StringType()),
    T.StructField("form_factor", T.StringType()),
    T.StructField("nominal_capacity_ah", T.DoubleType()),
    T.StructField("manufacturer", T.StringType()),
    T.StructField("lot", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("commissioned_at", T.TimestampNTZType()),
    T.StructField("eol_soh", T.DoubleType()),
    T.StructField("notes", T.StringType()),
])

ROLES = T.StructType([T.StructField(r, T.StringType()) for r in
                      ("cycle", "voltage", "current", "time", "capacity", "temperature")])

UPLOAD_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("format", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("roles", ROLES),
])

TRAINING_JOBS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("submitted_at", T.TimestampNTZType()),
    T.StructField("algorithm", T.StringType()),
    T.StructField("model_params", T.StringType()),
    T.StructField("target_col", T.StringType()),
    T.StructField("feature_cols", T.ArrayType(T.StringType())),
    T.StructField("cell_ids", T.ArrayType(T.StringType())),
    T.StructField("data_file_id", T.LongType()),
    T.StructField("train_ratio", T.DoubleType()),
    T.StructField("random_state", T.LongType()),
])

RUN_REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

FORECAST_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("cell_id", T.StringType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("horizon", T.LongType()),
    T.StructField("eol_threshold", T.DoubleType()),
    T.StructField("confidence_level", T.DoubleType()),
    T.StructField("method", T.StringType()),
])

SCHEMAS = {
    "cell_samples": CELL_SAMPLES,
    "cells": CELLS,
    "upload_files": UPLOAD_FILES,
    "training_jobs": TRAINING_JOBS,
    "run_reports": RUN_REPORTS,
    "forecast_requests": FORECAST_REQUESTS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``{folder}/{name}.parquet`` with its declared schema (no inference)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")
