"""Model jobs over a folder of the lab's tables: design rows through RUL.

Design rows are small (one row per cycle) and are written once per job to the
checkpoint root because every fit reads them several times. Fitted bundles are saved under
the session's checkpoint root.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.models import design, ensembles, estimators, evaluation, forecast
from cellforge.models.design import FEATURES, LABEL
from cellforge.operators import health, selection
from cellforge.session import work_path
from cellforge.sources.samples import curated_samples
from cellforge.sources.tables import read_table

log = logging.getLogger(__name__)

K = ["cell_id", "cycle"]


def _design(spark: SparkSession, folder: str) -> DataFrame:
    """Design rows written once to the checkpoint root and read back: every fit rereads
    them from shared storage instead of executor memory, and lineage stops here."""
    path = work_path(spark, "design")
    design.model_inputs(curated_samples(spark, folder)).write.parquet(path)
    return spark.read.parquet(path)


def _split(d: DataFrame):
    s = design.with_split(d)
    return s.where("is_train").drop("is_train"), s.where("NOT is_train").drop("is_train")


def model_inputs(spark: SparkSession, folder: str) -> DataFrame:
    return design.model_inputs(curated_samples(spark, folder))


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return design.train_test_split(model_inputs(spark, folder))


def union_splits(spark: SparkSession, folder: str) -> DataFrame:
    return design.union_splits(model_inputs(spark, folder))


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.regression_metrics(evaluation.line_predictions(model_inputs(spark, folder)))


def residuals(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.residuals(evaluation.line_predictions(model_inputs(spark, folder)))


def _scored(spark: SparkSession, folder: str, model_type: str, params: dict | None = None) -> DataFrame:
    _, scored = evaluation.train_and_score(_design(spark, folder), model_type, params)
    return scored


def train_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the default boosted-tree model, saves its bundle and returns test predictions."""
    bundle, scored = evaluation.train_and_score(_design(spark, folder))
    bundle.save(work_path(spark, "model"))
    return scored


def boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, "XGBoost")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, "RandomForest")


def leaf_limited_boosting(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, "LightGBM")


def support_vector_regression(spark: SparkSession, folder: str) -> DataFrame:
    return _scored(spark, folder, "SVR")


def neural_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Test predictions of the recurrent network; its per-epoch loss and MAE are written alongside."""
    bundle, scored = evaluation.train_and_score(_design(spark, folder), "LSTM")
    bundle.regressor_stage().history(spark).write.mode("overwrite").parquet(work_path(spark, "lstm-history"))
    return scored


def predict(spark: SparkSession, folder: str) -> DataFrame:
    d = _design(spark, folder)
    bundle, _ = evaluation.train_and_score(d)
    return bundle.predict(d).select(*K, "prediction")


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.cross_validate(_design(spark, folder))


def _search(spark: SparkSession, folder: str, points) -> DataFrame:
    train, test = _split(_design(spark, folder))
    ranked, best = evaluation.search(train, points)
    bundle = estimators.fit(train, evaluation.DEFAULT_MODEL, FEATURES, best)
    metrics = evaluation.regression_metrics(bundle.predict(test))
    metrics.withColumn("best_params", F.lit(evaluation.params_json(best))) \
        .write.mode("overwrite").parquet(work_path(spark, "search-refit"))
    return ranked


def grid_search(spark: SparkSession, folder: str) -> DataFrame:
    return _search(spark, folder, evaluation.grid_points())


def random_search(spark: SparkSession, folder: str) -> DataFrame:
    return _search(spark, folder, evaluation.sample_points(50, 42))


def tune_models(spark: SparkSession, folder: str) -> DataFrame:
    """Search all model types' grids; the score of every grid point and the chosen model are written alongside."""
    table, scores, bundle = evaluation.tune_models(*_split(_design(spark, folder)))
    scores.write.parquet(work_path(spark, "grid-scores"))
    bundle.save(work_path(spark, "chosen-model"))
    return table


def learning_curve(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.learning_curve(_design(spark, folder))


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    d = _design(spark, folder)
    scored = evaluation.parallel_map(lambda m: evaluation.train_and_score(d, m)[1],
                                     ["XGBoost", "RandomForest", "SVR"])
    return evaluation.compare_models(scored)


def evaluation_report(spark: SparkSession, folder: str) -> DataFrame:
    d = _design(spark, folder)
    s = design.with_split(d)

    def cross_validated() -> DataFrame:
        try:
            return evaluation.cross_validate(d).agg(F.first("mean_r2").alias("cv_mean"), F.first("std_r2").alias("cv_std"))
        except Exception:  # the report is still of use without it
            log.exception("cross-validation failed")
            return spark.createDataFrame([(None, None)], "cv_mean double, cv_std double")

    # Side by side, as the single fit and the folds' few would leave most cores without work.
    (bundle, scored), cv, (ranked, best) = evaluation.parallel_map(lambda part: part(), [
        lambda: evaluation.train_and_score(d), cross_validated,
        lambda: evaluation.search(s.where("is_train").drop("is_train"), evaluation.grid_points())])
    best_score = ranked.where("rank = 1").first()["mean_r2"]
    counts = s.agg(F.count_if("is_train").alias("n_train"), F.count_if(~F.col("is_train")).alias("n_test"))
    m = evaluation.regression_metrics(scored)
    return (m.crossJoin(counts).crossJoin(cv)
            .select(F.lit("boosted_trees").alias("model_type"), F.lit(len(bundle.features)).alias("n_features"),
                    "n_train", "n_test", "mse", "rmse", "mae", "r2", "mape",
                    F.lit(evaluation.params_json(best)).alias("best_params"), F.lit(best_score).cast("double").alias("best_score"),
                    "cv_mean", "cv_std"))


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    bundle, _ = evaluation.train_and_score(_design(spark, folder))
    return evaluation.feature_importance(bundle)


def top_by_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Keeps the forest's ten most important features, refits on them and records test metrics."""
    train, test = _split(_design(spark, folder))
    first = estimators.fit(train, "RandomForest", FEATURES)
    imp = first.regressor_stage().featureImportances.toArray().tolist()
    ranked = sorted(zip(FEATURES, imp), key=lambda t: (-t[1], t[0]))[:10]
    keep = [f for f in FEATURES if f in {n for n, _ in ranked}]
    refit = estimators.fit(train, "RandomForest", keep)
    evaluation.regression_metrics(refit.predict(test)).write.mode("overwrite").parquet(
        work_path(spark, "importance-refit"))
    score = dict(ranked)
    return spark.createDataFrame([(f, float(score[f]), FEATURES.index(f) + 1) for f in keep],
                                 "feature string, importance double, position int")


def recursive_elimination(spark: SparkSession, folder: str, keep: int = 10) -> DataFrame:
    train, _ = _split(_design(spark, folder))
    remaining = list(FEATURES)
    dropped: list[str] = []
    while len(remaining) > keep:
        b = estimators.fit(train, "RandomForest", remaining)
        imp = b.regressor_stage().featureImportances.toArray().tolist()
        weakest = min(zip(remaining, imp), key=lambda t: (t[1], t[0]))[0]
        remaining.remove(weakest)
        dropped.append(weakest)
    rows = [(f, 1) for f in remaining] + [(f, len(dropped) + 1 - i) for i, f in enumerate(dropped)]
    return spark.createDataFrame(rows, "feature string, rank int")


def refit_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Refits the default model on the ten best features by F score over training rows."""
    train, test = _split(_design(spark, folder))
    top = selection.top_by_f_score(train).select("feature").collect()
    chosen = {r["feature"] for r in top}
    keep = [f for f in FEATURES if f in chosen]
    spark.createDataFrame([(json.dumps(keep),)], "selected string").write.mode("overwrite").text(
        work_path(spark, "selected-features"))
    bundle = estimators.fit(train, evaluation.DEFAULT_MODEL, keep)
    return bundle.predict(test).select(*K, LABEL, "prediction")


def voting_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    return ensembles.voting_ensemble(_design(spark, folder))


def stacking_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    return ensembles.stacking_ensemble(_design(spark, folder))


def bagging_ensemble(spark: SparkSession, folder: str) -> DataFrame:
    return ensembles.bagging_ensemble(_design(spark, folder))


def model_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the default bundle, reloads it from storage and scores test rows with both."""
    d = _design(spark, folder)
    bundle, scored = evaluation.train_and_score(d)
    path = work_path(spark, "bundle")
    bundle.save(path)
    reloaded = estimators.ModelBundle.load(spark, path)
    _, test = _split(d)
    after = reloaded.predict(test).select(*K, F.col("prediction").alias("prediction_after"))
    return scored.select(*K, F.col("prediction").alias("prediction_before")).join(after, K)


def _forecast_parts(spark: SparkSession, folder: str):
    d = _design(spark, folder)
    bundle, _ = evaluation.train_and_score(d)
    train, _ = _split(d)
    fc = forecast.forecast(d, bundle)
    return d, bundle, train, fc


def forecast_query(spark: SparkSession, folder: str) -> DataFrame:
    return _forecast_parts(spark, folder)[3]


def forecast_band(spark: SparkSession, folder: str) -> DataFrame:
    _, bundle, train, fc = _forecast_parts(spark, folder)
    return forecast.forecast_band(fc, forecast.residual_spread(bundle, train))


def forecast_timeline(spark: SparkSession, folder: str) -> DataFrame:
    d, bundle, train, fc = _forecast_parts(spark, folder)
    band = forecast.forecast_band(fc, forecast.residual_spread(bundle, train))
    return forecast.forecast_timeline(d, band, fc)


def rul(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.rul(health.soh_features(curated_samples(spark, folder)))


def rul_curve(spark: SparkSession, folder: str) -> DataFrame:
    return forecast.rul_curve(health.soh_features(curated_samples(spark, folder)))


def capacity_trend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Health of every cell in its future cycles, if it goes on along its trend."""
    return forecast.capacity_trend_forecast(health.soh_features(curated_samples(spark, folder)))


def rul_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """The trend forecast replayed at every past cycle, beside the cell's actual end of life."""
    return forecast.rul_backtest(health.soh_features(curated_samples(spark, folder)), read_table(spark, folder, "cells"))


def distinct_requests(spark: SparkSession, folder: str) -> DataFrame:
    from cellforge.functions.parsing import norm_id
    return (read_table(spark, folder, "forecast_requests").dropDuplicates(["request_id"])
            .withColumn("cell_id", norm_id(F.col("cell_id"))))


def trend_rul_requests(spark: SparkSession, folder: str) -> DataFrame:
    report = health.health_report(curated_samples(spark, folder))
    return forecast.trend_rul(distinct_requests(spark, folder), report)


def top_by_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return selection.top_by_correlation(model_inputs(spark, folder))


def top_by_variance(spark: SparkSession, folder: str) -> DataFrame:
    return selection.top_by_variance(model_inputs(spark, folder))


def top_by_mutual_info(spark: SparkSession, folder: str) -> DataFrame:
    return selection.top_by_mutual_info(model_inputs(spark, folder))


def top_signed_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return selection.top_signed_correlation(model_inputs(spark, folder))


def top_by_f_score(spark: SparkSession, folder: str) -> DataFrame:
    return selection.top_by_f_score(model_inputs(spark, folder))
