"""Model types, their default parameters and the pipelines that fit them.

Every model is a Spark ML ``Pipeline``: non-tree models start with a
population scaler fitted on training rows only, then the regressor is fitted. The fitted pipeline travels with its
feature names, target and type as one bundle.
"""

from __future__ import annotations

import json
import math
import pickle
import zlib
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.models.histogram_trees import MAX_DEPTH, HistogramTrees, TreeFit
from cellforge.models.kernel_svr import KernelSVR
from cellforge.models.recurrent import RecurrentRegressor
from cellforge.models.scaling import PopulationScaler

# Canonical spellings of the model types, keyed by their lower-case form.
ALGORITHMS = {"xgboost": "XGBoost", "randomforest": "RandomForest", "svr": "SVR", "lightgbm": "LightGBM",
              "lstm": "LSTM"}
TREE_TYPES = {"XGBoost", "RandomForest", "LightGBM"}

# Parameters each type accepts (in the names users submit) and their defaults.
DEFAULTS = {
    "XGBoost": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 6, "subsample": 1.0},
    "LightGBM": {"n_estimators": 100, "learning_rate": 0.1, "max_depth": 6, "subsample": 1.0, "num_leaves": 31},
    "RandomForest": {"n_estimators": 100, "max_depth": 10, "min_samples_leaf": 1, "min_samples_split": 2},
    "SVR": {"kernel": "rbf", "C": 1.0, "epsilon": 0.1, "gamma": 0.0, "landmarks": 100},
    "LSTM": {"units": 64, "epochs": 50, "batch_size": 32},
    "Linear": {},
}


def canonical_algorithm(name: str | None) -> str | None:
    if name is None:
        return None
    key = name.strip().lower()
    return ALGORITHMS.get(key)


def check_params(model_type: str, params: dict | None) -> dict:
    """Defaults overlaid with ``params``; unknown names raise ValueError."""
    params = dict(params or {})
    unknown = sorted(set(params) - set(DEFAULTS[model_type]))
    if unknown:
        raise ValueError(f"unknown parameters for {model_type}: {unknown}")
    merged = {**DEFAULTS[model_type], **params}
    if (merged.get("max_depth") or 0) > MAX_DEPTH:
        raise ValueError(f"max_depth may be at most {MAX_DEPTH}")
    return merged


def tree_fit(model_type: str, params: dict | None, seed: int = 42, **parts) -> TreeFit:
    """What to grow for a tree model's parameters. A depth of None is ``MAX_DEPTH``.

    A tree limited to n leaves is never deeper than one with n leaves of equal depth.
    """
    p = check_params(model_type, params)
    depth = MAX_DEPTH if p["max_depth"] is None else int(p["max_depth"])
    if model_type == "RandomForest":
        return TreeFit(int(p["n_estimators"]), depth=depth, min_leaf=int(p["min_samples_leaf"]), min_split=int(p["min_samples_split"]),
                       forest=True, seed=seed, **parts)
    leaves = int(p["num_leaves"]) if model_type == "LightGBM" else None
    if leaves is not None:
        depth = min(depth, max(1, math.ceil(math.log2(leaves))))
    return TreeFit(int(p["n_estimators"]), float(p["learning_rate"]), depth, leaves, float(p["subsample"]), seed=seed, **parts)


def regressor(model_type: str, params: dict | None, features: list[str], label: str = "label",
              prediction: str = "prediction", seed: int = 42):
    p = check_params(model_type, params)
    if model_type in TREE_TYPES:
        return HistogramTrees(tree_fit(model_type, params, seed), features, label, prediction)
    if model_type == "SVR":
        return KernelSVR(featuresCols=features, labelCol=label, predictionCol=prediction, kernel=p["kernel"],
                         C=float(p["C"]), epsilon=float(p["epsilon"]), gamma=float(p["gamma"]), landmarkCount=int(p["landmarks"]), seed=seed)
    if model_type == "LSTM":
        return RecurrentRegressor(featuresCols=features, labelCol=label, predictionCol=prediction,
                                  units=int(p["units"]), epochs=int(p["epochs"]), batchSize=int(p["batch_size"]),
                                  seed=seed)
    if model_type == "Linear":
        return LinearRegression(featuresCol="features", labelCol=label, predictionCol=prediction)
    raise ValueError(f"unknown model type {model_type!r}")


def pipeline(model_type: str, features: list[str], params: dict | None = None, label: str = "label",
             prediction: str = "prediction", seed: int = 42) -> Pipeline:
    stages = []
    if model_type not in TREE_TYPES:
        stages.append(PopulationScaler(inputCols=features))
    if model_type == "Linear":
        stages.append(VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep"))
    stages.append(regressor(model_type, params, features, label, prediction, seed))
    return Pipeline(stages=stages)


@dataclass
class ModelBundle:
    """A fitted pipeline with what is needed to score new rows the same way."""

    model: PipelineModel
    model_type: str
    features: list[str]
    target: str
    params: dict = field(default_factory=dict)

    def predict(self, df: DataFrame, prediction: str = "prediction") -> DataFrame:
        missing = [c for c in self.features if c not in df.columns]
        if missing:
            raise ValueError(f"rows lack model features: {missing}")
        out = self.model.transform(df)
        drop = [c for c in ("features",) if c in out.columns and c not in df.columns]
        return out.drop(*drop).withColumnRenamed("prediction", prediction) if prediction != "prediction" \
            else out.drop(*drop)

    def regressor_stage(self):
        return self.model.stages[-1]

    def values(self, x: np.ndarray) -> np.ndarray:
        """Predictions for the rows of a matrix with the bundle's features as columns."""
        for stage in self.model.stages:
            x = stage.values(x)
        return x

    def packed(self) -> bytes:
        """The bundle as bytes, which tasks can make and read, too."""
        stages = [(type(s), {p.name: v for p, v in s.extractParamMap().items()}) for s in self.model.stages]
        return zlib.compress(pickle.dumps((stages, self.model_type, self.features, self.target, self.params)), 1)

    @staticmethod
    def unpacked(data: bytes) -> ModelBundle:
        stages, *rest = pickle.loads(zlib.decompress(data))
        return ModelBundle(PipelineModel([kind(**values) for kind, values in stages]), *rest)

    def save(self, path: str, overwrite: bool = False) -> None:
        """Save pipeline and metadata under ``path``; an existing bundle is replaced only with ``overwrite``."""
        writer = self.model.write()
        (writer.overwrite() if overwrite else writer).save(f"{path}/pipeline")
        meta = {"model_type": self.model_type, "features": self.features, "target": self.target,
                "params": self.params}
        spark = SparkSession.builder.getOrCreate()
        (spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "meta string")
         .coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").text(f"{path}/meta"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        return ModelBundle(PipelineModel.load(f"{path}/pipeline"), meta["model_type"], meta["features"],
                           meta["target"], meta.get("params", {}))


def fit(train: DataFrame, model_type: str, features: list[str], params: dict | None = None,
        label: str = "label", seed: int = 42) -> ModelBundle:
    """Fit one model type on ``train`` (all rows given are training rows)."""
    model = pipeline(model_type, features, params, label, seed=seed).fit(train)
    return ModelBundle(model, model_type, list(features), label, check_params(model_type, params))


def fit_here(x: np.ndarray, y: np.ndarray, model_type: str, features: list[str], params: dict | None = None,
             target: str = "label", seed: int = 42) -> ModelBundle:
    """Fit one model type inside a task, on training rows that are all here."""
    stages = []
    for stage in pipeline(model_type, features, params, seed=seed).getStages():
        stages.append(stage.fit_here(x, y))
        x = stages[-1].values(x) if isinstance(stage, PopulationScaler) else x
    return ModelBundle(PipelineModel(stages), model_type, list(features), target, check_params(model_type, params))
