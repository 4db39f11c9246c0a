"""Feature standardisation fitted on training rows, as a persistable pipeline stage.

Uses the population deviation (MLlib's StandardScaler uses the sample
deviation); a constant feature scales to 0. The fitted means and deviations
are stage parameters, so they are saved and loaded with the pipeline.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class _ScalerParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to scale", TypeConverters.toListString)


class PopulationScalerModel(Model, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    means = Param(Params._dummy(), "means", "fitted means", TypeConverters.toListFloat)
    stds = Param(Params._dummy(), "stds", "fitted population deviations", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, means=None, stds=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.inputCols)
        means, stds = self.getOrDefault(self.means), self.getOrDefault(self.stds)
        scaled = {c: (F.lit(0.0) if s == 0 else (F.col(c) - F.lit(m)) / F.lit(s))
                  for c, m, s in zip(cols, means, stds)}
        return dataset.withColumns(scaled)

    def values(self, x: np.ndarray) -> np.ndarray:
        """The same for a matrix."""
        stds = np.array(self.getOrDefault(self.stds))
        return np.where(stds == 0, 0.0, (x - np.array(self.getOrDefault(self.means))) / np.where(stds == 0, 1.0, stds))


class PopulationScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PopulationScalerModel:
        cols = self.getOrDefault(self.inputCols)
        row = dataset.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)],
                          *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(cols)]).first()
        means = [float(row[f"m{i}"] or 0.0) for i in range(len(cols))]
        stds = [float(row[f"s{i}"] or 0.0) for i in range(len(cols))]
        return PopulationScalerModel(inputCols=cols, means=means, stds=stds)

    def fit_here(self, x: np.ndarray, y: np.ndarray) -> PopulationScalerModel:
        """Fit on rows that are all here."""
        stds = np.where(x.min(axis=0) == x.max(axis=0), 0.0, x.std(axis=0))
        return PopulationScalerModel(inputCols=self.getOrDefault(self.inputCols), means=x.mean(axis=0).tolist(), stds=stds.tolist())
