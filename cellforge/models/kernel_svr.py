"""Epsilon-insensitive kernel regression, distributed over the training rows.

The kernel is approximated with Nystroem features (Williams and Seeger, 2001):
``m`` landmark rows are drawn with a seed, and every row is mapped to
``z = K(x, L) M`` with ``M = K_LL^(-1/2)`` (negative eigenvalues dropped, so
the sigmoid kernel is usable). In that space the model is linear and is fitted
by full-batch Adam on ``0.5 |w|^2 / (C n) + mean(max(0, |y - f(x)| - eps))``:
each step is one Spark job whose tasks return per-partition gradient sums
(``mapInArrow``), and only the ``m + 1`` parameters live on the driver. ``M`` is applied to the
weights and to the summed gradient, not to every row.
Starting from w = 0 and the label mean, the fit never does worse than that
constant on rows inside the tube.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.models.histogram_trees import Score
from cellforge.session import work_path, write_and_read

KERNELS = ("rbf", "linear", "poly", "sigmoid")
#: Rows in a stored file, so that all cores share the work of a step, and rows in a block, whose kernel values are in memory together.
FILE_ROWS = 10_000
BLOCK_ROWS = 500
#: Up to so many kernel values of a model fit a task, which then takes all of its steps.
VALUES_IN_A_TASK = 1 << 24


def stored_blocks(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` rows of numbers as matrices in blocks, stored in files of like size: every step of a fit reads them."""
    width = len(rows.columns)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns]).reshape(-1, width)
            for i in range(0, len(table), BLOCK_ROWS):
                yield pa.record_batch([pa.array([table[i : i + BLOCK_ROWS].tobytes()])], ["block"])

    spread = rows.repartition(max(1, -(-n // FILE_ROWS)))
    return write_and_read(spread.mapInArrow(pack, "block binary"), work_path(rows.sparkSession, "svr-blocks"))


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in batch["block"]:
            yield np.frombuffer(block.as_py()).reshape(-1, width)


def kernel_matrix(a: np.ndarray, b: np.ndarray, kernel: str, gamma: float, degree: int, coef0: float):
    dot = a @ b.T
    if kernel == "linear":
        return dot
    if kernel == "poly":
        return (gamma * dot + coef0) ** degree
    if kernel == "sigmoid":
        return np.tanh(gamma * dot + coef0)
    sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * dot
    return np.exp(-gamma * np.maximum(sq, 0.0))


class _SVRParams(Params):
    featuresCols = Param(Params._dummy(), "featuresCols", "feature columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)
    kernel = Param(Params._dummy(), "kernel", "rbf, linear, poly or sigmoid", TypeConverters.toString)
    C = Param(Params._dummy(), "C", "regularisation strength (inverse)", TypeConverters.toFloat)
    epsilon = Param(Params._dummy(), "epsilon", "tube half-width", TypeConverters.toFloat)
    gamma = Param(Params._dummy(), "gamma", "kernel coefficient; <= 0 means 1 / n_features", TypeConverters.toFloat)
    degree = Param(Params._dummy(), "degree", "poly kernel degree", TypeConverters.toInt)
    coef0 = Param(Params._dummy(), "coef0", "poly/sigmoid kernel offset", TypeConverters.toFloat)


class KernelSVRModel(Model, _SVRParams, DefaultParamsReadable, DefaultParamsWritable):
    landmarks = Param(Params._dummy(), "landmarks", "landmark rows, flattened", TypeConverters.toListFloat)
    projection = Param(Params._dummy(), "projection", "K_LL^(-1/2), flattened", TypeConverters.toListFloat)
    weights = Param(Params._dummy(), "weights", "linear weights then intercept", TypeConverters.toListFloat)
    gammaUsed = Param(Params._dummy(), "gammaUsed", "kernel coefficient used", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, featuresCols=None, labelCol="label", predictionCol="prediction", kernel="rbf", C=1.0,
                 epsilon=0.1, gamma=0.0, degree=3, coef0=0.0, landmarks=None, projection=None, weights=None,
                 gammaUsed=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def values(self, x: np.ndarray) -> np.ndarray:
        """Predictions for the rows of a matrix."""
        w = np.asarray(self.getOrDefault(self.weights))
        return _mapper(self)(x) @ w[:-1] + w[-1]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols = self.getOrDefault(self.featuresCols)
        mapper = _mapper(self)
        w = np.asarray(self.getOrDefault(self.weights))
        out = self.getOrDefault(self.predictionCol)

        @F.pandas_udf(T.DoubleType())
        def predict(*xs: pd.Series) -> pd.Series:
            z = mapper(np.column_stack([x.to_numpy(dtype=float) for x in xs]))
            return pd.Series(z @ w[:-1] + w[-1])

        return dataset.withColumn(out, predict(*[F.col(c) for c in cols]))


def _mapper(m):
    d = len(m.getOrDefault(m.featuresCols))
    lm = np.asarray(m.getOrDefault(m.landmarks)).reshape(-1, d)
    proj = np.asarray(m.getOrDefault(m.projection)).reshape(lm.shape[0], -1)
    kern, gamma = m.getOrDefault(m.kernel), m.getOrDefault(m.gammaUsed)
    degree, coef0 = m.getOrDefault(m.degree), m.getOrDefault(m.coef0)
    return lambda x: kernel_matrix(x, lm, kern, gamma, degree, coef0) @ proj


class KernelSVR(Estimator, _SVRParams, DefaultParamsReadable, DefaultParamsWritable):
    landmarkCount = Param(Params._dummy(), "landmarkCount", "number of landmark rows", TypeConverters.toInt)
    maxIter = Param(Params._dummy(), "maxIter", "Adam steps (one Spark job each)", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "Adam learning rate", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "landmark sampling seed", TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCols=None, labelCol="label", predictionCol="prediction", kernel="rbf", C=1.0,
                 epsilon=0.1, gamma=0.0, degree=3, coef0=0.0, landmarkCount=100, maxIter=150, stepSize=0.05,
                 seed=42):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction", kernel="rbf", C=1.0, epsilon=0.1,
                         gamma=0.0, degree=3, coef0=0.0, landmarkCount=100, maxIter=150, stepSize=0.05, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> KernelSVRModel:
        g = self.getOrDefault
        cols, label = g(self.featuresCols), g(self.labelCol)
        rows = dataset.select(*[F.col(c).cast("double") for c in cols], F.col(label).cast("double").alias("_y"))
        stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("ym")).first()
        n, ymean = int(stats["n"]), float(stats["ym"] or 0.0)
        if n == 0:
            raise ValueError("no training rows")
        # Landmarks: the rows with the least seeded hashes, so all partitions have the same chance; the only rows
        # brought to the driver.
        place = F.xxhash64(F.lit(g(self.seed)), *cols, "_y")
        lm = rows.orderBy(place, *cols).limit(g(self.landmarkCount)).select(*cols).toPandas().to_numpy(dtype=float)
        kernel, eps, width = self._kernel(), g(self.epsilon), len(cols) + 1
        blocks = stored_blocks(rows, n)

        def sums(on_landmarks: np.ndarray, intercept: float) -> np.ndarray:
            def add_up(batches):
                acc = np.zeros(len(lm) + 1)
                for block in _matrices(batches, width):
                    acc += _gradient(kernel(block[:, :-1], lm), block[:, -1], on_landmarks, intercept, eps)
                yield pa.record_batch([pa.array([acc.tobytes()])], ["sums"])

            return np.sum([np.frombuffer(p["sums"]) for p in blocks.mapInArrow(add_up, "sums binary").collect()], axis=0)

        return self._descend(lm, n, ymean, sums)

    def fit_here(self, x: np.ndarray, y: np.ndarray) -> KernelSVRModel:
        """Fit on rows that are all here."""
        g = self.getOrDefault
        if not len(y):
            raise ValueError("no training rows")
        drawn = np.random.default_rng(g(self.seed)).permutation(len(y))[: g(self.landmarkCount)]
        values = self._kernel()(x, x[drawn])
        return self._descend(x[drawn], len(y), float(y.mean()), lambda on_landmarks, intercept: _gradient(values, y, on_landmarks, intercept, g(self.epsilon)))

    def _kernel(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        g = self.getOrDefault
        if g(self.kernel) not in KERNELS:
            raise ValueError(f"unknown kernel {g(self.kernel)!r}; choose one of {KERNELS}")
        return partial(kernel_matrix, kernel=g(self.kernel), gamma=self._gamma(), degree=g(self.degree), coef0=g(self.coef0))

    def _gamma(self) -> float:
        gamma = self.getOrDefault(self.gamma)
        return gamma if gamma > 0 else 1.0 / max(len(self.getOrDefault(self.featuresCols)), 1)

    def _descend(self, lm: np.ndarray, n: int, ymean: float, sums: Callable[[np.ndarray, float], np.ndarray]) -> KernelSVRModel:
        """Adam from the label mean; ``sums`` adds up the gradient over all rows for weights on landmarks and an intercept."""
        g = self.getOrDefault
        klm = self._kernel()(lm, lm)
        vals, vecs = np.linalg.eigh((klm + klm.T) / 2)
        keep = vals > 1e-10 * max(vals.max(), 1e-300)
        proj = vecs[:, keep] / np.sqrt(vals[keep])
        lam = 1.0 / (g(self.C) * n)
        w = np.zeros(proj.shape[1] + 1)
        w[-1] = ymean
        mom, vel = np.zeros_like(w), np.zeros_like(w)
        b1, b2, lr = 0.9, 0.999, g(self.stepSize)
        for step in range(1, g(self.maxIter) + 1):
            total = sums(proj @ w[:-1], w[-1])
            grad = np.append(total[:-1] @ proj, total[-1]) / n
            grad[:-1] += lam * w[:-1]
            mom = b1 * mom + (1 - b1) * grad
            vel = b2 * vel + (1 - b2) * grad * grad
            w = w - lr * (mom / (1 - b1 ** step)) / (np.sqrt(vel / (1 - b2 ** step)) + 1e-8)
        return KernelSVRModel(featuresCols=g(self.featuresCols), labelCol=g(self.labelCol), predictionCol=g(self.predictionCol),
                              kernel=g(self.kernel), C=g(self.C), epsilon=g(self.epsilon), gamma=g(self.gamma), degree=g(self.degree),
                              coef0=g(self.coef0), landmarks=lm.ravel().tolist(), projection=proj.ravel().tolist(),
                              weights=w.tolist(), gammaUsed=self._gamma())


def _gradient(values: np.ndarray, y: np.ndarray, on_landmarks: np.ndarray, intercept: float, epsilon: float) -> np.ndarray:
    """Gradient sums of rows with these kernel values, by landmark and for the intercept."""
    error = y - (values @ on_landmarks + intercept)
    sign = np.where(np.abs(error) > epsilon, -np.sign(error), 0.0)
    return np.append(sign @ values, sign.sum())


def _projection(landmarks: np.ndarray, kernel: str, gamma: float) -> np.ndarray:
    """K_LL^(-1/2) with the default degree and offset; directions without weight are dropped."""
    k = kernel_matrix(landmarks, landmarks, kernel, gamma, 3, 0.0)
    values, vectors = np.linalg.eigh((k + k.T) / 2)
    keep = values > 1e-10 * max(values.max(), 1e-300)
    return vectors[:, keep] / np.sqrt(values[keep])


def _on_landmarks(m: dict) -> np.ndarray:
    """The weights of models that share landmarks, on these, with the intercepts below."""
    return np.vstack([m["projection"] @ m["weights"][:-1], m["weights"][-1:]])


def _gradients(values: np.ndarray, y: np.ndarray, w: np.ndarray, epsilon: np.ndarray) -> np.ndarray:
    """Like ``_gradient``, with a column for each model."""
    error = y[:, None] - (values @ w[:-1] + w[-1])
    sign = np.where(np.abs(error) > epsilon, -np.sign(error), 0.0)
    return np.vstack([values.T @ sign, sign.sum(axis=0)])


def _take_step(m: dict, step: int, gradient: np.ndarray, step_size: float) -> None:
    """One step of Adam with the gradient sums of all rows."""
    gradient = np.vstack([m["projection"].T @ gradient[:-1], gradient[-1:]]) / m["n"]
    gradient[:-1] += m["weights"][:-1] / (m["C"] * m["n"])
    first, second = m["moments"] = [0.9 * m["moments"][0] + 0.1 * gradient, 0.999 * m["moments"][1] + 0.001 * gradient**2]
    m["weights"] = m["weights"] - step_size * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)


def _error_sums(values: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """The number of labels, their sum and sum of squares, and each model's squared error."""
    return np.array([len(y), y.sum(), (y * y).sum(), *((y[:, None] - values @ w[:-1] - w[-1]) ** 2).sum(axis=0)])


def fold_scores(rows: DataFrame, features: list[str], label: str, fold_col: str, points: list[dict], folds: int,
                landmark_count: int = 100, steps: int = 150, step_size: float = 0.05, seed: int = 42) -> list[tuple[int, int, Score]]:
    """Point number, fold and held-out score of every parameter set (``kernel, C, epsilon``) and fold.

    Models with the same kernel and fold share landmarks and mapped rows and differ in their weights only. If their rows fit a
    task, it fits them alone; else all models take their steps together, one Spark job for a step of all. Features are scaled by
    the fold's training rows.
    """
    spark = rows.sparkSession
    number = lambda c: F.col(c).cast("double").alias(c)
    rows = write_and_read(rows.select(*map(number, features), number(label).alias("_y"), F.col(fold_col).alias("_k"),
                                      F.xxhash64(F.lit(seed), *features, label).alias("_h")), work_path(spark, "svr-rows"))
    sums = rows.groupBy("_k").agg(F.count("*").alias("n"), F.sum("_y").alias("_y"), *(F.sum(c).alias(c) for c in features),
                                  *(F.sum(F.col(c) * F.col(c)).alias(f"{c}_2") for c in features)).toPandas().set_index("_k")
    # Of each fold the rows with the least hashes: enough to draw the landmarks of every other fold's models.
    drawn = [rows.where(F.col("_k") == k).orderBy("_h", *features).limit(landmark_count).toPandas() for k in range(folds)]
    models, gamma = {}, 1.0 / len(features)
    for k in range(folds):
        own = sums.drop(index=k, errors="ignore").sum()
        mean = own[features].to_numpy(float) / own["n"]
        spread = np.sqrt(np.maximum(own[[f"{c}_2" for c in features]].to_numpy(float) / own["n"] - mean**2, 0))
        spread[spread < 1e-12] = 1.0
        marks = pd.concat([d for i, d in enumerate(drawn) if i != k]).nsmallest(landmark_count, "_h")[features].to_numpy(float)
        for kernel in dict.fromkeys(p["kernel"] for p in points):
            numbers = [i for i, p in enumerate(points) if p["kernel"] == kernel]
            scaled = (marks - mean) / spread
            projection = _projection(scaled, kernel, gamma)
            weights = np.zeros((projection.shape[1] + 1, len(numbers)))
            weights[-1] = own["_y"] / own["n"]
            models[kernel, k] = {"numbers": numbers, "n": own["n"], "mean": mean, "spread": spread, "marks": scaled, "projection": projection,
                                 "epsilon": np.array([points[i]["epsilon"] for i in numbers]), "C": np.array([points[i]["C"] for i in numbers]),
                                 "weights": weights, "moments": [np.zeros_like(weights), np.zeros_like(weights)]}

    n_rows, width = int(sums["n"].sum()), len(features) + 2
    blocks = stored_blocks(rows.select(*features, "_y", "_k"), n_rows)

    def mapped(block: np.ndarray, kernel: str, k: int, m: dict, held: bool) -> tuple[np.ndarray, np.ndarray]:
        """Kernel values and labels of the rows that a model is fitted on or not."""
        own = block[(block[:, -1] == k) == held]
        return kernel_matrix((own[:, :-2] - m["mean"]) / m["spread"], m["marks"], kernel, gamma, 3, 0.0), own[:, -2]

    def scores(errors: dict) -> list[tuple[int, int, Score]]:
        return [(i, k, Score.of(n, y, yy, e)) for (kernel, k), (n, y, yy, *err) in errors.items()
                for i, e in zip(models[kernel, k]["numbers"], err)]

    if n_rows * landmark_count <= VALUES_IN_A_TASK:
        every_row = np.concatenate([np.frombuffer(r.block).reshape(-1, width) for r in blocks.collect()])
        shipped = spark.sparkContext.broadcast((every_row, models))

        def fit(key: tuple[str, int]) -> tuple[tuple[str, int], list[float]]:
            table, m = shipped.value[0], shipped.value[1][key]
            values, y = mapped(table, *key, m, held=False)
            for step in range(1, steps + 1):
                _take_step(m, step, _gradients(values, y, _on_landmarks(m), m["epsilon"]), step_size)
            return key, _error_sums(*mapped(table, *key, m, held=True), _on_landmarks(m)).tolist()

        return scores(dict(spark.sparkContext.parallelize(list(models), len(models)).map(fit).collect()))

    fixed = spark.sparkContext.broadcast({key: {c: v for c, v in m.items() if c not in ("weights", "moments")} for key, m in models.items()})

    def each_model(batches: Iterator[pa.RecordBatch], held: bool):
        """Each model's kernel values, labels and place in the landmarks' space, for the rows that it is fitted on or not."""
        for block in _matrices(batches, width):
            for (kernel, k), m in fixed.value.items():
                yield kernel, k, m, *mapped(block, kernel, k, m, held)

    def summed(work) -> dict:
        """Arrays of all tasks added up by model."""
        def add(group: pa.Table) -> pa.Table:
            total = sum(pickle.loads(v.as_py()) for v in group["value"])
            return pa.table({"kernel": group["kernel"][:1], "fold": group["fold"][:1], "value": [pickle.dumps(total)]})

        schema = "kernel string, fold bigint, value binary"
        parts = blocks.mapInArrow(work, schema).groupBy("kernel", "fold").applyInArrow(add, schema)
        return {(r.kernel, r.fold): pickle.loads(r.value) for r in parts.collect()}

    def row(kernel: str, k: int, value: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([[kernel], [k], pa.array([pickle.dumps(value)])], ["kernel", "fold", "value"])

    for step in range(1, steps + 1):
        weights = {key: _on_landmarks(m) for key, m in models.items()}

        def gradients(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = {}
            for kernel, k, m, values, y in each_model(batches, held=False):
                total[kernel, k] = total.get((kernel, k), 0.0) + _gradients(values, y, weights[kernel, k], m["epsilon"])
            for (kernel, k), own in total.items():
                yield row(kernel, k, own)

        for key, gradient in summed(gradients).items():
            _take_step(models[key], step, gradient, step_size)

    weights = {key: _on_landmarks(m) for key, m in models.items()}

    def errors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for kernel, k, _, values, y in each_model(batches, held=True):
            yield row(kernel, k, _error_sums(values, y, weights[kernel, k]))

    return scores(summed(errors))
