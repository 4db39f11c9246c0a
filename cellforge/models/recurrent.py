"""The project's small recurrent SOH network, trained data-parallel on Spark.

Architecture: LSTM(64) -> dropout 0.2 -> LSTM(32) -> dropout 0.2 -> Dense(25)
-> Dense(1), squared-error loss, Adam (rate 0.001), batch 32. Each row is a
sequence of length one and the initial state is zero, so the forget gate and
recurrent weights never act: a layer computes ``c = sigmoid(i) * tanh(g)`` and
``h = sigmoid(o) * tanh(c)``, and only those weights are kept.

Training is synchronous model averaging: every epoch is one Spark job in
which each partition runs mini-batch Adam over its rows from the current
weights, and the driver averages the returned weights and optimizer moments
by row count. Partitions are sized to hold at least ``minRowsPerPartition``
rows so each runs several batches per epoch. Only weights (about 14k floats)
and per-epoch loss sums cross the network.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _sig(a):
    return 1.0 / (1.0 + np.exp(-a))


def layer_shapes(d: int, units: int) -> list[tuple[int, ...]]:
    u2 = units // 2
    return [(d, 3 * units), (3 * units,), (units, 3 * u2), (3 * u2,), (u2, 25), (25,), (25, 1), (1,)]


def unpack(flat: np.ndarray, shapes) -> list[np.ndarray]:
    out, at = [], 0
    for s in shapes:
        size = int(np.prod(s))
        out.append(flat[at:at + size].reshape(s))
        at += size
    return out


def init_weights(d: int, units: int, seed: int, label_mean: float) -> np.ndarray:
    """Glorot-uniform kernels, zero biases; the output bias starts at the label mean."""
    rng = np.random.default_rng(seed)
    parts = []
    for s in layer_shapes(d, units):
        if len(s) == 2:
            lim = np.sqrt(6.0 / (s[0] + s[1]))
            parts.append(rng.uniform(-lim, lim, s).ravel())
        else:
            parts.append(np.zeros(s))
    flat = np.concatenate(parts)
    flat[-1] = label_mean
    return flat


def _cell(x, w, b):
    a = x @ w + b
    n = a.shape[1] // 3
    i, g, o = _sig(a[:, :n]), np.tanh(a[:, n:2 * n]), _sig(a[:, 2 * n:])
    c = i * g
    tc = np.tanh(c)
    return o * tc, (i, g, o, tc)


def forward(x, params, masks=None):
    w1, b1, w2, b2, w3, b3, w4, b4 = params
    h1, s1 = _cell(x, w1, b1)
    h1d = h1 * masks[0] if masks else h1
    h2, s2 = _cell(h1d, w2, b2)
    h2d = h2 * masks[1] if masks else h2
    u = h2d @ w3 + b3
    y = (u @ w4 + b4)[:, 0]
    return y, (h1, s1, h1d, h2, s2, h2d, u)


def _cell_back(dh, x, w, state):
    i, g, o, tc = state
    do = dh * tc
    dc = dh * o * (1 - tc * tc)
    da = np.concatenate([dc * g * i * (1 - i), dc * i * (1 - g * g), do * o * (1 - o)], axis=1)
    return x.T @ da, da.sum(0), da @ w.T


def gradients(x, y, params, masks):
    w1, b1, w2, b2, w3, b3, w4, b4 = params
    yhat, (h1, s1, h1d, h2, s2, h2d, u) = forward(x, params, masks)
    r = yhat - y
    dy = (2.0 * r / len(y))[:, None]
    gw4, gb4 = u.T @ dy, dy.sum(0)
    du = dy @ w4.T
    gw3, gb3 = h2d.T @ du, du.sum(0)
    dh2 = (du @ w3.T) * masks[1]
    gw2, gb2, dh1d = _cell_back(dh2, h1d, w2, s2)
    gw1, gb1, _ = _cell_back(dh1d * masks[0], x, w1, s1)
    grads = np.concatenate([a.ravel() for a in (gw1, gb1, gw2, gb2, gw3, gb3, gw4, gb4)])
    return grads, float((r * r).mean()), float(np.abs(r).mean())


@dataclass
class _State:
    """Weights, Adam's moments and its number of steps."""

    w: np.ndarray
    m1: np.ndarray
    m2: np.ndarray
    t: int = 0


@dataclass(frozen=True)
class _Training:
    """How an epoch is run over rows that are all here."""

    shapes: list[tuple[int, ...]]
    units: int
    batch: int
    rate: float
    dropout: float

    def epoch(self, x: np.ndarray, y: np.ndarray, state: _State, rng: np.random.Generator) -> tuple[_State, float, float, int]:
        """The state after all mini-batches, the sums of their losses and mean absolute errors, and their number."""
        w, m1, m2, t = state.w.copy(), state.m1.copy(), state.m2.copy(), state.t
        order = rng.permutation(len(y))
        tot_loss = tot_mae = 0.0
        nb = 0
        for s in range(0, len(y), self.batch):
            idx = order[s:s + self.batch]
            masks = [(rng.random((len(idx), n)) >= self.dropout) / (1 - self.dropout) for n in (self.units, self.units // 2)]
            grad, loss, mae = gradients(x[idx], y[idx], unpack(w, self.shapes), masks)
            t += 1
            m1 *= 0.9
            m1 += 0.1 * grad
            m2 *= 0.999
            grad *= grad
            grad *= 0.001
            m2 += grad
            step = np.sqrt(m2 / (1 - 0.999 ** t), out=grad)
            step += 1e-7
            np.divide(m1, step, out=step)
            step *= self.rate / (1 - 0.9 ** t)
            w -= step
            tot_loss += loss
            tot_mae += mae
            nb += 1
        return _State(w, m1, m2, t), tot_loss, tot_mae, nb


class _NetParams(Params):
    featuresCols = Param(Params._dummy(), "featuresCols", "feature columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)
    units = Param(Params._dummy(), "units", "units of the first recurrent layer", TypeConverters.toInt)


class RecurrentRegressionModel(Model, _NetParams, DefaultParamsReadable, DefaultParamsWritable):
    weights = Param(Params._dummy(), "weights", "flattened weights", TypeConverters.toListFloat)
    lossHistory = Param(Params._dummy(), "lossHistory", "per-epoch training loss", TypeConverters.toListFloat)
    maeHistory = Param(Params._dummy(), "maeHistory", "per-epoch training MAE", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, featuresCols=None, labelCol="label", predictionCol="prediction", units=64, weights=None,
                 lossHistory=None, maeHistory=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def history(self, spark) -> DataFrame:
        loss, mae = self.getOrDefault(self.lossHistory), self.getOrDefault(self.maeHistory)
        return spark.createDataFrame([(i + 1, float(a), float(b)) for i, (a, b) in enumerate(zip(loss, mae))],
                                     "epoch int, loss double, mae double")

    def _layers(self) -> list[np.ndarray]:
        shapes = layer_shapes(len(self.getOrDefault(self.featuresCols)), self.getOrDefault(self.units))
        return unpack(np.asarray(self.getOrDefault(self.weights)), shapes)

    def values(self, x: np.ndarray) -> np.ndarray:
        """Predictions for the rows of a matrix."""
        return forward(x, self._layers())[0]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cols, params = self.getOrDefault(self.featuresCols), self._layers()

        @F.pandas_udf(T.DoubleType())
        def predict(*xs: pd.Series) -> pd.Series:
            x = np.column_stack([s.to_numpy(dtype=float) for s in xs])
            return pd.Series(forward(x, params)[0])

        return dataset.withColumn(self.getOrDefault(self.predictionCol), predict(*[F.col(c) for c in cols]))


class RecurrentRegressor(Estimator, _NetParams, DefaultParamsReadable, DefaultParamsWritable):
    epochs = Param(Params._dummy(), "epochs", "passes over the data", TypeConverters.toInt)
    batchSize = Param(Params._dummy(), "batchSize", "mini-batch size", TypeConverters.toInt)
    learningRate = Param(Params._dummy(), "learningRate", "Adam learning rate", TypeConverters.toFloat)
    dropout = Param(Params._dummy(), "dropout", "dropout rate after each recurrent layer", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "initialisation and shuffling seed", TypeConverters.toInt)
    minRowsPerPartition = Param(Params._dummy(), "minRowsPerPartition", "rows per training partition",
                                TypeConverters.toInt)

    @keyword_only
    def __init__(self, featuresCols=None, labelCol="label", predictionCol="prediction", units=64, epochs=50,
                 batchSize=32, learningRate=0.001, dropout=0.2, seed=42, minRowsPerPartition=256):
        super().__init__()
        self._setDefault(labelCol="label", predictionCol="prediction", units=64, epochs=50, batchSize=32,
                         learningRate=0.001, dropout=0.2, seed=42, minRowsPerPartition=256)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> RecurrentRegressionModel:
        g = self.getOrDefault
        cols, label = g(self.featuresCols), g(self.labelCol)
        rows = dataset.select(*[F.col(c).cast("double") for c in cols], F.col(label).cast("double").alias("_y"))
        stats = rows.agg(F.count(F.lit(1)).alias("n"), F.avg("_y").alias("ym")).first()
        n = int(stats["n"])
        if n == 0:
            raise ValueError("no training rows")
        cap = dataset.sparkSession.sparkContext.defaultParallelism
        parts = max(1, min(cap, n // g(self.minRowsPerPartition)))
        rows = rows.repartition(parts).persist()
        training, state = self._start(float(stats["ym"]))
        seed = g(self.seed)
        schema = T.StructType([T.StructField(f, T.ArrayType(T.DoubleType())) for f in ("w", "m1", "m2")] +
                              [T.StructField(f, T.DoubleType()) for f in ("rows", "loss", "mae", "batches", "t")])
        losses, maes = [], []
        for epoch in range(g(self.epochs)):
            def local(batches, state=state, epoch=epoch):
                from pyspark import TaskContext
                frames = [b for b in batches]
                if not frames:
                    return
                pdf = pd.concat(frames)
                x, y = pdf.iloc[:, :-1].to_numpy(dtype=float), pdf["_y"].to_numpy(dtype=float)
                rng = np.random.default_rng((seed, epoch, TaskContext.get().partitionId()))
                new, loss, mae, nb = training.epoch(x, y, state, rng)
                yield pd.DataFrame({"w": [new.w.tolist()], "m1": [new.m1.tolist()], "m2": [new.m2.tolist()],
                                    "rows": [float(len(y))], "loss": [loss], "mae": [mae],
                                    "batches": [float(nb)], "t": [float(new.t)]})

            out = rows.mapInPandas(local, schema).collect()
            weights = np.array([r["rows"] for r in out])
            share = weights / weights.sum()
            state = _State(*(sum(s * np.asarray(r[part]) for s, r in zip(share, out)) for part in ("w", "m1", "m2")),
                           int(round(sum(s * r["t"] for s, r in zip(share, out)))))
            nb = sum(r["batches"] for r in out)
            losses.append(sum(r["loss"] for r in out) / nb)
            maes.append(sum(r["mae"] for r in out) / nb)
        rows.unpersist()
        return self._model(state, losses, maes)

    def fit_here(self, x: np.ndarray, y: np.ndarray) -> RecurrentRegressionModel:
        """Fit on rows that are all here."""
        if not len(y):
            raise ValueError("no training rows")
        training, state = self._start(float(y.mean()))
        losses, maes = [], []
        for epoch in range(self.getOrDefault(self.epochs)):
            state, loss, mae, nb = training.epoch(x, y, state, np.random.default_rng((self.getOrDefault(self.seed), epoch, 0)))
            losses.append(loss / nb)
            maes.append(mae / nb)
        return self._model(state, losses, maes)

    def _start(self, label_mean: float) -> tuple[_Training, _State]:
        g = self.getOrDefault
        d, units = len(g(self.featuresCols)), g(self.units)
        w = init_weights(d, units, g(self.seed), label_mean)
        training = _Training(layer_shapes(d, units), units, g(self.batchSize), g(self.learningRate), g(self.dropout))
        return training, _State(w, np.zeros_like(w), np.zeros_like(w))

    def _model(self, state: _State, losses: list[float], maes: list[float]) -> RecurrentRegressionModel:
        g = self.getOrDefault
        return RecurrentRegressionModel(featuresCols=g(self.featuresCols), labelCol=g(self.labelCol), predictionCol=g(self.predictionCol),
                                        units=g(self.units), weights=state.w.tolist(), lossHistory=losses, maeHistory=maes)
