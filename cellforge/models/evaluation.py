"""Metrics, cross-validation, tuning, learning curves and model comparison.

Metrics are one aggregate over scored rows. Tree models of all folds and grid points grow
together on rows that are binned once; the bins' limits come from the features of all given rows, held-out ones
included. Other fits that do not depend on each other are submitted from a small thread pool so their Spark jobs
run concurrently. Only parameters, metrics and trees reach the driver.
"""

from __future__ import annotations

import itertools
import json
import random
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellforge.models import design, estimators, histogram_trees, kernel_svr
from cellforge.models.design import FEATURES, LABEL

DEFAULT_MODEL = "XGBoost"
PARALLELISM = 8

# Search grids in listing order.
BOOSTED_GRID = {
    "n_estimators": [50, 100, 200],
    "learning_rate": [0.01, 0.1, 0.2],
    "max_depth": [3, 6, 9],
    "subsample": [0.8, 0.9, 1.0],
}
GRIDS = {
    "SVR": {"kernel": ["rbf", "linear", "poly"], "C": [0.1, 1.0, 10.0, 100.0], "epsilon": [0.01, 0.1, 0.2]},
    "RandomForest": {"n_estimators": [50, 100, 200], "max_depth": [5, 10, 15, None], "min_samples_split": [2, 5, 10],
                     "min_samples_leaf": [1, 2, 4]},
    "XGBoost": BOOSTED_GRID,
    "LightGBM": {**{k: BOOSTED_GRID[k] for k in ("n_estimators", "learning_rate", "max_depth")}, "num_leaves": [31, 50, 100]},
}
MODEL_NAMES = {"SVR": "support_vector_regression", "RandomForest": "random_forest", "XGBoost": "boosted_trees",
               "LightGBM": "leaf_limited_boosting"}
# Scores by which models are compared: the best is the highest, of errors the lowest.
HIGHER_IS_BETTER = {"r2": True, "mse": False}


def parallel_map(fn, items, parallelism: int = PARALLELISM):
    items = list(items)
    if parallelism <= 1 or len(items) <= 1:
        return [fn(i) for i in items]
    with ThreadPoolExecutor(max_workers=min(parallelism, len(items))) as pool:
        return list(pool.map(fn, items))


def metric_columns(label: str = LABEL, prediction: str = "prediction") -> list[Column]:
    y, p = F.col(label), F.col(prediction)
    err = y - p
    mse = F.avg(err * err)
    return [
        F.count(F.lit(1)).alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.when(F.var_pop(y) > 0, F.lit(1.0) - mse / F.var_pop(y)).alias("r2"),
        (F.avg(F.when(y != 0, F.abs(err / y))) * 100.0).alias("mape"),
    ]


def regression_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: n, mse, rmse, mae, r2 (1 - mse / var_pop) and mape (percent, zero labels skipped)."""
    return scored.agg(*metric_columns(label, prediction))


def r2_value(scored: DataFrame, label: str = LABEL, prediction: str = "prediction"):
    return regression_metrics(scored, label, prediction).first()["r2"]


def line_predictions(design_rows: DataFrame, x: str = "voltage_mean", label: str = LABEL) -> DataFrame:
    """Scores every row with the least-squares line of label on x fitted over all rows."""
    line = design_rows.agg(F.regr_slope(label, x).alias("_b"), F.regr_intercept(label, x).alias("_a"))
    return (design_rows.crossJoin(line)
            .withColumn("prediction", F.col("_a") + F.col("_b") * F.col(x)).drop("_a", "_b"))


def residuals(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """actual, predicted, residual and the joint range of actual and predicted values."""
    rng = scored.agg(F.least(F.min(label), F.min(prediction)).alias("lo"),
                     F.greatest(F.max(label), F.max(prediction)).alias("hi"))
    return (scored.select("cell_id", "cycle", F.col(label).alias("actual"), F.col(prediction).alias("predicted"))
            .withColumn("residual", F.col("actual") - F.col("predicted")).crossJoin(rng))


def train_and_score(design_rows: DataFrame, model_type: str = DEFAULT_MODEL, params: dict | None = None,
                    features=FEATURES, ratio: float = 0.8, seed: int = 42):
    """Fit on the training split and score the test split. Returns (bundle, test predictions)."""
    d = design.with_split(design_rows, ratio, seed)
    train = d.where("is_train").drop("is_train")
    test = d.where("NOT is_train").drop("is_train")
    bundle = estimators.fit(train, model_type, list(features), params, seed=seed)
    scored = bundle.predict(test).select("cell_id", "cycle", LABEL, "prediction")
    return bundle, scored


def fold_scores(rows: DataFrame, model_type: str, points: list[dict | None], features=FEATURES, folds: int = 5,
                seed: int = 42, parallelism: int = PARALLELISM) -> list[tuple[int, int, histogram_trees.Score]]:
    """Point number, fold and score on the held-out fold, for every parameter set and fold.

    Tree models that differ only in their number of trees, or forests in where their trees end, are grown once, to the
    largest, and scored along the way.
    """
    d = rows.withColumn("_fold", design.fold_column(folds, seed))
    if model_type == "SVR" and all(p and set(p) == {"kernel", "C", "epsilon"} for p in points):
        return kernel_svr.fold_scores(d, list(features), LABEL, "_fold", points, folds, seed=seed)
    if model_type not in estimators.TREE_TYPES:
        def one(task):
            i, k = task
            b = estimators.fit(d.where(F.col("_fold") != k), model_type, list(features), points[i], seed=seed)
            m = regression_metrics(b.predict(d.where(F.col("_fold") == k))).first()
            return i, k, histogram_trees.Score(int(m["n"]), m["mse"], m["r2"])

        return parallel_map(one, itertools.product(range(len(points)), range(folds)), parallelism)
    groups: dict[histogram_trees.TreeFit, dict[int, histogram_trees.TreeFit]] = {}
    for i, p in enumerate(points):
        own = estimators.tree_fit(model_type, p, seed)
        shared = replace(own, rounds=0, depth=0, min_split=0) if own.forest else replace(own, rounds=0)
        groups.setdefault(shared, {})[i] = own
    fits = []
    for members in groups.values():
        own = list(members.values())
        limits = tuple(sorted({(m.depth, m.min_split) for m in own})) if own[0].forest else ()
        largest = replace(own[0], rounds=max(m.rounds for m in own), depth=max(m.depth for m in own), min_split=min(m.min_split for m in own),
                          scored_after=tuple(sorted({m.rounds for m in own})), limits=limits)
        fits += [(members, replace(largest, holdout=k)) for k in range(folds)]
    binned = histogram_trees.bin_rows(d, list(features), LABEL, "_fold")
    found = histogram_trees.fit_many(binned, [f for _, f in fits], keep_trees=False)
    held = lambda m: histogram_trees.side_name("held", (m.depth, m.min_split) if m.forest else ())
    return [(i, f.holdout, scores[m.rounds, held(m)]) for (members, f), (_, scores) in zip(fits, found) for i, m in members.items()]


def cross_validate(rows: DataFrame, model_type: str = DEFAULT_MODEL, params: dict | None = None,
                   features=FEATURES, folds: int = 5, seed: int = 42, parallelism: int = PARALLELISM) -> DataFrame:
    """Per-fold R² on held-out rows with the mean and population deviation over folds."""
    res = [(k, s.n, s.r2) for _, k, s in fold_scores(rows, model_type, [params], features, folds, seed, parallelism)]
    out = rows.sparkSession.createDataFrame(res, "fold int, rows bigint, r2 double")
    return out.crossJoin(out.agg(F.avg("r2").alias("mean_r2"), F.stddev_pop("r2").alias("std_r2")))


def grid_points(grid: dict = BOOSTED_GRID) -> list[dict]:
    keys = list(grid)
    return [dict(zip(keys, vals)) for vals in itertools.product(*[grid[k] for k in keys])]


def sample_points(n_iter: int, seed: int = 42, grid: dict = BOOSTED_GRID) -> list[dict]:
    """``n_iter`` distinct grid points drawn with ``seed``, in grid order."""
    pts = grid_points(grid)
    idx = sorted(random.Random(seed).sample(range(len(pts)), min(n_iter, len(pts))))
    return [pts[i] for i in idx]


def search(train_rows: DataFrame, points: list[dict], model_type: str = DEFAULT_MODEL, features=FEATURES,
           folds: int = 5, seed: int = 42, parallelism: int = PARALLELISM, score: str = "r2"):
    """Cross-validated score of every point on training rows; returns (results DataFrame, best point).

    The results have the points' parameters, mean and population deviation of ``score`` (``r2`` or ``mse``) over the folds,
    and the rank, ties to the earlier point.
    """
    if score not in HIGHER_IS_BETTER:
        raise ValueError(f"unknown score {score!r}; choose one of {sorted(HIGHER_IS_BETTER)}")
    spark = train_rows.sparkSession
    scores = fold_scores(train_rows, model_type, points, features, folds, seed, parallelism)
    long = spark.createDataFrame([(i, getattr(s, score)) for i, _, s in scores], "point int, score double")
    per = long.groupBy("point").agg(F.avg("score").alias(f"mean_{score}"), F.stddev_pop("score").alias(f"std_{score}"))
    kinds = {int: "int", float: "double", str: "string"}
    schema = ", ".join(f"{name} {kinds[type(next(p[name] for p in points if p[name] is not None))]}" for name in points[0])
    pts = spark.createDataFrame([(i, *p.values()) for i, p in enumerate(points)], f"point int, {schema}")
    order = F.desc_nulls_last if HIGHER_IS_BETTER[score] else F.asc_nulls_last
    ranked = pts.join(per, "point").withColumn("rank", F.row_number().over(
        Window.orderBy(order(f"mean_{score}"), F.asc("point"))).cast("int"))
    return ranked.drop("point"), points[ranked.where("rank = 1").first()["point"]]


def tune(train_rows: DataFrame, method: str = "grid", n_iter: int = 50, seed: int = 42, **kw):
    """Grid, random or 'bayesian' search over the boosted-tree grid.

    'bayesian' is accepted for compatibility and runs the seeded random search.
    """
    import warnings
    method = method.strip().lower()
    if method == "bayesian":
        warnings.warn("bayesian search is not available; running random search instead")
        method = "random"
    if method == "grid":
        points = grid_points()
    elif method == "random":
        points = sample_points(n_iter, seed)
    else:
        raise ValueError(f"unknown search method {method!r}")
    return search(train_rows, points, seed=seed, **kw)


def tune_models(train_rows: DataFrame, test_rows: DataFrame, grids: dict = GRIDS, score: str = "r2", folds: int = 5, seed: int = 42):
    """Search every model type's grid and refit each one's best point on all training rows.

    Returns one row per type with its best point, score and test metrics, where ``chosen`` marks the best type, ties to the
    first; the score of every grid point; and the chosen model.
    """
    spark = train_rows.sparkSession

    def tuned(model_type: str):
        grid = grids[model_type]
        points = grid_points(grid)
        ranked, best = search(train_rows, points, model_type, folds=folds, seed=seed, score=score)
        listed = ranked.select(F.lit(MODEL_NAMES[model_type]).alias("model"), F.to_json(F.struct(*grid)).alias("params"),
                               f"mean_{score}", f"std_{score}", "rank")
        bundle = estimators.fit(train_rows, model_type, FEATURES, best, seed=seed)
        m = regression_metrics(bundle.predict(test_rows)).first()
        return listed, bundle, (MODEL_NAMES[model_type], len(points), params_json(best), ranked.where("rank = 1").first()[f"mean_{score}"],
                                m["mse"], m["rmse"], m["mae"], m["r2"], m["mape"])

    # The searches run side by side: the last long fits of one leave cores free for the others.
    points_of, bundles, results = zip(*parallel_map(tuned, grids))
    sign = 1 if HIGHER_IS_BETTER[score] else -1
    chosen = max(range(len(results)), key=lambda i: (float("-inf") if results[i][3] is None else sign * results[i][3], -i))
    table = spark.createDataFrame([(*r, i == chosen) for i, r in enumerate(results)],
                                  "model string, points bigint, best_params string, best_score double, mse double, rmse double, "
                                  "mae double, r2 double, mape double, chosen boolean")
    scores = points_of[0]
    for more in points_of[1:]:
        scores = scores.unionByName(more)
    return table, scores, bundles[chosen]


def learning_curve(rows: DataFrame, model_type: str = DEFAULT_MODEL, params: dict | None = None,
                   features=FEATURES, folds: int = 5, seed: int = 42) -> DataFrame:
    """Training and validation R² of a tree model at training shares 0.1 .. 1.0 with nested subsets per fold."""
    d = (rows.withColumn("_fold", design.fold_column(folds, seed))
         .withColumn("_u", design.unit_hash(F.col("cell_id"), F.col("cycle"), F.lit(str(seed)), F.lit("subset"))))
    full = estimators.tree_fit(model_type, params, seed)
    fits = [replace(full, holdout=k, share=round(0.1 * i, 1), scored_after=(full.rounds,)) for i in range(1, 11) for k in range(folds)]
    found = histogram_trees.fit_many(histogram_trees.bin_rows(d, list(features), LABEL, "_fold", "_u"), fits, keep_trees=False)
    res = [(f.share, s[full.rounds, "fitted"].n, s[full.rounds, "fitted"].r2, s[full.rounds, "held"].r2) for f, (_, s) in zip(fits, found)]
    long = rows.sparkSession.createDataFrame(res, "fraction double, n bigint, tr double, va double")
    return long.groupBy("fraction").agg(
        F.avg("n").alias("train_rows"), F.avg("tr").alias("train_r2_mean"), F.stddev_pop("tr").alias("train_r2_std"),
        F.avg("va").alias("valid_r2_mean"), F.stddev_pop("va").alias("valid_r2_std"))


def compare_models(scored: list[DataFrame], names: list[str] | None = None, label: str = LABEL) -> DataFrame:
    """One metrics row per scored model, named Model_1, Model_2, ... unless names are given."""
    if not scored:
        raise ValueError("compare_models needs at least one scored model")
    names = names or [f"Model_{i + 1}" for i in range(len(scored))]
    parts = [s.select(F.lit(n).alias("model"), label, "prediction") for n, s in zip(names, scored)]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("model").agg(*metric_columns(label))


def feature_importance(bundle: estimators.ModelBundle, k: int = 20) -> DataFrame:
    """Top-k features by tree importance, else absolute linear coefficient; nothing otherwise."""
    stage = bundle.regressor_stage()
    spark = SparkSession.builder.getOrCreate()
    if hasattr(stage, "featureImportances"):
        scores = stage.featureImportances.toArray().tolist()
    elif hasattr(stage, "coefficients"):
        scores = [abs(v) for v in stage.coefficients.toArray().tolist()]
    else:
        return spark.createDataFrame([], "feature string, score double, rank int")
    rows = sorted(zip(bundle.features, scores), key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame([(f, float(s), i + 1) for i, (f, s) in enumerate(rows) if i < k],
                                 "feature string, score double, rank int")


def params_json(params: dict | None) -> str | None:
    return None if params is None else json.dumps(params, sort_keys=True, separators=(",", ":"))


def _design_sql(select: str) -> str:
    return design.design_sql(select)


_LINE = """, line AS (SELECT regr_slope(label, voltage_mean) AS b, regr_intercept(label, voltage_mean) AS a FROM design),
scored AS (SELECT design.*, a + b * voltage_mean AS prediction FROM design, line)"""

REGRESSION_METRICS_SQL = _design_sql(_LINE + """
SELECT count(*) AS n, avg((label - prediction) * (label - prediction)) AS mse,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse, avg(abs(label - prediction)) AS mae,
       CASE WHEN var_pop(label) > 0 THEN 1 - avg((label - prediction) * (label - prediction)) / var_pop(label) END AS r2,
       100.0 * avg(CASE WHEN label <> 0 THEN abs((label - prediction) / label) END) AS mape
FROM scored""")

RESIDUALS_SQL = _design_sql(_LINE + """,
rg AS (SELECT least(min(label), min(prediction)) AS lo, greatest(max(label), max(prediction)) AS hi FROM scored)
SELECT cell_id, cycle, label AS actual, prediction AS predicted, label - prediction AS residual, lo, hi
FROM scored, rg""")
