import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.models import design, estimators, evaluation, recurrent
from cellforge.models.scaling import PopulationScaler


def _synthetic(spark, n=400, seed=1):
    """Made-up design rows: the label is a smooth function of two features plus noise."""
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        x = rng.normal(size=len(design.FEATURES))
        y = 0.9 + 0.05 * np.tanh(x[0]) - 0.03 * x[1] + rng.normal(0, 0.005)
        rows.append((f"C{i % 7}", i, *[float(v) for v in x], float(y)))
    schema = "cell_id string, cycle bigint, " + ", ".join(f"{f} double" for f in design.FEATURES) + ", label double"
    return spark.createDataFrame(rows, schema)


def test_split_is_reproducible_and_near_ratio(spark):
    d = _synthetic(spark, 1000)
    a = {(r["cell_id"], r["cycle"]): r["is_train"] for r in design.train_test_split(d).collect()}
    b = {(r["cell_id"], r["cycle"]): r["is_train"]
         for r in design.train_test_split(d.repartition(5).orderBy(F.rand(3))).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.8) <= 3 * np.sqrt(0.16 / len(a))
    other = {(r["cell_id"], r["cycle"]): r["is_train"] for r in design.train_test_split(d, seed=7).collect()}
    assert other != a


def test_folds_are_disjoint_and_cover(spark):
    d = _synthetic(spark, 300).withColumn("fold", design.fold_column(5))
    counts = {r["fold"]: r["count"] for r in d.groupBy("fold").count().collect()}
    assert sorted(counts) == [0, 1, 2, 3, 4] and sum(counts.values()) == 300


def test_union_splits_keeps_every_row_once(spark):
    d = _synthetic(spark, 200)
    u = design.union_splits(d)
    assert u.count() == 200 and u.select("cell_id", "cycle").distinct().count() == 200


def test_population_scaler(spark):
    df = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    m = PopulationScaler(inputCols=["a", "b"]).fit(df)
    rows = m.transform(df).collect()
    assert [r["a"] for r in rows] == [-1.0, 1.0] and [r["b"] for r in rows] == [0.0, 0.0]


def test_metrics_definitions(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.5), (0.0, 0.5)], "label double, prediction double")
    m = evaluation.regression_metrics(df).first()
    assert m["mse"] == pytest.approx(0.25) and m["rmse"] ** 2 == pytest.approx(m["mse"])
    assert m["r2"] == pytest.approx(1 - 0.25 / np.var([1.0, 2.0, 0.0]))
    assert m["mape"] == pytest.approx(100 * np.mean([0.5, 0.25]))  # the zero label is skipped


@pytest.mark.parametrize("model_type", ["SVR", "LSTM", "RandomForest"])
def test_models_beat_the_mean(spark, model_type):
    d = _synthetic(spark, 400)
    params = {"epochs": 10} if model_type == "LSTM" else {"n_estimators": 20} if model_type == "RandomForest" else None
    bundle, scored = evaluation.train_and_score(d, model_type, params)
    train_mean = design.with_split(d).where("is_train").agg(F.avg("label")).first()[0]
    mse = evaluation.regression_metrics(scored).first()["mse"]
    base = scored.agg(F.avg((F.col("label") - F.lit(train_mean)) ** 2)).first()[0]
    assert mse <= base


def test_recurrent_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    d, units = 4, 6
    shapes = recurrent.layer_shapes(d, units)
    w = recurrent.init_weights(d, units, 1, 0.5)
    w = w + rng.normal(0, 0.1, w.size)
    x, y = rng.normal(size=(5, d)), rng.normal(size=5)
    masks = [np.ones((5, units)), np.ones((5, units // 2))]
    g, _, _ = recurrent.gradients(x, y, recurrent.unpack(w, shapes), masks)
    for k in rng.choice(w.size, 40, replace=False):
        e = np.zeros_like(w)
        e[k] = 1e-6
        up = ((recurrent.forward(x, recurrent.unpack(w + e, shapes), masks)[0] - y) ** 2).mean()
        dn = ((recurrent.forward(x, recurrent.unpack(w - e, shapes), masks)[0] - y) ** 2).mean()
        assert g[k] == pytest.approx((up - dn) / 2e-6, abs=1e-7)


def test_bundle_round_trip_scores_identically(spark, tmp_path):
    d = _synthetic(spark, 200)
    for model_type, params in (("XGBoost", {"n_estimators": 5}), ("SVR", None)):
        bundle = estimators.fit(d, model_type, design.FEATURES, params)
        path = str(tmp_path / model_type)
        bundle.save(path)
        again = estimators.ModelBundle.load(spark, path)
        a = {r["cycle"]: r["prediction"] for r in bundle.predict(d).collect()}
        b = {r["cycle"]: r["prediction"] for r in again.predict(d).collect()}
        assert a == b and again.features == design.FEATURES and again.model_type == model_type
    with pytest.raises(Exception):
        estimators.ModelBundle.load(spark, str(tmp_path / "missing"))


def test_unknown_parameters_are_rejected():
    with pytest.raises(ValueError):
        estimators.check_params("XGBoost", {"n_estimator": 10})
    assert estimators.canonical_algorithm(" lightgbm ") == "LightGBM"
    assert estimators.canonical_algorithm("catboost") is None


def test_grid_sampling_is_seeded():
    a, b = evaluation.sample_points(50, 42), evaluation.sample_points(50, 42)
    assert a == b and len({tuple(p.values()) for p in a}) == 50
    assert len(evaluation.grid_points()) == 81


def test_search_scores_every_point_and_ranks(spark):
    d = _synthetic(spark, 150)
    points = [{"n_estimators": n, "learning_rate": lr, "max_depth": 2, "subsample": 1.0}
              for lr in (0.1, 0.3) for n in (2, 5)]
    ranked, best = evaluation.search(d, points, folds=3, parallelism=4)
    rows = ranked.orderBy("rank").collect()
    assert len(rows) == 4 and [r["rank"] for r in rows] == [1, 2, 3, 4]
    assert {(r["n_estimators"], r["learning_rate"]) for r in rows} == {(2, 0.1), (5, 0.1), (2, 0.3), (5, 0.3)}
    assert best == points[[(p["n_estimators"], p["learning_rate"]) for p in points].index(
        (rows[0]["n_estimators"], rows[0]["learning_rate"]))]


def test_kernel_regression_shares_its_rows_among_tasks(spark, monkeypatch):
    from cellforge.models import kernel_svr
    monkeypatch.setattr(kernel_svr, "FILE_ROWS", 100)
    monkeypatch.setattr(kernel_svr, "BLOCK_ROWS", 30)
    rows = spark.range(0, 1000, 1, 1).selectExpr("id * 0.5 AS x", "id % 7 * 1.0 AS y")
    blocks = kernel_svr.stored_blocks(rows, 1000)
    assert len(blocks.inputFiles()) == 10
    found = np.concatenate([np.frombuffer(r.block).reshape(-1, 2) for r in blocks.collect()])
    assert sorted(map(tuple, found)) == [(i * 0.5, i % 7) for i in range(1000)]


def test_kernel_search_scores_alike_in_tasks_and_in_steps_of_all_models(spark, monkeypatch):
    from cellforge.models import kernel_svr
    x = np.random.default_rng(5).normal(size=(300, 2))
    rows = spark.createDataFrame([(float(a), float(b), float(a * 0.5 + np.sin(b)), i % 3) for i, (a, b) in enumerate(x)], "a double, b double, label double, fold int")
    points = [{"kernel": k, "C": c, "epsilon": 0.01} for k in ("rbf", "linear") for c in (0.1, 10.0)]
    found = []
    for limit in (kernel_svr.VALUES_IN_A_TASK, 0):
        monkeypatch.setattr(kernel_svr, "VALUES_IN_A_TASK", limit)
        scores = kernel_svr.fold_scores(rows, ["a", "b"], "label", "fold", points, 3, landmark_count=20, steps=4)
        found.append({(i, k): (s.n, s.r2) for i, k, s in scores})
    assert len(found[0]) == 12 and found[0].keys() == found[1].keys()
    for key, (n, r2) in found[0].items():
        assert n == found[1][key][0] == 100 and r2 == pytest.approx(found[1][key][1], abs=1e-6)


def test_parts_of_the_evaluation_report_run_side_by_side(spark, monkeypatch):
    from threading import Barrier
    from types import SimpleNamespace
    from cellforge.models import evaluation
    from cellforge.plans import modeling
    rows = spark.createDataFrame([("C1", i, i / 10, i / 10) for i in range(20)], "cell_id string, cycle bigint, label double, prediction double")
    all_started = Barrier(3, timeout=30)
    part = lambda result: lambda *args: all_started.wait() >= 0 and result
    monkeypatch.setattr(modeling, "_design", lambda *args: rows)
    monkeypatch.setattr(evaluation, "train_and_score", part((SimpleNamespace(features=["x"]), rows)))
    monkeypatch.setattr(evaluation, "cross_validate", part(spark.createDataFrame([(0.5, 0.1)], "mean_r2 double, std_r2 double")))
    monkeypatch.setattr(evaluation, "search", part((spark.createDataFrame([(0.7, 1)], "mean_r2 double, rank int"), {"max_depth": 3})))
    report = modeling.evaluation_report(spark, "").first()
    assert (report["cv_mean"], report["best_score"], report["best_params"], report["mse"]) == (0.5, 0.7, '{"max_depth":3}', 0.0)
    assert report["n_train"] + report["n_test"] == 20
