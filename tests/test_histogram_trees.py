"""Trees against a plain exhaustive search for splits, and both ways of growing them against each other."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellforge.models import design, estimators, evaluation, histogram_trees as ht


@pytest.fixture(scope="module")
def table(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 12, (400, 3)).astype(float)
    y = np.where(x[:, 0] > 5, x[:, 1] * 0.3, x[:, 2] * 0.1) + rng.normal(0, 0.05, 400)
    x[::50, 1] = np.nan
    rows = [(f"C{i % 5}", i, *map(float, r), float(v)) for i, (r, v) in enumerate(zip(x, y))]
    return spark.createDataFrame(rows, "cell_id string, cycle bigint, a double, b double, c double, label double").repartition(3).cache()


def brute_tree(x, y, depth, min_leaf=1, min_split=2):
    """Predictions of a tree that tries every split of every feature."""
    out = np.full(len(y), y.mean())
    best = (1e-9, None)
    for f in range(x.shape[1]) if depth and len(y) >= min_split else []:
        for cut in np.unique(x[~np.isnan(x[:, f]), f]):
            left = x[:, f] <= cut
            if min(left.sum(), (~left).sum()) >= min_leaf:
                drop = ((y - y.mean()) ** 2).sum() - sum(((y[s] - y[s].mean()) ** 2).sum() for s in (left, ~left))
                best = max(best, (drop, (f, cut)), key=lambda t: t[0])
    if best[1]:
        left = x[:, best[1][0]] <= best[1][1]
        for side in (left, ~left):
            out[side] = brute_tree(x[side], y[side], depth - 1, min_leaf, min_split)
    return out


@pytest.mark.parametrize("params", [{"depth": 3}, {"depth": 5, "min_leaf": 9}, {"depth": 5, "min_split": 40}])
def test_one_tree_equals_exhaustive_search(table, params):
    fit = ht.TreeFit(rounds=1, rate=1.0, **params)
    got = ht.HistogramTrees(fit, ["a", "b", "c"]).fit(table).transform(table).toPandas()
    want = brute_tree(got[["a", "b", "c"]].to_numpy(), got["label"].to_numpy(), **params)
    assert np.allclose(got["prediction"], want, atol=1e-5)


def test_distributed_and_local_growth_give_the_same_trees(table, monkeypatch):
    d = table.withColumn("fold", F.col("cycle") % 3).withColumn("draw", F.col("cycle") % 10 / 10)
    binned = ht.bin_rows(d, ["a", "b", "c"], "label", "fold", "draw")
    fits = [ht.TreeFit(rounds=5, depth=3, subsample=0.8, holdout=1, scored_after=(2, 5)), ht.TreeFit(rounds=2, depth=4, leaves=6, share=0.5),
            ht.TreeFit(rounds=2, depth=4, forest=True, holdout=0, scored_after=(1, 2))]
    here = ht.fit_many(binned, fits)
    monkeypatch.setattr(ht, "BYTES_IN_A_TASK", 0)
    monkeypatch.setattr(ht, "ROUNDS_STORED", 2)
    apart = ht.fit_many(binned, fits)
    for (trees, scores), (others, other_scores) in zip(here, apart):
        assert len(trees) == len(others)
        for t, o in zip(trees, others):
            assert all((getattr(t, f) == getattr(o, f)).all() for f in ht.Tree.__dataclass_fields__)
        assert scores.keys() == other_scores.keys()
        for k, s in scores.items():
            assert s.n == other_scores[k].n and s.r2 == pytest.approx(other_scores[k].r2)


def test_leaf_limit_takes_the_largest_gains_first(table):
    binned = ht.bin_rows(table, ["a", "b", "c"], "label")
    full, small, smaller = (own[0][1] for own in ht.fit_many(binned, [ht.TreeFit(1, depth=6, leaves=n) for n in (None, 9, 4)]))
    assert (small.n_leaves, smaller.n_leaves) == (9, 4) and full.n_leaves > 9
    kept, all_gains = sorted(small.gain[small.gain > 0]), sorted(full.gain[full.gain > 0])
    assert set(kept) <= set(all_gains) and set(smaller.gain) <= set(small.gain)


def test_staged_scores_equal_separate_fits(table):
    points = [{"n_estimators": n, "max_depth": 3} for n in (2, 5)]
    both = evaluation.fold_scores(table, "XGBoost", points, ["a", "b", "c"], folds=3)
    alone = evaluation.fold_scores(table, "XGBoost", points[:1], ["a", "b", "c"], folds=3)
    assert [s for i, _, s in both if i == 0] == [s for _, _, s in alone] and len(both) == 6


def test_forests_scored_within_limits_equal_separate_forests(table):
    points = [{"n_estimators": n, "max_depth": d, "min_samples_split": m} for n in (2, 4) for d in (2, None) for m in (2, 30)]
    together = {(i, k): s for i, k, s in evaluation.fold_scores(table, "RandomForest", points, ["a", "b", "c"], folds=2)}
    for i, p in enumerate(points):
        for _, k, s in evaluation.fold_scores(table, "RandomForest", [p], ["a", "b", "c"], folds=2):
            assert s == together[i, k]
    assert len({s.mse for s in together.values()}) > 8


def test_learning_curve_uses_nested_shares(table):
    rows = evaluation.learning_curve(table, params={"n_estimators": 20}, features=["a", "b", "c"], folds=2).orderBy("fraction").collect()
    sizes = [r.train_rows for r in rows]
    assert len(rows) == 10 and sizes == sorted(sizes) and sizes[-1] == 200 and rows[-1].valid_r2_mean > 0.8


def test_search_by_error_prefers_the_lowest(table):
    points = [{"n_estimators": n, "max_depth": d} for n in (1, 30) for d in (3, None)]
    ranked, best = evaluation.search(table, points, "RandomForest", ["a", "b", "c"], folds=2, score="mse")
    rows = ranked.orderBy("rank").collect()
    assert [r.mean_mse for r in rows] == sorted(r.mean_mse for r in rows) and best["n_estimators"] == rows[0].n_estimators


def test_forest_stays_within_the_labels_and_survives_saving(table, tmp_path):
    bundle = estimators.fit(table, "RandomForest", ["a", "b", "c"], {"n_estimators": 7, "min_samples_split": 5})
    bundle.save(str(tmp_path / "forest"))
    again = estimators.ModelBundle.load(table.sparkSession, str(tmp_path / "forest"))
    got = again.predict(bundle.predict(table, "before")).agg(F.min("prediction"), F.max("prediction"), F.max(F.abs(F.col("prediction") - F.col("before")))).first()
    low, high = table.agg(F.min("label"), F.max("label")).first()
    assert low <= got[0] and got[1] <= high and got[2] == 0
    assert bundle.regressor_stage().featureImportances.toArray().sum() == pytest.approx(1)


def test_rows_without_labels_are_no_training_rows(table):
    with pytest.raises(ValueError):
        ht.bin_rows(table.withColumn("label", F.lit(None).cast("double")), ["a"], "label")
    constant = ht.HistogramTrees(ht.TreeFit(3), ["a"]).fit(table.withColumn("label", F.lit(2.0)))
    assert constant.transform(table).select("prediction").distinct().count() == 1


def test_tuning_compares_model_types_and_joint_kernel_fits_learn(table, monkeypatch):
    monkeypatch.setattr(evaluation, "FEATURES", ["a", "b", "c"])
    d = table.fillna(0.0)
    monkeypatch.setattr(evaluation.search, "__defaults__", ("XGBoost", ["a", "b", "c"], *evaluation.search.__defaults__[2:]))
    grids = {"SVR": {"kernel": ["rbf", "linear"], "C": [0.01, 10.0], "epsilon": [0.05]}, "LightGBM": {"n_estimators": [5, 40], "num_leaves": [4, 31]}}
    result, scores, bundle = evaluation.tune_models(d, d, grids, folds=2)
    rows = {r.model: r for r in result.collect()}
    assert [r.points for r in rows.values()] == [4, 4] and scores.count() == 8
    assert rows["leaf_limited_boosting"].chosen and not rows["support_vector_regression"].chosen and bundle.model_type == "LightGBM"
    assert rows["support_vector_regression"].best_score > 0.5 and '"kernel":"rbf"' in rows["support_vector_regression"].best_params


def test_below_the_root_at_most_half_of_the_rows_are_added_up(monkeypatch):
    rng = np.random.default_rng(3)
    rows = ht.Rows(rng.integers(0, 64, (4000, 5)).astype(np.uint8), rng.normal(size=4000), np.arange(4000, dtype=np.uint64), np.zeros(4000, int), np.zeros(4000))
    added, add_up = [], ht._add_up
    monkeypatch.setattr(ht, "_add_up", lambda rows, own, *more: added.append(len(own)) or add_up(rows, own, *more))
    ht._grow_here(rows, ht.TreeFit(rounds=1, depth=5), 2.0**18)
    _, root, *below = added
    assert root == 4000 and len(below) == 4 and max(below) <= 2000


def test_small_nodes_split_by_sorting_as_by_histograms():
    rng = np.random.default_rng(5)
    slot = np.sort(rng.integers(0, 40, 900))
    rows = ht.Rows(rng.integers(0, 9, (900, 3)).astype(np.uint8), np.zeros(900), np.arange(900), np.zeros(900), np.zeros(900))
    weight, residual = rng.integers(1, 4, 900), rng.integers(-50, 50, 900) * 1.0
    fit = ht.TreeFit(min_leaf=3, min_split=9)
    sorted_, summed = ht._best_by_sorting(rows.columns, slot, weight, residual, fit), ht._best_splits(*ht._add_up(rows, np.arange(900), slot, weight, residual, 40), fit)
    assert all((getattr(sorted_, f)[summed.gain > 0] == getattr(summed, f)[summed.gain > 0]).all() for f in ht.Splits.__dataclass_fields__)
    assert ((sorted_.gain > 0) == (summed.gain > 0)).all() and (summed.gain > 0).any()


@pytest.mark.parametrize("fit", [ht.TreeFit(rounds=4, depth=5, subsample=0.8, holdout=1, scored_after=(4,)), ht.TreeFit(rounds=3, depth=4, leaves=6, scored_after=(3,)),
                                 ht.TreeFit(rounds=2, depth=9, forest=True, holdout=0, scored_after=(2,))])
def test_nodes_with_and_without_lists_of_rows_are_split_alike(fit, monkeypatch):
    rng = np.random.default_rng(3)
    codes = rng.integers(0, ht.BINS, (3000, 5)).astype(np.uint8)
    rows = ht.Rows(codes, codes[:, 0] * 0.1 + rng.normal(0, 1, 3000), rng.integers(0, 2**62, 3000).astype(np.uint64), np.arange(3000) % 3, np.zeros(3000))
    scale, found = ht.residual_scale(rows.label.min(), rows.label.max()), []
    for rows_listed, at_once in (3000, 1 << 16), (500, 1 << 16), (1, 700):
        monkeypatch.setattr(ht, "ROWS_LISTED", rows_listed)
        monkeypatch.setattr(ht, "LISTED_AT_ONCE", at_once)
        found.append(ht._grow_here(rows, fit, scale))
    # What each tree adds to its model's predictions is taken from its full form; it must be what the finished tree says.
    total = sum(t.value[t.nodes(codes)] for t in found[0][0]) / (fit.rounds if fit.forest else 1)
    fitted = ht._fitted_rows(rows, fit)
    assert found[0][1][0][-1] == pytest.approx(((rows.label - total)[fitted] ** 2).sum())
    for trees, scores in found[1:]:
        assert scores == found[0][1]
        assert all((getattr(t, f) == getattr(o, f)).all() for t, o in zip(trees, found[0][0], strict=True) for f in ht.Tree.__dataclass_fields__)
