import numpy as np

from cellforge.operators.quantiles import quantiles, value_counts


def test_quantiles_of_groups_of_all_sizes(spark):
    rng = np.random.default_rng(3)
    groups = {"one": [2.5], "two": [3.0, 1.0], "ties": [1.0] * 50 + [2.0], "many": rng.normal(size=3001).round(2).tolist(),
              "long": rng.normal(size=1000).tolist()}
    rows = [(g, v) for g, values in groups.items() for v in [*values, None]] + [("empty", None)]
    df = spark.createDataFrame(rows, "g string, value double").repartition(5)
    at = (0.0, 0.1, 0.25, 0.5, 0.75, 1.0)
    got = {r.g: r.q for r in quantiles(value_counts(df, ["g"]), ["g"], at).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        assert np.allclose(got[g], np.quantile(values, at), rtol=1e-12)


def test_no_column_is_gathered_for_its_quartiles(spark):
    df = spark.range(100).selectExpr("'a' AS g", "CAST(id AS double) AS value")
    plan = quantiles(value_counts(df, ["g"]), ["g"], (0.5,))._jdf.queryExecution().optimizedPlan().toString()
    assert "percentile" not in plan and "part" in plan
