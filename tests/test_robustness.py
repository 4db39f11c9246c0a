"""Cases in which one odd cell, column or job must not harm the rest. All rows are made up."""

import pytest

from cellforge.models import estimators
from cellforge.operators import health, selection
from cellforge.sources import samples
from tests.conftest import raw_samples


def test_rankings_put_a_constant_feature_last(spark):
    rows = spark.createDataFrame([(float(i), float(i * i), 5.0) for i in range(6)], "y double, a double, b double")
    for top in (selection.top_by_correlation, selection.top_signed_correlation, selection.top_by_f_score):
        got = top(rows, ("b", "a"), "y").collect()
        assert [(r.feature, r.rank) for r in got] == [("a", 1), ("b", 2)] and got[1].score is None
    assert selection.top_by_variance(rows.limit(1).withColumnRenamed("y", selection.LABEL), ("a",)).first().score is None


def test_zero_baseline_leaves_other_cells_alone(spark):
    rows = [(1, "Z", 0, 1, "3.5", 1.0, 0.0), (2, "Z", 1, 2, "3.5", 1.0, 1.0), (3, "OK", 0, 1, "3.5", 1.0, 2.0), (4, "OK", 1, 2, "3.5", 1.0, 1.0)]
    got = {(r.cell_id, r.cycle): r.soh for r in health.health_report(samples.curate(raw_samples(spark, rows))).collect()}
    assert got[("OK", 1)] == 0.5 and got[("Z", 1)] is None


def test_parameters_that_cannot_be_applied_are_rejected():
    with pytest.raises(ValueError):
        estimators.check_params("XGBoost", {"max_depth": 31})
