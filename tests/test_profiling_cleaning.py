import numpy as np
import pandas as pd
import pytest

from cellforge.operators import profiling
from cellforge.sources.samples import curate
from tests.conftest import raw_samples


def _cur(spark, volts, caps=None, cell="C"):
    caps = caps or [2.0] * len(volts)
    return curate(raw_samples(spark, [(i + 1, cell, 1, i + 1, None if v is None else str(v), 1.0, caps[i])
                                      for i, v in enumerate(volts)]))


def test_summary_statistics_corrected_moments(spark):
    s = {r["column"]: r for r in profiling.summary_statistics(_cur(spark, [1, 2, 4, 8, 17])).collect()}
    assert s["voltage"]["skewness"] == pytest.approx(1.421600, abs=1e-6)
    assert s["voltage"]["kurtosis"] == pytest.approx(1.703301, abs=1e-6)
    assert s["voltage"]["q25"] == 2.0 and s["voltage"]["q50"] == 4.0
    assert s["current"]["skewness"] == 0.0 and s["current"]["kurtosis"] == 0.0  # constant column


def test_histogram_counts_and_constant_column(spark):
    h = profiling.histogram(_cur(spark, [1.0, 2.0, 2.5, 3.0]), cols=["voltage", "current"]).toPandas()
    v = h[h["column"] == "voltage"].sort_values("bin")
    assert len(v) == 50 and v["count"].sum() == 4 and v["count"].iloc[-1] == 1
    c = h[h["column"] == "current"]
    assert c["lower"].min() == pytest.approx(0.5) and c["upper"].max() == pytest.approx(1.5)
    d = profiling.density_histogram(_cur(spark, [1.0, 2.0, 2.5, 3.0])).toPandas()
    for _, g in d.groupby("column"):
        assert (g["density"] * (g["upper"] - g["lower"])).sum() == pytest.approx(1.0)


def test_correlation_constant_is_null(spark):
    r = {(x["a"], x["b"]): x for x in profiling.correlation_matrix(_cur(spark, [1.0, 2.0, 3.5])).collect()}
    assert len(r) == 10
    assert r[("current", "voltage")]["r"] is None
    assert r[("voltage", "cycle")]["r"] is None


def _drop_outliers_pandas(pdf, cols, t=3.0):
    keep = pdf.copy()
    for c in cols:
        parts = []
        for _, g in keep.groupby("cell_id"):
            m, s = g[c].mean(), g[c].std(ddof=0)
            z = (g[c] - m) / s if s and s > 0 else pd.Series(0.0, index=g.index)
            parts.append(g[~(z.abs() > t)])
        keep = pd.concat(parts)
    return set(keep["sample_id"])
