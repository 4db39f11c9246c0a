import pytest
from cellforge.operators import health
from cellforge.sources.samples import curate
from tests.conftest import raw_samples


def test_row_soh_clips_and_cycle_soh_does_not(spark):
    cur = curate(raw_samples(spark, [(1, "C", 1, 1, "3.7", 1.0, 2.0), (2, "C", 2, 2, "3.7", 1.0, 2.2),
                                     (3, "C", 2, 3, "3.7", 1.0, None)]))
    rows = {r["sample_id"]: r["soh"] for r in health.row_soh(cur).collect()}
    assert rows == {1: 1.0, 2: 1.0, 3: None}
    f = {r["cycle"]: r for r in health.soh_features(cur).collect()}
    assert f[2]["SOH"] == pytest.approx(1.1) and f[1]["capacity_fade"] == 0.0
    assert f[2]["capacity_fade_rate"] == pytest.approx(-0.1)
    assert f[2]["capacity_retention"] == pytest.approx(110.0)


def test_baseline_skips_cycles_without_capacity(spark):
    cur = curate(raw_samples(spark, [(1, "C", 0, 1, "3.7", 1.0, None), (2, "C", 3, 2, "3.7", 1.0, 2.0),
                                     (3, "C", 3, 3, "3.7", 1.0, 2.4), (4, "D", 1, 1, "3.7", 1.0, None)]))
    b = health.baseline_capacity(cur).collect()
    assert [(r["cell_id"], r["baseline_cycle"], r["baseline"], r["samples"]) for r in b] == [("C", 3, 2.2, 2)]


def test_health_report_first_eol_cycle(spark):
    caps = [2.0, 1.7, 1.5, 1.8, 1.4]
    cur = curate(raw_samples(spark, [(i + 1, "C", i + 1, i + 1, "3.7", 1.0, q) for i, q in enumerate(caps)]))
    rows = health.health_report(cur).orderBy("cycle").collect()
    assert [r["below_eol"] for r in rows] == [False, False, True, False, True]
    assert {r["first_eol_cycle"] for r in rows} == {3}
