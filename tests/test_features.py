import math

import numpy as np
import pytest

from cellforge.operators import features
from tests.conftest import raw_samples


def _cycle(spark, volts, caps=None, cell="C", cycle=1, currents=None):
    caps = caps or [2.0] * len(volts)
    currents = currents or [1.0] * len(volts)
    return raw_samples(spark, [(cycle * 1000 + i + 1, cell, cycle, i + 1, None if v is None else repr(float(v)), currents[i],
                                caps[i]) for i, v in enumerate(volts)])


def curated(df):
    from cellforge.sources.samples import curate
    return curate(df)


def test_moments_match_hand_values(spark):
    row = features.signal_moments(curated(_cycle(spark, [1, 2, 4, 8, 17]))).first()
    assert row["voltage_skewness"] == pytest.approx(0.953638, abs=1e-6)
    assert row["voltage_kurtosis"] == pytest.approx(-0.574175, abs=1e-6)
    assert row["voltage_range"] == row["voltage_peak_to_peak"] == 16
    assert row["voltage_rms"] == pytest.approx(math.sqrt((1 + 4 + 16 + 64 + 289) / 5))
    assert row["current_skewness"] is None  # constant signal


def test_single_sample_cycle_has_no_time_domain_row(spark):
    assert features.signal_moments(curated(_cycle(spark, [3.7]))).count() == 0


def test_time_steps_floor_before_summing(spark):
    import datetime as dt
    t0 = dt.datetime(2025, 1, 1)
    times = [t0, t0 + dt.timedelta(seconds=1.5), t0 + dt.timedelta(seconds=3.0), t0 + dt.timedelta(seconds=2.2)]
    df = raw_samples(spark, [(i + 1, "C", 1, i + 1, "3.7", 1.0, 2.0, t) for i, t in enumerate(times)])
    row = features.time_step_stats(curated(df)).first()
    gaps = [1.0, 1.0, -1.0]  # floor(1.5), floor(1.5), floor(-0.8)
    assert row["cycle_duration"] == sum(gaps)
    assert row["avg_time_step"] == pytest.approx(np.mean(gaps))
    assert row["time_step_std"] == pytest.approx(np.std(gaps))


def test_change_rate_skips_gaps(spark):
    row = features.change_rate_stats(curated(_cycle(spark, [1.0, 2.0, None, 5.0, 7.0]))).first()
    assert row["voltage_change_rate_mean"] == pytest.approx(1.5)  # only 2 - 1 and 7 - 5
    assert row["voltage_change_rate_std"] == pytest.approx(0.5)


def test_ic_stats_equal_voltages_keep_an_empty_row(spark):
    row = features.ic_stats(curated(_cycle(spark, [3.7, 3.7, 3.7], caps=[1.0, 2.0, 3.0]))).first()
    assert row is not None and all(row[c] is None for c in features.IC_STAT_FEATURES)
    peaks = features.ic_peaks(curated(_cycle(spark, [3.7, 3.7, 3.7], caps=[1.0, 2.0, 3.0]))).first()
    assert peaks["ic_peak_count"] is None


def test_ic_peaks_merge_plateaus(spark):
    ic = [0, 5, 5, 0, 1, 0, 9]
    caps = [float(c) for c in np.cumsum([0.0] + ic)]
    volts = [float(v) for v in range(len(caps))]
    row = features.ic_peaks(curated(_cycle(spark, volts, caps=caps))).first()
    assert (row["ic_peak_count"], row["ic_peak_height_mean"], row["ic_peak_height_max"]) == (1, 5.0, 5.0)


def _direct_dft(x):
    n = len(x)
    return np.array([abs(sum(x[j] * np.exp(-2j * np.pi * j * k / n) for j in range(n))) for k in range(n // 2)])
