import datetime as dt

import pytest
from pyspark.sql import functions as F

from cellforge.sources.samples import curate
from cellforge.streaming import cycle_stats, upsert
from tests.conftest import raw_samples

T0 = dt.datetime(2025, 1, 1)


def day(d):
    return T0 + dt.timedelta(days=d, hours=3)


def key(r):
    return (r["cell_id"], r["cycle"])


def _raw(spark):
    return raw_samples(spark, [
        (1, "a", 1, 1, "3.70", 1.0, 2.0, T0, 25.0, day(0)),
        (2, "A", 1, 2, "3.80", 1.0, 2.1, T0, 25.0, day(0)),
        (3, "A", 2, 3, "bad", 1.0, 2.2, T0, 25.0, day(1)),
        (2, "A", 2, 2, "3.85", 1.0, 2.1, T0, 25.0, day(20)),  # corrected weeks later, moved to cycle 2
        (1, "a", 1, 1, "3.70", 1.0, 2.0, T0, 25.0, day(0)),   # repeated delivery
        (4, "B", 1, 1, "3.60", 1.0, 1.9, T0, 25.0, day(1)),
    ])


def test_upserts_equal_batch_curation_and_are_idempotent(spark, tmp_path):
    raw = _raw(spark)
    root = str(tmp_path / "t")
    got = upsert.merge_late_samples(spark, raw, root)
    want = sorted(curate(raw).collect())
    assert sorted(got.collect()) == want
    table = upsert.CuratedTable(spark, root)
    assert table.applied() == set(upsert.load_days(raw))
    # A restart skips applied days; forcing a day again changes nothing.
    assert sorted(upsert.merge_late_samples(spark, raw, root).collect()) == want
    table.apply(["again"], raw.withColumn("batch", F.lit("again")))
    assert sorted(table.read().collect()) == want
    assert [r["voltage_text"] for r in table.quarantine().collect()] == ["bad"]


def test_a_stop_between_two_steps_leaves_the_table_whole(spark, tmp_path, monkeypatch):
    raw = _raw(spark)
    want = sorted(curate(raw).collect())
    monkeypatch.setattr(upsert, "FOLDERS", 1)
    table = upsert.CuratedTable(spark, str(tmp_path / "t"))
    days = upsert.load_days(raw)
    upsert.merge_late_samples(spark, raw, table.root, days[:1])
    before = sorted(table.read().collect())

    class Stop(Exception):
        pass

    def stop(*_):
        raise Stop

    monkeypatch.setattr(table, "_records", stop)  # the rows are written, their record isn't
    for step in (lambda: table._commit(raw, ["x"]), lambda: table._commit(raw, [], True)):
        with pytest.raises(Stop):
            step()
    monkeypatch.undo()
    assert sorted(table.read().collect()) == before and table.applied() == set(days[:1])
    monkeypatch.setattr(upsert, "FOLDERS", 1)
    assert sorted(upsert.merge_late_samples(spark, raw, table.root, days_at_once=1).collect()) == want
    live, replaced = table.folders()
    assert len(live) == 1 and len(replaced) >= 3 and table.applied() == set(days)


def test_cycle_stats_stream_equals_batch(spark, tmp_path):
    raw = _raw(spark)
    landing = str(tmp_path / "landing")
    raw.repartitionByRange(3, "loaded_at").write.parquet(landing)
    root = str(tmp_path / "stats")
    got = cycle_stats.run_until_caught_up(spark, landing, root, max_files_per_trigger=1)
    want = cycle_stats.cycle_stats(curate(raw))
    assert sorted(got.collect(), key=key) == sorted(want.select(*got.columns).collect(), key=key)
    again = cycle_stats.run_until_caught_up(spark, landing, root)
    assert sorted(again.collect(), key=key) == sorted(got.collect(), key=key)
