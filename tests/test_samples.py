import datetime as dt

from cellforge.sources import samples
from tests.conftest import raw_samples

T0 = dt.datetime(2025, 1, 1)


def _rows(spark):
    early, late = T0 + dt.timedelta(hours=1), T0 + dt.timedelta(days=9)
    return raw_samples(spark, [
        (1, " cell-a", 1, 1, "3.70", 1.0, 2.0, T0, 25.0, early, " cc_charge "),
        (1, " cell-a", 1, 1, "3.70", 1.0, 2.0, T0, 25.0, early, " cc_charge "),   # exact repeat
        (2, "CELL-A", 1, 2, "3.71", 1.0, 2.0, T0, 25.0, early, "Rest"),
        (2, "CELL-A", 1, 2, "3.75", 1.0, 2.1, T0, 25.0, late, "Rest"),            # correction
        (3, "cell-b", 2, 1, "n/a", float("nan"), None, None, 500.0, early, None),
    ])


def test_latest_version_and_normalisation(spark):
    got = {r["sample_id"]: r for r in samples.curate(_rows(spark)).collect()}
    assert sorted(got) == [1, 2, 3]
    assert got[1]["cell_id"] == "CELL-A" and got[1]["step"] == "CC_CHARGE"
    assert got[2]["voltage"] == 3.75 and got[2]["capacity"] == 2.1
    assert got[3]["voltage"] is None and got[3]["current"] is None and got[3]["temperature"] == 500.0
    assert got[3]["step"] is None and got[3]["time"] is None


def test_order_and_repeats_do_not_matter(spark):
    df = _rows(spark)
    a = sorted(samples.curate(df).collect())
    b = sorted(samples.curate(df.union(df).repartition(3).orderBy("loaded_at", ascending=False)).collect())
    assert a == b


def test_ingest_counts_and_quarantine(spark, tmp_path):
    res = samples.ingest(spark, _rows(spark), str(tmp_path / "out"))
    assert (res.input_rows, res.duplicates, res.superseded, res.quarantined) == (5, 1, 1, 1)
    cur = samples.read_curated(spark, res.curated_path)
    assert cur.count() == 3 and cur.columns == samples.CURATED_COLUMNS
    q = spark.read.parquet(res.quarantine_path).first()
    assert q["sample_id"] == 3 and q["voltage_text"] == "n/a"
