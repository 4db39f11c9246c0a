import os

import pytest

from cellforge.session import get_spark


def data_dir(scale: str = "sf0.001") -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


@pytest.fixture(scope="session")
def spark():
    s = get_spark("local[4]", app="cellforge-tests", **{
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    })
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.001")


def raw_samples(spark, rows):
    """Raw cell_samples rows from tuples (sample_id, cell_id, cycle, seq, voltage_text, current, capacity).

    File, time, temperature, step and loaded_at get simple defaults.
    """
    import datetime as dt

    from cellforge.sources.tables import CELL_SAMPLES
    base = dt.datetime(2025, 1, 1)
    full = []
    for r in rows:
        sid, cell, cycle, seq, v, i, q = r[:7]
        t = r[7] if len(r) > 7 else base + dt.timedelta(seconds=60 * seq)
        temp = r[8] if len(r) > 8 else 25.0
        loaded = r[9] if len(r) > 9 else base + dt.timedelta(days=1)
        step = r[10] if len(r) > 10 else "CC_Charge"
        full.append((sid, cell, 1, cycle, seq, t, v, i, q, temp, step, loaded))
    return spark.createDataFrame(full, CELL_SAMPLES)
