import pytest
from pyspark.sql import functions as F

from cellforge.functions.parsing import is_bad_decimal, norm_id, parse_decimal


@pytest.mark.parametrize("text,value", [
    ("3.7123", 3.7123), (" 3.7123 ", 3.7123), ("\t4.1\n", 4.1), ("+3.5", 3.5), ("-0.25", -0.25),
    ("3", 3.0), ("3.", 3.0), (".5", 0.5), ("1e-3", 0.001), ("2.5E+1", 25.0),
    ("n/a", None), ("", None), ("NaN", None), ("-", None), ("ERR", None), ("#VALUE!", None),
    ("null", None), ("3,71", None), ("3.71V", None), ("1.2.3", None), ("Infinity", None), ("3.7d", None),
])
def test_plain_decimal(spark, text, value):
    row = spark.createDataFrame([(text,)], "t string").select(
        parse_decimal(F.col("t")).alias("v"), is_bad_decimal(F.col("t")).alias("bad")).first()
    assert row["v"] == value
    assert row["bad"] == (value is None)


def test_null_text_is_not_bad(spark):
    row = spark.createDataFrame([(None,)], "t string").select(
        parse_decimal(F.col("t")).alias("v"), is_bad_decimal(F.col("t")).alias("bad")).first()
    assert row["v"] is None and row["bad"] is False


def test_norm_id(spark):
    rows = spark.createDataFrame([(" ref-a0-000001 ",), ("NMC-1\t",)], "c string").select(
        norm_id(F.col("c")).alias("n")).collect()
    assert [r["n"] for r in rows] == ["REF-A0-000001", "NMC-1"]
