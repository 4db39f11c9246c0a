import json
import math

from pyspark.sql import functions as F

from cellforge.models import design
from cellforge.sources.samples import curated_samples


def test_bootstrap_is_exact_and_repeatable(spark):
    rows = spark.range(5000).select(F.concat(F.lit("c"), F.col("id") % 7).alias("cell_id"), F.col("id").alias("cycle"), F.rand(1).alias("x"))
    draws = [sorted(r.cycle for r in design.bootstrap(df, 5, bucket_rows=700).collect()) for df in (rows, rows.repartition(3))]
    assert draws[0] == draws[1] and len(draws[0]) == 5000
    assert abs(len(set(draws[0])) / 5000 - (1 - 1 / math.e)) < 0.03  # the share of rows drawn at least once
    assert design.bootstrap(rows.limit(0)).count() == 0
