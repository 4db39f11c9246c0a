"""Design rows for SOH models and reproducible, partition-independent splits.

Split and fold membership is a pure function of (cell_id, cycle, seed): an
md5 hash mapped to [0, 1). Reruns, row order and partitioning cannot change
it, no shuffle is needed to assign it, and the same expression is available
in other SQL engines for cross-checking.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellforge.operators import features, health
from cellforge.sources.samples import CURATED_CTE_SQL

K = ["cell_id", "cycle"]
FEATURES = features.MOMENT_FEATURES
LABEL = "label"
HASH_DIGITS = 13


def model_inputs(curated: DataFrame) -> DataFrame:
    """One row per cycle with an SOH label: the 18 signal moments (gaps as 0) and the label.

    Moments and capacity come from one aggregate, so the samples are curated once. Curation leaves a cycle's samples in all
    partitions, where sums of a sample or two would take more room than these: the samples themselves are brought together.
    """
    cycles = (features.cycle_samples(curated).select(*K, "voltage", "current", "capacity").repartition(*K).groupBy(*K)
              .agg(F.count(F.lit(1)).alias("_n"), F.avg("capacity").alias("capacity_mean"), *features.time_domain_aggs(("moments",)))
              .where("capacity_mean IS NOT NULL"))
    soh = health.with_baseline(cycles).withColumn(LABEL, F.try_divide("capacity_mean", "baseline")).where(F.col(LABEL).isNotNull())
    known = (F.col("_n") >= 2) & F.col("cell_id").isNotNull()
    return soh.select(*K, *[F.coalesce(F.when(known, F.col(c)), F.lit(0.0)).alias(c) for c in FEATURES], LABEL)


def unit_hash(*parts: Column) -> Column:
    """A uniform draw in [0, 1) from the md5 of the parts joined with '|'."""
    digest = F.md5(F.concat_ws("|", *[p.cast("string") for p in parts]))
    return F.conv(F.substring(digest, 1, HASH_DIGITS), 16, 10).cast("double") / float(16 ** HASH_DIGITS)


def split_column(ratio: float = 0.8, seed: int = 42, keys=K) -> Column:
    return unit_hash(*[F.col(k) for k in keys], F.lit(str(seed))) < ratio


def fold_column(folds: int = 5, seed: int = 42, keys=K) -> Column:
    u = unit_hash(*[F.col(k) for k in keys], F.lit(str(seed)), F.lit("fold"))
    return F.least(F.floor(u * folds), F.lit(folds - 1)).cast("int")


def train_test_split(design: DataFrame, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    return design.select(*K, split_column(ratio, seed).alias("is_train"))


def with_split(design: DataFrame, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    return design.withColumn("is_train", split_column(ratio, seed))


def bootstrap(rows: DataFrame, seed: int = 42, keys=K, bucket_rows: int = 100_000) -> DataFrame:
    """Exactly as many rows as ``rows``, drawn from them with replacement; the same ones on every rerun.

    ``keys`` name a row. Rows are hashed into buckets of about ``bucket_rows``; the draws are dealt to the
    buckets by their sizes, then inside each bucket, whose keys alone go to one task, to its rows.
    """
    total = rows.count()
    n_buckets = max(1, -(-total // bucket_rows))
    placed = rows.select(*keys).withColumn("_bucket", F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(n_buckets)))
    sizes = placed.groupBy("_bucket").count().sort("_bucket").collect()
    if not sizes:
        return rows
    dealt = np.random.default_rng(seed).multinomial(total, [r["count"] / total for r in sizes])
    draws = {r["_bucket"]: int(n) for r, n in zip(sizes, dealt)}

    def draw(bucket: pd.DataFrame) -> pd.DataFrame:
        name = int(bucket["_bucket"].iloc[0])
        bucket = bucket.sort_values(keys)
        times = np.random.default_rng([seed, name]).multinomial(draws[name], np.full(len(bucket), 1 / len(bucket)))
        return bucket[keys].assign(_times=times)[times > 0]

    schema = T.StructType([*placed.select(*keys).schema.fields, T.StructField("_times", T.LongType())])
    drawn = placed.groupBy("_bucket").applyInPandas(draw, schema)
    return rows.join(drawn, keys).withColumn("_draw", F.explode(F.sequence(F.lit(1).cast("long"), "_times"))).drop("_times", "_draw")


def union_splits(design: DataFrame, ratio: float = 0.8, seed: int = 42) -> DataFrame:
    """Training rows followed by test rows, by column name, with the split recorded."""
    d = with_split(design, ratio, seed)
    train = d.where("is_train").select(*K, LABEL, F.lit("train").alias("split"))
    test = d.where("NOT is_train").select(*K, LABEL, F.lit("test").alias("split"))
    return train.unionByName(test)


def _hash_sql(parts: list[str]) -> str:
    joined = " || '|' || ".join(parts)
    return f"(CAST(('0x' || substr(md5({joined}), 1, {HASH_DIGITS})) AS BIGINT) / {float(16 ** HASH_DIGITS)})"


def _moments_sql() -> str:
    from cellforge.operators.features import SIGNAL_MOMENTS_SQL
    return SIGNAL_MOMENTS_SQL


def design_sql(select: str) -> str:
    """DuckDB SQL over the design rows, exposed as CTE ``design``."""
    moments = _moments_sql()
    inner = moments[moments.index("SELECT cell_id, cycle, avg("):]
    body = moments[len("WITH "):moments.index("SELECT cell_id, cycle, avg(")].rstrip().rstrip(",")
    cols = ", ".join(f"coalesce(m.{c}, 0.0) AS {c}" for c in FEATURES)
    return f"""WITH {body},
mom AS ({inner}),
cyc2 AS (SELECT cell_id, cycle, avg(capacity) AS cm FROM curated
         WHERE cycle IS NOT NULL AND capacity IS NOT NULL GROUP BY cell_id, cycle),
soh AS (SELECT cell_id, cycle, cm / first_value(cm) OVER (PARTITION BY cell_id ORDER BY cycle) AS label FROM cyc2),
design AS (SELECT soh.cell_id, soh.cycle, {cols}, soh.label FROM soh LEFT JOIN mom m USING (cell_id, cycle))
{select.lstrip() if not select.startswith(",") else select}"""


SPLIT_SQL = _hash_sql(["cell_id", "CAST(cycle AS VARCHAR)", "'42'"]) + " < 0.8"

MODEL_INPUTS_SQL = design_sql("SELECT * FROM design")
TRAIN_TEST_SPLIT_SQL = design_sql(f"SELECT cell_id, cycle, {SPLIT_SQL} AS is_train FROM design")
UNION_SPLITS_SQL = design_sql(
    f"SELECT cell_id, cycle, label, CASE WHEN {SPLIT_SQL} THEN 'train' ELSE 'test' END AS split FROM design")
