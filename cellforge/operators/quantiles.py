"""Exact quantiles without gathering a group in one task.

Equal values are counted first, so the sensors' repeated readings shrink before they are shuffled. The counts
are then range-partitioned by value and stored. A partition's total says which ranks it holds, and only
partitions with a wanted rank are looked into.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.session import work_path, write_and_read


def value_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """How often each ``value`` occurs per ``keys``, nulls too: ``keys..., value, n, part``, stored in ranges of values."""
    counts = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("n"))
    ranged = counts.repartitionByRange(*keys, "value").select("*", F.spark_partition_id().alias("part"))
    return write_and_read(ranged, work_path(values.sparkSession, "value-counts"))


def quantiles(counts: DataFrame, keys: Sequence[str], probabilities: Sequence[float]) -> DataFrame:
    """``keys..., q``: the quantiles of the non-null values in ``value_counts``, interpolated between neighbouring ranks.

    Groups without a value have no row.
    """
    counts = counts.where("value IS NOT NULL")
    group = Window.partitionBy(*keys)
    parts = (counts.groupBy(*keys, "part").agg(F.sum("n").alias("_size"))
             .select("*", F.sum("_size").over(group).alias("_total"), F.sum("_size").over(group.orderBy("part")).alias("_end")))
    places = [F.lit(float(p)) * (F.col("_total") - 1) for p in probabilities]
    ranks = [rank for at in places for rank in (F.floor(at), F.ceil(at))]
    wanted = F.lit(False)
    for rank in ranks:
        wanted = wanted | ((rank >= F.col("_end") - F.col("_size")) & (rank < F.col("_end")))
    parts = parts.where(wanted).select(*keys, "part", "_total", (F.col("_end") - F.col("_size")).alias("_before"))
    so_far = F.sum("n").over(Window.partitionBy(*keys, "part").orderBy("value"))
    ranked = counts.join(parts, [*keys, "part"]).select(*keys, "value", "_total", (F.col("_before") + so_far).alias("_upto"))

    def value_at(rank: Column) -> Column:
        return F.min(F.when(F.col("_upto") > rank, F.col("value")))

    found = ranked.groupBy(*keys, "_total").agg(*[value_at(rank).alias(f"_v{i}") for i, rank in enumerate(ranks)])
    q = []
    for i, at in enumerate(places):
        low, high, share = F.col(f"_v{2 * i}"), F.col(f"_v{2 * i + 1}"), at - F.floor(at)
        q.append(F.when(low == high, low).otherwise((1 - share) * low + share * high))
    return found.select(*keys, F.array(*q).alias("q"))
