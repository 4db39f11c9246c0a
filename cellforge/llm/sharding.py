"""Spread records over weighted shards by rendezvous hashing, and number the records of each shard.

Every shard bids for every record with a hash of both, and the highest bid wins. A record's shard
depends on nothing but its key and the list of shards, so any job can work it out alone, and a new
shard takes records only into itself: about its share of the weight, from all others alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Runs of neighbouring key hashes in which the records of a shard are numbered; each is sorted in one task.
RANGES = 4096


def _bids(key: Column, weights: Sequence[float], first: int) -> list[Column]:
    """A bid is ``-weight / ln(u)`` with ``u`` uniform in (0, 1): shard i wins with a chance of its share of the weight."""
    def uniform(shard: int) -> Column:
        return (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return [F.struct((F.lit(-float(w)) / F.ln(uniform(first + i))).alias("bid"), F.lit(first + i).alias("shard"))
            for i, w in enumerate(weights)]


def assign_shards(df: DataFrame, key_col: str, weights: Sequence[float], added: Sequence[float] = ()) -> DataFrame:
    """Add ``shard``, and ``grown_shard``: where the record would be with further shards of the ``added`` weights.

    Shards are numbered from 0 in the order of their weights, all positive. Rows with equal keys
    share a shard; null is a key like any other.
    """
    if not weights or min([*weights, *added]) <= 0:
        raise ValueError("shards need positive weights")
    key = F.col(f"`{key_col}`")
    now = df.withColumn("_best", F.array_max(F.array(*_bids(key, weights, 0))))
    grown = F.array_max(F.array(F.col("_best"), *_bids(key, added, len(weights))))
    return now.withColumns({"shard": F.col("_best.shard"), "grown_shard": grown.shard}).drop("_best")


def number_slots(df: DataFrame, key_col: str) -> DataFrame:
    """Add ``slot``: the record's place in its ``shard``, from 0 without gaps, in the order of the key's hash.

    No shard is sorted as a whole. Records are counted per shard and range of hashes, the counts
    are added up in order, and each range is then numbered on its own. Equal keys get neighbouring
    slots in any order.
    """
    place = F.xxhash64(F.lit("slot"), F.col(f"`{key_col}`"))
    placed = df.withColumns({"_place": place, "_range": F.shiftrightunsigned(place, 64 - RANGES.bit_length() + 1).cast("int")})
    counts = placed.groupBy("shard", "_range").count()
    before = counts.select("shard", "_range", (F.sum("count").over(Window.partitionBy("shard").orderBy("_range"))
                                               - F.col("count")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_range").orderBy("_place"))
    return (placed.withColumn("_within", within).join(before, ["shard", "_range"])
            .withColumn("slot", F.col("_before") + F.col("_within") - 1)
            .drop("_place", "_range", "_before", "_within"))
