"""Connected components of a large graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.session import work_path, write_and_read


def _stars(links: DataFrame, smaller_only: bool) -> DataFrame:
    """Link the neighbours of every node to the least of them, so that components shrink to stars.

    ``smaller_only`` moves a node's smaller neighbours and itself, else its larger ones. Each
    node's least neighbour is a combined aggregate; a node with very many links only makes one
    join key frequent, which adaptive execution splits.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    if smaller_only:
        both = links  # a > b in every link
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    moved = both.join(least, "a")
    if smaller_only:
        out = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(least.select("a", F.col("least").alias("b")))
    else:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return out.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every node with a link; a component is named by its least node.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and links of a node to
    itself don't matter. Alternates two star steps until nothing changes, which takes about as
    many passes as the logarithm of the longest chain. Each pass is written to shared storage.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    state, before = write_and_read(links, work_path(spark, "links")), None
    while True:
        after = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
        state = write_and_read(_stars(_stars(state, False), True), work_path(spark, "links"))
    return (state.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
