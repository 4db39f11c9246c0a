"""Mix sources to target weights by temperature, and draw a budget of tokens from permuted blocks.

A source's weight is its share of all tokens raised to an exponent, then normalised: 1 keeps the
natural shares, 0 makes all sources equal. The exponent is found by bisection, either to reach a
target entropy or so that no source is repeated too often. Each source then deals out its documents
epoch by epoch, in a new random order each time, until its part of the budget is used up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cellforge.session import work_path, write_and_read

#: Exponents that one pass over the sources tries at once; each pass narrows the range as much as five bisections.
TRIED_AT_ONCE = 31
PASSES = 8
#: Blocks into which an epoch's order is cut, so that no source is sorted as a whole.
BLOCKS = 4096


def count_tokens(text: Column) -> Column:
    """A cheap stand-in for a tokenizer's count: a token for every four bytes begun."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4).cast("bigint")


def _shape(sources: DataFrame, exponents: list[float]) -> list[tuple[float, float]]:
    """Entropy of the weights and most repeats of a source, for each exponent, in one pass."""
    p = F.col("share")
    sums = sources.agg(*(f for i, a in enumerate(exponents) for f in (
        F.sum(F.pow(p, a)).alias(f"z{i}"), F.sum(F.pow(p, a) * F.ln(p)).alias(f"l{i}"), F.max(F.pow(p, a - 1)).alias(f"r{i}")))).first()
    # With w = p^a / z, the entropy is ln z - a * sum(p^a ln p) / z.
    return [(math.log(sums[f"z{i}"]) - a * sums[f"l{i}"] / sums[f"z{i}"], sums[f"r{i}"] / sums[f"z{i}"]) for i, a in enumerate(exponents)]


def source_weights(tokens: DataFrame, budget: int | None = None, entropy: float | None = None, max_repeats: float = 4.0) -> DataFrame:
    """``source, tokens, weight, quota`` of each source with tokens; ``tokens`` has columns source and tokens.

    The exponent is the smallest from 0 to 1 whose weights have at most the ``entropy`` (in nats; by
    default halfway from that of the natural shares to that of equal ones) and repeat no source more
    than ``max_repeats`` times within the ``budget`` (by default as many tokens as there are). Where even natural shares miss a limit, they are kept, and no source
    gives more than ``max_repeats`` times its tokens.
    """
    spark = tokens.sparkSession
    sources = tokens.groupBy("source").agg(F.sum("tokens").alias("tokens")).where("tokens > 0")
    sources = write_and_read(sources, work_path(spark, "sources"))
    total = sources.agg(F.sum("tokens")).first()[0]
    if not total:
        return sources.select("source", "tokens", F.lit(0.0).alias("weight"), F.lit(0).cast("bigint").alias("quota"))
    budget = budget or total
    shares = sources.withColumn("share", F.col("tokens") / F.lit(float(total)))
    if entropy is None:
        entropy = sum(h for h, _ in _shape(shares, [0.0, 1.0])) / 2
    low, high = 0.0, 1.0
    for i in range(PASSES):
        step = (high - low) / (TRIED_AT_ONCE + 1)
        tried = [low + step * k for k in range(0 if i == 0 else 1, TRIED_AT_ONCE + 1)]
        fits = [a for a, (h, r) in zip(tried, _shape(shares, tried))
                if h <= entropy and r * budget / total <= max_repeats]
        high = min(fits, default=high)
        low = max((a for a in tried if a < high), default=low)
        if high == 0.0:
            break
    z = shares.agg(F.sum(F.pow("share", F.lit(high)))).first()[0]
    weight = F.pow("share", F.lit(high)) / F.lit(z)
    return shares.select("source", "tokens", weight.alias("weight"),
                         F.least(F.round(weight * budget), F.floor(F.col("tokens") * max_repeats)).cast("bigint").alias("quota"))


def _place(epoch: Column) -> Column:
    return F.xxhash64("doc_id", epoch)


def _block(place: Column) -> Column:
    return F.shiftrightunsigned(place, 64 - BLOCKS.bit_length() + 1).cast("int")


def _cuts(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """``source, epochs, cut``: whole epochs to deal, and where in its order the next one ends.

    Tokens are summed per block of the order, then block by block; only the block in which the
    quota is used up is put in order itself. The document that crosses the quota still belongs to it.
    """
    plan = weights.select("source", F.floor(F.col("quota") / F.col("tokens")).alias("epochs"), (F.col("quota") % F.col("tokens")).alias("rest"))
    last = (docs.join(F.broadcast(plan) if _small(plan) else plan, docs.source.eqNullSafe(plan.source)).drop(plan.source)
            .where("rest > 0").select("source", "tokens", "rest", "epochs", _place(F.col("epochs")).alias("place"))
            .withColumn("block", _block(F.col("place"))))
    order = Window.partitionBy("source").orderBy("block")
    per_block = last.groupBy("source", "block").agg(F.sum("tokens").alias("inside"))
    start = (per_block.withColumn("before", F.sum("inside").over(order) - F.col("inside"))
             .select(F.col("source").alias("s"), F.col("block").alias("b"), "before", "inside"))
    crossing = last.join(start, F.col("source").eqNullSafe(F.col("s")) & (F.col("block") == F.col("b"))
                         & (F.col("before") < F.col("rest")) & (F.col("before") + F.col("inside") >= F.col("rest")))
    earlier = F.sum("tokens").over(Window.partitionBy("source", "block").orderBy("place")) - F.col("tokens")
    cut = (crossing.withColumn("earlier", F.col("before") + earlier).where("earlier < rest")
           .groupBy("source").agg(F.max("place").alias("cut"), F.max("block").alias("cut_block")))
    return plan.join(cut.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "epochs", "cut", "cut_block")


def _small(df: DataFrame) -> bool:
    """Whether a table of sources may be sent to all tasks: at most 10,000 rows."""
    return df.limit(10_001).count() <= 10_000


def draw(docs: DataFrame, weights: DataFrame) -> DataFrame:
    """The documents to train on: rows of ``docs`` with ``epoch`` and ``place``, once for each time they are dealt.

    ``docs`` needs ``doc_id, source, tokens``. Read in the order of epoch and place, the result is a
    random mix of all sources. Documents without tokens are dealt with whole epochs only. Null is a
    source of its own; rows with equal ids are dealt together.
    """
    cuts = write_and_read(_cuts(docs.select("doc_id", "source", "tokens"), weights), work_path(docs.sparkSession, "cuts"))
    cuts = cuts.withColumnRenamed("source", "_source")
    dealt = docs.join(F.broadcast(cuts) if _small(cuts) else cuts, F.col("source").eqNullSafe(F.col("_source")))
    # Blocks are counted as unsigned numbers, so a place is compared within its block only.
    last = _place(F.col("epochs"))
    in_last = (_block(last) < F.col("cut_block")) | ((_block(last) == F.col("cut_block")) & (last <= F.col("cut")))
    times = F.col("epochs") + F.when(in_last, 1).otherwise(0)
    return (dealt.withColumn("_times", times).where("_times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_times") - 1)))
            .withColumn("place", _place(F.col("epoch"))).drop("_source", "_times", "epochs", "cut", "cut_block"))


def mix(docs: DataFrame, text_col: str = "text", **target) -> DataFrame:
    """``docs`` mixed to the weights of ``source_weights(**target)``, with ``tokens, epoch, place`` added.

    Columns of ``docs`` with one of these names are replaced; all others pass through, whatever they are called.
    """
    drawn = _drawn(docs, text_col, target)
    return drawn.select(*(f"document.`{c}`" for c in docs.columns if c not in ("tokens", "epoch", "place")), "tokens", "epoch", "place")


def mix_in_order(docs: DataFrame, text_col: str = "text", **target) -> DataFrame:
    """The rows of ``mix`` in the order in which to train on them, with the columns of ``docs`` only."""
    return _drawn(docs, text_col, target).orderBy("epoch", "place").select("document.*")


def _drawn(docs: DataFrame, text_col: str, target: dict) -> DataFrame:
    packed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"), "doc_id", "source",
                         count_tokens(F.col(f"`{text_col}`")).alias("tokens"))
    return draw(packed, source_weights(packed.select("source", "tokens"), **target))
