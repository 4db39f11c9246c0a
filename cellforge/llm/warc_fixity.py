"""Fixity audit of replicated web archives: hash trees over records, compared from the root down.

Each archive file gets a tree. Its leaves hash the records; nodes hash ranges of offsets, then ever
wider ones, up to one root per file. Two replicas with equal roots hold the same bytes. Where roots
differ, only the branches that differ are followed, down to the records that are damaged, missing
or surplus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.session import work_path, write_and_read

#: Bytes of an archive file under a lowest node, and lower nodes under each higher one.
RANGE_BYTES = 1 << 20
FAN_OUT = 16


def hash_tree(records: DataFrame, path: str) -> DataFrame:
    """Write the tree of ``records`` to ``path`` and return it as ``level, archive, node, parent, digest``.

    ``records`` has the columns archive, offset (from 0) and content, the whole record as binary.
    Level 0 has a leaf per record, named by its offset. A null content counts as an empty one, and
    records repeated at one offset are hashed together. Every node hashes a bounded range of offsets, so no
    file is gathered in one task.
    """
    spark = records.sparkSession
    content = F.coalesce(F.col("content").cast("binary"), F.lit(b""))
    leaves = (records.select("archive", F.col("offset").cast("bigint").alias("node"), F.sha2(content, 256).alias("digest"))
              .groupBy("archive", "node").agg(F.sha2(F.array_join(F.sort_array(F.collect_list("digest")), ""), 256).alias("digest")))
    level, width, nodes = 0, RANGE_BYTES, leaves
    while True:
        named = nodes.select("archive", "node", F.floor(F.col("node") / width).alias("parent"), "digest")
        named = write_and_read(named, f"{path}/level={level}")
        if not (named.agg(F.max("node")).first()[0] or 0) and level:
            break
        children = F.sort_array(F.collect_list(F.struct("node", "digest")))
        digest = F.sha2(F.array_join(F.transform(children, lambda c: F.concat_ws(" ", c.node, c.digest)), "\n"), 256)
        nodes = named.groupBy("archive", "parent").agg(digest.alias("digest")).withColumnRenamed("parent", "node")
        level, width = level + 1, FAN_OUT
    return spark.read.schema("archive string, node bigint, parent bigint, digest string, level int").parquet(path)


def compare_trees(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``archive, offset, finding`` of each record in which two hash trees differ.

    A null archive name is a name like any other. The finding is ``changed``, ``missing`` (only in ours) or ``surplus`` (only in theirs).
    """
    top = max(t.agg(F.max("level")).first()[0] or 0 for t in (ours, theirs))
    suspects = None
    for level in range(top, -1, -1):
        sides = []
        for name, other, tree in (("ours", "theirs", ours), ("theirs", "ours", theirs)):
            nodes = tree.where(F.col("level") == level)
            if suspects is not None:
                nodes = nodes.join(suspects, nodes["archive"].eqNullSafe(suspects["in_archive"]) & (nodes["parent"] == suspects["suspect"]), "left_semi")
            sides.append(nodes.select("archive", "node", F.col("digest").alias(name), F.lit(None).cast("string").alias(other)))
        # Trees of different height have no partner in the upper levels, where all of the taller one is suspect.
        # Grouping, unlike joining, also pairs nodes of an archive without a name.
        differing = (sides[0].unionByName(sides[1]).groupBy("archive", "node").agg(F.max("ours").alias("ours"), F.max("theirs").alias("theirs"))
                     .where("not (ours <=> theirs)"))
        differing = write_and_read(differing, work_path(ours.sparkSession, "suspects"))
        suspects = differing.select(F.col("archive").alias("in_archive"), F.col("node").alias("suspect"))
    finding = F.when(F.col("theirs").isNull(), "missing").when(F.col("ours").isNull(), "surplus").otherwise("changed")
    return differing.select("archive", F.col("node").alias("offset"), finding.alias("finding"))


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Hash two replicas' records and say where they differ, as ``compare_trees`` does."""
    spark = ours.sparkSession
    return compare_trees(hash_tree(ours, work_path(spark, "tree")), hash_tree(theirs, work_path(spark, "tree")))
