"""The trie of a chat log: every opening that conversations share, with what caching it would save.

A node stands for a sequence of first turns. Nodes are found from the deepest up: the conversations that end at a
depth join the nodes that are left from below, all lose their last turn, and those that are now alike become one
node. A node's figures are complete when it is formed, so each node is visited once.

To do this in parallel, equal conversations are first merged, then sorted by their turns and cut into stretches. A
stretch completes all nodes that lie within it. Only the openings of its first and last conversation can go on in
the neighbouring stretches; these two go to the next pass with what was gathered along them. A popular
opening is thus shared out over many tasks, and the next pass gets two rows for each stretch.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellforge.session import work_path, write_and_read

#: Turns that a stretch holds before the next one begins, with this many conversations at least.
STRETCH_TURNS = 1 << 18
STRETCH_ROWS = 8
#: The last pass takes up to this number of rows in one task.
LAST_PASS_ROWS = 1 << 16
#: Ids of equal conversations are written out in blocks of this many numbers, so that no task holds all of them.
ID_BLOCK = 1 << 16

NO_ENDS = hashlib.sha256().hexdigest()
GATHERED = "array<struct<depth:bigint,n_convs:bigint,least:bigint,n_children:bigint,n_leaves:bigint,saved:bigint,ends:string>>"
ROW = f"path array<binary>, chars array<bigint>, gathered {GATHERED}"
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string, own_key binary, parent_key binary")


@dataclass
class _Node:
    """Figures of a node while it forms. ``row`` and ``last``: its first and last conversation of the stretch."""

    row: int
    last: int
    n_convs: int = 0
    least: int | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str | None = None
    children: list[dict] = field(default_factory=list)

    def add(self, other: _Node) -> None:
        self.last = max(self.last, other.last)
        self.n_convs += other.n_convs
        self.least = other.least if self.least is None else self.least if other.least is None else min(self.least, other.least)
        self.n_children += other.n_children
        self.n_leaves += other.n_leaves
        self.saved += other.saved
        self.ends = self.ends or other.ends
        self.children += other.children


def _shared(a: list[bytes], b: list[bytes]) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _key(path: list[bytes], depth: int) -> bytes:
    return hashlib.md5(b"".join(path[:depth])).digest()


def peel(rows: list[dict], is_all: bool, with_keys: bool) -> tuple[list[dict], list[dict]]:
    """The complete nodes of a sorted stretch, and the rows for the next pass.

    ``is_all``: nothing lies outside this stretch. A complete node whose parent isn't gets the parent's key
    instead of its id; ``with_keys`` gives nodes a key of their own, by which such children find them.
    """
    paths = [r["path"] for r in rows]
    shared = [-1, *(_shared(a, b) for a, b in zip(paths, paths[1:]))]  # turns in common with the row before
    as_first, as_last = [-1] * len(rows), [-1] * len(rows)
    if not is_all:
        as_first[0], as_last[-1] = len(paths[0]), len(paths[-1])
        for i in range(1, len(rows)):
            as_first[i] = min(as_first[i - 1], shared[i])
            as_last[-1 - i] = min(as_last[-i], shared[-i])
    ending = defaultdict(list)
    for i, r in enumerate(rows):
        for g in r["gathered"]:
            ending[g["depth"]].append(_Node(i, i, g["n_convs"], g["least"], g["n_children"], g["n_leaves"], g["saved"], g["ends"]))

    out, left, edges = [], [], ({}, {})
    for depth in range(max(map(len, paths)), -1, -1):
        nodes: list[_Node] = []
        for entry in sorted(left + ending.pop(depth, []), key=lambda n: n.row):
            edge = 0 if as_first[entry.row] >= depth else 1 if as_last[entry.row] >= depth else None
            if edge is not None:
                edges[edge].setdefault(depth, _Node(entry.row, entry.row)).add(entry)
            elif nodes and (entry.row <= nodes[-1].last or shared[entry.row] >= depth):
                nodes[-1].add(entry)
            else:
                nodes.append(_Node(entry.row, entry.last))
                nodes[-1].add(entry)
        for edge in edges:
            for child in edge[depth].children if depth in edge else []:
                child["parent_key"] = _key(paths[edge[depth].row], depth)
        left = []
        for n in nodes:
            for child in n.children:
                child["parent_conv_id"] = n.least
            saved = n.saved + ((n.n_convs - 1) * rows[n.row]["chars"][depth - 1] if depth else 0)
            out.append({"conv_id": n.least, "depth": depth, "parent_conv_id": None, "n_convs": n.n_convs,
                        "n_children": n.n_children, "n_leaves": max(1, n.n_leaves), "saved_tokens": saved,
                        "ends_sha256": n.ends or NO_ENDS, "own_key": _key(paths[n.row], depth) if with_keys else None,
                        "parent_key": None})
            left.append(_Node(n.row, n.last, n.n_convs, n.least, 1, max(1, n.n_leaves), saved, None, [out[-1]]))
    onward = [{"path": rows[at]["path"], "chars": rows[at]["chars"], "gathered": [
        {"depth": d, "n_convs": n.n_convs, "least": n.least, "n_children": n.n_children, "n_leaves": n.n_leaves,
         "saved": n.saved, "ends": n.ends} for d, n in edge.items()]} for at, edge in zip((0, -1), edges) if edge]
    return out, onward


def _peel_stretches(is_all: bool, with_keys: bool, schema: pa.Schema):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, turns = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                rows.append(row)
                turns += len(row["path"]) + 1
                if turns > STRETCH_TURNS and len(rows) >= STRETCH_ROWS and not is_all:
                    yield from made(rows)
                    rows, turns = [], 0
        if rows:
            yield from made(rows)

    def made(rows: list[dict]) -> Iterator[pa.RecordBatch]:
        nodes, onward = peel(rows, is_all, with_keys)
        everything = nodes + onward
        for start in range(0, len(everything), 10_000):
            yield pa.RecordBatch.from_pylist(everything[start : start + 10_000], schema=schema)
    return run


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each sequence from its blocks of ids, which come in order, by a running digest."""
    row, digest = None, None
    done = lambda: {**row, "ends": digest.hexdigest()}
    for batch in batches:
        out = []
        for r in batch.to_pylist():
            ids = r.pop("ids")
            if row is not None and row["path"] == r["path"]:
                digest.update(b",")
                row |= {"n": row["n"] + r["n"], "least": min(row["least"], r["least"])}
            else:
                if row is not None:
                    out.append(done())
                row, digest = r, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_pylist(out, schema=_SEQUENCE)
    if row is not None:
        yield pa.RecordBatch.from_pylist([done()], schema=_SEQUENCE)


_SEQUENCE = pa.schema([("path", pa.list_(pa.binary())), ("chars", pa.list_(pa.int64())), ("n", pa.int64()),
                       ("least", pa.int64()), ("ends", pa.string())])


def _turn_key(turn: Column) -> Column:
    role, text = F.coalesce(turn["role"], F.lit("")), F.coalesce(turn["text"], F.lit(""))
    return F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))


def _sequences(conversations: DataFrame) -> DataFrame:
    """The distinct sequences of turns, each with the number, least id and digest of the conversations that are it."""
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    rows = conversations.select(
        "conv_id", F.transform(turns, _turn_key).alias("path"),
        F.transform(turns, lambda t: F.coalesce(F.length(t["text"]), F.lit(0)).cast("bigint")).alias("chars"))
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    blocks = rows.groupBy("path", F.floor(F.col("conv_id") / ID_BLOCK).alias("block")).agg(
        F.any_value("chars").alias("chars"), F.count("*").alias("n"), F.min("conv_id").alias("least"), ids.alias("ids"))
    return (blocks.repartition("path").sortWithinPartitions("path", "block").select("path", "chars", "n", "least", "ids")
            .mapInArrow(_digest_ends, "path array<binary>, chars array<bigint>, n bigint, least bigint, ends string"))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversations``, which has ``conv_id`` and ``turns``, an array of role and text.

    Columns: ``conv_id``, the smallest member; ``depth``; ``parent_conv_id``, null for the root; ``n_convs``;
    ``n_children``; ``n_leaves`` below the node or the node itself; ``saved_tokens``, what members but the first
    needn't read again of the texts in the node's subtree, in characters; ``ends_sha256``, the digest of the ids, in
    order and joined by commas, of the conversations that end here. Null roles and texts are empty ones, null
    turns none; rows with equal ids count one by one. No conversations give no nodes. A conversation's turns are held
    by one task; equal or similar conversations aren't.
    """
    spark = conversations.sparkSession
    rows = write_and_read(_sequences(conversations), work_path(spark, "sequences"))
    first = F.struct(F.size("path").cast("bigint").alias("depth"), F.col("n").alias("n_convs"), "least", F.lit(0).cast("bigint").alias("n_children"),
                     F.lit(0).cast("bigint").alias("n_leaves"), F.lit(0).cast("bigint").alias("saved"), "ends")
    rows, found, with_keys, is_all = rows.select("path", "chars", F.array(first).alias("gathered")), [], False, False
    schema = to_arrow_schema(StructType.fromDDL(f"{NODE}, {ROW}"))
    while not is_all:
        tasks = -(-rows.count() // LAST_PASS_ROWS) if with_keys else None
        is_all = with_keys and tasks <= 1
        dealt = rows.repartition(1) if is_all else rows.repartitionByRange(tasks, "path") if tasks else rows.repartitionByRange("path")
        made = write_and_read(dealt.sortWithinPartitions("path").mapInArrow(_peel_stretches(is_all, with_keys, schema), f"{NODE}, {ROW}"),
                              work_path(spark, "trie"))
        found.append(made.where("path is null").drop("path", "chars", "gathered"))
        rows, with_keys = made.where("path is not null").select("path", "chars", "gathered"), True
    nodes = found[0]
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    later = found[1].select("own_key", "conv_id")
    for more in found[2:]:
        later = later.unionByName(more.select("own_key", "conv_id"))
    parents = later.select(F.col("own_key").alias("parent_key"), F.col("conv_id").alias("found_parent"))
    return (nodes.join(parents, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "found_parent").alias("parent_conv_id"), "n_convs",
                    "n_children", "n_leaves", "saved_tokens", "ends_sha256"))

