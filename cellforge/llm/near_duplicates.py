"""Exact near-duplicate groups: every pair of texts whose five-word shingle sets have a Jaccard similarity of 0.75.

The join runs on parity sketches. A text's shingles are dealt by hash into cells, and each cell
keeps the XOR of its shingles' 64-bit hashes. One shingle more or less changes one cell, so the
number of cells in which two sketches differ never exceeds the symmetric difference of the sets.
Sets of a and b shingles with a similarity of 0.75 differ in at most (a + b) / 7 shingles, which is
at most a / 3: of any a / 3 + 1 filled cells of a sketch, one is the same in its partner's. It is
therefore enough to look for partners that share one of a sketch's a / 3 + 1 *rarest* cells, rare by
a table of how many texts hold each shingle (hashed to a fixed number of counters). Passages that
thousands of texts quote thus bring nobody together, while copies still meet.

Sets of very different size can't match, so sketches are compared within size bands; a set close
below a band's start also takes part in that band. Texts that share a cell are then verified on their whole
sets. Large groups of copies cost little: equal sets are one class from the start, texts with a
common cell are first compared with a few of them only, and further pairs are tried only between
texts that those links did not bring together.

Hashes have 64 bits. Two different shingles of one pair agree with a chance of about 1e-13 for texts
of a thousand words, which is the only way a count can be off.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellforge.llm.components import connected_components
from cellforge.llm.word_hashes import give_back_memory, mix, runs, shingles, word_hashes
from cellforge.session import work_path, write_and_read

#: Counters of the shingle table: one byte each on the driver and in every task.
COUNTERS = 1 << 20
#: A cell whose shingles all may occur in more texts than this is matched by a distributed join instead of in one task.
HOT = 1 << 17
#: Sizes of a band reach from its start to this many times as much.
BAND_RATIO = 16
#: Rarest cells that one task matches, on average.
CELLS_PER_TASK = 250_000

#: A large group's texts are first compared with about this many of them. Copies of one original may
#: all resemble it and yet not each other, so that one text seldom brings a whole group together.
HUBS = 2
#: Cells with more texts than this are searched by sketches in blocks, of at most about the sizes below.
SMALL_CELL = 32
OUTSIDERS_PER_BLOCK = 2048
TEXTS_PER_BLOCK = 16384
SKETCH_BITS = 2048

#: Slots of the table that tells, before texts are moved, which of them are wanted; a full one lets all pass.
WANTED_SLOTS = 1 << 23

PROFILE = ["doc_id", "n_shingles", "class", "sketch", "block", "counts"]
_BLOCK = 1 << 16
_TEXTS_AT_ONCE = 500
#: Rows that Spark sends to a Python worker at once; its usual 10,000 texts would be held several times over.
ROWS_A_BATCH = 1000
_LEVELS = 4  # of rarity for each doubling of the count


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and shingle set of each text of a batch."""
    for start in range(0, len(batch), _TEXTS_AT_ONCE):
        texts = [t or b"" for t in batch.column("text").slice(start, _TEXTS_AT_ONCE).to_pylist()]
        for first, run in runs(texts):
            words, bounds = word_hashes(run, fold_case=True)
            for i in range(len(run)):
                yield start + first + i, shingles(words[bounds[i] : bounds[i + 1]])
    give_back_memory()


def _fingerprint(shingle_set: np.ndarray) -> int:
    """Names the class of all texts with this set."""
    return int((mix(shingle_set).sum() + np.uint64(len(shingle_set))).astype(np.int64))


def _sketch(shingle_set: np.ndarray) -> np.ndarray:
    """Parity bits in 64-bit numbers; each shingle flips one of them.

    There are ``SKETCH_BITS``, or four times as many as often as it takes to have two for each shingle.
    """
    bits = SKETCH_BITS
    while bits < 2 * len(shingle_set):
        bits *= 4
    odd = np.bincount((shingle_set % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def _profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document with its set's size and class, then this task's counts of texts per shingle counter."""
    shift = np.uint64(64 - COUNTERS.bit_length() + 1)
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        ids, sizes, classes, sketches, held = batch.column("doc_id"), [], [], [], []
        for _, s in _texts(batch):
            sizes.append(len(s))
            sketches.append(_sketch(s))
            classes.append(_fingerprint(s) if len(s) else None)
            held.append((s >> shift).astype(np.int64))
            if len(held) == _TEXTS_AT_ONCE or len(s) > COUNTERS:
                counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
                held = []
        if held:
            counts += np.bincount(np.concatenate(held), minlength=COUNTERS)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()),
             pa.ListArray.from_arrays(np.cumsum([0, *map(len, sketches)]).astype(np.int32), np.concatenate([*sketches, np.empty(0, np.int64)])),
             pa.nulls(len(ids), pa.int32()), pa.nulls(len(ids), pa.binary())], PROFILE)
    blocks = [b.astype(np.int32).tobytes() for b in counts.reshape(-1, min(_BLOCK, COUNTERS))]
    none = pa.nulls(len(blocks), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, none, pa.nulls(len(blocks), pa.list_(pa.int64())),
                                      pa.array(range(len(blocks)), pa.int32()), pa.array(blocks, pa.binary())], PROFILE)


def _levels(group: pa.Table) -> pa.Table:
    """Rarity levels of one block of counters, from the counts of all tasks."""
    total = sum(np.frombuffer(c, np.int32).astype(np.int64) for c in group.column("counts").to_pylist())
    return pa.table({"block": group.column("block")[:1],
                     "levels": [np.round(_LEVELS * np.log2(total + 1)).astype(np.uint8).tobytes()]})


def rare_cells(shingle_set: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The size / 3 + 1 rarest cells of the text's sketch, in each size band it takes part in.

    A cell is one number: its rarity level in the top byte, then a hash of its value and band. In
    the first band, of sets under 16 shingles, every shingle has a cell to itself.
    """
    n, shift = len(shingle_set), np.uint64(64 - len(levels).bit_length() + 1)
    rarity = levels[(shingle_set >> shift).astype(np.int64)]
    found, start = [], 1
    while start <= n / 0.75:
        if n < start * BAND_RATIO:
            values, rare = shingle_set, rarity
            if start > 1:
                cell = shingle_set & np.uint64(2 * start * BAND_RATIO - 1)
                order = np.argsort(cell)
                first = np.flatnonzero(np.diff(cell[order], prepend=~cell[order[:1]]))
                values = np.bitwise_xor.reduceat(shingle_set[order], first)
                rare = np.minimum.reduceat(rarity[order], first)
            cells = rare.astype(np.uint64) << np.uint64(56) | mix(values + np.uint64(start)) >> np.uint64(8)
            found.append(np.partition(cells, n // 3)[: n // 3 + 1] if len(cells) > n // 3 else cells)
        start *= BAND_RATIO
    return np.concatenate(found)


def _cell_blocks(levels: np.ndarray, n_buckets: int, hot: int):
    """Deal the rare cells of each class into buckets, many at a time, as packed numbers."""
    hot_level = np.uint64(min(255, int(_LEVELS * np.log2(hot + 1))))

    def deal(cells: np.ndarray, classes: np.ndarray) -> pa.RecordBatch:
        is_hot = cells >> np.uint64(56) > hot_level
        bucket = (cells % np.uint64(n_buckets)).astype(np.int64)
        bucket[is_hot] = n_buckets
        order = np.argsort(bucket, kind="stable")
        bounds = np.searchsorted(bucket[order], np.arange(n_buckets + 2))
        rows = [(b, order[bounds[b] : bounds[b + 1]]) for b in range(n_buckets + 1) if bounds[b] < bounds[b + 1]]
        packed = [[x[rows_of].tobytes() for _, rows_of in rows] for x in (cells, classes)]
        return pa.RecordBatch.from_arrays([pa.array([b if b < n_buckets else None for b, _ in rows], pa.int32()),
                                           *(pa.array(x, pa.binary()) for x in packed)], ["bucket", "cells", "classes"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        cells, classes, held = [], [], 0
        for batch in batches:
            for _, s in _texts(batch):
                if not len(s) or (name := _fingerprint(s)) in seen:
                    continue
                seen.add(name)
                cells.append(rare_cells(s, levels))
                classes.append(np.full(len(cells[-1]), name, np.int64))
                held += len(cells[-1])
                if held >= CELLS_PER_TASK:
                    yield deal(np.concatenate(cells), np.concatenate(classes))
                    cells, classes, held = [], [], 0
        if cells:
            yield deal(np.concatenate(cells), np.concatenate(classes))

    return blocks


def _shared(group: pa.Table) -> pa.Table:
    """The classes of each cell that two or more have; cells with the same classes count once."""
    cells = np.frombuffer(b"".join(group.column("cells").to_pylist()), np.uint64)
    classes = np.frombuffer(b"".join(group.column("classes").to_pylist()), np.int64)
    order = np.lexsort((classes, cells))
    cells, classes = cells[order], classes[order]
    fresh = np.ones(len(cells), bool)
    fresh[1:] = (cells[1:] != cells[:-1]) | (classes[1:] != classes[:-1])
    cells, classes = cells[fresh], classes[fresh]
    first = np.flatnonzero(np.diff(cells, prepend=~cells[:1]))
    size = np.diff(first, append=len(cells))
    sums = np.add.reduceat(mix(classes.astype(np.uint64)), first) if len(first) else first.astype(np.uint64)
    _, one_each = np.unique(np.where(size > 1, sums, np.uint64(0)), return_index=True)
    one_each = one_each[size[one_each] > 1]
    picked = np.repeat(first[one_each] - np.cumsum(size[one_each]) + size[one_each], size[one_each]) + np.arange(size[one_each].sum())
    return pa.table({"cell": np.repeat(sums[one_each], size[one_each]).astype(np.int64), "class": classes[picked]})


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for cells, classes in zip(batch.column("cells").to_pylist(), batch.column("classes").to_pylist()):
            yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(x, np.int64)) for x in (cells, classes)], ["cell", "class"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(i, _TEXTS_AT_ONCE) for b in batches for i in range(0, len(b), _TEXTS_AT_ONCE)):
        sets = [s.astype(np.int64) for _, s in _texts(batch)]
        if sets:
            offsets = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("class"), pa.ListArray.from_arrays(offsets, np.concatenate(sets))],
                                             ["class", "shingles"])


def _folded(sketch: str, other: str) -> Column:
    """A sketch cut down to the length of the other, if that is shorter: the parities of its parts add up."""
    def word(_: Column, i: Column) -> Column:
        same_place = F.sequence(i, F.size(sketch) - 1, F.size(other))
        return F.aggregate(same_place, F.lit(0).cast("bigint"), lambda total, k: total.bitwiseXOR(F.get(F.col(sketch), k)))

    return F.when(F.size(sketch) <= F.size(other), F.col(sketch)).otherwise(F.transform(other, word))


def _near(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs ``a, b`` whose sizes and sketches allow for a link."""
    for side in "ab":
        pairs = pairs.join(classes.select(*(F.col(c).alias(f"{c}_{side}") for c in ("class", "n", "sketch"))),
                           F.col(side) == F.col(f"class_{side}")).drop(f"class_{side}")
    differing = F.aggregate(F.zip_with(_folded("sketch_a", "sketch_b"), _folded("sketch_b", "sketch_a"), lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda x, y: x + y)
    return (pairs.where("4 * least(n_a, n_b) >= 3 * greatest(n_a, n_b)").where(7 * differing <= F.col("n_a") + F.col("n_b"))
            .select("a", "b", "n_a", "n_b"))


def _wanted_texts(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """``class, text`` of the ``wanted`` documents; a table of hashed ids keeps most others from being shuffled."""
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(WANTED_SLOTS))
    maps = (wanted.select(slot.alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")).collect())
    bits = np.zeros((WANTED_SLOTS // 32768 + 2, 4096), np.uint8)
    for row in maps:
        bits[row.part] = np.frombuffer(row.bits, np.uint8)

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            byte = bits[batch.column("part").to_numpy(), batch.column("position").to_numpy() // 8]
            keep = byte >> (batch.column("position").to_numpy() % 8).astype(np.uint8) & 1
            yield batch.select(["doc_id", "text"]).filter(pa.array(keep.astype(bool)))

    placed = texts.select("doc_id", "text", F.bitmap_bucket_number(slot).alias("part"), F.bitmap_bit_position(slot).alias("position"))
    return placed.mapInArrow(passing, "doc_id bigint, text binary").join(wanted, "doc_id").select("class", "text")


def _verified(pairs: DataFrame, texts: DataFrame, classes: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` that are similar enough, counted on whole sets. Only their texts are read into sets."""
    spark = pairs.sparkSession
    near = write_and_read(_near(pairs, classes), work_path(spark, "pairs"))
    wanted = near.select(F.explode(F.array("a", "b")).alias("class")).distinct().join(classes.select("class", "doc_id"), "class")
    wanted = write_and_read(wanted, work_path(spark, "wanted"))
    sets = write_and_read(_wanted_texts(texts, wanted).mapInArrow(_sets, "class bigint, shingles array<bigint>"), work_path(spark, "sets"))
    for side in "ba":
        near = near.join(sets.select(F.col("class").alias(side), F.col("shingles").alias(f"set_{side}")), side)
    shared = F.size(F.array_intersect("set_a", "set_b"))
    links = near.where(100 * shared >= 75 * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")
    return write_and_read(links, work_path(spark, "links"))


def _close(group: pa.Table) -> pa.Table:
    """Pairs of an outsider and any other text of a block whose sketches are near enough for a link."""
    outside = np.array(group.column("outside").to_pylist(), bool)
    inside = np.array(group.column("inside").to_pylist(), bool)
    names, parts, n = (group.column(c).to_numpy() for c in ("class", "component", "n"))
    sketches = [x.view(np.uint64) for x in group.column("sketch").to_pandas()]
    widths = np.array([len(x) for x in sketches])
    others = {w: np.flatnonzero(inside & (widths == w)) for w in np.unique(widths[inside])}
    rows = {w: np.stack([sketches[j] for j in at]) for w, at in others.items()}
    pairs = []
    for i in np.flatnonzero(outside):
        for w, at in others.items():
            least = min(w, widths[i])
            if max(w, widths[i]) > 4 * least:
                continue  # the sizes are too different
            own, theirs = (np.bitwise_xor.reduce(x, axis=-2) for x in (sketches[i].reshape(-1, least), rows[w].reshape(len(at), -1, least)))
            differing = np.bitwise_count(theirs ^ own).sum(axis=1, dtype=np.int64)
            found = names[at[(7 * differing <= n[at] + n[i]) & (parts[at] != parts[i])]]
            pairs.append(np.stack([np.minimum(found, names[i]), np.maximum(found, names[i])]))
    a, b = np.unique(np.concatenate(pairs, axis=1), axis=1) if pairs else np.empty((2, 0), np.int64)
    return pa.table({"a": a, "b": b})


def _remaining(shared: DataFrame, groups: DataFrame, classes: DataFrame) -> DataFrame:
    """Candidate pairs with a common cell that the groups found so far keep apart.

    In each cell, the group with most of its texts is set against the outsiders, and those against
    each other: no pair across two groups is left out, and none within a group is tried. Small
    cells give their pairs directly. In large ones, outsiders of the same group meet its texts
    once, in blocks of bounded size, and only pairs with near sketches come out.
    """
    placed = shared.join(groups, F.col("class") == F.col("node"), "left").select(
        "cell", "class", F.coalesce("component", "class").alias("component"))
    per_group = placed.groupBy("cell", "component").count()
    main = (per_group.groupBy("cell").agg(F.max_by("component", F.struct("count", "component")).alias("main"),
                                          F.count("*").alias("groups"), F.sum("count").alias("size"))
            .where("groups > 1").select("cell", "main", "size"))
    placed = write_and_read(placed.join(main, "cell"), work_path(shared.sparkSession, "apart"))

    few = placed.where(F.col("size") <= SMALL_CELL)
    rest = few.where("component != main").select("cell", F.col("class").alias("a"), F.col("component").alias("group_a"))
    direct = (few.join(rest, "cell").where("component != group_a")
              .select(F.least("a", "class").alias("a"), F.greatest("a", "class").alias("b")))

    many = placed.where(F.col("size") > SMALL_CELL).select("main", "class", "component").distinct()
    blocks = many.groupBy("main").agg(F.ceil(F.count_if(F.col("component") != F.col("main")) / OUTSIDERS_PER_BLOCK).alias("rows"),
                                      F.ceil(F.count("*") / TEXTS_PER_BLOCK).alias("columns"))
    place = F.xxhash64("class")
    many = many.join(blocks, "main").join(classes.select("class", "n", "sketch"), "class")
    as_outsider = many.where("component != main").select(
        "*", F.pmod(place, "rows").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"),
        F.lit(True).alias("outside"), F.lit(False).alias("inside"))
    as_other = many.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.pmod(place, "columns").alias("column"),
        F.lit(False).alias("outside"), F.lit(True).alias("inside"))
    close = as_outsider.unionByName(as_other).groupBy("main", "row", "column").applyInArrow(_close, "a bigint, b bigint")
    return direct.unionByName(close).distinct()


@contextmanager
def _small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside send texts to Python in small batches; the session's own setting comes back afterwards."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, ROWS_A_BATCH)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", hot: int = HOT) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the least id reachable over similar texts.

    ``id_col`` must be a unique whole number. Words are split at ASCII white space and A-Z folded;
    a text with one to four words is one shingle, and one without words (or null) has none and
    stays alone. Steps are written below the shared checkpoint folder.
    """
    with _small_batches(docs.sparkSession):
        return _grouped(docs, id_col, text_col, hot)


def _grouped(docs: DataFrame, id_col: str, text_col: str, hot: int) -> DataFrame:
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    found = write_and_read(
        texts.mapInArrow(_profile, "doc_id bigint, n_shingles bigint, class bigint, sketch array<bigint>, block int, counts binary"),
        work_path(spark, "shingle-profile"))
    profile = found.where("block is null").drop("block", "counts")
    table = (found.where("block is not null").select("block", "counts").groupBy("block")
             .applyInArrow(_levels, "block int, levels binary").sort("block").collect())
    levels = np.frombuffer(b"".join(bytes(r.levels) for r in table), np.uint8)
    if not len(levels):
        levels = np.zeros(COUNTERS, np.uint8)
    n_cells = (profile.agg(F.sum("n_shingles")).first()[0] or 0) // 3
    n_buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_cells // CELLS_PER_TASK)

    packed = texts.mapInArrow(_cell_blocks(levels, n_buckets, hot), "bucket int, cells binary, classes binary")
    if int(levels.max()) > int(_LEVELS * np.log2(hot + 1)):
        packed = write_and_read(packed, work_path(spark, "cells"))
        frequent = packed.where("bucket is null").mapInArrow(_unpack, "cell bigint, class bigint").distinct()
    else:
        frequent = spark.createDataFrame([], "cell bigint, class bigint")
    shared = packed.where("bucket is not null").groupBy("bucket").applyInArrow(_shared, "cell bigint, class bigint")
    shared = write_and_read(shared.unionByName(frequent).distinct(), work_path(spark, "shared-cells"))

    order = F.xxhash64(F.pmod("cell", F.lit(HUBS)), "class")
    hubs = shared.groupBy("cell").agg(F.min_by("class", order).alias("hub"))
    pairs = (shared.join(hubs, "cell").where("hub != class")
             .select(F.least("hub", "class").alias("a"), F.greatest("hub", "class").alias("b")).distinct())
    classes = profile.join(shared.select("class").distinct(), "class", "left_semi").groupBy("class").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    classes = write_and_read(classes, work_path(spark, "classes"))
    links = _verified(pairs, texts, classes)
    more = _verified(_remaining(shared, connected_components(links), classes), texts, classes)
    groups = connected_components(links.unionByName(more))

    members = profile.join(groups, F.col("class") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "class").alias("component"))
    names = members.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return members.join(names, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the least id of each near-duplicate group, with the columns of ``docs``."""
    groups = near_duplicate_groups(docs, id_col, text_col)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped"))
    return docs.join(dropped, docs[id_col] == F.col("_dropped"), "left_anti")
