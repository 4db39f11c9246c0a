"""Which tokens of two tokenizers cover the same text, and how common each such pair is in a corpus.

Both tokenizers cut a text at byte offsets. Offsets where both cut split it into groups; every token of
one tokenizer is linked with every token of the other in its group. A pair's count is the number of documents
that hold it linked, the evidence from which to carry embeddings or distillation targets over from one
vocabulary to the other.

The first pass over the texts finds the pairs of each task with their counts. The distinct pairs are numbered by
minimal perfect hashes, one for each segment of pairs, so that counts add up as plain vectors, in two steps. The
second pass aligns the texts again and looks their pairs up; the pair kept with each count is compared, as a
perfect hash gives numbers to unknown keys too. The table of counts goes to the tasks in blocks of at most
``PAIRS_AT_ONCE`` pairs, with one pass for each block, so no task holds more of it however many pairs there are.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cellforge.llm.perfect_hash import PerfectHash
from cellforge.llm.word_hashes import runs
from cellforge.session import work_path, write_and_read

#: Pairs of one perfect hash, on average, and of the count table in a task's memory (16 bytes each) at one time.
PAIRS_A_SEGMENT = 1 << 16
PAIRS_AT_ONCE = 1 << 22
#: The first step of adding up counts makes so many vectors of each segment at most.
FIRST_SUMS = 16
#: Parts of texts, and their characters, whose alignment a task remembers before it starts anew.
REMEMBERED_PARTS = 1 << 19
REMEMBERED_CHARS = 1 << 24
#: Parts that are aligned together.
PARTS_AT_ONCE = 1 << 15
#: Pairs that a task gathers before it adds up equal ones.
GATHERED_PAIRS = 1 << 21
#: A pair of token ids as one number: A's id, then so many bits for B's.
ID_BITS = 22

#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space after a character other than white space, with text behind it. Both tokenizers cut there, so the
#: parts of a text are aligned one by one, and equal ones once.
CUT = re.compile(r"(?s)(?<=\S) (?=.)")

#: Texts that are turned into Python objects at once.
TEXTS_AT_ONCE = 256

ALIGNED_TYPE = StructType([*(StructField(n, LongType()) for n in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")),
                           StructField("groups_sha256", StringType())])


def _byte_level_alphabet() -> dict[str, int]:
    """The character that stands for each byte in byte-level vocabularies: itself where printable, else from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class TokenizerPair:
    """The files' contents: a byte-level BPE in JSON (A) and a SentencePiece model (B)."""

    byte_level: str
    pieces: bytes

    @classmethod
    def load(cls, folder: str | None = None, byte_level: str = "byte_bpe_50k.json",
             pieces: str = "piece_bpe_32k.model") -> TokenizerPair:
        """Read both files from ``folder``, by default the one that TOKENIZER_DIR names."""
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, byte_level), encoding="utf-8") as a, open(os.path.join(folder, pieces), "rb") as b:
            return cls(a.read(), b.read())


def _spread(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of ``sizes`` rows: the run of every row, and its place in the run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _sum_equal(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, where = np.unique(keys, return_inverse=True)
    return keys, np.bincount(where, values, len(keys)).astype(np.int64)


def _distinct(values: np.ndarray) -> np.ndarray:
    """Like numpy's unique, which is slower for many numbers."""
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) != 0]


class _Rows:
    """Pairs and their numbers, a run of rows for each part, to which parts are added."""

    def __init__(self):
        self.pair, self.times, self.sizes = (np.empty(0, np.int64) for _ in range(3))

    def add(self, sizes: np.ndarray, pair: np.ndarray, times: np.ndarray) -> None:
        self.sizes = np.concatenate([self.sizes, sizes])
        self.pair, self.times = np.concatenate([self.pair, pair]), np.concatenate([self.times, times])

    def of(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All rows of ``parts``: the index in ``parts``, the pair and its number."""
        run, place = _spread(self.sizes[parts])
        at = (np.cumsum(self.sizes) - self.sizes)[parts][run] + place
        return run, self.pair[at], self.times[at]


class _Numbers(dict):
    """Numbers parts in the order in which they are first asked for."""

    def __init__(self):
        super().__init__()
        self.new: list[str] = []

    def __missing__(self, part: str) -> int:
        self.new.append(part)
        self[part] = number = len(self)
        return number


class Aligner:
    """Aligns texts part by part and remembers the parts. Lives as long as a task."""

    def __init__(self, files: TokenizerPair):
        model, alphabet = json.loads(files.byte_level)["model"], _byte_level_alphabet()
        ranks = {bytes(alphabet[c] for c in token): i for token, i in model["vocab"].items() if set(token) <= alphabet.keys()}
        merged = [model["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids must follow the order of the merges")
        # Special tokens are no ordinary text, so they are left out.
        special = {t["content"].encode() for t in json.loads(files.byte_level).get("added_tokens", [])}
        ranks = {token: i for token, i in ranks.items() if token not in special}
        self.a = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=files.pieces)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.a_sizes, self.b_sizes = (np.array(list(map(len, t)), np.int64) for t in (self.a_bytes, self.b_bytes))
        # Every id as text with each sign that may follow it: A's with a comma or bar, then B's with a comma or semicolon.
        self.signed = pa.array([b"%d%s" % (i, sign) for n, end in ((len(self.a_bytes), b"|"), (len(self.b_bytes), b";"))
                                for i in range(n) for sign in (b",", end)])
        self.forget()

    def forget(self) -> None:
        self.known = _Numbers()
        self.chars = 0
        self.texts: list[bytes] = []
        self.totals = np.empty((0, 5), np.int64)  # n_a, n_b, n_groups, n_links, whether bytes differ
        self.pairs = _Rows()  # the distinct pairs of a part, and how often it links them

    def _align(self, parts: list[str]) -> None:
        """Learn new parts. Each stands for a space and its text."""
        ids_a, ids_b, sizes = self._encode(parts)
        ends_a, ends_b, ends = np.cumsum(self.a_sizes[ids_a]), np.cumsum(self.b_sizes[ids_b]), np.cumsum(sizes)
        n_a, n_b = (np.diff(np.searchsorted(e, ends, "right"), prepend=0) * (sizes > 0) for e in (ends_a, ends_b))
        differ = sizes == 0
        both = np.intersect1d(ends_a, ends_b)  # parts end here too, so no group reaches over two of them
        group_a, group_b = np.searchsorted(both, ends_a), np.searchsorted(both, ends_b)
        part_of_group = np.zeros(len(both), np.int64)
        part_of_group[group_a] = np.repeat(np.arange(len(parts)), n_a)
        links = np.bincount(group_a, minlength=len(both)) * np.bincount(group_b, minlength=len(both))

        # A group's distinct tokens with their numbers, so that long runs of one token don't make all their pairs.
        (key_a, times_a), (key_b, times_b) = (np.unique(group << ID_BITS | ids, return_counts=True)
                                              for group, ids in ((group_a, ids_a), (group_b, ids_b)))
        first = np.searchsorted(key_b >> ID_BITS, np.arange(len(both) + 1))
        row, place = _spread(np.diff(first)[key_a >> ID_BITS])
        other, low = first[key_a[row] >> ID_BITS] + place, (1 << ID_BITS) - 1
        pair = part_of_group[key_a[row] >> ID_BITS] << 2 * ID_BITS | (key_a[row] & low) << ID_BITS | key_b[other] & low
        pair, times = _sum_equal(pair, times_a[row] * times_b[other])
        self.pairs.add(np.bincount(pair >> 2 * ID_BITS, minlength=len(parts)), pair & (1 << 2 * ID_BITS) - 1, times)
        per_part = lambda x: np.bincount(part_of_group, x, len(parts)).astype(np.int64)
        self.totals = np.concatenate([self.totals, np.stack(
            [n_a, n_b, per_part(np.ones(len(both))), per_part(links), differ], axis=1)])
        self.texts += self._written(ids_a, group_a, ids_b, group_b, part_of_group, len(parts))

    def _encode(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of A and B for all parts one after another, and each part's bytes: 0 and no ids if a tokenizer changes them.

        Parts are encoded as one text, which gives the same ids, unless that doesn't come back byte by byte or a part
        ends in white space, which may go together with the next part's space.
        """
        if len(parts) > 1 and any(p[-1].isspace() for p in parts):
            alone = np.array([p[-1].isspace() for p in parts])
            return self._one_by_one(parts, alone)
        text = " ".join(parts)
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        if b"".join(map(self.a_bytes.__getitem__, a)) == b"".join(map(self.b_bytes.__getitem__, b)) == b" " + text.encode():
            return np.array(a, np.int64), np.array(b, np.int64), np.array([len(p.encode()) + 1 for p in parts], np.int64)
        if len(parts) == 1:
            return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)
        half = len(parts) // 2
        return tuple(np.concatenate(x) for x in zip(self._encode(parts[:half]), self._encode(parts[half:])))

    def _one_by_one(self, parts: list[str], alone: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode the parts that are ``alone`` by themselves, and the stretches between them together."""
        bounds = np.unique(np.concatenate([[0, len(parts)], np.flatnonzero(alone), np.flatnonzero(alone) + 1])).tolist()
        return tuple(np.concatenate(x) for x in zip(*(self._encode(parts[i:j]) for i, j in zip(bounds, bounds[1:]))))

    def _written(self, ids_a, group_a, ids_b, group_b, part_of_group, n_parts: int) -> list[bytes]:
        """The groups of each part as text: ids of A, a bar, ids of B; groups end with a semicolon."""
        last = lambda group: np.diff(group, append=-1) != 0
        # A token's place: after all tokens of earlier groups, and for B after those of A in its own.
        place_a = np.arange(len(ids_a)) + np.searchsorted(group_b, group_a)
        place_b = np.arange(len(ids_b)) + np.searchsorted(group_a, group_b, "right")
        sign = np.empty(len(ids_a) + len(ids_b), np.int64)
        sign[place_a], sign[place_b] = 2 * ids_a + last(group_a), 2 * (len(self.a_bytes) + ids_b) + last(group_b)
        written = self.signed.take(pa.array(sign))
        _, offsets, data = written.buffers()
        data, offsets = data.to_pybytes() if data else b"", np.frombuffer(offsets, np.int32)
        n_tokens = np.bincount(part_of_group[group_a], minlength=n_parts) + np.bincount(part_of_group[group_b], minlength=n_parts)
        bounds = offsets[np.concatenate([[0], np.cumsum(n_tokens)])].tolist()
        return [data[i:j] for i, j in zip(bounds, bounds[1:])]

    def parts(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all texts' parts, one text after another, and how many parts each text has."""
        if len(self.known) > REMEMBERED_PARTS or self.chars > REMEMBERED_CHARS:
            self.forget()
        cut = [CUT.split(t) if t else [] for t in texts]
        sizes = np.fromiter(map(len, cut), np.int64, len(cut))
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(cut)), np.int64, sizes.sum())
        new, self.known.new = self.known.new, []
        self.chars += sum(map(len, new))
        for start in range(0, len(new), PARTS_AT_ONCE):
            self._align(new[start : start + PARTS_AT_ONCE])
        return numbers, sizes

    def linked_pairs(self, texts: list[str]) -> np.ndarray:
        """The distinct pairs of each text, all texts together. ``texts``: at most 2 ** 20."""
        parts, sizes = self.parts(texts)
        text = np.repeat(np.arange(len(texts)), sizes)
        whole = ~_any(text, self.totals[parts, 4], len(texts))[text]
        seen = _distinct(text[whole] * len(self.totals) + parts[whole])
        row, pair, _ = self.pairs.of(seen % len(self.totals) if len(seen) else seen)
        return _distinct((seen // max(1, len(self.totals)))[row] << 2 * ID_BITS | pair) & (1 << 2 * ID_BITS) - 1


def _any(group: np.ndarray, values: np.ndarray, groups: int) -> np.ndarray:
    return np.bincount(group, values, groups) > 0


def _task_counts(files: Broadcast):
    """Pairs of a task's documents, each with the number of documents that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = Aligner(files.value), TaskContext.get().partitionId()
        batch_of = lambda pair, n: pa.record_batch([pair, n, np.full(len(n), task)], ["pair", "n", "task"])
        pairs, sums, found, size = np.empty(0, np.int64), np.empty(0, np.int64), [], 0

        def summed():
            new = np.concatenate([pairs[:0], *found])
            return _sum_equal(np.concatenate([pairs, new]), np.concatenate([sums, np.ones(len(new), np.int64)]))

        for batch in batches:
            for texts in _text_runs(batch.column(0)):
                found.append(aligner.linked_pairs(texts))
                size += len(found[-1])
                if size > GATHERED_PAIRS:
                    pairs, sums = summed()
                    found, size = [], 0
                if len(pairs) > GATHERED_PAIRS:
                    yield batch_of(pairs, sums)
                    pairs, sums = pairs[:0], sums[:0]
        yield batch_of(*summed())
    return count


def _text_runs(column: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(column), TEXTS_AT_ONCE):
        for _, run in runs([t or b"" for t in column.slice(start, TEXTS_AT_ONCE).cast(pa.binary()).to_pylist()]):
            yield [t.decode("utf-8", "replace") for t in run]


def _number_pairs(group: pa.Table) -> pa.Table:
    """One segment's pairs: their perfect hash, and the pairs in the order of their numbers."""
    pairs = group["pair"].to_numpy()
    hashed, ordered = PerfectHash.build(pairs.view(np.uint64)), np.empty(len(pairs), np.int64)
    ordered[hashed.numbers(pairs.view(np.uint64))] = pairs
    return pa.table({"segment": group["segment"][:1], "hash": [pickle.dumps(hashed)], "pairs": [ordered.tobytes()]})


def _first_sums(group: pa.Table) -> pa.Table:
    """Some tasks' counts of one segment as one vector. The segment's hash is in one of the rows."""
    hashed = pickle.loads(group["hash"].drop_null()[0].as_py())
    rows = group.filter(pc.is_valid(group["pair"]))
    counts = np.zeros(len(hashed), np.int64)
    np.add.at(counts, hashed.numbers(rows["pair"].to_numpy().view(np.uint64)), rows["n"].to_numpy())
    return pa.table({"segment": group["segment"][:1], "counts": [counts.tobytes()]})


def _last_sums(group: pa.Table) -> pa.Table:
    counts = sum(np.frombuffer(c.as_py(), np.int64) for c in group["counts"])
    return pa.table({"segment": group["segment"][:1], "counts": [counts.tobytes()]})


def _segment(a, b, segments: int):
    """The segment of a pair, for numbers and for columns."""
    return (a * 1000003 + b) % segments


def count_table(docs: DataFrame, files: Broadcast, text_col: str = "text") -> tuple[DataFrame, int]:
    """The counts of all linked pairs, and the number of segments that the pairs are dealt to.

    A row for each segment that has pairs: ``segment``, its perfect ``hash``, and the vectors ``pairs`` and
    ``counts`` in the hash's order.
    """
    spark = docs.sparkSession
    partial = write_and_read(docs.select(F.col(f"`{text_col}`").cast("string")).mapInArrow(
        _task_counts(files), "pair bigint, n bigint, task bigint"), work_path(spark, "task-pairs"))
    distinct = write_and_read(partial.select("pair").distinct(), work_path(spark, "pairs"))
    segments = 1 + distinct.count() // PAIRS_A_SEGMENT
    segment = _segment(F.shiftright("pair", ID_BITS), F.col("pair").bitwiseAND((1 << ID_BITS) - 1), segments).alias("segment")
    numbered = write_and_read(distinct.select("pair", segment).groupBy("segment").applyInArrow(
        _number_pairs, "segment bigint, hash binary, pairs binary"), work_path(spark, "pair-hashes"))
    every_part = F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(FIRST_SUMS - 1).cast("bigint"))).alias("part")
    rows = partial.select(segment, (F.col("task") % FIRST_SUMS).alias("part"), "pair", "n").unionByName(
        numbered.select("segment", every_part, "hash"), allowMissingColumns=True)
    counts = (rows.groupBy("segment", "part").applyInArrow(_first_sums, "segment bigint, counts binary")
              .groupBy("segment").applyInArrow(_last_sums, "segment bigint, counts binary"))
    return write_and_read(numbered.join(counts, "segment"), work_path(spark, "pair-counts")), segments


def pair_counts(table: DataFrame) -> DataFrame:
    """A count table as plain rows: token ids ``a`` and ``b``, and ``n_docs``."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pairs, counts in zip(batch["pairs"], batch["counts"]):
                pair = np.frombuffer(pairs.as_py(), np.int64)
                yield pa.record_batch([pair >> ID_BITS, pair & (1 << ID_BITS) - 1, np.frombuffer(counts.as_py(), np.int64)],
                                      ["a", "b", "n_docs"])

    return table.select("pairs", "counts").mapInArrow(unpack, "a bigint, b bigint, n_docs bigint")


class _Counts:
    """A block of the count table in a task's memory, and the highest count of each id of A."""

    def __init__(self, rows: list, segments: int, highest: np.ndarray):
        self.segments, self.highest = segments, highest
        self.parts = {s: (pickle.loads(h), np.frombuffer(p, np.int64), np.frombuffer(c, np.int64)) for s, h, p, c in rows}

    def of(self, pairs: np.ndarray) -> np.ndarray:
        """Counts of ``pairs``; 0 for those of other blocks."""
        out = np.zeros(len(pairs), np.int64)
        segment = _segment(pairs >> ID_BITS, pairs & (1 << ID_BITS) - 1, self.segments)
        order = np.argsort(segment, kind="stable")
        for own in np.split(order, np.flatnonzero(np.diff(segment[order])) + 1):
            if len(own) and segment[own[0]] in self.parts:
                hashed, known, counts = self.parts[segment[own[0]]]
                number = hashed.numbers(pairs[own].view(np.uint64))
                same = (number >= 0) & (known[number] == pairs[own])
                out[own[same]] = counts[number[same]]
        return out


def _look_up(files: Broadcast, block: Broadcast):
    """A UDF that aligns texts and adds up the counts of their links."""
    @F.arrow_udf(ALIGNED_TYPE)
    def look_up(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        aligner, counts = Aligner(files.value), _Counts(*block.value)
        known, sums = None, np.empty((0, 2), np.int64)  # of each part: links with the highest count, sum of counts
        for column in columns:
            found = []
            for texts in _text_runs(column):
                parts, sizes = aligner.parts(texts)
                if known is not aligner.known:
                    known, sums = aligner.known, sums[:0]
                row, pair, times = aligner.pairs.of(np.arange(len(sums), len(known)))
                count, n = counts.of(pair), len(known) - len(sums)
                best = (count > 0) & (count == counts.highest[pair >> ID_BITS])
                sums = np.concatenate([sums, np.stack([np.bincount(row, x, n).astype(np.int64) for x in (times * best, times * count)], 1)])
                text = np.repeat(np.arange(len(texts)), sizes)
                whole = ~_any(text, aligner.totals[parts, 4], len(texts))
                per_part = np.concatenate([aligner.totals[:, :4], sums], axis=1)
                before = np.concatenate([np.zeros((1, 6), np.int64), np.cumsum(per_part[parts], axis=0)])
                bounds = np.cumsum([0, *sizes])
                digests = [hashlib.sha256(b"".join(map(aligner.texts.__getitem__, parts[i:j].tolist()))[:-1]).hexdigest()
                           if ok and j > i else "" for i, j, ok in zip(bounds, bounds[1:], whole)]
                totals = (before[bounds[1:]] - before[bounds[:-1]]) * whole[:, None]
                found.append(pa.StructArray.from_arrays([*map(pa.array, totals.T), pa.array(digests, pa.string())],
                                                        fields=list(to_arrow_type(ALIGNED_TYPE))))
            yield pa.concat_arrays(found) if found else pa.array([], to_arrow_type(ALIGNED_TYPE))
    return look_up


def align_documents(docs: DataFrame, files: TokenizerPair, text_col: str = "text") -> DataFrame:
    """Add ``alignment``, a struct of what both tokenizers make of a text.

    It holds the numbers of tokens, groups and links, ``n_best`` links whose pair has the highest count that any
    pair of its A token has, the sum of all links' counts, and the SHA-256 of the groups written as ids. Texts that
    are null or empty, and those that either tokenizer doesn't give back byte by byte, have no tokens: zeros and an
    empty digest. Such texts don't count for pairs either. Other columns pass through; one named ``alignment`` is replaced.
    """
    spark = docs.sparkSession
    shipped = spark.sparkContext.broadcast(files)
    table, segments = count_table(docs, shipped, text_col)
    highest = pair_counts(table).groupBy("a").agg(F.max("n_docs").alias("n")).toPandas()  # a row for each id of A at most
    dense = np.zeros(int(highest["a"].max() if len(highest) else 0) + 1, np.int64)
    dense[highest["a"]] = highest["n"]
    at_once = PAIRS_AT_ONCE // PAIRS_A_SEGMENT
    for first in range(0, segments, at_once):
        rows = table.where(F.col("segment").between(first, first + at_once - 1)).select("segment", "hash", "pairs", "counts").collect()
        block = spark.sparkContext.broadcast(([tuple(r) for r in rows], segments, dense))
        found = docs.withColumn("_found" if first else "alignment", _look_up(shipped, block)(F.col(f"`{text_col}`").cast("string")))
        if first:
            add = lambda name: (F.col(f"alignment.{name}") + F.col(f"_found.{name}"))
            found = found.withColumn("alignment", F.col("alignment").withField("n_best", add("n_best"))
                                     .withField("count_sum", add("count_sum"))).drop("_found")
        docs = write_and_read(found, work_path(spark, "alignments")) if segments > at_once else found
    return docs
