"""Benchmark texts inside training documents: the longest verbatim matches, and documents without them.

Documents are read in shards that fit a task. Each shard gets a suffix array over its words, in which every suffix of the
benchmark items is found by binary search, one word after another, so all places that hold it lie side by side. A
window of ten item words that occurs in a document marks its words there as hit.

Words are runs of ASCII letters and digits and of all characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cellforge.llm.word_hashes import runs, separator_table, word_hashes
from cellforge.session import work_path, write_and_read

#: Item words that count as a match where they occur in a row; a shorter item counts as a whole.
WINDOW = 10
#: Words of a shard; a longer text is a shard of its own.
SHARD_WORDS = 1 << 20
#: Bytes of benchmark text that are searched for at once, and so held by every task. More takes several passes.
BENCHMARK_BYTES = 1 << 26

SEPARATORS = separator_table([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
SEPARATORS[0x41:0x5B] = 0  # A-Z, as they are folded

MATCH = StructType([StructField("item_id", StringType()), *(StructField(n, LongType()) for n in ("n_words", "item_word", "document_word"))])
OVERLAP = StructType([
    StructField("n_words", LongType()),
    StructField("hit_starts", ArrayType(LongType())), StructField("hit_ends", ArrayType(LongType())),
    StructField("item_ids", ArrayType(StringType())), StructField("longest", MATCH)])


def suffix_array(words: np.ndarray) -> np.ndarray:
    """Positions of all words other than 0, in the order of the suffixes that begin there.

    ``words``: numbers, 0 for a word that nothing is compared with; suffixes are in order up to their first 0. Sorts by
    one word, then by twice as many in each round, where only suffixes go on that are still equal.
    """
    n = len(words)
    order = np.flatnonzero(words)
    order = order[np.argsort(words[order], kind="stable")]
    if not len(order):
        return order
    zeros = np.flatnonzero(np.append(words, 0) == 0)
    rank = np.zeros(2 * n + 1, np.int64)
    starts = np.flatnonzero(np.diff(words[order], prepend=0))
    rank[order] = np.repeat(starts, np.diff(starts, append=len(order))) + 1
    tied, width = np.arange(len(order)), 1
    while True:
        own = order[tied]
        group = rank[own]
        first = np.diff(group, prepend=0) != 0
        alone = first & np.append(first[1:], True)
        open_ = ~alone & (zeros[np.searchsorted(zeros, own)] - own >= width)
        tied, own, group = tied[open_], own[open_], group[open_]
        if not len(tied):
            return order
        key = group * (n + 2) + rank[np.minimum(own + width, 2 * n)]
        by_key = np.argsort(key)
        order[tied], key = own[by_key], key[by_key]
        new = np.diff(key, prepend=-1) != 0
        rank[order[tied]] = (tied + 1)[np.maximum.accumulate(np.where(new, np.arange(len(tied)), 0))]
        width *= 2


def narrow(order: np.ndarray, words: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray):
    """The parts of the ranges ``low`` to ``high`` of a suffix array whose suffixes have ``wanted`` at ``depth``."""
    def bound(value: np.ndarray) -> np.ndarray:
        a, b = low.copy(), high.copy()
        searching = np.flatnonzero(a < b)
        while len(searching):
            middle = (a[searching] + b[searching]) >> 1
            less = words[order[middle] + depth] < value[searching]
            a[searching[less]] = middle[less] + 1
            b[searching[~less]] = middle[~less]
            searching = searching[a[searching] < b[searching]]
        return a
    return bound(wanted), bound(wanted + 1)


class Benchmark:
    """The words of all items, and where windows begin."""

    def __init__(self, items: list[tuple[str | None, str | None]]):
        self.ids = [i for i, _ in items]
        hashes, bounds = word_hashes([(t or "").encode() for _, t in items], True, SEPARATORS)
        self.vocabulary = np.unique(hashes)
        sizes = np.diff(bounds)
        self.item = np.repeat(np.arange(len(items)), sizes)
        self.place = np.arange(len(hashes)) - bounds[self.item]
        #: Word numbers from 1 on, with a 0 after each item.
        self.words = np.zeros(len(hashes) + len(items), np.int64)
        at = np.arange(len(hashes)) + self.item
        self.words[at] = np.searchsorted(self.vocabulary, hashes) + 1
        rest = sizes[self.item] - self.place
        begins = (rest >= WINDOW) | (self.place == 0)
        self.starts, self.need = at[begins], np.minimum(rest, WINDOW)[begins]
        self.item, self.place = self.item[begins], self.place[begins]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Word numbers of document words, 0 for words that no item has."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _rows_of(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` to before its ``high``, with the index of the range."""
    size = high - low
    run = np.repeat(np.arange(len(size)), size)
    return run, np.arange(len(run)) - (np.cumsum(size) - size)[run] + low[run]


def search(benchmark: Benchmark, hashes: np.ndarray, bounds: np.ndarray) -> dict[str, list]:
    """What each text of a shard shares with the benchmark; the columns of ``OVERLAP``."""
    n_texts, sizes = len(bounds) - 1, np.diff(bounds)
    text = np.repeat(np.arange(n_texts), sizes)
    words = np.zeros(len(hashes) + n_texts + 1, np.int64)  # a 0 after each text
    words[np.arange(len(hashes)) + text] = benchmark.numbers(hashes)
    offsets = bounds[:-1] + np.arange(n_texts)
    order = suffix_array(words)

    # Each place's longest match, and the class of items whose windows begin there.
    longest, source = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
    text_item = [np.empty(0, np.int64)]
    query = np.arange(len(benchmark.starts))
    low, high, depth = np.zeros(len(query), np.int64), np.full(len(query), len(order)), 0
    while len(query):
        low, high = narrow(order, words, low, high, depth, benchmark.words[benchmark.starts[query] + depth])
        depth += 1
        found = low < high
        query, low, high = query[found], low[found], high[found]
        counts = benchmark.need[query] <= depth
        _, one = np.unique(low[counts], return_index=True)  # equal suffixes have equal ranges
        run, at = _rows_of(low[counts][one], high[counts][one])
        longest[order[at]], source[order[at]] = depth, query[counts][one][run]
        ends_here = np.flatnonzero(benchmark.need[query] == depth)
        if len(ends_here):
            text_item.append(_texts_with_items(order, offsets, low[ends_here], high[ends_here], benchmark.item[query[ends_here]], len(benchmark.ids)))
        goes_on = benchmark.words[benchmark.starts[query] + depth] > 0
        query, low, high = query[goes_on], low[goes_on], high[goes_on]
    pairs = np.unique(np.concatenate(text_item))
    return _described(benchmark, words, offsets, sizes, longest, source, pairs)


def _texts_with_items(order, offsets, low, high, item, n_items) -> np.ndarray:
    """Distinct pairs of a text and an item, as text * n_items + item. Places of a range are read once, however many items have it."""
    ranges, member = np.unique(low, return_inverse=True)
    first = np.zeros(len(ranges), np.int64)
    first[member] = np.arange(len(low))
    run, at = _rows_of(low[first], high[first])
    text = np.searchsorted(offsets, order[at], "right") - 1
    seen = np.unique(text * len(ranges) + run)  # a text and a range
    members = np.unique(member * n_items + item)
    bound = np.searchsorted(members // n_items, np.arange(len(ranges) + 1))
    row, at = _rows_of(bound[seen % len(ranges)], bound[seen % len(ranges) + 1])
    return np.unique((seen // len(ranges))[row] * n_items + members[at] % n_items)


def _described(benchmark, words, offsets, sizes, longest, source, pairs) -> dict[str, list]:
    place = np.flatnonzero(longest)
    change = np.bincount(place, minlength=len(words) + 1) - np.bincount(place + longest[place], minlength=len(words) + 1)
    edge = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=np.int8(0))
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)  # a match ends with its text at the latest
    hit_text = np.searchsorted(offsets, starts, "right") - 1
    lists = lambda values, text: np.split(values, np.searchsorted(text, np.arange(1, len(sizes))))
    text = np.searchsorted(offsets, place, "right") - 1
    best = np.full(len(sizes), -1)
    ranked = np.lexsort((-place, longest[place], text))  # the longest match of a text comes last, the first of equal ones
    best[text[ranked]] = place[ranked]
    match = [None if p < 0 else {"item_id": benchmark.ids[benchmark.item[source[p]]], "n_words": int(longest[p]),
                                 "item_word": int(benchmark.place[source[p]]), "document_word": int(p - o)} for p, o in zip(best, offsets)]
    n_items = max(1, len(benchmark.ids))
    items = [sorted({benchmark.ids[i] for i in own.tolist() if benchmark.ids[i] is not None}) for own in lists(pairs % n_items, pairs // n_items)]
    return {"n_words": sizes, "hit_starts": lists(starts - offsets[hit_text], hit_text), "hit_ends": lists(ends - offsets[hit_text], hit_text),
            "item_ids": items, "longest": match}


def _shards(texts: list[bytes]):
    """Word hashes of neighbouring texts, up to a shard's words, and the texts' bounds."""
    held, size = [], 0
    for _, run in runs(texts):
        hashes, bounds = word_hashes(run, True, SEPARATORS)
        if held and size + len(hashes) > SHARD_WORDS:
            yield _joined(held)
            held, size = [], 0
        held.append((hashes, bounds))
        size += len(hashes)
    if held:
        yield _joined(held)


def _joined(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate([h for h, _ in held]), np.cumsum(np.concatenate([[0], *(np.diff(b) for _, b in held)]))


def _search_udf(shipped: Broadcast):
    kind = to_arrow_type(OVERLAP)

    @F.arrow_udf(OVERLAP)
    def overlap(text: pa.Array) -> pa.Array:
        parts = [pa.array([], kind)]
        for hashes, bounds in _shards([t or b"" for t in text.to_pylist()]):
            found = search(shipped.value, hashes, bounds)
            parts.append(pa.StructArray.from_arrays([pa.array(found[f.name], f.type) for f in kind], fields=list(kind)))
        return pa.concat_arrays(parts)
    return overlap


def find_overlaps(documents: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``overlap``, a struct of what a document shares with the benchmark, which has ``item_id`` and ``text``.

    It holds the document's number of words; the stretches of hit words, from ``hit_starts`` to before ``hit_ends``; the
    distinct ids, as sorted strings, of items with a window in it; and the longest verbatim match with its places, the first
    of equal ones, null if there is none. Null texts have no words. Items without an id make hits but aren't listed. A
    benchmark beyond ``BENCHMARK_BYTES`` is searched for in parts, with one pass over the documents for each.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // BENCHMARK_BYTES
    for part in range(parts):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        shipped = spark.sparkContext.broadcast(Benchmark([tuple(r) for r in own]))
        found = documents.withColumn("_more" if part else "overlap", _search_udf(shipped)(F.col(f"`{text_col}`").cast("binary")))
        if part:
            found = found.withColumn("overlap", _merged(F.col("overlap"), F.col("_more"))).drop("_more")
        documents = write_and_read(found, work_path(spark, "overlaps")) if parts > 1 else found
    return documents


def _merged(a, b):
    """Both parts' findings: stretches that overlap become one."""
    stretches = F.array_sort(F.concat(*(F.arrays_zip(x["hit_starts"].alias("start"), x["hit_ends"].alias("end")) for x in (a, b))))
    last = lambda done: F.element_at(done, -1)
    joined = lambda done, s: F.concat(F.slice(done, 1, F.size(done) - 1), F.array(
        F.struct(last(done)["start"].alias("start"), F.greatest(last(done)["end"], s["end"]).alias("end"))))
    hits = F.aggregate(stretches, F.slice(stretches, 1, 0), lambda done, s: F.when(
        (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= s["start"]), joined(done, s)).otherwise(F.concat(done, F.array(s))))
    better = b["longest"]["n_words"] > F.coalesce(a["longest"]["n_words"], F.lit(0))
    return F.struct(a["n_words"].alias("n_words"), hits["start"].alias("hit_starts"), hits["end"].alias("hit_ends"),
                    F.array_sort(F.array_union(a["item_ids"], b["item_ids"])).alias("item_ids"),
                    F.when(better, b["longest"]).otherwise(a["longest"]).alias("longest"))


def hit_words(overlap: str = "overlap"):
    """The number of words within the hit stretches of an ``overlap`` column."""
    sizes = F.zip_with(f"{overlap}.hit_starts", f"{overlap}.hit_ends", lambda a, b: b - a)
    return F.aggregate(sizes, F.lit(0).cast("bigint"), lambda total, size: total + size)


def remove_overlapping(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no window of any item, with the columns they came with."""
    packed = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"), F.col("text"))
    clean = find_overlaps(packed, benchmark).where(F.size("overlap.hit_starts") == 0)
    return clean.select("document.*")
