"""Vectorised words and word hashes of many texts at once, for use inside Arrow-batched UDFs.

A word is a longest run of bytes other than separators: the six ASCII white-space characters
(0x20 and 0x09 to 0x0D), or a caller's own set of ASCII characters. UTF-8 never uses those bytes
inside another character, so words of the encoded text are the words of the text.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

WINDOW = 5
#: Texts are hashed together in runs of about this many bytes; a longer text is a run of its own.
RUN_BYTES = 1 << 20

#: Bytes whose hashes are summed up at once, and so the length of the tables of powers.
PIECE_BYTES = 1 << 18


def give_back_memory() -> None:
    """Return freed memory to the system. Python workers serve one task after another and would keep their peak."""
    pa.default_memory_pool().release_unused()
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def separator_table(separators: Iterable[int]) -> np.ndarray:
    """For each byte, 1 if it separates words."""
    table = np.zeros(256, np.int8)
    table[list(separators)] = 1
    return table


_SPACE = separator_table([0x20, *range(0x09, 0x0E)])
_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[65:91] = _BYTE[97:123]
_PLACE = _rng.integers(1, 2**63, WINDOW, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS, _INVERSE_POWERS = (np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(PIECE_BYTES - 1, base, np.uint64)]))
                            for base in (_BASE, pow(_BASE, -1, 2**64)))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every input bit over the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def runs(texts: list[bytes], run_bytes: int = RUN_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of neighbouring texts of about ``run_bytes``: the index of the first one, and the texts."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if i > first and size + len(text) > run_bytes:
            yield first, texts[first:i]
            first, size = i, 0
        size += len(text) + 1
    if texts:
        yield first, texts[first:]


def word_hashes(texts: list[bytes], fold_case: bool = False, separators: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words of ``texts`` in order, and where each text's words begin and end.

    Text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``. ``fold_case`` takes A-Z as a-z. ``separators``
    is a table that includes the line feed. A word's hash is a polynomial of its bytes, which is summed up piece by piece,
    so memory for it doesn't grow with the texts.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    edge = np.diff(separators[data], prepend=np.int8(1), append=np.int8(1))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    hashes, values = np.zeros(len(starts), np.uint64), _FOLDED if fold_case else _BYTE
    total = np.zeros(PIECE_BYTES + 1, np.uint64)
    for low in range(0, len(data), PIECE_BYTES):
        piece = data[low : low + PIECE_BYTES]
        np.cumsum(values[piece] * _POWERS[: len(piece)], out=total[1 : len(piece) + 1])
        first, last = np.searchsorted(ends, low, "right"), np.searchsorted(starts, low + len(piece))
        if first == last:
            continue
        begin, end = np.maximum(starts[first:last] - low, 0), np.minimum(ends[first:last] - low, len(piece))
        sums = (total[end] - total[begin]) * _INVERSE_POWERS[begin]
        if starts[first] < low:  # a word that began in an earlier piece
            sums[:1] *= np.uint64(pow(_BASE, low - int(starts[first]), 2**64))
        hashes[first:last] += sums
    offsets = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return mix(hashes), np.searchsorted(starts, offsets)


def window_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each window of five neighbouring words; empty if there are fewer than five."""
    n = len(words) - WINDOW + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    return mix(sum(words[k : k + n] * _PLACE[k] for k in range(WINDOW)))


def shingles(words: np.ndarray) -> np.ndarray:
    """The sorted set of a text's five-word shingles; a shorter text is one shingle, an empty one has none."""
    if 0 < len(words) < WINDOW:
        return mix((words * _PLACE[: len(words)]).sum(keepdims=True) + np.uint64(len(words)))
    return np.unique(window_hashes(words))
