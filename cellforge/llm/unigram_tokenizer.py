"""SentencePiece encoding with a unigram model: the likeliest way to cut a text into pieces, and back.

Pieces lie in a double-array trie over their bytes. For all words of a batch at once, the trie is
walked from every position, then a Viterbi pass picks the best chain of pieces. A space becomes
part of the piece it leads, texts start with one, and characters without a piece fall back to their
bytes, so decoding returns exactly the text that was encoded.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.llm.word_hashes import give_back_memory, runs

MARK = "▁"  # stands for a space in a model file
UNKNOWN_PENALTY = 10.0
#: Words that a task remembers with their pieces before it starts anew.
REMEMBERED_WORDS = 250_000
#: Texts of a batch that are turned into Python objects at a time.
TEXTS_AT_ONCE = 500
#: New words are cut into pieces in runs of about this many bytes; a run takes some hundred times as much memory.
NEW_WORD_BYTES = 1 << 16


@dataclass
class Pieces:
    """A vocabulary: bytes (spaces as such), log score and id of each piece, and the ids of the 256 single bytes."""

    pieces: list[bytes]
    scores: np.ndarray
    ids: np.ndarray
    byte_ids: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Read a SentencePiece model with byte fallback.

        Models made by merging pairs hold the rank of each merge instead of a log probability.
        Word pieces occur about as often as one over their rank, so those scores become ``-ln(rank + 1)``.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        every = range(model.get_piece_size())
        byte_ids = [i for i in every if model.is_byte(i)]
        if len(byte_ids) != 256:
            raise ValueError(f"{model_file} has no pieces for single bytes")
        ids = np.array([i for i in every if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))])
        scores = np.array([model.get_score(int(i)) for i in ids], float)
        if scores.min() < -1000:
            scores = -np.log1p(-scores)
        return cls([model.id_to_piece(int(i)).replace(MARK, " ").encode() for i in ids], scores, ids, np.array(byte_ids))

    @cached_property
    def trie(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Base, check and piece number (or -1) of each state; byte b leads from s to ``base[s] + b + 1``."""
        children: list[dict[int, int]] = [{}]
        number = [-1]
        for n, piece in enumerate(self.pieces):
            node = 0
            for b in piece:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    number.append(-1)
                node = children[node][b]
            number[node] = n
        size = 4 * len(children) + 1024
        base, check, value = [0] * size, [-1] * size, [-1] * size
        # Lone children fill the gaps from the left; families look for room from where the last one was hard to place.
        free, roomy, todo = 257, 257, [(0, 0)]
        check[0] = 0
        for node, state in todo:
            value[state] = number[node]
            if not (codes := sorted(b + 1 for b in children[node])):
                continue
            while check[free] != -1:
                free += 1
            start = at = (free if len(codes) == 1 else max(free, roomy)) - codes[0]
            while any(check[at + c] != -1 for c in codes):
                at += 1
            if at - start > 20:
                roomy = at + codes[0]
            base[state] = at
            for c in codes:
                check[at + c] = state
                todo.append((children[node][c - 1], at + c))
        return tuple(np.array(x, np.int32) for x in (base, check, value))

    @cached_property
    def texts(self) -> dict[int, bytes]:
        """What each id stands for in a text."""
        return dict(zip(self.ids.tolist(), self.pieces)) | {int(i): bytes([b]) for b, i in enumerate(self.byte_ids)}

    @cached_property
    def apart(self) -> bool:
        """Whether no piece has a space after another character, so that no piece reaches across words."""
        return not any(b" " in p.lstrip(b" ") for p in self.pieces)

    @cached_property
    def cuts(self) -> re.Pattern[bytes]:
        """Parts of a text that can be encoded alone: words with their leading spaces, or else the whole text."""
        return re.compile(rb" *[^ ]+| +" if self.apart else rb"(?s).+")


def _matches(vocabulary: Pieces, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of every piece found in ``data``, whose words end with a zero byte each."""
    base, check, value = vocabulary.trie
    at = np.arange(len(data))
    state, reach, found = np.zeros(len(data), np.int32), at, []
    while len(at):
        following = base[state] + data[reach] + 1
        good = (check[following] == state) & (data[reach] > 0)
        at, state, reach = at[good], following[good], reach[good] + 1
        ends = value[state] >= 0
        found.append((at[ends], reach[ends], value[state[ends]]))
        inside = reach < len(data)
        at, state, reach = at[inside], state[inside], reach[inside]
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (at, at, at)


def viterbi(vocabulary: Pieces, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids of all words one after another, and the number of ids of each. No word may hold a zero byte."""
    data = np.frombuffer(b"\0".join(words) + b"\0", np.uint8)
    ends = np.flatnonzero(data == 0)
    starts = np.concatenate([[0], ends[:-1] + 1])
    first, last, piece = _matches(vocabulary, data)
    score = vocabulary.scores[piece]

    # Characters that are no piece by themselves may stand for their bytes.
    char = np.flatnonzero((data & 0xC0 != 0x80) & (data > 0))
    after = char + 1 + (data[char] >= 0xC0) + (data[char] >= 0xE0) + (data[char] >= 0xF0)
    known = np.zeros(len(data) + 5, bool)
    single = np.zeros(len(data), np.int64)
    single[char] = after
    known[first[single[first] == last]] = True
    alone = ~known[char]
    first, last = np.concatenate([first, char[alone]]), np.concatenate([last, after[alone]])
    piece = np.concatenate([piece, np.full(alone.sum(), -1)])
    score = np.concatenate([score, np.full(alone.sum(), vocabulary.scores.min() - UNKNOWN_PENALTY)])

    # All words advance together, one byte at a time: the best chain up to each place where a piece ends.
    word_start = np.repeat(starts, ends - starts + 1)
    depth = last - word_start[first]
    order = np.argsort(depth * len(data) + last, kind="stable")  # of equally likely chains, the one with the shortest last piece
    first, last, piece, score, depth = (x[order] for x in (first, last, piece, score, depth))
    best, back = np.full(len(data), -np.inf), np.zeros(len(data), np.int64)
    best[starts] = 0.0
    bounds = np.flatnonzero(np.diff(depth, prepend=0, append=-1))
    for a, b in zip(bounds[:-1], bounds[1:]):
        total = best[first[a:b]] + score[a:b]
        group = np.flatnonzero(np.diff(last[a:b], prepend=-1))
        most = np.maximum.reduceat(total, group)
        best[last[a:b][group]] = most
        winners = np.flatnonzero(total == np.repeat(most, np.diff(group, append=b - a)))[::-1]
        back[last[a:b][winners]] = a + winners

    at, steps = ends.copy(), []
    word = np.arange(len(words))
    while len(word := word[at[word] > starts[word]]):
        step = back[at[word]]
        steps.append((word, step))
        at[word] = first[step]
    word, step = (np.concatenate(x[::-1]) for x in zip(*steps)) if steps else (word, word)
    order = np.argsort(word, kind="stable")
    word, step = word[order], step[order]

    size = np.where(piece[step] < 0, last[step] - first[step], 1)
    place = np.repeat(first[step] - np.cumsum(size) + size, size) + np.arange(size.sum())
    ids = np.where(np.repeat(piece[step], size) < 0, vocabulary.byte_ids[data[np.minimum(place, len(data) - 1)]],
                   vocabulary.ids[np.repeat(piece[step], size)])
    return ids.astype(np.int32), np.bincount(word, weights=size, minlength=len(words)).astype(np.int64)


class _Numbers(dict):
    """Numbers words in the order in which they are first looked up, and lists the new ones."""

    def __init__(self):
        super().__init__({b"\0": 0})
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts word by word and remembers the pieces of words it has seen.

    A word is known by its bytes without the space that leads it. One without such a space, which
    only follows a zero byte, has a zero byte there instead; zero bytes themselves are word 0.
    """

    def __init__(self, vocabulary: Pieces):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.numbers = _Numbers()
        self.ids = self.vocabulary.byte_ids[:1].astype(np.int32)
        self.sizes = np.ones(1, np.int64)

    def _words(self, text: bytes) -> list[bytes]:
        if not text:
            return []
        if self.vocabulary.apart and b"  " not in text and b"\0" not in text and text[:1] != b" " and text[-1:] != b" ":
            return text.split(b" ")
        parts = re.split(rb"(\0)", b" " + text)
        return [b"\0" if part == b"\0" else w[1:] if w[:1] == b" " else b"\0" + w
                for part in parts if part for w in ([part] if part == b"\0" else self.vocabulary.cuts.findall(part))]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts one after another, and the number of ids of each text. Empty texts have none."""
        if len(self.numbers) > REMEMBERED_WORDS:
            self._forget()
        per_text = [self._words(t) for t in texts]
        bounds = np.cumsum([0, *map(len, per_text)])
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(per_text)), np.int64, bounds[-1])
        if self.numbers.new:
            new = [w[1:] if w[:1] == b"\0" else b" " + w for w in self.numbers.new]
            found = [viterbi(self.vocabulary, run) for _, run in runs(new, NEW_WORD_BYTES)]
            self.ids, self.sizes = (np.concatenate(x) for x in zip((self.ids, self.sizes), *found))
            self.numbers.new = []
        size = self.sizes[number]
        start = (np.cumsum(self.sizes) - self.sizes)[number]
        total = np.concatenate([[0], np.cumsum(size)])
        place = np.repeat(start - total[:-1], size) + np.arange(total[-1])
        return self.ids[place], np.diff(total[bounds])


def decode(vocabulary: Pieces, token_ids: list[int]) -> str:
    """The text of encoded ids: pieces and bytes joined, without the leading space. Unknown ids count as nothing."""
    return b"".join(filter(None, map(vocabulary.texts.get, token_ids)))[1:].decode("utf-8", "replace")


def load_pieces(folder: str | None = None, name: str = "piece_bpe_32k.model") -> Pieces:
    """A vocabulary from ``folder``, by default the one that TOKENIZER_DIR names; its trie is built once, here."""
    vocabulary = Pieces.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    vocabulary.trie, vocabulary.cuts, vocabulary.texts  # kept with the object that goes to the tasks
    return vocabulary


def encode_texts(df: DataFrame, vocabulary: Pieces, text_col: str = "text") -> DataFrame:
    """Add ``token_ids``; null and empty texts have none. All other columns pass through."""
    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(vocabulary)  # goes with the task, as a worker may serve other work afterwards
        for text in texts:
            parts = [pa.array([], pa.list_(pa.int32()))]
            for start in range(0, len(text), TEXTS_AT_ONCE):
                for _, run in runs([t or b"" for t in text.slice(start, TEXTS_AT_ONCE).to_pylist()]):
                    ids, sizes = encoder.encode(run)
                    parts.append(pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), ids))
            yield pa.concat_arrays(parts)
        del encoder
        give_back_memory()

    # Spark would otherwise repeat the encoding in every expression that reads the ids, such as their decoding.
    return df.withColumn("token_ids", encode.asNondeterministic()(F.col(f"`{text_col}`").cast("binary")))


def decode_texts(df: DataFrame, vocabulary: Pieces) -> DataFrame:
    """Add ``decoded``, the text of ``token_ids``; null ids give a null text."""
    @F.arrow_udf("string")
    def text_of(token_ids: pa.Array) -> pa.Array:
        parts = [pa.array([], pa.string())]
        for start in range(0, len(token_ids), TEXTS_AT_ONCE):
            own = token_ids.slice(start, TEXTS_AT_ONCE)
            ids, ends = own.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(own), 0).to_numpy())
            parts.append(pa.array([decode(vocabulary, ids[a:b].tolist()) if known else None
                                   for a, b, known in zip([0, *ends[:-1]], ends, own.is_valid().to_pylist())], pa.string()))
        return pa.concat_arrays(parts)

    return df.withColumn("decoded", text_of("token_ids"))
