"""Boosted trees and random forests from gradient histograms, many fits at a time.

Features are binned once. To split the nodes of a tree's level, it is enough to know for each node, feature and bin
the number of rows and the sum of their residuals. One Spark job adds these up over all rows for the current level of every
fit of a search, so a grid of models takes as many jobs as its largest model. What a row has been predicted so far is
written to shared storage every few rounds, from where a lost executor's work goes on.

Most tables of design rows are small. Up to ``BYTES_IN_A_TASK`` of binned rows go to all tasks, and each task grows whole
models by the same steps; there, only the smaller child of a split node is added up, as the other one is what it leaves of
the parent. Residuals are added up as whole numbers, so both ways give the same trees, and so does any number of partitions.
"""

from __future__ import annotations

import base64
import heapq
import pickle
import zlib
from collections.abc import Generator, Iterator
from dataclasses import dataclass, field, replace
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellforge.session import work_path, write_and_read

BINS = 64
#: Binned rows of at most this size in all are sent to the tasks; a row has a byte for each feature and ``ROW_BYTES`` more.
BYTES_IN_A_TASK = 1 << 26
ROW_BYTES = 32
#: Feature values that are packed or added up together, and cells of the histograms in memory together.
VALUES_AT_ONCE = 1 << 20
#: Rows that are added up at a time, so that they stay in the processor's cache, and nodes whose splits are compared at a time.
ROWS_AT_ONCE = 1 << 15
NODES_AT_ONCE = 8
#: Nodes of fewer rows are split by sorting these, many at a time, larger ones by histograms.
FEW_ROWS = 64
NODES_SORTED = 512
#: Nodes have lists of their own rows while there are so many rows for each, of which so many are added up together.
ROWS_LISTED = 1000
LISTED_AT_ONCE = 1 << 16
#: Open nodes up to which a level's histograms are kept for the next one.
NODES_KEPT = 512
#: Fits that grow at the same time where rows stay distributed.
FITS_AT_ONCE = 64
#: Rounds after which predictions are written to storage.
ROUNDS_STORED = 10
MAX_DEPTH = 30


@dataclass(frozen=True)
class TreeFit:
    """One model to grow: a boosted one, or a forest whose trees see bootstrap samples.

    A forest may be grown in parts, which begin with tree number ``first``. Rows of fold ``holdout`` and those whose draw isn't below ``share`` are left out. ``scored_after`` are the numbers of
    trees after which the model is scored on the rows it was fitted on and on the fold it wasn't. ``limits`` are pairs
    of a depth and a ``min_split``: trees are then scored as if they had been grown to these, tighter ones, which changes where
    a forest's trees end but no split above.
    """

    rounds: int = 100
    rate: float = 0.1
    depth: int = 6
    leaves: int | None = None
    subsample: float = 1.0
    min_leaf: int = 1
    min_split: int = 2
    forest: bool = False
    seed: int = 42
    first: int = 0
    holdout: int | None = None
    share: float = 1.0
    scored_after: tuple[int, ...] = ()
    limits: tuple[tuple[int, int], ...] = ()


@dataclass
class Tree:
    """Nodes in arrays. Inner nodes send rows with a bin above ``bin`` to ``left + 1``, others to ``left``."""

    feature: np.ndarray
    bin: np.ndarray
    left: np.ndarray
    value: np.ndarray
    gain: np.ndarray
    n: np.ndarray

    @classmethod
    def leaf(cls, value: float) -> Tree:
        return cls(np.full(1, -1, np.int16), np.zeros(1, np.int16), np.zeros(1, np.int32), np.full(1, value), np.zeros(1), np.zeros(1))

    def nodes(self, codes: np.ndarray, depth: int = MAX_DEPTH, min_split: int = 0) -> np.ndarray:
        """The leaf of each row, or the node where it stops within the limits."""
        node, rows = np.zeros(len(codes), np.int64), np.arange(len(codes))
        while len(rows) and depth:
            at = node[rows]
            inner = (self.feature[at] >= 0) & (self.n[at] >= min_split)
            rows, at, depth = rows[inner], at[inner], depth - 1
            node[rows] = self.left[at] + (codes[rows, self.feature[at]] > self.bin[at])
        return node

    def values_within(self, depth: int = MAX_DEPTH, min_split: int = 0) -> np.ndarray:
        """For each node the value of the one where its rows stop within the limits."""
        values, stopped, at = self.value.copy(), np.zeros(len(self.value), bool), np.zeros(1, np.int64)
        while len(at := at[self.feature[at] >= 0]):
            stop = stopped[at] | (self.n[at] < min_split) | (depth <= 0)
            for child in (self.left[at], self.left[at] + 1):
                values[child[stop]], stopped[child[stop]] = values[at[stop]], True
            at, depth = np.concatenate([self.left[at], self.left[at] + 1]), depth - 1
        return values

    def split(self, at: np.ndarray, found: Splits, scale: float) -> np.ndarray:
        """Give nodes ``at`` two children each and return these."""
        first = len(self.feature) + 2 * np.arange(len(at))
        self.feature[at], self.bin[at], self.left[at], self.gain[at], self.n[at] = found.feature, found.bin, first, found.gain, found.n
        values = np.stack([found.left_sum / found.left_n, (found.sum - found.left_sum) / (found.n - found.left_n)], 1).ravel() / scale
        grown = Tree(*(np.repeat(a, 2 * len(at)) for a in (t[:1] for t in _astuple(Tree.leaf(0.0)))))
        grown.value = values
        self.feature, self.bin, self.left, self.value, self.gain, self.n = (np.concatenate(x) for x in zip(_astuple(self), _astuple(grown)))
        return (first[:, None] + [0, 1]).ravel()

    def best_first(self, leaves: int) -> Tree:
        """The tree that splits the leaf with the largest gain until it has ``leaves`` of them."""
        order, waiting, place = [], [(-self.gain[0], 0)], {0: 0}
        kept = Tree.leaf(self.value[0])
        columns = [[x[0]] for x in _astuple(kept)]
        while waiting and len(order) < leaves - 1:
            _, node = heapq.heappop(waiting)
            if self.feature[node] < 0:
                continue
            order.append(node)
            at, first = place[node], len(columns[0])
            for column, value in zip(columns, (self.feature[node], self.bin[node], first, self.value[node], self.gain[node], self.n[node])):
                column[at] = value
            for child in (self.left[node], self.left[node] + 1):
                place[child] = len(columns[0])
                for column, value in zip(columns, (-1, 0, 0, self.value[child], 0.0, 0.0)):
                    column.append(value)
                heapq.heappush(waiting, (-self.gain[child], child))
        return Tree(*(np.array(c, own.dtype) for c, own in zip(columns, _astuple(self))))

    def places_in(self, pruned: Tree) -> np.ndarray:
        """For each node the one of a pruned form of this tree where its rows are."""
        places, at = np.zeros(len(self.feature), np.int64), np.zeros(1, np.int64)
        while len(at := at[self.feature[at] >= 0]):
            inner = pruned.feature[places[at]] >= 0
            for side in (0, 1):
                places[self.left[at] + side] = np.where(inner, pruned.left[places[at]] + side, places[at])
            at = np.concatenate([self.left[at], self.left[at] + 1])
        return places

    @property
    def n_leaves(self) -> int:
        return int((self.feature < 0).sum())


def _astuple(t: Tree) -> tuple[np.ndarray, ...]:
    return t.feature, t.bin, t.left, t.value, t.gain, t.n


@dataclass
class Splits:
    """The best split of each asked node; a gain of 0 means none. Sums are of scaled residuals."""

    n: np.ndarray
    sum: np.ndarray
    gain: np.ndarray
    feature: np.ndarray
    bin: np.ndarray
    left_n: np.ndarray
    left_sum: np.ndarray

    def pick(self, rows: np.ndarray) -> Splits:
        return Splits(*(getattr(self, name)[rows] for name in self.__dataclass_fields__))


@dataclass
class Rows:
    """Binned rows: codes, labels, a hash of each row, its fold and its draw."""

    codes: np.ndarray
    label: np.ndarray
    key: np.ndarray
    fold: np.ndarray
    draw: np.ndarray

    @cached_property
    def columns(self) -> np.ndarray:
        return np.ascontiguousarray(self.codes.T)

    @cached_property
    def pairs(self) -> np.ndarray:
        """The codes of two neighbouring features as one number; a last odd feature is paired with itself."""
        own = self.columns.astype(np.uint16)
        return own[::2] * BINS + np.concatenate([own[1::2], own[-1:]])[: (len(own) + 1) // 2]

    @cached_property
    def cells(self) -> np.ndarray:
        """The place of each code in a row of all features' bins."""
        n_features = self.codes.shape[1]
        return self.codes + (np.arange(n_features) * BINS).astype(np.uint16 if n_features * BINS <= 1 << 16 else np.uint32)


@dataclass
class Growing:
    """A fit in progress: the trees so far, and the level that is asked for: a tree and its open nodes."""

    fit: TreeFit
    scale: float
    trees: list[Tree] = field(default_factory=list)
    tree: Tree | None = None
    open: np.ndarray | None = None


def _uniform(key: np.ndarray, seed: int, turn: int) -> np.ndarray:
    """A draw from [0, 1) for each row, which depends on the row, the seed and the turn only."""
    x = key + np.uint64((seed * 1_000_003 + turn + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return (x >> np.uint64(11)).astype(float) / 2**53


_POISSON = np.cumsum([np.exp(-1.0) / np.prod(np.arange(1, k + 1)) for k in range(12)])


def _fitted_rows(rows: Rows, fit: TreeFit) -> np.ndarray:
    return (rows.fold != (-1 if fit.holdout is None else fit.holdout)) & (rows.draw < fit.share)


def _row_weights(rows: Rows, fit: TreeFit, turn: int) -> np.ndarray:
    inside = _fitted_rows(rows, fit)
    if fit.forest:
        return inside * np.searchsorted(_POISSON, _uniform(rows.key, fit.seed, turn))
    return inside * (_uniform(rows.key, fit.seed, turn) < fit.subsample) if fit.subsample < 1 else inside.astype(np.int64)


def _add_up(rows: Rows, own: np.ndarray, slot: np.ndarray, weight: np.ndarray, residual: np.ndarray, size: int, adder: _Adder | None = None) -> np.ndarray:
    """Row numbers and residual sums by node, feature and bin, for rows ``own``, which lie in nodes ``slot``.

    Both are whole numbers, so one number holds both: the residuals' sum and, in units beyond its reach, the rows.
    With an ``adder``, rows are given node by node, and ``slot`` has the place where each node's rows end.
    """
    if adder is not None:
        return adder.sums(np.split(own, slot[:-1]))
    n_features = rows.codes.shape[1]
    sums = np.zeros((2, size, n_features, BINS))
    parts = [(i, min(i + ROWS_AT_ONCE, len(own))) for i in range(0, len(own), ROWS_AT_ONCE)]
    while parts:
        first, last = parts.pop()
        part, at = own[first:last], slot[first:last].astype(np.int64)
        w, r = weight[part], residual[part]
        unit = 2.0 ** np.ceil(np.log2(2 * np.abs(r).sum() + 2))
        if unit * (w.sum() + 1) > 2.0**53 and last - first > 1:
            middle = (first + last) // 2
            parts += [(first, middle), (middle, last)]
            continue
        packed, found = w * unit + r, np.empty((size, n_features, BINS))
        if size * BINS * BINS <= ROWS_AT_ONCE // 2:
            at *= BINS * BINS
            for i, codes in enumerate(rows.pairs):
                both = np.bincount(codes[part] + at, packed, size * BINS * BINS).reshape(size, BINS, BINS)
                found[:, 2 * i] = both.sum(axis=2)
                if 2 * i + 1 < n_features:
                    found[:, 2 * i + 1] = both.sum(axis=1)
        else:
            at *= BINS
            for i, codes in enumerate(rows.columns):
                found[:, i] = np.bincount(codes[part] + at, packed, size * BINS).reshape(size, BINS)
        n = np.rint(found / unit)
        sums[0] += n
        sums[1] += found - n * unit
    return sums


def _level_sums(rows: Rows, growing: Growing, predicted: np.ndarray) -> Iterator[np.ndarray]:
    """Row numbers and residual sums by node, feature and bin, some open nodes at a time."""
    weight = _row_weights(rows, growing.fit, growing.fit.first + len(growing.trees))
    residual = np.rint((rows.label - (0 if growing.fit.forest else predicted)) * growing.scale) * weight
    slot = np.full(len(growing.tree.feature), -1)
    slot[growing.open] = np.arange(len(growing.open))
    slot = np.where(weight > 0, slot[growing.tree.nodes(rows.codes)], -1)
    nodes = max(1, VALUES_AT_ONCE // (rows.codes.shape[1] * BINS))
    for first in range(0, len(growing.open), nodes):
        size = min(nodes, len(growing.open) - first)
        own = np.flatnonzero((slot >= first) & (slot < first + size))
        yield _add_up(rows, own, slot[own] - first, weight, residual, size)


def _best_splits(n: np.ndarray, total: np.ndarray, fit: TreeFit) -> Splits:
    """The split of each node with the largest drop of the squared error; of equal ones the first."""
    return _joined([_best_of_some(n[i : i + NODES_AT_ONCE], total[i : i + NODES_AT_ONCE], fit) for i in range(0, len(n), NODES_AT_ONCE)])


def _best_of_some(n: np.ndarray, total: np.ndarray, fit: TreeFit) -> Splits:
    left_n, left_sum = np.cumsum(n, axis=2), np.cumsum(total, axis=2)
    node_n, node_sum = left_n[:, 0, -1].copy(), left_sum[:, 0, -1].copy()
    left_n, left_sum = left_n[:, :, :-1], left_sum[:, :, :-1]
    right_n, right_sum = node_n[:, None, None] - left_n, node_sum[:, None, None] - left_sum
    forbidden = np.minimum(left_n, right_n) < max(1, fit.min_leaf)
    gain = left_sum**2
    gain /= np.maximum(left_n, 1)
    right_sum *= right_sum
    right_sum /= np.maximum(right_n, 1, out=right_n)
    gain += right_sum
    gain -= (node_sum**2 / np.maximum(node_n, 1))[:, None, None]
    gain[forbidden] = 0.0
    gain = gain.reshape(len(n), -1)
    at = np.argmax(gain, axis=1)
    row, (feature, bin_) = np.arange(len(n)), np.divmod(at, BINS - 1)
    gain = np.where((node_n >= fit.min_split) & (gain[row, at] > 1e-9 * np.maximum(1, node_sum**2)), gain[row, at], 0.0)
    return Splits(node_n, node_sum, gain, feature, bin_, left_n[row, feature, bin_], left_sum[row, feature, bin_])


def _joined(parts: list[Splits]) -> Splits:
    return Splits(*(np.concatenate([getattr(p, name) for p in parts]) for name in Splits.__dataclass_fields__))


def grow(growing: Growing) -> Generator[None, Splits, None]:
    """Grow all trees of a fit. Each ``yield`` asks for the splits of the level that ``growing`` names."""
    fit = growing.fit
    if not fit.forest:  # the first tree is the mean label
        growing.tree, growing.open = Tree.leaf(0.0), np.zeros(1, np.int64)
        found = yield
        growing.trees.append(Tree.leaf(found.sum[0] / max(found.n[0], 1) / growing.scale))
    for _ in range(fit.rounds):
        growing.tree, growing.open = Tree.leaf(0.0), np.zeros(1, np.int64)
        for depth in range(fit.depth):
            found = yield
            if depth == 0:
                growing.tree.value[0] = found.sum[0] / max(found.n[0], 1) / growing.scale
            good = np.flatnonzero(found.gain > 0)
            if not len(good):
                break
            growing.open = growing.tree.split(growing.open[good], found.pick(good), growing.scale)
        tree = growing.tree if fit.leaves is None else growing.tree.best_first(fit.leaves)
        tree.value = tree.value if fit.forest else tree.value * fit.rate
        growing.trees.append(tree)


def _scores(rows: Rows, fit: TreeFit, trees: list[Tree]) -> list[tuple]:
    """For each scored size, limit and side: rows, sum and squared sum of labels, squared error."""
    limits, out, done = fit.limits or ((),), [], 0
    totals = np.zeros((len(limits), len(rows.label)))
    for size in sorted(fit.scored_after):
        last = size + (not fit.forest)
        for tree in trees[done:last]:
            leaves = tree.nodes(rows.codes)
            for total, limit in zip(totals, limits):
                total += tree.values_within(*limit)[leaves]
        done = last
        for total, limit in zip(totals, limits):
            out += _errors(rows, fit, size, limit, total / size if fit.forest else total)
    return out


def _errors(rows: Rows, fit: TreeFit, size: int, limit: tuple[int, ...], predicted: np.ndarray) -> Iterator[tuple]:
    for side, own in ("fitted", _fitted_rows(rows, fit)), ("held", rows.fold == (-1 if fit.holdout is None else fit.holdout)):
        y = rows.label[own]
        yield size, side_name(side, limit), len(y), float(y.sum()), float((y * y).sum()), float(((y - predicted[own]) ** 2).sum())


def side_name(side: str, limit: tuple[int, ...] = ()) -> str:
    """How scores name the rows they are for, ``fitted`` or ``held``, with the limits of the trees, if any."""
    return "/".join([side, *map(str, limit)])


def _grow_here(rows: Rows, fit: TreeFit, scale: float) -> tuple[list[Tree], list[tuple]]:
    """Grow one fit on rows that are all here."""
    growing, predicted, scores, done = Growing(fit, scale), np.zeros(len(rows.label)), [], 0
    steps, level = grow(growing), None
    next(steps)
    while True:
        if len(growing.trees) > done or level is None:  # a new tree begins
            level = _Levels(rows, growing, predicted)
            done = len(growing.trees)
        try:
            steps.send(level.splits())
            finished = False
        except StopIteration:
            finished = True
        if len(growing.trees) > done and not fit.forest:
            tree = growing.trees[-1]
            leaves = level.leaves()
            predicted += tree.value[leaves if fit.leaves is None else level.tree.places_in(tree)[leaves]]
            if done in fit.scored_after:
                scores += _errors(rows, fit, done, (), predicted)
        if finished:
            return growing.trees, _scores(rows, fit, growing.trees) if fit.forest else scores


class _Adder:
    """Adds up lists of rows of one tree, without a node number for each row."""

    def __init__(self, rows: Rows, weight: np.ndarray, residual: np.ndarray):
        self.rows, self.size = rows, LISTED_AT_ONCE
        largest, heaviest = np.abs(residual).max(initial=0), weight.max(initial=0)
        unit = lambda: 2.0 ** np.ceil(np.log2(2 * self.size * largest + 2))
        while unit() * (self.size * heaviest + 1) > 2.0**53 and self.size > 1:
            self.size //= 2
        self.unit = unit()
        self.packed = weight * self.unit + residual

    def sums(self, lists: list[np.ndarray]) -> np.ndarray:
        """Row numbers and residual sums by list, feature and bin."""
        n_features = self.rows.codes.shape[1]
        sums = np.zeros((2, len(lists), n_features, BINS))
        for i, every in enumerate(lists):
            for first in range(0, len(every), self.size):
                own = every[first : first + self.size]
                packed = self.packed[own]
                if len(own) < BINS * BINS:
                    every_feature = np.broadcast_to(packed[:, None], (len(own), n_features)).ravel()
                    found = np.bincount(self.rows.cells.take(own, axis=0).ravel(), every_feature, n_features * BINS).reshape(-1, BINS)
                else:
                    both = np.stack([np.bincount(codes[own], packed, BINS * BINS) for codes in self.rows.pairs]).reshape(-1, BINS, BINS)
                    found = np.stack([both.sum(axis=2), both.sum(axis=1)], 1).reshape(-1, BINS)[:n_features]
                n = np.rint(found / self.unit)
                sums[0, i] += n
                sums[1, i] += found - n * self.unit
        return sums


class _Levels:
    """The levels of one tree, from the root down. The histograms of the level above are kept.

    While open nodes are large, each has a list of its own rows; later on, each row has the number of its node.
    """

    def __init__(self, rows: Rows, growing: Growing, predicted: np.ndarray):
        self.rows, self.growing, self.tree, self.forest = rows, growing, growing.tree, growing.fit.forest
        self.weight = _row_weights(rows, growing.fit, growing.fit.first + len(growing.trees))
        self.residual = np.rint((rows.label - (0 if self.forest else predicted)) * growing.scale) * self.weight
        self.node = np.zeros(len(rows.label), np.int64)
        fitted = self.weight > 0
        #: For each open node its fitted rows and the others. What these are predicted is needed for the next tree of a boosted model.
        self.parts = [(np.flatnonzero(fitted), np.flatnonzero(~fitted & (not self.forest)))]
        self.adder = _Adder(rows, self.weight, self.residual)
        self.open, self.sums = None, None

    def leaves(self) -> np.ndarray:
        """The leaf of each row of a finished boosted tree."""
        if self.parts is None:
            self._descend()
        else:
            self.parts, self.open = self._dealt()
            self._number_rows()
        return self.node

    def _number_rows(self) -> None:
        for node, parts in zip(self.open, self.parts):
            for own in parts:
                self.node[own] = node

    def _dealt(self) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """The rows of the children of nodes that have been split, and these children."""
        tree, children, dealt = self.tree, [], []
        for node, parts in zip(self.open, self.parts):
            if tree.feature[node] < 0:
                for own in parts:
                    self.node[own] = node
                continue
            codes, last = self.rows.columns[tree.feature[node]], tree.bin[node]
            right = [codes[own] > last for own in parts]
            dealt += [tuple(own[np.flatnonzero(~r)] for own, r in zip(parts, right)), tuple(own[np.flatnonzero(r)] for own, r in zip(parts, right))]
            children += [tree.left[node], tree.left[node] + 1]
        return dealt, np.array(children, np.int64)

    def _descend(self) -> np.ndarray:
        """Move rows from nodes that have been split to their children, and return these."""
        tree = self.tree
        at = self.node[self.inside] if len(self.inside) < len(self.node) else self.node
        if (tree.feature[self.open] < 0).any():
            split = tree.feature[at] >= 0
            self.inside, self.fitted, self.cells, at = self.inside[split], self.fitted[split], self.cells[split], at[split]
        at = tree.left[at] + (self.rows.codes.ravel()[self.cells + tree.feature[at]] > tree.bin[at])
        if len(self.inside) < len(self.node):
            self.node[self.inside] = at
        else:
            self.node = at
        return at

    def splits(self) -> Splits:
        """The best splits of the open nodes."""
        fit, tree, asked = self.growing.fit, self.tree, self.growing.open
        if self.open is None:
            self.open, self.sums = asked, self._listed_sums([self.parts[0][0]])
            return _best_splits(*self.sums, fit)
        if self.parts is not None and len(asked) * ROWS_LISTED > len(self.node):
            self._number_rows()
            inside = np.zeros(len(self.node), bool)
            for own in (own for parts in self.parts for own in parts):
                inside[own] = True
            self.inside, self.parts = np.flatnonzero(inside), None
            self.fitted, self.cells = self.weight[self.inside] > 0, self.inside * self.rows.codes.shape[1]
        pair = 2 * np.arange(len(asked) // 2)
        if self.parts is not None:
            self.parts, _ = self._dealt()
            smaller = np.array([len(own) for own, _ in self.parts]).reshape(-1, 2).argmin(axis=1)
            small = self._listed_sums([self.parts[i][0] for i in pair + smaller])
        else:
            slot = self._descend() - asked[0]  # children lie next to each other
            if self.sums is None or len(asked) > NODES_KEPT or len(asked) * FEW_ROWS > len(slot):
                self.open, self.sums = asked, None
                return self._splits_of_many(self.inside[self.fitted], slot[self.fitted], len(asked))
            smaller = np.bincount(slot, minlength=len(asked)).reshape(-1, 2).argmin(axis=1)
            added = np.zeros(len(asked), bool)
            added[pair + smaller] = True
            added = np.flatnonzero(added[slot] & self.fitted)
            small = _add_up(self.rows, self.inside[added], slot[added] >> 1, self.weight, self.residual, len(smaller))
        large = self.sums[:, tree.feature[self.open] >= 0] - small
        self.sums = np.empty((2, len(asked), *small.shape[2:]))
        self.sums[:, pair + smaller], self.sums[:, pair + 1 - smaller] = small, large
        self.open = asked
        return _best_splits(*self.sums, fit)

    def _listed_sums(self, lists: list[np.ndarray]) -> np.ndarray:
        ends = np.cumsum([len(own) for own in lists])
        return _add_up(self.rows, np.concatenate(lists), ends, self.weight, self.residual, len(lists), self.adder)

    def _splits_of_many(self, own: np.ndarray, slot: np.ndarray, size: int) -> Splits:
        """Splits of a level with many nodes. Those with too few rows, or whose rows have the same residual, aren't looked at."""
        fit, weight, residual = self.growing.fit, self.weight[own], self.residual[own]
        n, total = np.bincount(slot, weight, size), np.bincount(slot, residual, size)
        spread = np.bincount(slot, residual**2 / weight, size) - total**2 / np.maximum(n, 1)  # no split gains more
        good = (n >= max(2 * fit.min_leaf, fit.min_split)) & (spread > 0.99e-9 * np.maximum(1, total**2))
        found = Splits(n, total, np.zeros(size), *(np.zeros(size, np.int64) for _ in range(2)), np.zeros(size), np.zeros(size))
        few = np.bincount(slot, minlength=size) < FEW_ROWS
        for asked, sort in (np.flatnonzero(good & few), True), (np.flatnonzero(good & ~few), False):
            place = np.full(size, -1)
            place[asked] = np.arange(len(asked))
            place = place[slot]
            order = np.flatnonzero(place >= 0)
            order = order[np.argsort(place[order], kind="stable")]
            at_once = NODES_SORTED if sort else NODES_AT_ONCE
            ends = np.searchsorted(place[order], np.arange(0, len(asked) + at_once, at_once))
            for first, start, end in zip(range(0, len(asked), at_once), ends, ends[1:]):
                nodes, some = asked[first : first + at_once], order[start:end]
                if sort:
                    part = _best_by_sorting(self.rows.columns[:, own[some]], place[some] - first, weight[some], residual[some], fit)
                else:
                    part = _best_of_some(*_add_up(self.rows, own[some], place[some] - first, self.weight, self.residual, len(nodes)), fit)
                for name in Splits.__dataclass_fields__:
                    getattr(found, name)[nodes] = getattr(part, name)
        return found


def _best_by_sorting(codes: np.ndarray, slot: np.ndarray, weight: np.ndarray, residual: np.ndarray, fit: TreeFit) -> Splits:
    """The same splits as from histograms, for nodes of few rows, which are given node by node."""
    size = len(slot)
    start = np.flatnonzero(np.diff(slot, prepend=-1))
    keys = np.sort((slot * BINS + codes) * size + np.arange(size), axis=1)  # by node, then by code
    cell, row = np.divmod(keys, size)
    n, total = np.cumsum(weight[row], axis=1), np.cumsum(residual[row], axis=1)
    before_n, before = np.append(0, n[0])[start], np.append(0.0, total[0])[start]
    node_n, node_sum = np.diff(before_n, append=n[0, -1]), np.diff(before, append=total[0, -1])
    n, total = n - before_n[slot], total - before[slot]
    right_n, right = node_n[slot] - n, node_sum[slot] - total
    gain = total**2 / np.maximum(n, 1) + right**2 / np.maximum(right_n, 1) - (node_sum**2 / np.maximum(node_n, 1))[slot]
    allowed = np.minimum(n, right_n) >= max(1, fit.min_leaf)
    allowed[:, :-1] &= cell[:, 1:] != cell[:, :-1]
    gain = np.where(allowed, gain, 0.0)
    best = np.maximum.reduceat(gain, start, axis=1)
    feature = best.argmax(axis=0)
    best = best.max(axis=0)
    hits = np.flatnonzero(gain[feature[slot], np.arange(size)] == best[slot])
    at = hits[np.searchsorted(hits, start)]
    best = np.where((node_n >= fit.min_split) & (best > 1e-9 * np.maximum(1, node_sum**2)), best, 0.0)
    return Splits(node_n, node_sum, best, feature, cell[feature, at] % BINS, n[feature, at], total[feature, at])


@dataclass
class Binned:
    """A table of design rows, binned and stored in blocks."""

    blocks: DataFrame
    n_rows: int
    cuts: list[np.ndarray]
    scale: float
    label_range: tuple[float, float]


def bin_codes(columns: list[np.ndarray], cuts: list[np.ndarray]) -> np.ndarray:
    """The number of cuts below each value; NaN lies above all."""
    return np.stack([np.searchsorted(c, x) for c, x in zip(cuts, columns)], 1).astype(np.uint8)


def bin_rows(df: DataFrame, features: list[str], label: str, fold: str | None = None, draw: str | None = None) -> Binned:
    """Bin ``features`` at quantiles, to within half a bin, and pack the rows. Rows without a label are left out."""
    spark = df.sparkSession
    number = lambda c: F.col(f"`{c}`").cast("double")
    rows = df.select(*(number(c).alias(f"x{i}") for i, c in enumerate(features)), number(label).alias("y"),
                     F.xxhash64(*(number(c) for c in (label, *features))).alias("key"),
                     (F.col(fold) if fold else F.lit(0)).cast("bigint").alias("fold"),
                     (F.col(draw) if draw else F.lit(0)).cast("double").alias("draw")).where("y is not null and not isnan(y)")
    names = [f"x{i}" for i in range(len(features))]
    rows = write_and_read(rows, work_path(spark, "tree-rows"))
    quantiles = rows.approxQuantile(names, [i / BINS for i in range(1, BINS)], 0.5 / BINS)
    cuts = [np.unique(np.array(q, float)) for q in quantiles]
    n, low, high = rows.agg(F.count("*"), F.min("y"), F.max("y")).first()
    if not n:
        raise ValueError("no training rows")

    size = max(1, VALUES_AT_ONCE // len(names))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch[name].to_numpy(zero_copy_only=False)
            packed = Rows(bin_codes([column(c).astype(float) for c in names], cuts), column("y"), column("key").view(np.uint64),
                          column("fold"), column("draw"))
            for i in range(0, len(packed.label), size):
                part = Rows(*(getattr(packed, f)[i : i + size] for f in Rows.__dataclass_fields__))
                yield pa.record_batch([pa.array([pickle.dumps(part)])], ["rows"])

    blocks = write_and_read(rows.mapInArrow(pack, "rows binary"), work_path(spark, "tree-blocks"))
    return Binned(blocks, n, cuts, residual_scale(low, high), (low, high))


def residual_scale(low: float, high: float) -> float:
    """What residuals are multiplied by before they are rounded to whole numbers."""
    return 2.0**20 / max(abs(low), abs(high), 1e-300)


def fit_many(binned: Binned, fits: list[TreeFit], keep_trees: bool = True) -> list[tuple[list[Tree], dict]]:
    """Grow all ``fits``: for each its trees, and its ``Score`` by number of trees and side (``fitted`` or ``held``).

    Without ``keep_trees`` the trees stay in the tasks as far as they can, and the lists are empty.
    """
    if binned.n_rows * (len(binned.cuts) + ROW_BYTES) <= BYTES_IN_A_TASK:
        found = _fit_in_tasks(binned, fits, keep_trees)
    else:
        found = [f for i in range(0, len(fits), FITS_AT_ONCE) for f in _fit_together(binned, fits[i : i + FITS_AT_ONCE])]
    return [(trees if keep_trees else [], {(size, side): Score.of(*own) for size, side, *own in scores}) for trees, scores in found]


@dataclass(frozen=True)
class Score:
    """Errors of a model on some rows; ``r2`` is null where labels don't vary."""

    n: int
    mse: float | None
    r2: float | None

    @classmethod
    def of(cls, n: int, y: float, yy: float, squared_error: float) -> Score:
        """From the number of labels, their sum and sum of squares, and the squared error."""
        spread = yy - y * y / max(n, 1)
        return cls(int(n), float(squared_error / n) if n else None, float(1 - squared_error / spread) if spread > 1e-12 * yy else None)


def _fit_in_tasks(binned: Binned, fits: list[TreeFit], keep_trees: bool) -> list[tuple[list[Tree], list[tuple]]]:
    spark = binned.blocks.sparkSession
    parts = [pickle.loads(r.rows) for r in binned.blocks.collect()]  # at most BYTES_IN_A_TASK
    rows = Rows(*(np.concatenate([getattr(p, f) for p in parts]) for f in Rows.__dataclass_fields__))
    shipped, scale = spark.sparkContext.broadcast(rows), binned.scale

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, fit in zip(batch["number"].to_pylist(), batch["fit"].to_pylist()):
                trees, scores = _grow_here(shipped.value, pickle.loads(fit), scale)
                out = zlib.compress(pickle.dumps((trees if keep_trees else [], scores)))
                yield pa.record_batch([pa.array([number]), pa.array([out], pa.binary())], ["number", "model"])

    jobs = [(i, bytearray(pickle.dumps(f))) for i, f in enumerate(fits)]
    # Large models come first, and each fit is a task, so no core waits long for the last one.
    jobs.sort(key=lambda j: -fits[j[0]].rounds * 2 ** min(fits[j[0]].depth, 12))
    todo = spark.createDataFrame(spark.sparkContext.parallelize(jobs, len(jobs)), "number bigint, fit binary")
    done = {r.number: pickle.loads(zlib.decompress(r.model)) for r in todo.mapInArrow(run, "number bigint, model binary").collect()}
    return [done[i] for i in range(len(fits))]


def _fit_together(binned: Binned, fits: list[TreeFit]) -> list[tuple[list[Tree], list[tuple]]]:
    """Grow fits on rows that stay distributed, one job for a level of all of them."""
    spark = binned.blocks.sparkSession
    growing = [Growing(f, binned.scale) for f in fits]
    steps = {i: grow(g) for i, g in enumerate(growing)}
    for s in steps.values():
        next(s)
    cuts = binned.cuts
    blocks, stored = binned.blocks.withColumn("predicted", F.lit(None).cast("binary")), [0] * len(fits)

    def current(row: dict, new: dict[int, tuple[TreeFit, list[Tree]]]) -> tuple[Rows, np.ndarray]:
        rows = pickle.loads(row["rows"])
        predicted = (np.zeros((len(fits), len(rows.label))) if row["predicted"] is None
                     else np.frombuffer(row["predicted"]).reshape(len(fits), -1).copy())
        for i, (fit, trees) in new.items():
            for tree in trees if not fit.forest else []:
                predicted[i] += tree.value[tree.nodes(rows.codes)]
        return rows, predicted

    while steps:
        new = {i: (g.fit, g.trees[stored[i]:]) for i, g in enumerate(growing) if i in steps}
        if max(len(trees) for _, trees in new.values()) >= ROUNDS_STORED and not all(f.forest for f, _ in new.values()):
            shipped = spark.sparkContext.broadcast(new)

            def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                for row in (r for b in batches for r in b.to_pylist()):
                    yield pa.record_batch([pa.array([row["rows"]]), pa.array([current(row, shipped.value)[1].tobytes()])], ["rows", "predicted"])

            blocks = write_and_read(blocks.mapInArrow(store, "rows binary, predicted binary"), work_path(spark, "tree-predictions"))
            stored = [len(g.trees) for g in growing]
            new = {i: (f, []) for i, (f, _) in new.items()}
        asked = {i: Growing(g.fit, g.scale, [None] * len(g.trees), g.tree, g.open) for i, g in enumerate(growing) if i in steps}
        shipped = spark.sparkContext.broadcast((new, asked))

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            new, asked = shipped.value
            for row in (r for b in batches for r in b.to_pylist()):
                rows, predicted = current(row, new)
                for i, own in asked.items():
                    for part, sums in enumerate(_level_sums(rows, own, predicted[i])):
                        yield pa.record_batch([[i], [part], pa.array([np.stack(sums).tobytes()])], ["fit", "part", "sums"])

        def best(group: pa.Table) -> pa.Table:
            n, total = sum(np.frombuffer(s.as_py()) for s in group["sums"]).reshape(2, -1, len(cuts), BINS)
            splits = _best_splits(n, total, fits[group["fit"][0].as_py()])
            return pa.table({"fit": group["fit"][:1], "part": group["part"][:1], "splits": [pickle.dumps(splits)]})

        found = (blocks.mapInArrow(add_up, "fit bigint, part bigint, sums binary").groupBy("fit", "part")
                 .applyInArrow(best, "fit bigint, part bigint, splits binary").collect())
        for i in list(steps):
            try:
                steps[i].send(_joined([pickle.loads(r.splits) for r in sorted(found, key=lambda r: r.part) if r.fit == i]))
            except StopIteration:
                del steps[i]
        shipped.unpersist()
    return list(zip([g.trees for g in growing], _score_blocks(binned, growing)))


def _score_blocks(binned: Binned, growing: list[Growing]) -> list[list[tuple]]:
    scores: list[list[tuple]] = [[] for _ in growing]
    if any(g.fit.scored_after for g in growing):
        shipped = binned.blocks.sparkSession.sparkContext.broadcast([(g.fit, g.trees) for g in growing])

        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in (pickle.loads(r) for b in batches for r in b["rows"].to_pylist()):
                for i, (fit, trees) in enumerate(shipped.value):
                    if own := _scores(rows, fit, trees):
                        yield pa.record_batch([[i] * len(own), *map(list, zip(*own))], ["fit", "size", "side", "n", "y", "yy", "err"])

        sums = (binned.blocks.mapInArrow(score, "fit bigint, size bigint, side string, n bigint, y double, yy double, err double")
                .groupBy("fit", "size", "side").agg(*(F.sum(c).alias(c) for c in ("n", "y", "yy", "err"))).collect())
        for r in sums:
            scores[r.fit].append(tuple(r)[1:])
    return scores


class _TreeParams(Params):
    featuresCols = Param(Params._dummy(), "featuresCols", "feature columns", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction column", TypeConverters.toString)


class HistogramTreesModel(Model, _TreeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees. The ensemble is kept as text, so that the model is saved like any other stage."""

    ensemble = Param(Params._dummy(), "ensemble", "cuts, trees and label range, packed", TypeConverters.toString)

    @keyword_only
    def __init__(self, featuresCols=None, labelCol="label", predictionCol="prediction", ensemble=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def unpacked(self) -> dict:
        """The cuts of each feature, the trees, whether they are a forest, and the range of its labels."""
        packed = pickle.loads(zlib.decompress(base64.b64decode(self.getOrDefault(self.ensemble))))
        return packed | {"trees": [Tree(*t) for t in packed["trees"]]}

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share of the gains; every tree of a forest counts the same."""
        own = self.unpacked()
        total = np.zeros(len(own["cuts"]))
        for t in own["trees"]:
            gains = np.bincount(t.feature[t.feature >= 0], t.gain[t.feature >= 0], len(total))
            total += gains / max(gains.sum(), 1e-300) if own["forest"] else gains
        return Vectors.dense(total / max(total.sum(), 1e-300))

    def values(self, x: np.ndarray) -> np.ndarray:
        """Predictions for the rows of a matrix."""
        return _predicted(self.unpacked(), list(x.T))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shipped = dataset.sparkSession.sparkContext.broadcast(self.unpacked())

        @F.pandas_udf("double")
        def predict(*columns: pd.Series) -> pd.Series:
            return pd.Series(_predicted(shipped.value, [c.to_numpy(dtype=float) for c in columns]))

        columns = [F.col(f"`{c}`").cast("double") for c in self.getOrDefault(self.featuresCols)]
        return dataset.withColumn(self.getOrDefault(self.predictionCol), predict(*columns))


def _predicted(own: dict, columns: list[np.ndarray]) -> np.ndarray:
    codes = bin_codes(columns, own["cuts"])
    total = np.zeros(len(codes))
    for t in own["trees"]:
        total += t.value[t.nodes(codes)]
    return np.clip(total / len(own["trees"]), *own["range"]) if own["forest"] else total


class HistogramTrees(Estimator, _TreeParams):
    """Fits one ``TreeFit`` as a pipeline stage."""

    def __init__(self, fit: TreeFit, featuresCols: list[str], labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self.tree_fit = fit
        self._set(featuresCols=featuresCols, labelCol=labelCol, predictionCol=predictionCol)

    def _fit(self, dataset: DataFrame) -> HistogramTreesModel:
        binned = bin_rows(dataset, self.getOrDefault(self.featuresCols), self.getOrDefault(self.labelCol))
        trees = [t for own, _ in fit_many(binned, self._parts()) for t in own]
        return self._model(binned.cuts, trees, binned.label_range)

    def fit_here(self, x: np.ndarray, y: np.ndarray) -> HistogramTreesModel:
        """Fit on rows that are all here."""
        x, y = x[~np.isnan(y)], y[~np.isnan(y)]
        if not len(y):
            raise ValueError("no training rows")
        known = [c[~np.isnan(c)] for c in x.T]
        cuts = [np.unique(np.quantile(c, np.arange(1, BINS) / BINS, method="inverted_cdf")) if len(c) else c for c in known]
        key = pd.util.hash_pandas_object(pd.DataFrame(np.column_stack([y, x])), index=False).to_numpy()
        rows = Rows(bin_codes(list(x.T), cuts), y, key, np.zeros(len(y), np.int64), np.zeros(len(y)))
        low, high = float(y.min()), float(y.max())
        return self._model(cuts, [t for part in self._parts() for t in _grow_here(rows, part, residual_scale(low, high))[0]], (low, high))

    def _parts(self) -> list[TreeFit]:
        """What can grow apart: the trees of a forest."""
        fit = self.tree_fit
        return [replace(fit, rounds=1, first=i) for i in range(fit.rounds)] if fit.forest else [fit]

    def _model(self, cuts: list[np.ndarray], trees: list[Tree], label_range: tuple[float, float]) -> HistogramTreesModel:
        packed = {"cuts": cuts, "trees": [_astuple(t) for t in trees], "forest": self.tree_fit.forest, "range": label_range}
        return HistogramTreesModel(featuresCols=self.getOrDefault(self.featuresCols), labelCol=self.getOrDefault(self.labelCol),
                                   predictionCol=self.getOrDefault(self.predictionCol),
                                   ensemble=base64.b64encode(zlib.compress(pickle.dumps(packed))).decode())
