"""Boosted trees and random forests grown from histograms.

Every feature is cut into bins once. A level of a tree then needs only the sums of gradients
and curvatures in each bin, so a fit never sorts or reads the values again.

One fit serves many parameter sets. A boosted model of 200 rounds contains those of 50 and
100, and a full-grown forest contains the forests of fewer trees, less depth or larger
smallest nodes. Held-out rows are scored while the trees grow.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vulnframe.models.blocks import SEED, Rows, Sum

MOST_CUTS = 31
UNLIMITED_DEPTH = 30
#: Bins of nodes whose splits are weighed at a time: deep levels have very many nodes.
WEIGHED = 500_000

@dataclass(frozen=True)
class Bins:
    """The cuts of every feature. A value's bin is the number of cuts below it; the bins of
    all features are numbered through."""

    cuts: np.ndarray  # a row for each feature, filled up with infinity
    first: np.ndarray  # first bin of each feature
    feature: np.ndarray  # feature of each bin
    width: np.ndarray  # number of bins of each feature
    zero: np.ndarray  # bin of value 0 in each feature

    @classmethod
    def of(cls, cuts: Sequence[Sequence[float]]) -> Bins:
        sizes = np.array([len(c) for c in cuts])
        padded = np.full((len(cuts), max(int(sizes.max(initial=0)), 1)), np.inf)
        for row, c in zip(padded, cuts):
            row[: len(c)] = sorted(c)
        first = np.concatenate([[0], np.cumsum(sizes + 1)[:-1]])
        return cls(padded, first, np.repeat(np.arange(len(cuts)), sizes + 1), sizes + 1, first + (padded < 0).sum(axis=1))

    def cells(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, bin and value of every value that lies in another bin than 0."""
        feature, row = np.nonzero(values.T)
        bins = self.first[feature] + (self.cuts[feature] < values[row, feature][:, None]).sum(axis=1)
        away = bins != self.zero[feature]
        return row[away], bins[away], values[row[away], feature[away]]


def find_bins(train: DataFrame, n_features: int) -> Bins:
    """Cuts at quantiles of the values that aren't 0, more of them for features that have
    many, and one between 0 and the others."""
    cells = train.select(F.posexplode("vec").alias("j", "x")).where("x <> 0")
    steps = F.array(*[F.lit(i / (MOST_CUTS + 1)) for i in range(1, MOST_CUTS + 1)])
    found = cells.groupBy("j").agg(F.percentile_approx("x", steps, 1000).alias("q"), F.count("*").alias("n"), F.min("x").alias("least"))
    rows, cuts = train.count(), [[] for _ in range(n_features)]
    for r in found.collect():  # at most MOST_CUTS numbers for each feature
        every = max(1, -(-rows // max(r["n"], 1)) // 3)
        kept = {q for q in r["q"][::every]} if len(set(r["q"])) > 1 else set()
        cuts[r["j"]] = kept | {0.0 if r["least"] > 0 else r["least"]}
    return Bins.of(cuts)


@dataclass(frozen=True)
class Growth:
    """When nodes split, and on what."""

    depth: int
    least_node: float = 2  # weight of a node that may still split
    least_child: float = 1e-6  # curvature in each child
    smoothing: float = 0.0  # added to the curvature where sums are divided
    features_per_node: int | None = None


def _completed(held: np.ndarray, total: np.ndarray, bins: Bins) -> np.ndarray:
    """Histograms with what lies in the bins of 0: all that no cell counts."""
    held[:, :, bins.zero] += total[:, :, None] - np.add.reduceat(held, bins.first, axis=2)
    return held


@dataclass
class Open:
    """Where the nodes of a level may still split: pairs of a node and a feature, in this order,
    and the cells that tell them apart. A feature that can't split a node can't split those
    below it, so deep levels hold few pairs and need little memory."""

    node: np.ndarray
    feature: np.ndarray
    row: np.ndarray  # of each cell
    inner: np.ndarray  # its bin, counted from the first one of its feature
    pair: np.ndarray

    @classmethod
    def root(cls, row: np.ndarray, at: np.ndarray, bins: Bins) -> Open:
        feature = np.arange(len(bins.first))
        inner = np.arange(len(bins.feature)) - bins.first[bins.feature]
        return cls(np.zeros(len(feature), np.int64), feature, row, inner[at], bins.feature[at])

    def groups(self, bins: Bins) -> list[tuple[slice, slice]]:
        """Pairs and cells of some nodes at a time, with about ``WEIGHED`` bins."""
        before = _starts(bins.width[self.feature])
        if before[-1] < WEIGHED:
            return [(slice(None), slice(None))]
        group = before[np.searchsorted(self.node, self.node)] // WEIGHED
        numbers, pairs = np.unique(group, return_index=True)
        own = np.searchsorted(numbers, group).astype(np.uint16)[self.pair]
        order = np.argsort(own, kind="stable")
        self.row, self.inner, self.pair = self.row[order], self.inner[order], self.pair[order]
        cells = np.append(np.searchsorted(own[order], np.arange(len(numbers))), len(order))
        pairs = np.append(pairs, len(group))
        return [(slice(*pairs[i : i + 2]), slice(*cells[i : i + 2])) for i in range(len(numbers))]

    def below(self, splits: np.ndarray, number: np.ndarray, opens: np.ndarray, goes_right: np.ndarray) -> Open:
        """The pairs of the next level: of those that ``splits`` marks, for the children that
        may split. ``number`` counts the nodes that were split."""
        kept = np.flatnonzero(splits & (number[self.node] >= 0))
        left = 2 * number[self.node[kept]]
        node, before = np.concatenate([left, left + 1]), np.concatenate([2 * kept, 2 * kept + 1])
        may = np.flatnonzero(opens[node])
        order = may[np.argsort(node[may], kind="stable")]
        follows = np.full(2 * len(self.node), -1)
        follows[before[order]] = np.arange(len(order))
        pair = follows[2 * self.pair + goes_right[self.row]]
        held = np.flatnonzero(pair >= 0)
        return Open(node[order], self.feature[before[order] // 2], self.row[held], self.inner[held], pair[held])


def _best_splits(held, total, bins, growth, allowed, draws) -> tuple[np.ndarray, ...]:
    """The last bin of each node's left part, the gain, the sums of that part, and which pairs
    of node and feature allow a split, for nodes that any feature may split. ``draws`` gives the
    draws of some nodes, a slice of them."""
    step, found = max(1, WEIGHED // held.shape[2]), []
    for some in (slice(i, i + step) for i in range(0, held.shape[1], step)):
        part, n = held[:, some], len(range(*some.indices(held.shape[1])))
        run = np.cumsum(part, axis=2)
        left = run - (run[:, :, bins.first] - part[:, :, bins.first])[:, :, bins.feature]
        node, feature = np.repeat(np.arange(n), len(bins.first)), np.tile(np.arange(len(bins.first)), n)
        drawn = draws(some) if draws else None
        found.append(_weighed(left.reshape(2, -1), node, feature, total[:, some], bins, growth, allowed, lambda i: drawn[i])[1:])
    return tuple(np.concatenate(parts, axis=-1) for parts in zip(*found))


def _running(held, node, feature, sums, bins) -> np.ndarray:
    """Sums of the left part at every bin of the pairs, which follow each other in ``held``."""
    start, own = _starts(bins.width[feature]), sums[:, node]
    held[:, start + (bins.zero - bins.first)[feature]] += own - np.add.reduceat(held, start, axis=1)  # all that no cell counts
    held[:, start[1:]] -= own[:, :-1]  # so that they begin anew with each pair
    return np.cumsum(held, axis=1)


def _left_parts(held, node, feature, bins) -> np.ndarray:
    """The same from whole histograms of the nodes, for some pairs."""
    width, begin = bins.width[feature], node * held.shape[2] + bins.first[feature]
    places = np.repeat(begin - _starts(width), width) + np.arange(width.sum())
    run = np.cumsum(held, axis=2).reshape(2, -1)
    return run[:, places] - np.repeat(run[:, begin] - held.reshape(2, -1)[:, begin], width, axis=1)


def _starts(width: np.ndarray) -> np.ndarray:
    return np.cumsum(width) - width


def _weighed(left, node, feature, sums, bins, growth, allowed, draws) -> tuple[np.ndarray, ...]:
    """The nodes that have pairs, and what ``_best_splits`` tells of them."""
    width, own = bins.width[feature], sums[:, node]
    start, right = _starts(width), np.repeat(own, width, axis=1) - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = np.square(left[0]) / (left[1] + growth.smoothing) + np.square(right[0]) / (right[1] + growth.smoothing)
        gain -= np.repeat(np.square(own[0]) / (own[1] + growth.smoothing), width)
    possible = (left[1] >= growth.least_child) & (right[1] >= growth.least_child)
    if allowed is not None:
        possible &= np.repeat(allowed[feature], width)
    gain[~possible] = -1
    first = np.flatnonzero(np.diff(node, prepend=-1))  # first pair of each node
    if growth.features_per_node:
        # Of the features that can split the node, those with the smallest draws count.
        most, unused = growth.features_per_node, np.zeros(len(node), bool)
        splits = np.maximum.reduceat(gain, start) > 0
        for i, end in zip(first, np.append(first[1:], len(node))):
            mine = i + np.flatnonzero(splits[i:end])
            if len(mine) > most:
                drawn = draws(node[i])[feature[mine]]
                unused[mine] = drawn > np.partition(drawn, most - 1)[most - 1]
        gain[np.repeat(unused, width)] = -1
    begin = start[first]
    highest = np.maximum.reduceat(gain, begin)
    best = np.flatnonzero(gain == np.repeat(highest, np.diff(begin, append=len(gain))))
    best = best[np.searchsorted(best, begin)]
    pair = np.searchsorted(start, best, side="right") - 1
    return node[first], bins.first[feature[pair]] + best - start[pair], highest, left[:, best], np.logical_or.reduceat(possible, start)


def grow(
    rows: Rows, bins: Bins, gradient: np.ndarray, curvature: np.ndarray, growth: Growth, total: Sum,
    allowed: np.ndarray | None = None, seed: Sequence[int] = (), seen: Callable | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """One tree and the value that it gives each row.

    The tree has a row for each node: last bin of the left part (-1 in leaves), left child
    (the right one follows it), value, weight and gain. Rows without curvature are scored but
    teach nothing. ``seen`` is told each row's value and its parent's weight at every level.
    """
    nodes, node = [], np.zeros(len(rows.label), np.int64)  # place in the level, -1 below leaves
    edges = np.searchsorted(rows.at, np.append(bins.first, len(bins.feature)).astype(rows.at.dtype))  # where each feature's cells begin
    sums = total(np.array([[gradient.sum()], [curvature.sum()]]))

    def values_of(sums: np.ndarray) -> np.ndarray:
        return np.divide(-sums[0], sums[1] + growth.smoothing, out=np.zeros(sums.shape[1]), where=sums[1] > 0)

    def draws(place: int) -> np.ndarray:  # by the node's place in the tree, whatever else grows
        return np.random.default_rng([SEED, *seed, path[place]]).random(len(bins.first))

    value, path, first = np.full(len(node), values_of(sums)[0]), [1], 0
    # Forests add up whole numbers, so any order gives the same sums and cells of closed nodes can
    # go. Boosted trees are shallow and keep whole histograms, in which the order never changes.
    n_bins, used = len(bins.feature), np.flatnonzero((curvature > 0)[rows.row])
    row, at, parents = rows.row[used].astype(np.intp), rows.at[used].astype(np.intp), None
    todo = Open.root(row, at, bins) if growth.features_per_node else Open.root(row[:0], at[:0], bins)
    for depth in range(growth.depth + 1):
        n = len(path)
        level = np.column_stack([np.full(n, -1.0), np.zeros(n), values_of(sums), sums[1], np.zeros(n)])
        nodes.append(level)
        if depth == growth.depth or not len(todo.node) or sums[1].max() < growth.least_node:
            break
        if not depth:
            held = np.stack([np.bincount(at, w[row], n_bins) for w in (gradient, curvature)], dtype=float)
            held = _completed(total(held[:, None]), sums, bins)
            found = [(np.zeros(1, np.int64), *_best_splits(held, sums, bins, growth, allowed, lambda some: [draws(0)]))]
        elif growth.features_per_node:
            found = []
            for pairs, cells in todo.groups(bins):
                node_of, feature_of, taught = todo.node[pairs], todo.feature[pairs], todo.row[cells]
                width = bins.width[feature_of]
                key = _starts(width)[todo.pair[cells] - (pairs.start or 0)] + todo.inner[cells]
                part = total(np.stack([np.bincount(key, w[taught], width.sum()) for w in (gradient, curvature)], dtype=float))
                left = _running(part, node_of, feature_of, sums, bins)
                found.append(_weighed(left, node_of, feature_of, sums, bins, growth, None, draws))
        else:
            # Only the lighter child of each pair is counted; the other has what the parent has more.
            children = np.arange(n // 2)
            lighter = 2 * children + sums[1].reshape(-1, 2).argmin(axis=1)
            counted = np.full(n + 1, -1)
            counted[lighter] = np.arange(len(lighter))
            place = counted[node][row]
            mine = np.flatnonzero(place >= 0)
            key, owner, size = place[mine] * n_bins + at[mine], row[mine], len(lighter) * n_bins
            part = np.stack([np.bincount(key, w[owner], size).reshape(-1, n_bins) for w in (gradient, curvature)], dtype=float)
            part, held = _completed(total(part), sums[:, lighter], bins), np.empty((2, n, n_bins))
            held[:, lighter], held[:, 4 * children + 1 - lighter] = part, parents - part
            found = [_weighed(_left_parts(held, todo.node, todo.feature, bins), todo.node, todo.feature, sums, bins, growth, None, draws)]
        split, cut, gain, left, splits = (np.concatenate(parts, axis=-1) for parts in zip(*found))
        good = np.flatnonzero(gain > 1e-9)
        if not len(good):
            break
        split, cut, left = split[good], cut[good], left[:, good]
        level[split, 0], level[split, 1], level[split, 4] = cut, first + n + 2 * np.arange(len(split)), gain[good]
        number, cuts = np.full(n + 1, -1), np.zeros(n + 1, np.int64)
        number[split], cuts[split] = np.arange(len(split)), cut
        # Rows go where 0 goes, unless they have a cell of the feature that splits their node.
        mine, own_cut = number[node] >= 0, cuts[node]
        own_feature = np.where(mine, bins.feature[own_cut], -1)
        goes_right = bins.zero[own_feature] > own_cut
        for feature in np.unique(bins.feature[cut]):
            cells = slice(edges[feature], edges[feature + 1])
            owner = rows.row[cells]
            same = own_feature[owner] == feature
            goes_right[owner[same]] = rows.at[cells][same] > own_cut[owner[same]]
        weight_before = np.append(sums[1], 0)[node]
        node = np.where(mine, 2 * number[node] + goes_right, -1)
        parents, sums = held[:, split] if not growth.features_per_node else None, np.stack([left, sums[:, split] - left], axis=2).reshape(2, -1)
        mine = np.flatnonzero(mine)
        value[mine] = values_of(sums)[node[mine]]
        if seen:
            seen(depth + 1, mine, value[mine], weight_before[mine])
        path = [child for i in split for child in (2 * path[i], 2 * path[i] + 1)]
        first += n
        if depth + 1 < growth.depth:
            todo = todo.below(splits, number, sums[1] >= growth.least_node, goes_right)
    return np.vstack(nodes), value


def _share(rows: Rows, fold: int) -> np.ndarray:
    return (rows.fold != fold).astype(float)


def _boosted(params: dict) -> Growth:
    sampled = "subsample" in params
    return Growth(
        int(params["max_depth"]), least_child=float(params.get("min_child_weight", 1e-6)),
        smoothing=1.0 if sampled else 1e-6, least_node=0.0,
    )


def _next_tree(rows: Rows, bins: Bins, weight: np.ndarray, margin: np.ndarray, growth: Growth, total: Sum, allowed: np.ndarray | None):
    chance = 1 / (1 + np.exp(-margin))
    return grow(rows, bins, weight * (chance - rows.label), weight * np.maximum(chance * (1 - chance), 1e-9), growth, total, allowed)


def boost(rows: Rows, bins: Bins, fold: int, params: dict, sets: dict[int, dict], total: Sum):
    """Fits on the rows outside ``fold``; yields (set, scores of all rows) when a set's rounds
    are done, and at last (None, model)."""
    sampled, growth = "subsample" in params, _boosted(params)
    teach, margin, trees = _share(rows, fold), np.zeros(len(rows.label)), []
    shared, own = np.random.default_rng([SEED, fold + 1]), np.random.default_rng([SEED, fold + 1, 1])
    for n in range(1, max(int(p["n_estimators"]) for p in sets.values()) + 1):
        weight = teach * (own.random(len(teach)) < params["subsample"]) if sampled else teach
        allowed = shared.random(len(bins.first)) < params["colsample_bytree"] if sampled else None
        tree, value = _next_tree(rows, bins, weight, margin, growth, total, allowed)
        margin += params["learning_rate"] * value
        trees.append(tree)
        for s, p in sets.items():
            if int(p["n_estimators"]) == n:
                yield s, 1 / (1 + np.exp(-margin))
    yield None, TreeModel(bins, trees, float(params["learning_rate"]))


class NotYetSummed(Exception):
    """Holds one block's part of a sum that a tree needs next."""


def boost_blocks(blocks: RDD, bins: Bins, fold: int, params: dict, rounds: int) -> TreeModel:
    """The model that ``boost`` fits, for rows in any number of packed blocks.

    The tree grows here, without rows; every sum that it needs is one Spark job. In it, each
    block grows the same tree by the sums known so far and hands over its part of the next."""
    sampled, growth, shared = "subsample" in params, _boosted(params), np.random.default_rng([SEED, fold + 1])
    held, trees, older = blocks.context.broadcast(bins), [], None
    no_rows, nothing = Rows.unpacked([b""] * 6), np.zeros(0)
    margins = blocks.map(lambda data: np.zeros(len(Rows.unpacked(data).label)))
    for n in range(rounds):
        allowed = shared.random(len(bins.first)) < params["colsample_bytree"] if sampled else None
        pairs, known = blocks.zip(margins), []

        def follow(sums: list[np.ndarray], pair: tuple, n: int = n, allowed: np.ndarray | None = allowed) -> np.ndarray:
            """A block's part of the next sum, or its new margins when the tree is done."""
            rows, margin, left = Rows.unpacked(pair[0]), pair[1], iter(sums)
            weight = _share(rows, fold)
            if sampled:
                weight *= np.random.default_rng([SEED, fold + 1, 1, n]).random(len(weight)) < params["subsample"]

            def total(part: np.ndarray) -> np.ndarray:
                for found in left:
                    return found.copy()
                raise NotYetSummed(part)

            try:
                return margin + params["learning_rate"] * _next_tree(rows, held.value, weight, margin, growth, total, allowed)[1]
            except NotYetSummed as missing:
                return missing.args[0]

        def total(part: np.ndarray) -> np.ndarray:
            known.append(pairs.map(partial(follow, list(known))).treeReduce(np.add))
            return known[-1].copy()

        trees.append(_next_tree(no_rows, bins, nothing, nothing, growth, total, allowed)[0])
        if older:
            older.unpersist()
        older, margins = margins, pairs.map(partial(follow, known)).persist(StorageLevel.MEMORY_AND_DISK)
        if n % 10 == 9:
            margins.checkpoint()  # cuts the chain of all trees before
    older.unpersist()
    return TreeModel(bins, trees, float(params["learning_rate"]))


#: Trees of a forest that one task grows, when many forests are tried or only one is fitted.
PART = 25
SMALL_PART = 5


def forest_parts(sets: dict[int, dict], size: int = PART) -> int:
    return -(-max(int(p["n_estimators"]) for p in sets.values()) // size)


def plant(rows: Rows, bins: Bins, fold: int, params: dict, sets: dict[int, dict], total: Sum, part: int = 0, size: int = PART):
    """One part of a forest, grown in full. Yields each set's (number, part of the scores of
    all rows), to be added up over the parts, and at last (None, model of this part)."""

    def shape(p: dict) -> tuple[int, int]:
        return int(p["max_depth"] or UNLIMITED_DEPTH), int(p["min_samples_split"])

    shapes = {shape(p) for p in sets.values()}
    growth = Growth(
        max(d for d, _ in shapes), least_node=min(m for _, m in shapes), least_child=1,
        features_per_node=max(1, round(len(bins.first) ** 0.5)),
    )
    teach, trees = _share(rows, fold), []
    scores = {s: np.zeros(len(teach)) for s in sets}
    most = max(int(p["n_estimators"]) for p in sets.values())
    for n in range(part * size + 1, min((part + 1) * size, most) + 1):
        weight = teach * np.random.default_rng([SEED, fold + 1, n]).poisson(1.0, len(teach))
        root = total(np.array([(weight * rows.label).sum(), weight.sum()]))
        now = {s: np.full(len(teach), root[0] / max(root[1], 1)) for s in shapes}

        def seen(depth: int, mine: np.ndarray, value: np.ndarray, weight_before: np.ndarray) -> None:
            for (most_depth, least_node), held in now.items():
                if depth <= most_depth:
                    grown = weight_before >= least_node
                    held[mine[grown]] = value[grown]

        trees.append(grow(rows, bins, -weight * rows.label, weight, growth, total, None, (fold + 1, n), seen)[0])
        for s, p in sets.items():
            if n <= int(p["n_estimators"]):
                scores[s] += now[shape(p)] / int(p["n_estimators"])
    yield from scores.items()
    yield None, TreeModel(bins, trees, None)


@dataclass(frozen=True)
class TreeModel:
    """Fitted trees. Sums of their values become probabilities, of a forest by their mean."""

    bins: Bins
    trees: list[np.ndarray]
    rate: float | None  # learning rate, none for a forest

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of a matrix of feature values."""
        total = np.zeros(len(values))
        for tree in self.trees:
            node = np.zeros(len(values), np.int64)
            while True:
                cut = tree[node, 0].astype(np.int64)
                inner = np.flatnonzero(cut >= 0)
                if not len(inner):
                    break
                feature = self.bins.feature[cut[inner]]
                right = values[inner, feature] > self.bins.cuts[feature, cut[inner] - self.bins.first[feature]]
                node[inner] = tree[node[inner], 1].astype(np.int64) + right
            total += tree[node, 2]
        return total / len(self.trees) if self.rate is None else 1 / (1 + np.exp(-self.rate * total))

    def importances(self) -> np.ndarray:
        """Each feature's part of all gains, of a forest as the mean of its trees."""
        total = np.zeros(len(self.bins.first))
        for tree in self.trees:
            inner = tree[tree[:, 0] >= 0]
            own = np.bincount(self.bins.feature[inner[:, 0].astype(int)], inner[:, 4], len(total))
            total += own / (own.sum() or 1) if self.rate is None else own
        return total / (total.sum() or 1)
