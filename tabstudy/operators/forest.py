"""A random forest of two classes for features with thousands of candidate thresholds.

MLlib's forest sends a full histogram of every candidate per node and partition. With 10,000
candidates and depth 10 these outweigh the rows by far. Here only the few nodes with very many
rows are split from histograms. The rows of every smaller node travel once, to one task, which
grows all that lies below it. Where all training rows are that few, each task gets them once and
grows its share of the trees. Trees, bagging and splits follow MLlib's rules: weighted Gini
impurity, square root of the features per node, and leaves with equal predictions merged.

How often a tree draws a row follows from a hash of the row, and a node's features from its
place in the tree, so a forest does not depend on how its rows are stored or dealt.
"""

from __future__ import annotations

import itertools
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Functions of this module travel to the executors whole, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node with more drawn rows is split from summed histograms; a smaller one fits one task, in under 1 GB of memory.
NODE_ROWS = 6_000_000
# A smaller one is split by counting its rows per bin, and from here on by sorting them, which then fit a core's cache.
LEVEL_ROWS = 65_536
# Rows a task holds at once while it counts classes, and while it counts values or deals rows out to the nodes.
COUNTED_ROWS, DEALT_ROWS = 1_000_000, 100_000
# Of these it counts so many at a time, which a core's cache can hold.
CACHED_ROWS = 60_000
VALUE_SLICES = 4096
# Up to so many different values, over all features, are ranked in one place.
HELD_VALUES = 1_000_000
# A split must leave less than this share of the impurity, so that rounding never makes one.
LESS = 1 - 1e-12
COLUMNS = ("feature", "bin", "left", "zeros", "ones")

VALUES = "feature int, value double, n long"
BLOCKS = "rows int, bins binary, label binary, draw binary"
DEALT = "tree int, node int, path long, levels int, rows int, bins binary, drawn binary"
COUNTS = "tree int, node int, feature int, counts binary"
SPLITS = "tree int, node int, feature int, bin int, rest double, left array<long>, right array<long>"
GROWN = "tree int, node int, feature array<int>, bin array<int>, left array<int>, zeros array<long>, ones array<long>"

# How often a bootstrap draws a row (Poisson of mean 1), by 16 random bits.
DRAWS = np.searchsorted(np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]),
                        (np.arange(65536) + 0.5) / 65536).astype(np.uint8)

# Draws of a row by its label and draws in five bits: in all, and from bit 32 on of class 1.
HELD_SUMS = np.array([k & 15 | (k & 15) * (k >> 4) << 32 for k in range(32)], np.int64)
ROWS = (1 << 32) - 1


def mixed(x: np.ndarray) -> np.ndarray:
    """64 well-mixed bits for each 64-bit number."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def root_paths(seed: int, trees: int) -> np.ndarray:
    return mixed(mixed(np.arange(1, trees + 1, dtype=np.uint64)) + np.uint64(seed))


def child_paths(paths: np.ndarray) -> np.ndarray:
    """Left and right path below each node, in turn."""
    return mixed(paths[:, None] * np.uint64(3) + np.array([1, 2], np.uint64)).ravel()


def node_features(paths: np.ndarray, width: int, per_node: int) -> np.ndarray:
    """The features that each node may split on, by its path."""
    places = mixed(np.arange(1, width + 1, dtype=np.uint64))
    return np.argsort(mixed(paths[:, None] ^ places), axis=1, kind="stable")[:, :per_node]


def drawn(draw: np.ndarray, path: np.uint64, bagged: bool) -> np.ndarray:
    return DRAWS[mixed(draw ^ path) & np.uint64(0xFFFF)] if bagged else np.ones(len(draw), np.uint8)


def rest_impurity(ones, rows, all_ones, all_rows):
    """Half the Gini impurity times rows that a split leaves on its two sides."""
    other, other_ones = all_rows - rows, all_ones - ones
    return ones * (rows - ones) / rows + other_ones * (other - other_ones) / other


def best_bins(keys: np.ndarray, top: int, sums: np.ndarray):
    """(node, bin, rest, sums left of it) of each node's best split on one feature.

    A row's key holds from high to low its node, its bin in ``top`` bits, and what HELD_SUMS counts;
    ``sums`` has the drawn rows of each node, and from bit 32 on those of class 1.
    """
    keys.sort()
    last = np.flatnonzero((keys[1:] ^ keys[:-1]) > 31)  # a value's last row; after a node's last value nothing is left
    ends = keys.take(last) >> 5
    at = (ends >> top).astype(np.int64)
    draws = (keys & 15).astype(np.uint32)
    upto = np.cumsum(draws, dtype=np.uint32).take(last).astype(np.int64)
    draws *= (keys >> 4 & 1).astype(np.uint32)
    upto |= np.cumsum(draws, dtype=np.uint32).take(last).astype(np.int64) << 32
    left = upto - (np.cumsum(sums) - sums).take(at)
    inner = left != sums[at]
    if not inner.all():
        at, left, ends = at[inner], left[inner], ends[inner]
    if not len(at):
        return at, at, np.zeros(0), left
    total, ones = (part.astype(np.float64).take(at) for part in (sums & ROWS, sums >> 32))
    rest = rest_impurity((left >> 32).astype(np.float64), (left & ROWS).astype(np.float64), ones, total)
    begins = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
    least = np.repeat(np.minimum.reduceat(rest, begins), np.diff(np.r_[begins, len(at)]))
    first = np.flatnonzero(rest == least)
    chosen = first[np.searchsorted(first, begins)]
    return at[begins], (ends[chosen] & ((1 << top) - 1)).astype(np.int64), rest[chosen], left[chosen]


@dataclass
class Tree:
    """Nodes as columns; a node's right child follows its left one, and a leaf has feature -1."""

    feature: list[int] = field(default_factory=lambda: [-1])
    bin: list[int] = field(default_factory=lambda: [0])
    left: list[int] = field(default_factory=lambda: [0])
    zeros: list[int] = field(default_factory=lambda: [0])
    ones: list[int] = field(default_factory=lambda: [0])

    def divide(self, node: int, split) -> int:
        """Split a leaf if that lowers its impurity; returns its left child, or 0."""
        zeros, ones = (a + b for a, b in zip(split["left"], split["right"]))
        self.zeros[node], self.ones[node] = zeros, ones
        if not split["rest"] < ones * zeros / max(ones + zeros, 1) * LESS:
            return 0
        child = len(self.feature)
        self.feature[node], self.bin[node], self.left[node] = split["feature"], split["bin"], child
        for side in (split["left"], split["right"]):
            for name, value in zip(COLUMNS, (-1, 0, 0, *side)):
                getattr(self, name).append(value)
        return child

    def merged(self) -> "Tree":
        """The tree with leaves of one parent made one where both predict the same class."""
        for node in reversed(range(len(self.feature))):
            if self.feature[node] >= 0:
                a, b = self.left[node], self.left[node] + 1
                if self.feature[a] == self.feature[b] == -1 and (self.ones[a] > self.zeros[a]) == (self.ones[b] > self.zeros[b]):
                    self.feature[node] = -1
        return self

    def graft(self, node: int, below) -> None:
        """Put a grown tree in the place of a leaf."""
        shift = len(self.feature) - 1
        for name in COLUMNS:
            values = [int(v) for v in below[name]]
            if name == "left":
                values = [v + shift for v in values]
            getattr(self, name)[node] = values[0]
            getattr(self, name).extend(values[1:])


def grow(bins, held, path: np.uint64, levels: int, per_node: int) -> Tree:
    """The tree over drawn rows; ``bins`` is (feature, row), ``held`` a row's label and draws.

    Nodes over ``LEVEL_ROWS`` rows are split one by one from counts, what lies below the others level by level.
    """
    tree, open_ = Tree(), [(0, bins, held, path, levels)]
    while open_:
        node, bins, held, path, levels = open_.pop()
        if len(held) <= LEVEL_ROWS or not levels:
            tree.graft(node, grow_levels(bins, held, path, levels, per_node))
            continue
        label, weight = (held >> 4).astype(np.int64), (held & 15).astype(np.float64)
        found = [{"feature": int(f)} | split_counts(class_counts(bins[f], label, weight, int(bins[f].max()) + 1))
                 for f in node_features(np.array([path], np.uint64), len(bins), per_node)[0]]
        best = min(found, key=lambda split: split["rest"])
        if child := tree.divide(node, best):
            left = bins[best["feature"]] <= best["bin"]
            for place, side, counts, below in zip((child, child + 1), (left, ~left), (best["left"], best["right"]),
                                                  child_paths(np.array([path], np.uint64))):
                if all(counts):  # rows of one class stay a leaf
                    rows = np.flatnonzero(side)
                    open_.append((place, bins.take(rows, axis=1), held[rows], below, levels - 1))
    return tree


def class_counts(bins, label, weight, size: int) -> np.ndarray:
    """Drawn rows per bin and class."""
    return np.bincount(bins.astype(np.int64) * 2 + label, weight, 2 * size).astype(np.int64)


def split_counts(counts: np.ndarray) -> dict:
    """The best split of a node on one feature by its ``class_counts``; bin -1 if there is none."""
    below = np.cumsum(counts.reshape(-1, 2), axis=0)
    total, rows = below[-1], below.sum(axis=1)
    inner = np.flatnonzero((rows > 0) & (rows < rows[-1]))
    bin_, rest, left = -1, np.inf, np.zeros(2, np.int64)
    if len(inner):
        found = rest_impurity(below[inner, 1], rows[inner], total[1], rows[-1])
        bin_, rest = int(inner[found.argmin()]), float(found.min())
        left = below[bin_]
    return {"bin": bin_, "rest": rest, "left": left.tolist(), "right": (total - left).tolist()}


def grow_levels(bins, held, path: np.uint64, levels: int, per_node: int) -> dict[str, np.ndarray]:
    """The columns of a tree, grown level by level."""
    n, values, top = len(held), bins.ravel(), int(bins.max()).bit_length()
    kind = np.uint32 if top + 5 + levels <= 32 else np.uint64
    rows, node, paths = np.arange(n), np.zeros(n, np.int64), np.array([path], np.uint64)
    sums = HELD_SUMS.take(held).sum(keepdims=True)
    out: dict[str, list] = {name: [] for name in COLUMNS}
    made = 1
    for level in range(levels + 1):
        total, ones = sums & ROWS, sums >> 32
        feature, cut, left = np.full(len(paths), -1), np.zeros(len(paths), np.int64), np.zeros(len(paths), np.int64)
        if level < levels:
            rest = ones * (total - ones) / np.maximum(total, 1) * LESS
            keys = node.astype(kind) << (top + 5) | held
            for options in node_features(paths, len(bins), per_node).T:
                own = values.take((options * n).take(node) + rows).astype(kind)
                at, bin_, found, below = best_bins(keys | own << 5, top, sums)
                better = found < rest[at]
                at = at[better]
                feature[at], cut[at], rest[at], left[at] = options[at], bin_[better], found[better], below[better]
        split = feature >= 0
        order = np.cumsum(split) - 1
        for name, column in zip(COLUMNS, (feature, cut, np.where(split, made + 2 * order, 0), total - ones, ones)):
            out[name].append(column)
        if not split.any():
            break
        made += 2 * int(split.sum())
        sums = np.stack([left, sums - left], axis=1)[split].ravel()
        paths = child_paths(paths[split])
        if level + 1 < levels:  # the last level has leaves only, and their sums are known
            if not split.all():
                inner = split.take(node)
                rows, node, held = rows[inner], node[inner], held[inner]
            node = (2 * order).take(node) + (values.take((feature * n).take(node) + rows) > cut.take(node))
    return {name: np.concatenate(columns) for name, columns in out.items()}


def node_rows(bins, draw, tree: Tree, root: np.uint64, bagged: bool, nodes: list[int]):
    """(node, rows, draws) of the rows that a partly grown tree draws into each of its ``nodes``."""
    weight = drawn(draw, root, bagged)
    rows = np.flatnonzero(weight)
    if len(tree.feature) > 1:
        feature, cut, left = np.array(tree.feature), np.array(tree.bin), np.array(tree.left)
        values, starts, place, inner = bins.ravel(), feature * bins.shape[1], np.zeros(len(rows), np.int64), np.arange(len(rows))
        while len(inner):
            at = place.take(inner)
            place[inner] = at = left.take(at) + (values.take(starts.take(at) + rows.take(inner)) > cut.take(at))
            inner = inner[(feature >= 0).take(at)]
        order = np.argsort(place.astype(np.uint16 if len(feature) < 65536 else np.int64), kind="stable")
        rows, place = rows[order], place[order]
    for node in nodes:
        own = rows if len(tree.feature) == 1 else rows[slice(*np.searchsorted(place, [node, node + 1]))]
        yield node, own, weight[own]


def block(r: dict, thresholds) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bins, label, draw) of the rows in one block."""
    return (from_planes(r["bins"], len(thresholds), two_byte_features(thresholds)), np.frombuffer(r["label"], np.uint8),
            np.frombuffer(r["draw"], np.uint64))


def joined(blocks: list[tuple]) -> tuple:
    return tuple(np.concatenate(part, axis=-1) for part in zip(*blocks))


def held_blocks(batches: Iterator[pa.RecordBatch], thresholds, most: int):
    """(bins, label, draw) of the rows in a task, about ``most`` at a time."""
    held, n = [], 0
    for batch in batches:
        for r in batch.to_pylist():
            held.append(block(r, thresholds))
            n += r["rows"]
            if n >= most:
                yield joined(held)
                held, n = [], 0
    if held:
        yield joined(held)


def row_values(batch: pa.RecordBatch) -> np.ndarray:
    """The features of each row, one row after the other."""
    return batch.column("x").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def value_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(feature, value, n) of the rows in a task, about ``DEALT_ROWS`` at a time."""
    held, n = [], 0
    for batch in itertools.chain(batches, [None]):
        if batch is not None and batch.num_rows:
            held.append(row_values(batch))
            n += batch.num_rows
        if held and (batch is None or n >= DEALT_ROWS):
            for feature, column in enumerate(np.concatenate(held).T):
                values, counts = np.unique(column, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), feature, np.int32)), pa.array(values),
                                                  pa.array(counts.astype(np.int64))], names=["feature", "value", "n"])
            held, n = [], 0


def candidate_thresholds(rows: DataFrame, max_bins: int) -> tuple[int, list[np.ndarray]]:
    """The number of rows, and up to ``max_bins`` - 1 thresholds per feature: all its values, or else evenly filled quantiles."""
    counts = rows.select("x").mapInArrow(value_counts, VALUES).groupBy("feature", "value").agg(
        F.sum("n").alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("values"), F.sum("n").alias("total"),
                                              F.min("value").alias("low"), F.max("value").alias("high"))
        found = {r["feature"]: r for r in sizes.collect()}
        wide = [f for f, r in found.items() if r["values"] > max_bins]
        ranked = bool(wide) and sum(r["values"] for r in found.values()) > HELD_VALUES
        if ranked:
            held = quantile_values(counts.where(F.col("feature").isin(wide)), sizes, max_bins).unionByName(
                counts.where(~F.col("feature").isin(wide)).select("feature", "value")).toArrow()
        else:
            held = counts.toArrow()
    finally:
        counts.unpersist()
    features, values = held["feature"].to_numpy(), held["value"].to_numpy()
    points = []
    for f in range(len(found)):
        at = np.flatnonzero(features == f)
        at = at[np.argsort(values[at])]
        if f in wide and not ranked:
            share = np.floor((np.cumsum(held["n"].to_numpy()[at]) - 1) * max_bins / found[f]["total"])
            at = at[np.r_[share[1:] != share[:-1], True]]
        # Halfway between neighbours where all values are known, as rows to be scored may lie between.
        points.append(values[at][:-1] if f in wide else (values[at][:-1] + values[at][1:]) / 2)
    return (found[0]["total"] if found else 0), points


def quantile_values(counts: DataFrame, sizes: DataFrame, max_bins: int) -> DataFrame:
    """(feature, value): the largest value of each of ``max_bins`` evenly filled shares of a feature's rows."""
    place = (F.col("value") - F.col("low")) / (F.col("high") - F.col("low")) * VALUE_SLICES
    sliced = counts.join(F.broadcast(sizes), "feature").withColumn("slice", F.floor(place))  # a row per feature
    before = sliced.groupBy("feature", "slice").agg(F.sum("n").alias("here")).withColumn(
        "before", F.sum("here").over(Window.partitionBy("feature").orderBy("slice")) - F.col("here"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("feature", "slice").orderBy("value"))
    share = F.floor((upto - 1) * max_bins / F.col("total"))
    return (sliced.join(before, ["feature", "slice"]).select("feature", "value", share.alias("share"))
            .groupBy("feature", "share").agg(F.max("value").alias("value")).select("feature", "value"))


class ForestClassifier(Estimator):
    """Fits the forest to a vector or an array of features; ``draw_col`` holds a hash of each row, by which trees draw it."""

    def __init__(self, label: str, features: str, trees: int, depth: int, max_bins: int, seed: int,
                 draw_col: str = "draw", node_rows: int = NODE_ROWS):
        super().__init__()
        if max_bins > 65536:
            raise ValueError("a forest takes at most 65,536 bins per feature")
        self.label, self.features, self.draw_col = label, features, draw_col
        self.trees, self.depth, self.max_bins, self.seed, self.node_rows = trees, depth, max_bins, seed, node_rows

    def _fit(self, dataset: DataFrame) -> "ForestModel":
        known = F.when(F.col(self.label).isin(0, 1), F.col(self.label).cast("double")).otherwise(
            F.raise_error(F.lit("a label must be 0 or 1")).cast("double"))
        rows = dataset.select(F.col(self.draw_col).alias("draw"), known.alias("label"),
                              feature_values(dataset, self.features).alias("x"))
        n, thresholds = candidate_thresholds(rows, self.max_bins)
        if not n:
            raise ValueError("a forest needs training rows")
        tasks = max(dataset.sparkSession.sparkContext.defaultParallelism, -(-n // COUNTED_ROWS))
        blocks = rows.mapInArrow(binned(thresholds), BLOCKS).repartition(tasks).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return ForestModel(self.features, self._grown(blocks, n, thresholds), thresholds)
        finally:
            blocks.unpersist()

    def _grown(self, blocks: DataFrame, n: int, thresholds: list[np.ndarray]) -> list[Tree]:
        """The trees over ``n`` rows."""
        width, bagged = len(thresholds), self.trees > 1
        per_node = math.ceil(math.sqrt(width)) if bagged else width
        roots = root_paths(self.seed, self.trees)
        trees = [Tree() for _ in roots]
        if n <= self.node_rows:
            shares = min(self.trees, blocks.sparkSession.sparkContext.defaultParallelism)
            copies = blocks.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
            grown = copies.repartitionById(shares, "share").mapInArrow(
                share_grower(roots, shares, n, thresholds, self.depth, per_node, bagged), GROWN)
            for r in grown.collect():
                trees[r["tree"]].graft(r["node"], r)
            return [tree.merged() for tree in trees]
        open_ = {(t, 0): (path, self.depth, n) for t, path in enumerate(roots)}  # path, levels below, rows
        while large := {k: v for k, v in open_.items() if v[2] > self.node_rows and v[1] > 0}:
            options = {k: node_features(np.array([v[0]]), width, per_node)[0].tolist() for k, v in large.items()}
            counted = blocks.mapInArrow(node_counts(trees, roots, options, thresholds, bagged), COUNTS)
            splits = counted.groupBy("tree", "node", "feature").applyInPandas(best_split, SPLITS).collect()
            for (t, node), (path, levels, _) in large.items():
                del open_[t, node]
                own = sorted((s for s in splits if (s["tree"], s["node"]) == (t, node)),
                             key=lambda s: (s["rest"], options[t, node].index(s["feature"])))
                if own and (cut := trees[t].divide(node, own[0])):
                    for below, child, (zeros, ones) in zip(child_paths(np.array([path])), (cut, cut + 1), (own[0]["left"], own[0]["right"])):
                        if levels > 1 and zeros and ones:
                            open_[t, child] = (below, levels - 1, zeros + ones)
        if open_:
            dealt = blocks.mapInArrow(dealt_rows(trees, roots, open_, thresholds, bagged), DEALT)
            dealt = dealt.repartition(min(2000, len(open_)), "tree", "node")
            for r in dealt.groupBy("tree", "node").applyInPandas(node_grower(width, two_byte_features(thresholds), per_node), GROWN).collect():
                trees[r["tree"]].graft(r["node"], r)
        return [tree.merged() for tree in trees]


def feature_values(dataset: DataFrame, name: str) -> Column:
    """A column of features as an array, whether it holds vectors or arrays."""
    return F.col(name) if isinstance(dataset.schema[name].dataType, ArrayType) else vector_to_array(name)


def binned(thresholds: list[np.ndarray]):
    wide = two_byte_features(thresholds)

    def run(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = row_values(batch)
            bins = byte_planes(np.stack([np.searchsorted(t, x[:, i]) for i, t in enumerate(thresholds)]), wide)
            label = batch.column("label").to_numpy(zero_copy_only=False).astype(np.uint8)
            draw = batch.column("draw").to_numpy(zero_copy_only=False).astype(np.int64)
            yield row_batch(rows=batch.num_rows, bins=bins.tobytes(), label=label.tobytes(), draw=draw.tobytes())
    return run


def row_batch(**values) -> pa.RecordBatch:
    """One row; whole numbers are 32 bits wide except a path."""
    kinds = {name: pa.binary() if isinstance(v, bytes) else pa.int64() if name == "path" else pa.int32()
             for name, v in values.items()}
    return pa.RecordBatch.from_arrays([pa.array([v], kinds[name]) for name, v in values.items()], names=list(values))


def two_byte_features(thresholds) -> list[int]:
    return [f for f, t in enumerate(thresholds) if len(t) > 255]


def byte_planes(bins: np.ndarray, wide: list[int]) -> np.ndarray:
    """The low bytes of all features, then the high ones of those that have any."""
    return np.concatenate([(bins & 255).astype(np.uint8), (bins[wide] >> 8).astype(np.uint8)])


def from_planes(data: bytes, width: int, wide: list[int]) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(width + len(wide), -1)
    bins = planes[:width].astype(np.uint16)
    bins[wide] |= planes[width:].astype(np.uint16) << 8
    return bins


def node_counts(trees, roots, options, thresholds, bagged):
    """Drawn rows per bin and class of the features on which the large nodes may split."""
    def run(batches):
        for held in held_blocks(batches, thresholds, COUNTED_ROWS):
            parts = [[np.ascontiguousarray(column[..., at:at + CACHED_ROWS]) for column in held]
                     for at in range(0, len(held[1]), CACHED_ROWS)]
            for t in sorted({t for t, _ in options}):
                nodes, sums = [node for tree, node in options if tree == t], {}
                for bins, label, draw in parts:
                    for node, rows, weight in node_rows(bins, draw, trees[t], roots[t], bagged, nodes):
                        own = label.take(rows)
                        for f in options[t, node]:
                            counts = class_counts(bins[f].take(rows), own, weight, len(thresholds[f]) + 1)
                            sums[node, f] = sums.get((node, f), 0) + counts
                for (node, f), counts in sums.items():
                    yield row_batch(tree=t, node=node, feature=f, counts=counts.tobytes())
    return run


def best_split(parts: pd.DataFrame) -> pd.DataFrame:
    """The best split of one node on one feature, from the counts of all tasks."""
    key, split = parts.iloc[0], split_counts(sum(np.frombuffer(c, np.int64) for c in parts["counts"]))
    return pd.DataFrame([{name: key[name] for name in ("tree", "node", "feature")} | split])


def dealt_rows(trees, roots, open_, thresholds, bagged):
    """The drawn rows of each open node, for the task that grows it."""
    wide = two_byte_features(thresholds)

    def run(batches):
        for bins, label, draw in held_blocks(batches, thresholds, DEALT_ROWS):
            planes = byte_planes(bins, wide)
            for t in sorted({t for t, _ in open_}):
                nodes = [node for tree, node in open_ if tree == t]
                for node, rows, weight in node_rows(bins, draw, trees[t], roots[t], bagged, nodes):
                    path, levels, _ = open_[t, node]
                    if len(rows):
                        yield row_batch(tree=t, node=node, path=int(path.astype(np.int64)), levels=levels, rows=len(rows),
                                        bins=pa.compress(planes.take(rows, axis=1).tobytes(), "zstd", asbytes=True), drawn=(label[rows] << 4 | weight).tobytes())
    return run


def node_grower(width: int, wide: list[int], per_node: int):
    def run(parts: pd.DataFrame) -> pd.DataFrame:
        sizes = parts["rows"] * (width + len(wide))
        bins = np.concatenate([from_planes(pa.decompress(b, int(size), "zstd", asbytes=True), width, wide)
                               for b, size in zip(parts["bins"], sizes)], axis=1)
        held = np.concatenate([np.frombuffer(d, np.uint8) for d in parts["drawn"]])
        key = parts.iloc[0]
        tree = grow(bins, held, np.int64(key["path"]).astype(np.uint64), int(key["levels"]), per_node)
        return pd.DataFrame({"tree": [key["tree"]], "node": [key["node"]]} | {name: [getattr(tree, name)] for name in COLUMNS})
    return run


def share_grower(roots, shares: int, n: int, thresholds, depth: int, per_node: int, bagged: bool):
    """Every tree of a share, from all ``n`` rows."""
    kinds = [pa.list_(pa.int32())] * 3 + [pa.list_(pa.int64())] * 2

    def run(batches):
        held, filled = {}, {}
        for batch in batches:
            for i in range(batch.num_rows):  # one by one into their place, so that they are never held twice
                r = batch.slice(i, 1).to_pylist()[0]
                share, begin = r["share"], filled.get(r["share"], 0)
                if share not in held:
                    held[share] = np.empty((len(thresholds), n), np.uint16), np.empty(n, np.uint8), np.empty(n, np.uint64)
                filled[share] = begin + r["rows"]
                for whole, part in zip(held[share], block(r, thresholds)):
                    whole[..., begin:filled[share]] = part
        for share in sorted(held):
            bins, label, draw = held.pop(share)
            for t in range(share, len(roots), shares):
                weight = drawn(draw, roots[t], bagged)
                rows = np.flatnonzero(weight)
                if len(rows):
                    tree = grow(bins.take(rows, axis=1), label[rows] << 4 | weight[rows], roots[t], depth, per_node)
                    columns = [pa.array([getattr(tree, name)], kind) for name, kind in zip(COLUMNS, kinds)]
                    place = [pa.array([t], pa.int32()), pa.array([0], pa.int32())]
                    yield pa.RecordBatch.from_arrays(place + columns, names=["tree", "node", *COLUMNS])
    return run


class ForestModel(Model):
    """Scores rows with the mean over trees of the leaf's share of class 1."""

    def __init__(self, features: str, trees: list[Tree], thresholds: list[np.ndarray]):
        super().__init__()
        self.features, self.trees, self.width = features, trees, len(thresholds)
        self.tables = []
        for tree in trees:
            feature, left = np.array(tree.feature), np.array(tree.left)
            zeros, ones = np.array(tree.zeros), np.array(tree.ones)
            leaf = feature < 0
            cut = np.array([np.inf if f < 0 else thresholds[f][b] for f, b in zip(tree.feature, tree.bin)])
            if zeros[0] + ones[0]:  # a tree that drew no row says nothing
                self.tables.append((np.maximum(feature, 0), cut, np.where(leaf, np.arange(len(leaf)), left),
                                    ones / np.maximum(zeros + ones, 1)))

    @property
    def featureImportances(self) -> DenseVector:
        """Each tree's impurity drops by feature, weighted by drawn rows, as shares, averaged over the trees."""
        found = np.zeros(self.width)
        for tree in self.trees:
            feature, left, zeros, ones = (np.array(v) for v in (tree.feature, tree.left, tree.zeros, tree.ones))
            impurity = ones * zeros / np.maximum(ones + zeros, 1)
            at = np.flatnonzero(feature >= 0)
            drops = np.bincount(feature[at], impurity[at] - impurity[left[at]] - impurity[left[at] + 1], self.width)
            found += drops / (drops.sum() or 1.0)
        return DenseVector(found / (found.sum() or 1.0))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        tables, width = self.tables, self.width

        @F.arrow_udf("double")
        def share(x: pa.Array) -> pa.Array:
            values = x.flatten().to_numpy(zero_copy_only=False)
            begins, found = np.arange(len(x)) * width, np.zeros(len(x))
            for feature, cut, left, ones in tables:
                node = np.zeros(len(x), np.int64)
                while True:
                    below = left[node] + (values[begins + feature[node]] > cut[node])
                    if (below == node).all():
                        break
                    node = below
                found += ones[node]
            return pa.array(found / max(len(tables), 1))

        scored = dataset.withColumn("__share", share(feature_values(dataset, self.features)))
        return scored.withColumns({
            "probability": array_to_vector(F.array(1 - F.col("__share"), F.col("__share"))),
            "prediction": (F.col("__share") > 0.5).cast("double"),
        }).drop("__share")
