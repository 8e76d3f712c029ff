"""Near-duplicate vectors by comparing tiles in principal-component order.

Unit vectors are rotated so that their leading coordinates carry most of every dot product.
Tiles of vectors that are neighbours on the first coordinate meet in one task, which compares
them block by block and a few coordinates at a time: what the rest can still add is bounded by the norms of the remaining parts, and
a pair, or a whole pair of blocks or tiles, is given up once the threshold is out of reach.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.components import connected_components, local_components
from tabstudy.llm.ranks import non_null_key
from tabstudy.storage import checkpointed

# A tile has at most this many vectors and about this many numbers. Every vector travels once
# for each tile that its own tile is compared with, so larger tiles mean less to shuffle.
TILE_ROWS = 16_384
TILE_NUMBERS = 1 << 22
# Vectors of either side that are compared at once within a task.
BLOCK_ROWS = 1024
# Rounding of rotated coordinates; pairs this near the threshold are decided on the vectors as given.
SLACK = 1e-9


def principal_axes(vectors: DataFrame, column: str, width: int) -> np.ndarray:
    """Orthonormal axes, the strongest first, of unit vectors: one small matrix per task is summed."""

    def moments(batches):
        total = np.zeros((width, width))
        for batch in batches:
            x = np.stack(batch[column].to_numpy())
            x = x / np.linalg.norm(x, axis=1, keepdims=True)
            total += x.T @ x
        yield pd.DataFrame({"row": range(width), "moment": list(total)})

    rows = vectors.select(column).mapInPandas(moments, "row int, moment array<double>")
    sums = rows.select("row", F.posexplode("moment").alias("col", "v")).groupBy("row", "col").agg(F.sum("v").alias("v")).collect()
    total = np.zeros((width, width))
    for r in sums:
        total[r["row"], r["col"]] = r["v"]
    return np.linalg.eigh(total)[1][:, ::-1]


class Rotated:
    """Vectors as given, as unit vectors along the axes, and the norms of what follows each coordinate."""

    def __init__(self, given: np.ndarray, axes: np.ndarray):
        self.given = given
        self.unit = given / np.linalg.norm(given, axis=1, keepdims=True) @ axes
        self.rest = np.sqrt(np.cumsum(self.unit[:, ::-1] ** 2, axis=1))[:, ::-1]


def near_pairs(x: Rotated, y: Rotated, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) of rows of ``x`` and ``y`` whose cosine is at least ``threshold``."""
    a, b, rest_a, rest_b = x.unit, y.unit, x.rest, y.rest
    width, done, step = a.shape[1], 0, max(4, a.shape[1] // 8)
    partial = np.zeros((len(a), len(b)))
    left = right = None
    while done < width:
        upto = min(width, done + step)
        if left is None:
            partial += a[:, done:upto] @ b[:, done:upto].T
            bound = partial if upto == width else partial + np.outer(rest_a[:, upto], rest_b[:, upto])
            open_ = bound >= threshold - SLACK
            count = np.count_nonzero(open_)
            if count * 16 < open_.size or upto == width:
                left, right = np.nonzero(open_)
                partial = partial[left, right]
        else:
            partial = partial + np.einsum("ij,ij->i", a[left, done:upto], b[right, done:upto])
            reach = partial if upto == width else partial + rest_a[left, upto] * rest_b[right, upto]
            kept = reach >= threshold - SLACK
            left, right, partial = left[kept], right[kept], partial[kept]
        if left is not None and not len(left):
            break
        done, step = upto, step * 2
    close = np.nonzero(np.abs(partial - threshold) <= SLACK)[0] if len(left) else left
    if len(close):
        i, j = x.given[left[close]], y.given[right[close]]
        cosine = np.einsum("ij,ij->i", i, j) / (np.linalg.norm(i, axis=1) * np.linalg.norm(j, axis=1))
        kept = np.ones(len(left), bool)
        kept[close] = cosine >= threshold
        left, right = left[kept], right[kept]
    return left, right


def tile_links(ids: np.ndarray, copies: np.ndarray, given: np.ndarray, cut: int, axes: np.ndarray,
               threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """(links, smallest id reached) of each vector, from pairs of the first ``cut`` with the others.

    If there are no others, the first are compared with each other. Of each block's pairs only
    their number and one edge per vector are kept, so a tile full of near copies needs no more memory.
    """
    place = np.empty(len(ids), np.int64)
    place[np.argsort(ids, kind="stable")] = np.arange(len(ids))
    apart = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    sides = []
    for rows in (np.arange(cut), np.arange(cut, len(ids))):
        rows = rows[np.argsort(given[rows] @ axes[:, 0] / np.linalg.norm(given[rows], axis=1), kind="stable")]
        blocks = [rows[at: at + BLOCK_ROWS] for at in range(0, len(rows), BLOCK_ROWS)]
        sides.append([(block, Rotated(given[block], axes)) for block in blocks])
    links, edges = np.zeros(len(ids)), []
    for p, (left, x) in enumerate(sides[0]):
        for q, (right, y) in enumerate(sides[1] or sides[0][p:]):
            if max(y.unit[0, 0] - x.unit[-1, 0], x.unit[0, 0] - y.unit[-1, 0]) > apart:
                continue
            i, j = near_pairs(x, y, threshold)
            if not sides[1] and q == 0:
                i, j = i[i < j], j[i < j]
            if len(i):
                i, j = left[i], right[j]
                links += np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
                reached = local_components(len(ids), place[i], place[j])
                moved = np.nonzero(reached != np.arange(len(ids)))[0]
                edges.append((moved, reached[moved]))
    if not edges:
        return links, ids
    return links, np.sort(ids)[local_components(len(ids), *(np.concatenate(ends) for ends in zip(*edges)))[place]]


def near_vectors(vectors: DataFrame, threshold: float, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """(id, n_links, component) for every row.

    Two rows link if their labels are equal and not NULL and the cosine of their vectors,
    in double precision, is at least ``threshold`` (above 0). ``component`` is the smallest
    id that links lead to, the row's own included. NULL, empty and zero vectors and those
    with NULL or non-finite values link with nothing, nor do vectors of different lengths.
    Equal vectors are compared once and counted as often as they occur.
    """
    named = vectors.select(
        F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    usable = F.col("label").isNotNull() & finite & F.exists("v", lambda x: x != 0)
    held = checkpointed(named.withColumn("group", F.when(usable, F.concat_ws(
        ":", F.size("v").cast("string"), non_null_key("label")))).withColumn("code", F.when(usable, F.xxhash64("label", "v"))))
    known = held.where(F.col("group").isNotNull())
    classes = checkpointed(known.groupBy("group", "code", "v").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n")))
    links = [_class_links(classes.where(F.size("v") == r["w"]), r["w"], threshold)
             for r in classes.select(F.size("v").alias("w")).distinct().collect()]
    if not links:
        return held.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    found = checkpointed(found)
    reach = connected_components(found.where(F.col("first") != F.col("to")).select(F.col("first").alias("a"), F.col("to").alias("b")))
    counts = found.groupBy("first").agg(F.sum("links").alias("links"))
    summed = classes.join(counts, "first", "left").join(reach.withColumnRenamed("node", "first"), "first", "left").select(
        "group", "code", "v", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "first").alias("component"))
    return held.join(summed, ["group", "code", "v"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))


def _class_links(classes: DataFrame, width: int, threshold: float) -> DataFrame:
    """(first, to, links): links of each class of equal vectors, and a class it is connected to."""
    axes = principal_axes(classes, "v", width)
    lead = F.aggregate(F.zip_with("v", F.array(*[F.lit(float(x)) for x in axes[:, 0]]), lambda a, b: a * b), F.lit(0.0), lambda s, x: s + x)
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    # The global sort takes its bounds from a sample, so tasks stay even however the coordinates crowd.
    rows = min(TILE_ROWS, max(BLOCK_ROWS, TILE_NUMBERS // width))
    placed = classes.withColumn("lead", lead / norm).orderBy("group", "lead", "first").withColumn("at", F.monotonically_increasing_id())
    tiled = checkpointed(placed.select("group", "first", "n", "v", "lead", (F.col("at") - F.col("at") % rows).alias("tile")))
    spans = tiled.groupBy("group", "tile").agg(F.min("lead").alias("low"), F.max("lead").alias("high"))
    apart = math.sqrt(max(0.0, 2 - 2 * threshold)) + SLACK
    other = spans.select("group", F.col("tile").alias("other"), F.col("low").alias("other_low"))
    pairs = checkpointed(spans.join(other, "group").where(
        (F.col("tile") <= F.col("other")) & (F.col("other_low") - F.col("high") <= apart)).select("group", "tile", "other"))
    left = tiled.join(pairs, ["group", "tile"]).select("group", "tile", "other", F.lit(0).alias("side"), "first", "n", "v")
    right = tiled.withColumnRenamed("tile", "other").join(pairs.where(F.col("tile") != F.col("other")), ["group", "other"]).select(
        "group", "tile", "other", F.lit(1).alias("side"), "first", "n", "v")

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "first"])
        ids = rows["first"].to_numpy()
        links, to = tile_links(ids, rows["n"].to_numpy(), np.stack(rows["v"].to_numpy()), int((rows["side"] == 0).sum()), axes, threshold)
        kept = links > 0
        return pd.DataFrame({"first": ids[kept], "to": to[kept], "links": links[kept].astype(np.int64)})

    return left.union(right).groupBy("group", "tile", "other").applyInPandas(compared, "first long, to long, links long")
