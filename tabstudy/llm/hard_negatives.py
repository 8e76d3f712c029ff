"""Hard negatives for contrastive training: other-label vectors that score just below a positive.

Anchors are compared with all rows in blocks of bounded size. Each task keeps only the pairs
that can still count, and a secondary sort brings every anchor's pairs together in order of
score. An iterator then opens a window at each positive and gives the first negatives that
fall into it, without holding an anchor's pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabstudy.storage import checkpointed

# Vector components of the anchors that are sent to every task at once (8 MB); more go in further passes.
BLOCK_VALUES = 1 << 20
# Scores that a task computes at once.
TILE_SCORES = 1 << 20
PAIRS = "anchor int, slot int, score long, id long"
LOWEST = np.iinfo(np.int64).min

Allowed = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], Iterator[np.ndarray]]


def integer_scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: by floating point where its 53 bits are enough, else by integers."""
    top = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if top < 2.0**53:
        return (anchors.astype(float) @ rows.T.astype(float)).astype(np.int64)
    return anchors @ rows.T


def first_of_each(found: np.ndarray, most: int) -> np.ndarray:
    """Of rows (anchor, slot, score, id), the first ``most`` of each anchor and slot: by falling score, then id."""
    found = found[np.lexsort((found[:, 3], -found[:, 2], found[:, 1], found[:, 0]))]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    begins = np.flatnonzero(new)
    place = np.arange(len(found)) - np.repeat(begins, np.diff(np.append(begins, len(found))))
    return found[place < most]


class AnchorBlock:
    """Some anchors' ids, labels and vectors, to compare with rows as they stream by."""

    def __init__(self, rows: list) -> None:
        self.ids = np.array([r["id"] for r in rows], np.int64)
        self.labels = np.array([r["label"] for r in rows], object)
        widths = np.array([len(r["v"]) for r in rows])
        self.by_width = {int(w): (np.flatnonzero(widths == w), np.array([r["v"] for r in rows if len(r["v"]) == w], np.int64))
                         for w in np.unique(widths)}

    def best(self, batches: Iterator[pd.DataFrame], most: int, allowed: Allowed) -> Iterator[pd.DataFrame]:
        """The ``most`` best rows of each anchor and slot among all batches.

        ``allowed`` gives a mask of anchors by rows for each slot, from the places of the
        anchors, the scores, and the rows' ids and labels.
        """
        held = np.zeros((0, 4), np.int64)
        for batch in batches:
            lengths = batch["v"].map(len)
            for width, (places, vectors) in self.by_width.items():
                rows = batch[lengths == width]
                step = max(1, TILE_SCORES // len(places))
                for start in range(0, len(rows), step):
                    tile = rows.iloc[start : start + step]
                    ids = tile["id"].to_numpy(np.int64)
                    scores = integer_scores(vectors, np.stack(tile["v"].to_numpy()).astype(np.int64).reshape(len(ids), width))
                    found = [held]
                    for slot, mask in enumerate(allowed(places, scores, ids, tile["label"].to_numpy(object))):
                        masked = np.where(mask, scores, LOWEST)
                        if len(ids) > most:
                            mask = mask & (masked >= np.partition(masked, -most, axis=1)[:, -most, None])
                        a, r = np.nonzero(mask)
                        found.append(np.column_stack([places[a], np.full(len(a), slot), scores[a, r], ids[r]]))
                    held = first_of_each(np.concatenate(found), most)
        yield pd.DataFrame(held, columns=["anchor", "slot", "score", "id"])


def windows(pairs: Iterator[tuple], most: int, low: int, high: int) -> Iterator[tuple]:
    """(anchor, positive, rank, negative, positive score, negative score) from sorted pairs.

    Pairs are keys (anchor, -score, 0 for a positive and 1 for a negative, id) in ascending
    order. Only the windows that may still take a negative are held.
    """
    now, open_ = None, []
    for anchor, fallen, kind, row in pairs:
        score = -fallen
        if anchor != now:
            now, open_ = anchor, []
        if kind == 0:
            open_.append([row, score, 0])
            continue
        open_ = [w for w in open_ if w[2] < most and low * w[1] <= 100 * score]
        for window in open_:
            if 100 * score <= high * window[1]:
                window[2] += 1
                yield anchor, window[0], window[2], row, window[1], score


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "vector") -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Components are scaled and rounded down, so scores are whole numbers that every machine
    computes alike; they must fit 64 bits. Each anchor's positives are its best ``positives``
    other rows of the same label; each positive gets the best ``negatives`` rows of other
    labels that score ``low`` to ``high`` percent of it. Ties go to the smaller id. Rows with
    a NULL id, label or vector or a NULL or non-finite component take no part; vectors of
    different lengths are never compared. Of rows that share an id, the least by label and
    vector takes part.
    """
    spark = rows.sparkSession
    v = F.col(vector_col).cast("array<double>")
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & F.forall(
        v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))))
    one = F.struct(F.col(label_col).cast("string").alias("label"), F.transform(v, lambda x: F.floor(x * scale)).alias("v"),
                   F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    whole = checkpointed(usable.groupBy(F.col(id_col).cast("long").alias("id")).agg(F.min(one).alias("one")).select("id", "one.*"))
    anchors, ints = whole.where("is_anchor").drop("is_anchor"), whole.drop("is_anchor")
    blocks = math.ceil((anchors.agg(F.sum(F.size("v") + 1)).first()[0] or 0) / BLOCK_VALUES)

    def candidates(number: int) -> DataFrame:
        """(anchor, score, kind, id): the positives of a block's anchors, and each task's best negatives."""
        block = AnchorBlock(anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).collect())

        def same_label(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
            yield (block.labels[places, None] == labels) & (block.ids[places, None] != ids)

        # at most ``positives`` rows for each anchor of the block come back
        best = ints.mapInPandas(lambda batches: block.best(batches, positives, same_label), PAIRS)
        in_order = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
        best = best.withColumn("place", F.row_number().over(in_order)).where(F.col("place") <= positives).drop("place")
        near = first_of_each(best.toPandas().to_numpy(np.int64), positives)
        slot = np.arange(len(near)) - np.searchsorted(near[:, 0], near[:, 0])
        positive = near[:, 2].astype(object)  # whole numbers of any size
        least = np.ones((len(block.ids), positives), np.int64)
        most = np.zeros((len(block.ids), positives), np.int64)
        least[near[:, 0], slot], most[near[:, 0], slot] = -(-low * positive // 100), high * positive // 100

        def in_window(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
            other = (block.labels[places, None] != labels) & (block.ids[places, None] != ids)
            for n in range(positives):
                yield other & (scores >= least[places, n, None]) & (scores <= most[places, n, None])

        far = ints.mapInPandas(lambda batches: block.best(batches, negatives, in_window), PAIRS)
        names = spark.createDataFrame(pd.DataFrame({"anchor": np.arange(len(block.ids), dtype=np.int32), "anchor_id": block.ids}))
        near = spark.createDataFrame(pd.DataFrame({"anchor_id": block.ids[near[:, 0]], "score": near[:, 2], "id": near[:, 3]}),
                                     "anchor_id long, score long, id long")
        far = far.join(F.broadcast(names), "anchor").select("anchor_id", "score", F.lit(1).alias("kind"), "id").distinct()
        return near.select("anchor_id", "score", F.lit(0).alias("kind"), "id").union(far)

    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if not blocks:
        return spark.createDataFrame([], result)
    found = [candidates(0)] if blocks == 1 else [checkpointed(candidates(number)) for number in range(blocks)]
    keys = reduce(DataFrame.union, found).rdd.map(lambda r: ((r[0], -r[1], r[2], r[3]), None))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    in_order = keys.repartitionAndSortWithinPartitions(parts, lambda key: hash(key[0]))
    return spark.createDataFrame(in_order.mapPartitions(lambda part: windows((key for key, _ in part), negatives, low, high)), result)
