"""SimHash near-duplicates: 64-bit fingerprints linked through BK-trees.

Two fingerprints within ``radius`` bits of each other agree on all but ``radius`` of any
set of bit blocks. Fingerprints are therefore dealt out by the blocks they may agree on,
and each deal is searched with a BK-tree of its own. The trees travel by shuffle, not by
broadcast, because all fingerprints together grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.components import connected_components, local_components
from tabstudy.storage import checkpointed

# A deal with more fingerprints than this is dealt again by blocks of its other bits. After
# that at most 2^14 different fingerprints can agree, which bounds what one tree holds.
TREE_ROWS = 4096
FIRST_BLOCKS = (22, 21, 21)
FINE_BLOCKS = 9


def fingerprints(texts: pd.Series, shingle_words: int = 3) -> np.ndarray:
    """SimHash of each text (bytes) as uint64; texts without words get 0.

    A-Z are lower-cased, words are runs of bytes other than ASCII white space, and shingles
    of ``shingle_words`` words count as often as they occur; a shorter text is one shingle.
    A bit is set if it is set in more than half of the shingles' XXH64 hashes (seed 42).
    """
    from xxhash import xxh64_intdigest

    out = np.zeros(len(texts), np.uint64)
    for i, text in enumerate(texts):
        words = text.lower().split() if text else ()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        k = min(shingle_words, len(words))
        spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())
        n = len(words) - k + 1
        ones = np.zeros(64, np.int64)
        hashes = np.fromiter((xxh64_intdigest(joined[a:b], 42) for a, b in spans), np.uint64, n)
        for at in range(0, n, 1 << 16):
            bits = np.unpackbits(hashes[at: at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0]
    return out


def fingerprint(text: str, shingle_words: int = 3) -> Column:
    """The SimHash of a text column as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(fingerprints(texts, shingle_words).view(np.int64))

    return hashed(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"))


def build_tree(prints: np.ndarray) -> np.ndarray:
    """BK-tree over different fingerprints, rooted at row 0: row i's child at distance d is
    ``tree[i, d]``, or -1. All rows sink one level at a time."""
    tree = np.full((len(prints), 65), -1, np.int32)
    rows = np.arange(1, len(prints))
    parents = np.zeros(len(rows), np.int64)
    while len(rows):
        far = np.bitwise_count(prints[rows] ^ prints[parents]).astype(np.int64)
        slots, first, back = np.unique(parents * 65 + far, return_index=True, return_inverse=True)
        tree.reshape(-1)[slots] = rows[first]
        sinks = np.ones(len(rows), bool)
        sinks[first] = False
        parents = rows[first][back][sinks]
        rows = rows[sinks]
    return tree


def search_tree(prints: np.ndarray, tree: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) pairs within ``radius`` bits. All queries descend together, each only along
    edges whose distance differs from its own distance to the node by at most ``radius``."""
    who, node = np.arange(len(queries)), np.zeros(len(queries), np.int64)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    while len(who):
        far = np.bitwise_count(queries[who] ^ prints[node]).astype(np.int64)
        near = far <= radius
        found.append((who[near], node[near]))
        steps = far[:, None] + np.arange(-radius, radius + 1)
        child = np.where((steps >= 0) & (steps <= 64), tree[node[:, None], steps.clip(0, 64)], -1)
        at, _ = np.nonzero(child >= 0)
        who, node = who[at], child[child >= 0].astype(np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _links_within(deals: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Search each deal with its own tree; link every fingerprint to the first of its group."""
    for batch in deals:
        for members in batch["members"]:
            signed = np.unique(np.asarray(members, np.int64))
            prints = signed.view(np.uint64)
            tree = build_tree(prints)
            for at in range(0, len(prints), 1024):
                who, row = search_tree(prints, tree, prints[at: at + 1024], radius)
                part = (who + at, row) if at == 0 else (np.concatenate((part[0], who + at)), np.concatenate((part[1], row)))
                label = local_components(len(prints), *part)
                part = (np.arange(len(prints)), label)
            moved = np.nonzero(label != np.arange(len(prints)))[0]
            if len(moved):
                yield pd.DataFrame({"a": signed[moved], "b": signed[label[moved]]})


def _masks(widths: list[int], bits: list[int], radius: int) -> list[int]:
    """For each choice of all but ``radius`` blocks of the given bits: the mask of those blocks."""
    blocks, at = [], 0
    for width in widths:
        blocks.append(sum(1 << b for b in bits[at: at + width]))
        at += width
    return [sum(kept) for kept in combinations(blocks, len(blocks) - radius)]


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def link_fingerprints(prints: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all fingerprints at most ``radius`` (1 or 2) bits apart.

    ``prints`` has one column ``print`` (long) of different values. The links are a spanning
    set: fingerprints are connected by them exactly if a chain of near ones connects them.
    """
    bits = list(range(64))
    coarse = _masks(list(FIRST_BLOCKS), bits, radius)
    fine = _masks([8] + [7] * (FINE_BLOCKS - 1), bits, radius)

    def dealt(df: DataFrame, masks: list[int]) -> DataFrame:
        return df.select("print", F.explode(F.array(*[
            F.struct(F.lit(i).alias("deal"), F.col("print").bitwiseAND(F.lit(_signed(m))).alias("key"))
            for i, m in enumerate(masks)])).alias("d")).select("print", "d.deal", "d.key")

    first = dealt(prints, coarse)
    sizes = first.groupBy("deal", "key").agg(F.count(F.lit(1)).alias("n"))
    large = checkpointed(sizes.where(F.col("n") > TREE_ROWS).select("deal", "key"))
    small = first.join(large, ["deal", "key"], "left_anti")
    again = dealt(first.join(large, ["deal", "key"], "left_semi").select("print").distinct(), fine)
    gathered = small.unionByName(again.withColumn("deal", F.col("deal") + len(coarse))).groupBy("deal", "key").agg(
        F.collect_list("print").alias("members"))
    return gathered.where(F.size("members") > 1).select("members").mapInPandas(
        lambda deals: _links_within(deals, radius), "a long, b long")


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(id, print, component): each document's fingerprint and the smallest id it reaches.

    Documents link if their fingerprints differ in at most ``radius`` bits, equal ones
    included. Empty, blank and NULL texts have fingerprint 0. Documents with a NULL id are
    left out. An id that occurs on several rows returns one row per row.
    """
    rows = checkpointed(docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("id"), fingerprint(text_col, shingle_words).alias("print")))
    prints = checkpointed(rows.groupBy("print").agg(F.min("id").alias("first_id")))
    reach = connected_components(link_fingerprints(prints.select("print"), radius))
    joined = prints.join(reach.withColumnRenamed("node", "print"), "print", "left")
    joined = joined.withColumn("component", F.coalesce("component", "print"))
    smallest = joined.groupBy("component").agg(F.min("first_id").alias("smallest"))
    classes = joined.join(smallest, "component").select("print", F.col("smallest").alias("component"))
    return rows.join(classes, "print").select("id", "print", "component")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of each near-duplicate class, the one with the smallest id.

    Rows that share an id are one document and stay or go together; rows with a NULL id stay.
    """
    classes = near_duplicate_classes(docs, id_col, text_col, shingle_words, radius)
    losers = classes.where(F.col("id") != F.col("component")).select(F.col("id").alias("__loser")).distinct()
    return docs.join(losers, F.col(id_col) == F.col("__loser"), "left_anti")
