"""Benchmark decontamination with spaced seeds.

A seed hashes the words at fixed positions of a short window and ignores the others, so a
passage still matches where words were substituted. Hits only nominate an alignment of a
document with a benchmark item; the words along it decide.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.storage import checkpointed

# 1: the word counts, 0: it may differ. Together they hit every overlap of 13 words with up
# to 2 substitutions, of 15 with up to 3 and of 20 with up to 4.
MASKS = ("111111", "1110111", "11011011", "110110101")
# An item of 6 to 12 words with a fifth of them substituted still has three equal ones in a row.
SHORT_MASK = "111"
MIN_WORDS = 13
MIN_EQUAL = 0.8
# Shorter items can't be told from chance.
MIN_ITEM = 6
# Characters of benchmark text that are sent to every task at once; more go in further passes.
# Their seeds take about 16 bytes a character in the driver and in each task.
BLOCK_CHARS = 8_000_000
WORD_CACHE = 500_000
# Seed hits that are held before equal alignments are merged; repeated words hit in many places.
HIT_ROWS = 4_000_000

_FILTER_BITS = 22


class WordCodes(dict):
    """Word -> 64-bit code; holds the codes of a bounded number of words."""

    def __missing__(self, word: str) -> int:
        from xxhash import xxh64_intdigest

        code = xxh64_intdigest(word)
        if len(self) < WORD_CACHE:
            self[word] = code
        return code


def word_codes(text: str, codes: WordCodes) -> np.ndarray:
    """Codes of the text's words: runs of letters and digits, without regard to case."""
    import re

    words = re.findall(r"[^\W_]+", text.lower())
    return np.fromiter(map(codes.__getitem__, words), np.uint64, len(words))


def seed_hashes(codes: np.ndarray, mask: str) -> np.ndarray:
    """The mask's hash at every position where it fits."""
    n = len(codes) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = np.full(n, len(mask) * 1_000_003 + int(mask, 2), np.uint64)
    for at in (i for i, c in enumerate(mask) if c == "1"):
        out = (out ^ codes[at: at + n]) * np.uint64(0x9E3779B97F4A7C15)
        out ^= out >> np.uint64(29)
    return out


def best_overlap(equal: np.ndarray, min_equal: float = MIN_EQUAL) -> tuple[int, int]:
    """(start, end) of the longest stretch of which at least ``min_equal`` is True."""
    gain = np.where(equal, round(1000 * (1 - min_equal)), -round(1000 * min_equal))
    total = np.concatenate(([0], np.cumsum(gain)))
    lowest = np.minimum.accumulate(total)
    first = np.searchsorted(-lowest, -total, side="left")
    length = np.arange(len(total)) - first
    end = int(np.argmax(length))
    return int(first[end]), end


class SeedIndex:
    """Benchmark items with the hashes of all their seeds."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        codes = WordCodes()
        self.ids = [item for item, _ in items]
        self.codes = [word_codes(text, codes) for _, text in items]
        self.masks = [*MASKS, SHORT_MASK] if any(MIN_ITEM <= len(c) < MIN_WORDS for c in self.codes) else MASKS
        hashes, owners, places = [], [], []
        for owner, own in enumerate(self.codes):
            for mask in MASKS if not MIN_ITEM <= len(own) < MIN_WORDS else [SHORT_MASK]:
                found = seed_hashes(own, mask)
                hashes.append(found)
                owners.append(np.full(len(found), owner))
                places.append(np.arange(len(found)))
        joined = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
        order = np.argsort(joined, kind="stable")
        self.hashes = joined[order]
        self.owners = np.concatenate(owners)[order] if hashes else order
        self.places = np.concatenate(places)[order] if hashes else order

    def hits(self, codes: np.ndarray, filled: np.ndarray) -> np.ndarray:
        """Distinct (item, offset) alignments in the joined codes of many documents."""
        found = [np.zeros((0, 2), np.int64)]
        for mask in self.masks:
            seeds = seed_hashes(codes, mask)
            at = np.nonzero(filled[seeds >> np.uint64(64 - _FILTER_BITS)])[0]
            low = np.searchsorted(self.hashes, seeds[at], "left")
            many = np.searchsorted(self.hashes, seeds[at], "right") - low
            total = np.cumsum(many)
            cuts = np.searchsorted(total, np.arange(HIT_ROWS, many.sum(), HIT_ROWS))
            for at, low, many in zip(*(np.split(x, cuts) for x in (at, low, many))):
                row = np.repeat(low - np.concatenate(([0], np.cumsum(many)[:-1])), many) + np.arange(many.sum())
                found.append(np.unique(np.column_stack([self.owners[row], np.repeat(at, many) - self.places[row]]), axis=0))
        return np.unique(np.concatenate(found), axis=0)

    def overlaps(self, texts: list[str], words: WordCodes) -> list[list[dict]]:
        """For each text its overlaps with items, the longest of each item."""
        gap = max(map(len, MASKS))
        parts = [word_codes(t or "", words) for t in texts]
        lengths = np.array([len(p) for p in parts], np.int64)
        starts = np.concatenate(([0], np.cumsum(lengths + gap)))
        joined = np.zeros(starts[-1], np.uint64)
        for start, part in zip(starts, parts):
            joined[start: start + len(part)] = part
        filled = np.zeros(1 << _FILTER_BITS, bool)
        filled[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        out: list[dict[int, dict]] = [{} for _ in texts]
        for owner, offset in self.hits(joined, filled).tolist():
            item = self.codes[owner]
            doc = int(np.searchsorted(starts, offset + len(item) - 1, "right")) - 1
            for i in range(max(0, int(np.searchsorted(starts, max(offset, 0), "right")) - 1), min(doc, len(texts) - 1) + 1):
                low, high = max(offset, int(starts[i])), min(offset + len(item), int(starts[i] + lengths[i]))
                if high - low < min(MIN_WORDS, len(item)):
                    continue
                equal = joined[low:high] == item[low - offset: high - offset]
                a, b = best_overlap(equal)
                if b - a >= min(MIN_WORDS, len(item)) and b - a > out[i].get(owner, {"words": 0})["words"]:
                    out[i][owner] = {"item_id": self.ids[owner], "start": low + a - int(starts[i]), "words": b - a,
                                     "equal": int(equal[a:b].sum())}
        return [sorted(found.values(), key=lambda x: (x["item_id"], x["start"])) for found in out]


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark's (id, text) in blocks of about ``BLOCK_CHARS`` characters at most."""
    items = benchmark.where(F.length("text") > 0).select(F.coalesce(F.col("item_id").cast("long"), F.lit(-1)).alias("id"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(chars / BLOCK_CHARS) or 1
    return [items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block) for block in range(blocks)]


def _overlaps(block: DataFrame, text: str) -> Column:
    """A column over documents: their overlaps with the block's items, as (item_id, start, words, equal)."""
    index = SeedIndex(sorted((r["id"], r["text"]) for r in block.collect()))

    @F.pandas_udf("array<struct<item_id: long, start: int, words: int, equal: int>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = WordCodes()
        for texts in batches:
            yield pd.Series(index.overlaps(texts.tolist(), words))

    return found(F.coalesce(F.col(text), F.lit("")))


def contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, start, words, equal): one row for each document and item that overlap.

    An overlap is a run of at least 13 words (or the whole item, if it is shorter) of which
    80 % equal the item's words in the same places; ``start`` counts the document's words.
    Items of fewer than six words, empty or NULL ones can't be told from chance and match
    nothing; NULL item ids are reported as -1. Equal items are all reported. The benchmark
    is read in blocks of bounded size, and each block is compared with every document. Of
    several blocks, each one's overlaps are written before the next is read.
    """
    def found(block: DataFrame) -> DataFrame:
        return docs.select(id_col, F.explode(_overlaps(block, text_col)).alias("o")).select(id_col, "o.*")

    blocks = _blocks(benchmark)
    return found(blocks[0]) if len(blocks) == 1 else reduce(DataFrame.unionAll, [checkpointed(found(block)) for block in blocks])


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that overlap with no benchmark item; empty and NULL texts stay."""
    blocks = _blocks(benchmark)
    if len(blocks) == 1:
        return docs.where(F.size(_overlaps(blocks[0], text_col)) == 0)
    digest = F.md5(F.col(text_col))
    found = [checkpointed(docs.where(F.size(_overlaps(block, text_col)) > 0).select(digest.alias("__digest")).distinct()) for block in blocks]
    return docs.join(reduce(DataFrame.unionAll, found), digest == F.col("__digest"), "left_anti")
