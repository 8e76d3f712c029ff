"""Token ids of whole texts in compact binary blocks, and the way back.

Within a block ids are ranked by frequency, so common ones are small numbers. Each rank
takes one to four bytes; the lengths of four neighbouring ranks share one control byte in
a stream of their own (as in Stream VByte), so numpy decodes a block by looking control
bytes up in a table. A token file set is a folder of Parquet files with one block a row:
Spark commits them whole, on any storage, however often a task is retried.
"""

from __future__ import annotations

import os
import re
import sys
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import filterfalse
from types import ModuleType

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Ids per block, unless one document has more.
BLOCK_IDS = 1 << 20
# Pieces of words whose ids a Python worker remembers from task to task, and the longest of
# them in characters: about 75 MB.
WORD_CACHE = 500_000
LONGEST_KEPT = 40
# Characters that are split into words at once, and words that are encoded in one call.
SPLIT_CHARS = 1 << 20
WORDS_PER_CALL = 500

BLOCKS = ("part int, block int, before long, n_ids long, docs binary, sizes binary, ranking binary, "
          "control binary, data binary")


def worker_state() -> dict:
    """A dictionary that lives as long as the Python worker, which Spark reuses for many tasks."""
    return vars(sys.modules.setdefault("tabstudy_worker_state", ModuleType("tabstudy_worker_state")))


class TokenEncoder:
    """Encodes texts with a tokenizer file, remembering words it has seen.

    ``by_word`` is for tokenizers that compose characters (NFC), lower-case, drop white space
    and never join letters with signs or words with each other: then a text's ids are those
    of its words, and a common word is encoded once. For others, set it to False to encode
    every text as one. Memory is bounded whatever the texts hold: long words are not kept,
    and a full cache keeps only words that came up again.
    """

    def __init__(self, path: str, kind: str = "<u4", by_word: bool = True) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores already
        from tokenizers import Tokenizer

        self.kind = {"<u2": "H", "<u4": "I"}[kind]
        self.by_word = by_word
        state = worker_state()
        if (path, kind) not in state:
            tokenizer = Tokenizer.from_file(path)
            vocabulary = tokenizer.get_vocab()
            ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
            ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
            state[path, kind] = tokenizer, ends, {}, set()
        self.tokenizer, self.ends, self.known, self.again = state[path, kind]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [array(self.kind, e.ids).tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text as bytes of integers of the given kind."""
        while texts:
            sizes = np.cumsum([len(t) for t in texts])
            cut = max(1, int(np.searchsorted(sizes, SPLIT_CHARS)))
            yield from (self._encode_words if self.by_word else self._encode)(texts[:cut])
            texts = texts[cut:]

    def _encode_words(self, texts: list[str]) -> list[bytes]:
        known = self.known
        if len(known) > WORD_CACHE:
            kept = {w: known[w] for w in self.again} if len(self.again) < WORD_CACHE // 2 else {}
            known.clear()
            known.update(kept)
            self.again.clear()
        pieces = [_pieces(t) for t in texts]
        words = set().union(*pieces)
        unseen = list(filterfalse(known.__contains__, words))
        for start in range(0, len(unseen), WORDS_PER_CALL):
            self._learn(unseen[start : start + WORDS_PER_CALL])
        found = [b"".join(map(known.__getitem__, p)) for p in pieces]
        self.again.update(words.difference(unseen))
        for word in unseen:
            if len(word) > LONGEST_KEPT:
                del known[word]
        return found

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words; those of letters only are encoded as one text, cut at word ends."""
        plain = [w for w in words if w.isalpha() and "İ" not in w]
        joined, = self._encode([" ".join(plain)])
        ends = np.flatnonzero(self.ends[np.frombuffer(joined, self.kind)]) + 1
        if len(ends) == len(plain):
            at = [0, *(ends * array(self.kind).itemsize).tolist()]
            self.known.update(zip(plain, map(joined.__getitem__, map(slice, at, at[1:]))))
            words = [w for w in words if w not in self.known]
        self.known.update(zip(words, self._encode(words)))


def _pieces(text: str, plain=re.compile(r"[a-z]+|[^ \t-\r]+").findall,
            other=re.compile(r"[^\W\d_]++(?<!İ)(?=[ \t-\r!-@\[-`{-~]|\Z)|[^ \t-\r]+").findall,
            whole=re.compile(r"[^ \t-\r]+").findall) -> list[str]:
    """The words of a text, the letters that one begins with apart from the rest of it.

    The same letters then need encoding once, whatever signs or (in plain ASCII) capitals
    come with them. Letters are judged composed, as the tokenizer sees them, and a final İ
    stays with what follows, since its lower case ends in a sign. Texts that may spell a
    special token are cut at white space only.
    """
    if "<|" in text:
        return whole(text)
    return plain(text.lower()) if text.isascii() else other(unicodedata.normalize("NFC", text))


def _length_table() -> np.ndarray:
    """Control byte -> the byte lengths of its four ranks."""
    codes = np.arange(256)
    return np.stack([(codes >> shift & 3) + 1 for shift in (0, 2, 4, 6)], axis=1).astype(np.int64)


def pack(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """(ranking, control, data) of non-negative ids; ``unpack`` needs their number too."""
    counts = np.bincount(ids)
    ranking = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)].astype("<u4")
    rank_of = np.zeros(len(counts), "<u4")
    rank_of[ranking] = np.arange(len(ranking))
    ranks = rank_of[ids]
    width = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    padded = np.zeros((-(-len(ids) // 4), 4), np.uint8)
    padded.reshape(-1)[: len(ids)] = width
    control = padded @ np.array([1, 4, 16, 64], np.uint8)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= width[:, None]]
    return ranking.tobytes(), control.tobytes(), data.tobytes()


def unpack(n: int, ranking: bytes, control: bytes, data: bytes) -> np.ndarray:
    """The ids that ``pack`` was given."""
    lengths = _length_table()[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    at = np.cumsum(lengths) - lengths
    raw = np.concatenate((np.frombuffer(data, np.uint8), np.zeros(3, np.uint8))).astype(np.uint32)
    ranks = raw[at]
    for more in range(1, int(lengths.max(initial=1))):
        ranks |= np.where(lengths > more, raw[at + more] << np.uint32(8 * more), 0).astype(np.uint32)
    return np.frombuffer(ranking, "<u4")[ranks]


def _blocks(rows: Iterator[pd.DataFrame], kind: str) -> Iterator[pd.DataFrame]:
    """Packs rows (part, id, ids) in their order into blocks; a block lies in one part."""
    part, block, before, size = None, 0, 0, 0
    docs: list[int] = []
    held: list[np.ndarray] = []

    def packed() -> pd.DataFrame:
        sizes = np.array([len(h) for h in held], "<i8").tobytes()
        row = (part, block, before, size, np.array(docs, "<i8").tobytes(), sizes, *pack(np.concatenate(held)))
        return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCKS.split(", ")])

    for batch in rows:
        for p, doc, packed_ids in zip(batch["part"], batch["id"], batch["ids"]):
            ids = np.frombuffer(packed_ids, kind)
            if held and (p != part or size + len(ids) > BLOCK_IDS):
                yield packed()
                block, before, size = block + 1, before + size, 0
                docs.clear()
                held.clear()
            if p != part:
                part, block, before = p, 0, 0
            docs.append(doc)
            held.append(ids)
            size += len(ids)
    if held:
        yield packed()


def _documents(blocks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The documents of each block, with their ids as bytes and the ids before them."""
    for batch in blocks:
        for b in batch.itertuples(index=False):
            ids = unpack(b.n_ids, b.ranking, b.control, b.data)
            ends = np.cumsum(np.frombuffer(b.sizes, "<i8"))
            starts = np.concatenate(([0], ends[:-1]))
            yield pd.DataFrame({
                "id": np.frombuffer(b.docs, "<i8"), "start": b.offset + b.before + starts, "n_tokens": ends - starts,
                "ids": [ids[a:e].tobytes() for a, e in zip(starts, ends)]})


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, by_word: bool = True,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id`` and write the ids to ``folder`` in ascending id order.

    NULL and empty texts hold the end id alone. Rows that share an id are all written, next
    to each other. Rows with a NULL id are left out, since the files are addressed by id.
    ``tokenizer_path`` must exist on every machine. The number of files is the session's
    number of shuffle partitions; ids are dealt to them by quantiles of the id column, so
    texts are tokenised once, without a sampling pass.
    """
    from tokenizers import Tokenizer

    files = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    kind = "<u2" if max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    known = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    cuts = known.agg(F.percentile_approx("id", [i / files for i in range(1, files)] or [0.5], 100 * files)).first()[0]
    bounds = np.unique(np.array(cuts or [], np.int64))
    end = np.array([end_id], kind).tobytes()

    @F.pandas_udf("part int, ids binary")
    def encoded(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encode = TokenEncoder(tokenizer_path, kind, by_word)
        for ids, texts in batches:
            yield pd.DataFrame({"part": np.searchsorted(bounds, ids.to_numpy(), "right").astype(np.int32),
                                "ids": [b + end for b in encode(texts.tolist())]})

    rows = known.select("id", encoded("id", "text").alias("e")).select("e.part", "id", "e.ids")
    sorted_rows = rows.repartitionById(len(bounds) + 1, "part").sortWithinPartitions("part", "id", "ids")
    sorted_rows.mapInPandas(lambda batches: _blocks(batches, kind), BLOCKS).write.mode("errorifexists").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """(id, start, n_tokens, ids): every document of a file set.

    ``start`` counts the ids of all documents before it; ``ids`` holds little-endian
    unsigned 32-bit integers.
    """
    blocks = spark.read.parquet(folder)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.partitionBy(F.lit(0)).orderBy("part")  # one row a file
    offsets = parts.select("part", (F.sum("n").over(earlier) - F.col("n")).alias("offset"))
    return blocks.join(offsets, "part").mapInPandas(_documents, "id long, start long, n_tokens long, ids binary")
