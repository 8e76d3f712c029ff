"""Pack documents into training sequences together with texts on the same subject.

Each task indexes the documents it reads, some millions of tokens at a time, in an inverted
index. A window begins with a seed document; the index returns its nearest unused
neighbours by BM25, and they fill the window. A document that doesn't fit whole is cut, and
its rest is the next seed, so windows are full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.token_files import worker_state

# Tokens in one shard of the index; a shard takes about 20 bytes a token.
SHARD_TOKENS = 2_000_000
# The seed's terms that are looked up (those that weigh most), and the neighbours that come back.
QUERY_TERMS = 24
NEIGHBOURS = 16
# BM25's usual settings: how soon repeats of a term stop counting, and how much length matters.
SATURATION, LENGTH_SHARE = 1.2, 0.75

PIECES = "id long, start long, ids binary, doc_tokens long, sequence_id long, offset long"


# How byte-level tokenizers split a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteLevelEncoder:
    """The ids that a byte-level tokenizer file gives a text, found by tiktoken in a third of the time."""

    def __init__(self, path: str) -> None:
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        state = worker_state()
        if path not in state:
            tokenizer = Tokenizer.from_file(path)
            special = {token.content: i for i, token in tokenizer.get_added_tokens_decoder().items()}
            shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that are written as themselves
            byte = {chr(b): b for b in shown} | {chr(256 + n): b for n, b in enumerate(sorted({*range(256)} - {*shown}))}
            ranks = {bytes(map(byte.__getitem__, token)): i for token, i in tokenizer.get_vocab().items() if token not in special}
            state[path] = tokenizer, Encoding("byte level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
        self.tokenizer, self.fast = state[path]

    def __call__(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # a run of very many blanks is too deep for tiktoken's pattern
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


class Piece:
    """Consecutive tokens of a document."""

    __slots__ = ("doc", "start", "ids", "total")

    def __init__(self, doc: int | None, start: int, ids: np.ndarray, total: int) -> None:
        self.doc, self.start, self.ids, self.total = doc, start, ids, total

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc, self.start, self.ids[:at], self.total),
                Piece(self.doc, self.start + at, self.ids[at:], self.total))


class Shard:
    """An inverted index over pieces: for each token id the pieces that hold it, with BM25 weights."""

    def __init__(self, pieces: list[Piece]) -> None:
        self.unused = np.ones(len(pieces), bool)
        lengths = np.array([len(p.ids) for p in pieces])
        owners = np.repeat(np.arange(len(pieces), dtype=np.int64), lengths)
        pairs, counts = np.unique(np.concatenate([p.ids for p in pieces]).astype(np.int64) * len(pieces) + owners, return_counts=True)
        terms, self.owners = np.divmod(pairs, len(pieces))
        found = np.bincount(terms)
        self.begins = np.concatenate(([0], np.cumsum(found)))
        self.rarity = np.log1p((len(pieces) - found + 0.5) / (found + 0.5))
        length = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * lengths / lengths.mean())
        self.weights = self.rarity[terms] * counts * (SATURATION + 1) / (counts + length[self.owners])

    def neighbours(self, seed: np.ndarray) -> list[int]:
        """The unused pieces nearest to a seed, best first; only those that share a looked-up term."""
        terms, counts = np.unique(seed, return_counts=True)
        value = self.rarity[terms] * counts / (counts + SATURATION)
        value[self.begins[terms + 1] - self.begins[terms] < 2] = 0  # only the seed itself holds it
        terms = terms[np.argsort(-value, kind="stable")[:QUERY_TERMS]]
        spans = [slice(self.begins[t], self.begins[t + 1]) for t in terms]
        owners = np.concatenate([self.owners[s] for s in spans])
        scores = np.bincount(owners, np.concatenate([self.weights[s] for s in spans]), len(self.unused)) * self.unused
        best = np.argpartition(-scores, NEIGHBOURS)[:NEIGHBOURS] if len(scores) > NEIGHBOURS else np.arange(len(scores))
        return [int(i) for i in best[np.lexsort((best, -scores[best]))] if scores[i] > 0]


def fill_windows(pieces: list[Piece], size: int) -> Iterator[list[Piece]]:
    """All pieces in windows of ``size`` tokens; only the last may hold fewer."""
    shard, following, rest = Shard(pieces), 0, None
    while True:
        window, room = [], size

        def place(piece: Piece) -> Piece | None:
            nonlocal room
            fits, left = piece.cut(room)
            window.append(fits)
            room -= len(fits.ids)
            return left if len(left.ids) else None

        if rest is not None:
            rest = place(rest)
        while room:
            if window:
                near = shard.neighbours(window[0].ids)
                fitting = [i for i in near if len(pieces[i].ids) <= room]
                for i in fitting:
                    if len(pieces[i].ids) <= room:
                        shard.unused[i] = False
                        place(pieces[i])
                near = [i for i in near if shard.unused[i]]
                if near and room:  # the nearest that is too long is cut
                    shard.unused[near[0]] = False
                    rest = place(pieces[near[0]])
                if near or fitting:
                    continue
            while following < len(pieces) and not shard.unused[following]:
                following += 1
            if following == len(pieces):
                break
            shard.unused[following] = False
            rest = place(pieces[following])
        if window:
            yield window
        if room:
            return


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces cut into sequences whose lengths are powers of two, the longest first."""
    left = sum(len(p.ids) for p in pieces)
    waiting = pieces[::-1]
    while left:
        room = 1 << (left.bit_length() - 1)
        left -= room
        window = []
        while room:
            fits, rest = waiting.pop().cut(room)
            window.append(fits)
            room -= len(fits.ids)
            if len(rest.ids):
                waiting.append(rest)
        yield window


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, size: int = 2048,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, start, ids, doc_tokens, sequence_id, offset): the pieces of all documents.

    Each text is encoded by a byte-level tokenizer and closed by ``end_id``; a NULL text is
    empty. Every token lies in exactly one piece: ``start`` counts its document's tokens
    before it, ``offset`` those before it in its sequence. ``ids`` holds little-endian
    unsigned 32-bit integers. Sequences hold ``size`` tokens; the last tokens of a task
    make sequences of powers of two, so nothing needs padding. Neighbours come from the rows
    that a task reads, so nothing is shuffled, and the same files give the same sequences.
    Rows that share an id or have none are packed like any other.
    """
    end = np.array([end_id], "<u4")

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = ByteLevelEncoder(tokenizer_path)
        number = TaskContext.get().partitionId() << 40

        def rows(windows: Iterator[list[Piece]]) -> pd.DataFrame:
            nonlocal number
            out = []
            for window in windows:
                at = 0
                for piece in window:
                    out.append((piece.doc, piece.start, piece.ids.tobytes(), piece.total, number, at))
                    at += len(piece.ids)
                number += 1
            return pd.DataFrame(out, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"id": "Int64"})

        held, tokens = [], 0

        def full_windows() -> Iterator[list[Piece]]:
            """Windows of what is held; the last one's pieces stay held unless it is full."""
            nonlocal held, tokens
            windows, held, tokens = fill_windows(held, size), [], 0
            for window in windows:
                length = sum(len(p.ids) for p in window)
                if length == size:
                    yield window
                else:
                    held, tokens = window, length

        for batch in batches:
            for doc, text in zip(batch["id"], batch["text"]):
                ids = np.concatenate((encode(text), end))
                held.append(Piece(None if pd.isna(doc) else int(doc), 0, ids, len(ids)))
                tokens += len(ids)
                if tokens >= SHARD_TOKENS:
                    yield rows(full_windows())
        if held:
            yield rows(full_windows())
            yield rows(powers_of_two(held))

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return texts.mapInPandas(packed, PIECES)
