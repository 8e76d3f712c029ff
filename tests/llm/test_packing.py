"""Packing: exact round trip of every token, full windows, neighbours on the same subject."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from tabstudy.llm import packing


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_the_tokenizer_on_random_strings():
    encode = packing.ByteLevelEncoder(tokenizer_path())
    rng = random.Random(3)
    alphabet = [*"abcdeXYZİΣéÉ'’.,;!?-_<|>0123²½ª    \t\n\x0b\r\x00\x1c\x85\xa0\u3000\u0301क中文≠한", "'s", "'LL", " 'll", "<|endoftext|>", " of the", "  "]
    for _ in range(100):
        texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(1000)]
        wanted = [e.ids for e in encode.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        assert [encode(text).tolist() for text in texts] == wanted


@pytest.mark.parametrize("shard", [3000, 2_000_000])
def test_every_token_is_packed_once_without_padding(spark, monkeypatch, shard):
    """Made-up texts with copies, NULLs, empty and very long ones, and columns of clashing names."""
    monkeypatch.setattr(packing, "SHARD_TOKENS", shard)
    rng = random.Random(4)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(rng.choice((0, 3, 40, 400)))) for _ in range(80)]
    texts += [texts[3]] * 20 + [None, "", " ", "word " * 20_000, "x" * 9000, "a" + " \n" * 300_000 + "b"]
    rows = [(i, t, "a", 1) for i, t in enumerate(texts)] + [(None, "no id", "a", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, offset long").repartition(3)
    pieces = packing.pack_documents(docs, tokenizer_path(), 1, 256).collect()
    encode = packing.ByteLevelEncoder(tokenizer_path()).tokenizer.encode
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["id"]].append(p)
        by_sequence[p["sequence_id"]].append(p)
    assert set(by_doc) == {r[0] for r in rows}
    for doc, text, *_ in rows:
        own = sorted(by_doc[doc], key=lambda p: p["start"])
        ids = encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist() == ids
        assert [p["start"] for p in own] == [0, *np.cumsum([len(p["ids"]) // 4 for p in own])[:-1]]
        assert {p["doc_tokens"] for p in own} == {len(ids)}
    lengths = []
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        sizes = [len(p["ids"]) // 4 for p in own]
        assert min(sizes) > 0 and [p["offset"] for p in own] == [0, *np.cumsum(sizes)[:-1]]
        lengths.append(sum(sizes))
    assert all(n <= 256 and n & (n - 1) == 0 for n in lengths) and sum(n < 256 for n in lengths) <= 3 * 8
    assert packing.pack_documents(docs.limit(0), tokenizer_path(), 1).count() == 0


def test_neighbours_equal_a_plain_bm25_ranking():
    rng = np.random.default_rng(5)
    pieces = [packing.Piece(i, 0, rng.integers(0, 60, rng.integers(5, 40)).astype("<u4"), 0) for i in range(50)]
    shard = packing.Shard(pieces)
    shard.unused[::7] = False
    seed = np.unique(pieces[0].ids)[: packing.QUERY_TERMS]
    mean = np.mean([len(p.ids) for p in pieces])
    scores = {}
    for i, p in enumerate(pieces):
        score = 0.0
        for t in seed:
            holders, count = sum(t in q.ids for q in pieces), int((p.ids == t).sum())
            if holders > 1:
                score += np.log(1 + (50 - holders + 0.5) / (holders + 0.5)) * count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(p.ids) / mean))
        if score and i % 7:
            scores[i] = score
    assert shard.neighbours(seed) == sorted(scores, key=lambda i: (-scores[i], i))[: packing.NEIGHBOURS]


def test_windows_gather_one_subject():
    """Documents on eight made-up subjects with words of their own share windows with their like."""
    rng = np.random.default_rng(6)
    pieces = [packing.Piece(i, 0, (rng.integers(0, 200, 60) + 200 * (i % 8)).astype("<u4"), 60) for i in range(400)]
    windows = list(packing.fill_windows(pieces, 240))
    alike = [len({p.doc % 8 for p in w}) == 1 for w in windows]
    assert sum(alike) >= 0.9 * len(alike)
