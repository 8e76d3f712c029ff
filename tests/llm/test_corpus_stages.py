"""The stages of a corpus run on a small made-up folder, and encoding against the tokenizer itself."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from tabstudy.llm import decontamination, jobs, mixing, sharding, token_files

CLASHING = ("label", "weight", "target", "take", "times", "source_size", "shard", "slot", "start", "id")


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder of made-up tables: insults, copies, a benchmark passage, NULLs and clashing columns."""
    rng = random.Random(11)
    passage = sentence(rng, 40)
    texts = {i: sentence(rng, rng.randint(60, 120)) for i in range(120)}
    for i in range(0, 60, 2):
        texts[i] = " ".join(w + (" zorgling vuxface" if k % 9 == 0 else "") for k, w in enumerate(texts[i].split()))
    texts |= {200: texts[61], 201: texts[63], 202: sentence(rng, 30) + " " + passage + " " + sentence(rng, 30), 203: None, 204: ""}
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} string" for c in CLASHING)
    rows = [(i, t, "xx", "ab"[i % 2], len(t or ""), *(f"{c}{i}" for c in CLASHING)) for i, t in texts.items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 != 0), int(i < 60 and i % 2 == 0)) for i in range(120)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, texts


def ids_of(df) -> set[int]:
    return {r["doc_id"] for r in df.select("doc_id").collect()}


def test_filtering_stages_keep_clean_documents_and_their_columns(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = jobs.without_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids_of(kept) == {i for i in texts if i >= 60 or i % 2}
    kept = jobs.without_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    lost = ids_of(docs) - ids_of(kept)
    assert len(lost & {61, 200}) == 1 and len(lost & {63, 201}) == 1 and len(lost & {203, 204}) == 1 and len(lost) == 3
    kept = jobs.without_benchmark_passages(spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids_of(docs) - ids_of(kept) == {202}


def test_mixing_and_token_stages_with_clashing_columns(spark, corpus):
    folder, texts = corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    mix = jobs.mixed(spark, docs, folder)
    assert mix.columns == docs.columns
    times = {r["doc_id"]: r["count"] for r in mix.groupBy("doc_id").count().collect()}
    size = {i: len((t or "").split()) for i, t in texts.items()}
    total = {s: sum(n for i, n in size.items() if "ab"[i % 2] == s) for s in "ab"}
    targets = mixing.share_budget(total, {"a": 5, "b": 2}, 1.5 * sum(total.values()), 2)
    for s in "ab":
        taken = sum(size[i] * n for i, n in times.items() if "ab"[i % 2] == s)
        assert abs(taken - targets[s]) <= 1
    assert max(times.values()) <= 2
    assert mix.where("target <> concat('target', doc_id)").count() == 0
    tokens = {r["doc_id"]: r for r in jobs.tokenized(spark, docs, folder).collect()}
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(jobs.default_tokenizer()), 0
    for i in sorted(texts):
        ids = tokenizer.encode(texts[i] or "", add_special_tokens=False).ids + [jobs.END_ID]
        assert (tokens[i]["start"], tokens[i]["n_tokens"]) == (start, len(ids))
        assert tokens[i]["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_added_columns_replace_those_of_the_same_name(spark, corpus):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    placed = sharding.interleaved_shards(docs.drop("text"), 7, "source", "doc_id")
    assert placed.columns.count("shard") == placed.columns.count("slot") == 1
    assert {r["shard"] for r in placed.select("shard").distinct().collect()} == set(range(7))
    mix = mixing.mix_sources(docs, (1,), 1.5, 2, "n_chars")
    assert mix.columns.count("target") == 1 and dict(mix.dtypes)["target"] == "double"


def test_word_encoding_equals_the_tokenizer_on_random_strings():
    """Letters whose lower case or composed form ends in a sign, numerals, odd blanks, special tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = token_files.TokenEncoder(path, "<u2")
    rng = random.Random(3)
    alphabet = [*"abcdeXYZİIıßΣσςéÉ'’.,;!?-_()<|>0123²½ª \t\n\x0b\x0c\r\x00\x1c\x1f\x85 　̸̇́क़יִ中文ǅﬁ≠한가",
                "'s", "'LL", "<|endoftext|>", "BELGESİ", "DİLİ.", "of the"]
    for _ in range(100):
        texts = ["".join(rng.choices(alphabet, k=rng.randrange(14))) for _ in range(1000)]
        wanted = [np.array(e.ids, "<u2").tobytes() for e in encode.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        assert list(encode(texts)) == wanted


def test_remembered_words_stay_bounded(monkeypatch):
    monkeypatch.setattr(token_files, "WORD_CACHE", 2000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encode = token_files.TokenEncoder(path, "<u4")
    rng = random.Random(4)
    long = "\t".join(sentence(rng, 1) for _ in range(300_000))  # no blank in it
    texts = [sentence(rng, 500) for _ in range(40)] + [long, "x" * 100_000]
    for text in texts:
        got, = encode([text])
        assert got == np.array(encode.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    encode([""]).__next__()
    assert len(encode.known) <= 2000 and max(map(len, encode.known), default=0) <= token_files.LONGEST_KEPT


def test_every_allowed_overlap_of_short_and_long_items_is_found():
    """Against an exhaustive comparison of each alignment, for items of 4 to 20 words."""
    rng = random.Random(6)
    items = [(n, sentence(rng, n)) for n in range(4, 21)]
    texts = []
    for n, item in items:
        for _ in range(30):
            words = item.split()
            for at in rng.sample(range(n), rng.randint(0, n // 3)):
                words[at] = sentence(rng, 1)
            texts.append(" ".join([sentence(rng, rng.randint(0, 5)), *words, sentence(rng, rng.randint(0, 5))]))
    found = decontamination.SeedIndex(items).overlaps(texts, decontamination.WordCodes())
    for text, got in zip(texts, found):
        words, wanted = text.split(), set()
        for n, item in items:
            own, least = item.split(), min(n, decontamination.MIN_WORDS)
            for offset in range(-n, len(words)):
                equal = [words[offset + i] == own[i] for i in range(n) if 0 <= offset + i < len(words)]
                if n >= decontamination.MIN_ITEM and any(
                        sum(equal[a:b]) >= decontamination.MIN_EQUAL * (b - a)
                        for a in range(len(equal)) for b in range(a + least, len(equal) + 1)):
                    wanted.add(n)
        assert {o["item_id"] for o in got} == wanted
