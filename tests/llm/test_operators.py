"""Corpus operators against brute force, exact round trips and odd rows."""

from __future__ import annotations

import gc
import itertools
import os
import random
import re
import weakref
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabstudy.llm import (components, decontamination, labels, mixing, page_text, preferences, quality, sharding, simhash,
                          token_files, toxicity, vectors)

DOCS = "doc_id long, text string, source string, component string, n long"


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with copies, near copies, blanks, NULLs, a repeated row and clashing column names."""
    rng = random.Random(5)
    texts = [" ".join(words(rng, rng.randint(1, 300))) for _ in range(60)]
    texts += texts[:8] + [t + " " + t[:3] for t in texts[:8]] + [None, "", " \n\t ", "one", "word " * 30_000]
    rows = [(i, t, [None, "a", "b", "hot", "hot", "hot"][i % 6], "x", i) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).repartition(5)


def components_of(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
        if not changed:
            return label
    return label


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7)] + [
        (rng.randint(200, 280), rng.randint(200, 280)) for _ in range(60)]
    found = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    real = [(a, b) for a, b in links if a != b]
    assert found == components_of({x for link in real for x in link}, real)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_simhash_classes_equal_brute_force(docs):
    from xxhash import xxh64_intdigest

    def slow_print(text):
        parts = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        shingles = [b" ".join(parts[i: i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
        hashes = [xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    rows = docs.collect()
    prints = {r["doc_id"]: slow_print(r["text"]) for r in rows}
    links = [(a, b) for a, b in itertools.combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 2]
    expected = components_of(prints, links)
    found = simhash.near_duplicate_classes(docs).collect()
    assert len(found) == len(rows)
    assert {r["id"]: (r["print"] % 2**64, r["component"]) for r in found} == {i: (prints[i], expected[i]) for i in prints}
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(expected.values())


@pytest.mark.parametrize("radius", [1, 2])
def test_linked_fingerprints_equal_brute_force_in_crowded_space(spark, radius, monkeypatch):
    monkeypatch.setattr(simhash, "TREE_ROWS", 20)  # so that crowded deals are dealt again
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(4)]
    prints = sorted({rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 3))) & (2**64 - 1) for _ in range(500)})
    signed = [p - 2**64 if p >= 2**63 else p for p in prints]
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "print long"), radius).collect()
    near = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) % 2**64).bit_count() <= radius]
    assert components_of(signed, [(r["a"], r["b"]) for r in links]) == components_of(signed, near)


def test_seeds_hit_every_allowed_pattern_of_substitutions():
    for length, wrong in ((13, 2), (15, 3), (20, 4)):
        for at in itertools.combinations(range(length), wrong):
            assert any(all(start + i not in at for i, c in enumerate(mask) if c == "1")
                       for mask in decontamination.MASKS for start in range(length - len(mask) + 1)), at


@pytest.mark.parametrize("hit_rows", [3, 4_000_000])
def test_overlaps_are_found_where_an_item_repeats_a_phrase(hit_rows, monkeypatch):
    monkeypatch.setattr(decontamination, "HIT_ROWS", hit_rows)
    item = [f"w{i}" for i in range(60)]
    item[30:36] = item[5:11]
    copy = [*item[30:36], "other", "words", *item[38:43]]
    index = decontamination.SeedIndex([(7, " ".join(item)), (8, "la " * 50)])
    found = index.overlaps([" ".join(["x", *copy, "y"]), "la " * 200, "z"], decontamination.WordCodes())
    assert found == [[{"item_id": 7, "start": 1, "words": 13, "equal": 11}], [{"item_id": 8, "start": 0, "words": 50, "equal": 50}], []]


def test_contaminated_documents_are_found_and_clean_ones_left(spark, docs):
    rng = random.Random(2)
    items = [words(rng, n) for n in (20, 40, 13)]
    changed = [w if i % 6 else "zzz" for i, w in enumerate(items[1], 1)]
    short_part = items[1][:10]
    planted = [(1000, ["pre", *items[0], "post"]), (1001, changed), (1002, short_part + words(rng, 30)), (1003, items[1][5:25]),
               (1004, [w.upper() + "," for w in items[2]])]
    more = spark.createDataFrame([(i, " ".join(t), None, None, None) for i, t in planted], DOCS)
    bench = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(8, None), (9, ""), (None, "too short")], "item_id long, text string")
    found = decontamination.contaminated(docs.union(more), bench).collect()
    assert {(r["doc_id"], r["item_id"], r["start"], r["words"]) for r in found} == {
        (1000, 0, 1, 20), (1001, 1, 0, 40), (1003, 1, 0, 20), (1004, 2, 0, 13)}
    kept = decontamination.drop_contaminated(docs.union(more), bench)
    assert kept.count() == docs.count() + 1 and kept.columns == docs.columns
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == docs.count()


def test_benchmark_blocks_are_held_one_at_a_time(spark, docs, monkeypatch):
    rng = random.Random(3)
    items = [" ".join(words(rng, 20)) for _ in range(12)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    more = docs.union(spark.createDataFrame([(1000 + i, f"pre {t} post", None, None, None) for i, t in enumerate(items)], DOCS))
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", sum(map(len, items)) // 3 + 1)
    made, most = weakref.WeakSet(), []

    class Counted(decontamination.SeedIndex):
        def __init__(self, rows):
            gc.collect()
            made.add(self)
            most.append(len(made))
            super().__init__(rows)

    monkeypatch.setattr(decontamination, "SeedIndex", Counted)
    found = decontamination.contaminated(more, bench)
    assert {(r["doc_id"], r["item_id"], r["words"]) for r in found.collect()} == {(1000 + i, i, 20) for i in range(12)}
    kept = decontamination.drop_contaminated(more, bench)
    assert kept.columns == docs.columns and sorted(map(str, kept.collect())) == sorted(map(str, docs.collect()))
    assert len(most) == 6 and max(most) == 1


def test_budgets_are_filled_exactly():
    rng = np.random.default_rng(3)
    for _ in range(60):
        lengths = np.unique(rng.integers(0, 400, rng.integers(1, 60)))
        counts = rng.integers(1, 9, len(lengths))
        budget = int(rng.integers(0, lengths @ counts + 5))
        take = mixing.fill_budget(lengths, counts, budget)
        assert (take >= 0).all() and (take <= counts).all()
        reach = 1
        for length, n in zip(lengths.tolist(), counts.tolist()):
            for _ in range(n):
                reach |= reach << length
        best = (reach & ((1 << budget + 1) - 1)).bit_length() - 1
        assert best - 400 <= take @ lengths <= best
    assert mixing.fill_budget(np.array([10**9]), np.array([3]), 2 * 10**9 + 5).tolist() == [2]


def test_full_sources_pass_their_share_on():
    assert mixing.share_budget({"a": 10, "b": 100, "c": 0}, {"a": 5, "b": 1, "c": 2}, 90, 2) == {"a": 20.0, "b": 70.0, "c": 0.0}


def test_mix_meets_targets_and_repeats(docs):
    sized = docs.withColumn("size", mixing.word_count("text"))
    mix = mixing.mix_sources(sized, (5, 2, 1), 1.5, 2, "size")
    rows = mix.collect()
    assert len(rows) == docs.count() and max(r["times"] for r in rows) <= 2
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        left = own[0]["target"] - sum(r["times"] * r["size"] for r in own)
        assert -1 <= left < max(r["size"] for r in own)
    again = mixing.mix_sources(sized.repartition(3), (5, 2, 1), 1.5, 2, "size")
    assert sorted((r["doc_id"], r["times"]) for r in rows) == sorted((r["doc_id"], r["times"]) for r in again.collect())
    assert mixing.mix_sources(sized.limit(0), (5, 2, 1), 1.5, 2, "size").count() == 0


def test_shards_are_even_and_match_the_mixture(docs):
    narrow = docs.select("doc_id", "source", "n")
    rows = sharding.interleaved_shards(narrow, 7, "source", "doc_id").collect()
    shards = {s: [r for r in rows if r["shard"] == s] for s in range(7)}
    assert len(rows) == docs.count() and {len(v) for v in shards.values()} <= {len(rows) // 7, len(rows) // 7 + 1}
    assert all(sorted(r["slot"] for r in v) == list(range(len(v))) for v in shards.values())
    for source in (None, "a", "b", "hot"):
        held = [sum(r["source"] == source for r in v) for v in shards.values()]
        assert max(held) - min(held) <= 2
    assert sharding.interleaved_shards(narrow.limit(0), 7, "source", "doc_id").count() == 0
    assert "Python" not in sharding.interleaved_shards(narrow, 7, "source", "doc_id")._jdf.queryExecution().toString()


def test_packed_ids_come_back():
    rng = np.random.default_rng(0)
    for top in (1, 200, 60_000, 3_000_000):
        for n in (1, 2, 5, 100_000):
            ids = rng.integers(0, top, n).astype("<u4")
            assert (token_files.unpack(n, *token_files.pack(ids)) == ids).all()


@pytest.mark.parametrize("name, by_word", [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)])
def test_token_files_hold_what_the_tokenizer_gives(spark, docs, tmp_path, name, by_word):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    odd = ["Don't STOP,now!! x² é é, J̌ ΣΑΣ", "<|endoftext|> <|x|> 12abc-3", "a b c \x1c d\re", "ﬁn, İstanbul 漢字かな!"]
    more = spark.createDataFrame([(500 + i, t, None, None, None) for i, t in enumerate(odd)], DOCS)
    token_files.write_token_files(docs.union(more), str(tmp_path / "t"), path, 2, by_word)
    found = sorted((r["start"], r["id"], r["n_tokens"], bytes(r["ids"])) for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect())
    tokenizer, at = Tokenizer.from_file(path), 0
    for (start, doc, n, ids), row in zip(found, sorted(docs.union(more).collect(), key=lambda r: r["doc_id"]), strict=True):
        expected = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 2]
        assert (start, doc, n, np.frombuffer(ids, "<u4").tolist()) == (at, row["doc_id"], len(expected), expected)
        at += n


@pytest.mark.parametrize("tile, block", [(16, 16), (64, 8), (16_384, 1024)])
def test_near_vectors_equal_brute_force(spark, monkeypatch, tile, block):
    monkeypatch.setattr(vectors, "TILE_ROWS", tile)
    monkeypatch.setattr(vectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 8))
    rows = [(i, (base[i % 12] + rng.normal(size=8) * 0.25).tolist(), i % 3) for i in range(150)]
    rows += [(200 + i, rows[i][1], rows[i][2]) for i in range(20)]
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [float("nan")] * 8, [float("inf")] * 8]
    rows += [(300 + i, v, 1) for i, v in enumerate(odd)] + [(320, rows[0][1], None), (321, [1.0, 2.0], 1), (322, [2.0, 4.0], 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    good = [(i, np.array(v), y) for i, v, y in rows if y is not None and i not in range(300, 306)]
    links = [(a, b) for (a, v, y), (b, w, z) in itertools.combinations(good, 2)
             if y == z and len(v) == len(w) and v @ w / np.sqrt((v @ v) * (w @ w)) >= 0.93]
    count = {i: 0 for i, _, _ in rows}
    for a, b in links:
        count[a] += 1
        count[b] += 1
    reach = components_of([i for i, _, _ in rows], links)
    found = {r["id"]: (r["n_links"], r["component"]) for r in vectors.near_vectors(frame, 0.93).collect()}
    assert found == {i: (count[i], reach[i]) for i in count} and links
    assert vectors.near_vectors(frame.limit(0), 0.93).count() == 0


def test_disguised_insults_score_high_and_exceptions_low(spark):
    model = toxicity.ToxicityModel({toxicity.fold(w, toxicity.folding_table())[0]: 5.0 for w in toxicity.INSULTS})
    # Made-up sentences; the insults are test input.
    texts = ["you 1d10t", "such an іdïоt you are", "a $tup1d idea", "throw it in the trash can please", "the number 5417 is odd",
             "an ordinary sentence", None, "", "​mo​ron!!"]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = [r["s"] > 0.5 for r in frame.select("i", toxicity.toxicity(model, "text").alias("s")).orderBy("i").collect()]
    assert got == [True, True, True, False, False, False, False, False, True]


def test_classifiers_on_held_out_labels(spark, small_dir):
    docs, known = (spark.read.parquet(os.path.join(small_dir, f"{t}.parquet")) for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.fit_quality(labels.labelled_sample(docs, known.where(~held), "quality", 500))
    scored = docs.join(known, "doc_id").where(held).select("quality", quality.quality(model, "text").alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == r["quality"] for r in scored]) > 0.95
    lexicon = toxicity.fit_toxicity(labels.labelled_sample(docs, known.where(~held), "toxic", 500))
    scored = docs.join(known, "doc_id").where(held).select("toxic", toxicity.toxicity(lexicon, "text").alias("s")).collect()
    assert np.mean([(r["s"] >= 0.7) == r["toxic"] for r in scored]) > 0.93


def test_classifiers_without_labels_and_on_odd_texts(docs, spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.fit_quality(labels.labelled_sample(docs, none, "quality", 10)) is None
    some = spark.createDataFrame([(i, i % 2) for i in range(0, 60)], "doc_id long, quality int")
    model = quality.fit_quality(labels.labelled_sample(docs, some, "quality", 100))
    scores = [r["s"] for r in docs.select(quality.quality(model, "text").alias("s")).collect()]
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
    lexicon = toxicity.fit_toxicity(labels.labelled_sample(docs, none, "toxic", 10))
    assert all(r["s"] < 0.5 for r in docs.select(toxicity.toxicity(lexicon, "text").alias("s")).collect())


def test_main_text_of_plain_and_templated_sites(spark):
    rng = random.Random(9)
    bodies = [" ".join(words(rng, 30)) for _ in range(8)]
    made = [f"<body><div class=top>Our site<p>Home</div><div class=x><p>{b} &amp;&nbsp;c<p>b<b>ol</b>d</div><div class=low>(c) us</div>" for b in bodies]
    other = [("http://y.org/1", "<nav>m</nav><article><h1>T</h1>a<br>b<script>if(a<b){}</script><div class='comments'>no</div></article><div>out</div>", "T a b"),
             ("http://y.org/2", None, ""), (None, "", ""), ("z", "1 < 2 &lt; 3", "1 < 2 < 3"), ("z", "<p title='a>b'>x</p><!-- <p>y --><form>f</form>", "x")]
    rows = [(f"https://Site.example.com/{i}", h, f"{b} & c bold") for i, (h, b) in enumerate(zip(made, bodies))] + other
    frame = spark.createDataFrame(rows, "url string, html string, expected string")
    assert [r["text"] for r in page_text.extract_main_text(frame).collect() if r["text"] != r["expected"]] == []
    assert page_text.extract_main_text(frame).count() == len(rows)
    assert page_text.extract_main_text(frame.limit(0)).count() == 0


def texts_of_site(spark, sources):
    frame = spark.createDataFrame([(f"http://s.org/{i}", i, h) for i, h in enumerate(sources)], "url string, i int, html string")
    return [r["text"] for r in page_text.extract_main_text(frame).orderBy("i").collect()]


def test_articles_are_cleaned_and_do_not_hide_the_page(spark):
    rng = random.Random(4)
    bodies = [" ".join(words(rng, 30)) for _ in range(6)]
    inside = [f"<h1>{b.split()[0]} {i}</h1><article><p>{b}</p><div class=end>Read on at our site</div></article><div class=low>(c) us</div>"
              for i, b in enumerate(bodies)]
    assert texts_of_site(spark, inside) == [f"{b.split()[0]} {i} {b}" for i, b in enumerate(bodies)]
    cards = [f"<div class=text><p>{b}</p></div><article class=card>See this</article><article class=card>And that</article>" for b in bodies]
    assert texts_of_site(spark, cards) == bodies
    assert texts_of_site(spark, cards[:1]) == [f"{bodies[0]} See this And that"]


def test_pages_with_wrappers_of_their_own_share_one_tree(spark):
    rng = random.Random(6)
    bodies = [" ".join(words(rng, 30)) for _ in range(6)]
    assert texts_of_site(spark, [f"<div id='post-{i}'><p>{b}</p><div class=low>Read on</div></div>" for i, b in enumerate(bodies)]) == bodies
    assert texts_of_site(spark, [f"<div class='post post-{i}'><p>{b}</p><div id=x{i}>Read on</div></div>" for i, b in enumerate(bodies)]) == bodies


def test_large_trees_travel_once_and_give_the_same_texts(spark, monkeypatch):
    rng = random.Random(8)
    rows = [(f"http://s{i % 3}.org/{i}", i, f"<p>{' '.join(words(rng, 9))}</p><div class=low>Read on at {i % 3}</div>") for i in range(60)]
    rows += [("http://small.org/", 60, "<p>a</p>"), (None, 61, None), rows[0], rows[0]]
    frame = spark.createDataFrame(rows, "url string, i int, html string").withColumn("text", F.lit("old"))
    sent = sorted(map(tuple, page_text.extract_main_text(frame).collect()), key=repr)
    assert len(sent) == len(rows) and not any("Read on" in r[3] or r[3] == "old" for r in sent)
    monkeypatch.setattr(page_text, "HOST_NODES", 0)
    monkeypatch.setattr(page_text, "PAGES_PER_TREE", 7)
    assert sorted(map(tuple, page_text.extract_main_text(frame).collect()), key=repr) == sent


def test_formulas_and_a_papers_discussion_stay():
    source = ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> hold.</p>"
              "<section class=discussion>We discuss.</section><table class=widget><tr><td>1<td>2</table><div class=comments>no</div></article>")
    assert page_text.main_text(page_text.text_blocks(source), {}) == "Let x=2 hold. We discuss. 1 2"
    assert page_text.main_text(page_text.text_blocks("<p>a</p><div class=discussion>no</div>"), {}) == "a"


def test_one_word_of_a_name_does_not_remove_text():
    def text(source):
        return page_text.main_text(page_text.text_blocks(source), {})

    inside = ("<section id=discussion>a</section><section id='related-work'>b</section><h2 id=search-results>c</h2>"
              "<p class=notice-period>d</p><div class='box comments'>no</div><p class=ad>no</p>")
    assert text(f"<article class='post comments-open'>{inside}</article>") == "a b c d"
    assert text(f"<div class=content-sidebar-wrap><main id=search>{inside}</main><div id=sidebar>no</div></div>") == "a b c d"
    assert text("<div>a</div><div id=comments>no</div><div class=site-footer>no</div>") == "a"
    blocks = page_text.text_blocks("<article><p>a</p><div class=share-box>b</div></article>")
    path = page_text.digest(blocks[1][0])
    assert page_text.main_text(blocks, {path: 0.2}) == "a" and page_text.main_text(blocks, {path: 0.4}) == "a b"


def test_quality_learns_from_every_passage(spark, monkeypatch):
    learned = []
    monkeypatch.setattr(quality, "fit_attention", lambda bags, *_: learned.extend(map(len, bags)))
    quality.fit_quality(spark.createDataFrame([("word " * 20_000, 1, 1.0), ("a b", 0, 1.0)], "text string, label int, weight double"))
    assert learned == [1, 200]


def test_quality_learns_from_whole_documents_within_its_budget(spark, monkeypatch):
    fitted = []
    monkeypatch.setattr(quality, "fit_attention", lambda bags, labels, weight: fitted.append((bags, labels, weight)))
    rows = [(f"w{i} " * 250, i % 2, 2.0) for i in range(20)] + [("long " * 5_000, 1, 2.0)]
    quality.fit_quality(spark.createDataFrame(rows, "text string, label int, weight double"), most_passages=30)
    bags, known, weight = fitted[0]
    assert [len(b) for b in bags] == [3] * 10 and sorted(known) == [0] * 5 + [1] * 5
    assert weight[known == 0].sum() == pytest.approx(20) and weight[known == 1].sum() == pytest.approx(22)


def test_preferences_share_the_longest_prefix(spark):
    # Made-up chat turns.
    schema = "pair_id long, turn long, role string, text string, extra int"
    same = [(1, 0, "system", "be brief", 0), (1, 1, "user", "hi", 0)]
    chosen = [*same, (1, 2, "assistant", "hello", 0), (1, 3, "user", "bye", 0), (1, 4, "assistant", None, 0), (2, 0, "user", "x", 0), (3, 0, "user", "x", 0)]
    rejected = [*same, (1, 2, "assistant", "go away", 0), (2, 0, "user", "x", 0), (4, None, None, None, 0)]
    rows = {r["pair_id"]: r for r in preferences.format_preferences(
        spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema)).collect()}
    assert set(rows) == {1, 2} and rows[1]["prompt"] == "<|system|>\nbe brief<|end|>\n<|user|>\nhi<|end|>\n"
    learned = [rows[1]["chosen"][s["start"]: s["end"]] for s in rows[1]["chosen_spans"]]
    assert learned == ["hello<|end|>\n", "<|end|>\n"] and rows[1]["rejected"].endswith("go away<|end|>\n")
    assert (rows[2]["prompt_turns"], rows[2]["chosen"], rows[2]["chosen_spans"]) == (1, "", [])


def test_held_out_rows_follow_the_checksum_of_the_id(spark):
    from tabstudy.llm.jobs import held_out

    rows = spark.range(50).select("id", held_out("id").alias("h")).collect()
    assert all(r["h"] == (zlib.crc32(str(r["id"]).encode()) % 3 == 1) for r in rows)
