"""Toxicity scores from a weighted lexicon that is matched after folding disguised letters.

Letters with accents, look-alikes from other scripts and digits or signs used as letters
all fold to a plain letter, so "1dіöt" reads as "idiot". The lexicon is matched with an
Aho-Corasick automaton; terms inside an exception phrase don't count. The summed weights
are normalised by text length and turned into a score by a fitted logistic curve.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.llm.labels import fit_logistic

# Insults that count before any label is seen. Labels refine their weights and add terms.
INSULTS = (
    "asshole", "bastard", "bitch", "clown", "cretin", "cunt", "degenerate", "disgusting", "dumbass", "fuck",
    "idiot", "imbecile", "kys", "loser", "moron", "pathetic", "pig", "retard", "scum", "shit",
    "slut", "stupid", "subhuman", "trash", "vermin", "whore", "worthless",
)
# Harmless phrases that contain such words.
EXCEPTIONS = (
    "circus clown", "clown fish", "guinea pig", "pig farm", "pig iron", "trash bag", "trash bin", "trash can",
    "trash collection", "trash folder", "white trash bag", "sore loser", "worthless check", "worthless stock",
)
# Letters of other scripts that look like Latin ones, and what digits and signs stand for.
LOOKALIKES = dict(zip(
    "авекмнорстухіјѕԁαβεηικνορτυχıøß",
    "abekmhopctyxijsdabenikvoptuxios", strict=True))
DIGITS = dict(zip("0123456789", "oizeasgtbg", strict=True))
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i"}
WORD, GAP, SIGN, DROP = ord("~"), ord(" "), 128, 0


def folding_table() -> np.ndarray:
    """Code point -> folded ASCII letter, '~' for other letters, blank for gaps, 0 to drop.

    'l' folds to 'i' as well, since both are written as '1', '|' or 'I'. Signs that may be
    letters carry an extra bit: they count as letters only in front of one.
    """
    table = np.full(0x20000, WORD, np.uint8)
    for point in range(len(table)):
        char = chr(point)
        kind = unicodedata.category(char)
        if kind in ("Mn", "Me", "Cf"):
            table[point] = DROP
            continue
        low = char.lower()[:1]
        plain = LOOKALIKES.get(low) or unicodedata.normalize("NFKD", low)[:1].lower()
        plain = DIGITS.get(plain, plain)
        if plain.isascii() and plain.isalpha():
            table[point] = ord("i" if plain == "l" else plain)
        elif char in SIGNS:
            table[point] = ord(SIGNS[char]) | SIGN
        elif kind[0] not in "LN":
            table[point] = GAP
    return table


def fold(text: str, table: np.ndarray) -> tuple[str, np.ndarray]:
    """The folded text, a blank at both ends, and the code points its characters come from."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    folded = table[np.minimum(points, len(table) - 1)]
    kept = folded != DROP
    points, folded = points[kept], folded[kept]
    signs = np.nonzero(folded & SIGN)[0]
    if len(signs):
        after = np.append(folded, np.uint8(GAP))[signs + 1]
        folded[signs] = np.where((after >= ord("a")) & (after <= ord("z")), folded[signs] & ~np.uint8(SIGN), GAP)
    return f" {folded.tobytes().decode('ascii')} ", np.concatenate(([32], points, [32]))


@dataclass
class ToxicityModel:
    """Lexicon terms (folded; a leading blank: at a word's start, a trailing one: at its end)
    with their weights, exception phrases, and the logistic curve over (sum, density)."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: np.ndarray = field(default_factory=lambda: np.array([0.5, 2.0, -3.0]))

    def scorer(self, table: np.ndarray):
        """A function from texts to (n, 2) features."""
        from ahocorasick import Automaton

        terms = Automaton()
        for term, weight in self.weights.items():
            terms.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            term = fold(phrase, table)[0]
            terms.add_word(term, (len(term), -1.0))
        terms.make_automaton()

        def features(texts) -> np.ndarray:
            out = np.zeros((len(texts), 2))
            for i, text in enumerate(texts):
                if not text:
                    continue
                folded, points = fold(text, table)
                hits: dict[int, float] = {}
                spared: list[tuple[int, int]] = []
                for end, (length, weight) in terms.iter(folded):
                    start = end - length + 1
                    if weight < 0:
                        spared.append((start, end))
                    elif any(chr(p).isalpha() for p in points[start: end + 1].tolist()):
                        hits[start] = max(weight, hits.get(start, 0.0))
                if spared:
                    inside = np.zeros(len(folded) + 1, np.int32)
                    for start, end in spared:
                        inside[start] += 1
                        inside[end] -= 1
                    inside = np.cumsum(inside)
                    hits = {at: w for at, w in hits.items() if not inside[at]}
                total = sum(hits.values())
                out[i] = np.log1p(total), np.log1p(100 * total / (20 + folded.count(" ")))
            return out

        return features

    def score(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(features @ self.curve[:-1] + self.curve[-1])))


def _terms(words: list[str]) -> set[str]:
    """What a word may be matched by: itself, or its first 4 to 8 letters."""
    return {f" {w} " for w in words if 3 <= len(w) <= 40} | {
        f" {w[:n]}" for w in words for n in range(4, min(9, len(w) + 1))}


def _one_of_each(docs: list[list[str]]) -> list[int]:
    """Indices of documents that differ: copies share their three least word hashes."""
    seen: dict[tuple, int] = {}
    for i, words in enumerate(docs):
        codes = np.array([zlib.crc32(w.encode()) for w in words] or [0], np.uint64)
        seen.setdefault(tuple(int((codes * np.uint64(k) % np.uint64(4294967291)).min()) for k in (1, 69621, 39373)), i)
    return list(seen.values())


def learn_lexicon(toxic: list[list[str]], clean: list[list[str]], table: np.ndarray,
                  cover: int = 4, ratio: float = 20.0) -> dict[str, float]:
    """Terms that mark toxic texts, weighted by their log odds; inputs are folded word lists.

    A term must be ``ratio`` times as frequent in toxic texts. Terms are taken greedily until
    each toxic text holds ``cover`` of them or no term adds several texts; a term that
    contains or extends a taken one is passed over. Copies count once.
    """
    weights = {fold(w, table)[0]: 5.0 for w in INSULTS}
    toxic, clean = ([docs[i] for i in _one_of_each(docs)] for docs in (toxic, clean))
    support = max(4, len(toxic) // 100)
    tally = Counter(t for words in toxic for t in _terms(words))
    tally = Counter({t: n for t, n in tally.items() if n >= support or t in weights})
    wanted = tally.keys()
    other = Counter(t for words in clean for t in _terms(words) & wanted)
    odds = {t: np.log((tally[t] + 0.5) / (len(toxic) + 1)) - np.log((other[t] + 0.5) / (len(clean) + 1)) for t in wanted}
    for t in weights:
        if other[t] + tally[t] >= 5:
            weights[t] = float(np.clip(odds[t], 0.0, 8.0))
    names = sorted(t for t in wanted if odds[t] >= np.log(ratio) and tally[t] >= support)
    if not names:
        return weights
    at = {t: i for i, t in enumerate(names)}
    holds = np.zeros((len(toxic), len(names)), np.float32)
    for row, words in enumerate(toxic):
        holds[row, [at[t] for t in _terms(words) if t in at]] = 1
    lack = np.full(len(toxic), cover, np.float32)
    worth = np.array([odds[t] for t in names], np.float32)
    while True:
        gain = (lack > 0).astype(np.float32) @ holds
        best = int(np.argmax(np.where(gain >= support, gain * worth, 0)))
        if gain[best] < support or worth[best] <= 0:
            return weights
        term = names[best]
        weights[term] = float(min(worth[best], 8.0))
        lack -= holds[:, best]
        stem = term.rstrip()
        worth[[i for i, t in enumerate(names) if t.startswith(stem) or stem.startswith(t.rstrip())]] = 0


def fit_toxicity(sample: DataFrame) -> ToxicityModel:
    """Fit the lexicon and the curve to a bounded sample (text, label, weight).

    The sampled texts' different words reach Spark's driver, so bound the sample; without
    any labelled row the built-in insults and curve apply.
    """
    table = folding_table()

    @F.pandas_udf("string")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: " ".join(sorted(set(fold(t, table)[0].split()))))

    rows = sample.select("label", words("text").alias("words")).collect()
    by_class = [[r["words"].split() for r in rows if r["label"] == y] for y in (1, 0)]
    model = ToxicityModel(learn_lexicon(*by_class, table))
    if rows:
        held = sample.select("label", "weight", _features(model, table)("text").alias("f")).select(
            "label", "weight", "f.*").toPandas().to_numpy(float)
        model.curve = fit_logistic(held[:, 2:], held[:, 0], held[:, 1], model.curve)
    return model


def _features(model: ToxicityModel, table: np.ndarray):
    @F.pandas_udf("total double, density double")
    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        score = model.scorer(table)
        for texts in batches:
            yield pd.DataFrame(score(texts), columns=["total", "density"])

    return features


def toxicity(model: ToxicityModel, text: str) -> Column:
    """Score of a text column from 0 to 1; empty and NULL texts score as texts without any term."""
    table = folding_table()

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        features = model.scorer(table)
        for texts in batches:
            yield pd.Series(model.score(features(texts)))

    return scored(F.coalesce(F.col(text), F.lit("")))
