"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages, and only the document is labelled. Every passage is
encoded from how its characters follow each other; a gated attention layer, learned from
the document labels, weighs the passages; the weighted sum of their encodings is scored.
Inference needs one pass over the texts with a model of a few hundred kilobytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabstudy.storage import checkpointed

PASSAGE_WORDS = 100
# Passages that a model is fitted to, about 1 kB each in the memory of Spark's driver.
FIT_PASSAGES = 100_000
# Classes of UTF-8 bytes; pairs of neighbouring classes are counted. Other bytes are class 0.
CLASSES = ("aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "0123456789", " \t", "\n\r", ".", ",;:",
           "!?", "|", "$%&#*@^~=+", "()[]{}<>", "'\"`", "-_/\\")
PAIRS = 16 * 16
WIDTH = PAIRS + 3


def _class_table() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for number, chars in enumerate(CLASSES, 1):
        table[list(chars.encode())] = number
    return table


def passages(text: bytes, table: np.ndarray) -> np.ndarray:
    """One row for each run of ``PASSAGE_WORDS`` words: shares of byte-class pairs, mean word
    length, and how many words repeat the word before or the one before that. An empty
    text is one row of zeros."""
    raw = np.frombuffer(text, np.uint8)
    solid = raw > 32
    first = np.nonzero(solid & np.concatenate(([True], ~solid[:-1])))[0] if len(raw) else raw
    if not len(first):
        return np.zeros((1, WIDTH), np.float32)
    count = -(-len(first) // PASSAGE_WORDS)
    heads = first[::PASSAGE_WORDS].copy()
    heads[0] = 0
    sizes = np.diff(np.append(heads, len(raw)))
    classes = table[raw]
    pair = classes * 16 + np.append(classes[1:], 0) + np.repeat(np.arange(count) * PAIRS, sizes)
    shares = np.bincount(pair, minlength=count * PAIRS).reshape(count, PAIRS) / sizes[:, None]
    # Words are told apart by their letters' sum and length, which is enough to spot repeats.
    code = np.add.reduceat(np.where(solid, raw.astype(np.int64) ** 2, 0), first) * 64 + np.add.reduceat(solid, first, dtype=np.int64) % 64
    words = np.diff(np.append(np.arange(0, len(first), PASSAGE_WORDS), len(first)))
    owner = np.arange(len(first)) // PASSAGE_WORDS
    once, twice = (np.bincount(owner[k:][code[k:] == code[:-k]], minlength=count) / words for k in (1, 2))
    return np.column_stack([np.sqrt(shares), np.log1p(sizes / words) / 4, once, twice]).astype(np.float32)


@dataclass
class AttentionModel:
    """Weights of the encoder, the two attention gates and the scorer, by name."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the documents whose passages begin at ``starts``, with all layers between."""
        w = self.weights
        sizes = np.diff(np.append(starts, len(x)))
        code = np.tanh(x @ w["encode"] + w["encode_0"])
        view, gate = np.tanh(code @ w["view"]), 1 / (1 + np.exp(-(code @ w["gate"])))
        energy = (view * gate) @ w["attend"]
        energy = np.exp(energy - np.repeat(np.maximum.reduceat(energy, starts), sizes))
        share = energy / np.repeat(np.add.reduceat(energy, starts), sizes)
        whole = np.add.reduceat(code * share[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(whole @ w["score"] + w["score_0"], -30, 30)))
        return {"code": code, "view": view, "gate": gate, "share": share, "whole": whole, "score": score}


def fit_attention(bags: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, seed: int = 0,
                  steps: int = 250, hidden: int = 24, rate: float = 0.02, decay: float = 1e-4) -> AttentionModel:
    """Fit by Adam to all bags at once; the same bags in the same order give the same model."""
    x = np.concatenate(bags)
    mean, spread = x.mean(0), x.std(0) + np.float32(0.02)
    x = (x - mean) / spread
    sizes = np.array([len(b) for b in bags])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    rng = np.random.default_rng(seed)
    shapes = {"encode": (WIDTH, hidden), "encode_0": (hidden,), "view": (hidden, 12), "gate": (hidden, 12), "attend": (12,),
              "score": (hidden,), "score_0": (1,)}
    model = AttentionModel({k: (rng.normal(0, 1 / np.sqrt(s[0]), s) * (not k.endswith("_0"))).astype(np.float32)
                            for k, s in shapes.items()})
    labels, weight = labels.astype(np.float32), (weight / weight.sum()).astype(np.float32)
    first, second = ({k: np.zeros(s, np.float32) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        w, f = model.weights, model.forward(x, starts)
        miss = weight * (f["score"] - labels)
        d_whole = np.repeat(miss[:, None] * w["score"], sizes, axis=0)
        d_share = (d_whole * f["code"]).sum(1)
        d_energy = f["share"] * (d_share - np.repeat(np.add.reduceat(d_share * f["share"], starts), sizes))
        d_view = d_energy[:, None] * w["attend"] * f["gate"] * (1 - f["view"] ** 2)
        d_gate = d_energy[:, None] * w["attend"] * f["view"] * f["gate"] * (1 - f["gate"])
        d_code = (d_whole * f["share"][:, None] + d_view @ w["view"].T + d_gate @ w["gate"].T) * (1 - f["code"] ** 2)
        slopes = {"encode": x.T @ d_code, "encode_0": d_code.sum(0), "view": f["code"].T @ d_view,
                  "gate": f["code"].T @ d_gate, "attend": (f["view"] * f["gate"]).T @ d_energy,
                  "score": f["whole"].T @ miss, "score_0": miss.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + np.float32(0 if k.endswith("_0") else decay) * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            w[k] = w[k] - rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    w["encode_0"] = w["encode_0"] - (mean / spread) @ w["encode"]
    w["encode"] = w["encode"] / spread[:, None]
    return model


def fit_quality(sample: DataFrame, most_passages: int = FIT_PASSAGES) -> AttentionModel | None:
    """Fit to a bounded sample (text, label, weight), or None without any labelled row.

    Documents are learned from whole. If the sample has more than ``most_passages`` passages,
    each class gives documents in the order of a hash, as many as fit into half of them; they
    then stand for those left out. At least one document of each class fits unless it is
    longer than that by itself.
    """
    table = _class_table()

    @F.pandas_udf("binary")
    def encoded(texts: pd.Series) -> pd.Series:
        return pd.Series([passages(t, table).tobytes() for t in texts])

    held = checkpointed(sample.select("label", "weight", F.xxhash64("text").alias("code"), encoded(F.encode("text", "UTF-8")).alias("bag")))
    sizes = held.select("label", "weight", "code", (F.length("bag") / (4 * WIDTH)).cast("long").alias("n")).toPandas()
    rows = held
    scale = {}
    if sizes["n"].sum() > most_passages:
        fitting: list[tuple[int, int]] = []
        for label, of_class in sizes.groupby("label"):
            room, taken = most_passages // 2, 0.0
            for code, same in of_class.groupby("code"):  # equal texts go together
                if same["n"].sum() <= room:
                    room -= same["n"].sum()
                    taken += same["weight"].sum()
                    fitting.append((int(label), int(code)))
            scale[label] = of_class["weight"].sum() / taken if taken else 1.0
        chosen = sample.sparkSession.createDataFrame(fitting, "label int, code long")
        rows = held.join(F.broadcast(chosen), ["label", "code"])
    rows = rows.select("label", "weight", "bag").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["label"], r["bag"]))
    bags = [np.frombuffer(r["bag"], np.float32).reshape(-1, WIDTH) for r in rows]
    weight = np.array([r["weight"] * scale.get(r["label"], 1.0) for r in rows], float)
    return fit_attention(bags, np.array([r["label"] for r in rows], float), weight)


def quality(model: AttentionModel | None, text: str) -> Column:
    """Score of a text column from 0 to 1. NULL, empty and blank texts score alike, as one
    blank passage; without a model every text scores 0.5."""
    if model is None:
        return F.lit(0.5)
    table = _class_table()

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = []
            for at in range(0, len(texts), 256):
                bags = [passages(t, table) for t in texts[at: at + 256]]
                starts = np.cumsum([0] + [len(b) for b in bags[:-1]])
                scores.append(model.forward(np.concatenate(bags), starts)["score"])
            yield pd.Series(np.concatenate(scores) if scores else np.zeros(0))

    return scored(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"))
