"""Hard negatives against a brute-force search over all pairs."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tabstudy.llm import hard_negatives as hn

SCHEMA = "vec_id long, label int, vector array<double>, score string, anchor string"


def brute_force(rows, every, positives=5, negatives=3):
    known = [(i, y, [math.floor(256 * x) for x in v]) for i, y, v, *_ in rows
             if None not in (i, y, v) and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, y, v in known:
        if i % every:
            continue
        others = sorted(((sum(a * b for a, b in zip(v, w)), j, z) for j, z, w in known if j != i and len(w) == len(v)),
                        key=lambda r: (-r[0], r[1]))
        for p, at, _ in [r for r in others if r[2] == y][:positives]:
            fits = [(s, j) for s, j, z in others if z != y and 50 * p <= 100 * s <= 95 * p][:negatives]
            found |= {(i, at, rank, j, p, s) for rank, (s, j) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("block, tile", [(1 << 20, 1 << 20), (40, 64)])
def test_equals_brute_force(spark, monkeypatch, block, tile):
    """Made-up vectors with ties, copies, zeros, negative scores and unusable rows, in one block or several."""
    monkeypatch.setattr(hn, "BLOCK_VALUES", block)
    monkeypatch.setattr(hn, "TILE_SCORES", tile)
    rng = random.Random(2)
    rows = [(i, rng.randrange(3), [rng.choice((-0.5, 0.0, 0.25, 0.5, 1.0)) for _ in range(4)]) for i in range(150)]
    rows += [(150 + i, i % 2, [0.5, 0.5, 0.5, 0.5]) for i in range(40)]
    rows += [(200, None, [1.0] * 4), (201, 1, None), (202, 1, [1.0, None, 1.0, 1.0]), (203, 1, [float("nan")] * 4),
             (204, 1, [float("inf")] * 4), (210, 2, [0.0] * 4), (220, 1, []), (None, 1, [1.0] * 4), (230, 0, [1.0, 2.0]), (231, 1, [1.0, 1.5]),
             (240, 0, [1.0, 2.0])]
    rows = [(*r, "x", "y") for r in rows]
    table = spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(4)
    found = [tuple(r) for r in hn.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) == len(set(found)) > 50 and set(found) == brute_force(rows, 10)


def test_empty_table_and_no_anchor(spark):
    table = spark.createDataFrame([(1, 1, [1.0], "x", "y")], SCHEMA)
    assert hn.hard_negatives(table, F.lit(False)).count() == 0
    assert hn.hard_negatives(table, F.lit(True)).count() == 0
    assert hn.hard_negatives(table.limit(0), F.lit(True)).count() == 0


def test_large_components_are_scored_exactly(spark):
    big = float(1 << 22)
    table = spark.createDataFrame([(0, 1, [big, 1.0], "", ""), (1, 1, [big, 3.0], "", ""), (2, 0, [big * 0.75, 1.0], "", "")], SCHEMA)
    row, = hn.hard_negatives(table, F.col("vec_id") == 0).collect()
    assert row["positive_score"] == (256 << 22) ** 2 + 3 * 256**2 and row["negative_score"] == 3 * (256 << 22) ** 2 // 4 + 256**2
