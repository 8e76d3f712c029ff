"""Questions about clans: agreement with SQL on regular and odd tables, and laws of fitted results."""

from __future__ import annotations

import numpy as np
import pytest

from tabstudy.operators import association


def test_information_of_known_columns(spark):
    """Made-up rows: a copy of the label tells one bit, an independent or constant column none."""
    rows = [(i % 2, str(i % 2), str(i // 2 % 2), i % 2 * 70_000, 5) for i in range(400)]
    table = spark.createDataFrame(rows, "y int, same string, other string, number int, constant int")
    found = {r["column_name"]: (r["n_groups"], round(r["information"], 9)) for r in association.information(
        table, "y", ["same", "other"], ["number", "constant"]).collect()}
    assert found == {"same": (2, 1.0), "other": (2, 0.0), "number": (2, 1.0), "constant": (1, 0.0)}
