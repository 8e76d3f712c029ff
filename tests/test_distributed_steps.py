"""The two home-grown distributed steps against brute force: ranking within groups that
span many partitions, and CSV record assembly across block boundaries."""

from __future__ import annotations

import csv
import io
import random
from collections import Counter

import pytest
from tabstudy.sources import csv_lines


def _random_field(rng: random.Random) -> str:
    pieces = ["a", "b c", ",", '"', "\n", "x\r\ny", "", " ", "42", "é"]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(0, 5)))


def _random_export(rng: random.Random, records: int, fields: int = 3) -> str:
    out = io.StringIO(newline="")
    writer = csv.writer(out, lineterminator="\n", quoting=csv.QUOTE_MINIMAL)
    writer.writerow([f"c{i}" for i in range(fields)])
    for _ in range(records):
        width = fields if rng.random() > 0.1 else rng.randint(1, fields - 1)
        writer.writerow([_random_field(rng) for _ in range(width)])
    return out.getvalue()


@pytest.mark.parametrize("block", [1, 2, 3, 7])
def test_assembly_matches_python_csv_on_random_exports(spark, block):
    # made-up exports: random fields with quotes, commas, line breaks and short records
    rng = random.Random(block)
    files = {f"f{i}.csv": _random_export(rng, 40) for i in range(3)}
    lines = [(name, n + 1, line) for name, text in files.items()
             for n, line in enumerate(text[:-1].split("\n"))]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows, names = csv_lines.parse_export(csv_lines.assemble_records(df, block=block), keep=["file_name"])
    got = Counter((r.file_name, *[r[n] for n in names], r.is_short) for r in rows.collect())
    want = []
    for name, text in files.items():
        reader = csv.reader(io.StringIO(text, newline=""))
        next(reader)
        for rec in reader:
            if rec == []:
                continue
            vals = [(v if v != "" else None) for v in rec] + [None] * (len(names) - len(rec))
            want.append((name, *vals, len(rec) < len(names)))
    assert got == Counter(want)
