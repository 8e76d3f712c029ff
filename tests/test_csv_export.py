"""CSV records rebuilt from line tables agree with Python's csv module on whole files."""

from __future__ import annotations

import csv
import io
import re
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from tabstudy.plans import export_jobs
from tabstudy.sources import csv_lines


def _python_records(lines):
    files: dict[str, list[str]] = {}
    for name, _, text in sorted(lines):
        files.setdefault(name, []).append(text)
    out = []
    for name, texts in files.items():
        reader = csv.reader(io.StringIO("\n".join(texts), newline=""))
        header = next(reader)
        for rec in reader:
            if rec:
                out.append((name, header, rec))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_scan_matches_python_csv(spark, which):
    from tests.conftest import data_root

    folder = f"{data_root()}/{which}"
    lines = duckdb.connect().execute(
        f"SELECT file_name, line_no, line FROM read_parquet('{folder}/clan_export_lines.parquet')"
    ).fetchall()
    expected = _python_records(lines)
    df = export_jobs.export_csv_scan(spark, folder)
    names = df.columns
    string_cols = [i for i, f in enumerate(df.schema.fields) if f.dataType.simpleString() == "string"]
    want = Counter(
        tuple((rec[i] if i < len(rec) and rec[i] != "" else None) for i in string_cols) for _, _, rec in expected
    )
    got = Counter(tuple(r[i] for i in string_cols) for r in df.collect())
    assert got == want
    assert len(names) == len(expected[0][1])


def test_scan_types(spark, small_dir):
    types = {f.name: f.dataType.simpleString() for f in export_jobs.export_csv_scan(spark, small_dir).schema.fields}
    assert types["isFamilyFriendly"] == "boolean"
    assert types["war_wins"] == "string"
    assert types["clan_points"] == "int"
    assert types["mean_member_trophies"] == "double"
    report = export_jobs.export_schema_report(spark, small_dir).orderBy("position").collect()
    assert [r.type for r in report] == [types[r.name] for r in report]
    assert all(r.nullable for r in report)


def test_ingest_accounts_for_every_record(spark, small_dir):
    import uuid

    from tabstudy.storage import read_latest, shared_root

    folder = f"{shared_root(spark)}/ingest-test/{uuid.uuid4().hex}"
    n_accepted = export_jobs.export_ingest(spark, small_dir, out_dir=folder).count()
    n_short = read_latest(spark, f"{folder}/quarantine").count()
    total = export_jobs.export_csv_scan(spark, small_dir).count()
    assert n_short > 0
    assert n_accepted + n_short == total
    again = export_jobs.export_ingest(spark, small_dir, out_dir=folder)
    assert again.count() == n_accepted


def test_location_report_counts_every_record(spark, small_dir):
    rows = {r.status: r for r in export_jobs.export_location_missing_report(spark, small_dir).collect()}
    total = export_jobs.export_csv_scan(spark, small_dir).count()
    assert rows["missing"].n + rows["present"].n == total


def test_records_across_blocks(spark):
    # made-up export: quoted line breaks that cross the 4-line block boundary, CRLF ends
    lines = [
        ("f.csv", 1, "id,txt,n"),
        ("f.csv", 2, '1,"a'),
        ("f.csv", 3, "b"),
        ("f.csv", 4, "c"),
        ("f.csv", 5, 'd",2\r'),
        ("f.csv", 6, '2,"say ""hi""",3'),
        ("f.csv", 7, "3,short"),
        ("f.csv", 8, ""),
        ("g.csv", 1, "id,txt,n"),
        ("g.csv", 2, '4,"x\r'),
        ("g.csv", 3, 'y",5'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    records = csv_lines.assemble_records(df, block=4)
    rows, names = csv_lines.parse_export(records, keep=["file_name", "line_no"])
    got = sorted((r.file_name, r.line_no, r.id, r.txt, r.n, r.is_short) for r in rows.collect())
    assert names == ["id", "txt", "n"]
    assert got == [
        ("f.csv", 2, "1", "a\nb\nc\nd", "2", False),
        ("f.csv", 6, "2", 'say "hi"', "3", False),
        ("f.csv", 7, "3", "short", None, True),
        ("g.csv", 2, "4", "x\r\ny", "5", False),
    ]
    types = csv_lines.infer_types(rows, names)
    assert types == {"id": "int", "txt": "string", "n": "int"}


def test_line_mode_misreads_multiline_records(spark, small_dir):
    line_mode = export_jobs.export_line_mode_scan(spark, small_dir)
    proper = export_jobs.export_csv_scan(spark, small_dir)
    assert line_mode.count() > proper.count()
    assert dict(line_mode.dtypes)["clan_level"] == "string"
    assert line_mode.where(F.col("clan_tag").startswith("#")).count() <= proper.count()


def test_export_files_read_like_line_tables(spark, tmp_path):
    from tabstudy.sources import csv_files

    # made-up export files: a quoted line break, a doubled quote, a CRLF line, a short record
    (tmp_path / "day1").mkdir()
    (tmp_path / "day1" / "a.csv").write_bytes(b'id,txt,n\n1,"two\nlines",2\r\n2,"say ""hi""",3\n3,cut\n')
    (tmp_path / "b.csv").write_bytes(b'id,txt,n\n4,plain,5\n')
    lines = csv_files.export_lines(spark, str(tmp_path))
    assert sorted(r.file_name for r in lines.select("file_name").distinct().collect()) == ["b.csv", "day1/a.csv"]
    rows, names = csv_lines.parse_export(csv_lines.assemble_records(lines), keep=["file_name"])
    got = sorted((r.file_name, r.id, r.txt, r.n, r.is_short) for r in rows.collect())
    want = []
    for rel in ("day1/a.csv", "b.csv"):
        text = (tmp_path / rel).read_text(newline="")
        reader = csv.reader(io.StringIO(text, newline=""))
        next(reader)
        for rec in reader:
            padded = rec + [None] * (3 - len(rec))
            want.append((rel, *padded, len(rec) < 3))
    assert got == sorted(want)


def test_spark_reader_passthrough(spark, tmp_path):
    from tabstudy.sources import csv_files

    # made-up file: one record holds a quoted line break and a doubled quote
    (tmp_path / "t.csv").write_text('id,txt,flag,n\n1,"a\nb",True,3\n2,"x ""y""",False,4\n3,z,True,5\n')
    assert csv_files.read_csv(spark, str(tmp_path / "t.csv"), multi_line=True, escape='"').count() == 3
    assert csv_files.read_csv(spark, str(tmp_path / "t.csv")).count() == 4


def _line_table(spark, files):
    rows = [(name, i, line) for name, text in files.items() for i, line in enumerate(text.split("\n"), 1)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def test_quotes_open_a_field_only_at_its_start(spark):
    # made-up export with bare quotes, and one record of many doubled quotes that is cut short
    many = '"' + '""' * 20_000 + '"'
    text = f'id,txt,n\n1,5" pipe,2\n2,"a ""b""\nc",3\n3,x"y"z,4\n4,"q"" ,\n"",",5\n5,{many}\n6,"",7\n7," d",8'
    records = csv_lines.assemble_records(_line_table(spark, {"f": text}), block=2)
    rows, _ = csv_lines.parse_export(records)
    want = [r + [None] * (3 - len(r)) for r in csv.reader(io.StringIO(text, newline=""))][1:]
    got = sorted([r.id, r.txt or "", r.n, r.is_short] for r in rows.collect())
    assert got == sorted([a, b, c, c is None] for a, b, c in want)


def test_random_exports_equal_pythons_reader(spark):
    import random

    rng = random.Random(8)
    files = {}
    for f in range(40):
        lines = ["".join(rng.choices(['"', '""', ",", "a", "b"], weights=[2, 1, 3, 4, 2], k=rng.randint(1, 9))) for _ in range(12)]
        files[f"f{f}"] = "\n".join(["h1,h2", *lines])
    found = {}
    for r in csv_lines.assemble_records(_line_table(spark, files), block=3).collect():
        found.setdefault(r.file_name, []).append((r.line_no, r.text))
    for name, text in files.items():
        reader, starts, last = csv.reader(io.StringIO(text, newline="")), [], 0
        for _ in reader:
            starts.append(last + 1)
            last = reader.line_num
        assert [n for n, _ in sorted(found[name])] == starts, text


def test_every_file_may_have_its_own_header(spark):
    files = {f"f{i}": f"id,c{i}\n{i},v{i}" for i in range(1001)}
    rows, names = csv_lines.parse_export(csv_lines.assemble_records(_line_table(spark, files)), keep=["file_name"])
    assert len(names) == 1002
    got = rows.select("file_name", "id", "c7", "is_short").where("id in (7, 8)").orderBy("id").collect()
    assert [tuple(r) for r in got] == [("f7", "7", "v7", False), ("f8", "8", None, False)]


def test_a_line_break_makes_a_number_text(spark):
    # made-up export: two fields hold a number and a quoted line break
    lines = [("f.csv", 1, "a,b,c"), ("f.csv", 2, '"42'), ("f.csv", 3, '","1.5'), ("f.csv", 4, '",7')]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows, names = csv_lines.parse_export(csv_lines.assemble_records(df), keep=["file_name", "line_no"])
    assert csv_lines.infer_types(rows, names) == {"a": "string", "b": "string", "c": "int"}
    assert [(r.a, r.b, r.c) for r in rows.collect()] == [("42\n", "1.5\n", "7")]


def test_type_inference_is_compiled_however_many_columns_there_are(spark, capsys):
    """The JVM interprets a method of 8,000 bytes or more, which makes the pass many times slower."""
    names = [f"c{i}" for i in range(60)]
    rows = spark.createDataFrame([["7", "1.5", "True", "x", None, "99999999999"] * 10, ["-7", "2", "false", "1", None, "1"] * 10],
                                 ", ".join(f"{n} string" for n in names))
    assert list(csv_lines.infer_types(rows, names).values()) == ["int", "double", "boolean", "string", "int", "double"] * 10
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan has no code before it runs
    try:
        csv_lines.type_tests(rows, names).explain("codegen")
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert max(int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)) < 8000
