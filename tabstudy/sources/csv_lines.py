"""CSV records from a table of physical text lines (file, line number, text).

A loader often lands an export as lines. Rebuilding the files and reading them with
``multiLine`` would make every file one unsplittable task. Here records are rebuilt in
parallel instead:

1. A quote opens a field only at the field's start, so whether a line ends inside a quoted
   field depends on whether it begins in one. Both cases are worked out for every line.
2. Most lines end the same way in both cases. The state before a line follows from the last
   such line and the number of state-swapping lines after it. This is computed inside
   fixed-size blocks, then over the (few) blocks of a file. No window ever holds more than
   one block of lines, so a file holding a third of all rows is still spread over many tasks.
3. A line that opens and closes its record is a record by itself; only the lines of
   multi-line records are grouped, by (file, first line).
4. Fields are split by Spark's CSV parser (``from_csv``): doubled quotes, quoted commas and
   line breaks, missing trailing fields as NULL.

Column types are inferred over all records with one aggregate: int if every non-empty field
is a 32-bit integer, else double if every one is a decimal number, else boolean if every
one is true or false in any case, else string.
"""

from __future__ import annotations

import csv
import io

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.storage import checkpointed

# Lines per block of the state scan: one block is the most a window holds, and a
# file's blocks (lines / LINE_BLOCK rows) are what its per-file prefix sorts.
LINE_BLOCK = 32768
CORRUPT = "_corrupt_record"

# ``$`` would also match before a line break at the end of a quoted field.
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The quoted part of a field, from the field's start. A doubled quote reads as the end of one
# piece and the start of the next; the possessive repetition takes any number without recursion.
QUOTED_PART = r'(^|,)(?:"[^"]*")++'

CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}


def _ends_open(text: Column) -> Column:
    """1 if a text that begins at a field's start ends inside a quoted field, else 0."""
    return F.regexp_replace(text, QUOTED_PART + '(?!")', "$1").rlike('(^|,)"').cast("int")


def _with_states(df: DataFrame, part: list[str], order: str) -> DataFrame:
    """Add ``if_out`` and ``if_in``: whether a row begins inside a quoted field (1) or not (0),
    if its part begins outside one or inside one.

    ``from_out`` and ``from_in`` hold how each row ends after beginning outside and inside.
    """
    upto = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    counted = df.withColumn("swaps", F.sum((F.col("from_out") > F.col("from_in")).cast("int")).over(upto))
    settled = F.when(F.col("from_out") == F.col("from_in"), F.struct("from_out", "swaps"))
    counted = counted.withColumn("settled", settled).withColumns({
        "last": F.last("settled", ignorenulls=True).over(before),
        "so_far": F.coalesce(F.max("swaps").over(before), F.lit(0)),
    })
    known = F.col("last.from_out") + F.col("so_far") - F.col("last.swaps")
    return counted.withColumns({
        "if_out": (F.coalesce(known, F.col("so_far")) % 2).cast("int"),
        "if_in": (F.coalesce(known, F.col("so_far") + 1) % 2).cast("int"),
    }).drop("swaps", "settled", "last", "so_far")


def _prefix_before(part: list[str], order: str, value: str, fn) -> Column:
    """``fn`` over the rows before this one in ``order`` within ``part`` (NULL for the first)."""
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return fn(F.col(value)).over(w)


def assemble_records(lines: DataFrame, file_col: str = "file_name", line_no_col: str = "line_no",
                     text_col: str = "line", block: int = LINE_BLOCK) -> DataFrame:
    """(file_name, line_no, text): one row per CSV record, ``line_no`` its first line.

    Lines of a multi-line record are joined with '\\n'; a '\\r' ending the record's last
    line (a CRLF file) is removed; blank records are dropped.
    """
    q = lines.select(
        F.col(file_col).alias("file_name"), F.col(line_no_col).cast("bigint").alias("line_no"),
        F.col(text_col).alias("line"),
    ).withColumns({
        "blk": F.floor(F.col("line_no") / block),
        "from_out": _ends_open(F.col("line")),
        "from_in": _ends_open(F.concat(F.lit('"'), F.col("line"))),
    })

    # 1. how each block ends, for both ways it may begin; then how it does begin
    q = _with_states(q, ["file_name", "blk"], "line_no")
    end = F.when(F.col("if_out") == 1, F.col("from_in")).otherwise(F.col("from_out"))
    end_in = F.when(F.col("if_in") == 1, F.col("from_in")).otherwise(F.col("from_out"))
    blocks = q.groupBy("file_name", "blk").agg(
        F.max_by(end, "line_no").alias("from_out"), F.max_by(end_in, "line_no").alias("from_in"))
    blocks = _with_states(blocks, ["file_name"], "blk").select("file_name", "blk", F.col("if_out").alias("begins"))
    in_block = Window.partitionBy("file_name", "blk").orderBy("line_no")
    q = q.join(blocks, ["file_name", "blk"]).withColumn(
        "open_before", F.when(F.col("begins") == 1, F.col("if_in")).otherwise(F.col("if_out")))
    q = checkpointed(q.withColumn("starts", F.col("open_before") == 0).withColumn(
        "closes", F.when(F.col("open_before") == 1, F.col("from_in")).otherwise(F.col("from_out")) == 0
    ))  # read by both branches below

    single = q.where(F.col("starts") & F.col("closes")).select("file_name", "line_no", F.col("line").alias("text"))

    # 2. first line of the record each continuation line belongs to
    multi = q.where(~(F.col("starts") & F.col("closes")))
    last_start = multi.groupBy("file_name", "blk").agg(
        F.max(F.when(F.col("starts"), F.col("line_no"))).alias("last_start")
    )
    last_start = last_start.withColumn(
        "start_before", _prefix_before(["file_name"], "blk", "last_start", F.max)
    )
    multi = multi.join(last_start.select("file_name", "blk", "start_before"), ["file_name", "blk"])
    multi = multi.withColumn(
        "record_line",
        F.coalesce(F.max(F.when(F.col("starts"), F.col("line_no"))).over(
            in_block.rowsBetween(Window.unboundedPreceding, 0)), F.col("start_before")),
    )
    joined = multi.groupBy("file_name", "record_line").agg(
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("parts")
    ).select(
        "file_name", F.col("record_line").alias("line_no"),
        F.concat_ws("\n", F.col("parts.line")).alias("text"),
    )
    records = single.unionByName(joined)
    records = records.withColumn("text", F.regexp_replace(F.col("text"), "\r$", ""))
    return records.where(F.col("text") != "")


def split_header(text: str) -> list[str]:
    """Field names of one header record (a single short line, parsed on the driver)."""
    return next(csv.reader(io.StringIO(text)))


def _string_schema(names: list[str]) -> str:
    cols = [f"`{n}` STRING" for n in names] + [f"`{CORRUPT}` STRING"]
    return ", ".join(cols)


def field_count(text: Column) -> Column:
    """Fields in a record: one more than the commas outside quoted fields."""
    bare = F.regexp_replace(text, QUOTED_PART, "$1")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def parse_records(records: DataFrame, names: list[str], keep: list[str] | None = None,
                  options: dict | None = None) -> DataFrame:
    """(keep..., <names as strings>, is_short): fields of each record by the header ``names``.

    A record with fewer fields than the header gets NULL for the missing ones and is
    flagged short; the quote-aware field count runs only on records the parser flagged.
    """
    keep = keep or []
    opts = dict(CSV_OPTIONS if options is None else options)
    parsed = records.select(*keep, "text", F.from_csv(F.col("text"), _string_schema(names), opts).alias("r"))
    short = F.when(F.col(f"r.{CORRUPT}").isNull(), F.lit(False)).otherwise(field_count(F.col("text")) < len(names))
    return parsed.select(*keep, "text", *[F.col(f"r.`{n}`").alias(n) for n in names], short.alias("is_short"))


def header_layouts(records: DataFrame) -> DataFrame:
    """(file_name, header): each file's first record."""
    return records.where(F.col("line_no") == 1).select("file_name", F.col("text").alias("header"))


def parse_export(records: DataFrame, keep: list[str] | None = None, options: dict | None = None) -> tuple[DataFrame, list[str]]:
    """Data records of every file parsed by its own header; returns (rows, column names).

    Files sharing one header layout (the normal case) need no join. Otherwise records are
    parsed once by position, and each file's header says which position holds which name;
    a name that a file lacks is NULL there. One row per different layout reaches the driver.
    """
    keep = keep or []
    headers = header_layouts(records)
    layouts = [r["header"] for r in headers.select("header").distinct().orderBy("header").collect()]
    data = records.where(F.col("line_no") > 1)
    if len(layouts) <= 1:
        names = split_header(layouts[0]) if layouts else []
        return parse_records(data, names, keep, options), names
    split = [split_header(layout) for layout in layouts]
    all_names = list(dict.fromkeys(n for names in split for n in names))
    known = records.sparkSession.createDataFrame(list(zip(layouts, split)), "header string, header_names array<string>")
    own = headers.join(known, "header").select("file_name", "header_names")
    places = [f"_{i}" for i in range(max(map(len, split)))]
    carried = data.join(own, "file_name")
    parsed = parse_records(carried, places, [*dict.fromkeys([*keep, "header_names"])], options)
    fields = F.array(*[F.col(p) for p in places])
    at = {n: F.array_position("header_names", n).cast("int") for n in all_names}
    return parsed.select(
        *keep, "text", *[F.when(at[n] > 0, F.get(fields, at[n] - 1)).alias(n) for n in all_names],
        (field_count(F.col("text")) < F.size("header_names")).alias("is_short"),
    ), all_names


def type_tests(rows: DataFrame, names: list[str]) -> DataFrame:
    """(position, int, double, boolean): whether all values of a column read as that type.

    Values are tested one by one, not in an aggregate per column: its code would be too long for the JVM to compile.
    """
    c = F.col("value")
    values = rows.select(F.posexplode(F.array(*[F.col(f"`{n}`") for n in names])).alias("position", "value"))
    return values.groupBy("position").agg(
        F.bool_and(c.isNull() | (c.rlike(INT_TEXT) & c.try_cast("int").isNotNull())).alias("int"),
        F.bool_and(c.isNull() | c.rlike(DECIMAL_TEXT)).alias("double"),
        F.bool_and(c.isNull() | F.lower(c).isin("true", "false")).alias("boolean"))


def infer_types(rows: DataFrame, names: list[str]) -> dict[str, str]:
    """int, double, boolean or string per column, from one pass over all records."""
    found = {r["position"]: r for r in type_tests(rows, names).collect()} if names else {}
    return {n: next((kind for kind in ("int", "double", "boolean") if i not in found or found[i][kind]), "string")
            for i, n in enumerate(names)}


SPARK_TYPES = {"int": T.IntegerType(), "double": T.DoubleType(), "boolean": T.BooleanType(), "string": T.StringType()}


def typed(col: Column, kind: str) -> Column:
    if kind == "boolean":
        return F.when(col.isNotNull(), F.lower(col) == "true")
    if kind == "string":
        return col
    return col.try_cast(SPARK_TYPES[kind])


def apply_types(rows: DataFrame, types: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    keep = keep or []
    return rows.select(*keep, *[typed(F.col(f"`{n}`"), k).alias(n) for n, k in types.items()])
