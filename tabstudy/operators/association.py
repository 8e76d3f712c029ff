"""How much columns tell about a 0/1 label, and which value combinations go with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Whole values per slice when values are ranked; 32-bit integers have as many slices.
SLICE = 1 << 16


def information(rows: DataFrame, label: str, texts: list[str], integers: list[str], parts: int = 10) -> DataFrame:
    """(column_name, n_groups, information): mutual information with ``label`` in bits.

    Text columns are grouped by exact value, 32-bit integer columns into ``parts`` by the share of
    known values that are lower; NULL is a group of its own. All columns are counted in one
    pass. Values are ranked in slices, so no task sees all values of a column.
    """
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("text"), F.lit(None).cast("long").alias("number")) for c in texts]
    pairs += [F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"), F.col(c).cast("long").alias("number")) for c in integers]
    long = rows.where(F.col(label).isNotNull()).select(F.col(label).alias("y"), F.explode(F.array(*pairs)).alias("p")).select("y", "p.*")
    counts = long.groupBy("column_name", "text", "number", "y").agg(F.count(F.lit(1)).alias("n"))

    known = counts.where(F.col("number").isNotNull()).groupBy("column_name", "number").agg(F.sum("n").alias("n")).withColumn(
        "slice", F.floor(F.col("number") / SLICE))
    column = Window.partitionBy("column_name")
    slices = known.groupBy("column_name", "slice").agg(F.sum("n").alias("m")).select(
        "column_name", "slice", (F.sum("m").over(column.orderBy("slice")) - F.col("m")).alias("before"), F.sum("m").over(column).alias("known"))
    within = Window.partitionBy("column_name", "slice").orderBy("number")
    lower = F.col("before") + F.sum("n").over(within) - F.col("n")
    placed = known.join(slices, ["column_name", "slice"]).select("column_name", "number", F.floor(parts * lower / F.col("known")).alias("part"))

    group = F.coalesce(F.concat(F.lit("="), F.coalesce("text", F.col("part").cast("string"))), F.lit(""))
    cells = counts.join(placed, ["column_name", "number"], "left").groupBy("column_name", group.alias("g"), "y").agg(F.sum("n").alias("n"))
    sums = cells.groupBy("column_name", "g").agg(F.sum("n").alias("of_group"))
    labels = cells.groupBy("column_name", "y").agg(F.sum("n").alias("of_label"))
    totals = labels.groupBy("column_name").agg(F.sum("of_label").alias("all"))
    bits = F.col("n") / F.col("all") * F.log2(F.col("n") * F.col("all") / (F.col("of_group") * F.col("of_label")))
    return (cells.join(sums, ["column_name", "g"]).join(labels, ["column_name", "y"]).join(totals, "column_name")
            .groupBy("column_name").agg(F.count_distinct("g").alias("n_groups"), F.greatest(F.sum(bits), F.lit(0.0)).alias("information")))


def patterns(rows: DataFrame, strong: str, columns: list[str], least: float = 0.01) -> DataFrame:
    """Value combinations that at least ``least`` of the strong rows share.

    (columns..., rows, strong_rows, strong_share, lift): a NULL column means any value, and
    a row's own NULL matches nothing else. Rows are first counted by all columns, so the
    combinations are built from distinct ones only.
    """
    counts = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"), F.count_if(strong).alias("s"))
    totals = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if(strong).alias("s")).first()
    level = F.grouping_id().alias("open")
    cube = counts.cube(*columns).agg(F.sum("n").alias("rows"), F.sum("s").alias("strong_rows"), level)
    named = [(F.col("open").bitwiseAND(1 << bit) != 0) | F.col(c).isNotNull() for bit, c in enumerate(reversed(columns))]
    found = cube.where((F.col("open") != (1 << len(columns)) - 1) & (F.col("strong_rows") > 0) & (F.col("strong_rows") >= least * totals["s"]))
    for condition in named:
        found = found.where(condition)
    share = F.col("strong_rows") / F.col("rows")
    return found.select(*columns, "rows", "strong_rows", share.alias("strong_share"),
                        F.try_divide(share * totals["n"], F.lit(totals["s"])).alias("lift"))
