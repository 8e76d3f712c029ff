"""Profiling: counts, means, value frequencies, NULL audits, distinct counts, modes.

Per-column statistics over many columns are computed in one aggregate pass and then
turned into one row per column with ``stack``; no loop issues one job per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.functions.rounding import percent_one_decimal


def stack_columns(df: DataFrame, names: list[str], value_type: str, name_col: str, value_col: str) -> DataFrame:
    """One-row frame with a column per name -> one row per name."""
    pairs = ", ".join(f"'{n}', CAST(`{n}` AS {value_type})" for n in names)
    return df.selectExpr(f"stack({len(names)}, {pairs}) AS ({name_col}, {value_col})")


def row_count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("n"))


def column_means(df: DataFrame, cols: list[str]) -> DataFrame:
    """(name, mean) per column: average of non-NULL values, NULL when there are none."""
    wide = df.agg(*[F.avg(F.col(c)).alias(c) for c in cols])
    return stack_columns(wide, cols, "DOUBLE", "name", "mean")


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """(value, n) per distinct value, NULL as one group, most frequent first then by value."""
    return (
        df.groupBy(F.col(col).alias("value"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc_nulls_first("value"))
    )


def null_counts(df: DataFrame, only_nonzero: bool = True) -> DataFrame:
    """(name, nulls) per column; NaN and empty text are values, not NULLs."""
    cols = df.columns
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    out = stack_columns(wide, cols, "BIGINT", "name", "nulls")
    return out.where(F.col("nulls") > 0) if only_nonzero else out


def missing_share(df: DataFrame, col: str) -> DataFrame:
    """Two rows, 'missing' and 'present': counts and percentages rounded to one decimal."""
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(col)).alias("present"))
    return totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("missing").alias("status"), (F.col("rows") - F.col("present")).alias("n")),
                F.struct(F.lit("present").alias("status"), F.col("present").alias("n")),
            )
        ).alias("s"),
        "rows",
    ).select(
        "s.status",
        F.col("s.n").cast("bigint").alias("n"),
        percent_one_decimal(F.col("s.n"), F.col("rows")).alias("pct"),
    )


def _long_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """(name, value) with one row per input row and column, values as text if types differ."""
    types = {df.schema[c].dataType for c in cols}
    common = types.pop() if len(types) == 1 else T.StringType()
    return df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast(common).alias("value")) for c in cols])
        ).alias("kv")
    ).select("kv.name", "kv.value")


def _for_each(df: DataFrame, cols: list[str], found: DataFrame) -> DataFrame:
    """``found`` with a row for every column name, also for those without any value."""
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "name string")
    return names.join(found, "name", "left")


def distinct_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """(name, n_distinct): exact distinct values per column, NULL counted as one value.

    Rows are spread to (column, value) pairs and de-duplicated by a grouped aggregate whose
    partial step runs map-side; the shuffle carries distinct values, not rows, and a hot
    value does not pile up in one task.
    """
    pairs = _long_values(df, cols).distinct()
    counted = pairs.groupBy("name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return _for_each(df, cols, counted).select("name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))


def approx_distinct_counts(df: DataFrame, cols: list[str], rsd: float = 0.01) -> DataFrame:
    """(name, n_distinct) estimated with HyperLogLog++ sketches in one pass, NULL counted.

    Rows are spread to (column, value) pairs and grouped by column, so each task keeps one
    fixed-size sketch per column (a few kilobytes, whatever the data size) and the shuffle
    carries one partial sketch per column and partition. The estimate depends on the set
    of values only, not on their order or partitioning.
    """
    pairs = _long_values(df, cols)
    counted = pairs.groupBy("name").agg(
        (F.approx_count_distinct(F.col("value"), rsd)
         + F.max(F.col("value").isNull().cast("int"))).alias("n_distinct")
    )
    return _for_each(df, cols, counted).select("name", F.coalesce("n_distinct", F.lit(0)).cast("bigint").alias("n_distinct"))


def high_cardinality_columns(
    df: DataFrame, cols: list[str], threshold: int = 10000, approximate: bool = False
) -> DataFrame:
    """Columns with strictly more distinct values (NULL counted) than ``threshold``."""
    counts = approx_distinct_counts(df, cols) if approximate else distinct_counts(df, cols)
    return counts.where(F.col("n_distinct") > threshold)


def group_means(df: DataFrame, by: str, measures: list[str]) -> DataFrame:
    """Row count and mean of each measure per group."""
    return df.groupBy(by).agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(F.col(m)).alias(f"avg_{m}") for m in measures]
    )


def column_modes(df: DataFrame, cols: list[str]) -> DataFrame:
    """(name, mode): most frequent non-NULL value per column, ties to the smaller value."""
    counts = _long_values(df, cols).groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("name").agg(
        F.min(
            F.when(
                F.col("value").isNotNull(),
                F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value")),
            )
        ).alias("best")
    )
    return _for_each(df, cols, best).select("name", F.col("best.value").alias("mode"))


def preview_rows(df: DataFrame, n: int = 10, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in the given order (a top-n, not a full sort)."""
    if order_by:
        df = df.orderBy(*[F.asc_nulls_first(c) for c in order_by])
    return df.limit(n)
