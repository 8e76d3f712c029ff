"""Cleaning: flags to 0/1, column drops, guarded integer casts, imputation, NULL filters.

Imputation statistics for any number of columns come from one aggregate pass; only the
per-column fill values (one number per column) reach the driver and go back into the
plan as literals, so the cleaned table has a short lineage (scan, then projection).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstudy.functions.casting import to_int32


def equals_flag(c: Column, value: str) -> Column:
    """1 when ``c`` equals ``value`` exactly (case and blanks matter), 0 otherwise, NULL kept."""
    return (c == F.lit(value)).cast(T.IntegerType())


def binarize_flag(df: DataFrame, col: str, true_value: str = "True") -> DataFrame:
    """Replace a true/false text column by 1/0 in place; NULL stays NULL."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.BooleanType):
        expr = F.col(col).cast(T.IntegerType())
    else:
        expr = equals_flag(F.col(col).cast(T.StringType()), true_value)
    return df.withColumn(col, expr)


def binarize_category(df: DataFrame, col: str, positive: str = "open") -> DataFrame:
    """One category against the rest: ``positive`` is 1, any other value 0, NULL stays NULL."""
    return df.withColumn(col, equals_flag(F.col(col).cast(T.StringType()), positive))


def drop_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Remove the listed columns; names absent from the input are ignored."""
    return df.drop(*[c for c in cols if c in df.columns])


def cast_integers(df: DataFrame, cols: list[str]) -> DataFrame:
    """Cast the listed columns to int in one projection, NULL where a value does not fit."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns({c: to_int32(c, types[c]) for c in cols})


def filter_null_rows(df: DataFrame, col: str) -> DataFrame:
    """Rows where ``col`` is NULL; the predicate pushes into a Parquet scan."""
    return df.where(F.col(col).isNull())


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Rows without a NULL in any column and without a NaN in any floating column."""
    return df.na.drop(how="any")


def _truncated_mean(col: str) -> Column:
    return F.avg(F.col(col)).cast(T.IntegerType()).alias(col)


def mean_fills(df: DataFrame, cols: list[str]) -> dict[str, int | None]:
    """Mean of each column over its non-NULL values, truncated toward zero; one aggregate pass."""
    if not cols:
        return {}
    row = df.agg(*[_truncated_mean(c) for c in cols]).first()
    return {c: row[c] for c in cols}


def mode_fills(df: DataFrame, cols: list[str]) -> dict[str, object]:
    """Most frequent non-NULL value per column, ties to the smaller value.

    Values are counted with one grouped aggregate (partial counts are combined map-side,
    so a hot value costs nothing extra); the winner per column is a second aggregate
    taking the minimum of (-count, value).
    """
    if not cols:
        return {}
    types = {df.schema[c].dataType for c in cols}
    common = types.pop() if len(types) == 1 else T.StringType()
    stacked = df.select(
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("name"), F.col(c).cast(common).alias("value"))
                for c in cols
            ])
        ).alias("kv")
    ).select("kv.name", "kv.value")
    counts = stacked.groupBy("name", "value").agg(F.count(F.lit(1)).alias("n"))
    best = counts.groupBy("name").agg(
        F.min(
            F.when(
                F.col("value").isNotNull(),
                F.struct((-F.col("n")).alias("neg_n"), F.col("value").alias("value")),
            )
        ).alias("best")
    )
    found = {r["name"]: (r["best"]["value"] if r["best"] is not None else None) for r in best.collect()}
    return {c: found.get(c) for c in cols}


def binary_mode(col: str) -> list[Column]:
    """Count expressions from which the mode of a 0/1 column follows, for a shared pass."""
    return [
        F.count_if(F.col(col) == 1).alias(f"__ones_{col}"),
        F.count_if(F.col(col) == 0).alias(f"__zeros_{col}"),
    ]


def _binary_mode_value(row, col: str) -> int | None:
    ones, zeros = row[f"__ones_{col}"], row[f"__zeros_{col}"]
    if ones == 0 and zeros == 0:
        return None
    return 1 if ones > zeros else 0


def fill_nulls(df: DataFrame, fills: dict[str, object]) -> DataFrame:
    """Replace NULLs by the given literals; a column whose fill is None is left as it is."""
    exprs = {
        c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
        for c, v in fills.items()
        if v is not None
    }
    return df.withColumns(exprs) if exprs else df


def impute_mean(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs with the column mean, truncated toward zero; an all-NULL column is kept."""
    return fill_nulls(df, mean_fills(df, cols))


def impute_mode(df: DataFrame, cols: list[str]) -> DataFrame:
    """Fill NULLs with the most frequent value, ties to the smaller; an all-NULL column is kept."""
    return fill_nulls(df, mode_fills(df, cols))


@dataclass(frozen=True)
class CleaningSpec:
    """Column roles of a raw table.

    ``keys`` identify rows and pass through untouched; ``drop`` are removed; ``flags`` map
    a text column to its true value; ``categories`` map a column to its positive class;
    ``integers`` are cast to int and mean-imputed; flags and categories are mode-imputed.
    """

    keys: tuple[str, ...]
    drop: tuple[str, ...]
    flags: dict[str, str] = field(default_factory=dict)
    categories: dict[str, str] = field(default_factory=dict)
    integers: tuple[str, ...] = ()

    @property
    def binary_columns(self) -> list[str]:
        return list(self.categories) + list(self.flags)

    @property
    def output_columns(self) -> list[str]:
        return list(self.keys) + self.binary_columns + list(self.integers)


def recode(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Binarize flags and categories, drop the listed columns and cast the integers.

    No statistics are needed, so this is a single projection (no job).
    """
    out = df
    for c, v in spec.flags.items():
        out = binarize_flag(out, c, v)
    for c, v in spec.categories.items():
        out = binarize_category(out, c, v)
    out = drop_columns(out, list(spec.drop))
    out = cast_integers(out, list(spec.integers))
    return out.select(*spec.output_columns)


@dataclass(frozen=True)
class CleaningFills:
    """Fitted fill values of a cleaning spec: means for integers, modes for 0/1 columns."""

    means: dict[str, int | None]
    modes: dict[str, int | None]

    def as_dict(self) -> dict[str, object]:
        return {**self.means, **self.modes}


def fit_cleaning(recoded: DataFrame, spec: CleaningSpec) -> CleaningFills:
    """All fills from one aggregate pass over the recoded table."""
    exprs = [_truncated_mean(c) for c in spec.integers]
    for c in spec.binary_columns:
        exprs.extend(binary_mode(c))
    row = recoded.agg(*exprs).first()
    means = {c: row[c] for c in spec.integers}
    modes = {c: _binary_mode_value(row, c) for c in spec.binary_columns}
    return CleaningFills(means, modes)


def apply_cleaning(recoded: DataFrame, fills: CleaningFills) -> DataFrame:
    return fill_nulls(recoded, fills.as_dict())


def clean_table(df: DataFrame, spec: CleaningSpec, fills: CleaningFills | None = None) -> DataFrame:
    """Recode, then impute means and modes fitted on the whole input (or the given fills).

    Values that failed the cast are NULL by then, so they are imputed too.
    """
    recoded = recode(df, spec)
    if fills is None:
        fills = fit_cleaning(recoded, spec)
    return apply_cleaning(recoded, fills)


def drop_incomplete(cleaned: DataFrame, spec: CleaningSpec, fills: CleaningFills) -> DataFrame:
    """``drop_null_rows`` of a cleaned table, filtering only columns that can still be NULL.

    After imputation a column is NULL only if it had no value to average (its fill is None),
    so the row filter needs just those columns and the keys; the result equals
    ``na.drop('any')`` without re-testing every imputed expression.
    """
    fill = fills.as_dict()
    nullable = list(spec.keys) + [c for c in cleaned.columns if c in fill and fill[c] is None]
    cond = None
    for c in nullable:
        ok = F.col(c).isNotNull()
        if isinstance(cleaned.schema[c].dataType, (T.DoubleType, T.FloatType)):
            ok = ok & ~F.isnan(F.col(c))
        cond = ok if cond is None else (cond & ok)
    return cleaned if cond is None else cleaned.where(cond)


def null_audit(df: DataFrame) -> dict[str, int]:
    """NULL count of each column that has any, from one aggregate pass."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]).first()
    return {c: row[c] for c in df.columns if row[c]}
