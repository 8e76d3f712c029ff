"""Operators on small tables built here, including awkward values."""

from __future__ import annotations

import math
from pyspark.sql import functions as F
from tabstudy.operators import cleaning, profiling, scaling, splitting


def test_binarize_flag_is_exact(spark):
    df = spark.createDataFrame([("True",), ("true",), ("False",), (None,), (" True",)], "x string")
    got = [r.x for r in cleaning.binarize_flag(df, "x").collect()]
    assert got == [1, 0, 0, None, 0]


def test_binarize_category_one_versus_rest(spark):
    df = spark.createDataFrame([("open",), ("closed",), ("inviteOnly",), (None,), ("Open",)], "x string")
    assert [r.x for r in cleaning.binarize_category(df, "x", "open").collect()] == [1, 0, 0, None, 0]


def test_cast_integers_text(spark):
    values = [" 12 ", "12.7", "-12.7", ".5", "+7", "abc", "", "1e3", "3000000000", "n/a", "-", "12.0", None, "\t9\n"]
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r.x for r in cleaning.cast_integers(df, ["x"]).collect()]
    assert got == [12, 12, -12, 0, 7, None, None, None, None, None, None, 12, None, 9]


def test_cast_integers_numbers(spark):
    df = spark.createDataFrame(
        [(1, 12.7), (2**31, -12.7), (-(2**31), float("nan")), (None, 3e9), (5, -2147483648.9)], "a bigint, b double"
    )
    got = [(r.a, r.b) for r in cleaning.cast_integers(df, ["a", "b"]).collect()]
    assert got == [(1, 12), (None, -12), (-(2**31), None), (None, None), (5, -2147483648)]


def test_impute_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1, -1), (2, -2), (2, -2), (None, None)], "a int, b int")
    got = [(r.a, r.b) for r in cleaning.impute_mean(df, ["a", "b"]).collect()]
    assert got[-1] == (1, -1)


def test_impute_all_null_column_is_unchanged(spark):
    df = spark.createDataFrame([(None,), (None,)], "a int")
    assert [r.a for r in cleaning.impute_mean(df, ["a"]).collect()] == [None, None]
    assert [r.a for r in cleaning.impute_mode(df, ["a"]).collect()] == [None, None]


def test_mode_ignores_null_and_breaks_ties_low(spark):
    df = spark.createDataFrame([(1,), (1,), (0,), (0,), (None,), (None,), (None,)], "a int")
    assert profiling.column_modes(df, ["a"]).first()["mode"] == 0
    assert [r.a for r in cleaning.impute_mode(df, ["a"]).collect()][-1] == 0


def test_drop_null_rows_drops_nan(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "a double")
    assert [r.a for r in cleaning.drop_null_rows(df).collect()] == [1.0]


def test_distinct_counts_count_null(spark):
    df = spark.createDataFrame([(1,), (0,), (None,)], "a int")
    assert profiling.distinct_counts(df, ["a"]).first()["n_distinct"] == 3
    assert profiling.high_cardinality_columns(df, ["a"], 2).count() == 1
    assert profiling.high_cardinality_columns(df, ["a"], 3).count() == 0


def test_missing_share_rounds_half_up(spark):
    # 1 of 8 missing: 12.5 exactly
    df = spark.createDataFrame([(None,)] + [("x",)] * 7, "loc string")
    got = {r.status: (r.n, r.pct) for r in profiling.missing_share(df, "loc").collect()}
    assert got == {"missing": (1, 12.5), "present": (7, 87.5)}


def test_single_row_scaler_has_no_deviation(spark):
    df = spark.createDataFrame([(4.0,)], "a double")
    stats = scaling.scaler_statistics(df, ["a"]).first()
    assert stats["std"] is None
    assert scaling.standard_scale(df, ["a"], keep=[]).first()["scaled"] == [0.0]


def test_split_is_by_key_and_stable(spark):
    df = spark.range(20000).select(F.concat(F.lit("#"), F.col("id").cast("string")).alias("k"))
    a = splitting.assign_split(df, "k")
    b = splitting.assign_split(df.repartition(7), "k")
    assert a.exceptAll(b).count() == 0
    share = a.where("split = 'train'").count() / 20000
    assert 0.79 <= share <= 0.81
    folds = splitting.kfold_assign(df, "k").groupBy("fold").count().collect()
    assert all(0.19 <= r["count"] / 20000 <= 0.21 for r in folds)


def _int_rule(text):
    """The cast rule in plain Python: trim blanks, sign, digits, optional point and digits."""
    import re

    if text is None:
        return None
    t = re.sub(r"^\s+|\s+$", "", text)
    m = re.fullmatch(r"([+-]?)([0-9]*)(\.?)([0-9]*)", t)
    if not m or not (m.group(2) or m.group(4)) or (m.group(3) == "" and m.group(4)):
        return None
    value = int(m.group(1) + (m.group(2) or "0"))
    return value if -(2**31) <= value <= 2**31 - 1 else None


def test_text_cast_matches_the_rule_on_random_text(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    samples: list[str] = []

    @settings(max_examples=400, derandomize=True)
    @given(st.text(alphabet=list("0123456789+-. e\tx"), max_size=14))
    def collect(s):
        samples.append(s)

    collect()
    samples += ["2147483647", "2147483648", "-2147483648", "-2147483649", "0000000000012", "+.9", "-.", "."]
    df = spark.createDataFrame([(s,) for s in samples], "x string")
    got = [r.x for r in cleaning.cast_integers(df, ["x"]).collect()]
    assert got == [_int_rule(s) for s in samples]


def test_every_column_keeps_its_row_without_values(spark):
    from tabstudy.operators import profiling

    empty = spark.createDataFrame([], "a int, b int")
    nulls = spark.createDataFrame([(1, None), (2, None)], "a int, b int")
    for count in (profiling.distinct_counts, profiling.approx_distinct_counts):
        assert {r.name: r.n_distinct for r in count(empty, ["a", "b"]).collect()} == {"a": 0, "b": 0}
        assert {r.name: r.n_distinct for r in count(nulls, ["a", "b"]).collect()} == {"a": 2, "b": 1}
    assert {r.name: r.mode for r in profiling.column_modes(empty, ["a", "b"]).collect()} == {"a": None, "b": None}
