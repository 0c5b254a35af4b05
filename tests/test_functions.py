"""Column helpers: strict parsers and zero-safe arithmetic, on rows built here."""

import math

from pyspark.sql import functions as F

from ledgerscope.functions import (
    falling_ramp,
    parse_decimal_text,
    parse_exact_date,
    parse_exact_timestamp_ntz,
    parse_whole_number,
    rising_ramp,
    round_half_even,
    safe_divide,
    trim_blanks,
)


def _one_col(spark, values, expr, ddl="s string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col(df.columns[0]))).collect()]


def test_trim_blanks_strips_tabs_and_spaces(spark):
    assert _one_col(spark, ["\tC123 ", " 5", "x", None], trim_blanks) == ["C123", "5", "x", None]


def test_decimal_text_rejects_dirty_numbers(spark):
    got = _one_col(spark, ["12", " 6", "-3", "2.10", ".5", "12a", "1,000", "£2.10", "", "1.2.3", None], parse_decimal_text)
    assert got == [12.0, 6.0, -3.0, 2.1, 0.5, None, None, None, None, None, None]


def test_whole_number_accepts_trailing_dot_zero_only(spark):
    got = _one_col(spark, ["17850.0", "17850", " 12 ", "17850.5", "", "abc", None], parse_whole_number)
    assert got == [17850, 17850, 12, None, None, None, None]


def test_exact_timestamp_rejects_impossible_dates(spark):
    got = _one_col(
        spark,
        ["2024-02-28 09:15:00", "2024-02-30 09:15:00", "TBD", "31/02/2024 10:00", "2024-2-28 09:15:00", ""],
        parse_exact_timestamp_ntz,
    )
    assert str(got[0]) == "2024-02-28 09:15:00"
    assert got[1:] == [None] * 5


def test_exact_date(spark):
    got = _one_col(spark, ["2020-03-11", "2020-02-30", "n.d.", ""], parse_exact_date)
    assert str(got[0]) == "2020-03-11" and got[1:] == [None, None, None]


def test_safe_divide_signs_and_nulls(spark):
    df = spark.createDataFrame([(1.0, 0.0), (-2.0, 0.0), (0.0, 0.0), (None, 1.0), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(safe_divide(F.col("a"), F.col("b"))).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and got[2] is None and got[3] is None and got[4] == 1.5


def test_ramps_clip_and_keep_null(spark):
    df = spark.createDataFrame([(math.inf,), (-math.inf,), (0.6,), (None,)], "x double")
    up = [r[0] for r in df.select(rising_ramp(F.col("x"), 0.35, 0.85)).collect()]
    down = [r[0] for r in df.select(falling_ramp(F.col("x"), 0.35, 0.85)).collect()]
    assert up[0] == 1.0 and up[1] == 0.0 and math.isclose(up[2], 0.5) and up[3] is None
    assert down[0] == 0.0 and down[1] == 1.0 and math.isclose(down[2], 0.5) and down[3] is None


def test_round_half_even_at_binary_ties(spark):
    df = spark.createDataFrame([(0.25,), (0.35,), (2.5,), (64.95,)], "x double")
    got = [r[0] for r in df.select(round_half_even(F.col("x"), 1)).collect()]
    # Scaling happens in binary first, as in numeric array libraries: 2.5 rounds to 2 and 3.5 to 4.
    assert got[0] == 0.2 and got[1] == 0.4 and got[3] == 65.0
    assert [r[0] for r in df.select(round_half_even(F.col("x"), 0)).collect()][2] == 2.0
