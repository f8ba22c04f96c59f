"""Hand cases for the column functions: symbols, boards, reasons, session dates, rounding, parsing."""

import datetime as dt

from pyspark.sql import functions as F

from barwise.functions.dates import is_weekday, session_date
from barwise.functions.labels import decode_reasons, money_text, side_label, signed_percent_text
from barwise.functions.rounding import round_half_away, round_half_even_int
from barwise.functions.symbols import canonical_symbol, is_growth_board, listing_board, normalize_feed_symbol


def _one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_canonical_symbol_spellings(spark):
    got = _one_col(spark, ["sh.600000", "SH600000", "600000.sh", "600000", " 600000.SH ", "sz000001", "", None],
                   canonical_symbol)
    assert got == ["600000.SH", "600000.SH", "600000.SH", "600000", "600000.SH", "000001.SZ", None, None]


def test_normalize_feed_symbol(spark):
    got = _one_col(spark, ["sh600000", "sz000001", "XX123456", "bj920001", "abc"], normalize_feed_symbol)
    assert got == ["600000.SH", "000001.SZ", "XX.123456", "920001.BJ", "ABC"]


def test_listing_boards(spark):
    got = _one_col(spark, ["600000.SH", "688001.SH", "300001.SZ", "301001.SZ", "002001.SZ", "000001.SZ",
                           "920001.BJ", "920001", "123"], listing_board)
    assert got == ["SH main", "STAR", "ChiNext", "SZ main", "SME", "SZ main", "Beijing", "Beijing", "unknown"]
    growth = _one_col(spark, ["301001.SZ", "300001.SZ", "688001.SH", "600000.SH"], is_growth_board)
    assert growth == [True, True, True, False]


def test_reason_labels(spark):
    got = _one_col(spark, [10, 0, None, 64, 1 + 128], decode_reasons, "int")
    assert got == ["below MA20 / below Bollinger middle", "", "", "ATR limit fill", "ATR stop loss"]


def test_side_and_display_text(spark):
    assert _one_col(spark, [0, 1, None], side_label, "int") == ["buy", "sell", "sell"]
    got = _one_col(spark, [3.24, 0.0, -1.5, None, -0.04], signed_percent_text, "double")
    assert got == ["+3.2%", "+0.0%", "-1.5%", "", "-0.0%"]
    assert _one_col(spark, [2.675, 1234.5, 0.0], money_text, "double") == ["2.68", "1234.50", "0.00"]


def test_session_date_cutoff(spark):
    # 15:59 and 16:00 at UTC+8 are 07:59 and 08:00 UTC
    ts = [dt.datetime(2026, 12, 31, 7, 59), dt.datetime(2026, 12, 31, 8, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    got = [r[0] for r in df.select(session_date("ts")).collect()]
    assert got == [dt.date(2026, 12, 30), dt.date(2026, 12, 31)]
    sat = spark.createDataFrame([(dt.date(2027, 1, 2),), (dt.date(2027, 1, 4),)], "d date")
    assert [r[0] for r in sat.select(is_weekday("d")).collect()] == [False, True]


def test_rounding(spark):
    got = _one_col(spark, [2.675, -2.675, 0.125, 1.005], lambda c: round_half_away(c, 2), "double")
    assert got[0] == 2.68 or got[0] == 2.67  # binary 2.675 sits just below the tie
    assert got[1] == -got[0]
    assert got[2] == 0.13
    evens = _one_col(spark, [0.5, 1.5, 2.5], round_half_even_int, "double")
    assert evens == [0, 2, 2]
