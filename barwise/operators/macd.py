"""MACD restarted on each bar's own calendar-day slice.

The screens judge each date on a short slice of history (60 calendar days,
about 40 bars), so the EMA seed still matters and a full-history EMA gives
other numbers.  Each bar therefore carries the closes of its own slice as a
short array (bounded by the slice length) and folds it once with Spark's
higher-order ``aggregate``, carrying the last values needed by the rules.

Two seedings are provided:

* ``ema_macd``: the simple fallback, seeded by the first close of the slice.
* ``seeded_macd``: mean-seeded EMAs (slow 26 seeded by the mean of bars 1..26,
  fast 12 by the mean of bars 15..26, signal 9 by the mean of the first nine
  MACD values), so every output starts at bar 34.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICE_DAYS = 60
FAST, SLOW, SIGNAL = 12, 26, 9
FIRST_OUTPUT = SLOW + SIGNAL - 1  # 34: first position with a signal line


def slice_closes(df: DataFrame, days: int = SLICE_DAYS, keys: tuple[str, ...] = (), out: str = "closes") -> DataFrame:
    """Add ``out``: the symbol's closes dated in [date - days, date], oldest first."""
    w = (
        Window.partitionBy("symbol", *keys)
        .orderBy(F.unix_date(F.col("date")))
        .rangeBetween(-days, 0)
    )
    return df.withColumn(out, F.collect_list("close").over(w))


def ema_fold(closes: Column) -> Column:
    """Struct ``(ema12, ema26, macd, macd_1)`` of the simple-seeded EMAs over ``closes``."""
    a_fast = 2.0 / (FAST + 1)
    a_slow = 2.0 / (SLOW + 1)
    init = F.struct(
        F.lit(0).alias("k"),
        F.lit(None).cast("double").alias("e12"),
        F.lit(None).cast("double").alias("e26"),
        F.lit(None).cast("double").alias("m_prev"),
    )

    def step(acc, x):
        first = acc["k"] == 0
        e12 = F.when(first, x).otherwise(F.lit(a_fast) * x + F.lit(1.0 - a_fast) * acc["e12"])
        e26 = F.when(first, x).otherwise(F.lit(a_slow) * x + F.lit(1.0 - a_slow) * acc["e26"])
        return F.struct(
            (acc["k"] + 1).alias("k"),
            e12.alias("e12"),
            e26.alias("e26"),
            (acc["e12"] - acc["e26"]).alias("m_prev"),
        )

    def finish(acc):
        return F.struct(
            acc["e12"].alias("ema12"),
            acc["e26"].alias("ema26"),
            (acc["e12"] - acc["e26"]).alias("macd"),
            acc["m_prev"].alias("macd_1"),
        )

    return F.aggregate(closes, init, step, finish)


def _null_double() -> Column:
    return F.lit(None).cast("double")


def seeded_fold(closes: Column) -> Column:
    """Struct ``(macd, macd_signal, macd_hist, macd_1, hist_1, hist_2, n)`` of the mean-seeded MACD.

    Values at positions under 34 are NULL.
    """
    k_slow = 2.0 / (SLOW + 1)
    k_fast = 2.0 / (FAST + 1)
    k_sig = 2.0 / (SIGNAL + 1)
    fast_from = SLOW - FAST + 1  # 15
    init = F.struct(
        F.lit(0).alias("k"),
        F.lit(0.0).alias("ssum"),
        F.lit(0.0).alias("fsum"),
        F.lit(0.0).alias("msum"),
        _null_double().alias("s"),
        _null_double().alias("f"),
        _null_double().alias("g"),
        _null_double().alias("m"),
        _null_double().alias("m1"),
        _null_double().alias("h"),
        _null_double().alias("h1"),
        _null_double().alias("h2"),
    )

    def step(acc, x):
        k = acc["k"] + 1
        ssum = F.when(k <= SLOW, acc["ssum"] + x).otherwise(acc["ssum"])
        fsum = F.when((k >= fast_from) & (k <= SLOW), acc["fsum"] + x).otherwise(acc["fsum"])
        s = (
            F.when(k < SLOW, _null_double())
            .when(k == SLOW, ssum / F.lit(float(SLOW)))
            .otherwise(acc["s"] + F.lit(k_slow) * (x - acc["s"]))
        )
        f = (
            F.when(k < SLOW, _null_double())
            .when(k == SLOW, fsum / F.lit(float(FAST)))
            .otherwise(acc["f"] + F.lit(k_fast) * (x - acc["f"]))
        )
        m = F.when(k >= SLOW, f - s)
        msum = F.when((k >= SLOW) & (k <= FIRST_OUTPUT), acc["msum"] + m).otherwise(acc["msum"])
        g = (
            F.when(k < FIRST_OUTPUT, _null_double())
            .when(k == FIRST_OUTPUT, msum / F.lit(float(SIGNAL)))
            .otherwise(acc["g"] + F.lit(k_sig) * (m - acc["g"]))
        )
        h = F.when(k >= FIRST_OUTPUT, m - g)
        return F.struct(
            k.alias("k"),
            ssum.alias("ssum"),
            fsum.alias("fsum"),
            msum.alias("msum"),
            s.alias("s"),
            f.alias("f"),
            g.alias("g"),
            m.alias("m"),
            acc["m"].alias("m1"),
            h.alias("h"),
            acc["h"].alias("h1"),
            acc["h1"].alias("h2"),
        )

    def finish(acc):
        out = acc["k"] >= FIRST_OUTPUT
        prev_out = acc["k"] - 1 >= FIRST_OUTPUT
        return F.struct(
            F.when(out, acc["m"]).alias("macd"),
            F.when(out, acc["g"]).alias("macd_signal"),
            F.when(out, acc["h"]).alias("macd_hist"),
            F.when(prev_out, acc["m1"]).alias("macd_1"),
            acc["h1"].alias("hist_1"),
            acc["h2"].alias("hist_2"),
            acc["k"].alias("n"),
        )

    return F.aggregate(closes, init, step, finish)


def add_ema_macd(df: DataFrame, days: int = SLICE_DAYS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ema12, ema26, macd, macd_1 of each bar's own slice."""
    r = ema_fold(F.col("_closes"))
    return (
        slice_closes(df, days, keys, "_closes")
        .withColumn("_m", r)
        .select("*", *[F.col("_m")[c].alias(c) for c in ["ema12", "ema26", "macd", "macd_1"]])
        .drop("_m", "_closes")
    )


SEEDED_COLUMNS = ["macd", "macd_signal", "macd_hist", "macd_1", "hist_1", "hist_2"]


def add_seeded_macd(df: DataFrame, days: int = SLICE_DAYS, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add the mean-seeded MACD outputs (and the slice length ``macd_n``) of each bar's own slice."""
    r = seeded_fold(F.col("_closes"))
    return (
        slice_closes(df, days, keys, "_closes")
        .withColumn("_m", r)
        .select("*", *[F.col("_m")[c].alias(c) for c in SEEDED_COLUMNS], F.col("_m")["n"].alias("macd_n"))
        .drop("_m", "_closes")
    )
