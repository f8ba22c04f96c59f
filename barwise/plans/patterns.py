"""Candlestick pattern jobs over the adjusted panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise import DEFAULT_AS_OF
from barwise.operators import patterns
from barwise.plans.panel import PANEL_DATES, qfq_panel
from barwise.sources.tables import read_table


def _custom(spark, data_dir, as_of, n, name) -> DataFrame:
    scanned = patterns.add_custom_patterns(qfq_panel(spark, data_dir, as_of, n))
    return scanned.select("symbol", "date", F.col(f"pat_{name}").alias("fired"))


def rising_sun(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    """Large black candle, then a higher open closing above the black candle's open."""
    return _custom(spark, data_dir, as_of, n, "RISINGSUN")


def friendly_counterattack(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    """Large black candle, then a lower open closing back at the prior close."""
    return _custom(spark, data_dir, as_of, n, "FRIENDLYCOUNTERATTACK")


def three_rising_candles(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    """Three white candles with rising closes."""
    return _custom(spark, data_dir, as_of, n, "THREERISINGCANDLES")


def low_propeller(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    """Small body, long shadows on both sides, below the 10-bar mean close."""
    return _custom(spark, data_dir, as_of, n, "LOWPROPELLER")


def rounding_bottom(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    """15-bar rounding bottom: an early-middle minimum with both ends 5% above it."""
    return _custom(spark, data_dir, as_of, n, "ROUNDINGBOTTOM")


def candle_rules(spark: SparkSession, data_dir: str) -> patterns.Rules:
    """The standard patterns as the ``candle_rules`` table states them."""
    return patterns.Rules(read_table(spark, data_dir, "candle_rules"))


def standard_candle_patterns(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    """Every panel bar labelled with the standard patterns it completes, split by direction."""
    rules = candle_rules(spark, data_dir)
    scanned = patterns.add_standard_patterns(qfq_panel(spark, data_dir, as_of, n), rules)
    return scanned.selectExpr("symbol", "date", *[f"{patterns.named(side, rules.names)} AS {side}" for side in ("bullish", "bearish")])


def pattern_summary(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    """Per bar: first three bullish and bearish names in fixed order, and capped counts as scores."""
    scanned = patterns.add_summary(qfq_panel(spark, data_dir, as_of, n), candle_rules(spark, data_dir))
    return scanned.select("symbol", "date", "bull_text", "bull_score", "bear_text", "bear_score")


def standard_candle_patterns_exact(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, n: int = PANEL_DATES) -> DataFrame:
    """One row per panel bar and standard pattern that it completes: ``direction`` is 1 if bullish, -1 if bearish."""
    labels = standard_candle_patterns(spark, data_dir, as_of, n)

    def marked(side: str, direction: int) -> F.Column:
        return F.transform(side, lambda name: F.struct(name.alias("pattern"), F.lit(direction).alias("direction")))

    return labels.select("symbol", "date", F.inline(F.concat(marked("bullish", 1), marked("bearish", -1))))
