"""Standard candle patterns: a bar that completes each of them, one that doesn't, and every bar against a plain reading."""

import datetime as dt
import random

from pyspark.sql import functions as F

from barwise.operators import patterns

from conftest import sf_dir

START = dt.date(2026, 1, 1)
SUMS = {"bodies10": (10, "body"), "ranges10": (10, "range"), "ranges5": (5, "range")}


def rules_of(table):
    """(pattern, direction) -> variants -> tests -> terms."""
    found = {}
    for r in table:
        variants = found.setdefault((r["pattern"], r["direction"]), {})
        variants.setdefault(r["variant"], {}).setdefault(r["test"], []).append((r["lag"], r["field"], r["weight"]))
    return {key: [list(tests.values()) for tests in variants.values()] for key, variants in found.items()}


def value(bars, at, field):
    """A field of bar ``at``, or None if it needs bars before the first."""
    if field == "one":
        return 1
    if at < 0 or at < SUMS.get(field, (0,))[0]:
        return None
    if field in SUMS:
        count, what = SUMS[field]
        return sum(abs(b[3] - b[0]) if what == "body" else b[1] - b[2] for b in bars[at - count : at])
    o, h, lo, c = bars[at]
    return {"open": o, "high": h, "low": lo, "close": c, "top": max(o, c), "bottom": min(o, c)}[field]


def shortfall(bars, at, tests):
    """How far the tests of a variant are from holding at bar ``at``; 0 if all hold."""
    total = 0.0
    for terms in tests:
        values = [value(bars, at - lag, field) for lag, field, _ in terms]
        if None in values:
            return float("inf")
        short = 1 - sum(v * weight for v, (_, _, weight) in zip(values, terms))
        total += max(0, short) / max(abs(weight) for _, _, weight in terms)
    return total


def completed(bars, at, rules):
    return {key for key, variants in rules.items() if any(shortfall(bars, at, tests) == 0 for tests in variants)}


def candle(rng, near):
    o, c = near + rng.randint(-60, 60), near + rng.randint(-60, 60)
    return [o, max(o, c) + rng.choice([0, 0, 1, rng.randint(0, 80)]), min(o, c) - rng.choice([0, 0, 1, rng.randint(0, 80)]), c]


def example(rng, tests):
    """Seventeen made-up candles whose last one passes the tests: changed at random, never for the worse."""
    while True:
        bars = [candle(rng, 2000) for _ in range(17)]
        short = shortfall(bars, 16, tests)
        for _ in range(4000):
            if short == 0:
                return bars
            at = 16 - rng.choice([0, 0, 1, 1, 2, 3, 4, 5, 6])
            before = bars[at]
            if rng.random() < 0.3:
                bars[at] = candle(rng, bars[at - 1][3] + rng.randint(-100, 100))
            else:
                o, c = before[0] + rng.randint(-15, 15), before[3] + rng.randint(-15, 15)
                bars[at] = [o, max(o, c, before[1] + rng.randint(-15, 15)), min(o, c, before[2] + rng.randint(-15, 15)), c]
            new = shortfall(bars, 16, tests)
            if new <= short:
                short = new
            else:
                bars[at] = before


def test_every_pattern_fires_and_stays_silent_where_it_should(spark):
    stored = spark.read.parquet(sf_dir("sf0.001") + "/candle_rules.parquet")
    rules = rules_of(stored.collect())
    assert len({pattern for pattern, _ in rules}) == len(patterns.STANDARD_PATTERNS) == 61
    rng = random.Random(3)
    series = {f"{pattern}/{side}/{k}": example(rng, tests) for (pattern, side), variants in rules.items() for k, tests in enumerate(variants)}
    rows = [(name, START + dt.timedelta(days=k), *[p / 100 for p in bar]) for name, bars in series.items() for k, bar in enumerate(bars)]
    compiled = patterns.Rules(stored)
    found = patterns.add_standard_patterns(spark.createDataFrame(rows, "symbol string, date date, open double, high double, low double, close double"), compiled)
    fired, silent = set(), set()
    for r in found.selectExpr("symbol", "date", *[f"{patterns.named(side, compiled.names)} AS {side}" for side in ("bullish", "bearish")]).collect():
        own = {(p, 1) for p in r["bullish"]} | {(p, -1) for p in r["bearish"]}
        at = (r["date"] - START).days
        assert own == completed(series[r["symbol"]], at, rules), (r["symbol"], at)
        if at == 16:
            pattern, side, _ = r["symbol"].split("/")
            assert (pattern, int(side)) in own
            fired |= own
            silent |= set(rules) - own
    assert fired == silent == set(rules)


def test_summary_of_few_rows_equals_that_of_all(spark):
    data = sf_dir("sf0.001")
    rules = patterns.Rules(spark.read.parquet(f"{data}/candle_rules.parquet"))
    bars = spark.read.parquet(f"{data}/stock_prices.parquet").select("symbol", F.col("tradedate").alias("date"), *[F.round(F.col(c).cast("double"), 2).alias(c) for c in patterns.PRICES])
    bars = bars.where("date >= '2026-06-01'")
    texts = ["symbol", "date", "bull_text", "bull_score", "bear_text", "bear_score"]
    every = patterns.add_summary(bars, rules).select(*texts).where("date = '2026-12-30'")
    few = patterns.summary_of_trailing(patterns.trailing_candles(bars).where("date = '2026-12-30'"), rules, ()).select(*texts)
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, every.collect())) != []
