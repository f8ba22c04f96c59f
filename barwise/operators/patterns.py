"""Candlestick patterns of every bar.

The standard patterns are data: the table ``candle_rules`` holds each as tests on weighted sums of prices. Many patterns
share a test ("the bar is white", "the body lies above the one before"), at the judged bar or at an earlier one. So every
distinct test is made once per bar, and one bit tells whether it failed. A pattern then only looks for failed bits in the
masks of up to seven bars, and the result is one bit per pattern. No column in between is ever NULL, which keeps the
generated code short enough for the JVM to compile.

The five custom patterns are bullish flags of their own. One shuffle by symbol serves all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The standard patterns in their reporting order: the summary names the first three that a bar completes.
STANDARD_PATTERNS = [
    "two crows", "three black crows", "three inside", "three-line strike", "three outside",
    "three stars in the south", "three white soldiers", "abandoned baby", "advance block", "belt hold",
    "breakaway", "closing marubozu", "concealing baby swallow", "counterattack", "dark cloud cover", "doji",
    "doji star", "dragonfly doji", "engulfing", "evening doji star", "evening star", "side-by-side white lines",
    "gravestone doji", "hammer", "hanging man", "harami", "harami cross", "high wave", "hikkake",
    "modified hikkake", "homing pigeon", "identical three crows", "in neck", "inverted hammer", "kicking",
    "kicking by length", "ladder bottom", "long-legged doji", "long line", "marubozu", "matching low",
    "mat hold", "morning doji star", "morning star", "on neck", "piercing", "rickshaw man", "three methods",
    "separating lines", "shooting star", "short line", "spinning top", "stalled pattern", "stick sandwich",
    "takuri", "tasuki gap", "thrusting", "tristar", "unique three river", "upside gap two crows",
    "gap three methods",
]

#: Earlier rows that a field sums over; prices are taken in whole cents, so that sums are exact.
SPANS = {"bodies10": 10, "ranges10": 10, "ranges5": 5}
PRICES = ["open", "high", "low", "close"]
WORD = 63
#: Bars that decide whether a bar completes a pattern: the deepest row a rule reads, and the rows summed before it.
REACH = 17


# Custom bullish patterns, reported after the standard ones in this order.
CUSTOM_PATTERNS = ["RISINGSUN", "FRIENDLYCOUNTERATTACK", "THREERISINGCANDLES", "LOWPROPELLER", "ROUNDINGBOTTOM"]

NO_BULLISH = "no clear bullish pattern"
NO_BEARISH = "no clear bearish pattern"


def custom_pattern_sql() -> dict[str, str]:
    """The five custom bullish flags as SQL over the inputs built by ``pattern_inputs``."""
    big_black = "(_close1 < _open1 AND abs(_open1 - _close1) > 0.03D * _close1)"
    body = "abs(close - open)"
    upper = "(high - greatest(open, close))"
    lower = "(least(open, close) - low)"
    first_min = "(array_position(_last15, array_min(_last15)) - 1)"
    flags = {
        "RISINGSUN": f"_n >= 3 AND {big_black} AND open > _close1 AND close > _open1",
        "FRIENDLYCOUNTERATTACK": f"_n >= 3 AND {big_black} AND open < _close1 AND abs(close - _close1) / _close1 < 0.005D",
        "THREERISINGCANDLES": "_n >= 3 AND close > open AND _close1 > _open1 AND _close2 > _open2 "
        "AND close > _close1 AND _close1 > _close2",
        "LOWPROPELLER": f"{body} > 0 AND {upper} > 1.5D * {body} AND {lower} > 1.5D * {body} AND close < _m10",
        "ROUNDINGBOTTOM": f"size(_last15) >= 15 AND {first_min} >= 3 AND {first_min} <= 11 "
        "AND element_at(_last15, -1) > 1.05D * array_min(_last15) AND element_at(_last15, 1) > 1.05D * array_min(_last15)",
    }
    return {k: f"coalesce({v}, false)" for k, v in flags.items()}



class Rules:
    """SQL for the rows of ``candle_rules`` (about two thousand, the same for any number of bars)."""

    def __init__(self, table: DataFrame):
        tests: dict[tuple, list[tuple]] = {}
        for r in table.orderBy("pattern", "direction", "variant", "test", "lag", "field").collect():
            tests.setdefault((r["pattern"], r["direction"], r["variant"], r["test"]), []).append((r["lag"], r["field"], r["weight"]))
        #: The distinct tests as (rows back, field, weight), counted from their latest bar.
        self.shapes: dict[tuple, int] = {}
        variants: dict[tuple, list[tuple[int, int]]] = {}
        rows: dict[tuple, int] = {}
        for (pattern, direction, variant, _), terms in tests.items():
            at = min(lag for lag, _, _ in terms)
            shape = tuple((lag - at, field, weight) for lag, field, weight in terms)
            key = (pattern, direction, variant)
            variants.setdefault(key, []).append((at, self.shapes.setdefault(shape, len(self.shapes))))
            rows[key] = max(rows.get(key, 1), *(lag + 1 + SPANS.get(field, 0) for lag, field, _ in terms))
        self.conditions: dict[tuple[str, int], list[str]] = {}
        self.lags: set[tuple[int, int]] = set()
        for key, asked in variants.items():
            bits: dict[tuple[int, int], int] = {}
            for at, shape in asked:
                word, bit = divmod(shape, WORD)
                bits[word, at] = bits.get((word, at), 0) | 1 << bit
            self.lags |= set(bits)
            failed = " | ".join(f"(_failed{word}_{at} & {mask}L)" for (word, at), mask in sorted(bits.items()))
            self.conditions.setdefault(key[:2], []).append(f"(_n >= {rows[key]} AND ({failed}) = 0L)")
        self.names = [*STANDARD_PATTERNS, *sorted({p for p, _ in self.conditions} - set(STANDARD_PATTERNS))]

    def failed_sql(self) -> list[str]:
        """The tests that each bar fails, a bit each, in words of 63."""
        words: dict[int, list[str]] = {}
        for terms, number in self.shapes.items():
            word, bit = divmod(number, WORD)
            words.setdefault(word, []).append(f"IF({self.total(terms)} > 0D, 0L, {1 << bit}L)")
        return [f"{' | '.join(bits)} AS _failed{word}_0" for word, bits in words.items()]

    @staticmethod
    def total(terms: tuple) -> str:
        found = ""
        for lag, field, weight in terms:
            column = "" if field == "one" else f"_{field}_{lag}"
            size = "" if column and abs(weight) == 1 else f"{abs(weight)}D"
            found += f" {'-' if weight < 0 else '+'} {size}{' * ' if size and column else ''}{column}"
        return found.removeprefix(" + ")

    def fired_sql(self, direction: int) -> str:
        """The patterns of one direction, a bit each in reporting order."""
        fired = [f"IF({' OR '.join(found)}, {1 << k}L, 0L)" for k, name in enumerate(self.names) if (found := self.conditions.get((name, direction)))]
        return " | ".join(fired) or "0L"


def add_standard_patterns(df: DataFrame, rules: Rules, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``bullish`` and ``bearish``: the standard patterns that each bar completes, a bit each in reporting order.

    Stored bars have all their prices; a missing one would count as 0.
    """
    over = f"OVER (PARTITION BY {', '.join(['symbol', *keys])} ORDER BY date"
    kept = [f"`{c}`" for c in df.columns]
    cents = df.selectExpr("*", *[f"coalesce(round({c} * 100D), 0D) AS _{c}_0" for c in PRICES])
    bodies = cents.selectExpr("*", "greatest(_open_0, _close_0) AS _top_0", "least(_open_0, _close_0) AS _bottom_0", f"row_number() {over}) AS _n")
    sums = {"bodies10": "_top_0 - _bottom_0", "ranges10": "_high_0 - _low_0", "ranges5": "_high_0 - _low_0"}
    summed = bodies.selectExpr("*", *[f"coalesce(sum({sums[c]}) {over} ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING), 0D) AS _{c}_0" for c, n in SPANS.items()])
    back = sorted({(field, lag) for terms in rules.shapes for lag, field, _ in terms if lag and field != "one"})
    lagged = summed.selectExpr("*", *[f"lag(_{field}_0, {lag}, 0D) {over}) AS _{field}_{lag}" for field, lag in back])
    failed = lagged.selectExpr(*kept, "_n", *rules.failed_sql())
    earlier = failed.selectExpr("*", *[f"lag(_failed{word}_0, {at}, -1L) {over}) AS _failed{word}_{at}" for word, at in sorted(rules.lags) if at])
    return earlier.selectExpr(*kept, f"{rules.fired_sql(1)} AS bullish", f"{rules.fired_sql(-1)} AS bearish")


def add_custom_patterns(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``pat_<NAME>``, one flag per custom pattern."""
    over = f"OVER (PARTITION BY {', '.join(['symbol', *keys])} ORDER BY date"
    inputs = df.selectExpr(
        "*",
        # Summed in whole cents: the mean of equal closes is that close.
        f"sum(CAST(round(close * 100) AS BIGINT)) {over} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)"
        f" / (100D * count(close) {over} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) AS _m10",
        f"collect_list(close) {over} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS _last15",
        f"row_number() {over}) AS _n",
        *[f"lag({c}, {k}) {over}) AS _{c}{k}" for c in ("open", "close") for k in (1, 2)],
    )
    return inputs.selectExpr(*[f"`{c}`" for c in df.columns], *[f"{v} AS pat_{k}" for k, v in custom_pattern_sql().items()])


def named(mask: str, names: list[str]) -> str:
    """SQL for the names of the patterns whose bits are set, in reporting order."""
    listed = ", ".join(f"IF(({mask} & {1 << k}L) = 0L, NULL, '{name}')" for k, name in enumerate(names))
    return f"array_compact(array({listed}))"


def add_summary(df: DataFrame, rules: Rules, keys: tuple[str, ...] = ()) -> DataFrame:
    """Bullish and bearish text (the first three names, ' | '-joined) and scores min(count, 5), custom patterns last."""
    flagged = add_custom_patterns(add_standard_patterns(df, rules, keys), keys)
    custom = ", ".join(f"IF(pat_{n}, '{n}', NULL)" for n in CUSTOM_PATTERNS)
    lists = flagged.selectExpr(
        *[f"`{c}`" for c in df.columns],
        f"concat({named('bullish', rules.names)}, array_compact(array({custom}))) AS _bull", f"{named('bearish', rules.names)} AS _bear",
    )
    text = "CASE WHEN size({0}) > 0 THEN array_join(slice({0}, 1, 3), ' | ') ELSE '{1}' END AS {2}_text"
    return lists.selectExpr(
        *[f"`{c}`" for c in df.columns],
        text.format("_bull", NO_BULLISH, "bull"), "CAST(least(size(_bull), 5) AS double) AS bull_score",
        text.format("_bear", NO_BEARISH, "bear"), "CAST(least(size(_bear), 5) AS double) AS bear_score",
    )


def trailing_candles(df: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_candles``: the bars up to each row that its patterns depend on."""
    over = f"OVER (PARTITION BY {', '.join(['symbol', *keys])} ORDER BY date ROWS BETWEEN {REACH - 1} PRECEDING AND CURRENT ROW)"
    return df.selectExpr("*", f"collect_list(struct(date, {', '.join(PRICES)})) {over} AS _candles")


def summary_of_trailing(rows: DataFrame, rules: Rules, keys: tuple[str, ...]) -> DataFrame:
    """``add_summary`` for a few rows alone, from the bars that ``trailing_candles`` put beside them."""
    own = [c for c in rows.columns if c != "_candles"]
    bars = rows.select("symbol", *keys, F.struct(*own).alias("_row"), F.inline("_candles"))
    judged = add_summary(bars, rules, keys).where(F.col("date") == F.col("_row.date"))
    return judged.select("_row.*", "bull_text", "bull_score", "bear_text", "bear_score")
