"""Reference SQL (DuckDB dialect) for the standard and the five custom patterns over the adjusted panel."""

from barwise.plans.panel_sql import QFQ_PANEL_CTE

_W = "PARTITION BY symbol ORDER BY date"

_LAGS = f"""{QFQ_PANEL_CTE},
lags AS (
  SELECT symbol, date, open, high, low, close,
         row_number() OVER ({_W}) AS n,
         lag(open, 1) OVER ({_W}) AS o1, lag(close, 1) OVER ({_W}) AS c1,
         lag(open, 2) OVER ({_W}) AS o2, lag(close, 2) OVER ({_W}) AS c2,
         sum(round(close * 100)) OVER ({_W} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
           / (100.0::DOUBLE * count(close) OVER ({_W} ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)) AS m10,
         list(close) OVER ({_W} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS last15
  FROM panel
)"""

_BIG_BLACK = "c1 < o1 AND abs(o1 - c1) > 0.03 * c1"


def _flag(condition: str) -> str:
    return f"WITH {_LAGS}\nSELECT symbol, date, coalesce({condition}, false) AS fired FROM lags\n"


RISING_SUN_SQL = _flag(f"n >= 3 AND {_BIG_BLACK} AND open > c1 AND close > o1")
FRIENDLY_COUNTERATTACK_SQL = _flag(f"n >= 3 AND {_BIG_BLACK} AND open < c1 AND abs(close - c1) / c1 < 0.005")
THREE_RISING_CANDLES_SQL = _flag("n >= 3 AND close > open AND c1 > o1 AND c2 > o2 AND close > c1 AND c1 > c2")
LOW_PROPELLER_SQL = _flag(
    "abs(close - open) > 0 AND high - greatest(open, close) > 1.5 * abs(close - open) "
    "AND least(open, close) - low > 1.5 * abs(close - open) AND close < m10"
)
ROUNDING_BOTTOM_SQL = _flag(
    "len(last15) >= 15 AND list_position(last15, list_min(last15)) - 1 BETWEEN 3 AND 11 "
    "AND last15[15] > 1.05 * list_min(last15) AND last15[1] > 1.05 * list_min(last15)"
)

# Every term of every rule is looked up on its own row, so that a bar with too few rows before it lacks some.
STANDARD_CANDLE_PATTERNS_EXACT_SQL = f"""WITH {QFQ_PANEL_CTE},
cents AS (
  SELECT symbol, date, round(open * 100) AS open, round(high * 100) AS high, round(low * 100) AS low, round(close * 100) AS close,
         row_number() OVER ({_W}) AS n
  FROM panel
),
sums AS (
  SELECT *, greatest(open, close) AS top, least(open, close) AS bottom, 1.0::DOUBLE AS one,
         CASE WHEN n > 10 THEN sum(abs(open - close)) OVER ({_W} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS bodies10,
         CASE WHEN n > 10 THEN sum(high - low) OVER ({_W} ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) END AS ranges10,
         CASE WHEN n > 5 THEN sum(high - low) OVER ({_W} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) END AS ranges5
  FROM cents
),
fields AS (
  UNPIVOT (SELECT symbol, n, open, high, low, close, top, bottom, one, bodies10, ranges10, ranges5 FROM sums)
  ON open, high, low, close, top, bottom, one, bodies10, ranges10, ranges5 INTO NAME field VALUE amount
),
sizes AS (SELECT pattern, direction, variant, test, count(*) AS terms FROM candle_rules GROUP BY ALL),
passed AS (
  SELECT symbol, f.n + r.lag AS n, r.pattern, r.direction, r.variant, r.test
  FROM fields f JOIN candle_rules r USING (field) JOIN sizes s USING (pattern, direction, variant, test)
  GROUP BY ALL HAVING count(*) = any_value(s.terms) AND sum(amount * weight) > 0
),
complete AS (
  SELECT symbol, n, pattern, direction, variant FROM passed
  JOIN (SELECT pattern, direction, variant, count(*) AS tests FROM sizes GROUP BY ALL) t USING (pattern, direction, variant)
  GROUP BY ALL HAVING count(*) = any_value(t.tests)
)
SELECT DISTINCT symbol, date, pattern, direction FROM complete JOIN cents USING (symbol, n)
"""
