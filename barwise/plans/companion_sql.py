"""Reference SQL (DuckDB dialect) for the companion update and momentum screen."""

from barwise.plans.panel_sql import AS_OF_SQL


def _round(x: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale})"


def _num(c: str) -> str:
    return f"CASE WHEN isnan(TRY_CAST(trim({c}) AS DOUBLE)) THEN NULL ELSE TRY_CAST(trim({c}) AS DOUBLE) END"


_DATE = ("CASE WHEN regexp_full_match(trim(date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
         "THEN TRY_CAST(trim(date) AS DATE) END")

COMPANION_INCREMENTAL_UPDATE_SQL = f"""
WITH start AS (SELECT coalesce(max(date) + 1, {AS_OF_SQL} - 90) AS s FROM daily_qfq),
universe AS (SELECT code AS symbol FROM securities WHERE type = '1' AND status = '1'),
v AS (
  SELECT symbol, {_DATE} AS date, {_num("open")} AS open, {_num("high")} AS high, {_num("low")} AS low,
         {_num("close")} AS close, {_num("volume")} AS volume, {_num("amount")} AS amount
  FROM vendor_rows WHERE adjustflag = '2'
),
new AS (
  SELECT v.* FROM v
  WHERE v.close IS NOT NULL AND v.date IS NOT NULL
    AND v.date >= (SELECT s FROM start) AND v.date <= {AS_OF_SQL}
    AND isodow({AS_OF_SQL}) <= 5
    AND v.symbol IN (SELECT symbol FROM universe)
    AND NOT EXISTS (SELECT 1 FROM daily_qfq q WHERE q.symbol = v.symbol AND q.date = v.date)
)
SELECT symbol, date, open, high, low, close, volume, amount FROM daily_qfq
UNION ALL
SELECT symbol, date, open, high, low, close, volume, amount FROM new
"""

_SCREEN_BODY = f"""
t AS (SELECT max(date) AS t FROM src),
f AS (
  SELECT symbol, date, close, volume, amount,
         avg(close) OVER w20 AS ma20, avg(volume) OVER w20 AS vma20,
         lag(close, 20) OVER (PARTITION BY symbol ORDER BY date) AS close_20
  FROM src WHERE date <= (SELECT t FROM t)
  WINDOW w20 AS (PARTITION BY symbol ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT symbol, close,
       {_round("100.0 * (close / close_20 - 1.0)", 2)} AS momentum_pct,
       CASE WHEN vma20 <> 0 THEN {_round("volume / vma20", 2)} END AS volume_ratio,
       {_round("amount / 1000000.0", 2)} AS amount_m
FROM f
WHERE date = (SELECT t FROM t) AND close > ma20 AND volume > 1.5 * vma20 AND amount > 30000000 AND close_20 > 0
ORDER BY momentum_pct DESC, symbol ASC
LIMIT 15
"""

COMPANION_MOMENTUM_SCREEN_SQL = "WITH src AS (SELECT * FROM daily_qfq),\n" + _SCREEN_BODY

COMPANION_DAILY_RUN_SQL = (
    "WITH src AS (" + COMPANION_INCREMENTAL_UPDATE_SQL.strip() + "),\n" + _SCREEN_BODY
)
