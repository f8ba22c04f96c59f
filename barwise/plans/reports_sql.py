"""Reference SQL (DuckDB dialect) for the report, data-quality, performance and retention jobs."""

from barwise.plans.panel_sql import AS_OF_SQL
from barwise.plans.trading_sql import percent_text

RISK_FREE_DAILY = repr(0.018 / 252)
SQRT_TRADING_DAYS = repr(252 ** 0.5)


def _round(x: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale})"


BAR_HEALTH_SQL = """
SELECT count(*) AS rows, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE volume > 0) AS volume_pos, count(*) FILTER (WHERE adjclose > 0) AS adjclose_pos,
       avg(CAST(close AS DOUBLE)) AS avg_close, avg(CAST(volume AS DOUBLE)) AS avg_volume
FROM stock_prices
"""

_RATIOS = """
WITH r AS (
  SELECT CAST(adjclose AS DOUBLE) / CAST(close AS DOUBLE) AS r FROM stock_prices
  WHERE close <> 0 AND close IS NOT NULL AND adjclose IS NOT NULL
)"""

ADJUSTMENT_SANITY_SQL = _RATIOS + """
SELECT count(r) AS ratios, median(r) AS median, coalesce(median(r) < 1, false) AS flagged FROM r
"""

ADJUSTMENT_FACTORS_SQL = """
SELECT symbol, tradedate AS date, CAST(adjclose AS DOUBLE) / CAST(close AS DOUBLE) AS hfq_factor
FROM stock_prices WHERE close > 0 AND adjclose > 0
"""

DATE_COVERAGE_SQL = f"""
SELECT min(tradedate) AS first_date, max(tradedate) FILTER (WHERE tradedate <= {AS_OF_SQL}) AS last_date,
       (count(*) = 0 OR min(tradedate) > DATE '1990-01-01') AS incomplete
FROM stock_prices
"""

RECENT_TRADE_DATES_SQL = f"""
WITH d AS (
  SELECT date FROM (SELECT DISTINCT tradedate AS date FROM stock_prices WHERE tradedate <= {AS_OF_SQL})
  ORDER BY date DESC LIMIT 150
)
SELECT date, CAST(row_number() OVER (ORDER BY date) AS INTEGER) AS pos FROM d
"""

SESSION_DATES_SQL = """
WITH f AS (SELECT file_name, min(landed_at) AS landed_at FROM bar_feed GROUP BY file_name),
s AS (
  SELECT file_name, landed_at, CAST(floor(epoch(landed_at)) AS BIGINT) + 28800 AS local_s FROM f
),
d AS (
  SELECT file_name, landed_at,
         DATE '1970-01-01' + CAST(floor(local_s / 86400) - CASE WHEN floor((local_s % 86400) / 3600) < 16
                                   THEN 1 ELSE 0 END AS INTEGER) AS session_date
  FROM s
)
SELECT file_name, CAST(landed_at AS TIMESTAMP) AS landed_at, session_date, isodow(session_date) <= 5 AS weekday
FROM d
"""

_SPLIT = """
  SELECT symbol, trim(symbol) AS raw,
         CASE WHEN instr(trim(symbol), '.') > 0 AND lower(split_part(trim(symbol), '.', 1)) IN ('sh', 'sz', 'bj')
                THEN lower(split_part(trim(symbol), '.', 1))
              WHEN instr(trim(symbol), '.') > 0
                   AND lower(substr(trim(symbol), instr(trim(symbol), '.') + 1)) IN ('sh', 'sz', 'bj')
                THEN lower(substr(trim(symbol), instr(trim(symbol), '.') + 1))
              WHEN lower(substr(trim(symbol), 1, 2)) IN ('sh', 'sz', 'bj') THEN lower(substr(trim(symbol), 1, 2))
              ELSE '' END AS market,
         CASE WHEN instr(trim(symbol), '.') > 0 AND lower(split_part(trim(symbol), '.', 1)) IN ('sh', 'sz', 'bj')
                THEN substr(trim(symbol), instr(trim(symbol), '.') + 1)
              WHEN instr(trim(symbol), '.') > 0
                   AND lower(substr(trim(symbol), instr(trim(symbol), '.') + 1)) IN ('sh', 'sz', 'bj')
                THEN split_part(trim(symbol), '.', 1)
              WHEN lower(substr(trim(symbol), 1, 2)) IN ('sh', 'sz', 'bj') THEN substr(upper(trim(symbol)), 3)
              ELSE trim(symbol) END AS code"""

LISTING_BOARDS_SQL = f"""
WITH s AS (SELECT DISTINCT symbol FROM stock_prices),
p AS ({_SPLIT.replace("symbol", "symbol")} FROM s)
SELECT symbol, market, code,
  CASE WHEN market = 'sh' AND starts_with(code, '688') THEN 'STAR'
       WHEN market = 'sh' THEN 'SH main'
       WHEN market = 'sz' AND starts_with(code, '300') THEN 'ChiNext'
       WHEN market = 'sz' AND starts_with(code, '002') THEN 'SME'
       WHEN market = 'sz' THEN 'SZ main'
       WHEN market = 'bj' OR (market = '' AND starts_with(code, '920')) THEN 'Beijing'
       ELSE 'unknown' END AS board
FROM p
"""


def _reasons(x: str) -> str:
    labels = [(1, "ATR stop loss"), (2, "below MA20"), (4, "held 200 days"), (8, "below Bollinger middle"),
              (16, "bearish pattern"), (32, "MACD histogram fell"), (64, "ATR limit fill")]
    parts = ", ".join(f"CASE WHEN ({x} & {bit}) <> 0 THEN '{label}' END" for bit, label in labels)
    return f"CASE WHEN {x} IS NULL THEN '' ELSE concat_ws(' / ', {parts}) END"


REASON_LABELS_SQL = f"""
SELECT reason, {_reasons("reason")} AS text FROM (SELECT DISTINCT reason FROM trade_history)
"""

OPEN_ORDER_BOOK_SQL = """
SELECT account_id, symbol, signal_date, planned_buy_price, signal_close,
       CASE WHEN signal_close IS NULL OR signal_close = 0 THEN 0.0
            ELSE 100.0 * (planned_buy_price - signal_close) / signal_close END AS discount_pct
FROM pending_orders WHERE status = 0
"""

LEGACY_ORDER_CONFORM_SQL = """
SELECT account_id, symbol, signal_date, planned_buy_price, signal_close,
       CAST(coalesce(trade_type, 0) AS TINYINT) AS trade_type, status, signal_strength, atr_pct
FROM pending_orders
"""

_SESSIONS = "(SELECT DISTINCT tradedate AS d FROM stock_prices WHERE tradedate <= " + AS_OF_SQL + ")"

TRADING_DAY_GAPS_SQL = f"""
WITH s AS {_SESSIONS}
SELECT o.account_id, o.symbol, o.signal_date,
       (SELECT count(*) FROM s WHERE s.d > o.signal_date AND s.d <= {AS_OF_SQL}) AS gap
FROM pending_orders o WHERE o.status = 0
"""

EXPIRE_ORDERS_SQL = f"""
WITH s AS {_SESSIONS}
SELECT o.account_id, o.symbol, o.signal_date, o.planned_buy_price, o.signal_close,
       o.trade_type,
       CAST(CASE WHEN o.status = 0
                  AND (SELECT count(*) FROM s WHERE s.d > o.signal_date AND s.d <= {AS_OF_SQL}) > 2
                 THEN 2 ELSE o.status END AS TINYINT) AS status,
       o.signal_strength, o.atr_pct
FROM pending_orders o
"""

DAILY_PNL_SQL = f"""
WITH b AS (
  SELECT h.account_id, h.date, h.total_assets,
         coalesce(lag(h.total_assets) OVER (PARTITION BY h.account_id ORDER BY h.date), a.init_capital) AS base
  FROM account_history h LEFT JOIN account_state a USING (account_id)
),
p AS (SELECT *, {_round("total_assets - base", 2)} AS daily_pnl FROM b)
SELECT account_id, date, daily_pnl,
       CASE WHEN base > 0 THEN {_round("daily_pnl / base", 4)} ELSE 0.0 END AS daily_ret
FROM p
"""

SHARPE_RATIO_SQL = f"""
WITH bp AS (SELECT account_id, CAST(round(daily_ret * 10000.0) AS BIGINT) AS bp FROM account_history),
a AS (
  SELECT account_id, count(bp) AS days, sum(bp) AS s, sum(bp * bp) AS q FROM bp GROUP BY account_id
),
v AS (SELECT *, (days * q - s * s) / (days * (days - 1)) / 100000000.0 AS var, s / days / 10000.0 AS mean FROM a)
SELECT account_id, days,
       CASE WHEN days < 2 OR var <= 0 THEN 0.0
            ELSE (mean - CAST('{RISK_FREE_DAILY}' AS DOUBLE)) / sqrt(var) * CAST('{SQRT_TRADING_DAYS}' AS DOUBLE)
       END AS sharpe
FROM v
"""

_DRAWDOWN = """
SELECT account_id, coalesce(max(dd), 0.0) AS max_drawdown FROM (
  SELECT account_id,
         CASE WHEN max(total_assets) OVER w > 0
              THEN (max(total_assets) OVER w - total_assets) / max(total_assets) OVER w END AS dd
  FROM account_history
  WINDOW w AS (PARTITION BY account_id ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
) GROUP BY account_id"""

MAX_DRAWDOWN_SQL = _DRAWDOWN

ANNUAL_RETURN_CALMAR_SQL = f"""
WITH a AS (SELECT account_id, count(*) AS days, arg_max(total_assets, date) AS last FROM account_history
           GROUP BY account_id),
m AS ({_DRAWDOWN}),
j AS (
  SELECT a.account_id, a.days, a.last, s.init_capital, m.max_drawdown,
         CASE WHEN a.days < 2 THEN 0.0
              WHEN a.last > 0 AND s.init_capital > 0 THEN pow(a.last / s.init_capital, 252.0 / a.days) - 1.0
         END AS annual_return
  FROM a LEFT JOIN account_state s USING (account_id) LEFT JOIN m USING (account_id)
)
SELECT account_id, days, annual_return, max_drawdown,
       CASE WHEN days < 2 THEN 0.0 WHEN max_drawdown > 0 THEN annual_return / max_drawdown ELSE 0.0 END AS calmar
FROM j
"""

_VALUATION = f"""
WITH t AS (SELECT symbol, CAST(close AS DOUBLE) AS raw, CAST(adjclose AS DOUBLE) AS adj
           FROM stock_prices WHERE tradedate = {AS_OF_SQL}),
v AS (
  SELECT p.account_id, p.symbol, coalesce(t.raw, p.buy_price) AS close,
         coalesce(t.adj, coalesce(p.buy_price_hfq, p.buy_price)) AS hfq_close,
         CAST(100 * round_even(p.shares / 100.0, 0) AS BIGINT) AS shares_lot,
         p.buy_price, coalesce(p.buy_price_hfq, p.buy_price) AS b, p.buy_date
  FROM virtual_portfolio p LEFT JOIN t USING (symbol)
),
val AS (
  SELECT account_id, symbol, close, hfq_close, shares_lot, shares_lot * close AS market_value,
         shares_lot * buy_price AS cost, 100.0 * (hfq_close - b) / b AS pnl_pct,
         CAST(datediff('day', buy_date, {AS_OF_SQL}) AS INTEGER) AS days_held
  FROM v WHERE shares_lot >= 100
)"""

POSITION_VALUATION_SQL = _VALUATION + "\nSELECT * FROM val\n"

HOLDING_ADVICE_SQL = _VALUATION + """
SELECT account_id, symbol, pnl_pct, days_held,
       CASE WHEN pnl_pct > 8 THEN 'near take-profit' WHEN days_held >= 199 THEN 'near holding limit'
            WHEN pnl_pct < 0 THEN 'losing' ELSE 'hold' END AS advice
FROM val
"""

RETAIN_ORDERS_SQL = """
SELECT account_id, symbol, signal_date, planned_buy_price, signal_close, trade_type, status, signal_strength, atr_pct
FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id
                               ORDER BY CASE WHEN status = 0 THEN 0 ELSE 1 END, signal_date DESC, symbol) AS r
  FROM pending_orders
) WHERE r <= 10000
"""

RETAIN_HISTORY_SQL = """
SELECT account_id, date, total_assets, available_cash, daily_pnl, daily_ret, market_value FROM (
  SELECT *, row_number() OVER (PARTITION BY account_id ORDER BY date DESC) AS r FROM account_history
) WHERE r <= 2000
"""

RETAIN_TRADES_SQL = """
WITH d AS (
  SELECT account_id, trade_date, row_number() OVER (PARTITION BY account_id ORDER BY trade_date DESC) AS r
  FROM (SELECT DISTINCT account_id, trade_date FROM trade_history WHERE trade_date IS NOT NULL)
)
SELECT t.account_id, t.symbol, t.trade_type, t.signal_date, t.trade_date, t.price, t.shares, t.reason, t.pnl_pct, t.fee
FROM trade_history t JOIN d ON t.account_id = d.account_id AND t.trade_date = d.trade_date AND d.r <= 500
UNION ALL
SELECT account_id, symbol, trade_type, signal_date, trade_date, price, shares, reason, pnl_pct, fee
FROM trade_history WHERE trade_date IS NULL
"""

TRADE_BLOTTER_SQL = f"""
SELECT account_id, symbol, CASE WHEN trade_type = 0 THEN 'buy' ELSE 'sell' END AS side, trade_date, price,
       CAST(100 * round_even(shares / 100.0, 0) AS BIGINT) AS shares_lot, {_reasons("reason")} AS reasons,
       coalesce(fee, 0.0) AS fee,
       {percent_text("pnl_pct")} AS ret_text
FROM trade_history WHERE trade_date = {AS_OF_SQL}
"""

EQUITY_CURVE_SQL = f"""
WITH sessions AS (SELECT DISTINCT tradedate AS d FROM stock_prices WHERE tradedate <= {AS_OF_SQL}),
ledger AS (SELECT DISTINCT * FROM trade_history WHERE trade_date <= {AS_OF_SQL}),
flows AS (
  SELECT account_id, symbol, trade_date,
         CASE WHEN trade_type = 0 THEN -(price * shares + coalesce(fee, 0.0)) ELSE price * shares - coalesce(fee, 0.0)
         END AS flow,
         CASE WHEN trade_type = 0 THEN shares ELSE -shares END AS dshares
  FROM ledger
),
firsts AS (SELECT account_id, min(trade_date) AS first FROM flows GROUP BY account_id),
grid AS (
  SELECT f.account_id, s.d, a.init_capital FROM firsts f
  JOIN account_state a USING (account_id) JOIN sessions s ON s.d >= f.first
),
cash AS (
  SELECT g.account_id, g.d, g.init_capital + coalesce(sum(x.flow), 0.0) AS cash
  FROM grid g LEFT JOIN flows x ON x.account_id = g.account_id AND x.trade_date <= g.d
  GROUP BY g.account_id, g.d, g.init_capital
),
held AS (
  SELECT g.account_id, g.d, x.symbol, sum(x.dshares) AS n
  FROM grid g JOIN flows x ON x.account_id = g.account_id AND x.trade_date <= g.d
  GROUP BY g.account_id, g.d, x.symbol
),
px AS (SELECT symbol, tradedate, CAST(close AS DOUBLE) AS close FROM stock_prices),
priced AS (
  SELECT h.account_id, h.d, h.n * coalesce(p.close, 0.0) AS v
  FROM held h ASOF LEFT JOIN px p ON h.symbol = p.symbol AND h.d >= p.tradedate
  WHERE h.n <> 0
),
mv AS (SELECT account_id, d, sum(v) AS mv FROM priced GROUP BY account_id, d)
SELECT c.account_id, c.d AS date, {_round("c.cash", 2)} AS cash,
       {_round("coalesce(mv.mv, 0.0)", 2)} AS market_value,
       {_round("c.cash + coalesce(mv.mv, 0.0)", 2)} AS total_assets
FROM cash c LEFT JOIN mv USING (account_id, d)
"""
