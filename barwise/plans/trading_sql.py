"""Reference SQL (DuckDB dialect) for the order-book, sizing and landed-row jobs."""

from barwise.plans.panel_sql import AS_OF_SQL, MARKET_REGIME_SQL


def _round(x: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale})"


def split_symbol_sql(x: str) -> tuple[str, str]:
    """(market, code) of a raw symbol: market left of the first dot, else right of it, else a prefix."""
    raw = f"trim({x})"
    left = f"split_part({raw}, '.', 1)"
    right = f"substr({raw}, instr({raw}, '.') + 1)"
    has_dot = f"instr({raw}, '.') > 0"
    mk = "('sh', 'sz', 'bj')"
    market = (f"CASE WHEN {has_dot} AND lower({left}) IN {mk} THEN lower({left}) "
              f"WHEN {has_dot} AND lower({right}) IN {mk} THEN lower({right}) "
              f"WHEN lower(substr({raw}, 1, 2)) IN {mk} THEN lower(substr({raw}, 1, 2)) ELSE '' END")
    code = (f"CASE WHEN {has_dot} AND lower({left}) IN {mk} THEN {right} "
            f"WHEN {has_dot} AND lower({right}) IN {mk} THEN {left} "
            f"WHEN lower(substr({raw}, 1, 2)) IN {mk} THEN substr(upper({raw}), 3) ELSE {raw} END")
    return market, code


def canonical_symbol_sql(x: str) -> str:
    market, code = split_symbol_sql(x)
    return (f"CASE WHEN length(trim({x})) > 0 THEN (CASE WHEN ({market}) <> '' "
            f"THEN upper(({code}) || '.' || ({market})) ELSE upper(trim({x})) END) END")


def _decimal(x: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END")


_ISO_DATE = ("CASE WHEN regexp_full_match(trim(tradedate), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
             "THEN TRY_CAST(trim(tradedate) AS DATE) END")

CSV_DUMP_INGEST_SQL = f"""
WITH parsed AS (
  SELECT {canonical_symbol_sql("symbol")} AS symbol, {_ISO_DATE} AS date,
         {_round(_decimal("open"), 2)} AS open, {_round(_decimal("high"), 2)} AS high,
         {_round(_decimal("low"), 2)} AS low, {_round(_decimal("close"), 2)} AS close,
         {_round(_decimal("adjclose"), 2)} AS adjclose, {_round(_decimal("volume"), 0)} AS volume,
         {_round(_decimal("amount"), 2)} AS amount, landed_at, file_name, line_no
  FROM bar_feed
),
kept AS (
  SELECT * FROM parsed WHERE symbol IS NOT NULL AND date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL
    AND low IS NOT NULL AND close IS NOT NULL AND adjclose IS NOT NULL
),
winners AS (
  SELECT symbol, date, open, high, low, close, adjclose, volume, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, date ORDER BY landed_at DESC, file_name DESC, line_no DESC) AS r
    FROM kept
  ) WHERE r = 1
),
stored AS (
  SELECT symbol, tradedate AS date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
         CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, CAST(adjclose AS DOUBLE) AS adjclose,
         CAST(volume AS DOUBLE) AS volume, CAST(amount AS DOUBLE) AS amount
  FROM stock_prices
)
SELECT * FROM stored s WHERE NOT EXISTS (SELECT 1 FROM winners w WHERE w.symbol = s.symbol AND w.date = s.date)
UNION ALL
SELECT * FROM winners
"""

_HEADROOM_CTE = f"""
regime AS ({MARKET_REGIME_SQL.strip()}),
r AS (SELECT coalesce((SELECT ratio FROM regime WHERE date = {AS_OF_SQL}), 1.0) AS ratio),
t AS (SELECT symbol, CAST(close AS DOUBLE) AS close FROM stock_prices WHERE tradedate = {AS_OF_SQL}),
pv AS (
  SELECT p.account_id, sum(p.shares * t.close) AS mv, count(*) AS n
  FROM virtual_portfolio p LEFT JOIN t USING (symbol) GROUP BY p.account_id
),
headroom AS (
  SELECT a.account_id, r.ratio, coalesce(pv.mv, 0.0) AS market_value,
         a.total_assets * r.ratio - coalesce(pv.mv, 0.0) AS headroom, coalesce(pv.n, 0) AS positions,
         5 - coalesce(pv.n, 0) AS free_slots, a.total_assets * r.ratio - coalesce(pv.mv, 0.0) <= 0 AS blocked
  FROM account_state a CROSS JOIN r LEFT JOIN pv USING (account_id)
)"""

EXPOSURE_HEADROOM_SQL = f"WITH {_HEADROOM_CTE}\nSELECT * FROM headroom\n"

_BUDGET_CTE = _HEADROOM_CTE + """,
bj AS (
  SELECT o.account_id, o.symbol, o.signal_date, a.total_assets, a.available_cash, h.headroom, h.free_slots,
         h.blocked,
         least(2.0, greatest(0.5, 0.03 / CASE WHEN o.atr_pct IS NULL OR o.atr_pct <= 0 THEN 0.03
                                              ELSE o.atr_pct END)) AS weight,
         least(50000.0, a.total_assets / 5.0) AS base
  FROM pending_orders o JOIN headroom h USING (account_id) JOIN account_state a USING (account_id)
  WHERE o.status = 0
),
budget AS (
  SELECT *, least(base * weight, headroom) AS target FROM bj
),
budget2 AS (
  SELECT *, CASE WHEN blocked OR free_slots <= 0 THEN 'no capacity'
                 WHEN available_cash < 0.5 * target THEN 'no cash' ELSE 'ok' END AS outcome
  FROM budget
)"""

VOLATILITY_BUDGET_SQL = f"""
WITH {_BUDGET_CTE}
SELECT account_id, symbol, signal_date, weight, target, outcome,
       CASE WHEN outcome = 'ok' THEN least(target, available_cash) END AS budget
FROM budget2
"""

_TRIGGERS_CTE = f"""
s AS (SELECT DISTINCT tradedate AS d FROM stock_prices WHERE tradedate <= {AS_OF_SQL}),
sn AS (SELECT d, row_number() OVER (ORDER BY d) AS k FROM s),
o AS (
  SELECT * FROM pending_orders po
  WHERE status = 0 AND (trade_type IS NULL OR trade_type = 0)
    AND NOT EXISTS (SELECT 1 FROM virtual_portfolio v WHERE v.account_id = po.account_id AND v.symbol = po.symbol)
),
ok AS (SELECT o.*, (SELECT count(*) FROM s WHERE s.d <= o.signal_date) AS k0 FROM o),
cand AS (SELECT ok.*, sn.d AS fill_date FROM ok JOIN sn ON sn.k > ok.k0 AND sn.k <= ok.k0 + 2),
hits AS (
  SELECT c.account_id, c.symbol, c.signal_date, c.fill_date,
         CAST(b.close AS DOUBLE) AS close, CAST(b.adjclose AS DOUBLE) AS adjclose,
         CASE WHEN CAST(b.low AS DOUBLE) <= c.planned_buy_price THEN c.planned_buy_price
              WHEN coalesce(c.signal_strength, 0.0) >= 2.0
                   AND CAST(b.open AS DOUBLE) <= 1.02 * coalesce(c.signal_close, c.planned_buy_price)
              THEN CAST(b.open AS DOUBLE) END AS price,
         CASE WHEN CAST(b.low AS DOUBLE) <= c.planned_buy_price THEN 'limit'
              WHEN coalesce(c.signal_strength, 0.0) >= 2.0
                   AND CAST(b.open AS DOUBLE) <= 1.02 * coalesce(c.signal_close, c.planned_buy_price)
              THEN 'open' END AS kind
  FROM cand c JOIN stock_prices b ON b.symbol = c.symbol AND b.tradedate = c.fill_date
),
firsts AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY account_id, symbol, signal_date ORDER BY fill_date) AS r
    FROM hits WHERE price IS NOT NULL
  ) WHERE r = 1
),
triggers AS (
  SELECT account_id, symbol, signal_date, fill_date, price, kind,
         CASE WHEN close > 0 THEN {_round("price * adjclose / close", 2)} ELSE {_round("price", 2)} END AS price_hfq
  FROM firsts
)"""

ORDER_TRIGGERS_SQL = f"WITH {_TRIGGERS_CTE}\nSELECT * FROM triggers\n"

_LOT = "(price * 100.0 * 1.0005)"

_LOTS_CTE = f"""{_BUDGET_CTE},{_TRIGGERS_CTE},
j AS (
  SELECT t.account_id, t.symbol, t.signal_date, t.price, b.target, least(b.target, b.available_cash) AS budget,
         b.available_cash
  FROM triggers t JOIN budget2 b USING (account_id, symbol, signal_date) WHERE b.outcome = 'ok'
),
first_try AS (SELECT *, CAST(floor(budget / {_LOT}) * 100 AS BIGINT) AS s1 FROM j),
money1 AS (
  SELECT *, {_round(_round("s1 * price", 2) + " + " + _round(_round("s1 * price", 2) + " * 0.0005", 2), 2)} AS t1
  FROM first_try
),
sized AS (
  SELECT *, CASE WHEN t1 > available_cash THEN CAST(floor(available_cash / {_LOT}) * 100 AS BIGINT) ELSE s1 END
         AS shares0
  FROM money1
),
m AS (
  SELECT *, {_round("shares0 * price", 2)} AS g, {_LOT} > target AS skipped, shares0 < 100 AS too_few FROM sized
),
m2 AS (SELECT *, {_round("g * 0.0005", 2)} AS f FROM m),
lots AS (
  SELECT account_id, symbol, signal_date,
         CASE WHEN skipped THEN 'skipped' WHEN too_few THEN 'expired' ELSE 'filled' END AS outcome,
         CAST(CASE WHEN NOT skipped AND NOT too_few THEN shares0 ELSE 0 END AS BIGINT) AS shares,
         CASE WHEN NOT skipped AND NOT too_few THEN g END AS gross,
         CASE WHEN NOT skipped AND NOT too_few THEN f END AS fee,
         CASE WHEN NOT skipped AND NOT too_few THEN {_round("g + f", 2)} END AS total
  FROM m2
)"""

LOT_SIZING_SQL = f"WITH {_LOTS_CTE}\nSELECT * FROM lots\n"

ORDER_OUTCOME_COUNTS_SQL = f"""
WITH {_LOTS_CTE},
gaps AS (
  SELECT o.account_id, o.symbol, o.signal_date,
         (SELECT count(*) FROM s WHERE s.d > o.signal_date AND s.d <= {AS_OF_SQL}) AS gap
  FROM pending_orders o WHERE o.status = 0
),
judged AS (
  SELECT g.account_id,
         CASE WHEN g.gap > 2 THEN 'timed out'
              WHEN EXISTS (SELECT 1 FROM virtual_portfolio v WHERE v.account_id = g.account_id AND v.symbol = g.symbol)
                THEN 'held'
              WHEN NOT EXISTS (SELECT 1 FROM stock_prices b WHERE b.symbol = g.symbol AND b.tradedate = {AS_OF_SQL})
                THEN 'no bar'
              WHEN NOT EXISTS (SELECT 1 FROM triggers t WHERE t.account_id = g.account_id AND t.symbol = g.symbol
                               AND t.signal_date = g.signal_date AND t.fill_date = {AS_OF_SQL}) THEN 'not touched'
              WHEN bo.outcome <> 'ok' THEN bo.outcome
              ELSE l.outcome END AS outcome
  FROM gaps g
  LEFT JOIN budget2 bo USING (account_id, symbol, signal_date)
  LEFT JOIN lots l USING (account_id, symbol, signal_date)
)
SELECT account_id, outcome, count(*) AS orders FROM judged WHERE outcome IS NOT NULL GROUP BY account_id, outcome
"""


def percent_text(x: str) -> str:
    """Signed one-decimal percent, rounding the shortest decimal form half up, as Java's formatter does."""
    dec = f"round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 10)), 1)"
    body = f"CASE WHEN {x} < 0 AND {dec} = 0 THEN '-0.0' ELSE CAST(CAST({dec} AS DECIMAL(38, 1)) AS VARCHAR) END"
    return f"CASE WHEN {x} IS NULL THEN '' WHEN {x} >= 0 THEN '+' || ({body}) || '%' ELSE ({body}) || '%' END"


TRADE_DISPLAY_COLUMNS_SQL = f"""
SELECT account_id, symbol, trade_date, CASE WHEN trade_type = 0 THEN 'buy' ELSE 'sell' END AS side,
       {percent_text("pnl_pct")} AS ret_text,
       printf('%.2f', {_round("price", 2)}) AS price_text,
       printf('%.2f', {_round("coalesce(fee, 0.0)", 2)}) AS fee_text
FROM trade_history
"""
