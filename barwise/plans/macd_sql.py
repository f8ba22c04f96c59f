"""Reference SQL (DuckDB dialect) for the MACD jobs: the same folds as the Spark jobs, written as
``list_reduce`` over each bar's own 60-calendar-day slice of closes."""

from barwise.plans.panel_sql import QFQ_PANEL_CTE


def _c(value: float) -> str:
    """A double constant parsed from its shortest text, so it equals the Spark job's literal exactly."""
    return f"CAST('{value!r}' AS DOUBLE)"


K_SLOW, K_FAST, K_SIG = _c(2.0 / 27), _c(2.0 / 13), _c(2.0 / 10)
A_FAST, B_FAST, A_SLOW, B_SLOW = _c(2.0 / 13), _c(1.0 - 2.0 / 13), _c(2.0 / 27), _c(1.0 - 2.0 / 27)

_K = "(acc.k + 1)"
_SSUM = f"CASE WHEN {_K} <= 26 THEN acc.ssum + x ELSE acc.ssum END"
_FSUM = f"CASE WHEN {_K} >= 15 AND {_K} <= 26 THEN acc.fsum + x ELSE acc.fsum END"
_S = f"CASE WHEN {_K} < 26 THEN NULL WHEN {_K} = 26 THEN ({_SSUM}) / 26.0 ELSE acc.s + {K_SLOW} * (x - acc.s) END"
_F = f"CASE WHEN {_K} < 26 THEN NULL WHEN {_K} = 26 THEN ({_FSUM}) / 12.0 ELSE acc.f + {K_FAST} * (x - acc.f) END"
_M = f"CASE WHEN {_K} >= 26 THEN ({_F}) - ({_S}) END"
_MSUM = f"CASE WHEN {_K} >= 26 AND {_K} <= 34 THEN acc.msum + ({_M}) ELSE acc.msum END"
_G = f"CASE WHEN {_K} < 34 THEN NULL WHEN {_K} = 34 THEN ({_MSUM}) / 9.0 ELSE acc.g + {K_SIG} * (({_M}) - acc.g) END"
_H = f"CASE WHEN {_K} >= 34 THEN ({_M}) - ({_G}) END"

SEEDED_FOLD = (
    "list_reduce(closes, lambda acc, x: {"
    f"'k': {_K}, 'ssum': {_SSUM}, 'fsum': {_FSUM}, 'msum': {_MSUM}, 's': {_S}, 'f': {_F}, 'g': {_G}, "
    f"'m': {_M}, 'm1': acc.m, 'h': {_H}, 'h1': acc.h, 'h2': acc.h1"
    "}, {'k': 0, 'ssum': 0.0::DOUBLE, 'fsum': 0.0::DOUBLE, 'msum': 0.0::DOUBLE, 's': NULL::DOUBLE, "
    "'f': NULL::DOUBLE, 'g': NULL::DOUBLE, 'm': NULL::DOUBLE, 'm1': NULL::DOUBLE, 'h': NULL::DOUBLE, "
    "'h1': NULL::DOUBLE, 'h2': NULL::DOUBLE})"
)

EMA_FOLD = (
    "list_reduce(closes, lambda acc, x: {"
    f"'k': acc.k + 1, "
    f"'e12': CASE WHEN acc.k = 0 THEN x ELSE {A_FAST} * x + {B_FAST} * acc.e12 END, "
    f"'e26': CASE WHEN acc.k = 0 THEN x ELSE {A_SLOW} * x + {B_SLOW} * acc.e26 END, "
    "'m_prev': acc.e12 - acc.e26"
    "}, {'k': 0, 'e12': NULL::DOUBLE, 'e26': NULL::DOUBLE, 'm_prev': NULL::DOUBLE})"
)

_SLICES = f"""{QFQ_PANEL_CTE},
slices AS (
  SELECT symbol, date,
         list_transform(list_sort(list({{'d': date, 'c': close}}) OVER (
           PARTITION BY symbol ORDER BY date RANGE BETWEEN INTERVAL 60 DAYS PRECEDING AND CURRENT ROW)),
           lambda s: s.c) AS closes
  FROM panel
)"""

SEEDED_MACD_SQL = f"""
WITH {_SLICES},
folded AS (SELECT symbol, date, {SEEDED_FOLD} AS r FROM slices)
SELECT symbol, date,
       CASE WHEN r.k >= 34 THEN r.m END AS macd,
       CASE WHEN r.k >= 34 THEN r.g END AS macd_signal,
       CASE WHEN r.k >= 34 THEN r.h END AS macd_hist,
       CASE WHEN r.k - 1 >= 34 THEN r.m1 END AS macd_1,
       r.h1 AS hist_1,
       r.h2 AS hist_2
FROM folded
"""

EMA_MACD_SQL = f"""
WITH {_SLICES},
folded AS (SELECT symbol, date, {EMA_FOLD} AS r FROM slices)
SELECT symbol, date, r.e12 AS ema12, r.e26 AS ema26, r.e12 - r.e26 AS macd, r.m_prev AS macd_1
FROM folded
"""


def _round(x: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale})"


_EXITS_CTE = f"""{QFQ_PANEL_CTE},
held AS (SELECT * FROM virtual_portfolio WHERE buy_date < DATE '2026-12-31'),
rows AS (
  SELECT p.symbol, p.date, p.close, h.close AS hfq_close FROM panel p
  JOIN _hfq h USING (symbol, date)
  WHERE p.date >= DATE '2026-12-31' - INTERVAL 60 DAY AND p.date <= DATE '2026-12-31'
    AND p.symbol IN (SELECT symbol FROM held)
),
per AS (
  SELECT symbol, list_sort(list({{'d': date, 'c': close, 'h': hfq_close}})) AS s FROM rows GROUP BY symbol
),
feats AS (
  SELECT symbol, len(s) AS n, s[-1].d AS last_date, s[-1].c AS last_close, s[-1].h AS hc,
         CASE WHEN len(s) >= 2 THEN s[-2].c ELSE s[-1].c END AS prev,
         list_transform(s, lambda e: e.c) AS closes
  FROM per
),
feats2 AS (
  SELECT *, list_reduce(closes[-least(n, 20):], lambda a, v: a + round(v * 100), 0.0::DOUBLE) / (100 * least(n, 20)) AS ma20,
         {SEEDED_FOLD} AS r
  FROM feats
),
ej AS (
  SELECT h.account_id, h.symbol, h.buy_date, f.last_date, f.last_close, f.n, f.prev, f.ma20,
         CASE WHEN coalesce(h.buy_price_hfq, h.buy_price) <= 0 THEN 0.0
              ELSE 100.0 * (f.hc - coalesce(h.buy_price_hfq, h.buy_price)) / coalesce(h.buy_price_hfq, h.buy_price)
         END AS pnl_pct,
         CASE WHEN h.atr_pct_buy IS NULL OR h.atr_pct_buy <= 0 THEN 0.03 ELSE h.atr_pct_buy END AS a,
         CASE WHEN f.r.k >= 34 THEN f.r.h END AS h0, f.r.h1 AS h1
  FROM held h JOIN feats2 f USING (symbol)
),
exits AS (
  SELECT account_id, symbol, last_date, last_close, pnl_pct, CAST(
      (CASE WHEN coalesce(pnl_pct <= -200.0 * a, false) THEN 1 ELSE 0 END)
    + (CASE WHEN coalesce(last_close < ma20, false) THEN 2 ELSE 0 END)
    + (CASE WHEN datediff('day', buy_date, DATE '2026-12-31') >= 200 THEN 4 ELSE 0 END)
    + (CASE WHEN coalesce(ma20 > 0 AND prev > ma20 AND ma20 > last_close, false) THEN 8 ELSE 0 END)
    + (CASE WHEN coalesce(n > 30 AND h0 IS NOT NULL AND h1 IS NOT NULL AND h0 < h1, false) THEN 32 ELSE 0 END)
    AS INTEGER) AS mask
  FROM ej
)"""

EXIT_SIGNALS_SQL = f"WITH {_EXITS_CTE}\nSELECT * FROM exits WHERE mask > 0\n"

_SALES_CTE = _EXITS_CTE + f""",
sales AS (
  SELECT e.account_id, e.symbol, v.shares, e.last_close, e.pnl_pct, e.mask,
         {_round("v.shares * coalesce(CAST(t.close AS DOUBLE), e.last_close)", 2)} AS gross
  FROM exits e JOIN virtual_portfolio v USING (account_id, symbol)
  LEFT JOIN (SELECT symbol, close FROM stock_prices WHERE tradedate = DATE '2026-12-31') t USING (symbol)
  WHERE e.mask > 0
),
sales2 AS (SELECT *, {_round("gross * 0.001", 2)} AS fee FROM sales)"""

SALE_PROCEEDS_SQL = f"""
WITH {_SALES_CTE}
SELECT account_id, symbol, shares, gross, fee, {_round("gross - fee", 2)} AS net,
       {_round("last_close", 2)} AS price, {_round("pnl_pct", 2)} AS pnl
FROM sales2
"""

EXIT_AND_SELL_SQL = f"""
WITH {_SALES_CTE}
SELECT account_id, symbol, CAST(1 AS TINYINT) AS trade_type, CAST(NULL AS DATE) AS signal_date,
       DATE '2026-12-31' AS trade_date, {_round("last_close", 2)} AS price, shares, mask AS reason,
       {_round("pnl_pct", 2)} AS pnl_pct, fee
FROM sales2
"""


def _signal_scores_sql() -> str:
    from barwise.plans.panel_sql import SLICE_CTE

    return f"""
WITH {SLICE_CTE},
cands AS (
  SELECT * FROM ind
  WHERE date = DATE '2026-12-31' AND band_rising AND ma20_rising AND volume > 0 AND prev5 IS NOT NULL
    AND volume > prev5 AND close > 0 AND ma20 IS NOT NULL AND atr14 IS NOT NULL
),
recent AS (
  SELECT symbol, list_transform(list_sort(list({{'d': date, 'c': close}})), lambda s: s.c) AS closes
  FROM _slice WHERE date >= DATE '2026-12-31' - INTERVAL 60 DAY AND symbol IN (SELECT symbol FROM cands)
  GROUP BY symbol
),
folded AS (SELECT symbol, {SEEDED_FOLD} AS r FROM recent),
rising AS (
  SELECT symbol, r.m AS macd FROM folded
  WHERE r.k >= 34 AND r.m IS NOT NULL AND r.m1 IS NOT NULL AND r.m > r.m1
),
s AS (
  SELECT c.symbol,
         CASE WHEN c.close_5 > 0 THEN c.close / c.close_5 - 1.0 ELSE 0.0 END AS ret_5d,
         CASE WHEN c.close_20 > 0 THEN c.close / c.close_20 - 1.0 ELSE 0.0 END AS ret_20d,
         CASE WHEN c.prev5 > 0 THEN c.volume / c.prev5 ELSE 1.0 END AS vol_ratio,
         CASE WHEN c.band_width > 0 THEN (c.close - (c.ma20 - 2.0 * c.std20)) / c.band_width ELSE 0.0 END
           AS bb_breakout,
         CASE WHEN c.close > 0 THEN 100.0 * r.macd / c.close ELSE 0.0 END AS macd_strength
  FROM cands c JOIN rising r USING (symbol)
)
SELECT symbol, ret_5d, ret_20d, vol_ratio, bb_breakout, {_round("100.0 * ret_20d", 2)} AS total_score,
       {_round("macd_strength + vol_ratio + bb_breakout", 2)} AS signal_strength
FROM s
"""


SIGNAL_SCORES_SQL = _signal_scores_sql()


def _apply_trade_batch_sql() -> str:
    from barwise.plans.trading_sql import _LOTS_CTE

    return f"""
WITH {_LOTS_CTE},
{_EXITS_CTE},
buys AS (
  SELECT l.account_id, l.symbol, t.fill_date AS buy_date, t.price AS buy_price, t.price_hfq AS buy_price_hfq,
         l.shares, o.atr_pct AS atr_pct_buy
  FROM lots l JOIN triggers t USING (account_id, symbol, signal_date)
  JOIN pending_orders o USING (account_id, symbol, signal_date)
  WHERE l.outcome = 'filled'
),
kept AS (
  SELECT * FROM virtual_portfolio v
  WHERE NOT EXISTS (SELECT 1 FROM exits e WHERE e.mask > 0 AND e.account_id = v.account_id AND e.symbol = v.symbol)
    AND NOT EXISTS (SELECT 1 FROM buys b WHERE b.account_id = v.account_id AND b.symbol = v.symbol)
)
SELECT account_id, symbol, buy_date, buy_price, buy_price_hfq, shares, atr_pct_buy FROM kept
UNION ALL
SELECT account_id, symbol, buy_date, buy_price, buy_price_hfq, shares, atr_pct_buy FROM buys
"""


APPLY_TRADE_BATCH_SQL = _apply_trade_batch_sql()


def _orders_from_picks_sql() -> str:
    scored = SIGNAL_SCORES_SQL.strip()
    assert scored.startswith("WITH ")
    # the scored candidates, then the day's top 20 as picks (same limit price and ATR ratio as the screen)
    with_prices = scored.replace(
        "SELECT symbol, ret_5d, ret_20d, vol_ratio, bb_breakout,",
        "SELECT symbol, close, atr14, ret_5d, ret_20d, vol_ratio, bb_breakout,",
    ).replace(
        "  SELECT c.symbol,\n",
        "  SELECT c.symbol, c.close, c.atr14,\n",
    )
    limit = _round("close - 0.5 * atr14", 2)
    return f"""
WITH scored AS ({with_prices}),
picks AS (
  SELECT symbol, {_round("close", 2)} AS close,
         CASE WHEN {limit} <= 0 THEN {_round("0.99 * close", 2)} ELSE {limit} END AS planned_buy_price,
         {_round("atr14 / close", 4)} AS atr_pct, signal_strength
  FROM scored ORDER BY total_score DESC, symbol ASC LIMIT 20
),
new AS (
  SELECT a.account_id, p.symbol, DATE '2026-12-31' AS signal_date, p.planned_buy_price, p.close AS signal_close,
         CAST(0 AS TINYINT) AS trade_type, CAST(0 AS TINYINT) AS status, p.signal_strength,
         coalesce(p.atr_pct, 0.03) AS atr_pct
  FROM account_state a CROSS JOIN picks p
  WHERE NOT EXISTS (SELECT 1 FROM virtual_portfolio v WHERE v.account_id = a.account_id AND v.symbol = p.symbol)
),
book AS (
  SELECT account_id, symbol, signal_date, planned_buy_price, signal_close,
         trade_type, status, signal_strength, atr_pct
  FROM pending_orders
)
SELECT * FROM book b WHERE NOT EXISTS (
  SELECT 1 FROM new n WHERE n.account_id = b.account_id AND n.symbol = b.symbol AND n.signal_date = b.signal_date)
UNION ALL
SELECT * FROM new
"""


ORDERS_FROM_PICKS_SQL = _orders_from_picks_sql()


def _account_summary_sql() -> str:
    from barwise.plans import reports_sql

    valuation = reports_sql.POSITION_VALUATION_SQL.strip()
    return f"""
WITH val AS ({valuation}),
mv AS (SELECT account_id, sum(market_value) AS mv, count(*) AS npos FROM val GROUP BY account_id),
latest AS (
  SELECT account_id, arg_max(daily_pnl, date) AS day_pnl, arg_max(daily_ret, date) AS day_ret
  FROM account_history GROUP BY account_id
),
sharpe AS ({reports_sql.SHARPE_RATIO_SQL.strip()}),
annual AS ({reports_sql.ANNUAL_RETURN_CALMAR_SQL.strip()}),
picks AS (SELECT least(count(*), 20) AS n FROM ({SIGNAL_SCORES_SQL.strip()})),
book AS (SELECT account_id, count(*) AS n FROM pending_orders WHERE status = 0 GROUP BY account_id),
trades AS (
  SELECT account_id, count(*) AS n FROM trade_history WHERE trade_date = DATE '2026-12-31' GROUP BY account_id
)
SELECT a.account_id, a.total_assets AS assets, a.available_cash AS cash, coalesce(mv.mv, 0.0) AS market_value,
       CASE WHEN a.total_assets <= 0 THEN 0.0 ELSE 100.0 * coalesce(mv.mv, 0.0) / a.total_assets END AS position_pct,
       CASE WHEN a.total_assets <= 0 THEN 100.0 ELSE 100.0 * a.available_cash / a.total_assets END AS cash_pct,
       a.total_assets - a.init_capital AS total_pnl,
       100.0 * (a.total_assets - a.init_capital) / a.init_capital AS total_pnl_pct,
       l.day_pnl, l.day_ret,
       coalesce(s.sharpe, 0.0) AS sharpe, coalesce(an.max_drawdown, 0.0) AS max_drawdown,
       coalesce(an.annual_return, 0.0) AS annual_return, coalesce(an.calmar, 0.0) AS calmar,
       a.total_assets / a.init_capital AS net_value,
       (SELECT n FROM picks) AS picks, coalesce(b.n, 0) AS orders, coalesce(t.n, 0) AS trades,
       coalesce(mv.npos, 0) AS positions
FROM account_state a
LEFT JOIN mv USING (account_id) LEFT JOIN latest l USING (account_id) LEFT JOIN sharpe s USING (account_id)
LEFT JOIN annual an USING (account_id) LEFT JOIN book b USING (account_id) LEFT JOIN trades t USING (account_id)
"""


ACCOUNT_SUMMARY_SQL = _account_summary_sql()
