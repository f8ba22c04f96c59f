"""Reference SQL (DuckDB dialect) for the adjusted panel and its indicators.

These statements state, over the stored tables registered as views, what the
panel jobs return.  They use the same explicit rounding arithmetic as the
Spark jobs, so both engines agree to the last bit.
"""

AS_OF_SQL = "DATE '2026-12-31'"


def _round_cents(x: str) -> str:
    return f"(CAST(sign({x}) * floor(abs({x}) * 100.0 + 0.5) AS BIGINT) / 100.0)"


def _round4(x: str) -> str:
    return f"(sign({x}) * floor(abs({x}) * 10000.0 + 0.5) / 10000.0)"


_F = "CASE WHEN close = 0 THEN 1.0 ELSE adjclose / close END"

QFQ_PANEL_CTE = f"""
_bars AS (
  SELECT symbol, tradedate AS date, CAST(open AS DOUBLE) AS open, CAST(high AS DOUBLE) AS high,
         CAST(low AS DOUBLE) AS low, CAST(close AS DOUBLE) AS close, CAST(adjclose AS DOUBLE) AS adjclose,
         CAST(volume AS DOUBLE) AS volume, CAST(amount AS DOUBLE) AS amount
  FROM stock_prices
),
_window AS (
  SELECT date FROM (SELECT DISTINCT date FROM _bars WHERE date <= {AS_OF_SQL}) ORDER BY date DESC LIMIT 320
),
_hfq AS (
  SELECT symbol, date,
         {_round_cents(f"open * ({_F})")} AS open,
         {_round_cents(f"high * ({_F})")} AS high,
         {_round_cents(f"low * ({_F})")} AS low,
         {_round_cents(f"close * ({_F})")} AS close,
         volume, amount
  FROM _bars WHERE date >= (SELECT min(date) FROM _window) AND date <= {AS_OF_SQL}
),
_factor AS (
  SELECT symbol, arg_max(adjclose / close, date) AS latest_factor
  FROM _bars WHERE date <= {AS_OF_SQL} AND close > 0 GROUP BY symbol
),
panel AS (
  SELECT h.symbol, h.date,
         {_round_cents("h.open / f.latest_factor")} AS open,
         {_round_cents("h.high / f.latest_factor")} AS high,
         {_round_cents("h.low / f.latest_factor")} AS low,
         {_round_cents("h.close / f.latest_factor")} AS close,
         h.volume, h.amount
  FROM _hfq h JOIN _factor f USING (symbol)
)"""

ADJUSTED_PRICE_REBUILD_SQL = f"""
WITH {QFQ_PANEL_CTE}
SELECT symbol, date, open, high, low, close, volume, amount FROM panel
"""

_W = "PARTITION BY symbol ORDER BY date"

def indicator_ctes(source: str) -> str:
    """CTEs computing every indicator over ``source`` (a relation of panel rows), ending in ``ind``."""
    return f"""
_c AS (
  SELECT *, CAST(round(close * 100) AS BIGINT) AS cc, CAST(round(high * 100) AS BIGINT) AS hc,
         CAST(round(low * 100) AS BIGINT) AS lc
  FROM {source}
),
_t AS (
  SELECT *, greatest(hc - lc, abs(hc - coalesce(lag(cc) OVER ({_W}), cc)),
                     abs(lc - coalesce(lag(cc) OVER ({_W}), cc))) AS trc
  FROM _c
),
_i1 AS (
  SELECT symbol, date, close, volume,
    sum(cc) OVER w20 / count(cc) OVER w20 / 100.0 AS ma20,
    avg(volume) OVER ({_W} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS vol_ma5,
    avg(volume) OVER w20 AS vol_ma20,
    CASE WHEN count(cc) OVER w20 > 1 THEN sqrt(
      (count(cc) OVER w20 * sum(cc * cc) OVER w20 - sum(cc) OVER w20 * sum(cc) OVER w20)
      / (count(cc) OVER w20 * (count(cc) OVER w20 - 1)) / 10000.0) END AS std20,
    trc / 100.0 AS tr,
    sum(trc) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW)
      / count(trc) OVER ({_W} ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) / 100.0 AS atr14,
    lag(close, 1) OVER ({_W}) AS c1,
    lag(close, 5) OVER ({_W}) AS close_5,
    lag(close, 20) OVER ({_W}) AS close_20,
    avg(volume) OVER ({_W} ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS prev5
  FROM _t
  WINDOW w20 AS ({_W} ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
_i2 AS (
  SELECT *, ma20 - 2.0 * std20 AS lower, 4.0 * std20 AS band_width FROM _i1
),
ind AS (
  SELECT *,
    CASE WHEN band_width > 0 THEN (close - lower) / band_width ELSE 0.0 END AS bb_breakout,
    CASE WHEN close > 0 THEN {_round4("atr14 / close")} END AS atr_pct,
    CASE WHEN close_5 > 0 THEN close / close_5 - 1.0 ELSE 0.0 END AS ret_5d,
    CASE WHEN close_20 > 0 THEN close / close_20 - 1.0 ELSE 0.0 END AS ret_20d,
    CASE WHEN prev5 > 0 AND volume IS NOT NULL THEN volume / prev5 ELSE 1.0 END AS vol_ratio,
    coalesce(ma20 > lag(ma20, 1) OVER ({_W}) AND lag(ma20, 1) OVER ({_W}) > lag(ma20, 2) OVER ({_W}), false)
      AS ma20_rising,
    coalesce(band_width > lag(band_width, 1) OVER ({_W})
      AND lag(band_width, 1) OVER ({_W}) > lag(band_width, 2) OVER ({_W}), false) AS band_rising,
    coalesce(ma20 > 0 AND c1 > ma20 AND close < ma20, false) AS cross_below
  FROM _i2
)"""


INDICATOR_PANEL_CTE = QFQ_PANEL_CTE + "," + indicator_ctes("panel")


def _indicator_select(columns: str) -> str:
    return f"WITH {INDICATOR_PANEL_CTE}\nSELECT {columns} FROM ind\n"


MOVING_AVERAGES_SQL = _indicator_select("symbol, date, ma20, vol_ma5, vol_ma20")
BOLLINGER_BANDS_SQL = _indicator_select("symbol, date, ma20, std20, lower, band_width, bb_breakout")
TRUE_RANGE_SQL = _indicator_select("symbol, date, tr")
AVERAGE_TRUE_RANGE_SQL = _indicator_select("symbol, date, atr14, atr_pct")
TRAILING_RETURNS_SQL = _indicator_select("symbol, date, ret_5d, ret_20d")
VOLUME_RATIOS_SQL = _indicator_select("symbol, date, prev5, vol_ratio")
RISING_STREAKS_SQL = _indicator_select("symbol, date, ma20_rising, band_rising")
MEAN_CROSS_BELOW_SQL = _indicator_select("symbol, date, cross_below")
INDICATOR_PANEL_SQL = _indicator_select(
    "symbol, date, close, volume, ma20, vol_ma5, std20, lower, band_width, bb_breakout, tr, atr14, "
    "atr_pct, ret_5d, ret_20d, prev5, vol_ratio, ma20_rising, band_rising, cross_below"
)

MARKET_REGIME_SQL = f"""
WITH {QFQ_PANEL_CTE},
_dates AS (SELECT DISTINCT date FROM panel),
_idx AS (
  SELECT date, count(*) OVER (ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n,
    sum(CAST(round(close * 100) AS BIGINT)) OVER (ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
      / 5 / 100.0 AS ma5,
    sum(CAST(round(close * 100) AS BIGINT)) OVER (ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
      / 20 / 100.0 AS ma20
  FROM panel WHERE symbol = '000001.SH'
),
_asof AS (
  SELECT d.date, (SELECT max(i.date) FROM _idx i WHERE i.date <= d.date) AS idx_date FROM _dates d
),
_j AS (
  SELECT a.date, i.n, i.ma5, i.ma20 FROM _asof a LEFT JOIN _idx i ON i.date = a.idx_date
)
SELECT date,
  CASE WHEN n >= 20 THEN ma5 END AS ma5,
  CASE WHEN n >= 20 THEN ma20 END AS ma20,
  CAST(CASE WHEN n IS NULL OR n < 20 THEN 1.0 WHEN ma5 >= ma20 THEN 1.0 WHEN ma5 >= 0.98 * ma20 THEN 0.5
       ELSE 0.3 END AS DOUBLE) AS ratio
FROM _j
"""


SLICE_CTE = f"""{QFQ_PANEL_CTE},
_slice AS (SELECT * FROM panel WHERE date >= {AS_OF_SQL} - INTERVAL 120 DAY),{indicator_ctes("_slice")}"""
