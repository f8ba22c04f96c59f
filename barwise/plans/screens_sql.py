"""Reference SQL (DuckDB dialect) for the screen jobs that need no MACD fold."""

from barwise.plans.panel_sql import AS_OF_SQL, INDICATOR_PANEL_CTE, SLICE_CTE


def _round(x: str, digits: int) -> str:
    scale = f"{10 ** digits}.0"
    return f"(sign({x}) * floor(abs({x}) * {scale} + 0.5) / {scale})"


_ON_T = f"date = {AS_OF_SQL}"

BAND_EXPANSION_CANDIDATES_SQL = f"""
WITH {SLICE_CTE}
SELECT symbol, date, close, volume, ma20, std20, atr14, prev5, close_5, close_20, band_width
FROM ind
WHERE {_ON_T} AND band_rising AND ma20_rising AND volume > 0 AND prev5 IS NOT NULL AND volume > prev5
  AND close > 0 AND ma20 IS NOT NULL AND atr14 IS NOT NULL
"""

SCREEN_FUNNEL_SQL = f"""
WITH {SLICE_CTE}
SELECT count(*) AS total,
       count(*) FILTER (WHERE volume IS NULL) AS vol_null,
       count(*) FILTER (WHERE coalesce(volume > prev5, false)) AS vol_ok,
       count(*) FILTER (WHERE ma20_rising) AS ma_ok,
       count(*) FILTER (WHERE band_rising) AS band_ok,
       count(*) FILTER (WHERE coalesce(close > 0, false)) AS close_ok
FROM ind WHERE {_ON_T}
"""

_LIMIT = _round("close - 0.5 * atr14", 2)

ATR_LIMIT_PRICES_SQL = f"""
WITH {INDICATOR_PANEL_CTE}
SELECT symbol, close, atr14, {_round("atr14 / close", 4)} AS atr_pct,
       CASE WHEN {_LIMIT} <= 0 THEN {_round("0.99 * close", 2)} ELSE {_LIMIT} END AS planned_buy_price
FROM ind WHERE {_ON_T} AND atr14 IS NOT NULL AND close > 0
"""
