"""Report labels: exit/entry reason bits, trade side and display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from barwise.functions.rounding import round_half_away

# Reason bit mask of the trade ledger, in ascending bit order: (bit, label).
REASON_LABELS = [
    (1, "ATR stop loss"),
    (2, "below MA20"),
    (4, "held 200 days"),
    (8, "below Bollinger middle"),
    (16, "bearish pattern"),
    (32, "MACD histogram fell"),
    (64, "ATR limit fill"),
]

REASON_STOP_LOSS = 1
REASON_BELOW_MA20 = 2
REASON_HELD_TOO_LONG = 4
REASON_BELOW_BAND_MIDDLE = 8
REASON_BEARISH_PATTERN = 16
REASON_MACD_FELL = 32
REASON_ENTRY_FILL = 64

TRADE_BUY = 0
TRADE_SELL = 1
STATUS_PENDING = 0
STATUS_FILLED = 1
STATUS_EXPIRED = 2


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_reasons(c) -> Column:
    """Labels of the set bits joined by ' / '; NULL or 0 gives ''. Bits above 64 are ignored."""
    x = _col(c)
    parts = [F.when((x.bitwiseAND(F.lit(bit))) != 0, F.lit(label)) for bit, label in REASON_LABELS]
    return F.when(x.isNull(), F.lit("")).otherwise(F.concat_ws(" / ", *parts))


def side_label(c) -> Column:
    """'buy' for trade type 0, 'sell' for anything else (NULL included)."""
    x = _col(c)
    return F.when(x == TRADE_BUY, F.lit("buy")).otherwise(F.lit("sell"))


def signed_percent_text(c) -> Column:
    """'+3.2%' / '+0.0%' / '-1.5%'; '' for NULL. One decimal; a negative value keeps its '-'."""
    x = _col(c)
    body = F.format_string("%.1f%%", x + F.lit(0.0))  # adding 0.0 turns a stored -0.0 into 0.0
    return F.when(x.isNull(), F.lit("")).when(x >= 0, F.concat(F.lit("+"), body)).otherwise(body)


def money_text(c) -> Column:
    """Exactly two decimals, half away from zero, no thousands separator."""
    return F.format_string("%.2f", round_half_away(_col(c), 2) + F.lit(0.0))
