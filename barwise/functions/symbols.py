"""Symbol spelling, canonical form and listing board.

Feeds spell one stock as ``600000.SH``, ``SH600000``, ``sh.600000``,
``600000.sh`` or ``sh600000``.  The market (sh, sz or bj in any case) is found
left of the first dot, else right of it, else as a two-letter prefix; the
canonical form is ``CODE.MARKET`` in upper case.  Anything without a market is
kept as its trimmed upper-cased text, and an empty value is missing (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MARKETS = ["sh", "sz", "bj"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_symbol(c) -> Column:
    """Struct ``(market, code)``; market is lower-case or '' when unknown."""
    raw = F.trim(_col(c))
    dot = F.instr(raw, ".")
    has_dot = dot > 0
    left = F.substring_index(raw, ".", 1)
    right = raw.substr(dot + F.lit(1), F.length(raw))
    upper = F.upper(raw)
    prefix = F.lower(upper.substr(1, 2))
    market = (
        F.when(has_dot & F.lower(left).isin(MARKETS), F.lower(left))
        .when(has_dot & F.lower(right).isin(MARKETS), F.lower(right))
        .when(prefix.isin(MARKETS), prefix)
        .otherwise(F.lit(""))
    )
    code = (
        F.when(has_dot & F.lower(left).isin(MARKETS), right)
        .when(has_dot & F.lower(right).isin(MARKETS), left)
        .when(prefix.isin(MARKETS), upper.substr(F.lit(3), F.length(upper)))
        .otherwise(raw)
    )
    return F.struct(market.alias("market"), code.alias("code"))


def canonical_symbol(c) -> Column:
    """``CODE.MARKET`` upper-cased; unknown market gives the trimmed upper text; '' gives NULL."""
    raw = F.trim(_col(c))
    parts = split_symbol(raw)
    canon = F.when(
        parts["market"] != "", F.upper(F.concat(parts["code"], F.lit("."), parts["market"]))
    ).otherwise(F.upper(raw))
    return F.when(F.length(raw) > 0, canon)


def normalize_feed_symbol(c) -> Column:
    """Feature-store instrument name to canonical symbol.

    Upper-case; a name with no dot made of two letters then six or more digits
    gets a dot after the letters (``SH600000`` -> ``SH.600000``); then canonical.
    """
    raw = F.upper(F.trim(_col(c)))
    dotted = F.when(
        ~raw.contains(".") & raw.rlike("^[A-Z]{2}[0-9]{6,}$"),
        F.concat(raw.substr(1, 2), F.lit("."), raw.substr(F.lit(3), F.length(raw))),
    ).otherwise(raw)
    return canonical_symbol(dotted)


def listing_board(c) -> Column:
    """Listing board of a symbol from its market and code prefix.

    sh: 688 is STAR, else SH main; sz: 300 is ChiNext, 002 is SME, else SZ main
    (301 stays SZ main); bj, or a 920 code with no market, is Beijing.
    """
    parts = split_symbol(c)
    m, code = parts["market"], parts["code"]
    return (
        F.when((m == "sh") & code.startswith("688"), F.lit("STAR"))
        .when(m == "sh", F.lit("SH main"))
        .when((m == "sz") & code.startswith("300"), F.lit("ChiNext"))
        .when((m == "sz") & code.startswith("002"), F.lit("SME"))
        .when(m == "sz", F.lit("SZ main"))
        .when((m == "bj") | ((m == "") & code.startswith("920")), F.lit("Beijing"))
        .otherwise(F.lit("unknown"))
    )


def is_growth_board(symbol_col) -> Column:
    """ChiNext and STAR codes (prefixes 300, 301 and 688), excluded by the screen option."""
    s = _col(symbol_col)
    return s.startswith("300") | s.startswith("301") | s.startswith("688")
