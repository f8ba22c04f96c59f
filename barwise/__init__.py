"""barwise: daily equity-bar analytics as composable Spark DataFrame jobs.

Every operator takes DataFrames (and plain parameters such as the as-of date T)
and returns a lazy DataFrame, so a whole market -- every symbol, every date and
every account -- is processed in one distributed plan.

Subpackages
-----------
functions   Column expressions: rounding, symbol parsing, labels, text parsing.
sources     Table readers and decoders for landed data (CSV rows, feature-store
            binaries, vendor rows) plus the merge helpers that keep keys unique.
operators   Building blocks: calendar, adjustment, indicators, MACD, candle
            patterns, screens, orders, positions, performance, retention.
plans       The named jobs (one per query) that wire operators over stored tables.
streaming   The restartable landed-file ingest built on Structured Streaming.
"""

DEFAULT_AS_OF = "2026-12-31"
INDEX_SYMBOL = "000001.SH"
