"""The rebuilt equity curve around the first session."""

import datetime as dt

import pytest

from barwise.operators import performance

DAYS = [dt.date(2026, 1, 5), dt.date(2026, 1, 6), dt.date(2026, 1, 7)]


@pytest.mark.parametrize("first", [DAYS[0], DAYS[0] - dt.timedelta(days=3)])
def test_trades_on_and_before_the_first_session_count(spark, first):
    bars = spark.createDataFrame([("A", d, 10.0 + k) for k, d in enumerate(DAYS)], "symbol string, date date, close double")
    accounts = spark.createDataFrame([(1, 1000.0)], "account_id long, init_capital double")
    trades = [(1, "A", 0, first, 10.0, 10, None), (1, "A", 0, DAYS[1], 11.0, 10, 1.0)]
    ledger = spark.createDataFrame(trades, "account_id long, symbol string, trade_type int, trade_date date, price double, shares long, fee double")
    found = performance.equity_curve(ledger, accounts, bars, DAYS[-1]).orderBy("date").collect()
    assert [tuple(r)[1:] for r in found] == [
        (DAYS[0], 900.0, 100.0, 1000.0), (DAYS[1], 789.0, 220.0, 1009.0), (DAYS[2], 789.0, 240.0, 1029.0),
    ]
