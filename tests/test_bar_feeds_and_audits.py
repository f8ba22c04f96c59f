"""Hand-made cases for feeds read by header name, exact medians, store upgrades and the bar audits."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from barwise.operators import patterns
from barwise.plans import reports, screens, upgrade
from barwise.sources import landed
from conftest import sf_dir


@pytest.mark.parametrize("values", [[], [3.0], [1.0, 2.0], [1.0] * 5 + [2.0] * 5, [2.0] * 7 + [1.0, 9.0], [float(v) for v in range(101)]])
def test_median_is_exact(spark, tmp_path, values):
    rows = spark.createDataFrame([(v,) for v in values], "r double")
    found = reports.exact_median(rows, "r", str(tmp_path / "split")).first()
    assert tuple(found) == (len(values), statistics.median(values) if values else None)


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'amount,volume,adjclose,close,open,low,high,symbol,tradedate,note\n'
        '9,8,20,10,11,9,12,sh.600000,2026-01-05,"a ""b"",\nsecond line"\n'
    )
    (tmp_path / "b.csv").write_text("tradedate,symbol,high,low,open,close\n2026-01-06,600000.SH,12,9,11,10\n")
    (tmp_path / "c.csv").write_text("tradedate,symbol,high,low,open\n2026-01-07,600000.SH,12,9,11\n")
    bars = landed.clean_csv_bars(landed.scan_bar_csv(spark, str(tmp_path))).orderBy("date")
    found = [tuple(r) for r in bars.select("symbol", "date", "open", "high", "low", "close", "adjclose", "volume", "amount").collect()]
    assert found == [
        ("600000.SH", dt.date(2026, 1, 5), 11.0, 12.0, 9.0, 10.0, 20.0, 8.0, 9.0),
        ("600000.SH", dt.date(2026, 1, 6), 11.0, 12.0, 9.0, 10.0, 10.0, 0.0, 0.0),
    ]


def test_upgrade_leaves_a_current_store_alone(spark):
    stored = spark.read.parquet(sf_dir("sf0.001") + "/stock_prices.parquet")
    once = upgrade.upgrade_bars(stored)
    assert once.exceptAll(stored.select(*once.columns)).count() == 0


def test_forward_returns_match_a_plain_lookup(spark):
    data = sf_dir("sf0.001")
    bars = spark.read.parquet(f"{data}/stock_prices.parquet").collect()
    price = {(r["symbol"], r["tradedate"]): r["adjclose"] for r in bars}
    days = sorted({r["tradedate"] for r in bars})

    def forward(symbol, date, k):
        then = days.index(date) + k
        if then >= len(days):
            return None
        last = max(d for s, d in price if s == symbol and d <= days[then])
        start = max(d for s, d in price if s == symbol and d <= date)
        return pytest.approx(price[symbol, last] / price[symbol, start] - 1)

    found = screens.pick_forward_returns(spark, data).collect()
    assert found
    for r in found:
        assert (r["fwd_5d"], r["fwd_20d"]) == (forward(r["symbol"], r["date"], 5), forward(r["symbol"], r["date"], 20))
        assert r["index_5d"] == forward("000001.SH", r["date"], 5)


def test_reconciled_totals_match_a_plain_ledger(spark):
    data = sf_dir("sf0.001")

    def table(name):
        return spark.read.parquet(f"{data}/{name}.parquet").collect()

    closes = {}
    for r in sorted(table("stock_prices"), key=lambda r: r["tradedate"]):
        closes.setdefault(r["symbol"], []).append((r["tradedate"], round(r["close"], 2)))
    capital = {r["account_id"]: r["init_capital"] for r in table("broker_accounts")}
    fills = {r["fill_id"]: r for r in table("broker_fills")}.values()
    stored = {(r["account_id"], r["date"]): r["total_assets"] for r in table("broker_history")}
    found = reports.equity_curve_reconcile(spark, data).collect()
    sessions = {r["tradedate"] for r in table("stock_prices")}
    spans = {a: [d for b, d in stored if b == a] for a in capital}
    expected_rows = [(a, d) for a, days in spans.items() if days for d in sessions if min(days) <= d <= max(days)]
    assert sorted((r["account_id"], r["date"]) for r in found) == sorted(expected_rows)
    for r in found:
        cash, held = capital[r["account_id"]], {}
        for f in fills:
            if f["account_id"] == r["account_id"] and f["trade_date"] <= r["date"]:
                side = 1 if f["trade_type"] == 0 else -1
                cash -= side * f["price"] * f["shares"] + f["fee"]
                held[f["symbol"]] = held.get(f["symbol"], 0) + side * f["shares"]
        value = sum(n * next((c for d, c in reversed(closes.get(s, [])) if d <= r["date"]), 0) for s, n in held.items())
        assert (r["cash"], r["market_value"]) == (pytest.approx(cash, abs=0.006), pytest.approx(value, abs=0.006))
        own = stored.get((r["account_id"], r["date"]))
        expected = "missing" if own is None else "match" if abs(cash + value - own) < 0.005 else "differs"
        assert r["status"] == expected
