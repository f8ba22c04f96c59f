"""Landed CSV rows, merges, the restartable stream and the feature-store decoder."""

import datetime as dt
import os
import struct
import tempfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barwise.operators.orders import upsert
from barwise.sources import landed

FEED_SCHEMA = ("tradedate string, symbol string, high string, low string, open string, close string, "
               "adjclose string, volume string, amount string, file_name string, line_no int, landed_at timestamp")
T0 = dt.datetime(2026, 12, 30, 9, 0)


def feed(spark, rows):
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_clean_then_last_arrival(spark):
    rows = [
        ("2026-12-30", "sh.600000", "10.5", "9.5", "10", "10.2", "20.4", "100", "1000", "eod_a.csv", 1, T0),
        # a later copy with no close must not hide the good row
        ("2026-12-30", "SH600000", "10.5", "9.5", "10", "", "20.4", "100", "1000", "fix_b.csv", 1,
         T0 + dt.timedelta(days=1)),
        ("2026-02-30", "600001.SH", "1", "1", "1", "1", "1", "1", "1", "eod_a.csv", 2, T0),
        ("2026-12-30", "600002.SH", "1", "0", "1", "1", "1", "--", "NaN", "eod_a.csv", 3, T0),
    ]
    got = {r["symbol"]: r for r in landed.last_arrival(landed.clean_csv_bars(feed(spark, rows))).collect()}
    assert set(got) == {"600000.SH", "600002.SH"}
    assert got["600000.SH"]["close"] == 10.2
    assert got["600002.SH"]["low"] == 0.0 and got["600002.SH"]["volume"] is None


def test_upsert_versus_insert_missing(spark):
    stored = spark.createDataFrame([("A", dt.date(2026, 1, 5), 10.0)], "symbol string, date date, close double")
    incoming = spark.createDataFrame([("A", dt.date(2026, 1, 5), 11.0)], "symbol string, date date, close double")
    assert upsert(stored, incoming, ["symbol", "date"]).first()["close"] == 11.0
    kept = stored.unionByName(incoming.join(stored, ["symbol", "date"], "left_anti"))
    assert kept.first()["close"] == 10.0


def _bar_rows(n_files=4):
    rows = []
    for f in range(n_files):
        day = dt.date(2026, 12, 21) + dt.timedelta(days=f)
        for s in range(3):
            rows.append((day.isoformat(), f"sh.60000{s}", "10.5", "9.5", "10", str(10 + f), str(20 + f), "100",
                         "1000", f"eod_{f}.csv", s + 1, T0 + dt.timedelta(hours=f)))
        # a correction of the first day, landed later
        rows.append(("2026-12-21", "sh.600000", "10.5", "9.5", "10", "99", "99", "1", "1", f"fix_{f}.csv", 1,
                     T0 + dt.timedelta(hours=f, minutes=30)))
    return rows


def _float32_file(start: int, values) -> bytes:
    return struct.pack("<f", float(start)) + np.asarray(values, dtype="<f4").tobytes()


def test_feature_store_round_trip(spark):
    calendar = spark.createDataFrame([(i, (dt.date(2026, 12, 1) + dt.timedelta(days=i)).isoformat()) for i in range(10)],
                                     "line_no int, day string")
    nan = float("nan")
    fields = {
        "open": [10, 11, nan, 12], "high": [10.5, 11.5, nan, 12.5], "low": [9.5, 10.5, nan, 11.5],
        "close": [10.2, 11.2, nan, 0.0], "adjclose": [20.4, 22.4, nan, 24.0], "volume": [100, 200, nan, 300],
        "amount": [1000, 2000, nan, 3000], "factor": [2, 2, 2, 2],
    }
    files = spark.createDataFrame(
        [(f"features/sh600000/{k}.day.bin", bytearray(_float32_file(3, v))) for k, v in fields.items()],
        "path string, content binary")
    decoded = landed.clean_feature_bars(landed.decode_feature_files(files, calendar)).orderBy("date").collect()
    # line 3 -> first value; the NaN day is absent; the zero close drops its row
    assert [r["date"] for r in decoded] == [dt.date(2026, 12, 4), dt.date(2026, 12, 5)]
    assert decoded[0]["symbol"] == "600000.SH" and decoded[1]["close"] == 11.2 and decoded[0]["volume"] == 100.0


def test_scan_landed_csv_files(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # made-up end-of-day file with a padded number, a junk close and a bad date
    with open(os.path.join(folder, "eod_20261231_0001.csv"), "w") as f:
        f.write("tradedate,symbol,high,low,open,close,adjclose,volume,amount\n")
        f.write("2026-12-31,sh.600000, 10.50,9.50,10.00,10.20,20.40,100,1000\n")
        f.write("2026-12-31,SZ000001,5,4,4.5,--,9,10,100\n")
        f.write("2026-13-01,600002.SH,1,1,1,1,1,1,1\n")
    rows = landed.scan_bar_csv(spark, folder)
    assert all(dict(rows.dtypes)[c] == "string" for c in landed.CSV_FIELDS)
    bars = landed.clean_csv_bars(rows).collect()
    assert [(b["symbol"], b["high"], b["close"]) for b in bars] == [("600000.SH", 10.5, 10.2)]


def test_many_landed_files_are_read_in_one_pass(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # made-up files, each in its own folder and with its own order of columns; one repeats its header
    for k in range(40):
        names = ["symbol", "tradedate", "open", "high", "low", "close"]
        names = names[k % 6:] + names[:k % 6]
        values = {"symbol": "600000.SH", "tradedate": f"2026-{1 + k // 20:02}-{1 + k % 20:02}", "open": k + 1, "high": k + 2, "low": k, "close": k + 1.5}
        os.mkdir(os.path.join(folder, f"day{k}"))
        with open(os.path.join(folder, f"day{k}", "eod.csv"), "w") as f:
            f.write("".join(f"{line}\n" for line in [",".join(names), ",".join(str(values[n]) for n in names), *[",".join(names)] * (k == 3)]))
    tasks = spark.conf.get(landed.LISTING_TASKS)
    rows = landed.scan_bar_csv(spark, folder)
    assert spark.conf.get(landed.LISTING_TASKS) == tasks
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Join" not in plan and "Exchange" not in plan
    found = sorted((float(r["low"]), float(r["adjclose"]), r["volume"]) for r in rows.collect())
    assert found == [(float(k), k + 1.5, "0") for k in range(40)]
