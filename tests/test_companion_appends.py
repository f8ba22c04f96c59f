"""Vendor bars are appended once, day by day, and stored rows are never written again."""

import tempfile

from barwise.plans import companion

from conftest import sf_dir


def test_daily_appends_add_up_to_one_late_append(spark):
    data = sf_dir("sf0.001")
    days, late = (tempfile.mkdtemp(prefix="companion-test-") for _ in range(2))
    stored = spark.read.parquet(f"{data}/daily_qfq.parquet")
    for day in ("2026-12-21", "2026-12-24", "2026-12-31", "2026-12-31"):
        qfq, hfq = companion.incremental_update(spark, data, day, days)
    once, once_hfq = companion.incremental_update(spark, data, "2026-12-31", late)
    assert sorted(qfq.collect()) == sorted(once.collect()) and sorted(hfq.collect()) == sorted(once_hfq.collect())
    added = spark.read.parquet(f"{days}/daily_qfq")
    assert added.count() == once.count() - stored.count() > 0
    assert added.join(stored, ["symbol", "date"], "left_semi").count() == 0
