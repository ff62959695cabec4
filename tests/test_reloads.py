"""Loads that follow their input, and pages and times at the edges; all rows
are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from cardlake.operators import checks, load
from cardlake.plans import accounts, loading
from cardlake.schemas import RAW_CREDIT


def _page(spark, *bodies):
    return spark.createDataFrame([(i, "u", dt.datetime(2022, 1, 1), 200, b) for i, b in enumerate(bodies)],
                                 "fetch_id bigint, url string, fetched_at timestamp, http_status int, body string")


def test_pages_load_whole_or_are_reported(spark):
    good = '{"APPLICATION_ID": "AP%d", "CREDIT_HISTORY": %s}'
    pages = _page(spark, "\n[" + good % (1, "1") + "]\n ", f"[{good % (2, '1')}] [{good % (3, '1')}]", f"[{good % (4, '1')}, null]",
                  f"[{good % (5, '1')}, {{", f"[{good % (6, '1.0')}, {good % (7, '-1')}, {good % (8, '"1"')}, "
                  f"{good % (9, '"1.0"')}, {good % (10, '"-1"')}]", "[]", "[1]")
    assert {r.application_id: r.credit_history for r in load.load_loans(pages).table.collect()} == {"AP1": 1, "AP6": 1, "AP7": -1, "AP8": 1,
                                                                                               "AP9": None, "AP10": None}
    assert sorted(r.fetch_id for r in load.loan_feed_errors(pages).collect()) == [1, 2, 3, 6]


def test_new_files_are_read_and_counts_follow_the_tables(spark, root, tmp_path):
    folders = {n: tmp_path / n for n in "ab"}
    for n, folder in folders.items():
        for table in loading.RAW_INPUTS:
            rows = spark.read.parquet(f"{root}/sf0.001/{table}.parquet")
            (rows.limit(50) if n == "a" and table == "raw_customer" else rows).coalesce(1).write.parquet(f"{folder}/{table}.parquet")
    a, b = (str(folders[n]) for n in "ab")
    target = str(tmp_path / "warehouse")
    loaded = lambda d: {r.table_name: r.loaded_rows for r in loading.etl_run(spark, d, target).collect()}
    first, second = loaded(a), loaded(b)
    assert first != second and loaded(b) == second and loaded(a) == first
    before = loading.load_customers(spark, a).count()
    spark.read.parquet(f"{b}/raw_customer.parquet").write.mode("append").parquet(f"{a}/raw_customer.parquet")
    assert loading.load_customers(spark, a).count() > before


def test_statements_lie_in_month_folders(spark, root, tmp_path):
    accounts.bill_all_cards(spark, f"{root}/sf0.001", str(tmp_path))
    assert list(tmp_path.glob("statements/v=1/year=2020/month=3/*.parquet"))


def test_unknown_large_ssn_is_held_back(spark, root, tmp_path):
    for table in ("raw_branch", "raw_customer"):
        spark.read.parquet(f"{root}/sf0.001/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    row = (1, "4999000000000001", 99_999_999_999, None, 2021, 3, 1, "Fuel", 1.0, dt.datetime(2021, 3, 1, 9))
    spark.createDataFrame([row], RAW_CREDIT).write.parquet(f"{tmp_path}/raw_credit.parquet")
    assert [r.reason for r in loading.transaction_quarantine(spark, str(tmp_path)).collect()] == [load.ORPHAN_CUSTOMER]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_lateness_counts_from_the_utc_day(spark, zone):
    zone_before = spark.conf.get("spark.sql.session.timeZone")
    rows = spark.sql("SELECT 1L AS transaction_id, '20210301' AS timeid, timestamp'2021-03-03 00:00:00.5Z' AS received_at "
                     "UNION ALL SELECT 2L, '20210301', timestamp'2021-03-03 00:00:00Z'")
    try:
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert [(r.transaction_id, r.delay_days) for r in checks.late_arrivals(rows).collect()] == [(1, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone_before)
