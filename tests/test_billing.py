"""Bills issued once from the stream, across stops at any write."""

from __future__ import annotations

import glob
import shutil

import duckdb
from pyspark.errors import StreamingQueryException

from cardlake.plans.warehouse import Warehouse
from cardlake.sources import tables as TB
from cardlake.streaming import billing, jobs
from compare import Rows, diff, rows_of_spark

EXPECTED = """
WITH dated AS (
  SELECT *, strptime(timeid, '%Y%m%d') AS day, date_trunc('month', day) + INTERVAL 1 MONTH + INTERVAL 5 DAY AS closing
  FROM loaded WHERE year_month IS NOT NULL AND cust_cc_no IS NOT NULL),
summed AS (
  SELECT cust_cc_no, year(day) AS year, month(day) AS month,
         CASE WHEN received_at < closing THEN closing ELSE date_trunc('day', received_at) + INTERVAL 1 DAY END AS issued_at,
         CASE WHEN received_at < closing THEN 'bill' ELSE 'correction' END AS kind, count(*) AS lines, sum(transaction_value) AS amount
  FROM dated GROUP BY ALL)
SELECT * FROM (SELECT *, sum(amount) OVER (PARTITION BY cust_cc_no, year, month ORDER BY issued_at) AS balance FROM summed)
WHERE issued_at <= $latest
"""


def test_bills_are_issued_once(spark, root, tmp_path, monkeypatch):
    w = Warehouse.from_raw(spark, f"{root}/sf0.001")
    raw, feed, out = w.raw("raw_credit"), tmp_path / "feed", str(tmp_path / "out")
    raw.repartitionByRange(3, "RECEIVED_AT").write.parquet(str(tmp_path / "staged"))
    feed.mkdir()
    run = lambda: billing.stream_issue_bills(spark, str(feed), w.customers, w.branches, out, files_per_batch=1)
    write, writes, issued = TB.write_once, 0, []

    def unsteady(df, folder, *options, **named):
        """Every third write is followed by a stop."""
        nonlocal writes
        fresh = TB.committed_attempt(spark, folder) is None
        path = write(df, folder, *options, **named)
        writes += fresh
        if fresh and writes % 3 == 0:
            raise InterruptedError
        return path

    monkeypatch.setattr(TB, "write_once", unsteady)
    for file in sorted(glob.glob(f"{tmp_path}/staged/part-*")):
        shutil.copy2(file, feed)
        while True:
            try:
                issued.append(set(run().collect()))
                break
            except StreamingQueryException:
                continue
    assert writes > 20 and issued[0] and issued[0] < issued[1] < issued[2]  # nothing changes later
    connection = duckdb.connect()
    connection.register("loaded", jobs.read_epochs(spark, f"{out}/transactions", jobs._TXN_SCHEMA).toPandas())
    got = rows_of_spark(run())
    want = Rows(connection.execute(EXPECTED, {"latest": raw.agg({"RECEIVED_AT": "max"}).first()[0]}).fetchall())
    assert len(got) == len(issued[2]) and got == want, diff(got, want)
