"""Physical plans: pushed filters, pruned partitions, no Python in the hot path."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from cardlake.operators import accounts as A
from cardlake.plans import accounts
from cardlake.plans.warehouse import Warehouse
from cardlake.schemas import RAW_CREDIT
from cardlake.sources.tables import publish


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_month_filter_prunes_partitions(spark, root):
    w = Warehouse.from_raw(spark, f"{root}/sf0.001")
    target = tempfile.mkdtemp(prefix="wh-")
    publish(w.transactions, target, "transactions", ["year_month"])
    written = Warehouse.from_tables(spark, target)
    plan = plan_of(A.monthly_bill(written.transactions, "4999000000000001", 2021, 3))
    partition_filters = plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
    pushed = plan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "= 202103)" in partition_filters
    assert "EqualTo(cust_cc_no,4999000000000001)" in pushed


def test_reports_stay_in_the_jvm(spark, root):
    w = Warehouse.from_raw(spark, f"{root}/sf0.001")
    for df in (w.transactions, A.bill_lines(w.transactions)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "PythonUDF" not in plan


def test_one_card_is_found_by_the_scan_with_its_conflicts(spark, root, tmp_path):
    """Made-up rows: id 2 came back with another card, so it is no one's."""
    for table in ("raw_branch", "raw_customer"):
        spark.read.parquet(f"{root}/sf0.001/{table}.parquet").write.parquet(f"{tmp_path}/{table}.parquet")
    came = dt.datetime(2021, 3, 2)
    rows = [(i, card, None, None, 2021, 3, 1, "Fuel", 5.0, came) for i, card in ((1, "A"), (1, "A"), (2, "A"), (2, "B"), (3, "B"))]
    spark.createDataFrame(rows, RAW_CREDIT).write.parquet(f"{tmp_path}/raw_credit.parquet")
    bill = accounts.monthly_bill(spark, str(tmp_path), "A", 2021, 3)
    assert [(r.category, float(r.amount)) for r in bill.collect()] == [("Fuel", 5.0)]
    narrowed = Warehouse.from_raw(spark, str(tmp_path)).narrowed(F.col("CREDIT_CARD_NO") == "A")
    assert sorted(r.TRANSACTION_ID for r in narrowed.raw("raw_credit").collect()) == [1, 1, 2, 2]
