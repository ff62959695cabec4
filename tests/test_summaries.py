"""Statistics of day ranges from stored summaries, against exact figures."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardlake.operators import inquiries, summaries
from cardlake.operators.load import with_category
from cardlake.plans import accounts
from cardlake.plans.warehouse import Warehouse
from cardlake.streaming.upserts import part_folders, read_parts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ranges_are_answered_within_the_stated_error(spark, root, folder):
    w = Warehouse.from_raw(spark, f"{root}/{folder}")
    ranges = inquiries.validate_inquiry_ranges(w.raw("inquiries")).where("valid")
    rows = with_category(w.transactions).where("day IS NOT NULL")
    exact = {(r.inquiry_id, r.category): r for r in rows.join(ranges, F.col("day").between(F.col("start_day"), F.col("end_day")))
             .groupBy("inquiry_id", "category").agg(
                 F.count(F.lit(1)).alias("n"), F.sum("transaction_value").alias("total"), F.count_distinct("cust_cc_no").alias("cards"),
                 F.sort_array(F.collect_list("transaction_value")).alias("values")).collect()}
    got = {(r.inquiry_id, r.category): r for r in accounts.answer_range_statistics(spark, f"{root}/{folder}").collect()}
    assert set(got) == set(exact) and len(got) > 100
    far = 0
    for key, want in exact.items():
        found, n = got[key], len(want["values"])
        assert (found.transactions, found.total) == (want.n, want.total)
        off = abs(found.distinct_cards - want.cards)
        assert off <= math.ceil(0.1 * want.cards)
        far += off > math.ceil(0.05 * want.cards)
        middle, slack = math.ceil(n / 2), math.ceil(0.02 * n)
        if n:
            assert want["values"][max(1, middle - slack) - 1] <= round(found.median, 2) <= want["values"][min(n, middle + slack) - 1]
        else:
            assert found.median is None
    assert far <= 0.01 * len(exact)


def test_a_load_changes_only_its_months(spark, root, tmp_path):
    rows = Warehouse.from_raw(spark, f"{root}/sf0.001").transactions
    target, new = str(tmp_path), "year_month = 202003 AND transaction_id % 2 = 0"
    accounts.add_to_summaries(rows.where(f"NOT coalesce({new}, false)"), target, 1)
    before = part_folders(spark, target)
    for _ in range(2):
        accounts.add_to_summaries(rows.where(new), target, 2)
    after = part_folders(spark, target)
    assert {month for month in after if after[month] != before.get(month)} == {202003}
    count = lambda table: sorted(table.select("day", "category", "transactions", "total").collect(), key=str)
    assert count(read_parts(spark, target, summaries.SCHEMA)) == count(summaries.daily_summaries(rows))


def test_ranges_without_data(spark):
    ranges = spark.sql("SELECT 1L AS inquiry_id, date'2020-01-01' AS start_day, date'2020-02-01' AS end_day")
    assert summaries.range_statistics(ranges, spark.createDataFrame([], summaries.SCHEMA)).count() == 0


def test_spans_are_divided_among_tasks(spark, root, monkeypatch):
    w = Warehouse.from_raw(spark, f"{root}/sf0.001")
    stored = summaries.daily_summaries(w.transactions).localCheckpoint()
    ranges = spark.range(40).selectExpr("id AS inquiry_id", "date_add(date'2019-01-20', CAST(id % 20 AS INT)) AS start_day",
                                        "date_add(date'2019-01-25', CAST(id % 20 * 11 AS INT)) AS end_day")
    monkeypatch.setattr(summaries, "SPANS_PER_TASK", 3)
    got = summaries.range_statistics(ranges, stored).select("inquiry_id", "category", "transactions", "total").collect()
    want = (ranges.join(stored, F.col("day").between(F.col("start_day"), F.col("end_day"))).groupBy("inquiry_id", "category")
            .agg(F.sum("transactions"), F.sum("total")).collect())
    assert sorted(map(tuple, got), key=str) == sorted(map(tuple, want), key=str) != []
