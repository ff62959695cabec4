"""Ids kept as bitmaps, and transactions arranged for their readers."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cardlake.operators import id_sets
from cardlake.operators import inquiries as Q
from cardlake.plans import accounts, catalog, loading
from cardlake.plans.warehouse import Warehouse
from cardlake.sources import arranging
from cardlake.sources import tables as TB


def test_id_sets_hold_exactly_their_ids(spark):
    held = [0, 1, 63, 64, -1, -64, -65, 5, 5, None, 2**63 - 1, -2**63, 10**15]
    ids = id_sets.id_set(spark.createDataFrame([(i,) for i in held], "id bigint"), "id")
    more = id_sets.id_set(spark.createDataFrame([(2,), (63,)], "id bigint"), "id")
    both = id_sets.union(ids.unionByName(more))
    asked = sorted({i + d for i in held if i is not None for d in (-1, 0, 1) if -2**63 <= i + d < 2**63})
    rows = spark.createDataFrame([(i, "x") for i in [*asked, None]], "id bigint, other string")
    known = {*held, 2} - {None}
    assert sorted(r.id for r in id_sets.within(rows, "id", both).collect()) == sorted(known)
    left = [r.id for r in id_sets.outside(rows, "id", both).collect()]
    assert None in left and {*left} == {*asked, None} - known and len(left) == len({*left})


def test_a_missing_record_of_loaded_ids_is_written_again(spark, root, tmp_path):
    w = Warehouse.from_raw(spark, f"{root}/sf0.001")
    # A batch without its record, as a run leaves it that stops between both.
    TB.write_once(w.transactions.where("transaction_id % 2 = 0"), f"{tmp_path}/batch=1", partition_by=["year_month"])
    loading.append_new_transactions(spark, w.raw("raw_credit"), w.customers, w.branches, str(tmp_path))
    ids = [r.transaction_id for r in loading.read_batches(spark, str(tmp_path)).select("transaction_id").collect()]
    assert sorted(ids) == sorted(r.transaction_id for r in w.transactions.select("transaction_id").collect())


def test_arranged_files_answer_questions_from_few_files(spark, root, tmp_path):
    folder, files = f"{root}/sf0.01", 64
    answers = accounts.arrange_transactions(spark, folder, files, str(tmp_path)).collect()
    w = Warehouse.from_raw(spark, folder)
    loaded, table = w.transactions, spark.read.parquet(f"{tmp_path}/transactions/v=1")
    columns = loaded.columns
    assert table.select(*columns).exceptAll(loaded).isEmpty() and loaded.exceptAll(table.select(*columns)).isEmpty()
    ranges = arranging.file_ranges(table).collect()
    assert len(ranges) == files and max(r.rows for r in ranges) < 2 * min(r.rows for r in ranges)

    rows = loaded.select("cust_cc_no", "timeid", "year_month", "transaction_value").collect()
    asked = {r.inquiry_id: r for r in Q.range_questions(w.raw("inquiries")).collect()}
    by_card, by_month = defaultdict(list), defaultdict(list)
    for r in rows:
        by_card[r.cust_cc_no].append(r)
        by_month[r.year_month].append(r)
    assert Counter(a.kind for a in answers) == {"range": len(asked), "month": len(by_month.keys() - {None})}
    read = defaultdict(list)
    for a in answers:
        if a.kind == "range":
            q = asked[a.question]
            hits = [r for r in by_card[q["_card"]] if r.timeid and q["_start"] <= r.timeid <= q["_end"]]
        else:
            hits = by_month[a.question]
        values = [r.transaction_value for r in hits if r.transaction_value is not None]
        assert (a.rows, a.total) == (len(hits), sum(values) if values else None)
        read[a.kind].append(a.files_read)
    assert all(sum(n) / len(n) <= 0.3 * files for n in read.values())


@pytest.mark.parametrize("files", [1, 7])
def test_arranging_takes_heavy_cards_odd_values_and_no_rows(spark, tmp_path, files):
    made_up = [(i, "4999" if i % 2 else (None, "x", "5000")[i % 3], None if i % 7 == 0 else "20210304") for i in range(700)]
    rows = spark.createDataFrame(made_up, "transaction_id bigint, cust_cc_no string, timeid string")
    assert sorted(arranging.arranged(rows, files).collect(), key=str) == sorted(rows.collect(), key=str)
    sizes = Counter(r[0] for r in arranging.arranged(rows, files).select(F.spark_partition_id()).collect())
    assert len(sizes) == files and max(sizes.values()) <= 2 * 700 / files
    assert arranging.arranged(rows.where("false"), files).count() == 0


def test_joins_leave_stored_transactions_in_place(spark, root):
    name = f"stored_{dt.datetime.now():%H%M%S%f}"
    spark.sql(f"CREATE DATABASE {name}")
    got = catalog.store_by_customer(spark, f"{root}/sf0.001", name, buckets=8, rows_per_part=50)
    w = Warehouse.from_raw(spark, f"{root}/sf0.001")
    want = (w.transactions.join(w.customers, F.col("cust_ssn") == F.col("ssn")).groupBy("ssn")
            .agg(F.count(F.lit(1)), F.sum("transaction_value").cast("decimal(20,2)"), F.max(F.when(F.col("year_month").isNotNull(), F.col("timeid")))))
    columns = ["ssn", "transactions", "total", "last_timeid"]
    assert sorted(map(tuple, got.select(*columns).collect())) == sorted(map(tuple, want.collect()))

    table = f"{name}.transactions_by_customer"
    assert not spark.table(f"{table}_parts").isEmpty()
    sizes = [r["count"] for r in spark.table(table).groupBy(F.col("_metadata.file_path")).count().collect()]
    assert max(sizes) < 3 * sum(sizes) / 8
    plan = got._jdf.queryExecution().executedPlan().toString()
    moved = plan[plan.index("SortMergeJoin"):plan.index("transactions_by_customer[")]
    assert "Exchange" not in moved


def test_range_questions_take_sums_by_card_and_day(spark, root):
    w = Warehouse.from_raw(spark, f"{root}/sf0.01")
    asked, counted = w.raw("inquiries"), [F.count(F.lit(1)).alias("rows"), F.sum("transaction_value").alias("total")]
    daily = w.transactions.groupBy("cust_cc_no", "timeid").agg(*counted)
    got = Q.answer_range_inquiries(asked, daily, ("rows", "total")).groupBy("inquiry_id").agg(F.sum("rows"), F.sum("total"))
    want = Q.answer_range_inquiries(asked, w.transactions).groupBy("inquiry_id").agg(*counted)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) != []
