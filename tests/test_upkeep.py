"""Jobs that keep the written warehouse in order: releasing held rows,
restating bills, catalog tables, compaction, masked copies and the report run."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cardlake.operators import load as L
from cardlake.operators import masking
from cardlake.plans import accounts, catalog, loading, reporting
from cardlake.plans.warehouse import Warehouse
from cardlake.session import work_dir
from cardlake.sources import tables as TB
from cardlake.sources.compaction import compact, data_files


@pytest.fixture
def target(spark) -> str:
    return f"{work_dir(spark)}/test-{uuid.uuid4().hex}"


def rows(df) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_release_survives_a_stop_and_adds_nothing_twice(spark, root, target, monkeypatch):
    w = Warehouse.from_raw(spark, f"{root}/sf0.001")
    few, more = (w.customers.where(f"ssn % 3 < {n}") for n in (1, 2))
    loading.load_with_quarantine(spark, w.raw("raw_credit"), few, w.branches, target)

    write_once = TB.write_once

    def stop_before_quarantine(df, folder, **options):
        if "quarantine" in folder:
            raise InterruptedError
        return write_once(df, folder, **options)

    with monkeypatch.context() as m:
        m.setattr(TB, "write_once", stop_before_quarantine)
        with pytest.raises(InterruptedError):
            loading.release_held(spark, more, w.branches, target)
    # All customers have arrived when the stopped run is repeated.
    for _ in range(3):
        loading.release_held(spark, w.customers, w.branches, target)
    assert rows(loading.read_batches(spark, f"{target}/transactions")) == rows(w.transactions)
    versions = list(TB.committed_folders(spark, f"{target}/quarantine", "batch").values())
    assert rows(spark.read.parquet(versions[-1])) == rows(w.transaction_load.quarantine)


def test_restated_statements_replace_the_issued_ones(spark, root, target):
    path = f"{root}/sf0.001"
    changed = accounts.restate_bills(spark, path, target_dir=target)
    assert 0 < changed.count() < changed.sparkSession.read.parquet(f"{target}/issued_statements/v=1").count()
    assert rows(accounts.current_statements(spark, target)) == rows(accounts.bill_all_cards(spark, path))


def test_late_begins_at_the_instant_of_billing(spark):
    cases = [(202012, "2021-01-05 23:59:59.999999Z", False), (202012, "2021-01-06 00:00:00Z", True),
             (202002, "2020-03-06 00:00:00Z", True), (202002, "2020-03-05 12:00:00Z", False)]
    df = spark.createDataFrame(cases, "year_month int, received string, late boolean").withColumn(
        "received_at", F.to_timestamp("received"))
    assert df.where(accounts.A.billed_late(5) != F.col("late")).isEmpty()


def test_catalog_tables_are_created_once(spark, root):
    database = f"test_{uuid.uuid4().hex}"
    first = rows(catalog.create_warehouse(spark, f"{root}/sf0.001", database))
    w = Warehouse.from_raw(spark, f"{root}/sf0.001")
    for name in catalog.TABLES:
        table = spark.table(f"{database}.{name}")
        assert table.dtypes == getattr(w, name).dtypes
        assert rows(table) == rows(getattr(w, name))
    # Other input changes nothing in tables that exist.
    assert rows(catalog.create_warehouse(spark, f"{root}/odd", database)) == first
    spark.sql(f"DROP TABLE {database}.loans")
    assert rows(catalog.create_warehouse(spark, f"{root}/sf0.001", database)) == first


def test_compaction_keeps_rows_and_settles(spark, target):
    database = f"test_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{target}'")
    table = f"{database}.numbers"
    spark.sql(f"CREATE TABLE {table} (value string, month int) USING parquet PARTITIONED BY (month)")
    for size, files in ((40_000, 3), (100, 8), (100, 1)):
        # A large month, a small one, and rows without a month; repeated and NULL values.
        made = spark.range(0, size, 1, files).select(
            F.when(F.col("id") % 5 > 0, F.sha2((F.col("id") % 9999).cast("string"), 256)).alias("value"), F.lit(1).alias("month"))
        made.unionByName(made.limit(50).withColumn("month", F.lit(2))).unionByName(
            made.limit(20).withColumn("month", F.lit(None).cast("int"))).write.insertInto(table)
    before = rows(spark.table(table))
    count = lambda: {r.month: r["count"] for r in data_files(spark.table(table), "month").groupBy("month").count().collect()}
    old, goal = count(), 200_000
    assert compact(spark, table, "month", target_bytes=goal) == 3
    new = count()
    assert rows(spark.table(table)) == before
    assert new[2] == new[None] == 1 and 1 < new[1] <= old[1]
    assert data_files(spark.table(table), "month").where(f"month = 1 AND bytes < {goal / 2}").count() <= 1
    assert compact(spark, table, "month", target_bytes=goal) == 0


def test_tokens_stand_for_their_originals(spark, root):
    w = Warehouse.from_raw(spark, f"{root}/sf0.001")

    def tokens(secret):
        return {r.transaction_id: r for r in masking.mask_transactions(w.transactions, w.customers, secret).collect()}

    masked, again, other = tokens("made-up secret"), tokens("made-up secret"), tokens("another")
    assert masked == again
    loaded = w.transactions.collect()
    assert len(masked) == len(loaded)
    for column, name in (("cust_ssn", "customer_token"), ("cust_cc_no", "card_token")):
        pairs = {(r[column], masked[r.transaction_id][name]) for r in loaded}
        assert len(pairs) == len({p[0] for p in pairs}) == len({p[1] for p in pairs})
        assert all((a is None) == (b is None) for a, b in pairs)
        assert not {b for _, b in pairs if b} & {r[name] for r in other.values()}
    states = {r.ssn: r.cust_state for r in w.customers.collect()}
    assert all(masked[r.transaction_id].cust_state == states.get(r.cust_ssn) for r in loaded)
    joined = {r.customer_token for r in masking.mask_customers(w.customers, "made-up secret").collect()}
    assert {r.customer_token for r in masked.values()} - {None} <= joined
    with pytest.raises(ValueError):
        masking.token(F.col("ssn"), "customer", "")


def test_report_run_holds_the_figures_of_each_report(spark, root):
    path = f"{root}/odd"
    run = reporting.report_run(spark, path).collect()
    assert len(run) == len({r[:4] for r in run})
    values = {r[:4]: r.value for r in run}
    for r in reporting.monthly_category_totals(spark, path).collect():
        assert values.pop(("monthly_category_totals", str(r.month), r.category, "total")) == (None if r.total is None else float(r.total))
    for r in reporting.top_customers(spark, path).collect():
        item = None if r.cust_ssn is None else str(r.cust_ssn)
        assert values.pop(("top_customers", item, None, "total")) == float(r.total)
    for r in reporting.married_male_outcomes(spark, path).collect():
        assert values.pop(("married_male_outcomes", r.status, None, "n")) == r.n
        assert values.pop(("married_male_outcomes", r.status, None, "pct")) == pytest.approx(r.pct)
    assert {k[0] for k in values} == {"transaction_type_summary", "top_states", "self_employed_share", "top_months",
                                      "top_branches", "approval_rates_long", "area_share_by_income"}


def test_tables_without_rows_can_be_read(spark, root, target):
    w = Warehouse.from_raw(spark, f"{root}/sf0.001")
    none = L.load_transactions(w.raw("raw_credit").limit(0), w.customers, w.branches).table
    TB.publish(none, target, "transactions", ["year_month"])
    assert Warehouse.from_tables(spark, target).transactions.dtypes == none.dtypes
