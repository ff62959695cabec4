"""Extracts, the whole load, and the restartable append."""

from __future__ import annotations

import glob
import os
import tempfile

from cardlake.plans import loading
from cardlake.plans.warehouse import Warehouse
from cardlake.sources.csv_export import export_csv, read_csv_text


def test_csv_quoting_round_trip(spark):
    # Made-up values with commas, quotes, line breaks, blanks and NULLs.
    rows = [("1", 'say "hi"', "a,b"), ("2", "", None), ("3", "  x\t", "line\nbreak"), ("4", "ñandú", "ok")]
    df = spark.createDataFrame(rows, "ID string, A string, B string")
    out = tempfile.mkdtemp(prefix="csv-")
    folder = export_csv(df, out, ["ID", "A", "B"])
    text = "".join(open(f, encoding="utf-8").read() for f in sorted(glob.glob(f"{folder}/part-*.csv")))
    assert '"say ""hi"""' in text and '"a,b"' in text and '2,"",\n' in text
    assert all(open(f, encoding="utf-8").readline() == "ID,A,B\n" for f in glob.glob(f"{folder}/part-*.csv"))
    back = {r.ID: (r.A, r.B) for r in read_csv_text(spark, out, ["ID", "A", "B"]).collect()}
    assert back == {r[0]: (r[1], r[2]) for r in rows}
    export_csv(df.where("ID = '1'"), out, ["ID", "A", "B"])
    assert [r.ID for r in read_csv_text(spark, out, ["ID", "A", "B"]).collect()] == ["1"]
    # Any reader of the folder finds the newest rows alone.
    assert [r.ID for r in spark.read.option("header", True).csv(f"{out}/current").collect()] == ["1"]


def test_transaction_extract_money_text(spark, root):
    path = f"{root}/sf0.001"
    back = loading.export_transaction_csv(spark, path).collect()
    assert len(back) == Warehouse.from_raw(spark, path).transactions.count()
    vals = [r.TRANSACTION_VALUE for r in back if r.TRANSACTION_VALUE is not None]
    assert all(v.split(".")[1].isdigit() and len(v.split(".")[1]) == 2 for v in vals)


def test_etl_counts_and_rerun(spark, root):
    path = f"{root}/sf0.001"
    target = tempfile.mkdtemp(prefix="wh-")
    first = {r.table_name: r for r in loading.etl_run(spark, path, target).collect()}
    w = Warehouse.from_raw(spark, path)
    assert first["transactions"].loaded_rows == w.transactions.count()
    assert first["customers"].loaded_rows == w.customers.count()
    assert first["loans"].loaded_rows == w.loans.count()
    for r in first.values():
        assert r.collapsed_rows == r.read_rows - r.loaded_rows - r.rejected_rows >= 0
    before = sorted(glob.glob(f"{target}/**", recursive=True))
    second = {r.table_name: r for r in loading.etl_run(spark, path, target).collect()}
    assert second == first
    assert sorted(glob.glob(f"{target}/**", recursive=True)) == before
    assert os.path.isdir(f"{target}/extracts/transactions")


def test_restartable_append(spark, root):
    path = f"{root}/sf0.001"
    w = Warehouse.from_raw(spark, path)
    table = tempfile.mkdtemp(prefix="append-")
    after_two = loading.rerun_skip_existing(spark, path, table_dir=table)
    rows = sorted(after_two.collect())
    ids = [r.transaction_id for r in rows]
    assert len(ids) == len(set(ids))
    loading.append_new_transactions(spark, w.raw("raw_credit"), w.customers, w.branches, table)
    assert sorted(loading.read_batches(spark, table).select(*after_two.columns).collect()) == rows
