"""Loads that are stopped at any write, and what readers see meanwhile."""

from __future__ import annotations

import pytest

from cardlake.operators import checks, load
from cardlake.plans import loading
from cardlake.plans.warehouse import Warehouse
from cardlake.sources import releases
from cardlake.sources import tables as TB


def _small_folder(spark, root, target, customers: int) -> str:
    for table in loading.RAW_INPUTS:
        rows = spark.read.parquet(f"{root}/sf0.001/{table}.parquet")
        rows = rows.orderBy("SSN").limit(customers) if table == "raw_customer" else rows.limit(500)
        rows.coalesce(1).write.parquet(f"{target}/{table}.parquet")
    return str(target)


def test_readers_see_whole_loads_only(spark, root, tmp_path, monkeypatch):
    old, new = (_small_folder(spark, root, tmp_path / str(n), n) for n in (40, 110))
    target = str(tmp_path / "warehouse")
    first = sorted(loading.etl_run(spark, old, target).collect())
    rows = lambda w: [getattr(w, t).count() for t in loading.HEADERS]
    reader = Warehouse.from_tables(spark, target)
    before, write, stops = rows(reader), TB.write_once, 0

    def stop_after_one(df, folder, *options):
        """Let one new write pass, and stop the load before the next."""
        nonlocal wrote
        if TB.committed_attempt(spark, folder) is None:
            if wrote:
                raise InterruptedError
            wrote = True
        return write(df, folder, *options)

    with monkeypatch.context() as patched:
        patched.setattr(TB, "write_once", stop_after_one)
        while True:
            wrote = False
            try:
                second = sorted(loading.etl_run(spark, new, target).collect())
                break
            except InterruptedError:
                stops += 1
                assert releases.latest(spark, target).number == 1
                if stops % 6 == 0:
                    assert rows(Warehouse.from_tables(spark, target)) == before
    assert stops == 15  # after each write but the last
    assert first != second and rows(reader) == before
    after = rows(Warehouse.from_tables(spark, target))
    assert after == [next(r.loaded_rows for r in second if r.table_name == t) for t in loading.HEADERS] != before


def test_released_views_agree_with_whole_loads(spark, root, tmp_path):
    raw = f"{root}/sf0.001"
    seen = {(r.view, r.table_name): (r.release, r.rows, r.rejected) for r in
            loading.publish_warehouse(spark, raw).collect()}
    whole = {r.table_name: (2, r.loaded_rows, r.rejected_rows) for r in loading.etl_run(spark, raw, str(tmp_path)).collect()}
    for table in loading.HEADERS:
        assert seen["second", table] == whole[table]
        assert seen["first", table] == seen["stopped", table] == seen["pinned", table]
    assert seen["first", "customers"] != (1, *whole["customers"][1:])


def test_one_load_releases_at_a_time(spark, tmp_path, monkeypatch):
    releases.release(spark, str(tmp_path), {"t": "a"})
    monkeypatch.setattr(releases, "latest", lambda *_: None)  # as another load saw it before
    with pytest.raises(FileExistsError):
        releases.release(spark, str(tmp_path), {"t": "b"})


def test_a_load_parses_the_loan_pages_once(spark, root, tmp_path, monkeypatch):
    parse, parsed = load.loan_objects, []

    def counted(feed):
        parsed.append(feed)
        return parse(feed)

    monkeypatch.setattr(load, "loan_objects", counted)
    monkeypatch.setattr(checks, "loan_objects", counted)
    loading.write_load(Warehouse.from_raw(spark, f"{root}/sf0.001"), str(tmp_path))
    assert len(parsed) == 1
