"""Customer edits: rejection reasons, last edit wins, update times, history."""

from __future__ import annotations

import datetime as dt

from cardlake.operators import edits as E

CUST_SCHEMA = ("ssn int, first_name string, middle_name string, last_name string, credit_card_no string, "
               "full_street_address string, cust_city string, cust_state string, cust_country string, "
               "cust_zip string, cust_phone string, cust_email string, last_updated timestamp")
EDIT_SCHEMA = "edit_id bigint, ssn bigint, column_name string, new_value string, edited_at timestamp"
T0 = dt.datetime(2020, 1, 1)


def at(day, hour=0):
    return dt.datetime(2022, 1, day, hour)


def customers(spark):
    # Made-up customers for the test.
    rows = [(100000001, "Ann", None, "Lee", "4000000000000001", "Elm, 1", "A", "NY", "US", "10001",
             "(XXX)123-4567", "ann@example.com", T0),
            (100000002, "Bo", "x", "Ng", "4000000000000002", "Oak", "B", "CA", "US", "90001",
             None, "bo@example.com", T0)]
    return spark.createDataFrame(rows, CUST_SCHEMA)


def edits(spark):
    rows = [
        (1, 100000001, "CUST_CITY", " Boston ", at(1)),
        (2, 100000001, "CUST_CITY", "Salem", at(2)),          # later edit wins
        (3, 100000002, "CUST_STATE", "CA", at(1)),            # same value: no change
        (4, 100000001, "NICKNAME", "A", at(1)),               # not editable
        (5, 999999999, "CUST_CITY", "X", at(1)),              # unknown customer
        (6, 100000002, "CUST_CITY", None, at(1)),             # null value
        (7, 100000002, "CUST_ZIP", "12345678901", at(1)),     # too long (10)
        (8, 100000002, "FIRST_NAME", "Bob", at(3)),           # tied pair, different values
        (9, 100000002, "FIRST_NAME", "Rob", at(3)),
        (10, 100000001, "LAST_NAME", "Li", at(4)),
        (11, 100000001, "LAST_NAME", "Lo", at(4)),            # same instant: larger id last? tied
    ]
    return spark.createDataFrame(rows, EDIT_SCHEMA)


def test_rejections(spark):
    got = {r.edit_id: r.reason for r in E.rejected_customer_edits(edits(spark), customers(spark)).collect()}
    assert got == {4: "not_editable", 5: "unknown_customer", 6: "null_value", 7: "too_long",
                   8: "tied", 9: "tied", 10: "tied", 11: "tied"}


def test_apply_last_wins_and_stamps_changed_rows_only(spark):
    as_of = dt.datetime(2022, 7, 1)
    out = {r.ssn: r for r in E.apply_customer_edits(customers(spark), edits(spark), as_of).collect()}
    assert out[100000001].cust_city == "Salem"
    assert out[100000001].last_updated == as_of
    assert out[100000002].cust_state == "CA"
    assert out[100000002].last_updated == T0
    assert len(out) == 2


def test_apply_is_idempotent(spark):
    as_of = dt.datetime(2022, 7, 1)
    once = E.apply_customer_edits(customers(spark), edits(spark), as_of)
    twice = E.apply_customer_edits(once, edits(spark), dt.datetime(2023, 1, 1))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_history_versions(spark):
    h = E.customer_history_scd2(customers(spark), edits(spark)).orderBy("ssn", "version").collect()
    ann = [r for r in h if r.ssn == 100000001]
    assert [r.version for r in ann] == [1, 2, 3]
    assert [r.cust_city for r in ann] == ["A", "Boston", "Salem"]
    assert ann[0].valid_to == at(1) and ann[1].valid_to == at(2) and ann[2].valid_to is None
    assert [r.is_current for r in ann] == [False, False, True]
    bo = [r for r in h if r.ssn == 100000002]
    assert len(bo) == 1 and bo[0].middle_name == "x"


def test_history_merge_on_rerun(spark):
    fresh = E.customer_history_scd2(customers(spark), edits(spark))
    again = E.merge_history(fresh, fresh)
    assert sorted(again.collect()) == sorted(fresh.collect())
    first_only = fresh.where("version = 1").drop("version", "valid_to", "is_current")
    partial = E.merge_history(first_only.selectExpr("ssn", "1 AS version", "valid_from",
                                                    "CAST(NULL AS TIMESTAMP) AS valid_to",
                                                    "true AS is_current", *E.CUSTOMER_FIELDS), fresh)
    assert sorted(partial.collect()) == sorted(fresh.collect())


def test_history_merge_keeps_rows_without_update_time(spark):
    rows = [r for r in customers(spark).collect()]
    undated = spark.createDataFrame([tuple(r)[:-1] + (None,) for r in rows], CUST_SCHEMA)
    fresh = E.customer_history_scd2(undated, edits(spark))
    merged = E.merge_history(fresh, fresh)
    assert sorted(merged.collect(), key=str) == sorted(fresh.collect(), key=str)
    assert merged.where("version = 1 AND valid_from IS NULL").count() == 2
