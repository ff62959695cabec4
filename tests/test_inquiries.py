"""Typed identifiers, dates and ranges in account inquiries."""

from __future__ import annotations

import datetime as dt

from cardlake.operators import inquiries as Q
from cardlake.schemas import INQUIRIES


def inquiries(spark):
    # Made-up inquiries with malformed identifiers and dates.
    rows = [
        (1, "zip_month", " 06103 ", None, None, "2021 03\t01", None, None),
        (2, "customer", None, "12-345-678", None, None, None, None),
        (3, "bill", None, None, "4999000000000001", "2021 02 29", None, None),
        (4, "range", None, None, "4999000000000001", "2020 06 01", "2020 06 01", None),
        (5, "range", None, None, "4999000000000001", "2020 06 01", "2021 03 31", None),
        (6, "range", None, None, "4999000000000001", None, "2021 03 31", None),
    ]
    return spark.createDataFrame(rows, INQUIRIES)


def test_ids(spark):
    got = {(r.inquiry_id, r.field): (r.valid, r.clean) for r in Q.validate_inquiry_ids(inquiries(spark)).collect()}
    assert got[(1, "zip_text")] == (True, "06103")
    assert got[(2, "ssn_text")] == (False, None)
    assert got[(3, "card_text")] == (True, "4999000000000001")


def test_dates(spark):
    got = {(r.inquiry_id, r.field): r.day for r in Q.parse_inquiry_dates(inquiries(spark)).collect()}
    assert got[(1, "start_text")] == dt.date(2021, 3, 1)
    assert got[(3, "start_text")] is None


def test_ranges(spark):
    got = {r.inquiry_id: (r.valid, r.reason) for r in Q.validate_inquiry_ranges(inquiries(spark)).collect()}
    assert got == {4: (False, "not_before"), 5: (True, None), 6: (False, "bad_date")}
