"""Cleansing rules on hand-made edge cases."""

from __future__ import annotations

import datetime as dt

from cardlake.functions import (
    canonical_type,
    day_key,
    digits_of_width,
    fill_zip,
    format_customer_phone,
    format_phone,
    guard_zip,
    pad_zip,
    parse_instant,
    parse_typed_date,
    real_date,
    street_address,
    title_case,
)


def one(spark, rows, schema, col):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(col).collect()]


def test_zip_rules(spark):
    rows = [(None,), (7501,), (123456,), (55044,)]
    assert one(spark, rows, "z bigint", guard_zip("z")) == ["99999", "99999", "99999", "55044"]
    assert one(spark, rows, "z bigint", fill_zip("z")) == ["99999", "7501", "123456", "55044"]
    assert one(spark, rows, "z bigint", pad_zip("z")) == ["99999", "07501", "99999", "55044"]


def test_phones(spark):
    rows = [("5551234567",), ("1234567",), (None,), ("555-123-4567",)]
    assert one(spark, rows, "p string", format_phone("p")) == [
        "(555)123-4567", "(123)456-7", None, "(555)-12-3-45"]
    rows = [(1234567,), (123456789012,), (None,)]
    assert one(spark, rows, "p bigint", format_customer_phone("p")) == [
        "(XXX)123-4567", "(123)456-7890", None]


def test_names_and_address(spark):
    rows = [("  mcDONALD o'neil anne-marie ",), ("\tJÓZEF ",), (None,)]
    assert one(spark, rows, "n string", title_case("n")) == [
        "Mcdonald O'neil Anne-marie", "\tjózef", None]
    rows = [(" Elm ", "12"), ("Elm", None), ("Elm", ""), (None, None)]
    assert one(spark, rows, "s string, a string", street_address("s", "a")) == [
        "Elm, 12", "Elm", "Elm, ", ""]


def test_day_keys(spark):
    rows = [(2018, 2, 4), (2018, 2, 31), (2018, None, 4), (2020, 2, 29)]
    keys = one(spark, rows, "y bigint, m bigint, d bigint", day_key("y", "m", "d"))
    assert keys == ["20180204", "20180231", None, "20200229"]
    dates = one(spark, [(k,) for k in keys], "k string", real_date("k"))
    assert dates == [dt.date(2018, 2, 4), None, None, dt.date(2020, 2, 29)]


def test_instant_with_offset(spark):
    got = one(spark, [("2018-04-18T16:51:47.000-04:00",)], "t string", parse_instant("t"))
    assert got == [dt.datetime(2018, 4, 18, 20, 51, 47)]


def test_canonical_type(spark):
    rows = [("GROCERY ",), ("grocery",), ("Grocery",), (None,)]
    assert one(spark, rows, "t string", canonical_type("t")) == ["Grocery"] * 3 + [None]


def test_typed_identifiers(spark):
    rows = [(" 01001 ",), ("-1234",), ("12 34",), ("1234",), ("0100a",), ("\t06103\n",)]
    assert one(spark, rows, "z string", digits_of_width("z", 5)) == [True, False, False, False, False, True]


def test_typed_dates(spark):
    rows = [("2021 02 29",), ("2020 02 29",), ("2021-03-01",), (" 2021\t03  01 ",), ("2021 3 01",)]
    assert one(spark, rows, "t string", parse_typed_date("t")) == [
        None, dt.date(2020, 2, 29), None, dt.date(2021, 3, 1), None]
