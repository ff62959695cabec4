"""Loan pages: parsing, case-insensitive keys, errors, repeats and reports."""

from __future__ import annotations

import json

from cardlake.operators import load as L
from cardlake.operators import loan_reports as LR

FEED = "fetch_id bigint, url string, fetched_at timestamp, http_status int, body string"


def app(i, status="Y", case=str.upper, **over):
    rec = {"APPLICATION_ID": f"AP{i:010d}", "APPLICATION_STATUS": status, "CREDIT_HISTORY": 1,
           "DEPENDENTS": "0", "EDUCATION": "Graduate", "GENDER": "Male", "INCOME": "low",
           "MARRIED": "Yes", "PROPERTY_AREA": "Urban", "SELF_EMPLOYED": "No"}
    rec.update(over)
    return {case(k): v for k, v in rec.items()}


def feed(spark):
    # Made-up fetches: upper, title and lower keys, a failure, a truncated
    # body, a repeated page and a conflicting id.
    pages = [
        (1, "u1", 200, json.dumps([app(1), app(2, "N", CREDIT_HISTORY="0")])),
        (2, "u2", 200, json.dumps([app(3, case=str.title, GENDER="MALE"), app(4, case=str.lower)])),
        (3, "u3", 503, '{"error": "service unavailable"}'),
        (4, "u3", 200, json.dumps([app(5, CREDIT_HISTORY=None)])[:-5]),
        (5, "u3", 200, json.dumps([app(5, CREDIT_HISTORY="x")])),
        (6, "u1", 200, json.dumps([app(1), app(2, "N", CREDIT_HISTORY="0")])),
        (7, "u4", 200, json.dumps([app(6, "Y"), app(6, "N")])),
        (8, "u5", 200, json.dumps([{"GENDER": "Male"}, 3])),
    ]
    return spark.createDataFrame([(f, u, None, s, b) for f, u, s, b in pages], FEED)


def test_errors(spark):
    got = {r.fetch_id: r.reason for r in L.loan_feed_errors(feed(spark)).collect()}
    assert got == {3: "http_status", 4: "invalid_json", 8: "invalid_json"}


def test_load(spark):
    res = L.load_loans(feed(spark))
    rows = {r.application_id: r for r in res.table.collect()}
    assert sorted(rows) == [f"AP{i:010d}" for i in (1, 2, 3, 4, 5)]
    assert rows["AP0000000002"].credit_history == 0
    assert rows["AP0000000005"].credit_history is None
    assert rows["AP0000000003"].gender == "MALE"
    assert {r.reason for r in res.quarantine.collect()} == {"conflicting_key"}


def test_reports(spark):
    loans = L.load_loans(feed(spark)).table
    mm = {r.status: (r.n, r.pct) for r in LR.married_male_outcomes(loans).collect()}
    assert mm["Approved"][0] == 4 and mm["Denied"][0] == 1
    assert abs(sum(p for _, p in mm.values()) - 100) < 1e-9
    inc = LR.approval_by_income(loans).collect()
    assert inc[0].total == 5 and abs(inc[0].approved_pct - 80.0) < 1e-9
    cross = LR.area_income_crosstab(loans).collect()
    assert [(r.property_area, r.low, r.medium, r.high) for r in cross] == [("Urban", 5, 0, 0)]
    shares = {(r.income_group, r.property_area): r.pct for r in LR.area_share_by_income(loans).collect()}
    assert shares[("Low", "Urban")] == 100.0 and shares[("High", "Urban")] is None
    cube = LR.loan_outcome_cube(loans).where("all_gender AND all_married AND all_education").collect()
    assert cube[0].applications == 5 and cube[0].approved == 4
