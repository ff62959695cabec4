"""Linked pages fetched with failures and stops, fields nobody announced, and
cards in force on a day; pages are made up for the tests."""

from __future__ import annotations

import json
from functools import partial

import pytest

from cardlake.plans import loading
from cardlake.plans.sql import reference_sql
from cardlake.sources import crawl, fields
from compare import diff, duck, rows_of_duck, rows_of_spark


def _page(n, following) -> str:
    return json.dumps({"items": [{"id": i} for i in range(n)], "next": following})


ANSWERS = [  # url, status, body; in the order in which they are given
    ("a", 503, ""), ("a", 200, _page(2, "b")), ("b", 200, _page(1, "c")[:-4]), ("b", 429, None), ("b", 500, "x"), ("b", 200, _page(1, "z")),
    ("d", 200, _page(0, "e")), ("e", 200, _page(3, "d")), ("f", 200, '{"items": [1]}'), ("f", 200, _page(1, 7)),
    ("g", 200, _page(1, "missing")), ("h", 200, "[]"), ("h", 404, _page(1, None))]
FOUND = {"a": (2, 2, "b"), "b": (3, None, None), "d": (1, 0, "e"), "e": (1, 3, "d"), "f": (2, 1, None), "g": (1, 1, "missing"),
         "missing": (3, None, None), "h": (3, None, None)}


@pytest.fixture(scope="module")
def recorded(spark):
    return spark.createDataFrame([(i, *a) for i, a in enumerate(ANSWERS)], "response_id bigint, url string, http_status int, body string")


def _results(pages) -> dict:
    return {r.url: (r.requests, None if r.objects is None else len(r.objects), r.next_url) for r in pages.collect()}


@pytest.mark.parametrize("batch_pages", [1, 100])
def test_stopped_crawl_requests_no_finished_page_again(spark, recorded, tmp_path, batch_pages):
    answer, asked, calls = crawl.from_record(recorded, "items"), [], 0

    def unsteady(urls):
        nonlocal calls
        calls += 1
        if calls % 2:
            raise ConnectionError
        asked.extend(r.url for r in urls.collect())
        return answer(urls)

    start = spark.createDataFrame([(u,) for u in ("a", "d", "d", "f", "g", "h", None)], "url string")
    run = partial(crawl.crawl, spark, start, unsteady, "items", str(tmp_path), batch_pages)
    for _ in range(60):
        try:
            pages = run()
            break
        except ConnectionError:
            continue
    assert _results(pages) == FOUND
    assert sorted(asked) == sorted(FOUND)
    assert _results(crawl.crawl(spark, start, answer, "items", str(tmp_path), batch_pages)) == FOUND


def test_pages_are_fetched_and_failures_reported(spark, tmp_path):
    files = {name: f"file://{tmp_path}/{name}.json" for name in "xyz"}
    (tmp_path / "x.json").write_text(_page(2, files["y"]))
    (tmp_path / "y.json").write_text(_page(1, files["z"]))
    start = spark.createDataFrame([(files["x"],)], "url string")
    fetch = crawl.over_http("items", requests=2, pause=0.01)
    got = _results(crawl.crawl(spark, start, fetch, "items", str(tmp_path / "out")))
    assert got == {files["x"]: (1, 2, files["y"]), files["y"]: (1, 1, files["z"]), files["z"]: (2, None, None)}
    assert crawl.crawl(spark, start.limit(0), fetch, "items", str(tmp_path / "none")).count() == 0


def test_fields_keep_their_names_and_types(spark):
    bodies = ['[{"a": 1, "A": "1", "n.m": null, "": [1]}, {"a": 2.5, "o": {"inner": 1}, "b": true}, {}]', " [] ", "[1]", "[null]", "{}",
              '[{"a": 1}] []', '[{"a": 1}', "", None, "null"]
    objects = (spark.createDataFrame([(b,) for b in bodies], "body string").selectExpr(f"{fields.parsed('body')} AS value")
               .selectExpr("'s' AS s", f"explode({fields.objects_in('value')}) AS object"))
    assert objects.count() == 3
    assert {(r.field, r.type, r.objects) for r in fields.field_types(objects, ["s"]).collect()} == {
        ("a", "number", 2), ("A", "string", 1), ("n.m", "null", 1), ("", "array", 1), ("o", "object", 1), ("b", "boolean", 1)}


def test_heavy_customers_are_divided_by_month(spark, root):
    path = f"{root}/odd"
    got = rows_of_spark(loading.card_mismatch_as_of(spark, path, min_share=1e-4, rows_per_task=20))
    want = rows_of_duck(duck(path), reference_sql("card_mismatch_as_of"))
    assert len(want) and got == want, diff(got, want)


def test_recorded_bodies_are_not_broadcast(spark, recorded):
    found = crawl.from_record(recorded, "items")(spark.createDataFrame([("a",), ("b",)], "url string"))
    assert {r.url for r in found.collect()} == {"a", "b"}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "LeftOuter" in plan and not any("BroadcastHashJoin" in line and "LeftOuter" in line for line in plan.splitlines())
