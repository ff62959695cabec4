"""Fetching pages that link to each other, from a server that often fails.

A page is a JSON object with an array of objects and the address of the next
page. The crawl goes round by round: all pages known and not yet requested are
fetched at once by the executors, and the addresses they name make up the next
round. The answers are written in batches, each exactly once, so a run that was
stopped goes on where answers are missing and requests at most the pages of one
batch again.

How pages are fetched is up to a function from a table of ``url`` to (url,
requests, http_status, body): one row for each url, with the first good answer
or else the last one, and the number of requests made.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.sources import tables as TB
from cardlake.sources.fields import objects_in, parsed
from cardlake.sources.http import _fetch_one

Fetch = Callable[[DataFrame], DataFrame]
ANSWER = "url string, requests int, http_status int, body string"
# Pages whose answers are written together.
BATCH_PAGES = 100_000


def with_objects(answers: DataFrame, items: str) -> DataFrame:
    """Replace ``body`` by ``objects``, the array under the key ``items`` (NULL
    unless the status is 200 and the array holds objects only), and ``next_url``."""
    names = [c for c in answers.columns if c != "body"]
    child = lambda key: f"try_variant_get(page, '$.{key}', 'variant')"
    return (answers.selectExpr(*names, f"CASE WHEN http_status = 200 THEN {parsed('body')} END AS page")
            .selectExpr(*names, f"{objects_in(child(items))} AS objects", f"{child('next')} AS next")
            .selectExpr(*names, "objects", "CASE WHEN objects IS NOT NULL AND schema_of_variant(next) = 'STRING' "
                                           "THEN CAST(next AS STRING) END AS next_url"))


def over_http(items: str, *, requests: int = 3, pause: float = 1.0, timeout: float = 30.0) -> Fetch:
    """Fetch over HTTP; each failure doubles the ``pause`` (seconds) before the next request."""

    def good(status: int, body: str) -> bool:
        try:
            page = json.loads(body) if status == 200 else None
        except ValueError:
            return False
        found = page.get(items) if isinstance(page, dict) else None
        return isinstance(found, list) and all(isinstance(o, dict) for o in found)

    def fetched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for url in batch["url"]:
                for n in range(1, requests + 1):
                    status, body = _fetch_one(url, timeout)
                    if good(status, body):
                        break
                    if n < requests:
                        time.sleep(pause * 2 ** (n - 1))
                yield pd.DataFrame([(url, n, status, body)], columns=["url", "requests", "http_status", "body"])

    return lambda urls: urls.mapInPandas(fetched, ANSWER)


def from_record(answers: DataFrame, items: str, *, requests: int = 3) -> Fetch:
    """Fetch from recorded ``answers`` (url, response_id, http_status, body), in
    the order of response_id. An address without any answers 404."""

    def fetched(urls: DataFrame) -> DataFrame:
        made = (answers.join(urls, "url", "left_semi").selectExpr("*", "row_number() OVER (PARTITION BY url ORDER BY response_id) AS n")
                .where(F.col("n") <= requests))
        good = (with_objects(made.withColumn("answer", F.struct("n", "http_status", "body")), items).where("objects IS NOT NULL")
                .groupBy("url").agg(F.min("answer").alias("answer")))
        # The bodies stay on the executors. After a recorded failure the server
        # repeats it, so every request is used up.
        return urls.join(good.hint("merge"), "url", "left").selectExpr(
            "url", f"coalesce(answer.n, {requests}) AS requests", "coalesce(answer.http_status, 404) AS http_status", "answer.body AS body")

    return fetched


def crawl(spark: SparkSession, start: DataFrame, fetch: Fetch, items: str, folder: str, batch_pages: int = BATCH_PAGES) -> DataFrame:
    """Fetch the pages ``start`` (a table of ``url``) and all pages they lead to;
    returns (url, requests, http_status, objects, next_url) as written beneath
    ``folder``. Each page is fetched once, also when pages link in a circle."""
    done: list[str] = []
    waiting = start.select("url").where("url IS NOT NULL").distinct()
    schema = f"{ANSWER.replace(', body string', '')}, objects array<variant>, next_url string"
    read = lambda paths: spark.read.schema(schema).parquet(*paths)
    while True:
        place = f"{folder.rstrip('/')}/round={len(done)}"
        # The list is written, so a restarted run divides it alike.
        todo = spark.read.schema("url string").parquet(TB.write_once(waiting, f"{place}/urls"))
        batches = -(-todo.count() // batch_pages)
        if not batches:
            return read([p for paths in done for p in paths]) if done else spark.createDataFrame([], schema)
        part = F.pmod(F.xxhash64("url"), F.lit(batches))
        done.append([TB.committed_attempt(spark, f"{place}/batch={n}")
                     or TB.write_once(with_objects(fetch(todo.where(part == n)), items), f"{place}/batch={n}") for n in range(batches)])
        reached = read([p for paths in done for p in paths])
        waiting = (read(done[-1]).selectExpr("next_url AS url").where("url IS NOT NULL").distinct()
                   .join(reached.select("url"), "url", "left_anti"))
