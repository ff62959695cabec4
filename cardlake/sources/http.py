"""Fetching JSON pages over HTTP on the executors.

A table of URLs is fetched by ``mapInPandas``: each task fetches the URLs of
its partition, so the download is spread over the cluster and the driver
never holds a response. Each fetch yields one row shaped like the loan
feed (url, fetched_at, http_status, body), which the loan load then parses;
failed fetches are kept as rows with their status so they can be reported
and retried.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FETCH_SCHEMA = "url string, fetched_at timestamp, http_status int, body string"


def _fetch_one(url: str, timeout: float) -> tuple[int, str]:
    try:
        with urllib.request.urlopen(url, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            return int(status), resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return int(err.code), err.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, OSError, ValueError) as err:
        return 0, str(err)


def fetch_urls(urls: DataFrame, url_col: str = "url", timeout: float = 30.0,
               partitions: int | None = None) -> DataFrame:
    """One row per URL of ``urls``: the response status and body as text.

    ``partitions`` spreads the URLs over that many tasks first (a
    round-robin repartition), bounding the fetches per task."""
    src = urls.select(F.col(url_col).alias("url"))
    if partitions:
        src = src.repartition(partitions)

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # One page at a time, so a task never holds many bodies.
        for batch in batches:
            for u in batch["url"]:
                status, body = _fetch_one(u, timeout)
                yield pd.DataFrame([(u, datetime.now(timezone.utc).replace(tzinfo=None), status, body)],
                                   columns=["url", "fetched_at", "http_status", "body"])

    return src.mapInPandas(fetch, FETCH_SCHEMA)
