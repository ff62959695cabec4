"""Loan applications as several services send them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import load as L
from cardlake.plans.warehouse import Warehouse
from cardlake.session import work_dir
from cardlake.sources import crawl as CR
from cardlake.sources import fields as FD
from cardlake.sources import tables as TB

ITEMS = "applications"


def _target(spark: SparkSession, target_dir: str | None, what: str) -> str:
    return target_dir or f"{work_dir(spark)}/{what}-{uuid.uuid4().hex[:12]}"


def loan_feed_fields(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write every application of the loan feed and of the linked loan pages with
    all fields it was sent with, and list the fields with their types and the
    loans column they fill, if any.

    A page in which an object names one field twice is no valid JSON here."""
    w = Warehouse.from_raw(spark, raw_dir)
    feed = (L.usable_pages(w.raw("loan_feed")).selectExpr("'loan_feed' AS source", "fetch_id AS page", f"{FD.parsed('body')} AS value")
            .selectExpr("source", "page", f"posexplode({FD.objects_in('value')}) AS (position, object)"))
    pages = (CR.with_objects(w.raw("loan_pages"), ITEMS)
             .selectExpr("'loan_pages' AS source", "response_id AS page", "posexplode(objects) AS (position, object)"))
    target = _target(spark, target_dir, "applications")
    TB.publish(feed.unionByName(pages), target, ITEMS)
    known = ", ".join(f"'{name}'" for name in L.LOAN_FIELDS)
    return FD.field_types(TB.read_current(spark, target, ITEMS), ["source"]).selectExpr(
        "source", "field", "type", "objects", f"CASE WHEN lower(field) IN ({known}) THEN lower(field) END AS column_name")


def crawl_loan_pages(spark: SparkSession, raw_dir: str, target_dir: str | None = None, requests: int = 3) -> DataFrame:
    """Fetch all linked loan pages from the recorded answers of their server and
    write their applications; returns how each page was fetched. A run that was
    stopped goes on in the same ``target_dir``."""
    answers = Warehouse.from_raw(spark, raw_dir).raw("loan_pages")
    pages = CR.crawl(spark, answers.where("entry"), CR.from_record(answers, ITEMS, requests=requests), ITEMS,
                     _target(spark, target_dir, "crawl"))
    return pages.selectExpr("url", "requests", "objects IS NOT NULL AS loaded",
                            "CASE WHEN objects IS NOT NULL THEN CAST(size(objects) AS BIGINT) END AS applications", "next_url")
