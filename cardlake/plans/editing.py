"""Customer-edit jobs: rejected edits, bulk apply, versioned history."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import edits as E
from cardlake.plans.warehouse import Warehouse
from cardlake.session import work_dir
from cardlake.sources import tables as TB

DEFAULT_AS_OF = "2022-07-01 00:00:00Z"


def rejected_customer_edits(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Edits that may not be applied, with the first reason."""
    w = Warehouse.from_raw(spark, raw_dir)
    return E.rejected_customer_edits(w.raw("customer_edits"), w.customers)


def apply_customer_edits(spark: SparkSession, raw_dir: str, as_of: str = DEFAULT_AS_OF,
                         target_dir: str | None = None) -> DataFrame:
    """Apply the usable edits and publish the new customers table (a new
    version; the previous one stays readable if the write fails) together
    with the rejected edits. Returns the published table."""
    w = Warehouse.from_raw(spark, raw_dir)
    edits = w.raw("customer_edits")
    target = target_dir or f"{work_dir(spark)}/edits-{uuid.uuid4().hex[:12]}"
    TB.publish(E.rejected_customer_edits(edits, w.customers), target, "rejected_customer_edits")
    TB.publish(E.apply_customer_edits(w.customers, edits, as_of), target, "customers")
    return TB.read_current(spark, target, "customers")


def customer_history_scd2(spark: SparkSession, raw_dir: str, target_dir: str | None = None) -> DataFrame:
    """Build the versioned customer history from the loaded rows and usable
    edits, merge it into the history stored under ``target_dir`` (if any)
    and publish the result as a new version. Returns the published table."""
    w = Warehouse.from_raw(spark, raw_dir)
    fresh = E.customer_history_scd2(w.customers, w.raw("customer_edits"))
    target = target_dir or f"{work_dir(spark)}/history-{uuid.uuid4().hex[:12]}"
    stored = TB.read_current(spark, target, "customer_history")
    merged = fresh if stored is None else E.merge_history(stored, fresh)
    TB.publish(merged, target, "customer_history")
    return TB.read_current(spark, target, "customer_history")
