"""Copies of the warehouse without personal data."""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardlake.operators import masking
from cardlake.plans.warehouse import Warehouse
from cardlake.session import work_dir
from cardlake.sources import tables as TB


def mask_warehouse(spark: SparkSession, raw_dir: str, secret: str | None = None, target_dir: str | None = None) -> DataFrame:
    """Write masked copies of customers and transactions beneath
    ``target_dir`` and return the transactions. Runs with one secret give the
    same tokens; without one, a random secret is used and then forgotten."""
    secret = secrets.token_hex(32) if secret is None else secret
    target = target_dir or f"{work_dir(spark)}/masked-{uuid.uuid4().hex[:12]}"
    w = Warehouse.from_raw(spark, raw_dir)
    TB.publish(masking.mask_customers(w.customers, secret), target, "customers")
    TB.publish(masking.mask_transactions(w.transactions, w.customers, secret, heavy=w.heavy_customer_keys), target, "transactions")
    return TB.read_current(spark, target, "transactions")
