"""Tokens that stand for personal identifiers.

A token is a keyed hash (HMAC-SHA-256, 128 bits of it) of the identifier.
Equal identifiers have equal tokens, so masked tables still join; without the
secret nobody can find the identifier, not even by trying them all. Numbers
of different kinds never share tokens.

The hash runs in a Pandas UDF on purpose: written as an SQL expression, the
key would stand in every query plan and event log.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlake.functions import canonical_type, real_date
from cardlake.operators.joins import salted_join


def token(value: Column, kind: str, secret: str) -> Column:
    """The token of ``value``'s text among identifiers of one ``kind``; NULL
    stays NULL."""
    if not secret:
        raise ValueError("the secret must not be empty")
    key = secret.encode()

    @F.pandas_udf("string")
    def tokens(values: pd.Series) -> pd.Series:
        made = {v: hmac.digest(key, f"{kind}:{v}".encode(), "sha256").hex()[:32] for v in values.dropna().unique()}
        return values.map(made).astype(object).where(values.notna(), None)

    return tokens(value.cast("string"))


def mask_customers(customers: DataFrame, secret: str) -> DataFrame:
    """Customers with tokens for SSN and card, and no other personal data."""
    return customers.select(token(F.col("ssn"), "customer", secret).alias("customer_token"),
                            token(F.col("credit_card_no"), "card", secret).alias("card_token"),
                            "cust_state", "cust_country")


def mask_transactions(transactions: DataFrame, customers: DataFrame, secret: str,
                      heavy: DataFrame | None = None) -> DataFrame:
    """Transactions with tokens for customer and card, the customer's state,
    the day and the canonical category."""
    states = customers.select("ssn", "cust_state")
    joined = salted_join(transactions, states, "cust_ssn", "ssn", "left", heavy=heavy)
    return joined.select("transaction_id", token(F.col("cust_ssn"), "customer", secret).alias("customer_token"),
                         token(F.col("cust_cc_no"), "card", secret).alias("card_token"), "cust_state", "branch_code",
                         real_date("timeid").alias("day"), canonical_type("transaction_type").alias("category"),
                         "transaction_value")
