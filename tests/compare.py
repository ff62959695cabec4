"""Comparing Spark results with DuckDB reference results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

RAW_TABLES = ["raw_branch", "raw_customer", "raw_credit", "loan_feed", "customer_edits", "inquiries", "card_changes", "loan_pages"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


class Rows:
    """A multiset of result rows compared with a relative tolerance on
    floating-point values (sums in another order differ in the last bits)."""

    def __init__(self, rows):
        self.rows = sorted((tuple(norm(v) for v in r) for r in rows), key=self._key)

    @staticmethod
    def _key(row):
        return tuple((v is None, round(v, 3) if isinstance(v, float) else v)
                     if not isinstance(v, (list, tuple)) else (False, str(v)) for v in row)

    def __eq__(self, other):
        if len(self.rows) != len(other.rows):
            return False
        return all(_same_row(a, b) for a, b in zip(self.rows, other.rows))

    def __len__(self):
        return len(self.rows)


def _same_row(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def rows_of_spark(df) -> Rows:
    return Rows(df.collect())


def rows_of_duck(con, sql: str) -> Rows:
    return Rows(con.sql(sql).fetchall())


def diff(a: Rows, b: Rows, limit: int = 5) -> str:
    ca, cb = Counter(a.rows), Counter(b.rows)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"rows {len(a)} vs {len(b)}\nspark-only: {only_a}\nreference-only: {only_b}"
