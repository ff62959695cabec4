"""Resolving repeated keys in raw input.

Two rules occur in the raw feeds:

* **latest version wins** (branches, customers): among the rows of one key
  the latest instant wins; identical latest rows collapse; latest rows that
  differ make the key a conflict.
* **redeliveries collapse** (transactions, loan applications): rows of one
  key that differ only in arrival time collapse to the earliest arrival;
  rows that differ in any other column make the key a conflict.

Both are one hash shuffle on the key followed by window functions over the
rows of each key. Keys are unique identifiers with a handful of rows each,
so no window partition grows with the data; NULL keys are routed around the
shuffle by the callers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from cardlake.functions.sql import q

KEEP = "_keep"
CONFLICT = "_conflict"


def _row(compare: Sequence[str]) -> str:
    return "struct(" + ", ".join(q(c) for c in compare) + ")"


def latest_versions(df: DataFrame, key: str, instant: str,
                    compare: Sequence[str]) -> DataFrame:
    """Flag each row of ``df``: ``_conflict`` when the rows at its key's
    latest ``instant`` differ in any ``compare`` column, ``_keep`` on exactly
    one row of every conflict-free key.

    NULL instants sort below every real instant; a key whose instants are all
    NULL compares all of its rows."""
    cols = [q(c) for c in df.columns]
    part = f"PARTITION BY {q(key)}"
    order = f"{part} ORDER BY {q(instant)} DESC NULLS LAST"
    latest = f"CASE WHEN _rank = 1 THEN {_row(compare)} END"
    return (df.selectExpr(*cols, f"rank() OVER ({order}) AS _rank",
                          f"row_number() OVER ({order}) AS _rn")
              .selectExpr(*cols, "_rn", f"min({latest}) OVER ({part}) AS _lo",
                          f"max({latest}) OVER ({part}) AS _hi")
              .selectExpr(*cols, f"NOT (_lo <=> _hi) AS {CONFLICT}",
                          f"(_rn = 1 AND (_lo <=> _hi)) AS {KEEP}"))


def collapse_redeliveries(df: DataFrame, key: str, arrival: str | None,
                          compare: Sequence[str],
                          tie_break: Sequence[str] = ()) -> DataFrame:
    """Flag each row of ``df``: ``_conflict`` when the rows of its key differ
    in any ``compare`` column, ``_keep`` on the earliest-arriving row of every
    conflict-free key (``tie_break`` SQL orders equal arrivals)."""
    cols = [q(c) for c in df.columns]
    order_by = ([f"{q(arrival)} ASC NULLS LAST"] if arrival else []) + list(tie_break)
    if not order_by:
        order_by = [_row(compare)]
    part = f"PARTITION BY {q(key)}"
    ordered = f"{part} ORDER BY {', '.join(order_by)}"
    whole = f"{ordered} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return (df.selectExpr(*cols, f"row_number() OVER ({ordered}) AS _rn",
                          f"min({_row(compare)}) OVER ({whole}) AS _lo",
                          f"max({_row(compare)}) OVER ({whole}) AS _hi")
              .selectExpr(*cols, f"NOT (_lo <=> _hi) AS {CONFLICT}",
                          f"(_rn = 1 AND (_lo <=> _hi)) AS {KEEP}"))
