"""Joining transactions with what was valid on their day.

The changes of a customer are gathered into one row, sorted by day, and each
transaction takes the last change up to its own day from it. Customers with a
large share of all transactions are divided by month: a month's row holds the
changes within the month and the one that was in force when it began, and the
months of one customer lie in different tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions import sql as S
from cardlake.operators.joins import DEFAULT_MIN_SHARE, DEFAULT_ROWS_PER_TASK, heavy_keys, salted_join

NO_HISTORY, WITHDRAWN, OTHER_CARD = "no_history", "withdrawn", "other_card"
# Months are counted from year 0; customers that are not divided have month 0.
_MONTH = "year({0}) * 12 + month({0})"


def _cards_by_month(card_changes: DataFrame, divided: DataFrame, last_month: int) -> DataFrame:
    """(_ssn, _month, _cards): the changes of each customer, or of each month of
    the ``divided`` ones, as an array of (valid_from, change_id, card_no)."""
    # The next change tells how long one stays in force.
    changes = card_changes.where("ssn IS NOT NULL AND valid_from IS NOT NULL").selectExpr(
        "ssn AS _ssn", "struct(valid_from, change_id, card_no) AS _card",
        "lead(valid_from) OVER (PARTITION BY ssn ORDER BY valid_from, change_id) AS _next")
    first = _MONTH.format("_card.valid_from")
    months = f"sequence({first}, greatest({first}, coalesce({_MONTH.format('_next')}, {int(last_month)})))"
    return (changes.join(F.broadcast(divided), F.expr("_ssn = _divided"), "left")
            .selectExpr("_ssn", f"explode(CASE WHEN _divided IS NULL THEN array(0) ELSE {months} END) AS _month", "_card")
            .groupBy("_ssn", "_month").agg(F.collect_list("_card").alias("_cards")))


def card_mismatch_as_of(transactions: DataFrame, card_changes: DataFrame, raw_credit: DataFrame, *,
                        min_share: float = DEFAULT_MIN_SHARE, rows_per_task: int = DEFAULT_ROWS_PER_TASK) -> DataFrame:
    """Transactions whose card was not their customer's on that day, with the card
    in force and the reason: ``no_history`` (no change up to the day),
    ``withdrawn`` (the customer had no card) or ``other_card``.

    Among changes of one day the one with the largest change_id counts.
    Transactions without a customer or a real date are left out. The raw rows
    that ``transactions`` were loaded from tell cheaply which customers are
    heavy."""
    keys = raw_credit.selectExpr("CUST_SSN AS _ssn", "coalesce(try_cast(YEAR * 12 + MONTH AS INT), 0) AS _month")
    divided = heavy_keys(keys, "_ssn", min_share, rows_per_task).selectExpr("_ssn AS _divided").checkpoint()
    last_month = keys.agg(F.max("_month")).first()[0] or 0
    cards = _cards_by_month(card_changes, divided, last_month)
    dated = transactions.selectExpr("transaction_id", "cust_ssn", f"{S.real_date('timeid')} AS day", "cust_cc_no").where(
        "cust_ssn IS NOT NULL AND day IS NOT NULL")
    placed = dated.join(F.broadcast(divided), F.expr("cust_ssn = _divided"), "left").selectExpr(
        "transaction_id", "cust_ssn", "day", "cust_cc_no",
        f"CASE WHEN _divided IS NULL THEN 0 ELSE {_MONTH.format('day')} END AS _month")
    heavy = heavy_keys(keys.join(F.broadcast(divided), F.expr("_ssn = _divided"), "left_semi"), ["_ssn", "_month"], min_share, rows_per_task)
    found = salted_join(placed, cards, ["cust_ssn", "_month"], ["_ssn", "_month"], "left", heavy=heavy,
                        rows_per_task=rows_per_task, salt_cols=["transaction_id"]).selectExpr(
        "*", "array_max(filter(_cards, c -> c.valid_from <= day)) AS _card")
    return found.selectExpr(
        "transaction_id", "cust_ssn", "day", "cust_cc_no", "_card.card_no AS card_in_force", "_card.valid_from AS valid_from",
        f"CASE WHEN _card IS NULL THEN '{NO_HISTORY}' WHEN _card.card_no IS NULL THEN '{WITHDRAWN}' "
        f"WHEN NOT (cust_cc_no <=> _card.card_no) THEN '{OTHER_CARD}' END AS reason").where("reason IS NOT NULL")
