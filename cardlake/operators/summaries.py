"""Daily summaries that can be added up, and statistics of any range of days.

Each day and category has its exact count and total, a sketch of the distinct
cards (HyperLogLog) and one of the values' distribution (KLL). Sketches of
several days merge into that of all of them, so a range is answered from the
summaries alone. Whole months inside a range are merged once for all questions.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.load import with_category

SCHEMA = ("day date, category string, transactions bigint, total decimal(20,2), valued bigint, cards binary, spread binary")
# Registers (as a power of two) for a standard error of 1.3 %, and the size that
# keeps ranks within 1 %.
CARD_REGISTERS, SPREAD_SIZE = 13, 400
# Different spans of days that one task answers for a category.
SPANS_PER_TASK = 20_000

_MERGED = ["sum(transactions) AS transactions", "CAST(sum(total) AS DECIMAL(20,2)) AS total", "sum(valued) AS valued",
           "hll_union_agg(cards) AS cards", "kll_merge_agg_double(spread) AS spread"]


def daily_summaries(transactions: DataFrame) -> DataFrame:
    """One summary for each real day and category with transactions."""
    return (with_category(transactions).where("day IS NOT NULL").groupBy("day", "category")
            .agg(F.count(F.lit(1)).alias("transactions"), F.sum("transaction_value").cast("decimal(20,2)").alias("total"),
                 F.count("transaction_value").alias("valued"), F.expr(f"hll_sketch_agg(cust_cc_no, {CARD_REGISTERS})").alias("cards"),
                 F.expr(f"kll_sketch_agg_double(CAST(transaction_value AS DOUBLE), {SPREAD_SIZE})").alias("spread")))


def merged(summaries: DataFrame, *by: str) -> DataFrame:
    """Summaries with the same values of ``by`` as one."""
    return summaries.groupBy(*by).agg(*map(F.expr, _MERGED))


def _joined(field: str, merge: str) -> str:
    """The merged ``field`` of the summaries in ``pieces``; NULL where all are."""
    return (f"aggregate(pieces.{field}, CAST(NULL AS BINARY), (m, x) -> "
            f"CASE WHEN m IS NULL THEN x WHEN x IS NULL THEN m ELSE {merge}(m, x) END)")


def range_statistics(ranges: DataFrame, summaries: DataFrame) -> DataFrame:
    """Count, total, estimated distinct cards and approximate median for each of
    the ``ranges`` (inquiry_id, start_day, end_day; both days included) and category.

    Sketches are large, so they are not joined to every range. Each task gets a
    category's summaries once, as arrays by day and by month, together with
    ``SPANS_PER_TASK`` different spans of days, and only figures leave it."""
    first, last = (day or date(1970, 1, 1) for day in summaries.agg(F.min("day"), F.max("day")).first())
    clipped = ranges.selectExpr("inquiry_id", f"greatest(start_day, date'{first}') AS a", f"least(end_day, date'{last}') AS b").where("a <= b")
    days, months = (last - first).days + 1, (last.year - first.year) * 12 + last.month - first.month + 1
    month = lambda day: f"((year({day}) - {first.year}) * 12 + month({day}) - {first.month})"

    spans = clipped.select("a", "b").distinct()
    groups = max(1, -(-spans.count() // SPANS_PER_TASK))
    asked = spans.groupBy(F.pmod(F.xxhash64("a", "b"), F.lit(groups)).alias("_group")).agg(F.collect_list(F.struct("a", "b")).alias("spans"))

    def packed(rows: DataFrame, place: str, size: int, name: str) -> DataFrame:
        entries = rows.selectExpr("category", f"struct({place} AS place, struct({', '.join(summaries.columns[2:])}) AS summary) AS entry")
        return (entries.groupBy("category").agg(F.map_from_entries(F.collect_list("entry")).alias("found"))
                .selectExpr("category AS _category", f"transform(sequence(0, {size - 1}), i -> found[i]) AS {name}"))

    by_month = merged(summaries.selectExpr(f"{month('day')} AS month", *summaries.columns[1:]), "month", "category")
    by_day = packed(summaries, f"datediff(day, date'{first}')", days, "days")
    whole = packed(by_month, "month", months, "months")
    both = by_day.alias("d").join(whole.alias("m"), F.expr("d._category <=> m._category")).selectExpr("d._category AS category", "days", "months")
    # The days of months that lie only partly in a span, and its whole months.
    pieces = f"""filter(concat(
        transform(filter(sequence(s.a, s.b), x -> trunc(x, 'MM') < s.a OR last_day(x) > s.b), x -> days[datediff(x, date'{first}')]),
        transform(filter(sequence(trunc(s.a, 'MM'), s.b, INTERVAL 1 MONTH), x -> x >= s.a AND last_day(x) <= s.b), x -> months[{month('x')}])),
        x -> x IS NOT NULL)"""
    figures = f"""struct(s.a AS a, s.b AS b, aggregate(pieces.transactions, 0L, (n, x) -> n + x) AS transactions,
        aggregate(pieces.total, CAST(NULL AS DECIMAL(20,2)), (n, x) -> CAST(coalesce(n + x, n, x) AS DECIMAL(20,2))) AS total,
        hll_sketch_estimate({_joined('cards', 'hll_union')}) AS distinct_cards,
        CASE WHEN exists(pieces.valued, n -> n > 0) THEN kll_sketch_get_quantile_double({_joined('spread', 'kll_sketch_merge_double')}, 0.5D) END AS median)"""
    # A list of one, so that the pieces are looked up once for all figures.
    answers = f"flatten(transform(spans, s -> transform(filter(array({pieces}), p -> size(p) > 0), pieces -> {figures})))"
    found = (asked.crossJoin(both).repartition(groups * 8, "_group", "category")
             .selectExpr("category", f"explode({answers}) AS f").selectExpr("category", "f.*"))
    return clipped.join(found, ["a", "b"]).select("inquiry_id", "category", "transactions", "total", "distinct_cards", "median")
