"""Files that serve questions about one card as well as those about one month.

The rows are cut like tiles: first into ranges of card numbers, then each range
into ranges of days, so that a file covers few cards for a short time. The
smallest and largest values that Parquet keeps of every file then let readers
skip most files for either question. Cards are never divided between two
ranges, and a range gets files in proportion to its rows, so files hold about
equally many rows even where one card has a large share of all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _place(value: str, bounds: list[float]) -> Column:
    """How many of the ascending ``bounds`` lie below ``value``."""
    if not bounds:
        return F.lit(0)
    return F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b < F.col(value)))


def _cuts(parts: int) -> list[float]:
    return [i / parts for i in range(1, parts)]


def arranged(transactions: DataFrame, files: int = 64) -> DataFrame:
    """``transactions`` in ``files`` partitions, to be written as they are.

    Reads the table three times for the cuts, so it should be a written one.
    Only the cuts, about one number for each file, pass through the driver."""
    accuracy = max(10_000, 100 * files)
    # Rows of one day differ by a fraction, so that a busy day can be cut too.
    # Cards and days that are no numbers come first.
    keyed = (transactions.withColumn("_card", F.coalesce(F.col("cust_cc_no").try_cast("double"), F.lit(-1.0)))
             .withColumn("_day", F.coalesce(F.col("timeid").try_cast("double"), F.lit(-1.0))
                         + F.pmod(F.xxhash64("transaction_id"), F.lit(1 << 20)) / F.lit(float(1 << 20))))
    across = max(1, round(math.sqrt(files)))
    bounds = keyed.agg(F.percentile_approx("_card", _cuts(across), accuracy)).first()[0] if across > 1 else None
    keyed = keyed.withColumn("_range", _place("_card", sorted(set(bounds or []))))
    counts = {r["_range"]: r["count"] for r in keyed.groupBy("_range").count().collect()}
    total, before, first, cuts = sum(counts.values()), 0, {}, {}
    for number, n in sorted(counts.items()):
        begin, end = round(files * before / total), round(files * (before + n) / total)
        first[number] = min(begin, files - 1)
        if end - begin > 1:
            cuts[number] = F.percentile_approx(F.when(F.col("_range") == number, F.col("_day")), _cuts(end - begin), accuracy)
        before += n
    found = dict(zip(cuts, keyed.agg(*cuts.values()).first())) if cuts else {}
    file = F.lit(0)
    for number, begin in first.items():
        file = F.when(F.col("_range") == number, begin + _place("_day", found.get(number, []))).otherwise(file)
    return (keyed.repartitionById(files, file.cast("int")).sortWithinPartitions("cust_cc_no", "timeid")
            .select(*transactions.columns))


def file_ranges(table: DataFrame) -> DataFrame:
    """The smallest and largest card and day of each data file of ``table``."""
    return (table.groupBy(F.col("_metadata.file_path").alias("path"))
            .agg(F.min("cust_cc_no").alias("low_card"), F.max("cust_cc_no").alias("high_card"),
                 F.min("timeid").alias("low_day"), F.max("timeid").alias("high_day"), F.count(F.lit(1)).alias("rows")))


def files_to_read(questions: DataFrame, ranges: DataFrame) -> DataFrame:
    """``questions`` (with ``card``, NULL for all cards, and the day keys
    ``start`` and ``end``) and ``files_read``: how many files may hold rows for
    each. There are as many ``ranges`` as files, so every task gets them all."""
    files = ranges.selectExpr("collect_list(struct(low_card, high_card, low_day, high_day)) AS files").scalar()
    return questions.withColumn("_files", files).withColumn("files_read", F.expr(
        "size(filter(_files, f -> (card IS NULL OR card BETWEEN f.low_card AND f.high_card) "
        "AND f.high_day >= start AND f.low_day <= end))")).drop("_files")
