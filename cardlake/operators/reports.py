"""Spending reports over the transactions, customers and branches tables.

Pattern used throughout: aggregate the fact table first (partial,
map-side aggregation, so a heavy card, customer or branch is combined
before the shuffle), then join the small aggregated result to a dimension,
and only then apply windows, whose partitions therefore hold aggregated rows
(categories, branches, days) rather than raw transactions. Top-n per group
uses ``row_number() <= n``, which Spark plans with a partial per-partition
group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import canonical_type, real_date
from cardlake.operators.accounts import full_name
from cardlake.operators.joins import salted_join

MONEY = "decimal(20,2)"


def _money_sum(c: str = "transaction_value") -> Column:
    return F.sum(c).cast(MONEY)


def _category() -> Column:
    return canonical_type("transaction_type")


def _month_name(month: Column, pattern: str) -> Column:
    return F.date_format(F.make_date(F.lit(2000), month, F.lit(1)), pattern)


def _dated(transactions: DataFrame) -> DataFrame:
    return transactions.withColumn("day", real_date("timeid")).where(F.col("day").isNotNull())


def transaction_type_summary(transactions: DataFrame) -> DataFrame:
    """Count and total per canonical type (NULL type one row), fewest
    transactions first."""
    return (transactions.groupBy(_category().alias("category"))
            .agg(F.count(F.lit(1)).alias("orders"), _money_sum().alias("total"))
            .orderBy(F.col("orders").asc(), F.col("category").asc_nulls_last()))


def top_states(customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` states (as stored, NULL one group) with the most customers."""
    return (customers.groupBy(F.col("cust_state").alias("state"))
            .agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("customers").desc(), F.col("state").asc_nulls_last())
            .limit(n))


def top_customers(transactions: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest spenders grouped by SSN (NULL SSN one group), with
    names from the customers table.

    Aggregates and limits first, so only n rows meet the customers table in
    one left join (broadcast while the customers table is small, a
    sort-merge join of n rows against it beyond that)."""
    order = [F.col("total").desc_nulls_last(), F.col("cust_ssn").asc_nulls_last()]
    top = (transactions.groupBy("cust_ssn").agg(_money_sum().alias("total"))
           .orderBy(*order).limit(n))
    names = customers.select("ssn", "first_name", "last_name")
    named = top.join(names, F.col("cust_ssn") == F.col("ssn"), "left")
    return (named.select("cust_ssn", "first_name", "last_name", "total",
                         full_name().alias("customer"))
                 .orderBy(*order))


def top_months(transactions: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` busiest calendar months, pooled across years."""
    return (_dated(transactions).groupBy(F.month("day").alias("month"))
            .agg(F.count(F.lit(1)).alias("transactions"))
            .orderBy(F.col("transactions").desc(), F.col("month").asc())
            .limit(n)
            .select("month", _month_name(F.col("month"), "MMMM").alias("month_name"),
                    "transactions"))


def top_branches(transactions: DataFrame, branches: DataFrame, category: str = "Healthcare",
                 n: int = 10) -> DataFrame:
    """Branches by spend in one category; codes missing from the branches
    table form one NULL group; only the first row is flagged ``is_top``."""
    per_code = (transactions.where(F.lower(_category()) == F.lit(category.lower()))
                .groupBy("branch_code").agg(F.sum("transaction_value").alias("total")))
    known = branches.select(F.col("branch_code").alias("_known"))
    mapped = per_code.join(known, F.col("branch_code") == F.col("_known"), "left") \
        .select(F.when(F.col("_known").isNotNull(), F.col("branch_code")).alias("branch_code"), "total")
    order = [F.col("total").desc_nulls_last(), F.col("branch_code").asc_nulls_last()]
    top = (mapped.groupBy("branch_code").agg(_money_sum("total").alias("total"))
           .orderBy(*order).limit(n))
    first = F.row_number().over(Window.orderBy(*order)) == 1
    return top.select("branch_code", "total", first.alias("is_top")).orderBy(*order)


def monthly_category_totals(transactions: DataFrame) -> DataFrame:
    """Spend per calendar month (pooled across years) and category."""
    return (_dated(transactions)
            .groupBy(F.month("day").alias("month"), _category().alias("category"))
            .agg(_money_sum().alias("total"))
            .select("month", _month_name(F.col("month"), "MMM").alias("month_abbr"),
                    "category", "total")
            .orderBy("month", F.col("category").asc_nulls_last()))


def customer_spend_profile(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer with transactions: count, total, average ticket, first
    and last real day, favourite category and number of categories."""
    per_cat = (transactions.where(F.col("cust_ssn").isNotNull())
               .withColumn("day", real_date("timeid"))
               .groupBy("cust_ssn", _category().alias("category"))
               .agg(F.count(F.lit(1)).alias("n"),
                    F.sum("transaction_value").alias("total"),
                    F.count("transaction_value").alias("valued"),
                    F.min("day").alias("first_day"),
                    F.max("day").alias("last_day")))
    fav = Window.partitionBy("cust_ssn").orderBy(
        F.col("category").isNull(), F.col("total").desc_nulls_last(), F.col("category").asc())
    ranked = per_cat.withColumn("_r", F.row_number().over(fav))
    profile = ranked.groupBy("cust_ssn").agg(
        F.sum("n").alias("transactions"),
        F.sum("total").cast(MONEY).alias("total"),
        F.sum("valued").alias("valued"),
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
        F.max(F.when((F.col("_r") == 1), F.col("category"))).alias("top_category"),
        F.count("category").alias("categories"))
    known = customers.select(F.col("ssn"))
    return (profile.join(known, F.col("cust_ssn") == F.col("ssn"), "inner")
            .select("ssn", "transactions", "total",
                    F.try_divide(F.col("total"), F.col("valued")).cast("double").alias("avg_value"),
                    "first_day", "last_day", "top_category", "categories"))


def branch_monthly_totals(transactions: DataFrame, branches: DataFrame) -> DataFrame:
    """Spend and count per branch and month, with the branch's state and its
    share of that month's spend across branches."""
    per = (transactions.where(F.col("branch_code").isNotNull() & F.col("year_month").isNotNull())
           .groupBy("branch_code", "year_month")
           .agg(F.count(F.lit(1)).alias("transactions"), _money_sum().alias("total")))
    states = branches.select("branch_code", "branch_state")
    month_total = F.sum("total").over(Window.partitionBy("year_month"))
    return (per.join(states, "branch_code", "left")
            .select("branch_code", "year_month", "branch_state", "transactions", "total",
                    F.try_divide(F.col("total") * 100, F.when(month_total != 0, month_total))
                     .cast("double").alias("share_pct")))


def state_category_spend(transactions: DataFrame, customers: DataFrame) -> DataFrame:
    """Spend per customer home state and category, with distinct customers
    and each category's share of the state's spend."""
    per = (transactions.where(F.col("cust_ssn").isNotNull())
           .groupBy("cust_ssn", _category().alias("category"))
           .agg(F.sum("transaction_value").alias("total")))
    homes = customers.select("ssn", F.col("cust_state").alias("state"))
    joined = per.join(homes, F.col("cust_ssn") == F.col("ssn"), "inner")
    agg = (joined.groupBy("state", "category")
           .agg(_money_sum("total").alias("total"), F.count(F.lit(1)).alias("customers")))
    state_total = F.sum("total").over(Window.partitionBy("state"))
    return agg.select("state", "category", "total", "customers",
                      F.try_divide(F.col("total") * 100, F.when(state_total != 0, state_total))
                       .cast("double").alias("pct"))


def daily_volume(transactions: DataFrame) -> DataFrame:
    """Count, spend and refunds (negative values) per real day."""
    return (_dated(transactions).groupBy("day")
            .agg(F.count(F.lit(1)).alias("transactions"), _money_sum().alias("total"),
                 F.count_if(F.col("transaction_value") < 0).alias("refunds")))


def weekday_spend(transactions: DataFrame) -> DataFrame:
    """Count and spend per ISO day of week (1 Monday .. 7 Sunday) and category."""
    return (_dated(transactions)
            .groupBy((F.weekday("day") + 1).alias("weekday"), _category().alias("category"))
            .agg(F.count(F.lit(1)).alias("transactions"), _money_sum().alias("total")))


def category_month_growth(transactions: DataFrame) -> DataFrame:
    """Month-over-month spend growth per category; the previous month is the
    immediately preceding calendar month."""
    per = (transactions.where(F.col("year_month").isNotNull())
           .groupBy(_category().alias("category"), "year_month")
           .agg(_money_sum().alias("total")))
    ym = F.col("year_month")
    prev_ym = F.when(ym % 100 == 1, (F.floor(ym / 100) - 1) * 100 + 12).otherwise(ym - 1).cast("int")
    prev = per.select(F.col("category").alias("_pc"), F.col("year_month").alias("_pym"),
                      F.col("total").alias("prev_total"))
    joined = per.withColumn("_want", prev_ym).join(
        prev, F.col("category").eqNullSafe(F.col("_pc")) & (F.col("_want") == F.col("_pym")), "left")
    growth = F.when(F.col("prev_total") != 0,
                    F.try_divide((F.col("total") - F.col("prev_total")) * 100, F.col("prev_total")))
    return joined.select("category", "year_month", "total", "prev_total",
                         growth.cast("double").alias("growth_pct"))


def branch_leaders_by_category(transactions: DataFrame, n: int = 3) -> DataFrame:
    """The top ``n`` branches by spend in every category."""
    per = (transactions.where(F.col("branch_code").isNotNull())
           .groupBy(_category().alias("category"), "branch_code")
           .agg(_money_sum().alias("total")))
    w = Window.partitionBy("category").orderBy(F.col("total").desc_nulls_last(),
                                               F.col("branch_code").asc())
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("category", "rank", "branch_code", "total"))


def top_customers_per_state(transactions: DataFrame, customers: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` biggest spenders in each non-NULL customer home state."""
    per = (transactions.where(F.col("cust_ssn").isNotNull())
           .groupBy("cust_ssn").agg(_money_sum().alias("total")))
    homes = customers.where(F.col("cust_state").isNotNull()).select("ssn", F.col("cust_state").alias("state"))
    joined = per.join(homes, F.col("cust_ssn") == F.col("ssn"), "inner")
    w = Window.partitionBy("state").orderBy(F.col("total").desc_nulls_last(), F.col("ssn").asc())
    return (joined.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("state", "rank", "ssn", "total"))


def spend_outliers(transactions: DataFrame, min_values: int = 10, sigmas: float = 3.0,
                   heavy: DataFrame | None = None) -> DataFrame:
    """Transactions more than ``sigmas`` sample standard deviations above
    their customer's mean, for customers with at least ``min_values`` valued
    transactions.

    Per-customer statistics are a partial aggregate; they are joined back to
    the transactions with a salted join, since one customer may own a large
    share of all transactions."""
    valued = transactions.where(F.col("cust_ssn").isNotNull() & F.col("transaction_value").isNotNull()) \
        .select("transaction_id", "cust_ssn", F.col("transaction_value").cast("double").alias("value"))
    stats = (valued.groupBy(F.col("cust_ssn").alias("_ssn"))
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("value").alias("mean"),
                  F.stddev_samp("value").alias("stddev"))
             .where(F.col("_n") >= min_values).drop("_n"))
    joined = salted_join(valued, stats, "cust_ssn", "_ssn", "inner", heavy=heavy)
    return (joined.where(F.col("value") > F.col("mean") + F.lit(sigmas) * F.col("stddev"))
            .select("transaction_id", "cust_ssn", F.col("value").alias("transaction_value"),
                    "mean", "stddev"))


def rolling_30day_card_spend(transactions: DataFrame, days: int = 30) -> DataFrame:
    """Per card and active day, spend and count over the trailing ``days``
    days, both ends included.

    Transactions are first summed per card and day, so a window partition
    holds at most one row per calendar day of the card however many
    transactions it has."""
    daily = (_dated(transactions).where(F.col("cust_cc_no").isNotNull())
             .groupBy("cust_cc_no", "day")
             .agg(F.sum("transaction_value").alias("_spend"), F.count(F.lit(1)).alias("_n")))
    w = (Window.partitionBy("cust_cc_no").orderBy(F.unix_date("day"))
         .rangeBetween(-(days - 1), 0))
    return daily.select("cust_cc_no", "day",
                        F.sum("_spend").over(w).cast(MONEY).alias("spend_30d"),
                        F.sum("_n").over(w).alias("txns_30d"))


def customer_cohort_retention(transactions: DataFrame) -> DataFrame:
    """Retention per first-transaction month cohort and month offset k."""
    active = (transactions.where(F.col("cust_ssn").isNotNull() & F.col("year_month").isNotNull())
              .select("cust_ssn", "year_month").distinct())
    month_no = (F.floor(F.col("year_month") / 100) * 12 + F.col("year_month") % 100)
    first = F.min("year_month").over(Window.partitionBy("cust_ssn"))
    with_cohort = active.withColumn("cohort", first)
    cohort_no = (F.floor(F.col("cohort") / 100) * 12 + F.col("cohort") % 100)
    offsets = with_cohort.select("cust_ssn", "cohort", (month_no - cohort_no).cast("int").alias("k"))
    per = offsets.groupBy("cohort", "k").agg(F.count(F.lit(1)).alias("active"))
    sizes = per.where(F.col("k") == 0).select("cohort", F.col("active").alias("cohort_size"))
    return (per.join(sizes, "cohort")
            .select(F.col("cohort").cast("int").alias("cohort"), "k", "cohort_size", "active",
                    (F.col("active") * 100.0 / F.col("cohort_size")).cast("double").alias("retention_pct")))
