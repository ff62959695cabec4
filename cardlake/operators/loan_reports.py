"""Loan-application reports: self-employment split, outcome splits,
approval by income and credit history, area-by-income cross tab, and a cube
of outcomes.

Category text is compared ignoring letter case; a group shows the smallest
spelling seen in it. All shares are computed on aggregated rows (a handful
of categories), never on raw applications.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlake.functions import equals_ignore_case

INCOME_BANDS = ["low", "medium", "high"]


def _share(n: str = "n") -> Column:
    total = F.sum(n).over(Window.partitionBy())
    return F.try_divide(F.col(n) * 100.0, total).cast("double")


def _status_label() -> Column:
    return (F.when(equals_ignore_case("application_status", "y"), F.lit("Approved"))
             .when(equals_ignore_case("application_status", "n"), F.lit("Denied"))
             .otherwise(F.col("application_status")))


def _outcome_split(loans: DataFrame) -> DataFrame:
    counts = (loans.where(F.col("application_status").isNotNull())
              .groupBy(_status_label().alias("status")).agg(F.count(F.lit(1)).alias("n")))
    return (counts.select("status", "n", _share().alias("pct"))
            .orderBy(F.col("n").desc(), F.col("status").asc()))


def self_employed_share(loans: DataFrame) -> DataFrame:
    """Split of all applications by self-employment (NULL left out); the
    approval status is not read."""
    counts = (loans.where(F.col("self_employed").isNotNull())
              .groupBy(F.lower("self_employed").alias("_k"))
              .agg(F.min("self_employed").alias("self_employed"), F.count(F.lit(1)).alias("n")))
    return (counts.select("self_employed", "n", _share().alias("pct"))
            .orderBy(F.col("n").desc(), F.col("self_employed").asc()))


def self_employed_approval_rate(loans: DataFrame) -> DataFrame:
    """Outcome split among self-employed applicants."""
    return _outcome_split(loans.where(equals_ignore_case("self_employed", "yes")))


def married_male_outcomes(loans: DataFrame) -> DataFrame:
    """Outcome split for married male applicants."""
    return _outcome_split(loans.where(equals_ignore_case("gender", "male")
                                      & equals_ignore_case("married", "yes")))


def approval_by_income(loans: DataFrame) -> DataFrame:
    """Approved and denied counts and shares per income band (NULL one
    group); other statuses count in neither."""
    agg = (loans.groupBy(F.lower("income").alias("_k"))
           .agg(F.min("income").alias("income"),
                F.count_if(equals_ignore_case("application_status", "y")).alias("approved"),
                F.count_if(equals_ignore_case("application_status", "n")).alias("denied")))
    total = F.col("approved") + F.col("denied")
    return agg.select("income", "approved", "denied", total.alias("total"),
                      F.try_divide(F.col("approved") * 100.0, F.when(total != 0, total)).cast("double").alias("approved_pct"),
                      F.try_divide(F.col("denied") * 100.0, F.when(total != 0, total)).cast("double").alias("denied_pct"))


def approval_rates_long(loans: DataFrame) -> DataFrame:
    """:func:`approval_by_income` in long form, two rows per band."""
    wide = approval_by_income(loans).select(
        "income", F.col("approved_pct").alias("Approved %"), F.col("denied_pct").alias("Denied %"))
    return wide.unpivot(["income"], ["Approved %", "Denied %"], "status", "pct")


def area_income_crosstab(loans: DataFrame) -> DataFrame:
    """Applications per property area (NULL one group) for the three income
    bands side by side; other incomes are ignored, empty cells are 0."""
    band_counts = [F.count_if(equals_ignore_case("income", b)).alias(b) for b in INCOME_BANDS]
    return (loans.groupBy(F.lower("property_area").alias("_k"))
            .agg(F.min("property_area").alias("property_area"), *band_counts)
            .select("property_area", *INCOME_BANDS))


def area_share_by_income(loans: DataFrame) -> DataFrame:
    """Each property area's share of every income band's applications."""
    long = area_income_crosstab(loans).unpivot(
        ["property_area"], INCOME_BANDS, "_band", "n")
    band_total = F.sum("n").over(Window.partitionBy("_band"))
    return long.select(F.initcap("_band").alias("income_group"), "property_area",
                       F.try_divide(F.col("n") * 100.0, F.when(band_total != 0, band_total))
                        .cast("double").alias("pct"))


def approval_by_credit_history(loans: DataFrame) -> DataFrame:
    """Applications, approvals, denials and approval rate per credit-history
    flag (NULL one group)."""
    agg = (loans.groupBy("credit_history")
           .agg(F.count(F.lit(1)).alias("applications"),
                F.count_if(equals_ignore_case("application_status", "y")).alias("approved"),
                F.count_if(equals_ignore_case("application_status", "n")).alias("denied")))
    decided = F.col("approved") + F.col("denied")
    return agg.select("credit_history", "applications", "approved", "denied",
                      F.try_divide(F.col("approved") * 100.0, F.when(decided != 0, decided))
                       .cast("double").alias("approval_pct"))


def loan_outcome_cube(loans: DataFrame) -> DataFrame:
    """Applications and approvals for every subset of gender, marital status
    and education (lower case), with ``all_*`` flags marking rolled-up
    columns; the all-true row is the grand total."""
    keyed = loans.select(F.lower("gender").alias("gender"), F.lower("married").alias("married"),
                         F.lower("education").alias("education"), "application_status")
    cube = (keyed.cube("gender", "married", "education")
            .agg(F.grouping("gender").cast("boolean").alias("all_gender"),
                 F.grouping("married").cast("boolean").alias("all_married"),
                 F.grouping("education").cast("boolean").alias("all_education"),
                 F.count(F.lit(1)).alias("applications"),
                 F.count_if(equals_ignore_case("application_status", "y")).alias("approved")))
    return cube.select("gender", "married", "education", "all_gender", "all_married",
                       "all_education", "applications", "approved")
