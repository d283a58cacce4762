"""How customers change from month to month, and how they compare by occupation.

All questions here are about single customer-months, so they read silver: a
fact row and its dimension entries hold the same values.  Months carry no year
and run from January to December.  Where a customer has several rows for one
month (spelt differently), the first in silver's row order counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.functions import month_number, parse_number
from creditlake.operators.grouping import packed_position
from creditlake.plans.gold import profile_key
from creditlake.plans.schema import CUSTOMER, LABEL, NOT_ANALYZED, POSITION, PROFILE_KEY
from creditlake.plans.silver import RANK, clean, deduplicated, raw_records, repaired_text
from creditlake.sources import read_raw_sources

BEHAVIOUR = ("Credit_Mix", "Payment_Behaviour", "Payment_of_Min_Amount")


def first_of_month(silver: DataFrame, *cols: str) -> DataFrame:
    """``cols`` of the first row of each customer and calendar month (null for other spellings)."""
    first = F.min_by(F.struct(*cols), packed_position(RANK, POSITION))
    months = silver.groupBy(CUSTOMER, month_number(F.col("Month")).alias("month_no")).agg(first.alias("_row"))
    return months.select(CUSTOMER, "month_no", "_row.*")


def score_moves(silver: DataFrame) -> DataFrame:
    """Customers by the scores of one labelled month and their next one, kept scores included."""
    labelled = silver.filter(F.col(CUSTOMER).isNotNull() & (F.col(LABEL) != NOT_ANALYZED))
    months = first_of_month(labelled, LABEL).filter("month_no is not null")
    in_order = Window.partitionBy(CUSTOMER).orderBy("month_no")
    moves = months.select(
        F.col("month_no").alias("from_month"),
        F.lead("month_no").over(in_order).alias("to_month"),
        F.col(LABEL).alias("from_score"),
        F.lead(LABEL).over(in_order).alias("to_score"),
    )
    keys = ["from_month", "to_month", "from_score", "to_score"]
    return moves.filter("to_month is not null").groupBy(*keys).agg(F.count(F.lit(1)).alias("customers"))


def changes_of_profile(silver: DataFrame) -> DataFrame:
    """Pairs of successive months per customer, and in how many the profile or the behaviour changed.

    The profile key also covers the length of the credit history, which grows
    every month; ``behaviour_changes`` leaves it out.
    """
    keyed = silver.filter(F.col(CUSTOMER).isNotNull()).withColumn(PROFILE_KEY, profile_key(silver))
    months = first_of_month(keyed, PROFILE_KEY, *BEHAVIOUR)
    in_order = Window.partitionBy(CUSTOMER).orderBy("month_no")

    def changed(*cols: str) -> Column:
        before = F.lag(F.struct(*cols)).over(in_order)
        return ~F.struct(*cols).eqNullSafe(before)

    pairs = months.select(
        CUSTOMER,
        F.coalesce(F.col("month_no") - F.lag("month_no").over(in_order) == 1, F.lit(False)).alias("_pair"),
        changed(PROFILE_KEY).alias("_key"),
        changed(*BEHAVIOUR).alias("_behaviour"),
    )
    return pairs.groupBy(CUSTOMER).agg(
        F.count_if("_pair").alias("month_pairs"),
        F.count_if(F.col("_pair") & F.col("_key")).alias("key_changes"),
        F.count_if(F.col("_pair") & F.col("_behaviour")).alias("behaviour_changes"),
    )


def by_occupation(silver: DataFrame) -> DataFrame:
    """Customers, mean monthly salary and mean debt per occupation.

    A customer has the occupation of their first row; every customer-month
    counts once in the means.  Rows without a customer count as one unnamed one.
    """
    means = {"avg_monthly_salary": "Monthly_Inhand_Salary", "avg_debt": "Outstanding_Debt"}
    sums = [f(c).alias(f"_{f.__name__}_{name}") for name, c in means.items() for f in (F.sum, F.count)]
    first = F.min_by(F.struct("Occupation"), packed_position(RANK, POSITION))
    customers = silver.groupBy(CUSTOMER).agg(first["Occupation"].alias("Occupation"), *sums)
    return customers.groupBy("Occupation").agg(
        F.count(CUSTOMER).alias("customers"),
        *(F.try_divide(F.sum(f"_sum_{name}"), F.sum(f"_count_{name}")).alias(name) for name in means),
    )


def unusual_incomes(text: DataFrame) -> DataFrame:
    """Customer-months whose income isn't the customer's most common one, to review the group fill.

    ``text`` has the rows after the fill, with the cell before it in
    ``own_income``.  Only own, well-formed incomes make one usual; of equally
    common ones, the one that comes first.
    """
    rows = text.filter(F.col(CUSTOMER).isNotNull()).select(
        CUSTOMER, "Month", parse_number("Annual_Income").alias("Annual_Income"), F.col("own_income").isNull().alias("filled"),
        packed_position(RANK, POSITION).alias("_position"),
    )
    own = rows.filter(~F.col("filled") & F.col("Annual_Income").isNotNull())
    values = own.groupBy(CUSTOMER, "Annual_Income").agg(F.count(F.lit(1)).alias("_n"), F.min("_position").alias("_first"))
    usual = values.groupBy(CUSTOMER).agg(F.max_by("Annual_Income", F.struct("_n", -F.col("_first"))).alias("usual_income"))
    differs = ~F.col("Annual_Income").eqNullSafe(F.col("usual_income"))
    return rows.join(usual, CUSTOMER).filter(differs).select(CUSTOMER, "Month", "Annual_Income", "usual_income", "filled")


# Jobs: each reads the raw tables from ``source_dir`` and returns a DataFrame.


def _ordered_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean(read_raw_sources(spark, source_dir), keep=(RANK, POSITION))


def score_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers moving between credit scores from one labelled month to their next."""
    return score_moves(_ordered_silver(spark, source_dir))


def profile_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each customer's profile and behaviour change between successive months."""
    return changes_of_profile(_ordered_silver(spark, source_dir))


def occupation_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, mean monthly salary and mean debt of each occupation."""
    return by_occupation(_ordered_silver(spark, source_dir))


def income_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer-months whose income differs from the customer's usual one."""
    kept = deduplicated(raw_records(read_raw_sources(spark, source_dir)))
    return unusual_incomes(repaired_text(kept.withColumn("own_income", F.col("Annual_Income"))))
