"""Portfolio dashboard queries over the credit star.

Every query takes the star (a mapping of the four gold tables) and joins only
the dimensions it needs.  Where a measure comes from a dimension, the fact is
first aggregated per dimension key, so the join sees one row per key and
month rather than every fact row; the dimension side is left to adaptive
execution, which broadcasts it only when its measured size is small.  Every
fact row still counts once, because the per-key counts carry the weight.

Months have no year; ``month_no`` is the calendar month of an English month
name (case ignored, nothing else allowed) and null otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import month_number
from creditlake.operators.dimensional import per_key, with_dimension
from creditlake.plans.gold import publish_star, star_from_folder, star_from_silver, with_star
from creditlake.plans.schema import (
    BANKING_KEY,
    CUSTOMER,
    DIM_BANKING,
    DIM_CUSTOMER,
    DIM_PROFILE,
    FACT,
    PROFILE_KEY,
)
from creditlake.plans.silver import month_no_sql
from creditlake.sources import Lake, load_star

Star = Mapping[str, DataFrame]
MONTH_NO = "month_no"


def _month_no() -> Column:
    return month_number(F.col("Month")).alias(MONTH_NO)


def _n() -> Column:
    return F.count(F.lit(1))


def _weighted_sum(value: str, weight: str = "_n") -> Column:
    """Sum of ``value`` counted ``weight`` times; null when every value is null."""
    return F.sum(F.col(value) * F.col(weight))


def _with_month(fact: DataFrame) -> DataFrame:
    return fact.withColumn(MONTH_NO, _month_no())


def total_customers(star: Star) -> DataFrame:
    """Registered customers: rows of the customer dimension with a customer id."""
    return star[DIM_CUSTOMER].agg(F.count(CUSTOMER).alias("total_customers"))


def total_outstanding_debt(star: Star) -> DataFrame:
    """Outstanding debt summed over every customer-month of the fact."""
    return star[FACT].agg(F.sum("Outstanding_Debt").alias("total_outstanding_debt"))


def total_loans(star: Star) -> DataFrame:
    """Loans summed over fact rows, each taking Num_of_Loan from its banking entry."""
    counted = per_key(star[FACT], BANKING_KEY, [], {"_n": _n()})
    joined = with_dimension(counted, star[DIM_BANKING], BANKING_KEY, ["Num_of_Loan"])
    return joined.agg(_weighted_sum("Num_of_Loan").alias("total_loans"))


def total_loans_joined(star: Star) -> DataFrame:
    """Loans over every (fact row, banking row) pair with equal key, and the pair count.

    With the null-skipping key a key can sit on several banking rows, which
    repeats fact rows; ``joined_rows`` minus the fact rows measures that.
    """
    counted = per_key(star[FACT], BANKING_KEY, [], {"_n": _n()})
    dim = star[DIM_BANKING].select(F.col(BANKING_KEY).alias("_k"), "Num_of_Loan")
    joined = counted.join(dim, counted[BANKING_KEY] == dim["_k"], "inner")
    return joined.agg(
        _weighted_sum("Num_of_Loan").alias("total_loans"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("joined_rows"),
    )


def average_emi(star: Star) -> DataFrame:
    """Mean monthly instalment over customer-months that have one."""
    return star[FACT].agg(F.avg("Total_EMI_per_month").alias("average_emi"))


def debt_month_over_month(star: Star) -> DataFrame:
    """Debt per calendar month with the change from the month before.

    At most 13 monthly rows exist (12 months and null), so the comparison
    with the previous month is a join of that small result with itself.
    """
    monthly = _with_month(star[FACT]).groupBy(MONTH_NO).agg(F.sum("Outstanding_Debt").alias("debt"))
    prev = monthly.select((F.col(MONTH_NO) + 1).alias("_next"), F.col("debt").alias("_prev"))
    joined = monthly.join(prev, monthly[MONTH_NO] == prev["_next"], "left")
    change = F.col("debt") - F.col("_prev")
    return joined.select(
        MONTH_NO,
        "debt",
        change.alias("debt_change"),
        F.try_divide(change, F.when(F.col("_prev") != 0, F.col("_prev"))).alias("pct_change"),
    )


def _scores(star: Star, groups: list[str], values: Mapping[str, Column]) -> DataFrame:
    """Fact aggregates per ``groups`` and profile key, with the key's Credit_Score."""
    fact = _with_month(star[FACT]) if MONTH_NO in groups else star[FACT]
    counted = per_key(fact, PROFILE_KEY, groups, {"_n": _n(), **values})
    return with_dimension(counted, star[DIM_PROFILE], PROFILE_KEY, ["Credit_Score", "Credit_Mix"])


def score_distribution(star: Star) -> DataFrame:
    """Customer-months and their share per credit score.

    The grand total is one row, joined to every score row by broadcast (its
    size is fixed at one row), so the score rows stay spread over tasks.
    """
    per_score = _scores(star, [], {}).groupBy("Credit_Score").agg(F.sum("_n").cast("bigint").alias("customer_months"))
    total = per_score.agg(F.sum("customer_months").alias("_total")).withColumn("_one", F.lit(1))
    joined = per_score.withColumn("_one", F.lit(1)).join(F.broadcast(total), "_one")
    return joined.select("Credit_Score", "customer_months", (F.col("customer_months") / F.col("_total")).alias("share"))


def income_by_score(star: Star) -> DataFrame:
    """Average monthly in-hand salary and customer-months per credit score."""
    joined = _scores(
        star, [], {"_s": F.sum("Monthly_Inhand_Salary"), "_c": F.count("Monthly_Inhand_Salary")}
    )
    return joined.groupBy("Credit_Score").agg(
        (F.sum("_s") / F.when(F.sum("_c") > 0, F.sum("_c"))).alias("avg_monthly_income"),
        F.sum("_n").cast("bigint").alias("customer_months"),
    )


def late_payment_split(star: Star) -> DataFrame:
    """Customer-months and customers with late payments ('Yes') or without ('No')."""
    late = F.when(F.col("Num_of_Delayed_Payment") > 0, F.lit("Yes")).otherwise(F.lit("No"))
    return (
        star[FACT]
        .groupBy(late.alias("late"))
        .agg(_n().alias("customer_months"), F.count_distinct(CUSTOMER).alias("customers"))
    )


def monthly_average_delay(star: Star) -> DataFrame:
    """Average payment delay in days per calendar month."""
    return _with_month(star[FACT]).groupBy(MONTH_NO).agg(F.avg("Delay_from_due_date").alias("avg_delay"))


def _monthly_loans(star: Star) -> DataFrame:
    counted = per_key(_with_month(star[FACT]), BANKING_KEY, [MONTH_NO], {"_n": _n()})
    joined = with_dimension(counted, star[DIM_BANKING], BANKING_KEY, ["Num_of_Loan"])
    return joined.groupBy(MONTH_NO).agg(_weighted_sum("Num_of_Loan").alias("loans"))


def monthly_loan_volume(star: Star) -> DataFrame:
    """Loans per calendar month, taken from the banking dimension."""
    return _monthly_loans(star)


def kpis_by_month(star: Star) -> DataFrame:
    """Customers, debt, loans and average instalment for each calendar month."""
    monthly = _with_month(star[FACT]).groupBy(MONTH_NO).agg(
        F.count_distinct(CUSTOMER).alias("customers"),
        F.sum("Outstanding_Debt").alias("debt"),
        F.avg("Total_EMI_per_month").alias("average_emi"),
    )
    loans = _monthly_loans(star).withColumnRenamed(MONTH_NO, "_m")
    joined = monthly.join(loans, monthly[MONTH_NO].eqNullSafe(loans["_m"]), "left")
    return joined.select(MONTH_NO, "customers", "debt", "loans", "average_emi")


def score_by_month(star: Star) -> DataFrame:
    """Credit-score distribution within each calendar month.

    Month totals have at most 13 rows (12 months and null), so they are
    broadcast to the (month, score) rows.
    """
    per_pair = (
        _scores(star, [MONTH_NO], {})
        .groupBy(MONTH_NO, "Credit_Score")
        .agg(F.sum("_n").cast("bigint").alias("customer_months"))
    )
    totals = per_pair.groupBy(F.col(MONTH_NO).alias("_m")).agg(F.sum("customer_months").alias("_total"))
    joined = per_pair.join(F.broadcast(totals), per_pair[MONTH_NO].eqNullSafe(totals["_m"]))
    return joined.select(
        MONTH_NO, "Credit_Score", "customer_months", (F.col("customer_months") / F.col("_total")).alias("share")
    )


def loans_by_type(star: Star) -> DataFrame:
    """Customer-months, loans and debt for each loan-type list, compared whole."""
    counted = per_key(star[FACT], BANKING_KEY, [], {"_n": _n(), "_debt": F.sum("Outstanding_Debt")})
    joined = with_dimension(counted, star[DIM_BANKING], BANKING_KEY, ["Type_of_Loan", "Num_of_Loan"])
    return joined.groupBy("Type_of_Loan").agg(
        F.sum("_n").cast("bigint").alias("customer_months"),
        _weighted_sum("Num_of_Loan").alias("loans"),
        F.sum("_debt").alias("debt"),
    )


def delay_by_credit_mix(star: Star) -> DataFrame:
    """Average delay and delayed-payment count for each credit mix."""
    joined = _scores(
        star,
        [],
        {
            "_sd": F.sum("Delay_from_due_date"),
            "_cd": F.count("Delay_from_due_date"),
            "_sp": F.sum("Num_of_Delayed_Payment"),
            "_cp": F.count("Num_of_Delayed_Payment"),
        },
    )
    return joined.groupBy("Credit_Mix").agg(
        F.sum("_n").cast("bigint").alias("customer_months"),
        (F.sum("_sd") / F.when(F.sum("_cd") > 0, F.sum("_cd"))).alias("avg_delay"),
        (F.sum("_sp") / F.when(F.sum("_cp") > 0, F.sum("_cp"))).alias("avg_delayed_payments"),
    )


HEADLINES = {
    "total_customers": total_customers,
    "total_outstanding_debt": total_outstanding_debt,
    "total_loans": total_loans,
    "average_emi": average_emi,
}


def headline_indicators(star: Star) -> DataFrame:
    """The four headline figures, one row each, as doubles."""
    out = None
    for name, query in HEADLINES.items():
        row = query(star).select(F.lit(name).alias("indicator"), F.col(name).cast("double").alias("value"))
        out = row if out is None else out.unionByName(row)
    return out


# Jobs: each reads the raw tables from ``source_dir`` and returns a DataFrame.


def _job(query, star=star_from_folder):
    def run(spark: SparkSession, source_dir: str) -> DataFrame:
        return query(star(spark, source_dir))

    run.__name__ = query.__name__
    run.__doc__ = query.__doc__
    return run


def dashboard_refresh(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish the star, load it from its folders and compute the headline indicators."""
    lake = lake or Lake.for_job(spark, "dashboard")
    publish_star(spark, source_dir, lake)
    return headline_indicators(load_star(spark, lake.gold_dir))


def total_loans_compat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans over the compatibility star, where shared banking keys repeat fact rows."""
    return total_loans_joined(star_from_silver(spark, source_dir, compat=True))


total_customers_job = _job(total_customers)
total_outstanding_debt_job = _job(total_outstanding_debt)
total_loans_job = _job(total_loans, star_from_silver)
average_emi_job = _job(average_emi)
debt_month_over_month_job = _job(debt_month_over_month)
score_distribution_job = _job(score_distribution)
income_by_score_job = _job(income_by_score, star_from_silver)
late_payment_split_job = _job(late_payment_split)
monthly_average_delay_job = _job(monthly_average_delay)
monthly_loan_volume_job = _job(monthly_loan_volume, star_from_silver)
kpis_by_month_job = _job(kpis_by_month, star_from_silver)
score_by_month_job = _job(score_by_month, star_from_silver)
loans_by_type_job = _job(loans_by_type, star_from_silver)
delay_by_credit_mix_job = _job(delay_by_credit_mix, star_from_silver)


# Reference SQL (DuckDB dialect) over views ``credit_train`` and ``credit_test``:
# the cleaning and star stages followed by each dashboard query written
# directly, joining every fact row to its dimension rows.
_MONTHLY_FACT = f", fact_m AS (SELECT *, {month_no_sql('Month')} AS month_no FROM {FACT})\n"
_WITH_PROFILE = f"{FACT} f LEFT JOIN {DIM_PROFILE} p USING ({PROFILE_KEY})"
_WITH_BANKING = f"{FACT} f LEFT JOIN {DIM_BANKING} b USING ({BANKING_KEY})"

TOTAL_CUSTOMERS_SQL = with_star(f"SELECT count({CUSTOMER}) AS total_customers FROM {DIM_CUSTOMER}")
TOTAL_OUTSTANDING_DEBT_SQL = with_star(f"SELECT sum(Outstanding_Debt) AS total_outstanding_debt FROM {FACT}")
TOTAL_LOANS_SQL = with_star(f"SELECT sum(b.Num_of_Loan) AS total_loans FROM {_WITH_BANKING}")
AVERAGE_EMI_SQL = with_star(f"SELECT avg(Total_EMI_per_month) AS average_emi FROM {FACT}")
DEBT_MONTH_OVER_MONTH_SQL = with_star(_MONTHLY_FACT + """
, monthly AS (SELECT month_no, sum(Outstanding_Debt) AS debt FROM fact_m GROUP BY month_no)
SELECT m.month_no, m.debt, m.debt - p.debt AS debt_change, (m.debt - p.debt) / nullif(p.debt, 0) AS pct_change
FROM monthly m LEFT JOIN monthly p ON p.month_no = m.month_no - 1
""")
SCORE_DISTRIBUTION_SQL = with_star(f"""
SELECT p.Credit_Score, CAST(count(*) AS BIGINT) AS customer_months, count(*) / sum(count(*)) OVER () AS share
FROM {_WITH_PROFILE} GROUP BY p.Credit_Score
""")
INCOME_BY_SCORE_SQL = with_star(f"""
SELECT p.Credit_Score, avg(f.Monthly_Inhand_Salary) AS avg_monthly_income, CAST(count(*) AS BIGINT) AS customer_months
FROM {_WITH_PROFILE} GROUP BY p.Credit_Score
""")
LATE_PAYMENT_SPLIT_SQL = with_star(f"""
SELECT CASE WHEN Num_of_Delayed_Payment > 0 THEN 'Yes' ELSE 'No' END AS late,
       CAST(count(*) AS BIGINT) AS customer_months, CAST(count(DISTINCT {CUSTOMER}) AS BIGINT) AS customers
FROM {FACT} GROUP BY late
""")
MONTHLY_AVERAGE_DELAY_SQL = with_star(
    _MONTHLY_FACT + "SELECT month_no, avg(Delay_from_due_date) AS avg_delay FROM fact_m GROUP BY month_no"
)
MONTHLY_LOAN_VOLUME_SQL = with_star(_MONTHLY_FACT + f"""
SELECT f.month_no, sum(b.Num_of_Loan) AS loans
FROM fact_m f LEFT JOIN {DIM_BANKING} b USING ({BANKING_KEY}) GROUP BY f.month_no
""")
KPIS_BY_MONTH_SQL = with_star(_MONTHLY_FACT + f"""
SELECT f.month_no, CAST(count(DISTINCT f.{CUSTOMER}) AS BIGINT) AS customers, sum(f.Outstanding_Debt) AS debt,
       sum(b.Num_of_Loan) AS loans, avg(f.Total_EMI_per_month) AS average_emi
FROM fact_m f LEFT JOIN {DIM_BANKING} b USING ({BANKING_KEY}) GROUP BY f.month_no
""")
SCORE_BY_MONTH_SQL = with_star(_MONTHLY_FACT + f"""
SELECT f.month_no, p.Credit_Score, CAST(count(*) AS BIGINT) AS customer_months,
       count(*) / sum(count(*)) OVER (PARTITION BY f.month_no) AS share
FROM fact_m f LEFT JOIN {DIM_PROFILE} p USING ({PROFILE_KEY}) GROUP BY f.month_no, p.Credit_Score
""")
LOANS_BY_TYPE_SQL = with_star(f"""
SELECT b.Type_of_Loan, CAST(count(*) AS BIGINT) AS customer_months, sum(b.Num_of_Loan) AS loans,
       sum(f.Outstanding_Debt) AS debt
FROM {_WITH_BANKING} GROUP BY b.Type_of_Loan
""")
DELAY_BY_CREDIT_MIX_SQL = with_star(f"""
SELECT p.Credit_Mix, CAST(count(*) AS BIGINT) AS customer_months, avg(f.Delay_from_due_date) AS avg_delay,
       avg(f.Num_of_Delayed_Payment) AS avg_delayed_payments
FROM {_WITH_PROFILE} GROUP BY p.Credit_Mix
""")
HEADLINE_INDICATORS_SQL = with_star(f"""
SELECT 'total_customers' AS indicator, CAST(count({CUSTOMER}) AS DOUBLE) AS value FROM {DIM_CUSTOMER}
UNION ALL SELECT 'total_outstanding_debt', sum(Outstanding_Debt) FROM {FACT}
UNION ALL SELECT 'total_loans', sum(b.Num_of_Loan) FROM {_WITH_BANKING}
UNION ALL SELECT 'average_emi', avg(Total_EMI_per_month) FROM {FACT}
""")
TOTAL_LOANS_COMPAT_SQL = with_star(f"""
SELECT sum(b.Num_of_Loan) AS total_loans, CAST(count(*) AS BIGINT) AS joined_rows
FROM {FACT}_compat f JOIN {DIM_BANKING}_compat b USING ({BANKING_KEY})
""")
