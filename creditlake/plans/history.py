"""Customer history over several years, built from dated deliveries.

The monthly files name a month without its year, so months of different years
can't be told apart.  Dated deliveries can: a record is for the latest month of
its name that had ended when the record was loaded.  Late and corrected records
find their place in this way, whatever the order in which deliveries arrive.

From the history follow debt across year ends, the periods in which customers
stayed the same, customers active in any span of months, and how long a credit
score lasts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlake.functions import month_number, parse_number
from creditlake.operators.cleaning import drop_sensitive, missing_to_null, sentinel_to_null
from creditlake.operators.grouping import dedup_keep_first, packed_position
from creditlake.plans.schema import CUSTOMER, LABEL, OCCUPATION_PLACEHOLDER, SENSITIVE_COLUMNS
from creditlake.plans.silver import missing_sql, month_no_sql, parsed_sql
from creditlake.sources import Lake, overwrite_parquet, read_table

DELIVERIES = "credit_deliveries"
RECORD, LOADED = "record_no", "loaded_on"

# What makes a period of a customer's history.
PERIOD_ATTRIBUTES = ("Occupation", "Payment_of_Min_Amount", LABEL)
# Credit scores from best to worst.
SCORES = ("Good", "Standard", "Poor")
# Size of a month's summary: 2 to this power cells, about 16 KB, for counts within about 1 percent.
SUMMARY_BITS = 14


def record_month(month: Column, loaded: Column) -> Column:
    """First day of the latest month of that name that ended before ``loaded``; null for other names."""
    same_year = F.make_date(F.year(loaded), month_number(month), F.lit(1))
    return F.when(F.add_months(same_year, 1) <= loaded, same_year).otherwise(F.add_months(same_year, -12))


def dated(deliveries: DataFrame) -> DataFrame:
    """Delivered records with missing cells null; the name of the month makes way for its first day."""
    return missing_to_null(deliveries).withColumn("month", record_month(F.col("Month"), F.col(LOADED)))


def latest_records(records: DataFrame) -> DataFrame:
    """One whole record for each customer and month: the one loaded last, then the one that arrived last."""
    order = records.withColumn("_day", F.unix_date(LOADED)).withColumn("_latest", -packed_position("_day", RECORD))
    return dedup_keep_first(order, [CUSTOMER, "month"], "_latest").drop("_day", "_latest")


def publish_history(spark: SparkSession, deliveries: DataFrame, lake: Lake) -> DataFrame:
    """Write the history, replacing the last one, and return it.

    Records without a customer or a month go to a quarantine of their own.
    Neither holds social security numbers.
    """
    records = dated(drop_sensitive(deliveries, SENSITIVE_COLUMNS))
    usable = F.col(CUSTOMER).isNotNull() & F.col("month").isNotNull()
    overwrite_parquet(records.filter(~usable), lake.quarantine("undated"))
    overwrite_parquet(latest_records(records.filter(usable)), lake.history("records"))
    return spark.read.parquet(lake.history("records"))


def monthly_debt(history: DataFrame) -> DataFrame:
    """Customers and debt of each month, and how the debt changed from the calendar month before."""
    monthly = history.groupBy("month").agg(F.count(F.lit(1)).alias("customers"), F.sum(parse_number("Outstanding_Debt")).alias("debt"))
    before = monthly.select(F.add_months("month", 1).alias("_next"), F.col("debt").alias("_before"))
    change = F.col("debt") - F.col("_before")
    share = F.try_divide(change, F.when(F.col("_before") != 0, F.col("_before")))
    joined = monthly.join(before, F.col("month") == F.col("_next"), "left")
    return joined.select("month", "customers", "debt", change.alias("debt_change"), share.alias("pct_change"))


def periods(history: DataFrame) -> DataFrame:
    """The periods in which a customer's attributes stayed the same.

    A missing attribute is what it last was.  Months in which a customer is
    missing don't end a period.  ``valid_to`` is the first month of the next
    period, null for the current one; ``months`` counts the records.
    """
    in_order = Window.partitionBy(CUSTOMER).orderBy("month")
    rows = sentinel_to_null(history.select(CUSTOMER, "month", *PERIOD_ATTRIBUTES), "Occupation", OCCUPATION_PLACEHOLDER)
    rows = rows.withColumns({name: F.last(name, ignorenulls=True).over(in_order) for name in PERIOD_ATTRIBUTES})
    now = F.struct(*PERIOD_ATTRIBUTES)
    rows = rows.withColumn("_new", (~now.eqNullSafe(F.lag(now).over(in_order))).cast("int"))
    numbered = rows.withColumn("_period", F.sum("_new").over(in_order))
    found = numbered.groupBy(CUSTOMER, "_period", *PERIOD_ATTRIBUTES).agg(F.min("month").alias("valid_from"), F.count(F.lit(1)).alias("months"))
    ends = F.lead("valid_from").over(Window.partitionBy(CUSTOMER).orderBy("valid_from"))
    return found.select(CUSTOMER, "valid_from", ends.alias("valid_to"), *PERIOD_ATTRIBUTES, "months")


def attributes_at(dimension: DataFrame, month: Column) -> DataFrame:
    """The rows of :func:`periods` that were valid in ``month``, at most one for each customer."""
    return dimension.filter((F.col("valid_from") <= month) & (F.col("valid_to").isNull() | (F.col("valid_to") > month)))


def summarise_customers(history: DataFrame, path: str) -> None:
    """Write one small summary of the customers of each month in ``history``.

    The summaries of other months in ``path`` stay as they are, so a new month
    needs only its own records.
    """
    summaries = history.groupBy("month").agg(F.hll_sketch_agg(CUSTOMER, F.lit(SUMMARY_BITS)).alias("customers"))
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def customers_of_spans(summaries: DataFrame) -> DataFrame:
    """Distinct customers of every span of months, from the monthly summaries alone.

    A customer of several months counts once.  Counts are estimates; those of
    small spans are nearly exact.
    """
    # One row with a few dates, joined to one row per month.
    months = summaries.agg(F.collect_set("month").alias("_months")).withColumn("_one", F.lit(1))
    starts = F.explode(F.filter("_months", lambda start: start <= F.col("month")))
    rows = summaries.withColumn("_one", F.lit(1)).join(F.broadcast(months), "_one").select("month", "customers", starts.alias("from_month"))
    growing = F.hll_union_agg("customers").over(Window.partitionBy("from_month").orderBy("month"))
    return rows.select("from_month", F.col("month").alias("to_month"), F.hll_sketch_estimate(growing).alias("customers"))


def survival(history: DataFrame) -> DataFrame:
    """How likely customers still have their first score, or a better one, after so many months.

    This is the Kaplan-Meier estimate: customers who left, or whose score hasn't
    worsened yet, count as long as they were seen.  Customers who start with the
    worst score can't worsen and are left out.
    """
    place = F.array_position(F.array(*(F.lit(score.lower()) for score in SCORES)), F.lower(LABEL)).cast("int")
    scored = history.select(CUSTOMER, (F.year("month") * 12 + F.month("month")).alias("at"), place.alias("score")).filter("score > 0")
    first = F.first("score").over(Window.partitionBy(CUSTOMER).orderBy("at"))
    customers = scored.withColumn("first", first).groupBy(CUSTOMER, "first").agg(
        F.min("at").alias("start"), F.max("at").alias("end"), F.min(F.when(F.col("score") > F.col("first"), F.col("at"))).alias("worse")
    )
    months = (F.coalesce("worse", "end") - F.col("start")).cast("int").alias("months")
    followed = customers.select("first", months, "worse").filter((F.col("first") < len(SCORES)) & (F.col("months") > 0))
    counts = followed.groupBy("first", "months").agg(F.count(F.lit(1)).alias("customers"), F.count("worse").alias("worsened"))
    score = Window.partitionBy("first")
    risk = counts.withColumn("at_risk", F.sum("customers").over(score.orderBy(F.desc("months"))))
    kept = F.product(1 - F.col("worsened") / F.col("at_risk")).over(score.orderBy("months"))
    name = F.element_at(F.array(*map(F.lit, SCORES)), F.col("first"))
    return risk.select(name.alias("from_score"), "months", "at_risk", "worsened", kept.alias("survival"))


# Jobs: each reads the deliveries from ``source_dir`` and returns a DataFrame.


def _history(spark: SparkSession, source_dir: str, lake: Lake) -> DataFrame:
    return publish_history(spark, read_table(spark, source_dir, DELIVERIES), lake)


def history_refresh(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rebuild the history from all deliveries; return customers and debt by month."""
    return monthly_debt(_history(spark, source_dir, lake or Lake.for_job(spark, "history")))


def customer_periods(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rebuild the history and publish the customer dimension with its periods."""
    lake = lake or Lake.for_job(spark, "periods")
    overwrite_parquet(periods(_history(spark, source_dir, lake)), lake.history("customer_periods"))
    return spark.read.parquet(lake.history("customer_periods"))


def active_customers(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Summarise each month's customers, then count those of every span from the summaries."""
    lake = lake or Lake.for_job(spark, "active")
    summarise_customers(_history(spark, source_dir, lake), lake.history("customer_summaries"))
    return customers_of_spans(spark.read.parquet(lake.history("customer_summaries")))


def score_survival(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """How long customers keep their first credit score before it worsens."""
    return survival(_history(spark, source_dir, lake or Lake.for_job(spark, "survival")))


# Reference SQL (DuckDB dialect) over the view ``credit_deliveries``.
_KEPT = (CUSTOMER, "Month", "Occupation", "Outstanding_Debt", "Payment_of_Min_Amount", LABEL)
HISTORY_STAGES = f"""
cells AS (SELECT record_no, loaded_on, {", ".join(f"{missing_sql(c)} AS {c}" for c in _KEPT)} FROM credit_deliveries),
candidates AS (
  SELECT *, make_date(CAST(year(loaded_on) AS INTEGER) - back, {month_no_sql("Month")}, 1) AS first_day
  FROM cells, (VALUES (0), (1)) AS years(back)
),
records AS (
  SELECT * EXCLUDE (first_day, back), max(first_day) AS month_start FROM candidates
  WHERE first_day + INTERVAL 1 MONTH <= loaded_on GROUP BY ALL
),
history AS (
  SELECT * FROM records WHERE Customer_ID IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY Customer_ID, month_start ORDER BY loaded_on DESC, record_no DESC) = 1
)"""
MONTHLY_DEBT_SQL = f"""
WITH {HISTORY_STAGES},
monthly AS (SELECT month_start, count(*) AS customers, sum({parsed_sql("Outstanding_Debt")}) AS debt FROM history GROUP BY month_start)
SELECT m.month_start AS month, m.customers, m.debt, m.debt - p.debt AS debt_change, (m.debt - p.debt) / nullif(p.debt, 0) AS pct_change
FROM monthly m LEFT JOIN monthly p ON p.month_start + INTERVAL 1 MONTH = m.month_start
"""
PERIODS_SQL = f"""
WITH {HISTORY_STAGES},
filled AS (
  SELECT Customer_ID, month_start,
         last_value(CASE WHEN Occupation <> '{OCCUPATION_PLACEHOLDER}' THEN Occupation END IGNORE NULLS) OVER w AS Occupation,
         last_value(Payment_of_Min_Amount IGNORE NULLS) OVER w AS Payment_of_Min_Amount,
         last_value(Credit_Score IGNORE NULLS) OVER w AS Credit_Score
  FROM history WINDOW w AS (PARTITION BY Customer_ID ORDER BY month_start)
),
-- A run is numbered by the difference between two row numbers, which stays the same within it.
runs AS (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID ORDER BY month_start)
          - row_number() OVER (PARTITION BY Customer_ID, Occupation, Payment_of_Min_Amount, Credit_Score ORDER BY month_start) AS run
  FROM filled
)
SELECT Customer_ID, min(month_start) AS valid_from,
       lead(min(month_start)) OVER (PARTITION BY Customer_ID ORDER BY min(month_start)) AS valid_to,
       Occupation, Payment_of_Min_Amount, Credit_Score, count(*) AS months
FROM runs GROUP BY Customer_ID, run, Occupation, Payment_of_Min_Amount, Credit_Score
"""
SPANS_SQL = f"""
WITH {HISTORY_STAGES}, months AS (SELECT DISTINCT month_start FROM history)
SELECT a.month_start AS from_month, b.month_start AS to_month, count(DISTINCT h.Customer_ID) AS customers
FROM months a JOIN months b ON a.month_start <= b.month_start JOIN history h ON h.month_start BETWEEN a.month_start AND b.month_start
GROUP BY a.month_start, b.month_start
"""
SURVIVAL_SQL = f"""
WITH {HISTORY_STAGES},
scored AS (
  SELECT Customer_ID, year(month_start) * 12 + month(month_start) AS month_no, list_position(['good', 'standard', 'poor'], lower(Credit_Score)) AS score
  FROM history WHERE lower(Credit_Score) IN ('good', 'standard', 'poor')
),
started AS (SELECT Customer_ID, min(month_no) AS start, arg_min(score, month_no) AS first_score FROM scored GROUP BY Customer_ID),
followed AS (
  SELECT first_score, coalesce(min(month_no) FILTER (WHERE score > first_score), max(month_no)) - start AS months,
         count(*) FILTER (WHERE score > first_score) > 0 AS worse
  FROM scored JOIN started USING (Customer_ID) WHERE first_score < 3 GROUP BY Customer_ID, first_score, start
),
steps AS (
  SELECT d.first_score, d.months, count(*) AS at_risk, count(*) FILTER (WHERE f.months = d.months AND f.worse) AS worsened
  FROM (SELECT DISTINCT first_score, months FROM followed WHERE months > 0) d
  JOIN followed f ON f.first_score = d.first_score AND f.months >= d.months GROUP BY d.first_score, d.months
)
SELECT ['Good', 'Standard', 'Poor'][s.first_score] AS from_score, CAST(s.months AS INTEGER) AS months, s.at_risk, s.worsened,
       (SELECT product(1 - e.worsened / e.at_risk) FROM steps e WHERE e.first_score = s.first_score AND e.months <= s.months) AS survival
FROM steps s
"""
