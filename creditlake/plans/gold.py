"""Gold layer: the credit star schema built from one silver snapshot.

* ``dim_cliente``            - one row per customer (null customer included)
* ``dim_perfil_credito``     - distinct credit-profile tuples, keyed by content hash
* ``dim_bancarizacao``       - distinct banking tuples, keyed by content hash
* ``fato_historico_credito`` - one row per silver row with both keys and 11 measures

The fact computes its dimension keys from its own attributes, so building it
is a single projection with no join and no shuffle.  Dimensions are a
``distinct`` or a ``groupBy`` (one shuffle each, with map-side combine).

By default a null attribute is hashed as ``<null>`` so keys are unique per
tuple.  ``compat=True`` uses the legacy formula, which skips nulls, so
distinct tuples can share a key; it is meant for reproducing old tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import month_number
from creditlake.operators.dimensional import attribute_dimension, content_key, star_join
from creditlake.plans.schema import (
    BANKING_ATTRIBUTES,
    BANKING_KEY,
    CUSTOMER,
    DIM_BANKING,
    DIM_CUSTOMER,
    DIM_PROFILE,
    FACT,
    FACT_COLUMNS,
    GOLD_KEYS,
    PROFILE_ATTRIBUTES,
    PROFILE_KEY,
    RECORD_KEY,
)
from creditlake.plans.silver import CLEANING_STAGES, month_no_sql, publish_silver, silver_from_folder
from creditlake.sources import Lake, export_tables, load_star, read_raw_sources

DIMENSION_ATTRIBUTES: dict[str, tuple[str, tuple[str, ...]]] = {
    "profile": (PROFILE_KEY, PROFILE_ATTRIBUTES),
    "banking": (BANKING_KEY, BANKING_ATTRIBUTES),
}


def profile_key(df: DataFrame, compat: bool = False) -> Column:
    """Credit-profile key of each row of ``df``."""
    return content_key(df, PROFILE_ATTRIBUTES, skip_nulls=compat)


def banking_key(df: DataFrame, compat: bool = False) -> Column:
    """Banking key of each row of ``df``."""
    return content_key(df, BANKING_ATTRIBUTES, skip_nulls=compat)


def dim_customer(silver: DataFrame) -> DataFrame:
    """One row per customer: a name, the highest age and an occupation.

    Name and occupation are the smallest non-null value of the customer's
    rows, which is repeatable whatever the partitioning.  All rows of a null
    customer form one row.
    """
    return silver.groupBy(CUSTOMER).agg(
        F.min("Name").alias("Name"), F.max("Age").alias("Age"), F.min("Occupation").alias("Occupation")
    )


def dim_credit_profile(silver: DataFrame, compat: bool = False) -> DataFrame:
    """Distinct credit-profile tuples with their content key."""
    return attribute_dimension(silver, PROFILE_ATTRIBUTES, PROFILE_KEY, skip_nulls=compat)


def dim_banking(silver: DataFrame, compat: bool = False) -> DataFrame:
    """Distinct banking tuples with their content key."""
    return attribute_dimension(silver, BANKING_ATTRIBUTES, BANKING_KEY, skip_nulls=compat)


def fact_credit_history(silver: DataFrame, compat: bool = False) -> DataFrame:
    """One row per silver row: identifiers, both keys, the measures."""
    keyed = silver.withColumns({PROFILE_KEY: profile_key(silver, compat), BANKING_KEY: banking_key(silver, compat)})
    return keyed.select(*FACT_COLUMNS)


def row_keys(silver: DataFrame, compat: bool = False) -> DataFrame:
    """Both dimension keys of every silver row."""
    return silver.select(
        CUSTOMER, "Month", profile_key(silver, compat).alias(PROFILE_KEY), banking_key(silver, compat).alias(BANKING_KEY)
    )


def gold_tables(silver: DataFrame, compat: bool = False) -> dict[str, DataFrame]:
    """The four star tables derived from one silver snapshot."""
    return {
        DIM_CUSTOMER: dim_customer(silver),
        DIM_PROFILE: dim_credit_profile(silver, compat),
        DIM_BANKING: dim_banking(silver, compat),
        FACT: fact_credit_history(silver, compat),
    }


def table_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``row_count`` and ``key_count`` (distinct key tuples, null one value).

    Counted as rows per key first, so the key shuffle carries one row per key
    per map task.
    """
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.sum("_n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("key_count"))
        .select(F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"), "key_count")
    )


def star_summary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row and key counts of each table, one row per table."""
    out = None
    for name, df in tables.items():
        row = table_counts(df, GOLD_KEYS[name]).select(F.lit(name).alias("table_name"), "row_count", "key_count")
        out = row if out is None else out.unionByName(row)
    return out


def attach_dimensions(star: Mapping[str, DataFrame]) -> DataFrame:
    """Every fact row with its customer, profile and banking attributes."""
    fact = star[FACT]
    joined = star_join(
        fact,
        [
            (star[DIM_CUSTOMER], CUSTOMER, ["Name", "Age", "Occupation"]),
            (star[DIM_PROFILE], PROFILE_KEY, ["Credit_Score", "Credit_Mix"]),
            (star[DIM_BANKING], BANKING_KEY, ["Type_of_Loan", "Num_of_Loan"]),
        ],
        null_safe=[CUSTOMER],
    )
    return joined.select(
        "ID", CUSTOMER, "Month", PROFILE_KEY, BANKING_KEY, "Name", "Age", "Occupation",
        "Credit_Score", "Credit_Mix", "Type_of_Loan", "Num_of_Loan", "Outstanding_Debt",
    )


def key_repeats(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``failures``, the rows beyond the first per key (null one key)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).agg(
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("failures")
    )


def orphans(fact: DataFrame, dim: DataFrame, key: str, null_safe: bool = False) -> DataFrame:
    """Fact rows whose key has no dimension row, counted per key before the anti join."""
    per_key = fact.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    keys = dim.select(F.col(key).alias("_k")).distinct()
    cond = per_key[key].eqNullSafe(keys["_k"]) if null_safe else per_key[key] == keys["_k"]
    return per_key.join(keys, cond, "left_anti").agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("failures"))


def integrity_checks(silver: DataFrame, star: Mapping[str, DataFrame], layers: Sequence[DataFrame] = ()) -> DataFrame:
    """One row per star invariant with the number of offending rows."""
    fact = star[FACT]
    sides = silver.select(F.lit(1).alias("_s"), F.lit(0).alias("_f")).unionByName(
        fact.select(F.lit(0).alias("_s"), F.lit(1).alias("_f"))
    )
    difference = sides.agg(F.abs(F.coalesce(F.sum("_f"), F.lit(0)) - F.coalesce(F.sum("_s"), F.lit(0))).alias("failures"))
    ssn = int(any("SSN" in df.columns for df in [silver, *star.values(), *layers]))
    checks = [
        ("silver_key_repeats", key_repeats(silver, RECORD_KEY)),
        ("fact_row_difference", difference),
        ("customer_key_repeats", key_repeats(star[DIM_CUSTOMER], [CUSTOMER])),
        ("profile_key_repeats", key_repeats(star[DIM_PROFILE], [PROFILE_KEY])),
        ("banking_key_repeats", key_repeats(star[DIM_BANKING], [BANKING_KEY])),
        ("fact_customer_orphans", orphans(fact, star[DIM_CUSTOMER], CUSTOMER, null_safe=True)),
        ("fact_profile_orphans", orphans(fact, star[DIM_PROFILE], PROFILE_KEY)),
        ("fact_banking_orphans", orphans(fact, star[DIM_BANKING], BANKING_KEY)),
        ("ssn_present", difference.select(F.lit(ssn).cast("bigint").alias("failures"))),
    ]
    out = None
    for name, df in checks:
        row = df.select(F.lit(name).alias("check_name"), F.col("failures").cast("bigint").alias("failures"))
        out = row if out is None else out.unionByName(row)
    return out


def key_collisions(silver: DataFrame) -> DataFrame:
    """Distinct tuples, distinct keys and colliding tuples per dimension and key formula."""
    out = None
    for dimension, (_, attrs) in DIMENSION_ATTRIBUTES.items():
        tuples = silver.select(*attrs).distinct()
        for formula, skip in (("default", False), ("compat", True)):
            row = (
                tuples.select(content_key(tuples, attrs, skip_nulls=skip).alias("_key"))
                .groupBy("_key")
                .agg(F.count(F.lit(1)).alias("_n"))
                .agg(
                    F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("tuples"),
                    F.count(F.lit(1)).alias("keys"),
                    F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).cast("bigint").alias("colliding_tuples"),
                )
                .select(F.lit(dimension).alias("dimension"), F.lit(formula).alias("formula"), "tuples", "keys", "colliding_tuples")
            )
            out = row if out is None else out.unionByName(row)
    return out


def month_tenure(fact: DataFrame, month_no: Column) -> DataFrame:
    """Months held, first and last calendar month and the latest debt per customer."""
    per_month = fact.groupBy(CUSTOMER, month_no.alias("month_no")).agg(
        F.count(F.lit(1)).alias("_n"), F.max("Outstanding_Debt").alias("_debt")
    )
    latest = F.max_by(F.struct("_n", "_debt"), F.col("month_no"))
    return per_month.groupBy(CUSTOMER).agg(
        F.sum("_n").cast("bigint").alias("months"),
        F.min("month_no").alias("first_month"),
        F.max("month_no").alias("last_month"),
        F.when(latest["_n"] == 1, latest["_debt"]).alias("latest_debt"),
    )


def publish_star(spark: SparkSession, source_dir: str, lake: Lake, compat: bool = False) -> dict[str, DataFrame]:
    """Build silver and the star from the raw tables, write both, return the star read back."""
    silver = publish_silver(spark, read_raw_sources(spark, source_dir), lake, compat=compat)
    export_tables(gold_tables(silver, compat), lake.gold_dir)
    return load_star(spark, lake.gold_dir)


def star_from_folder(spark: SparkSession, source_dir: str, compat: bool = False) -> dict[str, DataFrame]:
    """The star computed from the raw tables in one lazy plan (nothing written).

    Fits queries of one table, whose scans then read only the columns they
    need.  With several tables, silver would be cleaned for each of them; see
    :func:`star_from_silver`.
    """
    return gold_tables(silver_from_folder(spark, source_dir, compat=compat), compat)


def star_from_silver(spark: SparkSession, source_dir: str, compat: bool = False) -> dict[str, DataFrame]:
    """The star on top of silver that is cleaned and written once, for queries of several tables."""
    lake = Lake.for_job(spark, "star_compat" if compat else "star")
    return gold_tables(publish_silver(spark, read_raw_sources(spark, source_dir), lake, compat=compat), compat)


# Jobs: each reads the raw tables from ``source_dir`` and returns a DataFrame.


def build_gold(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Publish silver and the four star tables, replacing earlier ones; summarise them."""
    lake = lake or Lake.for_job(spark, "gold")
    return star_summary(publish_star(spark, source_dir, lake))


def build_gold_compat(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """As :func:`build_gold` from the compatibility silver with the null-skipping key."""
    lake = lake or Lake.for_job(spark, "gold_compat")
    return star_summary(publish_star(spark, source_dir, lake, compat=True))


def customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension."""
    return dim_customer(silver_from_folder(spark, source_dir))


def profile_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The credit-profile dimension."""
    return dim_credit_profile(silver_from_folder(spark, source_dir))


def banking_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The banking dimension."""
    return dim_banking(silver_from_folder(spark, source_dir))


def credit_history_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """The monthly credit-history fact."""
    return fact_credit_history(silver_from_folder(spark, source_dir))


def silver_row_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile and banking keys of every silver row."""
    return row_keys(silver_from_folder(spark, source_dir))


def surrogate_key_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many distinct attribute tuples share a key under each formula.

    Silver is written once, since each dimension reads it.
    """
    return key_collisions(publish_silver(spark, read_raw_sources(spark, source_dir), Lake.for_job(spark, "collisions")))


def fact_with_dimensions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with its dimension attributes attached, one row per fact row."""
    return attach_dimensions(star_from_silver(spark, source_dir))


def star_integrity(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Build and publish the star, then check its invariants on the published tables."""
    lake = lake or Lake.for_job(spark, "integrity")
    star = publish_star(spark, source_dir, lake)
    silver = spark.read.parquet(lake.silver)
    return integrity_checks(silver, star)


def customer_tenure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months held, first and last month and the latest debt of each customer."""
    fact = star_from_folder(spark, source_dir)[FACT]
    return month_tenure(fact, month_number(F.col("Month")))



# Reference SQL (DuckDB dialect) over views ``credit_train`` and ``credit_test``.
# ``STAR_STAGES`` continues the cleaning stages with the four star tables, built
# from silver (default keys) and from the compatibility silver (keys that skip
# nulls); each constant below selects from them.
_DOUBLE_ATTRIBUTES = {"Changed_Credit_Limit", "Num_of_Loan", "Num_Bank_Accounts", "Num_Credit_Card"}


def key_sql(attrs: Sequence[str], compat: bool = False) -> str:
    """SQL for the content key of ``attrs``; ``compat`` skips null attributes."""
    texts = []
    for a in attrs:
        t = f"CASE WHEN {a} = 0 THEN '0.0' ELSE CAST({a} AS VARCHAR) END" if a in _DOUBLE_ATTRIBUTES else a
        texts.append(t if compat else f"coalesce({t}, '<null>')")
    return f"md5(concat_ws('||', {', '.join(texts)}))"


def _star_sql(silver: str, suffix: str, compat: bool) -> str:
    profile, banking = ", ".join(PROFILE_ATTRIBUTES), ", ".join(BANKING_ATTRIBUTES)
    return f"""
dim_cliente{suffix} AS (
  SELECT Customer_ID, min(Name) AS Name, max(Age) AS Age, min(Occupation) AS Occupation FROM {silver} GROUP BY Customer_ID
),
dim_perfil_credito{suffix} AS (
  SELECT {key_sql(PROFILE_ATTRIBUTES, compat)} AS {PROFILE_KEY}, * FROM (SELECT DISTINCT {profile} FROM {silver})
),
dim_bancarizacao{suffix} AS (
  SELECT {key_sql(BANKING_ATTRIBUTES, compat)} AS {BANKING_KEY}, * FROM (SELECT DISTINCT {banking} FROM {silver})
),
fato_historico_credito{suffix} AS (
  SELECT ID, Customer_ID, Month, {key_sql(PROFILE_ATTRIBUTES, compat)} AS {PROFILE_KEY},
         {key_sql(BANKING_ATTRIBUTES, compat)} AS {BANKING_KEY}, {", ".join(FACT_COLUMNS[5:])}
  FROM {silver}
)"""


STAR_STAGES = f"{CLEANING_STAGES},{_star_sql('silver', '', False)},{_star_sql('silver_compat', '_compat', True)}"


def with_star(select: str) -> str:
    """A full query: cleaning and star stages followed by ``select``."""
    return f"WITH {STAR_STAGES}\n{select}"


def _distinct_keys_sql(table: str, keys: Sequence[str]) -> str:
    return f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {table}))"


def _summary_sql(suffix: str) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}{suffix}) AS row_count, "
        f"{_distinct_keys_sql(name + suffix, GOLD_KEYS[name])} AS key_count"
        for name in (DIM_CUSTOMER, DIM_PROFILE, DIM_BANKING, FACT)
    )


ROW_KEYS_SQL = with_star(
    f"SELECT Customer_ID, Month, {PROFILE_KEY}, {BANKING_KEY} FROM {FACT}"
)
CUSTOMER_DIMENSION_SQL = with_star(f"SELECT * FROM {DIM_CUSTOMER}")
PROFILE_DIMENSION_SQL = with_star(f"SELECT * FROM {DIM_PROFILE}")
BANKING_DIMENSION_SQL = with_star(f"SELECT * FROM {DIM_BANKING}")
FACT_SQL = with_star(f"SELECT * FROM {FACT}")
GOLD_SUMMARY_SQL = with_star(_summary_sql(""))
GOLD_COMPAT_SUMMARY_SQL = with_star(_summary_sql("_compat"))
KEY_COLLISIONS_SQL = with_star("\nUNION ALL\n".join(
    f"""SELECT '{dim}' AS dimension, '{formula}' AS formula, count(*) AS tuples, count(DISTINCT k) AS keys,
       count(*) FILTER (WHERE n > 1) AS colliding_tuples
FROM (SELECT k, count(*) OVER (PARTITION BY k) AS n
      FROM (SELECT {key_sql(attrs, formula == 'compat')} AS k FROM (SELECT DISTINCT {', '.join(attrs)} FROM silver)))"""
    for dim, (_, attrs) in DIMENSION_ATTRIBUTES.items()
    for formula in ("default", "compat")
))


def _repeats_sql(table: str, keys: Sequence[str]) -> str:
    return f"(SELECT count(*) - {_distinct_keys_sql(table, keys)} FROM {table})"


def _orphans_sql(key: str, dim: str) -> str:
    return f"(SELECT count(*) FROM {FACT} f WHERE NOT EXISTS (SELECT 1 FROM {dim} d WHERE d.{key} IS NOT DISTINCT FROM f.{key}))"


STAR_INTEGRITY_SQL = with_star(f"""
SELECT * FROM (VALUES
  ('silver_key_repeats', {_repeats_sql('silver', RECORD_KEY)}),
  ('fact_row_difference', abs((SELECT count(*) FROM {FACT}) - (SELECT count(*) FROM silver))),
  ('customer_key_repeats', {_repeats_sql(DIM_CUSTOMER, [CUSTOMER])}),
  ('profile_key_repeats', {_repeats_sql(DIM_PROFILE, [PROFILE_KEY])}),
  ('banking_key_repeats', {_repeats_sql(DIM_BANKING, [BANKING_KEY])}),
  ('fact_customer_orphans', {_orphans_sql(CUSTOMER, DIM_CUSTOMER)}),
  ('fact_profile_orphans', {_orphans_sql(PROFILE_KEY, DIM_PROFILE).replace('IS NOT DISTINCT FROM', '=')}),
  ('fact_banking_orphans', {_orphans_sql(BANKING_KEY, DIM_BANKING).replace('IS NOT DISTINCT FROM', '=')}),
  ('ssn_present', 0)
) AS checks(check_name, failures)
""")
CUSTOMER_TENURE_SQL = with_star(f"""
, per_month AS (
  SELECT Customer_ID, {month_no_sql('Month')} AS month_no, count(*) AS n, max(Outstanding_Debt) AS debt
  FROM {FACT} GROUP BY ALL
)
SELECT Customer_ID, CAST(sum(n) AS BIGINT) AS months, min(month_no) AS first_month, max(month_no) AS last_month,
       CASE WHEN arg_max({{'n': n, 'debt': debt}}, month_no).n = 1
            THEN arg_max({{'n': n, 'debt': debt}}, month_no).debt END AS latest_debt
FROM per_month GROUP BY Customer_ID
""")
STAR_JOIN_SQL = with_star(f"""
SELECT f.ID, f.{CUSTOMER}, f.Month, f.{PROFILE_KEY}, f.{BANKING_KEY}, c.Name, c.Age, c.Occupation,
       p.Credit_Score, p.Credit_Mix, b.Type_of_Loan, b.Num_of_Loan, f.Outstanding_Debt
FROM {FACT} f
LEFT JOIN {DIM_CUSTOMER} c ON c.{CUSTOMER} IS NOT DISTINCT FROM f.{CUSTOMER}
LEFT JOIN {DIM_PROFILE} p ON p.{PROFILE_KEY} = f.{PROFILE_KEY}
LEFT JOIN {DIM_BANKING} b ON b.{BANKING_KEY} = f.{BANKING_KEY}
""")
