"""Star schema and dashboard rules on small hand-built sources, plus invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from creditlake.plans import dashboard
from creditlake.plans.gold import attach_dimensions, dim_customer, gold_tables, integrity_checks
from creditlake.plans.schema import BANKING_KEY, DIM_BANKING, DIM_CUSTOMER, DIM_PROFILE, FACT, PROFILE_KEY
from creditlake.plans.silver import clean, silver_from_folder
from rows import sources


def star_of(spark, train, compat=False):
    return gold_tables(clean(sources(spark, train=train), compat=compat), compat)


def test_null_banking_attributes_keep_tuples_apart(spark):
    train = [
        {"Customer_ID": "CUS_a", "Type_of_Loan": "Auto", "Num_of_Loan": None, "Num_Bank_Accounts": "3", "Num_Credit_Card": "4"},
        {"Customer_ID": "CUS_b", "Type_of_Loan": "Auto", "Num_of_Loan": "3", "Num_Bank_Accounts": None, "Num_Credit_Card": "4"},
    ]
    dim = star_of(spark, train)[DIM_BANKING]
    assert dim.count() == 2 and dim.select(BANKING_KEY).distinct().count() == 2
    compat = star_of(spark, train, compat=True)[DIM_BANKING]
    assert compat.count() == 2 and compat.select(BANKING_KEY).distinct().count() == 1


def test_key_of_a_whole_number_is_hashed_as_a_double(spark):
    fact = star_of(spark, [{"Num_of_Loan": "2"}])[FACT]
    expected = F.md5(F.lit("Auto Loan, and Home Loan||2.0||3.0||4.0"))
    assert fact.select((F.col(BANKING_KEY) == expected).alias("same")).first()["same"]


def test_customer_dimension_takes_highest_age(spark):
    silver = clean(sources(spark, train=[{"Name": "Ana", "Age": "30"}, {"Name": "Bia", "Age": "31"}]))
    row = dim_customer(silver).first()
    assert (row["Name"], row["Age"]) == ("Ana", 31.0)


def test_month_over_month_change(spark):
    train = [
        {"Month": "January", "Outstanding_Debt": "0"},
        {"Month": "February", "Outstanding_Debt": "100"},
        {"Month": "March", "Outstanding_Debt": "150"},
        {"Month": "May", "Outstanding_Debt": "300"},
    ]
    rows = dashboard.debt_month_over_month(star_of(spark, train)).orderBy("month_no").collect()
    assert [r["month_no"] for r in rows] == [1, 2, 3, 5]
    assert [r["debt_change"] for r in rows] == [None, 100.0, 50.0, None]
    assert [r["pct_change"] for r in rows] == [None, None, 0.5, None]


def test_month_numbers_ignore_case_but_not_padding(spark):
    train = [{"Customer_ID": f"CUS_{i}", "Month": m} for i, m in enumerate(["march", "MARCH", "March ", "Marc", None])]
    rows = dashboard.monthly_average_delay(star_of(spark, train)).collect()
    assert sorted((r["month_no"] is None, r["month_no"]) for r in rows) == [(False, 3), (True, None)]


def test_late_payment_split_counts_null_as_no(spark):
    train = [
        {"Customer_ID": "CUS_a", "Month": "January", "Num_of_Delayed_Payment": "2"},
        {"Customer_ID": "CUS_a", "Month": "February", "Num_of_Delayed_Payment": "0"},
        {"Customer_ID": "CUS_b", "Month": "January", "Num_of_Delayed_Payment": "x"},
    ]
    rows = {r["late"]: (r["customer_months"], r["customers"]) for r in dashboard.late_payment_split(star_of(spark, train)).collect()}
    assert rows == {"Yes": (1, 1), "No": (2, 2)}


def test_loans_are_summed_per_fact_row_not_per_dimension_row(spark):
    train = [{"Customer_ID": f"CUS_{i}", "Num_of_Loan": "2"} for i in range(3)]
    star = star_of(spark, train)
    assert star[DIM_BANKING].count() == 1
    assert dashboard.total_loans(star).first()["total_loans"] == 6.0


def test_compat_star_join_repeats_fact_rows_on_shared_keys(spark):
    train = [
        {"Customer_ID": "CUS_a", "Type_of_Loan": "Auto", "Num_of_Loan": None, "Num_Bank_Accounts": "3"},
        {"Customer_ID": "CUS_b", "Type_of_Loan": "Auto", "Num_of_Loan": "3", "Num_Bank_Accounts": None},
    ]
    row = dashboard.total_loans_joined(star_of(spark, train, compat=True)).first()
    assert (row["total_loans"], row["joined_rows"]) == (6.0, 4)


def test_star_join_keeps_every_fact_row_including_null_customers(spark):
    train = [{"Customer_ID": None, "Month": "January"}, {"Customer_ID": None, "Month": "February"}, {"Customer_ID": "CUS_a"}]
    star = star_of(spark, train)
    joined = attach_dimensions(star)
    assert joined.count() == star[FACT].count() == 3
    assert joined.filter(F.col("Name").isNull()).count() == 0


def test_invariants_hold_on_the_odd_tables(spark, odd_dir):
    silver = silver_from_folder(spark, odd_dir)
    star = gold_tables(silver)
    failures = {r["check_name"]: r["failures"] for r in integrity_checks(silver, star).collect()}
    assert failures and all(v == 0 for v in failures.values()), failures
    assert attach_dimensions(star).count() == star[FACT].count()


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, small_dir, partitions):
    def snapshot():
        silver = silver_from_folder(spark, small_dir)
        star = gold_tables(silver)
        return (
            sorted(silver.select(F.md5(F.to_json(F.struct(*silver.columns)))).collect()),
            sorted(star[DIM_CUSTOMER].select(F.md5(F.to_json(F.struct(*star[DIM_CUSTOMER].columns)))).collect()),
            sorted(star[DIM_PROFILE].select(PROFILE_KEY).collect()),
        )

    base = snapshot()
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert snapshot() == base
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
