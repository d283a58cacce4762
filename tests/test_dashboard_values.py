"""Dashboard figures worked out by hand, and results that outlive later queries."""

from __future__ import annotations

import hashlib

import pytest

from creditlake.plans import dashboard, gold
from creditlake.plans.gold import gold_tables
from creditlake.plans.schema import DIM_PROFILE
from creditlake.plans.silver import clean
from rows import sources

CUSTOMERS = [
    {"Month": "January", "Outstanding_Debt": "100", "Total_EMI_per_month": "10", "Num_of_Loan": "2", "Monthly_Inhand_Salary": "1000"},
    {"Month": "February", "Outstanding_Debt": "50.5", "Total_EMI_per_month": "x", "Num_of_Loan": "3", "Monthly_Inhand_Salary": "3000"},
    {"Customer_ID": "B", "Month": "january", "Outstanding_Debt": None, "Total_EMI_per_month": "40", "Credit_Score": "Poor", "Monthly_Inhand_Salary": "500"},
    {"Customer_ID": None, "Month": "Janvier", "Outstanding_Debt": "1", "Total_EMI_per_month": "70", "Credit_Score": None, "Num_of_Loan": None},
]


@pytest.fixture(scope="module")
def star(spark):
    return gold_tables(clean(sources(spark, train=CUSTOMERS)))


@pytest.mark.parametrize("query, expected", [
    (dashboard.score_distribution, {("Good", 2, 0.5), ("Poor", 1, 0.25), ("Not Analyzed", 1, 0.25)}),
    (dashboard.total_customers, {(2,)}),
    (dashboard.total_outstanding_debt, {(151.5,)}),
    (dashboard.average_emi, {(40.0,)}),
    (dashboard.total_loans, {(7.0,)}),
    (dashboard.income_by_score, {("Good", 2000.0, 2), ("Poor", 500.0, 1), ("Not Analyzed", 2000.0, 1)}),
    (dashboard.monthly_loan_volume, {(1, 4.0), (2, 3.0), (None, None)}),
    (dashboard.monthly_average_delay, {(1, 3.0), (2, 3.0), (None, 3.0)}),
])
def test_figures(star, query, expected):
    assert {tuple(row) for row in query(star).collect()} == expected


def test_profile_key_is_the_digest_of_the_attributes(star):
    text = "Poor||Good||Low_spent_Small_value_payments||No||10 Years and 2 Months||1.5"
    row = star[DIM_PROFILE].filter("Credit_Score = 'Poor'").first()
    assert row.ID_Perfil_Credito == hashlib.md5(text.encode()).hexdigest()


def test_results_can_be_read_after_later_queries(spark, small_dir):
    jobs = [
        gold.fact_with_dimensions, dashboard.total_loans_job, dashboard.income_by_score_job, dashboard.monthly_loan_volume_job,
        dashboard.kpis_by_month_job, dashboard.score_by_month_job, dashboard.loans_by_type_job, dashboard.delay_by_credit_mix_job,
    ]
    results = [job(spark, small_dir) for job in [*jobs, *jobs]]
    counts = [result.count() for result in results]
    assert all(counts) and counts[: len(jobs)] == counts[len(jobs) :]
