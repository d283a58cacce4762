"""Month-to-month changes, occupations and unusual incomes on hand-built customers."""

from __future__ import annotations

from creditlake.plans import behaviour
from creditlake.plans.silver import RANK, clean, deduplicated, raw_records, repaired_text
from pyspark.sql import functions as F
from rows import sources


def silver(spark, train, test=()):
    return clean(sources(spark, train=train, test=test), keep=(RANK, "line_no"))


def test_scores_move_to_the_next_labelled_month(spark):
    one = [{"Month": "January"}, {"Month": "march", "Credit_Score": "Poor"}, {"Month": "March", "Credit_Score": "Good"}]
    other = [{"Customer_ID": "B", "Month": m, "Credit_Score": s} for m, s in (("March", "Poor"), ("January", "Good"), ("April", None), ("May", "Poor"))]
    rows = behaviour.score_moves(silver(spark, [*one, *other, {"Customer_ID": None}])).collect()
    assert {tuple(r) for r in rows} == {(1, 3, "Good", "Poor", 2), (3, 5, "Poor", "Poor", 1)}


def test_profile_changes_between_successive_months(spark):
    rows = [
        {"Month": "January"}, {"Month": "February", "Credit_History_Age": "10 Years and 3 Months"},
        {"Month": "March", "Credit_History_Age": "10 Years and 3 Months"}, {"Month": "May", "Credit_Mix": "Bad"},
        {"Month": "June", "Credit_Mix": None}, {"Customer_ID": "B", "Month": "Janvier"},
    ]
    found = {tuple(r) for r in behaviour.changes_of_profile(silver(spark, rows)).collect()}
    assert found == {("CUS_0x01", 3, 2, 1), ("B", 0, 0, 0)}


def test_occupation_of_the_first_row_counts(spark):
    rows = [
        {"Occupation": "Nurse", "Outstanding_Debt": "100"}, {"Occupation": "Cook", "Outstanding_Debt": "x"},
        {"Customer_ID": "B", "Occupation": "Nurse", "Outstanding_Debt": "400"}, {"Customer_ID": None, "Occupation": None, "Outstanding_Debt": "x"},
    ]
    found = {tuple(r) for r in behaviour.by_occupation(silver(spark, rows)).collect()}
    assert found == {("Nurse", 2, 2000.0, 250.0), (None, 0, 2000.0, None)}


def test_incomes_that_differ_from_the_usual_one(spark):
    incomes = ["1_0", "50", "7", "7.0", "5e1", None]
    raw = raw_records(sources(spark, train=[{"Annual_Income": x} for x in incomes] + [{"Customer_ID": "B", "Annual_Income": "bad"}]))
    text = repaired_text(deduplicated(raw).withColumn("own_income", F.col("Annual_Income")))
    found = {tuple(r)[1:] for r in behaviour.unusual_incomes(text).collect()}
    assert found == {("January", None, 50.0, False), ("March", 7.0, 50.0, False), ("April", 7.0, 50.0, False), ("June", None, 50.0, True)}
