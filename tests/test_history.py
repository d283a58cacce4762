"""Customer history from dated deliveries, on hand-built records."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from compare import duck
from creditlake.plans import history
from creditlake.sources import Lake
from deliveries import deliveries


def day(text):
    return datetime.date.fromisoformat(text)


def rows(df):
    return {tuple(row) for row in df.collect()}


def test_a_record_is_for_the_latest_month_that_had_ended(spark):
    cases = [
        ("2024-02-05", "January", "2024-01-01"), ("2024-02-01", "january", "2024-01-01"), ("2024-01-31", "January", "2023-01-01"),
        ("2025-01-05", "DECEMBER", "2024-12-01"), ("2024-03-01", "February", "2024-02-01"), ("2024-02-29", "February", "2023-02-01"),
        ("2024-02-05", "January ", None), ("2024-02-05", None, None), ("2024-02-05", "NA", None),
    ]
    found = history.dated(deliveries(spark, [{"loaded_on": loaded, "Month": month} for loaded, month, _ in cases])).orderBy("record_no")
    assert [row.month for row in found.collect()] == [month and day(month) for *_, month in cases]


HISTORY = [
    {"Outstanding_Debt": "100"},
    {"Outstanding_Debt": "70", "loaded_on": "2024-04-05", "Occupation": None},  # corrected later: replaces the first whole
    {"Outstanding_Debt": "999", "loaded_on": "2024-03-05"},
    {"Outstanding_Debt": "x", "Customer_ID": "B"},
    {"Outstanding_Debt": "140", "loaded_on": "2024-03-05", "Month": "February"},
    {"Outstanding_Debt": "40", "loaded_on": "2025-01-05", "Month": "December"},
    {"Outstanding_Debt": "50", "loaded_on": "2025-02-05"},
    {"Customer_ID": "NA"}, {"Month": "Janvier"},
]


def test_debt_follows_the_calendar_across_year_ends(spark, tmp_path):
    lake = Lake(str(tmp_path))
    expected = {
        (day("2024-01-01"), 2, 70.0, None, None), (day("2024-02-01"), 1, 140.0, 70.0, 1.0),
        (day("2024-12-01"), 1, 40.0, None, None), (day("2025-01-01"), 1, 50.0, 10.0, 0.25),
    }
    for records in (deliveries(spark, HISTORY), deliveries(spark, HISTORY).orderBy(F.desc("record_no"))):
        assert rows(history.monthly_debt(history.publish_history(spark, records, lake))) == expected
    kept, aside = spark.read.parquet(lake.history("records")), spark.read.parquet(lake.quarantine("undated"))
    assert kept.filter("Customer_ID = 'A' and month = '2024-01-01'").first().Occupation is None
    assert {row.record_no for row in aside.collect()} == {8, 9}
    assert "SSN" not in kept.columns + aside.columns
    fewer = history.publish_history(spark, deliveries(spark, HISTORY[:1]), lake)
    assert fewer.count() == 1 and spark.read.parquet(lake.quarantine("undated")).count() == 0


def test_an_empty_table_has_no_history(spark, tmp_path):
    none = history.publish_history(spark, deliveries(spark, HISTORY[:1]).limit(0), Lake(str(tmp_path)))
    for report in (history.monthly_debt, history.periods, history.survival):
        assert report(none).count() == 0


def months(spark, customers):
    """A history of consecutive months from January 2024; None stands for a month without a record."""
    data = []
    for customer, values in customers.items():
        for i, value in enumerate(values):
            if value is not None:
                data.append((customer, datetime.date(2024 + i // 12, i % 12 + 1, 1), *value))
    return spark.createDataFrame(data, "Customer_ID string, month date, Occupation string, Payment_of_Min_Amount string, Credit_Score string")


def test_periods_of_unchanged_attributes(spark):
    nurse, cook = ("Nurse", "No", "Good"), ("Cook", "No", "Good")
    found = history.periods(months(spark, {
        "A": [nurse, None, ("_______", None, "Good"), cook, nurse],
        "B": [(None, None, None), (None, None, None), ("Nurse", None, None)],
    }))
    assert rows(found) == {
        ("A", day("2024-01-01"), day("2024-04-01"), *nurse, 2), ("A", day("2024-04-01"), day("2024-05-01"), *cook, 1),
        ("A", day("2024-05-01"), None, *nurse, 1),
        ("B", day("2024-01-01"), day("2024-03-01"), None, None, None, 2), ("B", day("2024-03-01"), None, "Nurse", None, None, 1),
    }
    at = history.attributes_at(found, F.lit(day("2024-04-01")))
    assert {(row.Customer_ID, row.Occupation) for row in at.collect()} == {("A", "Cook"), ("B", "Nurse")}


def test_survival_with_customers_who_left(spark):
    def scores(text):
        names = {"G": "good", "S": "Standard", "P": "POOR", "-": "unknown", "x": None}
        return [None if letter == " " else (None, None, names[letter]) for letter in text]

    # Good: one worsens after 1 month, one after 3, one leaves after 2 and one improves on nothing and stays 3.
    people = ["GS", "G-GP", "GxG", "GGGG", "G", "PG", "SGS P", "-"]
    found = rows(history.survival(months(spark, {str(i): scores(text) for i, text in enumerate(people)})))
    assert {(s, m, a, w): round(v, 9) for s, m, a, w, v in found} == {
        ("Good", 1, 4, 1): 0.75, ("Good", 2, 3, 0): 0.75, ("Good", 3, 2, 1): 0.375, ("Standard", 4, 1, 1): 0.0
    }


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
def test_customers_of_every_span_are_nearly_exact(spark, data_root, name):
    folder = f"{data_root}/{name}"
    true = {tuple(row[:2]): row[2] for row in duck(folder).execute(history.SPANS_SQL).fetchall()}
    found = {(row.from_month, row.to_month): row.customers for row in history.active_customers(spark, folder).collect()}
    assert found.keys() == true.keys()
    assert all(abs(found[span] - count) <= max(2, 0.05 * count) for span, count in true.items())


def test_a_new_month_leaves_other_summaries_alone(spark, tmp_path):
    path = str(tmp_path / "summaries")
    person = (None, None, None)
    history.summarise_customers(months(spark, {"A": [person, person], "B": [person]}), path)
    before = {file: file.stat().st_mtime_ns for file in (tmp_path / "summaries").rglob("*.parquet")}
    history.summarise_customers(months(spark, {"C": [None, None, person]}), path)
    assert all(file.stat().st_mtime_ns == time for file, time in before.items())
    counts = {(a.month, b.month): n for a, b, n in history.customers_of_spans(spark.read.parquet(path)).collect()}
    assert counts == {(1, 1): 2, (1, 2): 2, (1, 3): 3, (2, 2): 1, (2, 3): 2, (3, 3): 1}
