"""Builders for small raw credit sources written by the tests.

Every value here is made up for the tests.  A row starts from valid defaults
(one customer, one month, every cell well formed) and a test overrides the
cells it is about.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from creditlake.plans.schema import LABEL, RAW_COLUMNS

# Valid text for every raw column of a made-up customer-month.
DEFAULTS: dict[str, str | None] = {
    "ID": "0x1000",
    "Customer_ID": "CUS_0x01",
    "Month": "January",
    "Name": "Ana",
    "Age": "30",
    "SSN": "000-00-0000",
    "Occupation": "Nurse",
    "Annual_Income": "24000.0",
    "Monthly_Inhand_Salary": "2000.0",
    "Num_Bank_Accounts": "3",
    "Num_Credit_Card": "4",
    "Interest_Rate": "5",
    "Num_of_Loan": "2",
    "Type_of_Loan": "Auto Loan, and Home Loan",
    "Delay_from_due_date": "3",
    "Num_of_Delayed_Payment": "1",
    "Changed_Credit_Limit": "1.5",
    "Num_Credit_Inquiries": "2",
    "Credit_Mix": "Good",
    "Outstanding_Debt": "100.0",
    "Credit_Utilization_Ratio": "30.0",
    "Credit_History_Age": "10 Years and 2 Months",
    "Payment_of_Min_Amount": "No",
    "Total_EMI_per_month": "50.0",
    "Amount_invested_monthly": "20.0",
    "Payment_Behaviour": "Low_spent_Small_value_payments",
    "Monthly_Balance": "300.0",
    "Credit_Score": "Good",
}

MONTHS = ("January", "February", "March", "April", "May", "June", "July", "August")


def source(
    spark: SparkSession,
    rows: Sequence[Mapping[str, str | None]],
    labelled: bool = True,
    drop: Sequence[str] = (),
) -> DataFrame:
    """A raw source: ``line_no`` plus every raw column, rows in file order.

    Each row is ``DEFAULTS`` overridden by the given cells; ``Month`` defaults
    to a new month per row so rows are distinct customer-months.
    """
    cols = [c for c in RAW_COLUMNS if (labelled or c != LABEL) and c not in drop]
    schema = StructType(
        [StructField("line_no", LongType(), False), *[StructField(c, StringType(), True) for c in cols]]
    )
    data = []
    for i, cells in enumerate(rows):
        row = {**DEFAULTS, "ID": f"0x{i + 1:04x}", "Month": MONTHS[i % len(MONTHS)], **cells}
        data.append((i + 1, *[row[c] for c in cols]))
    return spark.createDataFrame(data, schema)


def sources(
    spark: SparkSession,
    train: Sequence[Mapping[str, str | None]] = (),
    test: Sequence[Mapping[str, str | None]] = (),
    drop: Sequence[str] = (),
) -> dict[str, DataFrame]:
    """Both raw sources; the unlabelled one gets fresh record ids."""
    test_rows = [{"ID": f"0xt{i:03x}", **r} for i, r in enumerate(test)]
    return {
        "train": source(spark, train, labelled=True, drop=drop),
        "test": source(spark, test_rows, labelled=False, drop=drop),
    }
