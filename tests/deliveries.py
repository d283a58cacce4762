"""Builder for small tables of dated deliveries; every value is made up for the tests."""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "loaded_on": "2024-02-05", "Customer_ID": "A", "Month": "January", "Name": "Ana", "SSN": "000-00-0000", "Occupation": "Nurse",
    "Annual_Income": "24000.0", "Num_of_Loan": "2", "Delay_from_due_date": "3", "Credit_Mix": "Good", "Outstanding_Debt": "100.0",
    "Payment_of_Min_Amount": "No", "Credit_Score": "Good",
}
SCHEMA = "record_no long, loaded_on date, " + ", ".join(f"{name} string" for name in list(DEFAULTS)[1:])


def deliveries(spark: SparkSession, rows: Sequence[Mapping[str, str | None]]) -> DataFrame:
    """Delivered records in arrival order: ``DEFAULTS`` with the given cells."""
    data = []
    for i, cells in enumerate(rows, start=1):
        row = DEFAULTS | dict(cells)
        row["loaded_on"] = datetime.date.fromisoformat(row["loaded_on"])
        data.append((i, *row.values()))
    return spark.createDataFrame(data, SCHEMA)
