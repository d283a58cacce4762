"""Deliveries taken in as a stream: batches, order and restarts don't change the outcome."""

from __future__ import annotations

import pytest

from creditlake.sources import Lake
from creditlake.streaming import deliveries as stream
from deliveries import deliveries

RECORDS = [
    {}, {}, {"SSN": "111-11-1111"}, {"loaded_on": "2024-03-05"}, {"Customer_ID": None}, {"Customer_ID": None}, {"Customer_ID": " ", "Month": "x"},
    {"Month": "Janvier"}, {"Name": None}, {}, {"Name": None},
]
EXPECTED = {("2024-02-05", "accepted"): 3, ("2024-02-05", "repeated"): 3, ("2024-03-05", "accepted"): 1, ("2024-02-05", "no_customer"): 3, ("2024-02-05", "no_month"): 1}


def counted(spark, lake):
    return {(str(row.loaded_on), row.status): row.records for row in stream.arrivals(spark, lake).collect()}


@pytest.mark.parametrize("order", ["record_no", "-record_no"])
def test_batches_and_restarts(spark, tmp_path, order):
    landing, lake = str(tmp_path / "landing"), Lake(str(tmp_path / "lake"))
    records = deliveries(spark, RECORDS).selectExpr("*", f"row_number() over (order by {order}) as place")
    for first in (0, 6):  # a later call goes on where the first one stopped
        for place in range(first, min(first + 6, len(RECORDS)), 2):
            records.filter(f"place in ({place + 1}, {place + 2})").drop("place").coalesce(1).write.mode("append").parquet(landing)
        source = spark.readStream.schema(deliveries(spark, []).schema).option("maxFilesPerTrigger", 1).parquet(landing)
        stream.take_in(source, lake, "made-up key")
    assert counted(spark, lake) == EXPECTED
    stream.take_in(spark.readStream.schema(deliveries(spark, []).schema).parquet(landing), lake, "made-up key")
    assert counted(spark, lake) == EXPECTED
    for path in (lake.history("accepted"), lake.quarantine("deliveries")):
        assert "SSN" not in spark.read.parquet(path).columns
