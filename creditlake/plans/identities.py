"""Customers registered under several ids.

Two ids belong to one person if records of both carry the same social security
number and the same name.  A number alone is not enough, because a few records
carry somebody else's.  Belonging carries over from id to id, so people are the
connected components of a graph; its edges hold customer ids only.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from creditlake.operators.graph import components
from creditlake.plans.history import DELIVERIES, dated
from creditlake.plans.schema import CUSTOMER
from creditlake.sources import read_table

SSN_PATTERN = r"^[0-9]{3}-[0-9]{2}-[0-9]{4}\z"


def plain_name(name: str) -> str:
    """``name`` without case, white space and accents."""
    letters = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return "".join(letter for letter in letters if not letter.isspace() and not unicodedata.category(letter).startswith("M"))


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name, na_action="ignore")


def merged_customers(deliveries: DataFrame) -> DataFrame:
    """Customers who belong with at least one other: the person, their number of ids, and when each id was in use.

    ``person_id`` is the person's smallest id.  The months are the earliest and
    latest of all records of an id, null if none has a month.
    """
    records = dated(deliveries).filter(F.col(CUSTOMER).isNotNull())
    # Spark has no function that splits letters from their accents. Each different name is asked for once.
    named = records.filter(F.col("SSN").rlike(SSN_PATTERN) & F.col("Name").isNotNull()).select(CUSTOMER, "SSN", "Name").distinct()
    known = named.select(CUSTOMER, "SSN", _plain_names("Name").alias("_name"))
    # The smallest id of a number and name stands for it, so a group of any size gives one edge for each id.
    smallest = known.groupBy("SSN", "_name").agg(F.min(CUSTOMER).alias("_first"))
    edges = known.join(smallest, ["SSN", "_name"]).select(CUSTOMER, "_first").distinct()
    people = components(edges).select(F.col("node").alias(CUSTOMER), F.col("component").alias("person_id"))
    sizes = people.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids"))
    seen = records.groupBy(CUSTOMER).agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"))
    return people.join(sizes, "person_id").join(seen, CUSTOMER).select(CUSTOMER, "person_id", "ids", "first_month", "last_month")


def merge_identities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the deliveries in ``source_dir`` who are registered under several ids."""
    return merged_customers(read_table(spark, source_dir, DELIVERIES))
