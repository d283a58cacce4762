"""Taking in deliveries as a stream: usable records once, the others into quarantine.

Deliveries overlap, and records are sent again.  A record is accepted unless an
accepted one agrees with it in every cell.  What has been accepted is known from
the accepted records themselves, which carry a digest of their landed cells.

Each batch of the stream writes to folders of its own.  A batch that was stopped
half way has the same number and rows when it runs again and replaces them, so
a restart neither loses nor repeats records.
"""

from __future__ import annotations

import secrets

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlake.functions import null_if_missing
from creditlake.operators.cleaning import drop_sensitive
from creditlake.plans.history import DELIVERIES, HISTORY_STAGES, LOADED, RECORD, record_month
from creditlake.plans.schema import CUSTOMER, SENSITIVE_COLUMNS
from creditlake.sources import Lake, overwrite_parquet, read_if_written
from creditlake.sources.io import table_path

ACCEPTED, REPEATED, NO_CUSTOMER, NO_MONTH = "accepted", "repeated", "no_customer", "no_month"


def with_status(records: DataFrame, accepted: DataFrame, secret: str) -> DataFrame:
    """``records`` with their ``status`` and ``digest``, given the digests ``accepted`` before.

    Of equal records, the one that arrived first is accepted.  Digests are keyed
    with ``secret``, since numbers could be guessed from plain ones.
    """
    cells = F.to_json(F.struct(*(name for name in records.columns if name != RECORD)), {"ignoreNullFields": "false"})
    fault = F.when(null_if_missing(CUSTOMER).isNull(), NO_CUSTOMER).when(record_month(F.col("Month"), F.col(LOADED)).isNull(), NO_MONTH)
    marked = records.withColumns({"digest": F.sha2(F.concat(F.lit(secret), cells), 256), "status": fault})
    first = marked.filter("status is null").groupBy("digest").agg(F.min(RECORD).alias("_first"))
    new = first.join(accepted.select("digest"), "digest", "left_anti").select("_first")
    status = F.coalesce("status", F.when(F.col("_first").isNotNull(), ACCEPTED), F.lit(REPEATED))
    return marked.join(new, F.col(RECORD) == F.col("_first"), "left").withColumn("status", status).drop("_first")


def take_in(deliveries: DataFrame, lake: Lake, secret: str) -> None:
    """Take in all records that the stream ``deliveries`` has by now; call it again for later ones.

    Accepted records go to ``history/accepted``, all others with their status to
    ``quarantine/deliveries``, both without social security numbers.  Use the same
    ``secret`` for all calls on one lake.
    """
    accepted, quarantine = lake.history("accepted"), lake.quarantine("deliveries")

    def take(batch: DataFrame, number: int) -> None:
        batch = batch.persist(StorageLevel.DISK_ONLY)
        first, last = batch.agg(F.min(LOADED), F.max(LOADED)).first()
        # Equal records have the same load date, so other days needn't be read.
        known = read_if_written(batch.sparkSession, accepted, f"digest string, {LOADED} date, batch long")
        known = known.filter((F.col("batch") < number) & F.col(LOADED).between(first, last))
        found = drop_sensitive(with_status(batch, known, secret), SENSITIVE_COLUMNS)
        is_accepted = F.col("status") == ACCEPTED
        overwrite_parquet(found.filter(~is_accepted).drop("digest"), f"{quarantine}/batch={number}")
        overwrite_parquet(found.filter(is_accepted).drop("status"), f"{accepted}/batch={number}")
        batch.unpersist()

    stream = deliveries.writeStream.foreachBatch(take).option("checkpointLocation", f"{lake.root}/checkpoints/deliveries")
    stream.trigger(availableNow=True).start().awaitTermination()


def arrivals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Records taken in so far, by load date and status."""
    accepted = read_if_written(spark, lake.history("accepted"), f"{LOADED} date").withColumn("status", F.lit(ACCEPTED))
    others = read_if_written(spark, lake.quarantine("deliveries"), f"{LOADED} date, status string")
    return accepted.select(LOADED, "status").unionByName(others.select(LOADED, "status")).groupBy(LOADED, "status").agg(F.count(F.lit(1)).alias("records"))


def delivery_stream(spark: SparkSession, source_dir: str, lake: Lake | None = None) -> DataFrame:
    """Take in the table of deliveries as a stream and count its records by load date and status."""
    lake = lake or Lake.for_job(spark, "stream")
    # Later deliveries may land as further files beside the first. A stream also takes a single file only by a pattern.
    path = table_path(source_dir, f"{DELIVERIES}*")
    take_in(spark.readStream.schema(spark.read.parquet(path).schema).parquet(path), lake, secrets.token_hex())
    return arrivals(spark, lake)


# Reference SQL (DuckDB dialect) over the view ``credit_deliveries``.
ARRIVALS_SQL = f"""
WITH {HISTORY_STAGES},
faults AS (
  SELECT d.*, CASE WHEN c.Customer_ID IS NULL THEN 'no_customer' WHEN r.record_no IS NULL THEN 'no_month' END AS fault
  FROM credit_deliveries d JOIN cells c USING (record_no) LEFT JOIN records r USING (record_no)
),
copies AS (SELECT * EXCLUDE (record_no), count(*) AS n FROM faults GROUP BY ALL)
SELECT loaded_on, coalesce(fault, 'accepted') AS status, CAST(sum(CASE WHEN fault IS NULL THEN 1 ELSE n END) AS BIGINT) AS records
FROM copies GROUP BY ALL
UNION ALL
SELECT loaded_on, 'repeated', CAST(sum(n - 1) AS BIGINT) FROM copies WHERE fault IS NULL AND n > 1 GROUP BY loaded_on
"""
