"""Where the lake's layers live.

A :class:`Lake` is a root folder on any Hadoop file system (HDFS, S3A, ABFS,
a local path in tests) with one sub-folder per layer:

* ``bronze/<source>``  - raw copies of each landed source
* ``silver``           - cleaned monthly records
* ``gold/<table>``     - the four star tables
* ``quarantine/<name>`` - rows held back from silver for review
* ``history/<name>``   - tables built from dated deliveries

Jobs that are given no lake write to a new one under the session's checkpoint folder
(``spark.checkpoint.dir``), which on a cluster is shared storage every
executor can reach.  Only a local-mode session without that setting gets a
fresh temporary folder, and the setting is then filled in so later steps
agree on it.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from creditlake.scratch import scratch_root
from creditlake.sources.io import read_if_written


@dataclass(frozen=True)
class Lake:
    """Folder layout of one lake."""

    root: str

    @classmethod
    def for_job(cls, spark: SparkSession, name: str) -> "Lake":
        """A new lake for one call of a named job.

        Results are lazy and read from the lake when used, so no two calls share
        one: a later call would replace files that an earlier result still needs.
        """
        return cls(f"{scratch_root(spark)}/creditlake/{spark.sparkContext.applicationId}/{name}-{uuid.uuid4().hex}")

    def bronze(self, source: str) -> str:
        return f"{self.root}/bronze/{source}"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold_dir(self) -> str:
        return f"{self.root}/gold"

    def quarantine(self, name: str) -> str:
        return f"{self.root}/quarantine/{name}"

    def history(self, name: str) -> str:
        return f"{self.root}/history/{name}"

    def scratch(self, name: str) -> str:
        return f"{self.root}/scratch/{name}"


@dataclass(frozen=True)
class LakeVersions:
    """Lakes published one after the other, each readable by its number.

    Every version is written to a folder of its own that nothing changes later,
    so readers of an earlier one are never disturbed.  A version exists once its
    line is in the list of versions.  Spark adds that line as one small file,
    whose last step is a rename, so a version appears whole or not at all.
    Run one refresh at a time: two at once would take the same number.
    """

    root: str

    _LINE = "version int, folder string, published_at timestamp"

    def new_lake(self) -> Lake:
        """A lake to fill; nobody sees it before :meth:`publish`."""
        return Lake(f"{self.root}/data/{uuid.uuid4().hex}")

    def numbers(self, spark: SparkSession) -> dict[int, str]:
        """The folder of each published version, by its number."""
        lines = read_if_written(spark, f"{self.root}/versions", self._LINE).orderBy("version")
        return {line.version: line.folder for line in lines.collect()}

    def publish(self, spark: SparkSession, lake: Lake) -> int:
        """Make a filled lake the current version and return its number."""
        number = max(self.numbers(spark), default=0) + 1
        line = spark.range(1).select(F.lit(number).alias("version"), F.lit(lake.root).alias("folder"), F.current_timestamp().alias("published_at"))
        line.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        return number

    def lake(self, spark: SparkSession, version: int | None = None) -> Lake:
        """The lake of one version, by default the latest."""
        known = self.numbers(spark)
        if not known or version not in {None, *known}:
            raise ValueError(f"version {version or 1} has not been published in {self.root}")
        return Lake(known[version or max(known)])
