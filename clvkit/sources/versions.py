"""Tables that are merged into: each merge writes a new version, then switches to it.

A list of finished versions lies beside the data.  A merge that stops half-way has
not been listed, so readers keep seeing the version before it, and no merge
overwrites what it reads.  Earlier versions stay until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_LISTED = "version LONG, path STRING, upto LONG"


class VersionedTable:
    """A table in ``folder``; ``upto`` tells how much of a change log it holds."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder.rstrip("/")

    def _latest(self):
        try:
            listed = self._spark.read.schema(_LISTED).parquet(f"{self._folder}/versions")
            return listed.orderBy(F.desc("version")).first()
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def read(self) -> DataFrame | None:
        latest = self._latest()
        return self._spark.read.parquet(latest["path"]) if latest else None

    @property
    def upto(self) -> int:
        latest = self._latest()
        return latest["upto"] if latest else -1

    def replace(self, rows: DataFrame, upto: int = -1) -> DataFrame:
        """Write ``rows`` as the new version; they may derive from the current one."""
        latest = self._latest()
        version = latest["version"] + 1 if latest else 0
        path = f"{self._folder}/data-{version:06d}-{uuid.uuid4().hex[:8]}"
        rows.write.parquet(path)
        listing = self._spark.createDataFrame([(version, path, upto)], _LISTED)
        listing.coalesce(1).write.mode("append").parquet(f"{self._folder}/versions")
        return self._spark.read.parquet(path)
