"""A small table that a stream replaces as a whole, version by version."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.delivery_store import path_exists


class StateTable:
    """Versions of one table below ``root``; the last one listed is current, also after a restart."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        listed = f"{self.root}/versions"
        rows = spark.read.parquet(listed).collect() if path_exists(spark, listed) else []
        self.versions = [row["path"] for row in sorted(rows, key=lambda row: row["version"])]

    def current(self) -> DataFrame:
        if not self.versions:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self.versions[-1])

    def replace(self, rows: DataFrame) -> None:
        """Write a new version, then list it."""
        path = f"{self.root}/data/{len(self.versions):06d}-{uuid.uuid4().hex}"
        rows.write.parquet(path)
        entry = self.spark.createDataFrame([(len(self.versions), path)], "version bigint, path string")
        entry.coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        self.versions.append(path)
