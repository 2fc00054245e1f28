"""Staging: write an intermediate table once, read it back column-pruned.

Staging cuts lineage (a lost executor recomputes from the written table, not
from the raw input) and gives Catalyst exact sizes for the next joins, so a
small staged table is broadcast automatically and a large one is not.
Staged tables live below the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from fleetlake.session import scratch_path


def stage(df: DataFrame, name: str, path: str | None = None, **options: object) -> DataFrame:
    """Write ``df`` as Parquet (a fresh path unless one is given) with Spark's write ``options``, and read it back."""
    spark = df.sparkSession
    target = path or scratch_path(spark, name)
    df.write.mode("overwrite").options(**options).parquet(target)
    return spark.read.parquet(target)


class Scratch:
    """Staged tables of one job, each removed once the job needs it no longer.

    Inside the ``with`` block Spark also removes a query's shuffle files as
    soon as the query ends, so that steps do not add up on disk.
    """

    CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

    def __init__(self, spark: SparkSession) -> None:
        self.spark, self.paths = spark, {}

    def __enter__(self) -> Scratch:
        self.before = self.spark.conf.get(self.CLEANUP, "false")
        self.spark.conf.set(self.CLEANUP, "true")
        return self

    def __exit__(self, *error: object) -> None:
        self.spark.conf.set(self.CLEANUP, self.before)
        self.drop(*self.paths)

    def put(self, df: DataFrame, name: str, **options: object) -> DataFrame:
        """Stage a table under a name that is not in use."""
        self.paths[name] = scratch_path(self.spark, name)
        return stage(df, name, self.paths[name], **options)

    def drop(self, *names: str) -> None:
        """Remove tables that ``put`` has written."""
        for name in names:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(self.paths.pop(name))
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def keep(df: DataFrame) -> DataFrame:
    """Persist a small intermediate that several operators read, without a write.

    Meant for tables derived from staged ones whose size follows the number
    of files and headers, not of data lines: reuse saves recomputing their
    joins, and a lost block is recomputed from the short lineage back to the
    staged table.
    """
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster when its scan yields fewer splits than cores.

    A large input already arrives in many splits and is left alone; a small
    file read as one split would otherwise keep every later per-row step on
    a single core.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
