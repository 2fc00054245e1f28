"""The landing folder: one folder per delivery, named by its number.

A delivery's folder, ``12`` or ``batch_no=12``, holds its zip archives of
sensor logs and its alarm workbooks (.xlsx); either kind may be missing.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

FOLDER = r"(?:batch_no=)?(\d+)"


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, "[^/]+$", 0)


def delivery_of(path: Column) -> Column:
    """The delivery number that names a file's folder; null for other folders."""
    return F.regexp_extract(path, f"/{FOLDER}/[^/]+$", 1).try_cast("bigint")


def landed_deliveries(spark: SparkSession, root: str) -> dict[int, str]:
    """The folder of each delivery, in any store that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(root)
    found = {}
    for status in target.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(target):
        name = re.fullmatch(FOLDER, status.getPath().getName())
        if name and status.isDirectory():
            found[int(name[1])] = status.getPath().toString()
    return found
