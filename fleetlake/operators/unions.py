"""Appending tables whose column sets differ."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _common_type(name: str, types: list[T.DataType]) -> T.DataType:
    distinct = {t.simpleString(): t for t in types}
    if len(distinct) == 1:
        return types[0]
    if all(isinstance(t, NUMERIC) for t in types):
        return T.DoubleType()
    raise TypeError(f"column {name!r} has incompatible types {sorted(distinct)}; text is never cast")


def union_by_name(frames: list[DataFrame]) -> DataFrame:
    """Union by column name; a column missing from a frame is a typed null.

    Numeric columns widen to double.  Text is never cast to a number or the
    other way round: mixing them raises ``TypeError``.
    """
    if not frames:
        raise ValueError("union_by_name needs at least one frame")
    names: list[str] = []
    types: dict[str, list[T.DataType]] = {}
    for frame in frames:
        for field in frame.schema.fields:
            if field.name not in types:
                names.append(field.name)
                types[field.name] = []
            types[field.name].append(field.dataType)
    target = {name: _common_type(name, types[name]) for name in names}

    def conform(frame: DataFrame) -> DataFrame:
        present = set(frame.columns)
        return frame.select(
            *[
                (F.col(n).cast(target[n]) if n in present else F.lit(None).cast(target[n])).alias(n)
                for n in names
            ]
        )

    return reduce(lambda a, b: a.unionByName(b), [conform(f) for f in frames])
