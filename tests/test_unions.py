"""Appending frames with different column sets and numeric types."""

from __future__ import annotations

import pytest

from fleetlake.operators.unions import union_by_name


def test_missing_columns_are_typed_nulls_and_numbers_widen(spark):
    a = spark.createDataFrame([(1, "x")], "n int, s string")
    b = spark.createDataFrame([(2.5, 7)], "n double, k long")
    out = union_by_name([a, b])
    assert [(f.name, f.dataType.simpleString()) for f in out.schema.fields] == [
        ("n", "double"),
        ("s", "string"),
        ("k", "bigint"),
    ]
    assert sorted(tuple(r) for r in out.collect()) == [(1.0, "x", None), (2.5, None, 7)]


def test_text_and_number_do_not_mix(spark):
    a = spark.createDataFrame([("1",)], "n string")
    b = spark.createDataFrame([(1.0,)], "n double")
    with pytest.raises(TypeError):
        union_by_name([a, b])
