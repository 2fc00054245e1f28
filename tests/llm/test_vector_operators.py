"""The vector operators against plain computations on small tables, odd vectors included."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetlake.llm import vector_codes
from fleetlake.llm.nearest_neighbours import build_index, search
from fleetlake.llm.vector_codes import Codebook, compress_vectors

SCHEMA = "vec_id bigint, embedding array<float>, label int, row string, code string"


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Random vectors with copies, a zero vector, null and non-finite ones, one of another length, and repeated and null ids."""
    draw = random.Random(5)
    made = [[round(draw.gauss(0, 1), 3) for _ in range(10)] for _ in range(400)]
    made += [made[0]] * 40 + [[0.0] * 10, None, [None] + [1.0] * 9, [math.nan] + [1.0] * 9, [math.inf] + [1.0] * 9, [1.0] * 3]
    rows = [(i, vector, i % 3 or None, "clash", "clash") for i, vector in enumerate(made)]
    return rows + [rows[0], (None, made[7], 1, "clash", "clash")]


def usable(rows: list[tuple]) -> list[tuple]:
    return [r for r in rows if r[1] and len(r[1]) == 10 and all(x is not None and math.isfinite(x) for x in r[1])]


def test_search_finds_the_nearest_vectors(spark, vectors):
    found = search(build_index(spark.createDataFrame(vectors, SCHEMA).repartition(3)), F.col("vec_id") % 20 == 0).collect()
    rows = [r for r in usable(vectors) if any(r[1])]
    expected = []
    for at, (query, vector, *_) in enumerate(rows):
        if query is not None and query % 20 == 0:
            others = [(float(np.sqrt(((np.float32(v).astype(float) - np.float32(vector)) ** 2).sum())), i is None, i) for k, (i, v, *_) in enumerate(rows) if k != at]
            nearest = sorted(others, key=lambda x: (x[0], x[1], x[2] or 0))[:10]
            expected += [(query, rank, i, pytest.approx(score)) for rank, (score, _, i) in enumerate(nearest, 1)]
    order = lambda row: (row[0], row[1], row[2] is None, row[2] or 0)
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def test_search_keeps_most_neighbours_when_few_vectors_are_ranked_again(spark, vectors):
    index = build_index(spark.createDataFrame(vectors[:400], SCHEMA))
    asked = F.col("vec_id") % 10 == 0
    whole = {(r.query_id, r.vec_id) for r in search(index, asked, reranked=400).collect()}
    part = {(r.query_id, r.vec_id) for r in search(index, asked, reranked=120).collect()}
    assert len(whole & part) >= 0.9 * len(whole)


def test_vector_operators_take_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert search(build_index(none), F.lit(True)).count() == 0
    assert compress_vectors(none).count() == 0


def test_codes_equal_a_plain_search_of_codebooks(spark, vectors, monkeypatch):
    monkeypatch.setattr(vector_codes, "SLICE_ROWS", 100)
    found = compress_vectors(spark.createDataFrame(vectors, SCHEMA).repartition(3)).collect()
    rows = usable(vectors)
    # Ten components are filled up to twelve, so that four parts have three each.
    whole = np.array([[math.floor(1024 * x) for x in np.float32(r[1]).tolist()] + [0, 0] for r in rows]).reshape(len(rows), 4, 3)
    first = sorted(range(len(rows)), key=lambda k: (rows[k][0] is None, rows[k][0] or 0))[:256]
    books = whole[first].transpose(1, 0, 2).copy()
    for turn in range(5):
        distance = ((whole[:, :, None] - books[None]) ** 2).sum(axis=3)
        entries = distance.argmin(axis=2)
        for part in range(4 if turn < 4 else 0):
            for entry in set(entries[:, part]):
                members = whole[entries[:, part] == entry, part]
                books[part, entry] = members.sum(axis=0) // len(members)
    errors = distance.min(axis=2).sum(axis=1).tolist()
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    total = {label: sum(e for e, r in zip(errors, rows) if r[2] == label) for label in (None, 1, 2)}
    expected = [(r[0], bytes(code).hex(), error, total[r[2]], digest) for r, code, error in zip(rows, entries.tolist(), errors)]
    order = lambda row: tuple((x is None, x or 0) for x in row[:1]) + tuple(row[1:])
    assert sorted(map(tuple, found), key=order) == sorted(expected, key=order)


def test_boxes_hold_all_entries_within_the_radius():
    draw = np.random.default_rng(3)
    entries, parts = draw.integers(-50, 50, (130, 5)), draw.integers(-60, 60, (70, 5))
    part, entry = Codebook(entries).inside(parts, np.full(70, 40))
    assert set(zip(part, entry)) == {(i, j) for i in range(70) for j in range(130) if (abs(parts[i] - entries[j]) <= 40).all()}
