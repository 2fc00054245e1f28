"""Compress vectors to a few bytes: the nearest entry of a codebook for each of their parts.

The nearest entry is found exactly with bit masks.  For each position of a
part, the entries are sorted by their component, and masks tell which entries
come before each place.  A radius around a component selects a range of that
order, which is the difference of two masks; the masks of all positions,
ANDed, leave the entries inside a box around the part.  As no entry nearer
than the radius lies outside that box, only those inside are measured.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlake.llm.texts import share
from fleetlake.llm.vectors import matrix, usable_vectors
from fleetlake.sources.stage import stage

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Vectors are compressed as whole numbers of this fraction.
SCALE = 1024
# Larger components are read as this, so that squared distances fit 64 bits.
LARGEST = 1 << 24
# Parts that are looked up together.
SLICE_ROWS = 1024


class Codebook:
    """The entries of one part, ``entries`` of whole numbers, ready for look-ups."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.order = order
        self.sorted = np.take_along_axis(entries, order, axis=0)
        one = np.zeros((len(entries), -(-len(entries) // 64)), np.uint64)
        at = np.arange(len(entries))
        one[at, at // 64] = np.uint64(1) << (at % 64).astype(np.uint64)
        # before[p, k] holds the first k entries in the order of position p.
        before = np.bitwise_or.accumulate(one[order.T], axis=1)
        self.before = np.concatenate((np.zeros_like(before[:, :1]), before), axis=1)

    def inside(self, parts: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a part and an entry that differ by at most ``radius`` in every position."""
        masks = np.full((len(parts), self.before.shape[2]), ~np.uint64(0))
        for position, before in enumerate(self.before):
            low = np.searchsorted(self.sorted[:, position], parts[:, position] - radius, "left")
            high = np.searchsorted(self.sorted[:, position], parts[:, position] + radius, "right")
            masks &= before[high] & ~before[low]
        bits = np.unpackbits(masks.view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(bits)

    def distance(self, parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
        change = parts - self.entries[entries]
        return np.einsum("ij,ij->i", change, change)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the first of several, and its squared distance."""
        # The entry next to a part in the position that spreads the entries most gives the first radius.
        spread = int(np.argmax(self.sorted[-1] - self.sorted[0]))
        column = self.sorted[:, spread]
        next_to = np.minimum(np.searchsorted(column, parts[:, spread]), len(column) - 1)
        guess = self.order[next_to, spread]
        bound = self.distance(parts, guess)
        # A box of half that radius holds few entries, but mostly one that is much nearer.
        for share_of_radius in (0.5, 1.0):
            radius = np.ceil(np.sqrt(bound) * share_of_radius).astype(np.int64) + 1
            part, entry = self.inside(parts, radius)
            distance = self.distance(parts[part], entry)
            np.minimum.at(bound, part, distance)
        hits = distance == bound[part]
        part, first = np.unique(part[hits], return_index=True)
        return entry[hits][first], bound


def whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Components as whole numbers, by vector, part and position; zeros fill up the last part."""
    values = np.floor(np.clip(matrix(vectors) * SCALE, -LARGEST, LARGEST)).astype(np.int64)
    missing = -values.shape[1] % parts
    return np.pad(values, ((0, 0), (0, missing))).reshape(len(values), parts, -1)


def train_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebooks of all parts, fitted to all vectors of ``usable_vectors``.

    They start as the vectors of the smallest vec_ids and move to the mean of
    the parts nearest to them, rounded down, in each round; an entry without
    parts stays.
    """
    spark = vectors.sparkSession
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).toArrow()["vector"]
    books = list(whole_numbers(first, parts).transpose(1, 0, 2)) if len(first) else []
    for _ in range(rounds if books else 0):
        width = books[0].shape[1]
        shared = share(spark, books)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            books = [Codebook(book) for book in shared()]
            sums = np.zeros((len(books), len(books[0].entries), width + 1), np.int64)
            for values in _slices(batches, parts):
                for part, book in enumerate(books):
                    entry, _ = book.nearest(values[:, part])
                    np.add.at(sums[part], entry, np.pad(values[:, part], ((0, 0), (0, 1)), constant_values=1))
            part, entry = np.nonzero(sums[:, :, -1])
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, sums[part, entry].T)], names)

        names = ["part", "entry", *(f"s{i}" for i in range(width + 1))]
        sums = vectors.select("vector").mapInArrow(add_up, ", ".join(f"{name} bigint" for name in names))
        totals = sums.groupBy("part", "entry").agg(*(F.sum(name).alias(name) for name in names[2:])).toArrow()
        part, entry, *total = (column.to_numpy() for column in totals.columns)
        total = np.array(total)
        books = [book.copy() for book in books]
        for k in range(len(part)):
            books[part[k]][entry[k]] = total[:-1, k] // total[-1, k]
    return books


def encode_vectors(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """Replace ``vector`` by ``code``, two hex digits for each part's entry, and ``error``, the squared distance from it."""
    shared = share(vectors.sparkSession, books)
    kept = [name for name in vectors.columns if name != "vector"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = [Codebook(book) for book in shared()]
        for batch in batches:
            found = [[book.nearest(values[:, part]) for part, book in enumerate(books)] for values in _slices([batch], len(books))]
            if not found:
                continue
            codes = np.concatenate([np.stack([entry for entry, _ in parts], axis=1) for parts in found]).astype(np.uint8)
            errors = np.concatenate([sum(error for _, error in parts) for parts in found])
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(errors)], [*kept, "code", "error"])

    schema = StructType([*vectors.drop("vector").schema, StructField("code", StringType()), StructField("error", LongType())])
    return vectors.mapInArrow(encode, schema)


def compress_vectors(rows: DataFrame, column: str = "embedding") -> DataFrame:
    """Fit codebooks to all vectors and encode them.

    ``rows`` has ``vec_id``, the vectors and ``label``.  Returns ``vec_id``,
    ``code``, ``error``, ``label_error`` (the error of all vectors with that
    label, null being one) and ``codebooks_sha256``, which names the codebooks.
    Vectors that ``usable_vectors`` leaves out have no row; repeated rows have
    one each.
    """
    vectors = usable_vectors(rows.select("vec_id", "label", F.col(column).alias("vector")), "vector")
    books = train_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    codes = stage(encode_vectors(vectors, books), "vector_codes")
    labels = stage(codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label_errors")
    joined = codes.alias("c").join(labels.alias("l"), F.col("c.label").eqNullSafe(F.col("l.label")))
    return joined.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def _slices(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[np.ndarray]:
    for batch in batches:
        values = whole_numbers(batch["vector"], parts)
        for start in range(0, len(values), SLICE_ROWS):
            yield values[start : start + SLICE_ROWS]
