"""Texts of an Arrow batch as bytes, their words, and hashes of runs of them.

The functions here work on a whole slice of documents at once, so that a
step costs a few array operations per byte instead of Python calls per word.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Bytes of text handled together, so that the arrays of a step stay in fast,
# reused memory.  A single longer document is never cut.
SLICE_BYTES = 1 << 19


def share(spark: SparkSession, value: object) -> Callable[[], object]:
    """Send a value to the tasks once; they get it by calling the result.

    The value is packed with its class, so executors need no installed copy.
    """
    sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))
    return lambda: pickle.loads(sent.value)


def byte_set(*ranges: tuple[int, int]) -> np.ndarray:
    """A table of 256 flags that is true for the bytes in the given ranges, ends included."""
    flags = np.zeros(256, bool)
    for low, high in ranges:
        flags[low : high + 1] = True
    return flags


# Words of letters and digits; every byte of a character beyond ASCII counts as a letter.
ALPHANUMERIC = byte_set((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
# Words between white space.
VISIBLE = ~byte_set((0x09, 0x0D), (0x20, 0x20))
# Lower-cases A-Z and leaves all other bytes.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def annotate(docs: DataFrame, column: str, schema: str, make: Callable, keep_text: bool = True) -> DataFrame:
    """Add the columns of ``schema``, computed from the text column.

    ``make()`` is called once per task and returns a function from an array of
    texts without nulls to one list or array per new column.  A new column
    replaces an input column of the same name.
    """
    new = StructType.fromDDL(schema)
    taken = {name.lower() for name in new.names} | (set() if keep_text else {column.lower()})
    kept = [field for field in docs.schema if field.name.lower() not in taken]
    names = [field.name for field in kept]
    types = to_arrow_schema(new).types

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            for part in slices(batch, column):
                made = compute(part.column(column).fill_null(""))
                made = [
                    x.cast(kind) if isinstance(x, pa.Array) else pa.array(x, kind)
                    for x, kind in zip(made, types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays([*map(part.column, names), *made], [*names, *new.names])

    return docs.mapInArrow(run, StructType(kept + list(new)))


def slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with at most ``SLICE_BYTES`` of text, or one row."""
    _, offsets = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after another, and where each text starts and ends."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.fill_null("").cast(pa.large_string())
    _, starts, data = texts.buffers()
    offsets = np.frombuffer(starts, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def find_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> tuple[np.ndarray, ...]:
    """Starts and ends of the maximal runs of ``letters``, and each text's first word.

    The words of text ``d`` are those from ``first[d]`` to before ``first[d + 1]``.
    """
    return find_runs(letters[data], offsets)


def find_runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """``find_words`` for bytes that are marked as part of a word or not."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside[:-1])) if len(inside) else inside
    after = np.concatenate((inside[1:], [False])) if len(inside) else inside
    starts = np.flatnonzero(inside & (~before | edge[:-1]))
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


class RunHasher:
    """64-bit hashes of any run of a sequence in constant time, after one pass over it.

    A run's hash is a polynomial of its values modulo 2^64, so equal runs have
    equal hashes wherever they stand.  Callers that need certainty compare the
    runs whose hashes agree.
    """

    BASE = 0x9E3779B97F4A7C15
    TABLE = np.random.Generator(np.random.PCG64(20240229)).integers(1 << 63, size=256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def prefix(self, values: np.ndarray) -> np.ndarray:
        """Running sums that ``runs`` needs."""
        if len(values) >= len(self.up):
            size = len(values) + len(values) // 4 + 2
            for name, base in (("up", self.BASE), ("down", pow(self.BASE, -1, 1 << 64))):
                powers = np.full(size, base, np.uint64)
                powers[0] = 1
                setattr(self, name, np.multiply.accumulate(powers))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.up[: len(values)], out=sums[1:])
        return sums

    def runs(self, sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each run from ``starts`` to before ``ends``."""
        return mix((sums[ends] - sums[starts]) * self.down[starts])

    def words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hash of each word, A-Z read as lower case."""
        return self.runs(self.prefix(self.TABLE[LOWER][data]), starts, ends)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread a hash's information over all its bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))
