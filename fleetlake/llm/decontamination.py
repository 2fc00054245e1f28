"""Finding and removing benchmark passages in training documents.

Every run of ten words of a benchmark item is a window; an item with fewer
words is one window of its own length.  The windows travel to the tasks as a
hash table, each task slides over the words of its documents, and a hash that
is found is verified word by word.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlake.llm.texts import ALPHANUMERIC, RunHasher, annotate, find_words, share, text_bytes

WINDOW_WORDS = 10
# Text of benchmark items that one pass sends to every task.
PASS_BYTES = 8 << 20


def find_leaks(docs: DataFrame, benchmark: DataFrame, column: str = "text", keep_text: bool = True) -> DataFrame:
    """Mark the words of each document that stand inside a benchmark window.

    ``benchmark`` has ``item_id`` and ``text``.  Adds ``n_words``, ``hits``
    (runs of hit words as ``first`` and ``last`` word, counted from 0, with
    their byte positions ``start`` and ``end``) and ``items`` (the distinct
    item ids found, as strings).  Null and empty texts have no words and no
    hits; repeated items count once; an item with a null id hits but is not listed.
    Items beyond ``PASS_BYTES`` of text are handled in further passes.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = -(-size // PASS_BYTES) or 1
    part = F.pmod(F.xxhash64("text"), F.lit(passes))
    found = docs
    for k in range(passes):
        table = share(docs.sparkSession, WindowTable(items.where(part == k).collect()))
        found = _scan(found, table, column, keep_text or k < passes - 1, k > 0)
        if k < passes - 1:
            found = found.checkpoint()
    return found


def remove_leaks(found: DataFrame, column: str = "text") -> DataFrame:
    """Cut the hit words out of the texts that ``find_leaks`` marked."""
    data = F.encode(column, "UTF-8")
    runs = F.concat(F.col("hits"), F.array(F.struct(
        F.lit(0).cast("bigint").alias("first"), F.lit(0).cast("bigint").alias("last"),
        F.octet_length(column).cast("bigint").alias("start"), F.octet_length(column).cast("bigint").alias("end"),
    )))
    cut = F.aggregate(
        runs,
        F.struct(F.lit(0).cast("bigint").alias("at"), F.encode(F.lit(""), "UTF-8").alias("kept")),
        lambda acc, run: F.struct(
            run["end"].alias("at"),
            F.concat(acc["kept"], F.substring(data, (acc["at"] + 1).cast("int"), (run["start"] - acc["at"]).cast("int"))).alias("kept"),
        ),
        lambda acc: F.decode(acc["kept"], "UTF-8"),
    )
    return found.withColumn(column, F.when(F.size("hits") > 0, cut).otherwise(F.col(column)))


class WindowTable:
    """The windows of benchmark items by hash, one sorted list for each window length."""

    def __init__(self, items: list) -> None:
        texts = pa.array([text for _, text in items], pa.string())
        self.ids = [item_id for item_id, _ in items]
        data, offsets = text_bytes(texts)
        starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
        self.words = _words(data, starts, ends)
        hasher = RunHasher()
        sums = hasher.prefix(hasher.words(data, starts, ends))
        length = np.minimum(np.diff(first), WINDOW_WORDS)
        self.by_length = {}
        for n in np.unique(length[length > 0]).tolist():
            own = np.flatnonzero(length == n)
            at = np.concatenate([np.arange(first[i], first[i + 1] - n + 1) for i in own])
            item = np.repeat(own, first[own + 1] - first[own] - n + 1)
            keys = hasher.runs(sums, at, at + n)
            order = np.argsort(keys, kind="stable")
            self.by_length[n] = keys[order], at[order], item[order], _filter(keys)


def _filter(keys: np.ndarray) -> tuple[np.ndarray, np.uint64]:
    """Flags by leading bits of a hash, which rule out nearly all words at once."""
    bits = min(max(16, int(len(keys)).bit_length() + 5), 28)
    flags = np.zeros(1 << bits, bool)
    shift = np.uint64(64 - bits)
    flags[keys >> shift] = True
    return flags, shift


def _words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
    text = data.tobytes().lower()
    return [text[a:b] for a, b in zip(starts.tolist(), ends.tolist())]


def _scan(docs: DataFrame, shared: Callable, column: str, keep_text: bool, again: bool) -> DataFrame:
    """One pass over the documents; ``again`` adds to the hits of earlier passes."""
    schema = "n_words bigint, hits array<struct<first: bigint, last: bigint, start: bigint, end: bigint>>, items array<string>"
    if again:
        docs = docs.withColumnsRenamed({"hits": "_hits", "items": "_items"})

    def make():
        table, hasher = shared(), RunHasher()

        def find(texts: pa.Array):
            data, offsets = text_bytes(texts)
            starts, ends, first = find_words(data, offsets, ALPHANUMERIC)
            sums = hasher.prefix(hasher.words(data, starts, ends))
            spans: dict[int, list] = {}
            for n, (keys, at, item, (flags, shift)) in table.by_length.items():
                begin = np.arange(max(len(starts) - n + 1, 0))
                key = hasher.runs(sums, begin, begin + n)
                begin = begin[flags[key >> shift]]
                key = key[begin]
                low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
                begin, low, high = (x[low < high] for x in (begin, low, high))
                doc = np.searchsorted(first, begin, "right") - 1
                whole = begin + n <= first[doc + 1]
                for b, d, lo, hi in zip(*(x[whole].tolist() for x in (begin, doc, low, high))):
                    words = _words(data[starts[b] : ends[b + n - 1]], starts[b : b + n] - starts[b], ends[b : b + n] - starts[b])
                    same = {int(item[k]) for k in range(lo, hi) if table.words[at[k] : at[k] + n] == words}
                    if same:
                        spans.setdefault(d, []).append((b, b + n, same))
            hits, items = [[] for _ in range(len(texts))], [[] for _ in range(len(texts))]
            for d, found in spans.items():
                items[d] = sorted({table.ids[i] for _, _, same in found for i in same} - {None})
                for a, b in _union((a, b) for a, b, _ in found):
                    hits[d].append((a - first[d], b - 1 - first[d], starts[a] - offsets[d], ends[b - 1] - offsets[d]))
            rows = [[dict(zip(("first", "last", "start", "end"), map(int, hit))) for hit in one] for one in hits]
            return np.diff(first), rows, items

        return find

    found = annotate(docs, column, schema, make, keep_text)
    if again:
        both = F.array_sort(F.concat("_hits", "hits"))
        found = found.withColumns({"hits": _merge(both), "items": F.array_sort(F.array_union("_items", "items"))}).drop("_hits", "_items")
    return found


def _union(runs) -> list[tuple[int, int]]:
    """Overlapping and touching runs joined."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(runs):
        if out and a <= out[-1][1]:
            out[-1] = out[-1][0], max(b, out[-1][1])
        else:
            out.append((a, b))
    return out


def _merge(runs):
    """``_union`` for a sorted array column of hits."""
    def add(done, run):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(
            last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"),
            last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"),
        )
        touches = (F.size(done) > 0) & (run["first"] <= last["last"] + 1)
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(done, F.array(run)))

    return F.aggregate(runs, F.slice(runs, 1, 0), add)
