"""Removing passages that occur more than once, in any document.

A byte goes if it lies in a string of ``MIN_BYTES`` bytes that also starts
elsewhere.  Every such window has an anchor, the place in it whose next bytes
have the smallest hash, so equal windows have equal anchors.  Counting anchors
instead of windows leaves about one key for every fifty bytes.  Neighbouring
windows with one anchor form a run.  A run that occurs again as a whole needs
no further look; only where an anchor also stands in other surroundings are the
windows themselves counted.  No suffix array of the corpus is ever held, and
documents are never compared in pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlake.llm.texts import RunHasher, slices, text_bytes
from fleetlake.sources.stage import stage

MIN_BYTES = 200
_ASKED = "part int, block bigint, keys binary, counts binary"
_SHARED = "block bigint, keys binary, counts binary, first binary"
_POSITION = np.uint64(0xFFFFFFFF)


def remove_repeats(docs: DataFrame, column: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Cut repeated passages out of each whole text.

    ``docs`` has a ``doc_id``.  Returns for every row ``doc_id``, ``n_bytes``
    (UTF-8), ``spans`` (``start`` and ``end`` of the maximal removed runs, in
    bytes) and ``kept_sha256`` of the remaining bytes.  All occurrences of a
    repeated passage go, overlapping ones included; null texts count as empty.
    Strings are compared by 64-bit hashes.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col(column).alias("text"))
    blocks = stage(rows.mapInArrow(_pack, "block bigint, texts binary"), "text_blocks")

    def ask_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, texts in zip(*(x.to_pylist() for x in batch.columns)):
                yield _deal(block, [key for part in _unpack(texts) for key in Runs(part, min_bytes).run_keys()], parts)

    runs = stage(_shared(blocks.mapInArrow(ask_runs, _ASKED)), "shared_runs")

    def ask_windows(texts: pa.Table, found: pa.Table) -> pa.Table:
        known = Answers(found)
        keys = [Runs(part, min_bytes).windows(known) for part in _unpack(texts["texts"][0].as_py())] if texts.num_rows else []
        return pa.Table.from_batches([_deal(texts["block"][0].as_py() if texts.num_rows else 0, keys, parts)])

    windows = _shared(blocks.groupBy("block").cogroup(runs.groupBy("block")).applyInArrow(ask_windows, _ASKED))
    answers = runs.union(stage(windows, "shared_windows"))

    def cut(texts: pa.Table, found: pa.Table) -> pa.Table:
        known, out = Answers(found), []
        for part in _unpack(texts["texts"][0].as_py()) if texts.num_rows else ():
            out += Runs(part, min_bytes).cut(known)
        names = ("doc_id", "n_bytes", "spans", "kept_sha256")
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.string())
        return pa.table({name: pa.array([row[i] for row in out], kind) for i, (name, kind) in enumerate(zip(names, kinds))})

    schema = "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, end: bigint>>, kept_sha256 string"
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(cut, schema)


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress slices of neighbouring rows into blocks, which later steps pass around."""
    for batch in batches:
        for part in slices(batch, "text"):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, part.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
                writer.write_batch(part)
            yield pa.RecordBatch.from_pydict({"block": [part["row"][0].as_py()], "texts": [sink.getvalue().to_pybytes()]})


def _unpack(texts: bytes) -> list[pa.RecordBatch]:
    return list(pa.ipc.open_stream(texts))


def _deal(block: int, keys: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """A block's distinct keys and how often it has them, dealt out by key."""
    keys, counts = np.unique(np.concatenate([np.zeros(0, np.uint64), *keys]), return_counts=True)
    to = (keys % np.uint64(parts)).astype(np.int64)
    order = np.argsort(to, kind="stable")
    cuts = np.searchsorted(to[order], np.arange(parts + 1))
    own = [(i, order[a:b]) for i, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
    return pa.RecordBatch.from_arrays([
        pa.array([i for i, _ in own], pa.int32()), pa.array([block] * len(own), pa.int64()),
        pa.array([keys[x].tobytes() for _, x in own], pa.binary()), pa.array([counts[x].astype(np.uint32).tobytes() for _, x in own], pa.binary()),
    ], ["part", "block", "keys", "counts"])


def _shared(asked: DataFrame) -> DataFrame:
    """Tell each block which of its keys occur more than once overall, how often, and whether it has them first."""

    def add_up(table: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x, np.uint64) for x in table["keys"].to_pylist()]
        counts = np.concatenate([np.frombuffer(x, np.uint32) for x in table["counts"].to_pylist()]).astype(np.int64)
        block = np.repeat(table["block"].to_numpy(), [len(x) for x in keys])
        keys = np.concatenate(keys)
        order = np.lexsort((block, keys))
        keys, counts, block = keys[order], counts[order], block[order]
        first = np.concatenate(([True], keys[1:] != keys[:-1]))
        total = np.add.reduceat(counts, np.flatnonzero(first))[np.cumsum(first) - 1]
        keep = np.flatnonzero(total > 1)
        keep = keep[np.argsort(block[keep], kind="stable")]
        blocks, at = np.unique(block[keep], return_index=True)
        own = np.split(keep, at[1:]) if len(at) else []
        return pa.table({
            "block": pa.array(blocks, pa.int64()), "keys": pa.array([keys[x].tobytes() for x in own], pa.binary()),
            "counts": pa.array([total[x].tobytes() for x in own], pa.binary()), "first": pa.array([first[x].tobytes() for x in own], pa.binary()),
        })

    return asked.groupBy("part").applyInArrow(add_up, _SHARED)


class Answers:
    """What a block has learnt about its keys."""

    def __init__(self, found: pa.Table) -> None:
        keys, counts, first = (
            np.frombuffer(b"".join(found[name].to_pylist()), kind) for name, kind in (("keys", np.uint64), ("counts", np.int64), ("first", bool))
        )
        order = np.argsort(keys)
        self.keys, self.counts, self.first = keys[order], counts[order], first[order]

    def __call__(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each key occurs overall, 1 if nowhere else, and whether this block has it first."""
        if not len(self.keys):
            return np.ones(len(keys), np.int64), np.ones(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = self.keys[at] == keys
        return np.where(hit, self.counts[at], 1), ~hit | self.first[at]


class Runs:
    """The windows of some texts, in runs of neighbours that share an anchor."""

    def __init__(self, rows: pa.RecordBatch, width: int) -> None:
        self.ids, self.width = rows.column("doc_id").to_pylist(), width
        self.data, self.offsets = text_bytes(rows.column("text"))
        hasher = RunHasher()
        sums = hasher.prefix(hasher.TABLE[self.data])
        gram = width // 2
        start = np.arange(max(len(self.data) - gram + 1, 0))
        low = hasher.runs(sums, start, start + gram) & ~_POSITION | start.astype(np.uint64)
        # The smallest hash among the starts that leave the whole of it within the window.
        span, have = width - gram + 1, 1
        while have < span:
            step = min(have, span - have)
            low = np.minimum(low[: len(low) - step], low[step:]) if len(low) > step else low[:0]
            have += step
        end = np.repeat(self.offsets[1:], np.diff(self.offsets))[: len(low)]
        window = np.flatnonzero(np.arange(len(low)) + width <= end)
        anchor = (low[window] & _POSITION).astype(np.int64)
        new = np.flatnonzero(np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (np.diff(window) > 1)))) if len(window) else window
        self.start = window[new]
        self.end = np.append(window[new[1:] - 1], window[-1:]) + 1
        self.hash = lambda a, b: hasher.runs(sums, a, b)
        # Anchors, runs and windows get keys of their own even if they are equal strings.
        self.anchor = self.hash(anchor[new], anchor[new] + gram) ^ np.uint64(1)
        self.whole = self.hash(self.start, self.end + width - 1) * np.uint64(3) + (anchor[new] - self.start).astype(np.uint64)

    def run_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """The keys that are counted first."""
        return self.anchor, self.whole

    def open(self, known: Answers) -> tuple[np.ndarray, np.ndarray]:
        """Whether each run occurs again as a whole, and whether its anchor also stands in other surroundings."""
        whole, self.leads = known(self.whole)
        return whole > 1, known(self.anchor)[0] > whole

    def keys(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The windows of the given runs, and their hashes."""
        size = (self.end - self.start)[runs]
        at = np.repeat(self.start[runs] - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum()) if len(runs) else runs
        return at, self.hash(at, at + self.width) ^ np.uint64(2)

    def windows(self, known: Answers) -> np.ndarray:
        """The windows to count: of unique runs, and of each repeated run where it occurs first."""
        again, elsewhere = self.open(known)
        return self.keys(np.flatnonzero(elsewhere & (~again | self.leads)))[1]

    def cut(self, known: Answers) -> list[tuple]:
        """Each text's id, length, removed spans, and a digest of the rest."""
        again, elsewhere = self.open(known)
        at, keys = self.keys(np.flatnonzero(elsewhere & ~again))
        at = at[known(keys)[0] > 1]
        change = np.zeros(len(self.data) + 1, np.int32)
        np.add.at(change, np.concatenate((self.start[again], at)), 1)
        np.add.at(change, np.concatenate((self.end[again] - 1, at)) + self.width, -1)
        gone = np.cumsum(change)[:-1] > 0
        out = []
        for doc_id, a, b in zip(self.ids, self.offsets.tolist(), self.offsets[1:].tolist()):
            edge = np.flatnonzero(np.diff(np.concatenate(([False], gone[a:b], [False])).astype(np.int8))).reshape(-1, 2)
            rest = self.data[a:b][~gone[a:b]]
            spans = [{"start": s, "end": e} for s, e in edge.tolist()]
            out.append((doc_id, b - a, spans, hashlib.sha256(rest.tobytes()).hexdigest()))
        return out
