"""Scoring texts with a backoff language model held as a weighted automaton.

A state of the automaton is the run of words just read.  An arc for the next
word carries its smoothed log-probability.  Where a state has no such arc, its
failure arc leads to the state one word shorter and adds that state's backoff
weight.  At the root every word has its own log-probability.

Each arc is stored as what it adds to the path along the failure arcs.  A text's
score is then a sum over all its runs of words, with one weight for each run,
and 0 for a run without an arc.  So runs are looked up one by one, in a table
dealt out by hash that holds the arcs of the whole corpus.  Only the most
frequent runs travel to the tasks, so that no part of the table is asked for
one run over and over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetlake.llm.texts import VISIBLE, RunHasher, find_words, mix, share, slices, text_bytes
from fleetlake.sources.stage import Scratch, stage

ORDER = 3
# How often a run of several words must occur in training to have an arc.
MIN_COUNT = 2
# Share of all training tokens from which a run's weight travels to the tasks.
# For each length, at most one over this share do.
FREQUENT_SHARE = 1e-6
DISCOUNT = 0.5
# Added to every word's count, seen or not.
PSEUDO_COUNT = 0.5

# Neighbouring rows whose scores are put together in one task.
BLOCK_ROWS = 1024
# Runs that a task holds before it adds up equal ones.
HELD_RUNS = 2_000_000
# Documents are scored in so many rounds, as their runs take more disk than their texts.
ROUNDS = 4

_END = np.uint64(0xA5A5F00D12345677)
_STATE = np.uint64(0xC2B2AE3D27D4EB4F)
_RUNS = "part int, states binary, words binary, counts binary"
_COUNTS = "key bigint, state bigint, shorter bigint, n bigint"
_WEIGHTS = "part int, keys binary, words binary, weights binary"


def read_tokens(texts: pa.Array, hasher: RunHasher) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word and each text's end, and where each text's tokens start."""
    data, offsets = text_bytes(texts)
    starts, ends, first = find_words(data, offsets, VISIBLE)
    return np.insert(hasher.words(data, starts, ends), first[1:], _END), first + np.arange(len(first))


def run_keys(length: int, states: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Keys of runs from those of the runs without their last and without their first word."""
    return mix(states * _STATE + shorter) if length > 1 else shorter


def find_runs(tokens: np.ndarray, first: np.ndarray, order: int) -> Iterator[tuple[np.ndarray, ...]]:
    """For each length up to ``order``: where runs within a text end, and the two keys that make up theirs."""
    place = np.arange(len(tokens)) - np.repeat(first[:-1], np.diff(first))
    states, shorter = np.zeros(len(tokens), np.uint64), tokens
    for length in range(1, order + 1):
        at = np.flatnonzero(place >= length - 1)
        yield at, states[at], shorter[at]
        key = run_keys(length, states, shorter)
        states, shorter = np.roll(key, 1), key


def cut(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part of sorted keys starts, and where the last one ends."""
    part = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    return np.searchsorted(part, np.arange(parts + 1, dtype=np.uint64))


def add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions of distinct keys in order, and for each of them the sums of its values."""
    order = np.argsort(keys)
    keys = keys[order]
    new = np.flatnonzero(np.concatenate((np.ones(min(len(keys), 1), bool), keys[1:] != keys[:-1])))
    return order[new], *(np.add.reduceat(x[order], new) if len(new) else x for x in values)


def unpack(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers of all rows of a column of packed arrays."""
    return np.frombuffer(b"".join(x for x in column.to_pylist() if x), kind)


def count_runs(texts: DataFrame, column: str, length: int, parts: int, turn: int = 0, turns: int = 1) -> DataFrame:
    """Count all words, or all runs of ``length`` words that occur ``MIN_COUNT`` times.

    Each of several ``turns`` counts its own share of the runs, by their keys.
    Returns ``key``, ``state`` and ``shorter`` (the keys of the run without its
    last and without its first word) and ``n``.
    """

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, held, size = RunHasher(), [], 0
        for batch in batches:
            for part in slices(batch, column):
                *_, (_, states, shorter) = find_runs(*read_tokens(part.column(column), hasher), length)
                if turns > 1:
                    own = run_keys(length, states, shorter) % np.uint64(turns) == turn
                    states, shorter = states[own], shorter[own]
                held.append((states, shorter, np.ones(len(states), np.uint32)))
                size += len(states)
                if size > HELD_RUNS:
                    held = [merge(held)]
                    size = len(held[0][0])
                    if size > HELD_RUNS // 2:
                        yield deal(*held[0])
                        held, size = [], 0
        if size:
            yield deal(*merge(held))

    def merge(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        states, shorter, counts = map(np.concatenate, zip(*held))
        at, counts = add_up(run_keys(length, states, shorter), counts)
        return states[at], shorter[at], counts.astype(np.uint32)

    def deal(states: np.ndarray, shorter: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        cuts = cut(run_keys(length, states, shorter), parts)
        packed = [pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (states, shorter, counts)]
        return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), *packed], names)

    def total(table: pa.Table) -> pa.Table:
        states, shorter = unpack(table["states"], np.uint64), unpack(table["words"], np.uint64)
        keys = run_keys(length, states, shorter)
        at, counts = add_up(keys, unpack(table["counts"], np.uint32).astype(np.int64))
        keep = counts >= (MIN_COUNT if length > 1 else 1)
        at = at[keep]
        return pa.table({
            "key": keys[at].view(np.int64), "state": states[at].view(np.int64), "shorter": shorter[at].view(np.int64), "n": counts[keep],
        })

    names = StructType.fromDDL(_RUNS).names
    return texts.select(column).mapInArrow(read, _RUNS).groupBy("part").applyInArrow(total, _COUNTS)


class Root:
    """The words' own probabilities."""

    def __init__(self, tokens: int, kinds: int) -> None:
        self.tokens, self.all = tokens, tokens + PSEUDO_COUNT * (kinds + 1)

    def log_share(self, counts: np.ndarray | int) -> np.ndarray:
        """The log10 probability of words with these counts."""
        return np.log10((counts + PSEUDO_COUNT) / self.all)

    def gain(self, counts: np.ndarray) -> np.ndarray:
        """What these counts add to the log10 probability of a word never seen."""
        return self.log_share(counts) - self.log_share(0)


def train(texts: DataFrame, scratch: Scratch, column: str = "text", order: int = ORDER) -> tuple[Root, Weights, DataFrame]:
    """Count the runs of words of the texts, and give each its weight.

    Returns the root, the weights of the frequent runs, and the table of all
    weights, dealt into parts by hash.
    Each length is counted on its own, and its counts go once they are weighed.
    """
    parts = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = scratch.put(count_runs(texts, column, 1, parts).select("key", "n"), "words")
    tokens, kinds = words.agg(F.sum("n"), F.count("*")).first()
    root = Root(tokens or 0, kinds)
    # A run's chance is that of its last word after the others.
    lower = words.select("key", "n", ((F.col("n") + PSEUDO_COUNT) / F.lit(float(root.all))).alias("chance"))
    found = [lower.select("key", "n", F.col("n").alias("word"), F.lit(0.0).alias("weight"))]
    for length in range(2, order + 1):
        # The longer runs are, the fewer are alike: they take more room until they are counted.
        turns = length - 1
        counts = [scratch.put(count_runs(texts, column, length, parts, turn, turns), f"counts{turn}") for turn in range(turns)]
        # A run that has an arc consists of shorter runs that have one.
        arcs = reduce(DataFrame.union, counts)
        arcs = arcs.join(lower.select(F.col("key").alias("shorter"), F.col("chance").alias("less")), "shorter").drop("shorter")
        arcs = arcs.join(lower.select(F.col("key").alias("state"), F.col("n").alias("total")), "state")
        arcs = scratch.put(arcs.select("key", "state", "n", "less", ((F.col("n") - DISCOUNT) / F.col("total")).alias("chance")), f"arcs{length}")
        scratch.drop(*(f"counts{turn}" for turn in range(turns)), *([f"arcs{length - 1}"] if length > 2 else []))
        left, free = (F.greatest(1 - F.sum(x), F.lit(1e-9)) for x in ("chance", "less"))
        backoff = scratch.put(arcs.groupBy("state").agg(F.log10(left / free).alias("backoff")), f"backoff{length}")
        weight = F.log10(F.col("chance") / F.col("less")) - F.col("backoff")
        weighted = scratch.put(arcs.join(backoff, "state").select("key", "n", weight.alias("weight")), f"weights{length}")
        found.append(weighted.select("key", "n", F.lit(0).alias("word"), "weight"))
        found.append(backoff.select(F.col("state").alias("key"), F.lit(0).alias("n"), F.lit(0).alias("word"), F.col("backoff").alias("weight")))
        lower = arcs.select("key", "n", "chance")
    if order > 1:
        scratch.drop(f"arcs{order}")

    def pack(table: pa.Table) -> pa.Table:
        keys = table["key"].to_numpy().view(np.uint64)
        at, *sums = add_up(keys, *(table[name].to_numpy() for name in ("word", "weight")))
        return pa.table([table["part"][:1].cast(pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in (keys[at], *sums))], names)

    names = StructType.fromDDL(_WEIGHTS).names
    weights = found[0]
    for more in found[1:]:
        weights = weights.union(more)
    frequent = weights.where(F.col("n") >= max(root.tokens * FREQUENT_SHARE, 1)).select("key")
    top = weights.join(F.broadcast(frequent), "key").groupBy("key").agg(F.sum("word").alias("word"), F.sum("weight").alias("weight")).toArrow()
    top = Weights(top["key"].to_numpy().view(np.uint64), top["word"].to_numpy(), top["weight"].to_numpy())
    part = F.shiftright(F.shiftrightunsigned("key", 32) * F.lit(parts), 32).cast("int")
    # A part's row is large, so each has a file of its own.
    packed = weights.select("key", "word", "weight", part.alias("part")).groupBy("part").applyInArrow(pack, _WEIGHTS)
    packed = scratch.put(packed, "packed", maxRecordsPerFile=1)
    scratch.drop(*(name for name in list(scratch.paths) if name != "packed"))
    return root, top, packed


class Weights:
    """Weights of runs of words, by sorted key."""

    def __init__(self, keys: np.ndarray, words: np.ndarray, weights: np.ndarray) -> None:
        order = np.argsort(keys)
        self.keys, self.words, self.weights = keys[order], words[order], weights[order]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each run is here; for those that are, the count if it is a single word, and the weight."""
        if not len(self.keys):
            return np.zeros(len(keys), bool), self.words, self.weights
        # Keys in order are found many times faster.
        order, at = np.argsort(keys), np.empty(len(keys), np.int64)
        at[order] = np.minimum(np.searchsorted(self.keys, keys[order]), len(self.keys) - 1)
        hit = self.keys[at] == keys
        return hit, self.words[at[hit]], self.weights[at[hit]]


def score_texts(docs: DataFrame, training: Column, column: str = "text", order: int = ORDER) -> DataFrame:
    """Score each whole text with a model of the rows for which ``training`` holds.

    ``docs`` has a ``doc_id``.  Words stand between white space, A-Z read as
    lower case, and each text's end is a token too.  Returns for every row
    ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (the sum of the words' log10 probabilities
    on their own) and ``score`` (along the automaton).  Null texts count as
    empty; without training rows all tokens are unknown.
    """
    with Scratch(docs.sparkSession) as scratch:
        root, frequent, weights = train(docs.where(training).select(column), scratch, column, order)
        score = scorer(root, frequent, weights, column, order)
        # Equal ids fall in one round, so that every row is scored once.
        turn = F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))
        scored = [stage(score(docs.where(turn == i)), "scores") for i in range(ROUNDS)]
    return reduce(DataFrame.union, scored)


def scorer(root: Root, frequent: Weights, weights: DataFrame, column: str, order: int) -> Callable[[DataFrame], DataFrame]:
    """A function that scores documents with a trained model, see ``score_texts``."""
    spark = weights.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shared = share(spark, frequent)

    fields = "row bigint, doc_id bigint, n_tokens bigint, n_known bigint, base double, score double"
    kind = to_arrow_schema(StructType.fromDDL(fields))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Weigh the frequent runs; the others are sent to where their weights lie, with the number of their row."""
        hasher, frequent = RunHasher(), shared()
        for batch in batches:
            for part in slices(batch, "text"):
                tokens, first = read_tokens(part.column("text"), hasher)
                row, size = part.column("row").to_numpy(), np.diff(first)
                of = np.repeat(np.arange(len(row), dtype=np.uint32), size)
                known, base, score = np.zeros(len(row)), size * root.log_share(0), np.zeros(len(row))
                keys, own = map(np.concatenate, zip(*(
                    (run_keys(length, states, shorter), of[at]) for length, (at, states, shorter) in enumerate(find_runs(tokens, first, order), 1)
                )))
                by_key = np.argsort(keys)
                keys, own = keys[by_key], own[by_key]
                hit, words, weight = frequent.find(keys)
                score += np.bincount(own[hit], weight, len(row))
                known += np.bincount(own[hit], words > 0, len(row))
                base += np.bincount(own[hit], root.gain(words), len(row))
                keys, own = keys[~hit], own[~hit]
                cuts = cut(keys, parts)
                sums = (known.astype(np.int64), base, base + score)
                docs = [dict(zip(kind.names, x)) for x in zip(row.tolist(), part.column("doc_id").to_pylist(), size.tolist(), *(x.tolist() for x in sums))]
                to = int(row[0]) % parts
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(parts), pa.int32()), pa.array([int(row[0])] * parts, pa.int64()),
                    *(pa.array([x[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for x in (keys, own)),
                    pa.array([docs if i == to else None for i in range(parts)], pa.list_(pa.struct(kind))),
                ], ["part", "first", "keys", "rows", "docs"])

    def join(asked: pa.Table, weighted: pa.Table) -> pa.Table:
        """Sum up per row what the runs of this part add to its scores."""
        weights = Weights(*(unpack(weighted[name], kind) for name, kind in (("keys", np.uint64), ("words", np.int64), ("weights", np.float64))))
        hit, words, weight = weights.find(unpack(asked["keys"], np.uint64))
        # Rows are numbered through all slices of texts, so that each run is added to its row at once.
        own = [np.frombuffer(x, np.uint32) for x in asked["rows"].to_pylist()]
        sizes = np.array([int(x.max()) + 1 if len(x) else 0 for x in own], np.int64)
        starts = np.cumsum(sizes) - sizes
        row = np.arange(sizes.sum()) + np.repeat(asked["first"].to_numpy() - starts, sizes)
        at = (unpack(asked["rows"], np.uint32) + np.repeat(starts, [len(x) for x in own]))[hit]
        found = [np.bincount(at, x, len(row)) for x in (words > 0, root.gain(words), weight)]
        # One packed row goes back to each block of rows, whatever the number of its words.
        docs = [doc for own in asked["docs"].to_pylist() for doc in own or ()]
        own = {doc["row"] // BLOCK_ROWS: [] for doc in docs}
        for doc in docs:
            own[doc["row"] // BLOCK_ROWS].append(doc)
        order = np.argsort(row, kind="stable")
        blocks, at = np.unique(row[order] // BLOCK_ROWS, return_index=True)
        sums = {}
        for block, rows in zip(blocks.tolist(), np.split(order, at[1:])):
            to = row[rows] % BLOCK_ROWS
            sums[block] = [np.bincount(to, x[rows], BLOCK_ROWS).tobytes() for x in found]
        blocks = sorted(own.keys() | sums.keys())
        known, gain, weight = zip(*(sums.get(block, (None,) * 3) for block in blocks)) if blocks else ((),) * 3
        return pa.table([pa.array(blocks, pa.int64()), *(pa.array(x, pa.binary()) for x in (known, gain, weight)),
                         pa.array([own.get(block) for block in blocks], pa.list_(pa.struct(kind)))], ["block", "known", "gain", "weight", "docs"])

    def add_up_rows(table: pa.Table) -> pa.Table:
        """Join a block's documents with the sums of their runs."""
        known, gain, weight = (sum(np.frombuffer(x) for x in table[name].to_pylist() if x) + np.zeros(BLOCK_ROWS) for name in ("known", "gain", "weight"))
        docs = [doc for own in table["docs"].to_pylist() for doc in own or ()]
        for doc in docs:
            at = doc["row"] % BLOCK_ROWS
            doc["n_known"] += int(known[at])
            doc["base"] += gain[at]
            doc["score"] += gain[at] + weight[at]
        return pa.Table.from_pylist(docs, kind)

    packed = f"array<{StructType.fromDDL(fields).simpleString()}>"

    def score(docs: DataFrame) -> DataFrame:
        rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), F.col(column).alias("text"))
        asked = rows.mapInArrow(read, f"part int, first bigint, keys binary, rows binary, docs {packed}")
        partial = asked.groupBy("part").cogroup(weights.groupBy("part")).applyInArrow(join, f"block bigint, known binary, gain binary, weight binary, docs {packed}")
        return partial.groupBy("block").applyInArrow(add_up_rows, fields).select(
            "doc_id", "n_tokens", "n_known", F.lit(root.tokens).cast("bigint").alias("train_tokens"), F.col("base").alias("base_score"), "score",
        )

    return score
