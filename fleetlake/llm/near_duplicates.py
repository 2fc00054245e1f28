"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

A fingerprint has a bit set if more than half the hashes of the text's
shingles have it set, so texts that share most shingles get fingerprints that
differ in few bits.  The distinct fingerprints form a binary trie.  The
self-join walks pairs of its nodes together, counts the bits in which their
paths differ, and leaves a pair as soon as the count exceeds the allowance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from fleetlake.llm.components import connected_components
from fleetlake.llm.texts import annotate
from fleetlake.sources.stage import stage

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints of a node pair that one task walks in memory; larger pairs are
# dealt out by more bits first.
WALK_ROWS = 8192
# Bits by which a larger pair is divided in one step.
STEP_BITS = 4


def fingerprints(docs: DataFrame, column: str = "text", shingle_words: int = SHINGLE_WORDS, keep_text: bool = False) -> DataFrame:
    """Add ``simhash``, the 64-bit fingerprint of each text as a signed number.

    Words stand between white space, A-Z read as lower case.  A text with
    fewer words than a shingle is one shingle; null and wordless texts get 0.
    """

    def make():
        digest = xxhash.xxh64_intdigest

        def one(text: bytes) -> int:
            words = text.lower().split()
            if len(words) <= shingle_words:
                return digest(b" ".join(words), HASH_SEED) if words else 0
            shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
            hashes = np.array([digest(s, HASH_SEED) for s in shingles], "<u8")
            bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            return int(np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(hashes), bitorder="little").view("<u8")[0])

        def run(texts: pa.Array):
            found = (one(text) for text in texts.cast(pa.binary()).to_pylist())
            return [np.fromiter(found, np.uint64, len(texts)).view(np.int64)]

        return run

    return annotate(docs, column, "simhash bigint", make, keep_text)


def near_duplicates(docs: DataFrame, column: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints are linked by at most ``max_bits`` differing bits.

    ``docs`` has a whole-number ``doc_id``.  Returns ``doc_id``, ``simhash``
    and ``component_id``, the smallest doc_id that a chain of links reaches, or
    null if all of them are null.
    Every input row gives a row; rows that repeat a doc_id are joined by it
    only if their texts are linked.  Wordless and null texts are linked to one another.
    """
    marked = stage(fingerprints(docs.select("doc_id", column), column, shingle_words), "simhash")
    distinct = stage(marked.groupBy("simhash").agg(F.min("doc_id").alias("first")), "fingerprints").withColumn("node", F.col("simhash"))
    # Fingerprints are the nodes, as a doc_id can be null or stand for several texts.
    joined = connected_components(link_fingerprints(distinct.drop("first"), max_bits))
    linked = stage(distinct.join(joined, "node").select("simhash", "first", "component"), "linked")
    least = linked.groupBy("component").agg(F.min("first").alias("least"))
    linked = linked.join(least, "component").select("simhash", "least", F.lit(True).alias("linked"))
    component = F.when(F.col("linked"), F.col("least")).otherwise(F.col("first")).alias("component_id")
    groups = distinct.join(linked, "simhash", "left").select("simhash", component)
    return marked.join(groups, "simhash").select("doc_id", "simhash", "component_id")


def link_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Edges that join all fingerprints within ``max_bits`` of one another.

    ``distinct`` has each ``simhash`` once, with a ``node`` number.  The edges
    ``a``, ``b`` connect exactly the nodes that the links connect; links that
    add no connection within a task are left out.
    """
    spark = distinct.sparkSession
    # A pair of trie nodes: the paths a and b, the bits that may still differ, and
    # on which side a row stands (0 for a, 1 for b; 0 if both are the same node).
    pairs = distinct.select(
        F.lit(0).cast("bigint").alias("a"), F.lit(0).cast("bigint").alias("b"), F.lit(max_bits).alias("left"),
        F.lit(0).alias("side"), "simhash", "node",
    )
    edges, depth = spark.createDataFrame([], "a bigint, b bigint"), 0
    step = max(0, (distinct.count() // WALK_ROWS).bit_length())
    while True:
        if step:
            pairs = stage(_descend(pairs, depth, step, max_bits), "node_pairs")
            depth += step
        sizes = pairs.groupBy("a", "b").agg(F.count("*").alias("rows"))
        large = sizes.where((F.col("rows") > 4 * WALK_ROWS) & F.lit(depth < 64)).select("a", "b")
        small = pairs.join(large, ["a", "b"], "left_anti")
        edges = edges.union(stage(small.groupBy("a", "b").applyInPandas(_walker(depth), "a bigint, b bigint"), "links"))
        if large.isEmpty():
            return edges
        pairs, step = pairs.join(large, ["a", "b"], "left_semi"), min(STEP_BITS, 64 - depth)


def _descend(pairs: DataFrame, depth: int, step: int, max_bits: int) -> DataFrame:
    """Replace each node pair by the pairs of its descendants ``step`` bits below."""
    flip = F.explode(F.array(*(
        F.struct(F.lit(x).cast("bigint").alias("bits"), F.lit(x.bit_count()).alias("n")) for x in _flips(step, max_bits)
    )))
    own = F.shiftrightunsigned("simhash", 64 - depth - step).bitwiseAND(F.lit((1 << step) - 1).cast("bigint"))
    rows = pairs.withColumns({"own": own, "flip": flip}).where("flip.n <= left")
    other = F.col("own").bitwiseXOR(F.col("flip.bits"))
    # Below one node, a pair of two descendants is named by the smaller one first.
    side = F.when(F.col("a") != F.col("b"), F.col("side")).otherwise((other < F.col("own")).cast("int"))
    rows = rows.withColumns({"other": other, "to": side})
    first = F.when(F.col("to") == 0, F.col("own")).otherwise(F.col("other"))
    second = F.when(F.col("to") == 0, F.col("other")).otherwise(F.col("own"))
    return rows.select(
        F.shiftleft("a", step).bitwiseOR(first).alias("a"), F.shiftleft("b", step).bitwiseOR(second).alias("b"),
        (F.col("left") - F.col("flip.n")).alias("left"), F.col("to").alias("side"), "simhash", "node",
    )


def _flips(step: int, max_bits: int) -> list[int]:
    """All patterns of ``step`` bits with at most ``max_bits`` set."""
    found = {0}
    for _ in range(max_bits):
        found |= {x ^ (1 << i) for x in found for i in range(step)}
    return sorted(found)


def _walker(depth: int):
    def walk(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["side", "node"])
        prints, nodes = rows["simhash"].to_numpy().view(np.uint64), rows["node"].to_numpy()
        split = int((rows["side"] == 0).sum())
        left = int(rows["left"].iloc[0])
        order = np.concatenate((np.argsort(prints[:split]), split + np.argsort(prints[split:])))
        prints, nodes = prints[order], nodes[order]
        label = np.arange(len(prints))
        for a, b in trie_links(prints, split, depth, left):
            label = _join(label, a, b)
        apart = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": nodes[apart], "b": nodes[label[apart]]})

    return walk


def trie_links(prints: np.ndarray, split: int, depth: int, left: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions whose fingerprints differ in at most ``left`` bits from ``depth`` on.

    ``prints[:split]`` and ``prints[split:]`` are the sorted fingerprints below
    two trie nodes; with nothing after ``split``, those below one node are
    paired with each other.  A node is a range of a sorted list.
    """
    alone = split == len(prints)
    pairs = np.array([[0, split, 0 if alone else split, len(prints), left]], np.int64).T
    for bit in range(depth, 64):
        one = (prints >> np.uint64(63 - bit)) & np.uint64(1)
        ones = np.concatenate(([0], np.cumsum(one.astype(np.int64))))
        a0, a1, b0, b1, left_ = pairs
        am, bm = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        cross = left_ > 0
        both = cross & ~((a0 == b0) & (a1 == b1))
        pairs = np.concatenate((
            np.stack((a0, am, b0, bm, left_)), np.stack((am, a1, bm, b1, left_)),
            np.stack((a0, am, bm, b1, left_ - 1))[:, cross], np.stack((am, a1, b0, bm, left_ - 1))[:, both],
        ), axis=1)
        rows_a, rows_b = pairs[1] - pairs[0], pairs[3] - pairs[2]
        # A single fingerprint is not paired with itself.
        pairs = pairs[:, (rows_a > 0) & (rows_b > 0) & ~((rows_a == 1) & (pairs[0] == pairs[2]) & (rows_b == 1))]
        # Where both nodes hold one fingerprint, the remaining bits are compared at once.
        last = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        if last.any():
            a, b, allowed = pairs[0, last], pairs[2, last], pairs[4, last]
            rest = (prints[a] ^ prints[b]) & np.uint64((1 << (63 - bit)) - 1)
            near = np.bitwise_count(rest) <= allowed
            yield a[near], b[near]
            pairs = pairs[:, ~last]
        if not pairs.shape[1]:
            return


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give all positions that the pairs connect the smallest label among them."""
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == low).all() and (label[b] == low).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]
