"""Group spelling variants: words one edit apart, each led to its most common form.

All words form a trie, one row per node with the letters that go on from it.
A frontier of states walks down the trie level by level.  A state is a
position in a word, named by the prefix read so far, and the node that prefix
has reached with one edit; words with the same prefix share their states.
Each level joins the frontier with the nodes and goes on by the letters that
both sides have.  Where both sides are words, they are neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fleetlake.llm.texts import LOWER, RunHasher, byte_set, find_runs, slices, text_bytes
from fleetlake.session import scratch_path
from fleetlake.sources.stage import stage

LEAST_LETTERS = 7
LEAST_COUNT = 2
# A form has at least this many times the occurrences of its variant.
FORM_RATIO = 10
ASCII_LETTERS = byte_set((0x41, 0x5A), (0x61, 0x7A))
# Words up to this length are compared in the trie.  Longer ones, which are
# mostly junk, would each add a level; they are compared by their halves.
TRIE_LETTERS = 32
# Distinct words that a task counts before it passes the counts on.
HELD_WORDS = 500_000


def count_words(docs: DataFrame, column: str = "text") -> DataFrame:
    """Count the words of all texts: ``word`` and ``n``.

    Words are maximal runs of Latin letters, A-Z read as lower case.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        hasher = RunHasher()

        def packed() -> pa.RecordBatch:
            words = pa.array(counts.keys(), pa.binary()).cast(pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in slices(batch, column):
                data, offsets = text_bytes(part.column(column))
                starts, ends, _ = find_runs(_latin(data), offsets)
                # Equal words are counted by their hashes, and only one of them is read.
                _, first, n = np.unique(hasher.words(data, starts, ends), return_index=True, return_counts=True)
                lower = LOWER[data].tobytes()
                for start, end, count in zip(starts[first].tolist(), ends[first].tolist(), n.tolist()):
                    counts[lower[start:end]] += count
                if len(counts) > HELD_WORDS:
                    yield packed()
                    counts.clear()
        yield packed()

    return docs.select(column).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _latin(data: np.ndarray) -> np.ndarray:
    """Marks bytes of A-Z, a-z and the characters from U+00C0 to U+00FF, whose first byte is C3."""
    inside = ASCII_LETTERS[data]
    high = np.flatnonzero(data == 0xC3)
    inside[high] = inside[high + 1] = True
    return inside


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of words that differ by one inserted, deleted or replaced code point.

    ``words`` has each ``word`` once, with ``n``.  Returns each pair once, as
    ``a``, ``n_a``, ``b`` and ``n_b``; ``b`` is the longer one of two lengths.
    """
    nodes = stage(_trie(words.where(F.length("word") <= TRIE_LETTERS)), "trie")
    deepest = nodes.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]
    frontier, levels = None, []
    for depth in range(deepest + 1):
        here = nodes.where(F.col("depth") == depth)
        # ``skip`` is the letter just inserted.  It must not come next: of the places
        # in a run of equal letters where one more makes the same word, only the last counts.
        inserted = here.select(F.col("node").alias("a"), F.explode("letters").alias("skip"))
        started = inserted.select("a", F.concat("a", "skip").alias("b"), "skip")
        above = nodes.where(F.col("depth") == depth - 1).select("node", "letters", F.explode("letters").alias("x"))
        replaced = above.select("node", "x", F.explode("letters").alias("y")).where("x < y")
        started = started.union(replaced.select(F.concat("node", "x"), F.concat("node", "y"), F.lit("")))
        frontier = started if frontier is None else frontier.union(started)
        reached = nodes.where(F.col("depth").between(depth, depth + 1))
        joined = frontier.join(here.toDF("a", "letters_a", "n_a", "_a"), "a").join(reached.toDF("b", "letters_b", "n_b", "_b"), "b")
        onward = F.array_except(F.array_intersect("letters_a", "letters_b"), F.array("skip"))
        level = joined.select("a", "n_a", "b", "n_b", onward.alias("onward"))
        levels.append(scratch_path(words.sparkSession, "frontier"))
        level = stage(level.where((F.size("onward") > 0) | (F.col("n_a").isNotNull() & F.col("n_b").isNotNull())), "frontier", levels[-1])
        onward = level.select("a", "b", F.explode("onward").alias("letter"))
        frontier = onward.select(F.concat("a", "letter").alias("a"), F.concat("b", "letter").alias("b"), F.lit("").alias("skip"))
    # All levels are read as one table: a union would plan, and run, a scan for each.
    found = words.sparkSession.read.schema(level.schema).parquet(*levels).where("n_a is not null and n_b is not null")
    return found.select("a", "n_a", "b", "n_b").union(_near_long_words(words.where(F.length("word") >= TRIE_LETTERS)))


def _trie(words: DataFrame) -> DataFrame:
    """Every prefix of a word as a ``node``, with the ``letters`` that follow it, ``n`` if it is a word, and ``depth``."""
    prefixes = words.select("word", "n", F.length("word").alias("length"), F.explode(F.sequence(F.lit(0), F.length("word"))).alias("depth"))
    steps = prefixes.select(
        F.expr("left(word, depth)").alias("node"), "depth", F.when(F.col("depth") == F.col("length"), F.col("n")).alias("n"),
        F.when(F.col("depth") < F.col("length"), F.expr("substr(word, depth + 1, 1)")).alias("letter"),
    )
    # Prefixes that many words share are reduced to their letters before these are gathered.
    edges = steps.groupBy("node", "letter").agg(F.max("n").alias("n"), F.min("depth").alias("depth"))
    return edges.groupBy("node").agg(F.collect_list("letter").alias("letters"), F.max("n").alias("n"), F.min("depth").alias("depth"))


def _near_long_words(words: DataFrame) -> DataFrame:
    """The pairs of ``near_words`` with a word above ``TRIE_LETTERS``.

    One edit leaves the first or the last half of the shorter word as it is, so
    words that share such a half, and nearly the length, are compared in full.
    """
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("shorter"), length.alias("length"))
    half = F.floor(F.col("shorter") / 2).cast("int")
    halves = F.array(F.xxhash64(F.lit(0), F.left("word", half)), F.xxhash64(F.lit(1), F.right("word", half)))
    rows = rows.select("*", F.explode(halves).alias("half"))
    a = rows.where("length = shorter").select("shorter", "half", F.col("word").alias("a"), F.col("n").alias("n_a"))
    b = rows.select("shorter", "half", F.col("word").alias("b"), F.col("n").alias("n_b"), "length")
    pairs = a.join(b, ["shorter", "half"]).where((F.col("length") > TRIE_LETTERS) & ((F.col("length") > F.col("shorter")) | (F.col("a") < F.col("b"))))
    return pairs.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct()


def spelling_variants(docs: DataFrame, column: str = "text") -> DataFrame:
    """Find the words of all texts that look like variants of a more common one.

    Takes words of at least ``LEAST_LETTERS`` code points that occur at least
    ``LEAST_COUNT`` times.  Returns ``word``, ``form`` (its most common near
    word, if that is ``FORM_RATIO`` times as common; of several the first in
    code-point order), ``root`` (where the forms lead in the end, the word
    itself if it has none), ``n``, ``n_near`` (its near words) and ``form_n``.
    Null and empty texts have no words.
    """
    words = stage(count_words(docs, column).where((F.length("word") >= LEAST_LETTERS) & (F.col("n") >= LEAST_COUNT)), "words")
    links = stage(near_words(words), "near-words")
    both = links.toDF("word", "n", "near", "near_n").union(links.select("b", "n_b", "a", "n_a"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n"))
    found = both.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    form = F.col("best.near_n") >= FORM_RATIO * F.col("n")
    found = words.join(found, "word", "left").select(
        "word", F.when(form, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0).cast("bigint")).alias("n_near"), F.when(form, F.col("best.near_n")).alias("form_n"),
    )
    found = stage(found, "forms")
    roots = _roots(found.where("form is not null").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow every word's form to the last one; each round doubles the steps taken."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        moved = stage(moved, "roots")
        forms = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return forms
