"""Mixing sources to target weights by whole documents, with pivotal rounding.

Every document of a source should be copied ``target / size`` times, which is
rarely a whole number.  Pivotal rounding settles the fractions two documents
at a time: a random share of words moves from one to the other until one of
them has a whole number of copies, and the other goes on to the next pair.  A
task settles one group of documents and passes the unsettled ones up a tree of
groups.  In a source's last group, single documents are swapped in or
out to make up for the rounding of the last one.  A small source that still
misses its target, as a few long documents hold most of its words, gets the
numbers of copies that come nearest to it instead.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from fleetlake.sources.stage import stage

# No document is taken more often than this.
MAX_COPIES = 3
# Documents that are settled together, groups that pass on their unsettled ones
# to a common group, and short documents that a group leaves to it: they give the
# last group of a source a choice when it makes up for the rounding.
GROUP_ROWS = 500
BRANCHES = 50
LEFT_OVER = 8
SEED = 1
# A source may miss its target by this share before its copies are chosen anew.
TOLERANCE = 0.01


def by_rank(source: Column) -> Column:
    """Weights 1, 2, 3 and again from 1, by the rank of a source in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(source.isNull(), source))
    return F.pmod(rank - 1, F.lit(3)) + 1


def source_targets(sizes: DataFrame, weight: Callable[[Column], Column] = by_rank, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the words of all sources out by weight, none above ``max_copies`` times its own.

    ``sizes`` has one row per ``source`` with its ``source_size``.  What a
    source cannot take is shared out among the others by weight.  Adds ``target``.
    """
    rows = sizes.withColumn("weight", weight(F.col("source")).cast("double"))
    rows = rows.withColumn("most", F.col("source_size") * F.lit(float(max_copies)))
    # The sources that fill up first come first; one is full if its even share of
    # what those before it leave over exceeds the most it can take.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").isNull(), "source")
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    all_rows = Window.partitionBy()
    level = (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    rows = rows.withColumn("level", level)
    rows = rows.withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    # The level falls from the first source that is not full on; that source has the common one.
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(all_rows)
    return rows.select("source", "source_size", F.when(F.col("full"), F.col("most")).otherwise(common * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, size: Column, weight: Callable[[Column], Column] = by_rank, max_copies: int = MAX_COPIES, seed: int = SEED, keep: tuple[str, ...] = ()) -> DataFrame:
    """Choose how often the mix takes each document.

    ``docs`` has ``doc_id`` and ``source``; ``size`` is a document's number of
    words.  Returns ``doc_id``, ``source``, ``size``, ``source_size``,
    ``target`` and ``copies`` for every row.  Reruns on the same rows choose
    alike.  Null sources form a source of their own; empty documents, which
    change no word count, are copied like the others by chance; rows that
    repeat a doc_id are settled one by one.  Columns named in ``keep`` are
    handed through.
    """
    rows = stage(docs.select("doc_id", "source", size.cast("bigint").alias("size"), *keep), "sizes")
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    targets = stage(source_targets(totals, weight, max_copies).join(totals.select(F.col("source").alias("_s"), "docs"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s"), "targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    chance = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    joined = rows.join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    joined = joined.withColumns({
        "whole": F.floor(rate), "part": rate - F.floor(rate), "chance": chance,
        "groups": F.ceil(F.col("docs") / GROUP_ROWS), "most": F.lit(max_copies),
    }).withColumn("group", F.pmod(F.xxhash64("doc_id"), "groups"))
    settled = _settle(joined.select("doc_id", "source", "size", "source_size", "target", "whole", "most", "part", "chance", "groups", "group", *keep))
    return settled.select("doc_id", "source", "size", "source_size", "target", F.col("whole").alias("copies"), *keep)


def _settle(rows: DataFrame) -> DataFrame:
    """Turn every ``part`` into 0 or 1, added to ``whole``, through each source's tree of groups."""
    groups = rows.agg(F.max("groups")).first()[0]
    done = None
    while groups is not None:
        level = stage(rows.groupBy("source", "group").applyInPandas(_pivot(), rows.schema), "mix_level")
        settled = level.where("part = 0")
        done = settled if done is None else done.union(settled)
        if groups == 1:
            return done
        groups = -(-groups // BRANCHES)
        fresh = F.pmod(F.xxhash64("doc_id", F.lit(groups), "chance"), F.lit(1 << 40)) / F.lit(float(1 << 40))
        above = {"group": F.floor(F.col("group") / BRANCHES), "groups": F.ceil(F.col("groups") / BRANCHES), "chance": fresh}
        rows = level.where("part > 0").withColumns(above)
    return rows


def _pivot():
    """Settle the documents of one group; the unsettled rest keeps its part unless this is its source's last group."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents first, so that the one left over tends to be small.
        rows = rows.sort_values(["size", "doc_id", "part"], ascending=[False, True, True], ignore_index=True)
        part, size = rows["part"].tolist(), rows["size"].tolist()
        open_, last = None, rows["groups"].iloc[0] == 1
        settled = len(rows) if last else int(np.count_nonzero(rows["size"])) - LEFT_OVER
        for i, chance in enumerate(rows["chance"]):
            if size[i] == 0:
                part[i] = float(chance < part[i])
            elif 0 < part[i] < 1 and i < settled:
                if open_ is None:
                    open_ = i
                    continue
                a, b = open_, i
                # Words that can move from b to a, and from a to b, until one is settled.
                up = min((1 - part[a]) * size[a], part[b] * size[b])
                down = min(part[a] * size[a], (1 - part[b]) * size[b])
                moved = up if chance * (up + down) < down else -down
                part[a], part[b] = _near_whole(part[a] + moved / size[a]), _near_whole(part[b] - moved / size[b])
                open_ = next((k for k in (a, b) if 0 < part[k] < 1), None)
        whole, part = rows["whole"].to_numpy(), np.array(part)
        if last:
            if open_ is not None:
                part[open_] = float(part[open_] >= 0.5)
                part = np.array(_even_out(rows["part"].to_numpy(), part, rows["size"].to_numpy()))
            words = rows["size"].to_numpy()
            goal = float(((whole + rows["part"]) * words).sum())
            if abs(goal - float(((whole + part) * words).sum())) > TOLERANCE * rows["target"].iloc[0]:
                whole, part = _choose_copies(words, goal, int(rows["most"].iloc[0])), np.zeros(len(rows))
        return rows.assign(whole=whole + (part == 1), part=np.where(part == 1, 0.0, part))

    return run


def _choose_copies(size: np.ndarray, goal: float, most: int) -> np.ndarray:
    """Numbers of copies up to ``most`` whose words come near the goal; ``size`` falls."""
    best = None
    for first in range(most + 1):
        # Long documents take what fits, shorter ones fill the rest.
        copies = np.zeros(len(size), np.int64)
        copies[0], rest = first, goal - first * size[0]
        for i in np.flatnonzero(size[1:]) + 1:
            copies[i] = min(most, max(0, rest // size[i]))
            rest -= copies[i] * size[i]
        rest = _change_two(size, copies, rest, most)
        if best is None or abs(rest) < best[0]:
            best = abs(rest), copies
    return best[1]


def _change_two(size: np.ndarray, copies: np.ndarray, rest: float, most: int) -> float:
    """Change the copies of two documents at a time while that brings ``rest`` nearer to 0; return it."""
    while True:
        document, after = np.divmod(np.arange(len(size) * (most + 1)), most + 1)
        change = (after - copies[document]) * size[document]
        order = np.argsort(change, kind="stable")
        document, after, change = document[order], after[order], change[order]
        # For each change, the one that comes nearest to making up the rest.
        other = np.minimum(np.searchsorted(change, rest - change), len(change) - 1)
        other = np.where(np.abs(rest - change - change[other - 1]) < np.abs(rest - change - change[other]), other - 1, other)
        left = np.where(document != document[other], np.abs(rest - change - change[other]), np.inf)
        pick = int(left.argmin())
        if left[pick] >= abs(rest):
            return rest
        for k in (pick, other[pick]):
            rest -= change[k]
            copies[document[k]] = after[k]


def _even_out(goal: np.ndarray, part: np.ndarray, size: np.ndarray) -> list[float]:
    """Swap single documents in or out while that brings the words taken nearer to the goal."""
    free = (goal > 0) & (goal < 1) & (size > 0)
    missing = float(((goal - part) * size)[free].sum())
    while free.any():
        change = np.where(part == 0, size, -size)
        after = np.where(free, np.abs(missing - change), np.inf)
        best = int(after.argmin())
        if after[best] >= abs(missing):
            break
        part[best], missing = 1 - part[best], missing - change[best]
    return part.tolist()


def _near_whole(x: float) -> float:
    """Clear the rounding error of a part that has reached 0 or 1."""
    return 0.0 if x < 1e-9 else 1.0 if x > 1 - 1e-9 else x
