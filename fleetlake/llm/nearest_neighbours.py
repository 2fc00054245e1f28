"""Approximate nearest neighbours with a permutation index.

Near vectors see a set of pivots in a similar order.  The index keeps, for
every vector, its nearest pivots in order.  Its rows are dealt into blocks of
bounded size, each with an inverted file per pivot: the vectors that list the
pivot, with its place in their order.  A search reads the files of the
query's own pivots and adds up the footrule distance between the two orders;
the vectors that come first by it are ranked again by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F
from pyspark.sql.types import ArrayType, ShortType, StructType

from fleetlake.llm.texts import share
from fleetlake.llm.vectors import matrix, usable_vectors
from fleetlake.sources.stage import stage

# Pivots are drawn from this many vectors at most, whatever the size of the table.
SAMPLE_ROWS = 1024
PIVOTS = 256
# Pivots in a vector's order; all others count as one place further.
ORDERED = 64
# Vectors of a block, queries that search it together, and vectors of a block
# that are ranked again for each query.
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 4_096
RERANKED = 1_500


def build_index(vectors: DataFrame, column: str = "embedding", pivots: int = PIVOTS) -> DataFrame:
    """Write ``vec_id``, the vector, ``pivots`` (its nearest ones in order) and ``row``, a number for each row.

    Zero vectors and those that ``usable_vectors`` leaves out are not indexed.
    """
    rows = usable_vectors(vectors.select("vec_id", F.col(column).alias("vector")), "vector")
    rows = rows.where(F.exists("vector", lambda x: x != 0)).withColumn("row", F.monotonically_increasing_id())
    sample = rows.select("vector").orderBy(F.xxhash64("row", "vec_id"), "row").limit(SAMPLE_ROWS).toArrow()["vector"]
    # Copies of a vector would make pivots that tell nothing apart.
    centres = np.array(list(dict.fromkeys(map(tuple, matrix(sample))))[:pivots])
    pivots_of = share(vectors.sparkSession, centres)
    fields = rows.schema.names

    def order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres = pivots_of()
        for batch in filter(len, batches):
            distance = (centres**2).sum(axis=1) - 2 * matrix(batch["vector"]) @ centres.T
            nearest = np.argsort(distance, axis=1, kind="stable")[:, :ORDERED].astype(np.int16)
            starts = np.arange(len(nearest) + 1, dtype=np.int32) * nearest.shape[1]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.ListArray.from_arrays(starts, nearest.ravel())], [*fields, "pivots"])

    return stage(rows.mapInArrow(order, StructType(list(rows.schema)).add("pivots", ArrayType(ShortType()))), "vector_index")


def search(index: DataFrame, queries: Column, neighbours: int = 10, reranked: int = RERANKED) -> DataFrame:
    """The nearest vectors of every indexed row for which ``queries`` holds, the row itself left out.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    Euclidean distance in double precision; equal distances go by vec_id, null
    ones last.  A query has fewer rows only if there are fewer vectors.  Rows
    that repeat a vec_id are searched and found one by one.
    """
    asked = index.where(queries)
    blocks, parts = -(-index.count() // BLOCK_ROWS), -(-asked.count() // BLOCK_QUERIES)
    cells = {"block": blocks, "part": parts}

    def deal(rows: DataFrame, own: str) -> DataFrame:
        """Give each row its own block, and a copy for each block of the other side."""
        other = "part" if own == "block" else "block"
        copies = F.explode(F.sequence(F.lit(0), F.lit(max(cells[other], 1) - 1)))
        return rows.withColumn(own, F.pmod(F.xxhash64("row"), F.lit(max(cells[own], 1))).cast("int")).withColumn(other, copies)

    def look_up(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = _search_block(rows, asked, neighbours, reranked) if len(rows) and len(asked) else np.zeros((3, 0))
        query, hit = found[0].astype(np.int64), found[1].astype(np.int64)
        return pa.table({
            "query": asked["row"].take(query), "query_id": asked["vec_id"].take(query),
            "vec_id": rows["vec_id"].take(hit), "row": rows["row"].take(hit), "score": found[2],
        })

    kind = index.schema["vec_id"].dataType.simpleString()
    found = deal(index, "block").groupBy("block", "part").cogroup(deal(asked, "part").groupBy("block", "part")).applyInArrow(
        look_up, f"query bigint, query_id {kind}, vec_id {kind}, row bigint, score double"
    )
    nearest = Window.partitionBy("query").orderBy("score", F.col("vec_id").asc_nulls_last(), "row")
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search_block(rows: pa.Table, asked: pa.Table, neighbours: int, reranked: int) -> np.ndarray:
    """Positions of queries and of their nearest rows in one block, with the distances."""
    vectors, row = matrix(rows["vector"]), rows["row"].to_numpy()
    orders = matrix(rows["pivots"]).astype(np.int64)
    ordered = orders.shape[1]
    # The inverted files: entries sorted by pivot, each with a vector and the pivot's place in its order.
    entries = np.argsort(orders, axis=None, kind="stable")
    listed, place = np.divmod(entries, ordered)
    files = np.searchsorted(orders.ravel()[entries], np.arange(SAMPLE_ROWS + 1))
    # Of vectors at the same distance, the smaller vec_id comes first.
    by_id = np.empty(len(rows), np.int64)
    by_id[rows.append_column("at", pa.array(np.arange(len(rows)))).sort_by([("vec_id", "ascending"), ("row", "ascending")])["at"].to_numpy()] = np.arange(len(rows))
    found = []
    for query, (vector, order, own) in enumerate(zip(matrix(asked["vector"]), matrix(asked["pivots"]).astype(np.int64), asked["row"].to_numpy())):
        # A shared pivot at places i and j brings the footrule distance down by 2 * (ordered - max(i, j)).
        shared = np.zeros(len(rows), np.int64)
        for at, pivot in enumerate(order):
            file = slice(files[pivot], files[pivot + 1])
            shared[listed[file]] += ordered - np.maximum(place[file], at)
        shared[row == own] = -1
        near = np.argpartition(-shared, reranked - 1)[:reranked] if reranked < len(rows) else np.arange(len(rows))
        near = near[shared[near] >= 0]
        distance = np.sqrt(((vectors[near] - vector) ** 2).sum(axis=1))
        best = np.lexsort((by_id[near], distance))[:neighbours]
        found.append(np.stack((np.full(len(best), query), near[best], distance[best])))
    return np.concatenate(found, axis=1)
