"""Exact nearest vectors by tiled matrix products.

Vectors are packed into tiles of bounded size.  Every tile of queries meets
every tile of candidates once; one matrix product scores the pair of tiles,
a partial selection keeps the k best of each query, and Spark merges these
short lists (within each task first, then across tasks).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TILE_ROWS = 4096
#: Fewer queries a tile, so that the scores of a pair of tiles stay small.
QUERY_ROWS = 512
TILES = "ids binary, vectors binary, width int"
SCORES = "query_id long, id long, score long"

#: Whole numbers up to this size are exact in double precision.
EXACT_DOUBLE = 2.0**53


def tiles(df: DataFrame, id_col: str, vector_col: str, scale: float, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Pack rows into tiles of floor(scale * x), one row per tile.

    Rows with a null id, a null or empty vector, or a null or non-finite
    component are left out.  Vectors of different lengths go to different tiles.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            vectors = batch.column(1)
            widths = np.diff(vectors.offsets.to_numpy())
            values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            starts = np.concatenate([[0], np.cumsum(widths)])[:-1]
            for width in np.unique(widths):
                rows = np.flatnonzero(widths == width)
                block = np.floor(scale * values[starts[rows][:, None] + np.arange(width)])
                sound = np.isfinite(block).all(axis=1)
                rows, block = rows[sound], block[sound]
                for at in range(0, len(rows), tile_rows):
                    yield pa.RecordBatch.from_pydict({
                        "ids": [ids[rows[at:at + tile_rows]].astype(np.int64).tobytes()],
                        "vectors": [block[at:at + tile_rows].tobytes()],
                        "width": pa.array([width], pa.int32()),
                    })

    wanted = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    return wanted.where("id is not null and size(v) > 0 and not exists(v, x -> x is null)").mapInArrow(pack, TILES)


def _products(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows."""
    bound = np.abs(queries).max() * np.abs(candidates).max() * queries.shape[1]
    if bound < EXACT_DOUBLE:
        return (queries @ candidates.T).astype(np.int64)
    return queries.astype(np.int64) @ candidates.astype(np.int64).T


def best_of_tile(query_ids, queries, ids, candidates, k: int):
    """(query id, id, score) of each query's k best rows in one tile, ties to the smaller id."""
    scores = _products(queries, candidates)
    lowest = -np.iinfo(np.int64).max
    scores[query_ids[:, None] == ids[None, :]] = lowest
    if len(ids) > k:
        least = -np.partition(-scores, k - 1, axis=1)[:, k - 1]
        q, c = np.nonzero((scores >= least[:, None]) & (scores > lowest))
    else:
        q, c = np.nonzero(scores > lowest)
    found = scores[q, c]
    order = np.lexsort((ids[c], -found, q))
    q, c, found = q[order], c[order], found[order]
    place = np.arange(len(q)) - np.searchsorted(q, q)
    keep = place < k
    return query_ids[q[keep]], ids[c[keep]], found[keep]


def exact_top_k(
    queries: DataFrame, candidates: DataFrame, id_col: str, vector_col: str, k: int = 10, scale: float = 1024.0
) -> DataFrame:
    """The k candidates with the highest integer inner product for every query.

    Components x count as floor(scale * x).  Returns query_id, rank (from 1),
    id and score, ties to the smaller id; a query never meets rows of its own
    id, and has fewer than k rows if there are fewer candidates.  Where query
    ids repeat, the smallest vector stands for the id; repeated candidate rows
    each count.  Empty tables and tables without usable vectors give no rows.
    """
    one_each = queries.groupBy(F.col(id_col)).agg(F.min(F.col(vector_col)).alias(vector_col))
    query_tiles = tiles(one_each, id_col, vector_col, scale, QUERY_ROWS).toDF("query_ids", "queries", "query_width")
    pairs = tiles(candidates, id_col, vector_col, scale).crossJoin(query_tiles)

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, block, width, query_ids, query_block, query_width = (x[row].as_py() for x in batch.columns)
                if width != query_width:
                    continue
                found = best_of_tile(
                    np.frombuffer(query_ids, np.int64), np.frombuffer(query_block).reshape(-1, width),
                    np.frombuffer(ids, np.int64), np.frombuffer(block).reshape(-1, width), k,
                )
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["query_id", "id", "score"])

    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (
        pairs.mapInArrow(select, SCORES)
        .withColumn("rank", F.row_number().over(best_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "score")
    )
