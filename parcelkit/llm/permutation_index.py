"""Approximate nearest vectors by an index of pivot permutations.

Pivots are some of the vectors.  A vector is represented by its nearest pivots
in order, because near vectors see the pivots in nearly the same order.  The
index holds the vectors in blocks, each with an inverted file: for every pivot
the rows that have it among their nearest, with its place.  A query reads the
files of its own nearest pivots, which adds up the footrule distance between
its order and that of each row; the rows of least footrule distance are then
ranked anew by their true distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.vectors import finite_vectors, matrix

#: At most so many vectors serve as pivots, whatever the size of the table.
PIVOTS = 1024
#: So many of the nearest pivots represent a vector.
PLACES = 64
BLOCK_ROWS = 4096
QUERY_ROWS = 512
#: The share of each block that is ranked by true distance, and the least number of its rows.
RERANKED = 0.3
LEAST_RERANKED = 500

BLOCK = "width int, ids binary, vectors binary, starts binary, posted binary, places binary"
FOUND = "query_id long, id long, distance double"


def choose_pivots(vectors: DataFrame, most: int = PIVOTS) -> dict[int, np.ndarray]:
    """Up to most different vectors, the same ones in every run, grouped by length and scaled to length one."""
    hashed = vectors.withColumn("hash", F.xxhash64("vector"))
    last = hashed.select("hash").distinct().orderBy("hash").limit(most).agg(F.max("hash")).head()[0]
    rows = hashed.where(F.col("hash") <= F.lit(last)).select("vector").distinct().orderBy("vector").limit(most).collect()
    pivots: dict[int, list] = {}
    for (vector,) in rows:
        pivots.setdefault(len(vector), []).append(vector)
    return {width: _directions(np.array(found)) for width, found in pivots.items()}


def _directions(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, places: int) -> np.ndarray:
    """For every vector the numbers of its nearest pivots by angle, nearest first."""
    away = (-(_directions(vectors) @ pivots.T)).astype(np.float32)
    places = min(places, len(pivots))
    near = np.argpartition(away, places - 1, axis=1)[:, :places]
    return np.take_along_axis(near, np.argsort(np.take_along_axis(away, near, 1), axis=1, kind="stable"), 1)


def _blocks(vectors: DataFrame, pivots: dict[int, np.ndarray], places: int, block_rows: int) -> DataFrame:
    """Vectors in blocks with their inverted files; lengths without a pivot get one empty file."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column(2).to_numpy()
            for width in np.unique(widths):
                of_width = batch.filter(pa.array(widths == width))
                for at in range(0, of_width.num_rows, block_rows):
                    block = of_width.slice(at, block_rows)
                    rows = matrix(block.column(1), width)
                    known = pivots.get(int(width), np.ones((1, width)))
                    order = nearest_pivots(rows, known, places)
                    by_pivot = np.argsort(order.ravel(), kind="stable")
                    starts = np.searchsorted(order.ravel()[by_pivot], np.arange(len(known) + 1))
                    yield pa.RecordBatch.from_pydict({
                        "width": pa.array([width], pa.int32()),
                        "ids": [block.column(0).to_numpy().tobytes()],
                        "vectors": [rows.tobytes()],
                        "starts": [starts.astype(np.int32).tobytes()],
                        "posted": [(by_pivot // order.shape[1]).astype(np.int32).tobytes()],
                        "places": [(by_pivot % order.shape[1]).astype(np.int16).tobytes()],
                    })

    return vectors.withColumn("width", F.size("vector")).mapInArrow(index, BLOCK)


def footrule_gains(order: np.ndarray, starts: np.ndarray, posted: np.ndarray, places: np.ndarray, rows: int) -> np.ndarray:
    """How much smaller each row's footrule distance to the query's order of pivots is than
    that of a row that shares none of them (a pivot a row lacks counts as in its last place)."""
    last = len(order)
    ranges = [slice(starts[pivot], starts[pivot + 1]) for pivot in order]
    own = np.repeat(np.arange(last), [r.stop - r.start for r in ranges])
    gains = last - own - np.abs(np.concatenate([places[r] for r in ranges]) - own)
    return np.bincount(np.concatenate([posted[r] for r in ranges]), gains, rows)


def _nearest(query: np.ndarray, query_id: int, vectors: np.ndarray, ids: np.ndarray, k: int):
    """Ids and distances of the k nearest rows, ties to the smaller id."""
    distances = np.sqrt(((vectors - query) ** 2).sum(axis=1))
    distances, ids = distances[ids != query_id], ids[ids != query_id]
    best = np.lexsort((ids, distances))[:k]
    return ids[best], distances[best]


def permutation_neighbours(
    queries: DataFrame, candidates: DataFrame, id_col: str, vector_col: str, k: int = 10,
    reranked: float = RERANKED, pivots: int = PIVOTS, places: int = PLACES, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """The k nearest candidates found for every query, by Euclidean distance.

    Returns query_id, rank (from 1), id and distance, nearest first, ties to the
    smaller id.  Every candidate is in the index; of each block the share
    reranked (500 rows at least, and all rows tied with the last) is ranked by true
    distance, so a larger share finds more of the true neighbours and 1.0 all.
    A query never finds rows of its own id and has fewer than k rows if there
    are fewer candidates.

    Vectors that are null, empty, all zero or hold null or non-finite entries
    take no part; vectors of different lengths never meet.  Where query ids
    repeat, the smallest vector stands for the id; repeated candidates each
    count.  Empty tables give no rows.
    """
    nonzero = "exists(vector, x -> x != 0)"
    indexed = finite_vectors(candidates, id_col, vector_col).where(nonzero)
    asked = finite_vectors(queries, id_col, vector_col).where(nonzero).groupBy("id").agg(F.min("vector").alias("vector"))
    known = choose_pivots(indexed, pivots)
    query_blocks = _blocks(asked, known, places, QUERY_ROWS).select(
        F.col("width").alias("query_width"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    # every block of queries meets every block of the index; a join on the width would send all to one task
    pairs = _blocks(indexed, known, places, block_rows).crossJoin(query_blocks)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                width, ids, vectors, starts, posted, at, query_width, query_ids, asked_for = (c[row].as_py() for c in batch.columns)
                if width != query_width:
                    continue
                ids, query_ids = np.frombuffer(ids, np.int64), np.frombuffer(query_ids, np.int64)
                vectors = np.frombuffer(vectors).reshape(-1, width)
                asked_for = np.frombuffer(asked_for).reshape(-1, width)
                starts, posted = np.frombuffer(starts, np.int32), np.frombuffer(posted, np.int32)
                at = np.frombuffer(at, np.int16)
                orders = nearest_pivots(asked_for, known.get(width, np.ones((1, width))), places)
                most = min(len(ids), max(int(reranked * len(ids)), LEAST_RERANKED))
                found = []
                for query_id, query, order in zip(query_ids, asked_for, orders):
                    gains = footrule_gains(order, starts, posted, at, len(ids))
                    near = np.flatnonzero(gains >= np.partition(gains, len(ids) - most)[len(ids) - most])
                    found.append((query_id, *_nearest(query, query_id, vectors[near], ids[near], k)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
                    pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found])),
                ], names=["query_id", "id", "distance"])

    nearest_first = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        pairs.mapInArrow(search, FOUND)
        .withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )
