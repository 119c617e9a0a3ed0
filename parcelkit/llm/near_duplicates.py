"""Groups of near-duplicate texts by a parity-sketch similarity join.

Two texts are linked if their sets of word shingles have a Jaccard similarity
of at least 0.8.  The join is exact:

1. Sets of like size (a band) are spread over the same number of blocks by a
   hash.  Each block keeps the exclusive or of its shingles' hashes.  One
   differing shingle changes one block, so the number of blocks that differ is
   at most the size of the symmetric difference.  Linked sets differ in at
   most a ninth of their joint size, and a band has more blocks than that: by
   the pigeonhole principle linked sets agree in a block, and even in one of
   each set's first blocks under a common order.  Those become join keys.  The
   order begins with well-filled blocks, and there are enough of them to leave
   out empty ones, in which sets agree that have nothing in common.
2. Sets that share a key are compared with their neighbour in the key's list,
   and true links are joined to components.  Bit sketches in which a shingle
   flips one bit come first: their Hamming distance is at most the symmetric
   difference, so pairs with a larger one are out.  The rest compare shingles.
3. Within a key's list, only sets of different components can still add a
   link that matters.  All such pairs are compared too.  Large groups of near
   copies have become one component by then, so they never meet all to all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from parcelkit.llm.graph import components
from parcelkit.llm.shingles import LEAST_WORDS, mix, parity_sketches, set_ids, shingle_sets, slices
from parcelkit.llm.tables import broadcast_small, stored

#: Smallest sizes of the bands' smaller sets; each band reaches half as far again.
BAND_STARTS = [1]
while BAND_STARTS[-1] < 1 << 40:
    BAND_STARTS.append(max(BAND_STARTS[-1] + 1, BAND_STARTS[-1] * 3 // 2))
BANDS = np.array(BAND_STARTS)
#: The largest sets a band holds: a quarter larger than its largest smaller set.
BAND_ENDS = (BANDS[1:] - 1) * 5 // 4
#: A quarter more than the shingles that linked sets of a band can differ in, so that each set
#: has enough well-filled blocks: an empty block is shared by sets that have nothing in common.
BLOCKS = (BANDS[1:] - 1 + BAND_ENDS) // 9 * 5 // 4 + 4

#: Every sketch folded to so many words: of the same length for all sets, so lists and pairs can hold it.
SHORT_WORDS = LEAST_WORDS // 2
SHORT_SKETCH = StructType([StructField(f"word_{k}", LongType()) for k in range(SHORT_WORDS)])


def _as_long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64) if values.dtype == np.uint64 else values.astype(np.int64))


def block_keys(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and join key for the blocks that each row's set is looked up by."""
    own = np.searchsorted(BANDS, counts, side="right") - 1
    found_rows, found = [], []
    for back in range(3):
        band = own - back
        partner = np.minimum(counts * 5 // 4, BAND_ENDS[np.maximum(band, 0)])
        differing = (counts + partner) // 9
        used = (counts > 0) & (band >= 0) & (counts <= BAND_ENDS[np.maximum(band, 0)]) & (differing > 0)
        if not used.any():
            continue
        blocks = np.where(used, BLOCKS[np.maximum(band, 0)], 0)
        starts = np.cumsum(blocks) - blocks
        mine = used[rows]
        row, value = rows[mine], hashes[mine]
        place = starts[row] + (mix(value, 3) % blocks[row].astype(np.uint64)).astype(np.int64)
        order = np.argsort(place)
        place, value = place[order], mix(value, 4)[order]
        first = np.flatnonzero(np.diff(place, prepend=-1))
        parity = np.zeros(int(blocks.sum()), np.uint64)
        parity[place[first]] = np.bitwise_xor.reduceat(value, first)
        filled = np.bincount(place, minlength=len(parity))
        owner = np.repeat(np.arange(len(counts)), blocks)
        number = (np.arange(len(parity)) - starts[owner] + 1000003 * band[owner]).astype(np.uint64)
        key = mix(parity ^ mix(number, 5), 6)
        # blocks with few shingles tell little, so they come last in the common order
        rank = owner.astype(np.uint64) << np.uint64(54) | (7 - np.minimum(filled, 7)).astype(np.uint64) << np.uint64(51)
        order = np.argsort(rank | key >> np.uint64(13))
        keep = order[np.arange(len(order)) - starts[owner[order]] < np.minimum(differing + 1, blocks)[owner[order]]]
        found_rows.append(owner[keep])
        found.append(key[keep])
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    return np.concatenate(found_rows), np.concatenate(found)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch):
            rows, hashes, counts = shingle_sets(part.column(1))
            ids = pa.array(set_ids(rows, hashes, counts).view(np.int64), mask=counts == 0)
            words, starts = parity_sketches(rows, hashes, counts)
            sketches = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(words))
            folded = np.bitwise_xor.reduceat(words.reshape(-1, SHORT_WORDS), starts[:-1] // SHORT_WORDS, axis=0)
            short = pa.StructArray.from_arrays([pa.array(column) for column in folded.T], SHORT_SKETCH.names)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts), ids, sketches, short],
                                             names=["id", "n_shingles", "set_id", "sketch", "short"])


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 0):
            rows, hashes, counts = shingle_sets(part.column(0))
            ids = set_ids(rows, hashes, counts)
            fresh = np.zeros(len(ids), bool)
            fresh[np.unique(ids, return_index=True)[1]] = True  # copies have the same keys
            row, key = block_keys(rows[fresh[rows]], hashes[fresh[rows]], np.where(fresh, counts, 0))
            yield pa.RecordBatch.from_arrays([_as_long(key), _as_long(ids[row])], names=["key", "set_id"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each two different sets that follow each other under one key; equal sets lie together."""
    last_key, last_set = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        keys = np.concatenate([last_key, batch.column(0).to_numpy()])
        sets = np.concatenate([last_set, batch.column(1).to_numpy()])
        at = np.flatnonzero((keys[1:] == keys[:-1]) & (sets[1:] != sets[:-1]))
        if len(at):
            a, b = np.minimum(sets[at], sets[at + 1]), np.maximum(sets[at], sets[at + 1])
            yield pa.RecordBatch.from_arrays([pa.array(keys[at]), pa.array(a), pa.array(b)], names=["key", "a", "b"])
        last_key, last_set = keys[-1:], sets[-1:]


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, 0):
            rows, hashes, counts = shingle_sets(part.column(0))
            offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, _as_long(hashes))
            yield pa.RecordBatch.from_arrays([_as_long(set_ids(rows, hashes, counts)), lists], names=["set_id", "shingles"])


def _linked(shared: Column, a: Column, b: Column) -> Column:
    return 100 * shared >= 80 * (a + b - shared)


def _most_differing() -> Column:
    """The shingles that linked sets of n_a and n_b shingles differ in at most."""
    return F.floor((F.col("n_a") + F.col("n_b")) / 9)


def _may_be_linked(a: str, b: str) -> Column:
    """Whether sketch_a and sketch_b differ in few enough bits for sets of n_a and n_b shingles."""
    longer = F.size(a) > F.size(b)
    short, long = F.when(longer, F.col(b)).otherwise(F.col(a)), F.when(longer, F.col(a)).otherwise(F.col(b))
    differing = F.aggregate(F.transform(short, lambda word, i: F.bit_count(
        word.bitwiseXOR(F.get(long, i)).bitwiseXOR(
            F.when(F.size(long) > F.size(short), F.get(long, i + F.size(short))).otherwise(F.lit(0).cast("long"))))),
        F.lit(0), lambda total, bits: total + bits)
    return differing <= _most_differing()


def _short_sketches_near() -> Column:
    """The same for short_a and short_b, and whether the sizes can belong to linked sets at all."""
    differing = sum((F.bit_count(F.col("short_a")[word].bitwiseXOR(F.col("short_b")[word])) for word in SHORT_SKETCH.names), F.lit(0))
    return F.expr("5 * n_a >= 4 * n_b and 5 * n_b >= 4 * n_a") & (differing <= _most_differing())


def _sketched_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) that may be linked by their sets' sketches: short ones first, so that
    few pairs carry a whole one."""
    def of(side: str, *columns: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns])

    near = pairs.join(of("a", "n", "short"), "a").join(of("b", "n", "short"), "b").where(_short_sketches_near())
    whole = near.select("a", "b", "n_a", "n_b").join(of("a", "sketch"), "a").join(of("b", "sketch"), "b")
    return whole.where(_may_be_linked("sketch_a", "sketch_b")).select("a", "b")


def _true_links(docs: DataFrame, sets: DataFrame, pairs: DataFrame, text_col: str, id_col: str) -> DataFrame:
    """The pairs (a, b) of sets with a similarity of at least 0.8, by their shingles.

    Each set's shingles are read from one of the documents that have it.
    """
    wanted = pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
    readers = sets.join(wanted, "set_id", "left_semi").select(F.col("first_id").alias(id_col)).distinct()
    readers = broadcast_small(stored(readers, "documents-to-compare"), max_rows=1_000_000)
    shingles = docs.join(readers, id_col, "left_semi").select(F.col(text_col).alias("text")).mapInArrow(
        _shingles, "set_id long, shingles array<long>").dropDuplicates(["set_id"])
    shingles = stored(shingles, "shingles")
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.join(shingles.toDF("a", "of_a"), "a").join(shingles.toDF("b", "of_b"), "b")
            .where(_linked(shared, F.size("of_a"), F.size("of_b"))).select("a", "b"))


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """n_shingles and component_id of every document, with its id.

    component_id is the smallest id that can be reached over links, the
    document's own included.  Shingles are five words in a row, A to Z in lower
    case; shorter texts are one shingle.  Texts without words are linked with
    nothing, not even each other.  Repeated rows get equal results.
    """
    described = stored(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        _describe, StructType([StructField("id", docs.schema[id_col].dataType), StructField("n_shingles", LongType()),
                               StructField("set_id", LongType()), StructField("sketch", ArrayType(LongType())),
                               StructField("short", SHORT_SKETCH)])),
        "described")
    sets = stored(described.where("set_id is not null").groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"),
        F.first("short").alias("short")), "sets")

    # every key has an order of its own, so a set meets other neighbours under each of its keys
    lists = stored(
        docs.select(F.col(text_col).alias("text")).mapInArrow(_keys, "key long, set_id long")
        .repartition("key").sortWithinPartitions("key", F.xxhash64("set_id", "key"), "set_id").mapInArrow(_neighbours, "key long, a long, b long"),
        "shared-keys")
    pairs = stored(_sketched_pairs(lists.select("a", "b").distinct(), sets), "candidates")
    roots = components(_true_links(docs, sets, pairs, text_col, id_col))

    # pairs under one key that are still in different components
    members = lists.select("key", F.col("a").alias("set_id")).union(lists.select("key", "b")).distinct()
    placed = members.join(roots.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "key", "set_id", F.coalesce("root", "set_id").alias("root"))
    divided = placed.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where(
        "low <> high").select("key")
    placed = stored(placed.join(divided, "key").join(sets, "set_id").select("key", "set_id", "root", "n", "short"),
                    "divided-lists")
    left, right = placed.toDF("key", "a", "root_a", "n_a", "short_a"), placed.toDF("key", "b", "root_b", "n_b", "short_b")
    near = F.expr("root_a < root_b") & _short_sketches_near()
    across = left.join(right, (left["key"] == right["key"]) & near).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    across = stored(_sketched_pairs(across.join(pairs, ["a", "b"], "left_anti"), sets), "late-candidates")
    if across.head(1):
        roots = components(roots.toDF("a", "b").union(_true_links(docs, sets, across, text_col, id_col)))

    firsts = sets.select("set_id", F.col("first_id").alias("first")).join(
        roots.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn("root", F.coalesce("root", "set_id"))
    firsts = stored(firsts, "set-components")
    smallest = firsts.groupBy("root").agg(F.min("first").alias("component_id"))
    found = firsts.join(smallest, "root").select("set_id", "component_id")
    return described.join(found, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Of rows that repeat this id one stays.  Rows without an id stay as they are.
    """
    groups = stored(group_near_duplicates(docs, id_col, text_col).select(id_col, "component_id"), "groups")
    others = groups.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    others = broadcast_small(stored(others, "near-copies"), max_rows=1_000_000)
    left = docs.join(others, id_col, "left_anti").select(*docs.columns)
    repeated = stored(groups.where(f"{id_col} is not null").groupBy(id_col).count().where("count > 1").select(id_col), "repeated")
    if not repeated.head(1):
        return left
    once = left.join(repeated, id_col, "left_semi").select(*docs.columns).dropDuplicates([id_col])
    return left.join(repeated, id_col, "left_anti").select(*docs.columns).union(once)
