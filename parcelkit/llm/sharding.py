"""Shards of near equal bytes whose documents resemble each other, by a k-d tree.

All documents start in one cell.  A cell that is to become several shards is
cut along its widest metadata dimension at the weighted median: where the
bytes on either side match the shards wanted there.  Cuts are found from sums
over bins, first of the dimension and then of a hash within the bin at the cut,
so ties (one source with most documents) are divided too and nothing is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.tables import broadcast_small, stored

BINS = 1 << 16


def _coordinate(value: Column) -> Column:
    """A category's place between 0 and 1; null comes first."""
    return F.coalesce(F.crc32(value.cast("string").cast("binary")) / F.lit(2.0**32), F.lit(0.0))


def _running(rows: DataFrame, key: str, keep: list[str]) -> DataFrame:
    """Bytes of each cell's bins, with those of all bins before."""
    before = Window.partitionBy("lo").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return rows.groupBy("lo", key, *keep).agg(F.sum("size").alias("here")).withColumn(
        "before", F.coalesce(F.sum("here").over(before), F.lit(0)))


def cut_cells(rows: DataFrame, dimensions: list[str]) -> DataFrame:
    """Cut every cell [lo, hi) of more than one shard in two.

    rows has lo and hi, size, a number from 0 to 1 for each dimension and the hash bin ``tie``.
    """
    open_cells = rows.where("hi - lo > 1")
    extent = [(F.max(x) - F.min(x)).alias(f"_{x}") for x in dimensions]
    widest = F.greatest(*[F.col(f"_{x}") for x in dimensions])
    middle = F.expr("lo + (hi - lo) div 2")
    cells = broadcast_small(stored(
        open_cells.groupBy("lo", "hi").agg(F.sum("size").alias("whole"), *extent).select(
            "lo", middle.alias("middle"),
            (F.col("whole") * (middle - F.col("lo")) / (F.col("hi") - F.col("lo"))).alias("target"),
            F.coalesce(*[F.when(F.col(f"_{x}") == widest, F.lit(x)) for x in dimensions]).alias("dimension")),
        "cells"))
    place = F.coalesce(*[F.when(F.col("dimension") == x, F.col(x)) for x in dimensions])
    placed = rows.join(cells, "lo", "left").withColumn("bin", F.floor(place * (BINS - 1)).cast("int"))

    # the bin that the target falls into, then the hash within it where the bytes come nearest
    at_cut = _running(placed.where("hi - lo > 1"), "bin", ["target"]).where(
        "before < target and before + here >= target").select(
        "lo", F.col("bin").alias("cut_bin"), (F.col("target") - F.col("before")).alias("missing"))
    at_cut = broadcast_small(stored(at_cut, "cut-bins"))
    ties = placed.join(at_cut, "lo").where("bin = cut_bin")
    nearest = Window.partitionBy("lo").orderBy(F.abs(F.col("before") - F.col("missing")), "tie")
    ends = _running(ties, "tie", ["missing"])
    # one more border: after the last hash
    borders = ends.select("lo", "tie", "before", "missing").union(
        ends.groupBy("lo").agg(F.lit(BINS), F.sum("here"), F.first("missing")))
    cuts = borders.withColumn("place", F.row_number().over(nearest)).where("place = 1").select(
        "lo", F.col("tie").alias("cut_tie"))
    cuts = broadcast_small(stored(at_cut.select("lo", "cut_bin").join(cuts, "lo"), "cuts"))

    upper = (F.col("bin") > F.col("cut_bin")) | ((F.col("bin") == F.col("cut_bin")) & (F.col("tie") >= F.col("cut_tie")))
    is_open = F.col("hi") - F.col("lo") > 1
    upper = F.coalesce(upper, F.lit(False))
    return placed.join(cuts, "lo", "left").select(
        F.when(is_open & upper, F.col("middle")).otherwise(F.col("lo")).alias("lo"),
        F.when(is_open & ~upper, F.col("middle")).otherwise(F.col("hi")).alias("hi"),
        *[x for x in rows.columns if x not in ("lo", "hi")])


def shard_documents(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    category_cols: tuple[str, ...] = ("source", "lang"),
    target_bytes: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """id, size, text_crc32, shard (from 0) and slot (gapless from 0 in each shard) of every document.

    size is the text's UTF-8 bytes plus 8; a null text has none.  Give the
    number of shards, or the bytes that one should have.  Shards differ by
    about one document's size.  Rows with equal id and text stay together; an
    empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    size = (F.octet_length(text) + 8).cast("long")
    dimensions = [f"d{i}" for i in range(len(category_cols) + 1)]
    rows = stored(docs.select(
        F.col(id_col), size.alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        *[_coordinate(F.col(x)).alias(d) for x, d in zip(category_cols, dimensions)],
        (F.log2(size) / 32).alias(dimensions[-1]), F.xxhash64(F.col(id_col), text).alias("_hash"),
    ).withColumn("tie", F.expr(f"int(pmod(_hash, {BINS}))")), "shard-rows")
    if shards is None:
        whole = rows.agg(F.sum("size")).head()[0] or 0
        shards = max(1, -(-whole // (target_bytes or 1 << 30)))
    cells = rows.withColumns({"lo": F.lit(0), "hi": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        cells = cut_cells(cells, dimensions)

    # slots: a shard is numbered in parts, each after the ones before it
    dealt = stored(cells.select(
        id_col, "size", "text_crc32", F.col("lo").alias("shard"), "_hash",
        F.expr("int(pmod(shiftright(_hash, 20), 256))").alias("part")), "sharded")
    earlier = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "part").agg(F.count("*").alias("rows")).select(
        "shard", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "part").orderBy("_hash", id_col)
    return dealt.withColumn("place", F.row_number().over(within)).join(
        broadcast_small(stored(starts, "slot-starts")), ["shard", "part"]).select(
        id_col, "size", "text_crc32", "shard", (F.col("start") + F.col("place") - 1).alias("slot"))
