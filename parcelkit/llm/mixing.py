"""Mix sources to target weights by Poisson replication.

Each source gets a mean repetition rate: its target share of the corpus over
its present share.  A document is repeated as often as a Poisson variable
with that mean says, found by inverting the distribution at a number hashed
from the seed and the document, so reruns repeat the same documents.  The
copies are then shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelkit.llm.tables import broadcast_small, free_name, stored


def _poisson_steps(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... until the rest is beyond what a hash can reach."""
    last = (F.ceil(rate + 12 * F.sqrt(rate)) + 25).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def add(so_far: Column, n: Column) -> Column:
        log_p = so_far["log_p"] + F.log(rate) - F.log(n.cast("double"))
        total = so_far["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"),
                        F.concat(so_far["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add)["steps"]).otherwise(F.array(F.lit(1.0)))


def repetition_rates(
    docs: DataFrame, source_col: str, text_col: str, targets: dict[str, float] | None = None, temperature: float = 0.5
) -> DataFrame:
    """source, share, target and rate, one row per source (null is a source too).

    Shares are of UTF-8 bytes plus one per row.  Without targets, a source's
    target is its share to the power of ``temperature``, scaled to sum to one;
    with targets, sources that are not named get none.
    """
    mass = docs.groupBy(F.col(source_col).alias("source")).agg(
        F.sum(F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)) + 1).alias("mass"))
    whole = mass.agg(F.sum("mass").alias("whole"))
    shares = mass.crossJoin(F.broadcast(whole)).select("source", (F.col("mass") / F.col("whole")).alias("share"))
    if targets is None:
        wish = F.pow("share", F.lit(temperature))
    else:
        named = F.create_map(*[F.lit(x) for pair in targets.items() for x in pair])
        wish = F.coalesce(F.try_element_at(named, F.col("source")), F.lit(0.0)).cast("double")
    wished = stored(shares.withColumn("wish", wish), "source-shares")
    total = wished.agg(F.sum("wish").alias("wishes"))
    return wished.crossJoin(F.broadcast(total)).select(
        "source", "share", (F.col("wish") / F.col("wishes")).alias("target"),
        (F.col("wish") / F.col("wishes") / F.col("share")).alias("rate"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    targets: dict[str, float] | None = None,
    temperature: float = 0.5,
    seed: int = 17,
) -> DataFrame:
    """Repeat documents so that sources reach their target weights, in random order.

    Returns the columns of docs and ``mix_copy`` (from 1; ``mix_copy_`` if docs has
    a column of that name).  Rows that repeat an
    id and text are repeated alike.  A null text counts as empty, a null source
    is a source of its own, and an empty table stays empty.
    """
    copy = free_name("mix_copy", docs.columns)
    rates = repetition_rates(docs, source_col, text_col, targets, temperature)
    steps = broadcast_small(stored(
        rates.select(F.col("source").alias("_mix_source"), _poisson_steps(F.col("rate")).alias("_mix_steps")),
        "poisson-steps"))
    identity = [F.lit(seed), F.col(id_col), F.col(text_col)]
    # 52 bits of the hash, as a number in [0, 1)
    chance = F.shiftrightunsigned(F.xxhash64(*identity), 12) / F.lit(float(2**52))
    copies = F.size(F.filter("_mix_steps", lambda below: below <= F.col("_mix_chance")))
    return (
        docs.join(steps, docs[source_col].eqNullSafe(F.col("_mix_source")))
        .withColumn("_mix_chance", chance)
        .withColumn("_mix_copies", copies)
        .where("_mix_copies > 0")
        .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
        .withColumn("_mix_order", F.xxhash64(F.lit(seed + 1), F.col(copy), *identity))
        .repartition("_mix_order")
        .sortWithinPartitions("_mix_order")
        .select(*docs.columns, copy)
    )
