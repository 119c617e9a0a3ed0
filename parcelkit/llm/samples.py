"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Each label's ids are ranked in so many parts first.
PARTS = 64


def labelled_sample(
    docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, per_label: int, max_chars: int
) -> list[tuple[str, object]]:
    """(text, label) of up to per_label rows of each label, the same ones in every run.

    labels has the columns id and label; rows without a label, an id or a text
    are not used, nor are texts of over max_chars characters, so the sample
    fits the memory of one process whatever the corpus holds.
    """
    order = [F.xxhash64("id"), F.col("id")]
    # the first of a label are among the first of its parts, so no task sorts a whole label
    first_of_part = Window.partitionBy("label", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(PARTS))).orderBy(*order)
    first = Window.partitionBy("label").orderBy(*order)
    chosen = (
        labels.where("id is not null and label is not null").dropDuplicates(["id"])
        .join(docs.where(F.length(text_col).between(1, max_chars)).select(F.col(id_col).alias("id")).distinct(), "id")
        .withColumn("place", F.row_number().over(first_of_part))
        .where(F.col("place") <= per_label)
        .withColumn("place", F.row_number().over(first))
        .where(F.col("place") <= per_label)
        .select("id", "label")
    )
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(
        F.length("text").between(1, max_chars))
    # at most per_label rows a label, one for each id: small however large the corpus
    rows = texts.join(F.broadcast(chosen), "id").groupBy("id", "label").agg(F.min("text").alias("text")).orderBy("id").collect()
    return [(row["text"], row["label"]) for row in rows]
