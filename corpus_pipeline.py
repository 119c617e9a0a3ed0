"""Prepare a folder of documents for training: filter, deduplicate, mix, tokenize.

STAGES lists the steps in order.  Each takes (spark, docs, folder), where docs
is what the step before returned and folder holds the other corpus tables, and
returns a DataFrame.  ``run`` writes every step's result as Parquet and reads
it back, so that a lost executor costs one step at most.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm import bpe, language, mixing, near_duplicates, toxicity
from parcelkit.llm.queries import TOXIC_SCORE
from parcelkit.llm.tables import free_name, read_table, stored
from parcelkit.llm.vocabulary import read_pieces, tokenizer_file

#: The least probability of a document's most likely language.
LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that are not taken for toxic, learned from the labels table."""
    labels = read_table(spark, folder, "labels").select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    score = free_name("toxicity", docs.columns)
    scored = toxicity.score_toxicity(docs, labels, keep=docs.columns, name=score)
    return scored.where(F.col(score) < TOXIC_SCORE).select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose text is in one of the corpus's languages, learned from their lang column."""
    labels = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    name, score = free_name("lang_pred", docs.columns), free_name("lang_score", docs.columns)
    pieces = read_pieces(tokenizer_file("piece_bpe_32k.model"))
    found = language.identify_languages(docs, labels, pieces, keep=docs.columns, names=(name, score))
    known = (F.col(name) != language.UNDETERMINED) & (F.col(score) >= LANGUAGE_SCORE)
    return found.where(known).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated to even out their sources, in random order."""
    return mixing.mix_sources(docs).select(*docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id, source, n_tokens and token ids, in the order of training."""
    ranks = Path(tokenizer_file("byte_bpe_multi_50k.tiktoken")).read_bytes()
    return bpe.encode_texts(docs, ranks, keep=["doc_id", "source"])


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of the folder."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
