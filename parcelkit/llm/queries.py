"""The operators applied to a folder of corpus tables.

Each function takes (spark, folder) and reads ``documents``, ``labels``,
``embeddings`` or ``pages`` from it.  Files of public tokenizers come from the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelkit.llm import (
    bpe, extraction, language, mixing, near_duplicates, outliers, permutation_index, sharding, token_counts, top_k,
    toxicity, whitening,
)
from parcelkit.llm.tables import read_table
from parcelkit.llm.vocabulary import read_pieces, tokenizer_file

#: A document is toxic from this score on.
TOXIC_SCORE = 0.7
SHARDS = 24


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the ids, never learned from, so that accuracy can be measured on it."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1


def _with_held_out(scored: DataFrame) -> DataFrame:
    return scored.withColumn("held_out", F.coalesce(held_out(), F.lit(False)))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.7) for every document."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    known = labels.where(~held_out()).select(F.col("doc_id").alias("id"), F.col("toxic").alias("label"))
    scored = _with_held_out(toxicity.score_toxicity(docs, known))
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def quality_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts, basic rule and outlier verdict for every document."""
    return outliers.reject_outliers(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, held_out, lang_pred and score for every document."""
    docs = read_table(spark, folder, "documents")
    known = docs.where(~held_out()).select(F.col("doc_id").alias("id"), F.col("lang").alias("label"))
    pieces = read_pieces(tokenizer_file("piece_bpe_32k.model"))
    found = _with_held_out(language.identify_languages(docs, known, pieces))
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"))


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, and digests of the token ids and of what they decode to, for every document."""
    ranks = Path(tokenizer_file("byte_bpe_multi_50k.tiktoken")).read_bytes()
    coded = bpe.decode_texts(bpe.encode_texts(read_table(spark, folder, "documents"), ranks), ranks)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in 24 shards of near equal bytes."""
    dealt = sharding.shard_documents(read_table(spark, folder, "documents"), shards=SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"), "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    found = top_k.exact_top_k(vectors.where("vec_id % 100 = 0"), vectors, "vec_id", "embedding", k=10)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """page_id, url, main text and its length for every web page."""
    pages = read_table(spark, folder, "pages")
    marked = extraction.sample_pages(pages, "html", most=80, max_chars=50_000)
    labelled = extraction.label_articles(marked + extraction.example_pages())
    texts = extraction.extract_main_text(pages, labelled)
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and unigram tokens of every document."""
    pieces = read_pieces(tokenizer_file("piece_bpe_32k.model"))
    return token_counts.count_tokens(read_table(spark, folder, "documents"), pieces)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents repeated so that large sources weigh less and small ones more, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, n_shingles and the smallest doc_id of its group of near duplicates for every document."""
    return near_duplicates.group_near_duplicates(read_table(spark, folder, "documents"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 strongest components of every vector, decorrelated and scaled to a variance of one."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"), "vec_id", "embedding", components=16)
    return found.select(F.col("id").alias("vec_id"), "component", "n", F.col("deviation").cast("long").alias("deviation"),
                        "whitened", "explained", "identity_error")


def indexed_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors that the permutation index finds for every hundredth vector."""
    vectors = read_table(spark, folder, "embeddings")
    found = permutation_index.permutation_neighbours(vectors.where("vec_id % 100 = 0"), vectors, "vec_id", "embedding")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
