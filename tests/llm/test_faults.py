"""Odd texts, pages and columns that once broke a corpus operator."""

import time

import pytest
from pyspark.sql import functions as F

from parcelkit.llm import extraction, language, mixing, outliers, queries
from parcelkit.llm.samples import labelled_sample
from tests.conftest import data_dir

import corpus_pipeline


@pytest.mark.parametrize("text, runs", [("½ ②", []), ("ab½c, dé", ["ab", "c", "dé"]), ("x_1y", ["x", "y"])])
def test_only_letters_count_for_languages(text, runs):
    assert language.letter_runs(text) == runs


@pytest.mark.parametrize("part", ["<a ", '<a "', "<script ", "<!", "<p x='", "<"])
def test_broken_markup_is_read_in_linear_time(part):
    start = time.monotonic()
    extraction.leaf_blocks(part * (1_000_000 // len(part)))
    assert time.monotonic() - start < 20


def test_main_text_of_pages_without_an_article(spark):
    page = ('<body><div class="menu"><a href="/">Home</a></div><div class="post"><h1>News</h1><p>The town woke up to a long '
            'day of rain and wind, said the mayor.</p></div><div class="footer">About us</div></body>')
    model = extraction.fit_field(extraction.label_articles(extraction.example_pages()))
    assert model.main_text(page) == "News\nThe town woke up to a long day of rain and wind, said the mayor."


def test_copies_of_tables_with_clashing_columns(spark):
    docs = spark.createDataFrame([(i, "a b c", "s", 7) for i in range(50)], "doc_id long, text string, source string, mix_copy int")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == ["doc_id", "text", "source", "mix_copy", "mix_copy_"]
    assert {row["mix_copy"] for row in mixed.collect()} == {7}


def test_stages_leave_columns_with_names_of_scores_alone(spark):
    folder = data_dir("sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(
        {"toxicity": F.lit("mine"), "lang_pred": F.lit("mine"), "lang_score": F.lit("mine")})
    for stage in (corpus_pipeline.drop_toxic, corpus_pipeline.drop_unknown_language):
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert {tuple(row) for row in kept.select("toxicity", "lang_pred", "lang_score").distinct().collect()} == {("mine",) * 3}


def test_samples_take_one_text_for_each_id(spark):
    docs = spark.createDataFrame([(1, f"text {i}") for i in range(100)] + [(2, "other")], "id long, text string")
    labels = spark.createDataFrame([(1, 0), (2, 1)], "id long, label int")
    assert labelled_sample(docs, labels, "id", "text", 10, 100) == [("text 0", 0), ("other", 1)]


def test_null_sources_are_judged_apart_from_small_ones(spark):
    # 150 short texts without a source, 120 long ones of twelve small sources
    rows = [(i, " ".join(f"word{n}x{i}" for n in range(60 if i < 150 else 600 + i)), "en", None if i < 150 else f"s{i % 12}")
            for i in range(270)]
    found = outliers.reject_outliers(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert found.count() == 270 and found.where("kept").count() > 240


@pytest.mark.parametrize("query, types", [
    (queries.document_shards, {"size": "bigint", "text_crc32": "bigint", "shard": "int", "slot": "bigint", "grown_shard": "int"}),
    (queries.document_languages, {"held_out": "boolean", "lang_pred": "string", "score": "double"}),
    (queries.toxicity_scores, {"held_out": "boolean", "score": "double", "predicted": "int"}),
    (queries.token_ids, {"n_tokens": "bigint", "ids_sha256": "string", "decoded_sha256": "string"}),
    (queries.near_duplicate_groups, {"n_shingles": "bigint", "component_id": "bigint"}),
    (queries.nearest_vectors, {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "bigint"}),
    (queries.indexed_neighbours, {"query_id": "bigint", "rank": "int", "vec_id": "bigint", "score": "double"}),
    (queries.whitened_vectors, {"component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double"}),
    (queries.page_texts, {"text": "string", "n_chars": "bigint"}),
    (queries.quality_outliers, {"n_words": "bigint", "n_symbols": "bigint", "base_failed": "boolean", "kept": "boolean"}),
], ids=lambda value: getattr(value, "__name__", ""))
def test_column_types_of_the_queries(spark, query, types):
    found = dict(query(spark, data_dir("sf0.001")).dtypes)
    assert {name: found.get(name) for name in types} == types
