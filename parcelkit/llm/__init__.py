"""Operators for preparing text corpora at scale: filtering, deduplication,
mixing, sharding, tokenizing, extraction and exact vector search.

Each module holds one operator with a general interface (a DataFrame in, a
DataFrame out, column names as arguments); ``queries`` applies them to a
folder of corpus tables.
"""
