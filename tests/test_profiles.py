"""Profiles against plain computations on small rows."""

from collections import Counter

import numpy as np
import pytest

from parcelkit import jobs
from parcelkit.plans import features, profiling

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


@pytest.mark.parametrize("values", [
    [3.0], [1.0, 2.0], [5.0] * 9 + [1.0], [None, 4.0, None, 1.0, 2.5],
    [float(i * i % 1009) for i in range(3000)], [-1e9, 0.0, 1e-9, 1e9],
])
def test_exact_percentiles_equal_numpy(spark, values):
    frame = spark.createDataFrame([(v,) for v in values], "v double")
    row = profiling.exact_percentiles(frame, "v", QUARTILES).first()
    want = np.percentile([v for v in values if v is not None], [25, 50, 75])
    assert list(row) == pytest.approx(list(want))


def test_percentiles_of_nothing_are_null(spark):
    for rows in ([], [(None,)]):
        frame = spark.createDataFrame(rows, "v double")
        assert list(profiling.describe(frame, "v", "none").first()) == ["none", 0] + [None] * 7


def test_rows_without_a_key_are_sampled_as_they_occur(spark, sf_small):
    raw = jobs.RawTables(spark, sf_small).packages
    unkeyed = Counter(map(str, raw.where("package_id is null").collect()))
    total = sum(unkeyed.values())
    assert total > 1
    for limit in (1, total + 5):
        sample = jobs.sample_null_keys(spark, sf_small, limit)
        assert sample.columns == raw.columns
        found = Counter(map(str, sample.collect()))
        assert sum(found.values()) == min(limit, total) and found <= unkeyed


def test_very_large_amounts_keep_their_value(spark):
    row = spark.createDataFrame([(2.5e12,), (0.5,)], "cost double").select(features._exact("cost").alias("c"))
    assert float(row.groupBy().sum("c").first()[0]) == 2.5e12 + 0.5
