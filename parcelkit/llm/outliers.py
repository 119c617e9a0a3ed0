"""Quality rules: robust multivariate outliers among texts of one language and source.

Every text gets a vector of transformed statistics.  For each language and
source, the minimum covariance determinant estimator finds the centre and
shape of the most concentrated half of its texts, so that junk cannot shape the
estimate until it is nearly half of a source.  The texts near that centre give
the final estimate, and texts too far from it (Mahalanobis distance) are
rejected.  Everything runs as
DataFrame aggregations: one step of the estimator groups rows by their
distance in fine bins, so the closest part of a group is a running sum over
its bins and no group is ever sorted or held in one place.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelkit.llm.tables import broadcast_small, stored

SPACE = r" \x09-\x0D"
SYMBOLS = "#*$%&|<>"

VECTOR = ["x0", "x1", "x2", "x3", "x4"]
#: The least standard deviation of each statistic: many texts of a group can have the same value.
LEAST_SPREAD = [0.3, 0.1, 0.5, 0.5, 0.5]
PAIRS = list(combinations_with_replacement(range(len(VECTOR)), 2))
#: Squared distances that 97.5 % and 99.9 % of texts keep to if the five statistics are normal (chi-squared).
NEAR, FAR = 12.83, 20.52
#: Covariance of normal statistics over that of their closest half, and of those up to NEAR.
HALF_FACTOR, NEAR_FACTOR = 1.91, 1.06
#: Two texts for each statistic: half of fewer have no covariance of full rank.
LEAST_LEARNED = 2 * len(VECTOR)
#: Bins of squared distance for each factor of e.
BINS = 16


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of each whole text; a null counts as empty.

    n_words: runs without white space.  word_chars: characters in them.
    n_symbols: characters of ``#*$%&|<>``.  n_lines and n_dup_lines: lines with
    a word, and those equal to an earlier one.  n_repeat_words: words that lie
    in a window of three words found at least twice in the text.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.filter(F.split(text, f"[{SPACE}]+"), lambda word: word != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    last = F.size("_words") - 3
    windows = F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.xxhash64(
        F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))).otherwise(F.array().cast("array<bigint>"))
    places = F.sort_array(F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at"))))
    repeated = F.sort_array(F.transform(
        F.filter("_places", lambda x, i: (x["window"] == F.get("_places", i - 1)["window"])
                 | F.coalesce(x["window"] == F.get("_places", i + 1)["window"], F.lit(False))),
        lambda x: x["at"]))
    covered = F.aggregate(
        F.transform("_repeated", lambda at, i: F.least(F.lit(3), F.coalesce(F.get("_repeated", i + 1) - at, F.lit(3)))),
        F.lit(0), lambda total, new: total + new)
    no_places = F.array().cast("array<struct<window:bigint,at:int>>")
    return (
        docs.withColumn("_words", words).withColumn("_lines", lines)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", F.length(F.translate(text, " \t\n\x0b\f\r", "")).cast("long"))
        .withColumn("n_symbols", (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"))
        .withColumn("n_lines", F.size("_lines").cast("long"))
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("_windows", windows)
        .withColumn("_places", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), places)
                    .otherwise(no_places))
        .withColumn("_repeated", repeated)
        .withColumn("n_repeat_words", covered.cast("long"))
        .drop("_words", "_lines", "_windows", "_places", "_repeated")
    )


def _vector() -> list[Column]:
    words, chars = F.greatest(F.col("n_words"), F.lit(1)), F.greatest(F.col("word_chars"), F.lit(1))
    return [
        F.log(words),
        F.log(chars / words),
        F.log1p(200 * F.col("n_symbols") / chars),
        F.log1p(20 * F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1))),
        F.log1p(20 * F.col("n_repeat_words") / words),
    ]


def _whitening(moments: DataFrame, factor: float) -> DataFrame:
    """From each group's sums, its centre m0.. and the rows w00, w10, w11.. that turn offsets into unit spheres.

    The rows are the inverse of the Cholesky factor of the covariance, which is
    factor times that of the summed rows.
    """
    count, size = F.col("n"), len(VECTOR)
    out = moments.withColumns({f"m{i}": F.col(f"s{i}") / count for i in range(size)})
    out = out.withColumns({
        f"c{j}{i}": factor * (F.col(f"s{i}{j}") / count - F.col(f"m{i}") * F.col(f"m{j}"))
        + (F.lit(LEAST_SPREAD[i] ** 2) if i == j else F.lit(0.0)) for i, j in PAIRS})
    for j in range(size):
        done = reduce(lambda a, b: a + b, [F.col(f"l{j}{k}") ** 2 for k in range(j)], F.lit(0.0))
        out = out.withColumn(f"l{j}{j}", F.sqrt(F.greatest(F.col(f"c{j}{j}") - done, F.lit(1e-6))))
        for i in range(j + 1, size):
            done = reduce(lambda a, b: a + b, [F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)], F.lit(0.0))
            out = out.withColumn(f"l{i}{j}", (F.col(f"c{i}{j}") - done) / F.col(f"l{j}{j}"))
    for i in range(size):
        for j in range(i + 1):
            done = reduce(lambda a, b: a + b, [F.col(f"l{i}{k}") * F.col(f"w{k}{j}") for k in range(j, i)], F.lit(0.0))
            out = out.withColumn(f"w{i}{j}", (F.lit(float(i == j)) - done) / F.col(f"l{i}{i}"))
    return out.select("_group", *[f"m{i}" for i in range(size)], *[f"w{j}{i}" for i, j in PAIRS])


def _distance() -> Column:
    """Squared Mahalanobis distance of a row joined with its group's centre and whitening rows."""
    sides = [reduce(lambda a, b: a + b, [F.col(f"w{i}{j}") * (F.col(f"x{j}") - F.col(f"m{j}")) for j in range(i + 1)])
             for i in range(len(VECTOR))]
    return reduce(lambda a, b: a + b, [side * side for side in sides])


def _first_estimate(rows: DataFrame) -> DataFrame:
    """Centre and spread of the shortest range with half of the values, as if the statistics were unrelated."""
    steps = 50
    found = rows.groupBy("_group").agg(*[
        F.percentile_approx(x, [k / steps for k in range(steps + 1)], 1000).alias(f"q{i}") for i, x in enumerate(VECTOR)])
    halves = [F.array_min(F.array(*[
        F.struct((F.col(f"q{i}")[k + steps // 2] - F.col(f"q{i}")[k]).alias("width"),
                 ((F.col(f"q{i}")[k + steps // 2] + F.col(f"q{i}")[k]) / 2).alias("centre"))
        for k in range(steps // 2 + 1)])).alias(f"h{i}") for i in range(len(VECTOR))]
    spread = [F.greatest(F.col(f"h{i}.width") / 1.35, F.lit(LEAST_SPREAD[i])) for i in range(len(VECTOR))]
    return found.select("_group", *halves).select(
        "_group", *[F.col(f"h{i}.centre").alias(f"m{i}") for i in range(len(VECTOR))],
        *[(1 / spread[i] if i == j else F.lit(0.0)).alias(f"w{j}{i}") for i, j in PAIRS])


def _sums() -> dict[str, Column]:
    return {"n": F.count("*"), **{f"s{i}": F.sum(x) for i, x in enumerate(VECTOR)},
            **{f"s{i}{j}": F.sum(F.col(VECTOR[i]) * F.col(VECTOR[j])) for i, j in PAIRS}}


def _closest_half(rows: DataFrame, estimate: DataFrame) -> DataFrame:
    """Sums over the closest half of each group: one step towards the least determinant."""
    sums = _sums()
    binned = (
        rows.join(estimate, "_group")
        .groupBy("_group", F.floor(BINS * F.log(_distance() + 1e-6)).alias("bin"))
        .agg(*[value.alias(name) for name, value in sums.items()])
    )
    nearer = Window.partitionBy("_group").orderBy("bin")
    running = binned.select(
        "_group", "bin", F.sum("n").over(Window.partitionBy("_group")).alias("whole"),
        *[F.sum(name).over(nearer).alias(name) for name in sums])
    return (running.where(2 * F.col("n") >= F.col("whole") + len(VECTOR) + 1)
            .withColumn("place", F.row_number().over(nearer)).where("place = 1"))


def concentrated_estimates(rows: DataFrame, steps: int = 4) -> DataFrame:
    """Centre and whitening rows of every group of rows (_group, x0 .. x4)."""
    estimate = broadcast_small(stored(_first_estimate(rows), "first-estimates"))
    for _ in range(steps):
        estimate = broadcast_small(stored(_whitening(_closest_half(rows, estimate), HALF_FACTOR), "estimates"))
    near = rows.join(estimate, "_group").where(_distance() <= NEAR).groupBy("_group").agg(
        *[value.alias(name) for name, value in _sums().items()])
    return broadcast_small(stored(_whitening(near, NEAR_FACTOR), "final-estimates"))


def reject_outliers(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    group_cols: tuple[str, str] = ("lang", "source"),
    cutoff: float = FAR,
    least_rows: int = 100,
    least_words: int = 50,
    most_repeated: int = 50,
) -> DataFrame:
    """Counts and verdict of every whole text: id, the counts, base_failed, distance and kept.

    base_failed: fewer than least_words words, or over most_repeated percent of
    the words in repeated windows; such texts are not kept and not learned from.
    The others are kept if their squared distance is at most cutoff.  Sources
    with fewer than least_rows texts in a language are taken together, by
    language and if still too few all in one; if even these are fewer, they are
    judged by an estimate over all texts.  Only a table with fewer than
    LEAST_LEARNED texts to learn from has no estimate, and keeps them.  A null
    language or source is a value of its own.  Repeated rows each count and get equal results.
    """
    counted = with_text_statistics(docs.select(
        F.col(id_col), F.col(text_col).alias("_text"), *[F.col(x).alias(f"_by{i}") for i, x in enumerate(group_cols)]),
        "_text").drop("_text")
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed).withColumns(dict(zip(VECTOR, _vector()))), "text-statistics")

    sizes = stored(counted.where("not base_failed").groupBy("_by0", "_by1").agg(F.count("*").alias("rows")), "group-sizes")
    least_rows = max(least_rows, LEAST_LEARNED)
    own, with_nulls = F.col("rows") >= least_rows, {"ignoreNullFields": "false"}
    pooled = F.sum(F.when(own, 0).otherwise(F.col("rows"))).over(Window.partitionBy("_by0"))
    groups = broadcast_small(stored(sizes.select(
        F.col("_by0").alias("_key0"), F.col("_by1").alias("_key1"), F.col("rows").alias("_rows"),
        F.when(own, F.to_json(F.struct("_by0", "_by1"), with_nulls))
        .when(pooled >= least_rows, F.to_json(F.struct("_by0"), with_nulls)).otherwise("rest").alias("_group")), "groups"))
    rows = counted.join(groups, F.col("_by0").eqNullSafe(F.col("_key0")) & F.col("_by1").eqNullSafe(F.col("_key1")), "left")

    learned = rows.where("not base_failed").select("_group", *VECTOR)
    total, rest = sizes.agg(F.sum("rows")).first()[0] or 0, groups.where("_group = 'rest'").agg(F.sum("_rows")).first()[0] or 0
    if 0 < rest < least_rows:
        learned = learned.where("_group != 'rest'").unionByName(learned.withColumn("_group", F.lit("rest")))
    distance = F.when(~F.col("base_failed"), _distance())
    return (
        rows.join(concentrated_estimates(learned), "_group", "left")
        .withColumn("distance", distance)
        .select(
            id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "distance",
            (~F.col("base_failed") & (F.lit(total < LEAST_LEARNED) | (F.col("distance") <= cutoff))).alias("kept"))
    )
