"""Reading columns of vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_FINITE = "forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id (long) and vector (array<double>) of the rows whose vector is not null or empty and
    holds finite numbers only."""
    vectors = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    return vectors.where("size(vector) > 0").where(_FINITE)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of arrays of one length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
