"""Numbering the distinct words of a batch of texts, so that work is done once per word."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

#: Bytes of text looked at together: enough for words to repeat, little enough for a worker's memory.
SLICE_BYTES = 3_000_000

#: Cells of a letter matrix.
MATRIX_CELLS = 200_000


def map_texts(
    docs: DataFrame,
    text_col: str,
    keep: Sequence[str],
    fields: list[StructField],
    work: Callable[[list[str | None]], list[pa.Array]],
) -> DataFrame:
    """Add the fields that work makes of the texts to the kept columns of docs.

    work sees whole texts, about SLICE_BYTES of them at a time.  A kept column
    with the name of a new field gives way to it.
    """
    kept = [name for name in keep if name not in {field.name for field in fields}]
    schema = StructType([*(docs.schema[name] for name in kept), *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                before = sizes[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES)))
                part = batch.slice(start, end - start)
                made = work(part.column(part.num_columns - 1).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.names)
                start = end
        # workers live on: what this task no longer needs goes back to the system
        pa.default_memory_pool().release_unused()

    return docs.select(*kept, F.col(text_col).alias("_text_to_map")).mapInArrow(run, schema)


def lower_words(text: str) -> list[str]:
    """What white space separates, in lower case."""
    return text.lower().split()


def number_words(
    texts: list[str | None], split: Callable[[str], list[str]] = lower_words
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the word numbers of all texts in a row, and where each text ends."""
    numbers: dict[str, int] = defaultdict(count().__next__)
    number = numbers.__getitem__
    found = [np.array(list(map(number, split(text))), np.int64) if text else np.empty(0, np.int64)
             for text in texts]
    ends = np.cumsum([len(x) for x in found], dtype=np.int64)
    return list(numbers), np.concatenate(found), ends


def sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sum of the values of each text, 0 where it has none."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return np.diff(total[np.concatenate([[0], ends])], axis=0)


def largest(values: np.ndarray, ends: np.ndarray, otherwise: float) -> np.ndarray:
    """Largest value of each text, or otherwise where it has none."""
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    full = ends > starts
    out = np.full(len(ends), otherwise, np.float64)
    if full.any():
        out[full] = np.maximum.reduceat(values, starts[full])
    return out


def letter_matrices(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word numbers, their lengths, code points padded with 0) in blocks, longest words first."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.cumsum(lengths) - lengths
    order = np.argsort(-lengths, kind="stable")
    at = 0
    while at < len(order) and lengths[order[at]]:
        width = int(lengths[order[at]])
        rows = order[at:at + max(1, MATRIX_CELLS // width)]
        rows = rows[lengths[rows] > 0]
        place = np.arange(width)
        inside = place < lengths[rows][:, None]
        matrix = np.where(inside, codes[np.minimum(starts[rows][:, None] + place, len(codes) - 1)], 0)
        yield rows, lengths[rows], matrix
        at += len(rows)
