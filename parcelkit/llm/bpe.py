"""Byte-level BPE encoding and decoding of texts of any length by tree reduction.

A text is halved until its parts are short.  Encodings of neighbours are then
joined up the tree: only a window around the border is encoded again, and it
grows until nothing outside can change.  Two facts prove that:

- White space after another character always begins a pre-token, so tokens
  before and after such places do not depend on each other.
- Inside one long pre-token, a token sequence is the right encoding exactly if
  every two neighbours are the right encoding of their joint bytes.

Decoding concatenates the parts' bytes up the same kind of tree.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from parcelkit.llm.vocabulary import SPLIT_PATTERN, read_ranks
from parcelkit.llm.words import map_texts

#: Characters, bytes of a pre-token, and tokens that one leaf of a tree holds.
LEAF_CHARS = 512
LEAF_BYTES = 512
LEAF_TOKENS = 8192


class TreeCodec:
    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.leaf = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.pattern = regex.compile(pattern)
        self.bytes_of = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        self.sizes[list(self.bytes_of)] = [len(token) for token in self.bytes_of.values()]

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= LEAF_CHARS:
            return self.leaf.encode_to_numpy(text, disallowed_special=())
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle]), self.encode(text[middle:]))

    def _join(self, text: str, border: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Encode again what lies between the sure pre-token starts on both sides of the border."""
        reach = 32
        while True:
            start = next((i for i in range(border, max(0, border - reach), -1) if _starts_token(text, i)), 0)
            if start or reach >= border:
                break
            reach *= 2
        reach = 32
        while True:
            last = min(len(text), border + reach)
            end = next((i for i in range(border, last) if _starts_token(text, i)), len(text))
            if end < len(text) or last == len(text):
                break
            reach *= 2
        kept_left = len(left) - self._tokens_of(left[::-1], len(text[start:border].encode()))
        dropped_right = self._tokens_of(right, len(text[border:end].encode()))
        window = text[start:end]
        again = (self.leaf.encode_to_numpy(window, disallowed_special=()) if len(window) <= LEAF_CHARS
                 else self._encode_unbroken(window))
        return np.concatenate([left[:kept_left], again, right[dropped_right:]])

    def _tokens_of(self, tokens: np.ndarray, size: int) -> int:
        """How many of the first tokens spell that many bytes."""
        return int(np.searchsorted(np.cumsum(self.sizes[tokens]), size)) + 1 if size else 0

    def _encode_unbroken(self, text: str) -> np.ndarray:
        """Encode text that has no white space for long: pre-token by pre-token."""
        pieces = [self.encode_piece(match.group().encode()) for match in self.pattern.finditer(text)]
        return np.concatenate(pieces) if pieces else np.empty(0, np.uint32)

    def encode_piece(self, piece: bytes) -> np.ndarray:
        """Encode the bytes of one pre-token."""
        if len(piece) <= LEAF_BYTES:
            return np.array(self.leaf._encode_single_piece(piece), np.uint32)
        middle = len(piece) // 2
        left, right = self.encode_piece(piece[:middle]), self.encode_piece(piece[middle:])
        reach = 2
        while True:
            before, after = left[-reach:], right[:reach]
            window = self._encode_tokens(before, after)
            sure_left = reach >= len(left) or self._neighbours(left[-reach - 1], window[0])
            sure_right = reach >= len(right) or self._neighbours(window[-1], right[reach])
            if sure_left and sure_right:
                return np.concatenate([left[:-reach], window, right[reach:]])
            reach *= 2

    def _encode_tokens(self, *parts: np.ndarray) -> np.ndarray:
        """The encoding of what the tokens spell, as one pre-token."""
        return np.array(self.leaf._encode_single_piece(b"".join(self.bytes_of[int(t)] for p in parts for t in p)), np.uint32)

    def _neighbours(self, left: int, right: int) -> bool:
        """Whether the two tokens are what their joint bytes encode to."""
        return self._encode_tokens(np.array([left]), np.array([right])).tolist() == [left, right]

    def decode(self, tokens: np.ndarray) -> bytes:
        if len(tokens) <= LEAF_TOKENS:
            return self.leaf.decode_bytes(tokens.tolist())
        middle = len(tokens) // 2
        return self.decode(tokens[:middle]) + self.decode(tokens[middle:])


def _starts_token(text: str, place: int) -> bool:
    """White space after another character."""
    return place > 0 and text[place] in " \n" and not text[place - 1].isspace() if place < len(text) else False


@lru_cache(maxsize=1)
def _codec(ranks_file: bytes) -> TreeCodec:
    """One codec for each worker and vocabulary."""
    return TreeCodec(read_ranks(ranks_file))


def encode_texts(
    docs: DataFrame, ranks_file: bytes, keep: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """The kept columns, n_tokens and ids (little-endian unsigned 32-bit integers in a row) of every whole text.

    ranks_file is the content of a rank file.  Strings of special tokens are
    ordinary text.  Null and empty texts have no tokens.
    """

    def encode(texts: list[str | None]) -> list[pa.Array]:
        codec = _codec(ranks_file)
        tokens = [codec.encode(text or "") for text in texts]
        return [pa.array([len(x) for x in tokens], pa.int64()),
                pa.array([x.astype("<u4").tobytes() for x in tokens], pa.binary())]

    return map_texts(docs, text_col, keep, [StructField("n_tokens", LongType()), StructField("ids", BinaryType())], encode)


def decode_texts(encoded: DataFrame, ranks_file: bytes, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids spell; a null is decoded to no bytes."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [codec.decode(np.frombuffer(ids or b"", "<u4")) for ids in part.column(ids_col).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())],
                                                 names=[*part.schema.names, "decoded"])

    kept = encoded.drop("decoded")
    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("decoded", BinaryType())]))
