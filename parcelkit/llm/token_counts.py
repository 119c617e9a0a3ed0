"""Token counts of whole texts under a unigram model of a public vocabulary.

Every character counts: a text is taken in its own case, with one space before
it and "▁" for each space.  It is cut into pre-tokens where no piece of the
vocabulary can lie across the cut, so their best segmentations together are the
text's.  The distinct ones of a slice of texts form a trie, and the best
segmentation's score is computed once for every trie node: it depends only on
the path above, so all pre-tokens with a common prefix share the work.  A
pre-token's last node holds its number of pieces.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField

from parcelkit.llm.pieces import STEP, PieceTable
from parcelkit.llm.words import letter_matrices, map_texts, number_words, sums

#: A letter that is no piece is spelt in UTF-8 bytes, each at this score.
BYTE_SCORE = -18.0
#: Fills letter matrices after a pre-token's end; no character has this code.
END = 0xFFFFFFFF


def zipf_scores(pieces: Iterable[str]) -> dict[str, float]:
    """Log-probabilities of pieces by their place in the vocabulary (Zipf's law).

    Public vocabularies list pieces by falling frequency but not always with
    probabilities; the law gives them without a training corpus.
    """
    pieces = list(dict.fromkeys(pieces))
    total = sum(1 / (place + 2.7) for place in range(len(pieces)))
    return {piece: -math.log((place + 2.7) * total) for place, piece in enumerate(pieces)}


class TokenCounter:
    def __init__(self, scores: dict[str, float]):
        self.table = PieceTable(list(scores))
        self.scores = np.array([*scores.values(), -np.inf])
        self.longest = max(map(len, scores), default=1)
        if across := [piece for piece in scores if re.search("[^▁]▁", piece)]:
            raise ValueError(f"pieces that go on after a word's end: {across[:5]}")
        # line breaks, tabs and zeros are cut off unless the vocabulary has pieces with them
        alone = "".join(x for x in "\n\t\0" if not any(x in piece for piece in scores))
        self.pattern = re.compile(f"▁*[^▁{alone}]+|▁+" + (f"|[{alone}]+" if alone else ""))

    def pre_tokens(self, text: str) -> list[str]:
        """The text in parts: spaces with the letters after them, and runs of line breaks, tabs and zeros."""
        return self.pattern.findall("▁" + text.replace(" ", "▁"))

    def count(self, words: list[str]) -> np.ndarray:
        """The number of pieces in each pre-token's best segmentation.

        Of equal scores, the one with the shorter last piece wins.
        """
        out = np.zeros(len(words), np.int64)
        for rows, lengths, letters in letter_matrices(words):
            letters = np.where(np.arange(letters.shape[1]) < lengths[:, None], letters, np.uint32(END))
            order = np.lexsort(letters.T[::-1])
            out[rows[order]] = self._walk(letters[order], lengths[order])
        return out

    def _walk(self, letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Depth by depth through the trie of sorted rows.

        A node is known by the first row that runs through it; node[d] gives
        each row's node at depth d.
        """
        rows, width = letters.shape
        differs = np.ones((rows, width), bool)
        differs[1:] = np.logical_or.accumulate(letters[1:] != letters[:-1], axis=1)
        differs &= np.arange(width) < lengths[:, None]
        node = [np.zeros(rows, np.int64)]
        keys, best, pieces = [np.zeros(1, np.uint64)], [np.zeros(1)], [np.zeros(1, np.int64)]
        counts = np.zeros(rows, np.int64)
        for end in range(1, width + 1):
            first = np.flatnonzero(differs[:, end - 1])
            node.append(np.cumsum(differs[:, end - 1]) - 1)
            letter = letters[first, end - 1].astype(np.uint64)
            above = node[end - 1][first]
            keys.append(keys[end - 1][above] * STEP + letter)
            size = 1 + (letter > 0x7F).astype(np.int64) + (letter > 0x7FF) + (letter > 0xFFFF)
            top = np.full(len(first), -np.inf)
            number = np.zeros(len(first), np.int64)
            power = np.ones(1, np.uint64)
            for k in range(1, min(end, self.longest) + 1):
                above = node[end - k][first]
                power = power * STEP
                found = self.table.find(keys[end] - keys[end - k][above] * power, self.table.size)
                score = best[end - k][above] + self.scores[found]
                used = np.ones(len(first), np.int64)
                if k == 1:
                    spelt = found == self.table.size
                    score = np.where(spelt, best[end - 1][above] + size * BYTE_SCORE, score)
                    used = np.where(spelt, size, 1)
                better = score > top
                top = np.where(better, score, top)
                number = np.where(better, pieces[end - k][above] + used, number)
            best.append(top)
            pieces.append(number)
            last = np.flatnonzero(lengths == end)
            counts[last] = number[node[end][last]]
            if end > self.longest:  # no later piece reaches back so far
                node[end - self.longest] = keys[end - self.longest] = best[end - self.longest] = None
        return counts


def count_tokens(
    docs: DataFrame, pieces: list[str], keep: Sequence[str] = ("doc_id",), text_col: str = "text"
) -> DataFrame:
    """The kept columns, n_words and n_tokens (long) of every whole text.

    Words are what white space separates; tokens cover every character, white
    space too.  A null or empty text has 0 of both; repeated rows are counted alike.
    """
    counter = TokenCounter(zipf_scores(pieces))

    def count(texts: list[str | None]) -> list[pa.Array]:
        parts, numbers, ends = number_words(texts, counter.pre_tokens)
        n_words = [len(text.split()) if text else 0 for text in texts]
        return [pa.array(n_words, pa.int64()), pa.array(sums(counter.count(parts)[numbers], ends))]

    return map_texts(docs, text_col, keep, [StructField("n_words", LongType()), StructField("n_tokens", LongType())], count)
