"""Language identification by segmentation-marginalised unigram models.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is summed over all its segmentations into pieces with
the forward algorithm, and a text's is the product over its words.  The piece
probabilities are fitted by expectation maximisation on labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField

from parcelkit.llm.pieces import STEP, PieceTable
from parcelkit.llm.samples import labelled_sample
from parcelkit.llm.words import letter_matrices, map_texts, number_words, sums

LETTERS = re.compile(r"[^\W\d_]+")
UNDETERMINED = "und"

#: Keeps forward scores near 1: about how many letters a text could have at a place.
LEVEL = 12.0


def letter_runs(text: str) -> list[str]:
    """Runs of letters; signs such as ½ that only count as word characters separate them."""
    runs = [text] if text.isalpha() else LETTERS.findall(text)
    return [part for run in runs for part in
            ([run] if run.isalpha() else "".join(x if x.isalpha() else " " for x in run).split())]


def piece_lattice(table: PieceTable, letters: np.ndarray) -> list[np.ndarray]:
    """For each length, the numbers of the pieces that start at each letter.

    A letter that is no piece is the unknown piece ``size``; other strings
    that are no pieces get ``size + 1``, which has no probability.
    """
    letters = letters.astype(np.uint64)
    keys, found = letters, [table.find(letters, table.size)]
    for length in range(2, min(table.longest, letters.shape[1]) + 1):
        keys = keys[:, :-1] * STEP + letters[:, length - 1:]
        found.append(table.find(keys, table.size + 1))
    return found


def forward(lattice: list[np.ndarray], lengths: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Log of the summed probability of all segmentations: one row a word, one column a model.

    lengths fall from row to row; chances has a row for each piece.
    """
    rows, models = len(lengths), chances.shape[1]
    recent = [np.ones((rows, models))]
    logs, out = np.zeros(rows), np.empty((rows, models))
    levelled = [chances * LEVEL**k for k in range(1, len(lattice) + 1)]
    for end in range(1, int(lengths[0]) + 1):
        active = int(np.searchsorted(-lengths, -end, side="right"))
        total = np.zeros((active, models))
        for k in range(1, min(end, len(lattice)) + 1):
            total += recent[-k][:active] * levelled[k - 1][lattice[k - 1][:active, end - k]]
        recent = [*recent[-len(lattice) + 1:], total] if len(lattice) > 1 else [total]
        done = slice(int(np.searchsorted(-lengths, -end, side="left")), active)
        out[done] = np.log(np.maximum(total[done], 1e-300)) + logs[done, None] - end * np.log(LEVEL)
        if end % 16 == 0:
            scale = np.maximum(total.max(axis=1), 1e-200)
            recent = [x[:active] / scale[:, None] for x in recent]
            logs[:active] += np.log(scale)
    return out


def _expected_counts(lattice: list[np.ndarray], lengths: np.ndarray, weights: np.ndarray, chances: np.ndarray):
    """How often each piece is used over all segmentations of short words."""
    rows, width = len(lengths), int(lengths[0])
    ahead, behind = np.zeros((rows, width + 1)), np.zeros((rows, width + 1))
    ahead[:, 0] = 1
    behind[np.arange(rows), lengths] = 1
    for end in range(1, width + 1):
        for k in range(1, min(end, len(lattice)) + 1):
            ahead[:, end] += ahead[:, end - k] * chances[lattice[k - 1][:, end - k]] * LEVEL**k
    for start in range(width - 1, -1, -1):
        for k in range(1, min(width - start, len(lattice)) + 1):
            behind[:, start] += behind[:, start + k] * chances[lattice[k - 1][:, start]] * LEVEL**k
    share = weights / np.maximum(behind[:, 0], 1e-300)
    counts = np.zeros(len(chances))
    for k, numbers in enumerate(lattice, 1):
        starts = numbers.shape[1]
        used = ahead[:, :starts] * behind[:, k:k + starts] * chances[numbers] * LEVEL**k * share[:, None]
        counts += np.bincount(numbers.ravel(), used.ravel(), len(chances))
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    table: PieceTable
    chances: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """One row a word: the log-probabilities of its runs of letters; 0 where it has none."""
        runs, owners = [], []
        for number, word in enumerate(words):
            for run in letter_runs(word):
                runs.append("▁" + run)
                owners.append(number)
        out = np.zeros((len(words), len(self.languages)))
        for rows, lengths, letters in letter_matrices(runs):
            np.add.at(out, np.array(owners)[rows], forward(piece_lattice(self.table, letters), lengths, self.chances))
        return out

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and posterior probability of each text under equal priors."""
        words, numbers, ends = number_words(texts)
        if not words or not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        scores = sums(self.word_scores(words)[numbers], ends)
        found = scores.argmax(axis=1)
        sure = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        empty = ~scores.any(axis=1)
        names = [UNDETERMINED if none else self.languages[i] for i, none in zip(found, empty)]
        return names, np.where(empty, 0.0, sure)


def fit_languages(sample: list[tuple[str, str]], pieces: list[str], rounds: int = 3, word_chars: int = 40) -> LanguageModel:
    """Fit piece probabilities on (text, language) pairs; words of over word_chars letters are not learned from."""
    table = PieceTable(list(dict.fromkeys(pieces)))
    languages = sorted({language for _, language in sample})
    chances = np.zeros((table.size + 2, len(languages)))
    for column, language in enumerate(languages):
        counts = Counter(word for text, own in sample if own == language for word in letter_runs(text.lower()))
        words = ["▁" + word for word in counts if len(word) <= word_chars]
        weights = np.array([counts[word[1:]] for word in words], np.float64)
        blocks = [(rows, lengths, piece_lattice(table, letters)) for rows, lengths, letters in letter_matrices(words)]
        own = np.full(table.size + 2, 1 / (table.size + 1))
        for _ in range(rounds):
            own[-1] = 0
            used = sum((_expected_counts(lattice, lengths, weights[rows], own) for rows, lengths, lattice in blocks),
                       np.zeros(len(own)))
            own = (used + 0.05) / (used.sum() + 0.05 * len(own))
        own[-1] = 0
        chances[:, column] = own
    return LanguageModel(languages, table, chances)


def identify_languages(
    docs: DataFrame,
    labels: DataFrame,
    pieces: list[str],
    keep: Sequence[str] = ("doc_id",),
    id_col: str = "doc_id",
    text_col: str = "text",
    per_language: int = 500,
    max_chars: int = 20_000,
    names: tuple[str, str] = ("lang_pred", "lang_score"),
) -> DataFrame:
    """The kept columns, lang_pred and lang_score (0 to 1) of every whole text, under the given names.

    labels (id, label) says what is learned: up to per_language texts of at
    most max_chars characters of each language.  Nothing but the text is used
    to predict.  A null text or one without a letter is "und" with score 0, as
    is every text if nothing is labelled.  Repeated rows get equal results.
    """
    model = fit_languages(labelled_sample(docs, labels, id_col, text_col, per_language, max_chars), pieces)

    def identify(texts: list[str | None]) -> list[pa.Array]:
        found, sure = model.identify(texts)
        return [pa.array(found, pa.string()), pa.array(sure)]

    fields = [StructField(name, kind) for name, kind in zip(names, (StringType(), DoubleType()))]
    return map_texts(docs, text_col, keep, fields, identify)
