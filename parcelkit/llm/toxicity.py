"""Toxicity scores from a subsequence string-kernel support vector machine.

The kernel compares words by the letter triples they share in order, gaps
allowed: a triple that spans s characters counts DECAY**s, so "i-d-i.ot" is
still close to "idiot" and a known stem is found in forms never seen.  Kernel
values against a set of landmark words (Nyström's method) are the features of
a linear support vector machine.  Labels belong to whole texts, so each toxic
text is taken as a bag of words of which at least one is toxic, and the
machine is refitted on the most toxic word of each bag.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField

from parcelkit.llm.samples import labelled_sample
from parcelkit.llm.words import largest, letter_matrices, map_texts, number_words

DECAY = 0.5
#: A triple spans at most so many characters.
SPAN = 6
#: Places of a triple's second and third letter after its first.
GAPS = [(i, j) for i, j in combinations(range(1, SPAN), 2)]
#: Letters fall into 63 classes; 0 is everything that is no letter.
CLASSES = 64
WORD_START = 1
#: Texts at the cut between toxic and clean score 0.7; SLOPE says how fast scores rise there.
CUT_CHANCE = float(np.log(0.7 / 0.3))
SLOPE = 6.0


def _letter_classes() -> np.ndarray:
    """The class of each code point below 0x3000, which keeps a to z and common accented letters apart."""
    classes = np.zeros(0x3000, np.int64)
    for code in range(len(classes)):
        letter = chr(code)
        if "a" <= letter <= "z":
            classes[code] = 2 + code - ord("a")
        elif unicodedata.category(letter)[0] == "L":
            classes[code] = 28 + code % 36
    return classes


LETTER_CLASSES = _letter_classes()


def triples(letters: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """(triple codes, weight) for each pattern of gaps: one row a word; code 0 where there is none.

    Words are padded with 0 and begin with WORD_START.
    """
    rows, width = letters.shape
    padded = np.concatenate([letters, np.zeros((rows, SPAN), letters.dtype)], axis=1)
    for i, j in GAPS:
        second, third = padded[:, i:i + width], padded[:, j:j + width]
        codes = (letters * CLASSES + second) * CLASSES + third
        yield np.where((letters > 0) & (second > 0) & (third > 0), codes, 0), DECAY ** (j + 1)


def word_classes(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, letter classes with the mark of the word's start) in blocks."""
    for rows, _, codes in letter_matrices([" " + word for word in words]):
        classes = np.where(codes < len(LETTER_CLASSES), LETTER_CLASSES[np.minimum(codes, len(LETTER_CLASSES) - 1)],
                           28 + codes % 36)
        classes[:, 0] = WORD_START
        yield rows, classes


def scaled_lengths(letters: np.ndarray) -> np.ndarray:
    """What a word's kernel values are divided by, so that long words don't win by length."""
    return np.sqrt(1.0 + (letters > 0).sum(axis=1))


def kernel_sums(words: list[str], weights: np.ndarray) -> np.ndarray:
    """The sum of weights over each word's triples, scaled: a kernel value, or many combined."""
    out = np.zeros(len(words))
    for rows, letters in word_classes(words):
        total = np.zeros(letters.shape)
        for codes, weight in triples(letters):
            total += weight * weights[codes]
        out[rows] = total.sum(axis=1) / scaled_lengths(letters)
    return out


def spectra(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The triples that the words have, and each word's weights of them.

    kernel(a, b) is the product of two rows.
    """
    found = [np.empty((3, 0))]
    for rows, letters in word_classes(words):
        scale = scaled_lengths(letters)
        for codes, weight in triples(letters):
            row, column = np.nonzero(codes)
            found.append(np.stack([rows[row], codes[row, column], weight / scale[row]]))
    row, code, weight = np.concatenate(found, axis=1)
    known, place = np.unique(code.astype(np.int64), return_inverse=True)
    out = np.zeros((len(words), len(known)))
    np.add.at(out, (row.astype(np.int64), place), weight)
    return known, out


def spaced_out(texts: list[str | None]) -> list[str | None]:
    """Texts with words that are spelt letter by letter ("i d i o t") put together."""
    def join(text: str) -> str:
        words, run = [], []
        for word in text.split():
            if len(word) == 1:
                run.append(word)
                continue
            words += ["".join(run)] if len(run) > 3 else run
            words.append(word)
            run = []
        return " ".join(words + (["".join(run)] if len(run) > 3 else run))

    return [join(text) if text and _has_run(text) else text for text in texts]


def _has_run(text: str) -> bool:
    """Four single letters in a row leave white space at every other place."""
    at = text.find(" ")
    while at >= 0:
        if text[at + 2:at + 3] == " " and text[at + 4:at + 5] == " ":
            return True
        at = text.find(" ", at + 1)
    return False


@dataclass
class ToxicWords:
    """A fitted machine: weights of triples, and how a text's worst word becomes a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def word_scores(self, words: list[str]) -> np.ndarray:
        return kernel_sums(words, self.weights) + self.bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        words, numbers, ends = number_words(texts)
        worst = largest(self.word_scores(words)[numbers], ends, otherwise=-2.0) if words else np.full(len(texts), -2.0)
        return 1 / (1 + np.exp(-np.clip(self.slope * worst + self.offset, -30, 30)))


def _fit_linear(features: np.ndarray, signs: np.ndarray, costs: np.ndarray, rounds: int = 30):
    """Support vector machine with squared hinge loss, by Newton's method; the last weight is the bias."""
    features = np.hstack([features, np.ones((len(features), 1))])
    weights = np.zeros(features.shape[1])
    keep = np.eye(len(weights))
    keep[-1, -1] = 1e-6
    active = None
    for _ in range(rounds):
        inside = signs * (features @ weights) < 1
        if active is not None and (inside == active).all():
            break
        active = inside
        near, cost = features[active], costs[active]
        weights = np.linalg.solve(keep + (near.T * cost) @ near, near.T @ (cost * signs[active]))
    return weights[:-1], weights[-1]


def _best_cut(values: np.ndarray, positive: np.ndarray) -> float:
    """Where to cut the worst words' scores so that toxic and clean texts are told apart best.

    A clean text taken for toxic weighs as much as two toxic ones missed.
    """
    order = np.argsort(-values, kind="stable")
    gain = np.concatenate([[0], np.cumsum(np.where(positive[order], 1, -2))])
    borders = np.concatenate([[values.max() + 1], values[order], [values.min() - 1]])
    gain[1:-1][borders[1:-2] == borders[2:-1]] = gain.min() - 1  # no cut between equal scores
    at = int(gain.argmax())
    return float((borders[at] + borders[at + 1]) / 2)


def _no_copies(pairs: np.ndarray, texts: int, words: int, rng: np.random.Generator) -> np.ndarray:
    """Which texts are no near copy of an earlier one, by four minima over their rarer words.

    pairs has text numbers and word numbers.  Copies would make chance words recur.
    """
    common = np.bincount(pairs[1], minlength=words) > 0.01 * texts + 10
    owner, word = pairs[:, ~common[pairs[1]]]
    alike = np.zeros(texts, np.int64)
    starts = np.flatnonzero(np.diff(owner, prepend=-1))
    for _ in range(4 if len(owner) else 0):
        lowest = np.minimum.reduceat(rng.permutation(words)[word], starts)
        repeated = np.ones(len(starts), bool)
        repeated[np.unique(lowest, return_index=True)[1]] = False
        alike[owner[starts]] += repeated
    return alike < 2


def fit_toxic_words(
    sample: list[tuple[str, int]], landmarks: int = 400, words_per_side: int = 4_000, rounds: int = 3, cost: float = 20_000.0
) -> ToxicWords:
    """Fit on (text, 0 or 1) pairs.  Without both labels every text gets the share of label 1."""
    toxic = np.array([bool(label) for _, label in sample])
    if not toxic.any() or toxic.all():
        share = np.clip(toxic.mean() if len(toxic) else 0.0, 1e-6, 1 - 1e-6)
        return ToxicWords(np.zeros(CLASSES**3), 0.0, 0.0, float(np.log(share / (1 - share))))
    words, numbers, ends = number_words([text for text, _ in sample])
    owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
    pairs = np.unique(np.stack([owner, numbers]), axis=1)
    rng = np.random.default_rng(5)
    fresh = _no_copies(pairs, len(sample), len(words), rng)
    held = fresh & (np.arange(len(sample)) % 4 == 0)  # sets the probabilities
    learning = fresh & ~held
    pairs_learnt = pairs[:, learning[pairs[0]]]
    in_toxic = np.bincount(pairs_learnt[1], toxic[pairs_learnt[0]], len(words))
    in_clean = np.bincount(pairs_learnt[1], ~toxic[pairs_learnt[0]], len(words))

    def draw(found: np.ndarray, most: int) -> np.ndarray:
        return found if len(found) <= most else np.sort(rng.choice(found, most, replace=False))

    clean = draw(np.flatnonzero(in_clean > 0), words_per_side)
    # words of toxic texts alone, frequent ones first: a toxic stem recurs, a chance word does not
    suspects = np.flatnonzero((in_toxic > 0) & (in_clean == 0))
    suspects = suspects[np.argsort(-in_toxic[suspects], kind="stable")][:words_per_side]
    chosen = np.unique(np.concatenate([suspects[:landmarks // 2], draw(clean, landmarks - landmarks // 2)]))
    known, of_landmarks = spectra([words[i] for i in chosen])
    place = np.full(CLASSES**3, -1)
    place[known] = np.arange(len(known))
    values, vectors = np.linalg.eigh(of_landmarks @ of_landmarks.T)
    sound = values > 1e-6 * values[-1]
    whiten = vectors[:, sound] / np.sqrt(values[sound])
    basis = np.ascontiguousarray((whiten.T @ of_landmarks).T.astype(np.float32))  # one row a triple

    def features(which: np.ndarray) -> np.ndarray:
        out = np.zeros((len(which), basis.shape[1]))
        for rows, letters in word_classes([words[i] for i in which]):
            for at in range(0, len(rows), 500):
                part = letters[at:at + 500]
                for codes, weight in triples(part):
                    row, column = np.nonzero(place[codes] >= 0)
                    if len(row):
                        starts = np.flatnonzero(np.diff(row, prepend=-1))
                        gathered = np.add.reduceat(basis[place[codes[row, column]]], starts, axis=0)
                        out[rows[at + row[starts]]] += weight * gathered
                out[rows[at:at + 500]] /= scaled_lengths(part)[:, None]
        return out

    against = features(clean)
    bags = pairs_learnt[:, toxic[pairs_learnt[0]] & (in_clean[pairs_learnt[1]] == 0)]
    recurring = suspects[in_toxic[suspects] >= 3]
    for_toxic, importance = suspects, in_toxic[suspects] ** 2
    for _ in range(rounds):
        inputs = np.vstack([against, features(for_toxic)])
        signs = np.repeat([-1.0, 1.0], [len(clean), len(for_toxic)])
        costs = cost * np.concatenate([np.full(len(clean), 1 / len(clean)), importance / importance.sum()])
        direction, bias = _fit_linear(inputs, signs, costs)
        weights = np.zeros(CLASSES**3)
        weights[known] = basis @ direction
        scores = kernel_sums(words, weights) + bias
        # words of clean texts that still look toxic are learned from as well
        hard = np.flatnonzero(in_clean > 0)
        hard = np.setdiff1d(hard[np.argsort(-scores[hard], kind="stable")[:words_per_side // 4]], clean)
        clean, against = np.concatenate([clean, hard]), np.vstack([against, features(hard)])
        # the most toxic word of each toxic text, among those that clean texts lack
        order = np.lexsort((-scores[bags[1]], bags[0]))
        worst = bags[1][order][np.flatnonzero(np.diff(bags[0][order], prepend=-1))]
        for_toxic = np.union1d(worst, recurring)
        importance = np.sqrt(in_toxic[for_toxic])
    model = ToxicWords(weights, float(bias), SLOPE, CUT_CHANCE)
    worst = largest(scores[numbers], ends, otherwise=-2.0)
    if toxic[held].any():
        model.offset = CUT_CHANCE - model.slope * _best_cut(worst[held], toxic[held])
    return model


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    id_col: str = "doc_id",
    text_col: str = "text",
    per_label: int = 2000,
    max_chars: int = 20_000,
    name: str = "toxicity",
) -> DataFrame:
    """The kept columns and, under the given name, toxicity (0 to 1, higher: likelier toxic) of every whole text.

    labels (id, label 0 or 1) says what is learned: up to per_label texts of
    each label, of at most max_chars characters.  Only the text is used to
    score.  Null and empty texts get the score of a text without toxic words,
    and repeated rows get equal scores.
    """
    model = fit_toxic_words(labelled_sample(docs, labels, id_col, text_col, per_label, max_chars))
    return map_texts(docs, text_col, keep, [StructField(name, DoubleType())],
                     lambda texts: [pa.array(model.score(spaced_out(texts)))])
