"""Sets of word shingles of whole texts, hashed for whole batches at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

WORDS = 5
#: Texts are taken together up to so many bytes and rows (their number must fit ROW_BITS).
SLICE_BYTES = 2_000_000
ROW_BITS = 10
HASH_BITS = np.uint64(64 - ROW_BITS)
#: Longer words are hashed one by one.
SHORT_WORD = 64

#: Words of 64 bits in the shortest parity sketches.
LEAST_WORDS = 16

SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly (the finishing steps of splitmix64)."""
    values = values + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2**64)
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def slices(batch: pa.RecordBatch, text_column: int = 1) -> Iterator[pa.RecordBatch]:
    """Consecutive rows with about SLICE_BYTES of text together; one row is never divided."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES)))
        end = min(end, start + (1 << ROW_BITS) - 1, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row and the hash of every word: runs without white space, A to Z in lower case."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    first, last = int(offsets[0]), int(offsets[-1])
    if first == last:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[first:last]
    offsets = offsets - first
    inside = ~SPACE[data]
    border = np.ones(len(data) + 1, bool)  # where a word could begin or end
    border[1:-1] = ~inside[:-1] | ~inside[1:]
    border[offsets] = True
    starts = np.flatnonzero(inside & border[:-1])
    ends = np.flatnonzero(inside & border[1:]) + 1
    lengths = ends - starts
    hashes = mix(lengths.astype(np.uint64))
    active = np.flatnonzero(lengths <= SHORT_WORD)
    for place in range(int(lengths[active].max()) if len(active) else 0):
        active = active[lengths[active] > place]
        hashes[active] = (hashes[active] ^ LOWER[data[starts[active] + place]]) * np.uint64(0x9FB21C651E98DF25)
        hashes[active] ^= hashes[active] >> np.uint64(29)
    for word in np.flatnonzero(lengths > SHORT_WORD):
        hashes[word] = xxhash.xxh64_intdigest(data[starts[word]:ends[word]].tobytes().lower())
    return np.searchsorted(offsets, starts, side="right") - 1, hashes


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle, in that order, and each row's number of shingles.

    A text with fewer than five words has one shingle of all its words; one
    without words has none.
    """
    rows, words = _words(texts)
    counts = np.bincount(rows, minlength=len(texts))
    powers = [np.uint64(pow(0xD6E8FEB86659FD93, k + 1, 2**64)) for k in range(WORDS)]
    found_rows, found = [], []
    if len(words) >= WORDS:
        last = len(words) - WORDS + 1
        whole = np.flatnonzero(rows[:last] == rows[WORDS - 1:])
        found_rows.append(rows[whole])
        found.append(sum(words[whole + k] * powers[k] for k in range(WORDS)))
    firsts = np.cumsum(counts) - counts
    for size in range(1, WORDS):
        short = np.flatnonzero(counts == size)
        found_rows.append(short)
        found.append(sum((words[firsts[short] + k] * powers[k] for k in range(size)), np.full(len(short), size, np.uint64)))
    keys = np.concatenate(found_rows).astype(np.uint64) << HASH_BITS | mix(np.concatenate(found)) >> np.uint64(ROW_BITS)
    keys.sort()
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    rows = (keys >> HASH_BITS).astype(np.int64)
    return rows, keys & np.uint64((1 << int(HASH_BITS)) - 1), np.bincount(rows, minlength=len(texts))


def set_ids(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One number for each row's set: equal for equal sets, 0 for an empty one."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(hashes, 1), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return np.where(counts > 0, mix(total[ends] - total[ends - counts] + counts.astype(np.uint64), 2), np.uint64(0))


def parity_sketches(rows: np.ndarray, hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bit sketches of each row's set as 64-bit words, and where each sketch begins.

    Every shingle flips one bit, so two sketches differ in at most as many bits
    as the sets have shingles that are not in both.  A sketch has a power of two
    of words, LEAST_WORDS or more, and at least four bits for each shingle, so
    that few flips cancel out.  Halves of a longer one, taken by exclusive or,
    are the set's sketch of half the length.
    """
    sizes = LEAST_WORDS << np.ceil(np.log2(np.maximum(counts * 4 / (64 * LEAST_WORDS), 1))).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    spread = mix(hashes, 7)
    word = (spread >> np.uint64(6)).astype(np.int64) & (sizes[rows] - 1)
    flips = np.bincount((starts[rows] + word) * 64 + (spread & np.uint64(63)).astype(np.int64), minlength=64 * int(starts[-1]))
    return np.packbits((flips & 1).astype(np.uint8), bitorder="little").view(np.int64), starts
