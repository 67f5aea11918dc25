"""Words, word hashes and word windows of whole Arrow batches, without per-word Python.

A word is a longest run of characters other than space and the ASCII controls 9 to 13.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BATCH_CHARS = 4_000_000


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can serve as a bucket number."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``BATCH_CHARS`` bytes of text each.

    This bounds the memory of the arrays made from a run; a longer single text is a run of its own.
    """
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes.astype(np.int64)) // BATCH_CHARS
    starts = np.flatnonzero(np.diff(runs, prepend=-1)) if len(runs) else np.array([], int)
    for start, end in zip(starts, [*starts[1:], len(runs)]):
        yield batch.slice(start, end - start)


class Words:
    """The words of many texts: ``index`` points into ``distinct``; ``offsets`` delimit the texts."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts, "")
        if lower:
            texts = pc.ascii_lower(texts)
        lists = pc.ascii_split_whitespace(texts)
        flat = lists.flatten().dictionary_encode()
        self.distinct: pa.Array = flat.dictionary
        index = flat.indices.to_numpy(zero_copy_only=False)
        owner = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
        empty = pc.index(self.distinct, "").as_py()
        if empty >= 0:
            keep = index != empty
            index, owner = index[keep], owner[keep]
        self.index = index
        self.counts = np.bincount(owner, minlength=len(texts)).astype(np.int64)
        self.offsets = np.concatenate([[0], np.cumsum(self.counts)])

    def hashes(self) -> np.ndarray:
        """One 64-bit hash per word, the same in every process."""
        if not len(self.distinct):
            return np.zeros(0, np.uint64)
        values = self.distinct.to_numpy(zero_copy_only=False)
        return pd.util.hash_array(values, categorize=False)[self.index]

    def owners(self) -> np.ndarray:
        """The text number of every word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive values, also of runs that cross from text to text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for shift in range(1, size):
        total *= MULTIPLIER
        total += hashes[shift:shift + n]
    return mix(total)


def window_starts(counts: np.ndarray, size: int) -> np.ndarray:
    """Positions in the joined word array at which a whole window of one text starts."""
    total = int(counts.sum())
    left = np.repeat(np.cumsum(counts), counts) - np.arange(total)
    return np.flatnonzero(left >= size)
