"""Numbers and hashes of the words of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ODD = np.uint64(0x9E3779B97F4A7C15)
WHITE = ("\t", "\n", "\x0b", "\x0c", "\r")
TEXT_BYTES_AT_ONCE = 4_000_000


def in_small_parts(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = TEXT_BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The same rows in parts of about ``limit`` bytes of text, so memory doesn't grow with the length of texts."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype("i8"))
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(ends, (ends[begin - 1] if begin else 0) + limit, "right")))
            yield batch.slice(begin, end - begin)
            begin = end


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words (split at ASCII white space), the number of each word of all texts in them, and
    where each text begins in these (one entry more than there are texts)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    for char in WHITE:
        texts = pc.replace_substring(texts, char, " ")
    chunks = pc.split_pattern(texts, " ")
    numbered = chunks.flatten().dictionary_encode()
    which = numbered.indices.to_numpy()
    filled = pc.not_equal(numbered.dictionary, "").to_numpy(zero_copy_only=False)[which] if len(which) else np.zeros(0, bool)
    starts = chunks.offsets.to_numpy().astype("i8")
    return numbered.dictionary, which[filled], np.append(0, np.cumsum(filled))[starts - starts[0]]


def hashed_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all words (split at ASCII white space) and where each text begins in them.

    The second array has one entry more than there are texts. ``lower`` folds A-Z.
    """
    distinct, numbers, starts = numbered_words(pc.ascii_lower(texts) if lower else texts)
    hashes = pd.util.hash_array(distinct.to_numpy(zero_copy_only=False), categorize=False) if len(distinct) else np.zeros(0, "u8")
    return hashes[numbers], starts


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two hashes in order."""
    value = (left ^ (left >> np.uint64(31))) * ODD + right
    return (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """One hash for every ``length`` consecutive entries."""
    count = max(len(hashes) - length + 1, 0)
    value = np.full(count, length, "u8")
    for j in range(length):
        value = mixed(value, hashes[j:j + count])
    return value


def selected_grams(grams: np.ndarray, begins: np.ndarray, width: int) -> np.ndarray:
    """Positions of the smallest of every ``width`` consecutive grams starting at ``begins``."""
    if not len(begins):
        return begins
    best, at = grams[begins], begins.copy()
    for j in range(1, width):
        value = grams[begins + j]
        smaller = value < best
        best[smaller], at[smaller] = value[smaller], begins[smaller] + j
    return np.unique(at)
