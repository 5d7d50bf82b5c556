"""Hashed character n-grams of whole texts, counted or summed with weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

from pricetide.llm.textarrays import row_groups, segment_sums, utf8_arrays

# Characters of one text that are worked on at once.
PART_CHARS = 1 << 20


def _fold_table() -> np.ndarray:
    """Code point -> lower-case letter, or a space for anything that is no letter (first plane)."""
    table = np.full(0x10000, 0x20, np.uint32)
    for code in range(0x10000):
        char = chr(code)
        if char.isalpha():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


_FOLD: list[np.ndarray] = []


def letters_only(codes: np.ndarray) -> np.ndarray:
    """Code points in lower case with everything but letters as spaces."""
    if not _FOLD:
        _FOLD.append(_fold_table())
    return np.where(codes < 0x10000, _FOLD[0][np.minimum(codes, 0xFFFF)], codes)


def texts_as_codes(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Groups of whole texts: row numbers, code points, and where each text begins and the last ends."""
    data, offsets = utf8_arrays(column)
    for first, last in row_groups(offsets):
        low, high = offsets[first], offsets[last]
        part = data[low:high]
        codes = np.frombuffer(part.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        chars = np.concatenate([[0], np.cumsum((part & 0xC0) != 0x80)])
        yield np.arange(first, last), codes, chars[offsets[first : last + 1] - low]


def gram_parts(
    column: pa.Array, size: int, buckets: int, prepare: Callable[[np.ndarray], np.ndarray] | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Every ``size``-gram of every text as a bucket below ``buckets``, a power of two.

    Texts count with a space before and after them, so the shortest text has a gram.
    Yields (row numbers, buckets, first gram of each row, end of each row's grams); a
    long text comes in several parts, each with its share of the grams.
    """
    shift = np.uint32(32 - int(buckets).bit_length() + 1)
    for rows, codes, starts in texts_as_codes(column):
        codes = prepare(codes) if prepare else codes
        n = len(rows)
        padded = np.full(len(codes) + 2 * n, 0x20, np.uint32)
        padded[np.arange(len(codes)) + np.repeat(2 * np.arange(n) + 1, np.diff(starts))] = codes
        begins = starts[:-1] + 2 * np.arange(n)
        ends = starts[1:] + 2 * np.arange(n) + 2
        cuts = [(0, len(padded))] if n > 1 else [(i, min(i + PART_CHARS + size - 1, len(padded))) for i in range(0, max(1, len(padded) - size + 1), PART_CHARS)]
        for low, high in cuts:
            part = padded[low:high]
            count = max(0, len(part) - size + 1)
            mix = np.zeros(count, np.uint32)
            for k in range(size):
                mix = (mix ^ part[k : k + count]) * np.uint32(0x9E3779B1)
                mix ^= mix >> np.uint32(15)
            found = (mix * np.uint32(0x85EBCA77)) >> shift
            first = np.clip(begins - low, 0, count)
            yield rows, found, first, np.maximum(first, np.minimum(ends - low - size + 1, count))


def weighted_sums(column: pa.Array, weights: np.ndarray, size: int, prepare=None) -> tuple[np.ndarray, np.ndarray]:
    """For each text and each column of ``weights`` (buckets x columns), the sum over its grams; and its number of grams."""
    sums, totals = np.zeros((len(column), weights.shape[1])), np.zeros(len(column))
    for rows, found, first, end in gram_parts(column, size, weights.shape[0], prepare):
        for k in range(weights.shape[1]):
            sums[rows, k] += segment_sums(weights[:, k][found], first, end)
        totals[rows] += end - first
    return sums, totals
