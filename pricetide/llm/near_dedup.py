"""Near-duplicate documents by min-max hashing of word shingles.

Each permutation of a document's shingle hashes gives two signature values, its minimum
and its maximum, so half as many permutations fill the bands. Documents that share a band
are compared on their full shingle sets before they count as linked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.membership import only_in
from pricetide.llm.near_sets import similar_groups
from pricetide.llm.storage import stored
from pricetide.llm.textarrays import CHUNK_BYTES, mixed, row_groups, utf8_arrays

BANDS, BAND_ROWS = 16, 5
_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += 32
_GAP = np.zeros(256, bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True
_POWERS: list[np.ndarray] = []


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number modulo 2**64, and their inverses."""
    if not _POWERS or len(_POWERS[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        _POWERS[:] = [np.concatenate([[np.uint64(1)], np.multiply.accumulate(np.full(size - 1, base, np.uint64))]) for base in (_BASE, pow(_BASE, -1, 1 << 64))]
    return _POWERS[0], _POWERS[1]


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of the texts that begin at ``starts`` (the last entry is the end), and each text's first word.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    """
    gap = _GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    before = np.concatenate([[True], gap])[: len(data)] | edge[:-1]
    after = np.concatenate([gap[1:], [True]])[: len(data)] | edge[1:]
    first, last = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    powers, inverses = _powers(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum((_LOWER[data] + np.uint64(1)) * powers[: len(data)])])
    return mixed((sums[last] - sums[first]) * inverses[first] + (last - first).astype(np.uint64)), np.searchsorted(first, starts)


def _long_text_words(data: np.ndarray) -> np.ndarray:
    """The word hashes of one text of any length, taken in parts that end between words."""
    parts, start = [], 0
    while start < len(data):
        end = min(len(data), start + CHUNK_BYTES)
        while end < len(data):
            gaps = np.flatnonzero(_GAP[data[end : end + CHUNK_BYTES]])
            end += int(gaps[0]) if len(gaps) else min(CHUNK_BYTES, len(data) - end)
            if len(gaps):
                break
        parts.append(word_hashes(data[start:end], np.array([0, end - start]))[0])
        start = end
    return np.concatenate(parts) if parts else np.zeros(0, np.uint64)


def distinct_shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes of ``size`` words in a row; all words as one if there are fewer."""
    if not len(words):
        return words
    width = min(size, len(words))
    out = np.full(len(words) - width + 1, np.uint64(width))
    for k in range(width):
        out = (out ^ words[k : k + len(out)]) * np.uint64(_BASE)
        out ^= out >> np.uint64(29)
    return np.unique(out)


def word_lists(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and the hashes of all words of each text, in order."""
    data, offsets = utf8_arrays(column)
    for first, last in row_groups(offsets):
        part = data[offsets[first] : offsets[last]]
        if len(part) > CHUNK_BYTES:
            yield first, _long_text_words(part)
            continue
        words, starts = word_hashes(part, offsets[first : last + 1] - offsets[first])
        for row in range(first, last):
            yield row, words[starts[row - first] : starts[row - first + 1]]


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct shingle hashes of each text."""
    for row, words in word_lists(column):
        yield row, distinct_shingles(words, size)


def _bands(sets: list[np.ndarray]) -> np.ndarray:
    """A row of band hashes for each non-empty set."""
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]]).astype(np.int64)
    items = np.concatenate(sets)
    draw = np.random.default_rng(BANDS)
    values = []
    for _ in range(-(-BANDS * BAND_ROWS // 2)):
        order = items * np.uint64(int(draw.integers(1 << 62)) * 2 + 1)
        order ^= order >> np.uint64(32)
        order *= np.uint64(int(draw.integers(1 << 62)) * 2 + 1)
        values += [np.minimum.reduceat(order, starts), np.maximum.reduceat(order, starts)]
    out = np.zeros((len(sets), BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(sets), np.uint64(band + 1))
        for value in values[band::BANDS][:BAND_ROWS]:
            key = mixed(key ^ value)
        out[:, band] = key
    return out


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Id, set size, a 128-bit digest of the set in two longs, and its bands."""
    for batch in batches:
        n = len(batch)
        sizes, digests, bands = np.zeros(n, np.int64), np.zeros((n, 2), np.uint64), np.zeros((n, BANDS), np.uint64)
        rows, sets, held = [], [], 0
        for row, own in shingle_sets(batch["text"], size):
            if len(own):
                sizes[row] = len(own)
                digests[row] = mixed(own).sum(dtype=np.uint64), mixed(own ^ np.uint64(_BASE)).sum(dtype=np.uint64)
                rows.append(row)
                sets.append(own)
                held += len(own)
            if held > CHUNK_BYTES // 4:
                bands[rows] = _bands(sets)
                rows, sets, held = [], [], 0
        if sets:
            bands[rows] = _bands(sets)
        columns = [np.ascontiguousarray(digests[:, k]).view(np.int64) for k in range(2)]
        flat = pa.array(bands.view(np.int64).ravel())
        yield pa.record_batch(
            [batch["id"], pa.array(sizes), *map(pa.array, columns), pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * BANDS), flat)],
            names=["id", "n", "left", "right", "bands"],
        )


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of ``shingle_words``-word shingles have at least
    ``percent`` percent of their union in common; ``component_id`` is the smallest id that
    links lead to over any number of steps, and only that document is ``kept``. A text
    with fewer words is one shingle. Texts without words, or null, are linked with
    nothing. Repeated rows of an id are linked like copies and share its result; a null
    id is kept only if its text has no copy with an id, and takes part in no other link.
    """
    texts = docs.select(docs[id_column].cast("long").alias("id"), docs[text_column].alias("text"))
    signed = stored(texts.mapInArrow(lambda batches: _signed(batches, shingle_words), "id long, n long, left long, right long, bands array<long>"), "signatures")
    # Equal sets are one class from here on, named by its smallest id.
    classes = signed.where("n > 0").groupBy("left", "right", "n").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies"))
    copied = stored(classes.where("copies > 1").select("left", "right", "n", "first"), "classes")
    named = stored(signed.join(copied, ["left", "right", "n"], "left").withColumn("first", F.coalesce("first", "id")).drop("left", "right"), "classes")
    buckets = named.where("n > 0 AND id = first").select("id", F.explode("bands").alias("bucket")).distinct()

    def sets_of(ids: DataFrame) -> DataFrame:
        def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sets = [own.view(np.int64) for _, own in shingle_sets(batch["text"], shingle_words)]
                yield pa.record_batch([batch["id"], pa.array(sets, pa.list_(pa.int64()))], names=["id", "items"])

        return only_in(texts, "id", ids).mapInArrow(build, "id long, items array<long>").dropDuplicates(["id"])

    groups = similar_groups(buckets, sets_of, percent).select(F.col("id").alias("first"), "component")
    found = named.join(groups, "first", "left").withColumn("component", F.coalesce("component", "first"))
    return found.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"), F.coalesce(F.col("id") == F.col("component"), F.col("component").isNull()).alias("kept"))
