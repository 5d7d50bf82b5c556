"""Removing lines that repeat, word for word or nearly, anywhere in a corpus.

A line's shingles are all its runs of five characters, so scripts without spaces count like
others. The least and greatest of their hashes under many permutations form bands; lines that
share a band and have close sketches are compared on their full shingle sets, similar ones are
joined to components over any number of steps, and of each component only the first line stays.

Shingles are cut and hashed in numpy, whole batches of lines at once. Spark does the rest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricetide.llm.membership import only_in, with_possible
from pricetide.llm.near_sets import sketched_groups
from pricetide.llm.storage import stored
from pricetide.llm.textarrays import CHUNK_BYTES, mixed, row_groups, utf8_arrays

BANDS, BAND_ROWS = 8, 4
SKETCH_WORDS = 8
SIMILAR_PERCENT = 80
# Shorter lines repeat by chance and are left alone.
LEAST_CHARS = 16
SHINGLE_CHARS = 5
# Bytes of lines that are hashed at once, few enough to stay in a core's cache.
_PART_BYTES = 1 << 17
# A shingle's hash has this many bits; those above hold the number of its line.
_HASH_BITS = 44
_ODD = np.random.default_rng(SHINGLE_CHARS).integers(1 << 63, size=SHINGLE_CHARS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _characters(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A number for each character of UTF-8 bytes, and where the texts that begin at ``starts`` begin among them."""
    if not len(data) or data.max() < 128:
        return data.astype(np.uint64), starts
    first = np.flatnonzero((data & 0xC0) != 0x80)
    codes, length = data[first].astype(np.uint64), np.diff(np.append(first, len(data)))
    for k in range(1, 4):
        longer = np.flatnonzero(length > k)
        codes[longer] = (codes[longer] << np.uint64(8)) | data[first[longer] + k]
    return codes, np.searchsorted(first, starts)


def _hashes(codes: np.ndarray) -> np.ndarray:
    """A hash of _HASH_BITS bits for every run of SHINGLE_CHARS characters."""
    runs = max(0, len(codes) - SHINGLE_CHARS + 1)
    out = codes[:runs] * _ODD[0]
    for k in range(1, SHINGLE_CHARS):
        out += codes[k : k + runs] * _ODD[k]
    out ^= out >> np.uint64(32)
    return (out * _ODD[-1]) >> np.uint64(64 - _HASH_BITS)


def _pieces(data: np.ndarray) -> Iterator[np.ndarray]:
    """One very long line in pieces that share so many characters that every run lies whole in one of them."""
    start = 0
    while start < len(data):
        ahead = data[start + CHUNK_BYTES : start + CHUNK_BYTES + 8 * SHINGLE_CHARS]
        leads = np.flatnonzero((ahead & 0xC0) != 0x80)
        if len(leads) < SHINGLE_CHARS:
            yield data[start:]
            return
        yield data[start : start + CHUNK_BYTES + leads[SHINGLE_CHARS - 1]]
        start += CHUNK_BYTES + leads[0]


def _shingles(lines: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    """Ranges of rows with their distinct shingles in order: the row (from the range's start) above _HASH_BITS, the hash below."""
    data, offsets = utf8_arrays(lines)
    for first, last in row_groups(offsets, _PART_BYTES):
        part = data[offsets[first] : offsets[last]]
        if len(part) > CHUNK_BYTES:
            yield first, last, np.unique(np.concatenate([np.unique(_hashes(_characters(piece, np.zeros(1, np.int64))[0])) for piece in _pieces(part)]))
            continue
        codes, starts = _characters(part, offsets[first : last + 1] - offsets[first])
        row = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(starts))[: max(0, len(codes) - SHINGLE_CHARS + 1)]
        whole = np.ones(len(row) + SHINGLE_CHARS, bool)
        for k in range(1, SHINGLE_CHARS):  # runs that would go on into the next line
            whole[np.maximum(starts[1:] - k, 0)] = False
        found = ((row << np.uint64(_HASH_BITS)) | _hashes(codes))[whole[: len(row)]]
        found.sort()
        yield first, last, found[np.append(True, found[1:] != found[:-1])] if len(found) else found


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``place``, ``line`` and its hash ``key`` for each line that is long enough."""
    lines = docs.select(docs[id_column].alias("id"), F.posexplode(F.split(docs[text_column], "\n", -1)).alias("place", "line"))
    return lines.where(F.col("id").isNotNull() & (F.char_length(F.trim("line")) >= LEAST_CHARS)).withColumn("key", F.xxhash64("line"))


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``key``, bands, number of distinct shingles and sketch of each distinct line of a batch."""
    draw = np.random.default_rng(BANDS)
    odd = draw.integers(1 << 31, size=(BANDS * BAND_ROWS // 2, 2), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    for batch in batches:
        batch = batch.take(pa.array(np.unique(batch["key"].to_numpy(), return_index=True)[1]))
        size, bands = np.zeros(len(batch), np.int32), np.zeros((BANDS, len(batch)), np.uint64)
        sketches = np.zeros((len(batch), SKETCH_WORDS), np.int64)
        for first, last, found in _shingles(batch["line"]):
            row = (found >> np.uint64(_HASH_BITS)).astype(np.int64)
            starts = np.searchsorted(row, np.arange(last - first))
            size[first:last] = np.diff(np.append(starts, len(found)))
            # The least and the greatest value under a permutation are two signature rows for one hash.
            ends, low = [], found.astype(np.uint32)
            for one, two in odd:
                order = low * one
                order ^= order >> np.uint32(15)
                order *= two
                ends += [np.minimum.reduceat(order, starts), np.maximum.reduceat(order, starts)]
            for band in range(BANDS):  # takes values of different permutations
                key = np.full(last - first, np.uint64(band + 1))
                for value in ends[band::BANDS]:
                    key = mixed(key ^ value)
                bands[band, first:last] = key
            bits = 64 * SKETCH_WORDS
            place = row * bits + ((found >> np.uint64(_HASH_BITS - 20)).astype(np.int64) & (bits - 1))
            odd_ones = (np.bincount(place, minlength=(last - first) * bits) & 1).astype(np.uint8)
            sketches[first:last] = np.packbits(odd_ones).view(np.int64).reshape(last - first, SKETCH_WORDS)
        columns = [*bands.view(np.int64), size, *np.ascontiguousarray(sketches.T)]
        yield pa.record_batch([batch["key"], *map(pa.array, columns)], names=["key", *(f"b{b}" for b in range(BANDS)), "size", *(f"s{k}" for k in range(SKETCH_WORDS))])


def _signatures(lines: DataFrame) -> DataFrame:
    """``key``, its bands and ``about`` (its number of shingles twice, and a sketch of them) for each distinct line.

    ``lines`` has ``key`` and ``line``, of SHINGLE_CHARS characters at least.
    """
    bands, words = [f"b{b}" for b in range(BANDS)], [f"s{k}" for k in range(SKETCH_WORDS)]
    schema = ", ".join(["key long", *(f"{b} long" for b in bands), "size int", *(f"{s} long" for s in words)])
    signed = lines.select("key", "line").mapInArrow(_signed, schema).dropDuplicates(["key"])
    return signed.select("key", *bands, F.struct(F.col("size").alias("least"), F.col("size").alias("most"), *words).alias("about"))


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs (a, b) whose lines ``left`` and ``right`` have SIMILAR_PERCENT of all their distinct shingles in common."""
    for batch in batches:
        for start in range(0, len(batch), 256):  # few sets are held at once
            some = batch.slice(start, 256)
            common, sizes = np.zeros(len(some), np.int64), np.zeros(len(some), np.int64)
            sets = [_by_row(some[side]) for side in ("left", "right")]
            for row, (mine, other) in enumerate(zip(*sets, strict=True)):
                common[row] = len(np.intersect1d(mine, other, assume_unique=True))
                sizes[row] = len(mine) + len(other)
            yield some.select(["a", "b"]).filter(pa.array(100 * common >= SIMILAR_PERCENT * (sizes - common)))


def _by_row(lines: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each line."""
    out, mask = [], np.uint64((1 << _HASH_BITS) - 1)
    for first, last, found in _shingles(lines):
        edges = np.searchsorted(found >> np.uint64(_HASH_BITS), np.arange(last - first + 1, dtype=np.uint64))
        out += [found[edges[i] : edges[i + 1]] & mask for i in range(last - first)]
    return out


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``places`` (from 0) of the lines that repeat an earlier one, by ascending id and place."""
    lines = _lines(docs, id_column, text_column)
    seen = stored(lines.select("key", "id", "place"), "lines")
    firsts = stored(seen.groupBy("key").agg(F.min(F.struct("id", "place")).alias("first"), F.count(F.lit(1)).alias("n")), "lines")
    signatures = stored(_signatures(lines), "lines")
    bands = signatures.select(F.col("key").alias("id"), F.explode(F.array(*(f"b{b}" for b in range(BANDS)))).alias("bucket"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        close = stored(pairs, "pairs")
        wanted = only_in(lines.select("key", "line"), "key", close.select(F.explode(F.array("a", "b")).alias("id")).distinct())
        texts = wanted.groupBy("key").agg(F.min("line").alias("line"))
        both = close.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
        return both.select("a", "b", "left", "right").mapInArrow(_similar, "a long, b long")

    groups = sketched_groups(bands, signatures.select(F.col("key").alias("id"), "about"), confirmed, SIMILAR_PERCENT).withColumnRenamed("id", "key")
    near = firsts.join(groups, "key")
    near = near.join(near.groupBy("component").agg(F.min("first").alias("keeper")), "component").select("key", "keeper")
    exact = firsts.where("n > 1").join(groups, "key", "left_anti").select("key", F.col("first").alias("keeper"))
    dropped = seen.join(near.union(exact), "key").where(F.struct("id", "place") != F.col("keeper"))
    return dropped.groupBy("id").agg(F.collect_set("place").alias("places"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with each repeated line removed from ``text_column``, and ``lines_dropped``.

    Lines are similar from a Jaccard similarity of 0.8 of their shingle sets. Of a group
    the line of the smallest id, then the first in its text, stays. Lines under 16
    characters, null texts and documents with a null id stay as they are; a document
    that loses all its lines keeps an empty text. Rows that repeat an id are one document.
    """
    places = stored(repeated_lines(docs, id_column, text_column), "lines").select(F.col("id").alias("__id"), F.col("places").alias("__places"))
    marked = with_possible(docs.drop("lines_dropped"), id_column, places.select("__id"), "__touched")
    whole = marked.where("NOT __touched").drop("__touched").withColumn("lines_dropped", F.lit(0))
    touched = marked.where("__touched").drop("__touched")
    touched = touched.join(places, touched[id_column] == places["__id"], "left")
    rest = F.filter(F.split(text_column, "\n", -1), lambda _, i: ~F.array_contains("__places", i))
    text = F.when(F.col("__places").isNull(), F.col(text_column)).otherwise(F.array_join(rest, "\n"))
    return whole.unionByName(touched.withColumn(text_column, text).withColumn("lines_dropped", F.coalesce(F.size("__places"), F.lit(0))).drop("__id", "__places"))
