"""Nearest neighbours by inner product from one-bit codes.

Vectors are scaled to unit length and turned by one random rotation; the signs of the
turned components are a vector's code, one bit for each dimension. With the vector's
length and a correction scalar (how well its code points along it), packed bits give an
unbiased estimate of any inner product and a bound of its error. Only vectors whose upper
bound reaches the best lower bounds are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricetide.llm.storage import stored

INDEX_BLOCK = 16_384
QUERY_BLOCK = 1_024
# Width of the error bound in standard deviations of the estimate.
CONFIDENCE = 3.0

_BLOCK = "dims int, rows long, ids binary, codes binary, lengths binary, fits binary, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, all components finite, not all zero."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.coalesce(vector.isNotNull() & ~odd & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(dims: int) -> np.ndarray:
    """The random orthogonal matrix for ``dims`` dimensions; the same in every process."""
    q, r = np.linalg.qr(np.random.default_rng(dims).standard_normal((dims, dims)))
    return q * np.sign(np.diag(r))


def encode_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed codes, lengths, and each code's inner product with its unit vector."""
    lengths = np.linalg.norm(vectors, axis=1)
    turned = (vectors / lengths[:, None]) @ rotation(vectors.shape[1])
    return np.packbits(turned > 0, axis=1), lengths, np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


def estimate(query: np.ndarray, codes: np.ndarray, lengths: np.ndarray, fits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of ``query`` with the coded vectors, and the bound of each one's error.

    Each byte of a code looks up the sum of its eight signed components of the query.
    """
    dims = len(query)
    turned = np.zeros(codes.shape[1] * 8)
    turned[:dims] = query @ rotation_of(dims)
    signs = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) * 2.0 - 1
    table = signs @ turned.reshape(-1, 8).T
    sums = table[codes[:, 0], 0]
    for k in range(1, codes.shape[1]):
        sums = sums + table[codes[:, k], k]
    spread = np.sqrt(np.maximum(0, 1 - fits**2) / max(1, dims - 1)) / fits
    return lengths * sums / (np.sqrt(dims) * fits), CONFIDENCE * np.linalg.norm(query) * lengths * spread + 1e-9


_ROTATIONS: dict[int, np.ndarray] = {}


def rotation_of(dims: int) -> np.ndarray:
    if dims not in _ROTATIONS:
        _ROTATIONS[dims] = rotation(dims)
    return _ROTATIONS[dims]


def _blocks(size: int):
    """Rows of (id, vector) -> packed blocks of at most ``size`` vectors of one length."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

        def packed(dims: int) -> pa.RecordBatch:
            parts = held.pop(dims)
            ids, vectors = np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])
            arrays = [ids, *encode_vectors(vectors), vectors]
            values = [pa.array([x], t) for x, t in ((dims, pa.int32()), (len(ids), pa.int64()))]
            return pa.record_batch(values + [pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in arrays], names=["dims", "rows", "ids", "codes", "lengths", "fits", "vectors"])

        for batch in batches:
            widths = np.asarray(batch["vector"].value_lengths())
            for dims in np.unique(widths):
                mine = np.flatnonzero(widths == dims)
                vectors = batch["vector"].take(pa.array(mine)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(mine), dims)
                ids = batch["id"].to_numpy()[mine]
                for a in range(0, len(mine), size):
                    held.setdefault(int(dims), []).append((ids[a : a + size], vectors[a : a + size]))
                    if sum(len(p[0]) for p in held[int(dims)]) >= size:
                        yield packed(int(dims))
        for dims in list(held):
            yield packed(dims)

    return build


def _stored_blocks(vectors: DataFrame, size: int, name: str) -> DataFrame:
    count = vectors.count()
    blocks = stored(vectors.repartition(max(1, -(-count // size))).mapInArrow(_blocks(size), _BLOCK), "neighbours")
    # One row for each block: numbering them in one task stays small.
    numbers = blocks.select("ids").withColumn("ids", F.xxhash64("ids")).withColumn(name, F.row_number().over(Window.orderBy("ids")) - 1)
    return blocks.withColumn("key", F.xxhash64("ids")).join(numbers.withColumnRenamed("ids", "key"), "key").drop("key")


def _unpack(block: pa.Table) -> tuple[np.ndarray, ...]:
    row = block.to_pylist()[0]
    n, dims = row["rows"], row["dims"]
    return (
        np.frombuffer(row["ids"], np.int64), np.frombuffer(row["codes"], np.uint8).reshape(n, -1), np.frombuffer(row["lengths"]),
        np.frombuffer(row["fits"]), np.frombuffer(row["vectors"]).reshape(n, dims),
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query its ``k`` nearest rows of ``vectors`` other than itself: ``query_id``, ``rank`` from 1, the row's id
    and ``score``, the exact inner product of the original vectors in double precision.

    Ties go to the smaller id; a query with fewer candidates gets them all. Vectors that
    are null, zero or hold null or non-finite components take no part, nor do null ids;
    of rows that repeat an id the one with the greatest vector counts;
    vectors are only compared with those of their own length. Each pair of a query block
    and an index block is one small task, whose best ``k`` per query go on.
    """
    def each_once(rows: DataFrame) -> DataFrame:
        known = rows.select(rows[id_column].cast("long").alias("id"), rows[vector_column].alias("vector")).where(F.col("id").isNotNull() & usable(F.col("vector")))
        return known.groupBy("id").agg(F.max("vector").alias("vector"))

    base, asked = each_once(vectors), each_once(queries)
    index, search = _stored_blocks(base, INDEX_BLOCK, "i"), _stored_blocks(asked, QUERY_BLOCK, "q")
    n_index, n_search = index.count(), search.count()
    index = index.withColumn("q", F.explode(F.sequence(F.lit(0), F.lit(max(0, n_search - 1)))))
    search = search.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(max(0, n_index - 1)))))

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[int, np.ndarray, np.ndarray]] = []
        if left.num_rows and right.num_rows and left["dims"][0] == right["dims"][0]:
            ids, codes, lengths, fits, originals = _unpack(left)
            asked_ids, *_, asked_vectors = _unpack(right)
            for own, query in zip(asked_ids, asked_vectors, strict=True):
                middle, error = estimate(query, codes, lengths, fits)
                middle = np.where(ids == own, -np.inf, middle)
                floor = np.partition(middle - error, -k)[-k] if len(ids) > k else -np.inf
                near = np.flatnonzero((middle + error >= floor) & (ids != own))
                # A row's sum does not depend on its place, so equal vectors have equal scores.
                scores = (originals[near] * query).sum(axis=1)
                best = np.lexsort((ids[near], -scores))[:k]
                found.append((own, ids[near][best], scores[best]))
        return pa.table({
            "query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)),
            id_column: pa.array(np.concatenate([f[1] for f in found]) if found else np.zeros(0, np.int64)),
            "score": pa.array(np.concatenate([f[2] for f in found]) if found else np.zeros(0)),
        })

    pairs = index.groupBy("i", "q").cogroup(search.groupBy("i", "q")).applyInArrow(compare, f"query_id long, `{id_column}` long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.col(id_column))
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", id_column, "score")
