"""Packing token ids into sequences of one length: concatenate, then cut.

The first pass encodes every document once, in the order of its partition, and stores
the ids with each document's place in its partition. Partition totals, one row each,
are summed up to global offsets. The second pass cuts each document where a sequence
ends; a document that crosses such a boundary gets one piece on either side.
Only the last sequence can be short, and no partition waits for another.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.llm.encoders import encoder, read_vocabulary
from pricetide.llm.storage import stored
from pricetide.llm.token_counts import even_batches


def encoded(docs: DataFrame, vocabulary_file: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id``, its ids with ``end_id`` behind them (``ids``, 2 or 4 little-endian bytes each),
    ``width``, their number (``tokens``), and the partition and place in it (``part``, ``before``)."""
    vocabulary = read_vocabulary(vocabulary_file)

    def encode_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, before = encoder(vocabulary), 0
        for batch in even_batches(batches, "text"):
            ids, widths, counts, starts = [], [], [], []
            for text in batch["text"].to_pylist():
                own = np.append(encode(text) if text else np.zeros(0, np.uint32), np.uint32(end_id))
                width = 2 if own.max() < 1 << 16 else 4
                ids.append(own.astype(f"<u{width}").tobytes())
                widths.append(width)
                counts.append(len(own))
                starts.append(before)
                before += len(own)
            yield pa.record_batch([batch["id"], batch["part"], pa.array(ids, pa.binary()), pa.array(widths, pa.int32()), pa.array(counts, pa.int64()), pa.array(starts, pa.int64())], names=["id", "part", "ids", "width", "tokens", "before"])

    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), F.spark_partition_id().alias("part"))
    schema = T.StructType([T.StructField("id", docs.schema[id_column].dataType), T.StructField("part", T.IntegerType()), T.StructField("ids", T.BinaryType()), T.StructField("width", T.IntegerType()), T.StructField("tokens", T.LongType()), T.StructField("before", T.LongType())])
    return texts.mapInArrow(encode_all, schema)


def pack(docs: DataFrame, vocabulary_file: str, length: int = 1024, end_id: int = 0, id_column: str = "doc_id", text_column: str = "text", with_ids: bool = True) -> DataFrame:
    """One row per piece: the document's id, ``start`` and ``length`` of the piece in it, ``ids_crc32`` (over unsigned
    little-endian 32-bit ids), ``doc_tokens``, and the piece's ``sequence_id`` and ``offset``; ``ids`` too ``with_ids``.

    Null and empty texts are a document of ``end_id`` alone. Repeated rows are packed
    each. An empty table gives no pieces.
    """
    ids = stored(encoded(docs, vocabulary_file, end_id, id_column, text_column), "packing")
    # One row per partition of the first pass; the window and the broadcast hold no more.
    totals = ids.groupBy("part").agg(F.sum("tokens").alias("total"))
    offsets = totals.select("part", (F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, 0)) - F.col("total")).alias("offset"))
    placed = ids.join(F.broadcast(offsets), "part").select("id", "ids", "width", (F.col("offset") + F.col("before")).alias("place"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in even_batches(batches, "ids"):
            rows, starts, lengths, sums, totals, sequences, places, kept = [], [], [], [], [], [], [], []
            for row, (own, width, place) in enumerate(zip(batch["ids"].to_pylist(), batch["width"].to_pylist(), batch["place"].to_pylist(), strict=True)):
                wide = np.frombuffer(own, f"<u{width}").astype("<u4")
                start = 0
                while start < len(wide):
                    sequence, offset = divmod(place + start, length)
                    piece = wide[start : start + length - offset]
                    rows.append(row)
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece))
                    totals.append(len(wide))
                    sequences.append(sequence)
                    places.append(offset)
                    if with_ids:
                        kept.append(piece.astype(np.int32))
                    start += len(piece)
            columns = [batch["id"].take(pa.array(rows, pa.int64())), *(pa.array(x, pa.int64()) for x in (starts, lengths, sums, totals, sequences, places))]
            yield pa.record_batch(columns + ([pa.array(kept, pa.list_(pa.int32()))] if with_ids else []), names=names)

    names = [id_column, "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"] + ["ids"] * with_ids
    fields = [T.StructField(id_column, docs.schema[id_column].dataType), *(T.StructField(n, T.LongType()) for n in names[1:7])]
    return placed.mapInArrow(cut, T.StructType(fields + ([T.StructField("ids", T.ArrayType(T.IntegerType()))] if with_ids else [])))
