"""Token counts of whole texts.

Only lengths leave the tasks. Arrow batches are cut anew so that each holds about the
same number of bytes, and long texts are encoded in parts that end at places where the
vocabulary's own pattern splits, so no text needs its full list of ids at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricetide.llm.encoders import encoder, read_vocabulary, safe_parts

BATCH_BYTES = 8 << 20
PART_CHARS = 1 << 18


def even_batches(batches: Iterator[pa.RecordBatch], column: str, limit: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, in batches of at most ``limit`` bytes (or list items) of ``column``, or one row."""
    for batch in batches:
        values = batch[column]
        sizes = pc.fill_null(values.value_lengths() if pa.types.is_list(values.type) else pc.binary_length(values), 0).to_pylist()
        first = held = 0
        for i, size in enumerate(sizes):
            if held + size > limit and i > first:
                yield batch.slice(first, i - first)
                first, held = i, 0
            held += size
        if first < len(sizes):
            yield batch.slice(first)


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, UTF-8 bytes, tokens, and whether the tokens exceed ``limit``.

    Null and empty texts have no bytes and no tokens. Repeated rows are counted each.
    Special strings inside a text are treated as the vocabulary's library does by
    default; begin, end and padding tokens are never added.
    """
    vocabulary = read_vocabulary(vocabulary_file)
    # Only byte-level patterns are known to split before white space.
    part_chars = PART_CHARS if vocabulary[0] == ".json" and b'"ByteLevel"' in vocabulary[1] else None

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary)
        for batch in even_batches(batches, "text"):
            tokens = [sum(len(encode(part)) for part in (safe_parts(text, part_chars) if part_chars else [text])) if text else 0 for text in batch["text"].to_pylist()]
            sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).cast(pa.int64())
            yield pa.record_batch([batch["id"], sizes, pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens])], names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    schema = T.StructType([T.StructField(id_column, docs.schema[id_column].dataType), T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()), T.StructField("over_limit", T.BooleanType())])
    return texts.mapInArrow(counted, schema)
