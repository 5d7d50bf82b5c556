"""Which tokens of two vocabularies stand for the same stretch of text.

Both token lists of a text cover the same bytes. A place where a token of either list ends
is a shared cut. Each stretch is divided at a shared cut near its middle, found by bisecting
the ends of one list for those of the other, and both halves are divided further; a
stretch without a shared cut inside is a group, whose tokens are linked with each other. All
stretches of a batch of texts are divided at the same time.

How many documents link two ids is counted over the whole corpus and brought back to every
text, so rare links, which tend to be accidents, can be told from established ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.llm.encoders import encoder, read_vocabulary, token_bytes
from pricetide.llm.storage import stored
from pricetide.llm.textarrays import segment_sums
from pricetide.llm.token_counts import even_batches

# Bytes of text that are aligned together, and the links of one group from which equal ids are merged first.
BATCH_BYTES, LARGE_GROUP = 3 << 19, 1 << 16
# Bits of an id, and of a text's place in its batch, in the number that stands for a link.
ID_BITS = 21


def shared_groups(ends_a: np.ndarray, ends_b: np.ndarray, texts_a: np.ndarray, texts_b: np.ndarray) -> np.ndarray:
    """The groups in order: first token and end of each in ``a``, then in ``b``.

    ``ends_a`` and ``ends_b`` are the ascending byte offsets at which the tokens end;
    ``texts_a`` and ``texts_b`` hold the first token of each text, and the end of the last.
    """
    open_ = np.stack([texts_a[:-1], texts_a[1:], texts_b[:-1], texts_b[1:]])
    open_, groups = open_[:, open_[0] < open_[1]], []
    while open_.shape[1]:
        single = (open_[1] - open_[0] == 1) | (open_[3] - open_[2] == 1)
        groups.append(open_[:, single])
        a0, a1, b0, b1 = open_ = open_[:, ~single]
        cut_a, cut_b = np.zeros(len(a0), np.int64), np.zeros(len(a0), np.int64)
        # To the right of the middle first: from an end in one list to the next end in the other, until both are one.
        todo, at = np.arange(len(a0)), (a0 + a1) // 2 - 1
        while len(todo):
            beside = np.searchsorted(ends_b, ends_a[at])
            same = ends_b[beside] == ends_a[at]
            hit = same & (at < a1[todo] - 1)
            cut_a[todo[hit]], cut_b[todo[hit]] = at[hit] + 1, beside[hit] + 1
            todo, at = todo[~same], np.searchsorted(ends_a, ends_b[beside[~same]])
        todo = np.flatnonzero(cut_a == 0)
        at = (a0[todo] + a1[todo]) // 2 - 1
        while len(todo):
            beside = np.searchsorted(ends_b, ends_a[at], side="right") - 1
            there = beside >= b0[todo]
            todo, at, beside = todo[there], at[there], beside[there]
            same = ends_b[beside] == ends_a[at]
            cut_a[todo[same]], cut_b[todo[same]] = at[same] + 1, beside[same] + 1
            todo, at = todo[~same], np.searchsorted(ends_a, ends_b[beside[~same]], side="right") - 1
            there = at >= a0[todo]
            todo, at = todo[there], at[there]
        found = cut_a > 0
        groups.append(open_[:, ~found])
        a0, a1, b0, b1, cut_a, cut_b = (x[found] for x in (a0, a1, b0, b1, cut_a, cut_b))
        open_ = np.stack([np.stack([a0, cut_a]), np.stack([cut_a, a1]), np.stack([b0, cut_b]), np.stack([cut_b, b1])]).transpose(0, 2, 1).reshape(4, -1)
    every = np.concatenate([np.zeros((4, 0), np.int64), *groups], axis=1)
    return every[:, np.argsort(every[0])]


def _links(a: np.ndarray, b: np.ndarray, groups: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, pair of ids and times of each distinct link; ``text`` is that of each group."""
    a0, a1, b0, b1 = groups
    links = (a1 - a0) * (b1 - b0)
    small = links < LARGE_GROUP
    of, n = np.repeat(np.flatnonzero(small), links[small]), links[small]
    within = np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)
    i, j = np.divmod(within, (b1 - b0)[of])
    keys, times = np.unique(text[of] << 2 * ID_BITS | a[a0[of] + i] << ID_BITS | b[b0[of] + j], return_counts=True)
    for g in np.flatnonzero(~small):
        (own, n_own), (other, n_other) = np.unique(a[a0[g] : a1[g]], return_counts=True), np.unique(b[b0[g] : b1[g]], return_counts=True)
        more = (text[g] << 2 * ID_BITS | own[:, None] << ID_BITS | other).ravel()
        keys, places = np.unique(np.concatenate([keys, more]), return_inverse=True)
        times = np.bincount(places, np.concatenate([times, (n_own[:, None] * n_other).ravel()])).astype(np.int64)
    return keys >> 2 * ID_BITS, keys & (1 << 2 * ID_BITS) - 1, times


class Aligner:
    """Two vocabularies, their tokens' bytes, and how their ids are written."""

    def __init__(self, first: tuple[str, bytes], second: tuple[str, bytes]):
        self.encode = [encoder(v, plain=True) for v in (first, second)]
        # Files of pieces write the space before a text on their own.
        self.before = ["" if v[0] == ".model" else " " for v in (first, second)]
        self.bytes = [pa.array(token_bytes(v), pa.large_binary()) for v in (first, second)]
        self.sizes = [np.array([len(x) for x in values.to_pylist()], np.int64) for values in self.bytes]
        # Each id of the first vocabulary with a comma or a bar behind it, each of the second with a comma or a semicolon.
        n = [len(s) for s in self.sizes]
        self.written = pa.array([f"{i}{sign}" for k, signs in enumerate((",|", ",;")) for sign in signs for i in range(n[k])], pa.large_string())
        self.written_from = [(0, n[0]), (2 * n[0], 2 * n[0] + n[1])]

    def tokens(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids in both vocabularies; none where either does not give back the text with a space before it."""
        out = [], []
        for text in texts:
            found = [encode(before + text).astype(np.int64) if text else np.zeros(0, np.int64) for encode, before in zip(self.encode, self.before, strict=True)]
            whole = f" {text or ''}".encode("utf-8", "replace")
            if any(sizes[ids].sum() != len(whole) or _joined(values, ids) != whole for values, sizes, ids in zip(self.bytes, self.sizes, found, strict=True)):
                found = [np.zeros(0, np.int64)] * 2
            out[0].append(found[0])
            out[1].append(found[1])
        return out

    def align(self, texts: list[str | None]) -> dict:
        """Counts and the digest of the groups for each text, and its distinct links."""
        lists = self.tokens(texts)
        a, b = (np.concatenate([np.zeros(0, np.int64), *ids]) for ids in lists)
        n_a, n_b = (np.array([len(x) for x in ids], np.int64) for ids in lists)
        texts_a, texts_b = (np.concatenate([[0], np.cumsum(n)]) for n in (n_a, n_b))
        groups = shared_groups(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]), texts_a, texts_b)
        a0, a1, b0, b1 = groups
        text = np.searchsorted(texts_a, a0, side="right") - 1
        first = np.searchsorted(a0, texts_a)
        # A group's ids in the first vocabulary stand before those in the second.
        stream = np.zeros(len(a) + len(b), np.int64)
        stream[np.arange(len(a)) + np.repeat(b0, a1 - a0)] = a + self.written_from[0][0]
        stream[a1 + b0 - 1] = a[a1 - 1] + self.written_from[0][1]
        stream[np.arange(len(b)) + np.repeat(a1, b1 - b0)] = b + self.written_from[1][0]
        stream[a1 + b1 - 1] = b[b1 - 1] + self.written_from[1][1]
        written = self.written.take(pa.array(stream))
        ends, data = np.frombuffer(written.buffers()[1], np.int64), memoryview(written.buffers()[2] or b"")
        cuts = ends[texts_a + texts_b] if len(stream) else np.zeros(len(texts) + 1, np.int64)
        digests = [hashlib.sha256(data[x : y - 1]).hexdigest() if y > x else "" for x, y in zip(cuts[:-1], cuts[1:], strict=True)]
        of, pairs, times = _links(a, b, groups, text)
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": np.diff(first), "n_links": segment_sums((a1 - a0) * (b1 - b0), first[:-1], first[1:]).astype(np.int64),
            "groups_sha256": digests, "of": of, "pairs": pairs, "times": times,
        }


def _joined(values: pa.Array, ids: np.ndarray) -> bytes:
    data = values.take(pa.array(ids)).buffers()[2]
    return data.to_pybytes() if data is not None else b""


_ALIGNERS: dict[tuple[int, int], Aligner] = {}


def _aligner(first: tuple[str, bytes], second: tuple[str, bytes]) -> Aligner:
    """Built once in each worker process."""
    key = hash(first), hash(second)
    if key not in _ALIGNERS:
        _ALIGNERS[key] = Aligner(first, second)
    return _ALIGNERS[key]


COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def align_tokens(docs: DataFrame, first_file: str, second_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups_sha256``.

    ``n_a`` and ``n_b`` count the tokens in the two vocabularies, ``n_links`` the pairs of
    tokens that share a group. A pair of ids counts once for each document that links it;
    ``count_sum`` adds up these counts over the links, and ``n_best`` counts the links whose
    count no other partner of the first id exceeds. The digest is that of all groups,
    written as ``a1,a2|b1;a3|b2,b3``. Null and empty texts, and those that a vocabulary
    cannot give back, have zeros and an empty digest. Repeated rows count each, other
    columns are ignored, and an empty table gives no rows.
    """
    first, second = read_vocabulary(first_file), read_vocabulary(second_file)
    id_type = docs.schema[id_column].dataType

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 40
        for batch in even_batches(batches, "text", BATCH_BYTES):
            found = _aligner(first, second).align(batch["text"].to_pylist())
            pairs, places = np.unique(found["pairs"], return_inverse=True)
            links = np.bincount(found["of"], minlength=len(batch))
            binary = [x.astype("<i8").tobytes() for x in (pairs, np.bincount(places, minlength=len(pairs)))] + [x.astype("<u4").tobytes() for x in (places, np.minimum(found["times"], 0xFFFFFFFF))]
            lists = [batch["id"], *(pa.array(found[c], pa.int64()) for c in COUNTS), pa.array(found["groups_sha256"], pa.string()), pa.array(links, pa.int32())]
            columns = [pa.ListArray.from_arrays(pa.array([0, len(batch)], pa.int32()), x) for x in lists]
            yield pa.record_batch([pa.array([block]), *columns, *(pa.array([x], pa.binary()) for x in binary)], names=[f.name for f in schema])
            block += 1

    lists = {"ids": id_type, **dict.fromkeys(COUNTS, T.LongType()), "groups_sha256": T.StringType(), "links": T.IntegerType()}
    schema = T.StructType([T.StructField("block", T.LongType()), *(T.StructField(n, T.ArrayType(t)) for n, t in lists.items()), *(T.StructField(n, T.BinaryType()) for n in ("pairs", "documents", "places", "times"))])
    blocks = stored(docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).mapInArrow(align, schema), "aligned")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, pairs, documents in zip(*(batch[c].to_pylist() for c in ("block", "pairs", "documents")), strict=True):
                pair, n = np.frombuffer(pairs, "<i8"), np.frombuffer(documents, "<i8")
                yield pa.record_batch([pa.array(np.full(len(pair), block)), pa.array(np.arange(len(pair), dtype=np.int32)), pa.array(pair), pa.array(n)], names=["block", "place", "pair", "n"])

    asked = blocks.select("block", "pairs", "documents").mapInArrow(spread, "block long, place int, pair long, n long")
    counted = stored(asked.groupBy("pair").agg(F.sum("n").alias("count")), "pairs")
    id_a = F.shiftright("pair", ID_BITS)
    highest = counted.groupBy(id_a.alias("a")).agg(F.max("count").alias("highest"))
    known = counted.join(highest, id_a == F.col("a")).select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = asked.select("block", "place", "pair").join(known, "pair").select("block", "place", "count", "best")

    def summed(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = {c: block[c][0] for c in block.column_names}
        n = len(answers)
        count, best, order = np.zeros(n, np.int64), np.zeros(n, np.int64), answers["place"].to_numpy()
        count[order], best[order] = answers["count"].to_numpy(), answers["best"].to_numpy()
        places, times = (np.frombuffer(own[c].as_py(), "<u4").astype(np.int64) for c in ("places", "times"))
        ends = np.cumsum(own["links"].values.to_numpy())
        starts = np.concatenate([[0], ends[:-1]])
        sums = [np.diff(np.concatenate([[0], np.cumsum(times * x[places])])[np.stack([starts, ends])], axis=0)[0] if n else np.zeros(len(ends), np.int64) for x in (best, count)]
        columns = {id_column: own["ids"].values, **{c: own[c].values for c in COUNTS}, "n_best": pa.array(sums[0]), "count_sum": pa.array(sums[1]), "groups_sha256": own["groups_sha256"].values}
        return pa.table(columns)

    longs = [T.StructField(c, T.LongType()) for c in [*COUNTS, "n_best", "count_sum"]]
    result = T.StructType([T.StructField(id_column, id_type), *longs, T.StructField("groups_sha256", T.StringType())])
    needed = blocks.drop("pairs", "documents")
    return needed.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(summed, result)
