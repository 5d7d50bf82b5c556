"""SentencePiece encoding and decoding by a weighted transducer.

A byte-pair model's file is compiled once: its normaliser writes a space before the text,
every vocabulary piece is an arc from its characters to its id, and a character without a
piece is an arc to its UTF-8 bytes. Byte-pair merging chooses one path through these arcs,
and it is known by its neighbours: two pieces may follow each other only if merging their
joined characters gives the same two back. Such a step costs 0 and any other one is
infinite, so in the tropical semiring the shortest path is that of the merges.

Each new word of a batch is composed with the transducer by itself, since no piece crosses
the end of a word; paths are remembered for later batches up to a bound.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from pricetide.llm.encoders import read_vocabulary
from pricetide.llm.token_counts import even_batches

# Steps between pieces, and characters of words, that are remembered; bytes of text whose words are composed together.
REMEMBERED_STEPS, REMEMBERED_CHARS = 1_000_000, 2_000_000
BATCH_BYTES = 4 << 20


def _word_pattern(pieces: Iterable[str]) -> re.Pattern[str]:
    """Words that no piece crosses: characters that meet in a piece are of one kind, and a word ends where the kind changes."""
    kind: dict[str, set[str]] = {}
    for piece in pieces:
        met = set(piece.lstrip(" "))
        for other in [kind[c] for c in met if c in kind]:
            met |= other
        kind |= dict.fromkeys(met, met)
    # Kinds with few characters, and those in no piece, are rare in a text and stay together.
    large = ["".join(map(re.escape, sorted(k))) for k in {id(k): k for k in kind.values()}.values() if len(k) > 32]
    return re.compile(" *(?:" + "|".join([*(f"[{k}]+" for k in large), f"[^ {''.join(large)}]+"]) + ")| +")


class PieceTransducer:
    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        spec = sentencepiece_model_pb2.ModelProto()
        spec.ParseFromString(model)
        kinds = sentencepiece_model_pb2.ModelProto.SentencePiece
        rules = spec.normalizer_spec
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or not spec.trainer_spec.byte_fallback:
            raise ValueError("only byte-pair models with byte fallback can be compiled")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not rules.add_dummy_prefix or not rules.escape_whitespaces:
            raise ValueError("only the identity normaliser with a leading space can be compiled")
        texts = [p.piece.replace("▁", " ") for p in spec.pieces]
        self.arcs = {t: i for i, (t, p) in enumerate(zip(texts, spec.pieces, strict=True)) if p.type == kinds.NORMAL}
        if any(p.type in (kinds.USER_DEFINED, kinds.UNUSED) for p in spec.pieces) or any(" " in t.lstrip(" ") for t in self.arcs):
            raise ValueError("pieces across words, user-defined or unused pieces can't be compiled")
        self.scores = [p.score for p in spec.pieces]
        self.texts = texts
        self.byte_ids = {int(p.piece[3:5], 16): i for i, p in enumerate(spec.pieces) if p.type == kinds.BYTE}
        self.words = _word_pattern(self.arcs)
        if not set().union(*self.arcs) <= self.arcs.keys():
            raise ValueError("pieces with a character that is no piece can't be compiled")
        # The length of the longest piece with the same first two characters.
        self.longest = {text[:2]: len(text) for text in sorted(self.arcs, key=len)}
        self.steps: dict[int, bool] = {}
        self.known: dict[str, tuple[int, ...]] = {}
        self.known_chars = 0
        values = {i: b"" for i, p in enumerate(spec.pieces) if p.type == kinds.CONTROL} | {i: " ⁇ ".encode() for i, p in enumerate(spec.pieces) if p.type == kinds.UNKNOWN} | {i: bytes([b]) for b, i in self.byte_ids.items()}
        self.values = pa.array([values.get(i, t.encode()) for i, t in enumerate(texts)], pa.large_binary())

    def _merges_back(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces, best score first, leaves these two pieces."""
        arcs, scores = self.arcs, self.scores
        parts = list(self.texts[left] + self.texts[right])
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                piece = arcs.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or scores[piece] > best):
                    best, at = scores[piece], i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [self.texts[left], self.texts[right]]

    def compose(self, words: Iterable[str]) -> dict[str, tuple[int, ...]]:
        """The ids on the shortest path of each word.

        Longer arcs are tried first, and the first path that costs nothing is the shortest.
        No other one leads to the same place at no cost, so a dead end is entered once.
        """
        arcs, steps, longest = self.arcs, self.steps, self.longest
        if len(steps) > REMEMBERED_STEPS:
            steps.clear()
        paths: dict[str, tuple[int, ...]] = {}
        for word in words:
            # path: pieces so far (-1: the bytes of a character); begins: where each begins.
            path, begins, dead, at, before, n = [], [], set(), 0, -1, len(word)
            size = min(longest.get(word[:2], 1), n)
            while at < n:
                while size:
                    piece = arcs.get(word[at : at + size])
                    if piece is not None and at + size not in dead:
                        if before < 0:
                            break
                        step = before << 32 | piece
                        free = steps.get(step)
                        if free is None:
                            free = steps[step] = self._merges_back(before, piece)
                        if free:
                            break
                    size -= 1
                else:
                    if word[at] in arcs or at + 1 in dead:
                        dead.add(at)
                        size, at = at - begins[-1] - 1, begins.pop()
                        path.pop()
                        before = path[-1] if path else -1
                        continue
                    piece, size = -1, 1
                path.append(piece)
                begins.append(at)
                before, at = piece, at + size
                size = min(longest.get(word[at : at + 2], 1), n - at)
            if -1 in path:
                path = [i for piece, begin in zip(path, begins, strict=True) for i in ([piece] if piece >= 0 else [self.byte_ids[b] for b in word[begin].encode()])]
            paths[word] = tuple(path)
        return paths

    def encode(self, texts: pa.Array | list[str | None]) -> pa.ListArray:
        """The ids of each text; null and empty texts have none."""
        texts = texts.to_pylist() if isinstance(texts, pa.Array) else texts
        split = [self.words.findall(" " + text.replace("▁", " ")) if text else [] for text in texts]
        if self.known_chars > REMEMBERED_CHARS:
            self.known, self.known_chars = {}, 0
        new = self.compose(set().union(*split).difference(self.known))
        self.known.update(new)
        self.known_chars += sum(map(len, new))
        ids = [np.fromiter(chain.from_iterable(map(self.known.__getitem__, words)), np.int32) for words in split]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list, without the leading space that encoding writes; broken bytes become U+FFFD."""
        starts = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False))])
        values = pa.LargeListArray.from_arrays(pa.array(starts, pa.int64()), self.values.take(ids.flatten()))
        joined = pc.binary_join(values, pa.scalar(b"", pa.large_binary()))
        try:
            texts = joined.cast(pa.large_string())
        except pa.ArrowInvalid:
            texts = pa.array([x.decode("utf-8", "replace") for x in joined.to_pylist()], pa.large_string())
        texts = pc.if_else(pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts)
        return pc.if_else(ids.is_null(), pa.scalar(None, texts.type), texts).cast(pa.string())


_COMPILED: dict[int, PieceTransducer] = {}


def _compiled(model: bytes) -> PieceTransducer:
    """Compiled once in each worker process."""
    key = hash(model)
    if key not in _COMPILED:
        _COMPILED[key] = PieceTransducer(model)
    return _COMPILED[key]


def _mapped(frame: DataFrame, column: str, model_file: str, **into: tuple[str, T.DataType]) -> DataFrame:
    """``frame`` with new columns, each made by a method of the transducer from ``column`` or the new column before it."""
    model, names = read_vocabulary(model_file)[1], {n.lower() for n in into}
    kept = [f for f in frame.schema.fields if f.name.lower() not in names]
    place = next(i for i, f in enumerate(kept) if f.name == column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            named = pa.record_batch(whole.columns, names=[str(i) for i in range(whole.num_columns)])
            for batch in even_batches(iter([named]), str(place), BATCH_BYTES):
                made = [batch.column(place)]
                for method, _ in into.values():
                    made.append(getattr(_compiled(model), method)(made[-1]))
                yield pa.record_batch([*batch.columns, *made[1:]], names=[*whole.schema.names, *into])

    return frame.select(*(frame[f.name] for f in kept)).mapInArrow(run, T.StructType([*kept, *(T.StructField(n, kind) for n, (_, kind) in into.items())]))


IDS = T.ArrayType(T.IntegerType())


def encode_pieces(docs: DataFrame, model_file: str, text_column: str = "text", into: str = "ids") -> DataFrame:
    """``docs`` with the piece ids of each whole text, those that the model's own library gives.

    Null and empty texts get an empty list. A column of the name ``into`` is replaced.
    """
    return _mapped(docs, text_column, model_file, **{into: ("encode", IDS)})


def decode_pieces(encoded: DataFrame, model_file: str, ids_column: str = "ids", into: str = "decoded") -> DataFrame:
    """``encoded`` with the text of each list of piece ids; a null list gives null."""
    return _mapped(encoded, ids_column, model_file, **{into: ("decode", T.StringType())})


def encode_and_decode(docs: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and the text ``decoded`` from them, in one pass; as :func:`encode_pieces` and :func:`decode_pieces`.

    Repeated rows are encoded each; an empty table gives no rows.
    """
    return _mapped(docs, text_column, model_file, ids=("encode", IDS), decoded=("decode", T.StringType()))
