"""Log-probabilities of whole texts under a smoothed n-gram model learned from the corpus itself.

The model is a weighted backoff automaton. Every n-gram seen in training is an arc from the
state of its first words to the state of its last ones, and every state has a failure arc to
the state without its first word. A text is read once, left to right: the traversal carries
the state, follows failure arcs until the next word has an arc, and adds up log-probabilities.

The whole automaton grows with the corpus, so no task holds it. Texts are dealt into blocks
of bounded size; each block asks for the corpus-wide counts of the n-grams it contains and
builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.llm.near_dedup import word_lists
from pricetide.llm.storage import stored
from pricetide.llm.textarrays import mixed, segment_sums
from pricetide.llm.token_counts import even_batches

ORDER = 2
# What each known word gives up for the unknown ones, and how many occurrences a state's shorter history counts for.
DISCOUNT, SHORTER_WEIGHT = 0.75, 200.0
# The token before and behind each text.
END = np.uint64(0x2545F4914F6CDD1D)
BLOCK_TOKENS = 400_000
# Bytes of text whose words are hashed at once.
BATCH_BYTES = 1 << 20
# N-grams whose counts one task sums up at once; the bytes of a hash that are sent. The others choose the task.
RANGE_GRAMS, SENT_BYTES = 1_000_000, 6


def _planes(values: np.ndarray) -> bytes:
    """32-bit numbers with all lowest bytes first, then the next ones: small numbers compress well."""
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def _block_type(id_type: pa.DataType) -> pa.Schema:
    lists = {"keys": pa.int64(), "ids": id_type, "learned": pa.bool_(), "skipped": pa.int32(), "sizes": pa.int32()}
    return pa.schema([("block", pa.int64()), *((name, pa.list_(kind)) for name, kind in lists.items()), ("words", pa.binary()), ("tokens", pa.binary())])


def _blocks(docs: DataFrame, order: int, block_tokens: int) -> DataFrame:
    """One row per block of texts: its distinct word hashes, and each text's words as places among them.

    ``docs`` has ``id``, ``learned`` and ``text``. A text that would overfill its block goes
    on in the next one; ``skipped`` words of the part before are repeated there as history.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    layout = _block_type(to_arrow_type(docs.schema["id"].dataType))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        held, room, key, block = [], block_tokens, first, first

        def packed() -> pa.RecordBatch:
            words, tokens = np.unique(np.concatenate([h[-1] for h in held]), return_inverse=True)
            columns = [[h[k] for h in held] for k in range(4)] + [[len(h[-1]) for h in held]]
            return pa.record_batch([[block], *([c] for c in columns), [words.tobytes()], [_planes(tokens)]], schema=layout)

        for batch in even_batches(batches, "text", BATCH_BYTES):
            ids, learned = batch["id"].to_pylist(), batch["learned"].to_pylist()
            for row, words in word_lists(batch["text"]):
                tokens, at = np.concatenate([[END], words, [END]]), 1
                key += 1
                while at < len(tokens):
                    history = min(order - 1, at)
                    end = min(len(tokens), at + room)
                    held.append((key, ids[row], bool(learned[row]), history, tokens[at - history : end]))
                    room -= end - at
                    at = end
                    if not room:
                        yield packed()
                        held, room, block = [], block_tokens, block + 1
        if held:
            yield packed()

    array = T.ArrayType
    schema = T.StructType(
        [T.StructField("block", T.LongType()), T.StructField("keys", array(T.LongType())), T.StructField("ids", array(docs.schema["id"].dataType)), T.StructField("learned", array(T.BooleanType()))]
        + [T.StructField("skipped", array(T.IntegerType())), T.StructField("sizes", array(T.IntegerType())), T.StructField("words", T.BinaryType()), T.StructField("tokens", T.BinaryType())]
    )
    return docs.mapInArrow(build, schema)


class BlockGrams:
    """The distinct n-grams of a block, by length: history, last word, n-gram without its first word, and hash."""

    def __init__(self, block: dict, order: int):
        self.words = np.frombuffer(block["words"], np.uint64)
        self.tokens = _from_planes(block["tokens"])
        self.sizes = np.array(block["sizes"], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.scored_from = self.starts + np.array(block["skipped"], np.int64)
        before = np.arange(len(self.tokens)) - np.repeat(self.starts, self.sizes)
        self.scored = np.arange(len(self.tokens)) >= np.repeat(self.scored_from, self.sizes)
        learned = self.scored & np.repeat(np.array(block["learned"], bool), self.sizes)
        n = len(self.words)
        grams = self.tokens
        self.levels = [(np.zeros(n, np.int64), np.arange(n), np.zeros(n, np.int64), self.words)]
        self.own = [np.bincount(grams[learned], minlength=n)]
        for k in range(1, order):
            there = np.flatnonzero(before >= k)
            pairs, first, places = np.unique(grams[there - 1] * n + self.tokens[there], return_index=True, return_inverse=True)
            history, last = np.divmod(pairs, n)
            hashes = mixed(self.levels[-1][3][history] * np.uint64(0x9E3779B97F4A7C15) + self.words[last])
            self.levels.append((history, last, grams[there[first]], hashes))
            self.own.append(np.bincount(places[learned[there]], minlength=len(pairs)))
            grams = np.zeros(len(self.tokens), np.int64)
            grams[there] = places

    def dealt(self, ranges: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All n-grams in the order of the tasks that sum their counts: places, hashes, and the tasks with their first n-gram."""
        hashes = np.concatenate([level[3] for level in self.levels])
        task = ((hashes >> np.uint64(44)) * np.uint64(ranges)) >> np.uint64(20)
        order = np.argsort(task, kind="stable")
        tasks, first = np.unique(task[order], return_index=True)
        return order, hashes, tasks.astype(np.int64), np.append(first, len(order))


def _asked(blocks: DataFrame, order: int, ranges: int) -> DataFrame:
    """What each block asks each range of hashes: its n-grams there, single words first, with its own training counts."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.to_pylist():
                found = BlockGrams(block, order)
                places, hashes, tasks, first = found.dealt(ranges)
                own, sent = np.concatenate(found.own), hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :SENT_BYTES]
                parts = [places[a:b] for a, b in zip(first[:-1], first[1:], strict=True)]
                columns = [pa.array(tasks), pa.array([block["block"]] * len(tasks), pa.int64()), pa.array([int((p < len(found.words)).sum()) for p in parts], pa.int64()), pa.array([sent[p].tobytes() for p in parts], pa.binary()), pa.array([_planes(own[p]) for p in parts], pa.binary())]
                yield pa.record_batch(columns, names=["range", "block", "single", "grams", "own"])

    needed = blocks.select("block", "learned", "skipped", "sizes", "words", "tokens")
    return needed.mapInArrow(ask, "range long, block long, single long, grams binary, own binary")


def _summed(asked: pa.Table) -> pa.Table:
    """Corpus-wide training counts for every block that asked one range; ``known``: distinct single words seen in training."""
    rows = asked.to_pylist()
    sizes = [len(r["grams"]) // SENT_BYTES for r in rows]
    wide = np.zeros((sum(sizes), 8), np.uint8)
    wide[:, :SENT_BYTES] = np.frombuffer(b"".join(r["grams"] for r in rows), np.uint8).reshape(-1, SENT_BYTES)
    distinct, places = np.unique(wide.view("<u8").ravel(), return_inverse=True)
    totals = np.bincount(places, np.concatenate([_from_planes(r["own"]) for r in rows]), len(distinct)).astype(np.int64)
    word, ends = np.zeros(len(distinct), bool), np.cumsum(sizes)
    for row, size, end in zip(rows, sizes, ends, strict=True):
        word[places[end - size : end - size + row["single"]]] = True
    counts = [_planes(totals[places[end - size : end]]) for size, end in zip(sizes, ends, strict=True)]
    known = [int((word & (totals > 0)).sum())] + [0] * (len(rows) - 1)
    return pa.table({"block": asked["block"], "range": asked["range"], "counts": pa.array(counts, pa.binary()), "known": pa.array(known, pa.int64())})


class BackoffAutomaton:
    """The states and arcs that the texts of one block can reach.

    State 0 has no history. ``counts`` holds the corpus-wide training count of each n-gram,
    by length; ``total`` and ``known`` are all training tokens and the distinct ones.
    """

    def __init__(self, grams: BlockGrams, counts: list[np.ndarray], total: int, known: int, discount: float, shorter_weight: float):
        self.width = len(grams.words)
        unknown = discount * known / total if total else 1.0
        chance = np.where(counts[0] > 0, (counts[0] - discount) / max(total, 1), unknown)
        first = [1]
        for level in counts[:-1]:
            first.append(first[-1] + len(level))
        states = [np.where(c > 0, start + np.arange(len(c)), 0) for c, start in zip(counts[:-1], first, strict=False)]
        self.start_cost, self.start_next = np.log10(chance).tolist(), states[0].tolist()
        back, fail, keys, cost, after = [np.zeros(1)], [np.zeros(1, np.int64)], [], [], []
        for k, count in enumerate(counts):
            history, last, shorter, _ = grams.levels[k]
            if k:
                chance = (count + shorter_weight * chance[shorter]) / (counts[k - 1][history] + shorter_weight)
                seen = np.flatnonzero(count)
                keys.append(states[k - 1][history[seen]] * self.width + last[seen])
                cost.append(np.log10(chance[seen]))
                after.append(states[k][seen] if k < len(states) else states[k - 1][shorter[seen]])
            if k < len(states):
                back.append(np.log10(shorter_weight / (count + shorter_weight)))
                fail.append(states[k - 1][shorter] if k else np.zeros(len(count), np.int64))
        self.back, self.fail = np.concatenate(back).tolist(), np.concatenate(fail).tolist()
        self.arcs = {key: place for place, key in enumerate(np.concatenate(keys).tolist())}
        self.cost, self.next = np.concatenate(cost), np.concatenate(after)

    def score(self, words: list[int], skipped: int) -> float:
        """The log10 probability of ``words`` after the ``skipped`` first ones, which are history."""
        arcs, cost, after, back, fail, width, start_cost, start_next = self.arcs, self.cost, self.next, self.back, self.fail, self.width, self.start_cost, self.start_next
        state, total, history = 0, 0.0, 0.0
        for at, word in enumerate(words):
            if at == skipped:
                history = total
            while state:
                arc = arcs.get(state * width + word)
                if arc is not None:
                    total += cost.item(arc)
                    state = after.item(arc)
                    break
                total += back[state]
                state = fail[state]
            else:
                total += start_cost[word]
                state = start_next[word]
        return total - history


def score_texts(
    docs: DataFrame, learned: Column, order: int = ORDER, discount: float = DISCOUNT, shorter_weight: float = SHORTER_WEIGHT,
    block_tokens: int = BLOCK_TOKENS, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """One row per document: id, ``learned``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from all documents for which ``learned`` is true and scores all.
    Tokens are the words of a text, A-Z in lower case, and one end; a null or empty text has
    the end alone. ``score`` is the text's log10 probability under the automaton; all
    unknown words are one event. ``base_score`` uses single-word counts plus a half.
    Repeated rows are learned from and scored each, other columns are ignored, an empty table
    gives no rows, and without anything to learn from every score is 0.
    """
    texts = docs.select(docs[id_column].alias("id"), F.coalesce(learned, F.lit(False)).alias("learned"), docs[text_column].alias("text"))
    blocks = stored(_blocks(texts, order, block_tokens), "blocks")
    scored = F.aggregate(F.zip_with("sizes", "skipped", lambda a, b: a - b), F.lit(0).cast("long"), lambda a, b: a + b)
    of_learned = F.aggregate(F.zip_with(F.zip_with("sizes", "skipped", lambda a, b: a - b), "learned", lambda n, own: F.when(own, n).otherwise(0)), F.lit(0).cast("long"), lambda a, b: a + b)
    tokens, total = blocks.agg(F.coalesce(F.sum(scored), F.lit(0)), F.coalesce(F.sum(of_learned), F.lit(0))).first()
    ranges = 1 + tokens * order // RANGE_GRAMS
    asked = _asked(blocks, order, ranges)
    counts = stored(asked.groupBy("range").applyInArrow(_summed, "block long, range long, counts binary, known long"), "counts")
    known = counts.agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0]

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        own = block.to_pylist()[0]
        grams = BlockGrams(own, order)
        places = grams.dealt(ranges)[0]
        by_range = sorted(zip(answers["range"].to_pylist(), answers["counts"].to_pylist(), strict=True))
        flat = np.zeros(len(places), np.int64)
        flat[places] = np.concatenate([_from_planes(c) for _, c in by_range])
        of_level = np.split(flat, np.cumsum([len(level[0]) for level in grams.levels])[:-1])
        automaton = BackoffAutomaton(grams, of_level, total, known, discount, shorter_weight)
        base = np.log10((of_level[0] + 0.5) / (total + 0.5 * (known + 1)))[grams.tokens]
        ends = grams.starts + grams.sizes
        scores = [automaton.score(grams.tokens[a:b].tolist(), skipped) for a, b, skipped in zip(grams.starts, ends, own["skipped"], strict=True)]
        columns = {
            "key": own["keys"], "id": pa.array(own["ids"], block["ids"].type.value_type), "learned": own["learned"],
            "n_tokens": ends - grams.scored_from, "n_known": segment_sums((of_level[0] > 0)[grams.tokens], grams.scored_from, ends).astype(np.int64),
            "base_score": segment_sums(base, grams.scored_from, ends), "score": pa.array(scores, pa.float64()),
        }
        return pa.table(columns)

    schema = T.StructType(
        [T.StructField("key", T.LongType()), T.StructField("id", texts.schema["id"].dataType), T.StructField("learned", T.BooleanType()), T.StructField("n_tokens", T.LongType())]
        + [T.StructField("n_known", T.LongType()), T.StructField("base_score", T.DoubleType()), T.StructField("score", T.DoubleType())]
    )
    parts = blocks.groupBy("block").cogroup(counts.select("block", "range", "counts").groupBy("block")).applyInArrow(score, schema)
    # A text that went on in another block has a row for each part.
    sums = (F.sum(c).alias(c) for c in ("n_tokens", "n_known", "base_score", "score"))
    whole = parts.groupBy("key").agg(F.first("id").alias("id"), F.first("learned").alias("learned"), *sums)
    return whole.select(F.col("id").alias(id_column), "learned", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
