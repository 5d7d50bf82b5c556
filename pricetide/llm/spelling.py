"""Groups of spelling variants: words that a single inserted, deleted or replaced letter turns into each other.

Two words are one edit apart if their common prefix and common suffix together reach the
longer length minus one. One of the two then covers half of the longer word, so words that
share a half are put into one tile, as rows of padded code-point matrices, and every pair
in a tile is compared at once. Large tiles are split into blocks whose pairs go to
different tasks; no pair is left out and none is counted twice.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.storage import stored
from pricetide.llm.token_counts import even_batches

WORD = re.compile("[a-zÀ-ÿ]+")
LEAST_CHARS, LEAST_TIMES = 5, 3
# A variant's usual form occurs at least so many times as often.
FORM_TIMES = 2
# Words that a task counts before it passes them on, and characters of a text from which its words are taken one by one.
COUNTED_WORDS, LONG_TEXT = 400_000, 4 << 20
# Rows and characters of one matrix, and pairs compared at once.
TILE_WORDS, TILE_CHARS, PAIRS_AT_ONCE = 1024, 1 << 20, 1 << 21


def words_of(text: str) -> list[str] | Iterator[str]:
    """Runs of letters up to U+00FF, with A-Z in lower case."""
    text = text.encode("utf-8", "replace").lower().decode()  # bytes.lower changes A-Z alone
    return WORD.findall(text) if len(text) < LONG_TEXT else (m[0] for m in WORD.finditer(text))


def count_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts, for each word that is long and frequent enough."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            long_enough = {w: n for w, n in found.items() if len(w) >= LEAST_CHARS}
            return pa.record_batch([pa.array(long_enough, pa.string()), pa.array(long_enough.values(), pa.int64())], names=["word", "n"])

        found: Counter[str] = Counter()
        for batch in even_batches(batches, "text"):
            for text in batch["text"].to_pylist():
                if text:
                    found.update(words_of(text))
                if len(found) > COUNTED_WORDS:
                    yield rows()
                    found.clear()
        yield rows()

    parts = docs.select(docs[text_column].alias("text")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TIMES)


def _tiles(words: DataFrame) -> DataFrame:
    """``longest``, ``half``, ``alone`` and ``members`` (word, n, block) of each tile.

    A tile compares words of ``longest`` characters with each other and with those one
    shorter, which share its first (``half`` 0) or last half (1). Only members of
    different blocks are compared unless the tile holds one block ``alone``.
    """

    def key(longest: Column, half: int) -> Column:
        size = F.floor(longest / 2).cast("int")
        part = F.substring("word", F.lit(1), size) if half == 0 else F.substring("word", F.char_length("word") - size + 1, size)
        return F.struct(longest.alias("longest"), F.lit(half).alias("half"), F.xxhash64(part).alias("part"))

    length = F.char_length("word")
    keyed = words.select("word", "n", F.explode(F.array(*(key(length + more, half) for more in (0, 1) for half in (0, 1)))).alias("key"))
    many = F.greatest(F.col("met") / TILE_WORDS, F.col("met") * F.col("key.longest") / TILE_CHARS)
    met = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("met"), F.max(length).alias("reached")).where("met > 1 AND reached = key.longest")
    blocks = keyed.join(met.select("key", F.ceil(many).cast("int").alias("blocks")), "key").withColumn("block", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    paired = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    tiles = paired.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(F.collect_list(F.struct("word", "n", "block")).alias("members"))
    return tiles.select("key.longest", "key.half", (F.col("low") == F.col("high")).alias("alone"), "members")


def _code_points(words: list[str], from_end: bool) -> np.ndarray:
    """A row of code points for each word, padded with 0 to the longest; ``from_end``: written backwards."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    starts = np.cumsum(sizes) - sizes
    out = np.zeros((len(words), int(sizes.max(initial=0))), np.uint32)
    at = np.arange(len(flat)) - np.repeat(starts, sizes)
    out[np.repeat(np.arange(len(words)), sizes), np.repeat(sizes, sizes) - 1 - at if from_end else at] = flat
    return out


def _common(codes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """How many characters each pair of words of a tile has in common from the start; ``rows``: tiles x words."""
    out = np.zeros((*rows.shape, rows.shape[1]), np.int32)
    same = np.ones(out.shape, bool)
    for column in codes.T:
        own = column[rows]
        same &= (own[:, :, None] == own[:, None, :]) & (own[:, :, None] != 0)
        if not same.any():
            break
        out += same
    return out


def one_edit_pairs(words: list[str], tiles: np.ndarray, longest: np.ndarray, half: np.ndarray, blocks: np.ndarray, alone: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the two words of each pair that is one edit apart; ``tiles`` holds the tile of each word, ascending."""
    forward, backward = _code_points(words, False), _code_points(words, True)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    members = np.bincount(tiles, minlength=len(longest))
    starts, left, right = np.cumsum(members) - members, [], []
    # Tiles of like size are compared together, so that little is padded.
    widths = 1 << np.ceil(np.log2(np.maximum(members, 1))).astype(int)
    for width in np.unique(widths[members > 1]):
        same_width = np.flatnonzero((widths == width) & (members > 1))
        for some in np.array_split(same_width, -(-len(same_width) * int(width) ** 2 // PAIRS_AT_ONCE)):
            place = np.arange(width)
            there = place < members[some][:, None]
            rows = np.where(there, starts[some][:, None] + place, starts[some][:, None])
            prefix, suffix = _common(forward, rows), _common(backward, rows)
            own = sizes[rows]
            longer = np.maximum(own[:, :, None], own[:, None, :])
            wanted = longest[some][:, None, None]
            near = there[:, :, None] & there[:, None, :] & (place[:, None] < place)
            near &= (longer == wanted) & (np.abs(own[:, :, None] - own[:, None, :]) <= 1) & (prefix + suffix >= longer - 1)
            near &= (half[some] == 0)[:, None, None] | (prefix < wanted // 2)  # else the first halves' tile has the pair
            near &= alone[some][:, None, None] | (blocks[rows][:, :, None] != blocks[rows][:, None, :])
            tile, a, b = np.nonzero(near)
            left.append(rows[tile, a])
            right.append(rows[tile, b])
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word with near ones in a batch of tiles: their number, and the most frequent one (then the first)."""
    for batch in batches:
        lists = batch["members"]
        flat = lists.flatten()
        words, n, blocks = flat.field("word").to_pylist(), flat.field("n").to_numpy(), flat.field("block").to_numpy()
        tiles = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy())
        columns = (batch[c].to_numpy(zero_copy_only=False) for c in ("longest", "half"))
        left, right = one_edit_pairs(words, tiles, *columns, blocks, batch["alone"].to_numpy(zero_copy_only=False))
        own, near = np.concatenate([left, right]), np.concatenate([right, left])
        ordered = sorted(set(near.tolist()), key=words.__getitem__)
        rank = np.zeros(len(words), np.int64)
        rank[ordered] = np.arange(len(ordered))
        order = np.lexsort([rank[near], -n[near], own])
        first, at, count = np.unique(own[order], return_index=True, return_counts=True)
        best = near[order][at]
        yield pa.record_batch([pa.array([words[i] for i in first], pa.string()), pa.array(count), pa.array([words[i] for i in best], pa.string()), pa.array(n[best])], names=["word", "near", "form", "form_n"])


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms; each round doubles the steps taken."""
    found = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while found.where("moved").limit(1).count():
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stored(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return found.select("word", "root")


def group_variants(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """One row per word of all texts: ``word, form, root, n, n_near, form_n``.

    Words have at least five letters and three occurrences (``n``). ``n_near`` counts the
    words one edit apart. ``form`` is the most frequent of them (the first in code-point
    order of equally frequent ones) if it occurs at least twice as often, else null, and
    ``root`` is where the chain of forms ends: the word itself if it has none. Null, empty
    and letterless texts add no word, repeated rows count each, an empty table gives no
    rows, and other columns are ignored.
    """
    words = stored(count_words(docs, text_column), "words")
    parts = _tiles(words).mapInArrow(_near_words, "word string, near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("minus_n"), "form"))
    near = parts.groupBy("word").agg(F.sum("near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= FORM_TIMES * F.col("n")
    found = words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(usual, -F.col("best.minus_n")).alias("form_n")
    )
    found = stored(found, "variants")
    roots = _roots(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
