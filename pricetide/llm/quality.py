"""Document quality as an ordered grade.

A cumulative-link (proportional odds) regression: one weight for each feature, shared by
all grades, and one ascending threshold between neighbouring grades. Features are the shares
of hashed character n-grams, which words occur at all, since a few insults hardly change the
shares of a long text, and how much of the text repeats itself, which shares cannot show.
``P(grade >= k) = sigmoid(score - threshold[k])``, so one score gives the expected grade
and the probability of reaching any grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.llm.grams import gram_parts, weighted_sums
from pricetide.llm.near_dedup import distinct_shingles, word_lists

GRAM = 3
BUCKETS = 1 << 16
# Buckets of words come after those of n-grams, then one for each degree of repetition.
WORD_BUCKETS = 1 << 18
DEGREES = 8
FEATURES = BUCKETS + WORD_BUCKETS + DEGREES
# What a word or a degree counts, where all n-grams of a text together count 1.
PRESENCE = 0.2
# Words have a weight only if the grades of their texts are so many standard errors off the average; chance hardly gets there.
LEAST_ERRORS = 5.0


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray  # one for each feature
    thresholds: np.ndarray  # ascending; thresholds[k] lies between grades k and k + 1

    def reach(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade from 1 up or a better one; a row for each score."""
        return _sigmoid(scores[:, None] - self.thresholds[None, :])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _presences(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and features of each text that has words: its distinct words and its degree of repetition."""
    plain = pc.replace_substring_regex(column, r"[\x00-@\[-`{-\x7f]+", " ")
    for row, words in word_lists(plain):
        if len(words):
            triples = max(1, len(words) - 2)
            degree = DEGREES * (triples - len(distinct_shingles(words, 3))) // triples
            yield row, np.append(BUCKETS + np.unique(words % np.uint64(WORD_BUCKETS)).astype(np.int64), BUCKETS + WORD_BUCKETS + degree)


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text as its distinct features and what they count."""
    for batch in batches:
        counts: list[dict[int, int] | np.ndarray] = [np.zeros(0, np.uint32)] * len(batch)
        for rows, found, first, end in gram_parts(batch["text"], GRAM, BUCKETS):
            for row, a, b in zip(rows, first, end, strict=True):
                counts[row] = np.concatenate([counts[row], found[a:b]])
        features, amounts = [], []
        for own in counts:
            distinct, n = np.unique(own, return_counts=True)
            features.append(distinct.astype(np.int32))
            amounts.append((n / max(1, n.sum())).astype(np.float32))
        for row, own in _presences(batch["text"]):
            features[row] = np.concatenate([features[row], own.astype(np.int32)])
            amounts[row] = np.concatenate([amounts[row], np.full(len(own), PRESENCE, np.float32)])
        yield pa.record_batch([batch["grade"], pa.array(features, pa.list_(pa.int32())), pa.array(amounts, pa.list_(pa.float32()))], names=["grade", "buckets", "shares"])


def fit_grades(docs: DataFrame, ratings: DataFrame, max_rows: int = 6000, rounds: int = 300, penalty: float = 1e-6, id_column: str = "doc_id", text_column: str = "text") -> GradeModel:
    """Learn from at most ``max_rows`` rated documents, chosen by a hash of their id.

    ``ratings`` has one ``grade`` from 0 up for each id; null grades and ids are left
    out, and of several grades for one id the lowest counts. Only the sample's
    features reach the driver. Without rated documents every score is 0.
    """
    rated = ratings.select(ratings[id_column].alias("id"), ratings["grade"].cast("int").alias("grade")).dropna().groupBy("id").agg(F.min("grade").alias("grade"))
    chosen = rated.orderBy(F.xxhash64("id"), "id").limit(max_rows)
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text")).dropna()
    sample = texts.join(F.broadcast(chosen), "id").select("grade", "text").mapInArrow(_features, "grade int, buckets array<int>, shares array<float>").toArrow()
    if not sample.num_rows:
        return GradeModel(np.zeros(FEATURES, np.float32), np.zeros(1))
    grades = sample["grade"].to_numpy()
    buckets, shares = sample["buckets"].combine_chunks(), sample["shares"].combine_chunks()
    return _descend(grades, buckets.flatten().to_numpy(), shares.flatten().to_numpy(), buckets.value_lengths().to_numpy(), rounds, penalty)


def _descend(grades: np.ndarray, buckets: np.ndarray, shares: np.ndarray, lengths: np.ndarray, rounds: int, penalty: float) -> GradeModel:
    """Minimise the mean negative log-likelihood by Adam over the whole sample.

    The likelihood is that of one binary outcome ``grade > k`` for each threshold, whose
    gradients keep the thresholds in order.
    """
    rows = np.repeat(np.arange(len(grades)), lengths)
    above = (grades[:, None] > np.arange(max(1, int(grades.max())))[None, :]).astype(float)
    seen = np.clip(above.mean(axis=0), 1e-3, 1 - 1e-3)
    texts = np.bincount(buckets, minlength=FEATURES)
    off = [np.abs(np.bincount(buckets, (above[:, k] - share)[rows], FEATURES)) / np.sqrt(np.maximum(1, texts) * share * (1 - share)) for k, share in enumerate(seen)]
    telling = np.max(off, axis=0) >= LEAST_ERRORS
    telling[:BUCKETS] = telling[-DEGREES:] = True
    rows, shares, buckets = (x[telling[buckets]] for x in (rows, shares, buckets))
    weights, thresholds = np.zeros(FEATURES), np.log((1 - seen) / seen)
    state = [np.zeros(FEATURES), np.zeros(FEATURES), np.zeros_like(thresholds), np.zeros_like(thresholds)]
    for step in range(1, rounds + 1):
        scores = np.bincount(rows, weights[buckets] * shares, len(grades))
        errors = _sigmoid(scores[:, None] - thresholds[None, :]) - above
        pulls = errors.sum(axis=1) / len(grades)
        slopes = (np.bincount(buckets, shares * pulls[rows], FEATURES) + penalty * weights, -errors.mean(axis=0))
        for k, (value, slope, rate) in enumerate(((weights, slopes[0], 1.0), (thresholds, slopes[1], 0.05))):
            mean, square = state[2 * k], state[2 * k + 1]
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return GradeModel(weights.astype(np.float32), np.maximum.accumulate(thresholds))


def grade_documents(docs: DataFrame, model: GradeModel, grade: int = 1, probability: float = 0.5, text_column: str = "text") -> DataFrame:
    """``docs`` with ``expected_grade``, ``reach_probability`` (of ``grade`` or better) and ``selected``.

    Whole texts are scored. Null and empty texts have grade 0, probability 0 and are not
    selected. Columns of ``docs`` with one of the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = ["expected_grade", "reach_probability", "selected"]
    kept = [f for f in docs.schema.fields if f.name.lower() not in added]
    place = next(i for i, f in enumerate(kept) if f.name == text_column)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value.weights
        for batch in batches:
            sums, totals = weighted_sums(batch.column(place), weights[:BUCKETS, None], GRAM)
            scores = sums[:, 0] / np.maximum(1, totals)
            for row, own in _presences(batch.column(place)):
                scores[row] += PRESENCE * weights[own].sum()
            reach = shared.value.reach(scores) * (totals > 0)[:, None]
            tail = reach[:, min(grade, reach.shape[1]) - 1]
            yield pa.record_batch([*batch.columns, pa.array(reach.sum(axis=1)), pa.array(tail), pa.array((tail >= probability) & (totals > 0))], names=[*batch.schema.names, *added])

    schema = T.StructType([*kept, T.StructField(added[0], T.DoubleType()), T.StructField(added[1], T.DoubleType()), T.StructField(added[2], T.BooleanType())])
    return docs.select(*(docs[f.name] for f in kept)).mapInArrow(score, schema)
