"""Language of whole texts: multinomial naive Bayes over hashed character n-grams.

Letters are lower-cased and everything else counts as a space. Each text's n-grams are
scored against a matrix of log-probabilities (buckets x languages) that is broadcast;
its size depends on the number of languages alone. A text that every language explains
worse than n-grams drawn evenly from all buckets is in none of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricetide.llm.grams import gram_parts, letters_only, weighted_sums

GRAM = 3
BUCKETS = 1 << 16
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    log_probabilities: np.ndarray  # buckets x languages


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for rows, found, first, end in gram_parts(batch["text"], GRAM, BUCKETS, letters_only):
            for row, a, b in zip(rows, first, end, strict=True):
                own = counts.setdefault(langs[row], np.zeros(BUCKETS, np.int64))
                own += np.bincount(found[a:b], minlength=BUCKETS) if b - a > BUCKETS // 8 else 0
                if b - a <= BUCKETS // 8:
                    np.add.at(own, found[a:b], 1)
    for lang, own in counts.items():
        full = np.flatnonzero(own)
        yield pa.record_batch([pa.array([lang] * len(full)), pa.array(full.astype(np.int32)), pa.array(own[full])], names=["lang", "bucket", "n"])


def fit_languages(docs: DataFrame, rows_per_language: int = 4000, smoothing: float = 0.5, lang_column: str = "lang", text_column: str = "text", id_column: str = "doc_id") -> LanguageModel:
    """Learn from about ``rows_per_language`` texts of each language, chosen by a hash of their id.

    Rows with a null language or text are left out. The languages must be few: their
    n-gram counts, summed on the executors, are what the driver gets.
    """
    known = docs.select(docs[id_column].alias("id"), docs[lang_column].alias("lang"), docs[text_column].alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    shares = known.groupBy("lang").agg((F.lit(rows_per_language) / F.count(F.lit(1))).alias("share"))
    chance = F.pmod(F.xxhash64("id", F.lit("language")), F.lit(1 << 20)) / F.lit(1 << 20)
    chosen = known.join(F.broadcast(shares), "lang").where(chance < F.col("share"))
    counts = chosen.select("lang", "text").mapInArrow(_gram_counts, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counts["lang"].to_pylist()))
    table = np.full((BUCKETS, len(languages)), smoothing)
    place = {lang: k for k, lang in enumerate(languages)}
    np.add.at(table, (counts["bucket"].to_numpy(), np.array([place[x] for x in counts["lang"].to_pylist()], int)), counts["n"].to_numpy())
    return LanguageModel(languages, np.log(table / table.sum(axis=0)).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score``, its probability among the learned languages, and ``lang_known``.

    Texts that are null or hold no letter are ``und`` with score 0, as is every text if
    no language was learned; any other text gets the likeliest language, the first in
    alphabetical order of equally likely ones. ``lang_known`` is false if that language
    explains the text no better than evenly drawn letters would, as with gibberish and
    languages that were not learned. Repeated rows are identified each, an empty table
    gives no rows, and columns of ``docs`` with one of the three names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [f for f in docs.schema.fields if f.name.lower() not in ("lang_pred", "score", "lang_known")]
    place = next(i for i, f in enumerate(kept) if f.name == text_column)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            *columns, letters = batch.columns
            best, score, explained = np.full(len(batch), len(names) - 1), np.zeros(len(batch)), np.zeros(len(batch), bool)
            if len(names) > 1:
                sums, totals = weighted_sums(batch.column(place), shared.value.log_probabilities, GRAM, letters_only)
                likely = np.exp(sums - sums.max(axis=1, keepdims=True))
                known = letters.to_numpy(zero_copy_only=False).astype(bool)
                explained = known & (sums.max(axis=1) >= -np.log(BUCKETS) * totals)
                best = np.where(known, likely.argmax(axis=1), best)
                score = np.where(known, likely.max(axis=1) / likely.sum(axis=1), 0.0)
            yield pa.record_batch([*columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(explained)], names=[*batch.schema.names[:-1], "lang_pred", "score", "lang_known"])

    schema = T.StructType([*kept, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("lang_known", T.BooleanType())])
    has_letter = F.coalesce(docs[text_column].rlike(r"\p{L}"), F.lit(False))
    return docs.select(*(docs[f.name] for f in kept), has_letter.alias("has letter")).mapInArrow(identify, schema)
