import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from pricetide.llm import language_model


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), "\n"]


def plain_scores(texts, learned, order, discount, weight):
    """The same model as nested formulas over plain counts; texts begin after an end."""
    grams, total = Counter(), 0
    for (_, text), own in zip(texts, learned):
        words = ["\n", *tokens(text)]
        total += (len(words) - 1) * own
        for i in range(1, len(words)):
            grams.update([tuple(words[i - k : i + 1]) for k in range(min(order, i + 1))] * own)
    known = sum(len(g) == 1 for g in grams)

    def chance(history, word):
        if not history:
            seen = grams[(word,)]
            return (seen - discount) / total if seen else discount * known / total
        return (grams[(*history, word)] + weight * chance(history[1:], word)) / (grams[history] + weight)

    for (i, text), own in zip(texts, learned):
        words = ["\n", *tokens(text)]
        score = sum(math.log10(chance(tuple(words[max(0, k - order + 1) : k]), words[k])) for k in range(1, len(words)))
        base = sum(math.log10((grams[(w,)] + 0.5) / (total + 0.5 * (known + 1))) for w in words[1:])
        yield i, own, len(words) - 1, sum(grams[(w,)] > 0 for w in words[1:]), total, base, score


@pytest.mark.parametrize(("which", "order", "block_tokens"), [("docs", 2, 1_000_000), ("odd_docs", 2, 9_000), ("odd_docs", 3, 9_000)])
def test_scores_against_plain_counts(request, which, order, block_tokens):
    """In small blocks, long texts go on over several of them."""
    frame = request.getfixturevalue(which)
    learned = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 != 1, F.lit(False))
    found = language_model.score_texts(frame.repartition(3), learned, order, 0.7, 11.0, block_tokens).collect()
    rows = frame.select("doc_id", "text", learned.alias("own")).collect()
    want = plain_scores([(r.doc_id, r.text) for r in rows], [r.own for r in rows], order, 0.7, 11.0)
    for got, row in zip(sorted(map(tuple, found), key=str), sorted(want, key=str), strict=True):
        assert got[:5] == row[:5]
        assert got[5:] == pytest.approx(row[5:], rel=1e-9)


def test_unseen_texts_are_likelier_than_by_single_words(spark, docs):
    learned = F.crc32(F.col("doc_id").cast("string")) % 5 != 1
    unseen = language_model.score_texts(docs, learned).where("NOT learned").agg(F.sum("score"), F.sum("base_score")).first()
    assert unseen[0] > 0.95 * unseen[1]


def test_nothing_to_learn_from_or_to_score(docs):
    assert language_model.score_texts(docs.where("false"), F.lit(True)).count() == 0
    assert {(r.n_known, r.train_tokens, r.score) for r in language_model.score_texts(docs.limit(5), F.lit(None).cast("boolean")).collect()} == {(0, 0, 0.0)}
