import random
from collections import Counter

import pytest

from pricetide.llm import spelling


def one_edit_apart(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_variants(texts):
    """The same rows by comparing every word with every other one."""
    n = Counter(w for text in texts if text for w in spelling.words_of(text))
    n = {w: c for w, c in n.items() if c >= 3 and len(w) >= 5}
    near = {w: [v for v in n if abs(len(v) - len(w)) < 2 and v != w and one_edit_apart(v, w)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v), default=None) for w, vs in near.items()}
    form = {w: v if v and n[v] >= 2 * n[w] else None for w, v in form.items()}
    for word in n:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n[word], len(near[word]), n.get(form[word])


def made_up_texts(words, seed):
    """Texts of random words over few letters, so that many of them are one edit apart; common words come up far more often."""
    draw = random.Random(seed)
    known = ["".join(draw.choices("abcdé", k=draw.randint(4, 8))) for _ in range(words)]
    texts = [" ".join(draw.choices(known, [1 / (k + 1) for k in range(words)], k=400)) for _ in range(40)]
    return [*texts, *[f"{'x' * 3000}y {'x' * 3000}z Straße-STRASSE ÉTUDE étude"] * 3, None, "", "12 3!"]


@pytest.mark.parametrize("tile_words", [1024, 40])
def test_variants_against_all_pairs(spark, monkeypatch, tile_words):
    """Small tiles: most groups of words are split over several."""
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)
    texts = made_up_texts(1500, 1)
    frame = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    found = {tuple(r) for r in spelling.group_variants(frame).collect()}
    want = set(plain_variants(texts))
    assert found == want and any(form and form != root for _, form, root, *_ in want)


def test_odd_rows_and_no_rows(spark, odd_docs):
    assert {tuple(r) for r in spelling.group_variants(odd_docs).collect()} == set(plain_variants([r.text for r in odd_docs.collect()]))
    assert spelling.group_variants(odd_docs.where("false")).count() == 0
