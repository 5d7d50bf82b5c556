import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pricetide.llm import line_dedup, merkle, near_dedup, near_sets
from pricetide.llm.components import components


def smallest_reachable(nodes, links):
    parent = {n: n for n in nodes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        parent[b] = a
    return {n: top(n) for n in nodes}


def test_components(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, 3), (3, 9), (1, 9), (20, 20), (50, 51), (51, 50)] + [(500, i) for i in range(501, 700)]
    found = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == smallest_reachable({x for link in links for x in link}, links)
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("which", ["docs", "odd_docs"])
def test_near_duplicates_against_all_pairs(request, which):
    frame = request.getfixturevalue(which).where("doc_id IS NOT NULL").select("doc_id", "text")
    sets = {r.doc_id: shingles(r.text, 3) for r in frame.collect()}
    by_item = {}
    for i, own in sets.items():
        for item in own:
            by_item.setdefault(item, []).append(i)
    pairs = {(a, b) for ids in by_item.values() for a in ids for b in ids if a < b}
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    want = smallest_reachable(sets, links)
    found = near_dedup.near_duplicates(frame, 3, 85).distinct().collect()
    assert {tuple(r) for r in found} == {(i, len(sets[i]), want[i], want[i] == i) for i in sets}


def test_a_chain_and_a_crowd_of_near_copies(spark):
    base = [f"w{i}" for i in range(300)]
    crowd = [(i, " ".join([*base[:i], "new", *base[i + 1 :]])) for i in range(200)]
    chain = [(1000 + i, " ".join(f"c{j}" for j in range(i * 10, i * 10 + 300))) for i in range(12)]
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(spark.createDataFrame(crowd + chain, "doc_id long, text string"), 3, 85).collect()}
    assert found == {i: 0 if i < 1000 else 1000 for i, _ in crowd + chain}


def test_members_of_a_bucket_are_compared_once(spark):
    asked = []

    def confirmed(pairs):
        asked.extend(tuple(r) for r in pairs.collect())
        return pairs.where("a = 20 AND b = 21")

    buckets = spark.createDataFrame([(1, 10), (1, 11), (2, 20), (2, 21), (2, 22)], "bucket long, id long")
    about = buckets.selectExpr("id", "struct(20 AS least, 20 AS most, 0L AS s0) AS about")
    found = {r.id: r.component for r in near_sets.sketched_groups(buckets, about, confirmed, 80).collect()}
    assert found == {20: 20, 21: 20}
    assert sorted(asked) == [(10, 11), (20, 21), (20, 22), (21, 22)]


def test_repeated_lines_go_and_others_stay(spark, odd_docs):
    first = "The quick brown fox jumps over the lazy dog while seven wizards brew a potion in the old tower by the sea."
    rows = [(1, f"{first}\nonly here, and long enough\nshort"), (2, f"short\n{first.replace('seven', 'eight')}\n\nanother line that stands alone"), (3, first), (4, None), (5, ""), (None, first), (6, f"{first}\n{first}"), (7, "a wholly different sentence of its own")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, id string")).collect()
    assert {(r.doc_id, r.text, r.lines_dropped) for r in found} == {
        (1, rows[0][1], 0), (2, "short\n\nanother line that stands alone", 1), (3, "", 1), (4, None, 0), (5, "", 0), (None, first, 0), (6, "", 2), (7, rows[7][1], 0)}
    assert line_dedup.drop_repeated_lines(odd_docs).count() == odd_docs.count()
    assert line_dedup.drop_repeated_lines(odd_docs.where("false")).count() == 0


def test_lines_that_differ_in_one_character_are_near_copies(spark):
    spaced = "Several careful gardeners planted seventeen different vegetables behind the old railway station yesterday"
    # Made-up text without spaces: eighty characters, all different.
    unspaced = "".join(chr(0x4E00 + 7 * k) for k in range(80))
    rows = [(1, spaced), (2, spaced.replace("different", "diferent")), (3, unspaced), (4, unspaced[:40] + "\u9fa0" + unspaced[41:]), (5, unspaced[::-1])]
    found = {r.doc_id: r.lines_dropped for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: 0, 2: 1, 3: 0, 4: 1, 5: 0}


def test_bands_miss_few_similar_lines(spark):
    # Made-up lines of 22 letters; with two new ones at the end they have 16 of 20 shingles in common.
    draw = random.Random(1)
    rows = []
    for i in range(20_000):
        line = "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=22))
        rows += [(2 * i, line), (2 * i + 1, line[:20] + "01")]
    bands = line_dedup._signatures(spark.createDataFrame(rows, "key long, line string"))
    names = [f"b{k}" for k in range(line_dedup.BANDS)]
    met = bands.groupBy(F.expr("key div 2")).agg(*(F.countDistinct(n).alias(n) for n in names)).where(" OR ".join(f"{n} = 1" for n in names)).count()
    # Independent values miss (1 - 0.8 ** 4) ** 8 of the pairs, 1 in 68.
    assert 0.010 < 1 - met / 20_000 < 0.017


def test_shingles_are_all_distinct_runs_of_characters(monkeypatch):
    draw = random.Random(2)
    lines = ["".join(draw.choices("ab \u00e9\u4e2d\U0001f600", k=draw.randint(1, 90))) for _ in range(400)] + ["", None, "abcd", "abcde"]
    for part, chunk in ((1 << 17, 4 << 20), (200, 4 << 20), (50, 50)):  # the last cuts nearly every line in pieces
        monkeypatch.setattr(line_dedup, "_PART_BYTES", part)
        monkeypatch.setattr(line_dedup, "CHUNK_BYTES", chunk)
        found = line_dedup._by_row(pa.array(lines))
        runs = [{line[i : i + 5] for i in range(len(line) - 4)} for line in (line or "" for line in lines)]
        assert [len(own) for own in found] == [len(own) for own in runs]
        for i in range(len(lines) - 1):
            assert len(np.intersect1d(found[i], found[i + 1])) == len(runs[i] & runs[i + 1])


def test_no_long_line_is_left_twice(docs):
    rest = line_dedup.drop_repeated_lines(docs)
    lines = rest.select(F.explode(F.split("text", "\n")).alias("line")).where("char_length(trim(line)) >= 16")
    assert lines.groupBy("line").count().where("count > 1").count() == 0
    before = docs.select(F.explode(F.split("text", "\n")).alias("line")).where("char_length(trim(line)) >= 16")
    assert before.join(lines.distinct(), "line", "left_anti").distinct().count() < 0.1 * lines.count()


@pytest.mark.parametrize("which", ["docs", "odd_docs"])
def test_fingerprints_and_edited_texts(request, which):
    frame = request.getfixturevalue(which).dropDuplicates(["doc_id"])
    texts = [(r.doc_id, r.text or "") for r in frame.orderBy("doc_id").collect()]
    found = {r.doc_id: r for r in merkle.compare_with_next(frame).collect()}
    assert len(found) == len(texts)
    for (i, text), (_, after) in zip(texts, [*texts[1:], texts[0]], strict=True):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        row = found[i]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint == row.edited_fingerprint) == (text == edited)
        assert 0 <= row.near_next <= 1 and 0 <= row.near_edited <= 1
    by_print = {}
    for i, text in texts:
        assert by_print.setdefault(found[i].fingerprint, text) == text
    assert merkle.compare_with_next(frame.where("false")).count() == 0


def test_branches_lead_to_the_edits(spark):
    rows = [("a\nb\n\nc\nd", "a\nb\n\nc\nD", [(2, 3)]), ("a", "a", []), ("a\nb", "a\nX", [(1, 2)]), (None, "", []), ("a", "a\n\nb", [(2, 1), (2, 2)])]
    frame = spark.createDataFrame([r[:2] for r in rows], "a string, b string")
    trees = frame.select(merkle.hash_tree(F.col("a")).alias("a"), merkle.hash_tree(F.col("b")).alias("b"))
    found = trees.select(merkle.edited_paragraphs(F.col("a"), F.col("b")).alias("e")).collect()
    assert [[tuple(x) for x in r.e] for r in found] == [r[2] for r in rows]


def test_one_letter_more_leaves_a_long_paragraph_alike(spark):
    draw = random.Random(3)
    # Made-up words.
    text = " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 9))) for _ in range(400))
    rows = [(text, "x" + text, 0.95, 1), (text, text[:900] + text[960:], 0.9, 1), (text, text[::-1], 0, 0.05), (text, text, 1, 1), ("", None, 1, 1), (text, "", 0, 0)]
    frame = spark.createDataFrame([r[:2] for r in rows], "a string, b string")
    spans = (merkle.spans(merkle.leaves(F.col(name))) for name in "ab")
    for found, (*_, least, most) in zip(frame.select(merkle.likeness(*spans)).collect(), rows, strict=True):
        assert least <= found[0] <= most
