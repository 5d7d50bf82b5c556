import random
import tracemalloc

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from pricetide.llm import jobs, language, quality


def test_quality_of_documents_it_has_not_seen(spark, docs, tables):
    grades = jobs.graded(spark.read.parquet(f"{tables}/labels.parquet"))
    unseen = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("test")), F.lit(3)) == 0
    model = quality.fit_grades(docs, grades.where(~unseen))
    assert (model.thresholds[1:] >= model.thresholds[:-1]).all()
    rows = quality.grade_documents(docs, model).join(grades.where(unseen).dropna(), "doc_id").collect()
    assert sum(r.selected == (r.grade > 0) for r in rows) / len(rows) > 0.95
    assert all(r.reach_probability <= r.expected_grade <= 2 for r in rows)


def selected_by_grade(spark, spoil):
    """Shares of made-up documents that are selected, by grade; ``spoil`` turns the words of every ninth into a worse text and its grade."""
    draw = random.Random(1)
    words = ["".join(draw.choices("aeionrstl", k=draw.randint(2, 8))) for _ in range(800)]
    texts = [draw.choices(words, k=draw.randint(100, 400)) for _ in range(900)]
    rows = [(i, *(spoil(text) if i % 9 == 0 else (" ".join(text), 2))) for i, text in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = quality.fit_grades(frame, frame.where("doc_id % 2 = 0").select("doc_id", "grade"))
    found = quality.grade_documents(frame.where("doc_id % 2 = 1"), model, grade=jobs.CLEAN)
    return {r.grade: r.share for r in found.groupBy("grade").agg(F.avg(F.col("selected").cast("int")).alias("share")).collect()}


def test_a_few_insults_in_a_long_text_are_enough(spark):
    # "blarg" and "snozz" stand for insults.
    shares = selected_by_grade(spark, lambda text: (" ".join([*text[:50], "Blarg,", *text[50:], "snozz!"]), 1))
    assert shares[1] <= 0.05 and shares[2] >= 0.98


def test_one_sentence_many_times_is_poor(spark):
    shares = selected_by_grade(spark, lambda text: (" ".join(text[:6] * 40), 0))
    assert shares[0] <= 0.05 and shares[2] >= 0.98


def test_quality_of_odd_rows(docs, odd_docs, spark):
    model = quality.fit_grades(odd_docs, spark.createDataFrame([(4, 1), (6, 0), (8, 2), (None, 1), (5, None)], "doc_id long, grade int"), rounds=5)
    rows = quality.grade_documents(odd_docs, model).collect()
    assert len(rows) == odd_docs.count()
    assert all((r.expected_grade, r.reach_probability, r.selected) == (0, 0, False) for r in rows if not r.text)
    assert quality.grade_documents(docs.where("false"), model).count() == 0
    assert (quality.fit_grades(docs.where("false"), jobs.graded(docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic")))).weights == 0).all()


def test_language_of_held_out_documents(spark, docs, tables):
    rows = jobs.document_language(spark, tables).join(docs.select("doc_id", "lang"), "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 200
    assert sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97


def test_texts_in_no_learned_language(spark, docs):
    draw = random.Random(1)
    # Made-up gibberish of random letters, then real sentences in languages that the documents lack.
    texts = [" ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 9))) for _ in range(80)) for _ in range(50)]
    texts += ["Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.", "Все люди рождаются свободными и равными в своем достоинстве и правах.", "人人生而自由，在尊严和权利上一律平等。他们赋有理性和良心，并应以兄弟关系的精神相对待。"]
    model = language.fit_languages(docs)
    found = language.identify_languages(spark.createDataFrame([(t,) for t in [*texts, "ok"]], "text string"), model).collect()
    assert {r.lang_known for r in found[:-1]} == {False} and {r.lang_pred for r in found} <= set(model.languages)
    lettered = docs.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    assert language.identify_languages(lettered, model).where("NOT lang_known").count() <= 0.002 * lettered.count()


def test_language_of_odd_rows(docs, odd_docs):
    rows = language.identify_languages(odd_docs, language.fit_languages(docs)).collect()
    assert {(r.doc_id, r.lang_pred, r.score) for r in rows if r.doc_id in (1, 2, 3)} == {(i, "und", 0.0) for i in (1, 2, 3)}
    assert all(0 < r.score <= 1 for r in rows if r.doc_id in (4, 5, 6))
    unlearned = language.fit_languages(docs.where("false"))
    assert {r.lang_pred for r in language.identify_languages(odd_docs, unlearned).collect()} == {"und"}


def test_scoring_many_texts_holds_few_arrays_at_once():
    # Made-up texts, 12 MB in all.
    texts = pa.array([f"{i} plain words in a row " * 50 for i in range(10_000)])
    weights = np.zeros((quality.BUCKETS, 1), np.float32)
    tracemalloc.start()
    quality.weighted_sums(texts, weights, quality.GRAM)
    for _ in quality._presences(texts):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 120e6
