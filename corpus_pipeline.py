"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, tables)`` and gives the documents it keeps;
the last one gives the packed pieces. ``tables`` is the folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import language, line_dedup, near_dedup, packing, quality
from pricetide.llm.encoders import tokenizer_path
from pricetide.llm.jobs import BYTE_BPE, CLEAN, graded
from pricetide.llm.membership import with_possible
from pricetide.llm.storage import stored
from pricetide.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are more likely poor or toxic than good and clean; also null and empty ones."""
    model = quality.fit_grades(docs, graded(read_table(spark, tables, "labels")))
    return quality.grade_documents(docs, model, grade=CLEAN).where("selected").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents in no learned language, those without letters and those whose language is a toss-up."""
    model = language.fit_languages(docs)
    return language.identify_languages(docs, model).where(F.col("lang_known") & (F.col("score") >= 0.5)).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one copy of every line; documents of which no text is left go."""
    rest = line_dedup.drop_repeated_lines(docs)
    changed = rest.withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return changed.where("lines_dropped = 0 OR trim(text) <> ''").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    copies = stored(near_dedup.near_duplicates(docs).where("NOT kept").select(F.col("doc_id").alias("copy")), "copies")
    marked = with_possible(docs, "doc_id", copies, "maybe a copy")
    single = marked.where("NOT `maybe a copy`").select(docs.columns)
    return single.unionByName(marked.where("`maybe a copy`").select(docs.columns).join(copies, F.col("doc_id") == F.col("copy"), "left_anti"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Cut all that is left into sequences of 1,024 tokens."""
    return packing.pack(docs, tokenizer_path(BYTE_BPE))


STAGES = [
    ("quality classifier", keep_good_text),
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("MinHash near-dedup", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to ``documents``; each but the last is written before the next one reads it."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables)
