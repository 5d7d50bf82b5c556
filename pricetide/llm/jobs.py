"""The operators with production parameters, each over its whole table.

Every job takes ``(spark, tables)``; ``tables`` is a folder that holds ``documents``,
``labels``, ``embeddings`` and ``pages`` as Parquet datasets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricetide.llm import alignment, language, language_model, line_dedup, merkle, near_dedup, neighbours, packing, piece_transducer, quality, token_counts, url_rules
from pricetide.llm.encoders import tokenizer_path
from pricetide.sources.tables import read_table

BYTE_BPE = "byte_bpe_50k.json"
PIECE_BPE = "piece_bpe_32k.model"

# The grade of good text that is not toxic.
CLEAN = 2

URL_RULES = """
    SELECT * FROM VALUES
      ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
      ('net', '/es/', 'block'), ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""


def graded(labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``grade``: 0 for poor text, 1 for good text that is toxic, 2 for good text that is not."""
    good, toxic = F.col("quality"), F.col("toxic")
    return labels.select("doc_id", F.when(good == 0, 0).when((good == 1) & (toxic == 1), 1).when((good == 1) & (toxic == 0), CLEAN).alias("grade"))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are well written and not toxic? Grades every document from the rated ones."""
    docs = read_table(spark, tables, "documents")
    model = quality.fit_grades(docs, graded(read_table(spark, tables, "labels")))
    return quality.grade_documents(docs.select("doc_id", "text"), model, grade=CLEAN).drop("text")


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = read_table(spark, tables, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, by a hash of their id, that language models never learn from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def document_language(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = read_table(spark, tables, "documents")
    model = language.fit_languages(docs.where(~held_out(F.col("doc_id"))))
    found = language.identify_languages(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which pages may be used? Judges every page's url by the rule that covers it most closely."""
    return url_rules.judge_urls(read_table(spark, tables, "pages"), spark.sql(URL_RULES))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    return packing.pack(read_table(spark, tables, "documents"), tokenizer_path(BYTE_BPE), with_ids=False)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """How many tokens has each document, and is it longer than 1,024?"""
    return token_counts.count_tokens(read_table(spark, tables, "documents"), tokenizer_path(BYTE_BPE))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables, "documents").select("doc_id", "text"))


def document_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """The SentencePiece ids of every document, and whether decoding them gives its text back."""
    decoded = piece_transducer.encode_and_decode(read_table(spark, tables, "documents").select("doc_id", "text"), tokenizer_path(PIECE_BPE))
    return decoded.select("doc_id", F.size("ids").alias("n_pieces"), "ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of a half-rewritten version, and how alike they are."""
    return merkle.compare_with_next(read_table(spark, tables, "documents"))


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_dedup.near_duplicates(read_table(spark, tables, "documents"), shingle_words=3, percent=85)


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """How likely is every document under a language model of the four fifths that are not held out?"""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = language_model.score_texts(read_table(spark, tables, "documents"), ~held_out)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How do the byte-level tokens and the pieces of every document correspond?"""
    return alignment.align_tokens(read_table(spark, tables, "documents"), tokenizer_path(BYTE_BPE), tokenizer_path(PIECE_BPE))
