"""Fingerprints of documents as hash trees over their sections, paragraphs and short spans.

A section ends at a blank line, a paragraph at a line's end. Each branch's digest is the
hash of those below it, so equal roots mean equal texts, and where two roots differ the
differing branches lead to the edited paragraphs. The leaves are spans that end with a word,
so those behind an edit are soon the same again; they show how much two texts have in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricetide.llm.sweep import carry_forward

# At least 24 characters and on to the end of the word; 64 where no word ends, and what is left.
SPAN = r"[^\n]{24,64}?(?=\s|$)|[^\n]{1,64}"


def _joined(digests: Column) -> Column:
    return F.sha2(F.concat_ws("", digests), 256)


def leaves(text: Column) -> Column:
    """The digests of a text's spans, by section and paragraph; null is empty."""
    sections = F.split(F.coalesce(text, F.lit("")), r"\n(?=[ \t\r]*\n)", -1)
    return F.transform(sections, lambda s: F.transform(F.split(s, "\n", -1), lambda p: F.transform(F.regexp_extract_all(p, F.lit(SPAN), F.lit(0)), lambda span: F.sha2(span, 256))))


def hash_tree(text: Column) -> Column:
    """A struct of ``root`` (hex) and ``sections``, each with its ``digest`` and its ``paragraphs``' digests; null is empty."""
    sections = F.transform(leaves(text), lambda s: F.transform(s, _joined))
    branches = F.transform(sections, lambda p: F.struct(_joined(p).alias("digest"), p.alias("paragraphs")))
    return F.struct(_joined(F.transform(branches, lambda b: b["digest"])).alias("root"), branches.alias("sections"))


def root(tree_leaves: Column) -> Column:
    """The root alone of the tree over these :func:`leaves`."""
    return _joined(F.transform(tree_leaves, lambda s: _joined(F.transform(s, _joined))))


def edited_paragraphs(tree: Column, other: Column) -> Column:
    """Where ``other`` differs: structs of ``section`` and ``paragraph`` (from 1), looking only below sections that differ."""
    pairs = F.transform(F.sequence(F.lit(1), F.greatest(F.size(tree["sections"]), F.size(other["sections"]))), lambda i: F.struct(i.alias("i"), F.get(tree["sections"], i - 1).alias("a"), F.get(other["sections"], i - 1).alias("b")))
    differing = F.filter(pairs, lambda p: ~p["a"]["digest"].eqNullSafe(p["b"]["digest"]))
    count = lambda branch: F.coalesce(F.size(branch["paragraphs"]), F.lit(0))
    below = F.transform(differing, lambda p: F.filter(
        F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), count(p["a"]), count(p["b"]))), lambda j: F.when(~F.get(p["a"]["paragraphs"], j - 1).eqNullSafe(F.get(p["b"]["paragraphs"], j - 1)), F.struct(p["i"].alias("section"), j.alias("paragraph")))),
        lambda x: x.isNotNull()))
    return F.when(tree["root"] == other["root"], F.array().cast("array<struct<section:int,paragraph:int>>")).otherwise(F.flatten(below))


def spans(tree_leaves: Column) -> Column:
    """The distinct :func:`leaves` of a tree, shortened to 32 bits each."""
    return F.array_distinct(F.transform(F.flatten(F.flatten(tree_leaves)), lambda digest: F.hash(digest)))


def likeness(mine: Column, other: Column) -> Column:
    """Twice the spans in common over the spans of both, 0 to 1; two texts without any are alike."""
    total = F.size(mine) + F.size(other)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(mine, other)) / total)


def compare_with_next(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text, a half-rewritten version of it, and the next document by ascending id.

    The edited text is the original with its last ``floor(n_chars / 2)`` characters
    replaced by as many from the start of the next text (all, if it has fewer); after the
    last document comes the first. One row per id: of rows with one id the longest text
    counts, then the greatest; null ids are one id, before all others. Null texts are empty.

    Columns: the id, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (tree roots), ``near_edited`` and ``near_next`` (likeness).
    """
    rows = docs.select(docs[id_column].alias("id"), F.coalesce(docs[text_column], F.lit("")).alias("text")).withColumn("n", F.char_length("text"))
    # Structs of an id are equal for null ids too, so texts stay where grouping dealt them when they are joined.
    texts = rows.groupBy(F.struct("id").alias("key")).agg(F.max(F.struct("n", "text")).alias("whole")).select("key", "whole.text")
    # Lengths alone say where each text's neighbour is needed; the texts themselves are not sorted.
    known = rows.groupBy("id").agg(F.max("n").alias("n")).withColumn("this", F.struct("id", "n"))
    last = known.agg(F.max("this")).first()[0]
    around = F.struct(*(F.lit(value).cast(known.schema["this"].dataType[name].dataType).alias(name) for name, value in last.asDict().items())) if last else F.col("before")
    before = carry_forward(known, ["id"], "this", "before", before=True).select(F.struct("id").alias("key"), F.coalesce("before", around).alias("before"))
    heads = texts.join(before, "key").select(
        F.struct("before.id").alias("to"), F.substring(texts["text"], F.lit(1), F.floor(F.col("before.n") / 2).cast("int")).alias("head"), spans(leaves(texts["text"])).alias("next_spans"))
    n = F.char_length("text")
    joined = texts.join(heads, texts["key"] == heads["to"]).select(
        "key.id", "text", n.alias("n_chars"), F.concat(F.substring("text", F.lit(1), (n - F.floor(n / 2)).cast("int")), "head").alias("edited"), "next_spans")
    trees = joined.select(F.col("id").alias(id_column), F.col("n_chars").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), leaves(F.col("text")).alias("own"), leaves(F.col("edited")).alias("after"), "next_spans")
    marked = trees.select("*", root(F.col("own")).alias("fingerprint"), root(F.col("after")).alias("edited_fingerprint"), spans(F.col("own")).alias("own_spans"))
    return marked.select(
        id_column, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("own_spans"), spans(F.col("after"))).alias("near_edited"), likeness(F.col("own_spans"), F.col("next_spans")).alias("near_next"))
