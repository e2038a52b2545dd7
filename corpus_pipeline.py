"""From raw documents to a training mixture, stage by stage.

Every stage takes (spark, docs, folder) and returns the documents it keeps; ``folder`` holds the other
tables. ``run`` writes each stage's result to the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.language import UNDETERMINED, identify_languages, learn_languages
from skytrace.llm.leaks import find_leaks
from skytrace.llm.lines import dedup_lines
from skytrace.llm.mixing import mix_sources
from skytrace.llm.simhash import near_duplicates
from skytrace.llm.store import keep, read


def packed(docs: DataFrame) -> DataFrame:
    """Id and text, and all other columns in a struct, where no operator's result can clash with them."""
    others = F.struct(*[F.col(c) for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", others.alias("row"))


def unpacked(result: DataFrame, columns: list[str]) -> DataFrame:
    return result.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter. Rows without an id go too,
    since no later decision could name them. If no document names its language, there is nothing to
    learn from, and all others stay."""
    named = docs.where("doc_id is not null")
    known = learn_languages(named)
    if not known.languages:
        return named
    told = identify_languages(packed(named), known)
    return unpacked(told.where(F.col("lang_pred") != UNDETERMINED), docs.columns)


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that a document with a smaller id has too, and bring ``n_chars`` up to date."""
    kept = unpacked(dedup_lines(packed(docs)), docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of every group of near copies, keep the document with the smallest id, and that once."""
    first = near_duplicates(docs, shingle_words=4, max_bits=4).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def no_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = find_leaks(docs, read(spark, folder, "benchmark"))
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in the mixture, with the words taken from each (``taken``, repeats counted).

    Each document comes out once with its whole text. Texts only have the target weights once a reader
    applies ``taken``: repeat the text ``taken div size`` times, then add its first ``taken % size`` words.
    The columns added replace those of the same name.
    """
    added = ["size", "source_size", "target", "taken"]
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in added]
    return mix_sources(docs, whole_rows=True).where("taken > 0").select(*columns, *added)


STAGES = [
    ("language", known_language),
    ("lines", own_lines),
    ("near copies", one_of_each_group),
    ("decontamination", no_benchmark),
    ("mixture", mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; readers must apply ``taken`` (see ``mixture``)."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
