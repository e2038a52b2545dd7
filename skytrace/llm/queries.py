"""The corpus operators over a table folder: each function takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.chat import format_conversations, read_turns, text_parts, unescape
from skytrace.llm.filter_audit import filter_interactions, text_faults
from skytrace.llm.infill import fill_in_middle, restored
from skytrace.llm.language import identify_languages, learn_languages
from skytrace.llm.language_model import learn_model, score_texts
from skytrace.llm.leaks import find_leaks
from skytrace.llm.licenses import scan_licenses
from skytrace.llm.lines import dedup_lines
from skytrace.llm.mixing import mix_sources
from skytrace.llm.simhash import near_duplicates
from skytrace.llm.store import read
from skytrace.llm.substrings import remove_repeats
from skytrace.llm.tokens import count_tokens
from skytrace.llm.vectors import linked_vectors


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document enter a mixture in which sources weigh 1, 2, 3 in turn."""
    mixed = mix_sources(read(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of each document."""
    return near_duplicates(read(spark, folder, "documents"))


def shared_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: lines, lines dropped because another document has them, digest of the rest."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    return dedup_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations and digest what is read back from the formatted text."""
    chats = format_conversations(turns, text_parts(F.coalesce("text", F.lit(""))))
    back = chats.select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], "")).alias("trained"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: license names by place, the labels of all license passages, and a score."""
    found = scan_licenses(read(spark, folder, "documents").select("doc_id", "text"))
    names = F.filter("found", lambda m: m["name"])
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("long").alias("n_base"),
        F.array_min(names["start"]).alias("first_word"),
        F.array_max(names["start"]).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max("found.share"), F.lit(0.0)).alias("score"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of 2048 tokens."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    counts = count_tokens(read(spark, folder, "documents"), vocabulary, drops_white_space=True)
    return counts.withColumn("over_limit", F.col("n_tokens") > 2048)


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, learnt from the documents outside the held-out quarter."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2)
    known = learn_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs.drop("lang"), known).select("doc_id", "held_out", "lang_pred", "score")


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding: near-duplicates of the same label, their group, and whether it is the one kept."""
    return linked_vectors(read(spark, folder, "embeddings"))


def repeated_text_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: what is left after removing all 200-byte strings that occur more than once."""
    cut = remove_repeats(read(spark, folder, "documents"))
    return cut.select(
        "doc_id", (F.length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, each with the item and the edits between them."""
    return find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove in each order of applying them, by source, and what good text that costs."""
    verdicts = text_faults(read(spark, folder, "documents"))
    labels = read(spark, folder, "labels").groupBy(F.col("doc_id").alias("_id")).agg(
        F.max(F.col("quality") == 1).alias("good_lost"), F.max(F.col("toxic") == 1).alias("toxic_lost")
    )
    marked = verdicts.join(labels, F.col("doc_id") == F.col("_id"), "left")
    return filter_interactions(marked, ["A", "B", "C", "D", "E"], ["good_lost", "toxic_lost"])


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of each document by a suffix tree learnt from the documents outside the held-out seventh."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    scores = score_texts(docs, learn_model(docs.where(~F.coalesce(held_out, F.lit(False)))))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def middle_filling(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's parts and form as a fill-in-the-middle text, with digests of it and of the text restored from it."""
    made = fill_in_middle(read(spark, folder, "documents"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
