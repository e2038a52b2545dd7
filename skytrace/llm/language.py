"""Language identification by n-gram filters that answer for all languages at once.

A Bloom filter holds the common n-grams of every language. Its slots are bit masks, one bit per
language, so looking up an n-gram gives all languages that have it. A text's language is the one with
most of its n-grams, after taking off those that a filter this full is expected to find by chance.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNDETERMINED = "und"
SLOTS = 1 << 22
#: Multipliers of the filter's hash functions.
HASHES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: ASCII letters in lower case; every other ASCII byte becomes a space.
LETTERS = bytes(b if b > 127 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
SPACES = 0x20202020
#: Bytes of text whose n-grams are held at a time; a longer text comes in several pieces.
BLOCK = 1 << 18


class LanguageFilter(NamedTuple):
    languages: list[str]
    slots: np.ndarray  # for each group of 64 languages, one mask per slot
    chance: np.ndarray  # by language, how often an unknown n-gram is found


def _slots(grams: np.ndarray) -> Iterator[np.ndarray]:
    shift = np.uint64(64 - SLOTS.bit_length() + 1)
    for m in HASHES:
        yield ((grams + np.uint64(1)) * np.uint64(m)) >> shift


class Grams(NamedTuple):
    rows: np.ndarray  # numbers of the texts
    starts: np.ndarray  # where the n-grams of each start
    grams: np.ndarray


def _blocks(texts: Iterable[bytes]) -> Iterator[Grams]:
    """The 4-byte grams of the texts, about ``BLOCK`` at a time. Each text counts as standing between
    two spaces on both sides. Grams that lie in no text are ``SPACES``."""
    rows: list[int] = []
    pieces: list[bytes] = []
    size = 0

    def block() -> Grams:
        data = b"".join(pieces) + b"   "
        ends = np.cumsum([0, *map(len, pieces)])
        grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,)).astype(np.uint64)
        for k in (1, 2, 3):  # these run on into the next piece
            grams[ends[1:] - k] = SPACES
        return Grams(np.array(rows), ends[:-1], grams)

    for row, text in enumerate(texts):
        length = len(text) + 4
        for at in range(0, length, BLOCK):
            piece = text[max(0, at - 2) : at + BLOCK + 1].translate(LETTERS)
            piece = piece if at else b"  " + piece
            rows.append(row)
            pieces.append(piece.ljust(min(BLOCK, length - at) + 3))
            size += len(piece)
            if size >= BLOCK:
                yield block()
                rows, pieces, size = [], [], 0
    if pieces:
        yield block()


def learn_languages(
    docs: DataFrame, lang_col: str = "lang", text_col: str = "text", max_docs: int = 20_000, min_share: float = 2e-5
) -> LanguageFilter:
    """Fit the filter on labelled documents: at most about ``max_docs`` of each language, chosen by hash.

    A language has an n-gram if that makes up at least ``min_share`` of its n-grams, and a quarter of its
    share in any other language, which keeps out borrowed words and wrong labels. So a language has
    50,000 n-grams at most, and the filter's size depends on the languages alone.
    """
    labelled = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageFilter([], np.zeros((1, SLOTS), np.uint64), np.zeros(0))
    bound = F.lit(0.0)
    for lang, n in sizes.items():
        bound = F.when(F.col("lang") == lang, F.lit(min(1.0, max_docs / n))).otherwise(bound)
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = labelled.where(draw < bound).select("lang", F.col("text").cast("binary").alias("text"))

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch["lang"].to_pylist(), object)
            texts = np.array([*(t.as_py() for t in batch["text"]), b""], object)[:-1]
            for lang in sorted(set(langs)):
                parts = [np.unique(b.grams, return_counts=True) for b in _blocks(list(texts[langs == lang]))]
                grams, place = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
                n = np.bincount(place, np.concatenate([p[1] for p in parts])).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"]
                )

    counts = sample.mapInArrow(counted, "lang string, gram long, n long").where(F.col("gram") != SPACES)
    counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    common = counts.join(F.broadcast(totals), "lang").select("lang", "gram", (F.col("n") / F.col("total")).alias("share"))
    rows = common.where(F.col("share") >= min_share).toPandas()  # at most 1 / min_share rows per language
    rows = rows[rows["share"] >= rows.groupby("gram")["share"].transform("max") / 4]

    slots = np.zeros((-(-len(languages) // 64), SLOTS), np.uint64)
    chance = np.zeros(len(languages))
    for i, lang in enumerate(languages):
        bit = np.uint64(1 << i % 64)
        for slot in _slots(rows.loc[rows["lang"] == lang, "gram"].to_numpy(np.uint64)):
            slots[i // 64, slot] |= bit
        chance[i] = np.count_nonzero(slots[i // 64] & bit) / SLOTS
    return LanguageFilter(languages, slots, chance ** len(HASHES))


def _has_letter(text: bytes) -> bool:
    # piece by piece; the overlap holds any letter that a cut would split
    pieces = (text[at : at + BLOCK + 3] for at in range(0, len(text), BLOCK))
    return any(
        piece.translate(LETTERS, b" ").strip(b" ") and any(c.isalpha() for c in piece.decode(errors="replace"))
        for piece in pieces
    )


def identify_languages(docs: DataFrame, known: LanguageFilter, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Predict each text's language.

    Returns the input's columns plus ``lang_pred`` and ``score``, the share of the text's n-grams that the
    predicted language has, from 0 to 1. Texts that are null or hold no letter get ``und`` and 0, as do all
    texts if no language was learnt. Ties go to the first language in code-point order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def predicted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, slots, chance = shared.value
        for batch in batches:
            column = batch.column(text_at).cast(pa.binary())
            texts = lambda: (t.as_py() or b"" for t in column)  # one at a time
            n, found = np.zeros(len(batch), np.int64), np.zeros((len(languages), len(batch)), np.int64)
            for rows, starts, grams in _blocks(texts()):
                known_gram = grams != SPACES
                np.add.at(n, rows, np.add.reduceat(known_gram.astype(np.int64), starts))
                first, second = _slots(grams)
                for k in range(len(languages)):
                    if k % 64 == 0:
                        masks = slots[k // 64][first] & slots[k // 64][second] & np.where(known_gram, ~np.uint64(0), np.uint64(0))
                    has = ((masks >> np.uint64(k % 64)) & np.uint64(1)).astype(np.int32)
                    np.add.at(found[k], rows, np.add.reduceat(has, starts))
            shares = found / np.maximum(n, 1)
            shares = np.clip((shares - chance[:, None]) / (1 - chance[:, None]), 0, 1)
            best = shares.argmax(axis=0) if languages else np.zeros(len(batch), int)
            sure = [bool(languages) and _has_letter(text) for text in texts()]
            answers = [languages[k] if ok else UNDETERMINED for k, ok in zip(best, sure)]
            scores = [float(shares[k, j]) if ok else 0.0 for j, (k, ok) in enumerate(zip(best, sure))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(answers, pa.string()), pa.array(scores, pa.float64())], names=out.names
            )

    kept = docs.drop("lang_pred", "score")
    from pyspark.sql.types import DoubleType, StringType, StructType

    out = StructType([*kept.schema.fields]).add("lang_pred", StringType()).add("score", DoubleType())
    text_at = kept.columns.index(text_col)
    return kept.mapInArrow(predicted, out)
