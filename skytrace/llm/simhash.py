"""SimHash near-duplicates: fingerprints, and links between those that differ in few bits.

Fingerprints are ordered by Gray rank, so that neighbours share bit patterns. Groups of them are
summed up in the nodes of a tree: the bits that all have set and those that none has. Two nodes
differ in at least the bits that one always has and the other never; where these exceed the
allowed distance, both groups are skipped as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.linking import components, meet_in_buckets, merge, whole_buckets
from skytrace.llm.store import keep

SEED = 42
#: Bytes of a text whose words are held at a time.
TEXT_BLOCK = 1 << 20
#: Fingerprints compared in one task at a time; larger buckets are cut.
MAX_BUCKET = 16_384
LEAF = 16


def _word_blocks(text: bytes, overlap: int) -> Iterator[list[bytes]]:
    """Lower-cased words of the text, block by block; each block repeats the last ``overlap`` words."""
    carried: list[bytes] = []
    at = 0
    while at < len(text):
        end = at + TEXT_BLOCK
        while end < len(text) and not text[end : end + 1].isspace():
            end += 1
        words = carried + text[at:end].lower().split()
        yield words
        carried, at = words[len(words) - min(overlap, len(words)) :], end


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """64-bit SimHash over the XXH64 hashes of the text's word shingles, repeats included.

    A bit is set if it is set in over half the hashes. A text with fewer words than a shingle is one
    shingle; a text without words (or null) has fingerprint 0.
    """
    ones, n, words = np.zeros(64, np.int64), 0, []
    for words in _word_blocks(text or b"", shingle_words - 1):
        ends = np.cumsum([len(w) + 1 for w in words]).tolist()
        starts = [0, *ends]
        line = b" ".join(words)
        hashes = [xxhash.xxh64_intdigest(line[a : b - 1], SEED) for a, b in zip(starts, ends[shingle_words - 1 :])]
        if hashes:
            bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8), bitorder="little")
            ones += bits.reshape(-1, 64).sum(axis=0, dtype=np.int64)
            n += len(hashes)
    if not n and words:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0]) if n else 0


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str, text_col: str) -> DataFrame:
    """One row per document: ``doc_id`` and ``bits``, the fingerprint as a signed long."""
    kind = docs.schema[id_col].dataType.simpleString()

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch["text"]), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(hashed, f"doc_id {kind}, bits long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the sequence of Gray codes."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def link_codes(codes: np.ndarray, bucket: np.ndarray, max_bits: int, root: np.ndarray) -> None:
    """Merge in ``root`` all codes of one bucket that differ in at most ``max_bits`` bits.

    Rows come ordered by bucket, and by Gray rank within it. All buckets share one tree: a pair of nodes is
    left out where no bucket reaches into both, or where their patterns differ in too many bits.
    """
    n = len(codes)
    leaves = -(-n // LEAF)
    padded, owner = (np.pad(x, (0, leaves * LEAF - n), "edge").reshape(leaves, LEAF) for x in (codes, bucket))
    levels = [(np.bitwise_and.reduce(padded, axis=1), np.bitwise_and.reduce(~padded, axis=1), owner[:, 0], owner[:, -1])]
    while len(levels[-1][0]) > 1:
        pairs = [np.pad(x, (0, len(x) % 2), "edge").reshape(-1, 2) for x in levels[-1]]
        levels.append((*(np.bitwise_and.reduce(x, axis=1) for x in pairs[:2]), pairs[2][:, 0], pairs[3][:, 1]))
    a = b = np.zeros(1, np.int64)
    for ones, zeros, first, last in levels[-2::-1]:
        a, b = (np.concatenate([2 * x + i for i in add]) for x, add in ((a, (0, 0, 1, 1)), (b, (0, 1, 0, 1))))
        near = (a <= b) & (b < len(ones))
        a, b = a[near], b[near]
        near = (last[a] >= first[b]) & (np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b])) <= max_bits)
        a, b = a[near], b[near]
    for i in range(0, len(a), 4096):
        pair_a, pair_b = a[i : i + 4096], b[i : i + 4096]
        near = np.bitwise_count(padded[pair_a][:, :, None] ^ padded[pair_b][:, None, :]) <= max_bits
        k, x, y = np.nonzero(near & (owner[pair_a][:, :, None] == owner[pair_b][:, None, :]))
        merge(root, np.minimum(pair_a[k] * LEAF + x, n - 1), np.minimum(pair_b[k] * LEAF + y, n - 1))


def near_codes(codes: DataFrame, max_bits: int, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``bits`` at most ``max_bits`` apart.

    The 64 bits are cut into ``max_bits`` + 2 blocks. Codes that near agree in two blocks at least, so
    those that share two blocks form the upper nodes of the index; below them, Gray order decides.
    """
    cuts = [round(i * 64 / (max_bits + 2)) for i in range(max_bits + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    shared = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)
    ]))
    rows = codes.select("bits", shared.alias("bucket"), F.xxhash64("bits").alias("salt"))

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_buckets(batches):
            bits = table["bits"].to_numpy().view(np.uint64)
            bucket = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
            order = np.lexsort((gray_rank(bits), bucket))
            bits, root = bits[order], np.arange(len(bits))
            link_codes(bits, bucket, max_bits, root)
            moved = np.flatnonzero(root != np.arange(len(root)))
            a, b = bits[moved].view(np.int64), bits[root[moved]].view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    met = meet_in_buckets(rows, max_bucket).select("bucket", "bits")
    return met.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(linked, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by at most ``max_bits`` differing bits.

    Returns one row per input row: the id, ``fingerprint`` (16 hex digits) and ``component_id``, the
    smallest id that a chain of links reaches. Texts without words (null ones too) have fingerprint
    zero and are linked like any other. Repeated rows share a fingerprint and so a group. A null id is
    only named where a group has no other.
    """
    prints = keep(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    codes = keep(prints.select("bits").distinct(), "codes")
    groups = components(near_codes(codes, max_bits))
    # Both sides of the last join are written first, so that it can split a large group over tasks.
    placed = prints.join(groups, prints["bits"] == groups["node"], "left").select(
        "doc_id", "bits", F.coalesce("component", "bits").alias("group")
    )
    placed = keep(placed, "placed")
    names = keep(placed.groupBy("group").agg(F.min("doc_id").alias("component_id")), "names")
    return placed.join(names, "group").select(
        F.col("doc_id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )
