"""Remove byte strings that occur more than once, by refining buckets of equal strings.

Places are put in buckets by the 64 bytes that start there. A bucket's places are told apart by the
buckets of later offsets: two neighbouring identifiers of length n make one of length 2n, which the
next step uses again, up to the full length. Only one place in every stretch is looked up at first:
the one whose 64 bytes have the smallest hash among all in a window of the full length. Equal windows
choose the same place, so windows without a partner there are settled at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.linking import whole_buckets
from skytrace.llm.store import keep

LENGTH = 200
GRAM = 64
#: Windows handled at a time.
BLOCK = 1 << 18
#: Different surroundings of one 64-byte string that one task compares; more are spread by window.
MAX_SURROUNDINGS = 50_000


def _pair(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Identifier of the string that two neighbouring or overlapping strings make."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x += b
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def identifiers(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the ``GRAM`` and ``LENGTH`` bytes starting at each place."""
    n = len(text) - 7
    ids = np.ndarray(n, "<u8", text, strides=(1,)).copy()
    ids, size, gram = _pair(ids, ids), 8, None
    while 2 * size <= LENGTH:
        ids = _pair(ids[:-size], ids[size:])
        size *= 2
        if size == GRAM:
            gram = ids
    rest = LENGTH - size
    return gram, _pair(ids[: len(ids) - rest], ids[rest:])


def _stretches(text: np.ndarray, usable: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows that choose the same place: first and last window, that place's identifier, and
    an identifier of everything from the first window's start to the last one's end."""
    gram, whole = identifiers(text)
    low = np.uint64((1 << 20) - 1)
    least = (gram & ~low) | np.arange(len(gram), dtype=np.uint64)  # equal hashes: the leftmost place
    size, span = 1, LENGTH - GRAM + 1
    while 2 * size <= span:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least = np.minimum(least[: len(least) - (span - size)], least[span - size :])
    at = np.flatnonzero(usable)
    chosen = least[at]
    cut = np.flatnonzero((at[1:] != at[:-1] + 1) | (chosen[1:] != chosen[:-1])) + 1
    first, last = at[np.append(0, cut)], at[np.append(cut - 1, len(at) - 1)]
    place = (least[first] & low).astype(np.int64)
    inside = ((last - first) * 1024 + place - first).astype(np.uint64)
    return first, last, gram[place], _pair(_pair(whole[first], whole[last]), inside)


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """The texts' bytes block by block: bytes, which windows lie in one text, text offsets, block start."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    for start in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, BLOCK):
        n = min(BLOCK, int(offsets[-1]) - LENGTH + 1 - start)
        usable = np.ones(n, bool)
        for end in offsets[np.searchsorted(offsets, start, "right") : np.searchsorted(offsets, start + n + LENGTH)]:
            usable[max(0, end - LENGTH + 1 - start) : max(0, end - start)] = False
        if usable.any():
            yield data[start : start + n + LENGTH - 1], usable, offsets, start


def _find_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text, usable, offsets, start in _blocks(batch["text"]):
            first, last, bucket, around = _stretches(text, usable)
            row = np.searchsorted(offsets, start + first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"].take(pa.array(row)), batch["sum"].take(pa.array(row)),
                    pa.array(start + first - offsets[row]), pa.array((last - first).astype(np.int16)),
                    pa.array(bucket.view(np.int64)), pa.array(around.view(np.int64)),
                ],
                ["id", "sum", "start", "more", "bucket", "around"],
            )


def _windows(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of the rows' ``bytes``: row, offset and identifier."""
    column = table["bytes"].combine_chunks() if isinstance(table, pa.Table) else table["bytes"]
    rows, places, names = [], [], []
    for text, usable, offsets, start in _blocks(column):
        at = np.flatnonzero(usable)
        row = np.searchsorted(offsets, start + at, "right") - 1
        rows.append(row)
        places.append(start + at - offsets[row])
        names.append(identifiers(text)[1][at])
    return tuple(np.concatenate(x) if x else np.zeros(0, np.int64) for x in (rows, places, names))


def _compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of windows found in two surroundings of a bucket, or in one that itself is repeated."""
    for table, starts in whole_buckets(batches, 20_000):
        row, place, name = _windows(table)
        bucket = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
        times = np.minimum(table["times"].to_numpy(), 2)
        key = _pair(name.astype(np.uint64), bucket[row].astype(np.uint64))
        order = np.argsort(key, kind="stable")
        edge = np.flatnonzero(np.append(True, key[order][1:] != key[order][:-1]))
        total = np.add.reduceat(times[row[order]], edge) if len(edge) else edge
        found = np.zeros(len(key), bool)
        found[order] = np.repeat(total > 1, np.diff(np.append(edge, len(key))))
        found &= times[row] == 1  # the others are removed anyway
        row, place = row[found], place[found]
        if not len(row):
            continue
        cut = np.flatnonzero((row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)) + 1
        first, last = np.append(0, cut), np.append(cut - 1, len(row) - 1)
        own = pa.array(row[first])
        begin = table["start"].to_numpy()[row[first]]
        yield pa.RecordBatch.from_arrays(
            [
                table["id"].combine_chunks().take(own), table["sum"].combine_chunks().take(own),
                pa.array(begin + place[first]), pa.array(begin + place[last] + LENGTH),
            ],
            ["id", "sum", "a", "b"],
        )


def _each_window(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row, place, name = _windows(batch)
        own = pa.array(row)
        yield pa.RecordBatch.from_arrays(
            [
                batch["id"].take(own), batch["sum"].take(own), pa.array(batch["start"].to_numpy()[row] + place),
                batch["times"].take(own), pa.array(name.astype(np.uint64).view(np.int64)),
            ],
            ["id", "sum", "a", "times", "name"],
        )


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        removed, spans, kept = [], [], []
        for text, found in zip(batch["text"], batch["spans"]):
            text, found = text.as_py(), found.values
            parts, at, n = [], 0, 0
            if found is not None and len(found):
                a, b = (found.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(a, kind="stable")
                a, b = a[order], np.maximum.accumulate(b[order])
                new = np.flatnonzero(np.append(True, a[1:] > b[:-1]))
                for begin, end in zip(a[new].tolist(), b[np.append(new[1:] - 1, len(b) - 1)].tolist()):
                    parts.append(text[at:begin])
                    at, n = end, n + 1
            parts.append(text[at:])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            spans.append(n)
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())],
            ["id", "kept", "n_removed", "n_spans"],
        )


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every byte covered by a ``LENGTH``-byte string that also starts anywhere else.

    Strings are judged on the input texts as UTF-8 bytes; they don't span texts, and places in the same
    text count, overlapping ones too. Returns per input row: the id, ``kept`` (the remaining bytes),
    ``n_removed`` (bytes) and ``n_spans`` (maximal removed runs). Null texts are empty. Repeated rows are
    texts of their own, so long ones are removed as each other's copies.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    # rows may share an id, so their text tells them apart as well
    texts = docs.select(F.col(id_col).alias("id"), F.hash(text).alias("sum"), text.cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()

    stretches = keep(
        texts.where(F.length("text") >= LENGTH).mapInArrow(
            _find_stretches, f"id {kind}, sum int, start long, more short, bucket long, around long"
        ),
        "stretches",
    )
    # Written first, so that the join can split a very common string over tasks.
    buckets = stretches.groupBy("bucket").agg(
        F.count("*").alias("n"), (F.min("around") == F.max("around")).alias("alike")
    ).where("n > 1").select("bucket", "alike")
    shared = keep(stretches.join(keep(buckets, "buckets"), "bucket"), "shared")
    span = (F.col("start").alias("a"), (F.col("start") + F.col("more") + LENGTH).alias("b"))
    settled = shared.where("alike").select("id", "sum", *span)

    # Strings with different surroundings: equal surroundings are settled too, and one place stands for
    # each; then the windows of the different ones are compared.
    mixed = shared.where("not alike")
    places = [F.first(c).alias(c) for c in ("id", "sum", "start", "more")]
    different = keep(mixed.groupBy("bucket", "around").agg(F.count("*").alias("times"), *places), "surroundings")
    repeated = different.where("times > 1").select("bucket", "around")
    settled = settled.unionAll(mixed.join(repeated, ["bucket", "around"]).select("id", "sum", *span))

    crowded = different.groupBy("bucket").count().where(F.col("count") > MAX_SURROUNDINGS)
    crowded = keep(crowded.select("bucket", F.lit(True).alias("many")), "crowded")
    asked = (
        different.join(crowded, "bucket", "left").withColumn("crowded", F.coalesce("many", F.lit(False)))
        .groupBy(F.col("id").alias("_id"), F.col("sum").alias("_sum"))
        .agg(F.collect_list(F.struct("bucket", "times", "start", "more", "crowded")).alias("asked"))
    )
    same_text = F.col("id").eqNullSafe(F.col("_id")) & (F.col("sum") == F.col("_sum"))
    cuts = F.transform("asked", lambda p: F.struct(
        p["bucket"].alias("bucket"), p["times"].alias("times"), p["start"].alias("start"), p["crowded"].alias("crowded"),
        F.substring(F.col("text"), (p["start"] + 1).cast("int"), p["more"] + LENGTH).alias("bytes"),
    ))
    pieces = keep(
        texts.join(asked, same_text).select("id", "sum", F.explode(cuts).alias("p")).select("id", "sum", "p.*"), "pieces"
    )
    compared = (
        pieces.where("not crowded").repartition("bucket").sortWithinPartitions("bucket")
        .mapInArrow(_compare, f"id {kind}, sum int, a long, b long")
    )
    windows = pieces.where("crowded").mapInArrow(_each_window, f"id {kind}, sum int, a long, times long, name long")
    twice = windows.groupBy("name").agg(F.sum("times").alias("n")).where("n > 1").select("name")
    spread = windows.join(twice, "name").select("id", "sum", "a", (F.col("a") + LENGTH).alias("b"))

    spans = settled.unionAll(compared).unionAll(spread).groupBy(F.col("id").alias("_id"), F.col("sum").alias("_sum")).agg(
        F.collect_list(F.struct("a", "b")).alias("spans")
    )
    cut = texts.join(spans, same_text, "left").select("id", "text", "spans")
    return cut.mapInArrow(_cut, f"id {kind}, kept binary, n_removed long, n_spans long").withColumnRenamed("id", id_col)
