"""Benchmark decontamination: find benchmark passages in documents, small edits included.

A passage that was changed by at most k edits still shares a known number of its character q-grams
with the original, and these lie on neighbouring diagonals (place in the document minus place in
the passage). So shared q-grams are counted in overlapping bands of diagonals, and only regions that
reach the number are compared letter by letter.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of the q-grams: one machine word.
Q = 8
#: Shorter passages must stand in a text word for word, without any edit.
MIN_EDITED = 40
#: Bytes of benchmark text searched for in one pass over the documents.
BLOCK = 4 << 20
#: Bytes of document text scanned at a time.
SCAN = 1 << 20
#: Pairs of equal q-grams, and cells of alignments, that are held at a time.
PAIRS = 1 << 23
CELLS = 1 << 20
MARKS = 1 << 22


class Passages(NamedTuple):
    ids: pa.Array
    texts: list[bytes]  # short ones with a space on both sides, so that they begin and end with a word
    budget: np.ndarray  # edits allowed
    needed: np.ndarray  # q-grams still shared after so many edits
    grams: np.ndarray  # of all passages, sorted; with the passage and place of each
    passage: np.ndarray
    place: np.ndarray
    marks: np.ndarray  # slots of the q-grams' hashes, a first sieve


def normalise(text: bytes) -> bytes:
    """Lower-case A-Z, and one space for every run of ASCII white space."""
    text = text.lower().translate(bytes(32 if 9 <= b <= 13 else b for b in range(256)))
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text.strip(b" ")


def _grams(text: bytes) -> np.ndarray:
    return np.ndarray(len(text) - Q + 1, "<u8", text, strides=(1,)).copy() if len(text) >= Q else np.zeros(0, "<u8")


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - MARKS.bit_length())


def index_passages(ids: pa.Array, texts: list[bytes], max_edits: float) -> Passages:
    may_differ = np.array([len(t) >= MIN_EDITED for t in texts])
    texts = [t if long else b" " + t + b" " for t, long in zip(texts, may_differ)]
    lengths = np.array([len(t) for t in texts])
    # no more edits than leave one q-gram intact
    budget = np.where(may_differ, np.minimum((lengths * max_edits).astype(np.int64), (lengths - Q) // Q), 0)
    grams = [_grams(t) for t in texts]
    every = np.concatenate(grams)
    order = np.argsort(every, kind="stable")
    marks = np.zeros(MARKS, bool)
    marks[_slot(every)] = True
    passage = np.repeat(np.arange(len(texts)), [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams])
    needed = np.maximum(1, lengths - Q + 1 - Q * budget)
    return Passages(ids, texts, budget, needed, every[order], passage[order], place[order], marks)


def fewest_edits(passages: list[bytes], regions: list[bytes], budget: np.ndarray) -> np.ndarray:
    """For each passage, the fewest edits that turn it into a part of its region; -1 beyond its budget.

    All are aligned together, letter by letter. A region is longer than its passage by a few letters.
    """
    edits = np.full(len(passages), -1)
    rows = np.argsort([len(p) for p in passages])
    lengths = np.array([len(p) for p in passages])[rows]
    widths = np.array([len(r) for r in regions])[rows] - lengths + 1
    budget = budget[rows]
    wide, longest = int(widths.max()), int(lengths.max())
    letters = np.array([passages[r].ljust(longest, b"\0") for r in rows], f"S{longest}").view(np.uint8).reshape(len(rows), -1)
    texts = np.zeros((len(rows), longest + wide), np.uint8)
    for k, r in enumerate(rows):
        texts[k, : len(regions[r])] = np.frombuffer(regions[r], np.uint8)
    # One cell for each diagonal of a region; a letter of the passage moves all of them on by one.
    steps = np.arange(wide)
    never = longest + wide
    outside = steps >= widths[:, None]
    costs = np.where(outside, never, 0)
    for i in range(longest):
        missing = np.full_like(costs, never)
        missing[:, :-1] = costs[:, 1:] + 1
        costs = np.minimum(costs + (texts[:, i : i + wide] != letters[:, i : i + 1]), missing)
        costs = np.minimum.accumulate(costs - steps, axis=1) + steps  # letters that only the text has
        costs[outside] = never
        if i % 16 == 15 or i + 1 == lengths[0]:
            least = costs.min(axis=1)
            done = lengths == i + 1
            found = done & (least <= budget)
            edits[rows[found]] = least[found]
            stay = ~done & (least <= budget)
            if not stay.any():
                break
            rows, lengths, budget, letters, texts, costs, outside = (
                x[stay] for x in (rows, lengths, budget, letters, texts, costs, outside)
            )
    return edits


def find_passages(texts: list[bytes], known: Passages) -> Iterator[tuple[int, int, int]]:
    """Passages in normalised texts: (number of the text, number of the passage, edits)."""
    starts = np.cumsum([0, *(len(t) + 1 for t in texts)])
    grams = _grams(b"\n".join(texts))
    at = np.flatnonzero(known.marks[_slot(grams)])
    first = np.searchsorted(known.grams, grams[at])
    times = np.searchsorted(known.grams, grams[at], "right") - first
    at, first, times = at[times > 0], first[times > 0], times[times > 0]
    if not len(at):
        return
    if times.sum() > PAIRS:
        # Many passages share some wording that these texts repeat: take the texts in smaller parts.
        overlap = 2 * max(map(len, known.texts))
        if len(texts) > 1:
            half = len(texts) // 2
            yield from find_passages(texts[:half], known)
            yield from ((half + owner, *found) for owner, *found in find_passages(texts[half:], known))
            return
        if len(texts[0]) > 4 * overlap:
            half = len(texts[0]) // 2
            for part in (texts[0][: half + overlap], texts[0][half:]):
                yield from find_passages([part], known)
            return
    entry = np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())
    at, passage = np.repeat(at, times), known.passage[entry]
    owner = np.searchsorted(starts, at, "right") - 1
    longest = max(map(len, known.texts))
    # A band is a little wider than the budget, so two neighbours together hold any allowed alignment.
    wide = known.budget + 1
    band = (at - starts[owner] - known.place[entry] + longest) // wide[passage]
    span = max(map(len, texts)) + longest + 2
    bands, shared = np.unique((owner * len(known.texts) + passage) * span + band, return_counts=True)
    joined = shared.copy()
    next_to = np.flatnonzero(bands[1:] == bands[:-1] + 1)
    joined[next_to] += shared[next_to + 1]
    pair, band = np.divmod(bands, span)
    owner, passage = np.divmod(pair, len(known.texts))
    near: list[tuple[int, int, bytes, bytes]] = []
    size = 0

    def aligned() -> Iterator[tuple[int, int, int]]:
        edits = fewest_edits([x[2] for x in near], [x[3] for x in near], known.budget[[x[1] for x in near]])
        yield from ((x[0], x[1], int(n)) for x, n in zip(near, edits) if n >= 0)

    for k in np.flatnonzero(joined >= known.needed[passage]):
        text, wanted, budget = texts[owner[k]], known.texts[passage[k]], int(known.budget[passage[k]])
        begin = int(band[k]) * (budget + 1) - longest - budget
        end = begin + len(wanted) + 4 * budget + 2
        region = (bytes(max(0, -begin)) + text[max(0, begin) : max(0, end)]).ljust(end - begin, b"\0")
        if wanted in region:
            yield int(owner[k]), int(passage[k]), 0
        elif budget:
            near.append((int(owner[k]), int(passage[k]), wanted, region))
            size += len(region)
            if size >= CELLS:
                yield from aligned()
                near.clear()
                size = 0
    if near:
        yield from aligned()


def _blocks(benchmark: DataFrame, id_type: pa.DataType) -> Iterator[tuple[pa.Array, list[bytes]]]:
    """The benchmark's usable passages, in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for item, text in benchmark.toLocalIterator():
        if len(text := normalise((text or "").encode())) + 2 >= Q:
            ids.append(item)
            texts.append(text)
            size += len(text)
        if size >= BLOCK:
            yield pa.array(ids, id_type), texts
            ids, texts, size = [], [], 0
    if texts:
        yield pa.array(ids, id_type), texts


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edits: float = 0.1,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Documents that hold a benchmark passage: (document id, item id, ``edits``), one row for each pair.

    Case and white space don't matter. Up to ``max_edits`` edits per letter of the passage are allowed;
    ``edits`` is the smallest number found. The benchmark is taken in blocks of bounded size, each sent to
    all tasks and searched for in all documents.

    Passages under ``MIN_EDITED`` letters must stand there as whole words, without an edit. Null texts, and
    passages under six letters, which occur in ordinary text, match nothing. Repeated documents or items
    give one row per pair of ids. An empty benchmark gives an empty result.
    """
    passages = benchmark.select(item_id, item_text)
    id_type = passages.limit(0).toArrow().schema.field(0).type
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, item {passages.schema[0].dataType.simpleString()}, edits long"

    def search(known: Passages) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(known)
        overlap = 2 * max(map(len, known.texts))

        def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held, rows, size = [], [], 0
                for row, text in enumerate(batch["text"]):
                    text = b" " + normalise(text.as_py() or b"") + b" "
                    # very long texts are cut into overlapping pieces
                    for at in range(0, len(text), SCAN):
                        held.append(text[at : at + SCAN + overlap])
                        rows.append(row)
                        size += len(held[-1])
                        if size >= SCAN:
                            yield from answer(batch["id"], rows, held)
                            held, rows, size = [], [], 0
                if held:
                    yield from answer(batch["id"], rows, held)

        def answer(ids: pa.Array, rows: list[int], held: list[bytes]) -> Iterator[pa.RecordBatch]:
            if leaks := list(find_passages(held, shared.value)):
                owner, passage, edits = zip(*leaks)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([rows[i] for i in owner])), shared.value.ids.take(pa.array(passage)), pa.array(edits)],
                    ["id", "item", "edits"],
                )

        return texts.mapInArrow(found, schema)

    parts = [search(index_passages(ids, block, max_edits)) for ids, block in _blocks(passages, id_type)]
    every = reduce(DataFrame.unionAll, parts) if parts else docs.sparkSession.createDataFrame([], schema)
    return every.groupBy(F.col("id").alias(id_col), F.col("item").alias(item_id)).agg(F.min("edits").alias("edits"))
