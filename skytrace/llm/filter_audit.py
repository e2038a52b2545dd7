"""How filters interact: what each one removes, depending on those applied before it.

For each filter and each range of documents there is a posting list: the sorted places of the documents
that fail it. What some filters remove together is the union of their lists, and what another adds is its
list without that union. Sizes add up over the ranges, so one pass over the lists answers for every order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.store import keep
from skytrace.llm.words import word_blocks

#: Documents in one range of the posting lists.
RANGE = 1 << 18
SYMBOLS = b"#$%&*|"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))


def _found(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which places of the sorted list ``a`` are in the sorted list ``b``.

    The shorter list jumps through the longer one by binary search.
    """
    found = np.zeros(len(a), bool)
    if len(a) <= len(b):
        if len(a):
            found = b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a
    elif len(b):
        at = np.minimum(np.searchsorted(a, b), len(a) - 1)
        found[at[a[at] == b]] = True
    return found


def _merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The sorted union of two sorted lists."""
    new = b[~_found(b, a)]
    return np.insert(a, np.searchsorted(a, new), new)


def posting_lists(verdicts: DataFrame, lists: Sequence[str], part_col: str, id_col: str) -> DataFrame:
    """Sorted posting lists of the boolean columns ``lists``, by part and range of ids.

    One row per range: ``part``, ``documents`` (their number) and for each column an array with the places, in
    the order of ids, of the documents for which it is true. A part of any size is split over ranges.
    """
    rows = verdicts.select(
        F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.col(id_col).alias("_id"),
        F.monotonically_increasing_id().alias("_row"), *[F.coalesce(c, F.lit(False)).alias(c) for c in lists],
    )
    order = ["part", "_id", "_row"]

    def listed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch["part"].dictionary_encode()
            code = part.indices.to_numpy()
            cuts = [0, *np.flatnonzero(code[1:] != code[:-1]) + 1, len(code)]
            for a, b in ((x, y) for begin, end in zip(cuts, cuts[1:]) for x in range(begin, end, RANGE) for y in [min(x + RANGE, end)]):
                places = [np.flatnonzero(batch[c].slice(a, b - a).to_numpy(zero_copy_only=False)).astype(np.int32) for c in lists]
                yield pa.RecordBatch.from_arrays(
                    [batch["part"].slice(a, 1), pa.array([b - a]), *[pa.array([p], pa.list_(pa.int32())) for p in places]],
                    ["part", "documents", *lists],
                )

    fields = ", ".join(f"`{c}` array<int>" for c in lists)
    ranged = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.drop("_id", "_row").mapInArrow(listed, f"part string, documents long, {fields}")


def set_sizes(postings: DataFrame, filters: Sequence[str], outcomes: Sequence[str]) -> DataFrame:
    """For each part, set of earlier filters (a bit mask) and further filter: ``documents``, those removed
    ``before``, those ``removed`` by the further filter, and how many of these each outcome's list holds."""
    names = ["part", "earlier", "filter", "documents", "before", "removed", *outcomes]

    def sized(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                own = {c: batch[c][row].values.to_numpy() for c in (*filters, *outcomes)}
                union = {0: np.zeros(0, np.int32)}
                for earlier in range(1, 1 << len(filters)):
                    last = earlier.bit_length() - 1
                    union[earlier] = _merge(union[earlier ^ 1 << last], own[filters[last]])
                sizes = []
                for earlier, gone in union.items():
                    for k, name in enumerate(filters):
                        if not earlier >> k & 1:
                            removed = own[name][~_found(own[name], gone)]
                            lost = [int(_found(removed, own[c]).sum()) for c in outcomes]
                            sizes.append((earlier, k, batch["documents"][row].as_py(), len(gone), len(removed), *lost))
                columns = [pa.array(c, pa.int64()) for c in zip(*sizes)]
                part = pa.array([batch["part"][row].as_py()] * len(sizes), pa.string())
                yield pa.RecordBatch.from_arrays([part, *columns], names)

    sizes = postings.mapInArrow(sized, ", ".join(["part string", *[f"`{c}` long" for c in names[1:]]]))
    return sizes.groupBy(*names[:3]).agg(*[F.sum(c).alias(c) for c in names[3:]])


def filter_interactions(
    verdicts: DataFrame, filters: Sequence[str], outcomes: Sequence[str] = (), part_col: str = "source", id_col: str = "doc_id"
) -> DataFrame:
    """What each filter does at each step of every order of the filters.

    ``verdicts`` has one row per document. Its boolean columns ``filters`` (eight at most, since all their orders
    are listed) say that the document fails a filter; ``outcomes`` mark documents whose loss is to be counted.
    NULL counts as false. Returns per part, ``filter_order`` (names joined) and ``step``: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing it, but gone earlier), ``unique_fails`` (failing no other filter), one
    count per outcome of those removed, and ``shapley``: what its filter removes, summed over all orders.

    A null part counts as an empty string. Repeated rows, also with equal or null ids, are documents of
    their own. An empty table gives an empty result.
    """
    if not 0 < len(filters) <= 8:
        raise ValueError("between one and eight filters")
    lists = keep(posting_lists(verdicts, [*filters, *outcomes], part_col, id_col), "postings")
    sizes = set_sizes(lists, filters, outcomes)
    steps = [
        ("".join(filters[k] for k in order), step + 1, sum(1 << k for k in order[:step]), order[step])
        for order in permutations(range(len(filters))) for step in range(len(filters))
    ]
    steps = verdicts.sparkSession.createDataFrame(steps, "filter_order string, step int, earlier long, filter long")
    every = Window.partitionBy("part", "filter")
    alone = lambda step: F.max(F.when(F.col("step") == step, F.col("removed"))).over(every)
    return sizes.join(F.broadcast(steps), ["earlier", "filter"]).select(  # the orders of at most eight filters
        "part", "filter_order", "step",
        (F.col("documents") - F.col("before") - F.col("removed")).alias("kept"),
        "removed",
        (alone(1) - F.col("removed")).alias("redundant"),
        alone(len(filters)).alias("unique_fails"),
        *outcomes,
        F.sum("removed").over(every).alias("shapley"),
    )


def _faults(text: bytes) -> tuple[bool, ...]:
    """Fewer than 200 words; under half of them distinct; over 2 % capitals; symbols."""
    n, distinct = 0, set()
    for words in word_blocks(text):
        n += len(words)
        distinct.update(words)
    capitals = len(text) - len(text.translate(None, UPPER))
    characters = len(text.translate(None, CONTINUATION_BYTES))
    return n < 200, 100 * len(distinct) < 50 * n, 100 * capitals > 2 * characters, any(c in text for c in SYMBOLS)


def text_faults(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Verdicts of five filters on each text: ``A`` short, ``B`` repetitive, ``C`` many capitals, ``D`` symbols, and
    ``E`` a copy of the text of a document with a smaller id.

    Returns one row per input row with the part and the id. Null texts are empty. A null id is no
    copy, and nothing is a copy of it.
    """
    kinds = [docs.schema[c].dataType.simpleString() for c in (part_col, id_col)]
    names = ["part", "id", "A", "B", "C", "D", "text"]

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() or b"" for t in batch["text"]]
            faults = np.array([_faults(t) for t in texts], bool).reshape(-1, 4)
            digests = pa.array([xxhash.xxh3_128_digest(t) for t in texts], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], *map(pa.array, faults.T), digests], names)

    texts = docs.select(F.col(part_col).alias("part"), F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    flags = texts.mapInArrow(judged, f"part {kinds[0]}, id {kinds[1]}, A boolean, B boolean, C boolean, D boolean, text binary")
    flags = keep(flags, "verdicts")
    # Both sides are written, so that the join can split a large group of copies over tasks.
    first = flags.groupBy("text").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = flags.join(keep(first.select("text", "first"), "first-copies"), "text", "left")
    return copies.select(
        F.col("part").alias(part_col), F.col("id").alias(id_col), "A", "B", "C", "D",
        F.coalesce(F.col("id") > F.col("first"), F.lit(False)).alias("E"),
    )
