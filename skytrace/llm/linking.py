"""Linking similar rows: buckets of bounded size, links within a task, connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.store import keep


def meet_in_buckets(rows: DataFrame, max_rows: int) -> DataFrame:
    """Repeat the rows of each ``bucket`` so that every two of them meet in one task of bounded size.

    ``rows`` has a ``bucket`` (long) and a ``salt`` (long, evenly spread). Rows alone in their bucket go.
    A bucket of up to ``max_rows`` rows stays whole. A larger one is cut into slices by salt, and
    every pair of slices becomes a bucket of its own. Adds ``slice``, and ``crossed``: true where
    two slices meet, whose rows are then only compared across the slices.
    """
    # Written first, so that the join can split a large bucket over tasks.
    sizes = keep(rows.groupBy("bucket").count().where("count > 1"), "bucket-sizes")
    slices = F.ceil(F.col("count") / max_rows)
    cut = rows.join(sizes, "bucket").withColumns({"_n": slices, "slice": F.pmod("salt", slices)})
    other = F.explode(F.sequence(F.lit(0), F.col("_n") - 1))
    return (
        cut.withColumn("_other", other)
        .withColumn("crossed", F.col("_other") != F.col("slice"))
        .withColumn("bucket", F.xxhash64("bucket", F.least("slice", "_other"), F.greatest("slice", "_other")))
        .drop("_n", "_other", "count", "salt")
    )


def whole_buckets(batches: Iterable[pa.RecordBatch], min_rows: int = 50_000) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup batches sorted by ``bucket`` into tables that hold whole buckets.

    Yields each table with the row numbers at which its buckets start, the row count last.
    """
    held: list[pa.RecordBatch] = []
    n = 0

    def cut(table: pa.Table) -> np.ndarray:
        b = table["bucket"].to_numpy()
        return np.concatenate(([0], np.flatnonzero(b[1:] != b[:-1]) + 1, [len(b)]))

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        n += batch.num_rows
        if n >= min_rows:
            table = pa.Table.from_batches(held)
            starts = cut(table)
            if len(starts) > 2:
                last = int(starts[-2])
                yield table.slice(0, last), starts[:-1]
                held = table.slice(last).combine_chunks().to_batches()
                n -= last
    if held:
        table = pa.Table.from_batches(held)
        yield table, cut(table)


def merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the trees of the linked positions ``a`` and ``b``; ``root`` holds each position's root."""
    while True:
        ra, rb = root[a], root[b]
        apart = ra != rb
        if not apart.any():
            return
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while not np.array_equal(up := root[root], root):
            root[:] = up


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of the links between long ids: one row (``node``, ``component``) for
    every node but the smallest of each component, which names it.

    Alternates two steps until nothing changes: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. Every round is written to the shared folder.
    """
    smaller, larger = F.least(a, b).alias("b"), F.greatest(a, b).alias("a")
    edges = keep(links.where(F.col(a) != F.col(b)).select(larger, smaller).distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        seen = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = keep(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")), "least")
        edges = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        edges = keep(edges, "links")
        least = keep(edges.groupBy("a").agg(F.min("b").alias("m")), "least")
        handed = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = keep(handed.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), "links")
