"""Near-duplicate embeddings by Euclidean (p-stable) hashing and exact cosine checks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.linking import components, meet_in_buckets, merge, whole_buckets
from skytrace.llm.store import keep

#: Tables, projections in each, and the width of a projection's steps. Unit vectors at cosine 0.93
#: share a bucket in some table with probability 0.998; closer ones more surely.
TABLES, PROJECTIONS, WIDTH = 20, 8, 2.0
#: Vectors compared in one task at a time; larger buckets are cut.
MAX_BUCKET = 4096
SMALL = 64


def bucket_keys(vectors: np.ndarray, seed: int = 11) -> np.ndarray:
    """One key per vector and table: the quantised projections of the normalised vector, hashed."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    lines = rng.standard_normal((vectors.shape[1], TABLES * PROJECTIONS))
    steps = np.floor((vectors @ lines + rng.uniform(0, WIDTH, TABLES * PROJECTIONS)) / WIDTH).astype(np.int64)
    odd = rng.integers(1, 1 << 62, PROJECTIONS) | 1
    mixed = (steps.reshape(-1, TABLES, PROJECTIONS) * odd).sum(axis=2)
    return (mixed ^ (mixed >> 31)).astype(np.int32)


def _unit(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    v = rows.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), -1)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[pa.RecordBatch]]:
    """Batches sorted by ``size``, the vectors' length, in one series for each length."""

    def cut() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            sizes = batch["size"].to_numpy()
            for a, b in pairwise([0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]):
                if b > a:
                    yield int(sizes[a]), batch.slice(a, b - a)

    for _, series in groupby(cut(), key=lambda part: part[0]):
        yield (batch for _, batch in series)


def _close_pairs(unit, starts, min_cosine) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows in the same bucket that reach the cosine, block by block."""
    sizes = np.diff(starts)
    bucket = np.repeat(np.arange(len(sizes)), sizes)
    small = np.repeat(sizes <= SMALL, sizes)
    for step in range(1, SMALL):
        at = np.flatnonzero((bucket[step:] == bucket[:-step]) & small[step:])
        if not len(at):
            break
        for part in np.array_split(at, -(-len(at) // 50_000)):
            close = np.einsum("ij,ij->i", unit[part], unit[part + step]) >= min_cosine
            yield part[close], part[close] + step
    for k in np.flatnonzero(sizes > SMALL):
        a, b = starts[k], starts[k + 1]
        for i in range(a, b, 256):
            x, y = np.nonzero(unit[i : min(i + 256, b)] @ unit[i:b].T >= min_cosine)
            yield x[y > x] + i, y[y > x] + i


def linked_vectors(
    vectors: DataFrame, min_cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``min_cosine``.

    Returns per input row: the id, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    id reachable by links, its own included) and ``kept`` (whether that is its own).

    Rows without a label, and vectors that are null, empty, zero or hold null, NaN or infinite components,
    link with nothing. Vectors of different lengths don't link. Equal vectors are compared once and count
    as often as they occur, repeated rows included.
    """
    vector, label = F.col(vector_col), F.col(label_col)
    square = F.aggregate(vector, F.lit(0.0), lambda s, x: s + x.cast("double") * x.cast("double"))
    usable = label.isNotNull() & (square > 0) & (square < float("inf"))
    rows = vectors.select(
        F.col(id_col).alias("id"), F.when(usable, F.xxhash64(label, vector)).alias("node"),
        label.alias("label"), vector.alias("vector"),
    )
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
    )

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["vector"].value_lengths().to_numpy()
            for size in np.unique(sizes):
                part = batch.filter(pa.array(sizes == size))
                keys = bucket_keys(_unit(part["vector"]))
                flat = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, TABLES, dtype=np.int32), keys.ravel())
                yield pa.RecordBatch.from_arrays([*part.columns, flat], [*part.schema.names, "keys"])

    item = vectors.schema[vector_col].dataType.simpleString()
    kind = vectors.schema[label_col].dataType.simpleString()
    classes = keep(
        distinct.mapInArrow(keyed, f"node long, copies long, label {kind}, vector {item}, keys array<int>"), "vectors"
    )
    places = classes.select("node", "label", F.size("vector").alias("size"), F.posexplode("keys").alias("table", "key"))
    places = places.select(
        "node", "table", F.xxhash64("label", "size", "table", "key").alias("bucket"), F.xxhash64("node").alias("salt")
    )

    def linked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in (found for series in _by_length(batches) for found in whole_buckets(series, 20_000)):
            node, copies = table["node"].to_numpy(), table["copies"].to_numpy()
            number, crossed, side = (table[c].to_numpy() for c in ("table", "crossed", "slice"))
            keys = table["keys"].combine_chunks().flatten().to_numpy().reshape(-1, TABLES)
            earlier = np.arange(TABLES)
            links, root = np.zeros(len(node), np.int64), np.arange(len(node))
            for a, b in _close_pairs(_unit(table["vector"]), starts, min_cosine):
                for i in range(0, len(a), 100_000):
                    x, y = a[i : i + 100_000], b[i : i + 100_000]
                    # every pair counts once: in the first table where it meets, and in one pair of slices
                    met = ((keys[x] == keys[y]) & (earlier < number[x][:, None])).any(axis=1)
                    new = ~met & (~crossed[x] | (side[x] != side[y]))
                    x, y = x[new], y[new]
                    links += np.bincount(x, copies[y], len(node)).astype(np.int64)
                    links += np.bincount(y, copies[x], len(node)).astype(np.int64)
                    merge(root, x, y)
            found = np.flatnonzero(links)
            yield pa.RecordBatch.from_arrays(
                [pa.array(node[found]), pa.array(node[root[found]]), pa.array(links[found])], ["a", "b", "links"]
            )

    met = meet_in_buckets(places, MAX_BUCKET).join(classes.select("node", "copies", "vector", "keys"), "node")
    met = met.withColumn("size", F.size("vector")).repartition("bucket").sortWithinPartitions("size", "bucket")
    links = keep(met.mapInArrow(linked, "a long, b long, links long"), "vector-links")

    counts = links.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    groups = components(links).withColumnRenamed("component", "root")
    known = classes.select("node", "copies").join(counts, "node", "left").join(groups, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    placed = keep(rows.select("id", "node").join(known, "node", "left"), "placed")
    names = keep(placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least")), "names")
    component = F.coalesce("least", "id")
    return placed.join(names, "root", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"),
    )
