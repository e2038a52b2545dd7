"""Mix sources to target weights: hash-random order, prefix sums, and a cut at each budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Ranges of the random key into which each source is split for its prefix sums.
KEY_RANGES = 4096


def word_count(text: Column) -> Column:
    """Number of words, separated by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, source: str, weights: tuple[int, ...]) -> Column:
    """Weights dealt in turn to the sources in code-point order, null last."""
    place = F.row_number().over(W.orderBy(F.col(source).asc_nulls_last())) - 1
    return F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))


def source_targets(sizes: DataFrame, weight: str, max_epochs: float) -> DataFrame:
    """Add ``target`` to a table with one row per source.

    The targets share the sum of ``source_size`` by weight. None exceeds ``max_epochs`` times
    its source; what lies above goes to the other sources, again by weight. With sources
    ordered by cap per unit of weight, the final share per unit of weight is the largest of
    the shares that result when only the sources before each one are held at their caps.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    before = W.orderBy(cap / F.col(weight), weight).rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0.0))
    weights = F.sum(weight).over(everything) - F.coalesce(F.sum(weight).over(before), F.lit(0))
    return (
        sizes.withColumn("_share", left / weights)
        .withColumn("_share", F.max("_share").over(everything))
        .withColumn("target", F.greatest(F.lit(0.0), F.least(cap, F.col("_share") * F.col(weight))))
        .drop("_share")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_epochs: float = 3.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    whole_rows: bool = False,
) -> DataFrame:
    """Decide how many words of each document enter the mixture.

    Returns one row per input row: id, ``source``, ``size`` (words), ``source_size``,
    ``target`` (its source's budget) and ``taken``; with ``whole_rows`` also ``row``, a struct of all
    the input's columns. A source's documents are put in a random
    order that depends only on seed and id. Whole epochs take every document once; the rest of
    the budget takes documents in that order, and the one that reaches the budget gives only
    the words still wanted. So the words taken add up to each budget, rounded down.

    Null texts have size 0. Null sources form a source of their own. Repeated rows count as
    separate documents; ties in the random order are broken by size, and equal rows may swap
    places without changing the result. An empty table gives an empty result.
    """
    key = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"))
    passed = [F.struct("*").alias("row")] if whole_rows else []
    sized = docs.select(
        F.col(id_col),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        key.alias("_key"),
        F.pmod(F.shiftrightunsigned(key, 40), F.lit(KEY_RANGES)).alias("_range"),
        *passed,
    )
    # A source is never one group: its documents are summed per key range first.
    ranges = sized.groupBy("source", "_range").agg(F.sum("size").alias("_range_size"))
    sources = ranges.groupBy("source").agg(F.sum("_range_size").alias("source_size"))
    sources = source_targets(
        sources.withColumn("_weight", cycling_weights(sources, "source", weights)), "_weight", max_epochs
    ).drop("_weight")
    earlier = W.partitionBy("source").orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    starts = ranges.select(
        F.col("source").alias("_source"),
        F.col("_range").alias("_in_range"),
        F.coalesce(F.sum("_range_size").over(earlier), F.lit(0)).alias("_start"),
    )
    starts = starts.join(sources, F.col("_source").eqNullSafe(F.col("source"))).drop("source")

    in_range = W.partitionBy("source", "_range").orderBy("_key", "size", id_col)
    ordered = sized.withColumn(
        "_before", F.coalesce(F.sum("size").over(in_range.rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    )
    placed = ordered.join(
        starts, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_range") == F.col("_in_range"))
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor(F.col("target")) - epochs * F.col("source_size") - F.col("_start") - F.col("_before")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest))
    return placed.select(id_col, "source", "size", "source_size", "target", taken.cast("long").alias("taken"),
                         *[F.col("row") for _ in passed])
