"""Line deduplication: drop lines that several documents share, except in one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.store import keep

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only."""
    return F.translate(text, UPPER, UPPER.lower())


def line_key(line: Column) -> Column:
    """What two lines must share to count as the same line."""
    return ascii_lower(F.trim(line, F.lit(WHITE_SPACE)))


def dedup_lines(
    docs: DataFrame, min_chars: int = 10, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return ``docs`` with its text rid of repeated lines, plus ``n_lines`` and ``n_dropped``.

    A line is repeated if its key has at least ``min_chars`` code points and is found in two or
    more documents. It stays in the document with the smallest id, there as often as it occurs.

    A null or empty text is one empty line; the result's text is then empty. A null id counts as
    the smallest, and rows with equal ids count as one document. Other columns pass through; input
    columns called ``n_lines`` or ``n_dropped`` are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text"), text.alias("_all"))
    lines = (
        rows.select("_id", "_text", F.posexplode(F.split("_all", "\n", -1)).alias("_at", "_line"))
        .select("_id", "_text", "_at", line_key(F.col("_line")).alias("_key"))
        .where(F.length("_key") >= min_chars)
        # two independent 64-bit hashes stand for the line
        .select("_id", "_text", "_at", F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit("second"), "_key").alias("_h2"))
    )
    # Written first, so that the join can split a very common line over tasks.
    shared = keep(
        lines.groupBy("_h1", "_h2")
        .agg(F.min("_id").alias("_first"), F.max("_id").alias("_last"), F.max(F.col("_id").isNull()).alias("_null"))
        .where((F.col("_first") < F.col("_last")) | (F.col("_null") & F.col("_first").isNotNull()))
        .select("_h1", "_h2", F.when(~F.col("_null"), F.col("_first")).alias("_keeper")),
        "shared-lines",
    )
    dropped = (
        lines.join(shared, ["_h1", "_h2"])
        .where(~F.col("_id").eqNullSafe(F.col("_keeper")))
        .groupBy("_id", "_text")
        .agg(F.collect_set("_at").alias("_drop"))
        .withColumnsRenamed({"_id": "_drop_id", "_text": "_drop_text"})
    )
    others = F.struct(*[c for c in docs.columns if c not in (text_col, "n_lines", "n_dropped")])
    split = docs.select(
        others.alias("_row"), F.col(id_col).alias("_id"), F.xxhash64(text).alias("_text"),
        F.split(text, "\n", -1).alias("_lines"),
    )
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_drop")), lambda i: F.get("_lines", i)
    )
    return split.join(
        dropped, F.col("_id").eqNullSafe(F.col("_drop_id")) & (F.col("_text") == F.col("_drop_text")), "left"
    ).select(
        "_row.*",
        F.array_join(F.when(F.col("_drop").isNull(), F.col("_lines")).otherwise(kept), "\n").alias(text_col),
        F.size("_lines").cast("long").alias("n_lines"),
        F.when(F.col("_drop").isNull(), 0).otherwise(F.size("_drop")).cast("long").alias("n_dropped"),
    )
