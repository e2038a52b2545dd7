"""Running extremes over the rows of one key, in time order, for keys of any size.

A window over a whole flight would put all its rows into one task. Here rows are ordered within chunks
of time only; a table with one row per key and chunk carries what earlier and later chunks hold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from skytrace.functions.columns import floor_divide


def running(
    rows: DataFrame,
    key: str,
    time_ms: str,
    chunk_ms: int,
    upto: dict[str, Column] | None = None,
    before: dict[str, Column] | None = None,
    after: dict[str, Column] | None = None,
) -> DataFrame:
    """Add columns, named by the dicts' keys, that look along each key's rows.

    ``upto``: the largest value in rows of the same or an earlier time. ``before``: the largest value in
    strictly earlier rows. ``after``: the smallest value in strictly later rows. NULL values are skipped,
    and the result is NULL where there is none. A NULL key is a key of its own; times may not be NULL.
    """
    upto, before, after = upto or {}, before or {}, after or {}
    values = upto | before | after
    placed = rows.withColumns(
        {"_key": F.coalesce(F.concat(F.lit("="), F.col(key)), F.lit("")), "_chunk": floor_divide(time_ms, chunk_ms),
         "_offset": F.pmod(F.col(time_ms), F.lit(chunk_ms))}
        | {f"_value_{name}": value for name, value in values.items()}
    )
    chunks = placed.groupBy("_key", "_chunk").agg(
        *[(F.min if name in after else F.max)(f"_value_{name}").alias(name) for name in values]
    )
    # later rows are read backwards: a frame that ends at the last row is computed anew for each row
    earlier = W.partitionBy("_key").orderBy("_chunk").rowsBetween(W.unboundedPreceding, -1)
    later = W.partitionBy("_key").orderBy(F.desc("_chunk")).rowsBetween(W.unboundedPreceding, -1)
    carried = chunks.select("_key", "_chunk", *[
        (F.min(name).over(later) if name in after else F.max(name).over(earlier)).alias(f"_carried_{name}")
        for name in values
    ])
    forward = W.partitionBy("_key", "_chunk").orderBy("_offset")
    backward = W.partitionBy("_key", "_chunk").orderBy(F.desc("_offset")).rangeBetween(W.unboundedPreceding, -1)

    def in_chunk(name: str) -> Column:
        value = F.col(f"_value_{name}")
        if name in after:
            return F.min(value).over(backward)
        return F.max(value).over(forward.rangeBetween(W.unboundedPreceding, 0 if name in upto else -1))

    found = placed.withColumns({f"_own_{name}": in_chunk(name) for name in values}).join(carried, ["_key", "_chunk"])
    return found.select(*rows.columns, *[
        (F.least if name in after else F.greatest)(f"_own_{name}", f"_carried_{name}").alias(name) for name in values
    ])
