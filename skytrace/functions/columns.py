"""Small, JVM-side column expressions used across the jobs.

All of them are built from ``pyspark.sql.functions`` so they stay inside whole-stage
code generation; none of them needs Python at run time.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# epoch milliseconds whose microsecond count still fits in a long
MAX_EPOCH_MS = 9_223_372_036_854_775


def epoch_ms_to_timestamp(c: Column | str) -> Column:
    """Epoch milliseconds to an exact timestamp (no detour through a double).

    A value outside the timestamp range gives NULL rather than failing the job, so one
    corrupt message cannot stop an ingest stream.
    """
    c = _col(c)
    return F.when(c.between(-MAX_EPOCH_MS, MAX_EPOCH_MS), F.timestamp_millis(c))


def timestamp_to_epoch_ms(c: Column | str) -> Column:
    """Timestamp to epoch milliseconds, sub-millisecond digits dropped."""
    return F.unix_millis(_col(c))


def floor_to_ms(ts: Column | str, size_ms: int) -> Column:
    """Start of the epoch-aligned ``size_ms`` bucket holding timestamp ``ts``.

    Computed on epoch milliseconds, so it does not depend on the session time zone
    (an hour bucket is a UTC hour).
    """
    ms = F.unix_millis(_col(ts))
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(size_ms)))


def floor_divide(column: str, size: int) -> Column:
    """Integer quotient of a long column, rounded down (a double quotient rounds near the ends of the range)."""
    below = (F.col(column) < 0) & (F.pmod(F.col(column), F.lit(size)) != 0)
    return F.expr(f"`{column}` div {size}") - F.when(below, 1).otherwise(0)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone (used as the
    partition value of date-partitioned tables, which must not move with the zone)."""
    return F.date_from_unix_date(F.floor(F.unix_millis(_col(ts)) / 86_400_000).cast("int"))


def aircraft_id(flight_id: Column | str) -> Column:
    """A flight id without blanks around it and with a-z raised to upper case: one spelling for each aircraft."""
    return F.translate(F.trim(_col(flight_id)), string.ascii_lowercase, string.ascii_uppercase)


def finite(reading: str) -> Column:
    """The reading, or NULL where it is NaN or infinite."""
    return F.when(F.abs(reading) < F.lit(float("inf")), F.col(reading))


# relative spread up to which values count as equal but for rounding
ROUNDING = 1e-13


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson correlation of ``x`` and ``y`` over the pairs where both are non-NULL.

    An aggregate. NULL when fewer than two pairs or when either side has zero variance, which
    includes a spread that is only the rounding of equal values
    (``corr`` raises on a zero divisor under ANSI mode, so the ratio is guarded); NaN when
    a used value is NaN. Built from the regression moments, which Spark aggregates in two
    phases, so a huge group is combined map-side before the shuffle.
    """
    y, x = _col(y), _col(x)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)

    def spread(square: Column, mean: Column) -> Column:
        return F.isnan(square) | (square > F.regr_count(y, x) * F.pow(mean * F.lit(ROUNDING), 2))

    varies = spread(sxx, F.regr_avgx(y, x)) & spread(syy, F.regr_avgy(y, x))
    return F.when(varies, F.try_divide(sxy, F.sqrt(sxx * syy)))


def share_true(cond: Column) -> Column:
    """Aggregate: share of rows where ``cond`` is true; NULL counts as not true."""
    return F.avg(F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0)))


def share_true_among(cond: Column, among: Column) -> Column:
    """Aggregate: among rows where ``among`` is true, the share where ``cond`` is true.

    NULL ``cond`` counts as not true; NULL when no row has ``among`` true.
    """
    return F.avg(F.when(among, F.when(cond, F.lit(1.0)).otherwise(F.lit(0.0))))


_TWO_POW_64 = "CAST('18446744073709551616' AS DECIMAL(38,0))"
_TWO_POW_63 = "CAST('9223372036854775808' AS DECIMAL(38,0))"


def pair_key(hi: Column | str, lo: Column | str) -> Column:
    """Two longs packed into one exact decimal that orders like the pair (hi, lo).

    ``max`` over it is the lexicographic maximum of the pairs, and, unlike ``max`` over a
    struct, it keeps a fixed-width aggregation buffer, so Spark plans a hash aggregate
    with a map-side partial step instead of sorting the input.
    """
    return _col(hi).cast("decimal(38,0)") * F.expr(_TWO_POW_64) + (_col(lo).cast("decimal(38,0)") + F.expr(_TWO_POW_63))


def pair_key_low(key: Column | str) -> Column:
    """The second long of a key made by ``pair_key``."""
    return (F.pmod(_col(key), F.expr(_TWO_POW_64)) - F.expr(_TWO_POW_63)).cast("bigint")


def pair_key_high(key: Column | str) -> Column:
    """The first long of a key made by ``pair_key``."""
    low = F.pmod(_col(key), F.expr(_TWO_POW_64))
    return ((_col(key) - low) / F.expr(_TWO_POW_64)).cast("decimal(38,0)").cast("bigint")
