"""Vibration spectra: how strongly each gyro axis swings at each frequency.

Readings are first summed up by millisecond, so a second of a flight is at most 1,000 rows, however often its
samples were delivered. Each second is then transformed on its own, many of them in one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import finite, floor_divide
from skytrace.schema import GYRO_CHANNELS as AXES

SEGMENT_MS = 1000
MAX_HZ = 49
#: Segments transformed at a time; each takes 16 KB for every axis.
BLOCK = 256


def _amplitudes(counts: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Amplitude at 1 to ``MAX_HZ`` Hz of each row's readings, given their number and sum by millisecond."""
    turns = np.outer(np.arange(SEGMENT_MS) / SEGMENT_MS, np.arange(1, MAX_HZ + 1))
    n = counts.sum(axis=1, keepdims=True)
    swings = sums - counts * (sums.sum(axis=1, keepdims=True) / n)
    return 2 / n * np.abs(swings @ np.exp(-2j * np.pi * turns))


def _transformed(batches: Iterable[pa.RecordBatch], min_readings: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            part = batch.slice(start, BLOCK)
            instants = part["instants"].flatten()
            place = np.repeat(np.arange(part.num_rows), part["instants"].value_lengths()), instants.field("at").to_numpy()
            for axis in AXES:
                counts, sums = np.zeros((2, part.num_rows, SEGMENT_MS))
                counts[place] = instants.field(f"n_{axis}").to_numpy()
                sums[place] = instants.field(f"sum_{axis}").to_numpy()
                enough = np.flatnonzero(counts.sum(axis=1) >= min_readings)
                if len(enough):
                    found = _amplitudes(counts[enough], sums[enough])
                    lists = pa.ListArray.from_arrays(np.arange(len(enough) + 1, dtype=np.int32) * MAX_HZ, found.ravel())
                    yield pa.RecordBatch.from_arrays(
                        [part["flight_id"].take(pa.array(enough)), pa.array([axis] * len(enough)), lists],
                        ["flight_id", "axis", "amplitudes"],
                    )


def vibration_spectrum(samples: DataFrame, cfg: PipelineConfig = DEFAULT, min_readings: int = 100) -> DataFrame:
    """Strength of vibration of each flight, gyro axis and whole frequency from 1 to 49 Hz.

    Each second with at least ``min_readings`` readings of the axis gives one amplitude for every frequency, in deg/s,
    taken around the second's mean. Returns ``flight_id``, ``axis``, ``frequency_hz``, ``segments`` (the number of these
    seconds), ``amplitude`` (their mean) and ``peak_amplitude``. NULL, NaN and infinite readings and rows without an
    event time don't count; repeated rows do. A NULL flight is one flight. An axis without such a second has no rows.
    """
    t = cfg.time_ms
    rows = samples.where(F.col(t).isNotNull()).select(
        F.col(cfg.key).alias("flight_id"), F.col(t).alias("_t"), *[finite(c).alias(c) for c in AXES]
    )
    instants = rows.groupBy("flight_id", "_t").agg(*[
        a for c in AXES for a in (F.count(c).alias(f"n_{c}"), F.coalesce(F.sum(c), F.lit(0.0)).alias(f"sum_{c}"))
    ])
    at = F.pmod("_t", F.lit(SEGMENT_MS)).alias("at")
    segments = instants.groupBy("flight_id", floor_divide("_t", SEGMENT_MS).alias("segment")).agg(
        F.collect_list(F.struct(at, *[f"{what}_{c}" for c in AXES for what in ("n", "sum")])).alias("instants")
    )
    spectra = segments.select("flight_id", "instants").mapInArrow(
        lambda batches: _transformed(batches, min_readings), "flight_id string, axis string, amplitudes array<double>"
    )
    each = spectra.select("flight_id", "axis", F.posexplode("amplitudes").alias("place", "value"))
    return each.groupBy("flight_id", "axis", (F.col("place") + 1).alias("frequency_hz")).agg(
        F.count("*").alias("segments"), F.avg("value").alias("amplitude"), F.max("value").alias("peak_amplitude")
    )
