"""The fields that messages and landing files really carry, whatever their names and types.

Bronze reads 20 fields by exact name and type. Firmware changes rename fields or quote numbers, which
leaves bronze with NULLs. Here every row keeps all it carried, for a report on such changes and for a
second, more lenient reading of rows that lost a key field.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.functions.columns import epoch_ms_to_timestamp
from skytrace.schema import KEY_FIELDS, SAMPLE_FIELDS, sample_schema
from skytrace.sources.landing import csv_lines, json_rows, typed_sample
from skytrace.sources.payloads import JSON_OPTIONS, decode_text, parse_sample

#: Older field names and what they are called now.
FORMER_NAMES = {"drone_id": "flight_id"}
_WHOLE = r"^[+-]?[0-9]+(\.0*)?$"
_NUMBER = r"^([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)$"


def json_fields(raw: Column) -> Column:
    """All top-level fields of one JSON object, the last first: ``name``, ``value`` as text, and whether it
    was a JSON string (``quoted``). NULL for anything but one well-formed object."""
    read = T.ArrayType(T.MapType(T.StringType(), T.VariantType()))
    # in an array, as text after the object makes it malformed
    found = F.from_json(F.concat(F.lit("["), raw, F.lit("]")), read, JSON_OPTIONS)
    entries = F.reverse(F.map_entries(F.when(F.size(found) == 1, F.get(found, F.lit(0)))))
    return F.transform(entries, lambda e: F.struct(
        e["key"].alias("name"), F.try_variant_get(e["value"], "$", "string").alias("value"),
        F.coalesce(F.schema_of_variant(e["value"]) == "STRING", F.lit(False)).alias("quoted"),
    ))


def received_fields(broker: DataFrame, hub: DataFrame, files: DataFrame) -> DataFrame:
    """One row per message and file line: ``source``, ``arrived_at``, ``sample`` (the 20 fields as bronze has
    them) and ``carried`` (all fields it came with; see ``json_fields``)."""

    def messages(rows: DataFrame, raw: Column, arrival: str, source: str) -> DataFrame:
        return rows.select(
            F.lit(source).alias("source"), F.col(arrival).alias("arrived_at"),
            parse_sample(raw).alias("sample"), json_fields(raw).alias("carried"),
        )

    lines = csv_lines(files)
    cells = F.transform("_header", lambda name, i: F.struct(
        name.alias("name"), F.nullif(F.get("_cells", i), F.lit("")).alias("value"), F.lit(True).alias("quoted")
    ))
    csv = lines.select(
        F.lit("autoloader").alias("source"), F.col("modification_time").alias("arrived_at"),
        F.struct(*typed_sample(lines)).alias("sample"), cells.alias("carried"),
    )
    return (
        messages(broker, decode_text("value"), "timestamp", "kafka")
        .unionByName(messages(hub, decode_text("body"), "enqueued_time", "eventhubs"))
        .unionByName(messages(json_rows(files), F.col("raw"), "modification_time", "autoloader"))
        .unionByName(csv)
    )


def field_usage(received: DataFrame) -> DataFrame:
    """Per source and field name: rows that carry it, that leave it empty, and whose value bronze can't take.

    A name repeated in one row counts once, with the value that bronze reads. ``misfits`` is NULL for names
    outside the schema. Rows that aren't well-formed carry nothing.
    """
    names = F.col("carried")["name"]
    once = F.filter("carried", lambda e, i: F.array_position(names, e["name"]) == i + 1)
    lost = F.array_compact(F.array(*[F.when(F.col("sample")[f].isNull(), F.lit(f)) for f in SAMPLE_FIELDS]))
    known = F.col("field").isin(*SAMPLE_FIELDS)
    each = received.select("source", "arrived_at", lost.alias("_lost"), F.explode(once).alias("_entry")).select(
        "source", "arrived_at", F.col("_entry.name").alias("field"), F.col("_entry.value").isNull().alias("_empty"),
        F.array_contains("_lost", F.col("_entry.name")).alias("_null"),
    )
    return each.groupBy("source", "field").agg(
        F.count("*").alias("carried"), F.count_if("_empty").alias("empty"),
        F.count_if(~F.col("_empty") & F.col("_null")).alias("_misfits"),
        F.min("arrived_at").alias("first_seen"), F.max("arrived_at").alias("last_seen"),
    ).select(
        "source", "field", known.alias("known"), "carried", "empty", F.when(known, F.col("_misfits")).alias("misfits"),
        "first_seen", "last_seen",
    )


def read_again(received: DataFrame) -> DataFrame:
    """Read rows that lost a key field once more, by looser rules.

    Field names match in any case, former names count, and quoted decimal numbers are numbers (whole ones
    only for event time and counter). What bronze could read stays as it is; then the exact name's value
    comes before others. Returns ``source``, the 20 fields, ``ts``, and ``reason``: NULL for a sample that is
    usable now, else ``malformed`` or the first key field still missing. Every row comes out once.
    """
    def current(entry: Column) -> Column:
        lower = F.translate(entry["name"], string.ascii_uppercase, string.ascii_lowercase)
        for former, now in FORMER_NAMES.items():
            lower = F.when(lower == former, now).otherwise(lower)
        return lower

    def value(entry: Column, kind: T.DataType) -> Column:
        text = entry["value"]
        if isinstance(kind, T.StringType):
            return F.when(entry["quoted"], text)
        if isinstance(kind, T.LongType):
            return F.when(text.rlike(_WHOLE), F.split_part(text, F.lit("."), F.lit(1)).try_cast("bigint"))
        number = F.when(text.rlike(_NUMBER), text.try_cast("double"))
        return F.when(F.isnan(number) | (F.abs(number) < float("inf")), number)

    def field(f: T.StructField) -> Column:
        def first(entries: Column) -> Column:
            return F.get(F.array_compact(F.transform(entries, lambda e: value(e, f.dataType))), F.lit(0))

        exact = F.filter("_named", lambda e: (e["name"] == f.name) & e["quoted"])
        other = F.filter("_named", lambda e: (e["current"] == f.name) & (e["name"] != f.name))
        return F.coalesce(F.col("sample")[f.name], first(exact), first(other)).alias(f.name)

    lost = [F.col("sample")[k].isNull() for k in KEY_FIELDS]
    named = F.transform("carried", lambda e: F.struct(e["name"], e["value"], e["quoted"], current(e).alias("current")))
    rows = received.where(F.col("sample").isNull() | lost[0] | lost[1] | lost[2]).withColumn("_named", named)
    again = rows.select("source", *[field(f) for f in sample_schema().fields], F.col("carried").isNull().alias("_malformed"))
    reason = F.when(F.col("_malformed"), "malformed")
    for key in KEY_FIELDS:
        reason = reason.when(F.col(key).isNull(), f"missing_{key}")
    return again.select("source", *SAMPLE_FIELDS, epoch_ms_to_timestamp("timestamp").alias("ts"), reason.alias("reason"))
