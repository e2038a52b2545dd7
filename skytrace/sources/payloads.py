"""Decoding of sample messages: bytes -> text -> the 20 typed sample fields -> bronze rows.

Brokers and event hubs deliver one JSON sample per message. Parsing uses the fixed sample
schema with Spark's JSON reader: names match exactly, unknown fields are ignored, a field
of the wrong JSON type (a number written as a quoted string included) becomes NULL on its
own, ``NaN`` bare or quoted is NaN in a double field, and text that is not a JSON object
gives all fields NULL. Nothing is rejected at this stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import epoch_ms_to_timestamp, floor_to_ms
from skytrace.schema import SAMPLE_FIELDS, sample_schema

JSON_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def decode_text(payload: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD; NULL stays NULL."""
    c = F.col(payload) if isinstance(payload, str) else payload
    return F.make_valid_utf8(c.cast("string"))


def parse_sample(raw: Column | str) -> Column:
    """Struct of the 20 sample fields parsed from one JSON object of text ``raw``.

    The object is read as the only element of an array, so text after it, or a second object,
    makes the message malformed. Text fields are read as variants, which tell a string from a number.
    """
    c = F.col(raw) if isinstance(raw, str) else raw
    read = T.StructType([
        T.StructField(f.name, T.VariantType() if isinstance(f.dataType, T.StringType) else f.dataType)
        for f in sample_schema().fields
    ])

    def exact(field: T.StructField, value: Column) -> Column:
        if isinstance(field.dataType, T.StringType):
            value = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
        elif isinstance(field.dataType, T.DoubleType):
            value = F.when(F.isnan(value) | (F.abs(value) < float("inf")), value)
        return value.alias(field.name)

    def only(found: Column) -> Column:
        return F.when(F.size(found) == 1, F.struct(*[exact(f, found[0][f.name]) for f in sample_schema().fields]))

    found = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(read), JSON_OPTIONS)
    return F.transform(F.array(found), only)[0]


def to_bronze(raw_rows: DataFrame, ingest_ts: Column | None = None) -> DataFrame:
    """Bronze rows from a DataFrame with a ``raw`` text column.

    Adds the parsed sample fields, ``ingest_ts`` (processing time unless given) and
    ``event_ts``, the exact event timestamp.
    """
    stamp = F.current_timestamp() if ingest_ts is None else ingest_ts
    return raw_rows.select(F.col("raw"), parse_sample("raw").alias("_js")).select(
        "raw",
        *[F.col(f"_js.{f}").alias(f) for f in SAMPLE_FIELDS],
        stamp.alias("ingest_ts"),
        epoch_ms_to_timestamp(F.col("_js.timestamp")).alias("event_ts"),
    )


def broker_to_raw(messages: DataFrame) -> DataFrame:
    """Broker messages (``value`` bytes) to one ``raw`` text column."""
    return messages.select(decode_text("value").alias("raw"))


def hub_to_raw(messages: DataFrame) -> DataFrame:
    """Event-hub messages (``body`` bytes) to one ``raw`` text column."""
    return messages.select(decode_text("body").alias("raw"))


def payload_classes(messages: DataFrame, payload: str = "value") -> DataFrame:
    """Tag each message as ``empty``, ``unparseable``, ``missing_key`` or ``ok``.

    Empty: payload NULL or zero bytes. Unparseable: non-empty but every field NULL.
    Missing key: some field parsed, but event time, sequence or flight key is NULL.
    """
    raw = decode_text(payload)
    # a column of its own, so that each message is parsed once
    parsed = messages.withColumn("_sample", parse_sample(raw))
    js = F.col("_sample")
    any_field = F.lit(False)
    for f in SAMPLE_FIELDS:
        any_field = any_field | js.getField(f).isNotNull()
    key_missing = js.getField("timestamp").isNull() | js.getField("seq").isNull() | js.getField("flight_id").isNull()
    cls = (
        F.when(F.col(payload).isNull() | (F.length(F.col(payload)) == 0), F.lit("empty"))
        .when(~any_field, F.lit("unparseable"))
        .when(key_missing, F.lit("missing_key"))
        .otherwise(F.lit("ok"))
    )
    return parsed.withColumn("payload_class", cls).drop("_sample")


def parse_failures(messages: DataFrame) -> DataFrame:
    """Per topic and partition: messages, empty payloads, unparseable, missing key fields."""
    c = F.col("payload_class")
    return (
        payload_classes(messages, "value")
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(c == "empty").alias("empty_payloads"),
            F.count_if(c == "unparseable").alias("unparseable"),
            F.count_if(c == "missing_key").alias("missing_key_fields"),
        )
    )


def gateway_load(messages: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Per ground gateway (one topic each) and minute of arrival: messages, payload bytes, messages
    with a readable event time, and the share of those that came beyond the lateness budget."""
    event_ms = parse_sample(decode_text("value")).getField("timestamp")
    # exact for any event time, which a long of microseconds is not
    delay_us = F.unix_micros("timestamp") - event_ms.cast("decimal(20,0)") * 1000
    arrived = messages.select(
        F.col("topic").alias("gateway"),
        floor_to_ms("timestamp", 60_000).alias("minute"),
        F.coalesce(F.length("value"), F.lit(0)).alias("_bytes"),
        delay_us.alias("_delay_us"),
    )
    late = F.col("_delay_us") > cfg.sample_lateness_ms * 1000
    return arrived.groupBy("gateway", "minute").agg(
        F.count("*").alias("messages"),
        F.sum("_bytes").cast("bigint").alias("bytes"),
        F.count("_delay_us").alias("timed_messages"),
        F.avg(late.cast("double")).alias("late_share"),
    )
