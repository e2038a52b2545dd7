"""Fixed schemas of the telemetry sample and the layer tables.

Every reader is given an explicit schema: it is faster than inference and keeps the
column types stable across files and micro-batches.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Sample fields in message order: keys, accelerometer, gyroscope, magnetometer, attitude,
# servo commands, link strength and EMI level.
KEY_FIELDS = ["timestamp", "seq", "flight_id"]
SENSOR_CHANNELS = [
    "ax", "ay", "az",
    "gx", "gy", "gz",
    "mx", "my", "mz",
    "roll", "pitch", "yaw",
    "cmd_ail", "cmd_elev", "cmd_rud",
    "rssi", "emi_noise",
]
SAMPLE_FIELDS = KEY_FIELDS + SENSOR_CHANNELS

IMU_CHANNELS = ["ax", "ay", "az"]
GYRO_CHANNELS = ["gx", "gy", "gz"]
MOTION_CHANNELS = IMU_CHANNELS + GYRO_CHANNELS
ATTITUDE_CHANNELS = ["roll", "pitch", "yaw"]
COMMAND_CHANNELS = ["cmd_ail", "cmd_elev", "cmd_rud"]


def sample_schema() -> T.StructType:
    """Schema of one telemetry sample as sent by the aircraft (20 fields)."""
    fields = [
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("seq", T.LongType(), True),
        T.StructField("flight_id", T.StringType(), True),
    ]
    fields += [T.StructField(c, T.DoubleType(), True) for c in SENSOR_CHANNELS]
    return T.StructType(fields)


def gateway_sample_schema() -> T.StructType:
    """Samples as ground gateways store them: the 20 fields plus landing file and arrival time."""
    return T.StructType(
        sample_schema().fields
        + [
            T.StructField("source_file", T.StringType(), True),
            T.StructField("arrived_at", T.TimestampType(), True),
        ]
    )


def broker_message_schema() -> T.StructType:
    """Layout of a message read from a Kafka-protocol broker."""
    return T.StructType(
        [
            T.StructField("key", T.BinaryType(), True),
            T.StructField("value", T.BinaryType(), True),
            T.StructField("topic", T.StringType(), True),
            T.StructField("partition", T.IntegerType(), True),
            T.StructField("offset", T.LongType(), True),
            T.StructField("timestamp", T.TimestampType(), True),
            T.StructField("timestamp_type", T.IntegerType(), True),
        ]
    )


def hub_message_schema() -> T.StructType:
    """Layout of a message read from an event hub."""
    return T.StructType(
        [
            T.StructField("body", T.BinaryType(), True),
            T.StructField("partition", T.StringType(), True),
            T.StructField("offset", T.StringType(), True),
            T.StructField("sequence_number", T.LongType(), True),
            T.StructField("enqueued_time", T.TimestampType(), True),
            T.StructField("publisher", T.StringType(), True),
            T.StructField("partition_key", T.StringType(), True),
        ]
    )


def landing_file_schema() -> T.StructType:
    """One landing file as a binary-file listing gives it (path, upload time, size, bytes)."""
    return T.StructType(
        [
            T.StructField("path", T.StringType(), True),
            T.StructField("modification_time", T.TimestampType(), True),
            T.StructField("length", T.LongType(), True),
            T.StructField("content", T.BinaryType(), True),
        ]
    )


BRONZE_COLUMNS = ["raw"] + SAMPLE_FIELDS + ["ingest_ts", "event_ts"]
