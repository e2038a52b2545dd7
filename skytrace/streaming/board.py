"""Live fleet board: one row per flight with its latest readings, updated after every micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skytrace.config import DEFAULT, PipelineConfig
from skytrace.functions.columns import epoch_ms_to_timestamp
from skytrace.operators.sequence import key_fields_present
from skytrace.plans.tables import register_table

READINGS = ["roll", "pitch", "yaw", "rssi", "emi_noise"]


def flight_status(samples: DataFrame, cfg: PipelineConfig = DEFAULT) -> DataFrame:
    """Latest sample, latest arrival and number of samples of each flight; batch or streaming.

    The latest sample has the highest event time, then counter, then arrival; its readings are taken
    as they are. There is no watermark, so no row is too late to count, and a late one never replaces a
    newer one. State is one row per flight.
    """
    latest = F.max(F.struct(cfg.time_ms, cfg.seq, "arrived_at", *READINGS)).alias("_latest")
    board = samples.where(key_fields_present(cfg)).groupBy(F.col(cfg.key).alias("flight_id")).agg(
        latest, F.max("arrived_at").alias("last_arrival"), F.count("*").alias("samples")
    )
    return board.select(
        "flight_id",
        epoch_ms_to_timestamp(F.col("_latest")[cfg.time_ms]).alias("last_seen"),
        F.col("_latest")[cfg.seq].alias("seq"),
        *[F.col("_latest")[c].alias(c) for c in READINGS],
        "last_arrival", "samples",
    )


def start_board(
    samples: DataFrame, folder: str, checkpoint: str, trigger: dict | None = None, table: str = "flight_status"
) -> StreamingQuery:
    """Keep the catalog table ``flight.<table>`` at the state of the fleet after each micro-batch.

    Each micro-batch writes the whole board to a folder of its own, named by its number, and then
    points the table there. A micro-batch repeated after a failure gives the same board, so nothing
    counts twice. Old boards stay in ``folder`` as history until they are cleared away.
    """

    def publish(board: DataFrame, batch: int) -> None:
        path = f"{folder}/batch={batch}"
        board.write.mode("overwrite").save(path)
        register_table(board.sparkSession, table, path)

    writer = flight_status(samples).writeStream.outputMode("complete").foreachBatch(publish)
    writer = writer.option("checkpointLocation", checkpoint)
    return (writer.trigger(**trigger) if trigger else writer).start()
