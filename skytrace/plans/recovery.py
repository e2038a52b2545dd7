"""Field changes in what aircraft send, and samples won back from rows that such changes broke."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skytrace.plans.layout import BROKER, HUB, LANDING, load, new_run_dir, table_format
from skytrace.plans.tables import DATABASE, register_table
from skytrace.sources.fields import field_usage, read_again, received_fields


def received(spark: SparkSession, base: str) -> DataFrame:
    return received_fields(*(load(spark, base, t) for t in (BROKER, HUB, LANDING)))


def schema_drift_report(spark: SparkSession, base: str) -> DataFrame:
    """Every field name that arrives, how often, and how often its value doesn't fit: firmware changes show here first."""
    return field_usage(received(spark, base))


def set_bronze_part(spark: SparkSession, part: str, rows: DataFrame, path: str) -> None:
    """Make ``rows``, written to the new folder ``path``, the named part of the catalog table ``flight.bronze``.

    Only the part's location changes, so other parts aren't touched, and a repeated job replaces its own
    rows instead of adding them again.
    """
    rows.write.save(path)
    table = f"{DATABASE}.bronze"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({columns}, part STRING) USING {table_format(spark)} PARTITIONED BY (part)")
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (part = '{part}') LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} PARTITION (part = '{part}') SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {table}")


def recover_rejected_samples(spark: SparkSession, base: str) -> DataFrame:
    """Samples that lost a key field to older names or quoted numbers, read again.

    They become the part ``recovered`` of ``flight.bronze``; rows that stay unusable go to
    ``flight.unusable`` with a reason. A second run leaves both as they are.
    """
    run = new_run_dir(spark, "recover_samples")
    rows = read_again(received(spark, base))
    # written once, so that messages are parsed only once
    rows.write.parquet(f"{run}/read_again")
    rows = spark.read.schema(rows.schema).parquet(f"{run}/read_again")
    set_bronze_part(spark, "recovered", rows.where("reason is null").drop("reason"), f"{run}/recovered")
    rows.where("reason is not null").write.save(f"{run}/unusable")
    register_table(spark, "unusable", f"{run}/unusable")
    return spark.table(f"{DATABASE}.bronze").where("part = 'recovered'").drop("part")
