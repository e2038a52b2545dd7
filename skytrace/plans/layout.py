"""Where the input tables live and how jobs load them.

A table folder holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
folder of part files). Every loader passes an explicit schema, so no job infers types.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from skytrace.schema import (
    broker_message_schema,
    gateway_sample_schema,
    hub_message_schema,
    landing_file_schema,
)

SAMPLES = "telemetry_samples"
BROKER = "uplink_messages"
HUB = "hub_messages"
LANDING = "landing_files"

SCHEMAS: dict[str, T.StructType] = {
    SAMPLES: gateway_sample_schema(),
    BROKER: broker_message_schema(),
    HUB: hub_message_schema(),
    LANDING: landing_file_schema(),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def table_glob(base: str, name: str) -> str:
    """Glob matching the table whether it is a single file or a folder; the streaming file
    source needs a folder or a glob rather than a single file path."""
    return table_path(base, name) + "*"


def load(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of a named input table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def table_format(spark: SparkSession) -> str:
    """File format of the layer tables: the session's default data source."""
    return spark.conf.get("spark.sql.sources.default")


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables and checkpoints written by jobs: ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system every executor reaches, and a job fails
    rather than fall back to a machine-local folder. Only a local-mode session without the
    setting gets a fresh folder of its own (and uses it as its checkpoint folder too).
    """
    conf = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if conf:
        return conf.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    import tempfile

    local = tempfile.mkdtemp(prefix="skytrace-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work root."""
    return f"{work_root(spark)}/skytrace/{job}-{uuid.uuid4().hex[:12]}"


def _at(spark: SparkSession, path: str):
    """A path and the file system that it names."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return path, path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())


def files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern."""
    path, system = _at(spark, pattern)
    return [f.getPath().toString() for f in system.globStatus(path) or []]


def make_folder(spark: SparkSession, path: str) -> None:
    path, system = _at(spark, path)
    system.mkdirs(path)
