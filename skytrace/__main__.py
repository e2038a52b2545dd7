"""Run a named job over a table folder.

    python -m skytrace list
    python -m skytrace run flight_summary_view /lake/input --show 20
    spark-submit --py-files skytrace.zip skytrace/__main__.py run qc_windowed_gold /lake/input \
        --out /lake/gold/qc --mode append

The session gets the settings of ``skytrace.config.CLUSTER_SETTINGS`` that are not set
already (for example by ``spark-submit --conf``).
"""

from __future__ import annotations

import argparse
import sys


def _session():
    from pyspark.sql import SparkSession

    from skytrace.config import CLUSTER_SETTINGS

    spark = SparkSession.builder.appName("skytrace").getOrCreate()
    for key, value in CLUSTER_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            try:
                spark.conf.set(key, value)
            except Exception:
                pass  # static settings only take effect at session creation
    return spark


def main(argv: list[str] | None = None) -> int:
    from skytrace.plans.registry import JOBS

    parser = argparse.ArgumentParser(prog="skytrace", description="Telemetry quality jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the job names")
    run = sub.add_parser("run", help="run a job over a table folder")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("tables", help="folder holding <table>.parquet datasets")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="errorifexists", choices=["append", "overwrite", "errorifexists", "ignore"])
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = _session()
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.format(args.format).mode(args.mode).save(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
