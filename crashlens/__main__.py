"""Command-line entry: ``spark-submit --py-files crashlens.zip crashlens/__main__.py --config crash_reports.yaml``.

Runs the report job described by the configuration (input folder, output
folder and the six table file names) on the session spark-submit provides.
Add ``--job`` to run one of the table-building jobs instead, writing to
``--output``; with ``--table`` and ``--buckets`` the table is also registered
in the catalog, bucketed on its key, so later joins on that key need no
shuffle.  ``--stream NAME --work FOLDER`` runs a streaming query over the
folders the tables' files arrive in, one micro-batch per ``--interval``,
until stopped; it resumes from ``FOLDER`` after a restart.
"""

from __future__ import annotations

import argparse
import os
import sys

from pyspark.sql import SparkSession

from crashlens.plans import quality, reports
from crashlens.sources.settings import apply_scale_defaults
from crashlens.sources.sinks import write_bucketed_table, write_table
from crashlens.sources.tables import LOGICAL_TABLES, load_config, load_configured_tables
from crashlens.streaming import jobs as stream_jobs

TABLE_JOBS = ("crash_summary", "deduplicate_units", "unit_person_detail", "orphan_quarantine")


def _run_table_job(
    spark: SparkSession, config: dict, job: str, output: str, table: str | None, buckets: int | None
) -> None:
    t = load_configured_tables(
        spark, config["input_path"], config["files"], config.get("format"), config.get("options")
    )
    units, persons = t["units"], t["primary_person"]

    def save(df, key):
        if table and buckets:
            write_bucketed_table(df, output, table, key, buckets)
        else:
            write_table(df, output, key=key)

    if job == "crash_summary":
        df = quality.crash_summary(units, persons, t["charges"], t["damages"], t["restrict"], t["endorse"])
        save(df, "CRASH_ID")
    elif job == "deduplicate_units":
        save(quality.deduplicate_units(units), ["CRASH_ID", "UNIT_NBR"])
    elif job == "unit_person_detail":
        save(quality.unit_person_detail(units, persons), ["CRASH_ID", "UNIT_NBR"])
    elif job == "orphan_quarantine":
        children = {
            "primary_person": persons,
            "charges": t["charges"],
            "restrictions": t["restrict"],
            "endorsements": t["endorse"],
        }
        quality.write_orphan_quarantine(units, children, output)


def _run_stream(spark: SparkSession, config: dict, name: str, work: str, interval: str) -> None:
    """Run streaming query ``name`` until it is stopped.

    Each entry of ``files`` names the folder under ``input_path`` that the
    table's files arrive in.
    """
    folders = {
        LOGICAL_TABLES[logical]: os.path.join(config["input_path"], file_name)
        for logical, file_name in config["files"].items()
    }
    stream_jobs.start_stream(spark, name, folders, work, interval=interval).awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens", description=__doc__)
    parser.add_argument("--config", required=True, help="YAML or JSON job configuration")
    parser.add_argument("--job", choices=TABLE_JOBS, help="build a table instead of the reports")
    parser.add_argument("--output", help="output folder for --job")
    parser.add_argument("--table", help="with --buckets: also register the result as this catalog table")
    parser.add_argument("--buckets", type=int, help="bucket the table on its key into this many buckets")
    parser.add_argument("--stream", choices=sorted(stream_jobs.STARTERS), help="run a streaming query")
    parser.add_argument("--work", help="checkpoint and output folder for --stream")
    parser.add_argument("--interval", default="1 minute", help="micro-batch interval for --stream")
    args = parser.parse_args(argv)

    config = load_config(args.config)
    if args.job and not args.output:
        parser.error("--job needs --output")
    if args.stream and not args.work:
        parser.error("--stream needs --work")
    existing = SparkSession.getActiveSession()
    spark = existing or SparkSession.builder.appName("crashlens").getOrCreate()
    apply_scale_defaults(spark)
    try:
        if args.stream:
            _run_stream(spark, config, args.stream, args.work, args.interval)
        elif args.job:
            _run_table_job(spark, config, args.job, args.output, args.table, args.buckets)
        else:
            reports.run_reports(spark, config)
    finally:
        # Stop only a session this command started.
        if existing is None:
            spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())
