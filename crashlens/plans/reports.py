"""The report job: load the crash tables once, run the ten analyses, write ten text reports.

Every analysis result becomes numbered report lines ``(report, line_no,
line)``: the heading first where the report has one, then one line per result
row in rank order (body style order for the ethnicity report).  The analyses
share tables that read each source once
(:mod:`crashlens.plans.shared_analyses`).  All ten reports are computed as
concurrent Spark jobs that write their lines to the shared work folder (cutting
the lineage), and each text report is then written from that small table.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.rendering import render_line
from crashlens.plans import crash_analyses as crash
from crashlens.plans.shared_analyses import all_analyses
from crashlens.sources.sinks import shared_work_dir
from crashlens.sources.tables import load_configured_tables


@dataclass(frozen=True)
class ReportFormat:
    """How one analysis is rendered: optional heading, line template, line order."""

    name: str
    heading: str | None
    template: str
    order_by: str | None


# Report names, headings and line templates of the ten analyses, in run order.
REPORT_FORMATS = (
    ReportFormat("analytics_1", None, "Number of crashes with more than 2 males killed: {crash_count}", None),
    ReportFormat("analytics_2", None, "Number of two-wheelers involved in crashes: {unit_count}", None),
    ReportFormat("analytics_3", "Top 5 Vehicle Makes (Driver Died & Airbags did not deploy):", "{make}: {pair_count}", "rank"),
    ReportFormat("analytics_4", None, "Number of Vehicles with Valid Licenses Involved in Hit-and-Run: {make_count}", None),
    ReportFormat("analytics_5", None, "State with Highest Number of Accidents (No Female Involvement): {state}: {person_count}", None),
    ReportFormat("analytics_6", "Top 3rd to 5th Vehicle Makes with Highest Number of Injuries (Including Death):", "{make}: {casualties}", "rank"),
    ReportFormat("analytics_7", "Top Ethnic Groups for Each Body Style:", "Body Style {body_style}: Ethnicity {ethnicity}", "body_style"),
    ReportFormat("analytics_8", "Top 5 Zip Codes with Highest Alcohol-Related Crashes:", "Zip Code {zip}: {pair_count} crashes", "rank"),
    ReportFormat("analytics_9", None, "Number of distinct Crash IDs meeting the criteria: {crash_count}", None),
    ReportFormat("analytics_10", "Top 5 Vehicle Makes where drivers meet the specified criteria:", "Vehicle Make {make}: {triple_count} offences", "rank"),
)

# Logical tables the ten analyses read.
REPORT_TABLES = ("primary_person", "units", "charges", "damages")

def report_lines(spark: SparkSession, fmt: ReportFormat, result: DataFrame) -> DataFrame:
    """Numbered lines of one report.  Results are at most a few dozen rows."""
    offset = 1 if fmt.heading is not None else 0
    if fmt.order_by is None:
        position = F.lit(1)
    else:
        position = F.row_number().over(Window.orderBy(F.col(fmt.order_by).asc_nulls_last()))
    body = result.select(
        F.lit(fmt.name).alias("report"),
        (position + offset).cast("bigint").alias("line_no"),
        render_line(fmt.template).alias("line"),
    )
    if fmt.heading is None:
        return body
    heading = spark.createDataFrame(
        [(fmt.name, 1, fmt.heading)], "report string, line_no bigint, line string"
    )
    return heading.unionByName(body)


def all_report_lines(spark: SparkSession, tables: Mapping[str, DataFrame], work: str) -> DataFrame:
    """Every line of the ten reports as ``(report, line_no, line)``; ``work`` is a folder for shared tables."""
    out = None
    for fmt, result in zip(REPORT_FORMATS, all_analyses(tables, work), strict=True):
        lines = report_lines(spark, fmt, result())
        out = lines if out is None else out.unionByName(lines)
    return out


def _write_report(lines: DataFrame, name: str, output_path: str) -> None:
    (
        lines.filter(F.col("report") == name)
        .repartition(1)
        .sortWithinPartitions("line_no")
        .select("line")
        .write.mode("overwrite")
        .text(os.path.join(output_path, name))
    )


def write_report(spark: SparkSession, name: str, result: DataFrame, output_path: str) -> None:
    """Write the text report ``name`` of one analysis ``result`` as ``<output_path>/<name>/``."""
    fmt = next(fmt for fmt in REPORT_FORMATS if fmt.name == name)
    _write_report(report_lines(spark, fmt, result), name, output_path)


def write_text_reports(lines: DataFrame, output_path: str) -> None:
    """Write one text report per name as ``<output_path>/<report>/``, replacing earlier ones.

    ``lines`` is the small written lines table; the ten writes are independent
    jobs, submitted together so the cluster runs them side by side.
    """
    with ThreadPoolExecutor(max_workers=len(REPORT_FORMATS)) as pool:
        futures = [pool.submit(_write_report, lines, fmt.name, output_path) for fmt in REPORT_FORMATS]
        for future in futures:
            future.result()


def run_reports(spark: SparkSession, config: Mapping, work_dir: str | None = None) -> DataFrame:
    """Run the report job described by ``config`` and return the lines written.

    ``config`` holds ``input_path``, ``output_path`` and ``files`` (logical
    name -> file name), and optionally ``format`` and reader ``options``.
    Each source table is read once.
    Each run recomputes everything from the inputs, so a rerun after a failed
    or stopped run rewrites every report.
    """
    files = {name: config["files"][name] for name in REPORT_TABLES}
    fmt = config.get("format")
    work = work_dir or (
        f"{shared_work_dir(spark)}/crashlens/{spark.sparkContext.applicationId}/reports"
    )
    tables = load_configured_tables(
        spark, config["input_path"], files, fmt=fmt, options=config.get("options"), register_views=False
    )
    lines_path = f"{work}/lines"
    write_report_lines(spark, tables, lines_path, f"{work}/shared")
    lines = spark.read.parquet(lines_path).select("report", "line_no", "line")
    write_text_reports(lines, config["output_path"])
    return lines


def write_report_lines(spark: SparkSession, tables: Mapping[str, DataFrame], path: str, work: str) -> None:
    """Compute the ten reports as concurrent Spark jobs, each writing ``<path>/report=<name>``.

    The tables that they share are written below ``work`` first.  Submitting the
    reports together lets the scheduler overlap their stages; each job replaces
    its own report's lines, which keeps reruns idempotent.
    """

    def compute(fmt: ReportFormat, result: Callable[[], DataFrame]) -> None:
        lines = report_lines(spark, fmt, result()).drop("report")
        lines.coalesce(1).write.mode("overwrite").parquet(f"{path}/report={fmt.name}")

    results = all_analyses(tables, work)
    with ThreadPoolExecutor(max_workers=len(REPORT_FORMATS)) as pool:
        for future in [pool.submit(compute, *one) for one in zip(REPORT_FORMATS, results, strict=True)]:
            future.result()


def _sql_line(template: str) -> str:
    parts = []
    for literal, field, _spec, _conversion in Formatter().parse(template):
        if literal:
            parts.append("'" + literal.replace("'", "''") + "'")
        if field is not None:
            parts.append(f"coalesce(CAST({field} AS VARCHAR), 'None')")
    return " || ".join(parts)


def _report_lines_sql(fmt: ReportFormat, analysis_sql: str) -> str:
    offset = 1 if fmt.heading is not None else 0
    if fmt.order_by is None:
        position = "1"
    else:
        position = f"row_number() OVER (ORDER BY {fmt.order_by} ASC NULLS LAST)"
    body = (
        f"SELECT '{fmt.name}' AS report, CAST({position} + {offset} AS BIGINT) AS line_no, "
        f"{_sql_line(fmt.template)} AS line FROM ({analysis_sql.strip()}) AS r"
    )
    if fmt.heading is None:
        return body
    heading = fmt.heading.replace("'", "''")
    return f"SELECT '{fmt.name}' AS report, CAST(1 AS BIGINT) AS line_no, '{heading}' AS line\nUNION ALL\n{body}"


# SQL giving every line of the ten reports, built from the analyses' own SQL.
ALL_REPORT_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_report_lines_sql(fmt, sql)})"
    for fmt, sql in zip(
        REPORT_FORMATS,
        (
            crash.HIGH_FATALITY_CRASHES_SQL,
            crash.MOTOR_VEHICLE_UNITS_SQL,
            crash.TOP_MAKES_FATAL_NO_AIRBAG_SQL,
            crash.HIT_AND_RUN_LICENSED_MAKES_SQL,
            crash.TOP_STATE_NON_FEMALE_SQL,
            crash.MAKES_BY_CASUALTIES_SQL,
            crash.TOP_ETHNICITY_BY_BODY_STYLE_SQL,
            crash.TOP_ZIPS_ALCOHOL_SQL,
            crash.INSURED_SEVERE_DAMAGE_CRASHES_SQL,
            crash.TOP_MAKES_SPEEDING_SQL,
        ),
        strict=True,
    )
)


def read_text_reports(spark: SparkSession, output_path: str) -> DataFrame:
    """Read written reports back as ``(report, line_no, line)``.

    Each report folder holds one small text file, read whole and split into
    numbered lines, so line order is exactly the file's order.
    """
    files = spark.read.text(os.path.join(output_path, "analytics_*"), wholetext=True)
    report = F.regexp_extract(F.col("_metadata.file_path"), r"/(analytics_[0-9]+)/[^/]*$", 1)
    lines = F.split(F.regexp_replace(F.col("value"), r"\n\z", ""), "\n")
    exploded = files.filter(F.col("value") != "").select(
        report.alias("report"), F.posexplode(lines).alias("_position", "line")
    )
    return exploded.select(
        "report", (F.col("_position") + 1).cast("bigint").alias("line_no"), "line"
    )
