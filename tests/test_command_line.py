"""The command-line job: reports and table jobs from a YAML configuration."""

from __future__ import annotations

import os

from crashlens.__main__ import main
from crashlens.plans import reports
from crashlens.sources.tables import PARQUET_FILES


def _config(path: str, input_path: str, output_path: str) -> str:
    lines = [f'input_path: "{input_path}"', f'output_path: "{output_path}"', "files:"]
    lines += [f'  {logical}: "{name}"' for logical, name in PARQUET_FILES.items()]
    with open(path, "w", encoding="utf-8") as handle:
        handle.write("\n".join(lines) + "\n")
    return path


def test_report_job_writes_ten_reports(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "reports")
    config = _config(os.path.join(scratch_dir, "job.yaml"), odd, out)
    assert main(["--config", config]) == 0
    assert sorted(os.listdir(out)) == sorted(f.name for f in reports.REPORT_FORMATS)
    # The session stays usable: the command stops only sessions it started.
    assert spark.range(1).count() == 1


def test_table_job_writes_crash_summary(spark, odd, scratch_dir):
    out = os.path.join(scratch_dir, "summary")
    config = _config(os.path.join(scratch_dir, "job.yaml"), odd, os.path.join(scratch_dir, "unused"))
    assert main(["--config", config, "--job", "crash_summary", "--output", out]) == 0
    summary = spark.read.parquet(out)
    assert summary.count() == summary.select("CRASH_ID").distinct().count() > 0
