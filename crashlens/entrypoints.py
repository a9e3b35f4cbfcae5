"""One function per query taking ``(spark, data_dir)``.

``data_dir`` holds the crash tables as ``<table>.parquet``.  Each function
opens the tables it needs and returns the query as a lazy DataFrame; the
caller decides when to act on it.

The queries whose job is to produce something durable do so first and return
what they produced: derived tables, quarantine folders, text reports, streaming
checkpoints and the model's feature table are written under
``<spark.checkpoint.dir>/crashlens/<application id>/``, a folder the whole
cluster shares; rerunning a query in the same application replaces its earlier
output (streaming queries resume from their checkpoint).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from crashlens.models import fatality
from crashlens.plans import building_blocks as blocks
from crashlens.plans import crash_analyses as crash
from crashlens.plans import crash_patterns as patterns
from crashlens.plans import clean_store, quality, record_checks, reports
from crashlens.plans import safety_profiles as safety
from crashlens.plans import unit_analyses as unit
from crashlens.plans import vehicles
from crashlens.sources.sinks import shared_work_dir, write_table
from crashlens.sources.tables import CrashTables, crash_tables, loaded_row_counts, parquet_folder_config
from crashlens.sources.tables import load_configured_tables as tables_from_config
from crashlens.streaming import jobs as stream_jobs


def _tables(spark: SparkSession, data_dir: str) -> CrashTables:
    return crash_tables(spark, data_dir)


def _reported(spark: SparkSession, data_dir: str, report: str, result: DataFrame) -> DataFrame:
    """Store an analysis's small result, write its text report, and return the stored result."""
    path = _output(spark, f"results/{report}", data_dir)
    result.coalesce(1).write.mode("overwrite").parquet(path)
    stored = spark.read.schema(result.schema).parquet(path)
    reports.write_report(spark, report, stored, _output(spark, "reports", data_dir))
    return stored


def high_fatality_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _reported(spark, data_dir, "analytics_1", crash.high_fatality_crashes(t["units"], t["primary_person"]))


def motor_vehicle_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, data_dir, "analytics_2", crash.motor_vehicle_units(_tables(spark, data_dir)["units"]))


def top_makes_fatal_no_airbag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _reported(spark, data_dir, "analytics_3", crash.top_makes_fatal_no_airbag(t["units"], t["primary_person"]))


def hit_and_run_licensed_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _reported(spark, data_dir, "analytics_4", crash.hit_and_run_licensed_makes(t["units"], t["primary_person"]))


def top_state_non_female(spark: SparkSession, data_dir: str) -> DataFrame:
    return _reported(spark, data_dir, "analytics_5", crash.top_state_non_female(_tables(spark, data_dir)["primary_person"]))


def makes_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _reported(spark, data_dir, "analytics_6", crash.makes_by_casualties(t["units"], t["primary_person"]))


def top_ethnicity_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _reported(spark, data_dir, "analytics_7", crash.top_ethnicity_by_body_style(t["units"], t["primary_person"]))


def top_zips_alcohol(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _reported(spark, data_dir, "analytics_8", crash.top_zips_alcohol(t["units"], t["primary_person"]))


def insured_severe_damage_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _reported(spark, data_dir, "analytics_9", crash.insured_severe_damage_crashes(t["units"], t["damages"]))


def top_vehicle_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash.top_vehicle_states(_tables(spark, data_dir)["units"])


def top_vehicle_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    return crash.top_vehicle_colors(_tables(spark, data_dir)["units"])


def top_makes_speeding(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return _reported(spark, data_dir, "analytics_10", crash.top_makes_speeding(t["charges"], t["primary_person"], t["units"]))


def males_killed_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit.males_killed_crashes(_tables(spark, data_dir)["primary_person"])


def two_wheelers_charged(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return unit.two_wheelers_charged(t["units"], t["charges"])


def top_car_makes_driver_killed_no_airbag(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return unit.top_car_makes_driver_killed_no_airbag(t["units"], t["primary_person"])


def hit_and_run_licensed_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return unit.hit_and_run_licensed_vehicles(t["units"], t["primary_person"])


def top_state_crashes_without_female(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit.top_state_crashes_without_female(_tables(spark, data_dir)["primary_person"])


def makes_by_unit_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    return unit.makes_by_unit_casualties(_tables(spark, data_dir)["units"])


def top_ethnicity_by_body_style_per_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return unit.top_ethnicity_by_body_style_per_unit(t["units"], t["primary_person"])


def top_zips_alcohol_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return unit.top_zips_alcohol_crashes(t["units"], t["primary_person"])


def insured_severe_no_property_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return unit.insured_severe_no_property_damage(t["units"], t["damages"])


def top_makes_speeding_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return unit.top_makes_speeding_by_unit(t["charges"], t["primary_person"], t["units"])


def _digest(data_dir: str) -> str:
    return hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]


def _output(spark: SparkSession, name: str, data_dir: str | None = None) -> str:
    """Folder for output ``name`` in this application's part of the shared work folder.

    With ``data_dir`` the folder is specific to that input, so outputs built
    from different inputs in one application never replace each other.
    """
    folder = f"{shared_work_dir(spark)}/crashlens/{spark.sparkContext.applicationId}/{name}"
    return f"{folder}/{_digest(data_dir)}" if data_dir else folder


def crash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the crash summary table, write it keyed by crash, and return the written table."""
    t = _tables(spark, data_dir)
    path = _output(spark, "crash_summary", data_dir)
    write_table(
        quality.crash_summary(
            t["units"], t["primary_person"], t["charges"], t["damages"],
            t["restrictions"], t["endorsements"],
        ),
        path,
        key="CRASH_ID",
    )
    return spark.read.parquet(path)


def deduplicate_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write units without exact repeats, keyed by unit, and return the written table."""
    path = _output(spark, "units_deduplicated", data_dir)
    write_table(quality.deduplicate_units(_tables(spark, data_dir)["units"]), path, key=["CRASH_ID", "UNIT_NBR"])
    return spark.read.parquet(path)


def column_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.column_quality_profile(spark, _tables(spark, data_dir))


def orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows per table and unit, and write the orphan rows to a quarantine folder."""
    t = _tables(spark, data_dir)
    children = {name: t[name] for name in ("primary_person", "charges", "restrictions", "endorsements")}
    quarantine = quality.write_orphan_quarantine(t["units"], children, _output(spark, "quarantine", data_dir))
    return quality.rows_per_unit(quarantine)


def top_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_charges(_tables(spark, data_dir)["charges"])


def licence_profile_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return quality.licence_profile_by_class(t["primary_person"], t["restrictions"], t["endorsements"])


def approx_distinct_crashes_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_crashes_by_make(_tables(spark, data_dir)["units"])


def unit_person_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the unit-level detail table keyed by unit and return the written table."""
    t = _tables(spark, data_dir)
    path = _output(spark, "unit_person_detail", data_dir)
    write_table(
        quality.unit_person_detail(t["units"], t["primary_person"]),
        path,
        key=["CRASH_ID", "UNIT_NBR"],
    )
    return spark.read.parquet(path)


def load_configured_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the six configured tables by logical name and count the rows loaded per table."""
    config = parquet_folder_config(data_dir)
    tables = tables_from_config(spark, config["input_path"], config["files"])
    return loaded_row_counts(tables)


def run_all_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job over ``data_dir``, writing reports to the shared work folder."""
    config = parquet_folder_config(data_dir, _output(spark, "reports", data_dir))
    return reports.run_reports(spark, config, work_dir=_output(spark, "report_work", data_dir))


def _stream_args(spark: SparkSession, data_dir: str, name: str, tables: tuple[str, ...]):
    """Sources and work folder for a streaming query over ``data_dir``.

    The pattern matches a table that is one file as well as a folder of files.

    The work folder depends on the data folder, so progress saved for one
    input is never resumed against another.
    """
    folders = {table: f"{data_dir}/{table}.parque[t]" for table in tables}
    return folders, _output(spark, f"streaming/{name}", data_dir)


def _state_partitions(spark: SparkSession) -> int:
    """One state partition per core the application has."""
    return max(1, spark.sparkContext.defaultParallelism)


def streaming_motor_vehicle_units(spark: SparkSession, data_dir: str) -> DataFrame:
    folders, work = _stream_args(spark, data_dir, "motor_vehicle_units", ("units",))
    return stream_jobs.streaming_motor_vehicle_units(
        spark, folders, work, state_partitions=_state_partitions(spark)
    )


def streaming_top_vehicle_colors(spark: SparkSession, data_dir: str) -> DataFrame:
    folders, work = _stream_args(spark, data_dir, "top_vehicle_colors", ("units",))
    return stream_jobs.streaming_top_vehicle_colors(
        spark, folders, work, state_partitions=_state_partitions(spark)
    )


def streaming_units_dedup_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    folders, work = _stream_args(spark, data_dir, "units_dedup_ingest", ("units",))
    return stream_jobs.streaming_units_dedup_ingest(
        spark, folders, work, state_partitions=_state_partitions(spark)
    )


def streaming_high_fatality_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    folders, work = _stream_args(
        spark, data_dir, "high_fatality_crashes", ("units", "primary_person")
    )
    return stream_jobs.streaming_high_fatality_crashes(
        spark, folders, work, state_partitions=_state_partitions(spark)
    )


def streaming_insured_severe_damage_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    folders, work = _stream_args(
        spark, data_dir, "insured_severe_damage_crashes", ("units", "damages")
    )
    return stream_jobs.streaming_insured_severe_damage_crashes(
        spark, folders, work, state_partitions=_state_partitions(spark)
    )


def unit_fatality_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the unit fatality model on the tables in ``data_dir`` and return every unit scored."""
    t = _tables(spark, data_dir)
    scored, _auc = fatality.unit_fatality_scores(
        t["units"], t["primary_person"], work_dir=_output(spark, "fatality_model", data_dir)
    )
    return scored


# --- single steps of the analyses, each over the whole tables --------------------------


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.project_columns(_tables(spark, data_dir)["units"])


def drop_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.drop_column(_tables(spark, data_dir)["primary_person"])


def derived_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.derived_column(_tables(spark, data_dir)["units"])


def qualified_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return blocks.qualified_columns(t["units"], t["primary_person"])


def filter_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_equals(_tables(spark, data_dir)["units"])


def filter_not_equals(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_not_equals(_tables(spark, data_dir)["primary_person"])


def filter_numeric_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_numeric_threshold(_tables(spark, data_dir)["units"])


def filter_string_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_string_threshold(_tables(spark, data_dir)["units"])


def filter_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_in_list(_tables(spark, data_dir)["units"])


def filter_not_in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_not_in_list(_tables(spark, data_dir)["primary_person"])


def filter_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_not_null(_tables(spark, data_dir)["primary_person"])


def filter_null_or_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_null_or_sentinel(_tables(spark, data_dir)["damages"])


def filter_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.filter_compound(_tables(spark, data_dir)["units"])


def join_using_key(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return blocks.join_using_key(t["units"], t["damages"])


def join_on_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return blocks.join_on_expression(t["units"], t["primary_person"])


def join_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return blocks.join_three_way(t["charges"], t["primary_person"], t["units"])


def join_top_n_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.join_top_n_membership(_tables(spark, data_dir)["units"])


def count_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.count_all_rows(_tables(spark, data_dir)["units"])


def count_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.count_distinct_makes(_tables(spark, data_dir)["units"])


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.group_count(_tables(spark, data_dir)["primary_person"])


def group_count_two_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return blocks.group_count_two_keys(t["units"], t["primary_person"])


def group_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return blocks.group_sum(t["units"], t["primary_person"])


def top_one_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.top_make_per_body_style(_tables(spark, data_dir)["units"])


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.top_makes(_tables(spark, data_dir)["units"])


def top_one(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.top_licence_state(_tables(spark, data_dir)["primary_person"])


def rank_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.makes_ranked_three_to_five(_tables(spark, data_dir)["units"])


def string_like(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.string_like(_tables(spark, data_dir)["units"])


def string_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.string_contains(_tables(spark, data_dir)["units"])


def add_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return blocks.add_measures(_tables(spark, data_dir)["units"])


def format_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the ten reports, rendered without writing the reports."""
    t = _tables(spark, data_dir)
    used = {name: t[name] for name in reports.REPORT_TABLES}
    return reports.all_report_lines(spark, used, _output(spark, "report_lines_work", data_dir))


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ten text reports and read them back as numbered lines."""
    out = _output(spark, "report_files", data_dir)
    config = parquet_folder_config(data_dir, out)
    reports.run_reports(spark, config, work_dir=_output(spark, "report_sink_work", data_dir))
    return reports.read_text_reports(spark, out)


def fatality_rate_by_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.fatality_rate_by_body_style(_tables(spark, data_dir)["units"])


def deaths_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.deaths_by_hour_of_day(_tables(spark, data_dir)["primary_person"])


def alcohol_results_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.alcohol_results_by_age_band(_tables(spark, data_dir)["primary_person"])


def damage_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.damage_level_distribution(_tables(spark, data_dir)["units"])


def top_makes_by_hit_and_run_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return safety.top_makes_by_hit_and_run_units(_tables(spark, data_dir)["units"])


def restricted_driver_fatality(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return safety.restricted_driver_fatality(t["units"], t["restrictions"])


def collision_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.collision_partners(_tables(spark, data_dir)["units"])


def damaged_property_by_crash_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return patterns.damaged_property_by_crash_severity(t["damages"], t["units"])


def monthly_road_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.monthly_road_deaths(_tables(spark, data_dir)["primary_person"])


def fatality_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return patterns.fatality_risk_factors(t["units"], t["primary_person"])


def standardise_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    labelled = ("units", "primary_person", "restrictions", "endorsements")
    return record_checks.standardise_labels({name: t[name] for name in labelled})


def inconsistent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return record_checks.inconsistent_records(t["units"], t["primary_person"])


def unqualified_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return record_checks.unqualified_drivers(t["units"], t["primary_person"], t["endorsements"], t["charges"])


def build_clean_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a clean copy of the six tables in the shared work folder and count what was changed."""
    return clean_store.build_clean_store(spark, _tables(spark, data_dir), _output(spark, "clean_store", data_dir))


def repeat_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.repeat_vehicles(_tables(spark, data_dir)["units"])


def casualty_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return vehicles.casualty_cube(_tables(spark, data_dir)["units"])


def airbag_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    t = _tables(spark, data_dir)
    return vehicles.airbag_effect(t["units"], t["primary_person"])
