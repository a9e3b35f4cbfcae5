"""Column contracts of the crash tables and the loaders that honour them.

Crash extracts arrive either as Parquet (typed, one file or folder per table)
or as CSV with a header row.  CSV columns are always bound **by name**: the
file is read with every column as text and each known column is then cast to
its contract type.  Binding by position (a partial ``schema=``) would silently
read the wrong columns when a delivery reorders or adds columns.

Text is never altered on load: case, outer spaces and the label ``NA`` are kept
(``NA`` means "not applicable" and is not a null), and postal codes stay text
so that leading zeros and ZIP+4 forms survive.
"""

from __future__ import annotations

import json
import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()

# Contract types of every column of the six crash tables, in delivery order.
TABLE_SCHEMAS: dict[str, dict[str, T.DataType]] = {
    "units": {
        "CRASH_ID": _L,
        "UNIT_NBR": _I,
        "UNIT_DESC_ID": _S,
        "VEH_PARKED_FL": _S,
        "VEH_HNR_FL": _S,
        "VEH_LIC_STATE_ID": _S,
        "VIN": _S,
        "VEH_MOD_YEAR": _I,
        "VEH_COLOR_ID": _S,
        "VEH_MAKE_ID": _S,
        "VEH_BODY_STYL_ID": _S,
        "FIN_RESP_TYPE_ID": _S,
        "VEH_DMAG_SCL_1_ID": _S,
        "VEH_DMAG_SCL_2_ID": _S,
        "CONTRIB_FACTR_1_ID": _S,
        "CONTRIB_FACTR_2_ID": _S,
        "TOT_INJRY_CNT": _I,
        "DEATH_CNT": _I,
    },
    "primary_person": {
        "CRASH_ID": _L,
        "UNIT_NBR": _I,
        "PRSN_NBR": _I,
        "PRSN_TYPE_ID": _S,
        "PRSN_INJRY_SEV_ID": _S,
        "PRSN_AGE": _I,
        "PRSN_ETHNICITY_ID": _S,
        "PRSN_GNDR_ID": _S,
        "PRSN_AIRBAG_ID": _S,
        "PRSN_ALC_RSLT_ID": _S,
        "PRSN_DEATH_TIME": T.TimestampType(),
        "TOT_INJRY_CNT": _I,
        "DEATH_CNT": _I,
        "DRVR_LIC_TYPE_ID": _S,
        "DRVR_LIC_STATE_ID": _S,
        "DRVR_LIC_CLS_ID": _S,
        "DRVR_ZIP": _S,
    },
    "charges": {
        "CRASH_ID": _L,
        "UNIT_NBR": _I,
        "PRSN_NBR": _I,
        "CHARGE": _S,
        "CITATION_NBR": _S,
    },
    "damages": {
        "CRASH_ID": _L,
        "DAMAGED_PROPERTY": _S,
    },
    "restrictions": {
        "CRASH_ID": _L,
        "UNIT_NBR": _I,
        "DRVR_LIC_RESTRIC_ID": _S,
    },
    "endorsements": {
        "CRASH_ID": _L,
        "UNIT_NBR": _I,
        "DRVR_LIC_ENDORS_ID": _S,
    },
}

# Logical table names used in job configurations, and the table each names.
LOGICAL_TABLES: dict[str, str] = {
    "primary_person": "primary_person",
    "units": "units",
    "charges": "charges",
    "damages": "damages",
    "restrict": "restrictions",
    "endorse": "endorsements",
}

KEY_COLUMN = "CRASH_ID"


class MissingKeyColumnError(ValueError):
    """Raised when a loaded table has no ``CRASH_ID`` column."""


def schema_of(table: str) -> T.StructType:
    """The full contract schema of ``table`` as a ``StructType``."""
    return T.StructType(
        [T.StructField(name, dtype, True) for name, dtype in TABLE_SCHEMAS[table].items()]
    )


def _format_of(path: str, fmt: str | None) -> str:
    if fmt:
        return fmt.lower()
    lowered = path.rstrip("/").lower()
    if lowered.endswith(".csv") or lowered.endswith(".csv.gz"):
        return "csv"
    if lowered.endswith(".json"):
        return "json"
    if lowered.endswith(".orc"):
        return "orc"
    return "parquet"


def _bind_by_name(df: DataFrame, table: str | None, strict_key: bool) -> DataFrame:
    """Cast the contract columns found in ``df`` by name; keep the others as read.

    Counts and codes that fail to parse become null (``try_cast``), except the
    crash key: a malformed ``CRASH_ID`` fails the job instead of silently
    dropping the row out of every join.
    """
    if KEY_COLUMN not in df.columns:
        raise MissingKeyColumnError(
            f"table {table or '?'} has no {KEY_COLUMN} column; found {df.columns}"
        )
    contract = TABLE_SCHEMAS.get(table or "", {})
    out = []
    for name in df.columns:
        dtype = contract.get(name)
        column = F.col(f"`{name}`")
        if dtype is None or df.schema[name].dataType == dtype:
            out.append(column)
        elif name == KEY_COLUMN and strict_key:
            # Fail on a key that does not parse, whatever the session's ANSI setting.
            parsed = column.try_cast(dtype)
            bad_key = F.raise_error(F.concat(F.lit(f"malformed {KEY_COLUMN}: "), column))
            out.append(
                F.when(column.isNotNull() & parsed.isNull(), bad_key).otherwise(parsed).alias(name)
            )
        else:
            out.append(column.try_cast(dtype).alias(name))
    return df.select(*out)


def read_table(
    spark: SparkSession,
    path: str,
    table: str | None = None,
    fmt: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read one crash table from ``path``, binding its columns by name.

    ``fmt`` defaults from the file extension (Parquet otherwise).  CSV files
    are read with their header row, all columns as text, RFC 4180 quoting
    (doubled quotes inside quoted fields) and no ``NA`` to null mapping; the
    contract columns of ``table`` are then cast by name.  Extra ``options``
    go straight to the Spark reader.
    """
    kind = _format_of(path, fmt)
    reader = spark.read
    if kind == "csv":
        reader = reader.option("header", "true").option("inferSchema", "false")
        reader = reader.option("escape", '"').option("multiLine", "false")
    if options:
        reader = reader.options(**dict(options))
    df = reader.format(kind).load(path)
    return _bind_by_name(df, table, strict_key=True)


class CrashTables(Mapping):
    """The six tables stored as ``<data_dir>/<table>.parquet``, opened on first use.

    Opening a Parquet table reads its footer to learn the schema (a small
    Spark job), so a query that needs two tables opens only those two.  Each
    opened table is a lazy relation: Spark scans only the columns a query uses.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._base = data_dir.rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        if table not in TABLE_SCHEMAS:
            raise KeyError(table)
        if table not in self._opened:
            path = f"{self._base}/{table}.parquet"
            self._opened[table] = read_table(self._spark, path, table, fmt="parquet")
        return self._opened[table]

    def __iter__(self):
        return iter(TABLE_SCHEMAS)

    def __len__(self) -> int:
        return len(TABLE_SCHEMAS)


def crash_tables(spark: SparkSession, data_dir: str) -> CrashTables:
    """The six crash tables under ``data_dir``, each opened when first used."""
    return CrashTables(spark, data_dir)


def load_config(path: str) -> dict:
    """Load a job configuration from YAML (or JSON when PyYAML is absent).

    Keys: ``input_path`` (directory of the input files), ``output_path``
    (report directory), ``files`` (logical table name to file name) and
    optionally ``format`` and ``options`` for the reader.
    """
    with open(path, encoding="utf-8") as handle:
        text = handle.read()
    try:
        import yaml
    except ImportError:
        return json.loads(text)
    return yaml.safe_load(text)


def load_configured_tables(
    spark: SparkSession,
    input_path: str,
    files: Mapping[str, str],
    fmt: str | None = None,
    options: Mapping[str, str] | None = None,
    register_views: bool = True,
) -> dict[str, DataFrame]:
    """Resolve logical table names to files under ``input_path`` and load them.

    Returns logical name -> DataFrame.  With ``register_views`` each table is
    also available to SQL under its logical name.  A table without
    ``CRASH_ID`` raises :class:`MissingKeyColumnError`.
    """
    loaded: dict[str, DataFrame] = {}
    for logical, file_name in files.items():
        table = LOGICAL_TABLES.get(logical, logical)
        path = os.path.join(input_path, file_name)
        df = read_table(spark, path, table, fmt=fmt, options=options)
        if register_views:
            df.createOrReplaceTempView(logical)
        loaded[logical] = df
    return loaded


def loaded_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per logical table: ``table_name`` and the number of rows loaded.

    Each count is a global aggregate over its table (Parquet answers it from
    footers); the per-table results are one row each, so the union is tiny.
    """
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.col("row_count")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# File names of the six tables in a folder of Parquet tables, by logical name.
PARQUET_FILES = {logical: f"{table}.parquet" for logical, table in LOGICAL_TABLES.items()}


def parquet_folder_config(data_dir: str, output_path: str | None = None) -> dict:
    """Job configuration for a folder holding the six tables as ``<table>.parquet``."""
    return {"input_path": data_dir, "output_path": output_path, "files": dict(PARQUET_FILES)}


# Rows loaded per logical table name.
LOADED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{logical}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM {table}"
    for logical, table in LOGICAL_TABLES.items()
)
