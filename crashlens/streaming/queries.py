"""Incremental versions of crash analyses on Structured Streaming.

Tables arrive as streams of appended files.  Each query keeps its state in
Spark's checkpointed state store and writes to a sink that tolerates replays,
so a stopped job restarts from its checkpoint without skipping or counting any
row twice:

- running counts keep their aggregate in the state store (complete output)
  and publish the small result of every micro-batch as one new file, which a
  replayed batch replaces; readers take the newest;
- keyed outputs (distinct units, qualifying crash ids) are appended through
  the file sink, whose commit log makes each batch's files visible once.

Crash-level questions over two streams ("a crash has a row like this in one
table and a row like that in the other") reduce each stream to its distinct
qualifying crash ids first; the stream-stream join then keeps one state row
per crash and side and emits each qualifying crash exactly once, whichever
table delivers its rows first and however long apart they arrive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from crashlens.functions import predicates as P
from crashlens.operators.ranking import top_k
from crashlens.sources.settings import ROCKSDB_PROVIDER
from crashlens.sources.tables import schema_of

UNIT = ["CRASH_ID", "UNIT_NBR"]

#: Far beyond any delay of a delivery; Spark's default drops files a week older than the newest.
MAX_FILE_AGE = "36500d"
#: Bytes of files that a micro-batch takes: a task reads a share of them, however large the backlog is.
BATCH_BYTES = 128 * 1024 * 1024
#: Published results kept at a time; each one replaces the oldest.
KEPT_RESULTS = 100


def stream_table(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A streaming DataFrame over Parquet files of ``table`` appended to ``folder``.

    ``folder`` may be a pattern, which also matches a table that is one file.
    The contract schema is declared up front (streaming sources do not infer).
    A file counts however old its date is: deliveries may keep the dates of
    their files.  A micro-batch takes ``max_files_per_trigger`` files at most, or
    else files of :data:`BATCH_BYTES` (a larger file alone).
    """
    reader = spark.readStream.schema(schema_of(table)).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    else:
        reader = reader.option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(folder)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session already chose a provider.

    The default provider holds all state in executor memory; deduplication
    and join state grow with the number of distinct units and crashes, which
    RocksDB keeps on local disk with checkpointed changelogs.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None):
        spark.conf.set(key, ROCKSDB_PROVIDER)


# --- stream transformations ----------------------------------------------------------

def motor_vehicle_count(units: DataFrame, text: str = "MOTOR VEHICLE") -> DataFrame:
    """Running number of unit rows whose description contains ``text``."""
    return units.filter(F.col("UNIT_DESC_ID").contains(text)).agg(
        F.count(F.lit(1)).cast("bigint").alias("unit_count")
    )


def color_counts(units: DataFrame, missing_label: str = "NA") -> DataFrame:
    """Running unit rows per colour, null and ``missing_label`` left out."""
    colored = units.filter(F.col("VEH_COLOR_ID").isNotNull() & (F.col("VEH_COLOR_ID") != missing_label))
    return colored.groupBy(F.col("VEH_COLOR_ID").alias("color")).agg(
        F.count(F.lit(1)).cast("bigint").alias("unit_count")
    )


# Slots a group of copies is spread over before the final deduplication.
COPY_SLOTS = 16


def drop_duplicates_spread(
    df: DataFrame, keys: list[str], slots: int = COPY_SLOTS, keep: list[str] | None = None
) -> DataFrame:
    """Streaming ``dropDuplicates(keys)`` that does not funnel a huge group of copies into one task.

    Streaming deduplication has no partial aggregation: every row of a key
    goes to the one task that owns the key's state.  When the stream comes
    from files, rows are first deduplicated on (keys, slot), the slot being
    the row's position in its file modulo ``slots``, which spreads a hot group
    over ``slots`` tasks; the second deduplication on ``keys`` then sees at
    most ``slots`` rows of the group.  Both steps are keyed on stable values,
    so a replayed micro-batch makes the same choices.  ``keep`` projects the
    rows to those columns before the first shuffle.
    """
    columns = keep or df.columns
    slot = F.pmod(F.col("_metadata.row_index"), F.lit(slots))
    try:
        df.select(slot).schema  # resolves only on file sources
    except AnalysisException:
        return df.select(*columns).dropDuplicates(keys)
    spread = (
        df.select(*columns, slot.alias("_copy_slot"))
        .dropDuplicates(keys + ["_copy_slot"])
        .drop("_copy_slot")
    )
    return spread.dropDuplicates(keys)


def distinct_units(units: DataFrame) -> DataFrame:
    """Each unit once, however late its repeats arrive.

    Repeats of a unit are exact copies, so the state only needs the unit key
    (CRASH_ID, UNIT_NBR), not the whole row.
    """
    return drop_duplicates_spread(units, UNIT)


def _crash_ids(df: DataFrame) -> DataFrame:
    return drop_duplicates_spread(df, ["CRASH_ID"], keep=["CRASH_ID"])


def crashes_in_both(left: DataFrame, right: DataFrame) -> DataFrame:
    """Crash ids qualifying on both streams, each emitted once when its second side appears."""
    left_ids = _crash_ids(left).withColumnRenamed("CRASH_ID", "_left_id")
    right_ids = _crash_ids(right)
    joined = left_ids.join(right_ids, F.col("_left_id") == F.col("CRASH_ID"), "inner")
    return joined.select("CRASH_ID")


def high_fatality_crash_ids(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes with a male person and a unit with more than two deaths."""
    return crashes_in_both(
        persons.filter(F.col("PRSN_GNDR_ID") == "MALE"),
        units.filter(F.col("DEATH_CNT") > 2),
    )


def insured_severe_damage_crash_ids(units: DataFrame, damages: DataFrame) -> DataFrame:
    """Crashes with a no-property damages row and an insured unit severe in text order."""
    return crashes_in_both(
        damages.filter(P.is_no_property_record()),
        units.filter(P.is_insured() & P.is_severe_by_text()),
    )


# --- sinks -------------------------------------------------------------------------------

def run_complete_to_table(
    aggregate: DataFrame,
    table_path: str,
    checkpoint: str,
    finish: Callable[[DataFrame], DataFrame] | None = None,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Maintain ``aggregate`` in the state store and publish it below ``table_path`` every batch.

    ``finish`` turns the complete aggregate into the published table (for
    example a top-k).  Each batch writes one file of its own, so readers always
    find a complete result (:func:`read_newest`), and a replayed batch leaves
    the same one.  Without ``interval`` the query
    processes what is available and stops; with it (e.g. ``"1 minute"``) it
    keeps running, one micro-batch per interval.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        out = (finish(batch) if finish else batch).withColumn("_batch", F.lit(batch_id).cast("bigint"))
        out.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/slot={batch_id % KEPT_RESULTS}")

    writer = (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, interval).start()


def _with_trigger(writer, interval: str | None):
    return writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)


def run_append_to_files(
    rows: DataFrame,
    path: str,
    checkpoint: str,
    interval: str | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append ``rows`` to Parquet files at ``path`` through the exactly-once file sink.

    ``interval`` as for :func:`run_complete_to_table`.
    """
    writer = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if name:
        writer = writer.queryName(name)
    return _with_trigger(writer, interval).start()


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table at ``path``, or an empty table of ``schema`` when nothing has been written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def read_newest(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The result of the latest batch that :func:`run_complete_to_table` published below ``path``."""
    reader = spark.read.schema(f"{schema}, _batch bigint").option("ignoreMissingFiles", "true")
    try:
        published = reader.parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)
    newest = published.agg(F.max("_batch")).first()[0]
    return published.where(F.col("_batch") == newest).drop("_batch", "slot")


def top_colors(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` colours with most rows from a complete per-colour count table."""
    return top_k(counts, "unit_count", "color", k)
