"""Structured Streaming jobs over the append-only landed tables.

Each job reads a landed table as a file stream, keeps its progress in a checkpoint, and
merges every micro-batch into curated Parquet tables with ``foreachBatch``. Merges are
idempotent per batch id (see ``stressline.streaming.store``), so a job stopped at any
point resumes without losing or doubling rows, and rows may arrive in any order and any
batch split: late rows and corrections land in the partition of the period they belong to.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stressline.functions import parse_day
from stressline.operators.timeseries import monthly_last
from stressline.plans.revisions import UPSERT_KEYS, VERSION_COLUMNS, current_table
from stressline.sources.tables import added_path, read_table
from stressline.streaming.store import (
    PARTITION,
    combine_versions,
    hash_partition,
    merge_partitions,
    period_partition,
    read_live,
    state_root,
)

# Period column per table, used to partition curated tables by month.
PERIOD_COLUMN = {
    "price_index_obs": "ref_date",
    "labour_force_obs": "ref_date",
    "gdp_industry_obs": "ref_date",
    "sdmx_obs": "time_period",
    "market_daily_obs": "obs_date",
}


def _landed_file(spark: SparkSession, path: str) -> str | None:
    """For a table that is a single file, its version: when it was written and how long it is. None for a folder."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    status = file_system.getFileStatus(hadoop_path)
    return None if status.isDirectory() else f"file-{status.getModificationTime()}-{status.getLen()}"


def landed_stream(spark: SparkSession, tables_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table read as a stream of its Parquet files.

    ``tables_dir/<table>.parquet`` may be a folder of files (new files are new batches, however old their dates are)
    or a single file inside ``tables_dir``. Rows that downloads added are read too if the session names their folder.
    """
    path = os.path.join(tables_dir, f"{table}.parquet")
    schema = spark.read.parquet(path).schema
    # By default a stream skips files a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).format("parquet").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    added = added_path(spark, table)
    extra = reader.load(added) if added else None
    if _landed_file(spark, path) is None:
        landed = reader.load(path)
    else:
        landed = reader.option("pathGlobFilter", f"{table}.parquet").load(tables_dir)
    return landed if extra is None else landed.unionByName(extra)


def _run(stream: DataFrame, checkpoint: str, handler) -> None:
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _state_of(spark: SparkSession, name: str, tables_dir: str, table: str, state_dir: str | None) -> str:
    """The folder of a job's state. A stream reads each file once, so a table that is a single file gets a new state
    when that file is written anew: its rows are then merged from the start."""
    if not state_dir:
        tag = hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]
        state_dir = os.path.join(state_root(spark, name), tag)
    added = added_path(spark, table)
    if added:  # a stream cannot go on from the progress of one with other sources
        state_dir = os.path.join(state_dir, f"added-{hashlib.sha1(added.encode()).hexdigest()[:12]}")
    version = _landed_file(spark, os.path.join(tables_dir, f"{table}.parquet"))
    return os.path.join(state_dir, version) if version else state_dir


# --------------------------------------------------------------------------- current-version upsert


def merge_current_versions(batch: DataFrame, table: str, table_path: str, staging_path: str) -> None:
    """Merges one batch of landed rows into the current-version table of ``table``.

    The batch is reduced to one row per observation first; stored and new versions then
    combine by the version order (a strictly later version wins, counts add up).
    """
    spark = batch.sparkSession
    value, status, published = VERSION_COLUMNS[table]
    keys = list(UPSERT_KEYS[table])
    cur = current_table(table, batch, mergeable=True)
    partition = period_partition(PERIOD_COLUMN[table]).alias(PARTITION)
    cur = cur.withColumn(PARTITION, partition)

    def rebuild(stored):
        return cur if stored is None else combine_versions([cur, stored], keys, published, value, status)

    merge_partitions(spark, table_path, staging_path, batch.select(partition), rebuild)


def stream_upsert(
    spark: SparkSession,
    tables_dir: str,
    table: str,
    state_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streams ``table`` into its curated current-version table and returns that table."""
    root = _state_of(spark, f"{table}_current", tables_dir, table, state_dir)
    table_path = os.path.join(root, "current")

    def handler(batch: DataFrame, batch_id: int) -> None:
        merge_current_versions(batch, table, table_path, os.path.join(root, "staging", f"{batch_id:012d}"))

    _run(landed_stream(spark, tables_dir, table, max_files_per_trigger), os.path.join(root, "checkpoint"), handler)
    current = read_live(spark, table_path)
    if current is None:  # nothing has landed yet
        return current_table(table, read_table(spark, tables_dir, table).limit(0))
    if "least_text" in current.columns:
        current = current.withColumn("corrected", F.coalesce(F.col("least_text") < F.col("greatest_text"), F.lit(False)))
    return current.drop("least_text", "greatest_text")


# --------------------------------------------------------------------------- month-end market values


def stream_market_monthly(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keeps the month-end value of every market series current while the daily feed streams.

    Each batch first merges into the current daily table (partitioned by month), then the
    touched months are recomputed from it and replace their partitions of the monthly table.
    """
    root = _state_of(spark, "market_monthly", tables_dir, "market_daily_obs", state_dir)
    daily_path = os.path.join(root, "daily")
    monthly_path = os.path.join(root, "monthly")

    def handler(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        valid = batch.where(parse_day("obs_date").isNotNull())
        merge_current_versions(valid, "market_daily_obs", daily_path, os.path.join(root, "staging_daily", tag))
        touched = valid.select(period_partition("obs_date").alias(PARTITION))

        def rebuild(_stored):
            keys = [r[PARTITION] for r in touched.distinct().collect()]
            daily = spark.read.parquet(daily_path).where(F.col(PARTITION).isin(keys) & F.col("live_row"))
            days = daily.withColumn("day", parse_day("obs_date")).where(F.col("number").isNotNull())
            monthly = monthly_last(days, ["market", "series_id", PARTITION], "day", ["number"], keep_day="last_obs_date")
            return monthly.select("market", "series_id", "date", "last_obs_date", F.col("number").alias("value"), PARTITION)

        merge_partitions(spark, monthly_path, os.path.join(root, "staging_monthly", tag), touched, rebuild)

    _run(landed_stream(spark, tables_dir, "market_daily_obs", max_files_per_trigger), os.path.join(root, "checkpoint"), handler)
    return read_live(spark, monthly_path)


# --------------------------------------------------------------------------- payload ingestion


def stream_payload_ingest(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingests landed download attempts as they arrive; returns the per-dataset report.

    Attempts are kept in hash buckets of datasets; every batch re-decides the touched buckets from all their
    attempts so far, so a better attempt arriving late replaces the earlier choice and its
    parsed rows, and an envelope and its linked download may arrive in different batches.
    """
    from stressline.sources.payloads import ingest_landed_payloads, write_parsed_tables

    root = _state_of(spark, "payload_ingest", tables_dir, "landed_payloads", state_dir)
    attempts_path = os.path.join(root, "attempts")
    report_path = os.path.join(root, "report")
    parsed_path = os.path.join(root, "parsed")

    def handler(batch: DataFrame, batch_id: int) -> None:
        tag = f"{batch_id:012d}"
        rows = batch.withColumn(PARTITION, hash_partition("dataset"))
        touched = rows.select(PARTITION)

        def keep_attempts(stored):
            both = rows if stored is None else rows.unionByName(stored)
            return both.dropDuplicates(["attempt_id"])

        merge_partitions(spark, attempts_path, os.path.join(root, "staging_attempts", tag), touched, keep_attempts)

        def touched_attempts():
            keys = [r[PARTITION] for r in touched.distinct().collect()]
            return (
                spark.read.parquet(attempts_path)
                .where(F.col(PARTITION).isin(keys) & F.col("live_row"))
                .drop(PARTITION, "live_row")
            )

        # One ingestion of the touched datasets feeds both stores; its parse is materialised once.
        report, parsed = ingest_landed_payloads(touched_attempts())
        merge_partitions(
            spark,
            report_path,
            os.path.join(root, "staging_report", tag),
            touched,
            lambda _s: report.withColumn(PARTITION, hash_partition("dataset")),
        )
        merge_partitions(
            spark,
            parsed_path,
            os.path.join(root, "staging_parsed", tag),
            touched,
            lambda _s: parsed.withColumn(PARTITION, hash_partition("dataset")),
        )

    _run(landed_stream(spark, tables_dir, "landed_payloads", max_files_per_trigger), os.path.join(root, "checkpoint"), handler)
    report = read_live(spark, report_path)
    parsed = read_live(spark, parsed_path)
    if report is not None and parsed is not None:
        # The per-feed text tables and the failure report, rebuilt from the curated stores.
        write_parsed_tables(parsed, report, os.path.join(root, "tables"))
    return report


def stream_price_upsert(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Price-index releases streamed into the curated current-version table."""
    return stream_upsert(spark, tables_dir, "price_index_obs", state_dir)
