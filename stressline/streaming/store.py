"""Curated tables stored as Parquet, partitioned so that a merge rewrites only what changed.

A merge stages the new content of every touched partition under a folder named for the
batch, then replaces exactly those partitions with dynamic partition overwrite. Staging
first means the table is never read and overwritten by the same job, and a batch that is
replayed after a failure finds its staged result and applies it again unchanged, so a
restart neither loses nor doubles rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "part_key"
LIVE = "live_row"


def state_root(spark: SparkSession, name: str, state_dir: str | None = None) -> str:
    """Folder for a job's tables and checkpoints: ``state_dir`` if given, else
    ``<spark.checkpoint.dir>/stressline/<name>``. The cluster's shared checkpoint folder is
    read from the session, never invented here."""
    if state_dir:
        return state_dir
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir (a folder shared by the cluster) or pass state_dir")
    return os.path.join(base, "stressline", name)


def read_stored(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The stored table at ``path``, or ``None`` when nothing has been stored yet."""
    try:
        reader = spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_live(spark: SparkSession, path: str) -> DataFrame | None:
    """The live rows of a stored table, without its partition and placeholder columns."""
    stored = read_stored(spark, path)
    if stored is None:
        return None
    return stored.where(F.col(LIVE)).drop(LIVE, PARTITION)


def _staged(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(os.path.join(path, "_SUCCESS")).limit(1).count()
        return True
    except AnalysisException:
        return False


def merge_partitions(
    spark: SparkSession,
    table_path: str,
    staging_path: str,
    touched: DataFrame,
    rebuild: Callable[[DataFrame | None], DataFrame],
) -> None:
    """Replaces the partitions listed in ``touched`` (one ``part_key`` column) with ``rebuild``.

    ``rebuild`` receives the stored rows of the touched partitions (``None`` on the first
    run) and returns the complete new content of those partitions, ``part_key`` included.
    """
    if not _staged(spark, staging_path):
        # Partition keys are months or a fixed number of hash buckets: a short list.
        keys = [r[PARTITION] for r in touched.select(PARTITION).distinct().collect()]
        stored = read_stored(spark, table_path)
        if stored is not None:
            stored = stored.where(F.col(PARTITION).isin(keys) & F.col(LIVE)).drop(LIVE)
        fresh = rebuild(stored).withColumn(LIVE, F.lit(True))
        # Every touched partition gets one placeholder row, so that the overwrite below replaces (and so
        # empties) it even if no row is left. Telling which need one would mean building the new content twice.
        holders = spark.createDataFrame([(k,) for k in keys], f"{PARTITION} string").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in fresh.schema.fields if f.name not in (PARTITION, LIVE)],
            PARTITION,
            F.lit(False).alias(LIVE),
        )
        staged_rows = fresh.unionByName(holders)
        _clustered(staged_rows).write.mode("overwrite").partitionBy(PARTITION).parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    (
        staged  # its files are clustered already
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION)
        .parquet(table_path)
    )


def _clustered(df: DataFrame) -> DataFrame:
    """Groups rows by partition key before writing, so that a small partition becomes one file. Adaptive
    execution splits a large one over several tasks."""
    return df.hint("rebalance", PARTITION)


def hash_partition(col: str, buckets: int = 256) -> F.Column:
    """Partition key of one of a fixed number of buckets, for keys whose number grows with the data."""
    return F.format_string("b%04d", F.pmod(F.xxhash64(col), F.lit(buckets)))


def period_partition(col: str) -> F.Column:
    """Partition key from a period text: its first seven characters (the month), trimmed;
    malformed or empty periods share the key ``none``."""
    key = F.substring(F.trim(F.col(col)), 1, 7)
    # A letter prefix keeps the key a string when partition types are inferred on read.
    return F.concat(F.lit("m"), F.when(F.length(key) > 0, key).otherwise(F.lit("none")))


def combine_versions(
    parts: Sequence[DataFrame],
    keys: Sequence[str],
    published: str,
    value: str,
    status: str | None,
    extra_sums: Sequence[str] = ("versions",),
) -> DataFrame:
    """Combines partial current-version tables: the winner by version order, counts added, and the range of
    value texts widened where the tables carry it."""
    from stressline.operators.versions import newest_version

    u = parts[0]
    for p in parts[1:]:
        u = u.unionByName(p)
    ranges = {"least_text": F.min, "greatest_text": F.max}
    ranges = {c: widen(c).alias(c) for c, widen in ranges.items() if c in u.columns}
    carried = [c for c in u.columns if c not in set(keys) | set(extra_sums) | set(ranges) | {PARTITION}]
    out = u.groupBy(*keys, PARTITION).agg(
        newest_version({c: t for c, t in u.dtypes if c in carried}, published, value, status).alias("_w"),
        *[F.sum(c).alias(c) for c in extra_sums],
        *ranges.values(),
    )
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in carried], *extra_sums, *ranges, PARTITION)
