"""Intermediate tables in the shared checkpoint folder.

Iterative and multi-pass operators write what a later pass rereads, so that a lost executor costs
one read of shared storage and never the whole lineage.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    A local session without the setting gets a temporary folder; on a cluster a missing setting is
    an error, because executors could not see a folder of the driver's own machine.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def stored(df: DataFrame, file_rows: int = 0) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    Tasks hold many rows of a file at once, whatever their size. ``file_rows`` bounds the rows of a file, for tables
    whose rows take megabytes each.
    """
    spark = df.sparkSession
    path = f"{checkpoint_folder(spark)}/table-{uuid.uuid4().hex}"
    df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
