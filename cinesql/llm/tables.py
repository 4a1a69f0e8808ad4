"""Reading corpus tables and cutting lineage through the shared folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from cinesql.session import CHECKPOINT_CONF, checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a local session without one gets its own."""
    if not spark.conf.get(CHECKPOINT_CONF, None) and spark.sparkContext.master.startswith("local["):
        spark.conf.set(CHECKPOINT_CONF, tempfile.mkdtemp(prefix="corpus-"))
    return checkpoint_dir(spark)


def written(df: DataFrame, label: str, *folders: str) -> DataFrame:
    """``df`` as a Parquet table in the shared checkpoint folder, read back.

    Each value of the columns ``folders`` gets a folder of its own, so that a
    later job can read it alone.

    Later jobs read the files instead of computing ``df`` again, and a lost
    executor costs no more than the tasks that ran on it.
    """
    path = f"{shared_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex[:12]}"
    df.write.partitionBy(*folders).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
