"""Where jobs put the files they write when the caller names no folder.

Jobs that publish files or cut lineage write into the shared folder that the
cluster names in ``spark.checkpoint.dir``. Each run takes a fresh sub-folder,
so a run never touches output it did not make.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder in the session's checkpoint setting; where that is unset, one beside the tables."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        sc.setCheckpointDir(configured or f"{tables_dir(spark)}/_checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def tables_dir(spark: SparkSession) -> str:
    """The session's warehouse folder, where published tables last."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder path for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/ledgerscope-out/{job}-{uuid.uuid4().hex}"
