"""Where jobs keep the files they write.

Jobs that store tables (imports, layouts, next versions of tables, stream
checkpoints) write below the cluster's shared checkpoint folder, named by the
session setting ``spark.checkpoint.dir`` (or, failing that, below the
catalog warehouse). Every run takes a fresh sub-folder, so a run never
overwrites or deletes what another run wrote.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder jobs write below.

    ``spark.checkpoint.dir`` if the session names one, else the SparkContext's
    checkpoint folder, else a folder inside the session's catalog warehouse
    (``spark.sql.warehouse.dir``), which a cluster keeps on shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_shopframe_work"
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder path unique to this run of ``job`` (not created here)."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_root(spark)}/shopframe/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
