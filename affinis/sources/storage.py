"""Shared storage locations for job outputs, work tables and stream state.

On a cluster every executor must see these folders, so they are derived
from settings of the session rather than from a machine-local temporary
folder: the checkpoint folder the cluster names in ``spark.checkpoint.dir``
(or the one set on the SparkContext), falling back to the SQL warehouse.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs keep their outputs and state."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # getCheckpointDir appends a per-application folder; keep outputs
        # beside it so that later applications find them.
        return root.rsplit("/", 1)[0]
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if not sc.master.startswith("local") and (root.startswith("file:") or "://" not in root):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share; "
                         f"{root} may be a different one on each machine")
    return root + "/_affinis"


def output_path(spark: SparkSession, name: str) -> str:
    """A new output folder of a job, so that no run changes what an earlier one returned."""
    return f"{shared_root(spark)}/affinis/outputs/{name}/{uuid.uuid4().hex}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder no earlier run has used, for round trips and scratch tables."""
    return f"{shared_root(spark)}/affinis/runs/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by a checkpoint in the shared folder.

    A lost executor then costs a re-read of files instead of a recomputation
    of the whole plan, every consumer reads one copy, and non-deterministic
    steps (sampled range bounds, for instance) are fixed once.  Spark removes
    the files once nothing refers to them any more, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()
