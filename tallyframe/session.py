"""A SparkSession configured the way the jobs expect.

On a cluster, ``spark-submit`` supplies master, memory and
``spark.checkpoint.dir``; this helper only fills in what is unset.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on: adaptive execution (runtime join strategy, skew
# splitting, partition coalescing), UTC session time, no web UI.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def get_session(master: str | None = None, app_name: str = "tallyframe", **conf: str) -> SparkSession:
    """Build (or reuse) a session with ``DEFAULTS`` plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_folder(spark: SparkSession) -> str:
    """This session's folder below ``spark.checkpoint.dir``, which all executors share.

    Only a local session that has none gets a temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        if not context.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyframe-checkpoints-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder.

    Later steps read the stored rows, so a lost executor costs a re-read and
    not a recomputation, and plans that are built in a loop stay short.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()
