"""Session settings and shared storage locations.

Jobs that write tables or cut lineage need a folder every executor can
reach.  That folder is the cluster's ``spark.checkpoint.dir``; the helpers
here read it from the session and never invent a machine-local one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from tillroll.storage import remove_folder

#: Folders with a random name that this process gave to jobs.
_fresh_folders: set[str] = set()

# Settings a production session should carry; tests and the command line use them too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stages whose generated method would be too large for the JIT run without whole-stage
    # codegen instead of as interpreted bytecode.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(master: str | None = None, app_name: str = "tillroll", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Raises when neither ``spark.checkpoint.dir`` nor a context checkpoint
    directory is set: writing to a machine-local temporary folder would
    silently lose data when an executor dies.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    context_dir = spark.sparkContext.getCheckpointDir()
    if context_dir:
        return context_dir.rstrip("/")
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
    )


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` use the shared folder configured on the session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def job_folder(spark: SparkSession, purpose: str, fresh: bool = False) -> str:
    """A folder under the shared root for one job's tables.

    With ``fresh`` the folder name carries a random suffix, so a run never
    reuses or overwrites files of another run.
    """
    if not fresh:
        return f"{shared_root(spark)}/tillroll/{purpose}"
    folder = f"{shared_root(spark)}/tillroll/{purpose}-{uuid.uuid4().hex[:12]}"
    _fresh_folders.add(folder)
    return folder


def remove_job_folders(spark: SparkSession) -> None:
    """Remove the folders that jobs of this process made for single runs.

    Call it once the jobs' results are read or written elsewhere: until then they may still
    be read from there.  Folders without a random name, such as the warehouse, stay.
    """
    while _fresh_folders:
        remove_folder(spark, _fresh_folders.pop())
