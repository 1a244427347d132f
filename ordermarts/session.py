"""SparkSession construction with the settings the marts rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import SparkSession

# Settings every job assumes: UTC for load timestamps, adaptive execution for
# skewed keys (one supplier carries a tenth of all lines) and runtime
# broadcast decisions, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(app_name: str = "ordermarts", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the default settings, plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Spark deletes the shuffle files of each query that starts inside as soon as it ends.

    Otherwise they stay until the driver happens to collect garbage, so a job that
    writes many tables needs room for the shuffles of all of them at once.
    """
    before = spark.conf.get(_FREE_SHUFFLES, None)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_FREE_SHUFFLES)
        else:
            spark.conf.set(_FREE_SHUFFLES, before)


def frees_shuffles(job: Callable) -> Callable:
    """Runs a job, whose first argument is the session, inside ``shuffles_freed``."""
    @wraps(job)
    def run(spark: SparkSession, *args, **kwargs):
        with shuffles_freed(spark):
            return job(spark, *args, **kwargs)

    return run


def configured_checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, or None.

    Jobs that cut lineage write there; it is read from the session and never
    invented, since a machine-local folder would not survive a lost executor.
    """
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        spark.sparkContext.setCheckpointDir(value)
    return value or None
