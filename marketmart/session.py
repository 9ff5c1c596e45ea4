"""Spark session settings and the shared work folder for the mart jobs."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings the jobs rely on: AQE re-plans joins and partition counts from measured
# sizes and splits skewed join partitions; wall-clock timestamps are zone free.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.datetimeRebaseModeInWrite": "CORRECTED",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "marketmart",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session for development and tests, with the UI off.

    On a cluster, create the session with the cluster's own settings and apply
    RECOMMENDED_CONF; `spark.checkpoint.dir` must then name a shared folder.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", "8g"))
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


# The JVM compiles methods of up to 8,000 bytes. Larger ones, as Spark generates for wide cleaning steps, are
# interpreted; beyond this limit Spark evaluates the step in several smaller methods instead.
METHOD_LIMIT = ("spark.sql.codegen.hugeMethodLimit", "8000")


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Run jobs with wide cleaning steps in methods that the JVM compiles; the session's setting is put back after."""
    name, limit = METHOD_LIMIT
    before = spark.conf.get(name, None)
    spark.conf.set(name, limit)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The session's checkpoint folder (`spark.checkpoint.dir`); set only when the session has none.

    When unset, a local session uses `fallback` or a new local folder. On a cluster that is
    an error, since other machines would not see the files.
    """
    sc = spark.sparkContext
    named = sc.getConf().get("spark.checkpoint.dir", None)
    if named:
        return named
    current = sc.getCheckpointDir()
    if current:
        return current
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise ValueError("spark.checkpoint.dir must name a folder that all executors share")
    sc.setCheckpointDir(fallback or tempfile.mkdtemp(prefix="marketmart-ckpt-"))
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one job's outputs under the session's checkpoint folder."""
    base = ensure_checkpoint_dir(spark).rstrip("/")
    return f"{base}/marketmart-work/{job}-{uuid.uuid4().hex[:12]}"
