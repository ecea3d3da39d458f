"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings a job session should carry.  Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time; timestamps render in UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "marketbars", conf: dict | None = None) -> SparkSession:
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, landed tables and published messages go below it,
    so they survive the loss of any executor."""
    sc = spark.sparkContext
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            d = None
    if not d:
        d = sc.getCheckpointDir()
    if not d and sc.master.startswith("local"):
        # A local session (tests, a laptop) without the setting gets its own
        # scratch folder; on a cluster the setting must name a shared one.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketbars-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return d


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for one job over given inputs, stable across reruns so that a
    rerun resumes (streams) or replaces (batch) its own earlier output."""
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "marketbars", job, tag)


def remove(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller has written itself."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


_made = threading.local()


def interim(df: DataFrame) -> DataFrame:
    """Writes ``df`` to the shared work folder and reads it from there.

    Several later steps then read one result, which also outlasts a lost
    executor.  Within :func:`interim_removed` the files go when it ends."""
    path = os.path.join(checkpoint_root(df.sparkSession), "marketbars", "interim", uuid.uuid4().hex)
    df.write.parquet(path)
    if getattr(_made, "paths", None) is not None:
        _made.paths.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def interim_removed(spark: SparkSession) -> Iterator[None]:
    """Removes what :func:`interim` wrote inside, once its results are stored."""
    outer, _made.paths = getattr(_made, "paths", None), []
    try:
        yield
    finally:
        for path in _made.paths:
            remove(spark, path)
        _made.paths = outer
