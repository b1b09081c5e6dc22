"""Session construction and the shared scratch location.

All jobs assume a UTC session time zone: stored times are naive wall-clock
values and every zone conversion names its zones explicitly.  Intermediate
tables (recurrence waves, stream state, appended logs) go under the folder
the cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def get_session(app_name: str = "roostlake", master: str | None = None,
                conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Jobs never fall back to a machine-local folder: on a cluster every
    executor must see the same path.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster")
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/roostlake/{name}-{uuid.uuid4().hex[:12]}"


#: Where the tables that this process has staged lie.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Used where a costly intermediate (parsed sensor lines) feeds two passes of
    a two-pass scan: both passes then read the staged columns they need
    instead of recomputing the parse, and the lineage is cut, so a lost
    executor re-reads the staged table rather than re-parsing raw input.
    """
    spark = df.sparkSession
    location = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(location)
    staged = spark.read.schema(df.schema).parquet(location)
    _STAGED[staged] = location
    return staged


def discard(*staged: DataFrame) -> None:
    """Remove the files of tables that ``stage`` returned, once nothing reads them any more.

    Takes those very frames; any other frame, also one derived from them, is left alone.
    """
    for table in staged:
        location = _STAGED.pop(table, None)
        if location:
            context = table.sparkSession.sparkContext
            path = context._jvm.org.apache.hadoop.fs.Path(location)
            path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)
