"""Shared plumbing of the streaming jobs.

Streams run their batch logic in ``foreachBatch``.  Whatever a batch must
hand to the next one (open windows, last pairs, carried indices) is written
to a small state table partitioned by batch id; a batch reads the newest
state of an earlier batch and overwrites only its own partition.  A batch
that Spark re-runs after a failure therefore reads the same input state and
writes the same output: nothing is lost or written twice across restarts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from roostlake.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, folder: str, name: str, max_files: int | None = None) -> DataFrame:
    """A file stream over the Parquet files of table ``name`` in ``folder``.

    Files named ``<name>.parquet`` or ``<name>-*.parquet`` are picked up, in
    arrival order.
    """
    reader = (spark.readStream.schema(SCHEMAS[name]).format("parquet")
              .option("pathGlobFilter", f"{name}*.parquet"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(folder)


class BatchTables:
    """Per-batch tables under one folder: ``<folder>/<name>/batch=<id>``.

    A table can be partitioned by other columns first, so that a batch reads only a part of it.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, df: DataFrame, name: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
        (df.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*by, "batch").parquet(self._path(name)))

    def read_all(self, name: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
        full = T.StructType(schema.fields + [T.StructField("batch", T.LongType())])
        try:
            df = self.spark.read.schema(full).parquet(self._path(name))
        except AnalysisException:
            return None
        if before is not None:
            df = df.filter(F.col("batch") < before)
        return df

    def read_latest(self, name: str, schema: T.StructType, before: int) -> DataFrame | None:
        """The newest partition written by a batch earlier than ``before``."""
        df = self.read_all(name, schema, before)
        if df is None:
            return None
        last = df.agg(F.max("batch")).first()[0]
        if last is None:
            return None
        return df.filter(F.col("batch") == last).drop("batch")


def run_to_completion(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
                      available_now: bool = True, timeout_s: int | None = None) -> None:
    """Run ``handler`` on each micro-batch; with ``available_now`` stop when the input is drained."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination(timeout_s)
        if query.exception() is not None:
            raise query.exception()
