"""Continuous versions of the sensor, counting, risk and device jobs.

Every stream reads landed files as they arrive and runs the same batch
operators in ``foreachBatch``, so a stream and a batch rerun agree on the
rows both see.  State that must cross micro-batches is a small per-site
table (see ``roostlake.streaming.common``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostlake.operators import alarms as alm
from roostlake.operators import counts as cnt
from roostlake.operators import devices as dev
from roostlake.operators import readings as rd
from roostlake.params import ControlCycleParams, SensorParams
from roostlake.plans import jobs
from roostlake.sources import payloads as pay
from roostlake.sources.tables import SCHEMAS, ddl_schema, load
from roostlake.streaming.common import BatchTables, read_stream, run_to_completion


def _newest(df: DataFrame, order: list[str]) -> DataFrame:
    cols = [c for c in df.columns if c != "site_id"]
    return (df.groupBy("site_id").agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__b"))
            .select("site_id", "__b.*"))


# --- Counts -------------------------------------------------------------------------

PENDING = ddl_schema("frame_id long, chickens long, eggs long")


def count_change_stream(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None,
                        available_now: bool = True) -> DataFrame:
    """Change-only count log over camera_frames and frame_boxes arriving as files.

    Boxes arrive with or before their frame.  Box counts of frames not seen yet wait in a pending
    table.  Every micro-batch goes through the log of the counting job, so frames may
    arrive in any order, and a batch that is run again changes nothing.  Returns the log as it stands.
    """
    frames = read_stream(spark, folder, "camera_frames", max_files).select(
        F.lit("f").alias("kind"), "frame_id", "site_id", "ts", "file_name", "width", "height")
    boxes = read_stream(spark, folder, "frame_boxes", max_files).select(
        F.lit("b").alias("kind"), "frame_id", "label")
    tables = BatchTables(spark, out_dir)
    log = f"{out_dir}/log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        frames_b = batch.filter(F.col("kind") == "f")
        boxes_b = cnt.box_counts(batch.filter(F.col("kind") == "b"))
        pending = tables.read_latest("pending", PENDING, batch_id)
        if pending is not None:
            boxes_b = boxes_b.unionByName(pending).groupBy("frame_id").agg(
                F.sum("chickens").alias("chickens"), F.sum("eggs").alias("eggs"))
        jobs.log_frame_counts(spark, cnt.with_counts(frames_b.filter(cnt.readable()), boxes_b), log)
        tables.write(boxes_b.join(frames_b.select("frame_id"), "frame_id", "left_anti"), "pending", batch_id)
        batch.unpersist()

    u = frames.unionByName(boxes, allowMissingColumns=True)
    run_to_completion(u, handle, f"{out_dir}/_checkpoint", available_now)
    return jobs.frame_changes(spark, log)


# --- Sensor ingest ------------------------------------------------------------------

def sensor_ingest_stream(spark: SparkSession, folder: str, out_dir: str, p: SensorParams = SensorParams(),
                         max_files: int | None = None, available_now: bool = True) -> DataFrame:
    """Repaired, classified five-minute readings from sensor lines arriving as files.

    Every micro-batch goes through the ingest job, which recomputes the windows that its lines
    touch.  So there is no watermark: late lines are taken in, a wrong clock at one site affects
    no other line, and a batch that is run again changes nothing.  Returns every reading so far.
    """
    reading_log = f"{out_dir}/readings"
    run_to_completion(read_stream(spark, folder, "sensor_lines", max_files),
                      lambda batch, _: jobs.sensor_ingest(spark, batch, reading_log, p),
                      f"{out_dir}/_checkpoint", available_now)
    rows = jobs.ingested_readings(spark, reading_log)
    names = jobs.logs.READING_LOG_SCHEMA.names
    return spark.createDataFrame([], jobs.logs.READING_LOG_SCHEMA) if rows is None else rows.select(names)


# --- Risk snapshots -----------------------------------------------------------------

def newest_readings(readings: DataFrame, n: int) -> DataFrame:
    """The newest ``n`` readings of each site by (ts, id), and its newest valid one, all columns kept.

    ``row_number() <= n`` lets Spark keep at most n rows per site in each task before the
    shuffle, so a busy site ships n rows per task, not its batch.
    """
    order = Window.partitionBy("site_id").orderBy(F.col("ts").desc(), F.col("id").desc())
    newest = lambda rows, k: rows.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= k).drop("place")
    timed = readings.filter(F.col("ts").isNotNull())
    return newest(timed, n).union(newest(rd.valid_environment(timed), 1)).dropDuplicates()


def risk_snapshot_stream(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None,
                         available_now: bool = True,
                         p: ControlCycleParams = ControlCycleParams()) -> DataFrame:
    """Heat, mold and fan snapshots as stored readings arrive, seeded from earlier snapshots.

    Counts and weather are read as they stand when each batch runs.  Besides
    the snapshot table, a batch keeps only each site's newest readings
    (the heat streak's look-back plus the newest reading a later tick may
    fall back on), so a batch reads its own rows and that short tail, never
    the whole history.  Each batch adds the cycles after the last stored
    snapshot, so a re-run batch adds nothing twice.  Returns the snapshot
    table.
    """
    readings = read_stream(spark, folder, "sensor_readings", max_files)
    tables = BatchTables(spark, out_dir)
    snapshot_log = f"{out_dir}/snapshots"
    keep = max(p.heat.lookback, 1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        tail = tables.read_latest("tail", SCHEMAS["sensor_readings"], batch_id)
        pool = batch if tail is None else batch.unionByName(tail)
        jobs.risk_snapshot_cycle(spark, pool, load(spark, folder, "cv_counts"),
                                 load(spark, folder, "weather_payloads"), snapshot_log, p)
        tables.write(newest_readings(pool, keep), "tail", batch_id)

    run_to_completion(readings, handle, f"{out_dir}/_checkpoint", available_now)
    out = jobs.logs.read_table(spark, snapshot_log, jobs.SNAPSHOT_SCHEMA)
    return out if out is not None else spark.createDataFrame([], jobs.SNAPSHOT_SCHEMA)


# --- Alarms -------------------------------------------------------------------------

FLAGS = ddl_schema("site_id long, id long, ts timestamp_ntz, " + ", ".join(f"{name} boolean" for name in alm.WATCHED) + ", day date")
RUNS = ddl_schema("site_id long, measure string, critical boolean, start_ts timestamp_ntz, start_id long, readings long, day date")


def alarm_stream(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None,
                 available_now: bool = True) -> DataFrame:
    """When each house's climate turned critical and when it was over, from readings arriving as files.

    A batch computes anew only the days of its own sites that it has readings of, also when these are
    late.  Alarms over several days are put together from the runs of each day when the log is read.
    A batch that is run again replaces what it wrote.  Returns the alarms as they stand.
    """
    tables = BatchTables(spark, out_dir)

    def handle(batch: DataFrame, batch_id: int) -> None:
        flags = alm.critical_flags(batch).withColumn("day", F.to_date("ts"))
        tables.write(flags.hint("rebalance", "day"), "flags", batch_id, by=("day",))
        known = tables.read_all("flags", FLAGS, batch_id + 1)
        touched = known.where(F.col("batch") == batch_id).select("site_id", "day").distinct()
        days = [row.day for row in touched.select("day").distinct().collect()]
        again = known.where(F.col("day").isin(days)).join(touched, ["site_id", "day"], "left_semi")
        tables.write(alm.daily_runs(again).hint("rebalance", "day"), "runs", batch_id, by=("day",))

    run_to_completion(read_stream(spark, folder, "sensor_readings", max_files), handle, f"{out_dir}/_checkpoint", available_now)
    runs = tables.read_all("runs", RUNS)
    if runs is None:
        runs = spark.createDataFrame([], RUNS).withColumn("batch", F.lit(0))
    newest = F.max("batch").over(Window.partitionBy("site_id", "measure", "day"))
    return alm.alarms(runs.withColumn("newest", newest).where("batch = newest").drop("newest"))


# --- Devices ------------------------------------------------------------------------

CONTROL = ddl_schema("site_id long, ts timestamp_ntz, trigger string, patch_id long, "
                     + ", ".join(f"{c} string" for c in dev.CONTROL_DEFAULTS))
EVENTS = T.StructType(SCHEMAS["control_patches"].fields + SCHEMAS["switch_events"].fields[2:]
                      + [T.StructField("is_patch", T.BooleanType()), T.StructField("day", T.DateType())])
RESTARTS = ddl_schema("site_id long, restart timestamp_ntz")
COMMANDS = ddl_schema("site_id long, ts timestamp_ntz, trigger string, patch_id long, device string, "
                      "kind string, value string")


def _standing(tables: BatchTables, name: str, schema: T.StructType, before: int | None = None) -> DataFrame | None:
    """Rows of a per-batch table that no later batch has computed anew."""
    rows, restarts = tables.read_all(name, schema, before), tables.read_all("restarts", RESTARTS, before)
    if rows is None or restarts is None:
        return None
    later = restarts.select(F.col("site_id").alias("site"), "restart", F.col("batch").alias("later"))
    return rows.join(later, (F.col("site_id") == F.col("site")) & (F.col("restart") <= F.col("ts"))
                     & (F.col("later") > F.col("batch")), "left_anti").drop("batch")


def device_command_stream(spark: SparkSession, folder: str, out_dir: str, max_files: int | None = None,
                          available_now: bool = True) -> DataFrame:
    """Device commands from control patches and switch readings, both arriving as files.

    A batch computes each of its sites from the earliest new event on, starting from the control
    row before it; what earlier batches said about that time no longer stands.  So the order of
    arrival does not matter, and only the days since that event are read again.  Returns every command that stands.
    """
    events = read_stream(spark, folder, "control_patches", max_files).withColumn("is_patch", F.lit(True)).unionByName(
        read_stream(spark, folder, "switch_events", max_files).withColumn("is_patch", F.lit(False)),
        allowMissingColumns=True)
    tables = BatchTables(spark, out_dir)
    payloads = load(spark, folder, "sun_payloads")
    schedule = dev.attach_sun_schedule(pay.sun_days(payloads))

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.write(batch.withColumn("day", F.to_date("ts")).select(EVENTS.names), "events", batch_id, by=("day",))
        touched = batch.groupBy("site_id").agg(F.min("ts").alias("restart"))
        first_day = batch.agg(F.to_date(F.min("ts"))).first()[0]
        known = tables.read_all("events", EVENTS, batch_id + 1).filter(F.col("day") >= F.lit(first_day)).drop("batch", "day")
        again = known.join(touched, "site_id").filter(F.col("ts") >= F.col("restart"))
        before = _standing(tables, "control", CONTROL, batch_id)
        if before is not None:
            before = _newest(before.join(touched, "site_id").filter(F.col("ts") < F.col("restart")).drop("restart"),
                             ["ts", "trigger", "patch_id"])
        ticks = dev.control_ticks(again.filter("is_patch"), again.filter("NOT is_patch"), before).cache()
        tables.write(dev.device_commands(dev.device_targets(ticks, schedule)), "commands", batch_id)
        tables.write(ticks, "control", batch_id)
        tables.write(touched, "restarts", batch_id)
        ticks.unpersist()

    run_to_completion(events, handle, f"{out_dir}/_checkpoint", available_now)
    commands = _standing(tables, "commands", COMMANDS)
    return spark.createDataFrame([], COMMANDS) if commands is None else commands
