"""Alarms: stretches of consecutive critical readings, put together from runs of single days."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostlake.functions import climate
from roostlake.functions.numeric import is_finite

#: Column and label of each watched measure.
WATCHED = {"temperature": ("temperature_c", climate.temperature_status), "humidity": ("humidity_pct", climate.humidity_status),
           "h2s": ("h2s_ppm", climate.h2s_level), "co2": ("co2_ppm", climate.co2_level), "nh3": ("nh3_ppm", climate.nh3_level)}


def critical_flags(readings: DataFrame) -> DataFrame:
    """Per reading with a time, whether each measure is critical; null where it has no finite value."""
    return readings.where("ts IS NOT NULL").select(
        "site_id", "id", "ts", *[F.when(is_finite(F.col(c)), label(F.col(c)) == "critical").alias(name) for name, (c, label) in WATCHED.items()])


def _merge_runs(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Join neighbouring rows that agree on ``critical``, in order of start_ts and start_id."""
    order = Window.partitionBy(*keys).orderBy("start_ts", "start_id")
    changed = ~F.col("critical").eqNullSafe(F.lag("critical").over(order))
    start = F.struct("start_ts", "start_id")
    return (rows.withColumn("changed", changed).withColumn("run", F.count_if("changed").over(order))
            .groupBy(*keys, "run", "critical").agg(F.min(start).alias("start"), F.sum("readings").alias("readings"))
            .select(*keys, "critical", "start.*", "readings"))


def daily_runs(flags: DataFrame) -> DataFrame:
    """Runs of critical and of other readings within each day, per site and measure."""
    each = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).alias("critical")) for name in WATCHED])
    rows = flags.select("site_id", F.to_date("ts").alias("day"), F.col("ts").alias("start_ts"), F.col("id").alias("start_id"),
                        F.lit(1).cast("long").alias("readings"), F.inline(each)).where("critical IS NOT NULL")
    return _merge_runs(rows, ["site_id", "measure", "day"])


def alarms(runs: DataFrame) -> DataFrame:
    """Alarms from daily runs: one that lasts over midnight is put together again.

    ``end_ts`` is the time of the first reading that is no longer critical, null while the alarm is open.
    """
    merged = _merge_runs(runs, ["site_id", "measure"])
    order = Window.partitionBy("site_id", "measure").orderBy("start_ts", "start_id")
    return merged.withColumn("end_ts", F.lead("start_ts").over(order)).where("critical").select(
        "site_id", "measure", "start_id", "start_ts", "end_ts", "readings")
