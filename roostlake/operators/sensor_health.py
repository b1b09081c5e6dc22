"""Daily health of every sensor: silent, sending junk, hanging on one value or drifting from its twin."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostlake.operators.sensors import TWINS
from roostlake.sources.sensor_lines import MEASURES


def sensor_health(parsed: DataFrame) -> DataFrame:
    """One row per site, day and sensor, also for a sensor that sent nothing that day.

    ``samples`` are the site's parsed samples of the day; ``junk`` and ``missing`` are those in which
    the sensor sent no number, or nothing.  ``longest_same`` is the longest run of equal numbers,
    skipping samples without one.  ``own_mean`` and ``twin_mean`` compare a sensor with its twin over
    the samples in which both sent a number.

    Runs end with the day, so each day of a site is a task of its own, and all sensors share one sort.
    """
    twins = {own: other for a, b, *_ in TWINS for own, other in ((a, b), (b, a))}
    so_far = Window.partitionBy("site_id", "day").orderBy("ts", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    days = parsed.select("site_id", F.to_date("ts").alias("day"), "ts", "line_id", "junk", *MEASURES)
    days = days.withColumns({f"{c}_before": F.last(c, ignorenulls=True).over(before) for c in MEASURES}
                            | {f"{c}_place": F.count(c).over(so_far) for c in MEASURES})
    # A run's length at a sample is its distance from the place where the value last changed.
    days = days.withColumns({f"{c}_start": F.max(F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"{c}_before")),
                                                       F.col(f"{c}_place"))).over(so_far) for c in MEASURES})

    def report(c: str):
        junk = F.array_contains("junk", c)
        twin = twins.get(c)
        both = F.col(c).isNotNull() & F.col(twin).isNotNull() if twin else F.lit(False)
        return F.struct(
            F.lit(c).alias("sensor"), F.count(F.lit(1)).alias("samples"),
            F.count_if(~junk & F.col(c).isNull()).alias("missing"), F.count_if(junk).alias("junk"),
            F.coalesce(F.max(F.col(f"{c}_place") - F.col(f"{c}_start") + 1), F.lit(0)).cast("long").alias("longest_same"),
            F.avg(F.when(both, F.col(c))).alias("own_mean"),
            F.avg(F.when(both, F.col(twin or c))).alias("twin_mean"))

    return days.groupBy("site_id", "day").agg(F.array(*[report(c) for c in MEASURES]).alias("sensors")).select(
        "site_id", "day", F.inline("sensors"))
