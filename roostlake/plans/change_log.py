"""A change-only log of flock and egg counts that takes pictures in any order.

A row of the log says that the counts of a camera differ from those of the picture before.  So a
picture that lands late can add a row, and it can add or withdraw the row of the picture that
follows it; nothing else changes.  The log's folder holds three tables, all of them append-only:

* the log: rows that were added (``stands``) or withdrawn, of which the newest run counts;
* ``_items``: the counts of every picture, by date;
* ``_days``: the first and last counted picture of each camera and day, so that the neighbours of a
  day are found without reading it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostlake.session import discard, stage
from roostlake.sources import logs
from roostlake.sources.tables import ddl_schema

_KEY = ["site_id", "camera"]
_ROW = ["ts", "id", "number_of_chickens", "egg_count"]

#: ``item`` names a picture, ``id`` one landing of it; of several landings the last counts.
ITEMS = ddl_schema("site_id long, camera string, ts timestamp_ntz, id long, item string, landed_at timestamp_ntz, "
                   "number_of_chickens int, egg_count int, counted boolean")
CHANGES = ddl_schema("site_id long, camera string, ts timestamp_ntz, id long, number_of_chickens int, egg_count int, "
                     "stands boolean, run long")
_EDGE = ddl_schema("ts timestamp_ntz, id long, number_of_chickens int, egg_count int")
DAYS = T.StructType([*ddl_schema("site_id long, camera string, day date").fields, T.StructField("first", _EDGE),
                     T.StructField("last", _EDGE), T.StructField("run", T.LongType())])


def _newest_run(rows: DataFrame, *keys: str) -> DataFrame:
    others = [c for c in rows.columns if c not in keys]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "run").alias("row")).select(*keys, "row.*")


def standing_changes(spark: SparkSession, location: str) -> DataFrame:
    """The log as it stands: one row for each picture whose counts differ from those before."""
    rows = logs.read_table(spark, location, CHANGES)
    if rows is None:
        return spark.createDataFrame([], CHANGES).drop("stands", "run")
    return _newest_run(rows, "date", *_KEY, "id").where("stands").select(*_KEY, *_ROW)


def _dates(rows: DataFrame) -> list:
    return [r[0] for r in rows.select(F.to_date("ts")).distinct().collect()]


def _items_on(spark: SparkSession, location: str, dates: list) -> DataFrame | None:
    """The pictures of some dates that the log has taken in, or None before the first."""
    items = logs.read_table(spark, f"{location.rstrip('/')}/_items", ITEMS)
    return None if items is None else items.where(F.col("date").isin(dates))


def not_logged(spark: SparkSession, pictures: DataFrame, location: str, id_column: str = "id") -> DataFrame:
    """Those of ``pictures`` (with ``ts``) that the log has not taken in yet; only their dates are read."""
    seen = _items_on(spark, location, _dates(pictures))
    return pictures if seen is None else pictures.join(seen.select(F.col("id").alias(id_column)), id_column, "left_anti")


def _neighbours(days: DataFrame, touched: DataFrame) -> DataFrame:
    """The counted pictures next to each run of touched days; ``open`` where the row may change."""
    known = days.join(touched.select(*_KEY).distinct(), _KEY, "left_semi").join(touched, [*_KEY, "day"], "left_anti")
    order = Window.partitionBy(*_KEY).orderBy("day")
    beside = (known.where("first IS NOT NULL").select(*_KEY, "day", "first", "last", F.lit(False).alias("new"))
              .unionByName(touched.withColumn("new", F.lit(True)), allowMissingColumns=True)
              .withColumns({"after": F.lag("new").over(order), "before": F.lead("new").over(order)}).where("NOT new"))
    return (beside.where("after").select(*_KEY, "first.*", F.lit(True).alias("open"))
            .union(beside.where("before").select(*_KEY, "last.*", F.lit(False).alias("open"))))


def log_changes(spark: SparkSession, counts: DataFrame, location: str) -> DataFrame:
    """Add the counts of pictures to the log at ``location``; returns the log as it stands.

    ``counts`` has the columns of ``ITEMS``, in any order of landing, and may hold pictures that are in
    the log already.  Pictures that are not ``counted`` take no part but can replace an earlier
    landing that did.  Only the days of new pictures and their neighbours are computed, and only
    rows that differ from the log are written.  A run that fails midway can be run again.
    """
    summary = f"{location.rstrip('/')}/_days"
    given = stage(logs.conform(counts.where("ts IS NOT NULL"), ITEMS, {}), "given-counts")
    new = stage(not_logged(spark, given, location), "new-counts")
    discard(given)
    dates = _dates(new)
    if not dates:
        discard(new)
        return standing_changes(spark, location)
    seen = _items_on(spark, location, dates)
    touched = new.select(*_KEY, F.to_date("ts").alias("day")).distinct()
    pool = new
    if seen is not None:
        again = seen.withColumnRenamed("date", "day").join(touched, [*_KEY, "day"], "left_semi").drop("day")
        pool = new.unionByName(again)
    newest = pool.groupBy(*_KEY, "item").agg(F.max_by(F.struct(*_ROW, "counted"), F.struct("landed_at", "id")).alias("row"))
    pool = stage(newest.select(*_KEY, "row.*"), "day-counts")

    rows = pool.where("counted").drop("counted").withColumn("open", F.lit(True))
    old, days = logs.read_table(spark, location, CHANGES), logs.read_table(spark, summary, DAYS, dated=False)
    run = 1 + max(table.agg(F.coalesce(F.max("run"), F.lit(0))).first()[0] if table is not None else 0 for table in (old, days))
    known = None
    if days is not None:
        beside = stage(_neighbours(_newest_run(days, *_KEY, "day"), touched), "neighbours")
        rows = rows.union(beside.select(rows.columns))
        dates = list({*dates, *_dates(beside)})
    if old is not None:
        now = _newest_run(old.where(F.col("date").isin(dates)), "date", *_KEY, "id").where("stands")
        known = now.withColumnRenamed("date", "day").join(touched, [*_KEY, "day"], "left_semi").select(*_KEY, *_ROW)
        if days is not None:
            known = known.union(now.join(beside.where("open").select(*_KEY, "id"), [*_KEY, "id"], "left_semi").select(*_KEY, *_ROW))
    # A day with one picture has it as first and last; the first comes first.
    order = Window.partitionBy(*_KEY).orderBy("ts", "id", F.desc("open"))
    pair = F.struct("number_of_chickens", "egg_count")
    changes = rows.withColumn("previous", F.lag(pair).over(order)).where(F.col("open") & ~pair.eqNullSafe(F.col("previous")))
    changes = changes.select(*_KEY, *_ROW, F.lit(1).alias("wanted"), F.lit(0).alias("there"))
    if known is not None:
        changes = (changes.union(known.select("*", F.lit(0), F.lit(1))).groupBy(*_KEY, *_ROW)
                   .agg(F.max("wanted").alias("wanted"), F.max("there").alias("there")).where("wanted != there"))
    result = changes.select(*_KEY, *_ROW, (F.col("wanted") == 1).alias("stands"), F.lit(run).alias("run"))
    logs.append_log(result, location, CHANGES)

    at = F.when(F.col("counted"), F.struct("ts", "id"))
    row = F.struct(*_ROW)
    ends = pool.groupBy(*_KEY, F.to_date("ts").alias("day")).agg(F.min_by(row, at).alias("first"), F.max_by(row, at).alias("last"))
    ends.withColumn("run", F.lit(run).cast("long")).select(DAYS.names).write.mode("append").parquet(summary)
    # Last, so that a run that fails before leaves its pictures new.
    logs.append_log(new, f"{location.rstrip('/')}/_items", ITEMS)
    discard(new, pool)
    return standing_changes(spark, location)
