"""Flock and egg counts: frame scans, per-frame detections and the change-only log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostlake.functions.scans import previous_row
from roostlake.params import CrowdingParams


def readable() -> Column:
    """Whether a frame is a ``.jpg`` picture that could be opened."""
    return F.lower("file_name").endswith(".jpg") & (F.col("width") > 0) & (F.col("height") > 0)


def scan_frames(frames: DataFrame) -> DataFrame:
    """Readable ``.jpg`` frames with their position per site in file-name order.

    A site lands about one frame a minute, so its window grows with the time span only.
    """
    kept = frames.filter(readable())
    by_name = Window.partitionBy("site_id").orderBy("file_name", "frame_id")
    return kept.select("frame_id", "site_id", "ts", "file_name", "width", "height",
                       F.row_number().over(by_name).cast("long").alias("rank"))


def box_counts(boxes: DataFrame) -> DataFrame:
    """Chicken and egg boxes of each frame that has any box; every row counts."""
    return boxes.groupBy("frame_id").agg(F.count_if(F.col("label") == "chicken").alias("chickens"),
                                         F.count_if(F.col("label") == "egg").alias("eggs"))


def with_counts(frames: DataFrame, counted: DataFrame) -> DataFrame:
    """Frames with their ``box_counts``; without any box, both are 0."""
    return frames.select("frame_id", "site_id", "ts").join(counted, "frame_id", "left").select(
        "frame_id", "site_id", "ts", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("chickens", "eggs")])


def count_detections(frames: DataFrame, boxes: DataFrame) -> DataFrame:
    """Chickens and eggs per readable frame."""
    return with_counts(frames, box_counts(boxes))


def gate_counts(counts: DataFrame, first_hour: int = 7, last_hour: int = 19) -> DataFrame:
    """Daytime frames (first_hour <= hour < last_hour) with at least one chicken."""
    h = F.hour("ts")
    return counts.filter((h >= first_hour) & (h < last_hour) & (F.col("chickens") >= 1))


def _changes(df: DataFrame, order: list[str], a: str, b: str) -> DataFrame:
    """Rows whose (a, b) pair differs from the previous row's (NULL-safe), first rows kept."""
    df = previous_row(df.withColumn("__chunk", F.to_date("ts")), ["site_id"], "__chunk", order, "__prev", [a, b])
    same = F.col(a).eqNullSafe(F.col("__prev")[a]) & F.col(b).eqNullSafe(F.col("__prev")[b])
    return df.filter(F.col("__prev").isNull() | ~same)


def count_changes(cv_counts: DataFrame) -> DataFrame:
    """Repair a stored count log to change-only form (A -> B -> A keeps all three)."""
    base = cv_counts.filter(F.col("ts").isNotNull())
    return _changes(base, ["ts", "id"], "number_of_chickens", "egg_count").select(
        "id", "site_id", "ts", "number_of_chickens", "egg_count")


def count_change_log(gated: DataFrame) -> DataFrame:
    """Change-only log of all gated frame counts, stamped with the frame's time."""
    base = gated.select("site_id", "ts", "frame_id", F.col("chickens").alias("number_of_chickens"),
                        F.col("eggs").alias("egg_count"))
    return _changes(base, ["ts", "frame_id"], "number_of_chickens", "egg_count").select(
        "site_id", "ts", "frame_id", "number_of_chickens", "egg_count")


def daily_egg_peak(cv_counts: DataFrame) -> DataFrame:
    return (cv_counts.filter(F.col("ts").isNotNull() & F.col("egg_count").isNotNull())
            .groupBy("site_id", F.to_date("ts").alias("day"))
            .agg(F.max("egg_count").alias("max_eggs"), F.count(F.lit(1)).alias("rows")))


def period_of(ts_col, p: CrowdingParams = CrowdingParams()):
    """Start date of the ``period_days``-long period holding a timestamp."""
    origin = F.lit(p.period_origin).cast("date")
    offset = F.floor(F.datediff(F.to_date(ts_col), origin) / p.period_days) * p.period_days
    return F.date_add(origin, offset.cast("int"))


def mean_flock_size(cv_counts: DataFrame, p: CrowdingParams = CrowdingParams()) -> DataFrame:
    """Plain (not time-weighted) mean of logged chicken counts per site and period."""
    return (cv_counts.filter(F.col("ts").isNotNull() & F.col("number_of_chickens").isNotNull())
            .groupBy("site_id", period_of(F.col("ts"), p).alias("period"))
            .agg(F.avg("number_of_chickens").alias("mean_count"), F.count(F.lit(1)).alias("n")))
