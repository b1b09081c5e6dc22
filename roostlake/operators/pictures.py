"""Landed camera pictures: which there are, and which cameras hang."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# site<number>/cam<number>/<yyyyMMdd_HHmmss>.<ext> at the end of a path.
PICTURE_PATH = r"(?:^|/)site([0-9]+)/(cam[0-9]+)/([0-9]{4})([0-9]{2})([0-9]{2})_([0-9]{2})([0-9]{2})([0-9]{2})\.(?i:png|jpg)\z"


def named_pictures(images: DataFrame) -> DataFrame:
    """Landed pictures with ``site_id``, ``camera`` and ``ts`` from their path; files without these are left out."""
    part = lambda i: F.regexp_extract("path", PICTURE_PATH, i)
    stamp = F.concat(part(3), F.lit("-"), part(4), F.lit("-"), part(5), F.lit(" "),
                     part(6), F.lit(":"), part(7), F.lit(":"), part(8))
    named = images.withColumns({"site_id": part(1).try_cast("long"), "camera": part(2), "ts": stamp.try_cast("timestamp_ntz")})
    return named.filter("site_id IS NOT NULL AND ts IS NOT NULL")


def frame_files(images: DataFrame) -> DataFrame:
    """Pictures by site, camera and capture time, with their bytes, as a detector takes them.

    Files whose path does not name a site, a camera and a real time are left out.  A path that
    landed more than once counts once, as the copy that landed last (ties: largest image_id).
    """
    newest = named_pictures(images).groupBy("path").agg(
        F.max_by(F.struct("image_id", "site_id", "camera", "ts", "content"), F.struct("landed_at", "image_id")).alias("file"))
    return newest.select("file.image_id", "file.site_id", "file.camera", "file.ts", "path",
                         F.octet_length("file.content").cast("long").alias("byte_size"), "file.content")


def frozen_cameras(files: DataFrame) -> DataFrame:
    """Runs of at least two consecutive pictures of a camera that are the same byte for byte.

    ``files`` is ``frame_files`` output.  An empty picture belongs to no run and ends one.
    """
    order = Window.partitionBy("site_id", "camera").orderBy("ts", "image_id")
    same = (F.col("byte_size") > 0) & (F.col("digest") == F.lag("digest").over(order))
    runs = (files.select("site_id", "camera", "ts", "image_id", "byte_size", F.sha2("content", 256).alias("digest"))
            .withColumn("starts", F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(order)))
    return (runs.groupBy("site_id", "camera", "run")
            .agg(F.min_by("image_id", F.struct("ts", "image_id")).alias("first_image_id"), F.min("ts").alias("start_ts"),
                 F.max("ts").alias("end_ts"), F.count("*").alias("pictures"))
            .filter("pictures > 1").drop("run"))
