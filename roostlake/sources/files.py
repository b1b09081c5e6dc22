"""File sources written by the houses themselves: camera images and count CSVs.

``read_frame_files`` lists landed camera images as a binary table (one row
per file, bytes included) so a detector can run over them; the site and the
capture time come from the landing path ``site<id>/cam<n>/<yyyyMMdd_HHmmss>.<ext>``.
Only ``.jpg`` files are read, matched case-insensitively, like the frame scan
of the counting job.

``read_count_log`` reads a headered count CSV (the crowding job's flock-size
input when counts are exported as files) with columns cast by name.
"""

from __future__ import annotations

import csv
import io
import sys

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FRAME_PATH = r"site([0-9]+)/cam([0-9]+)/([0-9]{8}_[0-9]{6})\.[A-Za-z]+$"


def read_frame_files(spark: SparkSession, path: str, with_content: bool = True) -> DataFrame:
    """Camera images under ``path`` with site, camera, capture time and size."""
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.{jpg,JPG,Jpg,jPg,jpG,JPg,JpG,jPG}")
             .load(path))
    cols = [
        F.regexp_extract("path", FRAME_PATH, 1).cast("long").alias("site_id"),
        F.regexp_extract("path", FRAME_PATH, 2).cast("int").alias("camera"),
        F.to_timestamp_ntz(F.regexp_extract("path", FRAME_PATH, 3), F.lit("yyyyMMdd_HHmmss")).alias("ts"),
        F.regexp_extract("path", r"(site[0-9]+/cam[0-9]+/[^/]+)$", 1).alias("file_name"),
        F.col("length").alias("byte_size"),
    ]
    if with_content:
        cols.append(F.col("content"))
    return files.select(*cols)


COUNT_LOG_COLUMNS = {"site_id": "bigint", "ts": "timestamp_ntz", "chicken_count": "int", "egg_count": "int"}


def read_count_log(spark: SparkSession, path: str) -> DataFrame:
    """A headered count CSV: every known column present is cast by name, others are ignored."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    present = [c for c in COUNT_LOG_COLUMNS if c in raw.columns]
    return raw.select(*[F.col(c).try_cast(COUNT_LOG_COLUMNS[c]).alias(c) for c in present])


def exported_counts(exports: DataFrame) -> DataFrame:
    """Bird counts from exported CSV files, one file per row of ``exports`` in ``content``.

    Columns are found by the names in the header.  ``record`` is the record's position in its
    file.  Records without a whole number of birds give no row; an unusable time is NULL.
    """
    @F.arrow_udf("array<struct<record:long,time:string,birds:string>>")
    def records(contents: pa.Array) -> pa.Array:
        csv.field_size_limit(sys.maxsize)
        files = []
        for content in contents.to_pylist():
            rows = (row for row in csv.reader(io.StringIO(content or "", newline="")) if row)
            header = next(rows, [])
            files.append([{"record": i, "time": row.get("timestamp"), "birds": row.get("chicken_count")}
                          for i, row in enumerate((dict(zip(header, values)) for values in rows), 1)])
        return pa.array(files, pa.list_(pa.struct([("record", pa.int64()), ("time", pa.string()), ("birds", pa.string())])))

    rows = exports.select("export_id", "site_id", F.explode(records("content")).alias("row"))
    whole = F.regexp_extract("row.birds", r"^\s*([+-]?[0-9]+)\s*\z", 1).try_cast("int")
    time = F.when(F.col("row.time").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"), F.col("row.time"))
    return rows.select("export_id", "row.record", "site_id", time.try_cast("timestamp_ntz").alias("ts"),
                       whole.alias("number_of_chickens")).filter("number_of_chickens IS NOT NULL")
