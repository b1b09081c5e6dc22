"""Typed access to the landed telemetry tables.

Each table has an explicit schema; nothing is inferred.  ``load`` reads one
Parquet table from a folder and casts it to that schema so that column
pruning and predicate pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIMPLE = {
    "long": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(), "string": T.StringType(),
    "boolean": T.BooleanType(), "timestamp_ntz": T.TimestampNTZType(), "date": T.DateType(),
    "binary": T.BinaryType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def ddl_schema(ddl: str) -> T.StructType:
    """A flat schema from "name type, ..." text (simple types only; no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, type_name = part.strip().split(None, 1)
        fields.append(T.StructField(name, _SIMPLE[type_name.strip()]))
    return T.StructType(fields)


SCHEMAS: dict[str, T.StructType] = {
    "sensor_lines": T.StructType([
        T.StructField("line_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("ingest_ts", T.TimestampNTZType()),
        T.StructField("value", T.StringType()),
    ]),
    "sensor_readings": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("humidity_pct", T.DoubleType()),
        T.StructField("h2s_ppm", T.DoubleType()),
        T.StructField("co2_ppm", T.DoubleType()),
        T.StructField("nh3_ppm", T.DoubleType()),
        T.StructField("feeder_pct", T.DoubleType()),
        T.StructField("waterer_pct", T.DoubleType()),
        T.StructField("mold_risk_score", T.DoubleType()),
        T.StructField("door_open", T.BooleanType()),
        T.StructField("ventilation_on", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]),
    "camera_frames": T.StructType([
        T.StructField("frame_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("byte_size", T.LongType()),
    ]),
    "frame_boxes": T.StructType([
        T.StructField("frame_id", T.LongType()),
        T.StructField("label", T.StringType()),
        T.StructField("confidence", T.DoubleType()),
        T.StructField("x1", T.IntegerType()),
        T.StructField("y1", T.IntegerType()),
        T.StructField("x2", T.IntegerType()),
        T.StructField("y2", T.IntegerType()),
    ]),
    "cv_counts": T.StructType([
        T.StructField("id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("number_of_chickens", T.IntegerType()),
        T.StructField("egg_count", T.IntegerType()),
    ]),
    "weather_payloads": T.StructType([
        T.StructField("site_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("body", T.StringType()),
    ]),
    "sun_payloads": T.StructType([
        T.StructField("site_id", T.LongType()),
        T.StructField("requested_date", T.DateType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("tz", T.StringType()),
        T.StructField("body", T.StringType()),
    ]),
    "control_patches": T.StructType([
        T.StructField("patch_id", T.LongType()),
        T.StructField("site_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("patch", T.MapType(T.StringType(), T.StringType())),
    ]),
    "switch_events": T.StructType([
        T.StructField("site_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("top", T.BooleanType()),
        T.StructField("bottom", T.BooleanType()),
    ]),
    "camera_images": ddl_schema("image_id long, path string, landed_at timestamp_ntz, content binary"),
    "count_exports": ddl_schema("export_id long, site_id long, exported_at timestamp_ntz, content string"),
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    schema = SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
