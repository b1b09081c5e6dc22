"""Order-insensitive comparison of a Spark result with a DuckDB result."""
import math

import duckdb

TABLES = ["sensor_lines", "sensor_readings", "camera_frames", "frame_boxes", "cv_counts",
          "weather_payloads", "sun_payloads", "control_patches", "switch_events", "camera_images",
          "count_exports"]


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    return v


def rows_of(records, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in records), key=repr)


def assert_same(spark_df, folder: str, sql: str):
    got = spark_df.collect()
    expected, cols = duck(folder, sql)
    assert sorted(spark_df.columns) == sorted(cols), (spark_df.columns, cols)
    left = rows_of([r.asDict() for r in got], cols)
    right = rows_of([dict(zip(cols, r)) for r in expected], cols)
    assert len(left) == len(right), (len(left), len(right))
    mismatched = [(a, b) for a, b in zip(left, right) if a != b]
    assert not mismatched, mismatched[:3]
