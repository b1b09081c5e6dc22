"""Image and CSV file sources, and the detection wrapper with a test detector."""
import datetime as dt
import os
import sys
import tempfile

import pandas as pd
from pyspark import cloudpickle

from roostlake.operators.detection import detect_objects
from roostlake.sources.files import read_count_log, read_frame_files


def test_frame_files_keep_only_jpg(spark):
    root = tempfile.mkdtemp(prefix="frames-")
    # Made-up file contents for the test; no real images are needed to list them.
    files = {"site7/cam0/20250603_101500.jpg": b"\xff\xd8abc", "site7/cam0/20250603_101600.JPG": b"\xff\xd8d",
             "site7/cam0/20250603_101700.png": b"\x89PNG", "site9/cam1/20250604_000000.jpg": b"\xff"}
    for name, data in files.items():
        os.makedirs(os.path.join(root, os.path.dirname(name)), exist_ok=True)
        with open(os.path.join(root, name), "wb") as fh:
            fh.write(data)
    rows = {r.file_name: r for r in read_frame_files(spark, root).collect()}
    assert set(rows) == {"site7/cam0/20250603_101500.jpg", "site7/cam0/20250603_101600.JPG",
                         "site9/cam1/20250604_000000.jpg"}
    first = rows["site7/cam0/20250603_101500.jpg"]
    assert (first.site_id, first.camera, first.ts, first.byte_size) == (7, 0, dt.datetime(2025, 6, 3, 10, 15), 5)
    assert bytes(first.content) == b"\xff\xd8abc"


def test_count_log_casts_by_name(spark):
    root = tempfile.mkdtemp(prefix="counts-")
    with open(os.path.join(root, "log.csv"), "w") as fh:
        fh.write("extra,chicken_count,site_id,egg_count\nq,12,3,\nr,x,3,2\n")
    rows = sorted(read_count_log(spark, root).collect(), key=lambda r: str(r.chicken_count))
    assert [tuple(r) for r in rows] == [(3, 12, None), (3, None, 2)]


def _grid_detector():
    # A stand-in model: one chicken per 100 px of width, one egg, and one unknown-class box.
    def detect(batch: pd.DataFrame) -> pd.DataFrame:
        out = []
        for fid, width in zip(batch["frame_id"], batch["width"]):
            for i in range(width // 100):
                out.append((fid, "chicken", 0.9, i * 100, 0, i * 100 + 50, 40))
            out.append((fid, "egg", 0.3, 0, 0, 5, 5))
            out.append((fid, "cat", 0.99, 0, 0, 5, 5))
        return pd.DataFrame(out, columns=["frame_id", "label", "confidence", "x1", "y1", "x2", "y2"])
    return detect


def test_detect_objects_filters_labels_and_confidence(spark):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    frames = spark.createDataFrame([(1, 250), (2, 0), (3, 1280)], "frame_id long, width int").repartition(3)
    boxes = detect_objects(frames, _grid_detector)
    got = sorted(tuple(r) for r in boxes.collect())
    assert len([b for b in got if b[1] == "chicken"]) == 2 + 0 + 12
    assert len([b for b in got if b[1] == "egg"]) == 3
    assert not [b for b in got if b[1] == "cat"]
    strict = detect_objects(frames, _grid_detector, min_confidence=0.5)
    assert strict.filter("label = 'egg'").count() == 0


def test_narrow_sensor_scan_is_spread_once(spark):
    # One partition of made-up lines; the parse must not run in a single task, and the
    # dedupe must reuse the spreading shuffle instead of adding its own.
    from roostlake.sources.sensor_lines import parse_sensor_lines
    lines = spark.createDataFrame(
        [(i, i % 3, dt.datetime(2025, 6, 3, 10, 0), '{"temperature1_c": 20}') for i in range(40)],
        "line_id long, site_id long, ingest_ts timestamp_ntz, value string").coalesce(1)
    plan = parse_sensor_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(site_id" in plan


def test_wide_sensor_scan_is_spread_before_the_parse(spark):
    # Made-up lines.  A scan may have many partitions of which few have rows.
    from roostlake.sources.sensor_lines import parse_sensor_lines
    lines = spark.createDataFrame([(1, 1, dt.datetime(2025, 6, 3, 10, 0), "{}")],
                                  "line_id long, site_id long, ingest_ts timestamp_ntz, value string").repartition(64)
    plan = parse_sensor_lines(lines)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.rindex("parseJson") < plan.index("Exchange hashpartitioning")


def test_carried_distances_do_not_parse_lines_twice(spark):
    from conftest import data_dir
    from roostlake import catalog
    plan = catalog.distances_filled(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") <= 1
