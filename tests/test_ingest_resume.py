"""The sensor ingest job stores the same readings whatever order and number of runs its lines come in."""
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from roostlake.plans import jobs
from roostlake.sources.tables import SCHEMAS, load
from conftest import data_dir


def _rows(df):
    return sorted(tuple(str(r[c]) for c in df.columns) for r in df.collect())


def _log():
    return tempfile.mkdtemp(prefix="readings-")


def test_any_split_of_the_lines_equals_one_run(spark):
    lines = load(spark, data_dir("sf0.001"), "sensor_lines").dropDuplicates(["site_id", "line_id"])
    whole = _rows(jobs.sensor_ingest(spark, lines, _log()))
    split = _log()
    for part in range(3):
        # Lines of one window fall into all parts, so most come late.
        got = jobs.sensor_ingest(spark, lines.filter(F.pmod(F.xxhash64("line_id"), F.lit(3)) == part), split)
    assert len(whole) > 100 and _rows(got) == whole
    assert _rows(jobs.sensor_ingest(spark, lines, split)) == whole


def _line(i, site, ts, temperature, gas="1"):
    # Made up for the test.
    value = (f'{{"timestamp": "{ts.isoformat()}", "temperature1_c": {temperature}, "temperature2_c": {temperature}, '
             f'"humidity1_pct": 60, "humidity2_pct": 60, "ultrasonic1_cm": {40 if i % 2 else "null"}, '
             f'"ultrasonic2_cm": 20, "h2s_ppm": {gas}, "co2_ppm": 900, "nh3_ppm": 2}}')
    return (i, site, datetime(2025, 6, 3), value)


def test_cut_inside_a_window_with_a_late_and_a_future_line(spark):
    noon = datetime(2025, 6, 3, 12)
    first = [_line(1, 1, noon, 20), _line(2, 1, noon + timedelta(seconds=30), 20),
             _line(3, 1, datetime(2099, 1, 1), 25, "null"), _line(4, 2, noon, 18)]
    second = [_line(5, 1, noon + timedelta(seconds=60), 30), _line(6, 1, noon + timedelta(seconds=90), 30),
              _line(7, 1, noon - timedelta(hours=2), 10, "4"), _line(8, 2, noon + timedelta(minutes=10), 19, "null")]
    frame = lambda rows: spark.createDataFrame(rows, SCHEMAS["sensor_lines"])
    log = _log()
    jobs.sensor_ingest(spark, frame(first), log)
    got = jobs.sensor_ingest(spark, frame(second), log)
    assert _rows(got) == _rows(jobs.sensor_ingest(spark, frame(first + second), _log()))
    assert {r.ts: r.temperature_c for r in got.filter("site_id = 1").collect()}[noon + timedelta(seconds=90)] == 25.0


def test_rejected_lines_are_kept_once(spark):
    noon = datetime(2025, 6, 3, 12)
    lines = spark.createDataFrame([_line(1, 1, noon, 20), (2, 1, None, "{} garbage"), (3, 1, noon, None)],
                                  SCHEMAS["sensor_lines"])
    log, place = _log(), tempfile.mkdtemp(prefix="rejected-") + "/table"
    for _ in range(2):
        jobs.sensor_ingest(spark, lines, log, quarantine=place)
    assert {(r.line_id, r.reason) for r in spark.read.parquet(place).collect()} == {(2, "not_json"), (3, "blank")}
    assert spark.read.parquet(place).count() == 2
