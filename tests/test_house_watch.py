"""Sensor health, feed and water use, unusual houses, alarms and backfilled readings, against plain Python."""
import math
import os
import random
import tempfile
from collections import defaultdict
from datetime import date, datetime, timedelta
from itertools import groupby
from statistics import mean, median

import duckdb
import pytest

from roostlake import catalog
from roostlake.operators.houses import house_outliers
from roostlake.sources.sensor_lines import MEASURES
from roostlake.sources.tables import load
from roostlake.streaming import streams
from conftest import data_dir

TWIN = {"temperature1_c": "temperature2_c", "temperature2_c": "temperature1_c",
        "humidity1_pct": "humidity2_pct", "humidity2_pct": "humidity1_pct"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sensor_health(spark, folder):
    days = defaultdict(list)
    for r in catalog.parsed_lines(spark, data_dir(folder)).collect():
        days[r.site_id, r.ts.date()].append(r)
    expected = {}
    for (site, day), rows in days.items():
        rows.sort(key=lambda r: (r.ts, r.line_id))
        for sensor in MEASURES:
            values = [r[sensor] for r in rows if r[sensor] is not None]
            junk = sum(sensor in r.junk for r in rows)
            pairs = [(r[sensor], r[TWIN[sensor]]) for r in rows if sensor in TWIN and None not in (r[sensor], r[TWIN[sensor]])]
            means = [mean(side) for side in zip(*pairs)] or [None, None]
            expected[site, day, sensor] = (len(rows), len(rows) - len(values) - junk, junk,
                                           max((len(list(g)) for _, g in groupby(values)), default=0), *means)
    found = {(r.site_id, r.day, r.sensor): tuple(r)[3:] for r in catalog.sensor_days(spark, data_dir(folder)).collect()}
    assert found.keys() == expected.keys() and len(found) > 0
    for key, row in expected.items():
        assert found[key] == pytest.approx(row), key


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_and_water_use(spark, folder):
    def litres(row):
        feeder, depth = min(max(0.973 - row.feeder_cm / 100, 0), 0.923), min(max(0.205 - row.drinker_cm / 100, 0), 0.175)
        radius = 0.104 - 0.024 * depth / 0.205
        return 1000 * math.pi * 0.051 ** 2 * feeder, 1000 * math.pi * depth / 3 * (radius ** 2 + 0.104 * radius + 0.104 ** 2)

    windows = sorted(catalog.windows(spark, data_dir(folder)).collect(), key=lambda r: (r.site_id, r.window_start))
    expected = defaultdict(lambda: [0.0] * 4)
    for site, rows in groupby(windows, key=lambda r: r.site_id):
        before = None
        for row in rows:
            now, day = litres(row), expected[site, row.window_start.date()]
            for i in range(2):
                change = now[i] - (before or now)[i]
                day[i] += max(-change, 0)
                day[i + 2] += max(change, 0)
            before = now
    found = {(r.site_id, r.day): list(r)[2:] for r in catalog.feed_and_water(spark, data_dir(folder)).collect()}
    assert found.keys() == expected.keys() and len(found) > 0
    for key, row in expected.items():
        assert found[key] == pytest.approx(row, abs=1e-9), key


def test_house_outliers(spark):
    # Made-up daily reports: one warm house, missing and endless values, and a day without differences.
    kind = "site_id long, day date, avg_t double, avg_rh double, max_co2 double, eggs_per_hen double, outdoor_t double"
    one, two = date(2025, 6, 1), date(2025, 6, 2)
    temperatures = [20.0, 21.0, 22.5, 35.0]
    rows = [(i, one, t, None, float("nan"), float("inf"), 10.0) for i, t in enumerate(temperatures)] + [(i, two, 5.0, 60.0, None, None, None) for i in range(3)]
    found = {(r.site_id, r.day, r.measure): r for r in house_outliers(spark.createDataFrame(rows, kind)).collect()}
    middle = median(temperatures)
    spread = median(abs(t - middle) for t in temperatures)
    assert len(found) == 2 * 4 + 2 * 3
    for i, t in enumerate(temperatures):
        row, warmth = found[i, one, "avg_t"], found[i, one, "warmth"]
        assert (row.houses, row.median, row.spread) == (4, middle, spread)
        assert row.score == pytest.approx((t - middle) / spread) == warmth.score and warmth.value == t - 10
    assert all(r.score is None and r.spread == 0 for (_, day, _), r in found.items() if day == two)
    assert house_outliers(spark.createDataFrame([], kind)).count() == 0


def _alarms(rows):
    critical = {"temperature": ("temperature_c", lambda v: v < -7 or v > 30), "humidity": ("humidity_pct", lambda v: v <= 50 or v >= 85),
                "h2s": ("h2s_ppm", lambda v: v > 1700), "co2": ("co2_ppm", lambda v: v > 3000), "nh3": ("nh3_ppm", lambda v: v > 25)}
    found, open_ = [], {}
    for r in sorted((r for r in rows if r.ts is not None), key=lambda r: (r.ts, r.id)):
        for measure, (column, test) in critical.items():
            value, key = r[column], (r.site_id, measure)
            if value is None or not math.isfinite(value):
                continue
            if test(value):
                if key not in open_:
                    open_[key] = [*key, r.id, r.ts, None, 0]
                    found.append(open_[key])
                open_[key][5] += 1
            elif key in open_:
                open_.pop(key)[4] = r.ts
    return sorted(map(tuple, found), key=str)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alarms_take_readings_in_any_order(spark, folder):
    source, landing, out = data_dir(folder), tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="alarms-")
    for piece in range(3):
        # Each piece holds readings from all over the time span; the stream is started anew for each.
        duckdb.sql(f"COPY (SELECT * FROM '{source}/sensor_readings.parquet' WHERE hash(id) % 3 = {piece}) "
                   f"TO '{os.path.join(landing, f'sensor_readings-{piece}.parquet')}' (FORMAT parquet)")
        found = streams.alarm_stream(spark, landing, out)
    expected = _alarms(load(spark, source, "sensor_readings").collect())
    assert sorted(map(tuple, found.collect()), key=str) == expected and len(expected) > 0
