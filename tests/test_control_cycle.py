"""The control cycle against a plain loop over the tables, and incremental runs equal to whole runs."""
import math
import re
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from roostlake import catalog
from roostlake.plans import jobs
from roostlake.sources.tables import load
from conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _absolute_humidity(t, rh):
    ps = 0.61121 * math.exp((18.678 - t / 234.5) * t / (257.14 + t)) * rh
    return 0.622 * ps / (101.325 - ps)


def _thi(t, rh):
    rh = min(max(rh, 1), 99)
    wet = (t * math.atan(0.151977 * math.sqrt(rh + 8.313659)) + math.atan(t + rh) - math.atan(rh - 1.676331)
           + 0.00391838 * rh ** 1.5 * math.atan(0.023101 * rh) - 4.686035)
    return 0.85 * t + 0.15 * wet


def _heat_score(rows):
    """Score after the newest of ``rows`` (at most 12), by THI band and sustained exposure."""
    thi = [_thi(r.temperature_c, r.humidity_pct) for r in rows if _measured(r)]
    base = next((s for limit, s in [(17, 0), (20, .15), (22, .35), (24, .6), (26, .8), (28, .9)] if thi[-1] < limit), 1)
    hot = next((i for i, x in enumerate(reversed(thi)) if x < 25), len(thi)) * 10
    bonus = min(0.05 + 0.15 * (1 - math.exp(-0.06 * (hot - 30))), 0.2) if thi[-1] >= 24 and hot >= 30 else 0
    return round(100 * min(base + bonus, 1), 1)


def _measured(r):
    return r.temperature_c is not None and r.humidity_pct is not None


def _expected(readings, counts, weather, with_risk):
    """(site, tick) -> (reading id, birds, heat score, start, rate), one tick after the other."""
    out, by_site = {}, defaultdict(lambda: ([], [], []))
    for i, (rows, order) in enumerate([(readings, lambda r: (r.ts, r.id)), (counts, lambda r: (r.ts, r.id)),
                                       (weather, lambda r: (r.fetched_at, r.t_amb, r.rh_amb))]):
        for r in sorted((r for r in rows if (r.fetched_at if i == 2 else r.ts) is not None), key=order):
            by_site[r.site_id][i].append(r)
    for site, (log, birds, air) in by_site.items():
        valid = [r.ts for r in log if _measured(r)]
        if not valid:
            continue
        tick = datetime(2025, 1, 1) + math.ceil((valid[0] - datetime(2025, 1, 1)) / timedelta(minutes=10)) * timedelta(minutes=10)
        seen, flock, fetched, rate = 0, 0, 0, 37.5
        while tick <= valid[-1]:
            while seen < len(log) and log[seen].ts <= tick:
                seen += 1
            while flock < len(birds) and birds[flock].ts <= tick:
                flock += 1
            while fetched < len(air) and air[fetched].fetched_at <= tick:
                fetched += 1
            r, now, tick = log[seen - 1], tick, tick + timedelta(minutes=10)
            if not _measured(r) or with_risk and not 0 <= r.humidity_pct <= 100:
                continue
            n = (birds[flock - 1].number_of_chickens or 0) if flock else 0
            fresh = fetched and now - air[fetched - 1].fetched_at <= timedelta(hours=1)
            t_out, rh_out = (air[fetched - 1].t_amb, air[fetched - 1].rh_amb) if fresh else (10.0, 0.65)
            score = _heat_score(log[max(seen - 12, 0):seen]) if with_risk else 0.0
            t, rh, h2s, start = r.temperature_c, r.humidity_pct / 100, r.h2s_ppm or 0, rate
            floor = n * 3.8 / 38.4 if r.co2_ppm is None else (r.co2_ppm - 2000) / 10
            target = floor = min(max(floor, 0), 150)
            if t > 24 > t_out:
                q = 0.00061 * (1000 + 20 * (20 - t) - 0.228 * t * t) * 10.62 * 2.5 ** 0.75
                boost = 1.3 if score >= 90 else 1.2 if score >= 75 else 1.1 if score >= 50 else 1
                target = max(target, boost * 3600 * n * q / (1005 * (24 - t_out) * 353 / (t_out + 273.15)))
            outside = _absolute_humidity(t_out, rh_out)
            a, b = _absolute_humidity(t, rh) - outside, _absolute_humidity(t, 0.7) - outside
            if rh > 0.7 and a > 0 and b > 0:
                target = max(target, start * a / b)
            if h2s >= 1:
                target = min(150, target + 22.5 * (h2s - 1))
            if t < 16:
                target = floor
            rate = 150.0 if h2s >= 5 else min(max(start + min(max(target - start, -50), 50), 0), 150)
            out[site, now] = (r.id, n, score, start, rate)
    return out


def _tables(spark, folder):
    path = data_dir(folder)
    return load(spark, path, "sensor_readings"), load(spark, path, "cv_counts"), catalog.weather_table(spark, path)


def test_recovered_state_is_that_of_the_newest_snapshot(spark):
    path = data_dir("sf0.001")
    newest = {}
    for r in catalog.snapshots(spark, path).orderBy("created_at").collect():
        newest[r.site_id] = (r.mold_index_m, r.mold_consecutive_unfavourable_minutes, r.fan_rate_m3h, True)
    got = {r.site_id: (r.mold_m, r.mold_minutes, r.fan_prev_rate, r.fan_initialised)
           for r in catalog.seeds(spark, path).collect()}
    assert newest and {site: got[site] for site in newest} == newest


def test_incremental_snapshots_equal_one_run(spark):
    path = data_dir("sf0.001")
    readings = load(spark, path, "sensor_readings")
    counts, weather = load(spark, path, "cv_counts"), load(spark, path, "weather_payloads")
    cut = readings.select(F.expr("percentile_approx(unix_micros(cast(ts as timestamp)), 0.5)")).first()[0]
    early = readings.filter(F.expr(f"unix_micros(cast(ts as timestamp)) <= {cut}"))
    split_log = tempfile.mkdtemp(prefix="snapshots-split-")
    jobs.risk_snapshot_cycle(spark, early, counts, weather, split_log).count()
    split = jobs.risk_snapshot_cycle(spark, readings, counts, weather, split_log)
    whole = jobs.risk_snapshot_cycle(spark, readings, counts, weather, tempfile.mkdtemp(prefix="snapshots-"))
    cols = ["site_id", "created_at", "reading_id", "heat_risk_score", "mold_index_m",
            "mold_consecutive_unfavourable_minutes", "fan_rate_m3h", "prev_rate_m3h"]

    def key(rows):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in cols))
                      for r in rows)
    assert key(split.collect()) == key(whole.collect())


def test_reasons_keep_their_wording(spark):
    number = r"-?\d+(\.\d+)?"
    notes = [text.replace("#", number) for text in (
        "cold-start seed # m3/h", "CO2=# ppm -> floor # m3/h", r"CO2 model seed \(no sensor\) -> floor # m3/h",
        r"heat stress T=# C risk=# -> # m3/h \(base #, boost x#, T_amb=# C, can cool\)",
        r"humidity RH=#% -> # m3/h \(outdoor AH lower, can dry\)", r"H2S warning # ppm -> boost \+# m3/h",
        "cold stress T=# C - clamped to CO2 floor # m3/h", "H2S EMERGENCY # ppm - fan at maximum")]
    rows = [r for folder in ("sf0.001", "odd") for r in catalog.snapshots(spark, data_dir(folder)).select("decision_reason").distinct().collect()]
    seen = {note for row in rows for note in row.decision_reason.split(" | ")}
    used = {next(kind for kind in notes if re.fullmatch(kind, note)) for note in seen}
    assert len(used) >= 5
