"""Per-site folds (control row, mold index) against plain Python loops over the same rows."""
import math
from collections import defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from roostlake import catalog
from roostlake.operators import mold
from roostlake.params import MoldParams
from roostlake.sources.tables import load
from conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
CONTROL_KEYS = ["fan_auto", "fan_speed_pct", "fan_override_pct", "fan_status_pct", "door_auto",
                "door_target", "door_status", "feeder_auto", "feeder_target", "feeder_status"]
DEFAULTS = dict(fan_auto="true", fan_speed_pct="0", fan_override_pct=None, fan_status_pct="0",
                door_auto="true", door_target="open", door_status="closed", feeder_auto="true",
                feeder_target="open", feeder_status="closed")


def expected_control(folder):
    rows = duckdb.sql(f"SELECT patch_id, site_id, ts, patch FROM '{folder}/control_patches.parquet' "
                      "ORDER BY site_id, ts, patch_id").fetchall()
    state, out = {}, {}
    for patch_id, site, ts, patch in rows:
        cur = state.setdefault(site, dict(DEFAULTS))
        ok = bool(patch) and all(k in CONTROL_KEYS for k in patch)
        if ok:
            cur.update(patch)
        out[patch_id] = dict(site_id=site, ts=ts, accepted=ok, **cur)
    return out


def expected_validation(control):
    domains = [("door_target", {"open", "closed"}), ("feeder_target", {"open", "closed"}),
               ("door_status", {"open", "closed", "moving", "error"}),
               ("feeder_status", {"open", "closed", "moving", "error"})]
    out = {}
    for pid, row in control.items():
        bad = next((f for f, dom in domains if row[f] not in dom), None)
        door, feeder = row["door_status"], row["feeder_status"]
        if bad in ("door_target", "door_status"):
            door = "error"
        if bad in ("feeder_target", "feeder_status"):
            feeder = "error"
        out[pid] = dict(valid=bad is None, invalid_field=bad, door_status=door, feeder_status=feeder)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_control_state_and_validation(spark, folder):
    path = data_dir(folder)
    exp = expected_control(path)
    got = {r.patch_id: r.asDict() for r in catalog.control_rows(spark, path).collect()}
    assert set(got) == set(exp)
    bad = [(k, c) for k in exp for c in ["site_id", "ts", "accepted", *CONTROL_KEYS] if got[k][c] != exp[k][c]]
    assert not bad, bad[:5]
    assert any(not r["accepted"] for r in exp.values())
    vexp = expected_validation(exp)
    vgot = {r.patch_id: r.asDict() for r in catalog.validated_control(spark, path).collect()}
    bad = [(k, c) for k in vexp for c in vexp[k] if vgot[k][c] != vexp[k][c]]
    assert not bad, bad[:5]


# Class parameters for the default very sensitive material: (k1 below M=1, k1 above, A, B, C).
VERY_SENSITIVE = (1.0, 2.0, 1.0, 7.0, 2.0)


def expected_mold(folder, p_c=58.0):
    rows = duckdb.sql(
        f"SELECT id, site_id, ts, temperature_c, humidity_pct FROM '{folder}/sensor_readings.parquet' "
        "WHERE ts IS NOT NULL AND isfinite(temperature_c) AND isfinite(humidity_pct) "
        "ORDER BY site_id, ts, id").fetchall()
    k_lo, k_hi, a, b, c = VERY_SENSITIVE
    state, out = {}, {}
    for rid, site, ts, t, rh in rows:
        m, minutes = state.get(site, (0.0, 0))
        rh = min(max(rh, 0.0), 100.0)
        crit = (-0.00267 * t ** 3 + 0.160 * t ** 2 - 3.13 * t + 100) if t <= 20 else 70.0
        x = 0.0 if abs(crit - 100) < 1e-12 else (crit - rh) / (crit - 100)
        mmax = max(0.0, a + b * x - c * x * x)
        if rh >= crit:
            minutes = 0
            k1 = k_lo if m < 1 else k_hi
            rate = k1 * max(0.0, 1 - math.exp(2.3 * (m - mmax))) / (
                7 * math.exp(-0.45 * math.log(max(t, 0.1)) - 9 * math.log(max(rh, 0.1)) + p_c))
        else:
            minutes += 10
            rate = 0.0 if m <= 0 else (-0.01 if minutes <= 360 else (0.0 if minutes <= 1440 else -0.008))
        m = min(max(m + rate * 10 / 1440, 0.0), 6.0)
        state[site] = (m, minutes)
        level = "low" if m < 1 else "medium" if m < 2.5 else "high" if m < 4.5 else "severe"
        out[rid] = dict(site_id=site, ts=ts, m=m, minutes=minutes, rate=rate, level=level)
    return out


def _close(a, b):
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("p_c", [58.0, 36.0])
def test_mold_index(spark, folder, p_c):
    path = data_dir(folder)
    exp = expected_mold(path, p_c)
    valid = catalog.valid_readings(spark, path)
    got = {r.id: r.asDict() for r in mold.mold_index(valid, MoldParams(p_c=p_c)).collect()}
    assert set(got) == set(exp)
    bad = [(k, c, got[k][c], exp[k][c]) for k in exp for c in ["site_id", "ts", "minutes", "level"]
           if got[k][c] != exp[k][c]]
    bad += [(k, c, got[k][c], exp[k][c]) for k in exp for c in ["m", "rate"] if not _close(got[k][c], exp[k][c])]
    assert not bad, bad[:5]
    if p_c == 36.0:
        assert max(r["m"] for r in exp.values()) > 0.01, "the faster coefficients must grow the index"
    sums = defaultdict(list)
    for r in exp.values():
        sums[r["site_id"]].append(r["m"])
    summary = {r.site_id: r for r in mold.mold_summary(mold.mold_steps(valid, MoldParams(p_c=p_c))).collect()}
    assert set(summary) == set(sums)
    for site, ms in sums.items():
        assert abs(summary[site].mean_m - round(sum(ms) / len(ms), 4)) < 1e-9


def test_mold_index_resumes_from_seeds(spark):
    path = data_dir("sf0.001")
    p = MoldParams(p_c=40.0)
    valid = catalog.valid_readings(spark, path)
    whole = {r.id: (r.m, r.minutes) for r in mold.mold_steps(valid, p).collect()}
    cut = valid.select(F.expr("percentile_approx(unix_micros(cast(ts as timestamp)), 0.5)")).first()[0]
    first = valid.filter(F.expr(f"unix_micros(cast(ts as timestamp)) <= {cut}"))
    rest = valid.filter(F.expr(f"unix_micros(cast(ts as timestamp)) > {cut}"))
    head = mold.mold_steps(first, p)
    seeds = head.groupBy("site_id").agg(F.max_by(F.struct("m", "minutes"), F.struct("ts", "id")).alias("s")) \
        .select("site_id", F.col("s.m").alias("seed_m"), F.col("s.minutes").alias("seed_minutes"))
    tail = mold.mold_steps(rest, p, seeds=seeds)
    split = {r.id: (r.m, r.minutes) for r in head.unionByName(tail).collect()}
    assert set(split) == set(whole)
    assert all(_close(split[k][0], whole[k][0]) and split[k][1] == whole[k][1] for k in whole)


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_ventilation_sums_fan_rates(spark, folder):
    path = data_dir(folder)
    groups = defaultdict(list)
    for r in catalog.fan_rates(spark, path).collect():
        groups[(r.site_id, r.tick.date())].append(r.fan_rate_m3h)
    got = {(r.site_id, r.day): r for r in catalog.ventilation_days(spark, path).collect()}
    assert set(got) == set(groups) and groups
    for k, rates in groups.items():
        row = got[k]
        assert row.cycles == len(rates)
        assert _close(row.mean_rate_m3h, sum(rates) / len(rates))
        assert row.max_rate_m3h == max(rates)
        assert row.full_rate_cycles == sum(x >= 150.0 for x in rates)
