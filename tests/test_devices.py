"""Device decisions against plain Python over the checked schedule, the targets and the switch log."""
import math
from collections import defaultdict
from datetime import datetime, time, timedelta

import duckdb
import pytest

from roostlake import catalog
from conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


def _flag(v):
    return v is not None and v.strip().lower() == "true"


def _pct(text):
    try:
        x = float(text)
    except (TypeError, ValueError):
        return 0.0
    return 0.0 if math.isnan(x) else min(max(x, 0.0), 100.0)


@pytest.mark.parametrize("folder", FOLDERS)
def test_targets_and_commands(spark, folder):
    path = data_dir(folder)
    sched = {(r.site_id, r.date): r for r in catalog.schedule(spark, path).collect()}
    targets = catalog.targets(spark, path).collect()
    assert targets
    expected_cmds = defaultdict(int)
    for r in targets:
        day = r.ts.date()
        s = sched.get((r.site_id, day))
        base = datetime.combine(day, time())
        rise = s.sunrise if s else base + timedelta(hours=7, minutes=30)
        sset = s.sunset if s else base + timedelta(hours=18)
        door_window = rise - timedelta(minutes=10) <= r.ts < sset + timedelta(minutes=30)
        feeder_window = rise <= r.ts < sset
        door = ("open" if door_window else "closed") if _flag(r.door_auto) else r.door_target
        feeder = ("open" if feeder_window else "closed") if _flag(r.feeder_auto) else r.feeder_target
        assert (r.door_goal, r.feeder_goal, r.light_on) == (door, feeder, not door_window)
        fan = _pct(r.fan_pct)
        assert r.fan_on == (fan > 0)
        key = (r.site_id, r.ts, r.trigger, r.patch_id)
        for dev, goal, status, stored, auto in [("door", door, r.door_status, r.door_target, r.door_auto),
                                                ("feeder", feeder, r.feeder_status, r.feeder_target, r.feeder_auto)]:
            if _flag(auto) and goal != stored:
                expected_cmds[(*key, dev, "write_target", goal)] += 1
            if status != "error" and goal != status:
                expected_cmds[(*key, dev, "move", goal)] += 1
        if r.fan_pct != _pct(r.fan_status_pct):
            expected_cmds[(*key, "fan", "set_pct")] += 1
    got = defaultdict(int)
    for c in catalog.commands(spark, path).collect():
        k = (c.site_id, c.ts, c.trigger, c.patch_id, c.device, c.kind)
        got[k + ((c.value,) if c.device != "fan" else ())] += 1
    assert got == expected_cmds


@pytest.mark.parametrize("folder", FOLDERS)
def test_move_outcomes(spark, folder):
    path = data_dir(folder)
    switches = defaultdict(list)
    for site, ts, top, bottom in duckdb.sql(
            f"SELECT site_id, ts, top, bottom FROM '{path}/switch_events.parquet' WHERE ts IS NOT NULL").fetchall():
        switches[site].append((ts, bool(top), bool(bottom)))
    moves = {}
    for c in catalog.commands(spark, path).collect():
        if c.kind == "move":
            moves[(c.site_id, c.ts, c.device, c.value)] = c
    got = {(o.site_id, o.ts, o.device, o.value): o for o in catalog.outcomes(spark, path).collect()}
    assert set(got) == set(moves)
    for (site, ts, dev, value), o in got.items():
        if dev == "feeder":
            assert (o.outcome, o.done_at) == ("success", ts + timedelta(seconds=8))
            continue
        hits = [e for e, top, bottom in switches[site]
                if ts <= e <= ts + timedelta(seconds=70) and (top if value == "open" else bottom)]
        assert o.outcome == ("success" if hits else "error")
        assert o.done_at == (min(hits) if hits else None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_move_reliability(spark, folder):
    path = data_dir(folder)
    groups = defaultdict(list)
    for o in catalog.outcomes(spark, path).collect():
        groups[(o.site_id, o.ts.date(), o.device)].append(o)
    got = {(r.site_id, r.day, r.device): r for r in catalog.reliability(spark, path).collect()}
    assert set(got) == set(groups) and groups
    for k, rows in groups.items():
        ok = [(o.done_at - o.ts).total_seconds() for o in rows if o.outcome == "success"]
        r = got[k]
        assert (r.moves, r.successes, r.errors) == (len(rows), len(ok), len(rows) - len(ok))
        assert (r.mean_move_s is None) if not ok else math.isclose(r.mean_move_s, sum(ok) / len(ok), rel_tol=1e-12)


def test_device_job_joins_commands_outcomes_and_lights(spark):
    path = data_dir("odd")
    job = catalog.device_job(spark, path).collect()
    commands = catalog.commands(spark, path).collect()
    assert len(job) == len(commands)
    outcomes = {(o.site_id, o.ts, o.device, o.value): o.outcome for o in catalog.outcomes(spark, path).collect()}
    lights = {(t.site_id, t.ts, t.trigger, t.patch_id): t.light_on for t in catalog.targets(spark, path).collect()}
    for r in job:
        assert r.outcome == (outcomes.get((r.site_id, r.ts, r.device, r.value)) if r.kind == "move" else None)
        assert r.light_on == lights[(r.site_id, r.ts, r.trigger, r.patch_id)]
