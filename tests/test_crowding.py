"""Crowding reports against plain Python over the (SQL-checked) heat cells, frame sizes and counts."""
import math
from collections import defaultdict
from datetime import date

import duckdb
import pytest

from roostlake import catalog
from conftest import data_dir

FOLDERS = ["sf0.001", "odd"]
ORIGIN = date(2025, 6, 2)
NAMES = [f"{r}-{c}" for r in ["Top", "Middle", "Bottom"] for c in ["Left", "Center", "Right"]]


def _period(d):
    return date.fromordinal(ORIGIN.toordinal() + 2 * ((d.toordinal() - ORIGIN.toordinal()) // 2))


def grids(folder):
    rows = duckdb.sql(f"SELECT site_id, ts, width, height FROM '{folder}/camera_frames.parquet' "
                      "WHERE lower(file_name) LIKE '%.jpg' AND width > 0 AND height > 0").fetchall()
    g = {}
    for site, ts, w, h in rows:
        k = (site, _period(ts.date()))
        gw, gh = g.get(k, (0, 0))
        g[k] = (max(gw, w // 16), max(gh, h // 16))
    return g


def cells(spark, folder):
    out = defaultdict(dict)
    for r in catalog.heatmap(spark, folder).collect():
        out[(r.site_id, r.period)][(r.x, r.y)] = r.heat
    return out


def expected_zones(grid, heat):
    out = {}
    for k, (gw, gh) in grid.items():
        zh, zw = gh // 3, gw // 3
        if zh == 0 or zw == 0:
            continue
        sums = [0.0] * 9
        for (x, y), v in heat.get(k, {}).items():
            r, c = y // zh, x // zw
            if r < 3 and c < 3:
                sums[3 * r + c] += v
        means = [s / (zh * zw) for s in sums]
        top = max(means)
        classes = []
        for m in means:
            ratio = m / top if top > 0 else 0.0
            classes.append("LOW" if ratio <= 0.33 else "MEDIUM" if ratio <= 0.66 else "HIGH")
        out[k] = (means, classes)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_zones_extremes_area_levels(spark, folder):
    path = data_dir(folder)
    grid, heat = grids(path), cells(spark, path)
    zexp = expected_zones(grid, heat)
    zgot = defaultdict(dict)
    for r in catalog.zones(spark, path).collect():
        zgot[(r.site_id, r.period)][r.zone] = (r.mean_heat, r.occupancy)
    assert set(zgot) == set(zexp) and zexp
    for k, (means, classes) in zexp.items():
        for i, name in enumerate(NAMES):
            assert math.isclose(zgot[k][name][0], means[i], rel_tol=1e-12, abs_tol=1e-12)
            assert zgot[k][name][1] == classes[i]
    for r in catalog.extremes(spark, path).collect():
        means = zexp[(r.site_id, r.period)][0]
        assert r.most_occupied == NAMES[means.index(max(means))]
        assert r.least_occupied == NAMES[means.index(min(means))]
    area = {(r.site_id, r.period): r for r in catalog.used_area(spark, path).collect()}
    assert set(area) == {k for k, (w, h) in grid.items() if w * h > 0}
    for k, r in area.items():
        values = heat.get(k, {}).values()
        peak = max(values, default=0.0)
        used = sum(v > 0.05 * peak for v in values)
        total = grid[k][0] * grid[k][1]
        assert (r.used_cells, r.total_cells) == (used, total)
        assert math.isclose(r.effective_area_m2, used / total * 10.0, rel_tol=1e-12)
    for r in catalog.heatmap_levels(spark, path).collect():
        values = heat[(r.site_id, r.period)]
        gw, gh = grid[(r.site_id, r.period)]
        lo = 0.0 if len(values) < gw * gh else min(values.values())
        hi = max(values.values())
        level = math.floor(255.0 * (r.heat - lo) / (hi - lo)) if hi > lo else 0
        assert r.level == level


@pytest.mark.parametrize("folder", FOLDERS)
def test_assessment_verdicts(spark, folder):
    path = data_dir(folder)
    counts = defaultdict(list)
    for site, ts, n in duckdb.sql(f"SELECT site_id, ts, number_of_chickens FROM '{path}/cv_counts.parquet' "
                                  "WHERE ts IS NOT NULL AND number_of_chickens IS NOT NULL").fetchall():
        counts[(site, _period(ts.date()))].append(n)
    area = {(r.site_id, r.period): r.effective_area_m2 for r in catalog.used_area(spark, path).collect()}
    got = {(r.site_id, r.period): r for r in catalog.assessment(spark, path).collect()}
    assert set(got) == set(area) & set(counts)
    for k, r in got.items():
        weight = sum(counts[k]) / len(counts[k]) * 2.0
        eff = weight / area[k] if area[k] > 0 else 0.0
        verdict = "NOT OVERCROWDED" if eff <= 30 else "ACCEPTABLE" if eff <= 33 else "OVERCROWDED"
        assert math.isclose(r.effective_density, eff, rel_tol=1e-12)
        assert math.isclose(r.total_density, weight / 10.0, rel_tol=1e-12)
        assert r.verdict == verdict


def test_crowding_job_matches_reports(spark):
    path = data_dir("odd")
    job = {(r.site_id, r.period): r for r in catalog.crowding(spark, path).collect()}
    area = {(r.site_id, r.period): r for r in catalog.used_area(spark, path).collect()}
    verdicts = {(r.site_id, r.period): r.verdict for r in catalog.assessment(spark, path).collect()}
    extremes = {(r.site_id, r.period): r for r in catalog.extremes(spark, path).collect()}
    assert set(job) == set(area)
    for k, r in job.items():
        assert r.used_cells == area[k].used_cells
        assert r.verdict == verdicts.get(k)
        if k in extremes:
            assert (r.most_occupied, r.least_occupied) == (extremes[k].most_occupied, extremes[k].least_occupied)


def test_reports_are_written_by_several_tasks(spark, tmp_path):
    from roostlake.plans.jobs import crowding_job
    from roostlake.sources.tables import load
    tables = [load(spark, data_dir("sf0.01"), name) for name in ("camera_frames", "frame_boxes", "cv_counts")]
    crowding_job(*tables, str(tmp_path / "reports"))
    files = list((tmp_path / "reports").rglob("part-*"))
    assert len({f.name.split("-")[1] for f in files}) > 1
