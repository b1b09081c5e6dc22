"""The sensor-line jobs against a row-at-a-time Python reading of the same rules."""
from collections import defaultdict
from datetime import timedelta

import pytest

import station_rules as ref
from roostlake import catalog
from conftest import data_dir

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    folder = data_dir(request.param)
    kept, rejected = ref.parse(folder)
    samples = ref.repair(kept)
    wins = ref.windows(samples)
    return folder, kept, rejected, samples, wins


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def _check(spark_rows, expected: dict, key, cols):
    got = {tuple(r[k] for k in key): r for r in spark_rows}
    assert set(got) == set(expected), (len(set(got) - set(expected)), len(set(expected) - set(got)))
    bad = [(k, c, got[k][c], expected[k][c]) for k in expected for c in cols
           if not _close(got[k][c], expected[k][c])]
    assert not bad, bad[:5]


def test_parse(spark, case):
    folder, kept, *_ = case
    rows = catalog.parsed_lines(spark, folder).collect()
    exp = {(r["line_id"],): r for r in kept}
    _check([r.asDict() for r in rows], exp, ["line_id"], ["site_id", "ts", *ref.MEASURES, "junk", "error"])


def test_quarantine(spark, case):
    folder, _, rejected, *_ = case
    rows = catalog.quarantined_lines(spark, folder).collect()
    exp = {(r["line_id"],): r for r in rejected}
    _check([r.asDict() for r in rows], exp, ["line_id"], ["reason", "missing", "value"])


def test_event_time_sources(spark, case):
    folder, kept, *_ = case
    rows = catalog.line_event_times(spark, folder).collect()
    exp = {(r["line_id"],): r for r in kept}
    _check([r.asDict() for r in rows], exp, ["line_id"], ["ts", "source"])


def test_twin_fill_and_defaults(spark, case):
    folder, _, _, samples, _ = case
    exp = {}
    for s in samples:
        exp[(s["line_id"],)] = {
            **{k: s["twin_" + k] for k in ref.MEASURES[:4]}, "tags": s["twin_tags"]}
    rows = catalog.twin_filled(spark, folder).collect()
    _check([r.asDict() for r in rows], exp, ["line_id"], [*ref.MEASURES[:4], "tags"])
    rows = catalog.coerced(spark, folder).collect()
    exp2 = {(s["line_id"],): s for s in samples}
    _check([r.asDict() for r in rows], exp2, ["line_id"], ref.MEASURES[:4])


def test_distance_fill(spark, case):
    folder, _, _, samples, _ = case
    exp = {(s["line_id"],): {**s, "tags": s["distance_tags"]} for s in samples if not s["dropped"]}
    rows = catalog.distances_filled(spark, folder).collect()
    _check([r.asDict() for r in rows], exp, ["line_id"], ["site_id", "ts", "ultrasonic1_cm", "ultrasonic2_cm", "tags"])


def test_windows_faults_fills_classes(spark, case):
    folder, _, _, _, wins = case
    rows = [r.asDict() for r in catalog.windows(spark, folder).collect()]
    cols = ["samples", "ts", "temperature_c", "humidity_pct", "feeder_cm", "drinker_cm"]
    _check(rows, wins, ["site_id", "window_start"], cols)
    rows = [r.asDict() for r in catalog.faults(spark, folder).collect()]
    _check(rows, wins, ["site_id", "window_start"], ["faults"])
    fills = {k: dict(feeder_pct=ref.feeder_pct(w["feeder_cm"]), waterer_pct=ref.drinker_pct(w["drinker_cm"]))
             for k, w in wins.items()}
    for f in fills.values():
        f["feeder_status"], f["waterer_status"] = ref.fill_label(f["feeder_pct"]), ref.fill_label(f["waterer_pct"])
    rows = [r.asDict() for r in catalog.fills(spark, folder).collect()]
    _check(rows, fills, ["site_id", "window_start"], ["feeder_pct", "feeder_status", "waterer_pct", "waterer_status"])


def test_gas_chain(spark, case):
    folder, _, _, _, wins = case
    exp = ref.impute(wins)
    rows = [r.asDict() for r in catalog.gases(spark, folder).collect()]
    _check(rows, exp, ["site_id", "window_start"], ["h2s_ppm", "co2_ppm", "nh3_ppm"])


def test_late_lines(spark, case):
    folder, kept, *_ = case
    groups = defaultdict(list)
    for r in kept:
        groups[(r["site_id"], r["ts"].date())].append((r["ingest_ts"] - r["ts"]) / timedelta(seconds=1))
    exp = {k: dict(lines=len(v), late_lines=sum(d > 600 for d in v), max_delay_s=max(v)) for k, v in groups.items()}
    rows = [r.asDict() for r in catalog.late_lines(spark, folder).collect()]
    _check(rows, exp, ["site_id", "day"], ["lines", "late_lines", "max_delay_s"])


def test_fault_rates(spark, case):
    folder, _, _, samples, _ = case
    per_day = defaultdict(int)
    tagged = defaultdict(int)
    for s in samples:
        day = (s["site_id"], s["ts"].date())
        per_day[day] += 1
        tags = s["twin_tags"] + s.get("distance_tags", []) + s["gas_tags"]
        for t in {t for t in tags if t is not None}:
            tagged[(*day, t)] += 1
    exp = {k: dict(tagged=v, samples=per_day[k[:2]], rate=v / per_day[k[:2]]) for k, v in tagged.items()}
    rows = [r.asDict() for r in catalog.fault_shares(spark, folder).collect()]
    _check(rows, exp, ["site_id", "day", "tag"], ["tagged", "samples", "rate"])
