"""Exported counts, the daily house report and the warmer replays."""
from datetime import datetime

import pytest

from roostlake import catalog
from roostlake.sources.files import exported_counts
from roostlake.sources.tables import SCHEMAS
from conftest import data_dir


def test_exported_counts_follow_the_header(spark):
    # Made-up exports: quoted commas and line breaks, CRLF, padding, and unusable counts.
    files = ['egg_count,note,chicken_count,timestamp\r\n1,"a, ""b""\nc", 12 ,2025-06-03 10:00:00\r\n\r\n2,x,many,2025-06-03 11:00:00\r\n3,,"-4",soon\r\n',
             "timestamp,egg_count\n2025-06-03 10:00:00,3\n", "chicken_count", ""]
    rows = exported_counts(spark.createDataFrame([(i, 7, None, f) for i, f in enumerate(files)], SCHEMAS["count_exports"]))
    assert sorted(tuple(r) for r in rows.collect()) == [(0, 1, 7, datetime(2025, 6, 3, 10), 12), (0, 3, 7, None, -4)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_house_report_agrees_with_its_sources(spark, folder):
    path = data_dir(folder)
    report = {(r.site_id, r.day): r for r in catalog.house_days(spark, path).collect()}
    assert len(report) == catalog.house_days(spark, path).count()
    for r in catalog.daily_conditions(spark, path).collect():
        assert report[r.site_id, r.day].avg_t == pytest.approx(r.avg_t)
    assert sum(r.refills for r in report.values()) == catalog.refills(spark, path).count()
    assert sum(r.high_heat for r in report.values()) == catalog.heat_risk_table(spark, path).filter("level LIKE 'HIGH%'").count()


def test_baseline_replay_is_the_stored_history(spark):
    path = data_dir("sf0.001")
    replay = {(r.scenario_name, r.id): r for r in catalog.warmer_histories(spark, path).collect()}
    risk, mold = catalog.heat_risk_table(spark, path).collect(), catalog.mold_index_table(spark, path).collect()
    assert len(replay) == 3 * len(risk) > 0
    assert all(replay["baseline", r.id].heat_score == r.score <= replay["heatwave", r.id].heat_score + 20 for r in risk)
    assert all(replay["baseline", r.id].mold_m == r.m for r in mold if ("baseline", r.id) in replay)
