"""The continuous count log equals the whole-table job when its input lands in pieces across restarts."""
import os
import tempfile

import duckdb
import pytest

from roostlake import catalog
from roostlake.streaming import streams
from conftest import data_dir


def _land_in_pieces(src: str, dst: str, pieces: int, upto: int) -> None:
    """Write frames (and, with or before them, their boxes) in time order, pieces 0..upto."""
    con = duckdb.connect()
    con.execute(f"CREATE VIEW f AS SELECT *, ntile({pieces}) OVER (ORDER BY ts, frame_id) - 1 AS piece "
                f"FROM '{src}/camera_frames.parquet'")
    for i in range(upto + 1):
        frames = os.path.join(dst, f"camera_frames-{i}.parquet")
        boxes = os.path.join(dst, f"frame_boxes-{i}.parquet")
        if os.path.exists(frames):
            continue
        con.execute(f"COPY (SELECT b.* FROM '{src}/frame_boxes.parquet' b JOIN f USING (frame_id) "
                    f"WHERE f.piece = {i}) TO '{boxes}' (FORMAT parquet)")
        con.execute(f"COPY (SELECT * EXCLUDE (piece) FROM f WHERE piece = {i}) TO '{frames}' (FORMAT parquet)")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_count_stream_survives_restarts(spark, folder):
    src = data_dir(folder)
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="count-stream-")
    pieces = 3
    for upto in range(pieces):
        _land_in_pieces(src, landing, pieces, upto)
        got = streams.count_change_stream(spark, landing, out, max_files=1)
    cols = ["site_id", "ts", "frame_id", "number_of_chickens", "egg_count"]
    streamed = sorted(tuple(r[c] for c in cols) for r in got.collect())
    whole = sorted(tuple(r[c] for c in cols) for r in catalog.count_log(spark, src).collect())
    assert streamed == whole
    assert len(whole) > 0


def _land_readings(src: str, dst: str, pieces: int, upto: int) -> None:
    con = duckdb.connect()
    con.execute(f"CREATE VIEW r AS SELECT *, ntile({pieces}) OVER (ORDER BY ts NULLS FIRST, id) - 1 AS piece "
                f"FROM '{src}/sensor_readings.parquet'")
    for i in range(upto + 1):
        target = os.path.join(dst, f"sensor_readings-{i}.parquet")
        if not os.path.exists(target):
            con.execute(f"COPY (SELECT * EXCLUDE (piece) FROM r WHERE piece = {i}) TO '{target}' (FORMAT parquet)")
    for name in ["cv_counts", "weather_payloads"]:
        target = os.path.join(dst, f"{name}.parquet")
        if not os.path.exists(target):
            con.execute(f"COPY (SELECT * FROM '{src}/{name}.parquet') TO '{target}' (FORMAT parquet)")


def test_snapshot_stream_equals_one_run(spark):
    src = data_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="risk-stream-")
    for upto in range(3):
        _land_readings(src, landing, 3, upto)
        got = streams.risk_snapshot_stream(spark, landing, out, max_files=1)
    whole = catalog.snapshot_cycle(spark, src)
    cols = ["site_id", "created_at", "reading_id", "heat_risk_score", "high_thi_streak_minutes", "mold_index_m",
            "mold_consecutive_unfavourable_minutes", "fan_rate_m3h", "prev_rate_m3h", "decision_reason"]

    def key(df):
        return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in (r[c] for c in cols))
                      for r in df.collect())
    assert key(got) == key(whole)


def _land(src: str, dst: str, name: str, piece: int, pieces: int) -> None:
    """One of ``pieces`` files of a table, with rows from all over its time span."""
    duckdb.sql(f"COPY (SELECT * FROM '{src}/{name}.parquet' WHERE hash(site_id, date_trunc('hour', "
               f"{'ingest_ts' if name == 'sensor_lines' else 'ts'})) % {pieces} = {piece}) "
               f"TO '{dst}/{name}-{piece}.parquet' (FORMAT parquet)")


def _sorted(df, cols):
    return sorted(tuple(str(r[c]) for c in cols) for r in df.collect())


def test_ingest_stream_equals_batch(spark):
    src, landing, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="sensor-stream-")
    for i in range(2):
        _land(src, landing, "sensor_lines", i, 2)
        got = streams.sensor_ingest_stream(spark, landing, out, max_files=1)
    whole = catalog.ingested_readings(spark, src)
    assert _sorted(got, got.columns) == _sorted(whole, got.columns) != []


def test_device_stream_equals_batch(spark):
    src, landing, out = data_dir("sf0.001"), tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="device-stream-")
    duckdb.sql(f"COPY (SELECT * FROM '{src}/sun_payloads.parquet') TO '{landing}/sun_payloads.parquet' (FORMAT parquet)")
    for i in range(2):
        for name in ["control_patches", "switch_events"]:
            _land(src, landing, name, i, 2)
        got = streams.device_command_stream(spark, landing, out)
    whole = catalog.commands(spark, src)
    assert _sorted(got, whole.columns) == _sorted(whole, whole.columns) != []
