"""Change-only count logs: any order of landing gives what one run gives.  Pictures are drawn for the tests."""
import datetime as dt
import random
import struct
import tempfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from roostlake import catalog
from roostlake.functions.png import png_pixels
from roostlake.operators.detection import regions
from roostlake.plans import jobs
from roostlake.plans.change_log import ITEMS, log_changes
from roostlake.sources.tables import load

T0 = dt.datetime(2025, 6, 3, 8)


def _rows(df):
    return sorted(tuple(str(r[c]) for c in df.columns) for r in df.collect())


def _place():
    return tempfile.mkdtemp(prefix="counts-") + "/log"


def test_a_late_frame_adds_its_row_and_that_of_its_successor(spark):
    item = lambda i, minutes, hens: (1, "", T0 + dt.timedelta(minutes=minutes), i, str(i), None, hens, 0, True)
    run = lambda log, *rows: [r["id"] for r in log_changes(spark, spark.createDataFrame(list(rows), ITEMS), log).orderBy("ts").collect()]
    log = _place()
    assert run(log, item(1, 0, 5), item(3, 2, 5)) == [1]
    assert run(log, item(2, 1, 6)) == [1, 2, 3]                  # 5 6 5: the last one counts again
    assert run(log, item(9, 60 * 24 * 3, 7)) == [1, 2, 3, 9]
    assert run(log, item(8, 60 * 24 * 2, 7)) == [1, 2, 3, 8]     # takes the place of the row a day later
    assert run(log, item(8, 60 * 24 * 2, 7)) == [1, 2, 3, 8]
    assert run(log, item(0, -60 * 24, 5)) == [0, 2, 3, 8]


def plain_log(items):
    newest = {}
    for row in sorted(items, key=lambda r: (r[5] or T0, r[3])):
        newest[row[:2] + (row[4],)] = row
    out, last = [], {}
    for site, camera, ts, i, _, _, hens, eggs, counted in sorted((r for r in newest.values() if r[8]), key=lambda r: (r[2], r[3])):
        if last.get((site, camera)) != (hens, eggs):
            out.append((site, camera, ts, i, hens, eggs))
        last[site, camera] = hens, eggs
    return sorted(map(lambda row: tuple(map(str, row)), out))


@pytest.mark.parametrize("seed", range(2))
def test_any_order_of_landing_gives_one_log(spark, seed):
    rng = random.Random(seed)
    items = []
    for i in range(160):
        minute = rng.choice([rng.randrange(60), rng.randrange(60 * 24 * 6)])
        items.append((rng.randrange(2), rng.choice("ab"), T0 + dt.timedelta(minutes=minute), i, f"{i if rng.random() < 0.8 else rng.randrange(5)}-{minute}",
                      T0 + dt.timedelta(minutes=rng.randrange(9)), rng.randrange(2), rng.randrange(2), rng.random() < 0.8))
    rng.shuffle(items)
    log = _place()
    for start, end in [(0, 90), (80, 130), (130, 160)]:
        got = log_changes(spark, spark.createDataFrame(items[start:end], ITEMS), log)
        assert _rows(got) == plain_log(items[:end])


def test_frames_in_random_order_over_several_runs_equal_one_run(spark):
    frames, boxes = (load(spark, data_dir("sf0.001"), name) for name in ("camera_frames", "frame_boxes"))
    log = _place()
    for part in range(3):
        got = jobs.count_change_job(spark, frames.filter(F.pmod(F.xxhash64("frame_id"), F.lit(3)) == part), boxes, log)
    whole = _rows(catalog.change_log(spark, data_dir("sf0.001")))
    assert len(whole) > 10 and _rows(got) == whole
    assert _rows(jobs.count_change_job(spark, frames, boxes, log)) == whole


# --- Pictures ---

def png(pixels, filters=(0,), form=(8, 2, 0, 0, 0)):
    """A PNG file with the given filters in turn, written line by line."""
    height, width, _ = pixels.shape
    lines, above = b"", np.zeros(width * 3, int)
    for y in range(height):
        kind, line = filters[y % len(filters)], pixels[y].ravel().astype(int)
        left, corner = np.concatenate([[0] * 3, line[:-3]]), np.concatenate([[0] * 3, above[:-3]])
        near = left + above - corner
        gaps = np.abs(np.stack([left, above, corner]) - near)
        paeth = np.where((gaps[0] <= gaps[1]) & (gaps[0] <= gaps[2]), left, np.where(gaps[1] <= gaps[2], above, corner))
        guess = [0, left, above, (left + above) // 2, paeth][kind]
        lines += bytes([kind]) + ((line - guess) % 256).astype(np.uint8).tobytes()
        above = line
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    packed = zlib.compress(lines)
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">II5B", width, height, *form)) + chunk(b"tEXt", b"a\0b")
            + chunk(b"IDAT", packed[:20]) + chunk(b"IDAT", packed[20:]) + chunk(b"IEND", b""))


def test_pixels_of_png_files():
    pixels = np.random.default_rng(1).integers(0, 256, (11, 7, 3), np.uint8)
    whole = png(pixels, (0, 1, 2, 3, 4))
    assert (png_pixels(whole) == pixels).all()
    damaged = bytearray(whole)
    damaged[60] ^= 1
    for bad in [None, b"", whole[:-1], whole + b"x", whole[:50], bytes(damaged), b"GIF89a",
                png(pixels, form=(8, 6, 0, 0, 0)), png(pixels, form=(8, 2, 0, 0, 1)), png(pixels[:5]).replace(b"\0\0\0\x05", b"\0\0\0\x06", 1)]:
        assert png_pixels(bad) is None


def test_regions_are_those_of_a_flood_fill():
    rng = np.random.default_rng(2)
    for share in [0, 0.3, 0.6, 1] * 8:
        wanted = rng.random((rng.integers(1, 12), rng.integers(1, 12))) < share
        left, boxes = {tuple(p) for p in np.argwhere(wanted).tolist()}, []
        while left:
            group, open_ = set(), [left.pop()]
            while open_:
                y, x = open_.pop()
                group.add((y, x))
                near = {(y + 1, x), (y - 1, x), (y, x + 1), (y, x - 1)} & left
                left -= near
                open_ += near
            ys, xs = zip(*group)
            boxes.append((min(xs), min(ys), max(xs) + 1, max(ys) + 1))
        assert sorted(regions(wanted)) == sorted(boxes)


def _picture(hens, eggs):
    pixels = np.full((20, 40, 3), 90, np.uint8)
    for i in range(hens):
        pixels[2:5, 3 * i:3 * i + 2] = (180, 100, 40)
    for i in range(eggs):
        pixels[10, 2 * i] = (240, 230, 210)
    return png(pixels, (0, 4))


def test_picture_counts_with_late_again_landed_and_damaged_files(spark):
    def image(i, path, landed, content):
        return i, f"x/site1/cam{path}.png", T0 + dt.timedelta(hours=landed), content

    images = [image(1, "0/20250603_080000", 0, _picture(2, 1)), image(2, "0/20250603_080100", 0, _picture(2, 1)),
              image(3, "0/20250603_080200", 0, _picture(3, 0)), image(4, "1/20250603_080000", 0, _picture(1, 0)),
              image(5, "0/20250603_060000", 0, _picture(4, 0)), image(6, "0/20250603_080130", 1, b"cut off"),
              image(7, "0/20250603_080200", 2, _picture(2, 1)), image(8, "0/notes", 0, _picture(5, 0)), image(9, "0/20250603_080300", 0, _picture(0, 4))]
    frame = lambda rows: spark.createDataFrame(rows, "image_id long, path string, landed_at timestamp_ntz, content binary")
    log = _place()
    ids = lambda rows, **more: sorted(r["image_id"] for r in jobs.picture_count_job(spark, frame(rows), log, f"{log}-bad", **more).collect())
    assert ids(images[1:6]) == [2, 3, 4]
    assert ids(images) == [1, 4]
    assert ids(images) == [1, 4]
    assert [r["image_id"] for r in spark.read.parquet(f"{log}-bad").collect()] == [6]

    def one_hen():
        return lambda pixels: [("chicken", 0.5, 0, 0, *pixels.shape[:2])]

    log = _place()
    assert ids(images, detector_factory=one_hen) == [1, 4]


def test_stored_pictures_show_hens(spark):
    boxes = catalog.boxes_in_pictures(spark, data_dir("sf0.01"))
    assert {r["label"] for r in boxes.select("label").distinct().collect()} == {"chicken", "egg"}
    assert catalog.picture_counts(spark, data_dir("sf0.01")).count() > 0


# --- Logs in other formats ---

ODD = ["", None, "a,b", 'q"uo"te', "back\\slash\\n", "line\nbreak\r\nand\r", "  outer  ", "\\N", "\\", '"', "ünï ☃ 😀", "\t", "'", "#", " "]


@pytest.mark.parametrize("format", ["csv", "json", "orc"])
def test_stored_log_in_another_format_equals_the_log(spark, format):
    assert _rows(catalog.exchanged_log(spark, data_dir("odd"), format)) == _rows(catalog.reading_log(spark, data_dir("odd")))
