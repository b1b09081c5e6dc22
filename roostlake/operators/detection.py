"""Distributed object detection over camera pictures.

Where boxes are not landed already, they come from here.  A caller-supplied detector runs over the
pictures where they lie: a model is built once per task and not once per picture, nothing is
shuffled, and inference scales with the number of executors.

* ``detect_in_pictures`` decodes PNG files and hands the detector their pixels.  It keeps one row
  per picture, so damaged ones can be counted.
* ``detect_objects`` hands it whole batches of rows, for models that decode pictures themselves.

Without a detector of its own, a caller gets ``colour_regions``, which finds brown hens and pale eggs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostlake.functions.png import png_pixels
from roostlake.functions.recurrence import ship_package
from roostlake.sources.tables import ddl_schema

#: The two classes the counting job knows.
DETECTED_LABELS = ("chicken", "egg")

_BOX = ddl_schema("label string, confidence double, x1 int, y1 int, x2 int, y2 int")
BOX_SCHEMA = T.StructType([T.StructField("frame_id", T.LongType()), *_BOX.fields])

Detector = Callable[[pd.DataFrame], pd.DataFrame]
#: Takes height x width x 3 pixels; returns (label, confidence, x1, y1, x2, y2) for each object.
PixelDetector = Callable[[np.ndarray], list[tuple]]


# --- Regions of one colour ------------------------------------------------------------

def regions(wanted: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Boxes (x1, y1, x2, y2) around all groups of marked pixels that touch by their edges.

    Runs of marked pixels within a line are joined with the runs they touch in the line above.
    """
    edges = np.diff(np.pad(wanted, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (lines, starts), ends = np.nonzero(edges == 1), np.nonzero(edges == -1)[1]
    group = list(range(len(lines)))

    def find(run: int) -> int:
        while group[run] != run:
            group[run] = group[group[run]]
            run = group[run]
        return run

    # On one scale for the whole picture, the touching runs above lie next to each other.
    width = wanted.shape[1] + 1
    first = np.searchsorted(lines * width + ends, (lines - 1) * width + starts, "right")
    last = np.searchsorted(lines * width + starts, (lines - 1) * width + ends, "left")
    for run, (low, high) in enumerate(zip(first.tolist(), last.tolist())):
        for above in range(low, high):
            group[find(run)] = find(above)
    boxes: dict[int, list[int]] = {}
    for run, (y, x1, x2) in enumerate(zip(lines.tolist(), starts.tolist(), ends.tolist())):
        box = boxes.setdefault(find(run), [x1, y, x2, y + 1])
        box[0], box[2], box[3] = min(box[0], x1), max(box[2], x2), y + 1
    return [tuple(box) for box in boxes.values()]


def colour_regions() -> PixelDetector:
    """A detector that takes every brown region for a hen and every pale one for an egg."""
    def detect(pixels: np.ndarray) -> list[tuple]:
        red, blue = pixels[..., 0].astype(int), pixels[..., 2].astype(int)
        found = [("chicken", red - blue >= 90), ("egg", (pixels >= 200).all(axis=2))]
        return [(label, 1.0, *box) for label, wanted in found for box in regions(wanted)]

    return detect


# --- Pictures and frames --------------------------------------------------------------

def detect_in_pictures(pictures: DataFrame, detector_factory: Callable[[], PixelDetector] = colour_regions,
                       content: str = "content") -> DataFrame:
    """Pictures with ``boxes``, what the detector finds in their pixels, in place of their bytes.

    ``boxes`` is an array of label, confidence and corners; it is empty where nothing is found and NULL where
    the file is no complete, valid picture (8-bit colour PNG without interlacing).
    """
    ship_package()
    kept = [c for c in pictures.columns if c != content]
    names = _BOX.fieldNames()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = detector_factory()
        for batch in batches:
            found = []
            for data in batch[content]:
                pixels = png_pixels(data)
                found.append(None if pixels is None else [dict(zip(names, box)) for box in detect(pixels)])
            yield batch[kept].assign(boxes=pd.Series(found, index=batch.index, dtype=object))

    schema = T.StructType([pictures.schema[c] for c in kept] + [T.StructField("boxes", T.ArrayType(_BOX))])
    return pictures.mapInPandas(run, schema)


def picture_boxes(detected: DataFrame) -> DataFrame:
    """One row per box of ``detect_in_pictures``."""
    return detected.select(*[c for c in detected.columns if c != "boxes"], F.inline("boxes"))


def detect_objects(frames: DataFrame, detector_factory: Callable[[], Detector],
                   columns: Sequence[str] | None = None,
                   labels: Sequence[str] = DETECTED_LABELS,
                   min_confidence: float | None = None) -> DataFrame:
    """Boxes found in ``frames`` by the detector ``detector_factory`` builds.

    The detector takes a batch of the frame columns (at least ``frame_id``) and returns one row
    per box with the columns of ``BOX_SCHEMA``.  Boxes with a label outside ``labels`` or a
    confidence below ``min_confidence`` are dropped; the rest pass unchanged.  ``columns`` limits
    what is shipped to Python (default: every column of ``frames``); keep image bytes out of it
    unless the detector needs them.
    """
    ship_package()
    if columns is not None:
        frames = frames.select(*columns)
    names = BOX_SCHEMA.fieldNames()
    keep = list(labels)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        detect = detector_factory()
        for batch in batches:
            if batch.empty:
                continue
            boxes = detect(batch)
            if boxes is None or len(boxes) == 0:
                continue
            boxes = boxes[names]
            mask = boxes["label"].isin(keep)
            if min_confidence is not None:
                mask &= boxes["confidence"] >= min_confidence
            boxes = boxes[mask]
            if len(boxes):
                yield boxes.astype({"frame_id": "int64", "confidence": "float64", "x1": "int32",
                                    "y1": "int32", "x2": "int32", "y2": "int32"})

    return frames.mapInPandas(run, BOX_SCHEMA)
