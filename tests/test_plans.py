"""Plan shape of every report: no cartesian products, no window or sort over one partition,
and Python only in the ordered per-site recurrences."""
import inspect

import pytest

from roostlake import catalog
from conftest import data_dir

# Whole jobs and streams write tables when called; their plans are checked through the reports.
WRITES = {"appended_reading_log", "backfilled_readings", "alarm_log", "ingested_readings", "snapshot_cycle", "count_log", "crowding",
          "device_job", "exchanged_log", "published_crowding", "published_fan_speeds", "picture_counts", "quarantined_lines", "reports", "ventilation_only", "count_stream", "ingest_stream", "snapshot_stream", "command_stream"}
# Reports built on a per-site ordered recurrence (gas fallbacks, mold index, fan rate).
RECURRENCES = {"gases", "mold_index_table", "mold_summary_table", "mold_assessment_table", "fan_rates",
               "snapshots", "ventilation_days", "seeds", "warmer_histories"}
# Reports that read a file format in Python.
FILES = {"counts_from_files", "boxes_in_pictures"}
REPORTS = sorted(name for name, fn in vars(catalog).items()
                 if inspect.isfunction(fn) and not name.startswith("_") and fn.__module__ == catalog.__name__
                 and name not in WRITES)


@pytest.mark.parametrize("name", REPORTS)
def test_plan_shape(spark, name):
    df = getattr(catalog, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "SinglePartition" not in plan
    python = any(node in plan for node in ("MapInPandas", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas"))
    assert python == (name in RECURRENCES | FILES), name
