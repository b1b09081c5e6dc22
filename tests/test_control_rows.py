"""Jobs that publish into the sites' control rows, outages of the sun service, and labels of replayed readings."""
import datetime as dt
import tempfile

from conftest import data_dir
from roostlake import catalog
from roostlake.sources.tables import load

T0 = dt.datetime(2025, 6, 3, 8)


def _rows(df):
    return sorted(tuple(map(str, r)) for r in df.collect())


def _place():
    return tempfile.mkdtemp(prefix="control-") + "/rows"


def test_each_table_is_read_at_most_a_few_times(spark):
    plan = catalog.outcomes(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") <= 6
    lines = catalog.classified_windows(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert lines.count("Relation [") == 1
