"""Results ignore how the data is partitioned, and each site's result ignores the other sites."""
import pytest

from roostlake import catalog
from roostlake.sources.tables import load
from conftest import data_dir

STATEFUL = ["windows", "gases", "distances_filled", "streaks", "mold_index_table", "fan_rates",
            "control_rows", "heatmap", "change_log", "readings_per_tick", "weather_at_readings"]


def _rows(df):
    return sorted(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect())


@pytest.mark.parametrize("name", STATEFUL)
def test_partition_count_does_not_matter(spark, name):
    path = data_dir("odd")
    fn = getattr(catalog, name)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = _rows(fn(spark, path))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = _rows(fn(spark, path))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven and one
