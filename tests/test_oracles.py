"""Each stored-table query against independent DuckDB SQL, on the regular and the odd tables."""
import os

import pytest

from roostlake import catalog
from conftest import data_dir
from compare import assert_same

SQL_DIR = os.path.join(os.path.dirname(catalog.__file__), "operators", "sql")

CASES = [
    (catalog.reading_log, "stored_reading_log.sql"),
    (catalog.valid_readings, "valid_readings.sql"),
    (catalog.environment_labels, "environment_labels.sql"),
    (catalog.controller_input_table, "controller_input_rows.sql"),
    (catalog.daily_conditions, "daily_climate.sql"),
    (catalog.heat_index_table, "heat_index_values.sql"),
    (catalog.streaks, "thi_streak_minutes.sql"),
    (catalog.mold_condition_table, "mold_growth_conditions.sql"),
    (catalog.gaps, "reading_outages.sql"),
    (catalog.refills, "feeder_refill_jumps.sql"),
    (catalog.recent, "newest_twelve_readings.sql"),
    (catalog.latest, "newest_reading_and_count.sql"),
    (catalog.birds_at_readings, "birds_at_reading.sql"),
    (catalog.stored_changes, "stored_count_changes.sql"),
    (catalog.egg_peaks, "daily_egg_maximum.sql"),
    (catalog.flock_sizes, "two_day_flock_mean.sql"),
    (catalog.switch_status, "switch_door_states.sql"),
    (catalog.frames, "readable_frames.sql"),
    (catalog.gated, "daytime_frame_counts.sql"),
    (catalog.weather_table, "weather_conditions.sql"),
    (catalog.heat_exposure, "daily_heat_exposure.sql"),
    (catalog.air_property_table, "indoor_outdoor_air.sql"),
    (catalog.readings_per_tick, "reading_per_tick.sql"),
    (catalog.count_log, "frame_count_changes.sql"),
    (catalog.heatmap, "chicken_cell_heat.sql"),
    (catalog.sun_times, "local_sun_times.sql"),
    (catalog.schedule, "door_schedule.sql"),
    (catalog.unique_readings, "unique_readings.sql"),
    (catalog.hanging_cameras, "camera_freezes.sql"),
    (catalog.appended_reading_log, "reading_log_append.sql"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql_file", CASES, ids=[c[1] for c in CASES])
def test_matches_sql(spark, job, sql_file, folder):
    path = data_dir(folder)
    with open(os.path.join(SQL_DIR, sql_file)) as fh:
        sql = fh.read()
    assert_same(job(spark, path), path, sql)
