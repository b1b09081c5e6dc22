"""Ready-made jobs over a folder of landed tables, one function per report.

Each function takes ``(spark, folder)``, reads the tables it needs from that
folder with their declared schemas, and returns a DataFrame.  They are the
entry points a scheduler (or a notebook) calls; the operators they compose
live in ``roostlake.operators`` and ``roostlake.sources``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roostlake.plans import control_rows as control_rows_table
from roostlake.plans import jobs
from roostlake.streaming import streams
from roostlake.session import scratch_path, stage
from roostlake.sources import logs
from roostlake.operators import counts as cnt
from roostlake.operators import crowding as crowd
from roostlake.operators import devices as dev
from roostlake.operators import mold
from roostlake.operators import readings as rd
from roostlake.operators import sensors as sen
from roostlake.operators import ventilation as vent
from roostlake.operators.detection import detect_in_pictures, picture_boxes
from roostlake.operators.pictures import frame_files, frozen_cameras
from roostlake.operators.houses import daily_feed_water_use, house_outliers
from roostlake.operators.scenarios import scenario_replay
from roostlake.operators.sensor_health import sensor_health
from roostlake.sources import payloads as pay
from roostlake.sources.files import exported_counts
from roostlake.sources import sensor_lines as sl
from roostlake.sources.tables import load


# --- Sensor lines -------------------------------------------------------------------

def parsed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sl.parse_sensor_lines(load(spark, folder, "sensor_lines"))


def quarantined_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The unusable sensor lines, as kept in a fresh quarantine table."""
    return jobs.quarantine_lines(spark, load(spark, folder, "sensor_lines"), scratch_path(spark, "quarantine"))


def line_event_times(spark: SparkSession, folder: str) -> DataFrame:
    return sl.normalize_timestamps(load(spark, folder, "sensor_lines"))


def twin_filled(spark: SparkSession, folder: str) -> DataFrame:
    return sen.cross_fill_pairs(parsed_lines(spark, folder))


def coerced(spark: SparkSession, folder: str) -> DataFrame:
    return sen.coerce_measurements(parsed_lines(spark, folder))


def distances_filled(spark: SparkSession, folder: str) -> DataFrame:
    """Distances carried forward; the samples are stored first, as the carry reads them twice."""
    samples = parsed_lines(spark, folder).select("line_id", "site_id", "ts", "ultrasonic1_cm", "ultrasonic2_cm", "junk")
    return sen.forward_fill_distances(stage(samples, "distances"))


def _windows(spark: SparkSession, folder: str) -> DataFrame:
    return sen.window_aggregates(sen.repaired_samples(parsed_lines(spark, folder)))


def windows(spark: SparkSession, folder: str) -> DataFrame:
    return sen.window_readings(_windows(spark, folder))


def faults(spark: SparkSession, folder: str) -> DataFrame:
    return sen.window_faults(_windows(spark, folder))


def gases(spark: SparkSession, folder: str) -> DataFrame:
    return sen.impute_gases(_windows(spark, folder))


def fills(spark: SparkSession, folder: str) -> DataFrame:
    return sen.fill_levels(_windows(spark, folder))


def classified_windows(spark: SparkSession, folder: str) -> DataFrame:
    return sen.window_classify(_windows(spark, folder))


def fault_shares(spark: SparkSession, folder: str) -> DataFrame:
    return sen.fault_rates(parsed_lines(spark, folder))


def late_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sen.late_line_report(parsed_lines(spark, folder))


def sensor_days(spark: SparkSession, folder: str) -> DataFrame:
    return sensor_health(parsed_lines(spark, folder))


def feed_and_water(spark: SparkSession, folder: str) -> DataFrame:
    return daily_feed_water_use(windows(spark, folder))


# --- Stored readings ----------------------------------------------------------------

def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return load(spark, folder, "sensor_readings")


def _valid(spark: SparkSession, folder: str) -> DataFrame:
    return rd.valid_environment(_readings(spark, folder))


def reading_log(spark: SparkSession, folder: str) -> DataFrame:
    return rd.read_log(_readings(spark, folder))


def valid_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _valid(spark, folder).select("id", "site_id", "ts", "temperature_c", "humidity_pct")


def environment_labels(spark: SparkSession, folder: str) -> DataFrame:
    return rd.classify_environment(_readings(spark, folder))


def heat_index_table(spark: SparkSession, folder: str) -> DataFrame:
    return rd.heat_indices(_valid(spark, folder))


def streaks(spark: SparkSession, folder: str) -> DataFrame:
    return rd.thi_streak(_valid(spark, folder))


def heat_risk_table(spark: SparkSession, folder: str) -> DataFrame:
    return rd.heat_risk(_valid(spark, folder))


def heat_episodes(spark: SparkSession, folder: str) -> DataFrame:
    return rd.heat_alert_episodes(rd.heat_risk(_valid(spark, folder)))


def heat_exposure(spark: SparkSession, folder: str) -> DataFrame:
    return rd.daily_heat_exposure(rd.heat_risk(_valid(spark, folder)))


def mold_condition_table(spark: SparkSession, folder: str) -> DataFrame:
    return mold.mold_conditions(_valid(spark, folder))


def mold_index_table(spark: SparkSession, folder: str) -> DataFrame:
    return mold.mold_index(_valid(spark, folder))


def mold_summary_table(spark: SparkSession, folder: str) -> DataFrame:
    return mold.mold_summary(mold.mold_steps(_valid(spark, folder)))


def mold_assessment_table(spark: SparkSession, folder: str) -> DataFrame:
    return mold.mold_assessment(mold.mold_steps(_valid(spark, folder)))


def controller_input_table(spark: SparkSession, folder: str) -> DataFrame:
    return rd.controller_inputs(_valid(spark, folder))


def daily_conditions(spark: SparkSession, folder: str) -> DataFrame:
    return rd.daily_site_conditions(_valid(spark, folder))


def gaps(spark: SparkSession, folder: str) -> DataFrame:
    return rd.reading_gaps(_readings(spark, folder))


def refills(spark: SparkSession, folder: str) -> DataFrame:
    return rd.feeder_refills(_readings(spark, folder))


def recent(spark: SparkSession, folder: str) -> DataFrame:
    return rd.recent_readings(_readings(spark, folder))


def latest(spark: SparkSession, folder: str) -> DataFrame:
    return rd.latest_per_site(_readings(spark, folder), load(spark, folder, "cv_counts"))


def birds_at_readings(spark: SparkSession, folder: str) -> DataFrame:
    out = rd.attach_bird_count(_valid(spark, folder), load(spark, folder, "cv_counts"))
    return out.select("id", "site_id", "ts", "n_birds")


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return pay.parse_weather(load(spark, folder, "weather_payloads"))


def weather_at_readings(spark: SparkSession, folder: str) -> DataFrame:
    out = rd.attach_weather(_valid(spark, folder), _weather(spark, folder))
    return out.select("id", "site_id", "ts", "t_amb", "rh_amb")


def readings_per_tick(spark: SparkSession, folder: str) -> DataFrame:
    return rd.readings_at_ticks(_valid(spark, folder))


def air_property_table(spark: SparkSession, folder: str) -> DataFrame:
    return vent.air_properties(rd.attach_weather(_valid(spark, folder), _weather(spark, folder)))


def _cycles(spark: SparkSession, folder: str) -> DataFrame:
    return vent.control_cycles(_readings(spark, folder), load(spark, folder, "cv_counts"),
                               _weather(spark, folder))


def flock_load_table(spark: SparkSession, folder: str) -> DataFrame:
    return vent.flock_load(_cycles(spark, folder))


def demand(spark: SparkSession, folder: str) -> DataFrame:
    return vent.ventilation_demand(_cycles(spark, folder))


def fan_rates(spark: SparkSession, folder: str) -> DataFrame:
    return vent.fan_rate(_readings(spark, folder), load(spark, folder, "cv_counts"), _weather(spark, folder))


def ventilation_days(spark: SparkSession, folder: str) -> DataFrame:
    return vent.daily_ventilation(fan_rates(spark, folder))


def snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return vent.risk_snapshots(_readings(spark, folder), load(spark, folder, "cv_counts"),
                               _weather(spark, folder))


def weather_table(spark: SparkSession, folder: str) -> DataFrame:
    return _weather(spark, folder)


def weather_fallbacks(spark: SparkSession, folder: str) -> DataFrame:
    return pay.weather_fallback_rate(_weather(spark, folder))


def unique_readings(spark: SparkSession, folder: str) -> DataFrame:
    return rd.dedupe_readings(_readings(spark, folder))


def house_days(spark: SparkSession, folder: str) -> DataFrame:
    return rd.daily_house_report(_readings(spark, folder), load(spark, folder, "cv_counts"), _weather(spark, folder))


def unusual_houses(spark: SparkSession, folder: str) -> DataFrame:
    """Houses compared with all others; the report is stored first, as the medians need it three times."""
    return house_outliers(stage(house_days(spark, folder), "house-days"))


def warmer_histories(spark: SparkSession, folder: str) -> DataFrame:
    return scenario_replay(_readings(spark, folder))


# --- Pictures and exported files ------------------------------------------------------

def picture_files(spark: SparkSession, folder: str) -> DataFrame:
    return frame_files(load(spark, folder, "camera_images"))


def hanging_cameras(spark: SparkSession, folder: str) -> DataFrame:
    return frozen_cameras(picture_files(spark, folder))


def boxes_in_pictures(spark: SparkSession, folder: str) -> DataFrame:
    """Hens and eggs found in the landed pictures, one row per box."""
    return picture_boxes(detect_in_pictures(picture_files(spark, folder))).drop("byte_size")


def picture_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Changes of the hens and eggs that each camera's pictures show, from a fresh log."""
    log = scratch_path(spark, "picture-counts")
    return jobs.picture_count_job(spark, load(spark, folder, "camera_images"), log, f"{log}-damaged")


def counts_from_files(spark: SparkSession, folder: str) -> DataFrame:
    return exported_counts(load(spark, folder, "count_exports"))


# --- Counts and crowding ------------------------------------------------------------

def frames(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.scan_frames(load(spark, folder, "camera_frames"))


def detections(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.count_detections(frames(spark, folder), load(spark, folder, "frame_boxes"))


def gated(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.gate_counts(detections(spark, folder))


def change_log(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.count_change_log(gated(spark, folder))


def stored_changes(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.count_changes(load(spark, folder, "cv_counts"))


def egg_peaks(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.daily_egg_peak(load(spark, folder, "cv_counts"))


def flock_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return cnt.mean_flock_size(load(spark, folder, "cv_counts"))


def _heat(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    fr = frames(spark, folder)
    return crowd.occupancy_heatmap(fr, load(spark, folder, "frame_boxes")), crowd.heatmap_grid(fr)


def heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return _heat(spark, folder)[0]


def heatmap_levels(spark: SparkSession, folder: str) -> DataFrame:
    heat, grid = _heat(spark, folder)
    return crowd.normalize_heatmap(heat, grid)


def zones(spark: SparkSession, folder: str) -> DataFrame:
    heat, grid = _heat(spark, folder)
    return crowd.zone_occupancy(heat, grid)


def extremes(spark: SparkSession, folder: str) -> DataFrame:
    heat, grid = _heat(spark, folder)
    return crowd.extreme_zones(crowd.zone_occupancy(heat, grid))


def used_area(spark: SparkSession, folder: str) -> DataFrame:
    heat, grid = _heat(spark, folder)
    return crowd.effective_area(heat, grid)


def assessment(spark: SparkSession, folder: str) -> DataFrame:
    heat, grid = _heat(spark, folder)
    return crowd.crowding_assessment(crowd.effective_area(heat, grid), flock_sizes(spark, folder))


def reports(spark: SparkSession, folder: str) -> DataFrame:
    """The crowding reports, also written as text files."""
    return crowding(spark, folder).select("site_id", "period", "report", "verdict")


# --- Devices ------------------------------------------------------------------------

def control_rows(spark: SparkSession, folder: str) -> DataFrame:
    return dev.control_state(load(spark, folder, "control_patches"))


def validated_control(spark: SparkSession, folder: str) -> DataFrame:
    return dev.validate_control(control_rows(spark, folder))


def switch_status(spark: SparkSession, folder: str) -> DataFrame:
    return dev.door_status_from_switches(load(spark, folder, "switch_events"))


def sun_times(spark: SparkSession, folder: str) -> DataFrame:
    return pay.parse_sun_times(load(spark, folder, "sun_payloads"))


def schedule(spark: SparkSession, folder: str) -> DataFrame:
    payloads = load(spark, folder, "sun_payloads")
    return dev.attach_sun_schedule(pay.sun_days(payloads))


def shut_doors(spark: SparkSession, folder: str) -> DataFrame:
    return dev.door_shut_outages(pay.sun_days(load(spark, folder, "sun_payloads")))


def targets(spark: SparkSession, folder: str) -> DataFrame:
    ticks = dev.control_ticks(load(spark, folder, "control_patches"), load(spark, folder, "switch_events"))
    return dev.device_targets(ticks, schedule(spark, folder))


def commands(spark: SparkSession, folder: str) -> DataFrame:
    return dev.device_commands(targets(spark, folder))


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return dev.move_outcomes(commands(spark, folder), load(spark, folder, "switch_events"))


def reliability(spark: SparkSession, folder: str) -> DataFrame:
    return dev.move_reliability(outcomes(spark, folder))


# --- Whole jobs (they write under the cluster's checkpoint folder) -------------------

def appended_reading_log(spark: SparkSession, folder: str) -> DataFrame:
    """Stored readings appended to a fresh reading-log table; the table's content after the write."""
    location = scratch_path(spark, "reading-log")
    logs.append_log(_readings(spark, folder), location, logs.READING_LOG_SCHEMA, logs.READING_LOG_DEFAULTS)
    stored = logs.read_table(spark, location, logs.READING_LOG_SCHEMA)
    return stored.select("id", "site_id", "ts", "temperature_c", "humidity_pct", "temperature_status",
                         "humidity_status", "feeder_status", "waterer_status", "date")


def exchanged_log(spark: SparkSession, folder: str, format: str = "csv", options: dict[str, str] | None = None) -> DataFrame:
    """The reading log, written in another format and read back: what a user of that format gets."""
    location = scratch_path(spark, "exchange")
    rows = reading_log(spark, folder)
    logs.append_log(rows, location, rows.schema, format=format, options=options)
    return logs.read_table(spark, location, rows.schema, format, options).drop("date")


def ingested_readings(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.sensor_ingest(spark, load(spark, folder, "sensor_lines"), scratch_path(spark, "reading-log"))


def backfilled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """The readings that the stored log lacks, rebuilt from sensor lines and appended to a copy of the log."""
    location = scratch_path(spark, "reading-log")
    logs.append_log(_readings(spark, folder), location, logs.READING_LOG_SCHEMA, logs.READING_LOG_DEFAULTS)
    added = jobs.backfill_readings(spark, load(spark, folder, "sensor_lines"), location)
    return added.select("site_id", "window_start", "ts", "temperature_c", "humidity_pct", "h2s_ppm", "co2_ppm", "nh3_ppm",
                        "feeder_pct", "waterer_pct", "error")


def snapshot_cycle(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.risk_snapshot_cycle(spark, _readings(spark, folder), load(spark, folder, "cv_counts"),
                                    load(spark, folder, "weather_payloads"), scratch_path(spark, "snapshots"))


def ventilation_only(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.ventilation_only_cycle(spark, _readings(spark, folder), load(spark, folder, "cv_counts"),
                                       load(spark, folder, "weather_payloads"), scratch_path(spark, "fan-rates"))


def count_log(spark: SparkSession, folder: str) -> DataFrame:
    out = jobs.count_change_job(spark, load(spark, folder, "camera_frames"), load(spark, folder, "frame_boxes"),
                                scratch_path(spark, "count-log"))
    return out.select("site_id", "ts", "frame_id", "number_of_chickens", "egg_count")


def crowding(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.crowding_job(load(spark, folder, "camera_frames"), load(spark, folder, "frame_boxes"),
                             load(spark, folder, "cv_counts"), scratch_path(spark, "crowding-reports"))


def published_crowding(spark: SparkSession, folder: str) -> DataFrame:
    return control_rows_table.publish_crowding(spark, load(spark, folder, "camera_frames"), load(spark, folder, "frame_boxes"),
                                               load(spark, folder, "cv_counts"), scratch_path(spark, "control"))


def published_fan_speeds(spark: SparkSession, folder: str) -> DataFrame:
    return control_rows_table.publish_fan_speed(spark, ventilation_only(spark, folder), load(spark, folder, "control_patches"),
                                                scratch_path(spark, "control"))


def device_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.device_command_job(load(spark, folder, "control_patches"), load(spark, folder, "switch_events"),
                                   load(spark, folder, "sun_payloads"))


def seeds(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.recover_state(_readings(spark, folder), load(spark, folder, "cv_counts"), snapshots(spark, folder))


# --- Streams (run over the landed files until drained) -------------------------------

def count_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.count_change_stream(spark, folder, scratch_path(spark, "count-stream"))


def ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.sensor_ingest_stream(spark, folder, scratch_path(spark, "sensor-stream"))


def snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.risk_snapshot_stream(spark, folder, scratch_path(spark, "risk-stream"))


def command_stream(spark: SparkSession, folder: str) -> DataFrame:
    return streams.device_command_stream(spark, folder, scratch_path(spark, "device-stream"))


def alarm_log(spark: SparkSession, folder: str) -> DataFrame:
    return streams.alarm_stream(spark, folder, scratch_path(spark, "alarm-stream"))
