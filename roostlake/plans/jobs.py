"""Whole jobs: from landed inputs to appended log tables.

Each job is incremental: it recovers per-site seeds from what it already
stored, processes only newer input, appends, and returns the stored table.
Locations are arguments; nothing here names a folder of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostlake.functions import climate
from roostlake.functions.numeric import round_exact, window_start
from roostlake.functions.recurrence import scan_in_order
from roostlake.operators import counts as cnt
from roostlake.operators import crowding as crowd
from roostlake.operators import devices as dev
from roostlake.operators import mold as mold_ops
from roostlake.operators import sensors as sen
from roostlake.operators import ventilation as vent
from roostlake.operators.detection import PixelDetector, colour_regions, detect_in_pictures
from roostlake.operators.pictures import named_pictures
from roostlake.params import ControlCycleParams, CrowdingParams, MoldParams, SensorParams
from roostlake.plans.change_log import log_changes, not_logged, standing_changes
from roostlake.sources import logs
from roostlake.sources import payloads as pay
from roostlake.sources import sensor_lines as sl
from roostlake.sources.tables import ddl_schema
from roostlake.session import discard, stage


def _latest(df: DataFrame, key: str, order: list[str], cols: list[str]) -> DataFrame:
    """Newest row per key by ``order`` (partial aggregation, no sort)."""
    best = df.groupBy(key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("__b"))
    return best.select(key, "__b.*")


# --- Sensor ingest ------------------------------------------------------------------

STATION_SCHEMA = "h2s_ppm double, co2_ppm double, nh3_ppm double, m double, minutes int"
# Window columns carried through the ordered pass unchanged, so no join back is needed.
STATION_PASS = ["site_id", "window_start", "ts", "last_line_id", "samples", "temperature_c", "humidity_pct", "feeder_cm", "drinker_cm",
                "faults", "last_feeder_cm", "last_drinker_cm"]


def station_windows(windows: DataFrame, p: SensorParams = SensorParams(),
                    mold_p: MoldParams = MoldParams(step_minutes=5.0),
                    seeds: DataFrame | None = None) -> DataFrame:
    """Gas fallback chain and the station's mold index over windows, in one ordered pass.

    ``seeds``: site_id, seed_h2s_ppm, seed_co2_ppm, seed_nh3_ppm (the last
    window's values), seed_m and seed_minutes (the station's mold state).
    """
    gases = [c for c, _, _ in sen.GASES]
    cols = ["site_id", "window_start", "samples", "temperature_c", "humidity_pct"]
    for c in gases:
        cols += [f"{c}_known", f"{c}_nulls"]
    cols += [c for c in STATION_PASS if c not in cols]
    seed_df = None
    if seeds is not None:
        seed_df = seeds.select("site_id", *[f"seed_{c}" for c in gases], "seed_m", "seed_minutes")

    def ok(x):
        return x is not None and x == x

    def init(seed):
        if seed is None:
            return [None, None, None, 0.0, 0]
        return [float(getattr(seed, f"seed_{c}")) if ok(getattr(seed, f"seed_{c}")) else None for c in gases] \
            + [float(seed.seed_m) if ok(seed.seed_m) else 0.0,
               int(seed.seed_minutes) if ok(seed.seed_minutes) else 0]

    def step(state, row):
        vals = sen.next_gases(state[:3], row, p)
        m, minutes, *_ = mold_ops.mold_step(state[3], state[4], row.temperature_c, row.humidity_pct, mold_p)
        return vals + [m, minutes], (*vals, m, minutes)

    return scan_in_order(windows.select(*cols), ["site_id"], ["window_start"], init, step, STATION_SCHEMA,
                         seeds=seed_df, keep=STATION_PASS)


# What the next window of a site needs from this one besides the stored gas values.
STATE = [T.StructField("m", T.DoubleType()), T.StructField("minutes", T.IntegerType()),
         T.StructField("last_feeder_cm", T.DoubleType()), T.StructField("last_drinker_cm", T.DoubleType())]


def readings_from_parsed(parsed: DataFrame, p: SensorParams = SensorParams(),
                         chain_seeds: DataFrame | None = None,
                         distance_seeds: DataFrame | None = None) -> DataFrame:
    """Parsed samples to five-minute readings (the reading-log columns).

    Also keeps window_start and the station's state after each window (STATE),
    so a later run can resume from any window.
    """
    agg = sen.window_aggregates(sen.repaired_samples(parsed, p), p, seeds=distance_seeds)
    chain = station_windows(agg, p, seeds=chain_seeds)
    # A window's id is its newest line's id: unique, and stable across reruns.
    w = chain.withColumnRenamed("last_line_id", "id")
    w = sen.with_fill_levels(w)
    hsi = climate.heat_stress_index(F.col("temperature_c"), F.col("humidity_pct"))
    score = round_exact(F.least(F.col("m") / 6.0, F.lit(1.0)) * 100.0, 1)
    return w.select(
        "id", "site_id", "ts", "temperature_c",
        climate.temperature_status(F.col("temperature_c")).alias("temperature_status"),
        "humidity_pct", climate.humidity_status(F.col("humidity_pct")).alias("humidity_status"),
        climate.heat_stress_status(hsi).alias("heat_stress_index"),
        "feeder_status", "waterer_status", "feeder_pct", "waterer_pct",
        "h2s_ppm", climate.h2s_level(F.col("h2s_ppm")).alias("h2s_level"),
        "co2_ppm", climate.co2_level(F.col("co2_ppm")).alias("co2_level"),
        "nh3_ppm", climate.nh3_level(F.col("nh3_ppm")).alias("nh3_level"),
        score.alias("mold_risk_score"), climate.mold_score_status(score).alias("mold_risk_status"),
        F.lit(False).alias("door_open"), F.lit(False).alias("ventilation_on"),
        F.col("faults").alias("error"), "window_start", *[f.name for f in STATE])


def chain_seeds_from_log(stored: DataFrame) -> DataFrame:
    """Station seeds from a stored reading log: last gas values; mold index = score / 100 * 6."""
    last = _latest(stored, "site_id", ["ts", "id"], ["ts", "h2s_ppm", "co2_ppm", "nh3_ppm", "mold_risk_score"])
    return last.select("site_id", "ts", *[F.col(c).alias(f"seed_{c}") for c, _, _ in sen.GASES],
                       (F.coalesce("mold_risk_score", F.lit(0.0)) / 100.0 * 6.0).alias("seed_m"),
                       F.lit(0).alias("seed_minutes"))


# The ingest job's table: readings, where each window starts, its state, and the run that wrote it.
INGEST_SCHEMA = T.StructType(
    logs.READING_LOG_SCHEMA.fields + [T.StructField("window_start", T.TimestampNTZType()), *STATE,
                                      T.StructField("run", T.LongType())])
SAMPLE_SCHEMA = ddl_schema(
    "line_id long, site_id long, ingest_ts timestamp_ntz, ts timestamp_ntz, "
    + ", ".join(f"{c} double" for c in sl.MEASURES) + ", junk array<string>, error array<string>")


def ingested_readings(spark: SparkSession, reading_log: str) -> DataFrame | None:
    """The readings that ``sensor_ingest`` has stored: of each window, what the newest run wrote."""
    rows = logs.read_table(spark, reading_log, INGEST_SCHEMA)
    if rows is None:
        return None
    newest = rows.groupBy("date", "site_id", "window_start").agg(
        F.max_by(F.struct(*[c for c in rows.columns if c not in ("date", "site_id", "window_start")]), "run").alias("row"))
    return newest.select("date", "site_id", "window_start", "row.*")


def sensor_ingest(spark: SparkSession, lines: DataFrame, reading_log: str,
                  p: SensorParams = SensorParams(), quarantine: str | None = None) -> DataFrame:
    """Add sensor lines to a reading log and return the log's content.

    ``lines`` may hold any lines, also ones that are late, dated in the future or known from an
    earlier run.  Whatever the order and the number of runs, the log ends up as if all lines had
    come in one: each site is recomputed from the earliest window that a new line falls into,
    starting from the state stored with the window before.  Samples are kept beside the log for
    that.  Nothing is overwritten: a recomputed window is a new row with a higher run number.
    With ``quarantine``, lines that cannot be parsed are added to the table there.
    """
    if quarantine:
        quarantine_lines(spark, lines, quarantine)
    # Folders starting with "_" are invisible to readers of the log itself.
    store = f"{reading_log.rstrip('/')}/_samples"
    new = sl.parse_sensor_lines(lines, tz=p.tz)
    seen = logs.read_table(spark, store, SAMPLE_SCHEMA)
    if seen is not None:
        new = new.join(seen.select("site_id", "line_id"), ["site_id", "line_id"], "left_anti")
    new = stage(new, "new-samples")
    touched = new.groupBy("site_id").agg(F.min(window_start(F.col("ts"), p.window_seconds)).alias("restart"))
    since, = touched.agg(F.to_date(F.min("restart"))).first()
    stored = ingested_readings(spark, reading_log)
    if since is None and stored is not None:
        return stored.select(*logs.READING_LOG_SCHEMA.names, "date")
    samples, seeds, run = new, None, 1
    if seen is not None and stored is not None:
        again = seen.filter(F.col("date") >= F.lit(since)).drop("date").join(touched, "site_id")
        samples = stage(new.unionByName(again.filter(F.col("ts") >= F.col("restart")).drop("restart")), "samples")
        before = stored.join(touched, "site_id").filter(F.col("window_start") < F.col("restart"))
        gases = [c for c, _, _ in sen.GASES]
        seeds = _latest(before, "site_id", ["window_start"], [*gases, *[f.name for f in STATE]]).select(
            "site_id", *[F.col(c).alias(f"seed_{c}") for c in [*gases, "m", "minutes"]],
            F.col("last_feeder_cm").alias("ultrasonic1_cm"), F.col("last_drinker_cm").alias("ultrasonic2_cm"))
        run = 1 + logs.read_table(spark, reading_log, INGEST_SCHEMA).agg(F.max("run")).first()[0]
    rows = readings_from_parsed(samples, p, chain_seeds=seeds, distance_seeds=seeds)
    logs.append_log(rows.withColumn("run", F.lit(run)), reading_log, INGEST_SCHEMA, logs.READING_LOG_ALL_DEFAULTS)
    # Last, so that a run that fails before leaves its lines new.
    logs.append_log(new, store, SAMPLE_SCHEMA)
    return ingested_readings(spark, reading_log).select(*logs.READING_LOG_SCHEMA.names, "date")


def missing_readings(readings: DataFrame, stored: DataFrame, seconds: int = 300) -> DataFrame:
    """The readings without a stored one of their site less than ``seconds`` before or after.

    Times are joined by time slots of that length.  Of a slot only the first and last stored time can
    matter to its neighbours, so a site's stored readings shrink to three rows per slot.
    """
    slot = lambda ts, shift=0: window_start(ts, seconds, shift)
    slots = (stored.where("ts IS NOT NULL").groupBy("site_id", slot(F.col("ts")).alias("slot"))
             .agg(F.min("ts").alias("first"), F.max("ts").alias("last")))
    near = F.array(F.struct(F.col("slot"), F.col("first").alias("near")), F.struct(slot(F.col("slot"), -1).alias("slot"), F.col("first").alias("near")),
                   F.struct(slot(F.col("slot"), 1).alias("slot"), F.col("last").alias("near")))
    near = slots.select(F.col("site_id").alias("near_site"), F.inline(near))
    length = F.make_dt_interval(secs=F.lit(seconds))
    # Two times in one slot are always near enough.
    close = (slot(F.col("near")) == F.col("slot")) | ((F.col("near") > F.col("ts") - length) & (F.col("near") < F.col("ts") + length))
    return readings.join(near, (F.col("site_id") == F.col("near_site")) & (slot(F.col("ts")) == F.col("slot")) & close, "left_anti")


def backfill_readings(spark: SparkSession, lines: DataFrame, reading_log: str, p: SensorParams = SensorParams()) -> DataFrame:
    """Rebuild readings that never reached the log from the raw sensor lines, and append them.

    All lines take part in carrying distances and gases forward; only windows without a stored
    reading nearby are added, under new ids.  Stored rows stay as they are, and a second run
    adds nothing.  Returns the added readings.
    """
    readings = readings_from_parsed(sl.parse_sensor_lines(lines, tz=p.tz), p)
    stored = logs.read_table(spark, reading_log, logs.READING_LOG_SCHEMA)
    last = 0
    if stored is not None:
        readings = missing_readings(readings, stored)
        last = stored.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    # Ids are given out once and stored, so that a lost task cannot change them.
    rebuilt = stage(readings.drop("id"), "rebuilt")
    added = stage(rebuilt.withColumn("id", F.monotonically_increasing_id() + last + 1), "backfill")
    discard(rebuilt)
    logs.append_log(added, reading_log, logs.READING_LOG_SCHEMA, logs.READING_LOG_ALL_DEFAULTS)
    return added


QUARANTINE_SCHEMA = ddl_schema("line_id long, site_id long, ingest_ts timestamp_ntz, value string, "
                               "reason string, missing array<string>")


def quarantine_lines(spark: SparkSession, lines: DataFrame, location: str) -> DataFrame:
    """Add the lines that the parser rejects to the table at ``location``, each once; returns the table."""
    rejected = sl.sensor_line_quarantine(lines)
    known = logs.read_table(spark, location, QUARANTINE_SCHEMA, dated=False)
    if known is not None:
        rejected = stage(rejected.join(known.select("site_id", "line_id"), ["site_id", "line_id"], "left_anti"), "rejected")
    rejected.select(*QUARANTINE_SCHEMA.names).write.mode("append").parquet(location)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(location)


# --- Risk snapshots -----------------------------------------------------------------

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("site_id", T.LongType()), T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("reading_id", T.LongType()),
    T.StructField("heat_risk_score", T.DoubleType()), T.StructField("heat_risk_level", T.StringType()),
    T.StructField("thi_current", T.DoubleType()), T.StructField("high_thi_streak_minutes", T.IntegerType()),
    T.StructField("mold_risk_score", T.DoubleType()), T.StructField("mold_risk_level", T.StringType()),
    T.StructField("mold_favourable_for_growth", T.BooleanType()), T.StructField("mold_index_m", T.DoubleType()),
    T.StructField("mold_consecutive_unfavourable_minutes", T.IntegerType()),
    T.StructField("mold_dmdt_per_24h", T.DoubleType()), T.StructField("mold_rhcrit", T.DoubleType()),
    T.StructField("mold_mmax", T.DoubleType()), T.StructField("contributing_factors", T.StringType()),
    T.StructField("fan_rate_m3h", T.DoubleType()), T.StructField("prev_rate_m3h", T.DoubleType()),
    T.StructField("decision_reason", T.StringType()), T.StructField("scenario_name", T.StringType()),
    T.StructField("cycle_index", T.IntegerType()),
])


def snapshot_seeds(stored: DataFrame) -> DataFrame:
    """Per-site state from the newest snapshot: a NULL in either mold field zeroes both."""
    last = _latest(stored, "site_id", ["created_at"],
                   ["created_at", "mold_index_m", "mold_consecutive_unfavourable_minutes", "fan_rate_m3h"])
    mold_ok = F.col("mold_index_m").isNotNull() & F.col("mold_consecutive_unfavourable_minutes").isNotNull()
    return last.select(
        "site_id", "created_at",
        F.when(mold_ok, F.col("mold_index_m")).otherwise(F.lit(0.0)).alias("seed_m"),
        F.when(mold_ok, F.col("mold_consecutive_unfavourable_minutes")).otherwise(F.lit(0)).alias("seed_minutes"),
        F.col("fan_rate_m3h").alias("seed_prev_rate"))


def risk_snapshot_cycle(spark: SparkSession, readings: DataFrame, counts: DataFrame,
                        weather_payloads: DataFrame, snapshot_log: str,
                        p: ControlCycleParams = ControlCycleParams()) -> DataFrame:
    """Append snapshots for cycles after the last stored one, seeded from it.

    Returns the snapshot table's content after the write.
    """
    stored = logs.read_table(spark, snapshot_log, SNAPSHOT_SCHEMA)
    seeds = None if stored is None else snapshot_seeds(stored)
    weather = pay.parse_weather(weather_payloads)
    snaps = vent.risk_snapshots(readings, counts, weather, p, seeds=seeds)
    logs.append_log(snaps, snapshot_log, SNAPSHOT_SCHEMA, time_col="created_at")
    return logs.read_table(spark, snapshot_log, SNAPSHOT_SCHEMA)


RATE_SCHEMA = ddl_schema("site_id long, tick timestamp_ntz, reading_id long, prev_rate double, fan_rate double")


def ventilation_only_cycle(spark: SparkSession, readings: DataFrame, counts: DataFrame, weather_payloads: DataFrame,
                           rate_log: str, p: ControlCycleParams = ControlCycleParams()) -> DataFrame:
    """Append fan rates for the ticks after each site's last stored one; returns the log's content."""
    stored = logs.read_table(spark, rate_log, RATE_SCHEMA)
    seeds = None
    if stored is not None:
        seeds = _latest(stored, "site_id", ["tick"], ["tick", "fan_rate"]).select(
            "site_id", F.col("tick").alias("created_at"), F.col("fan_rate").alias("seed_prev_rate"),
            F.lit(None).cast("double").alias("seed_m"), F.lit(None).cast("int").alias("seed_minutes"))
    rates = vent.ventilation_only(readings, counts, pay.parse_weather(weather_payloads), p, seeds)
    logs.append_log(rates, rate_log, RATE_SCHEMA, time_col="tick")
    return logs.read_table(spark, rate_log, RATE_SCHEMA).drop("date")


# --- Counts -------------------------------------------------------------------------

DAMAGED_SCHEMA = ddl_schema("image_id long, site_id long, camera string, ts timestamp_ntz, path string, landed_at timestamp_ntz")


def frame_changes(spark: SparkSession, count_log: str) -> DataFrame:
    """The count log as it stands."""
    return standing_changes(spark, count_log).select("site_id", "ts", F.col("id").alias("frame_id"), "number_of_chickens", "egg_count")


def log_frame_counts(spark: SparkSession, counted: DataFrame, count_log: str) -> DataFrame:
    """Add the counts of frames (``count_detections`` output) to a change-only log; returns it as it stands."""
    rows = cnt.gate_counts(counted).select(
        "site_id", F.lit("").alias("camera"), "ts", F.col("frame_id").alias("id"), F.col("frame_id").cast("string").alias("item"),
        F.col("chickens").alias("number_of_chickens"), F.col("eggs").alias("egg_count"), F.lit(True).alias("counted"))
    log_changes(spark, rows, count_log)
    return frame_changes(spark, count_log)


def count_change_job(spark: SparkSession, frames: DataFrame, boxes: DataFrame, count_log: str) -> DataFrame:
    """Count the birds and eggs of frames and log each change; returns the log as it stands.

    ``frames`` may hold any frames, also late ones and ones known from an earlier run.  Whatever
    the order and the number of runs, the log ends up as if all had come in one.
    """
    return log_frame_counts(spark, cnt.count_detections(cnt.scan_frames(frames), boxes), count_log)


def picture_count_job(spark: SparkSession, images: DataFrame, count_log: str, damaged: str | None = None,
                      detector_factory: Callable[[], PixelDetector] = colour_regions) -> DataFrame:
    """Count hens and eggs in the pictures themselves and log each change per camera; returns the log as it stands.

    ``images`` are landed picture files, in any order and also ones known from an earlier run.  A
    file that lands again replaces its earlier copy.  With ``damaged``, pictures that cannot be read are
    added to the table there, each once.
    """
    pictures = named_pictures(images).select("image_id", "site_id", "camera", "ts", "path", "landed_at", "content")
    found = stage(detect_in_pictures(not_logged(spark, pictures, count_log, "image_id"), detector_factory), "pictures")
    if damaged:
        bad = found.where("boxes IS NULL").select(*DAMAGED_SCHEMA.names)
        listed = logs.read_table(spark, damaged, DAMAGED_SCHEMA, dated=False)
        if listed is not None:
            bad = stage(bad.join(listed.select("image_id"), "image_id", "left_anti"), "damaged")
        bad.write.mode("append").parquet(damaged)
    number = lambda label: F.size(F.filter("boxes", lambda box: box["label"] == label))
    counts = found.select(
        "site_id", "camera", "ts", F.col("image_id").alias("id"), F.col("path").alias("item"), "landed_at",
        number("chicken").alias("number_of_chickens"), number("egg").alias("egg_count"))
    log_changes(spark, counts.withColumn("counted", F.coalesce(
        F.hour("ts").between(7, 18) & (F.col("number_of_chickens") > 0), F.lit(False))), count_log)
    discard(found)
    return standing_changes(spark, count_log).withColumnRenamed("id", "image_id")


# --- Crowding -----------------------------------------------------------------------

def crowding_job(frames: DataFrame, boxes: DataFrame, cv_counts: DataFrame, report_dir: str | None = None,
                 p: CrowdingParams = CrowdingParams()) -> DataFrame:
    """Heatmap -> zones, used area, densities, verdict and a text report per site and period.

    Reports are written as text files under ``report_dir`` (one folder per
    site and period) when it is given.
    """
    scanned = cnt.scan_frames(frames)
    # Heat cells and grid sizes are small (bounded by the frame size per site and
    # period) and feed five reports; stage them once instead of rescanning frames
    # and boxes for each.
    heat = stage(crowd.occupancy_heatmap(scanned, boxes, p), "heat-cells")
    grid = stage(crowd.heatmap_grid(scanned, p), "heat-grid")
    zones = crowd.zone_occupancy(heat, grid, p)
    extremes = crowd.extreme_zones(zones)
    area = crowd.effective_area(heat, grid, p)
    verdicts = crowd.crowding_assessment(area, cnt.mean_flock_size(cv_counts, p), p)
    reports = crowd.crowding_report(zones, extremes, area, verdicts, grid, p)
    if report_dir:
        # Reports are small but each is a file of its own, so they are dealt by number, not gathered by size.
        tasks = 4 * reports.sparkSession.sparkContext.defaultParallelism
        reports.select("site_id", "period", "report").repartition(tasks, "site_id", "period").write.mode("overwrite") \
            .partitionBy("site_id", "period").text(report_dir)
    return (area.join(extremes, ["site_id", "period"], "left")
            .join(verdicts.drop("effective_area_m2"), ["site_id", "period"], "left")
            .join(reports.drop("verdict"), ["site_id", "period"], "left"))


# --- Devices ------------------------------------------------------------------------

def device_command_job(patches: DataFrame, switches: DataFrame, sun_payloads: DataFrame) -> DataFrame:
    """Control patches, switch readings and sun times to commands (with outcomes) and light flags."""
    schedule = dev.attach_sun_schedule(pay.sun_days(sun_payloads))
    # The per-tick targets feed the commands, their outcomes and the light flags;
    # stage them once rather than fold the patch and switch logs three times.
    targets = stage(dev.device_targets(dev.control_ticks(patches, switches), schedule), "device-targets")
    commands = dev.device_commands(targets)
    outcomes = dev.move_outcomes(commands, switches)
    key = ["site_id", "ts", "device", "value"]
    # Outcomes belong to move commands only, not to target write-backs at the same tick.
    done = (outcomes.groupBy(*key).agg(F.first("outcome").alias("outcome"), F.first("done_at").alias("done_at"))
            .withColumn("kind", F.lit("move")))
    key = [*key, "kind"]
    tick = ["site_id", "ts", "trigger", "patch_id"]
    lights = targets.select(*[F.col(c).alias(f"__l_{c}") for c in tick], "light_on").dropDuplicates(
        [f"__l_{c}" for c in tick])
    # Switch ticks have no patch id: match it null-safely.
    on = [F.col(c).eqNullSafe(F.col(f"__l_{c}")) if c == "patch_id" else F.col(c) == F.col(f"__l_{c}")
          for c in tick]
    return (commands.join(done, key, "left").join(lights, on, "left")
            .drop(*[f"__l_{c}" for c in tick]))


# --- State recovery -----------------------------------------------------------------

def recover_state(readings: DataFrame, cv_counts: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Per-site seeds so an incremental run resumes where the last one stopped.

    From the newest stored reading: the station's mold index (score / 100 * 6) and the last gas
    values; from the newest count: the last (chickens, eggs) pair; from the newest snapshot: the
    control cycle's mold state and fan rate.  A site without snapshots starts cold.
    """
    station = chain_seeds_from_log(readings.filter(F.col("ts").isNotNull())).select(
        "site_id", F.col("ts").alias("reading_ts"), F.col("seed_m").alias("station_m"),
        *[F.col(f"seed_{c}").alias(c) for c, _, _ in sen.GASES])
    pair = _latest(cv_counts.filter(F.col("ts").isNotNull()), "site_id", ["ts", "id"],
                   ["ts", "number_of_chickens", "egg_count"]).select(
        "site_id", F.col("ts").alias("count_ts"), F.col("number_of_chickens").alias("last_chickens"),
        F.col("egg_count").alias("last_eggs"))
    return (station.join(pair, "site_id", "full").join(snapshot_seeds(snapshots), "site_id", "left").select(
        "site_id", "reading_ts", "station_m", *[c for c, _, _ in sen.GASES], "count_ts", "last_chickens", "last_eggs",
        F.coalesce("seed_m", F.lit(0.0)).alias("mold_m"), F.coalesce("seed_minutes", F.lit(0)).alias("mold_minutes"),
        F.coalesce("seed_prev_rate", F.lit(0.0)).alias("fan_prev_rate"),
        F.col("seed_prev_rate").isNotNull().alias("fan_initialised")))
