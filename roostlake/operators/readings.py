"""Operators over the stored five-minute reading log.

Row-wise work is Column expressions.  Anything that looks at a site's
previous rows (gaps, refills, episodes, ticks), except the short look-back of streaks, goes through the
day-chunked scans of ``roostlake.functions.scans`` so a busy site is spread
over many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostlake.functions import climate
from roostlake.functions.numeric import clamp, is_finite, round_exact
from roostlake.functions.scans import carry_last, previous_row
from roostlake.operators.temporal import asof_join
from roostlake.params import HeatParams

ORDER = ["ts", "id"]


def _day(df: DataFrame) -> DataFrame:
    return df.withColumn("__chunk", F.to_date("ts"))


def read_log(readings: DataFrame) -> DataFrame:
    """Typed, projected scan of the reading log, rows without a time skipped."""
    return readings.filter(F.col("ts").isNotNull()).select(
        "id", "site_id", "ts", "temperature_c", "humidity_pct", "h2s_ppm", "co2_ppm", "nh3_ppm", "error")


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Readings that were stored again under a new id count once, as the copy with the smallest id."""
    values = [c for c in readings.columns if c != "id"]
    return readings.groupBy(*values).agg(F.min("id").alias("id")).select(readings.columns)


def valid_environment(readings: DataFrame) -> DataFrame:
    """Rows usable for risk work: a time and finite temperature and humidity."""
    return readings.filter(F.col("ts").isNotNull() & is_finite(F.col("temperature_c"))
                           & is_finite(F.col("humidity_pct")))


def classify_environment(readings: DataFrame) -> DataFrame:
    return readings.select(
        "id",
        climate.temperature_status(F.col("temperature_c")).alias("temperature_status"),
        climate.humidity_status(F.col("humidity_pct")).alias("humidity_status"),
        climate.h2s_level(F.col("h2s_ppm")).alias("h2s_level"),
        climate.co2_level(F.col("co2_ppm")).alias("co2_level"),
        climate.nh3_level(F.col("nh3_ppm")).alias("nh3_level"))


def with_heat_indices(valid: DataFrame) -> DataFrame:
    """Adds wet_bulb, thi_raw (unrounded), thi, hsi and heat_stress_status."""
    t, rh = F.col("temperature_c"), F.col("humidity_pct")
    out = valid.withColumns({
        "wet_bulb": climate.wet_bulb(t, clamp(rh, 1.0, 99.0)),
        "thi_raw": climate.thi(t, rh),
        "__hsi": climate.heat_stress_index(t, rh),
    })
    return out.withColumns({
        "thi": round_exact(F.col("thi_raw"), 2),
        "hsi": round_exact(F.col("__hsi"), 2),
        "heat_stress_status": climate.heat_stress_status(F.col("__hsi")),
    }).drop("__hsi")


def heat_indices(valid: DataFrame) -> DataFrame:
    return with_heat_indices(valid).select("id", "wet_bulb", "thi", "hsi", "heat_stress_status")


def with_thi_streak(indexed: DataFrame, threshold: float = 24.0, interval: int = 10,
                    lookback: int = 12) -> DataFrame:
    """Adds streak_min: consecutive rows (ending here) with THI >= threshold, capped, times interval.

    Rows without a THI neither count nor break a streak, but take up a row of the look-back.  A
    site logs one row every few minutes, so its window grows with the time span only.
    """
    recent = Window.partitionBy("site_id").orderBy(*ORDER).rowsBetween(1 - lookback, 0)
    df = indexed.withColumn("__hot", F.reverse(F.collect_list(F.col("thi_raw") >= threshold).over(recent)))
    cool = F.array_position("__hot", False)
    run = F.when(cool > 0, cool - 1).otherwise(F.size("__hot"))
    return df.withColumn("streak_min", (run * interval).cast("int")).drop("__hot")


def thi_streak(valid: DataFrame, p: HeatParams = HeatParams()) -> DataFrame:
    streaks = with_thi_streak(with_heat_indices(valid), p.thi_threshold, p.interval_minutes, p.lookback)
    return streaks.select("id", "site_id", "ts", "streak_min")


def with_heat_risk(streaks: DataFrame, p: HeatParams = HeatParams(),
                   drop_out_of_range: bool = True, streak_threshold: float | None = None) -> DataFrame:
    """Adds score, level and heat_factors.

    Rows with humidity outside [0, 100] are dropped, or kept with NULL risk
    columns when ``drop_out_of_range`` is false.  ``streak_threshold`` is the
    THI the streak was counted at, quoted in the sustained-exposure factor.
    """
    quoted = p.thi_threshold if streak_threshold is None else streak_threshold
    x, streak = F.col("thi_raw"), F.col("streak_min")
    in_range = (F.col("humidity_pct") >= 0) & (F.col("humidity_pct") <= 100)
    df = streaks.filter(in_range) if drop_out_of_range else streaks
    bonus = climate.streak_bonus(x, streak, p)
    s = clamp(climate.thi_base_score(x) + bonus, 0.0, 1.0)
    bonus_text = F.concat(
        F.lit(f"Sustained THI exposure: THI >= {quoted:.1f} for "), streak.cast("string"),
        F.lit(" minutes (+"), F.call_function("format_number", bonus, F.lit("0.00")), F.lit(" score)"))
    cols = {
        "score": round_exact(s * 100.0, 1),
        "level": climate.heat_level(s),
        "heat_factors": F.array_compact(F.array(climate.thi_band_factor(x),
                                                F.when(bonus > 0, bonus_text))),
    }
    if not drop_out_of_range:
        cols = {k: F.when(in_range & x.isNotNull(), v) for k, v in cols.items()}
    return df.withColumns(cols)


def scored_readings(valid: DataFrame, p: HeatParams = HeatParams()) -> DataFrame:
    """Readings with all their columns and those of the heat indices, the streak and the risk."""
    return with_heat_risk(with_thi_streak(with_heat_indices(valid), p.thi_threshold, p.interval_minutes, p.lookback), p)


def heat_risk(valid: DataFrame, p: HeatParams = HeatParams()) -> DataFrame:
    return scored_readings(valid, p).select("id", "site_id", "ts", "thi", "streak_min", "score", "level")


def heat_alert_episodes(risk: DataFrame) -> DataFrame:
    """Maximal runs of HIGH heat-risk rows per site (time gaps do not break a run)."""
    high = F.col("level").startswith("HIGH")
    df = carry_last(_day(risk), ["site_id"], "__chunk", ORDER,
                    {"__anchor": F.when(~high, F.struct("ts", "id"))})
    return (df.filter(high).groupBy("site_id", "__anchor")
            .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"),
                 F.count(F.lit(1)).alias("rows"), F.max("thi").alias("peak_thi"),
                 F.max("score").alias("peak_score"))
            .drop("__anchor"))


def daily_heat_exposure(risk: DataFrame) -> DataFrame:
    """Per site and day: scored readings, how many were MEDIUM or HIGH, and the day's peaks.

    ``risk`` is ``heat_risk`` output.  A dashboard view of how long the flock
    was exposed to heat stress each day; partial aggregation keeps the
    shuffle at one row per site, day and task.
    """
    level = F.col("level")
    return (risk.groupBy("site_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(level.startswith("MEDIUM")).alias("medium_readings"),
                 F.count_if(level.startswith("HIGH")).alias("high_readings"),
                 F.max("thi").alias("max_thi"), F.max("score").alias("max_score"),
                 F.max("streak_min").alias("max_streak_min"))
            .withColumn("high_share", F.col("high_readings") / F.col("readings")))


def controller_inputs(valid: DataFrame) -> DataFrame:
    """Readings shaped for the fan controller: RH as a fraction, missing H2S as 0."""
    return valid.select("id", "site_id", "ts", F.col("temperature_c").alias("t_in"),
                        (F.col("humidity_pct") / 100.0).alias("rh"),
                        F.coalesce(F.col("h2s_ppm"), F.lit(0.0)).alias("h2s"),
                        F.col("co2_ppm").alias("co2"))


def daily_site_conditions(valid: DataFrame) -> DataFrame:
    return (valid.groupBy("site_id", F.to_date("ts").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.min("temperature_c").alias("min_t"), F.avg("temperature_c").alias("avg_t"),
                 F.max("temperature_c").alias("max_t"),
                 F.min("humidity_pct").alias("min_rh"), F.avg("humidity_pct").alias("avg_rh"),
                 F.max("humidity_pct").alias("max_rh"), F.max("co2_ppm").alias("max_co2")))


def reading_gaps(readings: DataFrame, gap_seconds: int = 900) -> DataFrame:
    """Outages: consecutive readings of a site further apart than ``gap_seconds``."""
    df = previous_row(_day(readings.filter(F.col("ts").isNotNull())), ["site_id"], "__chunk",
                      ORDER, "__prev", ["ts"])
    gap = (F.unix_micros(F.col("ts").cast("timestamp"))
           - F.unix_micros(F.col("__prev.ts").cast("timestamp"))) / F.lit(1e6)
    return (df.withColumn("gap_s", gap).filter(F.col("gap_s") > gap_seconds)
            .select("site_id", F.col("__prev.ts").alias("gap_start"), F.col("ts").alias("gap_end"), "gap_s"))


def feeder_refills(readings: DataFrame, jump: float = 30.0) -> DataFrame:
    """Rows whose feeder level exceeds the previous reading's by more than ``jump`` points."""
    base = readings.filter(F.col("ts").isNotNull() & F.col("feeder_pct").isNotNull())
    df = previous_row(_day(base), ["site_id"], "__chunk", ORDER, "__prev", ["feeder_pct"])
    return (df.filter(F.col("feeder_pct") - F.col("__prev.feeder_pct") > jump)
            .select("site_id", "id", "ts", F.col("__prev.feeder_pct").alias("before"),
                    F.col("feeder_pct").alias("after")))


def recent_readings(readings: DataFrame, n: int = 12, valid_only: bool = False) -> DataFrame:
    """The newest ``n`` readings of each site, ranked 1..n (newest first).

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle, so only n rows per site and task cross the network.
    """
    base = valid_environment(readings) if valid_only else readings.filter(F.col("ts").isNotNull())
    w = Window.partitionBy("site_id").orderBy(F.col("ts").desc(), F.col("id").desc())
    return (base.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("site_id", F.col("rank").cast("int"), "id", "ts", "temperature_c", "humidity_pct"))


def latest_per_site(readings: DataFrame, counts: DataFrame) -> DataFrame:
    """The newest reading and the newest count of every site (partial aggregation, no sort)."""
    r = (readings.filter(F.col("ts").isNotNull()).groupBy("site_id")
         .agg(F.max_by(F.struct("id", "ts", "temperature_c", "humidity_pct"),
                       F.struct("ts", "id")).alias("r")))
    c = (counts.filter(F.col("ts").isNotNull()).groupBy("site_id")
         .agg(F.max_by(F.struct("id", "ts", "number_of_chickens", "egg_count"),
                       F.struct("ts", "id")).alias("c")))
    return r.join(c, "site_id", "full").select(
        "site_id", F.col("r.id").alias("reading_id"), F.col("r.ts").alias("reading_ts"),
        F.col("r.temperature_c").alias("temperature_c"), F.col("r.humidity_pct").alias("humidity_pct"),
        F.col("c.id").alias("count_id"), F.col("c.ts").alias("count_ts"),
        F.col("c.number_of_chickens").alias("number_of_chickens"), F.col("c.egg_count").alias("egg_count"))


# --- Look-ups at reading time -------------------------------------------------------

def attach_bird_count(valid: DataFrame, counts: DataFrame) -> DataFrame:
    """Birds at each reading: the newest count at or before it (ties: largest id), else 0."""
    right = counts.filter(F.col("ts").isNotNull()).select(
        "site_id", F.col("ts").alias("count_ts"), F.col("id").alias("count_id"), "number_of_chickens")
    out = asof_join(valid, right, "site_id", "ts", "count_ts", ["count_id", "number_of_chickens"],
                    right_order=["count_id"], name="__c")
    return out.withColumn("n_birds", F.coalesce(F.col("__c.number_of_chickens"), F.lit(0)).cast("int")) \
        .drop("__c")


def attach_weather(valid: DataFrame, weather: DataFrame, tolerance_seconds: int = 3600,
                   fallback_t: float = 10.0, fallback_rh: float = 0.65) -> DataFrame:
    """Outdoor conditions from the newest fetch within ``tolerance_seconds`` before each reading.

    ``weather`` is ``parse_weather`` output.  Ties on fetch time take the larger
    t_amb, then rh_amb.  With no fetch in range the fixed fallback applies.
    """
    right = weather.select("site_id", "fetched_at", "t_amb", "rh_amb")
    out = asof_join(valid, right, "site_id", "ts", "fetched_at", ["t_amb", "rh_amb"],
                    right_order=["t_amb", "rh_amb"], name="__w")
    age = (F.unix_micros(F.col("ts").cast("timestamp"))
           - F.unix_micros(F.col("__w.fetched_at").cast("timestamp"))) / F.lit(1e6)
    fresh = F.col("__w").isNotNull() & (age <= tolerance_seconds)
    return out.withColumns({
        "t_amb": F.when(fresh, F.col("__w.t_amb")).otherwise(F.lit(fallback_t)),
        "rh_amb": F.when(fresh, F.col("__w.rh_amb")).otherwise(F.lit(fallback_rh)),
    }).drop("__w")


def control_ticks(valid: DataFrame, every_seconds: int = 600) -> DataFrame:
    """Epoch-aligned ticks per site from its first valid reading to its last.

    Ticks are generated per site and day, so no single row expands a long history.
    """
    span = valid.groupBy("site_id").agg(F.min("ts").alias("__lo"), F.max("ts").alias("__hi"))
    lo_s = F.unix_micros(F.col("__lo").cast("timestamp")) / F.lit(1000000)
    first_tick = F.timestamp_seconds(F.ceil(lo_s / every_seconds) * every_seconds).cast("timestamp_ntz")
    span = span.withColumn("__first", first_tick).filter(F.col("__first") <= F.col("__hi"))
    days = span.withColumn("__day", F.explode(F.sequence(F.to_date("__first"), F.to_date("__hi"))))
    day_start = F.greatest(F.col("__first"), F.col("__day").cast("timestamp_ntz"))
    # First aligned tick of the day at or after day_start.
    ds = F.unix_micros(day_start.cast("timestamp")) / F.lit(1000000)
    start = F.timestamp_seconds(F.ceil(ds / every_seconds) * every_seconds).cast("timestamp_ntz")
    day_end = F.least(F.col("__hi"), F.date_add("__day", 1).cast("timestamp_ntz")
                      - F.expr("INTERVAL 1 MICROSECOND"))
    days = days.withColumns({"__s": start, "__e": day_end}).filter(F.col("__s") <= F.col("__e"))
    step = F.make_dt_interval(secs=F.lit(every_seconds))
    return days.select("site_id", F.explode(F.sequence("__s", "__e", step)).alias("tick"))


def readings_at_ticks(valid: DataFrame, every_seconds: int = 600) -> DataFrame:
    """The newest valid reading at or before each control tick (ties: largest id)."""
    ticks = control_ticks(valid, every_seconds)
    right = valid.select("site_id", F.col("ts").alias("reading_ts"), F.col("id").alias("reading_id"),
                         "temperature_c", "humidity_pct")
    out = asof_join(ticks, right, "site_id", "tick", "reading_ts",
                    ["reading_id", "temperature_c", "humidity_pct"], right_order=["reading_id"], name="__r")
    return out.select("site_id", "tick", F.col("__r.reading_id").alias("reading_id"),
                      F.col("__r.reading_ts").alias("reading_ts"),
                      F.col("__r.temperature_c").alias("temperature_c"),
                      F.col("__r.humidity_pct").alias("humidity_pct"))


def daily_house_report(readings: DataFrame, counts: DataFrame, weather: DataFrame) -> DataFrame:
    """One line per house and day: climate, heat alerts, flock, laying, refills and outdoor temperature.

    ``weather`` is ``parse_weather`` output.  Each source is reduced to one row per house and day
    before they meet.  A day appears if any source has a row for it.
    """
    day = lambda time: F.to_date(time).alias("day")
    valid = valid_environment(readings)
    parts = [
        readings.filter("ts IS NOT NULL").select("site_id", day("ts")).distinct(),
        daily_site_conditions(valid).select("site_id", "day", "avg_t", "max_t", "avg_rh", "max_co2"),
        heat_risk(valid).groupBy("site_id", day("ts")).agg(F.count_if(F.col("level").startswith("HIGH")).alias("high_heat")),
        counts.filter("ts IS NOT NULL").groupBy("site_id", day("ts")).agg(
            F.avg("number_of_chickens").alias("flock"), F.max("egg_count").alias("max_eggs")),
        feeder_refills(readings).groupBy("site_id", day("ts")).agg(F.count("*").alias("refills")),
        weather.filter("fetched_at IS NOT NULL").groupBy("site_id", day("fetched_at")).agg(
            F.avg(F.when(~F.col("fallback"), F.col("t_amb"))).alias("outdoor_t")),
    ]
    joined = reduce(lambda a, b: a.join(b, ["site_id", "day"], "full"), parts)
    return joined.fillna(0, ["high_heat", "refills"]).select(
        "site_id", "day", "avg_t", "max_t", "avg_rh", "max_co2", "high_heat", "flock", "max_eggs",
        F.try_divide("max_eggs", "flock").alias("eggs_per_hen"), "refills", "outdoor_t")
