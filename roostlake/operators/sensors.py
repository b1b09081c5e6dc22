"""Sample repair, five-minute windowing and window-level classification.

The order follows the station: parse -> twin fill -> coerce -> distance
forward fill -> window means -> gas fallbacks -> round -> classify.  Every
step is a Column expression over the whole table except the gas fallback
chain (a per-site ordered scan over window aggregates).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostlake.functions import climate
from roostlake.functions import numeric
from roostlake.functions.numeric import round_exact, window_start
from roostlake.functions.recurrence import scan_in_order
from roostlake.functions.scans import carry_last
from roostlake.params import SensorParams

TWINS = [
    ("temperature1_c", "temperature2_c", "dht1", "dht2"),
    ("humidity1_pct", "humidity2_pct", "humidity1", "humidity2"),
]
GASES = [
    # (column, tag, rounding digits)
    ("h2s_ppm", "h2s", 3),
    ("co2_ppm", "co2", 1),
    ("nh3_ppm", "nh3", 3),
]


def was_null(key: str) -> Column:
    """The measurement was JSON null (as opposed to junk, which is also NULL after parsing)."""
    return F.col(key).isNull() & ~F.array_contains(F.col("junk"), F.lit(key))


def _empty_tags() -> Column:
    return F.array().cast("array<string>")


# --- Row-level repair ---------------------------------------------------------------

def with_twin_fill(parsed: DataFrame) -> DataFrame:
    """Fill a JSON-null temperature or humidity from its twin; add ``twin_tags``.

    Junk values are neither filled, used to fill, nor tagged.  Keeps all input
    columns (measurements replaced).
    """
    tags = []
    fills = {}
    for a, b, tag_a, tag_b in TWINS:
        fills[a] = F.when(was_null(a), F.col(b)).otherwise(F.col(a))
        fills[b] = F.when(was_null(b), F.col(a)).otherwise(F.col(b))
        tags += [F.when(was_null(a), F.lit(tag_a)), F.when(was_null(b), F.lit(tag_b))]
    return parsed.withColumns({**fills, "twin_tags": F.array_compact(F.array(*tags))})


def cross_fill_pairs(parsed: DataFrame) -> DataFrame:
    """Twin-filled temperature and humidity with ``tags`` = error + new twin tags."""
    filled = with_twin_fill(parsed)
    return filled.select("line_id", "temperature1_c", "temperature2_c", "humidity1_pct",
                         "humidity2_pct", F.concat("error", "twin_tags").alias("tags"))


def with_coerced(filled: DataFrame, p: SensorParams = SensorParams()) -> DataFrame:
    """Temperatures and humidities still NULL (including junk) take the fixed defaults."""
    return filled.withColumns({
        "temperature1_c": F.coalesce("temperature1_c", F.lit(p.temperature_default)),
        "temperature2_c": F.coalesce("temperature2_c", F.lit(p.temperature_default)),
        "humidity1_pct": F.coalesce("humidity1_pct", F.lit(p.humidity_default)),
        "humidity2_pct": F.coalesce("humidity2_pct", F.lit(p.humidity_default)),
    })


def coerce_measurements(parsed: DataFrame, p: SensorParams = SensorParams()) -> DataFrame:
    return with_coerced(with_twin_fill(parsed), p).select(
        "line_id", "temperature1_c", "temperature2_c", "humidity1_pct", "humidity2_pct")


def distance_fault_tags() -> Column:
    return F.array_compact(F.array(F.when(F.col("ultrasonic1_cm").isNull(), F.lit("ultrasonic1")),
                                   F.when(F.col("ultrasonic2_cm").isNull(), F.lit("ultrasonic2"))))


def with_known_distances(parsed: DataFrame) -> DataFrame:
    """Samples without a junk distance; a distance that was NULL stays so."""
    return parsed.filter(~F.arrays_overlap("junk", F.array(F.lit("ultrasonic1_cm"), F.lit("ultrasonic2_cm"))))


def forward_fill_distances(parsed: DataFrame, p: SensorParams = SensorParams()) -> DataFrame:
    """Every sample with the last distances of its site carried forward, and the fault tags of those that were missing.

    A NULL distance takes the nearest earlier value of the same field at the site (samples ordered
    by ts, line_id), else ``distance_default_cm``.  The carry is chunked by hour, so a busy site
    spreads over many tasks.
    """
    kept = with_known_distances(parsed).withColumn("__chunk", F.date_trunc("hour", "ts"))
    carried = carry_last(kept, ["site_id"], "__chunk", ["ts", "line_id"], {
        "__u1": F.col("ultrasonic1_cm"), "__u2": F.col("ultrasonic2_cm")})
    return carried.select(
        "line_id", "site_id", "ts",
        F.coalesce("__u1", F.lit(p.distance_default_cm)).alias("ultrasonic1_cm"),
        F.coalesce("__u2", F.lit(p.distance_default_cm)).alias("ultrasonic2_cm"), distance_fault_tags().alias("tags"))


def gas_tags() -> Column:
    return F.array_compact(F.array(*[F.when(was_null(c), F.lit(tag)) for c, tag, _ in GASES]))


def repaired_samples(parsed: DataFrame, p: SensorParams = SensorParams()) -> DataFrame:
    """Samples ready for windowing: twin fill, defaults and all fault tags.

    ``tags`` is the error array, then twin, distance and gas tags.  Gas values
    stay NULL where the sample was JSON null (``<gas>_null`` is true); junk gas
    values take their fixed junk value.  Missing distances stay NULL for ``window_aggregates``.
    """
    df = with_coerced(with_twin_fill(with_known_distances(parsed)), p)
    junk_values = {"h2s_ppm": p.h2s_junk, "co2_ppm": p.co2_junk, "nh3_ppm": p.nh3_junk}
    df = df.withColumns({
        **{f"{c}_null": was_null(c) for c, _, _ in GASES},
        "tags": F.concat("error", "twin_tags", distance_fault_tags(), gas_tags()),
    })
    return df.withColumns({c: F.when(F.col(f"{c}_null"), F.lit(None).cast("double"))
                           .otherwise(F.coalesce(F.col(c), F.lit(junk_values[c]))) for c, _, _ in GASES})


# --- Windows ------------------------------------------------------------------------

# Distance field of a sample, and its mean and last value in a window.
DISTANCES = [("ultrasonic1_cm", "feeder_cm", "last_feeder_cm"), ("ultrasonic2_cm", "drinker_cm", "last_drinker_cm")]


def exact_sum(col: str) -> Column:
    return numeric.exact_sum(F.col(col))


def window_aggregates(samples: DataFrame, p: SensorParams = SensorParams(), seeds: DataFrame | None = None) -> DataFrame:
    """One row per site and epoch-aligned window with every sum the later steps need.

    Pooled means follow the station's formula (sum(t1) + sum(t2)) / (2 n) with
    each field's sum exact, so rounding at decimal ties is reproducible.

    A missing distance takes the site's last one.  Within a window that is found among its own
    samples; only the samples before a window's first distance depend on earlier windows.  So their
    number is kept, and the last distance is carried over the few window rows instead of the
    samples.  ``seeds`` (site_id and the DISTANCES fields) are the last distances of an earlier run.
    """
    staged = samples.withColumn("window_start", window_start(F.col("ts"), p.window_seconds))
    so_far = Window.partitionBy("site_id", "window_start").orderBy("ts", "line_id").rowsBetween(Window.unboundedPreceding, 0)
    filled = staged.withColumns({u: F.last(u, ignorenulls=True).over(so_far) for u, _, _ in DISTANCES})
    order = F.struct("ts", "line_id")
    agg = filled.groupBy("site_id", "window_start").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("ts").alias("ts"),
        F.max("line_id").alias("last_line_id"),
        (exact_sum("temperature1_c") + exact_sum("temperature2_c")).alias("t_sum"),
        (exact_sum("humidity1_pct") + exact_sum("humidity2_pct")).alias("h_sum"),
        *[F.coalesce(F.sum(u), F.lit(0.0)).alias(f"__{mean}") for u, mean, _ in DISTANCES],
        *[F.count_if(F.col(u).isNull()).alias(f"__{u}") for u, _, _ in DISTANCES],
        *[F.max_by(u, order).alias(last) for u, _, last in DISTANCES],
        *[F.coalesce(exact_sum(c), F.lit(0.0)).alias(f"{c}_known") for c, _, _ in GASES],
        *[F.count_if(F.col(f"{c}_null")).alias(f"{c}_nulls") for c, _, _ in GASES],
        # Few different lists occur in a window, however many samples it has.
        F.collect_set(F.array_distinct("tags")).alias("__tags"),
    )
    if seeds is not None:
        agg = agg.join(seeds.select("site_id", *[F.col(u).alias(f"__seed_{u}") for u, _, _ in DISTANCES]), "site_id", "left")
    before = Window.partitionBy("site_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
    carried = {u: F.coalesce(F.last(last, ignorenulls=True).over(before), *([F.col(f"__seed_{u}")] if seeds is not None else []),
                             F.lit(p.distance_default_cm)) for u, _, last in DISTANCES}
    agg = agg.withColumns(carried).withColumn("__tags", F.array_compact(F.array_distinct(F.flatten("__tags"))))
    n = F.col("samples")
    return agg.select(
        "site_id", "window_start", "samples", "ts", "last_line_id",
        round_exact(F.col("t_sum") / (2.0 * n), 2).alias("temperature_c"),
        round_exact(F.col("h_sum") / (2.0 * n), 2).alias("humidity_pct"),
        *[((F.col(f"__{mean}") + F.col(f"__{u}") * F.col(u)) / n).alias(mean) for u, mean, _ in DISTANCES],
        *[F.coalesce(last, u).alias(last) for u, _, last in DISTANCES],
        *[f"{c}_known" for c, _, _ in GASES], *[f"{c}_nulls" for c, _, _ in GASES],
        F.when(F.size("__tags") > 0, F.array_join(F.array_sort("__tags"), ",")).alias("faults"))


def window_readings(samples_agg: DataFrame) -> DataFrame:
    return samples_agg.select("site_id", "window_start", "ts", "samples", "temperature_c",
                              "humidity_pct", "feeder_cm", "drinker_cm")


def window_faults(samples_agg: DataFrame) -> DataFrame:
    return samples_agg.select("site_id", "window_start", "faults")


def with_fill_levels(windows: DataFrame) -> DataFrame:
    feeder = round_exact(climate.feeder_pct(F.col("feeder_cm") / 100.0), 2)
    waterer = round_exact(climate.drinker_pct(F.col("drinker_cm") / 100.0), 2)
    return windows.withColumns({"feeder_pct": feeder, "waterer_pct": waterer}).withColumns({
        "feeder_status": climate.fill_label(F.col("feeder_pct")),
        "waterer_status": climate.fill_label(F.col("waterer_pct")),
    })


def fill_levels(windows: DataFrame) -> DataFrame:
    return with_fill_levels(windows).select("site_id", "window_start", "feeder_pct", "feeder_status",
                                            "waterer_pct", "waterer_status")


def window_classify(windows: DataFrame) -> DataFrame:
    out = with_fill_levels(windows).withColumns({
        "temperature_status": climate.temperature_status(F.col("temperature_c")),
        "humidity_status": climate.humidity_status(F.col("humidity_pct")),
    })
    return out.select("site_id", "window_start", "temperature_c", "temperature_status",
                      "humidity_pct", "humidity_status", "feeder_pct", "feeder_status",
                      "waterer_pct", "waterer_status")


# --- Gas fallback chain -------------------------------------------------------------

def next_gases(previous: Sequence[float | None], window, p: SensorParams) -> list[float]:
    """The gas means of a window whose missing samples take the value of the window before.

    Without a window before, or for H2S and CO2 when its value is 0, they take the gas's fixed fallback.  Means are
    rounded like Python's ``round`` (3 decimals for H2S and NH3, 1 for CO2).
    """
    fallbacks = {"h2s_ppm": p.h2s_fallback, "co2_ppm": p.co2_fallback, "nh3_ppm": p.nh3_fallback}
    values = []
    for (gas, _, digits), last in zip(GASES, previous):
        known, nulls = getattr(window, f"{gas}_known"), getattr(window, f"{gas}_nulls")
        if nulls:
            known += nulls * (fallbacks[gas] if last is None or (last == 0 and gas != "nh3_ppm") else last)
        values.append(round(known / window.samples, digits))
    return values


def impute_gases(windows: DataFrame, p: SensorParams = SensorParams()) -> DataFrame:
    """Window gas means with missing samples filled in from window to window, per site.

    A window that misses no sample depends on none before it.  There a new stretch begins, and a
    site's stretches are computed side by side.
    """
    def step(state, row):
        values = next_gases(state, row, p)
        return values, (row.site_id, row.window_start, *values)

    inputs = windows.select("site_id", "window_start", "samples", *[f"{c}_{part}" for c, _, _ in GASES for part in ("known", "nulls")])
    complete = F.when(F.expr(" AND ".join(f"{c}_nulls = 0" for c, _, _ in GASES)), F.unix_micros(F.col("window_start").cast("timestamp")))
    so_far = Window.partitionBy("site_id").orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    stretches = inputs.withColumn("stretch", F.coalesce(F.last(complete, ignorenulls=True).over(so_far), F.lit(-1)))
    return scan_in_order(stretches, ["site_id", "stretch"], ["window_start"], lambda _: [None] * len(GASES), step,
                         "site_id long, window_start timestamp_ntz, h2s_ppm double, co2_ppm double, nh3_ppm double")


# --- Sample-level reports -----------------------------------------------------------

def fault_rates(parsed: DataFrame, p: SensorParams = SensorParams()) -> DataFrame:
    """Share of parsed samples carrying each fault tag, per site and day.

    Tags of a sample are those of ``window_faults`` (error array, twin, distance
    and gas tags).  ``samples`` counts every parsed sample of the site and day;
    samples dropped for a junk distance carry no distance tags.
    """
    junk_distance = F.array_contains("junk", "ultrasonic1_cm") | F.array_contains("junk", "ultrasonic2_cm")
    distance_tags = F.when(junk_distance, _empty_tags()).otherwise(distance_fault_tags())
    df = with_twin_fill(parsed).withColumn("tags", F.concat("error", "twin_tags", distance_tags, gas_tags()))
    df = df.withColumn("day", F.to_date("ts"))
    samples = df.groupBy("site_id", "day").agg(F.count(F.lit(1)).alias("samples"))
    tagged = (df.select("site_id", "day", "line_id", F.explode(F.array_distinct("tags")).alias("tag"))
              .filter(F.col("tag").isNotNull())
              .groupBy("site_id", "day", "tag").agg(F.count(F.lit(1)).alias("tagged")))
    return (tagged.join(samples, ["site_id", "day"])
            .withColumn("rate", F.col("tagged") / F.col("samples"))
            .select("site_id", "day", "tag", "tagged", "samples", "rate"))


def late_line_report(parsed: DataFrame, delay_seconds: int = 600) -> DataFrame:
    """Lines that arrive later than a streaming watermark would accept, per site and day."""
    delay = (F.unix_micros(F.col("ingest_ts").cast("timestamp"))
             - F.unix_micros(F.col("ts").cast("timestamp"))) / F.lit(1e6)
    return (parsed.withColumns({"day": F.to_date("ts"), "__delay": delay})
            .groupBy("site_id", "day")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("__delay") > delay_seconds).alias("late_lines"),
                 F.max("__delay").alias("max_delay_s")))
