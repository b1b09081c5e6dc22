"""Mold growth and decline index (VTT model) over each site's reading history.

The favourable-for-growth flag, critical humidity and growth ceiling are
Column expressions (``mold_conditions``).  The index itself feeds back into
its own growth rate, so it is integrated by an ordered per-site scan
(``roostlake.functions.recurrence.scan_in_order``) that carries only
``(m, minutes)``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostlake.functions import climate
from roostlake.functions.numeric import clamp, round_exact
from roostlake.functions.recurrence import scan_in_order
from roostlake.params import MoldParams


def mold_conditions(valid: DataFrame, p: MoldParams = MoldParams()) -> DataFrame:
    """Critical RH, growth ceiling and favourable flag of each valid reading."""
    rh = clamp(F.col("humidity_pct"), 0.0, 100.0)
    t = F.col("temperature_c")
    out = valid.withColumn("rhcrit", climate.rh_crit(t))
    out = out.withColumns({
        "mmax": climate.mold_mmax(rh, F.col("rhcrit"), p),
        "favourable": rh >= F.col("rhcrit"),
    })
    return out.select("id", "site_id", "ts", "rhcrit", "mmax", "favourable")


def mold_step(m: float, minutes: int, t: float, rh: float, p: MoldParams,
              step_minutes: float | None = None) -> tuple:
    """One step of the index.  Returns (m, minutes, rate_per_day, rhcrit, mmax, favourable)."""
    step = p.step_minutes if step_minutes is None else step_minutes
    a, b, c = p.abc
    rh = min(max(rh, 0.0), 100.0)
    rhcrit = -0.00267 * t ** 3 + 0.160 * t ** 2 - 3.13 * t + 100.0 if t <= 20 else 70.0
    favourable = rh >= rhcrit
    den = rhcrit - 100.0
    x = 0.0 if abs(den) < 1e-12 else (rhcrit - rh) / den
    mmax = max(0.0, a + b * x - c * x * x)
    if favourable:
        minutes = 0
        k1 = p.k1_low if m < 1 else p.k1_high
        k2 = max(0.0, 1.0 - math.exp(2.3 * (m - mmax)))
        tp, rhp = max(t, 0.1), max(rh, 0.1)
        denom = 7.0 * math.exp(-p.p_t * math.log(tp) - p.p_rh * math.log(rhp)
                               + 0.14 * p.w - 0.33 * p.sq + p.p_c)
        rate = k1 * k2 / denom
    else:
        minutes = minutes + int(step)
        if m <= 0:
            rate = 0.0
        elif p.wood_decline:
            rate = -0.01 if minutes <= 360 else (0.0 if minutes <= 1440 else -0.008)
            rate *= p.c_decline
        else:
            rate = -0.01 * p.c_decline
    m = min(max(m + rate * step / 1440.0, 0.0), 6.0)
    return m, minutes, rate, rhcrit, mmax, favourable


MOLD_STEP_SCHEMA = ("id long, site_id long, ts timestamp_ntz, temperature_c double, humidity_pct double, "
                    "m double, minutes int, rate double, rhcrit double, mmax double, favourable boolean")


def mold_steps(valid: DataFrame, p: MoldParams = MoldParams(), seeds: DataFrame | None = None,
               order: tuple[str, ...] = ("ts", "id"), keep: tuple[str, ...] = ()) -> DataFrame:
    """Integrate the index per site over rows in ``order`` (one step each).

    ``valid`` needs id, site_id, ts, temperature_c, humidity_pct.  ``seeds``
    (site_id, seed_m, seed_minutes) resume an earlier run; without one a site
    starts at (0, 0).  Columns named in ``keep`` stay in the result.
    """
    inputs = valid.select("id", "site_id", "ts", "temperature_c", "humidity_pct", *keep)
    seed_df = None if seeds is None else seeds.select("site_id", "seed_m", "seed_minutes")

    def init(seed):
        if seed is None or seed.seed_m is None or seed.seed_m != seed.seed_m:
            return (0.0, 0)
        minutes = seed.seed_minutes
        return (float(seed.seed_m), 0 if minutes is None or minutes != minutes else int(minutes))

    def step(state, row):
        m, minutes, rate, rhcrit, mmax, fav = mold_step(state[0], state[1], row.temperature_c,
                                                        row.humidity_pct, p)
        return (m, minutes), (row.id, row.site_id, row.ts, row.temperature_c, row.humidity_pct,
                              m, minutes, rate, rhcrit, mmax, bool(fav))

    return scan_in_order(inputs, ["site_id"], list(order), init, step, MOLD_STEP_SCHEMA, seeds=seed_df, keep=keep)


def mold_index(valid: DataFrame, p: MoldParams = MoldParams(), seeds: DataFrame | None = None) -> DataFrame:
    steps = mold_steps(valid, p, seeds)
    return steps.select("id", "site_id", "ts", "m", "minutes", "rate",
                        climate.mold_level(F.col("m")).alias("level"))


def mold_summary(steps: DataFrame) -> DataFrame:
    """Mean index per site (4 decimals) and the level of the unrounded mean."""
    agg = steps.groupBy("site_id").agg(F.avg("m").alias("__mean"))
    return agg.select("site_id", round_exact(F.col("__mean"), 4).alias("mean_m"),
                      climate.mold_level(F.col("__mean")).alias("level"))


# Explanatory texts, in the order they are listed.
MOLD_FACTORS = {
    "above": "Relative humidity above critical mold threshold",
    "favourable": "Conditions currently favourable for mold growth",
    "below": "Relative humidity below critical mold threshold",
    "long_dry": "Long period of unfavourable conditions slowed mold growth",
    "unfavourable": "Conditions currently unfavourable for mold growth",
    "up": "Mold index increasing",
    "down": "Mold index decreasing",
    "stable": "Mold index stable",
    "band_low": "Mold risk remains low - no immediate action needed",
    "band_early": "Early mold activity detected - take preventive measures",
    "band_established": "Established mold  risk - take immediate action to mitigate",
    "band_severe": "Severe mold risk - critical for chicken health",
    "ceiling": "Mold index already near current growth ceiling",
}


def mold_factors(fav, minutes, rate, m, mmax):
    f = MOLD_FACTORS
    return F.array_compact(F.array(
        F.when(fav, f["above"]).otherwise(f["below"]),
        F.when(fav, f["favourable"]).when(minutes >= 60, f["long_dry"]).otherwise(f["unfavourable"]),
        F.when(rate > 0, f["up"]).when(rate < 0, f["down"]).otherwise(f["stable"]),
        F.when(m < 1.0, f["band_low"]).when(m < 2.5, f["band_early"])
        .when(m < 3.5, f["band_established"]).otherwise(f["band_severe"]),
        F.when(fav & (mmax > 0) & (m >= F.lit(0.8) * mmax), f["ceiling"]),
    ))


def mold_assessment(steps: DataFrame) -> DataFrame:
    """Per step: 0-100 score, its status, the four-step level and ordered factor texts."""
    score = round_exact(F.least(F.col("m") / 6.0, F.lit(1.0)) * 100.0, 1)
    return steps.select(
        "id", "site_id", "ts", "m", score.alias("score"),
        climate.mold_score_status(score).alias("status"),
        climate.mold_level(F.col("m")).alias("level"),
        mold_factors(F.col("favourable"), F.col("minutes"), F.col("rate"), F.col("m"),
                     F.col("mmax")).alias("factors"))
