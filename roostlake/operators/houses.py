"""Daily figures of whole houses: what the flock eats and drinks, and houses that are out of line."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostlake.functions import climate
from roostlake.functions.numeric import is_finite

#: Measures by which houses are compared, over the columns of the daily house report.
COMPARED = {"avg_t": "avg_t", "avg_rh": "avg_rh", "max_co2": "max_co2", "eggs_per_hen": "eggs_per_hen",
            "warmth": "avg_t - outdoor_t"}


def daily_feed_water_use(windows: DataFrame) -> DataFrame:
    """Litres of feed and water that each house used and refilled per day, from its five-minute windows.

    A store that fell since the site's previous window, however long ago, was used; one that rose was
    refilled.  So a site's use less its refills is its first store less its last.
    """
    stores = {"feed": climate.feeder_m3(F.col("feeder_cm") / 100.0) * 1000.0, "water": climate.drinker_m3(F.col("drinker_cm") / 100.0) * 1000.0}
    order = Window.partitionBy("site_id").orderBy("window_start")
    rises = windows.select("site_id", "window_start", *[litres.alias(name) for name, litres in stores.items()]).select(
        "site_id", F.to_date("window_start").alias("day"),
        *[F.coalesce(F.col(name) - F.lag(name).over(order), F.lit(0.0)).alias(name) for name in stores])
    return rises.groupBy("site_id", "day").agg(
        *[F.sum(F.greatest(-F.col(name), F.lit(0.0))).alias(f"{name}_l") for name in stores],
        *[F.sum(F.greatest(F.col(name), F.lit(0.0))).alias(f"refilled_{name}_l") for name in stores])


def house_outliers(report: DataFrame, least_spread: float = 1e-9) -> DataFrame:
    """How far each house is from the median of all houses on the same day, in median deviations.

    ``report`` is the daily house report.  Days on which the houses hardly differ (``spread`` below
    ``least_spread``) have no score.  The medians are exact, and combine equal values before the shuffle.
    """
    measures = F.array(*[F.struct(F.lit(name).alias("measure"), F.expr(of).cast("double").alias("value")) for name, of in COMPARED.items()])
    values = report.select("site_id", "day", F.inline(measures)).where(is_finite(F.col("value")))
    group = ["day", "measure"]
    values = values.join(values.groupBy(*group).agg(F.count("*").alias("houses"), F.median("value").alias("median")), group)
    distance = F.abs(F.col("value") - F.col("median"))
    values = values.join(values.groupBy(*group).agg(F.median(distance).alias("spread")), group)
    score = F.when(F.col("spread") >= least_spread, (F.col("value") - F.col("median")) / F.col("spread"))
    return values.select("site_id", "day", "measure", "value", "houses", "median", "spread", score.alias("score"))
