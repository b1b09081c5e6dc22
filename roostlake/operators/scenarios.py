"""What-if runs of the stored history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostlake.functions import climate
from roostlake.operators import mold
from roostlake.operators import readings as rd

# Degrees by which each scenario is warmer than the measured history.
SCENARIOS = {"baseline": 0.0, "warm": 3.0, "heatwave": 6.0}


def scenario_replay(readings: DataFrame, scenarios: dict[str, float] | None = None) -> DataFrame:
    """Heat and mold risk of every reading as if the houses had been warmer.

    ``cycle_index`` is the reading's position in its site's history, the same in all scenarios,
    so that scenarios can be compared cycle by cycle.
    """
    place = F.row_number().over(Window.partitionBy("site_id").orderBy("ts", "id")).cast("long")
    indexed = readings.filter("ts IS NOT NULL").withColumn("cycle_index", place)

    def replay(name: str, shift: float) -> DataFrame:
        valid = rd.valid_environment(indexed.withColumn("temperature_c", F.col("temperature_c") + shift))
        scored = rd.scored_readings(mold.mold_steps(valid, keep=("cycle_index",)))
        return scored.select(F.lit(name).alias("scenario_name"), "cycle_index", "id", "site_id", "ts", F.col("score").alias("heat_score"),
                             F.col("level").alias("heat_level"), F.col("m").alias("mold_m"), climate.mold_level(F.col("m")).alias("mold_level"))

    return reduce(DataFrame.unionByName, [replay(*s) for s in (SCENARIOS if scenarios is None else scenarios).items()])
