"""Temporal joins: "the newest right row at or before each left row" per site.

Spark has no public as-of join.  Both sides are tagged and unioned, the
right side's values are carried forward over the union in time order (right
rows sort first on equal times, so "at or before" holds), and the left rows
are kept.  The carry is chunked by day (see ``roostlake.functions.scans``),
so neither side is ever gathered per site into one task and nothing is
broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostlake.functions.scans import carry_last


def asof_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str,
              right_cols: Sequence[str], right_order: Sequence[str | Column] = (),
              name: str = "match") -> DataFrame:
    """Add struct ``name`` holding ``right_cols`` and ``right_ts`` of the newest right row.

    Among right rows with equal time, the one last in ``right_order`` wins.
    ``name`` is NULL when no right row is at or before the left row.
    """
    lcols = left.columns
    right_order = [F.col(c) if isinstance(c, str) else c for c in right_order]
    r = right.select(
        F.col(key).alias("__k"), F.col(right_ts).alias("__t"), F.lit(0).alias("__side"),
        F.struct(*right_order).alias("__o") if right_order else F.lit(None).alias("__o"),
        F.struct(F.col(right_ts).alias(right_ts), *[F.col(c) for c in right_cols]).alias("__r"))
    l_ = left.select(
        F.col(key).alias("__k"), F.col(left_ts).alias("__t"), F.lit(1).alias("__side"),
        F.lit(None).cast(r.schema["__o"].dataType).alias("__o"),
        F.lit(None).cast(r.schema["__r"].dataType).alias("__r"),
        F.struct(*[F.col(c) for c in lcols]).alias("__left"))
    u = l_.unionByName(r, allowMissingColumns=True).withColumn("__chunk", F.to_date("__t"))
    carried = carry_last(u, ["__k"], "__chunk", ["__t", "__side", "__o"], {name: F.col("__r")})
    return carried.filter(F.col("__side") == 1).select("__left.*", name)
