"""Parsers for landed HTTP responses: outdoor weather and sunrise/sunset times.

The live services are called by collectors outside this package; the jobs
read the landed bodies.  Bodies are parsed strictly in a
single projection; usability is decided per row, never by a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostlake.functions.json import trimmed, with_json
from roostlake.functions.numeric import decimal_number, finite

_ISO_ZONED = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})$"


def _get(doc: Column, path: str, type_name: str = "string") -> Column:
    return F.call_function("try_variant_get", doc, F.lit(path), F.lit(type_name))


def _with_object(payloads: DataFrame) -> DataFrame:
    """Adds ``__doc``, the parsed body when it is a JSON object, else NULL."""
    text = trimmed(F.col("body"))
    return with_json(payloads.withColumn("__body", F.when(text.startswith("{"), text)), F.col("__body"), "__doc")


def parse_weather(payloads: DataFrame, fallback_t: float = 10.0, fallback_rh: float = 0.65) -> DataFrame:
    """Outdoor temperature (degC) and RH (fraction) per landed response.

    Usable when the status is 2xx and both ``current.temperature_2m`` and
    ``current.relative_humidity_2m`` are numbers or decimal strings; otherwise
    both take the fallback and ``fallback`` is true.  One row per input row.
    """
    value = lambda key: finite(decimal_number(_get(F.col("__doc"), f"$.current.{key}")))
    doc = _with_object(payloads).withColumns({"__t": value("temperature_2m"), "__rh": value("relative_humidity_2m")})
    ok_status = F.coalesce((F.col("http_status") >= 200) & (F.col("http_status") <= 299), F.lit(False))
    usable = ok_status & F.col("__t").isNotNull() & F.col("__rh").isNotNull()
    return doc.select(
        "site_id", "fetched_at",
        F.when(usable, F.col("__t")).otherwise(F.lit(fallback_t)).alias("t_amb"),
        F.when(usable, F.col("__rh") / 100.0).otherwise(F.lit(fallback_rh)).alias("rh_amb"),
        (~usable).alias("fallback"))


def weather_fallback_rate(weather: DataFrame) -> DataFrame:
    """Share of fetches per site and day that fell back to the fixed conditions."""
    return (weather.groupBy("site_id", F.to_date("fetched_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("fetches"), F.count_if("fallback").alias("fallbacks"))
            .withColumn("share", F.col("fallbacks") / F.col("fetches")))


def _zoned_to_wall(text: Column, tz: Column) -> Column:
    instant = F.when(text.rlike(_ISO_ZONED), text.try_cast("timestamp"))
    return F.convert_timezone(F.current_timezone(), tz, instant.cast("timestamp_ntz"))


def sun_days(payloads: DataFrame) -> DataFrame:
    """Sunrise and sunset per site and requested date, as wall time in the site's zone; NULL if no response was usable.

    A response is usable when ``results.sunrise`` and ``results.sunset`` are
    ISO date-times with a zone.  Among usable responses for one date the
    latest fetch wins, ties the larger sunrise.
    """
    doc = _with_object(payloads)
    rise = _zoned_to_wall(_get(F.col("__doc"), "$.results.sunrise"), F.col("tz"))
    sset = _zoned_to_wall(_get(F.col("__doc"), "$.results.sunset"), F.col("tz"))
    rows = doc.select("site_id", "requested_date", "fetched_at", "tz",
                      rise.alias("sunrise"), sset.alias("sunset"))
    usable = F.col("sunrise").isNotNull() & F.col("sunset").isNotNull()
    best = (rows.groupBy("site_id", "requested_date")
            .agg(F.max_by(F.struct("tz", "sunrise", "sunset"),
                          F.when(usable, F.struct("fetched_at", "sunrise"))).alias("__b")))
    return best.select("site_id", "requested_date", "__b.tz", "__b.sunrise", "__b.sunset")


def parse_sun_times(payloads: DataFrame) -> DataFrame:
    """The dates of ``sun_days`` for which a response was usable."""
    return sun_days(payloads).filter("sunrise IS NOT NULL")
