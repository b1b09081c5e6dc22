"""Parsing of raw sensor lines landed from the house microcontrollers.

A line is one JSON object with nine measurement keys, an optional
``timestamp`` and an optional ``error`` list.  Parsing runs JVM-side: the
strict variant parser (``try_parse_json``) rejects malformed text, ``NaN``
and ``Infinity`` literals and single-quoted keys, as a standard JSON reader
does.  Rejected lines go to a quarantine table with the reason.
"""

from __future__ import annotations

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostlake.functions.json import is_json, trimmed, with_json
from roostlake.functions.numeric import decimal_number

# The nine measurement keys every good line carries, in wire order.
MEASURES = [
    "temperature1_c", "temperature2_c", "humidity1_pct", "humidity2_pct",
    "ultrasonic1_cm", "ultrasonic2_cm", "h2s_ppm", "co2_ppm", "nh3_ppm",
]

_ISO_PREFIX = r'^"([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)'


#: All fields of a line in one step.  They stay variants, which is far cheaper than casting each of them.
_LINE = f"struct<{', '.join(f'{key}: variant' for key in ['timestamp', 'error', *MEASURES])}>"

#: A line whose measurements are all JSON numbers or null.  ``unread`` is set if anything else was found.
_NUMBERS = f"timestamp variant, error variant, {', '.join(f'{key} double' for key in MEASURES)}, unread string"
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "columnNameOfCorruptRecord": "unread"}


def _names(flags: dict[str, Column]) -> Column:
    """The names whose flag is true, in order."""
    names = F.concat_ws(",", *[F.when(flag, F.lit(name)) for name, flag in flags.items()])
    return F.when(names == "", F.array().cast("array<string>")).otherwise(F.split(names, ","))


def _with_numbers(lines: DataFrame, text: Column) -> DataFrame:
    """Add ``__plain``, the typed fields of a line that needs no closer look, else NULL.

    Such a line has its only closing brace at its end, so nothing can follow the object, and no
    backslash, so a quoted key before a colon is a key of the object.  Each measurement is a finite number or null.
    """
    flat = text.rlike(r"\A\{[^}\\]*+\}\z")
    lines = lines.withColumn("__plain", F.from_json(F.when(flat, text), _NUMBERS, _STRICT))
    field = lambda key: F.col("__plain")[key]
    usable = [F.when(field(key).isNull(), text.contains(f'"{key}":')).otherwise(F.abs(field(key)) < float("inf")) for key in MEASURES]
    return lines.withColumn("__plain", F.when(reduce(and_, [field("unread").isNull(), *usable]), F.col("__plain")))


def _parsed(lines: DataFrame) -> DataFrame:
    """Trim and strictly parse each line, and keep one of each ``line_id`` at a site.

    Most lines hold nothing but numbers and are typed while they are parsed (``__plain``).  Only the others are
    parsed into variants (``__line``), which tell apart whatever else a field may hold.

    Rows with the same line_id are whole copies of one landing.  Dropping them is an aggregate, so later filters on
    parsed columns stay above it and parse nothing again.  It comes before the fields have columns of their own,
    because it takes longer the more columns there are.
    """
    staged = _with_numbers(_spread(lines).withColumn("__trimmed", trimmed(F.col("value"))), F.col("__trimmed"))
    text = F.col("__text")
    rest = F.when(F.col("__plain").isNull() & (F.col("__trimmed") != ""), F.col("__trimmed"))
    staged = with_json(staged.withColumn("__text", rest), text, "__line", _LINE)
    reason = (F.when(F.col("__plain").isNotNull() | F.col("__line").isNotNull(), None).when(text.isNull(), "blank")
              .when(~text.startswith("{") & is_json(text), "not_object").otherwise("not_json"))
    return (staged.select("line_id", "site_id", "ingest_ts", "value", "__plain", "__line", reason.alias("__reason"))
            .dropDuplicates(["site_id", "line_id"]))


def _classified(lines: DataFrame, tz: str) -> DataFrame:
    """Parse, classify and type each distinct line (no Python).

    Whatever several results depend on has its own column in a projection of its own, so it is made once.
    What only few lines need (texts of fields, lists of keys) is made for those alone.
    """
    # Java never compiles a method of more than 8000 bytes, and one generated for all these columns is larger.
    # Interpreted, it takes far longer than the same steps one after the other, which this setting asks for.
    lines.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    plain, field = F.col("__plain").isNotNull(), lambda key: F.col("__line")[key]
    either = lambda key: F.when(plain, F.col("__plain")[key]).otherwise(field(key))
    error = F.call_function("try_variant_get", either("error"), F.lit("$"), F.lit("array<string>"))
    incomplete = ~plain & reduce(or_, [field(key).isNull() for key in MEASURES])
    staged = _parsed(lines).select(
        "line_id", "site_id", "ingest_ts", "value", "__plain", F.to_json(either("timestamp")).alias("__time"),
        F.coalesce("__reason", F.when(incomplete, "missing_key")).alias("__reason"),
        F.coalesce(error, F.array().cast("array<string>")).alias("error"),
        *[F.to_json(field(key)).alias(f"__{key}") for key in MEASURES])
    ts, source = event_time(F.col("__time"), F.col("ingest_ts"), tz)
    # A number in quotes counts too; a quote inside a text has a backslash before it, so what is left is no number.
    # Without quotes, only a JSON number can be cast, so it needs no look at its letters.
    number = lambda text: (F.when(text.startswith('"'), decimal_number(F.btrim(text, F.lit('"'))))
                           .when(text != "null", text.try_cast("double")))
    # Adding 0 turns a negative zero into zero.
    staged = staged.withColumns({"ts": ts, "ts_source": source} | {
        key: F.when(plain, F.col("__plain")[key] + F.lit(0.0)).otherwise(number(F.col(f"__{key}"))) for key in MEASURES})
    known = lambda key: F.coalesce(F.abs(key) < float("inf"), F.lit(False))
    none = F.array().cast("array<string>")
    missing = _names({key: F.col(f"__{key}").isNull() for key in sorted(MEASURES)})
    junk = _names({key: ~known(key) & (F.col(f"__{key}") != "null") for key in sorted(MEASURES)})
    return staged.select(
        "line_id", "site_id", "ingest_ts", "value", "ts", "ts_source", F.when(plain, none).otherwise(missing).alias("__missing"), "error",
        "__reason", F.when(plain, none).otherwise(junk).alias("junk"), *[F.when(known(key), F.col(key)).alias(key) for key in MEASURES])


def _spread(lines: DataFrame) -> DataFrame:
    """Hash-spread raw lines on the key by which copies are dropped, which then needs no shuffle of its own.

    Parsing is the costly step, so it must run on every core.  How many tasks of a scan have rows
    depends on the row groups of its files, and not on the number of its partitions.
    """
    return lines if lines.isStreaming else lines.repartition("site_id", "line_id")


def event_time(stamp: Column, ingest_ts: Column, tz: str) -> tuple[Column, Column]:
    """(ts, source) from the JSON text of a line's ``timestamp`` field.

    A JSON number is epoch seconds shown as wall time in ``tz``; a string that
    starts with a full ``yyyy-MM-ddTHH:mm:ss`` date-time keeps that wall time
    (fraction kept, offset dropped); anything else falls back to arrival time.
    """
    # Without quotes, only a JSON number can be cast.  One too large for a time falls back like any other text.
    micros = F.when(~stamp.startswith('"'), (stamp.try_cast("decimal(20,6)") * F.lit(1000000)).try_cast("bigint"))
    utc_wall = F.timestamp_micros(micros).cast("timestamp_ntz")
    epoch_ts = F.convert_timezone(F.current_timezone(), F.lit(tz), utc_wall)
    iso_ts = F.when(stamp.startswith('"'), F.regexp_extract(stamp, _ISO_PREFIX, 1).try_cast("timestamp_ntz"))
    ts = F.coalesce(epoch_ts, iso_ts, ingest_ts)
    source = F.when(micros.isNotNull(), "epoch").when(iso_ts.isNotNull(), "iso").otherwise("ingest")
    return ts, source


def parse_sensor_lines(lines: DataFrame, tz: str = "Europe/Brussels",
                       keep_doc: bool = False) -> DataFrame:
    """Typed samples from raw lines; unusable lines are left out.

    Output: line_id, site_id, ingest_ts, ts, the nine measurements (double;
    NULL for JSON null and for junk), ``junk`` (sorted keys whose value was
    neither a number, a decimal string nor null) and ``error`` (the line's
    fault tags, ``[]`` when absent or not an array).  A NULL measurement whose
    key is not in ``junk`` was JSON null.  ``keep_doc`` also keeps
    ``ts_source``, the rule that set ``ts``.
    """
    keep = ["line_id", "site_id", "ingest_ts", "ts", *MEASURES, "junk", "error"]
    if keep_doc:
        keep.append("ts_source")
    return _classified(lines, tz).filter(F.col("__reason").isNull()).select(*keep)


def normalize_timestamps(lines: DataFrame, tz: str = "Europe/Brussels") -> DataFrame:
    """Event time and the rule that set it ('epoch', 'iso' or 'ingest') per kept line."""
    return (parse_sensor_lines(lines, tz=tz, keep_doc=True)
            .select("line_id", "site_id", "ts", F.col("ts_source").alias("source")))


def sensor_line_quarantine(lines: DataFrame) -> DataFrame:
    """The raw lines the parser rejects, with the first reason that applies.

    reason is 'blank', 'not_json' (NaN and Infinity included), 'not_object' or
    'missing_key'; ``missing`` lists the absent measurement keys, sorted.
    Together with ``parse_sensor_lines`` every distinct input row lands in
    exactly one of the two outputs.
    """
    staged = _classified(lines, "UTC").filter(F.col("__reason").isNotNull())
    return staged.select(
        "line_id", "site_id", "ingest_ts", "value", F.col("__reason").alias("reason"),
        F.when(F.col("__reason") == "missing_key", F.col("__missing"))
        .otherwise(F.array().cast("array<string>")).alias("missing"))
