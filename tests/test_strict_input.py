"""Broken, repeated and extreme input, made up for the tests."""
import json
import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from roostlake.functions.numeric import decimal_number, exact_sum, finite
from roostlake.operators.sensor_health import sensor_health
from roostlake.operators.sensors import repaired_samples, window_aggregates
from roostlake.sources.payloads import parse_weather
from roostlake.sources.sensor_lines import MEASURES, parse_sensor_lines, sensor_line_quarantine

GOOD = json.dumps({key: 1 for key in sorted(MEASURES)})


def lines(spark, values):
    rows = [(i, 1, datetime(2025, 6, 2), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id long, site_id long, ingest_ts timestamp_ntz, value string")


def test_a_line_is_exactly_one_object(spark):
    values = [GOOD, GOOD + GOOD, GOOD + " garbage", GOOD + "," + GOOD, "\n" + GOOD + "\r", GOOD[:-1] + ', "co2_ppm": 7}', "[1]", "{", GOOD + ",0]", GOOD + ',0],[{}']
    kept = {r["line_id"] for r in parse_sensor_lines(lines(spark, values)).collect()}
    assert kept == {0, 4, 5}
    reasons = {r["line_id"]: r["reason"] for r in sensor_line_quarantine(lines(spark, values)).collect()}
    assert reasons == {1: "not_json", 2: "not_json", 3: "not_json", 6: "not_object", 7: "not_json", 8: "not_json", 9: "not_json"}


def test_a_timestamp_too_large_for_a_time_gives_the_arrival_time(spark):
    values = [GOOD[:-1] + f', "timestamp": {stamp}}}' for stamp in ("1e30", "-1e30", "0", "null", "true", "[1]")]
    times = [r["ts"] for r in parse_sensor_lines(lines(spark, values)).orderBy("line_id").collect()]
    assert times == [datetime(2025, 6, 2)] * 2 + [datetime(1970, 1, 1, 1)] + [datetime(2025, 6, 2)] * 3


def test_lines_of_plain_numbers_read_like_all_others(spark):
    fields = ["1", "-0.0", "1e400", "1e-400", "9007199254740993", "0.12345678901234567890123456789012345678901", "null", '"1.5"', '"ERR"', "true", "[1]", "01", "NaN"]
    tails = ["", ', "timestamp": 1748815338.0160005', ', "timestamp": "1748815338"', ', "error": ["h2s", null, 1]', ', "co2_ppm": null', ', "co2_ppm": "ERR"', ', "nh3" : 1']
    plain = [GOOD[:-1].replace('"co2_ppm": 1', f'"co2_ppm": {field}') + tail for field in fields for tail in tails]
    plain += [text.replace('"h2s_ppm": 1', '"h2s": null') for text in plain]
    # An object inside the line needs a closer look, but changes none of its fields.
    for report in (lambda df: parse_sensor_lines(df, keep_doc=True), lambda df: sensor_line_quarantine(df).drop("value")):
        read = [{row["line_id"]: str(row) for row in report(lines(spark, [text + end for text in plain])).collect()} for end in ("}", ', "more": {}}')]
        assert read[0] == read[1] and read[0]


def test_copies_are_dropped_before_each_field_has_a_column(spark):
    plan = parse_sensor_lines(lines(spark, [GOOD]))._jdf.queryExecution().executedPlan().toString()
    assert 0 < plan.count("partial_first(") <= 4


@pytest.mark.parametrize("report", [lambda parsed: parsed, sensor_health, lambda parsed: window_aggregates(repaired_samples(parsed))])
def test_java_can_compile_every_step_over_the_lines(spark, report):
    # An adaptive plan only shows its code once it has run.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        codegen = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("codegen")
        code = report(parse_sensor_lines(lines(spark, [GOOD])))._jdf.queryExecution().explainString(codegen)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", code)]
    # Java leaves larger methods uncompiled; Spark does without them above its own limit.
    assert sizes and not [size for size in sizes if 8000 < size <= int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))]


def test_only_finite_decimal_texts_are_numbers(spark):
    texts = ["12", " 12", "12\n", "1e999", "-1.5e3", "nan", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(finite(decimal_number(F.col("t")))).collect()
    assert [r[0] for r in rows] == [12.0, None, None, None, -1500.0, None, None, None]


def test_weather_bodies_are_read_as_strictly(spark):
    good = '{"current": {"temperature_2m": 20, "relative_humidity_2m": 50}}'
    bodies = [good, "\n" + good, good + " <html>", good.replace("20", '"1e999"'), good + ",0]"]
    rows = [(i, datetime(2025, 6, 2), 200, b) for i, b in enumerate(bodies)]
    table = spark.createDataFrame(rows, "site_id long, fetched_at timestamp_ntz, http_status int, body string")
    assert [r["fallback"] for r in parse_weather(table).orderBy("site_id").collect()] == [False, False, True, True, True]


@pytest.mark.parametrize("values, total", [([0.1] * 10, 1.0), ([9e6, 0.5], 9000000.5), ([1e300, 1.0], 1e300), ([-1e9, None], -1e9), ([None], None)])
def test_sums_take_any_finite_value(spark, values, total):
    assert spark.createDataFrame([(v,) for v in values], "x double").select(exact_sum(F.col("x"))).first()[0] == total
