"""Small hand-built cases with known answers, including odd rows (nulls, ties, repeats)."""
import datetime as dt

from pyspark.sql import functions as F
from roostlake.functions.numeric import round_exact
from roostlake.operators import counts as cnt
from roostlake.operators import mold
from roostlake.operators import readings as rd

T0 = dt.datetime(2025, 6, 3, 8, 0)


def test_change_log_keeps_first_and_changes(spark):
    pairs = [(12, 3), (12, 3), (11, 3), (11, 4), (11, 4), (12, 3)]
    rows = [(i, 1, T0 + dt.timedelta(minutes=i), c, e) for i, (c, e) in enumerate(pairs)]
    # A second site with a tie on time, broken by frame id.
    rows += [(10, 2, T0, 5, 0), (11, 2, T0, 5, 0), (12, 2, T0, 6, 0)]
    gated = spark.createDataFrame(rows, "frame_id long, site_id long, ts timestamp_ntz, chickens int, eggs int")
    got = sorted(r.frame_id for r in cnt.count_change_log(gated).collect())
    assert got == [0, 2, 3, 5, 10, 12]


def test_heat_risk_example(spark):
    valid = spark.createDataFrame(
        [(i, 1, T0 + dt.timedelta(minutes=10 * i), 26.0, 70.0) for i in range(7)]
        + [(100, 1, T0 + dt.timedelta(hours=5), 26.0, 120.0),      # humidity out of range: no risk row
           (200, 2, T0, 15.0, 40.0)],
        "id long, site_id long, ts timestamp_ntz, temperature_c double, humidity_pct double")
    risk = {r.id: r for r in rd.heat_risk(valid).collect()}
    assert 100 not in risk
    sixth = risk[5]   # six hot rows in a row: a 60-minute streak
    assert (sixth.thi, sixth.streak_min, sixth.score) == (25.38, 60, 97.5)
    assert sixth.level.startswith("HIGH")
    assert risk[0].streak_min == 10 and risk[0].score == 80.0
    assert risk[200].score == 0.0 and risk[200].level.startswith("LOW")


def test_mold_conditions_example(spark):
    valid = spark.createDataFrame([(1, 1, T0, 25.0, 90.0), (2, 1, T0, 20.0, 120.0)],
                                  "id long, site_id long, ts timestamp_ntz, temperature_c double, humidity_pct double")
    got = {r.id: r for r in mold.mold_conditions(valid).collect()}
    assert got[1].rhcrit == 70.0 and round(got[1].mmax, 4) == 4.7778 and got[1].favourable
    # 20 degC uses the polynomial; humidity above 100 is clamped to 100, which is favourable.
    assert abs(got[2].rhcrit - (-0.00267 * 8000 + 0.160 * 400 - 3.13 * 20 + 100)) < 1e-9
    assert got[2].favourable


def test_exact_rounding_ties_to_even_on_the_binary_value(spark):
    # 2.675 is stored as 2.67499999...; 0.125 is an exact tie and goes to the even digit.
    df = spark.createDataFrame([(2.675,), (0.125,), (-0.125,), (1.005,)], "x double")
    got = [r.y for r in df.select(round_exact(F.col("x"), 2).alias("y")).collect()]
    assert got == [round(2.675, 2), round(0.125, 2), round(-0.125, 2), round(1.005, 2)]
