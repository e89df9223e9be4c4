import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from emberlens.functions import distance_band, haversine_miles, parse_iso_date, parse_month_day_year
from emberlens.operators.proximity import near_pairs
from tests import brute


@pytest.fixture(params=["CORRECTED", "LEGACY"])
def parser_policy(spark, request):
    old = spark.conf.get("spark.sql.legacy.timeParserPolicy", "CORRECTED")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", request.param)
    yield request.param
    spark.conf.set("spark.sql.legacy.timeParserPolicy", old)


def test_month_day_year(spark, parser_policy):
    # date texts made up for the test, well formed and malformed
    texts = ["5/2/14", "05/02/14", "5/2/99", "2/30/14", "5/2/2014", "", None, "5/x/14", "13/1/14", " 5/2/14", "2/29/16"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_month_day_year("t").alias("d")).collect()]
    assert got == [dt.date(2014, 5, 2), dt.date(2014, 5, 2), dt.date(2099, 5, 2), None, None, None, None, None, None,
                   None, dt.date(2016, 2, 29)]


def test_iso_date(spark, parser_policy):
    # date texts made up for the test
    texts = ["2014-05-15", "2014-05-15 13:00:00", "2014-5-15", "2014-02-30", "15/05/2014", None, "2014-05-15T08:30"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_iso_date("t").alias("d")).collect()]
    assert got == [dt.date(2014, 5, 15), dt.date(2014, 5, 15), None, None, None, None, dt.date(2014, 5, 15)]


def test_haversine_and_bands(spark):
    rows = [(34.0, -118.0, 34.1, -118.0), (34.0, -118.0, 34.0, -118.0), (None, -118.0, 34.0, -118.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = [r.m for r in df.select(haversine_miles("a", "b", "c", "d").alias("m")).collect()]
    assert abs(got[0] - 6.9094) < 1e-3 and got[1] == 0.0 and got[2] is None
    same = spark.createDataFrame([(31.0 + i / 1000.0,) for i in range(11000)], "lat double")
    dist = same.select(haversine_miles("lat", F.lit(-110.0), "lat", F.lit(-110.0)).alias("m"))
    assert dist.where(F.isnan("m") | (F.col("m") != 0)).count() == 0
    b = spark.createDataFrame([(9.99,), (10.0,), (50.0,), (50.01,), (None,)], "d double")
    assert [r.x for r in b.select(distance_band("d").alias("x")).collect()] == [
        "Under 10 miles", "10–50 miles", "10–50 miles", "Over 50 miles", "Over 50 miles"]


def test_cell_join_equals_cross_join_everywhere(spark):
    # made-up points near the north pole, across the 180th meridian and in one small area
    rnd = random.Random(7)
    pts = []
    for i in range(300):
        kind = i % 3
        if kind == 0:
            lat, lon = 89.9 + rnd.random() * 0.1, rnd.uniform(-180, 180)
        elif kind == 1:
            lat, lon = rnd.uniform(-1, 1), 179.9 + rnd.random() * 0.2
            lon = lon - 360 if lon > 180 else lon
        else:
            lat, lon = rnd.uniform(34, 34.5), rnd.uniform(-118.5, -118)
        pts.append((i, lat, lon))
    left = spark.createDataFrame(pts, "a long, lat_a double, lon_a double")
    right = spark.createDataFrame(pts, "b long, lat_b double, lon_b double")
    for miles in (5.0, 20.0):
        got = {(r.a, r.b) for r in near_pairs(left, right, miles=miles, left_lat="lat_a", left_lon="lon_a",
                                              right_lat="lat_b", right_lon="lon_b", offset_col=None).collect()}
        want = {(p[0], q[0]) for p in pts for q in pts if brute.haversine(p[1], p[2], q[1], q[2]) < miles}
        assert got == want and len(want) > len(pts)


def test_salted_join_gives_same_pairs(spark, data_dir):
    from emberlens.config import DEFAULT
    from emberlens.plans import inputs
    from emberlens.operators.impact import build_pairs

    fires, readings = inputs.fires(spark, data_dir), inputs.readings(spark, data_dir)
    plain = sorted(map(tuple, build_pairs(fires, readings, DEFAULT).collect()), key=repr)
    salted = sorted(map(tuple, build_pairs(fires, readings, DEFAULT.with_(join_salt=4)).collect()), key=repr)
    assert plain == salted and plain


def test_no_cartesian_or_python_in_pairs_plan(spark, data_dir):
    from emberlens.plans import inputs

    plan = inputs.pairs(spark, data_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in plan


def test_auto_salt_splits_a_hot_key_and_keeps_the_pairs(spark):
    from emberlens.operators.proximity import hot_key_salts

    # made-up fires and readings for the test; one site holds most readings: a hot (cell, bucket) key
    day = dt.date(2014, 5, 10)
    fires = spark.createDataFrame(
        [(i, 34.0 + 0.01 * (i % 5), -118.0, day + dt.timedelta(days=i % 3)) for i in range(20)],
        "fire_id long, lat double, lon double, d date",
    )
    lines = [(j, 34.0, -118.0, day + dt.timedelta(days=j % 9 - 4)) for j in range(3000)]
    lines += [(10_000 + j, 20.0 + j * 0.5, -100.0, day) for j in range(200)]
    readings = spark.createDataFrame(lines, "reading_id long, rlat double, rlon double, rd date")
    args = dict(miles=20.0, left_lat="lat", left_lon="lon", right_lat="rlat", right_lon="rlon",
                left_day="d", right_day="rd", before=7, after=7, salt_col="reading_id")
    plain = sorted(map(tuple, near_pairs(fires, readings, **args).collect()))
    auto = sorted(map(tuple, near_pairs(fires, readings, salt="auto", **args).collect()))
    assert plain == auto and len(plain) > 0
    from emberlens.functions.geo import cell_of, chord_for, unit_vector

    side = 2 * chord_for(20.0)
    x, y, z = unit_vector("rlat", "rlon")
    keyed = readings.select(cell_of(x, side).alias("_cx"), cell_of(y, side).alias("_cy"), cell_of(z, side).alias("_cz"))
    salts = hot_key_salts(keyed, ["_cx", "_cy", "_cz"]).collect()
    assert len(salts) == 1 and salts[0]["_n"] > 1


def test_time_band_join_matches_filtered_product(spark):
    from emberlens.operators.proximity import time_band_join

    base = dt.date(2014, 5, 1)
    left = spark.createDataFrame([(i, "a" if i % 2 else "b", base + dt.timedelta(days=3 * i)) for i in range(30)],
                                 "lid long, lk string, ld date")
    right = spark.createDataFrame([(j, "a" if j % 3 else "b", base + dt.timedelta(days=j)) for j in range(120)],
                                  "rid long, rk string, rd date")
    got = {(r.lid, r.rid, r.day_offset) for r in time_band_join(
        left, right, left_day="ld", right_day="rd", before=7, after=7, keys=[("lk", "rk")]).collect()}
    want = {(l.lid, r.rid, (r.rd - l.ld).days) for l in left.collect() for r in right.collect()
            if l.lk == r.rk and -7 <= (r.rd - l.ld).days <= 7}
    assert got == want and want


def test_correlate_by_group_and_register(spark):
    from emberlens.operators.impact import correlate
    from emberlens.sources import register

    df = spark.createDataFrame([("g", 1.0, 2.0), ("g", 2.0, 4.0), ("g", 3.0, 6.0), ("h", 1.0, 5.0), ("h", 2.0, 5.0)],
                               "k string, x double, y double")
    got = {r.k: r.corr_x_y for r in correlate(df, "x", ["y"], by=["k"]).collect()}
    assert abs(got["g"] - 1.0) < 1e-12 and got["h"] is None
    register(df, "corr_input", persist=True)
    assert spark.sql("SELECT count(*) AS n FROM corr_input").first().n == 5


def test_trend_grains_agree(spark, data_dir):
    from emberlens.operators.readings import daily_trend, trend
    from emberlens.plans import inputs

    lines = inputs.clean_distinct_lines(spark, data_dir)
    daily = {(r.reading_date, r.state): r.n_readings for r in daily_trend(lines).collect()}
    by_day = {(r.period, r.state): r.n_readings for r in trend(lines, grain="day", by=["state"]).collect()}
    assert daily == by_day
    months = trend(lines, grain="month", by=["state"]).agg(F.sum("n_readings")).first()[0]
    assert months == lines.count()


def test_salting_spreads_identical_copies(spark):
    day = dt.date(2014, 5, 10)
    # made-up rows: one fire and 2000 identical copies of one reading line
    fires = spark.createDataFrame([(1, 34.0, -118.0, day)], "fire_id long, lat double, lon double, d date")
    readings = spark.createDataFrame([(7, 34.01, -118.0, day)] * 2000, "reading_id long, rlat double, rlon double, rd date")
    args = dict(miles=20.0, left_lat="lat", left_lon="lon", right_lat="rlat", right_lon="rlon",
                left_day="d", right_day="rd", before=7, after=7, salt_col="reading_id")
    for salt in (8, "auto"):
        assert near_pairs(fires, readings, salt=salt, **args).count() == 2000
