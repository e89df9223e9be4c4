import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlens.config import DEFAULT
from emberlens.operators.dashboard import extract, view
from emberlens.operators.impact import build_pairs
from emberlens.plans import inputs


def test_dashboard_filters_give_the_means_of_the_pairs(spark, odd_dir):
    pairs = build_pairs(inputs.fires(spark, odd_dir), inputs.readings(spark, odd_dir), DEFAULT.with_(period=None))
    big = F.col("fire_size_class") != "A"
    got = {r.state: (r.n_pairs, r.mean_no2_aqi) for r in view(extract(pairs).where(big), ["state"]).collect()}
    want = pairs.where(big).groupBy("state").agg(F.count("*"), F.avg(F.nanvl("no2_aqi", F.lit(None))))
    assert got == {r[0]: (r[1], pytest.approx(r[2])) for r in want.collect()} and got


def made_up_days(spark, seed=3, sites=6, count=120):
    """Made-up site-days and fires near them, the fires' effects known."""
    rng = np.random.default_rng(seed)
    start = dt.date(2014, 3, 1)
    fires = [(s, int(k), "AB"[rng.integers(2)], start + dt.timedelta(int(rng.integers(count)))) for s in range(sites) for k in range(s * 10, s * 10 + 9)]
    rows = []
    for s in range(sites):
        for d in range(count):
            day = start + dt.timedelta(d)
            smoke = sum({"A": 3.0, "B": 9.0}[c] for x, _, c, at in fires if x == s and 0 <= (day - at).days < 3)
            if rng.random() < 0.9:
                rows.append((s, day, float(10 * s + day.month + smoke + rng.normal())))
    near = spark.createDataFrame([(s, k, 50.0, c, at) for s, k, c, at in fires], "site_id long, fire_id long, fire_size double, fire_size_class string, start_date date")
    return rows, fires, spark.createDataFrame(rows, "site_id long, reading_date date, daily_no2 double"), near
