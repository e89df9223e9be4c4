import math

import pytest

from emberlens.plans import fire_reports as R
from tests import brute
from tests.oracle import assert_same, duck, norm

NAMES = [
    "clean_fires", "fire_quarantine", "fire_state_normalised", "containment_duration_stats", "fires_by_cause_year",
    "monthly_fire_activity", "fire_size_class_check", "fire_slice", "duplicate_fire_reports",
    "nearest_monitor_per_fire", "monitors_near_fire", "fire_updates_merge", "fire_asof_snapshot",
    "fire_revision_activity", "fire_growth_by_class", "fire_history_versions", "fire_complexes",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    job = getattr(R, name)
    sql = getattr(R, name.upper() + "_SQL")
    assert_same(job(spark, d), duck(d), sql)


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_complexes_match_union_find(spark, request, which):
    d = request.getfixturevalue(which)
    rows = duck(d).execute("SELECT fire_id, start_date, latitude, longitude FROM wildfires").fetchall()
    fires = [
        (fid, brute.iso_date(sd), lat, lon) for fid, sd, lat, lon in rows
        if brute.iso_date(sd) is not None and lat is not None and lon is not None
    ]
    expected = brute.complexes(fires)
    got = {r.fire_id: (r.complex_id, r.complex_size) for r in R.fire_complexes(spark, d).collect()}
    assert got == expected


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_history_matches_replay(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    cols = ["fire_id"] + list(brute.VALUE_COLUMNS)
    fires = {r[0]: dict(zip(cols, r)) for r in con.execute(f"SELECT {', '.join(cols)} FROM wildfires").fetchall()}
    ucols = ["update_id", "fire_id", "revised_at", "action"] + list(brute.VALUE_COLUMNS)
    updates = [dict(zip(ucols, r)) for r in con.execute(f"SELECT {', '.join(ucols)} FROM fire_updates").fetchall()]
    expected = {tuple(norm(v) for v in row) for row in brute.history(fires, updates)}
    got = {tuple(norm(v) for v in r) for r in R.fire_history_versions(spark, d).collect()}
    assert got == expected


def test_complexes_on_built_chains(spark):
    import datetime as dt

    from emberlens.operators.fires import complexes

    day = dt.date(2014, 5, 10)
    step = 4.0 / 69.09
    rows = []
    # made-up fires for the test: a chain of 40 fires 4 miles apart, with ids in scrambled order
    for i in range(40):
        rows.append(((i * 37) % 40 + 100, day + dt.timedelta(days=i % 2), 34.0 + i * step, -118.0))
    # three copies at one spot and day, plus one 4 days later at the same spot
    rows += [(500, day, 40.0, -110.0), (501, day, 40.0, -110.0), (502, day, 40.0, -110.0)]
    rows.append((503, day + dt.timedelta(days=4), 40.0, -110.0))
    # a lone fire and a fire without a start date
    rows += [(600, day, 10.0, 10.0), (601, None, 10.0, 10.0)]
    df = spark.createDataFrame(rows, "fire_id long, start_date date, latitude double, longitude double")
    got = {r.fire_id: (r.complex_id, r.complex_size) for r in complexes(df).collect()}
    fires = [r for r in rows if r[1] is not None]
    assert got == brute.complexes(fires)
    assert got[100] == (100, 40) and got[501] == (500, 3) and got[503] == (503, 1)


def test_duplicate_reports_match_brute_force_on_built_rows(spark):
    """The shared tables hold no pair under a mile, so matches are checked on built rows.

    The fires are made up for the test: a case and blank variant of one name close by, the
    same name farther than a mile, another day, missing fields, a name that only matches
    under full case folding, and a pair on either side of the 180th meridian.
    """
    from emberlens.operators.fires import duplicate_reports

    def fold(name):
        return name.strip().upper().lower().replace("ß", "ss")

    d1, d2 = brute.iso_date("2014-05-10"), brute.iso_date("2014-05-11")
    rows = [
        (1, d1, " Ridge ", 34.0, -118.0),
        (2, d1, "RIDGE", 34.005, -118.0),
        (3, d1, "ridge", 34.03, -118.0),
        (4, d2, "Ridge", 34.0, -118.0),
        (5, d1, None, 34.0, -118.0),
        (6, d1, "Straße", 36.0, -119.0),
        (7, d1, "STRASSE", 36.0, -119.0),
        (8, d1, "Ridge", None, -118.0),
        (9, d1, "Date Line", 0.0, 179.999),
        (10, d1, "date line", 0.0, -179.999),
        (11, None, "Ridge", 34.0, -118.0),
        (12, d1, "STRAẞE", 36.0, -119.0),
    ]
    fires = spark.createDataFrame(
        rows, "fire_id bigint, discovery_date date, fire_name string, latitude double, longitude double"
    )
    expected = {}
    for a in rows:
        for b in rows:
            if a[0] >= b[0] or None in (a[1], a[2], a[3], a[4], b[1], b[2], b[3], b[4]) or a[1] != b[1]:
                continue
            if fold(a[2]) != fold(b[2]):
                continue
            dist = brute.haversine(a[3], a[4], b[3], b[4])
            if dist < 1.0:
                expected[(a[0], b[0])] = dist
    assert set(expected) == {(1, 2), (6, 7), (6, 12), (7, 12), (9, 10)}
    got = {(r.fire_id_a, r.fire_id_b): r.distance_miles for r in duplicate_reports(fires).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-9, abs_tol=1e-9)


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_registry_is_not_sent_to_every_task_for_duplicates(spark, data_dir):
    assert "BroadcastExchange" not in plan_of(R.duplicate_fire_reports(spark, data_dir))


def test_registry_is_not_sent_to_every_task_for_complexes(spark, data_dir, monkeypatch):
    from emberlens.operators import fires

    links = []
    components = fires.connected_components
    monkeypatch.setattr(fires, "connected_components", lambda edges: links.append(edges) or components(edges))
    R.fire_complexes(spark, data_dir)
    assert "BroadcastExchange" not in plan_of(links[0])


def test_edges_are_not_sent_to_every_task_for_components(spark, monkeypatch):
    from emberlens.operators import components

    plans = []
    settled = components.settled
    monkeypatch.setattr(components, "settled", lambda df: plans.append(plan_of(df)) or settled(df))
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 9)], "a long, b long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == dict.fromkeys(range(1, 10), 1)
    assert len(plans) > 1 and not any("BroadcastExchange" in p for p in plans)


def test_nearest_search_sorts_no_pairs_and_gives_ties_to_the_lower_id(spark, monkeypatch):
    from pyspark.sql import functions as F

    from emberlens.operators import proximity

    rows = []
    settled = proximity.settled
    monkeypatch.setattr(proximity, "settled", lambda df: rows.append(plan_of(df)) or settled(df))
    fires = spark.createDataFrame([(1, 36.0, -119.0), (2, 50.0, -119.0), (3, None, -119.0)], "fire_id long, latitude double, longitude double")
    sites = spark.range(40, 0, -1).select(F.col("id").alias("site_id"), (36.0 + F.floor(F.col("id") / 10) / 100).alias("lat"), F.lit(-119.0).alias("lon"))
    found = proximity.nearest(
        fires, sites, left_id="fire_id", right_id="site_id", left_lat="latitude", left_lon="longitude", right_lat="lat", right_lon="lon",
    )
    assert sorted((r.fire_id, r.site_id) for r in found.collect()) == [(1, 1), (2, 40)]
    assert "SortAggregate" not in rows[0]
