import pytest

from emberlens.plans import impact_reports as R
from tests.oracle import assert_same, duck

NAMES = [
    "fire_event_summary", "county_prepost_impact", "severity_stratified_impact", "offset_persistence_profile",
    "fire_impact_duration", "fire_daily_peak_aqi", "top_impact_fires", "top_impact_counties",
    "per_fire_worst_daily_no2", "fire_weighted_correlations", "prepost_paired_test", "cross_state_pairs",
    "wide_radius_band_aqi", "nearest_fire_per_reading", "control_site_comparison", "radius_window_sensitivity",
    "fire_cause_impact", "site_fire_exposure", "multi_fire_lines", "fire_exposure_days",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    job = getattr(R, name)
    sql = getattr(R, name.upper() + "_SQL")
    assert assert_same(job(spark, d), duck(d), sql) > 0


def test_top_fires_ranked_in_order(spark, data_dir):
    rows = R.top_impact_fires(spark, data_dir).orderBy("impact_rank").collect()
    assert [r.impact_rank for r in rows] == list(range(1, len(rows) + 1))
    deltas = [r.no2_delta for r in rows]
    assert deltas == sorted(deltas, reverse=True)


def test_stratified_sample_is_a_sub_multiset(spark, data_dir):
    from collections import Counter

    from emberlens.plans import inputs
    from emberlens.functions.measures import distance_band

    full = inputs.pairs(spark, data_dir).withColumn("distance_category", distance_band("distance_miles"))
    sample = R.pairs_stratified_sample(spark, data_dir)
    a, b = Counter(map(tuple, full.collect())), Counter(map(tuple, sample.collect()))
    assert not (b - a)
    n = sum(a.values())
    k = sum(b.values())
    assert abs(k - 0.1 * n) <= 4 * (0.09 * n) ** 0.5 + 2
    joins = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(joins)
    spark.conf.set(joins, -1)
    again = Counter(map(tuple, R.pairs_stratified_sample(spark, data_dir).collect()))
    spark.conf.set(joins, before)
    assert again == b


def test_pairs_that_cannot_be_drawn_go_before_copies_are_numbered(spark, data_dir):
    plan = R.pairs_stratified_sample(spark, data_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert "exists(" in plan[plan.index("Window"):]
