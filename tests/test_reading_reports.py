import pytest
from pyspark.sql import functions as F

from emberlens.plans import reading_reports as R
from tests.oracle import assert_same, duck

NAMES = [
    "clean_readings", "reading_quarantine", "reading_repeats_removed", "site_daily_summary",
    "geocode_fill_readings", "daily_overall_aqi", "aqi_category_days", "site_rolling_7day_no2",
    "site_day_over_day_change", "reading_quality_profile", "late_arrivals_report", "reading_daily_trend",
    "reading_monthly_trend", "region_rollup", "aqi_by_land_use", "worst_sites_per_month", "site_reporting_gaps",
    "reading_site_mismatches",
]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    job = getattr(R, name)
    sql = getattr(R, name.upper() + "_SQL")
    assert assert_same(job(spark, d), duck(d), sql) > 0


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_approx_distinct_within_five_percent(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    exact = dict(
        ((r[0], r[1].isoformat()), (r[2], r[3]))
        for r in con.execute(f"""WITH {R.DATED_CTE}
            SELECT state, date_trunc('month', reading_date)::DATE, count(*), count(DISTINCT site_id)
            FROM dated_lines GROUP BY ALL""").fetchall()
    )
    got = R.approx_distinct_sites(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        n, sites = exact[(r.state, r.month.isoformat())]
        assert r.n_lines == n
        assert abs(r.n_sites_approx - sites) <= 0.05 * sites


@pytest.mark.parametrize("which", ["data_dir", "odd_dir"])
def test_approx_quantiles_within_rank_bounds(spark, request, which):
    d = request.getfixturevalue(which)
    con = duck(d)
    values = {}
    for st, co, mo, v in con.execute(f"""WITH {R.DATED_CTE}
            SELECT state, county, date_trunc('month', reading_date)::DATE, no2_aqi FROM dated_lines
            WHERE no2_aqi IS NOT NULL AND NOT isnan(no2_aqi)""").fetchall():
        values.setdefault((st, co, mo.isoformat()), []).append(v)
    got = R.approx_no2_quantiles(spark, d).collect()
    assert len(got) == len(values)
    for r in got:
        vs = values[(r.state, r.county, r.month.isoformat())]
        n = len(vs)
        assert r.n_values == n
        for q, v in ((0.5, r.median_no2), (0.9, r.p90_no2)):
            below = sum(x < v for x in vs) / n
            at_or_below = sum(x <= v for x in vs) / n
            assert v in vs and below <= q + 0.01 and at_or_below >= q - 0.01


def test_quarantine_counts(spark, odd_dir):
    q = R.reading_quarantine(spark, odd_dir)
    counts = {r.reason: r.n_lines for r in R.quarantine_counts(q).collect()}
    assert set(counts) <= {"no_date", "no_location", "other_state"}
    assert sum(counts.values()) == q.count()
    assert q.where(F.col("reason").isNull()).count() == 0
