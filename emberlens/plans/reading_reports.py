"""Jobs over the reading feed and the monitor registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from emberlens.config import POLLUTANTS
from emberlens.operators import readings as R
from emberlens.operators.cleaning import clean_readings as clean_reading_lines
from emberlens.operators.cleaning import distinct_lines, reason_counts
from emberlens.operators.cleaning import reading_quarantine as quarantine_lines
from emberlens.operators.publish import publish_csv
from emberlens.plans import inputs
from emberlens.plans.sql_parts import CLEAN_READINGS_CTE, READING_DATE_SQL, haversine, present
from emberlens.session import job_dir
from emberlens.sources.tables import read_parquet, write_parquet


def nn(c: str) -> str:
    """SQL: the value with NaN as NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


DISTINCT_CTE = """
distinct_lines AS (
  SELECT * FROM aq_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
)"""

DATED_CTE = f"""{DISTINCT_CTE},
dated AS (
  SELECT *, {READING_DATE_SQL.format(c='date_local')} AS reading_date FROM distinct_lines
),
dated_lines AS (SELECT * FROM dated WHERE reading_date IS NOT NULL)"""

CLEAN_DISTINCT_CTE = f"""{CLEAN_READINGS_CTE},
clean_distinct AS (
  SELECT * FROM clean_readings WHERE reading_date IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY reading_id) = 1
)"""


def clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lines as the study cleans them: parsed date, both coordinates, Arizona or California."""
    return clean_reading_lines(inputs.readings(spark, data_dir))


CLEAN_READINGS_SQL = f"WITH {CLEAN_READINGS_CTE}\nSELECT * FROM clean_readings"


def reading_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected reading lines with the first check each fails, written to a quarantine table.

    The rows of each reason are counted in a CSV report.
    """
    path = job_dir(spark, "reading_quarantine", data_dir)
    write_parquet(quarantine_lines(inputs.readings(spark, data_dir)), path)
    rejected = read_parquet(spark, path)
    publish_csv(reason_counts(rejected), job_dir(spark, "reading_quarantine_counts", data_dir), "reasons", single_file=True)
    return rejected


def quarantine_counts(quarantine: DataFrame) -> DataFrame:
    """Rejected lines per reason."""
    return reason_counts(quarantine).withColumnRenamed("n_rows", "n_lines")


READING_QUARANTINE_SQL = f"""
SELECT reading_id, site_id, date_local, state,
       CASE WHEN ({READING_DATE_SQL.format(c='date_local')}) IS NULL THEN 'no_date'
            WHEN NOT ({present('final_latitude')} AND {present('final_longitude')}) THEN 'no_location'
            WHEN state IS NULL OR state NOT IN ('Arizona', 'California') THEN 'other_state' END AS reason
FROM aq_readings
WHERE ({READING_DATE_SQL.format(c='date_local')}) IS NULL
   OR NOT ({present('final_latitude')} AND {present('final_longitude')})
   OR state IS NULL OR state NOT IN ('Arizona', 'California')"""


def reading_repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading_id: repeated deliveries of a line removed."""
    return distinct_lines(inputs.readings(spark, data_dir))


READING_REPEATS_REMOVED_SQL = f"WITH {DISTINCT_CTE}\nSELECT * FROM distinct_lines"


def site_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per site and day from the site's distinct lines of that day."""
    return R.site_daily_summary(inputs.dated_distinct_lines(spark, data_dir))


SITE_DAILY_SUMMARY_SQL = f"""WITH {DATED_CTE}
SELECT site_id, reading_date, count(*) AS n_lines,
       {", ".join(f"max({nn(p + '_aqi')}) AS max_{p}_aqi" for p in POLLUTANTS)},
       {", ".join(f"avg({nn(p + '_mean')}) AS mean_{p}_mean" for p in POLLUTANTS)}
FROM dated_lines GROUP BY site_id, reading_date"""


def geocode_fill_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading coordinates with missing ones filled from the monitor registry."""
    return R.geocode_fill(distinct_lines(inputs.readings(spark, data_dir)), inputs.sites(spark, data_dir))


GEOCODE_FILL_READINGS_SQL = f"""WITH {DISTINCT_CTE}
SELECT l.reading_id, l.site_id,
       CASE WHEN {present('l.final_latitude')} AND {present('l.final_longitude')} THEN l.final_latitude ELSE s.latitude END AS latitude,
       CASE WHEN {present('l.final_latitude')} AND {present('l.final_longitude')} THEN l.final_longitude ELSE s.longitude END AS longitude,
       NOT ({present('l.final_latitude')} AND {present('l.final_longitude')}) AS filled
FROM distinct_lines l LEFT JOIN monitor_sites s USING (site_id)"""


def daily_overall_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's overall AQI, the highest of its four pollutant AQIs, and which sets it."""
    return R.overall_daily_aqi(inputs.dated_distinct_lines(spark, data_dir))


_OVERALL = "greatest(" + ", ".join(f"coalesce({nn(p + '_aqi')}, -1e308)" for p in POLLUTANTS) + ")"
_ANY = " OR ".join(f"{nn(p + '_aqi')} IS NOT NULL" for p in POLLUTANTS)

OVERALL_CTE = f"""{DATED_CTE},
overall_raw AS (
  SELECT reading_id, site_id, reading_date, co_aqi, no2_aqi, o3_aqi, so2_aqi,
         CASE WHEN {_ANY} THEN {_OVERALL} END AS overall_aqi FROM dated_lines
),
overall AS (
  SELECT reading_id, site_id, reading_date, overall_aqi,
         CASE WHEN overall_aqi IS NULL THEN NULL
              {" ".join(f"WHEN {nn(p + '_aqi')} = overall_aqi THEN '{p}'" for p in POLLUTANTS)} END AS dominant
  FROM overall_raw
)"""

DAILY_OVERALL_AQI_SQL = f"WITH {OVERALL_CTE}\nSELECT * FROM overall"


def aqi_category_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site-days in each AQI category per county and year of the site."""
    return R.category_days(daily_overall_aqi(spark, data_dir), inputs.sites(spark, data_dir))


AQI_CATEGORY_DAYS_SQL = f"""WITH {OVERALL_CTE},
site_days AS (SELECT site_id, reading_date, max(overall_aqi) AS aqi FROM overall WHERE overall_aqi IS NOT NULL GROUP BY ALL)
SELECT s.state, s.county, CAST(year(d.reading_date) AS INTEGER) AS year,
       CASE WHEN aqi <= 50 THEN 'Good' WHEN aqi <= 100 THEN 'Moderate'
            WHEN aqi <= 150 THEN 'Unhealthy for Sensitive Groups' WHEN aqi <= 200 THEN 'Unhealthy'
            WHEN aqi <= 300 THEN 'Very Unhealthy' ELSE 'Hazardous' END AS category,
       count(*) AS n_site_days
FROM site_days d JOIN monitor_sites s USING (site_id) GROUP BY ALL"""


def _daily_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_site_values(inputs.dated_distinct_lines(spark, data_dir))


DAILY_NO2_CTE = f"""{DATED_CTE},
daily AS (
  SELECT site_id, reading_date, avg({nn('no2_aqi')}) AS daily_no2 FROM dated_lines
  GROUP BY ALL HAVING avg({nn('no2_aqi')}) IS NOT NULL
)"""


def site_rolling_7day_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling mean of each site's daily NO2 AQI, over calendar days."""
    return R.rolling_mean(_daily_no2(spark, data_dir))


SITE_ROLLING_7DAY_NO2_SQL = f"""WITH {DAILY_NO2_CTE}
SELECT a.site_id, a.reading_date, a.daily_no2, avg(b.daily_no2) AS rolling_mean, CAST(count(*) AS INTEGER) AS n_days
FROM daily a JOIN daily b ON a.site_id = b.site_id AND b.reading_date BETWEEN a.reading_date - 6 AND a.reading_date
GROUP BY a.site_id, a.reading_date, a.daily_no2"""


def site_day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each site's daily NO2 AQI from its previous reporting day."""
    return R.day_over_day(_daily_no2(spark, data_dir))


SITE_DAY_OVER_DAY_CHANGE_SQL = f"""WITH {DAILY_NO2_CTE},
lagged AS (
  SELECT *, lag(reading_date) OVER w AS prev_date, lag(daily_no2) OVER w AS prev_no2
  FROM daily WINDOW w AS (PARTITION BY site_id ORDER BY reading_date)
)
SELECT site_id, reading_date, daily_no2, prev_date, prev_no2,
       CAST(reading_date - prev_date AS INTEGER) AS gap_days, daily_no2 - prev_no2 AS change
FROM lagged"""


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the reading feed: NULLs, NaNs, invalid values and distinct values."""
    return R.quality_profile(inputs.readings(spark, data_dir))


_READING_FIELDS = (
    ("reading_id", "bigint"), ("site_id", "bigint"), ("date_local", "string"),
    ("co_aqi", "double"), ("co_mean", "double"), ("so2_aqi", "double"), ("so2_mean", "double"),
    ("o3_aqi", "double"), ("o3_mean", "double"), ("no2_aqi", "double"), ("no2_mean", "double"),
    ("final_latitude", "double"), ("final_longitude", "double"), ("state", "string"), ("county", "string"),
    ("received_at", "timestamp"),
)


def _invalid_sql(name: str) -> str:
    if name == "date_local":
        return f"{name} IS NOT NULL AND ({READING_DATE_SQL.format(c=name)}) IS NULL"
    if name == "final_latitude":
        return f"{name} < -90 OR {name} > 90"
    if name == "final_longitude":
        return f"{name} < -180 OR {name} > 180"
    if name in R.NON_NEGATIVE:
        return f"{name} < 0"
    return "false"


READING_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {n} IS NULL) AS n_null, "
    f"{'count(*) FILTER (WHERE isnan(' + n + '))' if t == 'double' else 'CAST(0 AS BIGINT)'} AS n_nan, "
    f"count(*) FILTER (WHERE {_invalid_sql(n)}) AS n_invalid, count(DISTINCT {n}) AS n_distinct FROM aq_readings"
    for n, t in _READING_FIELDS
)


def late_arrivals_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How late reading lines arrive, per state and month of reading."""
    return R.late_arrivals(inputs.dated_distinct_lines(spark, data_dir))


LATE_ARRIVALS_REPORT_SQL = f"""WITH {DATED_CTE},
late AS (SELECT state, date_trunc('month', reading_date)::DATE AS month,
                CAST(CAST(timezone('UTC', received_at) AS DATE) - reading_date AS INTEGER) AS lateness FROM dated_lines)
SELECT state, month, count(*) AS n_lines, count(*) FILTER (WHERE lateness > 2) AS n_late,
       max(lateness) AS max_lateness_days, avg(lateness) AS mean_lateness_days
FROM late GROUP BY ALL"""


TREND_COLUMNS = ("site_id", "reading_date", "state", *(f"{p}_aqi" for p in POLLUTANTS))


def reading_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily air-quality trend per state."""
    return R.daily_trend(inputs.clean_distinct_lines(spark, data_dir, TREND_COLUMNS))


READING_DAILY_TREND_SQL = f"""WITH {CLEAN_DISTINCT_CTE}
SELECT reading_date, state, count(*) AS n_readings, count(DISTINCT site_id) AS n_sites,
       {", ".join(f"avg({nn(p + '_aqi')}) AS mean_{p}_aqi, max({nn(p + '_aqi')}) AS max_{p}_aqi" for p in POLLUTANTS)}
FROM clean_distinct GROUP BY reading_date, state"""


def reading_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly air-quality trend per county."""
    return R.monthly_trend(inputs.clean_distinct_lines(spark, data_dir, (*TREND_COLUMNS, "county")))


READING_MONTHLY_TREND_SQL = f"""WITH {CLEAN_DISTINCT_CTE}
SELECT date_trunc('month', reading_date)::DATE AS month, state, county, count(*) AS n_readings,
       count(DISTINCT site_id) AS n_sites,
       {", ".join(f"avg({nn(p + '_aqi')}) AS mean_{p}_aqi" for p in POLLUTANTS)},
       max({nn('no2_aqi')}) AS max_no2_aqi
FROM clean_distinct GROUP BY ALL"""


def region_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading counts and NO2 / CO AQI per county, per state and overall."""
    return R.region_rollup(inputs.clean_distinct_lines(spark, data_dir, ("state", "county", "no2_aqi", "co_aqi")))


_ROLLUP_STATS = (
    f"count(*) AS n_readings, avg({nn('no2_aqi')}) AS mean_no2_aqi, max({nn('no2_aqi')}) AS max_no2_aqi, "
    f"avg({nn('co_aqi')}) AS mean_co_aqi, max({nn('co_aqi')}) AS max_co_aqi"
)

REGION_ROLLUP_SQL = f"""WITH {CLEAN_DISTINCT_CTE}
SELECT 'county' AS level, state, county, {_ROLLUP_STATS} FROM clean_distinct GROUP BY state, county
UNION ALL
SELECT 'state', state, NULL, {_ROLLUP_STATS} FROM clean_distinct GROUP BY state
UNION ALL
SELECT 'all', NULL, NULL, {_ROLLUP_STATS} FROM clean_distinct"""


def approx_distinct_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate reporting sites per state and month, with exact line counts."""
    return R.approx_sites(inputs.dated_distinct_lines(spark, data_dir))


def approx_no2_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of NO2 AQI per county and month."""
    return R.approx_quantiles(inputs.dated_distinct_lines(spark, data_dir))


def aqi_by_land_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean pollutant AQI by the land use and setting of the monitor site."""
    lines = distinct_lines(clean_reading_lines(inputs.readings(spark, data_dir)))
    return R.by_land_use(lines, inputs.sites(spark, data_dir))


AQI_BY_LAND_USE_SQL = f"""WITH {CLEAN_READINGS_CTE},
lines AS (SELECT * FROM clean_readings QUALIFY row_number() OVER (PARTITION BY reading_id) = 1)
SELECT s.land_use, s.location_setting, count(DISTINCT l.site_id) AS n_sites, count(*) AS n_lines,
       avg({nn('l.co_aqi')}) AS mean_co_aqi, avg({nn('l.no2_aqi')}) AS mean_no2_aqi, avg({nn('l.o3_aqi')}) AS mean_o3_aqi
FROM lines l JOIN monitor_sites s USING (site_id) GROUP BY ALL"""


def worst_sites_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three monitor sites with the highest mean daily NO2 AQI in each month."""
    return R.worst_sites(_daily_no2(spark, data_dir))


WORST_SITES_PER_MONTH_SQL = f"""WITH {DAILY_NO2_CTE},
monthly AS (SELECT date_trunc('month', reading_date)::DATE AS month, site_id, avg(daily_no2) AS monthly_mean_no2,
                   count(*) AS n_days FROM daily GROUP BY ALL),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY month ORDER BY monthly_mean_no2 DESC, site_id) AS INTEGER) AS site_rank
           FROM monthly)
SELECT month, site_rank, site_id, monthly_mean_no2, n_days FROM ranked WHERE site_rank <= 3"""


def site_reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monitor site's reporting span, days reported and longest silence."""
    return R.reporting_gaps(inputs.dated_distinct_lines(spark, data_dir))


SITE_REPORTING_GAPS_SQL = f"""WITH {DATED_CTE},
days AS (SELECT DISTINCT site_id, reading_date FROM dated_lines),
gaps AS (SELECT *, reading_date - lag(reading_date) OVER (PARTITION BY site_id ORDER BY reading_date) - 1 AS gap FROM days)
SELECT site_id, min(reading_date) AS first_date, max(reading_date) AS last_date, count(*) AS n_days,
       CAST(coalesce(max(gap), 0) AS INTEGER) AS longest_gap_days
FROM gaps GROUP BY site_id"""


def reading_site_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lines whose state, county or position disagrees with their site's registry entry."""
    return R.site_mismatches(distinct_lines(inputs.readings(spark, data_dir)), inputs.sites(spark, data_dir))


_MISMATCH_DIST = haversine("l.final_latitude", "l.final_longitude", "s.latitude", "s.longitude")

READING_SITE_MISMATCHES_SQL = f"""WITH {DISTINCT_CTE},
m AS (
  SELECT l.reading_id, l.site_id, l.state IS DISTINCT FROM s.state AS state_differs,
         l.county IS DISTINCT FROM s.county AS county_differs,
         CASE WHEN {present('l.final_latitude')} AND {present('l.final_longitude')} THEN {_MISMATCH_DIST} END AS distance_miles
  FROM distinct_lines l JOIN monitor_sites s USING (site_id)
)
SELECT reading_id, site_id, state_differs, county_differs, coalesce(distance_miles >= 0.1, false) AS moved, distance_miles
FROM m WHERE state_differs OR county_differs OR coalesce(distance_miles >= 0.1, false)"""
