"""Building blocks of the DuckDB statements that check the jobs.

These restate the cleaning and pairing rules directly in SQL, independently of the
Spark code: a filtered state join with the exact day and distance tests, no cells.
"""

# Month/day/two-digit-year text as a DATE in the 2000s, else NULL.
READING_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{1,2}}/\\d{{1,2}}/\\d{{2}}') THEN "
    "try_strptime('20' || split_part({c}, '/', 3) || '-' || lpad(split_part({c}, '/', 1), 2, '0')"
    " || '-' || lpad(split_part({c}, '/', 2), 2, '0'), '%Y-%m-%d')::DATE END"
)

# ISO date text, an optional time of day ignored, as a DATE, else NULL.
ISO_DATE_SQL = (
    "CASE WHEN regexp_full_match({c}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([T ]\\d{{2}}:\\d{{2}}(:\\d{{2}}(\\.\\d+)?)?)?') "
    "THEN try_strptime(substr({c}, 1, 10), '%Y-%m-%d')::DATE END"
)

def haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    h = (
        f"(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2) + cos(radians({lat1})) * cos(radians({lat2}))"
        f" * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
    )
    return f"(2 * 3958.8 * asin(sqrt(CASE WHEN {h} > 1 THEN 1 ELSE {h} END)))"


def present(c: str) -> str:
    return f"({c} IS NOT NULL AND NOT isnan({c}))"


CLEAN_FIRES_CTE = f"""
clean_fires AS (
  SELECT fire_id, objectid, fire_name,
         {ISO_DATE_SQL.format(c='discovery_date')} AS discovery_date,
         fire_year, stat_cause_code, stat_cause_descr,
         {ISO_DATE_SQL.format(c='cont_date')} AS cont_date,
         fire_size, fire_size_class, latitude, longitude,
         CASE WHEN state = 'CA' THEN 'California' WHEN state = 'AZ' THEN 'Arizona' ELSE state END AS fire_state,
         county AS fire_county, fips_name,
         {ISO_DATE_SQL.format(c='start_date')} AS start_date
  FROM wildfires
)"""

CLEAN_READINGS_CTE = f"""
clean_readings AS (
  SELECT reading_id, site_id, {READING_DATE_SQL.format(c='date_local')} AS reading_date,
         co_aqi, co_mean, so2_aqi, so2_mean, o3_aqi, o3_mean, no2_aqi, no2_mean,
         final_latitude, final_longitude, state, county, received_at
  FROM aq_readings
  WHERE state IN ('Arizona', 'California')
    AND {present('final_latitude')} AND {present('final_longitude')}
)"""

PAIR_SELECT = """
  f.fire_id, f.objectid, f.fire_name, f.fire_year, f.stat_cause_descr, f.fire_size,
  f.fire_size_class, f.latitude, f.longitude, f.fire_state, f.start_date,
  r.reading_id, r.site_id, r.reading_date, r.co_aqi, r.co_mean, r.so2_aqi, r.so2_mean,
  r.o3_aqi, r.o3_mean, r.no2_aqi, r.no2_mean, r.final_latitude, r.final_longitude,
  r.state, r.county"""


def pairs_cte(name: str = "pairs", miles: float = 20, window: int = 7, same_state: bool = True,
              min_miles: float | None = None) -> str:
    """A CTE of fire-reading pairs under the study rules, with radius and window as given."""
    dist = haversine("f.latitude", "f.longitude", "r.final_latitude", "r.final_longitude")
    state = "f.fire_state = r.state AND " if same_state else ""
    ring = f" AND {dist} >= {min_miles}" if min_miles is not None else ""
    return f"""
{name} AS (
  SELECT {PAIR_SELECT},
         {dist} AS distance_miles,
         CAST(r.reading_date - f.start_date AS INTEGER) AS day_offset,
         CAST(month(f.start_date) AS INTEGER) AS fire_month
  FROM clean_fires f JOIN clean_readings r
    ON {state}r.reading_date BETWEEN f.start_date - {window} AND f.start_date + {window}
  WHERE f.fire_year BETWEEN 2008 AND 2014
    AND f.start_date BETWEEN DATE '2014-05-02' AND DATE '2014-06-02'
    AND {present('r.co_aqi')} AND {present('r.so2_aqi')}
    AND {dist} < {miles}{ring}
)"""


STUDY_CTES = f"WITH {CLEAN_FIRES_CTE},\n{CLEAN_READINGS_CTE},\n{pairs_cte()}"
