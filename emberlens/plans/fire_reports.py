"""Jobs over the fire registry, its revision feed and the monitor registry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlens.functions.dates import parse_iso_date
from emberlens.operators import fires as FR
from emberlens.operators import revisions as RV
from emberlens.operators.cleaning import fire_quarantine as quarantine_fires
from emberlens.operators.cleaning import normalise_fire_states, reason_counts
from emberlens.operators.proximity import nearest
from emberlens.operators.publish import publish_csv, publish_table
from emberlens.plans import inputs
from emberlens.plans.sql_parts import CLEAN_FIRES_CTE, ISO_DATE_SQL, haversine, present
from emberlens.session import job_dir
from emberlens.sources.tables import read_parquet, write_parquet


def clean_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised fire records: recoded state, renamed keys, parsed dates."""
    return inputs.cleaned_fires(spark, data_dir)


CLEAN_FIRES_SQL = f"WITH {CLEAN_FIRES_CTE}\nSELECT * FROM clean_fires"


def fire_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failing fire records with the first check each fails, written to a quarantine table.

    The rows of each reason are counted in a CSV report.
    """
    path = job_dir(spark, "fire_quarantine", data_dir)
    write_parquet(quarantine_fires(inputs.fires(spark, data_dir), inputs.state_codes(spark, data_dir)), path)
    rejected = read_parquet(spark, path)
    publish_csv(reason_counts(rejected), job_dir(spark, "fire_quarantine_counts", data_dir), "reasons", single_file=True)
    return rejected


FIRE_QUARANTINE_SQL = f"""
WITH checked AS (
  SELECT fire_id, state, start_date, fire_year,
         CASE WHEN ({ISO_DATE_SQL.format(c='start_date')}) IS NULL THEN 'no_start'
              WHEN NOT ({present('latitude')} AND {present('longitude')}) THEN 'no_location'
              WHEN state NOT IN (SELECT state_code FROM state_codes) THEN 'unknown_state'
              WHEN fire_year IS NULL OR fire_year IS DISTINCT FROM year({ISO_DATE_SQL.format(c='discovery_date')}) THEN 'year_mismatch'
              WHEN fire_size IS NULL OR isnan(fire_size) OR NOT fire_size > 0 THEN 'bad_size' END AS reason
  FROM wildfires
)
SELECT * FROM checked WHERE reason IS NOT NULL"""


def fire_state_normalised(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fire's state code mapped to its name, tolerating case and surrounding blanks."""
    return normalise_fire_states(inputs.fires(spark, data_dir), inputs.state_codes(spark, data_dir))


FIRE_STATE_NORMALISED_SQL = """
SELECT w.fire_id, w.state AS raw_state, upper(regexp_replace(w.state, '^\\s+|\\s+$', '', 'g')) AS state_code, c.state_name
FROM wildfires w LEFT JOIN state_codes c ON upper(regexp_replace(w.state, '^\\s+|\\s+$', '', 'g')) = c.state_code"""


def containment_duration_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long fires take to contain, by cause and severity class."""
    return FR.containment_stats(inputs.cleaned_fires(spark, data_dir))


CONTAINMENT_DURATION_STATS_SQL = f"""WITH {CLEAN_FIRES_CTE}
SELECT stat_cause_descr, fire_size_class, count(*) AS n_fires, avg(cont_date - discovery_date) AS mean_days,
       CAST(max(cont_date - discovery_date) AS INTEGER) AS max_days
FROM clean_fires WHERE discovery_date IS NOT NULL AND cont_date IS NOT NULL GROUP BY ALL"""


def fires_by_cause_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire counts and burned acres per year and cause."""
    return FR.by_cause_year(inputs.fires(spark, data_dir))


FIRES_BY_CAUSE_YEAR_SQL = """
SELECT fire_year, stat_cause_descr, count(*) AS n_fires, sum(fire_size) AS total_acres, max(fire_size) AS max_acres
FROM wildfires GROUP BY ALL"""


def monthly_fire_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires started, acres burned and large fires per state and month."""
    return FR.monthly_activity(inputs.cleaned_fires(spark, data_dir))


MONTHLY_FIRE_ACTIVITY_SQL = f"""WITH {CLEAN_FIRES_CTE}
SELECT fire_state, date_trunc('month', start_date)::DATE AS month, count(*) AS n_fires, sum(fire_size) AS total_acres,
       count(*) FILTER (WHERE fire_size_class IN ('E', 'F', 'G')) AS n_large
FROM clean_fires WHERE start_date IS NOT NULL GROUP BY ALL"""


def fire_size_class_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fire's severity class from the class edges, compared with the supplied class."""
    return FR.size_class_check(inputs.fires(spark, data_dir), inputs.size_classes(spark, data_dir))


FIRE_SIZE_CLASS_CHECK_SQL = """
WITH c AS (
  SELECT w.fire_id, w.fire_size, w.fire_size_class AS supplied_class,
         (SELECT min(size_class) FROM size_classes s
          WHERE w.fire_size >= s.min_acres AND (s.below_acres IS NULL OR w.fire_size < s.below_acres)) AS computed_class
  FROM wildfires w
)
SELECT *, CASE WHEN supplied_class IS NOT NULL AND computed_class IS NOT NULL THEN supplied_class = computed_class END AS agrees
FROM c"""


# The dashboard slice: 100 acres or more, lightning or arson, 2010 to 2014.
SLICE_MIN_ACRES = 100.0
SLICE_CAUSES = ("Lightning", "Arson")
SLICE_YEARS = (2010, 2014)


def fire_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires of 100 acres or more caused by lightning or arson in 2010 to 2014."""
    out = FR.slice_events(inputs.cleaned_fires(spark, data_dir), size=(SLICE_MIN_ACRES, None), causes=SLICE_CAUSES,
                          years=SLICE_YEARS)
    return out.select("fire_id", "fire_name", "fire_year", "stat_cause_descr", "fire_size", "fire_size_class",
                      "fire_state", "start_date")


FIRE_SLICE_SQL = f"""WITH {CLEAN_FIRES_CTE}
SELECT fire_id, fire_name, fire_year, stat_cause_descr, fire_size, fire_size_class, fire_state, start_date
FROM clean_fires WHERE fire_size >= 100 AND stat_cause_descr IN ('Lightning', 'Arson') AND fire_year BETWEEN 2010 AND 2014"""


def duplicate_fire_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires reported twice: same discovery date and name, under a mile apart."""
    return FR.duplicate_reports(inputs.cleaned_fires(spark, data_dir))


DUPLICATE_FIRE_REPORTS_SQL = f"""WITH {CLEAN_FIRES_CTE},
named AS (SELECT fire_id, discovery_date, replace(lower(upper(regexp_replace(fire_name, '^\\s+|\\s+$', '', 'g'))), 'ß', 'ss') AS n, latitude, longitude
          FROM clean_fires WHERE discovery_date IS NOT NULL AND fire_name IS NOT NULL
            AND latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT a.fire_id AS fire_id_a, b.fire_id AS fire_id_b, {haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} AS distance_miles
FROM named a JOIN named b ON a.discovery_date = b.discovery_date AND a.n = b.n AND a.fire_id < b.fire_id
WHERE {haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} < 1"""


def fire_complexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires grouped into complexes: chains that started within 3 days and 5 miles of each other."""
    return FR.complexes(inputs.cleaned_fires(spark, data_dir))


def nearest_monitor_per_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fire with coordinates, the nearest monitor site and its distance."""
    return nearest(
        inputs.fires(spark, data_dir), inputs.sites(spark, data_dir), left_id="fire_id", right_id="site_id",
        left_lat="latitude", left_lon="longitude", right_lat="latitude", right_lon="longitude",
    )


NEAREST_MONITOR_PER_FIRE_SQL = f"""
SELECT w.fire_id, arg_min(s.site_id, ({haversine('w.latitude', 'w.longitude', 's.latitude', 's.longitude')}, s.site_id)) AS site_id,
       min({haversine('w.latitude', 'w.longitude', 's.latitude', 's.longitude')}) AS distance_miles
FROM wildfires w, monitor_sites s WHERE w.latitude IS NOT NULL AND w.longitude IS NOT NULL GROUP BY w.fire_id"""


def monitors_near_fire(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every fire with coordinates, the monitor sites within 20 and within 50 miles."""
    return FR.sites_within(inputs.fires(spark, data_dir), inputs.sites(spark, data_dir))


MONITORS_NEAR_FIRE_SQL = f"""
SELECT w.fire_id,
       count(s.site_id) FILTER (WHERE {haversine('w.latitude', 'w.longitude', 's.latitude', 's.longitude')} < 20) AS n_sites_20,
       count(s.site_id) FILTER (WHERE {haversine('w.latitude', 'w.longitude', 's.latitude', 's.longitude')} < 50) AS n_sites_50
FROM wildfires w LEFT JOIN monitor_sites s ON true WHERE w.latitude IS NOT NULL AND w.longitude IS NOT NULL GROUP BY w.fire_id"""


def fire_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry after applying the revision feed as an upsert; withdrawn fires removed.

    The merged registry is written as a table.  Each merge starts from the original records and writes a new
    folder, so repeating one changes nothing and a stopped one leaves the table before it in place.
    """
    merged = RV.merge_revisions(inputs.fires(spark, data_dir), inputs.updates(spark, data_dir))
    return publish_table(merged, job_dir(spark, "merged_fires", data_dir), "fires")


def merge_sql(cut: str = "") -> str:
    """SQL: the registry after the revisions that the condition `cut` lets through."""
    cols = ("fire_size", "fire_size_class", "cont_date", "cont_doy", "fire_name")
    sets = ",\n         ".join(
        f"arg_max({c}, (epoch_us(revised_at), update_id)) FILTER (WHERE {c} IS NOT NULL AND after_delete) AS s_{c}"
        for c in cols
    )
    return f"""
WITH revs AS (
  SELECT * FROM fire_updates WHERE fire_id IN (SELECT fire_id FROM wildfires){cut}
  QUALIFY row_number() OVER (PARTITION BY update_id) = 1
),
marked AS (
  SELECT *, (epoch_us(revised_at), update_id) > coalesce(
      max(CASE WHEN action = 'delete' THEN (epoch_us(revised_at), update_id) END) OVER (PARTITION BY fire_id),
      (-9223372036854775807, -9223372036854775807)) AS after_delete
  FROM revs
),
state AS (
  SELECT fire_id, arg_max(action, (epoch_us(revised_at), update_id)) AS last_action, max(revised_at) AS last_revised_at,
         count(*) AS n_revisions,
         {sets}
  FROM marked GROUP BY fire_id
)
SELECT w.fire_id, coalesce(s.s_fire_name, w.fire_name) AS fire_name, coalesce(s.s_fire_size, w.fire_size) AS fire_size,
       coalesce(s.s_fire_size_class, w.fire_size_class) AS fire_size_class, coalesce(s.s_cont_date, w.cont_date) AS cont_date,
       coalesce(s.s_cont_doy, w.cont_doy) AS cont_doy, w.stat_cause_descr, w.state, w.start_date, s.last_revised_at,
       coalesce(s.n_revisions, 0) AS n_revisions
FROM wildfires w LEFT JOIN state s USING (fire_id)
WHERE s.last_action IS DISTINCT FROM 'delete'"""


FIRE_UPDATES_MERGE_SQL = merge_sql()

# The as-of instant of the registry snapshot.
SNAPSHOT_AT = dt.datetime(2014, 7, 1, tzinfo=dt.timezone.utc)


def fire_asof_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry as it stood at 2014-07-01 00:00 UTC."""
    cut = F.timestamp_seconds(F.lit(int(SNAPSHOT_AT.timestamp())))
    return RV.merge_revisions(inputs.fires(spark, data_dir), inputs.updates(spark, data_dir), as_of=cut)


FIRE_ASOF_SNAPSHOT_SQL = merge_sql(" AND revised_at <= TIMESTAMPTZ '2014-07-01 00:00:00+00'")


def fire_history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full version history of every fire record, with validity intervals."""
    return RV.history(inputs.fires(spark, data_dir), inputs.updates(spark, data_dir))


def fire_revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions per reporting unit and action: count, fires, and mean lag after discovery."""
    return RV.revision_activity(inputs.updates(spark, data_dir), inputs.fires(spark, data_dir),
                                parse_iso_date("discovery_date"))


FIRE_REVISION_ACTIVITY_SQL = f"""
WITH revs AS (SELECT * FROM fire_updates QUALIFY row_number() OVER (PARTITION BY update_id) = 1)
SELECT r.reporting_unit, r.action, count(*) AS n_revisions, count(DISTINCT r.fire_id) AS n_fires,
       avg((epoch_us(r.revised_at) - epoch_us(CAST({ISO_DATE_SQL.format(c='w.discovery_date')} AS TIMESTAMP))) / 86400000000.0) AS mean_lag_days
FROM revs r JOIN wildfires w USING (fire_id) GROUP BY ALL"""


def fire_growth_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much fires grew through later revisions, by their originally reported class."""
    fires = inputs.fires(spark, data_dir)
    return RV.growth_by_class(fires, RV.merge_revisions(fires, inputs.updates(spark, data_dir)))


FIRE_GROWTH_BY_CLASS_SQL = f"""
WITH merged AS ({FIRE_UPDATES_MERGE_SQL}),
g AS (SELECT w.fire_size_class, CASE WHEN w.fire_size IS NOT NULL AND w.fire_size <> 0 THEN m.fire_size / w.fire_size END AS growth
      FROM wildfires w JOIN merged m USING (fire_id))
SELECT fire_size_class, count(*) AS n_fires, count(*) FILTER (WHERE growth > 1) AS n_grown,
       avg(growth) AS mean_growth, max(growth) AS max_growth
FROM g GROUP BY fire_size_class"""


FIRE_HISTORY_VERSIONS_SQL = """
WITH RECURSIVE revs AS (
  SELECT *, row_number() OVER (PARTITION BY fire_id ORDER BY revised_at, update_id) AS k
  FROM (SELECT * FROM fire_updates WHERE fire_id IN (SELECT fire_id FROM wildfires)
        QUALIFY row_number() OVER (PARTITION BY update_id) = 1)
),
versions(fire_id, version_no, valid_from, deleted, fire_size, fire_size_class, cont_date, cont_doy, fire_name) AS (
  SELECT fire_id, 0, CAST(NULL AS TIMESTAMPTZ), false, fire_size, fire_size_class, cont_date, cont_doy, fire_name
  FROM wildfires
  UNION ALL
  SELECT v.fire_id, v.version_no + 1, r.revised_at, r.action = 'delete',
         CASE WHEN r.action = 'delete' THEN v.fire_size ELSE coalesce(r.fire_size, CASE WHEN v.deleted THEN w.fire_size ELSE v.fire_size END) END,
         CASE WHEN r.action = 'delete' THEN v.fire_size_class ELSE coalesce(r.fire_size_class, CASE WHEN v.deleted THEN w.fire_size_class ELSE v.fire_size_class END) END,
         CASE WHEN r.action = 'delete' THEN v.cont_date ELSE coalesce(r.cont_date, CASE WHEN v.deleted THEN w.cont_date ELSE v.cont_date END) END,
         CASE WHEN r.action = 'delete' THEN v.cont_doy ELSE coalesce(r.cont_doy, CASE WHEN v.deleted THEN w.cont_doy ELSE v.cont_doy END) END,
         CASE WHEN r.action = 'delete' THEN v.fire_name ELSE coalesce(r.fire_name, CASE WHEN v.deleted THEN w.fire_name ELSE v.fire_name END) END
  FROM versions v JOIN revs r ON r.fire_id = v.fire_id AND r.k = v.version_no + 1
  JOIN wildfires w ON w.fire_id = v.fire_id
)
SELECT fire_id, CAST(version_no AS INTEGER) AS version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY fire_id ORDER BY version_no) AS valid_to, deleted,
       lead(version_no) OVER (PARTITION BY fire_id ORDER BY version_no) IS NULL AS is_current,
       fire_size, fire_size_class, cont_date, cont_doy, fire_name
FROM versions"""


FIRE_COMPLEXES_SQL = f"""
WITH RECURSIVE {CLEAN_FIRES_CTE.strip()},
nodes AS (SELECT fire_id, start_date, latitude, longitude FROM clean_fires
          WHERE start_date IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL),
edges AS (SELECT a.fire_id AS a, b.fire_id AS b FROM nodes a JOIN nodes b
          ON a.fire_id <> b.fire_id AND abs(a.start_date - b.start_date) <= 3
          WHERE {haversine('a.latitude', 'a.longitude', 'b.latitude', 'b.longitude')} < 5),
reach(node, label) AS (
  SELECT fire_id, fire_id FROM nodes
  UNION
  SELECT e.b, r.label FROM reach r JOIN edges e ON r.node = e.a
),
labels AS (SELECT node AS fire_id, min(label) AS complex_id FROM reach GROUP BY node)
SELECT fire_id, complex_id, count(*) OVER (PARTITION BY complex_id) AS complex_size FROM labels"""
