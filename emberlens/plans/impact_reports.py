"""Reports over the pairs: per fire, per county, per class, per day offset, top lists,
alternative pairings and the sensitivity of the results to radius and window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlens.config import DEFAULT, POLLUTANTS
from emberlens.functions.measures import distance_band
from emberlens.operators import summaries as S
from emberlens.operators.cleaning import distinct_lines, study_fires, study_readings
from emberlens.operators.impact import band_averages, build_pairs
from emberlens.plans import inputs
from emberlens.plans.sql_parts import CLEAN_FIRES_CTE, CLEAN_READINGS_CTE, STUDY_CTES, pairs_cte


def _prepost_sql(lo_pre=-7, hi_pre=-1, lo_post=1, hi_post=7, pollutants=POLLUTANTS) -> str:
    parts = []
    for p in pollutants:
        parts.append(f"avg(CASE WHEN day_offset BETWEEN {lo_pre} AND {hi_pre} THEN {p}_aqi END) AS {p}_pre")
        parts.append(f"avg(CASE WHEN day_offset BETWEEN {lo_post} AND {hi_post} THEN {p}_aqi END) AS {p}_post")
    return ",\n       ".join(parts)


def _delta_sql(pollutants=POLLUTANTS) -> str:
    return ", ".join(f"{p}_pre, {p}_post, {p}_post - {p}_pre AS {p}_delta" for p in pollutants)


def fire_event_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire: pair counts, and mean AQI before and after its start and the change."""
    return S.event_summary(inputs.pairs(spark, data_dir))


FIRE_SUMMARY_CTE = f"""
summary_raw AS (
  SELECT fire_id, any_value(fire_name) AS fire_name, any_value(start_date) AS start_date,
         any_value(fire_size) AS fire_size, any_value(fire_size_class) AS fire_size_class,
         any_value(stat_cause_descr) AS stat_cause_descr, any_value(fire_state) AS fire_state,
         count(*) AS n_pairs,
         count(*) FILTER (WHERE day_offset BETWEEN -7 AND -1) AS n_pre,
         count(*) FILTER (WHERE day_offset BETWEEN 1 AND 7) AS n_post,
       {_prepost_sql()}
  FROM pairs GROUP BY fire_id
),
summary AS (
  SELECT fire_id, fire_name, start_date, fire_size, fire_size_class, stat_cause_descr, fire_state,
         n_pairs, n_pre, n_post, {_delta_sql()}
  FROM summary_raw
)"""

SUMMARY_CTES = f"{STUDY_CTES},\n{FIRE_SUMMARY_CTE}"

FIRE_EVENT_SUMMARY_SQL = f"{SUMMARY_CTES}\nSELECT * FROM summary"


def county_prepost_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county of the reading site: fires, pairs, and mean AQI before and after nearby fires."""
    return S.region_impact(inputs.pairs(spark, data_dir))


COUNTY_CTE = f"""
county_raw AS (
  SELECT state, county, count(DISTINCT fire_id) AS n_fires, count(*) AS n_pairs,
       {_prepost_sql()}
  FROM pairs GROUP BY state, county
),
county_impact AS (SELECT state, county, n_fires, n_pairs, {_delta_sql()} FROM county_raw)"""

COUNTY_PREPOST_IMPACT_SQL = f"{STUDY_CTES},\n{COUNTY_CTE}\nSELECT * FROM county_impact"


def severity_stratified_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per severity class: fires, mean NO2 and CO change, and how size relates to the change."""
    return S.stratify(fire_event_summary(spark, data_dir))


def corr_sql(x: str, y: str) -> str:
    both = f"{x} IS NOT NULL AND {y} IS NOT NULL"
    return (
        f"CASE WHEN min(CASE WHEN {both} THEN {x} END) < max(CASE WHEN {both} THEN {x} END)"
        f" AND min(CASE WHEN {both} THEN {y} END) < max(CASE WHEN {both} THEN {y} END)"
        f" THEN corr({y}, {x}) END"
    )


SEVERITY_STRATIFIED_IMPACT_SQL = f"""{SUMMARY_CTES}
SELECT fire_size_class, count(*) AS n_fires, avg(no2_delta) AS mean_no2_delta, avg(co_delta) AS mean_co_delta,
       {corr_sql('fire_size', 'no2_delta')} AS corr_size_no2_delta,
       {corr_sql('fire_size', 'co_delta')} AS corr_size_co_delta
FROM summary GROUP BY fire_size_class"""


def offset_persistence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day offset -7..7: how NO2 AQI near fires departs from each fire's pre-fire mean."""
    return S.offset_profile(inputs.pairs(spark, data_dir))


DAILY_MEANS_CTE = """
daily AS (
  SELECT fire_id, day_offset, avg(no2_aqi) AS m FROM pairs GROUP BY fire_id, day_offset HAVING avg(no2_aqi) IS NOT NULL
)"""

OFFSET_PERSISTENCE_PROFILE_SQL = f"""{SUMMARY_CTES},\n{DAILY_MEANS_CTE}
SELECT d.day_offset, count(*) AS n_fires, avg(d.m - s.no2_pre) AS mean_excess
FROM daily d JOIN summary s USING (fire_id) WHERE s.no2_pre IS NOT NULL GROUP BY d.day_offset"""


def fire_impact_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire: consecutive days after its start with nearby NO2 AQI above its pre-fire mean."""
    return S.impact_duration(inputs.pairs(spark, data_dir))


FIRE_IMPACT_DURATION_SQL = f"""{SUMMARY_CTES},\n{DAILY_MEANS_CTE},
good AS (
  SELECT s.fire_id, d.day_offset FROM summary s JOIN daily d USING (fire_id)
  WHERE s.no2_pre IS NOT NULL AND d.day_offset BETWEEN 1 AND 7 AND d.m > s.no2_pre
),
firstbad AS (
  SELECT s.fire_id, min(k) AS first_bad FROM summary s
  CROSS JOIN range(1, 9) t(k)
  WHERE s.no2_pre IS NOT NULL AND (k = 8 OR NOT EXISTS (SELECT 1 FROM good g WHERE g.fire_id = s.fire_id AND g.day_offset = k))
  GROUP BY s.fire_id
)
SELECT s.fire_id, s.fire_size, s.fire_size_class, s.no2_pre, CAST(f.first_bad - 1 AS INTEGER) AS duration_days
FROM summary s JOIN firstbad f USING (fire_id)"""


def fire_daily_peak_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire and reading day: worst AQI of each pollutant and overall."""
    return S.daily_peaks(inputs.pairs(spark, data_dir))


FIRE_DAILY_PEAK_AQI_SQL = f"""{STUDY_CTES}
SELECT fire_id, reading_date, min(day_offset) AS day_offset, count(*) AS n_readings,
       max(co_aqi) AS max_co_aqi, max(no2_aqi) AS max_no2_aqi, max(o3_aqi) AS max_o3_aqi, max(so2_aqi) AS max_so2_aqi,
       CASE WHEN coalesce(max(co_aqi), max(no2_aqi), max(o3_aqi), max(so2_aqi)) IS NULL THEN NULL
            ELSE greatest(coalesce(max(co_aqi), -1e308), coalesce(max(no2_aqi), -1e308),
                          coalesce(max(o3_aqi), -1e308), coalesce(max(so2_aqi), -1e308)) END AS peak_aqi
FROM pairs GROUP BY fire_id, reading_date"""


def top_impact_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fires with the largest rise in nearby NO2 AQI from before to after their start."""
    top = S.top_k(fire_event_summary(spark, data_dir), "no2_delta", 10, ["fire_id"])
    return top.select(
        "impact_rank", "fire_id", "fire_name", "fire_size", "fire_size_class", "no2_pre", "no2_post", "no2_delta"
    )


TOP_IMPACT_FIRES_SQL = f"""{SUMMARY_CTES}
SELECT CAST(row_number() OVER (ORDER BY no2_delta DESC, fire_id) AS INTEGER) AS impact_rank,
       fire_id, fire_name, fire_size, fire_size_class, no2_pre, no2_post, no2_delta
FROM summary WHERE no2_delta IS NOT NULL
ORDER BY no2_delta DESC, fire_id LIMIT 10"""


def top_impact_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five counties whose readings rose most in NO2 AQI after nearby fires."""
    top = S.top_k(county_prepost_impact(spark, data_dir), "no2_delta", 5, ["state", "county"])
    return top.select("impact_rank", "state", "county", "n_fires", "no2_delta")


TOP_IMPACT_COUNTIES_SQL = f"""{STUDY_CTES},\n{COUNTY_CTE}
SELECT CAST(row_number() OVER (ORDER BY no2_delta DESC, state, county) AS INTEGER) AS impact_rank,
       state, county, n_fires, no2_delta
FROM county_impact WHERE no2_delta IS NOT NULL
ORDER BY no2_delta DESC, state, county LIMIT 5"""


def per_fire_worst_daily_no2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire and reading day, the whole pair row with the highest NO2 AQI, and the line count."""
    return S.top_row_per_group(
        inputs.pairs(spark, data_dir), ["fire_id", "reading_date"], "no2_aqi", ["reading_id"], count_col="n_lines"
    )


PER_FIRE_WORST_DAILY_NO2_SQL = f"""{STUDY_CTES}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY fire_id, reading_date) AS n_lines
  FROM pairs WINDOW w AS (PARTITION BY fire_id, reading_date ORDER BY no2_aqi DESC NULLS LAST, reading_id)
) WHERE rn = 1"""


def fire_weighted_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlations of fire size with post-fire AQI and its change, each fire weighing once."""
    return S.size_weighted_correlations(fire_event_summary(spark, data_dir))


FIRE_WEIGHTED_CORRELATIONS_SQL = f"""{SUMMARY_CTES}
SELECT count(*) AS n_fires, """ + ", ".join(
    f"{corr_sql('fire_size', f'{p}_post')} AS corr_size_{p}_post, {corr_sql('fire_size', f'{p}_delta')} AS corr_size_{p}_delta"
    for p in POLLUTANTS
) + "\nFROM summary"


def prepost_paired_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pollutant: whether AQI near fires rises after their start, as a paired t statistic."""
    return S.paired_test(spark, fire_event_summary(spark, data_dir))


PREPOST_PAIRED_TEST_SQL = f"""{SUMMARY_CTES},
stacked AS (
  """ + "\n  UNION ALL ".join(f"SELECT '{p}' AS pollutant, {p}_delta AS delta FROM summary" for p in POLLUTANTS) + """
),
names AS (SELECT * FROM (VALUES ('co'), ('no2'), ('o3'), ('so2')) t(pollutant)),
agg AS (
  SELECT pollutant, count(delta) AS n_fires, avg(delta) AS mean_delta,
         CASE WHEN count(delta) >= 2 THEN stddev_samp(delta) END AS sd_delta
  FROM stacked GROUP BY pollutant
)
SELECT n.pollutant, coalesce(a.n_fires, 0) AS n_fires, a.mean_delta, a.sd_delta,
       CASE WHEN a.sd_delta IS NOT NULL AND a.sd_delta <> 0 THEN a.mean_delta / (a.sd_delta / sqrt(a.n_fires)) END AS t_stat
FROM names n LEFT JOIN agg a USING (pollutant)"""


def cross_state_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Study fires paired with nearby readings of any study state, so monitors across a border count."""
    return build_pairs(inputs.fires(spark, data_dir), inputs.readings(spark, data_dir), DEFAULT.with_(same_state=False))


_ANY_STATE_CTES = f"WITH {CLEAN_FIRES_CTE},\n{CLEAN_READINGS_CTE}"

CROSS_STATE_PAIRS_SQL = f"{_ANY_STATE_CTES},\n{pairs_cte(same_state=False)}\nSELECT * FROM pairs"


def wide_radius_band_aqi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean AQI per distance band with fires paired to readings up to 75 miles away, any state."""
    cfg = DEFAULT.with_(same_state=False, radius_miles=75.0)
    pairs = build_pairs(inputs.fires(spark, data_dir), inputs.readings(spark, data_dir), cfg)
    return band_averages(pairs, count_col="n_pairs")


WIDE_RADIUS_BAND_AQI_SQL = f"""{_ANY_STATE_CTES},\n{pairs_cte(miles=75, same_state=False)}
SELECT CASE WHEN distance_miles < 10 THEN 'Under 10 miles'
            WHEN distance_miles BETWEEN 10 AND 50 THEN '10–50 miles'
            ELSE 'Over 50 miles' END AS distance_category,
       count(*) AS n_pairs, avg(co_aqi) AS avg_co_aqi, avg(no2_aqi) AS avg_no2_aqi,
       avg(o3_aqi) AS avg_o3_aqi, avg(so2_aqi) AS avg_so2_aqi
FROM pairs GROUP BY 1 ORDER BY 1"""


def nearest_fire_per_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each paired reading line attributed to its nearest study fire, with its number of fires."""
    return S.nearest_event_per_reading(inputs.pairs(spark, data_dir))


NEAREST_FIRE_PER_READING_SQL = f"""{STUDY_CTES}
SELECT reading_id, any_value(site_id) AS site_id, any_value(reading_date) AS reading_date,
       arg_min(fire_id, (distance_miles, fire_id)) AS fire_id, min(distance_miles) AS distance_miles,
       arg_min(day_offset, (distance_miles, fire_id)) AS day_offset, count(DISTINCT fire_id) AS n_fires
FROM pairs GROUP BY reading_id"""


#: With more copies of one pair than this, almost every pair could have a drawn one.
MOST_COPIES = 20


def pairs_stratified_sample(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 17) -> DataFrame:
    """About a tenth of the pairs within each distance band, each row kept independently.

    One probability for all rows keeps every band's share.  The draw is a hash of the seed, the pair and
    the number of the copy, so it doesn't depend on how the rows are laid out, and repeated rows
    are drawn independently.  Pairs of which no copy can be drawn go before the copies are numbered, so
    little more than the sample is shuffled.
    """
    pairs = inputs.pairs(spark, data_dir).withColumn("distance_category", distance_band("distance_miles"))
    columns = pairs.columns
    drawn = lambda copy: F.pmod(F.xxhash64(F.lit(seed), "fire_id", "reading_id", copy), F.lit(1_000_000)) < fraction * 1_000_000
    most = lambda rows, key: rows.groupBy(key).count().agg(F.max("count")).first()[0] or 0
    copies = most(study_fires(inputs.fires(spark, data_dir)), "fire_id") * most(study_readings(inputs.readings(spark, data_dir)), "reading_id")
    if 0 < copies <= MOST_COPIES:
        pairs = pairs.where(F.exists(F.sequence(F.lit(1), F.lit(copies).cast("int")), drawn))
    copy = F.row_number().over(Window.partitionBy("fire_id", "reading_id").orderBy("distance_miles", "day_offset"))
    return pairs.withColumn("_copy", copy).where(drawn(F.col("_copy"))).select(columns)


# Distance ring of the control readings, in miles: at least the first, below the second.
CONTROL_MILES = (30.0, 60.0)


def control_site_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire: NO2 change near the fire minus the change at readings 30 to 60 miles away.

    Control readings follow every pairing rule except distance.  One join at the
    60-mile radius yields both near and control rows, and one aggregation per fire
    summarises both sides, a difference-in-differences.
    """
    pairs = build_pairs(inputs.fires(spark, data_dir), inputs.readings(spark, data_dir),
                        DEFAULT.with_(radius_miles=CONTROL_MILES[1]))
    return S.near_and_control(pairs, DEFAULT.radius_miles, CONTROL_MILES)


CONTROL_SITE_COMPARISON_SQL = f"""{STUDY_CTES},\n{pairs_cte('control', miles=60, min_miles=30)},
nd AS (SELECT fire_id, avg(CASE WHEN day_offset BETWEEN 1 AND 7 THEN no2_aqi END)
                       - avg(CASE WHEN day_offset BETWEEN -7 AND -1 THEN no2_aqi END) AS near_delta
       FROM pairs GROUP BY fire_id),
cd AS (SELECT fire_id, avg(CASE WHEN day_offset BETWEEN 1 AND 7 THEN no2_aqi END)
                       - avg(CASE WHEN day_offset BETWEEN -7 AND -1 THEN no2_aqi END) AS control_delta,
              count(*) AS n_control
       FROM control GROUP BY fire_id)
SELECT nd.fire_id, near_delta, control_delta, near_delta - control_delta AS did, coalesce(n_control, 0) AS n_control
FROM nd LEFT JOIN cd USING (fire_id)"""


# Pairing radii (miles) and day windows compared by the sensitivity report.
SENSITIVITY_RADII = (10, 20, 50)
SENSITIVITY_WINDOWS = (3, 7, 14)


def radius_window_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair counts, fires and mean NO2 change for each radius in (10, 20, 50) and window in (3, 7, 14).

    One join at the widest radius and window feeds all nine settings: each pair is
    exploded into the settings it satisfies, then summarised per setting and fire,
    then per setting; the nine-row grid keeps settings without pairs.
    """
    widest = DEFAULT.with_(radius_miles=float(max(SENSITIVITY_RADII)), days_before=max(SENSITIVITY_WINDOWS),
                           days_after=max(SENSITIVITY_WINDOWS))
    pairs = build_pairs(inputs.fires(spark, data_dir), inputs.readings(spark, data_dir), widest)
    grid = spark.createDataFrame(
        [(r, w) for r in SENSITIVITY_RADII for w in SENSITIVITY_WINDOWS], "radius_miles int, window_days int"
    )
    settings = F.array(*[
        F.struct(F.lit(r).alias("radius_miles"), F.lit(w).alias("window_days"))
        for r in SENSITIVITY_RADII for w in SENSITIVITY_WINDOWS
    ])
    cond = (F.col("distance_miles") < F.col("radius_miles")) & (F.abs(F.col("day_offset")) <= F.col("window_days"))
    tagged = (
        pairs.select("fire_id", "distance_miles", "day_offset", "no2_aqi", F.explode(settings).alias("_s"))
        .select("fire_id", "distance_miles", "day_offset", "no2_aqi", "_s.*")
        .where(cond)
    )
    pre = F.avg(F.when(F.col("day_offset").between(-F.col("window_days"), F.lit(-1)), F.col("no2_aqi")))
    post = F.avg(F.when(F.col("day_offset").between(F.lit(1), F.col("window_days")), F.col("no2_aqi")))
    per_fire = tagged.groupBy("radius_miles", "window_days", "fire_id").agg(
        F.count(F.lit(1)).alias("n"), (post - pre).alias("delta")
    )
    per_setting = per_fire.groupBy("radius_miles", "window_days").agg(
        F.sum("n").alias("n_pairs"), F.count(F.lit(1)).alias("n_fires"), F.avg("delta").alias("mean_no2_delta")
    )
    out = grid.join(per_setting, ["radius_miles", "window_days"], "left")
    return out.select(
        "radius_miles", "window_days",
        F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_pairs"),
        F.coalesce("n_fires", F.lit(0)).cast("long").alias("n_fires"),
        "mean_no2_delta",
    )


RADIUS_WINDOW_SENSITIVITY_SQL = f"""{_ANY_STATE_CTES},\n{pairs_cte('wide', miles=50, window=14)},
grid AS (SELECT r AS radius_miles, w AS window_days FROM (VALUES (10), (20), (50)) a(r), (VALUES (3), (7), (14)) b(w)),
tagged AS (SELECT g.radius_miles, g.window_days, p.* FROM wide p JOIN grid g
           ON p.distance_miles < g.radius_miles AND abs(p.day_offset) <= g.window_days),
per_fire AS (
  SELECT radius_miles, window_days, fire_id, count(*) AS n,
         avg(CASE WHEN day_offset BETWEEN 1 AND window_days THEN no2_aqi END)
         - avg(CASE WHEN day_offset BETWEEN -window_days AND -1 THEN no2_aqi END) AS delta
  FROM tagged GROUP BY ALL
),
per_setting AS (SELECT radius_miles, window_days, sum(n) AS n_pairs, count(*) AS n_fires, avg(delta) AS mean_no2_delta
                FROM per_fire GROUP BY ALL)
SELECT g.radius_miles, g.window_days, CAST(coalesce(n_pairs, 0) AS BIGINT) AS n_pairs,
       CAST(coalesce(n_fires, 0) AS BIGINT) AS n_fires, mean_no2_delta
FROM grid g LEFT JOIN per_setting USING (radius_miles, window_days)"""


def fire_cause_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire cause: fires, and the mean pre-to-post change per pollutant, each fire weighing once.

    Built on the per-fire summary, so a fire with many nearby lines counts as
    much as one with few; n_fires counts fires of the cause with at least one pair.
    """
    summary = S.event_summary(inputs.pairs(spark, data_dir))
    return summary.groupBy("stat_cause_descr").agg(
        F.count(F.lit(1)).alias("n_fires"),
        *[F.avg(f"{p}_delta").alias(f"mean_{p}_delta") for p in POLLUTANTS],
    )


FIRE_CAUSE_IMPACT_SQL = f"""{SUMMARY_CTES}
SELECT stat_cause_descr, count(*) AS n_fires, {", ".join(f"avg({p}_delta) AS mean_{p}_delta" for p in POLLUTANTS)}
FROM summary GROUP BY stat_cause_descr"""


def site_fire_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monitor site: study fires near its lines, pairs, and its NO2 AQI before and after them.

    The site-level view of the impact: pre and post are means over the site's
    pairs with day offset -7..-1 and +1..+7, and the change is post minus pre.
    """
    agg = inputs.pairs(spark, data_dir).groupBy("site_id").agg(
        F.count_distinct("fire_id").alias("n_fires"),
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.when(F.col("day_offset").between(*DEFAULT.pre_offsets), F.col("no2_aqi"))).alias("no2_pre"),
        F.avg(F.when(F.col("day_offset").between(*DEFAULT.post_offsets), F.col("no2_aqi"))).alias("no2_post"),
    )
    return agg.withColumn("no2_delta", F.col("no2_post") - F.col("no2_pre"))


SITE_FIRE_EXPOSURE_SQL = f"""{STUDY_CTES}
SELECT site_id, count(DISTINCT fire_id) AS n_fires, count(*) AS n_pairs,
       avg(CASE WHEN day_offset BETWEEN -7 AND -1 THEN no2_aqi END) AS no2_pre,
       avg(CASE WHEN day_offset BETWEEN 1 AND 7 THEN no2_aqi END) AS no2_post,
       avg(CASE WHEN day_offset BETWEEN 1 AND 7 THEN no2_aqi END)
       - avg(CASE WHEN day_offset BETWEEN -7 AND -1 THEN no2_aqi END) AS no2_delta
FROM pairs GROUP BY site_id"""


def multi_fire_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lines near one fire against lines near several: lines and mean NO2 AQI after the start.

    Each distinct paired line is classed by how many distinct fires it pairs with
    ('one' or 'several'); lines count once, and the NO2 mean is over lines paired
    on a post-start day (offset +1..+7) with at least one of their fires.
    """
    pairs = inputs.pairs(spark, data_dir)
    per_line = pairs.groupBy("reading_id").agg(
        F.count_distinct("fire_id").alias("_fires"),
        F.any_value("no2_aqi").alias("no2_aqi"),
        F.max(F.col("day_offset").between(*DEFAULT.post_offsets)).alias("_post"),
    )
    group = F.when(F.col("_fires") > 1, "several").otherwise("one")
    return per_line.groupBy(group.alias("fires_near")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg(F.when(F.col("_post"), F.col("no2_aqi"))).alias("mean_post_no2_aqi"),
    )


MULTI_FIRE_LINES_SQL = f"""{STUDY_CTES},
per_line AS (SELECT reading_id, count(DISTINCT fire_id) AS fires, any_value(no2_aqi) AS no2_aqi,
                    bool_or(day_offset BETWEEN 1 AND 7) AS post FROM pairs GROUP BY reading_id)
SELECT CASE WHEN fires > 1 THEN 'several' ELSE 'one' END AS fires_near, count(*) AS n_lines,
       avg(CASE WHEN post THEN no2_aqi END) AS mean_post_no2_aqi
FROM per_line GROUP BY 1"""


def fire_exposure_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per county and day: study fires near its reporting sites, against its mean NO2 AQI.

    A fire counts for a county on a day when it started on that day or in the 7
    days before and lies within the study radius of a line the county's sites
    reported that day (the pairs with day offset 0..7).  Every county-day whose whole
    preceding week lies in the study period appears, with 0 fires when none was near,
    so exposed and unexposed days can be compared.  Lines are counted once however often they were
    delivered; the mean skips NULL NO2 values.

    Both sides are aggregates keyed by (state, county, day): the line side
    de-duplicates on reading_id first (an even shuffle whatever the county sizes)
    and then aggregates partially, and the fire side counts distinct fires through
    a partial aggregate on (state, county, day, fire), so no hot county-day is ever
    gathered whole in one task.
    """
    first, last = DEFAULT.period
    covered = F.col("reading_date").between(first + timedelta(DEFAULT.days_after), last)
    lines = distinct_lines(study_readings(inputs.readings(spark, data_dir), DEFAULT).where(covered))
    days = lines.groupBy("state", "county", "reading_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.avg("no2_aqi").alias("mean_no2_aqi"),
    )
    exposure = (
        inputs.pairs(spark, data_dir)
        .where(F.col("day_offset").between(0, DEFAULT.days_after))
        .groupBy("state", "county", "reading_date")
        .agg(F.count_distinct("fire_id").alias("n_fires"))
        .select(*[F.col(c).alias(f"_e_{c}") for c in ("state", "county", "reading_date")], "n_fires")
    )
    cond = [days[c].eqNullSafe(F.col(f"_e_{c}")) for c in ("state", "county", "reading_date")]
    return days.join(exposure, cond, "left").select(
        "state", "county", "reading_date",
        F.coalesce(F.col("n_fires"), F.lit(0)).alias("n_fires"),
        "n_lines", "mean_no2_aqi",
    )


FIRE_EXPOSURE_DAYS_SQL = f"""{STUDY_CTES},
study_lines AS (
  SELECT DISTINCT ON (reading_id) reading_id, state, county, reading_date, no2_aqi
  FROM clean_readings
  WHERE co_aqi IS NOT NULL AND NOT isnan(co_aqi) AND so2_aqi IS NOT NULL AND NOT isnan(so2_aqi)
    AND reading_date BETWEEN DATE '2014-05-09' AND DATE '2014-06-02'
),
days AS (
  SELECT state, county, reading_date, count(*) AS n_lines, avg(no2_aqi) AS mean_no2_aqi
  FROM study_lines GROUP BY state, county, reading_date
),
exposure AS (
  SELECT state, county, reading_date, count(DISTINCT fire_id) AS n_fires
  FROM pairs WHERE day_offset BETWEEN 0 AND 7 GROUP BY state, county, reading_date
)
SELECT d.state, d.county, d.reading_date, coalesce(e.n_fires, 0) AS n_fires, d.n_lines, d.mean_no2_aqi
FROM days d LEFT JOIN exposure e
  ON d.state IS NOT DISTINCT FROM e.state AND d.county IS NOT DISTINCT FROM e.county
 AND d.reading_date = e.reading_date"""
