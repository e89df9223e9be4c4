"""Reports over the reading feed: trends, rollups, site-day series and feed quality.

Lines sharing a reading_id are copies; jobs that count lines take distinct lines
first (a shuffle on reading_id, which spreads evenly whatever the skew of sites,
counties or dates), then aggregate with partial aggregation before the next shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.config import POLLUTANTS
from emberlens.functions.dates import month_start, parse_month_day_year, utc_date
from emberlens.functions.geo import haversine_miles
from emberlens.functions.measures import aqi_category, dominant_pollutant, overall_aqi, present, value_or_null


def _mean(col: str) -> Column:
    return F.avg(value_or_null(col))


def _max(col: str) -> Column:
    return F.max(value_or_null(col))


def daily_trend(lines: DataFrame) -> DataFrame:
    """Per reading date and state: lines, distinct sites, mean and max AQI per pollutant."""
    stats = []
    for p in POLLUTANTS:
        stats += [_mean(f"{p}_aqi").alias(f"mean_{p}_aqi"), _max(f"{p}_aqi").alias(f"max_{p}_aqi")]
    return lines.groupBy("reading_date", "state").agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("site_id").alias("n_sites"), *stats
    )


def trend(lines: DataFrame, measures: Sequence[str] = ("co_aqi", "no2_aqi", "o3_aqi", "so2_aqi"),
          grain: str = "day", by: Sequence[str] = ()) -> DataFrame:
    """Per period ('day', 'week', 'month', 'quarter' or 'year') and group: lines, sites, mean and max.

    NaN counts as missing.  The period is the first day of the reading date's
    period, as a date.
    """
    period = F.col("reading_date") if grain == "day" else F.date_trunc(grain, "reading_date").cast("date")
    stats = []
    for m in measures:
        stats += [_mean(m).alias(f"mean_{m}"), _max(m).alias(f"max_{m}")]
    return lines.groupBy(period.alias("period"), *by).agg(
        F.count(F.lit(1)).alias("n_readings"), F.count_distinct("site_id").alias("n_sites"), *stats
    )


def monthly_trend(lines: DataFrame) -> DataFrame:
    """Per month, state and county: lines, sites, mean AQI per pollutant and worst NO2 AQI."""
    return lines.groupBy(month_start("reading_date").alias("month"), "state", "county").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.count_distinct("site_id").alias("n_sites"),
        *[_mean(f"{p}_aqi").alias(f"mean_{p}_aqi") for p in POLLUTANTS],
        _max("no2_aqi").alias("max_no2_aqi"),
    )


def region_rollup(lines: DataFrame) -> DataFrame:
    """Counts and NO2 / CO mean and max per county, per state and overall, in one rollup."""
    agg = lines.rollup("state", "county").agg(
        F.grouping_id().alias("_gid"),
        F.count(F.lit(1)).alias("n_readings"),
        _mean("no2_aqi").alias("mean_no2_aqi"), _max("no2_aqi").alias("max_no2_aqi"),
        _mean("co_aqi").alias("mean_co_aqi"), _max("co_aqi").alias("max_co_aqi"),
    )
    level = F.when(F.col("_gid") == 0, "county").when(F.col("_gid") == 1, "state").otherwise("all")
    return agg.select(level.alias("level"), "state", "county", "n_readings", "mean_no2_aqi", "max_no2_aqi",
                      "mean_co_aqi", "max_co_aqi")


def site_daily_summary(lines: DataFrame) -> DataFrame:
    """One row per site and day: lines, largest AQI and mean concentration per pollutant."""
    return lines.groupBy("site_id", "reading_date").agg(
        F.count(F.lit(1)).alias("n_lines"),
        *[_max(f"{p}_aqi").alias(f"max_{p}_aqi") for p in POLLUTANTS],
        *[_mean(f"{p}_mean").alias(f"mean_{p}_mean") for p in POLLUTANTS],
    )


def geocode_fill(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Reading coordinates, filled from the site registry when either is NULL or NaN.

    Both coordinates come from one source; a line without a registry entry keeps
    NULLs.  The registry has one row per site_id, so the left join adds no rows.
    """
    reg = sites.select("site_id", F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"))
    ok = present("final_latitude") & present("final_longitude")
    j = lines.select("reading_id", "site_id", "final_latitude", "final_longitude").join(reg, "site_id", "left")
    return j.select(
        "reading_id", "site_id",
        F.when(ok, F.col("final_latitude")).otherwise(F.col("_slat")).alias("latitude"),
        F.when(ok, F.col("final_longitude")).otherwise(F.col("_slon")).alias("longitude"),
        (~ok).alias("filled"),
    )


def overall_daily_aqi(lines: DataFrame) -> DataFrame:
    """Each line's overall AQI (highest of its four) and the pollutant that sets it."""
    aqis = [f"{p}_aqi" for p in POLLUTANTS]
    return lines.select(
        "reading_id", "site_id", "reading_date",
        overall_aqi(*aqis).alias("overall_aqi"),
        dominant_pollutant(POLLUTANTS, aqis).alias("dominant"),
    )


def category_days(overall: DataFrame, sites: DataFrame) -> DataFrame:
    """Site-days per AQI category, county and year; a site-day takes its largest overall AQI."""
    days = overall.where(F.col("overall_aqi").isNotNull()).groupBy("site_id", "reading_date").agg(
        F.max("overall_aqi").alias("aqi")
    )
    reg = sites.select("site_id", "state", "county")
    return days.join(reg, "site_id").groupBy(
        "state", "county", F.year("reading_date").alias("year"), aqi_category("aqi").alias("category")
    ).agg(F.count(F.lit(1)).alias("n_site_days"))


def daily_site_values(lines: DataFrame, measure: str = "no2_aqi", name: str = "daily_no2") -> DataFrame:
    """Per site and day, the mean of the measure over its lines (NaN skipped); days without one drop."""
    return (
        lines.groupBy("site_id", "reading_date")
        .agg(_mean(measure).alias(name))
        .where(F.col(name).isNotNull())
    )


def rolling_mean(daily: DataFrame, value: str = "daily_no2", days: int = 7) -> DataFrame:
    """Mean of each site's daily values over the `days` calendar days ending on each day.

    The window is a range over the day number, so gaps in reporting shorten it; a
    site's partition holds at most one row per day, which bounds its size.
    """
    w = Window.partitionBy("site_id").orderBy(F.unix_date("reading_date")).rangeBetween(-(days - 1), 0)
    return daily.select(
        "site_id", "reading_date", value,
        F.avg(value).over(w).alias("rolling_mean"),
        F.count(value).over(w).cast("int").alias("n_days"),
    )


def day_over_day(daily: DataFrame, value: str = "daily_no2") -> DataFrame:
    """Each site-day's change from the site's previous reporting day."""
    w = Window.partitionBy("site_id").orderBy("reading_date")
    prev_date = F.lag("reading_date").over(w)
    prev = F.lag(value).over(w)
    out = daily.select("site_id", "reading_date", value, prev_date.alias("prev_date"), prev.alias("prev_no2"))
    return out.select(
        "*",
        F.datediff("reading_date", "prev_date").alias("gap_days"),
        (F.col(value) - F.col("prev_no2")).alias("change"),
    )


# Reading columns whose values below zero are invalid.
NON_NEGATIVE = tuple(f"{p}_{k}" for p in ("co", "so2", "o3", "no2") for k in ("aqi", "mean"))


def _invalid(name: str, dtype: str) -> Column:
    c = F.col(name)
    if name == "date_local":
        return c.isNotNull() & parse_month_day_year(c).isNull()
    if name == "final_latitude":
        return c.isNotNull() & ((c < -90) | (c > 90))
    if name == "final_longitude":
        return c.isNotNull() & ((c < -180) | (c > 180))
    if name in NON_NEGATIVE:
        return c.isNotNull() & (c < 0)
    return F.lit(False)


def quality_profile(readings: DataFrame) -> DataFrame:
    """Per column of the feed: lines, NULLs, NaNs, invalid values and distinct values.

    NULL, NaN and invalid counts come from one pass; each column's distinct count is
    its own small aggregation over that one column, so no step carries all columns
    through the expansion Spark uses for many distinct aggregates at once.
    """
    fields = [(f.name, f.dataType.simpleString()) for f in readings.schema.fields]
    counts = []
    for name, dtype in fields:
        c = F.col(name)
        nan = F.count_if(F.isnan(c)) if dtype in ("double", "float") else F.lit(0)
        counts += [
            F.count_if(c.isNull()).alias(f"{name}__null"),
            nan.cast("long").alias(f"{name}__nan"),
            F.count_if(_invalid(name, dtype)).alias(f"{name}__invalid"),
        ]
    wide = readings.agg(F.count(F.lit(1)).alias("n_rows"), *counts)
    stack = "stack({n}, {items}) AS (column_name, n_null, n_nan, n_invalid)".format(
        n=len(fields),
        items=", ".join(f"'{n}', `{n}__null`, `{n}__nan`, `{n}__invalid`" for n, _ in fields),
    )
    tall = wide.select("n_rows", F.expr(stack))
    distincts = None
    for name, _ in fields:
        d = readings.select(F.col(name).alias("_v")).where(F.col("_v").isNotNull()).distinct().agg(
            F.lit(name).alias("column_name"), F.count(F.lit(1)).alias("n_distinct")
        )
        distincts = d if distincts is None else distincts.unionByName(d)
    return tall.join(distincts, "column_name").select(
        "column_name", "n_rows", "n_null", F.col("n_nan").cast("long").alias("n_nan"), "n_invalid", "n_distinct"
    )


def late_arrivals(lines: DataFrame, late_days: int = 2) -> DataFrame:
    """Per state and month of reading: lines, late lines, worst and mean lateness in days."""
    lateness = F.datediff(utc_date("received_at"), F.col("reading_date"))
    return lines.withColumn("_late", lateness).groupBy("state", month_start("reading_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_late") > late_days).cast("long").alias("n_late"),
        F.max("_late").alias("max_lateness_days"),
        F.avg("_late").alias("mean_lateness_days"),
    )


def approx_sites(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per state and month: exact line count and an HyperLogLog++ estimate of distinct sites."""
    return lines.groupBy("state", month_start("reading_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.approx_count_distinct("site_id", rsd).alias("n_sites_approx"),
    )


def approx_quantiles(lines: DataFrame, measure: str = "no2_aqi", accuracy: int = 10000) -> DataFrame:
    """Per state, county and month: exact count and approximate median and 90th percentile.

    `percentile_approx` keeps a bounded sketch per group and merges partial sketches,
    so a hot county never gathers its values in one place; with accuracy 10000 the
    rank error is at most 1/10000 of the group.
    """
    vals = lines.where(present(measure))
    q = F.percentile_approx(measure, [0.5, 0.9], accuracy)
    agg = vals.groupBy("state", "county", month_start("reading_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_values"), q.alias("_q")
    )
    return agg.select("state", "county", "month", "n_values", F.col("_q")[0].alias("median_no2"),
                      F.col("_q")[1].alias("p90_no2"))


def by_land_use(lines: DataFrame, sites: DataFrame) -> DataFrame:
    """Per land use and setting of the monitor site: sites, lines and mean AQI."""
    reg = sites.select("site_id", "land_use", "location_setting")
    return lines.join(reg, "site_id").groupBy("land_use", "location_setting").agg(
        F.count_distinct("site_id").alias("n_sites"),
        F.count(F.lit(1)).alias("n_lines"),
        _mean("co_aqi").alias("mean_co_aqi"), _mean("no2_aqi").alias("mean_no2_aqi"), _mean("o3_aqi").alias("mean_o3_aqi"),
    )


def worst_sites(daily: DataFrame, k: int = 3, value: str = "daily_no2") -> DataFrame:
    """Per month, the k sites with the highest mean daily value, ties by lower site_id.

    row_number() <= k becomes a WindowGroupLimit that trims each month to k rows per
    task before the shuffle.
    """
    monthly = daily.groupBy(month_start("reading_date").alias("month"), "site_id").agg(
        F.avg(value).alias("monthly_mean_no2"), F.count(F.lit(1)).alias("n_days")
    )
    w = Window.partitionBy("month").orderBy(F.desc("monthly_mean_no2"), F.asc("site_id"))
    ranked = monthly.withColumn("site_rank", F.row_number().over(w)).where(F.col("site_rank") <= k)
    return ranked.select("month", "site_rank", "site_id", "monthly_mean_no2", "n_days")


def reporting_gaps(lines: DataFrame) -> DataFrame:
    """Per site: first and last reporting date, days reported and the longest silence."""
    days = lines.select("site_id", "reading_date").distinct()
    w = Window.partitionBy("site_id").orderBy("reading_date")
    gaps = days.withColumn("_gap", F.datediff("reading_date", F.lag("reading_date").over(w)) - 1)
    return gaps.groupBy("site_id").agg(
        F.min("reading_date").alias("first_date"),
        F.max("reading_date").alias("last_date"),
        F.count(F.lit(1)).alias("n_days"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
    )


def site_mismatches(lines: DataFrame, sites: DataFrame, moved_miles: float = 0.1) -> DataFrame:
    """Lines whose state, county or position disagrees with their site's registry entry."""
    reg = sites.select("site_id", F.col("state").alias("_sstate"), F.col("county").alias("_scounty"),
                       F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"))
    j = lines.join(reg, "site_id")
    located = present("final_latitude") & present("final_longitude")
    dist = F.when(located, haversine_miles("final_latitude", "final_longitude", "_slat", "_slon"))
    out = j.select(
        "reading_id", "site_id",
        (~F.col("state").eqNullSafe(F.col("_sstate"))).alias("state_differs"),
        (~F.col("county").eqNullSafe(F.col("_scounty"))).alias("county_differs"),
        dist.alias("distance_miles"),
    ).withColumn("moved", F.coalesce(F.col("distance_miles") >= moved_miles, F.lit(False)))
    return out.where(F.col("state_differs") | F.col("county_differs") | F.col("moved")).select(
        "reading_id", "site_id", "state_differs", "county_differs", "moved", "distance_miles"
    )
