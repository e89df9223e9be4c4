"""Cleaning and validation of the fire registry and the reading feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlens.config import DEFAULT, StudyConfig
from emberlens.functions.dates import parse_iso_date, parse_month_day_year, year_suffix_possible
from emberlens.functions.measures import missing, present


def recode(col: Column | str, mapping: dict) -> Column:
    """Replace exact matches of the mapping's keys by its values; others pass through."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for src, dst in mapping.items():
        expr = F.when(c == F.lit(src), F.lit(dst)) if expr is None else expr.when(c == F.lit(src), F.lit(dst))
    return c if expr is None else expr.otherwise(c)


def with_reading_date(readings: DataFrame) -> DataFrame:
    """Add `reading_date`, the local date read as month/day/two-digit year."""
    return readings.withColumn("reading_date", parse_month_day_year("date_local"))


READING_COLUMNS = (
    "reading_id", "site_id", "reading_date", "co_aqi", "co_mean", "so2_aqi", "so2_mean",
    "o3_aqi", "o3_mean", "no2_aqi", "no2_mean", "final_latitude", "final_longitude",
    "state", "county", "received_at",
)


def located(readings: DataFrame) -> Column:
    return present("final_latitude") & present("final_longitude")


def clean_readings(readings: DataFrame, config: StudyConfig = DEFAULT, keep: tuple = ()) -> DataFrame:
    """Reading lines the study can use: parsed date, both coordinates, a study state.

    Lines whose date does not parse are kept with a NULL `reading_date`; repeated
    lines are kept.  The state test is exact, so 'CALIFORNIA' or 'Arizona ' fail.
    """
    out = readings.where(
        F.col("state").isin(list(config.study_states))
        & present("final_latitude")
        & present("final_longitude")
    )
    extra = [c for c in keep if c not in READING_COLUMNS]
    return with_reading_date(out).select(*READING_COLUMNS, *extra)


def distinct_lines(readings: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """One row per `reading_id`; lines sharing an id are identical copies.

    Name the `columns` that are needed, if not all: those few are then made distinct by hash, without a sort.
    """
    if columns:
        return readings.select("reading_id", *columns).distinct()
    return readings.dropDuplicates(["reading_id"])


def reading_quarantine(readings: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Each rejected reading line with the first check it fails.

    Checks, in order: 'no_date' (date_local is not month/day/two-digit year),
    'no_location' (a coordinate is NULL or NaN), 'other_state' (state is not
    exactly one of the study states).
    """
    reason = (
        F.when(parse_month_day_year("date_local").isNull(), F.lit("no_date"))
        .when(missing("final_latitude") | missing("final_longitude"), F.lit("no_location"))
        .when(~F.coalesce(F.col("state").isin(list(config.study_states)), F.lit(False)), F.lit("other_state"))
    )
    return (
        readings.select("reading_id", "site_id", "date_local", "state", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


FIRE_COLUMNS = (
    "fire_id", "objectid", "fire_name", "discovery_date", "fire_year", "stat_cause_code",
    "stat_cause_descr", "cont_date", "fire_size", "fire_size_class", "latitude", "longitude",
    "fire_state", "fire_county", "fips_name", "start_date",
)


def clean_fires(fires: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Standardised fire records: recoded state, renamed keys, parsed dates; no row dropped."""
    return fires.select(
        "fire_id", "objectid", "fire_name",
        parse_iso_date("discovery_date").alias("discovery_date"),
        "fire_year", "stat_cause_code", "stat_cause_descr",
        parse_iso_date("cont_date").alias("cont_date"),
        "fire_size", "fire_size_class", "latitude", "longitude",
        recode("state", config.state_recode).alias("fire_state"),
        F.col("county").alias("fire_county"),
        "fips_name",
        parse_iso_date("start_date").alias("start_date"),
    )


def study_fires(fires: DataFrame, config: StudyConfig = DEFAULT) -> DataFrame:
    """Cleaned fires inside the study's year range and start period (NULL fails)."""
    out = clean_fires(fires, config)
    if config.years is not None:
        out = out.where(F.col("fire_year").between(*config.years))
    if config.period is not None:
        out = out.where(F.col("start_date").between(F.lit(config.period[0]), F.lit(config.period[1])))
    return out


def study_readings(readings: DataFrame, config: StudyConfig = DEFAULT, keep: tuple = ()) -> DataFrame:
    """Cleaned readings that can pair: required measures present and a usable date.

    The date range is the study period widened by the day window; Catalyst cannot
    infer it across the join on its own.
    """
    pushed = (
        F.col("state").isin(list(config.study_states))
        & F.col("final_latitude").isNotNull()
        & F.col("final_longitude").isNotNull()
    )
    for m in config.required_measures:
        pushed = pushed & F.col(m).isNotNull()
    rng = config.reading_date_range()
    if rng is not None:
        suffix = year_suffix_possible("date_local", rng[0].year, rng[1].year)
        if suffix is not None:
            pushed = pushed & suffix
    out = clean_readings(readings.where(pushed), config, tuple(keep))
    for m in config.required_measures:
        out = out.where(present(m))
    out = out.where(F.col("reading_date").isNotNull())
    if rng is not None:
        out = out.where(F.col("reading_date").between(F.lit(rng[0]), F.lit(rng[1])))
    return out


def fire_quarantine(fires: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Each failing fire record with the first check it fails.

    Checks, in order: 'no_start' (start_date holds no ISO date), 'no_location',
    'unknown_state' (not exactly a code of the code table), 'year_mismatch'
    (fire_year NULL or not the year of discovery_date), 'bad_size' (NULL, NaN or
    not above 0).  The code table is a fixed lookup, so it is broadcast.
    """
    codes = state_codes.select(F.col("state_code").alias("_code")).distinct()
    joined = fires.join(F.broadcast(codes), fires["state"] == codes["_code"], "left")
    disc = parse_iso_date("discovery_date")
    reason = (
        F.when(parse_iso_date("start_date").isNull(), F.lit("no_start"))
        .when(missing("latitude") | missing("longitude"), F.lit("no_location"))
        .when(F.col("_code").isNull(), F.lit("unknown_state"))
        .when(
            F.col("fire_year").isNull() | ~F.coalesce(F.col("fire_year") == F.year(disc), F.lit(False)),
            F.lit("year_mismatch"),
        )
        .when(missing("fire_size") | ~(F.col("fire_size") > 0), F.lit("bad_size"))
    )
    return (
        joined.select("fire_id", "state", "start_date", "fire_year", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def normalise_fire_states(fires: DataFrame, state_codes: DataFrame) -> DataFrame:
    """Map each fire's state code to its name, ignoring case and surrounding blanks."""
    codes = state_codes.select(
        F.col("state_code").alias("_code"), F.col("state_name")
    ).dropDuplicates(["_code"])
    norm = fires.select(
        "fire_id",
        F.col("state").alias("raw_state"),
        F.upper(F.regexp_replace(F.col("state"), r"^\s+|\s+$", "")).alias("state_code"),
    )
    return norm.join(F.broadcast(codes), norm["state_code"] == codes["_code"], "left").select(
        "fire_id", "raw_state", "state_code", "state_name"
    )


def reason_counts(rejected: DataFrame) -> DataFrame:
    """Rejected rows per reason, for a quarantine report."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows"))
