"""Explicit schemas of the input tables and of the pairs table.

Inputs are always read with these schemas, never inferred, so a changed or
malformed file fails at read time instead of silently changing types.
"""

from pyspark.sql import types as T

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType()
_DATE, _TS, _B = T.DateType(), T.TimestampType(), T.BooleanType()


def struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, typ, True) for name, typ in fields])


WILDFIRES = struct(
    ("fire_id", _L), ("objectid", _L), ("source_reporting_unit_name", _S), ("fire_name", _S),
    ("discovery_date", _S), ("discovery_doy", _I), ("fire_year", _I), ("stat_cause_code", _S),
    ("stat_cause_descr", _S), ("cont_doy", _I), ("cont_date", _S), ("fire_size", _D),
    ("fire_size_class", _S), ("latitude", _D), ("longitude", _D), ("state", _S), ("county", _S),
    ("fips_name", _S), ("start_date", _S),
)

AQ_READINGS = struct(
    ("reading_id", _L), ("site_id", _L), ("date_local", _S),
    ("co_aqi", _D), ("co_mean", _D), ("so2_aqi", _D), ("so2_mean", _D),
    ("o3_aqi", _D), ("o3_mean", _D), ("no2_aqi", _D), ("no2_mean", _D),
    ("final_latitude", _D), ("final_longitude", _D), ("state", _S), ("county", _S),
    ("received_at", _TS),
)

MONITOR_SITES = struct(
    ("site_id", _L), ("site_name", _S), ("city", _S), ("county", _S), ("state", _S),
    ("state_code", _S), ("latitude", _D), ("longitude", _D), ("elevation_m", _D),
    ("land_use", _S), ("location_setting", _S), ("opened_on", _DATE),
)

FIRE_UPDATES = struct(
    ("update_id", _L), ("fire_id", _L), ("revised_at", _TS), ("action", _S),
    ("fire_size", _D), ("fire_size_class", _S), ("cont_date", _S), ("cont_doy", _I),
    ("fire_name", _S), ("reporting_unit", _S),
)

STATE_CODES = struct(("state_code", _S), ("state_name", _S))

SIZE_CLASSES = struct(("size_class", _S), ("min_acres", _D), ("below_acres", _D))

TABLES = {
    "wildfires": WILDFIRES,
    "aq_readings": AQ_READINGS,
    "monitor_sites": MONITOR_SITES,
    "fire_updates": FIRE_UPDATES,
    "state_codes": STATE_CODES,
    "size_classes": SIZE_CLASSES,
    "border_fires": WILDFIRES,
    "border_readings": AQ_READINGS,
}

# Fire columns carried into every pair, in output order.
PAIR_FIRE_COLUMNS = (
    "fire_id", "objectid", "fire_name", "fire_year", "stat_cause_descr", "fire_size",
    "fire_size_class", "latitude", "longitude", "fire_state", "start_date",
)

# Reading columns carried into every pair, in output order.
PAIR_READING_COLUMNS = (
    "reading_id", "site_id", "reading_date", "co_aqi", "co_mean", "so2_aqi", "so2_mean",
    "o3_aqi", "o3_mean", "no2_aqi", "no2_mean", "final_latitude", "final_longitude",
    "state", "county",
)

# Columns the join itself derives.
PAIR_DERIVED_COLUMNS = ("distance_miles", "day_offset", "fire_month")

PAIR_COLUMNS = PAIR_FIRE_COLUMNS + PAIR_READING_COLUMNS + PAIR_DERIVED_COLUMNS

# Declared types of the persistent pairs table.
PAIRS = struct(
    ("fire_id", _L), ("objectid", _L), ("fire_name", _S), ("fire_year", _I),
    ("stat_cause_descr", _S), ("fire_size", _D), ("fire_size_class", _S), ("latitude", _D),
    ("longitude", _D), ("fire_state", _S), ("start_date", _DATE), ("reading_id", _L),
    ("site_id", _L), ("reading_date", _DATE), ("co_aqi", _D), ("co_mean", _D), ("so2_aqi", _D),
    ("so2_mean", _D), ("o3_aqi", _D), ("o3_mean", _D), ("no2_aqi", _D), ("no2_mean", _D),
    ("final_latitude", _D), ("final_longitude", _D), ("state", _S), ("county", _S),
    ("distance_miles", _D), ("day_offset", _I), ("fire_month", _I),
)

# The eight pollutant columns; reports that describe a pair without its levels drop them.
MEASURE_COLUMNS = (
    "co_aqi", "co_mean", "so2_aqi", "so2_mean", "o3_aqi", "o3_mean", "no2_aqi", "no2_mean",
)
