"""Column-level functions: each takes and returns `pyspark.sql.Column` expressions.

Everything here is a composition of built-in Spark expressions, so it stays inside
whole-stage code generation and never calls Python per row.
"""

from emberlens.functions.dates import (
    month_start,
    parse_iso_date,
    parse_month_day_year,
    utc_date,
)
from emberlens.functions.geo import haversine_miles
from emberlens.functions.measures import (
    aqi_category,
    distance_band,
    dominant_pollutant,
    missing,
    overall_aqi,
    present,
    size_class,
    within,
)

__all__ = [
    "aqi_category", "distance_band", "dominant_pollutant", "haversine_miles",
    "missing", "month_start", "overall_aqi", "parse_iso_date", "parse_month_day_year",
    "present", "size_class", "utc_date", "within",
]
