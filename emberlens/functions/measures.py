"""Measure-level helpers: presence tests, banding, classes and the overall AQI."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def present(col: Column | str) -> Column:
    """True when a double value is neither NULL nor NaN."""
    c = _c(col)
    return c.isNotNull() & ~F.isnan(c)


def missing(col: Column | str) -> Column:
    """True when a double value is NULL or NaN."""
    return ~present(col)


def value_or_null(col: Column | str) -> Column:
    """The value, with NaN turned into NULL so aggregates skip it."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def within(col: Column | str, lo, hi) -> Column:
    """Inclusive range test; NULL bounds mean no limit on that side."""
    c = _c(col)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (c >= F.lit(lo))
    if hi is not None:
        cond = cond & (c <= F.lit(hi))
    return cond & c.isNotNull()


# Labels of the distance bands; the middle one uses an en dash (U+2013).
BAND_UNDER = "Under {lo:g} miles"
BAND_MIDDLE = "{lo:g}–{hi:g} miles"
BAND_OVER = "Over {hi:g} miles"


def distance_band(col: Column | str, edges: tuple[float, float] = (10.0, 50.0)) -> Column:
    """Band label of a distance: below lo, lo to hi inclusive, or anything else (NULL too)."""
    lo, hi = edges
    c = _c(col)
    return (
        F.when(c < F.lit(lo), F.lit(BAND_UNDER.format(lo=lo)))
        .when((c >= F.lit(lo)) & (c <= F.lit(hi)), F.lit(BAND_MIDDLE.format(lo=lo, hi=hi)))
        .otherwise(F.lit(BAND_OVER.format(hi=hi)))
    )


def size_class(col: Column | str, edges: Sequence[float], labels: Sequence[str]) -> Column:
    """Class of a value by lower-inclusive edges: labels[i] covers [edges[i], edges[i+1]).

    The last label has no upper bound; values below the first edge and NULL give NULL.
    """
    if len(edges) != len(labels):
        raise ValueError("one edge per label")
    c = _c(col)
    expr = None
    for i, label in enumerate(labels):
        cond = c >= F.lit(edges[i])
        if i + 1 < len(edges):
            cond = cond & (c < F.lit(edges[i + 1]))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def overall_aqi(*aqis: Column | str) -> Column:
    """Greatest of the AQI values that are neither NULL nor NaN; NULL when none is."""
    return F.greatest(*[value_or_null(a) for a in aqis])


def dominant_pollutant(names: Sequence[str], aqis: Sequence[Column | str]) -> Column:
    """Name of the first pollutant whose value equals the overall AQI, NULL if there is none."""
    top = overall_aqi(*aqis)
    expr = None
    for name, a in zip(names, aqis):
        cond = value_or_null(a) == top
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


# AQI categories and their inclusive upper edges; the last has no upper edge.
AQI_CATEGORIES = (
    ("Good", 50),
    ("Moderate", 100),
    ("Unhealthy for Sensitive Groups", 150),
    ("Unhealthy", 200),
    ("Very Unhealthy", 300),
    ("Hazardous", None),
)


def aqi_category(col: Column | str) -> Column:
    """AQI category name, each upper edge inclusive; NULL stays NULL."""
    c = _c(col)
    expr = None
    for name, upper in AQI_CATEGORIES:
        cond = c.isNotNull() if upper is None else (c <= F.lit(upper))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr
