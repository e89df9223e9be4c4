"""Study parameters.

`StudyConfig` holds every constant the study uses, with the wildfire / air-quality
study's own values as defaults.  Jobs take a config argument instead of hard-coding
numbers, so a different radius, window or period is one argument away.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Mean Earth radius in miles used by every distance in the study.
EARTH_RADIUS_MILES = 3958.8

# Two-letter fire state codes recoded to the full names the readings use.
STATE_RECODE = {"CA": "California", "AZ": "Arizona"}

# Reading states the study keeps, matched exactly (case and blanks matter).
STUDY_STATES = ("Arizona", "California")

# The four pollutants, in the order the reports list them.
POLLUTANTS = ("co", "no2", "o3", "so2")


@dataclass(frozen=True)
class StudyConfig:
    """Parameters of the fire / air-quality impact study.

    radius_miles      pairs must be strictly closer than this (haversine distance)
    days_before/after reading days kept around the fire start, inclusive
    period            inclusive range of fire start dates, or None for no limit
    years             inclusive range of FIRE_YEAR, or None for no limit
    same_state        pair only a fire and a reading of the same state
    required_measures reading AQI columns that must be present (not NULL, not NaN)
    pre_offsets       day offsets averaged as "before the fire"
    post_offsets      day offsets averaged as "after the fire"
    band_edges        distance edges of the band report, in miles
    join_salt         split factor for hot join keys of the proximity join; each
                      key's readings are spread over this many sub-keys and the
                      matching fire rows are replicated to all of them
    """

    radius_miles: float = 20.0
    days_before: int = 7
    days_after: int = 7
    period: tuple[dt.date, dt.date] | None = (dt.date(2014, 5, 2), dt.date(2014, 6, 2))
    years: tuple[int, int] | None = (2008, 2014)
    same_state: bool = True
    state_recode: dict = field(default_factory=lambda: dict(STATE_RECODE))
    study_states: tuple[str, ...] = STUDY_STATES
    required_measures: tuple[str, ...] = ("co_aqi", "so2_aqi")
    pre_offsets: tuple[int, int] = (-7, -1)
    post_offsets: tuple[int, int] = (1, 7)
    band_edges: tuple[float, float] = (10.0, 50.0)
    earth_radius_miles: float = EARTH_RADIUS_MILES
    join_salt: int = 1

    def with_(self, **changes) -> "StudyConfig":
        """A copy with some parameters changed."""
        return replace(self, **changes)

    def reading_date_range(self) -> tuple[dt.date, dt.date] | None:
        """Reading dates that can pair with some study fire.

        Catalyst cannot carry the start-date range across the join, so the cleaned
        readings are cut to the period widened by the day window before pairing.
        """
        if self.period is None:
            return None
        lo, hi = self.period
        return (lo - dt.timedelta(days=self.days_before), hi + dt.timedelta(days=self.days_after))


DEFAULT = StudyConfig()
