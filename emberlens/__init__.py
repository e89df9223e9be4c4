"""emberlens: measure how located, dated events change nearby sensor readings, on Spark.

The first use case is wildfires and air quality: a fire registry and daily monitor
readings are cleaned, paired by a space-and-time proximity join, and turned into
worst-case, before/after, distance-band, correlation and summary tables.  Every job
is a lazy DataFrame plan; actions happen only in sinks and in the small control
loops of iterative, incremental and streaming jobs.
"""

from emberlens.config import StudyConfig

__all__ = ["StudyConfig"]
__version__ = "0.1.0"
