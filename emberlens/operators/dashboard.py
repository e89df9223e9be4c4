"""A small table that answers a dashboard's filters: sums and counts that can be added up again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.config import POLLUTANTS
from emberlens.functions.dates import month_start
from emberlens.functions.measures import value_or_null

CELL = ("fire_year", "month", "fire_size_class", "stat_cause_descr", "state", "county", "period")


def extract(pairs: DataFrame, pollutants: Sequence[str] = POLLUTANTS) -> DataFrame:
    """One row per year, month, class and cause of the fire, region of the reading, and side of the start.

    A fire has one row in each such cell before they are counted, so counting distinct fires needs no second
    shuffle of the pairs.
    """
    period = F.when(F.col("day_offset") < 0, "before").when(F.col("day_offset") == 0, "start").otherwise("after")
    cells = pairs.withColumns({"month": month_start("start_date"), "period": period})
    values = {p: value_or_null(f"{p}_aqi") for p in pollutants}
    sums = [x for p, v in values.items() for x in (F.sum(v).alias(f"{p}_sum"), F.count(v).alias(f"{p}_count"))]
    by_fire = cells.groupBy(*CELL, "fire_id").agg(F.count(F.lit(1)).alias("n_pairs"), *sums)
    names = ["n_pairs", *(f"{p}_{x}" for p in pollutants for x in ("sum", "count"))]
    return by_fire.groupBy(*CELL).agg(F.count(F.lit(1)).alias("n_fires"), *[F.sum(c).alias(c) for c in names])


def view(cells: DataFrame, by: Sequence[str] = (), pollutants: Sequence[str] = POLLUTANTS) -> DataFrame:
    """Pairs and mean AQI per group of `by`, from the rows of an extract that a filter leaves.

    The means equal those over the pairs themselves.
    """
    means = [F.try_divide(F.sum(f"{p}_sum"), F.sum(f"{p}_count")).alias(f"mean_{p}_aqi") for p in pollutants]
    return cells.groupBy(*by).agg(F.sum("n_pairs").alias("n_pairs"), *means)
