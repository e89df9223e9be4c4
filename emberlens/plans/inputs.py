"""Loading the input tables and the derived inputs most jobs share."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from emberlens.config import DEFAULT, StudyConfig
from emberlens.operators.cleaning import clean_fires, clean_readings, distinct_lines, with_reading_date
from emberlens.operators.impact import build_pairs
from emberlens.sources.tables import read_table


def fires(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wildfires")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "aq_readings")


def border_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fires near a state line, in the form of the fire registry."""
    return read_table(spark, data_dir, "border_fires")


def border_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading lines from both sides of those state lines, in the form of the reading feed."""
    return read_table(spark, data_dir, "border_readings")


def sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_sites")


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fire_updates")


def state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "state_codes")


def size_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "size_classes")


def pairs(spark: SparkSession, data_dir: str, config: StudyConfig = DEFAULT) -> DataFrame:
    """The study's fire-reading pairs, as a lazy plan."""
    return build_pairs(fires(spark, data_dir), readings(spark, data_dir), config)


def cleaned_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_fires(fires(spark, data_dir))


def dated_distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reading lines of any state and location with a parsed, non-NULL date.

    Copies of a line are identical, so they pass or fail every filter together;
    filtering before the de-duplication shuffles fewer rows.
    """
    df = with_reading_date(readings(spark, data_dir))
    return distinct_lines(df.where(df["reading_date"].isNotNull()))


def clean_distinct_lines(spark: SparkSession, data_dir: str, columns: Sequence[str] = ()) -> DataFrame:
    """Cleaned study-state lines with a non-NULL date, one per reading_id; all columns, or those named."""
    df = clean_readings(readings(spark, data_dir))
    return distinct_lines(df.where(df["reading_date"].isNotNull()), columns)
