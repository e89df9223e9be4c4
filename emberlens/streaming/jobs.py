"""Streaming pairs, site-day maxima, smoke alerts and registry upserts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from emberlens.config import DEFAULT, StudyConfig
from emberlens.functions.dates import parse_month_day_year
from emberlens.functions.measures import value_or_null
from emberlens.operators.impact import build_pairs
from emberlens.operators.revisions import apply_state, revision_state

DAY_MICROS = 86_400_000_000


def file_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = 200) -> DataFrame:
    """Files landing in `landing`, oldest first, read with an explicit schema."""
    raw = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    return raw.select(*schema.fieldNames())


class StopAfterBatches(Exception):
    """Raised inside a micro-batch to stop a query after its output is written but before it commits."""


def _batch_writer(out_dir: str, stop_after: int | None) -> Callable[[DataFrame, int], None]:
    seen = []

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        seen.append(batch_id)
        if stop_after is not None and len(seen) >= stop_after:
            raise StopAfterBatches(f"stopped after batch {batch_id}")

    return write


def run(query: StreamingQuery) -> bool:
    """Wait for an available-now query; True when it finished, False when it was stopped on purpose."""
    try:
        query.awaitTermination()
    except Exception as err:
        if "StopAfterBatches" in str(err):
            return False
        raise
    return True


# ---------------------------------------------------------------------------------------------
# Pairs and alerts: append-only outputs through the exactly-once file sink.


def start_pairs_stream(
    spark: SparkSession, fires: DataFrame, lines: DataFrame, out_dir: str, checkpoint: str,
    config: StudyConfig = DEFAULT,
) -> StreamingQuery:
    """Pair each arriving reading line with the study fires; append the pairs to `out_dir`.

    A stream-static join: the fire side is the exploded, fixed registry, the stream
    side keeps one cell and day bucket per line, so each line's pairs come out in
    the batch it arrives in, however late.  Repeated deliveries give repeated pairs.
    """
    pairs = build_pairs(fires, lines, config)
    return (
        pairs.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_dir)
    )


# Pair columns carried by a smoke alert.
ALERT_COLUMNS = ("fire_id", "reading_id", "site_id", "reading_date", "day_offset", "no2_aqi", "distance_miles")


def start_smoke_alerts(
    spark: SparkSession, fires: DataFrame, lines: DataFrame, out_dir: str, checkpoint: str,
    threshold: float = 50.0, days: tuple[int, int] = (0, 7), config: StudyConfig = DEFAULT,
) -> StreamingQuery:
    """One alert per (fire, line) with NO2 AQI at or above `threshold` on days 0..7 of the fire.

    Deduplication state keyed by (fire_id, reading_id) makes a re-delivered line
    raise no second alert; the file sink writes each alert exactly once.
    """
    pairs = build_pairs(fires, lines, config)
    alerts = (
        pairs.where(F.col("day_offset").between(*days) & (F.col("no2_aqi") >= threshold))
        .select(*ALERT_COLUMNS)
        .dropDuplicates(["fire_id", "reading_id"])
    )
    return (
        alerts.writeStream.format("parquet").outputMode("append")
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_dir)
    )


def read_sink(spark: SparkSession, out_dir: str, schema: StructType | None = None) -> DataFrame:
    """Rows committed to a file sink (its metadata log hides files of uncommitted batches)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(out_dir)


# ---------------------------------------------------------------------------------------------
# Site-day maxima: a watermarked aggregation whose rows change until their day is final.


def _utc_midnight(date: Column) -> Column:
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86400)


def site_day_maxima(lines: DataFrame, late_days: int = 8) -> DataFrame:
    """Per site and reading day: counted lines and the worst NO2 and CO AQI, from a stream.

    A line counts when its date parses and it was received before 00:00 UTC of the
    date plus `late_days` days; later lines are dropped as too late, a rule that
    depends only on the line, never on arrival order.  The event time is the
    reading day, or the receiving day when that is earlier (a line dated in the
    future cannot push the watermark ahead).  With the stream in arrival order no
    counted line is older than the watermark, so the watermark only retires state:
    repeats of a reading_id are dropped while their day is open, and a site-day's
    row is final once the watermark passes it.
    """
    dated = lines.withColumn("reading_date", parse_month_day_year("date_local"))
    limit = (F.unix_date("reading_date").cast("long") + late_days) * DAY_MICROS
    counted = dated.where(F.col("reading_date").isNotNull() & (F.unix_micros("received_at") < limit))
    received_day = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 86400).cast("long") * 86400)
    timed = counted.withColumn("event_ts", F.least(_utc_midnight(F.col("reading_date")), received_day))
    once = timed.withWatermark("event_ts", f"{late_days} days").dropDuplicates(["reading_id", "event_ts"])
    return once.groupBy("site_id", "reading_date", "event_ts").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(value_or_null("no2_aqi")).alias("max_no2_aqi"),
        F.max(value_or_null("co_aqi")).alias("max_co_aqi"),
    )


def start_site_day_maxima(
    spark: SparkSession, lines: DataFrame, out_dir: str, checkpoint: str, stop_after: int | None = None
) -> StreamingQuery:
    """Run `site_day_maxima` in update mode, each micro-batch's changed rows into its own folder.

    A batch replayed after a stop overwrites its folder with the same rows, so the
    output is idempotent; `stop_after` stops the query after that many batches of
    this run, after their output is written and before they commit.
    """
    return (
        site_day_maxima(lines).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(out_dir, stop_after))
        .trigger(availableNow=True).start()
    )


def latest_rows(versions: DataFrame, key: list[str]) -> DataFrame:
    """For each key, the row of the latest micro-batch that emitted it."""
    values = [c for c in versions.columns if c not in key and c != "batch_id"]
    best = F.max(F.struct("batch_id", *values)).alias("_v")
    return versions.groupBy(*key).agg(best).select(*key, *[F.col(f"_v.{c}").alias(c) for c in values])


def site_day_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current site-day table: latest row per key, split event times folded together."""
    rows = latest_rows(spark.read.parquet(out_dir), ["site_id", "reading_date", "event_ts"])
    return rows.groupBy("site_id", "reading_date").agg(
        F.sum("n_lines").alias("n_lines"), F.max("max_no2_aqi").alias("max_no2_aqi"),
        F.max("max_co_aqi").alias("max_co_aqi"),
    )


# ---------------------------------------------------------------------------------------------
# Registry upserts: per-fire revision state kept in the state store.


def revision_states(fires: DataFrame, revisions: DataFrame) -> DataFrame:
    """Per-fire revision state from a revision stream: repeats applied once, unknown fires ignored.

    The state keeps, per fire, the latest revision key and action, the latest
    delete and the latest value of every column, so a revision arriving late with
    an older revised_at cannot override a newer one.
    """
    known = revisions.join(fires.select("fire_id"), "fire_id", "left_semi").dropDuplicates(["update_id"])
    return revision_state(known)


def start_registry_upserts(
    spark: SparkSession, fires: DataFrame, revisions: DataFrame, out_dir: str, checkpoint: str,
    stop_after: int | None = None,
) -> StreamingQuery:
    """Keep the revision state current as revisions stream in (update mode, one folder per batch)."""
    return (
        revision_states(fires, revisions).writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(out_dir, stop_after))
        .trigger(availableNow=True).start()
    )


def registry_result(spark: SparkSession, fires: DataFrame, out_dir: str) -> DataFrame:
    """The registry with the latest streamed revision state of every fire applied."""
    return apply_state(fires, latest_rows(spark.read.parquet(out_dir), ["fire_id"]))

