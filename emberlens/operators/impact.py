"""Impact measures over fire-reading pairs: worst case, bands, before/after, correlation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlens.config import DEFAULT, POLLUTANTS, StudyConfig
from emberlens.functions.measures import distance_band
from emberlens.functions.stats import guarded_corr
from emberlens.operators.cleaning import study_fires, study_readings
from emberlens.operators.proximity import near_pairs
from emberlens.schemas import PAIR_COLUMNS


def build_pairs(
    fires: DataFrame,
    readings: DataFrame,
    config: StudyConfig = DEFAULT,
    min_miles: float | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Every study fire paired with each usable reading line near it in space and time.

    Fires are cleaned and cut to the study years and period; readings are cleaned,
    need the required measures and a date, and are cut to the period widened by the
    day window.  A pair needs the same state (unless `same_state` is off), a reading
    date within the window and a distance strictly below the radius.  A reading line
    delivered twice gives two equal rows.  `min_miles` turns the disc into a ring
    (distance at least `min_miles`), as control readings farther away need; `keep`
    names extra reading columns to carry along (such as `received_at`).
    """
    f = study_fires(fires, config)
    r = study_readings(readings, config, keep)
    keys = [("fire_state", "state")] if config.same_state else []
    pairs = near_pairs(
        f, r,
        miles=config.radius_miles,
        left_lat="latitude", left_lon="longitude",
        right_lat="final_latitude", right_lon="final_longitude",
        keys=keys,
        left_day="start_date", right_day="reading_date",
        before=config.days_before, after=config.days_after,
        min_miles=min_miles,
        salt=config.join_salt, salt_col="reading_id",
        radius=config.earth_radius_miles,
    )
    return pairs.withColumn("fire_month", F.month("start_date")).select(*PAIR_COLUMNS, *keep)


def worst_per_group(
    pairs: DataFrame,
    by: Sequence[str] = ("start_date", "reading_date"),
    order: str = "no2_aqi",
    tie_break: Sequence[str] = ("fire_id", "reading_id"),
    rank_col: str | None = "rn",
) -> DataFrame:
    """The whole row ranked first per group: highest `order` value, NULL last, then tie-break.

    Written as row_number() = 1 so Catalyst plans a WindowGroupLimit, which keeps
    one row per group in each map task before the shuffle; a hot group therefore
    never reaches one task whole.
    """
    w = Window.partitionBy(*by).orderBy(F.desc_nulls_last(order), *[F.asc(c) for c in tie_break])
    ranked = pairs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
    if rank_col:
        return ranked.withColumn(rank_col, F.col("_rn").cast("long")).drop("_rn")
    return ranked.drop("_rn")


def band_averages(
    pairs: DataFrame,
    measures: Sequence[str] = ("co_aqi", "no2_aqi", "o3_aqi", "so2_aqi"),
    edges: tuple[float, float] = (10.0, 50.0),
    count_col: str | None = None,
) -> DataFrame:
    """Mean of each measure per distance band, NULLs skipped, ordered by band label."""
    aggs = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    aggs += [F.avg(m).alias(f"avg_{m}") for m in measures]
    return (
        pairs.groupBy(distance_band("distance_miles", edges).alias("distance_category"))
        .agg(*aggs)
        .orderBy("distance_category")
    )


def _in_offsets(offsets: tuple[int, int]) -> Column:
    return F.col("day_offset").between(*offsets)


def window_mean_columns(config: StudyConfig = DEFAULT, pollutants=POLLUTANTS) -> list[Column]:
    """Aggregates: pre-period then post-period mean AQI of each pollutant."""
    out = []
    for label, offs in (("pre", config.pre_offsets), ("post", config.post_offsets)):
        for p in pollutants:
            out.append(F.avg(F.when(_in_offsets(offs), F.col(f"{p}_aqi"))).alias(f"avg_{p}_{label}"))
    return out


def prepost_features(pairs: DataFrame, by: Sequence[str] = ("start_date",), config: StudyConfig = DEFAULT) -> DataFrame:
    """Every pair with the pre- and post-period mean AQI of its group attached.

    The group (by default the start date, pooling all fires that start that day) is
    aggregated with partial aggregation and joined back, instead of a window over the
    whole group, so a large group is never buffered in one task.  The aggregate has
    one row per group value; with the default grouping that is one row per start
    day, so it is broadcast.
    """
    means = pairs.groupBy(*by).agg(*window_mean_columns(config))
    renamed = means.select(*[F.col(b).alias(f"_g_{b}") for b in by], *[c for c in means.columns if c not in by])
    cond = [pairs[b].eqNullSafe(F.col(f"_g_{b}")) for b in by]
    keep = [c for c in pairs.columns if not c.endswith(("_aqi", "_mean"))]
    joined = pairs.join(F.broadcast(renamed) if list(by) == ["start_date"] else renamed, cond, "inner")
    feature_cols = [f"avg_{p}_{label}" for label in ("pre", "post") for p in POLLUTANTS]
    return joined.select(*keep, *feature_cols)


def size_correlations(features: DataFrame, x: str = "fire_size") -> DataFrame:
    """Pearson r of fire size with each post mean and with each post - pre change."""
    aggs = [guarded_corr(x, f"avg_{p}_post").alias(f"corr_fire_size_{p}") for p in POLLUTANTS]
    aggs += [
        guarded_corr(x, F.col(f"avg_{p}_post") - F.col(f"avg_{p}_pre")).alias(f"corr_fire_size_{p}_diff")
        for p in POLLUTANTS
    ]
    return features.agg(*aggs)


def correlate(df: DataFrame, x: str, ys: Sequence[str], by: Sequence[str] = (), prefix: str = "corr_") -> DataFrame:
    """Guarded Pearson r of `x` with each of `ys`, overall or per group of `by`."""
    aggs = [guarded_corr(x, y).alias(f"{prefix}{x}_{y}") for y in ys]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)


def analyze(pairs: DataFrame, config: StudyConfig = DEFAULT) -> dict[str, DataFrame]:
    """The study's four results from a pairs table, typically one read back from storage.

    all_data: the worst NO2 row per start date and reading date; bands: mean AQI per
    distance band; aggregated_data: every pair with its start date's pre/post means;
    corr: fire size against post means and changes.  All four are lazy plans over
    the same input, so reading stored pairs lets each scan them instead of joining.
    """
    features = prepost_features(pairs, config=config)
    return {
        "all_data": worst_per_group(pairs),
        "bands": band_averages(pairs, edges=config.band_edges),
        "aggregated_data": features,
        "corr": size_correlations(features),
    }
