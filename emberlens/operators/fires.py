"""Reports and checks over the fire registry."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlens.functions.measures import present
from emberlens.operators.components import connected_components
from emberlens.operators.proximity import near_pairs

# Supplied severity classes counted as large fires.
LARGE_CLASSES = ("E", "F", "G")


def containment_stats(fires: DataFrame) -> DataFrame:
    """Per cause and severity class: fires with both dates, mean and longest days to contain."""
    days = F.datediff("cont_date", "discovery_date")
    return (
        fires.where(F.col("discovery_date").isNotNull() & F.col("cont_date").isNotNull())
        .groupBy("stat_cause_descr", "fire_size_class")
        .agg(F.count(F.lit(1)).alias("n_fires"), F.avg(days).alias("mean_days"), F.max(days).alias("max_days"))
    )


def by_cause_year(fires: DataFrame) -> DataFrame:
    """Per year and cause: fires, burned acres and the largest fire."""
    return fires.groupBy("fire_year", "stat_cause_descr").agg(
        F.count(F.lit(1)).alias("n_fires"), F.sum("fire_size").alias("total_acres"), F.max("fire_size").alias("max_acres")
    )


def monthly_activity(fires: DataFrame, large: Sequence[str] = LARGE_CLASSES) -> DataFrame:
    """Per state and start month: fires, burned acres and fires of a large supplied class."""
    return (
        fires.where(F.col("start_date").isNotNull())
        .groupBy("fire_state", F.trunc("start_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("n_fires"),
            F.sum("fire_size").alias("total_acres"),
            F.count_if(F.col("fire_size_class").isin(list(large))).cast("long").alias("n_large"),
        )
    )


def class_expression(size_classes: DataFrame, size: str = "fire_size"):
    """A CASE expression assigning the class whose [min_acres, below_acres) holds the size.

    The class table is a fixed lookup of a few rows; it is read once and becomes one
    expression, so no join touches the fires.
    """
    rows = size_classes.orderBy("min_acres", "size_class").collect()
    c = F.col(size)
    expr = None
    for r in rows:
        cond = c >= F.lit(r.min_acres)
        if r.below_acres is not None:
            cond = cond & (c < F.lit(r.below_acres))
        expr = F.when(cond, F.lit(r.size_class)) if expr is None else expr.when(cond, F.lit(r.size_class))
    return expr if expr is not None else F.lit(None).cast("string")


def size_class_check(fires: DataFrame, size_classes: DataFrame) -> DataFrame:
    """Each fire's class computed from the edges next to the supplied class, and whether they agree."""
    computed = class_expression(size_classes)
    out = fires.select(
        "fire_id", "fire_size", F.col("fire_size_class").alias("supplied_class"), computed.alias("computed_class")
    )
    agree = F.when(
        F.col("supplied_class").isNotNull() & F.col("computed_class").isNotNull(),
        F.col("supplied_class") == F.col("computed_class"),
    )
    return out.withColumn("agrees", agree)


def slice_events(
    fires: DataFrame,
    size: tuple[float | None, float | None] | None = None,
    causes: Sequence[str] | None = None,
    years: tuple[int | None, int | None] | None = None,
) -> DataFrame:
    """Fires meeting every given filter; an omitted filter does not filter, NULL values fail."""
    out = fires
    if size is not None:
        lo, hi = size
        if lo is not None:
            out = out.where(F.col("fire_size") >= lo)
        if hi is not None:
            out = out.where(F.col("fire_size") <= hi)
    if causes is not None:
        out = out.where(F.col("stat_cause_descr").isin(list(causes)))
    if years is not None:
        lo, hi = years
        if lo is not None:
            out = out.where(F.col("fire_year") >= lo)
        if hi is not None:
            out = out.where(F.col("fire_year") <= hi)
    return out


def normalised_name(col: str = "fire_name"):
    """Name with surrounding blanks removed and letter case folded: upper, then lower, then ß as ss.

    Upper case first expands letters such as ß to SS and joins final and medial sigma;
    the sharp s left by a capital ẞ is then spelled ss too.  The blanks are trimmed
    between the two case steps on purpose: Catalyst rewrites lower(upper(x)) to
    lower(x), which would drop the expansions.
    """
    trimmed_upper = F.regexp_replace(F.upper(F.col(col)), r"(?U)^\s+|\s+$", "")
    return F.replace(F.lower(trimmed_upper), F.lit("ß"), F.lit("ss"))


def duplicate_reports(fires: DataFrame, miles: float = 1.0) -> DataFrame:
    """Pairs of fires with the same discovery date and name, strictly under `miles` apart.

    The self-join is keyed on (date, normalised name, spatial cell), so only fires
    already close to each other are ever compared.
    """
    base = fires.where(
        F.col("discovery_date").isNotNull() & F.col("fire_name").isNotNull()
        & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("fire_id", "discovery_date", normalised_name().alias("_name"), "latitude", "longitude")
    left = base.select(*[F.col(c).alias(f"{c}_a") for c in base.columns])
    right = base.select(*[F.col(c).alias(f"{c}_b") for c in base.columns])
    pairs = near_pairs(
        left, right, miles=miles, left_lat="latitude_a", left_lon="longitude_a",
        right_lat="latitude_b", right_lon="longitude_b",
        keys=[("discovery_date_a", "discovery_date_b"), ("_name_a", "_name_b")], offset_col=None, both_large=True,
    )
    return pairs.where(F.col("fire_id_a") < F.col("fire_id_b")).select("fire_id_a", "fire_id_b", "distance_miles")


def complexes(fires: DataFrame, miles: float = 5.0, days: int = 3) -> DataFrame:
    """Group fires into complexes: connected groups under "under `miles` apart and starts within `days`".

    Fires sharing an exact position and start date are always linked, so they are
    merged into one node first; a pile of identical reports then costs one node,
    not a quadratic number of edges.  Links between the remaining nodes come from
    the cell-and-day-bucket join, and the components from large-star / small-star
    rounds.  Every input fire gets a row; a lone fire is its own complex of size 1.
    """
    base = fires.where(
        F.col("start_date").isNotNull() & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    ).select("fire_id", "start_date", "latitude", "longitude")
    located = present("latitude") & present("longitude")
    base = base.withColumn("_own", F.when(located, F.lit(None).cast("long")).otherwise(F.col("fire_id")))
    spot_keys = ["start_date", "latitude", "longitude", "_own"]
    spot = base.groupBy(*spot_keys).agg(F.min("fire_id").alias("node"))
    member = base.join(spot.hint("merge"), [base[k].eqNullSafe(spot[k]) for k in spot_keys]).select(base["fire_id"], "node")
    nodes = spot.where(present("latitude") & present("longitude"))
    left = nodes.select(F.col("node").alias("a"), F.col("start_date").alias("d_a"),
                        F.col("latitude").alias("lat_a"), F.col("longitude").alias("lon_a"))
    right = nodes.select(F.col("node").alias("b"), F.col("start_date").alias("d_b"),
                         F.col("latitude").alias("lat_b"), F.col("longitude").alias("lon_b"))
    links = near_pairs(
        left, right, miles=miles, left_lat="lat_a", left_lon="lon_a", right_lat="lat_b", right_lon="lon_b",
        left_day="d_a", right_day="d_b", before=days, after=days, offset_col=None, both_large=True,
    ).where(F.col("a") < F.col("b")).select("a", "b")
    comp = connected_components(links)
    labelled = member.join(comp.hint("merge"), member["node"] == comp["node"], "left").select(
        "fire_id", F.coalesce(F.col("component"), member["node"]).alias("complex_id")
    )
    sizes = labelled.groupBy("complex_id").agg(F.count(F.lit(1)).alias("complex_size"))
    return labelled.join(sizes.hint("merge"), "complex_id").select("fire_id", "complex_id", "complex_size")


def sites_within(fires: DataFrame, sites: DataFrame, radii: Sequence[float] = (20.0, 50.0)) -> DataFrame:
    """Per fire with coordinates, the number of sites strictly within each radius (zeros kept)."""
    base = fires.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "fire_id", "latitude", "longitude"
    )
    reg = sites.select(F.col("site_id"), F.col("latitude").alias("_slat"), F.col("longitude").alias("_slon"))
    pairs = near_pairs(base, reg, miles=max(radii), left_lat="latitude", left_lon="longitude",
                       right_lat="_slat", right_lon="_slon", offset_col=None)
    counts = pairs.groupBy("fire_id").agg(
        *[F.count_if(F.col("distance_miles") < r).cast("long").alias(f"n_sites_{r:g}") for r in radii]
    )
    out = base.select("fire_id").join(counts, "fire_id", "left")
    return out.select("fire_id", *[F.coalesce(F.col(f"n_sites_{r:g}"), F.lit(0)).alias(f"n_sites_{r:g}") for r in radii])
