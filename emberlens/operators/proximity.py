"""Space-and-time proximity joins without a cartesian product.

A plain join on state compares every fire with every reading of its state.  Here
each point is mapped to a cubic cell of its unit vector (x, y, z) and each date to
a day bucket.  The side that explodes (usually the smaller one) is copied into
every cell and bucket its radius and day window can touch, at most 2 x 2 x 2 cells
and 2 buckets; the other side keeps its single cell and bucket.  One equi-join on
(keys, cell, bucket) then yields each candidate pair exactly once, and the exact
day and distance conditions decide it.  Cells on the unit sphere need no special
case at the poles or across the 180th meridian.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emberlens.config import EARTH_RADIUS_MILES
from emberlens.functions.geo import cell_of, cells_around, chord_for, haversine_miles, unit_vector
from emberlens.functions.measures import present
from emberlens.session import settled

_CELL = ("_cx", "_cy", "_cz")


def _explode_cells(df: DataFrame, lat: str, lon: str, reach: float, side: float) -> DataFrame:
    x, y, z = unit_vector(lat, lon)
    return (
        df.withColumn("_cx", F.explode(cells_around(x, reach, side)))
        .withColumn("_cy", F.explode(cells_around(y, reach, side)))
        .withColumn("_cz", F.explode(cells_around(z, reach, side)))
    )


def _own_cell(df: DataFrame, lat: str, lon: str, side: float) -> DataFrame:
    x, y, z = unit_vector(lat, lon)
    return df.withColumns({"_cx": cell_of(x, side), "_cy": cell_of(y, side), "_cz": cell_of(z, side)})


def near_pairs(
    left: DataFrame,
    right: DataFrame,
    *,
    miles: float,
    left_lat: str,
    left_lon: str,
    right_lat: str,
    right_lon: str,
    keys: Sequence[tuple[str, str]] = (),
    left_day: str | None = None,
    right_day: str | None = None,
    before: int = 0,
    after: int = 0,
    min_miles: float | None = None,
    salt: int | str = 1,
    salt_col: str | None = None,
    radius: float = EARTH_RADIUS_MILES,
    distance_col: str = "distance_miles",
    offset_col: str | None = "day_offset",
    both_large: bool = False,
) -> DataFrame:
    """Pairs of a left and a right row closer than `miles`, optionally within a day window.

    keys            extra equality conditions (left column, right column)
    left_day/right_day  dates; when given, right_day - left_day must lie in
                    [-before, after], and `offset_col` holds that difference
    min_miles       optional inclusive lower distance bound (a ring instead of a disc)
    salt            split each right-side join key into this many sub-keys, copying
                    the left rows to all of them, so one hot key spreads over tasks;
                    "auto" counts the right rows per key first and splits only the
                    hot keys, each in proportion to its size (see `hot_key_salts`)
    salt_col        right column hashed into the salt (defaults to its first column)
    both_large      deal both sides over the tasks.  Spark judges the left side by its file
                    size, before it is copied into cells, and might send all of it through
                    the driver to every task

    The left side is exploded into neighbouring cells and buckets; rows of either
    side without a position (or without a date, when dates are used) cannot pair
    and are dropped before the shuffle.  The result has the columns of both sides
    plus the distance (and offset); column names of the two sides must not clash.
    """
    reach = chord_for(miles, radius)
    side = 2.0 * reach
    lft = left.where(present(left_lat) & present(left_lon))
    rgt = right.where(present(right_lat) & present(right_lon))
    lft = _explode_cells(lft, left_lat, left_lon, reach, side)
    rgt = _own_cell(rgt, right_lat, right_lon, side)
    join_keys = list(_CELL)
    timed = left_day is not None and right_day is not None
    if timed:
        width = before + after + 1
        lday = F.unix_date(F.col(left_day))
        lft = lft.where(F.col(left_day).isNotNull()).withColumn(
            "_db",
            F.explode(F.sequence(
                F.floor((lday - F.lit(before)) / F.lit(width)).cast("long"),
                F.floor((lday + F.lit(after)) / F.lit(width)).cast("long"),
            )),
        )
        rgt = rgt.where(F.col(right_day).isNotNull()).withColumn(
            "_db", F.floor(F.unix_date(F.col(right_day)) / F.lit(width)).cast("long")
        )
        join_keys.append("_db")
    # The row's position joins its key column in the hash, so even identical copies of
    # one line spread over the sub-keys; positions are stable when a task is recomputed.
    hashed = F.xxhash64(F.col(salt_col) if salt_col else F.col(right.columns[0]), F.monotonically_increasing_id())
    if salt == "auto":
        key_cols = list(join_keys) + [rc for _, rc in keys]
        salts = hot_key_salts(rgt, key_cols)
        if salts is not None:
            l_keys = list(join_keys) + [lc for lc, _ in keys]
            lsalts = salts.select(*[F.col(k).alias(lk) for k, lk in zip(key_cols, l_keys)], F.col("_n").alias("_ln"))
            lft = lft.join(F.broadcast(lsalts), l_keys, "left").withColumn(
                "_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_ln"), F.lit(1)) - 1))
            ).drop("_ln")
            rgt = rgt.join(F.broadcast(salts), key_cols, "left").withColumn(
                "_salt", F.pmod(hashed, F.coalesce(F.col("_n"), F.lit(1))).cast("int")
            ).drop("_n")
            join_keys.append("_salt")
    elif salt > 1:
        lft = lft.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
        rgt = rgt.withColumn("_salt", F.pmod(hashed, F.lit(salt)).cast("int"))
        join_keys.append("_salt")
    l_named = {c: f"_l{c}" for c in join_keys}
    lft = lft.withColumnsRenamed(l_named)
    cond = [F.col(l_named[c]) == F.col(c) for c in join_keys]
    cond += [F.col(lc) == F.col(rc) for lc, rc in keys]
    joined = lft.join(rgt.hint("merge") if both_large else rgt, cond, "inner")
    if timed:
        off = F.datediff(F.col(right_day), F.col(left_day))
        joined = joined.where(off.between(-before, after))
    dist = haversine_miles(left_lat, left_lon, right_lat, right_lon, radius)
    joined = joined.withColumn(distance_col, dist).where(F.col(distance_col) < F.lit(miles))
    if min_miles is not None:
        joined = joined.where(F.col(distance_col) >= F.lit(min_miles))
    if timed and offset_col:
        joined = joined.withColumn(offset_col, F.datediff(F.col(right_day), F.col(left_day)))
    return joined.drop(*l_named.values(), *join_keys)


def time_band_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_day: str,
    right_day: str,
    before: int,
    after: int,
    keys: Sequence[tuple[str, str]] = (),
    offset_col: str = "day_offset",
) -> DataFrame:
    """Pairs whose right date lies from `before` days before to `after` days after the left date.

    The left side is copied into the (at most two) day buckets of width
    before + after + 1 its window touches; one equi-join on (keys, bucket) and the
    exact day test follow, so no pair is compared across far-apart dates.
    """
    width = before + after + 1
    lday = F.unix_date(F.col(left_day))
    lft = left.where(F.col(left_day).isNotNull()).withColumn(
        "_ldb",
        F.explode(F.sequence(
            F.floor((lday - F.lit(before)) / F.lit(width)).cast("long"),
            F.floor((lday + F.lit(after)) / F.lit(width)).cast("long"),
        )),
    )
    rgt = right.where(F.col(right_day).isNotNull()).withColumn(
        "_db", F.floor(F.unix_date(F.col(right_day)) / F.lit(width)).cast("long")
    )
    cond = [F.col("_ldb") == F.col("_db")] + [F.col(lc) == F.col(rc) for lc, rc in keys]
    off = F.datediff(F.col(right_day), F.col(left_day))
    return (
        lft.join(rgt, cond, "inner").where(off.between(-before, after))
        .withColumn(offset_col, off).drop("_ldb", "_db")
    )


# A join key is hot when it holds more than this share of the right side's rows.
HOT_SHARE = 0.01
# Hot keys are split into pieces of about this share of the right side.
PIECE_SHARE = 0.002


def hot_key_salts(right: DataFrame, key_cols: Sequence[str]) -> DataFrame | None:
    """The join keys of `right` holding more than HOT_SHARE of its rows, with a split factor.

    One aggregation of the keys (partial, so the hot keys themselves are counted
    before the shuffle) finds them.  There are fewer than 1 / HOT_SHARE of them, so what
    is broadcast back has a proven size.  Each hot key is split into pieces of
    about PIECE_SHARE of all rows.  None when no key is hot.
    """
    counts = right.groupBy(*key_cols).agg(F.count(F.lit(1)).alias("_c"))
    total = counts.agg(F.sum("_c")).first()[0] or 0
    if total == 0:
        return None
    hot = counts.where(F.col("_c") > F.lit(HOT_SHARE * total)).collect()
    if not hot:
        return None
    piece = max(1, int(PIECE_SHARE * total))
    rows = [tuple(r[k] for k in key_cols) + (int(-(-r["_c"] // piece)),) for r in hot]
    schema = right.select(*key_cols).schema.add("_n", T.IntegerType())
    return right.sparkSession.createDataFrame(rows, schema)


# Search radii of the nearest-neighbour join, widening until every point is settled;
# the last one spans the whole sphere.
NEAREST_RADII = (6.25, 25.0, 100.0, 400.0, 1600.0, 6400.0, math.pi * EARTH_RADIUS_MILES + 1.0)


def nearest(
    left: DataFrame,
    right: DataFrame,
    *,
    left_id: str,
    right_id: str,
    left_lat: str,
    left_lon: str,
    right_lat: str,
    right_lon: str,
    radii: Sequence[float] = NEAREST_RADII,
    radius: float = EARTH_RADIUS_MILES,
) -> DataFrame:
    """For each left row with a position, the nearest right row and its distance.

    Ties go to the lower right id.  The search runs over widening radii: a left row
    whose best candidate lies inside the current radius is settled (every closer
    right row is a candidate too), the others move on to the next radius.  No step
    compares a point with more than the right rows of its neighbouring cells, and
    the final radius covers the sphere, so the answer is exact and never capped.
    A step first finds only the least distance of each left row, which needs no sort, and
    then names the right row at that distance; so pairs are compared but never stored.
    Each step's result and the rows still pending are checkpointed, so a step's
    plan never repeats the earlier ones, and the search stops when none is pending.
    Returns (left_id, right_id, distance_miles).
    """
    # Few rows may still have many candidates, so they are always dealt over all tasks.
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pending = left.select(left_id, left_lat, left_lon).where(present(left_lat) & present(left_lon)).repartition(tasks, left_id)
    sites = right.select(
        F.col(right_id).alias("_rid"), F.col(right_lat).alias("_rlat"), F.col(right_lon).alias("_rlon")
    ).where(present("_rlat") & present("_rlon"))
    found = []
    for i, miles in enumerate(radii):
        around = dict(
            miles=miles, left_lat=left_lat, left_lon=left_lon, right_lat="_rlat", right_lon="_rlon", radius=radius, offset_col=None,
        )
        least = near_pairs(pending, sites, **around).groupBy(F.col(left_id).alias("_lid")).agg(F.min("distance_miles").alias("_least")).transform(settled)
        # The margin only guards against rounding; the smallest distance and id still decide.
        reached = pending.join(least, F.col(left_id).eqNullSafe(F.col("_lid"))).repartition(tasks, left_id)
        level = near_pairs(reached, sites, **around).where(F.col("distance_miles") <= F.col("_least") + F.lit(1e-9))
        best = level.groupBy(left_id).agg(F.min(F.struct("distance_miles", "_rid")).alias("_b"))
        best = best.select(
            left_id, F.col("_b._rid").alias(right_id), F.col("_b.distance_miles").alias("distance_miles")
        ).transform(settled)
        found.append(best)
        if i + 1 < len(radii):
            pending = pending.join(best.select(left_id), left_id, "left_anti").repartition(tasks, left_id).transform(settled)
            if pending.isEmpty():
                break
    out = found[0]
    for part in found[1:]:
        out = out.unionByName(part)
    return out
