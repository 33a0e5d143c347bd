"""Calls close to a fire in place and time, counted without forming pairs of calls."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.functions.coords import coordinate_problem
from dispatchlake.functions.fields import is_fire
from dispatchlake.functions.timefmt import parse_call_time, wall_clock_micros
from dispatchlake.session import written_once

EARTH_RADIUS_KM = 6371.0
_SPOT = ("_lat", "_lon", "_second")


def _distance_km(lat1: str, lon1: str, lat2: str, lon2: str) -> Column:
    """Great-circle distance between two places given in degrees (haversine)."""
    a, b = F.radians(lat1), F.radians(lat2)
    h = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin((F.radians(lon2) - F.radians(lon1)) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def calls_near_fires(calls: DataFrame, km: float = 1.0, minutes: int = 60) -> DataFrame:
    """For each fire call, the other calls at most ``km`` away and up to ``minutes`` later.

    Only calls with a readable time and valid coordinates take part. Calls at the same place
    and second are counted first, so a busy address costs one row a second however many calls
    it has. The counts meet in cells of space and time: places are points in space, cut
    into cubes, so neither the poles nor the date line need care.
    """
    usable = calls.select(
        "incident_id",
        parse_call_time("date_time").alias("call_time"),
        F.when(coordinate_problem("latitude", "longitude").isNull(), F.col("latitude").cast("double")).alias("_lat"),
        F.col("longitude").try_cast("double").alias("_lon"),
        is_fire("call_type").alias("_fire"),
    )
    # Times and places are read from their texts once; the filter and the seconds use the result.
    usable = written_once(usable, "placed-calls").filter("call_time is not null and _lat is not null")
    usable = usable.withColumn("_second", F.floor(wall_clock_micros("call_time") / 1_000_000))
    spots = usable.groupBy(*_SPOT).agg(F.count(F.lit(1)).alias("_calls"), F.count_if("_fire").alias("_fires"))
    spots = written_once(spots, "call-spots")

    lat, lon = F.radians("_lat"), F.radians("_lon")
    axes = {"_x": F.cos(lat) * F.cos(lon), "_y": F.cos(lat) * F.sin(lon), "_z": F.sin(lat)}
    points = {f"{name}_km": v * EARTH_RADIUS_KM for name, v in axes.items()}
    spots = spots.withColumns(points)
    side, span = 2 * km, 60 * minutes
    around = spots.select(
        *[F.col(c).alias(f"_near{c}") for c in _SPOT],
        "_calls",
        "_fires",
        *[F.col(p).alias(f"_near{p}") for p in points],
        *[F.floor(F.col(f"{n}_km") / side).alias(n) for n in axes],
        F.floor(F.col("_second") / span).alias("_t"),
    )
    # A fire looks into every cell that its surroundings touch; the margin covers rounding.
    fires = spots.filter("_fires > 0").select(*_SPOT, *points)
    reach = km * 1.000001
    for name in axes:
        at = F.col(f"{name}_km")
        fires = fires.withColumn(name, F.explode(F.sequence(F.floor((at - reach) / side), F.floor((at + reach) / side))))
    first = F.floor(F.col("_second") / span)
    fires = fires.withColumn("_t", F.explode(F.array(first, first + 1)))

    later = (F.col("_near_second") - F.col("_second")).between(0, span)
    # The straight line through the ground is much cheaper to compute than the way over it and
    # decides all but the calls within about a millimetre of the limit.
    gaps = [F.col(p) - F.col(f"_near{p}") for p in points]
    straight = gaps[0] * gaps[0] + gaps[1] * gaps[1] + gaps[2] * gaps[2]
    chord = 2 * EARTH_RADIUS_KM * math.sin(km / (2 * EARTH_RADIUS_KM))
    at_limit = (straight <= (chord * 1.000001) ** 2) & (_distance_km("_lat", "_lon", "_near_lat", "_near_lon") <= km)
    close = (straight < (chord * 0.999999) ** 2) | at_limit
    counts = (
        fires.join(around, ["_t", *axes])
        .filter(later & close)
        .groupBy(*_SPOT)
        # Each fire is among the calls at its own place and second.
        .agg((F.sum("_calls") - 1).alias("nearby_calls"), (F.sum("_fires") - 1).alias("nearby_fire_calls"))
    )
    return usable.filter("_fire").join(counts, list(_SPOT)).select("incident_id", "call_time", "nearby_calls", "nearby_fire_calls")
