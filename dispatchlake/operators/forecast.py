"""Daily call volume per label: a dense daily series, a fitted trend plus weekday effect,
and a forecast for the days after the history.

Everything is built-in aggregation: the regression coefficients come from regr_slope and
regr_intercept per label, the weekday effect is the mean residual per (label, weekday).
The dense series has one row per label and day, bounded by the calendar span.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dense_daily_series(events: DataFrame, key: str = "call_type", day: str = "call_day") -> DataFrame:
    """(key, day, t, calls) for every key and every day from the first to the last day of all keys, 0 when none.

    t is the day's index from the first day.
    """
    counts = events.groupBy(key, day).agg(F.count(F.lit(1)).alias("calls"))
    keys = counts.groupBy(key).agg(F.min(day).alias("_first"), F.max(day).alias("_last"))
    everyone = Window.partitionBy()
    keys = keys.select(key, F.min("_first").over(everyone).alias("_lo"), F.max("_last").over(everyone).alias("_hi"))
    grid = keys.select(key, "_lo", F.explode(F.sequence("_lo", "_hi")).alias(day))
    dense = grid.join(counts, [key, day], "left")
    return dense.select(
        key,
        day,
        F.datediff(F.col(day), F.col("_lo")).alias("t"),
        F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"),
    )


def fit_trend_weekday(series: DataFrame, key: str = "call_type", day: str = "call_day") -> DataFrame:
    """Per key: intercept, slope (calls per day) and last t / last day of the history."""
    return series.groupBy(key).agg(
        F.coalesce(F.regr_intercept("calls", "t"), F.avg("calls")).alias("intercept"),
        F.coalesce(F.regr_slope("calls", "t"), F.lit(0.0)).alias("slope"),
        F.max("t").alias("last_t"),
        F.max(day).alias("last_day"),
    )


def weekday_effects(series: DataFrame, model: DataFrame, key: str = "call_type", day: str = "call_day") -> DataFrame:
    fitted = series.join(model.select(key, "intercept", "slope"), key)
    resid = F.col("calls") - (F.col("intercept") + F.col("slope") * F.col("t"))
    return fitted.groupBy(key, F.dayofweek(day).alias("dow")).agg(F.avg(resid).alias("effect"))


def forecast(series: DataFrame, horizon: int = 14, key: str = "call_type", day: str = "call_day") -> DataFrame:
    """(key, forecast_day, forecast_calls) for the ``horizon`` days after the history; never negative."""
    model = fit_trend_weekday(series, key, day)
    effects = weekday_effects(series, model, key, day)
    ahead = model.select(
        key, "intercept", "slope", "last_t", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"), "last_day"
    ).select(
        key,
        F.date_add("last_day", F.col("h")).alias("forecast_day"),
        (F.col("last_t") + F.col("h")).alias("t"),
        "intercept",
        "slope",
    )
    ahead = ahead.withColumn("dow", F.dayofweek("forecast_day")).join(effects, [key, "dow"], "left")
    value = F.col("intercept") + F.col("slope") * F.col("t") + F.coalesce(F.col("effect"), F.lit(0.0))
    return ahead.select(key, "forecast_day", F.greatest(value, F.lit(0.0)).alias("forecast_calls"))
