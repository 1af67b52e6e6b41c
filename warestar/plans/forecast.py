"""Monthly revenue forecast: linear trend times a calendar-month season.

The history is one row per month, so the fit is a handful of global
aggregates (``regr_slope``/``regr_intercept``) over a small table; the
forecast months are generated with ``sequence``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def monthly_revenue_forecast(monthly: DataFrame, horizon: int = 12) -> DataFrame:
    """Forecast ``horizon`` months after the last month of ``monthly``.

    ``monthly`` has year, month and revenue. With t = year*12 + month - 1 the
    trend is the least-squares line through (t, revenue); the season of a
    calendar month is the mean ratio of revenue to trend in that month (1
    when unknown). Output: period, year, month, trend, season and
    revenue_forecast, all months after the history.
    """
    hist = monthly.select(
        (F.col("year") * 12 + F.col("month") - 1).cast("long").alias("t"), "month",
        F.col("revenue").cast("double").alias("revenue"))
    fit = hist.agg(F.regr_slope("revenue", "t").alias("slope"), F.regr_intercept("revenue", "t").alias("icpt"),
                   F.max("t").alias("last_t"), F.avg("revenue").alias("mean"))
    slope = fit.select(F.coalesce("slope", F.lit(0.0))).scalar()
    icpt = fit.select(F.coalesce("icpt", "mean")).scalar()
    last_t = fit.select("last_t").scalar()

    def trend_of(t):
        return icpt + slope * t.cast("double")

    season = (hist.withColumn("_ratio", F.try_divide(F.col("revenue"), trend_of(F.col("t"))))
                  .groupBy("month").agg(F.avg("_ratio").alias("season")))
    ahead = (hist.limit(1)
                 .select(F.explode(F.sequence(last_t + 1, last_t + horizon)).alias("t")))
    out = (ahead.withColumn("year", (F.col("t") / 12).cast("int"))
                .withColumn("month", (F.col("t") % 12 + 1).cast("int"))
                .join(season, "month", "left")
                .withColumn("trend", trend_of(F.col("t")))
                .withColumn("season", F.coalesce("season", F.lit(1.0))))
    return out.select(F.make_date("year", "month", F.lit(1)).alias("period"), "year", "month", "trend",
                      "season", (F.col("trend") * F.col("season")).alias("revenue_forecast")).orderBy("period")
