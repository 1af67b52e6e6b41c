"""Quantiles, histograms, approximate figures and the forecast."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F
from warestar.plans.analytics import _round2, approx_delay_quartiles
from warestar.plans.forecast import monthly_revenue_forecast


def test_approx_quartiles_rank_bound(spark):
    rng = random.Random(11)
    data = [("m", rng.randint(-30, 120)) for _ in range(3000)]
    df = spark.createDataFrame(data, "delivery_method string, paymentdelay_days int")
    r = approx_delay_quartiles(df).first()
    vals = sorted(v for _, v in data)
    n = len(vals)
    for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
        assert q in vals
        not_larger = sum(1 for v in vals if v <= q)
        smaller = sum(1 for v in vals if v < q)
        assert smaller - 0.01 * n - 1 <= p * n <= not_larger + 0.01 * n + 1


def test_forecast_recovers_trend_and_season(spark):
    # A made-up monthly series: exact linear trend times a fixed monthly season.
    season = [0.8, 0.9, 1.0, 1.1, 1.2, 1.0, 0.9, 1.1, 1.0, 0.95, 1.05, 1.0]
    rows = []
    for t in range(2013 * 12, 2016 * 12):
        trend = 1000.0 + 10.0 * (t - 2013 * 12)
        rows.append((t // 12, t % 12 + 1, trend * season[t % 12]))
    hist = spark.createDataFrame(rows[:-12], "year int, month int, revenue double")
    held_out = {(y, m): v for y, m, v in rows[-12:]}
    fc = monthly_revenue_forecast(hist, horizon=12).collect()
    errs = [abs(r.revenue_forecast - held_out[(r.year, r.month)]) / held_out[(r.year, r.month)] for r in fc]
    assert len(fc) == 12 and max(errs) < 0.05


def test_means_are_rounded_once(spark):
    # Totals and counts whose mean lies just below or on half a cent.
    rows = [(Decimal("4999999999.99"), 10**12), (Decimal("5000000000.00"), 10**12), (Decimal("-5000000000.00"), 10**12),
            (Decimal("10.00"), 3), (Decimal("-20.00"), 3), (Decimal("0.00"), 5), (None, 0), (Decimal("7.00"), 1)]
    got = spark.createDataFrame(rows, "total decimal(28,2), n long").select(_round2(F.col("total"), F.col("n"))).collect()
    assert [r[0] for r in got] == [Decimal(x) if x else None for x in ("0.00", "0.01", "-0.01", "3.33", "-6.67", "0.00", None, "7.00")]
