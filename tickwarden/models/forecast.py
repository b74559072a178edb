"""Measure how well rolling volatility predicts the magnitude of the next return."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tickwarden.operators.bars import daily_bar_window


def fit_by_sector(analytics: DataFrame) -> DataFrame:
    """Fit an OLS regression per sector of the next bar's absolute log return on the current bar's volatility.

    Simple linear regression needs only running moments, so all sectors are fitted in one aggregation. Constant inputs
    are detected by comparing min and max, since floating-point error can leave their variance slightly above zero.
    """
    samples = analytics.select(
        "sector",
        col("volatility").alias("x"),
        F.abs(lead("log_return").over(daily_bar_window())).alias("y"),
    ).filter("x IS NOT NULL AND y IS NOT NULL")
    x_varies, y_varies = (F.min(name) < F.max(name) for name in ("x", "y"))
    return samples.groupBy("sector").agg(
        count("*").alias("sample_count"),
        when(x_varies, regr_intercept("y", "x")).alias("intercept"),
        when(x_varies, regr_slope("y", "x")).alias("slope"),
        when(x_varies & y_varies, regr_r2("y", "x")).alias("r_squared"),
    )
