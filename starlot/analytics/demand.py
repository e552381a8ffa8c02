"""Monthly demand forecasts per model category.

A single category's monthly sales are too noisy to estimate seasonality, but all categories share the same pattern.
Trend and seasonality are therefore fitted on the whole market, and each category is forecast from its market share,
with a drift term that shrinks toward zero when data is sparse. All months are used for training, but outliers, such as
those caused by duplicate extracts, are downweighted unless the same month deviates in other years too.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.dates import has_calendar_month, month_number, year_and_month
from starlot.functions.sales import model_category, row_count
from starlot.operators.frames import literal_frame
from starlot.operators.joins import lookup, join_one_to_one
from starlot.schemas import BIGINT, DOUBLE, schema
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize

HALF_LIFE_MONTHS = 24

# Seasonally adjusted log residual at which a month's weight drops to one quarter.
RESIDUAL_SCALE = 0.5

# Prior scales: the typical size of each effect as a relative change. They regularize the fit against noise.
SEASONALITY_SCALE = 0.2
MARKET_TREND_SCALE = 0.02
SHARE_DRIFT_SCALE = 0.005


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    last_year: int = 2024,
    last_month: int = 6,
    horizon_months: int = 6,
) -> DataFrame:
    """Return forecast and actual units per category for the months after ``last_month`` of ``last_year``.

    The forecast only uses sales up to that month, so comparing the two columns is an out-of-sample backtest.
    """
    is_valid = (
        F.isnotnull("model_id") & (F.col("units_sold") > 0) & has_calendar_month()
    )
    history = materialize(
        Dataset(spark, data_dir)
        .sales()
        .filter(is_valid)
        .groupBy(
            model_category().alias("model_category"), month_number().alias("month")
        )
        .agg(row_count(), F.sum("units_sold").alias("units"))
    )
    cutoff = last_year * 12 + last_month - 1
    forecasts = forecast_units(
        history.filter(F.col("month") <= cutoff), cutoff, horizon_months
    )
    return join_one_to_one(
        forecasts, history, ["model_category", "month"], "left"
    ).select(
        "model_category",
        *year_and_month(F.col("month")),
        "forecast_units",
        F.coalesce("units", F.lit(0)).alias("actual_units"),
    )


def forecast_units(history: DataFrame, cutoff: int, horizon_months: int) -> DataFrame:
    """Compute ``forecast_units`` per category after month number ``cutoff`` from monthly row counts and units."""
    future = list(range(cutoff + 1, cutoff + horizon_months + 1))
    market, weights = _fit_market(history, cutoff, future)
    market_df = literal_frame(
        history.sparkSession,
        list(market.items()),
        schema(month=BIGINT, market_units=DOUBLE),
    )

    # Months with no sales in a category count as zeros: they contribute to the market totals but not the category's.
    past = np.array(list(weights))
    exposure = np.array(
        [market[month] * weights[month] for month in past]
    ) * _recency_weight(past, cutoff)
    mean_month = float(np.average(past, weights=exposure)) if len(past) else 0.0
    variance = (
        float(np.average((past - mean_month) ** 2, weights=exposure))
        if len(past)
        else 0.0
    )

    weights_df = literal_frame(
        history.sparkSession, list(weights.items()), schema(month=BIGINT, trust=DOUBLE)
    )
    weight = F.col("trust") * _recency_weight(F.col("month"), cutoff)
    offset = F.col("month") - mean_month
    units = F.sum(weight * F.col("units"))
    weighted_count = F.sum(weight * F.col("sale_rows"))
    drift = (
        F.sum(weight * F.col("units") * offset)
        / units
        / (variance + 1 / (weighted_count * SHARE_DRIFT_SCALE**2))
    )
    categories = lookup(history, weights_df, ["month"]).groupBy("model_category")
    shares = categories.agg(
        F.try_divide(units, F.lit(float(exposure.sum()))).alias("share"),
        drift.alias("drift"),
    )
    forecast = F.greatest(
        F.col("market_units") * F.col("share") * (1 + F.col("drift") * offset),
        F.lit(0.0),
    )
    months = shares.withColumn("month", F.explode(F.lit(future).cast("array<bigint>")))
    return lookup(months, market_df, ["month"]).select(
        "model_category", "month", forecast.alias("forecast_units")
    )


def _fit_market(
    history: DataFrame, cutoff: int, future: list[int]
) -> tuple[dict[int, float], dict[int, float]]:
    """Return fitted market-wide units for past and future months, and a robustness weight for each past month.

    Collects one row per month to the driver.
    """
    totals = sorted(
        history.groupBy("month").agg(F.sum("sale_rows"), F.sum("units")).collect()
    )
    if not totals:
        return {}, {}
    past, row_counts, units = np.array(totals).T
    seasonality, weights = _estimate_seasonality(past, np.log(units))
    months = np.append(past, future)
    features = np.column_stack(
        [np.ones(len(months)), months - cutoff, np.eye(12)[months % 12]]
    )
    train_features = features[: len(past)]
    weighted = (
        train_features.T * row_counts * weights * _recency_weight(past, past.max())
    )
    priors = np.diag([0, MARKET_TREND_SCALE**-2, *[SEASONALITY_SCALE**-2] * 12])

    # The prior would over-shrink very large seasonal effects, so those that recur across years are fixed offsets.
    offsets = (
        seasonality * seasonality**4 / (seasonality**4 + (2 * SEASONALITY_SCALE) ** 4)
    )
    coefficients = np.linalg.solve(
        weighted @ train_features + priors,
        weighted @ (np.log(units) - offsets[past % 12]),
    )
    fitted = np.exp(features @ coefficients + offsets[months % 12])
    return dict(zip(months.tolist(), fitted.tolist())), dict(
        zip(past.tolist(), weights.tolist())
    )


def _estimate_seasonality(
    months: np.ndarray, log_units: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return month-of-year effects relative to a rolling median, and a robustness weight for each input month.

    Each effect is a median with an extra zero as a tiebreaker, and is zero unless observed in at least two years.
    """
    detrended = log_units - [
        np.median(log_units[abs(months - month) <= 6]) for month in months
    ]
    samples_by_month = (
        detrended[months % 12 == month_of_year] for month_of_year in range(12)
    )
    seasonality = np.array(
        [
            np.median([*samples, 0]) if len(samples) > 1 else 0
            for samples in samples_by_month
        ]
    )
    return (
        seasonality,
        (1 + ((detrended - seasonality[months % 12]) / RESIDUAL_SCALE) ** 4) ** -2.0,
    )


def _recency_weight(month: Column | np.ndarray, cutoff: int) -> Column | np.ndarray:
    return 0.5 ** ((cutoff - month) / HALF_LIFE_MONTHS)
