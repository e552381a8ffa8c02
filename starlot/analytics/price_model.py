"""Unit price prediction from historical sales.

The expected price is the car model's baseline price times factors for inflation, seasonality, fleet deals and the
dealer. Each stage is fitted on the residuals of the previous stages. The baseline is a median, and later stages
downweight sales by their distance from it, so outliers such as amounts entered in the wrong unit have little effect.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starlot.functions.dates import has_calendar_month, month_number
from starlot.functions.sales import is_priced, model_category, rev_per_unit
from starlot.operators.joins import lookup_each
from starlot.operators.median import approx_medians
from starlot.schemas import GRAIN
from starlot.sources.dataset import Dataset
from starlot.storage.scratch import materialize

FLEET_UNITS = 4

# Number of zero-effect pseudo-observations added to each estimate, shrinking effects with little data toward zero.
PRIOR_ROWS = 3.0

# A sale with no model id can only be compared with the overall baseline price, which is far less informative.
UNKNOWN_MODEL_WEIGHT = 0.05


@dataclass(frozen=True)
class MarketEffects:
    """Market-wide effects on log price. ``seasons`` has one entry per month of the year."""

    base: float = 0.0
    fleet: float = 0.0
    monthly_trend: float = 0.0
    seasons: tuple[float, ...] = (0.0,) * 12
    middle_month: float = 0.0
    last_trend_month: float = 0.0

    @classmethod
    def fit(cls, residuals: DataFrame, trend_horizon_months: int) -> MarketEffects:
        """Fit a ridge regression on the mean residual per month and deal size, collecting at most 4,800 rows."""
        grouped = residuals.filter(has_calendar_month()).groupBy(
            month_number(), _is_fleet_deal()
        )
        mean_residual = F.sum(F.col("weight") * F.col("residual")) / F.sum("weight")
        stats = np.array(
            grouped.agg(F.sum("weight"), mean_residual).collect(), dtype=float
        )
        if not len(stats):
            return cls()
        month, is_fleet, weights, residual = stats.T
        center = np.average(month, weights=weights)
        features = np.column_stack(
            [
                np.ones_like(month),
                is_fleet,
                month - center,
                np.eye(12)[month.astype(int) % 12],
            ]
        )
        weighted = features.T * weights
        ridge = PRIOR_ROWS * np.eye(features.shape[1])
        base, fleet, trend, *seasonal = np.linalg.solve(
            weighted @ features + ridge, weighted @ residual
        ).tolist()
        return cls(
            base,
            fleet,
            trend,
            tuple(seasonal),
            float(center),
            float(month.max() + trend_horizon_months),
        )

    def log_factor(self) -> Column:
        month_offset = (
            F.least(month_number(), F.lit(self.last_trend_month)) - self.middle_month
        )
        time_effect = month_offset * self.monthly_trend + F.get(
            F.lit(list(self.seasons)), F.col("sale_month") - 1
        )
        return (
            self.base
            + _is_fleet_deal() * self.fleet
            + F.when(has_calendar_month(), time_effect).otherwise(0.0)
        )


@dataclass(frozen=True)
class PriceModel:
    """Log-scale baseline prices and factors. Model and dealer terms are DataFrames because they grow with the data."""

    models: DataFrame
    dealers: DataFrame
    market: MarketEffects
    overall_level: float | None

    @classmethod
    def fit(
        cls, sales: DataFrame, outlier_factor: float, trend_horizon_months: int
    ) -> PriceModel:
        """Fit on all priced rows of ``sales``. See ``unit_price_model`` for the parameters."""
        priced_sales = sales.filter(is_priced()).withColumn("price", rev_per_unit())
        medians = approx_medians(priced_sales, "model_id", "price")
        models = materialize(
            medians.select("model_id", F.log("median").alias("model_level"))
        )
        (overall_level,) = models.agg(F.avg("model_level")).first()
        baseline = F.coalesce("model_level", F.lit(overall_level).cast("double"))
        robust_weight = 1 / (1 + F.pow(F.col("residual") / log(outlier_factor), 6))
        residuals = (
            lookup_each(priced_sales, {"model_id": models})
            .withColumn("residual", F.log("price") - baseline)
            .withColumn(
                "weight",
                robust_weight
                * F.when(F.isnull("model_id"), UNKNOWN_MODEL_WEIGHT).otherwise(1.0),
            )
        )
        market = MarketEffects.fit(residuals, trend_horizon_months)
        premium = F.sum(F.col("weight") * (F.col("residual") - market.log_factor())) / (
            F.sum("weight") + PRIOR_ROWS
        )
        dealers = materialize(
            residuals.groupBy("dealer_id").agg(premium.alias("dealer_premium"))
        )
        return cls(models, dealers, market, overall_level)

    def score(self, sales: DataFrame) -> DataFrame:
        """Add ``expected_price``. Unseen models fall back to the category baseline, then to the overall baseline."""
        category = model_category().alias("price_category")
        categories = self.models.groupBy(category).agg(
            F.avg("model_level").alias("category_level")
        )
        lookup_tables = {
            "model_id": self.models,
            "price_category": categories,
            "dealer_id": self.dealers,
        }
        enriched_sales = lookup_each(sales.select("*", category), lookup_tables)
        baseline = F.coalesce(
            "model_level", "category_level", F.lit(self.overall_level).cast("double")
        )
        log_price = (
            baseline
            + self.market.log_factor()
            + F.coalesce("dealer_premium", F.lit(0.0))
        )
        return enriched_sales.select(
            *sales.columns, F.exp(log_price).alias("expected_price")
        )


def _is_fleet_deal() -> Column:
    return F.when(F.col("units_sold") >= FLEET_UNITS, 1).otherwise(0)


def unit_price_model(
    spark: SparkSession,
    data_dir: str,
    first_scored_year: int = 2024,
    outlier_factor: float = 2.0,
    trend_horizon_months: int = 36,
) -> DataFrame:
    """Predict the unit price of each sale from ``first_scored_year`` onward, training only on earlier years.

    The prediction can be used to validate revenue or impute it when missing. A training sale priced a factor of
    ``outlier_factor`` above or below its model's median gets half weight. Inflation is extrapolated for
    ``trend_horizon_months`` past the last training month, after which the trend is flat.
    """
    sales = Dataset(spark, data_dir).sales()
    model = PriceModel.fit(
        sales.filter(F.col("sale_year") < first_scored_year),
        outlier_factor,
        trend_horizon_months,
    )
    sales_to_score = sales.filter(
        (F.col("sale_year") >= first_scored_year) & (F.col("units_sold") > 0)
    )
    return model.score(sales_to_score).select(
        *GRAIN, "units_sold", "revenue", "expected_price"
    )
