"""Forecast one year of monthly check-ins for each business.

A business's monthly counts are too sparse to reuse directly as a forecast. Instead, a few more stable
features are derived for each month from the business's history, and combined by a single regression
fitted across all businesses on the most recent observed year.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from starmill.operators.calendar import MONTHS, pivot_monthly_counts
from starmill.plans.scope import explode_checkins
from starmill.runtime import materialize, run_with_metrics, log_metrics
from starmill.sources.tables import read_table_repartitioned

# Number of check-ins at which a business's own seasonal pattern gets 50% weight.
SEASON_SMOOTHING = 200

# Features that adjust `level`, the previous year's monthly mean. All are zero if that year had no check-ins.
FEATURE_EXPRESSIONS = {
    "drift": "level",
    "momentum": "last_quarter / 3 - level",
    "season": f"level * (12 * same_month - all_months) / (all_months + {SEASON_SMOOTHING})",
    "trend": "IF(first_year < target_year - 2, level * (recent - earlier) / (recent + earlier + 24), 0)",
}

# L2 regularization keeps the coefficients near zero when there is too little history to fit them.
REG_PARAM = 5.0


def build_forecast_features(monthly_counts_df: DataFrame, year: int) -> DataFrame:
    """Return 12 rows per business with a check-in before `year`, with features from prior years and `actual` counts."""

    def monthly_sums_sql(condition: str) -> str:
        return (
            "array("
            + ", ".join(f"sum(IF({condition}, {month}, 0))" for month in MONTHS)
            + ")"
        )

    by_business = monthly_counts_df.where(col("year") <= year).groupBy("business_id")
    summary_df = by_business.agg(
        F.min("year").alias("first_year"),
        expr(f"{monthly_sums_sql(f'year = {year}')} AS actual"),
        expr(f"{monthly_sums_sql(f'year = {year - 1}')} AS last_year"),
        expr(f"{monthly_sums_sql(f'year < {year}')} AS same_month"),
        expr(f"sum(IF(year < {year}, n_stamps, 0)) AS all_months"),
        expr(f"sum(IF(year = {year - 1}, n_stamps, 0)) AS recent"),
        expr(f"sum(IF(year = {year - 2}, n_stamps, 0)) AS earlier"),
    )
    # For a business that opened in the previous year, average over the months since its first check-in.
    months_open = f"IF(first_year = {year - 1}, 13 - array_position(transform(last_year, n -> n > 0), true), 12)"
    business_features_df = summary_df.where(col("first_year") < year).selectExpr(
        "*",
        f"{year} AS target_year",
        f"recent / {months_open} AS level",
        "last_year[9] + last_year[10] + last_year[11] AS last_quarter",
        # The loss only includes businesses with a full previous year, weighted inversely by check-in volume.
        f"IF(first_year < {year - 1}, 1 / (1 + recent), 0) AS weight",
    )
    exploded_df = business_features_df.withColumn(
        "month", explode(sequence(lit(1), lit(12)))
    )
    return exploded_df.withColumns(
        {
            name: expr(f"{name}[month - 1]")
            for name in ("actual", "last_year", "same_month")
        }
    )


def fit_forecast(train_df: DataFrame) -> Column:
    """Fit a weighted ridge regression on `train_df` and return a forecast expression over the feature columns.

    Spark aggregates the normal equations, so the driver only solves a system with one row per feature.
    """
    features = list(FEATURE_EXPRESSIONS.values())
    moments = (
        f"coalesce(sum(weight * ({a}) * ({b})), 0)"
        for a in features
        for b in (*features, "actual - level")
    )
    equations = np.array(train_df.selectExpr(*moments).first()).reshape(
        len(features), -1
    )
    coefs = np.linalg.solve(
        equations[:, :-1] + REG_PARAM * np.eye(len(features)), equations[:, -1]
    )
    adjustment_sql = " + ".join(
        f"{float(coef)!r}D * ({feature})"
        for coef, feature in zip(coefs, features, strict=True)
    )
    return expr(f"greatest(level + {adjustment_sql}, 0)")


def checkin_forecast(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Forecast each business's monthly check-ins for `year`, using only data from prior years.

    Logs the loss against the actual counts, along with that of a seasonal naive baseline (repeating the prior year).
    """
    monthly_counts_df = materialize(
        pivot_monthly_counts(
            explode_checkins(read_table_repartitioned(spark, data_dir, "checkins")),
            "business_id",
        )
    )
    forecast_col = fit_forecast(build_forecast_features(monthly_counts_df, year - 1))
    forecasts_df, metrics = run_with_metrics(
        build_forecast_features(monthly_counts_df, year).withColumn(
            "forecast", forecast_col
        ),
        lambda df: materialize(
            df.select("business_id", "month", "last_year", "actual", "forecast")
        ),
        loss=expr("sum(weight * pow(actual - forecast, 2))"),
        baseline_loss=expr("sum(weight * pow(actual - last_year, 2))"),
    )
    log_metrics("check-in forecast", **metrics)
    return forecasts_df
