"""Operators that explode delimited timestamp lists and pivot them into monthly counts per key and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, explode, expr

from starmill.functions.times import split_timestamps, stamp_date, stamp_minute
from starmill.operators.frames import compute_once

MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)


def explode_timestamps(df: DataFrame, key: str, list_col: str) -> DataFrame:
    """Return one row of `key`, `date` and `minute` of the day per element of a delimited timestamp list.

    `date` is null if the element is not a valid timestamp.
    """
    element = col("_piece")
    exploded = df.select(key, explode(split_timestamps(list_col)).alias("_piece"))
    return compute_once(exploded, date=stamp_date(element)).select(
        key, "date", stamp_minute(element).alias("minute")
    )


def explode_valid_timestamps(df: DataFrame, key: str, list_col: str) -> DataFrame:
    """Return the rows of `explode_timestamps` that have a valid timestamp."""
    return explode_timestamps(df, key, list_col).where("date IS NOT NULL")


def with_year_and_month(df: DataFrame) -> DataFrame:
    """Add `year` and `month` (1 to 12), derived from the `date` column."""
    return df.selectExpr("*", "year(date) AS year", "month(date) AS month")


def count_per_month() -> list[Column]:
    """Return aggregates that pivot a `month` column into `MONTHS` counts in one shuffle, with 0 for empty months."""
    return [
        expr(f"count_if(month = {number}) AS {name}")
        for number, name in enumerate(MONTHS, start=1)
    ]


def pivot_monthly_counts(events: DataFrame, key: str) -> DataFrame:
    """Return one row per key and `year`, with a count per month and the total `n_stamps`.

    Events with a null date are grouped into one row per key with a null year, and count only towards `n_stamps`.
    """
    return (
        with_year_and_month(events)
        .groupBy(key, "year")
        .agg(*count_per_month(), count("*").alias("n_stamps"))
    )
