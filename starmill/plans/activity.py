"""Reports on activity over time. Hot keys are pre-aggregated per period to keep window partitions small."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    map_from_entries,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    try_divide,
    unix_date,
    weekday,
    when,
    xxhash64,
    zeroifnull,
)

from starmill.functions.times import MINUTES_PER_DAY, opening_interval
from starmill.operators.calendar import (
    MONTHS,
    pivot_monthly_counts,
    with_year_and_month,
)
from starmill.operators.feeds import semi_join
from starmill.operators.frames import compute_once, union_all
from starmill.plans.scope import explode_checkins, feedback, filter_in_scope_businesses
from starmill.schemas import WEEKDAYS
from starmill.sources.tables import read_table_repartitioned, read_table, read_tables

# Max events per business to sort directly. Above this, events tend to share days, so daily pre-aggregation pays off.
_BUSY_EVENTS = 10_000
# Enough buckets that one without hot keys stays far below that threshold.
_BUCKETS_PER_TASK = 256


def monthly_business_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly review, tip and check-in counts and average stars for each in-scope business.

    A month is included if it has at least one dated review, tip or check-in.

    The three feeds are unioned and aggregated once; joining them would fan out rows.
    """
    businesses, reviews, tips = read_tables(
        spark, data_dir, "businesses", "reviews", "tips"
    )
    dated_feedback = (
        feedback(reviews, tips)
        .where("date IS NOT NULL")
        .select("business_id", "date", "is_tip", "stars")
    )
    visits = explode_checkins(read_table_repartitioned(spark, data_dir, "checkins"))
    monthly_activity = (
        with_year_and_month(union_all([dated_feedback, visits]))
        .groupBy("business_id", "year", "month")
        .agg(
            expr("count_if(NOT is_tip) AS n_reviews"),
            expr("count_if(is_tip) AS n_tips"),
            expr("count_if(is_tip IS NULL) AS n_checkins"),
            avg("stars").alias("avg_stars"),
        )
    )
    return semi_join(
        monthly_activity, filter_in_scope_businesses(businesses), "business_id"
    )


def checkin_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly check-in counts, year-over-year growth and the peak month for each business.

    Every year from the first check-in to the last gets a row, with gaps filled with 0. `growth` is the relative
    change from the previous year, or null if that year has no check-ins.
    """
    yearly = pivot_monthly_counts(
        explode_checkins(read_table_repartitioned(spark, data_dir, "checkins")),
        "business_id",
    )
    peak_month = array_position(array(*MONTHS), greatest(*MONTHS)).cast("int")
    # One entry per calendar year, regardless of how many check-ins the business has.
    history = map_from_entries(
        collect_list(struct("year", struct("n_stamps", peak_month.alias("peak"))))
    )
    first_year = F.min("year").alias("first")
    last_year = F.max("year").alias("last")
    year_ranges = yearly.groupBy("business_id").agg(
        history.alias("history"), first_year, last_year
    )

    year = col("year")
    current, previous = (
        zeroifnull(col("history")[year - lag]["n_stamps"]) for lag in (0, 1)
    )
    return year_ranges.withColumn("year", explode(sequence("first", "last"))).select(
        "business_id",
        "year",
        current.alias("n_checkins"),
        when(year > col("first"), previous).alias("previous_checkins"),
        try_divide(current - previous, previous).alias("growth"),
        col("history")[year]["peak"].alias("peak_month"),
    )


def checkins_outside_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins outside each business's listed opening hours. A high count suggests the hours are stale.

    Only businesses with valid hours for at least one day are included. Hours may extend past midnight.
    """
    businesses = read_table(spark, data_dir, "businesses")
    weekly_hours = transform(
        array(*(f"hours.{day}" for day in WEEKDAYS)), opening_interval
    )
    businesses_with_hours = compute_once(businesses, week=weekly_hours).where(
        "array_max(week.minutes_open) > 0"
    )
    # Pre-aggregate to one row per business and minute of the week, so that hot keys can't skew the join.
    visit_counts = (
        explode_checkins(read_table_repartitioned(spark, data_dir, "checkins"))
        .groupBy("business_id", weekday("date").alias("day"), "minute")
        .agg(count("*").alias("n"))
    )

    def is_within_hours(days_back: int) -> Column:
        hours = col("week")[pmod(col("day") - days_back, len(WEEKDAYS))]
        minutes_since_open = (
            col("minute") + days_back * MINUTES_PER_DAY - hours["open_minute"]
        )
        return (minutes_since_open >= 0) & (minutes_since_open < hours["minutes_open"])

    n_outside = when(is_within_hours(0) | is_within_hours(1), 0).otherwise(col("n"))
    return (
        businesses_with_hours.join(visit_counts, "business_id", "left")
        .groupBy("business_id")
        .agg(
            zeroifnull(F.sum("n")).alias("n_checkins"),
            zeroifnull(F.sum(n_outside)).alias("n_outside"),
        )
    )


def user_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly retention for user cohorts, defined by the year of each user's first review or tip.

    Reviews and tips both count as activity if they have a user and a date. Users may return after inactive years.
    """
    activity = feedback(*read_tables(spark, data_dir, "reviews", "tips")).dropna(
        subset=["user_id", "date"]
    )
    # Every user is active in their first year, so a cohort's largest count is its size.
    cohort_size = F.max("n_users").over(Window.partitionBy("cohort_year"))
    return (
        activity.select("user_id", F.year("date").alias("year"))
        .distinct()
        .withColumn("cohort_year", F.min("year").over(Window.partitionBy("user_id")))
        .groupBy("cohort_year", expr("year - cohort_year AS years_since"))
        .agg(count("*").alias("n_users"))
        .withColumn("share", col("n_users") / cohort_size)
    )


def checkins_around_reviews(
    spark: SparkSession, data_dir: str, days: int = 30
) -> DataFrame:
    """Count a business's check-ins in the `days` days before and after each review, to gauge the review's impact.

    Returns one row per review that has a business and a date. The review date is excluded from both counts.

    To avoid a range join, each business's check-ins and reviews are sorted together, and both counts are
    differences of a running sum. This takes one shuffle. Hot keys are pre-aggregated to one row per day and then
    joined back to their reviews, so that no task has to sort all of their events.
    """
    reviews = read_table(spark, data_dir, "reviews")
    checkins = read_table_repartitioned(spark, data_dir, "checkins")
    keys = ["business_id", "day"]
    dated_reviews = reviews.select(
        "review_id", "business_id", "stars", unix_date("date").alias("day")
    ).dropna(subset=keys)
    visits = explode_checkins(checkins).selectExpr(
        "business_id", "unix_date(date) AS day", "1 AS visit"
    )
    # Pin the partition count to prevent AQE coalescing: check-ins are far smaller in the shuffle than in the sort.
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    is_hot = _is_hot_key_candidate(
        dated_reviews, checkins, num_tasks * _BUCKETS_PER_TASK
    )

    def cumulative_visits(offset: int) -> Column:
        window = (
            Window.partitionBy("business_id")
            .orderBy("day")
            .rangeBetween(Window.unboundedPreceding, offset)
        )
        return zeroifnull(F.sum("visits").over(window))

    counts = {
        "checkins_before": cumulative_visits(-1) - cumulative_visits(-days - 1),
        "checkins_after": cumulative_visits(days) - cumulative_visits(0),
    }
    events = union_all([visits, dated_reviews]).withColumnRenamed("visit", "visits")
    non_hot = (
        events.where(~is_hot)
        .repartition(num_tasks, "business_id")
        .withColumns(counts)
        .where("visits IS NULL")
    )
    hot_daily_counts = (
        events.where(is_hot)
        .groupBy(*keys)
        .agg(
            bool_or(isnull("visits")).alias("reviewed"), count("visits").alias("visits")
        )
        .withColumns(counts)
        .where("reviewed")
    )
    reviews_with_counts = union_all(
        [non_hot, dated_reviews.where(is_hot).join(hot_daily_counts, keys)]
    )
    return reviews_with_counts.select("review_id", "business_id", "stars", *counts)


def _is_hot_key_candidate(
    reviews: DataFrame, checkins: DataFrame, num_buckets: int
) -> Column:
    """Flag each `business_id` with more than `_BUSY_EVENTS` reviews and check-ins, allowing a few false positives.

    Events are counted per hash bucket, so no ids are shuffled and only the hot bucket numbers are collected.
    The byte length of a packed timestamp list bounds its check-in count without parsing it.
    """
    bucket = pmod(xxhash64("business_id"), num_buckets)
    estimated_checkins = ceil(octet_length("date") / len("yyyy-MM-dd HH:mm:ss, "))
    counts = union_all(
        [
            reviews.withColumn("events", lit(1)),
            checkins.withColumn("events", estimated_checkins),
        ]
    )
    totals = counts.groupBy(bucket.alias("bucket")).agg(F.sum("events").alias("events"))
    return bucket.isin(
        [row.bucket for row in totals.where(col("events") > _BUSY_EVENTS).collect()]
    )
