"""Star schema extensions: a date dimension, conformed spellings and a business lifecycle snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    desc,
    explode,
    get,
    greatest,
    isnull,
    lit,
    median,
    sort_array,
    struct,
    when,
    year,
    zeroifnull,
)

from starmill.functions.lists import distinct_pieces
from starmill.functions.text import normalize_name
from starmill.operators.frames import top_n_per_group, union_all
from starmill.plans.scope import explode_checkins, filter_in_scope_businesses
from starmill.runtime import materialize, write_scratch
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import read_table_repartitioned, read_table, read_tables

EVENT_KINDS = ("review", "tip", "checkin")


def date_dimension_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write the `date` dimension, with one row per day of every year that has a review, tip or check-in.

    Each row includes event counts by type, so gaps in a feed show up as zeros.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    count_exprs = {f"n_{kind}s": count_if(col("kind") == kind) for kind in EVENT_KINDS}
    events = _read_dated_events(spark, data_dir)
    daily_counts = write_scratch(
        events.groupBy("date").agg(
            *(expr.alias(name) for name, expr in count_exprs.items())
        )
    )
    years = daily_counts.select(year("date").alias("year")).distinct()
    date_spine = years.selectExpr(
        "explode(sequence(make_date(year, 1, 1), make_date(year, 12, 31))) AS date",
        "year",
    )
    dimension = date_spine.join(daily_counts, "date", "left").selectExpr(
        "year * 10000 + month(date) * 100 + day(date) AS date_id",
        "date",
        "year",
        "quarter(date) AS quarter",
        "month(date) AS month",
        "weekofyear(date) AS iso_week",
        "weekday(date) + 1 AS weekday",
        *count_exprs,
    )
    return warehouse.replace("date", dimension.fillna(0, list(count_exprs)))


def business_lifecycle_snapshot(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    dormant_after_days: int = 365,
    as_of: str | None = None,
) -> DataFrame:
    """Write each in-scope business's first and last review, tip and check-in dates, and flag dormant businesses.

    The source doesn't record closures. `days_silent` is the number of days from the last event to `as_of`, and
    later events are ignored. `status` is 'active', 'dormant' or, if there are no events, 'never_active'.

    To exclude mistyped dates, `as_of` defaults to the latest date with at least two events and at least a tenth of
    the median daily count. If no date qualifies, it falls back to the median of the distinct event dates.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    milestones = (
        F.expr(f"{agg_func}(date) FILTER (WHERE kind = '{kind}') AS {prefix}_{kind}")
        for kind in EVENT_KINDS
        for prefix, agg_func in (("first", "min"), ("last", "max"))
    )
    events = _read_dated_events(spark, data_dir)
    as_of_date = lit(as_of or _get_last_non_outlier_date(events)).cast("date")
    past_events = events.where(col("date") <= as_of_date)
    activity = past_events.groupBy("business_id").agg(
        *milestones, datediff(as_of_date, F.max("date")).alias("days_silent")
    )
    in_scope_ids = filter_in_scope_businesses(
        read_table(spark, data_dir, "businesses")
    ).select("business_id")

    is_dormant = zeroifnull("days_silent") > dormant_after_days
    status = (
        when(isnull("days_silent"), "never_active")
        .when(is_dormant, "dormant")
        .otherwise("active")
    )
    snapshot = in_scope_ids.join(activity, "business_id", "left").withColumns(
        {"dormant": is_dormant, "status": status}
    )
    return warehouse.replace("business_lifecycle", snapshot)


def spelling_conformance(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Map city and category names that differ only in case or whitespace to their most frequent spelling.

    The load compares strings exactly, so 'Elm', 'ELM' and 'Elm ' are three cities. The output table
    `spelling_variants` lists each non-canonical spelling so that reports can merge them. Cities are compared
    within their state, and ties go to the spelling that sorts first.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses = read_table(spark, data_dir, "businesses")
    cities = businesses.selectExpr("'city' AS kind", "state", "city AS spelling").where(
        "spelling IS NOT NULL"
    )
    categories = businesses.select(
        lit("category").alias("kind"),
        explode(distinct_pieces("categories")).alias("spelling"),
    )
    spelling_counts = (
        union_all([cities, categories])
        .groupBy("kind", "state", "spelling")
        .agg(count("*").alias("n_businesses"))
    )
    spellings = write_scratch(
        spelling_counts.withColumn(
            "name", struct("kind", "state", normalize_name("spelling"))
        )
    )

    canonical = top_n_per_group(
        spellings, ["name"], [desc("n_businesses"), "spelling"], 1
    )
    variants = spellings.join(
        canonical.selectExpr("name", "spelling AS conformed"), "name"
    )
    return warehouse.replace(
        "spelling_variants", variants.where("spelling != conformed").drop("name")
    )


def _get_last_non_outlier_date(events: DataFrame) -> str | None:
    daily_counts = materialize(events.groupBy("date").count())
    meets_threshold = (
        col("count")
        >= daily_counts.agg(greatest(median("count") / 10, lit(2))).scalar()
    )
    median_date = get(sort_array(collect_list("date")), (count("*") / 2).cast("int"))
    flagged_dates = daily_counts.withColumn(
        "ordinary", when(meets_threshold, col("date"))
    )
    return flagged_dates.agg(
        coalesce(F.max("ordinary"), median_date).cast("string")
    ).first()[0]


def _read_dated_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of `business_id`, `date` and `kind` per review, tip and check-in with a non-null date."""
    checkins = explode_checkins(read_table_repartitioned(spark, data_dir, "checkins"))
    feeds = zip(
        EVENT_KINDS,
        (*read_tables(spark, data_dir, "reviews", "tips"), checkins),
        strict=True,
    )
    events = union_all(
        feed.select("business_id", "date", lit(kind).alias("kind"))
        for kind, feed in feeds
    )
    return events.where("date IS NOT NULL")
