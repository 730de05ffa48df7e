"""Export the star schema as one denormalized CSV table for reporting tools that don't support joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    collect_list,
    collect_set,
    count,
    map_from_entries,
    sort_array,
    struct,
)

from starmill.functions.lists import SEPARATOR
from starmill.operators.calendar import MONTHS
from starmill.plans.star import StarSources
from starmill.plans.star_load import loaded_star
from starmill.runtime import (
    run_with_metrics,
    run_concurrently,
    make_scratch_path,
    write_scratch,
)
from starmill.schemas import WEEKDAYS
from starmill.sinks.csv_files import SINGLE_LINE_CSV, write_csv
from starmill.sinks.warehouse import Warehouse
from starmill.sources.csv_files import read_csv_records
from starmill.sources.records import filter_valid_records


class IncompleteExportError(RuntimeError):
    """Raised when the number of readable exported records differs from the fact table's row count."""


def denormalize_facts(warehouse: Warehouse) -> DataFrame:
    """Enrich each fact with its business's location, price range and categories, and its author's fan count.

    `day_hours` is the business's opening hours on the fact's weekday, and `month_checkins` is its check-in count for
    that month. The dimensions are joined first, so the facts are shuffled only twice: by business and by user.
    """
    business_categories = warehouse.read("businessCategories").join(
        warehouse.read("categories"), "category_id"
    )
    category_list = array_join(
        sort_array(array_remove(collect_set("name"), "")), SEPARATOR
    )
    checkins_by_year = map_from_entries(collect_list(struct("year", array(*MONTHS))))
    weekly_hours = array(*(day.lower() for day in WEEKDAYS))
    businesses = (
        warehouse.read("business")
        .select("business_id", "location_id", "schedule_id")
        .join(
            warehouse.read("location").select("location_id", "state", "city"),
            "location_id",
        )
        .join(
            warehouse.read("schedule").select(
                "schedule_id", weekly_hours.alias("week")
            ),
            "schedule_id",
        )
        .join(
            warehouse.read("attributes").select(
                "business_id", "restaurants_price_range2"
            ),
            "business_id",
        )
        .join(
            business_categories.groupBy("business_id").agg(
                category_list.alias("categories")
            ),
            "business_id",
        )
        .join(
            warehouse.read("month")
            .groupBy("business_id")
            .agg(checkins_by_year.alias("calendar")),
            "business_id",
            "left",
        )
    )
    facts = warehouse.read("review").join(businesses, "business_id")
    return facts.join(
        warehouse.read("users").select("user_id", "fans"), "user_id", "left"
    ).selectExpr(
        "IF(is_tip, NULL, review_id) AS review_id",
        *("is_tip", "user_id", "business_id", "date", "stars", "state", "city"),
        "restaurants_price_range2 AS price_range",
        "categories",
        "week[weekday(date)] AS day_hours",
        "IF(date IS NULL, NULL, coalesce(calendar[year(date)][month(date) - 1], 0)) AS month_checkins",
        "fans AS user_fans",
        "text",
    )


def star_flat_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the denormalized facts as single-line CSV records and return the records read back from the files.

    The star schema is loaded first if the warehouse doesn't have it. Files are written to `output_dir`, a new
    directory. Line breaks in text are not preserved, and the literal string NULL is read back as null.

    Parsing is the most expensive step, so the files are read only once. That pass counts the records and writes
    them to a scratch table, so the caller gets exactly the rows that were counted.
    """
    warehouse = loaded_star(StarSources.from_folder(spark, data_dir), warehouse)
    output_dir = output_dir or make_scratch_path(spark, "export")
    denormalized = denormalize_facts(warehouse)
    write_csv(denormalized, output_dir, SINGLE_LINE_CSV)
    records = filter_valid_records(
        read_csv_records(spark, output_dir, denormalized.schema, SINGLE_LINE_CSV)
    )
    (exported, metrics), n_facts = run_concurrently(
        spark,
        lambda: run_with_metrics(records, write_scratch, rows=count("*")),
        warehouse.read("review").count,
    )
    if metrics["rows"] != n_facts:
        raise IncompleteExportError(
            f"{output_dir} has {metrics['rows']} readable records for {n_facts} facts"
        )
    return exported
