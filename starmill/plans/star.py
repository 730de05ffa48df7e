"""DataFrame builders for the ten tables of the food-business star schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    length,
    lit,
    max_by,
    when,
)

from starmill.functions.literals import is_unreadable_dictionary
from starmill.functions.measures import total
from starmill.operators.calendar import MONTHS, pivot_monthly_counts, explode_timestamps
from starmill.operators.dimensions import (
    attach_surrogate_key,
    build_bridge,
    explode_list,
    extract_dimension,
)
from starmill.operators.feeds import semi_join
from starmill.operators.frames import require_columns, ensure_parallelism
from starmill.operators.keys import (
    assign_content_keys,
    assign_dense_keys,
    find_unused_prefix,
)
from starmill.operators.nested import flatten_struct
from starmill.plans.scope import (
    feedback,
    filter_food_businesses,
    filter_in_scope_businesses,
)
from starmill.runtime import memoize, run_concurrently, write_scratch
from starmill.schemas import (
    ATTRIBUTE_COLUMNS,
    ATTRIBUTE_FLAGS,
    BUSINESS_SCHEMA,
    CHECKIN_SCHEMA,
    FOOD_CATEGORIES,
    LOCATION_COLUMNS,
    REVIEW_SCHEMA,
    TIP_SCHEMA,
    WEEKDAYS,
)
from starmill.sources.tables import read_stored_columns

# Listed in the order in which a load replaces them.
STAR_TABLES = (
    "business",
    "review",
    "users",
    "businessCategories",
    "categories",
    "year",
    "month",
    "attributes",
    "schedule",
    "location",
)

USER_COLUMNS = (
    "user_id",
    "average_stars",
    "cool",
    "fans",
    "funny",
    "useful",
    "review_count",
)
SCHEDULE_COLUMNS = {
    "open_24_hours": "attributes.Open24Hours",
    **{day.lower(): f"hours.{day}" for day in WEEKDAYS},
}
YEAR_KEY = ("business_id", "year")

TIP_ID_PREFIX = "tip:"

SOURCE_COLUMNS = {
    "businesses": [name for name in BUSINESS_SCHEMA.names if name != "name"],
    "reviews": REVIEW_SCHEMA.names,
    "tips": TIP_SCHEMA.names,
    "checkins": CHECKIN_SCHEMA.names,
    "users": USER_COLUMNS,
}


@dataclass(frozen=True)
class StarSources:
    """The five source DataFrames of a load, independent of where they were read from."""

    businesses: DataFrame
    reviews: DataFrame
    tips: DataFrame
    checkins: DataFrame
    users: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str) -> StarSources:
        tables = ("businesses", "reviews", "tips", "checkins", "site_users")
        sources = cls(
            *run_concurrently(
                spark,
                *(
                    partial(read_stored_columns, spark, data_dir, name)
                    for name in tables
                ),
            )
        )
        return replace(sources, checkins=ensure_parallelism(sources.checkins))

    def __post_init__(self):
        """Validate required columns. Reading a missing column as nulls could empty the entire star schema."""
        for name, columns in SOURCE_COLUMNS.items():
            require_columns(
                getattr(self, name).columns, columns, f"The source of {name}"
            )


def build_location_table(food_businesses: DataFrame) -> DataFrame:
    return extract_dimension(food_businesses, LOCATION_COLUMNS, "location_id")


def add_business_number(food_businesses: DataFrame) -> DataFrame:
    """Add `business_number`, the surrogate key shared by schedules and attributes, as both are 1:1 with businesses."""
    return assign_dense_keys(food_businesses, ["business_id"], "business_number")


def add_schedule_columns(businesses: DataFrame) -> DataFrame:
    """Add the flattened schedule columns, leaving the source values unchanged."""
    return businesses.selectExpr(
        "*", *(f"{field} AS {name}" for name, field in SCHEDULE_COLUMNS.items())
    )


def build_schedule_table(keyed_businesses: DataFrame) -> DataFrame:
    return add_schedule_columns(keyed_businesses).select(
        col("business_number").alias("schedule_id"), *SCHEDULE_COLUMNS
    )


def build_business_table(keyed_businesses: DataFrame, location: DataFrame) -> DataFrame:
    """Return businesses with a match in the location dimension, replacing location and hours with foreign keys."""
    with_location_id = attach_surrogate_key(
        keyed_businesses, location, LOCATION_COLUMNS, "location_id"
    )
    return with_location_id.selectExpr(
        "business_id",
        "business_number AS schedule_id",
        "location_id",
        "stars",
        "review_count",
    )


def build_attributes_table(keyed_businesses: DataFrame) -> DataFrame:
    with_attribute_id = keyed_businesses.withColumnRenamed(
        "business_number", "attribute_id"
    )
    return flatten_struct(
        with_attribute_id,
        ["business_id", "attribute_id"],
        "attributes",
        ATTRIBUTE_COLUMNS,
        ATTRIBUTE_FLAGS,
    )


def count_unparseable_dictionaries(food_businesses: DataFrame) -> int:
    """Count the dictionary strings that `build_attributes_table` can't parse into flags, excluding null and 'None'."""
    counts = (
        count_if(is_unreadable_dictionary(col("attributes")[field]))
        for field in ATTRIBUTE_FLAGS
    )
    return sum(food_businesses.agg(*counts).first())


def explode_categories(food_businesses: DataFrame) -> DataFrame:
    """Return one row of `business_id` and `name` per listed category, keeping duplicates and empty names."""
    return explode_list(food_businesses, "business_id", "categories", "name")


def build_categories_table(food_businesses: DataFrame) -> DataFrame:
    return extract_dimension(
        explode_categories(food_businesses), ["name"], "category_id"
    )


def build_category_bridge(
    food_businesses: DataFrame, categories: DataFrame
) -> DataFrame:
    return build_bridge(
        explode_categories(food_businesses), categories, "name", "category_id"
    )


def build_users_table(users: DataFrame) -> DataFrame:
    """Return all users without their names. Raise if a required column is missing."""
    require_columns(users.columns, USER_COLUMNS, "The user source")
    return users.select(*USER_COLUMNS)


def assign_tip_ids(tips: DataFrame, reviews: DataFrame) -> DataFrame:
    """Assign each tip a deterministic `review_id` that is unique across `tips` and `reviews`."""
    prefix = find_unused_prefix(
        reviews.select(col("review_id").cast("string")), "review_id", TIP_ID_PREFIX
    )
    return assign_content_keys(tips.select(*TIP_SCHEMA.names), "review_id", prefix)


def keyed_feedback(reviews: DataFrame, tips: DataFrame) -> DataFrame:
    """Return `feedback` with generated ids for the tips."""
    return feedback(reviews, assign_tip_ids(tips, reviews))


def build_review_table(
    reviews: DataFrame,
    tips: DataFrame,
    kept: DataFrame,
    reserved_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the `keyed_feedback` rows for the businesses in `kept`. Tips are filtered before the shuffle.

    Unless `reserved_ids` is provided, the reviews are scanned again to avoid collisions with generated tip ids.
    """
    in_scope_reviews, in_scope_tips = (
        semi_join(feed, kept, "business_id") for feed in (reviews, tips)
    )
    return feedback(
        in_scope_reviews,
        assign_tip_ids(
            in_scope_tips, reviews if reserved_ids is None else reserved_ids
        ),
    )


class FeedbackSummary:
    """The total review and tip count, and the review id that tip ids must not collide with, computed in one pass."""

    def __init__(self, reviews: DataFrame, tips: DataFrame):
        feed = feedback(reviews, tips.select(*TIP_SCHEMA.names))
        # The tip id prefix is padded beyond the longest review id that starts with it, so only that id is needed.
        prefixed_id_length = when(
            col("review_id").startswith(TIP_ID_PREFIX), length("review_id")
        )
        self.rows, longest_id = feed.agg(
            count("*"), max_by("review_id", prefixed_id_length)
        ).first()
        self.taken = feed.sparkSession.range(1, numPartitions=1).select(
            lit(longest_id).alias("review_id")
        )


class CheckinCalendar:
    """The year and month tables and the invalid timestamp count, computed in one pass over the check-ins."""

    def __init__(self, checkins: DataFrame):
        monthly_counts = pivot_monthly_counts(
            explode_timestamps(checkins, "business_id", "date"), "business_id"
        )
        # Rows that count invalid timestamps have a null year. Sort them last to keep the ids contiguous.
        self._keyed = assign_dense_keys(
            monthly_counts, [isnull("year"), *YEAR_KEY], "year_id"
        )
        self.month = self._keyed.where("year IS NOT NULL").select(
            *YEAR_KEY, "year_id", *MONTHS
        )
        self.year = self.month.drop(*MONTHS)

    def count_invalid_pieces(self) -> int:
        return self._keyed.where("year IS NULL").agg(total("n_stamps")).first()[0]


class Star:
    """Builds the star schema tables. Each shared step runs once, and only if a requested table depends on it."""

    def __init__(
        self, sources: StarSources, allowed_categories: Iterable[str] = FOOD_CATEGORIES
    ):
        allowed_categories = tuple(allowed_categories)
        self.sources = sources
        self.food = filter_food_businesses(sources.businesses, allowed_categories)
        # Key assignment materializes the food businesses. Reuse those rows instead of filtering the source again.
        get_keyed_businesses = memoize(
            lambda: add_business_number(self.food.drop("name"))
        )
        get_in_scope_businesses = memoize(
            lambda: filter_in_scope_businesses(
                get_keyed_businesses(), allowed_categories
            )
        )
        get_locations = memoize(lambda: build_location_table(get_keyed_businesses()))
        get_categories = memoize(
            lambda: write_scratch(build_categories_table(get_keyed_businesses()))
        )
        get_calendar = memoize(lambda: CheckinCalendar(sources.checkins))
        self.feedback_summary = get_summary = memoize(
            lambda: FeedbackSummary(sources.reviews, sources.tips)
        )
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "business": lambda: build_business_table(
                get_keyed_businesses(), get_locations()
            ),
            "review": lambda: build_review_table(
                sources.reviews,
                sources.tips,
                get_in_scope_businesses(),
                get_summary().taken,
            ),
            "users": lambda: build_users_table(sources.users),
            "businessCategories": lambda: build_category_bridge(
                get_keyed_businesses(), get_categories()
            ),
            "categories": get_categories,
            "year": lambda: get_calendar().year,
            "month": lambda: get_calendar().month,
            "attributes": lambda: build_attributes_table(get_keyed_businesses()),
            "schedule": lambda: build_schedule_table(get_keyed_businesses()),
            "location": get_locations,
        }

    def tables(self, names: Sequence[str] = STAR_TABLES) -> dict[str, DataFrame]:
        dfs = run_concurrently(
            self.food.sparkSession, *(self._builders[name] for name in names)
        )
        return dict(zip(names, dfs, strict=True))
