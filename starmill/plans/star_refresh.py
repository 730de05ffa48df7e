"""Incremental refresh of the stored star schema from the change logs, without a full reload."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    collect_list,
    lit,
    sort_array,
    try_divide,
    zeroifnull,
)

from starmill.functions.lists import SEPARATOR
from starmill.operators.changes import (
    CHANGE_ORDER,
    apply_latest_changes,
    is_delete,
    latest_per_key,
)
from starmill.operators.dimensions import get_new_members
from starmill.operators.feeds import align_to_schema, anti_join, semi_join
from starmill.operators.frames import join_null_safe, require_columns, union_all
from starmill.plans import star
from starmill.plans.dimension_updates import LAST_ID, get_last_used_id
from starmill.plans.links import verify_keys
from starmill.plans.scope import (
    feedback,
    build_feedback_aggregates,
    filter_food_businesses,
    has_complete_location,
)
from starmill.plans.star import SOURCE_COLUMNS, StarSources
from starmill.plans.star_load import loaded_star
from starmill.plans.suppression import without_erased_users
from starmill.runtime import Materializer, run_concurrently, scratch_tables
from starmill.schemas import FOOD_CATEGORIES, LOCATION_COLUMNS, REVIEW_CHANGE_SCHEMA
from starmill.sinks.merge import StagedRewrite, stage_rewrite
from starmill.sinks.warehouse import CommitMetadata, Warehouse
from starmill.sources.tables import read_stored_columns


@dataclass(frozen=True)
class _TableDelta:
    """Changes to one table: the keys to delete, the rows to insert and the commit metadata to publish with them."""

    outgoing: Sequence[DataFrame]
    incoming: DataFrame
    notes: CommitMetadata | None = None


def refresh_star(
    warehouse: Warehouse,
    sources: StarSources,
    business_changes: DataFrame,
    review_changes: DataFrame | None = None,
    allowed_categories: Iterable[str] = FOOD_CATEGORIES,
) -> None:
    """Apply change logs to a star schema loaded from `sources`, matching a full reload except for surrogate keys.

    Each log must contain all changes since the load. Existing rows keep their ids, and ids are never reused.
    Only files containing changed rows are rewritten, and nothing is published unless referential integrity holds.
    The refresh is idempotent, and rerunning it completes an interrupted publish.
    """
    spark = warehouse.spark
    rewrites = dict[str, StagedRewrite]()
    if review_changes is None:
        review_changes = align_to_schema(sources.reviews.limit(0), REVIEW_CHANGE_SCHEMA)

    def get_latest_changes(changes: DataFrame, source: str, key: str) -> DataFrame:
        columns = ["op", *CHANGE_ORDER, *SOURCE_COLUMNS[source]]
        require_columns(changes.columns, columns, f"The change log of {source}")
        return materialize(latest_per_key(changes.select(columns), [key]))

    def stage_table(table: str) -> None:
        rewrites[table] = stage_rewrite(
            warehouse, table, deltas[table].outgoing, deltas[table].incoming
        )

    def read_key(table: str, column: str) -> DataFrame:
        return (
            rewrites[table].rows() if table in rewrites else warehouse.read(table)
        ).select(column)

    with scratch_tables(spark) as materialize:
        latest_changes = run_concurrently(
            spark,
            lambda: get_latest_changes(business_changes, "businesses", "business_id"),
            lambda: get_latest_changes(review_changes, "reviews", "review_id"),
        )
        deltas = _compute_table_deltas(
            warehouse, sources, *latest_changes, tuple(allowed_categories), materialize
        )
        try:
            run_concurrently(spark, *(partial(stage_table, table) for table in deltas))
            verify_keys(read_key)
        except Exception:
            for rewrite in rewrites.values():
                warehouse.discard(rewrite.staged)
            raise
    for table, delta in deltas.items():
        rewrites[table].publish(delta.notes)


def _compute_table_deltas(
    warehouse: Warehouse,
    sources: StarSources,
    business_changes: DataFrame,
    review_changes: DataFrame,
    allowed_categories: Sequence[str],
    materialize: Materializer,
) -> dict[str, _TableDelta]:
    """Compute each table's delta from the latest change per business and per review.

    Deltas are returned in publish order: each table comes after all tables whose deltas are derived from it.
    """
    changed_ids = business_changes.select("business_id")
    food_upserts = filter_food_businesses(
        business_changes.where(~is_delete()), allowed_categories
    )

    def resolve_members(
        table: str, candidates: DataFrame, natural_key: Sequence[str], id_column: str
    ) -> tuple[DataFrame, DataFrame, CommitMetadata]:
        """Return a dimension's existing members, its new members and the high-water mark that prevents id reuse."""
        existing = warehouse.read(table).select(*natural_key, id_column)
        last_id = get_last_used_id(warehouse, table, id_column)
        return (
            existing,
            materialize(
                get_new_members(existing, candidates, natural_key, id_column, last_id)
            ),
            {LAST_ID: last_id},
        )

    (
        (locations, new_locations, location_metadata),
        (categories, new_categories, category_metadata),
        (business_numbers, new_business_numbers, attribute_metadata),
    ) = run_concurrently(
        warehouse.spark,
        lambda: resolve_members(
            "location", food_upserts, LOCATION_COLUMNS, "location_id"
        ),
        lambda: resolve_members(
            "categories", star.explode_categories(food_upserts), ["name"], "category_id"
        ),
        lambda: resolve_members(
            "attributes", food_upserts, ["business_id"], "attribute_id"
        ),
    )
    # A business's attributes and schedule rows share one surrogate key.
    business_numbers = semi_join(business_numbers, changed_ids, "business_id").union(
        new_business_numbers
    )
    business_numbers = materialize(
        business_numbers.toDF("business_id", "business_number")
    )
    keyed_businesses = food_upserts.join(business_numbers, "business_id")
    bridge_rows = star.build_category_bridge(
        food_upserts, categories.union(new_categories)
    )

    # The star schema doesn't link food businesses to incomplete locations, so derive locations in use from the source.
    current_businesses = apply_latest_changes(
        sources.businesses.select(SOURCE_COLUMNS["businesses"]),
        business_changes,
        "business_id",
    )
    referenced_locations = (
        filter_food_businesses(current_businesses, allowed_categories)
        .select(*LOCATION_COLUMNS)
        .distinct()
    )
    orphaned_locations = join_null_safe(
        locations, referenced_locations, LOCATION_COLUMNS, "left_anti"
    )
    updated_bridge = anti_join(
        warehouse.read("businessCategories"), changed_ids, "business_id"
    ).unionByName(bridge_rows)
    orphaned_categories = anti_join(
        categories, updated_bridge.select("category_id").distinct(), "category_id"
    )
    fact_delta = _compute_fact_delta(
        warehouse.read("business"),
        changed_ids,
        food_upserts.where(has_complete_location()),
        sources,
        review_changes,
        materialize,
    )

    return {
        "review": _TableDelta(
            fact_delta.outgoing, without_erased_users(warehouse, fact_delta.incoming)
        ),
        "schedule": _TableDelta(
            [business_numbers.selectExpr("business_number AS schedule_id")],
            star.build_schedule_table(keyed_businesses),
        ),
        "attributes": _TableDelta(
            [changed_ids],
            star.build_attributes_table(keyed_businesses),
            attribute_metadata,
        ),
        "location": _TableDelta(
            [materialize(orphaned_locations.select("location_id"))],
            new_locations,
            location_metadata,
        ),
        "categories": _TableDelta(
            [materialize(orphaned_categories.select("category_id"))],
            new_categories,
            category_metadata,
        ),
        "businessCategories": _TableDelta([changed_ids], bridge_rows),
        "business": _TableDelta(
            [changed_ids],
            star.build_business_table(keyed_businesses, locations.union(new_locations)),
        ),
    }


def _compute_fact_delta(
    existing_businesses: DataFrame,
    changed_ids: DataFrame,
    in_scope_upserts: DataFrame,
    sources: StarSources,
    review_changes: DataFrame,
    materialize: Materializer,
) -> _TableDelta:
    """Retract facts of businesses that leave scope, backfill those that enter it, and apply `review_changes`."""
    existing_ids = existing_businesses.select("business_id")
    upserted_ids = in_scope_upserts.select("business_id")
    added_ids = materialize(anti_join(upserted_ids, existing_ids, "business_id"))
    added_or_removed_ids = materialize(
        added_ids.union(
            anti_join(
                semi_join(changed_ids, existing_ids, "business_id"),
                upserted_ids,
                "business_id",
            )
        )
    )
    in_scope_ids = anti_join(existing_ids, changed_ids, "business_id").union(
        upserted_ids
    )

    backfill_reviews = anti_join(
        semi_join(sources.reviews, added_ids, "business_id"),
        review_changes,
        "review_id",
    )
    reviews = union_all(
        [
            backfill_reviews,
            semi_join(review_changes.where(~is_delete()), in_scope_ids, "business_id"),
        ]
    )
    review_ids = union_all(
        feed.select("review_id") for feed in (sources.reviews, review_changes)
    )
    tips = star.assign_tip_ids(
        semi_join(sources.tips, added_ids, "business_id"), review_ids
    )
    return _TableDelta(
        [
            added_or_removed_ids,
            review_changes.select("review_id", lit(False).alias("is_tip")),
        ],
        feedback(reviews, tips),
    )


def star_incremental_refresh(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply both change logs to the stored star schema, preserving its keys, and return each business's current state.

    Runs the initial load if the warehouse has no star schema yet. `old_location_id` and `old_schedule_id` are null
    for businesses that weren't previously in scope.
    """
    sources = StarSources.from_folder(spark, data_dir)
    warehouse = loaded_star(sources, warehouse)
    previous_keys = warehouse.read("business").selectExpr(
        "business_id",
        "location_id AS old_location_id",
        "schedule_id AS old_schedule_id",
    )
    change_logs = (
        read_stored_columns(spark, data_dir, name)
        for name in ("business_changes", "review_changes")
    )
    refresh_star(warehouse, sources, *change_logs)

    business_categories = warehouse.read("businessCategories").join(
        warehouse.read("categories"), "category_id"
    )
    category_list = array_join(sort_array(collect_list("name")), SEPARATOR).alias(
        "categories"
    )
    return (
        warehouse.read("business")
        .join(
            warehouse.read("location").select("location_id", "address"), "location_id"
        )
        .join(warehouse.read("schedule").select("schedule_id", "monday"), "schedule_id")
        .join(warehouse.read("attributes").select("business_id", "wifi"), "business_id")
        .join(
            business_categories.groupBy("business_id").agg(category_list), "business_id"
        )
        .join(previous_keys, "business_id", "left")
        .join(
            warehouse.read("review")
            .groupBy("business_id")
            .agg(*build_feedback_aggregates()),
            "business_id",
            "left",
        )
        .select(
            *(
                "business_id",
                "location_id",
                "schedule_id",
                "old_location_id",
                "old_schedule_id",
            ),
            *("stars", "address", "monday", "wifi", "categories"),
            *(zeroifnull(column).alias(column) for column in ("n_reviews", "n_tips")),
            try_divide("star_sum", "n_ratings").alias("avg_stars"),
        )
    )
