"""Streaming jobs that append to fact tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, first, isnull, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from starmill.functions.text import row_digest
from starmill.operators.feeds import semi_join
from starmill.operators.frames import union_all
from starmill.operators.keys import assign_content_keys
from starmill.plans.scope import feedback, filter_in_scope_businesses
from starmill.plans.star import TIP_ID_PREFIX
from starmill.runtime import write_scratch
from starmill.sinks.warehouse import Warehouse
from starmill.sources.tables import read_table, read_tables
from starmill.streaming.batches import MicroBatch, batch_writer, deduplicate_stream
from starmill.streaming.replay import replay_into

REVIEW_FEED = "review_feed"
DISTINCT_TIPS = "distinct_tips"


def review_fact_writer(
    reviews: DataFrame, tips: DataFrame, kept: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Build a writer that appends reviews and tips for the in-scope businesses (`kept`) to `review_feed`.

    Tip IDs include the batch ID, so identical tips in different batches get distinct IDs without streaming state.
    """

    def append_batch(batch: MicroBatch) -> None:
        facts_df = semi_join(batch.rows, kept, "business_id")
        new_tips_df = facts_df.where("is_tip").select(
            "business_id", "user_id", "date", "text"
        )
        keyed_tips_df = assign_content_keys(
            new_tips_df, "review_id", lit(f"{TIP_ID_PREFIX}{batch.number}:")
        )
        batch.append(REVIEW_FEED, feedback(facts_df.where("NOT is_tip"), keyed_tips_df))

    stream_df = feedback(reviews, tips)
    warehouse.ensure(REVIEW_FEED, stream_df.schema)
    return batch_writer(stream_df, warehouse, REVIEW_FEED, append_batch)


def stream_review_fact(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay reviews and tips into `review_feed`, the streaming equivalent of the `review` table."""
    warehouse = warehouse or Warehouse.scratch(spark)
    businesses, reviews, tips = read_tables(
        spark, data_dir, "businesses", "reviews", "tips"
    )
    in_scope_ids_df = write_scratch(
        filter_in_scope_businesses(businesses).select("business_id")
    )
    replay_into(
        warehouse,
        REVIEW_FEED,
        partial(review_fact_writer, kept=in_scope_ids_df),
        reviews,
        tips,
    )
    return warehouse.read(REVIEW_FEED)


def tip_dedup_writer(tips: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Build a writer that appends the first occurrence of each streamed tip to `distinct_tips`.

    The state store holds one hash per distinct tip rather than its full text.
    """
    hashed_tips_df = tips.select(
        row_digest(*tips.columns).alias("digest"), struct(*tips.columns).alias("tip")
    )
    # A row with a null `tip` marks its digest as first seen in this batch.
    stream_df = union_all(
        [hashed_tips_df, deduplicate_stream(hashed_tips_df.select("digest"))]
    )

    def append_batch(batch: MicroBatch) -> None:
        deduplicated_df = batch.rows.groupBy("digest").agg(
            first("tip", ignorenulls=True).alias("tip"),
            bool_or(isnull("tip")).alias("is_new"),
        )
        batch.append(DISTINCT_TIPS, deduplicated_df.where("is_new").select("tip.*"))

    warehouse.ensure(DISTINCT_TIPS, tips.schema)
    return batch_writer(stream_df, warehouse, DISTINCT_TIPS, append_batch)


def stream_tip_dedup(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replay tips into `distinct_tips`, deduplicating within and across micro-batches."""
    warehouse = warehouse or Warehouse.scratch(spark)
    replay_into(
        warehouse, DISTINCT_TIPS, tip_dedup_writer, read_table(spark, data_dir, "tips")
    )
    return warehouse.read(DISTINCT_TIPS)
